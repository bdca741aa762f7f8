"""Numbering rows in order without bringing them together in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.session import cut_lineage

#: The lower bits of ``monotonically_increasing_id`` count the rows of a partition.
WITHIN_PARTITION = (1 << 33) - 1


def number_rows(df: DataFrame, order: list[Column | str], name: str) -> DataFrame:
    """``df`` with each row's place in ``order``, from 0, as the long column ``name``.

    Rows are sorted by range and counted within their partition; only one number for each partition is summed up
    in one place. Rows that tie in ``order`` are numbered in any order.
    """
    rows = cut_lineage(df.orderBy(*order)).select(
        "*",
        F.spark_partition_id().alias("__part"),
        F.monotonically_increasing_id().bitwiseAND(F.lit(WITHIN_PARTITION)).alias("__at"),
    )
    sizes = rows.groupBy("__part").agg(F.count(F.lit(1)).alias("n"))
    before = F.sum("n").over(Window.orderBy("__part")) - F.col("n")
    starts = sizes.select("__part", before.alias("__before"))
    return rows.join(F.broadcast(starts), "__part").select(*df.columns, (F.col("__before") + F.col("__at")).alias(name))
