"""Current transactions: merging deliveries, missing categories and usability checks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.sources.current_table import latest_per_key

MISSING = "No data"
TXN_FIELDS = ["txn_id", "timestamp", "user_id", "txn_type", "txn_amount", "location", "device", "received_at"]


def nan_to_null(c: str) -> F.Column:
    return F.when(F.isnan(F.col(c)), F.lit(None).cast("double")).otherwise(F.col(c)).alias(c)


def upsert_txns(feed: DataFrame) -> DataFrame:
    """Current state of the feed: per ``txn_id`` the delivery with the greatest ``received_at``.

    Values stay as delivered except a NaN amount, which becomes null. Copies collapse to one row.
    """
    cleaned = feed.select(*[nan_to_null(c) if c == "txn_amount" else F.col(c) for c in TXN_FIELDS])
    return latest_per_key(cleaned, "txn_id", "received_at")


def missing_category(c: str, sentinel: str = MISSING) -> F.Column:
    """Null or the literal ``None`` becomes the sentinel category; every other value is kept."""
    col = F.col(c)
    return F.when(col.isNull() | (col == F.lit("None")), F.lit(sentinel)).otherwise(col).alias(c)


def fill_missing(df: DataFrame, columns=("location", "device"), sentinel: str = MISSING) -> DataFrame:
    return df.select(*[missing_category(c, sentinel) if c in columns else F.col(c) for c in df.columns])


def txn_status() -> F.Column:
    no_user = F.col("user_id").isNull()
    no_time = F.col("timestamp").isNull()
    return (
        F.when(no_user & no_time, "no_user_no_time")
        .when(no_user, "no_user")
        .when(no_time, "no_time")
        .otherwise("ok")
    )


def validate_txns(current: DataFrame) -> DataFrame:
    """Current transactions with a ``status`` column; only ``ok`` rows are usable for features."""
    return current.withColumn("status", txn_status())


def usable(current: DataFrame) -> DataFrame:
    """Rows with both a user and a time, after missing categories are filled."""
    return fill_missing(current).where(F.col("user_id").isNotNull() & F.col("timestamp").isNotNull())


def status_counts(validated: DataFrame) -> DataFrame:
    return validated.groupBy("status").agg(F.count(F.lit(1)).alias("n"))
