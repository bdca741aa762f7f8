"""Removing passages of lines that stand elsewhere already.

Every three consecutive lines form a window, and windows overlap. A text of fewer lines that are not blank is also
one window as a whole. The first place of a window in the whole table stays; the lines that its later places cover go.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.session import cut_lineage

WIDTH = 3


def _lines(text: str) -> F.Column:
    return F.split(F.coalesce(F.col(text), F.lit("")), "\n", -1)


def repeated_lines(df: DataFrame, key: str = "doc_id", text: str = "text", width: int = WIDTH) -> DataFrame:
    """Runs of lines to remove: ``key``, ``version`` (a hash of the text), and an array ``runs`` of first line and end.

    Places are ordered by key, then version, then line. Windows of blank lines only are left alone. A text with
    fewer filled lines than ``width`` is held against other such texts by those lines. Repeated rows (same key and
    text) count as one document.
    """
    at = F.when(F.size("lines") >= width, F.sequence(F.lit(0), F.size("lines") - width)).otherwise(F.array().cast("array<int>"))
    here = lambda i: [F.get("lines", i + k) for k in range(width)]
    window = lambda i: F.struct(i.alias("line"), (i + width).alias("end"), F.xxhash64(*here(i)).alias("a"), F.xxhash64(F.lit(1), *here(i)).alias("b"), (F.length(F.trim(F.concat(*here(i)))) > 0).alias("filled"))
    filled = F.filter("lines", lambda x: F.length(F.trim(x)) > 0)
    whole = F.struct(F.lit(0).alias("line"), F.size("lines").alias("end"), F.xxhash64("filled").alias("a"), F.xxhash64(F.lit(1), "filled").alias("b"), F.size("filled").between(1, width - 1).alias("filled"))
    windows = (
        df.select(F.col(key).alias("key"), F.xxhash64(text).alias("version"), _lines(text).alias("lines"))
        .withColumn("filled", filled)
        .select("key", "version", F.explode(F.concat(F.transform(at, window), F.array(whole))).alias("w"))
        .where("w.filled")
        .select("w.a", "w.b", F.struct("key", "version", "w.line", "w.end").alias("place"))
    )
    firsts = cut_lineage(windows.groupBy("a", "b").agg(F.min("place").alias("first"), F.max("place").alias("last")).where("first < last").select("a", "b", "first"))
    later = windows.join(firsts, ["a", "b"]).where("place > first").select("place.*").distinct()
    order = Window.partitionBy("key", "version").orderBy("line", "end")
    reached = F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    apart = later.withColumn("apart", F.coalesce(F.col("line") > reached, F.lit(True)).cast("int"))
    run = F.sum("apart").over(order.rowsBetween(Window.unboundedPreceding, 0))
    covered = apart.withColumn("run", run).groupBy("key", "version", "run").agg(F.min("line").alias("first"), F.max("end").alias("end"))
    return covered.groupBy("key", "version").agg(F.sort_array(F.collect_list(F.struct("first", "end"))).alias("runs"))


def drop_repeated_lines(df: DataFrame, key: str = "doc_id", text: str = "text", width: int = WIDTH, removed: str | None = None, length: str | None = None) -> DataFrame:
    """``df`` with the repeated lines taken out of ``text``; other columns, and all rows, stay.

    With ``removed``, a column of that name counts the lines taken. ``length`` names a column that holds the
    text's length and follows it where lines are taken. A text that loses every line becomes
    empty; a null text stays null.
    """
    runs = repeated_lines(df, key, text, width).select(F.col("key").alias("__key"), F.col("version").alias("__version"), F.col("runs").alias("__runs"))
    joined = df.withColumn("__text", F.xxhash64(text)).join(runs, F.col(key).eqNullSafe(F.col("__key")) & (F.col("__text") == F.col("__version")), "left")
    lines = _lines(text)
    starts = F.concat(F.array(F.lit(0)), F.transform("__runs", lambda r: r["end"]))
    ends = F.concat(F.transform("__runs", lambda r: r["first"]), F.array(F.size("__lines")))
    kept = F.flatten(F.transform(F.arrays_zip(starts.alias("a"), ends.alias("b")), lambda s: F.slice("__lines", s["a"] + 1, s["b"] - s["a"])))
    shorter = F.when(F.col("__runs").isNull(), F.col(text)).otherwise(F.array_join(kept, "\n"))
    count = F.coalesce(F.aggregate("__runs", F.lit(0), lambda n, r: n + r["end"] - r["first"]), F.lit(0))
    changed = {text: shorter}
    if length:
        changed[length] = F.when(F.col("__runs").isNull(), F.col(length)).otherwise(F.length(shorter)).cast(dict(df.dtypes)[length])
    columns = [changed.get(c, F.col(f"`{c}`")).alias(c) for c in df.columns if c != removed]
    return joined.withColumn("__lines", F.when(F.col("__runs").isNotNull(), lines)).select(*columns, *([count.alias(removed)] if removed else []))
