"""Mixing sources to target weights by weighted fair queueing.

Every document waits in its source's queue, in a shuffled order. Its virtual finish time is the number of
words of its source up to and including it, divided by the source's weight. Serving documents by that time
gives each source its weight's share at every moment, so the mix is all that finishes before the moment at
which the budget is spent. That moment follows from the sources' sizes alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.session import cut_lineage

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = [5, 2, 1]
MOST_REPEATS = 3
#: Documents in one stretch of a queue, about. Stretches are summed alone and joined by their totals.
STRETCH = 1_000
FEW_SOURCES = 50_000


def source_targets(sizes: DataFrame, weights: list[int] = WEIGHTS, repeats: int = MOST_REPEATS) -> DataFrame:
    """Add ``weight`` and ``target`` to a table of ``source`` and ``source_size`` with one row per source.

    Weights go round the sources by name, null last. Targets share the sum of all sizes by weight. None
    exceeds ``repeats`` times its source; what it can't take goes to the others by weight.
    """
    named = Window.orderBy(F.col("source").isNull(), F.col("source").cast("binary"))
    place = (F.row_number().over(named) - 1) % len(weights)
    most = F.lit(repeats) * F.col("source_size")
    fill = Window.orderBy(F.col("most") / F.col("weight"), "weight", F.col("source").isNull(), "source")
    everyone = Window.partitionBy()
    over = (
        sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (place + 1).cast("int")))
        .withColumn("most", most.cast("double"))
        .withColumn("total", F.sum("source_size").over(everyone))
        .withColumn("full", F.coalesce(F.sum("most").over(fill.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)))
        .withColumn("level", (F.col("total") - F.col("full")) / F.sum("weight").over(fill.rowsBetween(0, Window.unboundedFollowing)))
    )
    fits = F.col("level") * F.col("weight") <= F.col("most")
    return over.withColumn("moment", F.max(F.when(fits, F.col("level"))).over(everyone)).select(
        "source", "source_size", "weight", F.least("most", F.col("moment") * F.col("weight")).alias("target")
    )


def mix(df: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source", weights: list[int] = WEIGHTS, repeats: int = MOST_REPEATS, seed: int = 11) -> DataFrame:
    """``key``, ``source``, ``size``, ``source_size``, ``target``, ``copies``, ``taken``, ``finish`` and ``lap`` of every row.

    ``finish`` is the virtual time at which a row has been served, and ``lap`` the time until its next copy. The mix ends when
    the budget is spent; of a row that is being served then, only the words until then are taken, so the ``taken`` words of a source
    are its target, rounded. ``copies`` (0 to ``repeats``) counts the last one even if it is cut. The order depends on ``seed``, the
    key and the text; equal rows follow each other. Null and empty texts have size 0 and are never taken.
    """
    rows = df.select(
        F.col(key).alias("key"),
        F.col(source).alias("source"),
        F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        F.xxhash64(F.lit(seed), key, text).alias("turn"),
    )
    return _served(cut_lineage(rows), weights, repeats).withColumnRenamed("key", key)


def _small(sources: DataFrame) -> DataFrame:
    """Sent whole to every task while there are few, so that a large source's queue needn't be moved to be joined."""
    return F.broadcast(sources) if sources.count() <= FEW_SOURCES else sources


def _served(rows: DataFrame, weights: list[int], repeats: int) -> DataFrame:
    name = F.struct(F.col("source").isNull().alias("none"), F.coalesce("source", F.lit("")).alias("name"))
    totals = rows.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("n"))
    targets = source_targets(totals.select("source", "source_size"), weights, repeats)
    stretches = F.greatest(F.lit(1), F.ceil(F.col("n") / STRETCH))
    sources = cut_lineage(targets.join(totals.select(F.col("source").alias("s"), "n"), F.col("source").eqNullSafe(F.col("s"))).select(
        name.alias("name"), "source_size", "weight", "target", stretches.alias("stretches")
    ))
    queued = rows.withColumn("name", name).join(_small(sources), "name").withColumn("stretch", F.floor((F.col("turn") / F.lit(2.0**64) + 0.5) * F.col("stretches")))
    before = Window.partitionBy("name").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    starts = cut_lineage(queued.groupBy("name", "stretch").agg(F.sum("size").alias("words"))).select(
        "name", "stretch", F.coalesce(F.sum("words").over(before), F.lit(0)).alias("start")
    )
    own = Window.partitionBy("name", "stretch").orderBy("turn", "key", "size").rowsBetween(Window.unboundedPreceding, 0)
    end = F.col("start") + F.col("upto")
    served = [F.least("size", F.greatest(F.lit(0), F.round("target").cast("long") - end + F.col("size") - F.col("source_size") * k)) for k in range(repeats)]
    return (
        queued.withColumn("upto", F.sum("size").over(own))
        .join(starts, ["name", "stretch"])
        .withColumn("copies", sum((words > 0).cast("int") for words in served))
        .select(
            "key", "source", "size", "source_size", "target", "copies", sum(served).alias("taken"),
            (end / F.col("weight")).alias("finish"), (F.col("source_size") / F.col("weight")).alias("lap"),
        )
    )


def first_words(text: Column, n: Column) -> Column:
    """``text`` up to the end of its ``n``-th word."""
    words = F.regexp_extract_all(text, F.lit(rf"[\x20\x09-\x0D]*+{WORD}+"), F.lit(0))
    return F.array_join(F.slice(words, F.lit(1), n.cast("int")), "")


def mixed_documents(df: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source", length: str | None = None, **options) -> DataFrame:
    """The rows of the mix in the order in which they are served, each as often as it is taken.

    Other columns are unchanged, but ``length`` names one that holds the text's length and follows it where the end of the mix
    cuts a text.
    """
    taken = mix(df, key, text, source, **options).where("copies > 0")
    turn = taken.groupBy(F.col(key).alias("__key")).agg(F.max(F.struct("copies", "taken", "size", "finish", "lap")).alias("__turn"))
    copies, size = F.col("__turn.copies"), F.col("__turn.size")
    rows = df.join(turn, F.col(key).eqNullSafe(F.col("__key"))).withColumn("__copy", F.explode(F.sequence(F.lit(1), copies)))
    left = F.col("__turn.taken") - size * (F.col("__copy") - 1)
    changed = {text: F.when(left < size, first_words(F.col(text), left)).otherwise(F.col(text))}
    if length:
        changed[length] = F.when(left < size, F.length(changed[text])).otherwise(F.col(length)).cast(dict(df.dtypes)[length])
    served = (F.col("__turn.finish") + F.col("__turn.lap") * (F.col("__copy") - 1)).alias("__served")
    return rows.select(served, *[changed.get(c, F.col(f"`{c}`")).alias(c) for c in df.columns]).orderBy("__served", key).drop("__served")
