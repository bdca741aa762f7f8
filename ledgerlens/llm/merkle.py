"""Fingerprints of texts as Merkle trees over their sections and paragraphs.

Blank lines part sections and line ends part paragraphs. A paragraph's digest covers its text, a section's
digest those of its paragraphs, and the root those of the sections: equal roots mean equal texts, and only
branches whose digests differ need a look to find an edit. Below the paragraphs, hashes of short pieces tell
how much two texts have in common.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.session import cut_lineage

#: Runs up to a sentence's end, of this many characters at most.
PIECE = r"[^.!?]{1,32}[.!?]*|[.!?]+"
LENGTH_BITS = 16


def _digest(parts: Column) -> Column:
    return F.sha2(F.concat_ws(",", parts), 256)


def tree(text: Column) -> Column:
    """The sections of ``text`` as an array of ``digest`` and ``paragraphs`` (digests). Null counts as empty."""
    sections = F.split(F.coalesce(text, F.lit("")), "\n\n", -1)
    paragraphs = F.transform(sections, lambda s: F.transform(F.split(s, "\n", -1), lambda p: F.sha2(p, 256)))
    return F.transform(paragraphs, lambda p: F.struct(_digest(p).alias("digest"), p.alias("paragraphs")))


def root(sections: Column) -> Column:
    """The digest of a whole tree."""
    return _digest(F.transform(sections, lambda s: s["digest"]))


def differing_paragraphs(one: Column, other: Column) -> Column:
    """Places (``section`` and ``paragraph`` from 0) in the first tree that the second has not at the same place."""
    within = lambda s, i: F.filter(
        F.transform(s["paragraphs"], lambda p, j: F.when(~p.eqNullSafe(F.get(F.get(other, i)["paragraphs"], j)), F.struct(i.alias("section"), j.alias("paragraph")))),
        lambda place: place.isNotNull(),
    )
    none = F.array().cast("array<struct<section: int, paragraph: int>>")
    return F.flatten(F.transform(one, lambda s, i: F.when(s["digest"].eqNullSafe(F.get(other, i)["digest"]), none).otherwise(within(s, i))))


def pieces(text: Column) -> Column:
    """Distinct short pieces of ``text``, each as a hash whose low bits hold its length."""
    most = (1 << LENGTH_BITS) - 1
    code = lambda p: F.shiftleft(F.shiftright(F.xxhash64(p), LENGTH_BITS), LENGTH_BITS).bitwiseOR(F.least(F.length(p), F.lit(most)).cast("long"))
    return F.array_distinct(F.transform(F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(PIECE), F.lit(0)), code))


def _characters(found: Column) -> Column:
    return F.aggregate(found, F.lit(0).cast("long"), lambda n, p: n + p.bitwiseAND(F.lit((1 << LENGTH_BITS) - 1)))


def likeness(one: Column, other: Column) -> Column:
    """Share of the characters of two sets of pieces that stand in shared ones, from 0 to 1; 1 if both are empty."""
    total = _characters(one) + _characters(other)
    return F.when(total == 0, 1.0).otherwise(2.0 * _characters(F.array_intersect(one, other)) / total)


def successors(df: DataFrame, key: str) -> DataFrame:
    """Each key with the next smaller one as ``next``; the smallest is followed by the largest.

    Keys are dealt out by range, so neighbours meet in one partition; only the edges are looked up.
    """
    ranged = cut_lineage(df.select(F.col(key).alias("key")).repartitionByRange(F.col("key").desc()).withColumn("part", F.spark_partition_id()))
    edges = ranged.groupBy("part").agg(F.max("key").alias("largest"))
    by_part = Window.orderBy("part")
    edges = edges.select("part", F.coalesce(F.lead("largest").over(by_part), F.max("largest").over(Window.partitionBy())).alias("edge"))
    following = F.lead("key").over(Window.partitionBy("part").orderBy(F.col("key").desc()))
    return ranged.withColumn("following", following).join(edges, "part").select(F.col("key").alias(key), F.coalesce("following", "edge").alias("next"))


def compare_with_next(df: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Fingerprint every text, the next text, and the text with its last third taken from the next one's start.

    Keys are unique and not null. ``first_edit`` is the first paragraph that the edit changes, null if none.
    """
    texts = df.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    links = successors(df, key).select(F.col(key).alias("to"), F.col("next").alias("key"))
    sizes = df.select(F.col(key).alias("to"), F.floor(F.length(F.coalesce(F.col(text), F.lit(""))) / 3).cast("int").alias("cut"))
    wanted = links.join(sizes, "to")
    lent = texts.join(wanted, "key").select(F.col("to").alias("key"), "cut", F.left("text", F.col("cut")).alias("start"), pieces(F.col("text")).alias("next_pieces"))
    edited = F.concat(F.left("text", F.length("text") - F.col("cut")), F.col("start"))
    both = texts.join(lent, "key").withColumn("edited", edited)
    trees = both.select(
        "key",
        F.length("text").cast("long").alias("n_chars"),
        F.sha2("edited", 256).alias("edited_sha256"),
        tree(F.col("text")).alias("tree"),
        tree(F.col("edited")).alias("edited_tree"),
        pieces(F.col("text")).alias("own"),
        pieces(F.col("edited")).alias("edited_pieces"),
        "next_pieces",
    )
    return trees.select(
        F.col("key").alias(key),
        "n_chars",
        "edited_sha256",
        root(F.col("tree")).alias("fingerprint"),
        root(F.col("edited_tree")).alias("edited_fingerprint"),
        likeness(F.col("own"), F.col("edited_pieces")).alias("near_edited"),
        likeness(F.col("own"), F.col("next_pieces")).alias("near_next"),
        F.get(differing_paragraphs(F.col("tree"), F.col("edited_tree")), F.lit(0)).alias("first_edit"),
    )
