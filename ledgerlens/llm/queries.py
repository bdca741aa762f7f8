"""Jobs over a folder of tables: each reads ``documents``, ``pages``, ``embeddings`` or ``labels`` from it."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm import bpe, language, lines, merkle, mixing, near, quality, rules, substrings, topk, warc
from ledgerlens.session import scratch_path
from ledgerlens.sources.tables import read_table

RANKS = "byte_bpe_multi_50k.tiktoken"


def held_out(folds: int, fold: int) -> F.Column:
    """Whether a document belongs to the fold that is kept from learning."""
    return F.crc32(F.col("doc_id").cast("string")) % folds == fold


def token_round_trip(spark: SparkSession, base_dir: str, ranks_path: str | None = None) -> DataFrame:
    """Token count and digests of every document's tokens and of the text decoded from them."""
    path = ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], RANKS)
    tokens = bpe.encode(read_table(spark, base_dir, "documents").select("doc_id", "text"), path).drop("text")
    return bpe.decode(tokens, path).select(
        "doc_id", bpe.count_tokens().alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256")
    )


def quality_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality of every document under a ranking learned from the labels outside the held-out fold."""
    documents = read_table(spark, base_dir, "documents").select("doc_id", "text")
    ranking = quality.fit(documents, read_table(spark, base_dir, "labels").where(~held_out(5, 0)))
    return quality.score(documents, ranking).select(
        "doc_id", held_out(5, 0).alias("held_out"), "score", (F.col("score") >= quality.ACCEPT).cast("int").alias("predicted")
    )


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Main language of every document, with the spans of each language in it."""
    documents = read_table(spark, base_dir, "documents").select("doc_id", "text", "lang")
    model = language.learn(documents.where(~held_out(4, 2)))
    return language.identify(documents.drop("lang"), model).select("doc_id", held_out(4, 2).alias("held_out"), "lang_pred", "score", "spans")


def source_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words the mix takes of every document, with its source's size and target."""
    return mixing.mix(read_table(spark, base_dir, "documents")).select("doc_id", "size", "source_size", "target", "taken", "source", "copies", "finish")


def documents_without_repeated_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document without the passages of three and more lines that stand elsewhere before."""
    return lines.drop_repeated_lines(read_table(spark, base_dir, "documents").select("doc_id", "text"), removed="lines_removed")


def fingerprints(spark: SparkSession, base_dir: str) -> DataFrame:
    """Merkle fingerprints of every document and of an edit of it, and how near it is to that and to the next one."""
    return merkle.compare_with_next(read_table(spark, base_dir, "documents"))


def archived_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write all pages to a new archive in shared storage, and read back what it holds of each."""
    path = scratch_path(spark, "warc")
    warc.write_archive(read_table(spark, base_dir, "pages"), path)
    return warc.read_pages(spark, path)


def nearest_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five best matches of every fiftieth vector among all others."""
    vectors = read_table(spark, base_dir, "embeddings")
    return topk.best_matches(vectors, vectors.where(F.col("vec_id") % 50 == 0))


def near_duplicate_classes(spark: SparkSession, base_dir: str) -> DataFrame:
    """The class of near copies that every document belongs to, named by its smallest document."""
    return near.classes(read_table(spark, base_dir, "documents"))


def texts_without_repeats(spark: SparkSession, base_dir: str) -> DataFrame:
    """What stays of every document when strings of 200 bytes that stand more than once are taken out."""
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return substrings.remove_repeats(read_table(spark, base_dir, "documents")).select(
        "doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256")
    )


def rule_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts of every document, and whether the fixed rules and those learned outside the held-out fold keep it."""
    documents = read_table(spark, base_dir, "documents").select("doc_id", "text")
    learned = rules.fit(documents, read_table(spark, base_dir, "labels").where(~held_out(5, 0)))
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return rules.measure(documents).select("doc_id", *counts, rules.base_failed().alias("base_failed"), rules.kept(learned).alias("kept"))
