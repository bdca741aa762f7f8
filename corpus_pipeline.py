"""Preparing a corpus: good documents, without repeated passages or near copies, mixed and turned into tokens.

``run`` applies the stages to the ``documents`` table of a folder. Each stage's result is written to shared
storage and read again as the next one's input. Rerunning a stage on the same input gives the same rows.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.llm import bpe, lines, mixing, near, quality
from ledgerlens.llm.queries import RANKS, held_out
from ledgerlens.session import scratch_path
from ledgerlens.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that a ranking learned from ``labels`` rejects."""
    ranking = quality.fit(docs, read_table(spark, sf_dir, "labels").where(~held_out(5, 0)))
    return quality.keep_good(docs, ranking)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take out passages of lines that stand in an earlier document or place."""
    return lines.drop_repeated_lines(docs, length="n_chars")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each class of near copies."""
    return near.keep_one(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take documents of each source up to its target, some of them several times."""
    return mixing.mixed_documents(docs, length="n_chars")


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add the token ids of every document and where each token ends."""
    return bpe.encode(docs, os.path.join(os.environ["TOKENIZER_DIR"], RANKS))


STAGES = [
    ("quality", keep_good),
    ("repeated lines", drop_repeated_lines),
    ("near copies", drop_near_copies),
    ("source mix", mix_sources),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The tokens of the prepared corpus."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
