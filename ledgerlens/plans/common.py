"""Shared building blocks of the query plans: reading inputs and naming output locations."""

from __future__ import annotations

import hashlib
import logging

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.operators import txns as T
from ledgerlens.session import output_path
from ledgerlens.sources.tables import read_table

log = logging.getLogger("ledgerlens")


def dataset_tag(base_dir: str) -> str:
    """Short stable name for an input folder, so outputs of different inputs never mix."""
    return hashlib.sha1(base_dir.rstrip("/").encode("utf-8")).hexdigest()[:12]


def out(spark: SparkSession, base_dir: str, *parts: str) -> str:
    return output_path(spark, dataset_tag(base_dir), *parts)


def feed(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "txns")


def current_txns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current transactions: the latest delivery of every transaction, NaN amounts as null."""
    return T.upsert_txns(feed(spark, base_dir))


def filled_txns(spark: SparkSession, base_dir: str) -> DataFrame:
    return T.fill_missing(current_txns(spark, base_dir))


def usable_txns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current transactions with a user and a time, missing places and devices as ``No data``."""
    return T.usable(current_txns(spark, base_dir))
