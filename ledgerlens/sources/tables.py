"""Reading the input tables by name from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TXN_COLUMNS = ["txn_id", "timestamp", "user_id", "txn_type", "txn_amount", "location", "device", "received_at"]
SOURCE_FIELDS = ["timestamp", "user_id", "txn_type", "txn_amount", "location", "device"]


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """One table, stored as ``<base_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")
