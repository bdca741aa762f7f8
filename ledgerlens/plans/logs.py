"""Jobs over exported log files: reading, parsing, quarantine and per-file quality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators import features as FE
from ledgerlens.operators import logs as LG
from ledgerlens.plans.common import log, out
from ledgerlens.sources.tables import read_table
from ledgerlens.sources.csv import write_csv


def log_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "log_lines")


def spread_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """The log lines, dealt to all cores for parsing."""
    return LG.spread_for_parsing(log_lines(spark, base_dir))


def read_raw_logs(spark: SparkSession, base_dir: str, skip_lines: int = 2) -> DataFrame:
    return LG.read_raw_logs(log_lines(spark, base_dir), skip_lines)


def drop_junk_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return LG.drop_junk_lines(LG.read_raw_logs(spread_lines(spark, base_dir)))


def _parsed_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return LG.parse_lines(drop_junk_lines(spark, base_dir))


def parse_delimited(spark: SparkSession, base_dir: str) -> DataFrame:
    return _parsed_lines(spark, base_dir).where("is_strict").select("line_id", *LG.PARSED_FIELDS)


def normalize_timestamps(spark: SparkSession, base_dir: str) -> DataFrame:
    return _parsed_lines(spark, base_dir).where("is_strict").select("line_id", "ts_text", "timestamp")


def _free_form(spark: SparkSession, base_dir: str) -> DataFrame:
    return _parsed_lines(spark, base_dir).where(~F.col("is_strict"))


def extract_timestamp(spark: SparkSession, base_dir: str) -> DataFrame:
    return _free_form(spark, base_dir).select("line_id", "timestamp")


def extract_user(spark: SparkSession, base_dir: str) -> DataFrame:
    return _free_form(spark, base_dir).select("line_id", "user_id")


def extract_txn_type(spark: SparkSession, base_dir: str) -> DataFrame:
    return _free_form(spark, base_dir).select("line_id", "txn_type")


def extract_amount(spark: SparkSession, base_dir: str) -> DataFrame:
    return _free_form(spark, base_dir).select("line_id", "txn_amount")


def extract_location(spark: SparkSession, base_dir: str) -> DataFrame:
    return _free_form(spark, base_dir).select("line_id", "location", "is_partial")


def extract_device(spark: SparkSession, base_dir: str) -> DataFrame:
    return _free_form(spark, base_dir).select("line_id", "device")


def _classified(spark: SparkSession, base_dir: str) -> DataFrame:
    return LG.classify_lines(spread_lines(spark, base_dir))


def parse_logs(spark: SparkSession, base_dir: str) -> DataFrame:
    return LG.parsed_records(_classified(spark, base_dir)).select(
        F.col("row_id").alias("line_id"), "parse_mode", *LG.PARSED_FIELDS
    )


def drop_empty_records(spark: SparkSession, base_dir: str) -> DataFrame:
    return _classified(spark, base_dir).where(F.col("kind") == "empty_record").select("line_id", "line")


def check_headers(spark: SparkSession, base_dir: str) -> None:
    """Fail loudly when a file does not start with the ``raw_log`` header."""
    bad = [r["log_file"] for r in LG.files_without_header(log_lines(spark, base_dir)).limit(20).collect()]
    if bad:
        raise ValueError(f"log files without the raw_log header: {bad}")


def routed_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines of the files that start with the ``raw_log`` header; other files are named in the log and left out."""
    lines = spread_lines(spark, base_dir)
    others = LG.files_without_header(log_lines(spark, base_dir))
    names = [r["log_file"] for r in others.limit(20).collect()]
    if not names:
        return lines
    log.warning("files without the raw_log header are left out: %s", names)
    return lines.join(others, "log_file", "left_anti")


def parse_log_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Parse every record line of the log files and write the parsed table (Parquet and CSV).

    A rerun replaces the outputs. The returned rows are the written table, read back.
    """
    check_headers(spark, base_dir)
    parsed = LG.parsed_records(_classified(spark, base_dir))
    target = out(spark, base_dir, "parsed_logs")
    parsed.write.mode("overwrite").parquet(target)
    written = spark.read.parquet(target)
    write_csv(written, out(spark, base_dir, "parsed_logs_csv"))
    return written


def quarantine_log_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every line that did not become a record, with the reason, written to its own table."""
    q = LG.quarantined_lines(_classified(spark, base_dir))
    target = out(spark, base_dir, "quarantined_log_lines")
    q.write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def parse_quality_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return LG.quality_report(_classified(spark, base_dir))


def incomplete_log_shapes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Line layouts that the parser reads only in part or not at all, and the fields they lose."""
    return LG.incomplete_shapes(_classified(spark, base_dir))


def parsed_usable(spark: SparkSession, base_dir: str) -> DataFrame:
    """Parsed records with a user and a time, as transactions keyed by ``row_id``."""
    parsed = LG.parsed_records(_classified(spark, base_dir))
    return parsed.where(F.col("user_id").isNotNull() & F.col("timestamp").isNotNull())


def engineer_features_logs(spark: SparkSession, base_dir: str) -> DataFrame:
    """The behaviour feature table over parsed log records (``row_id`` is the line id)."""
    return FE.engineer_features(parsed_usable(spark, base_dir), "row_id")
