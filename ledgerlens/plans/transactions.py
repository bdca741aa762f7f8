"""Jobs over the structured transaction feed: current state, checks and behaviour features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators import features as FE
from ledgerlens.operators import txns as T
from ledgerlens.plans.common import current_txns, feed, filled_txns, log, out, usable_txns
from ledgerlens.sources.current_table import CurrentStateTable


def upsert_txns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Merge the feed into the stored current-state table and return that table.

    A later delivery replaces the stored row, an older one never does, and rerunning on the same feed
    leaves the table unchanged.
    """
    cleaned = feed(spark, base_dir).select(
        *[T.nan_to_null(c) if c == "txn_amount" else F.col(c) for c in T.TXN_FIELDS]
    )
    table = CurrentStateTable(spark, out(spark, base_dir, "current_txns"), "txn_id", "received_at")
    table.merge(cleaned)
    return table.read().select(*T.TXN_FIELDS)


def fill_missing(spark: SparkSession, base_dir: str) -> DataFrame:
    return filled_txns(spark, base_dir)


def validate_txns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Status of every current transaction; rows without user or time go to a quarantine table."""
    validated = T.validate_txns(T.fill_missing(current_txns(spark, base_dir))).persist()
    validated.where(F.col("status") != "ok").write.mode("overwrite").parquet(out(spark, base_dir, "quarantine_txns"))
    counts = T.status_counts(validated)
    counts.write.mode("overwrite").parquet(out(spark, base_dir, "txn_status_counts"))
    for row in spark.read.parquet(out(spark, base_dir, "txn_status_counts")).collect():
        log.info("transactions with status %s: %d", row["status"], row["n"])
    return validated.select("txn_id", "status")


def engineer_features_txns(spark: SparkSession, base_dir: str) -> DataFrame:
    return FE.engineer_features(usable_txns(spark, base_dir), "txn_id")


def cyclic_hour(spark: SparkSession, base_dir: str) -> DataFrame:
    return FE.cyclic_hour(usable_txns(spark, base_dir)).select("txn_id", "hour_of_day_sin", "hour_of_day_cos")


def calendar_flags(spark: SparkSession, base_dir: str) -> DataFrame:
    return FE.calendar_flags(usable_txns(spark, base_dir)).select("txn_id", "day_of_week", "is_weekend", "is_night")


def user_amount_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    return FE.user_amount_stats(usable_txns(spark, base_dir))


def user_type_entropy(spark: SparkSession, base_dir: str) -> DataFrame:
    return FE.user_type_entropy(usable_txns(spark, base_dir))


def user_distinct_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return FE.user_distinct_counts(usable_txns(spark, base_dir))


def most_common_location(spark: SparkSession, base_dir: str) -> DataFrame:
    return FE.most_common_location(usable_txns(spark, base_dir))


def _sequence(spark: SparkSession, base_dir: str, count_24h: bool) -> DataFrame:
    return FE.sequence_features(usable_txns(spark, base_dir), "txn_id", count_24h=count_24h)


def location_change_freq(spark: SparkSession, base_dir: str) -> DataFrame:
    return FE.location_change_freq(_sequence(spark, base_dir, False))


def time_since_last_txn(spark: SparkSession, base_dir: str) -> DataFrame:
    return _sequence(spark, base_dir, False).select("txn_id", "time_since_last_txn")


def txn_count_24hr(spark: SparkSession, base_dir: str) -> DataFrame:
    return _sequence(spark, base_dir, True).select("txn_id", "txn_count_24hr")


def is_new_location(spark: SparkSession, base_dir: str) -> DataFrame:
    return _sequence(spark, base_dir, False).select("txn_id", "is_new_location")


def geo_device_mismatch(spark: SparkSession, base_dir: str) -> DataFrame:
    return _sequence(spark, base_dir, False).select("txn_id", "geo_device_mismatch")


def user_timeline(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each user's history numbered from 1, sorted by user, time and id."""
    seq = _sequence(spark, base_dir, False)
    return seq.select("user_id", "seq", "txn_id", "timestamp").orderBy("user_id", "timestamp", "txn_id")


def _with_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    u = usable_txns(spark, base_dir)
    return u.join(FE.user_amount_stats(u), "user_id", "inner")


def amount_zscore(spark: SparkSession, base_dir: str) -> DataFrame:
    d = _with_stats(spark, base_dir)
    sd = F.col("std_user_transaction_amount")
    z = F.when(sd.isNull() | (sd == 0), F.lit(None).cast("double")).otherwise(
        (F.col("txn_amount") - F.col("avg_user_transaction_amount")) / sd
    )
    return d.select("txn_id", z.alias("amount_zscore"))


def amount_to_avg_ratio(spark: SparkSession, base_dir: str) -> DataFrame:
    d = _with_stats(spark, base_dir)
    avg = F.col("avg_user_transaction_amount")
    r = F.when(avg.isNull() | (avg == 0), F.lit(None).cast("double")).otherwise(F.col("txn_amount") / avg)
    return d.select("txn_id", r.alias("amount_to_avg_ratio"))


def attach_user_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    u = usable_txns(spark, base_dir)
    return u.select("txn_id", "user_id").join(FE.user_profile(u), "user_id", "inner").select(
        "txn_id",
        "user_id",
        "avg_user_transaction_amount",
        "std_user_transaction_amount",
        "user_max_transaction_amount",
        "transaction_type_entropy",
    )


def select_features(spark: SparkSession, base_dir: str) -> DataFrame:
    return FE.select_features(engineer_features_txns(spark, base_dir), "txn_id")
