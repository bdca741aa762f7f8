"""Reviewing the stored forest's verdicts: by user, by value and by day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators import explain as EX
from ledgerlens.plans import explain as EXP
from ledgerlens.plans import stored_forest as SF
from ledgerlens.plans.common import out

RATE_DIMENSIONS = ["txn_type", "location", "device", "is_weekend", "geo_device_mismatch"]


def _judged(run: EXP.StoredRun) -> DataFrame:
    """Every usable transaction with its features, score and label."""
    return run.features.join(run.labelled, "txn_id")


def _flagged() -> F.Column:
    return F.count_if(F.col("anomaly_label") == -1)


def by_user(judged: DataFrame, top: DataFrame, features: list[str]) -> DataFrame:
    """Users with flagged rows, how many, and how often each of ``top``'s features is among their reasons."""
    users = judged.groupBy("user_id").agg(F.count(F.lit(1)).alias("n_txns"), _flagged().alias("n_flagged")).where("n_flagged > 0")
    named = top.join(judged.where("anomaly_label = -1").select("txn_id", "user_id"), "txn_id")
    counts = named.groupBy("user_id", "feature").agg(F.count(F.lit(1)).alias("n"))
    place = F.array_position(F.array(*[F.lit(f) for f in features]), F.col("feature"))
    ranked = F.sort_array(F.collect_list(F.struct((-F.col("n")).alias("order"), place.alias("place"), "feature", "n")))
    reasons = counts.groupBy("user_id").agg(F.transform(ranked, lambda r: F.struct(r["feature"].alias("feature"), r["n"].alias("n"))).alias("reasons"))
    return users.join(reasons, "user_id").select(
        "user_id", "n_txns", "n_flagged", (F.col("n_flagged") / F.col("n_txns")).alias("flagged_share"), "reasons"
    )


def report_by_user(spark: SparkSession, base_dir: str, top_n: int = 3) -> DataFrame:
    """Write the case review list: users with flagged transactions and their most common reasons."""
    run = EXP.StoredRun(spark, base_dir)
    top = EX.top_contributions(run.attributions(run.flagged_ids()), "txn_id", {}, top_n)
    target = out(spark, base_dir, "report_by_user")
    by_user(_judged(run), top, SF.FOREST_FEATURES).write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def rates(judged: DataFrame) -> DataFrame:
    """Per dimension and value, the share of rows flagged and its ratio to the overall share."""
    pairs = F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(d).cast("string").alias("value")) for d in RATE_DIMENSIONS])
    counts = judged.select("anomaly_label", F.inline(pairs)).groupBy("dimension", "value").agg(
        F.count(F.lit(1)).alias("n_txns"), _flagged().alias("n_flagged")
    )
    overall = judged.agg((_flagged() / F.count(F.lit(1))).alias("overall"))
    share = F.col("n_flagged") / F.col("n_txns")
    return counts.crossJoin(overall).select(
        "dimension", "value", "n_txns", "n_flagged", share.alias("flagged_share"),
        F.when(F.col("overall") > 0, share / F.col("overall")).alias("lift"),
    )


def flag_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    return rates(_judged(EXP.StoredRun(spark, base_dir)))


def drift(judged: DataFrame) -> DataFrame:
    """Per calendar day, rows, their mean raw score and the share flagged."""
    days = judged.groupBy(F.to_date("timestamp").alias("day")).agg(
        F.count(F.lit(1)).alias("n_txns"), F.avg("raw_score").alias("mean_raw_score"), _flagged().alias("n_flagged")
    )
    return days.withColumn("flagged_share", F.col("n_flagged") / F.col("n_txns"))


def scoring_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    return drift(_judged(EXP.StoredRun(spark, base_dir)))
