"""Jobs that score current transactions with the stored isolation forest models.

The stored models split on the unscaled per-transaction behaviour features; a null feature counts as
0. Model 1 has 100 trees of 128 rows, model 2 200 trees of 256.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators import features as FE
from ledgerlens.operators import iforest as IF
from ledgerlens.plans.common import out, usable_txns
from ledgerlens.session import cut_lineage
from ledgerlens.sources.model_store import load_model, save_model
from ledgerlens.sources.tables import SOURCE_FIELDS, read_table

FOREST_FEATURES = FE.NUMERIC_FEATURES


def forest_nodes(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "forest_nodes")


def stored_forests(spark: SparkSession, base_dir: str, model_ids: list[int]) -> list[IF.ForestArrays]:
    nodes = IF.load_node_table(forest_nodes(spark, base_dir).where(F.col("model_id").isin(model_ids)))
    feats = IF.model_features(nodes, FOREST_FEATURES)
    return [IF.forest_arrays(nodes, feats, m) for m in model_ids]


def feature_table(spark: SparkSession, base_dir: str) -> DataFrame:
    return FE.engineer_features(usable_txns(spark, base_dir), "txn_id")


def raw_scores(spark: SparkSession, base_dir: str, model_ids: list[int], features: DataFrame | None = None) -> DataFrame:
    """Raw scores of every usable transaction under the given stored models, checkpointed."""
    forests = stored_forests(spark, base_dir, model_ids)
    feats = forests[0].features
    ft = features if features is not None else feature_table(spark, base_dir)
    return cut_lineage(IF.score(spark, ft, "txn_id", feats, forests))


def iforest_score(spark: SparkSession, base_dir: str) -> DataFrame:
    return raw_scores(spark, base_dir, [1, 2]).select("model_id", "txn_id", "mean_path", "raw_score")


def _labelled(spark: SparkSession, base_dir: str, model_id: int, contamination: float) -> DataFrame:
    scored = raw_scores(spark, base_dir, [model_id])
    return IF.label(scored, contamination)


def score_with_saved_forest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scores and labels of model 1 at 1% contamination; the scored table is written."""
    res = _labelled(spark, base_dir, 1, 0.01).select("txn_id", "raw_score", "anomaly_score", "anomaly_label")
    target = out(spark, base_dir, "scored_txns")
    res.write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def iforest_label(spark: SparkSession, base_dir: str, contamination: float = 0.02) -> DataFrame:
    return _labelled(spark, base_dir, 2, contamination).select("txn_id", "anomaly_score", "anomaly_label")


def iforest_grid(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per stored model and contamination: mean anomaly score, rows flagged, three most unusual rows."""
    scored = raw_scores(spark, base_dir, [1, 2])
    forests = {fa.model_id: fa for fa in stored_forests(spark, base_dir, [1, 2])}
    rows = []
    for m in (1, 2):
        s = scored.where(F.col("model_id") == m)
        for c in (0.01, 0.02):
            lab = IF.label(s, c)
            agg = lab.agg(
                F.avg("anomaly_score").alias("mean_score"), F.count_if(F.col("anomaly_label") == -1).alias("num_flagged")
            )
            top = (
                IF.lowest(lab, ["anomaly_score", "txn_id"], 3)
                .groupBy()
                .agg(F.sort_array(F.collect_list(F.struct("rank", "txn_id", "anomaly_score"))).alias("t"))
                .select(F.transform("t", lambda x: F.struct(x["txn_id"].alias("txn_id"), x["anomaly_score"].alias("anomaly_score"))).alias("top_anomalies_preview"))
            )
            rows.append(
                agg.crossJoin(top).select(
                    F.lit(m).cast("long").alias("model_id"),
                    F.lit(forests[m].n_trees).cast("int").alias("n_trees"),
                    F.lit(forests[m].psi).cast("int").alias("max_samples"),
                    F.lit(c).cast("double").alias("contamination"),
                    "mean_score",
                    "num_flagged",
                    "top_anomalies_preview",
                )
            )
    result = rows[0]
    for r in rows[1:]:
        result = result.unionByName(r)
    return result


def approx_iforest_threshold(spark: SparkSession, base_dir: str, contamination: float = 0.01,
                             accuracy: int = 10_000) -> DataFrame:
    """Labels of model 1 from an approximate contamination quantile (rank error at most n/accuracy)."""
    scored = raw_scores(spark, base_dir, [1])
    t = scored.agg(F.percentile_approx("raw_score", contamination, accuracy).alias("t")).collect()[0]["t"]
    return scored.select(
        "txn_id",
        "raw_score",
        F.lit(t).cast("double").alias("threshold"),
        F.when(F.col("raw_score") < F.lit(t), -1).otherwise(1).cast("int").alias("anomaly_label"),
    )


def _with_source(spark: SparkSession, base_dir: str, scored: DataFrame) -> DataFrame:
    src = usable_txns(spark, base_dir).select("txn_id", *SOURCE_FIELDS)
    return scored.join(src, "txn_id", "inner")


def filter_anomalies(spark: SparkSession, base_dir: str) -> DataFrame:
    lab = _labelled(spark, base_dir, 1, 0.01).where(F.col("anomaly_label") == -1)
    return _with_source(spark, base_dir, lab).select("txn_id", *SOURCE_FIELDS, "anomaly_score")


def top_anomalies(spark: SparkSession, base_dir: str, k: int = 50, scope: str = "all") -> DataFrame:
    """The ``k`` lowest anomaly scores (ties by smaller id) among all rows or only flagged ones."""
    lab = _labelled(spark, base_dir, 1, 0.01)
    if scope == "flagged":
        lab = lab.where(F.col("anomaly_label") == -1)
    top = IF.lowest(lab, ["anomaly_score", "txn_id"], k)
    return _with_source(spark, base_dir, top).select(
        F.col("rank").cast("int").alias("rank"), "txn_id", *SOURCE_FIELDS, "anomaly_score", "anomaly_label"
    )


def save_load_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store model 1 with its feature list and settings, reload it and check it scores identically."""
    nodes = forest_nodes(spark, base_dir).where(F.col("model_id") == 1)
    fa = stored_forests(spark, base_dir, [1])[0]
    path = out(spark, base_dir, "model_store", "model_1")
    settings = {"n_trees": fa.n_trees, "max_samples": fa.psi, "contamination": 0.01}
    save_model(spark, path, nodes, fa.features, settings)
    reloaded, meta = load_model(spark, path)
    re_pd = IF.load_node_table(reloaded)
    re_fa = IF.forest_arrays(re_pd, meta["features"], 1)
    ft = cut_lineage(feature_table(spark, base_dir))
    a = IF.score(spark, ft, "txn_id", fa.features, [fa])
    b = IF.score(spark, ft, "txn_id", meta["features"], [re_fa])
    diff = a.alias("a").join(b.alias("b"), "txn_id", "full_outer").where(
        ~F.col("a.raw_score").eqNullSafe(F.col("b.raw_score"))
    )
    if diff.limit(1).count():
        raise AssertionError("reloaded model scores differently")
    return reloaded.select(*[f.name for f in IF.NODE_SCHEMA.fields])
