"""End-to-end jobs: from the transaction feed or exported log files to an explained report.

Each run builds the behaviour features, turns them into the model matrix, fits an isolation forest
(or loads the stored one), labels the most unusual rows and writes one plain-language sentence per
flagged row. The fitted forest is saved with its feature state so it can score new rows the same way.
Fitting problems raise; they are never reported as "no anomalies".
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators import explain as EX
from ledgerlens.operators import features as FE
from ledgerlens.operators import iforest as IF
from ledgerlens.operators import logs as LG
from ledgerlens.operators import matrix as MX
from ledgerlens.operators import prep as PR
from ledgerlens.operators import treeshap as TS
from ledgerlens.operators import txns as T
from ledgerlens.operators.quantiles import exact_percentiles
from ledgerlens.plans import logs as PL
from ledgerlens.plans import stored_forest as SF
from ledgerlens.plans.common import current_txns, log, out
from ledgerlens.session import cut_lineage
from ledgerlens.sources.folder import load_transactions
from ledgerlens.sources.model_store import load_model, save_model
from ledgerlens.sources.tables import SOURCE_FIELDS

REPORT_FIELDS = [*SOURCE_FIELDS, "anomaly_score", "anomaly_label", "explanation"]


def fit_forest(spark: SparkSession, matrix: MX.Matrix, **settings) -> DataFrame:
    """The nodes of a forest grown on a matrix."""
    return IF.fit(spark, matrix.df, matrix.key, matrix.numbers, categories=matrix.categories, dropped=matrix.dropped, **settings)


class Detector:
    """A forest fitted on a matrix, with the matrix rows' scores and labels."""

    def __init__(self, spark: SparkSession, matrix: MX.Matrix, n_trees: int = 100, max_samples: int = 128,
                 seed: int = 42, contamination: float = 0.01, model_id: int = 1):
        self.spark = spark
        self.matrix = matrix
        self.key = matrix.key
        self.nodes = cut_lineage(fit_forest(spark, matrix, n_trees=n_trees, max_samples=max_samples, seed=seed, model_id=model_id))
        self.fa = IF.forest_arrays(IF.load_node_table(self.nodes), matrix.numbers, model_id, matrix.categories)
        self.settings = {"n_trees": n_trees, "max_samples": max_samples, "seed": seed, "contamination": contamination}
        scored = cut_lineage(IF.score(spark, matrix.df, self.key, matrix.numbers, [self.fa]))
        self.labelled = IF.label(scored, contamination)

    def save(self, path: str) -> None:
        save_model(self.spark, path, self.nodes, self.matrix.numbers, self.settings, self.matrix.state, self.matrix.levels())

    def explanations(self, ids: DataFrame, top_n: int = 3) -> DataFrame:
        rows = self.matrix.df.join(ids, self.key, "left_semi")
        top = EX.top_contributions(TS.reasons(self.spark, rows, self.key, self.fa), self.key, {}, top_n)
        return EX.sentences(top, self.key, {})

    def flagged(self) -> DataFrame:
        return self.labelled.where(F.col("anomaly_label") == -1)


def _report(detector: Detector, source: DataFrame, key: str, top_n: int = 3) -> DataFrame:
    flagged = detector.flagged().select(key, "anomaly_score", "anomaly_label")
    sent = detector.explanations(flagged.select(key), top_n)
    return (
        source.select(F.col(key).alias("row_id"), *SOURCE_FIELDS)
        .join(flagged.withColumnRenamed(key, "row_id"), "row_id", "inner")
        .join(sent.withColumnRenamed(key, "row_id"), "row_id", "left")
        .select("row_id", *REPORT_FIELDS)
    )


def _write_report(spark: SparkSession, report: DataFrame, target: str) -> DataFrame:
    report.write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def _set_aside(spark: SparkSession, base_dir: str, rows: DataFrame, name: str) -> None:
    """Write rows without user or time to a quarantine table and log their count per status."""
    bad = T.validate_txns(rows).where(F.col("status") != "ok")
    bad.write.mode("overwrite").parquet(out(spark, base_dir, name))
    for r in T.status_counts(spark.read.parquet(out(spark, base_dir, name))).collect():
        log.info("%s: %d rows set aside with status %s", name, r["n"], r["status"])


def detect_and_explain(spark: SparkSession, usable: DataFrame, key: str, path: str) -> DataFrame:
    """The most unusual percent of some transactions by a forest fitted on them, each with its reasons.

    ``usable`` has user and time in every row. The model with its feature state is written below ``path``, and so is the
    report, which has all its columns even when it is empty.
    """
    features = cut_lineage(FE.engineer_features(usable, key))
    detector = Detector(spark, MX.default_matrix(features, key))
    detector.save(f"{path}/model")
    return _write_report(spark, _report(detector, usable, key), f"{path}/report")


def detect_and_explain_txns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Feed -> current usable transactions -> matrix -> fitted forest -> flagged rows with reasons."""
    filled = cut_lineage(T.fill_missing(current_txns(spark, base_dir)))
    _set_aside(spark, base_dir, filled, "detect_txns_set_aside")
    usable = filled.where(F.col("user_id").isNotNull() & F.col("timestamp").isNotNull())
    return detect_and_explain(spark, usable, "txn_id", out(spark, base_dir, "detect_txns"))


def detect_and_explain_folder(spark: SparkSession, folder: str, path: str) -> DataFrame:
    """Load all log files and structured CSV files of a folder and report their unusual transactions.

    Beside the report, ``path`` gets the loaded rows, those without user or time, and the names of files of neither kind.
    """
    rows = T.fill_missing(load_transactions(spark, folder, f"{path}/loaded"))
    bad = T.validate_txns(rows).where(F.col("status") != "ok")
    bad.write.mode("overwrite").parquet(f"{path}/set_aside")
    log.info("%s: %d rows without user or time", folder, spark.read.parquet(f"{path}/set_aside").count())
    return detect_and_explain(spark, rows.where("user_id is not null and timestamp is not null"), "row_id", path)


def _parsed_usable(spark: SparkSession, base_dir: str, quarantine: str | None = None) -> DataFrame:
    """Records of the log files with a user and a time; other lines go to the table ``quarantine`` if it is named."""
    classified = LG.classify_lines(PL.routed_lines(spark, base_dir))
    if quarantine:
        classified = cut_lineage(classified)
        LG.quarantined_lines(classified).write.mode("overwrite").parquet(out(spark, base_dir, quarantine))
    parsed = LG.parsed_records(classified)
    parsed = parsed if quarantine else cut_lineage(parsed)
    set_aside = parsed.where(F.col("user_id").isNull() | F.col("timestamp").isNull())
    set_aside.write.mode("overwrite").parquet(out(spark, base_dir, "logs_set_aside"))
    log.info("parsed log records without user or time: %d", spark.read.parquet(out(spark, base_dir, "logs_set_aside")).count())
    return parsed.where(F.col("user_id").isNotNull() & F.col("timestamp").isNotNull())


def detect_and_explain_logs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Log files -> parsed records -> matrix -> fitted forest -> flagged records with reasons."""
    return detect_and_explain(spark, _parsed_usable(spark, base_dir), "row_id", out(spark, base_dir, "detect_logs"))


def explain_logs_with_saved_forest(spark: SparkSession, base_dir: str, contamination: float = 0.01) -> DataFrame:
    """Log records scored and explained with stored model 1 (its unscaled behaviour features)."""
    usable = _parsed_usable(spark, base_dir, "saved_forest_quarantine")
    fa = SF.stored_forests(spark, base_dir, [1])[0]
    feats = cut_lineage(FE.engineer_features(usable, "row_id"))
    scored = cut_lineage(IF.score(spark, feats, "row_id", fa.features, [fa]))
    labelled = IF.label(scored, contamination)
    flagged = labelled.where(F.col("anomaly_label") == -1).select("row_id", "anomaly_score", "anomaly_label")
    attr = TS.attributions(spark, feats.join(flagged, "row_id", "left_semi"), "row_id", SF.FOREST_FEATURES, fa,
                           SF.FOREST_FEATURES)
    sent = EX.sentences(EX.top_contributions(attr, "row_id", {}, 3), "row_id", {})
    report = (
        usable.select("row_id", *SOURCE_FIELDS)
        .join(flagged, "row_id", "inner")
        .join(sent, "row_id", "left")
        .select("row_id", *REPORT_FIELDS)
    )
    return _write_report(spark, report, out(spark, base_dir, "saved_forest_logs_report"))


def _current_matrix(spark: SparkSession, base_dir: str) -> MX.Matrix:
    usable = T.usable(current_txns(spark, base_dir))
    feats = cut_lineage(FE.engineer_features(usable, "txn_id"))
    return MX.default_matrix(feats, "txn_id").stored()


def iforest_fit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fit 100 trees of 128 rows (seed 42) on the default matrix; store nodes, names and settings."""
    m = _current_matrix(spark, base_dir)
    path, settings = out(spark, base_dir, "fitted_forest"), {"n_trees": 100, "max_samples": 128, "seed": 42}
    save_model(spark, path, fit_forest(spark, m, **settings, model_id=1), m.numbers, settings, m.state, m.levels())
    return spark.read.parquet(f"{path}/nodes").select(*IF.NODE_SCHEMA.names)


def tune_and_detect(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 2x2x2 grid of trees, rows per tree and contamination, scored from one stored matrix.

    Trees are grown from hash-derived samples, so the first 100 trees of a 200-tree forest are the
    100-tree forest: two fits (one per sample size) serve all eight settings.
    """
    m = _current_matrix(spark, base_dir)
    forests = []
    for psi in (128, 256):
        nodes = IF.load_node_table(fit_forest(spark, m, n_trees=200, max_samples=psi, seed=42))
        for n_trees in (100, 200):
            sub = nodes[nodes["tree_id"] < n_trees]
            fa = IF.forest_arrays(sub, m.numbers, 1, m.categories)
            fa.model_id = n_trees * 1000 + psi
            forests.append((n_trees, psi, fa))
    scored = cut_lineage(IF.score(spark, m.df, "txn_id", m.numbers, [f for _, _, f in forests]))
    rows = []
    for n_trees, psi, fa in forests:
        s = scored.where(F.col("model_id") == fa.model_id)
        for c in (0.01, 0.02):
            lab = IF.label(s, c)
            stats = lab.agg(
                F.avg("anomaly_score").alias("mean_score"), F.count_if(F.col("anomaly_score") < 0).alias("num_flagged")
            )
            top = (
                IF.lowest(lab, ["anomaly_score", "txn_id"], 3)
                .groupBy()
                .agg(F.sort_array(F.collect_list(F.struct("rank", "txn_id", "anomaly_score"))).alias("t"))
                .select(
                    F.transform(
                        "t", lambda x: F.struct(x["txn_id"].alias("row_id"), x["anomaly_score"].alias("anomaly_score"))
                    ).alias("top_anomalies_preview")
                )
            )
            rows.append(
                stats.crossJoin(top).select(
                    F.lit(n_trees).cast("int").alias("n_estimators"),
                    F.lit(psi).cast("int").alias("max_samples"),
                    F.lit(c).cast("double").alias("contamination"),
                    "mean_score",
                    "num_flagged",
                    "top_anomalies_preview",
                )
            )
    grid = rows[0]
    for r in rows[1:]:
        grid = grid.unionByName(r)
    grid.write.mode("overwrite").parquet(out(spark, base_dir, "tuning_grid"))
    det = Detector(spark, m, n_trees=100, max_samples=128, seed=42, contamination=0.01)
    det.flagged().write.mode("overwrite").parquet(out(spark, base_dir, "tuned_flagged"))
    return spark.read.parquet(out(spark, base_dir, "tuning_grid"))


def fresh_top50(spark: SparkSession, txns: DataFrame, key: str = "row_id", k: int = 50) -> DataFrame:
    """The ``k`` most unusual rows of a transaction table by a freshly fitted forest (100 trees of
    128 rows, seed 42, 1% contamination) on its behaviour features and type/place/device indicators."""
    feats = cut_lineage(FE.engineer_features(txns.where(F.col("user_id").isNotNull() & F.col("timestamp").isNotNull()), key))
    numbers = [F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in FE.NUMERIC_FEATURES]
    m = MX.Matrix(feats.select(key, *numbers, *PR.CATEGORICAL), key, FE.NUMERIC_FEATURES, PR.CATEGORICAL, None, {}).stored()
    det = Detector(spark, m)
    top = IF.lowest(det.labelled, ["anomaly_score", key], k)
    return top.join(feats.select(key, "user_id", "timestamp", "txn_amount"), key, "inner").select(
        F.col("rank").cast("int").alias("rank"), key, "user_id", "timestamp", "txn_amount", "anomaly_score", "anomaly_label"
    )


FIRST_NEW = datetime.datetime(2025, 5, 1)


def load_detector(spark: SparkSession, path: str) -> tuple[IF.ForestArrays, dict]:
    """A stored forest over the columns of its matrix, and what was stored with it."""
    nodes, meta = load_model(spark, path)
    return IF.forest_arrays(IF.load_node_table(nodes), meta["features"], 1, meta["prep_state"]["categories"]), meta


def _stored_scores(spark: SparkSession, features: DataFrame, key: str, path: str) -> tuple[DataFrame, dict]:
    """Raw scores of a feature table under the model stored at ``path``, prepared as at its fitting."""
    forest, meta = load_detector(spark, path)
    matrix = MX.apply_state(features, key, meta["prep_state"])
    return IF.score(spark, matrix.df, key, matrix.numbers, [forest]), meta


def score_new_transactions(
    spark: SparkSession, base_dir: str, first_new: datetime.datetime = FIRST_NEW, contamination: float = 0.01
) -> DataFrame:
    """Fit on transactions before ``first_new``, store the model, and score the later ones with the reloaded model.

    The threshold is the past scores' ``contamination`` quantile. It fails if there are no past rows, or if the
    reloaded model gives any of them another score.
    """
    usable = cut_lineage(T.usable(current_txns(spark, base_dir)))
    past = usable.where(F.col("timestamp") < F.lit(first_new).cast("timestamp_ntz"))
    if past.isEmpty():
        raise ValueError(f"no transactions before {first_new} to fit the detector on")
    features = cut_lineage(FE.engineer_features(past, "txn_id"))
    matrix = MX.default_matrix(features, "txn_id")
    detector = Detector(spark, matrix, contamination=contamination)
    (threshold,) = exact_percentiles(detector.labelled, "raw_score", [contamination])
    detector.settings["threshold"] = threshold
    path = out(spark, base_dir, "past_txns_model")
    detector.save(path)
    again, _ = _stored_scores(spark, features, "txn_id", path)
    same = again.select("txn_id", F.col("raw_score").alias("again")).join(detector.labelled, "txn_id", "full")
    if not same.where(~F.col("again").eqNullSafe(F.col("raw_score"))).isEmpty():
        raise AssertionError("the reloaded model scores past transactions differently")
    late = FE.engineer_features(usable, "txn_id").where(F.col("timestamp") >= F.lit(first_new).cast("timestamp_ntz"))
    scored, meta = _stored_scores(spark, late, "txn_id", path)
    score = F.col("raw_score") - F.lit(meta["settings"]["threshold"])
    scored = scored.select("txn_id", score.alias("anomaly_score"), F.when(score < 0, -1).otherwise(1).alias("anomaly_label"))
    return _write_report(spark, scored, out(spark, base_dir, "new_txns_scored"))


def retrain_and_compare(spark: SparkSession, base_dir: str, contamination: float = 0.01) -> DataFrame:
    """Transactions that the stored forest or one refitted on the present feed flags, with both verdicts.

    The new forest is stored as a further model with its threshold, and the number of transactions that both, one or
    neither flag is written beside it.
    """
    features = cut_lineage(SF.feature_table(spark, base_dir))
    forest = SF.stored_forests(spark, base_dir, [1])[0]
    stored = IF.label(cut_lineage(IF.score(spark, features, "txn_id", forest.features, [forest])), contamination)
    numbers = [F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in SF.FOREST_FEATURES]
    detector = Detector(spark, MX.Matrix(features.select("txn_id", *numbers), "txn_id", SF.FOREST_FEATURES, [], None, {}).stored(), model_id=3)
    (detector.settings["threshold"],) = exact_percentiles(detector.labelled, "raw_score", [contamination])
    path = out(spark, base_dir, "retrained")
    save_model(spark, f"{path}/model", detector.nodes, detector.fa.features, detector.settings)
    verdict = lambda rows, name: rows.select("txn_id", F.col("anomaly_score").alias(f"{name}_score"), F.col("anomaly_label").alias(f"{name}_label"))
    both = cut_lineage(verdict(stored, "stored").join(verdict(detector.labelled, "new"), "txn_id"))
    both.groupBy("stored_label", "new_label").agg(F.count(F.lit(1)).alias("n")).write.mode("overwrite").parquet(f"{path}/agreement")
    return both.where("stored_label = -1 or new_label = -1")


COUNTED = {"txn_type": "txn_type_count", "location": "location_count", "device": "device_count"}


def detect_with_count_encoding(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score transactions by their behaviour and by how common their type, place and device are.

    A new town or handset is then a small count and no new feature. The forest, the counts and the flagged share by what
    changed since the user's previous transaction are written.
    """
    features = cut_lineage(FE.engineer_features(T.usable(current_txns(spark, base_dir)), "txn_id"))
    path, rows = out(spark, base_dir, "count_encoding"), features
    for column, name in COUNTED.items():
        features.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias(name)).write.mode("overwrite").parquet(f"{path}/{name}")
        counts = spark.read.parquet(f"{path}/{name}")
        rows = rows.join(PR.few(counts), column, "left").withColumn(name, F.coalesce(name, F.lit(0)))
    by_user = FE.device_changes(rows, "txn_id")
    rows = rows.join(by_user, "txn_id").select(
        "*",
        (F.col("is_new_location") - F.col("geo_device_mismatch")).alias("new_location_only"),
        (F.col("is_new_device") - F.col("geo_device_mismatch")).alias("new_device_only"),
    )
    extra = [*COUNTED.values(), "new_location_only", "new_device_only"]
    numbers = [F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in [*FE.NUMERIC_FEATURES, *extra]]
    rows = cut_lineage(rows)
    detector = Detector(spark, MX.Matrix(rows.select("txn_id", *numbers), "txn_id", [*FE.NUMERIC_FEATURES, *extra], [], None, {}))
    save_model(spark, f"{path}/model", detector.nodes, detector.fa.features, detector.settings)
    result = cut_lineage(rows.select("txn_id", *extra, "geo_device_mismatch").join(detector.labelled.select("txn_id", "anomaly_score", "anomaly_label"), "txn_id"))
    changed = F.when(F.col("geo_device_mismatch") == 1, "both").when(F.col("new_location_only") == 1, "place").when(F.col("new_device_only") == 1, "device").otherwise("neither")
    shares = result.groupBy(changed.alias("changed")).agg(F.count(F.lit(1)).alias("n"), F.avg((F.col("anomaly_label") == -1).cast("double")).alias("flagged_share"))
    shares.write.mode("overwrite").parquet(f"{path}/flagged_by_change")
    return result.drop("geo_device_mismatch")
