"""Jobs that encode, select and scale the transaction features for the models."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.operators import features as FE
from ledgerlens.operators import matrix as MX
from ledgerlens.operators import prep as PR
from ledgerlens.operators.ranks import number_rows
from ledgerlens.plans.common import out, usable_txns
from ledgerlens.session import cut_lineage
from ledgerlens.sources import fs


def feature_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """The behaviour feature table of current usable transactions, checkpointed for reuse."""
    return cut_lineage(FE.engineer_features(usable_txns(spark, base_dir), "txn_id"))


def one_hot(spark: SparkSession, base_dir: str) -> DataFrame:
    return PR.one_hot_sparse(usable_txns(spark, base_dir), "txn_id")


def _stats_table(spark, rows: list[tuple], schema: str) -> DataFrame:
    return spark.createDataFrame(rows, schema)


def variance_report(spark: SparkSession, base_dir: str, threshold: float = 0.01) -> DataFrame:
    """Population variance of each numeric feature, lowest first (nulls last), marked below ``threshold``."""
    v = PR.variances(feature_table(spark, base_dir), FE.NUMERIC_FEATURES, sample=False)
    df = _stats_table(spark, [(c, v[c]) for c in FE.NUMERIC_FEATURES], "feature string, variance double")
    w = Window.orderBy(F.col("variance").asc_nulls_last(), "feature")
    return df.select(
        "feature",
        "variance",
        F.coalesce(F.col("variance") < threshold, F.lit(False)).alias("below_threshold"),
        F.row_number().over(w).cast("int").alias("rank"),
    )


def drop_low_variance(spark: SparkSession, base_dir: str, threshold: float = 0.01) -> DataFrame:
    v, low = PR.low_variance_columns(feature_table(spark, base_dir), FE.NUMERIC_FEATURES, threshold)
    return _stats_table(
        spark,
        [(c, v[c], c in low) for c in FE.NUMERIC_FEATURES],
        "feature string, sample_variance double, dropped boolean",
    )


def _candidates(spark: SparkSession, base_dir: str) -> tuple[DataFrame, list[str], PR.Levels, DataFrame]:
    """The feature table, its numbers with spread, its levels, and these in order with their position ``pos``."""
    ft = feature_table(spark, base_dir)
    _v, low = PR.low_variance_columns(ft, FE.NUMERIC_FEATURES)
    kept = [c for c in FE.NUMERIC_FEATURES if c not in low]
    levels = PR.Levels(ft, kept)
    placed = number_rows(levels.table, ["place", "level"], "at").withColumn("pos", (F.col("at") + 1 + len(kept)).cast("int"))
    return ft, kept, levels, cut_lineage(placed.withColumn("feature", PR.level_name()))


def correlation_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every pair of candidate columns. Pairs of levels that never meet follow from how many rows have each."""
    ft, kept, levels, placed = _candidates(spark, base_dir)
    pair = ["feature_a", "feature_b", "pos_a", "pos_b", "r"]
    number = [F.struct(F.lit(c).alias("feature_a"), F.lit(k + 1).alias("pos_a"), r.alias("r")) for k, (c, r) in enumerate(zip(kept, levels.with_numbers()))]
    mixed = placed.select(F.col("feature").alias("feature_b"), F.col("pos").alias("pos_b"), F.inline(F.array(*number))).select(*pair)

    side = lambda x: placed.select(F.struct("place", "source", "level").alias(x), F.col("feature").alias(f"feature_{x}"), F.col("pos").alias(f"pos_{x}"), F.col("rows").alias(f"rows_{x}"))
    last = len(kept) + placed.count()
    later = side("a").where(F.col("pos_a") < last).withColumn("pos_b", F.explode(F.sequence(F.col("pos_a") + 1, F.lit(last))))
    every = later.join(side("b"), "pos_b").join(levels.together(), ["a", "b"], "left")
    r = levels.pair(F.col("rows_a"), F.col("rows_b"), F.coalesce("both", F.lit(0.0)))
    return PR.correlations(ft, kept).select(*pair).unionByName(mixed).unionByName(every.withColumn("r", r).select(*pair))


def drop_correlated(spark: SparkSession, base_dir: str, threshold: float = 0.9) -> DataFrame:
    ft, kept, levels, placed = _candidates(spark, base_dir)
    dropped = set(PR.correlated_columns(PR.correlations(ft, kept).toPandas(), kept, threshold))
    numbers = _stats_table(spark, [(c, i + 1, c in dropped) for i, c in enumerate(kept)], "feature string, position int, dropped boolean")
    marked = placed.join(levels.correlated(threshold).withColumn("hit", F.lit(True)), ["source", "level"], "left")
    return numbers.unionByName(marked.select("feature", F.col("pos").alias("position"), F.col("hit").isNotNull().alias("dropped")))


def _scaled(spark: SparkSession, base_dir: str, cols: list[str]) -> DataFrame:
    ft = feature_table(spark, base_dir)
    state = PR.fit_scaling(ft, cols)
    return ft.select("txn_id", *[state.column(c) for c in cols])


def standard_scale(spark: SparkSession, base_dir: str) -> DataFrame:
    return _scaled(spark, base_dir, PR.STANDARD_COLUMNS)


def minmax_scale(spark: SparkSession, base_dir: str) -> DataFrame:
    return _scaled(spark, base_dir, PR.MINMAX_COLUMNS)


def robust_scale(spark: SparkSession, base_dir: str) -> DataFrame:
    return _scaled(spark, base_dir, PR.ROBUST_COLUMNS)


def scale_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scale all seventeen numeric features by group in one fitted step; the state is stored."""
    ft = feature_table(spark, base_dir)
    state = PR.fit_scaling(ft, PR.SCALED_ORDER)
    fs.write_text(spark, out(spark, base_dir, "scaling_state.json"), json.dumps(state.to_json(), sort_keys=True))
    pairs = F.array(*[F.struct(F.lit(c).alias("feature"), state.column(c).alias("value")) for c in PR.SCALED_ORDER])
    return ft.select("txn_id", F.inline(pairs))


def _written(spark: SparkSession, base_dir: str, m: MX.Matrix) -> DataFrame:
    """Store the matrix's levels and scaling, and return it in long form."""
    path = out(spark, base_dir, f"matrix_{m.state['preset']}")
    m.levels().write.mode("overwrite").parquet(f"{path}/levels")
    fs.write_text(spark, f"{path}/state.json", json.dumps(m.state, sort_keys=True))
    return m.long()


def feature_matrix_default(spark: SparkSession, base_dir: str) -> DataFrame:
    """The default model matrix in long form; names, levels and scaling are stored with it."""
    return _written(spark, base_dir, MX.default_matrix(feature_table(spark, base_dir), "txn_id").stored())


def feature_matrix_notebook(spark: SparkSession, base_dir: str) -> DataFrame:
    return _written(spark, base_dir, MX.notebook_matrix(feature_table(spark, base_dir), "txn_id").stored())
