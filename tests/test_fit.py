"""Isolation-forest fitting: hash sampling against a brute-force pick, layout independence, tree laws."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from ledgerlens.operators import iforest as IF

SEED = 42
FEATURES = ["a", "b", "c"]


@pytest.fixture(scope="module")
def rows(spark):
    """Made-up rows: a dense cloud, exact duplicates of features, nulls and one far outlier."""
    rng = np.random.default_rng(7)
    n = 3000
    pdf = pd.DataFrame({"row_id": np.arange(n, dtype=np.int64) * 3 + 11,
                        "a": rng.normal(0, 1, n), "b": rng.normal(5, 2, n), "c": rng.integers(0, 4, n).astype(float)})
    pdf.loc[100:140, ["a", "b", "c"]] = 1.0
    pdf.loc[200:210, "b"] = np.nan
    pdf.loc[999, ["a", "b", "c"]] = [40.0, -30.0, 9.0]
    return spark.createDataFrame(pdf).withColumn("b", F.when(F.isnan("b"), None).otherwise(F.col("b")))


def test_trees_take_the_lowest_hashes_of_all_rows(spark, rows):
    n = rows.count()
    got = IF.tree_samples(rows, "row_id", SEED, 40, 128, n).toPandas()
    assert set(got.columns) == {"row_id", "tree_id", *FEATURES}
    every = rows.select("row_id", F.explode(F.sequence(F.lit(0), F.lit(39)).cast("array<long>")).alias("tree_id"))
    every = every.withColumn("h", F.xxhash64(F.lit(SEED), "tree_id", "row_id")).toPandas().sort_values(["tree_id", "h", "row_id"])
    expect = every.groupby("tree_id").head(128)
    assert set(zip(got["tree_id"], got["row_id"])) == set(zip(expect["tree_id"], expect["row_id"]))
    assert got["row_id"].nunique() > n / 2


def test_forest_does_not_depend_on_layout(spark, rows):
    def fit(df):
        nodes = IF.fit(spark, df, "row_id", FEATURES, n_trees=12, max_samples=64, seed=SEED)
        return nodes.toPandas().sort_values(["tree_id", "node_id"]).reset_index(drop=True)

    one = fit(rows.coalesce(1))
    many = fit(rows.repartition(7, "a"))
    pd.testing.assert_frame_equal(one, many)


def test_tree_laws(spark, rows):
    psi = 64
    nodes = IF.fit(spark, rows, "row_id", FEATURES, n_trees=10, max_samples=psi, seed=SEED).toPandas()
    assert sorted(nodes["tree_id"].unique()) == list(range(10))
    limit = math.ceil(math.log2(psi))
    for _, tree in nodes.groupby("tree_id"):
        by_id = tree.set_index("node_id")
        assert by_id.loc[0, "n_samples"] == psi and by_id.loc[0, "depth"] == 0
        assert tree["depth"].max() <= limit
        for nid, node in by_id.iterrows():
            kids = [2 * nid + 1, 2 * nid + 2]
            if node["feature"] is None:
                assert not any(k in by_id.index for k in kids) and pd.isna(node["threshold"])
            else:
                assert node["feature"] in FEATURES
                assert by_id.loc[kids, "n_samples"].sum() == node["n_samples"]
                assert (by_id.loc[kids, "depth"] == node["depth"] + 1).all()


def test_outlier_scores_lowest(spark, rows):
    nodes = IF.fit(spark, rows, "row_id", FEATURES, n_trees=50, max_samples=128, seed=SEED)
    fa = IF.forest_arrays(IF.load_node_table(nodes), FEATURES, 1)
    filled = rows.select("row_id", *[F.coalesce(F.col(f), F.lit(0.0)).alias(f) for f in FEATURES])
    scored = IF.score(spark, filled, "row_id", FEATURES, [fa])
    worst = scored.orderBy("raw_score").first()
    assert worst["row_id"] == 999 * 3 + 11


def test_fit_on_no_rows_raises(spark, rows):
    with pytest.raises(ValueError):
        IF.fit(spark, rows.limit(0), "row_id", FEATURES)
