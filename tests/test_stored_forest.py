"""Scoring with the stored forests against a recursive-SQL walk of the node table."""

import math

import numpy as np
import pandas as pd
import pytest

from helpers import assert_frames_match, duck
from ledgerlens.operators import iforest as IF
from ledgerlens.plans import stored_forest as P
from ledgerlens.plans import stored_forest_sql as S


@pytest.fixture(scope="module")
def oracle_scores(sf001):
    return duck(sf001, S.IFOREST_SCORES_SQL)


def test_scores_match_tree_walk(spark, sf001, oracle_scores):
    actual = P.iforest_score(spark, sf001).toPandas()
    assert_frames_match(actual, oracle_scores, ["model_id", "txn_id"], rel=1e-9)


@pytest.mark.parametrize("job,sql,keys", [
    (P.score_with_saved_forest, S.SCORED_MODEL_1_SQL, ["txn_id"]),
    (P.iforest_label, S.LABELLED_MODEL_2_SQL, ["txn_id"]),
    (P.filter_anomalies, S.FLAGGED_MODEL_1_SQL, ["txn_id"]),
    (P.top_anomalies, S.TOP_50_MODEL_1_SQL, ["rank"]),
    (P.save_load_model, S.MODEL_1_NODES_SQL, ["model_id", "tree_id", "node_id"]),
])
def test_labels_match(spark, sf001, job, sql, keys):
    actual = job(spark, sf001).toPandas()
    assert_frames_match(actual, duck(sf001, sql), keys, rel=1e-9, abs_=1e-9)


def test_grid_laws(spark, sf001):
    g = P.iforest_grid(spark, sf001).toPandas().sort_values(["model_id", "contamination"])
    assert len(g) == 4
    n = P.iforest_score(spark, sf001).where("model_id = 1").count()
    for _, r in g.iterrows():
        assert r["num_flagged"] == math.ceil(r["contamination"] * (n - 1))
        prev = [s["anomaly_score"] for s in r["top_anomalies_preview"]]
        assert prev == sorted(prev) and len(prev) == 3
    for m in (1, 2):
        a, b = g[g.model_id == m].iloc[0], g[g.model_id == m].iloc[1]
        assert b["mean_score"] <= a["mean_score"] and b["num_flagged"] >= a["num_flagged"]


def test_approx_threshold_band(spark, sf001):
    a = P.approx_iforest_threshold(spark, sf001).toPandas()
    exact = P.score_with_saved_forest(spark, sf001).toPandas().set_index("txn_id")
    n = len(a)
    ranks = a["raw_score"].rank(method="first")
    band = (ranks - 0.01 * n).abs() <= 0.001 * n + 1
    merged = a.set_index("txn_id").join(exact, rsuffix="_e")
    outside = ~band.to_numpy()
    assert (merged["anomaly_label"].to_numpy()[outside] == merged["anomaly_label_e"].to_numpy()[outside]).all()


def test_tiny_tree_path_lengths():
    # One tree, psi = 4: the root splits into leaves of 1 and 3 rows.
    nodes = pd.DataFrame({"model_id": [1, 1, 1], "tree_id": [0, 0, 0], "node_id": [0, 1, 2], "depth": [0, 1, 1],
                          "n_samples": [4, 1, 3], "feature": ["a", None, None], "threshold": [0.5, None, None]})
    fa = IF.forest_arrays(nodes, ["a"], 1)
    h = IF.mean_path(fa, np.array([[0.0], [1.0]]))
    assert h[0] == pytest.approx(1.0)
    assert h[1] == pytest.approx(2.207392, abs=1e-6)
    assert IF.c_factor([4])[0] == pytest.approx(1.851656, abs=1e-6)
