"""The explanation chain: attributions against all subsets of features, ranking, wording, and the report file."""

import datetime
import itertools
import math

import numpy as np
import pandas as pd
import pytest

from ledgerlens.operators import explain as EX
from ledgerlens.operators import iforest as IF
from ledgerlens.operators import treeshap as TS

LEVELS = {"location": ["old_Town"], "txn_type": ["refund"], "device": ["Zen X"], "most_common_location": ["Bay"]}
SOURCES = EX.indicator_source(LEVELS)


def forest():
    """Two small trees over three features; in the first, feature ``a`` splits twice on one path."""
    nodes = [
        (0, 0, 0, 10, "a", 0.5), (0, 1, 1, 6, "b", 0.2), (0, 2, 1, 4, None, None), (0, 3, 2, 4, "a", 0.1),
        (0, 4, 2, 2, None, None), (0, 7, 3, 1, None, None), (0, 8, 3, 3, None, None),
        (1, 0, 0, 10, "c", 1.0), (1, 1, 1, 7, None, None), (1, 2, 1, 3, "b", 0.9), (1, 5, 2, 1, None, None), (1, 6, 2, 2, None, None),
    ]
    table = pd.DataFrame(nodes, columns=["tree_id", "node_id", "depth", "n_samples", "feature", "threshold"])
    table["model_id"] = 1
    return table, IF.forest_arrays(table, ["a", "b", "c"], 1)


def expected_path(table, known):
    """Mean path length when only the ``known`` features are given; others split by the trained shares."""
    def walk(tree, node):
        row = tree.loc[node]
        if pd.isna(row["feature"]):
            return row["depth"] + float(IF.c_factor([row["n_samples"]])[0])
        left, right = 2 * node + 1, 2 * node + 2
        if row["feature"] in known:
            return walk(tree, left if known[row["feature"]] <= row["threshold"] else right)
        return sum(tree.loc[k, "n_samples"] * walk(tree, k) for k in (left, right)) / row["n_samples"]

    return np.mean([walk(t.set_index("node_id"), 0) for _, t in table.groupby("tree_id")])


@pytest.mark.parametrize("x", [(0.0, 0.1, 2.0), (0.3, 0.1, 0.0), (0.9, 1.0, 1.5)])
def test_attributions_equal_all_subsets(x):
    table, fa = forest()
    row = dict(zip("abc", x))
    found = TS.shap_values(TS.build_tables(fa), np.array([x]))[0]
    for f, got in zip("abc", found):
        others = [o for o in "abc" if o != f]
        want = 0.0
        for k in range(3):
            for subset in itertools.combinations(others, k):
                weight = math.factorial(k) * math.factorial(2 - k) / math.factorial(3)
                without = {o: row[o] for o in subset}
                want += weight * (expected_path(table, without | {f: row[f]}) - expected_path(table, without))
        assert got == pytest.approx(want, abs=1e-12)
    assert found.sum() == pytest.approx(expected_path(table, row) - expected_path(table, {}), abs=1e-12)


def attributions(spark, rows):
    return spark.createDataFrame(rows, "txn_id long, feature string, feature_idx int, value double, shap double")


def test_ranking_breaks_ties_by_order_and_skips_absent_categories(spark):
    rows = [
        (1, "txn_amount", 0, 5.0, -0.2), (1, "day_of_week", 1, 1.0, 0.2), (1, "device_Zen X", 2, 0.0, 0.9), (1, "is_night", 3, 0.0, 0.1),
        (2, "device_Zen X", 2, 0.0, 0.3), (2, "location_old_Town", 4, None, -0.8),
    ]
    top = lambda **k: sorted((r["txn_id"], r["rank"], r["feature"]) for r in EX.top_contributions(attributions(spark, rows), "txn_id", SOURCES, 2, **k).collect())
    assert top() == [(1, 1, "txn_amount"), (1, 2, "day_of_week"), (2, 1, "location_old_Town")]
    assert top(skip_inactive=False)[:2] == [(1, 1, "device_Zen X"), (1, 2, "txn_amount")]


def test_every_kind_of_clause(spark):
    top = spark.createDataFrame(
        [(1, 1, "location_old_Town", 1.0, 0.5), (1, 2, "txn_type_refund", 1.0, -0.4), (1, 3, "device_Zen X", 1.0, 0.3),
         (2, 1, "most_common_location_Bay", 1.0, -0.2), (2, 2, "device_count", 2.675, 0.1)],
        "txn_id long, rank int, feature string, value double, shap double",
    )
    said = {r["txn_id"]: r["explanation"] for r in EX.sentences(top, "txn_id", SOURCES).collect()}
    assert said[1] == (
        "This transaction was flagged as anomalous because: the transaction occurred in Old town, which increased the anomaly score; "
        "the transaction was a Refund, which decreased the score; the device used was Zen x, which increased the anomaly score."
    )
    assert said[2] == (
        "This transaction was flagged as anomalous because: the user typically transacts in Bay, which decreased the score; "
        "Device count = 2.67 increased the anomaly score."
    )


def test_leaves_below_a_node_share_a_table():
    """A full tree over three features has eight leaves, but one lookup for each feature is enough."""
    inner = [(n, int(math.log2(n + 1)), "abc"[n % 3], 0.1 * n) for n in range(7)]
    leaves = [(n, 3, None, None) for n in range(7, 15)]
    table = pd.DataFrame(inner + leaves, columns=["node_id", "depth", "feature", "threshold"])
    table = table.assign(tree_id=0, model_id=1, n_samples=[8, 4, 4, 2, 2, 2, 2] + [1] * 8)
    tables = TS.build_tables(IF.forest_arrays(table, ["a", "b", "c"], 1))
    assert [len(t.features) for t in tables.trees] == [3]
