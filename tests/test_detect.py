"""Detectors on matrices with many levels, and the laws of their reports."""

import math

import numpy as np
import pytest

from ledgerlens.operators import matrix as MX
from ledgerlens.operators import prep as PR
from ledgerlens.plans import pipelines as P
from ledgerlens.plans.common import usable_txns


def made_up_rows(spark, n, levels):
    rng = np.random.default_rng(4)
    place = rng.integers(0, 5, n)
    device = np.where(place == 4, levels, rng.integers(0, levels, n))
    rows = [
        (i, None if i % 11 == 0 else float(place[i] == 2) + i % 2 * 0.01, float(i % 7), None if i % 13 == 0 else "ab"[i % 2], f"p{place[i]}", f"d{device[i]}")
        for i in range(n)
    ]
    return spark.createDataFrame(rows, "id long, x double, y double, txn_type string, location string, device string")


def test_correlated_levels_equal_dense_correlations(spark):
    df = made_up_rows(spark, 900, 6)
    pdf = df.toPandas()
    names, columns = ["x", "y"], [pdf["x"].to_numpy(), pdf["y"].to_numpy()]
    for c in PR.CATEGORICAL:
        for v in sorted(pdf[c].dropna().unique()):
            names.append((c, v))
            columns.append((pdf[c] == v).to_numpy(float))
    dropped = set()
    for j in range(2, len(names)):
        for i in range(j):
            both = ~np.isnan(columns[i])
            if np.corrcoef(columns[i][both], columns[j][both])[0, 1] > 0.9:
                dropped.add(names[j])
    got = {(r["source"], r["level"]) for r in PR.Levels(df, ["x", "y"]).correlated(0.9).collect()}
    assert got == dropped and ("location", "p2") in got and ("device", "d6") in got


def test_thousands_of_levels_are_features(spark):
    df = made_up_rows(spark, 40_000, 25_000)
    assert df.select("device").distinct().count() > 15_000
    dropped = PR.Levels(df, ["x", "y"]).correlated(0.9)
    matrix = MX.Matrix(df.fillna(0.0), "id", ["x", "y"], PR.CATEGORICAL, dropped, {}).stored()
    levels = matrix.levels()
    assert levels.count() > 15_000 and levels.join(dropped, ["source", "level"]).isEmpty()
    detector = P.Detector(spark, matrix, n_trees=20)
    used = {r["feature"] for r in detector.nodes.where("source = 'device'").select("feature").collect()}
    assert used and not used & {f"device_{r['level']}" for r in dropped.where("source = 'device'").collect()}
    flagged = detector.flagged().select("id")
    sentences = detector.explanations(flagged).collect()
    assert len(sentences) == flagged.count() > 0 and all(r["explanation"].endswith(".") for r in sentences)
    with pytest.raises(ValueError):
        matrix.wide()


def flags(n):
    return math.ceil(0.01 * (n - 1))


def test_tuning_grid(spark, sf0001):
    grid = P.tune_and_detect(spark, sf0001).toPandas()
    n = usable_txns(spark, sf0001).count()
    assert len(grid) == 8 and grid[["n_estimators", "max_samples", "contamination"]].drop_duplicates().shape[0] == 8
    for r in grid.itertuples():
        assert r.num_flagged == math.ceil(r.contamination * (n - 1)) and len(r.top_anomalies_preview) == 3
