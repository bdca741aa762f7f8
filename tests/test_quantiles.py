"""Exact quantiles against a sort, on values that repeat, lie close together or span many sizes."""

import numpy as np
import pandas as pd
import pytest

from ledgerlens.operators.quantiles import exact_percentiles_many

QS = [0.0, 0.01, 0.25, 0.333, 0.5, 0.75, 0.99, 1.0]


@pytest.mark.parametrize("parts", [2, 1024])
def test_quantiles_equal_a_sort(spark, monkeypatch, parts):
    monkeypatch.setattr("ledgerlens.operators.quantiles.PARTS", parts)
    rng = np.random.default_rng(3)
    table = pd.DataFrame(
        {
            "decimals": rng.integers(0, 40, 3000) / 10,
            "sizes": 10.0 ** rng.uniform(-6, 6, 3000),
            "close": 1e9 + rng.integers(0, 5, 3000) * 2.0**-20,
            "constant": 0.1,
        }
    )
    got = exact_percentiles_many(spark.createDataFrame(table), list(table), QS)
    for name in table:
        assert got[name] == pytest.approx(np.quantile(table[name], QS).tolist(), rel=1e-15)


def test_nulls_and_empty_columns(spark):
    df = spark.createDataFrame([(1.0, None), (None, None), (3.0, None)], "a double, b double")
    assert exact_percentiles_many(df, ["a", "b"], [0.5]) == {"a": [2.0], "b": [None]}
