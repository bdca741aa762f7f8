"""Profiling jobs against reference SQL, and the error bounds of the approximate ones."""

import math

import numpy as np
import pytest

from helpers import assert_frames_match, duck
from ledgerlens.plans import profile as P
from ledgerlens.plans import profile_sql as S
from ledgerlens.plans import transactions_sql as TS

CASES = [
    (P.table_profile, S.TABLE_PROFILE_SQL, ["column_name"]),
    (P.value_counts, S.VALUE_COUNTS_SQL, ["column_name", "value"]),
    (P.distinct_values, S.DISTINCT_VALUES_SQL, ["column_name"]),
    (P.describe_numeric, S.DESCRIBE_NUMERIC_SQL, ["feature"]),
    (P.histogram, S.HISTOGRAM_SQL, ["feature", "bin"]),
    (P.csv_round_trip, S.CSV_ROUND_TRIP_SQL, ["txn_id"]),
]


@pytest.mark.parametrize("job,sql,keys", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, odd_dir, job, sql, keys):
    actual = job(spark, odd_dir).toPandas()
    assert_frames_match(actual, duck(odd_dir, sql), keys, rel=1e-9, abs_=1e-9)


def test_density_curve_brute_force(spark, sf001):
    got = P.density_curve(spark, sf001).toPandas().sort_values("point")
    a = duck(sf001, TS.USABLE_TXNS_CTE + "SELECT txn_amount FROM usable WHERE txn_amount IS NOT NULL")["txn_amount"].to_numpy()
    b = a.std(ddof=1) * len(a) ** (-0.2)
    xs = np.linspace(a.min(), a.max(), 200)
    dens = np.exp(-0.5 * ((xs[:, None] - a[None, :]) / b) ** 2).sum(1) / (len(a) * b * math.sqrt(2 * math.pi))
    assert len(got) == 200
    assert np.allclose(got["x"], xs) and np.allclose(got["density"], dens, rtol=1e-9)


def test_approximate_bounds(spark, sf001):
    a = np.sort(duck(sf001, TS.CURRENT_TXNS_SQL + "").dropna(subset=["txn_amount"])["txn_amount"].to_numpy())
    n = len(a)
    for _, r in P.approx_amount_quantiles(spark, sf001).toPandas().iterrows():
        below = np.searchsorted(a, r["value"], "left")
        upto = np.searchsorted(a, r["value"], "right")
        assert below <= r["q"] * n + 0.001 * n and upto >= r["q"] * n - 0.001 * n
    exact = duck(sf001, TS.USABLE_TXNS_CTE + "SELECT CAST(\"timestamp\" AS DATE) AS day, count(DISTINCT user_id) AS n FROM usable GROUP BY 1")
    got = P.approx_distinct_users(spark, sf001).toPandas()
    got["day"] = got["day"].astype(str)
    exact["day"] = exact["day"].astype(str).str[:10]
    m = got.merge(exact, on="day")
    assert len(m) == len(exact) == len(got)
    assert (abs(m["n_users"] - m["n"]) <= np.maximum(0.05 * m["n"], 1)).all()
