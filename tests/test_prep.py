"""Encoding, selection and scaling against reference SQL, plus the matrix presets' laws."""

import numpy as np
import pandas as pd
import pytest

from helpers import assert_frames_match, duck
from ledgerlens.operators import matrix as MX
from ledgerlens.operators import prep as PR
from ledgerlens.plans import prep as P
from ledgerlens.plans import prep_sql as S

CASES = [
    (P.one_hot, S.ONE_HOT_SQL, ["txn_id", "feature"]),
    (P.variance_report, S.VARIANCE_REPORT_SQL, ["feature"]),
    (P.drop_low_variance, S.DROP_LOW_VARIANCE_SQL, ["feature"]),
    (P.standard_scale, S.STANDARD_SCALE_SQL, ["txn_id"]),
    (P.minmax_scale, S.MINMAX_SCALE_SQL, ["txn_id"]),
    (P.robust_scale, S.ROBUST_SCALE_SQL, ["txn_id"]),
    (P.scale_features, S.SCALE_FEATURES_SQL, ["txn_id", "feature"]),
    (P.correlation_matrix, S.CORRELATION_MATRIX_SQL, ["feature_a", "feature_b"]),
    (P.drop_correlated, S.DROP_CORRELATED_SQL, ["feature"]),
]


@pytest.mark.parametrize("job,sql,keys", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf001, job, sql, keys):
    actual = job(spark, sf001).toPandas()
    assert_frames_match(actual, duck(sf001, sql), keys, rel=1e-6, abs_=1e-9)


def test_scalers_on_worked_values(spark):
    df = spark.createDataFrame([(float(v), 5.0) for v in [1, 2, 4, 9]], "a double, k double")
    for method, expect in [("standard", (4.0, 3.082207)), ("minmax", (1.0, 8.0)), ("robust", (3.0, 3.5))]:
        st = PR.fit_scaling(df, ["a", "k"], {"a": method, "k": method})
        _m, centre, div = st.params["a"]
        assert centre == pytest.approx(expect[0], abs=1e-6) and div == pytest.approx(expect[1], abs=1e-6)
        assert st.params["k"][2] == 1.0  # a constant column divides by 1


def test_correlated_keeps_sign_and_chain(spark):
    rng = np.random.default_rng(3)
    a = rng.normal(size=200)
    pdf = pd.DataFrame({"a": a, "b": 2 * a, "c": -a})
    df = spark.createDataFrame(pdf)
    corr = PR.correlations(df, ["a", "b", "c"]).toPandas()
    assert PR.correlated_columns(corr, ["a", "b", "c"]) == ["b"]


def test_default_matrix_is_rectangular(spark, sf001):
    long = P.feature_matrix_default(spark, sf001).toPandas()
    per_row = long.groupby("txn_id")["feature"].apply(tuple)
    assert per_row.nunique() == 1
    assert long["value"].notna().all()


@pytest.mark.parametrize("categories", [["kind"], ["kind", "place"]])
def test_long_matrix_names_every_level_in_compiled_code(spark, categories):
    df = spark.createDataFrame([(1, 0.5, "a", "x"), (2, 1.5, None, "y"), (2, 1.5, "b", None)], "id long, n double, kind string, place string")
    long = MX.Matrix(df, "id", ["n"], categories, None, {}).long()
    levels = [(c, v) for c, values in (("kind", "ab"), ("place", "xy")) if c in categories for v in values]
    want = [(r["id"], "n", r["n"]) for r in df.collect()] + [(r["id"], f"{c}_{v}", float(r[c] == v)) for r in df.collect() for c, v in levels]
    assert sorted(map(tuple, long.collect())) == sorted(want)
    # Functions over arrays are interpreted for each value, which took most of the time.
    assert "lambda" not in long._jdf.queryExecution().toString()
