"""Turning the feature table into a model-ready matrix: indicators, selection and scaling.

* Indicators: one 0/1 feature ``<column>_<level>`` per distinct non-null value (exact strings, levels
  sorted by code point, none dropped). There may be any number of levels: a row names those that it has, and tables of
  levels stay distributed.
* Selection: numeric columns with sample variance below a threshold are dropped (indicators are never
  tested); then a column is dropped when an earlier candidate has Pearson r above a threshold with it.
  Correlations are pairwise-complete. Those of numbers come from per-partition moment matrices (NumPy products over
  Arrow batches) summed by a partial aggregate; those with a level from the counts and sums of the rows that have it.
* Scaling: each numeric column has a method (standard, min-max or robust) and is scaled with a
  ``(centre, divisor)`` pair fitted in a fixed number of aggregates; nulls are ignored when fitting
  and stay null.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce
from operator import or_

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.operators.features import NUMERIC_FEATURES
from ledgerlens.operators.quantiles import exact_percentiles_many
from ledgerlens.session import cut_lineage

CATEGORICAL = ["txn_type", "location", "device"]
#: Levels are sent whole to every task while there are no more than this.
FEW_LEVELS = 200_000

# Scaling groups, which are also the column order of the scaled matrix.
STANDARD_COLUMNS = ["amount_zscore", "hour_of_day_sin", "hour_of_day_cos"]
MINMAX_COLUMNS = ["txn_amount", "day_of_week", "is_weekend", "is_night", "is_new_location", "geo_device_mismatch"]
ROBUST_COLUMNS = [
    "avg_user_transaction_amount",
    "std_user_transaction_amount",
    "user_max_transaction_amount",
    "transaction_type_entropy",
    "time_since_last_txn",
    "txn_count_24hr",
    "location_change_freq",
    "amount_to_avg_ratio",
]
SCALE_METHOD = {
    **{c: "standard" for c in STANDARD_COLUMNS},
    **{c: "minmax" for c in MINMAX_COLUMNS},
    **{c: "robust" for c in ROBUST_COLUMNS},
}
SCALED_ORDER = STANDARD_COLUMNS + MINMAX_COLUMNS + ROBUST_COLUMNS

# Columns kept by the notebook preset, in order; its indicators also cover the usual place.
NOTEBOOK_NUMERIC = [
    "amount_zscore",
    "hour_of_day_sin",
    "hour_of_day_cos",
    "txn_amount",
    "day_of_week",
    "is_weekend",
    "is_night",
    "is_new_location",
    "geo_device_mismatch",
    "avg_user_transaction_amount",
    "std_user_transaction_amount",
    "user_max_transaction_amount",
    "time_since_last_txn",
    "txn_count_24hr",
]
NOTEBOOK_CATEGORICAL = ["txn_type", "location", "device", "most_common_location"]


# ---------------------------------------------------------------- indicators


def active_levels(columns=CATEGORICAL) -> F.Column:
    """The indicators that are 1 in a row: its values, each with the ``place`` and name (``source``) of its column."""
    values = [F.when(F.col(c).isNotNull(), F.struct(F.lit(i).alias("place"), F.lit(c).alias("source"), F.col(c).alias("level"))) for i, c in enumerate(columns)]
    return F.array_compact(F.array(*values))


def level_name() -> F.Column:
    return F.concat("source", F.lit("_"), "level")


def one_hot_sparse(df: DataFrame, key: str, columns=CATEGORICAL) -> DataFrame:
    """``key, feature`` for every indicator that is 1; a null value gives no row."""
    return df.select(key, F.inline(active_levels(columns))).select(key, level_name().alias("feature"))


def few(levels: DataFrame) -> DataFrame:
    """A table of levels to join with: sent whole to every task if it is small."""
    return F.broadcast(levels) if levels.count() <= FEW_LEVELS else levels


# ---------------------------------------------------------------- variance


def variances(df: DataFrame, cols: list[str], sample: bool) -> dict[str, float | None]:
    fn = F.var_samp if sample else F.var_pop
    row = df.agg(*[fn(F.col(c).cast("double")).alias(c) for c in cols]).collect()[0]
    out = {}
    for c in cols:
        v = row[c]
        out[c] = None if v is None or (isinstance(v, float) and np.isnan(v)) else float(v)
    return out


def low_variance_columns(df: DataFrame, cols: list[str], threshold: float = 0.01) -> tuple[dict, list[str]]:
    """Sample variances and the columns with variance below ``threshold`` (null is kept)."""
    v = variances(df, cols, sample=True)
    return v, [c for c in cols if v[c] is not None and v[c] < threshold]


# ---------------------------------------------------------------- correlation


def pairwise_moments(df: DataFrame, cols: list[str], centres: dict[str, float]) -> DataFrame:
    """Per pair (i < j) the sums over rows where both are non-null: n, sx, sy, sxx, syy, sxy.

    Values are shifted by ``centres`` first (Pearson r does not change), which keeps the sums well
    conditioned. Each task emits one row per pair; a partial aggregate adds them up.
    """
    d = len(cols)
    ii, jj = np.triu_indices(d, k=1)
    shifted = df.select(
        *[(F.col(c).cast("double") - F.lit(float(centres.get(c) or 0.0))).alias(f"c{k}") for k, c in enumerate(cols)]
    )
    names = [f"c{k}" for k in range(d)]

    def moments(batches):
        acc = None
        for pdf in batches:
            x = pdf[names].to_numpy(dtype=np.float64)
            m = ~np.isnan(x)
            x0 = np.where(m, x, 0.0)
            mf = m.astype(np.float64)
            n = mf.T @ mf
            sx = x0.T @ mf  # sx[i, j]: sum of x_i over rows where both i and j are present
            sxx = (x0 * x0).T @ mf
            sxy = x0.T @ x0
            part = (n, sx, sxx, sxy)
            acc = part if acc is None else tuple(a + b for a, b in zip(acc, part))
        if acc is None:
            return
        n, sx, sxx, sxy = acc
        yield pd.DataFrame(
            {
                "i": ii.astype(np.int32),
                "j": jj.astype(np.int32),
                "n": n[ii, jj],
                "sx": sx[ii, jj],
                "sy": sx[jj, ii],
                "sxx": sxx[ii, jj],
                "syy": sxx[jj, ii],
                "sxy": sxy[ii, jj],
            }
        )

    schema = "i int, j int, n double, sx double, sy double, sxx double, syy double, sxy double"
    parts = shifted.mapInPandas(moments, schema)
    return parts.groupBy("i", "j").agg(*[F.sum(c).alias(c) for c in ["n", "sx", "sy", "sxx", "syy", "sxy"]])


def correlations(df: DataFrame, cols: list[str], names: list[str] | None = None) -> DataFrame:
    """``feature_a, feature_b, pos_a, pos_b, r`` for every pair in column order (1-based positions).

    ``cols`` are the columns of ``df``; ``names`` (default ``cols``) are the feature names reported.
    r is null with fewer than two complete rows or when either column has no spread on them.
    """
    names_list = list(names or cols)
    means = df.agg(*[F.avg(F.col(c).cast("double")).alias(f"m{k}") for k, c in enumerate(cols)]).collect()[0]
    centres = {c: means[f"m{k}"] for k, c in enumerate(cols)}
    mom = pairwise_moments(df, cols, centres)
    n, sx, sy, sxx, syy, sxy = (F.col(c) for c in ["n", "sx", "sy", "sxx", "syy", "sxy"])
    r = _pearson(n, sx, sy, sxx, syy, sxy)
    names = F.array(*[F.lit(c) for c in names_list])
    return mom.select(
        F.get(names, F.col("i")).alias("feature_a"),
        F.get(names, F.col("j")).alias("feature_b"),
        (F.col("i") + 1).cast("int").alias("pos_a"),
        (F.col("j") + 1).cast("int").alias("pos_b"),
        r.alias("r"),
    )


def correlated_columns(corr_pd: pd.DataFrame, cols: list[str], threshold: float = 0.9) -> list[str]:
    """Columns b with some earlier a having r(a, b) > threshold (dropped columns still drop later ones)."""
    hit = corr_pd[(corr_pd["r"].notna()) & (corr_pd["r"] > threshold)]
    dropped = set(hit["feature_b"])
    return [c for c in cols if c in dropped]


def _pearson(n, sx, sy, sxx, syy, sxy) -> F.Column:
    """r from sums over ``n`` rows; null with fewer than two rows or where either side has no spread.

    Spread is compared with the size of the values, as rounding leaves some where there is none.
    """
    vx, vy = n * sxx - sx * sx, n * syy - sy * sy
    flat = (vx <= 1e-12 * n * sxx) | (vy <= 1e-12 * n * syy)
    return F.when((n >= 2) & ~flat, F.least(F.greatest((n * sxy - sx * sy) / F.sqrt(vx * vy), F.lit(-1.0)), F.lit(1.0)))


class Levels:
    """How the levels of some columns go together with numbers and with each other, from counts alone."""

    def __init__(self, df: DataFrame, numbers: list[str], columns=CATEGORICAL):
        self.df, self.numbers, self.columns = df, numbers, columns
        value = lambda c: F.col(f"`{c}`").cast("double")
        row = df.agg(F.count(F.lit(1)).alias("n"), *[F.avg(value(c)).alias(f"m{k}") for k, c in enumerate(numbers)]).first()
        self.n = float(row["n"])
        moved = [(value(c) - F.lit(float(row[f"m{k}"] or 0.0))).alias(f"x{k}") for k, c in enumerate(numbers)]
        rows = df.select(*moved, active_levels(columns).alias("levels"))
        sums = [f(f"x{k}").alias(f"{a}{k}") for k in range(len(numbers)) for a, f in (("n", F.count), ("s", F.sum))]
        squares = [F.sum(F.col(f"x{k}") * F.col(f"x{k}")).alias(f"q{k}") for k in range(len(numbers))]
        self.totals = rows.agg(F.lit(0).alias("none"), *sums, *squares).first()
        #: ``place``, ``source``, ``level``, ``rows`` that have it, and their counts and sums of each number.
        self.table = cut_lineage(
            rows.select("*", F.inline("levels")).groupBy("place", "source", "level").agg(F.count(F.lit(1)).cast("double").alias("rows"), *sums)
        )

    def with_numbers(self) -> list[F.Column]:
        """For each number its correlation with a level of ``table``."""
        total = lambda a, k: F.lit(float(self.totals[f"{a}{k}"] or 0.0))
        own = lambda a, k: F.coalesce(F.col(f"{a}{k}"), F.lit(0)).cast("double")
        return [_pearson(total("n", k), total("s", k), own("n", k), total("q", k), own("n", k), own("s", k)) for k in range(len(self.numbers))]

    def together(self) -> DataFrame:
        """Pairs of levels that some row has, ``a`` in an earlier column than ``b``: the number of such rows as ``both``."""
        # Rows with the same levels are counted first, so that each combination is taken apart once.
        rows = self.df.groupBy(*self.columns).agg(F.count(F.lit(1)).cast("double").alias("__rows"))
        levels = active_levels(self.columns)
        pairs = F.flatten(F.transform(levels, lambda a: F.transform(F.filter(levels, lambda b: b["place"] > a["place"]), lambda b: F.struct(a.alias("a"), b.alias("b")))))
        return rows.select("__rows", F.explode(pairs).alias("p")).groupBy("p.a", "p.b").agg(F.sum("__rows").alias("both"))

    def pair(self, a: F.Column, b: F.Column, both: F.Column) -> F.Column:
        """The correlation of two levels that ``a`` and ``b`` rows have, and ``both`` rows have together."""
        return _pearson(F.lit(self.n), a, b, a, b, both)

    def correlated(self, threshold: float = 0.9) -> DataFrame:
        """``source`` and ``level`` of those with an earlier number or level above ``threshold``. Levels that never meet can't be."""
        high = [F.coalesce(r > threshold, F.lit(False)) for r in self.with_numbers()]
        by_number = self.table.where(reduce(or_, high, F.lit(False))).select("source", "level")
        known = few(self.table.select(F.struct("place", "source", "level").alias("key"), "rows"))
        side = lambda name: known.select(F.col("key").alias(name), F.col("rows").alias(f"rows_{name}"))
        pairs = self.together().join(side("a"), "a").join(side("b"), "b")
        by_level = pairs.where(self.pair(F.col("rows_a"), F.col("rows_b"), F.col("both")) > threshold).select("b.source", "b.level")
        return cut_lineage(by_number.unionByName(by_level).distinct())


# ---------------------------------------------------------------- scaling


@dataclass
class ScalingState:
    """Per column ``(method, centre, divisor)``; applying it is one projection."""

    params: dict[str, tuple[str, float, float]] = field(default_factory=dict)

    def to_json(self) -> dict:
        return {c: list(v) for c, v in self.params.items()}

    @staticmethod
    def from_json(d: dict) -> "ScalingState":
        return ScalingState({c: (v[0], float(v[1]), float(v[2])) for c, v in d.items()})

    def column(self, c: str, alias: str | None = None) -> F.Column:
        _m, centre, div = self.params[c]
        return ((F.col(c).cast("double") - F.lit(centre)) / F.lit(div)).alias(alias or c)


def fit_scaling(df: DataFrame, cols: list[str], methods: dict[str, str] = SCALE_METHOD) -> ScalingState:
    """Fit centres and divisors: standard (mean, population deviation), min-max (min, range), robust
    (median, interquartile range with interpolated quantiles). A zero spread divides by 1."""
    std_cols = [c for c in cols if methods[c] == "standard"]
    mm_cols = [c for c in cols if methods[c] == "minmax"]
    rb_cols = [c for c in cols if methods[c] == "robust"]
    aggs = []
    for c in std_cols:
        aggs += [F.avg(F.col(c).cast("double")).alias(f"mean_{c}"), F.stddev_pop(F.col(c).cast("double")).alias(f"sd_{c}")]
    for c in mm_cols:
        aggs += [F.min(F.col(c).cast("double")).alias(f"min_{c}"), F.max(F.col(c).cast("double")).alias(f"max_{c}")]
    row = df.agg(*aggs).collect()[0] if aggs else {}
    params = {}

    def div(x):
        return 1.0 if x is None or x == 0 or np.isnan(x) else float(x)

    for c in std_cols:
        params[c] = ("standard", float(row[f"mean_{c}"] or 0.0), div(row[f"sd_{c}"]))
    for c in mm_cols:
        lo, hi = row[f"min_{c}"], row[f"max_{c}"]
        params[c] = ("minmax", float(lo or 0.0), div(None if lo is None else hi - lo))
    q = exact_percentiles_many(df, rb_cols, [0.25, 0.5, 0.75])
    for c in rb_cols:
        q1, q2, q3 = q[c]
        params[c] = ("robust", float(q2 or 0.0), div(None if q1 is None else q3 - q1))
    return ScalingState(params)
