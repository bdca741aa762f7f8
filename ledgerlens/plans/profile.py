"""Profiling jobs: the tables behind the investigation's summaries and charts."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.operators import features as FE
from ledgerlens.operators.quantiles import exact_percentiles_many
from ledgerlens.operators.ranks import number_rows
from ledgerlens.operators.txns import TXN_FIELDS
from ledgerlens.plans import prep as PREP
from ledgerlens.plans.common import current_txns, feed, filled_txns, out, usable_txns
from ledgerlens.session import cut_lineage
from ledgerlens.sources.csv import read_csv_typed, write_csv

CATEGORICAL = ["user_id", "txn_type", "location", "device"]


def table_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows, type, null and non-null counts of every column of the raw feed (a NaN amount is null)."""
    df = feed(spark, base_dir)
    fields = df.schema.fields

    def is_null(f):
        c = F.col(f.name)
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            return c.isNull() | F.isnan(c)
        return c.isNull()

    row = df.agg(F.count(F.lit(1)).alias("__n"), *[F.count_if(is_null(f)).alias(f"n{i}") for i, f in enumerate(fields)]).collect()[0]
    rows = [(i + 1, f.name, f.dataType.simpleString(), row["__n"], row[f"n{i}"], row["__n"] - row[f"n{i}"]) for i, f in enumerate(fields)]
    return spark.createDataFrame(
        rows, "position int, column_name string, data_type string, n_rows long, n_null long, n_non_null long"
    )


def _stacked(df: DataFrame) -> DataFrame:
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in CATEGORICAL])
    return df.select(F.explode(pairs).alias("e")).select("e.column_name", "e.value").where(F.col("value").isNotNull())


def value_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    counts = _stacked(filled_txns(spark, base_dir)).groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    placed = cut_lineage(number_rows(counts, ["column_name", F.desc("n"), "value"], "place"))
    first = placed.groupBy("column_name").agg(F.min("place").alias("first"))
    rank = (F.col("place") - F.col("first") + 1).alias("rank")
    return placed.join(F.broadcast(first), "column_name").select("column_name", "value", "n", rank)


def distinct_values(spark: SparkSession, base_dir: str) -> DataFrame:
    d = _stacked(filled_txns(spark, base_dir)).distinct()
    return d.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("n_distinct"), F.sort_array(F.collect_list("value")).alias("distinct_values")
    )


def describe_numeric(spark: SparkSession, base_dir: str) -> DataFrame:
    ft = PREP.feature_table(spark, base_dir)
    cols = FE.NUMERIC_FEATURES
    stats = ft.agg(
        *[F.count(c).alias(f"n_{c}") for c in cols],
        *[F.avg(F.col(c).cast("double")).alias(f"mean_{c}") for c in cols],
        *[F.stddev_samp(F.col(c).cast("double")).alias(f"std_{c}") for c in cols],
        *[F.min(F.col(c).cast("double")).alias(f"min_{c}") for c in cols],
        *[F.max(F.col(c).cast("double")).alias(f"max_{c}") for c in cols],
    ).collect()[0]
    q = exact_percentiles_many(ft, cols, [0.25, 0.5, 0.75])
    rows = []
    for c in cols:
        std = stats[f"std_{c}"]
        std = None if std is None or (isinstance(std, float) and math.isnan(std)) else std
        rows.append((c, stats[f"n_{c}"], stats[f"mean_{c}"], std, stats[f"min_{c}"], *q[c], stats[f"max_{c}"]))
    return spark.createDataFrame(
        rows, "feature string, n long, mean double, std double, min double, q25 double, q50 double, q75 double, max double"
    )


def histogram(spark: SparkSession, base_dir: str, bins: int = 10) -> DataFrame:
    """Equal-width bins per numeric feature; the last bin also holds the maximum; empty bins kept."""
    ft = PREP.feature_table(spark, base_dir)
    cols = FE.NUMERIC_FEATURES
    st = ft.agg(*[F.min(F.col(c).cast("double")).alias(f"lo{i}") for i, c in enumerate(cols)],
                *[F.max(F.col(c).cast("double")).alias(f"hi{i}") for i, c in enumerate(cols)]).collect()[0]
    ranges = {}
    for i, c in enumerate(cols):
        lo, hi = st[f"lo{i}"], st[f"hi{i}"]
        if lo is None:
            continue
        ranges[c] = (lo - 0.5, lo + 0.5) if lo == hi else (lo, hi)
    if not ranges:
        return spark.createDataFrame([], "feature string, bin int, lower double, upper double, n long")
    parts = []
    for c, (lo, hi) in ranges.items():
        width = (hi - lo) / bins
        x = F.col(c).cast("double")
        def edge(i, lo=lo, width=width):
            return F.lit(lo) + i.cast("double") * F.lit(width)

        b0 = F.least(F.greatest(F.floor((x - F.lit(lo)) / F.lit(width)), F.lit(0)), F.lit(bins - 1)).cast("int")
        # Correct the rounding of the division against the exact edge values.
        b1 = F.when((b0 > 0) & (x < edge(b0)), b0 - 1).when((b0 < bins - 1) & (x >= edge(b0 + 1)), b0 + 1).otherwise(b0)
        parts.append(ft.where(x.isNotNull()).select(F.lit(c).alias("feature"), b1.alias("bin")))
    stacked = parts[0]
    for p in parts[1:]:
        stacked = stacked.unionByName(p)
    counts = stacked.groupBy("feature", "bin").agg(F.count(F.lit(1)).alias("n"))
    grid = spark.createDataFrame(
        [(c, i, lo + i * ((hi - lo) / bins), lo + (i + 1) * ((hi - lo) / bins)) for c, (lo, hi) in ranges.items() for i in range(bins)],
        "feature string, bin int, lower double, upper double",
    )
    return grid.join(counts, ["feature", "bin"], "left").select(
        "feature", "bin", "lower", "upper", F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n")
    )


def density_curve(spark: SparkSession, base_dir: str, points: int = 200) -> DataFrame:
    """Gaussian kernel density of amounts on an even grid; bandwidth s * n^(-1/5)."""
    amounts = usable_txns(spark, base_dir).where(F.col("txn_amount").isNotNull()).select(F.col("txn_amount").alias("a"))
    st = amounts.agg(F.count(F.lit(1)).alias("n"), F.stddev_samp("a").alias("s"), F.min("a").alias("lo"), F.max("a").alias("hi")).collect()[0]
    n, s = st["n"], st["s"]
    if not n or s is None or s == 0 or math.isnan(s):
        return spark.createDataFrame([], "point int, x double, density double")
    b = s * n ** (-0.2)
    grid = np.linspace(st["lo"], st["hi"], points)

    def partial(batches):
        acc = np.zeros(points)
        for pdf in batches:
            a = pdf["a"].to_numpy(dtype=np.float64)
            for lo in range(0, len(a), 4096):
                z = (grid[None, :] - a[lo : lo + 4096, None]) / b
                acc += np.exp(-0.5 * z * z).sum(axis=0)
        yield pd.DataFrame({"point": np.arange(points, dtype=np.int32), "s": acc})

    sums = amounts.mapInPandas(partial, "point int, s double").groupBy("point").agg(F.sum("s").alias("s"))
    xs = F.array(*[F.lit(float(v)) for v in grid])
    return sums.select(
        "point",
        F.get(xs, F.col("point")).alias("x"),
        (F.col("s") / F.lit(n * b * math.sqrt(2 * math.pi))).alias("density"),
    )


def approx_amount_quantiles(spark: SparkSession, base_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Amount quantiles with rank error at most n / accuracy; every value is one of the amounts."""
    qs = [0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99]
    a = current_txns(spark, base_dir).where(F.col("txn_amount").isNotNull() & ~F.isnan("txn_amount"))
    vals = a.agg(F.percentile_approx("txn_amount", qs, accuracy).alias("p")).collect()[0]["p"]
    return spark.createDataFrame([(q, float(v)) for q, v in zip(qs, vals)], "q double, value double")


def approx_distinct_users(spark: SparkSession, base_dir: str, rsd: float = 0.01) -> DataFrame:
    """Distinct active users per calendar day, by HyperLogLog (relative deviation ``rsd``)."""
    return usable_txns(spark, base_dir).groupBy(F.to_date("timestamp").alias("day")).agg(
        F.approx_count_distinct("user_id", rsd).cast("long").alias("n_users")
    )


TXN_SCHEMA = T.StructType(
    [
        T.StructField("txn_id", T.LongType()),
        T.StructField("timestamp", T.TimestampNTZType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("txn_type", T.StringType()),
        T.StructField("txn_amount", T.DoubleType()),
        T.StructField("location", T.StringType()),
        T.StructField("device", T.StringType()),
        T.StructField("received_at", T.TimestampNTZType()),
    ]
)


def csv_round_trip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write current transactions as CSV (nulls as ``No data``) and read them back typed."""
    target = out(spark, base_dir, "current_txns_csv")
    write_csv(current_txns(spark, base_dir).select(*TXN_FIELDS), target)
    return read_csv_typed(spark, target, TXN_SCHEMA)
