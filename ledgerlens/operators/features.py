"""Per-transaction behaviour features.

A user's history is an irregular time series ordered by ``(timestamp, key)``. The sequence features
(gap since the previous row, 24-hour count, place and device changes, position in the history) are
computed with one window per user. Where a user has more rows than one task should hold, the history is
partitioned by ``(user_id, time slice)`` instead, and a per-slice summary table (rows per slice and the
last row of each slice) carries the state across slice boundaries, so a very active account spreads over
as many tasks as it has slices. A slice that still holds more than a row budget (a burst, or an account busier than the slice width
allows) is cut into equal time spans, so no task holds much more than the budget.

In a sliced history, the 24-hour count of a row at time ``t`` is ``prefix(row) - prefix(t - 24h)``: the number of the
user's rows up to and including the row, minus those at or before ``t - 24h``. The second term is
found by a probe row placed at ``t - 24h`` that travels through the same slice machinery.
"""

from __future__ import annotations

import datetime as _dt
import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.session import cut_lineage

DAY_US = 86_400 * 1_000_000
DEFAULT_SLICE_SECONDS = 3600
EPOCH = _dt.datetime(1970, 1, 1)

# Order of the derived features in the feature table.
FEATURE_COLUMNS = [
    "avg_user_transaction_amount",
    "std_user_transaction_amount",
    "user_max_transaction_amount",
    "transaction_type_entropy",
    "hour_of_day_sin",
    "hour_of_day_cos",
    "day_of_week",
    "is_weekend",
    "is_night",
    "time_since_last_txn",
    "txn_count_24hr",
    "location_change_freq",
    "is_new_location",
    "geo_device_mismatch",
    "amount_zscore",
    "amount_to_avg_ratio",
]

# Numeric model inputs, in the order they enter selection and the forest.
NUMERIC_FEATURES = [
    "txn_amount",
    "avg_user_transaction_amount",
    "std_user_transaction_amount",
    "user_max_transaction_amount",
    "transaction_type_entropy",
    "hour_of_day_sin",
    "hour_of_day_cos",
    "day_of_week",
    "is_weekend",
    "is_night",
    "time_since_last_txn",
    "txn_count_24hr",
    "location_change_freq",
    "is_new_location",
    "geo_device_mismatch",
    "amount_zscore",
    "amount_to_avg_ratio",
]

SOURCE = ["timestamp", "user_id", "txn_type", "txn_amount", "location", "device"]


def epoch_micros(c: str | F.Column) -> F.Column:
    """Microseconds since 1970-01-01 of a zone-less timestamp."""
    col = F.col(c) if isinstance(c, str) else c
    return F.timestamp_diff("MICROSECOND", F.lit(EPOCH).cast("timestamp_ntz"), col)


# ---------------------------------------------------------------- projections


def cyclic_hour(df: DataFrame) -> DataFrame:
    hour = F.hour("timestamp").cast("double")
    return df.withColumn("hour_of_day_sin", F.sin(F.lit(2 * math.pi) * hour / 24)).withColumn(
        "hour_of_day_cos", F.cos(F.lit(2 * math.pi) * hour / 24)
    )


def calendar_flags(df: DataFrame) -> DataFrame:
    dow = F.weekday("timestamp")
    hour = F.hour("timestamp")
    return (
        df.withColumn("day_of_week", dow.cast("int"))
        .withColumn("is_weekend", F.when(dow >= 5, 1).otherwise(0).cast("int"))
        .withColumn("is_night", F.when((hour >= 21) | (hour <= 4), 1).otherwise(0).cast("int"))
    )


def relative_amounts(df: DataFrame) -> DataFrame:
    """Each amount against its user's mean and deviation; null where these are missing or 0."""
    amt = F.col("txn_amount")
    avg = F.col("avg_user_transaction_amount")
    sd = F.col("std_user_transaction_amount")
    return df.withColumn(
        "amount_zscore", F.when(sd.isNull() | (sd == 0), F.lit(None).cast("double")).otherwise((amt - avg) / sd)
    ).withColumn(
        "amount_to_avg_ratio", F.when(avg.isNull() | (avg == 0), F.lit(None).cast("double")).otherwise(amt / avg)
    )


# ---------------------------------------------------------------- per-user aggregates


def user_amount_stats(df: DataFrame) -> DataFrame:
    """Mean, sample deviation and maximum of each user's non-null amounts."""
    return df.groupBy("user_id").agg(
        F.avg("txn_amount").alias("avg_user_transaction_amount"),
        F.stddev_samp("txn_amount").alias("std_user_transaction_amount"),
        F.max("txn_amount").alias("user_max_transaction_amount"),
    )


def user_type_entropy(df: DataFrame) -> DataFrame:
    """Natural-log entropy of each user's non-null transaction types (0 with one type or none).

    With c the count of each type and N their sum: H = ln N - sum(c ln c) / N. Both stages are hash
    aggregates with partial aggregation, so a busy account is combined before each shuffle.
    """
    users = df.select("user_id").distinct()
    per_type = (
        df.where(F.col("txn_type").isNotNull())
        .groupBy("user_id", "txn_type")
        .agg(F.count(F.lit(1)).cast("double").alias("c"))
    )
    ent = per_type.groupBy("user_id").agg(
        (F.log(F.sum("c")) - F.sum(F.col("c") * F.log("c")) / F.sum("c")).alias("e")
    )
    return users.join(ent, "user_id", "left").select(
        "user_id", F.greatest(F.coalesce(F.col("e"), F.lit(0.0)), F.lit(0.0)).alias("transaction_type_entropy")
    )


def user_distinct_counts(df: DataFrame) -> DataFrame:
    return df.groupBy("user_id").agg(
        F.count_distinct("device").alias("device_count"),
        F.count_distinct("location").alias("location_count"),
    )


def most_common_location(df: DataFrame, col: str = "location") -> DataFrame:
    """Modal value per user; among equally frequent values the smallest in code-point order."""
    counts = df.groupBy("user_id", col).agg(F.count(F.lit(1)).alias("n"))
    return counts.groupBy("user_id").agg(
        F.min_by(F.col(col), F.struct((-F.col("n")).alias("neg_n"), F.col(col).alias("v"))).alias(
            "most_common_location"
        )
    )


# ---------------------------------------------------------------- sequence features

# Rows and probes one (user, slice) task may hold before the slice is cut into finer time spans. The
# table of over-full slices has at most (rows and probes) / this many entries, so it is broadcast:
# 100 billion rows give at most 200,000 entries of three numbers and a user id.
DEFAULT_MAX_SLICE_ROWS = 1_000_000
MIN_BROADCAST_BUDGET = 100_000


def split_hot_slices(parts: DataFrame, slice_us: int, max_rows: int, cells: DataFrame | None = None) -> DataFrame:
    """Add ``__sub``, the time span of each row or probe within its (user, slice).

    A slice holding more than ``max_rows`` rows and probes (a very active account, a burst) is cut
    into ``2^j`` equal spans with ``2^j >= count / max_rows``; every other slice is one span, 0. Spans
    are time ranges, so (slice, span) order is time order. The over-full slices are found by one
    partially aggregated count in the same query; their table holds at most ``rows / max_rows``
    entries, which bounds the broadcast. ``cells`` (default ``parts``) lists the ``(user_id, __s)``
    of every row and probe, when it can be had from fewer reads of the input than ``parts``.
    """
    counts = (parts if cells is None else cells).groupBy("user_id", "__s").agg(F.count(F.lit(1)).alias("__c"))
    spans = F.pow(F.lit(2.0), F.ceil(F.log2(F.col("__c") / F.lit(float(max_rows)))))
    hot = counts.where(F.col("__c") > F.lit(max_rows)).select(
        "user_id", "__s", F.ceil(F.lit(float(slice_us)) / spans).cast("long").alias("__w")
    )
    # The bound is worth a broadcast only for a large budget; small budgets use a shuffle join.
    side = F.broadcast(hot) if max_rows >= MIN_BROADCAST_BUDGET else hot
    width = F.coalesce(F.col("__w"), F.lit(slice_us))
    offset = F.col("__t") - F.col("__s") * F.lit(slice_us)
    return parts.join(side, ["user_id", "__s"], "left").withColumn(
        "__sub", F.floor(offset / width).cast("long")
    ).drop("__w")



def busy_users(df: DataFrame, max_rows: int) -> DataFrame:
    """Users with more than ``max_rows`` rows; there are at most ``rows / max_rows`` of them."""
    return df.groupBy("user_id").agg(F.count(F.lit(1)).alias("__n")).where(F.col("__n") > F.lit(max_rows)).select("user_id")


def sequence_features(
    df: DataFrame,
    key: str,
    *,
    slice_seconds: int = DEFAULT_SLICE_SECONDS,
    max_slice_rows: int = DEFAULT_MAX_SLICE_ROWS,
    count_24h: bool = True,
    carry: list[str] | None = None,
) -> DataFrame:
    """Per row: ``seq``, ``time_since_last_txn``, ``is_new_location``, ``geo_device_mismatch`` and,
    when asked, ``txn_count_24hr``. Input needs ``key``, ``user_id``, ``timestamp``, ``location`` and
    ``device`` with non-null user and time. ``carry`` names extra columns passed through. The history of
    a user with more than ``max_slice_rows`` rows is cut into slices, which are cut further where they
    hold more than that; every other history is one window.
    """
    carry = [c for c in (carry or []) if c not in (key, "user_id", "timestamp", "location", "device")]
    busy = cut_lineage(busy_users(df, max_slice_rows))
    if busy.isEmpty():
        return _whole_histories(df, key, count_24h, carry)
    side = F.broadcast(busy) if max_slice_rows >= MIN_BROADCAST_BUDGET else busy
    sliced = _sliced_histories(df.join(side, "user_id", "left_semi"), key, slice_seconds, max_slice_rows, count_24h, carry)
    return _whole_histories(df.join(side, "user_id", "left_anti"), key, count_24h, carry).unionByName(sliced)


def _whole_histories(df: DataFrame, key: str, count_24h: bool, carry: list[str]) -> DataFrame:
    """``sequence_features`` of users whose rows fit in one task."""
    rows = df.select(key, "user_id", "timestamp", "location", "device", *carry, epoch_micros("timestamp").alias("__t"))
    order = Window.partitionBy("user_id").orderBy("__t", key)
    before = F.lag(F.struct("__t", "location", "device")).over(order)
    rows = rows.select("*", F.row_number().over(order).cast("long").alias("seq"), before.alias("__before"))
    first = F.col("__before").isNull()
    moved = ~F.col("location").eqNullSafe(F.col("__before.location"))
    changed = ~F.col("device").eqNullSafe(F.col("__before.device"))
    found = [
        F.when(first, F.lit(0.0)).otherwise((F.col("__t") - F.col("__before.__t")).cast("double") / 1e6).alias("time_since_last_txn"),
        F.when(first | moved, 1).otherwise(0).cast("int").alias("is_new_location"),
        F.when(first | (moved & changed), 1).otherwise(0).cast("int").alias("geo_device_mismatch"),
    ]
    if count_24h:
        a_day_ago = Window.partitionBy("user_id").orderBy("__t").rangeBetween(Window.unboundedPreceding, -DAY_US)
        found.append((F.col("seq") - F.count(F.lit(1)).over(a_day_ago)).cast("long").alias("txn_count_24hr"))
    return rows.select(key, "user_id", "timestamp", "location", "device", *carry, "seq", *found)


def _sliced_histories(
    df: DataFrame, key: str, slice_seconds: int, max_slice_rows: int, count_24h: bool, carry: list[str]
) -> DataFrame:
    """``sequence_features`` of users with more rows than one task should hold."""
    slice_us = int(slice_seconds) * 1_000_000
    ts = epoch_micros("timestamp")
    real = df.select(
        F.col(key).alias("__k"),
        "user_id",
        ts.alias("__t"),
        F.floor(ts / F.lit(slice_us)).cast("long").alias("__s"),
        F.lit(0).alias("__kind"),
        F.struct(F.col("location").alias("loc"), F.col("device").alias("dev")).alias("__ld"),
        *[F.col(c) for c in ["timestamp", "location", "device", *carry]],
    )
    parts = real
    cells = real.select("user_id", "__s")
    if count_24h:
        probe_t = F.col("__t") - F.lit(DAY_US)
        # Cells of rows and probes from one read of the rows.
        probe_s = F.floor(probe_t / F.lit(slice_us)).cast("long")
        cells = real.select("user_id", F.explode(F.array(F.col("__s"), probe_s)).alias("__s"))
        probes = real.select(
            "__k",
            "user_id",
            probe_t.alias("__t"),
            F.floor(probe_t / F.lit(slice_us)).cast("long").alias("__s"),
            F.lit(1).alias("__kind"),
            *[F.lit(None).cast(real.schema[c].dataType).alias(c) for c in ["__ld", "timestamp", "location", "device", *carry]],
        )
        parts = real.unionByName(probes)
    parts = split_hot_slices(parts, slice_us, max_slice_rows, cells)
    cell = ["user_id", "__s", "__sub"]

    w_slice = Window.partitionBy(*cell).orderBy("__t", "__kind", "__k")
    is_real = F.col("__kind") == 0
    point = F.when(is_real, F.struct(F.col("__t").alias("t"), F.col("__ld").alias("ld")))
    within = parts.select(
        "*",
        F.sum(F.when(is_real, 1).otherwise(0)).over(w_slice.rowsBetween(Window.unboundedPreceding, 0)).alias("__run"),
        F.last(point, ignorenulls=True).over(w_slice.rowsBetween(Window.unboundedPreceding, -1)).alias("__prev_in"),
    )

    # One row per non-empty (user, slice): its real-row count and its last real row.
    slices = parts.groupBy(*cell).agg(
        F.sum(F.when(is_real, 1).otherwise(0)).alias("__n"),
        F.max(F.when(is_real, F.struct(F.col("__t").alias("t"), F.col("__k").alias("k"), F.col("__ld").alias("ld")))).alias(
            "__last"
        ),
    )
    w_user = Window.partitionBy("user_id").orderBy("__s", "__sub").rowsBetween(Window.unboundedPreceding, -1)
    slices = slices.select(
        *cell,
        F.coalesce(F.sum("__n").over(w_user), F.lit(0)).alias("__before"),
        F.last(F.col("__last"), ignorenulls=True).over(w_user).alias("__prev_slice"),
    )
    joined = within.join(slices, cell, "inner").withColumn(
        "__prefix", (F.col("__before") + F.col("__run")).cast("long")
    )
    if count_24h:
        # Rows and probes are both read from the joined table: materialise it once.
        joined = cut_lineage(joined)

    prev_t = F.coalesce(F.col("__prev_in.t"), F.col("__prev_slice.t"))
    prev_ld = F.coalesce(F.col("__prev_in.ld"), F.col("__prev_slice.ld"))
    first = prev_t.isNull()
    loc_changed = ~F.col("location").eqNullSafe(prev_ld["loc"])
    dev_changed = ~F.col("device").eqNullSafe(prev_ld["dev"])
    rows = joined.where(is_real).select(
        F.col("__k").alias(key),
        "user_id",
        "timestamp",
        "location",
        "device",
        *carry,
        F.col("__prefix").alias("seq"),
        F.when(first, F.lit(0.0)).otherwise((F.col("__t") - prev_t).cast("double") / 1e6).alias("time_since_last_txn"),
        F.when(first | loc_changed, 1).otherwise(0).cast("int").alias("is_new_location"),
        F.when(first | (loc_changed & dev_changed), 1).otherwise(0).cast("int").alias("geo_device_mismatch"),
    )
    if not count_24h:
        return rows
    lows = joined.where(~is_real).select(F.col("__k").alias(key), F.col("__prefix").alias("__low"))
    return rows.join(lows, key, "inner").withColumn(
        "txn_count_24hr", (F.col("seq") - F.col("__low")).cast("long")
    ).drop("__low")


def device_changes(df: DataFrame, key: str) -> DataFrame:
    """``key`` and ``is_new_device``: 1 where the device differs from the user's previous one, and in its first row.

    The features tell changes of place, so devices take that part here.
    """
    rows = df.select(key, "user_id", "timestamp", F.col("device").alias("location"), F.lit("").alias("device"))
    return sequence_features(rows, key, count_24h=False).select(key, F.col("is_new_location").alias("is_new_device"))


def location_change_freq(seq_rows: DataFrame) -> DataFrame:
    """(changes after the first row) / rows, per user, from rows carrying ``is_new_location``."""
    return seq_rows.groupBy("user_id").agg(
        ((F.sum("is_new_location") - 1) / F.count(F.lit(1))).cast("double").alias("location_change_freq")
    )


def user_profile(df: DataFrame) -> DataFrame:
    """All per-user values used by the feature table, one row per user."""
    return user_amount_stats(df).join(user_type_entropy(df), "user_id", "inner")


def engineer_features(
    df: DataFrame,
    key: str = "txn_id",
    *,
    slice_seconds: int = DEFAULT_SLICE_SECONDS,
    max_slice_rows: int = DEFAULT_MAX_SLICE_ROWS,
) -> DataFrame:
    """The behaviour feature table: one row per input row (non-null user and time), keyed by ``key``.

    Per-user values cover the user's whole history, earlier and later rows alike; nothing is imputed.
    """
    base = df.select(key, *SOURCE)
    # The sequence result feeds both the rows and the per-user aggregates: materialise it once.
    seq = cut_lineage(
        sequence_features(
            base, key, slice_seconds=slice_seconds, max_slice_rows=max_slice_rows, carry=["txn_type", "txn_amount"]
        )
    )
    profile = user_profile(seq).join(location_change_freq(seq), "user_id", "inner")
    out = seq.join(profile, "user_id", "inner")
    return relative_amounts(calendar_flags(cyclic_hour(out))).select(key, *SOURCE, *FEATURE_COLUMNS)


def select_features(features: DataFrame, key: str = "txn_id") -> DataFrame:
    """Keep the row key and the numeric model inputs; identifiers, times and text are dropped."""
    return features.select(key, *NUMERIC_FEATURES)
