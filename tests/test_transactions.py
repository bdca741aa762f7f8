"""Transaction jobs against their reference SQL, at sf0.01 and on the table copy with odd rows."""

import pytest

from helpers import assert_frames_match, duck
from ledgerlens.plans import transactions as P
from ledgerlens.plans import transactions_sql as S

CASES = [
    (P.fill_missing, S.FILLED_TXNS_SQL, ["txn_id"]),
    (P.validate_txns, S.TXN_STATUS_SQL, ["txn_id"]),
    (P.cyclic_hour, S.CYCLIC_HOUR_SQL, ["txn_id"]),
    (P.calendar_flags, S.CALENDAR_FLAGS_SQL, ["txn_id"]),
    (P.user_amount_stats, S.USER_AMOUNT_STATS_SQL, ["user_id"]),
    (P.user_type_entropy, S.USER_TYPE_ENTROPY_SQL, ["user_id"]),
    (P.user_distinct_counts, S.USER_DISTINCT_COUNTS_SQL, ["user_id"]),
    (P.location_change_freq, S.LOCATION_CHANGE_FREQ_SQL, ["user_id"]),
    (P.most_common_location, S.MOST_COMMON_LOCATION_SQL, ["user_id"]),
    (P.time_since_last_txn, S.TIME_SINCE_LAST_TXN_SQL, ["txn_id"]),
    (P.txn_count_24hr, S.TXN_COUNT_24HR_SQL, ["txn_id"]),
    (P.is_new_location, S.IS_NEW_LOCATION_SQL, ["txn_id"]),
    (P.geo_device_mismatch, S.GEO_DEVICE_MISMATCH_SQL, ["txn_id"]),
    (P.amount_zscore, S.AMOUNT_ZSCORE_SQL, ["txn_id"]),
    (P.amount_to_avg_ratio, S.AMOUNT_TO_AVG_RATIO_SQL, ["txn_id"]),
    (P.attach_user_profile, S.ATTACH_USER_PROFILE_SQL, ["txn_id"]),
    (P.engineer_features_txns, S.FEATURE_TABLE_SQL, ["txn_id"]),
    (P.select_features, S.SELECTED_FEATURES_SQL, ["txn_id"]),
]


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
@pytest.mark.parametrize("job,sql,keys", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, request, which, job, sql, keys):
    base = request.getfixturevalue(which)
    actual = job(spark, base).toPandas()
    expected = duck(base, sql)
    assert_frames_match(actual, expected, keys)


def test_user_timeline_order(spark, sf001):
    actual = P.user_timeline(spark, sf001).toPandas()
    expected = duck(sf001, S.USER_TIMELINE_SQL)
    assert_frames_match(actual, expected, ["txn_id"], ordered=True)


def test_upsert_is_idempotent(spark, sf001):
    first = P.upsert_txns(spark, sf001).toPandas()
    second = P.upsert_txns(spark, sf001).toPandas()
    expected = duck(sf001, S.CURRENT_TXNS_SQL)
    assert_frames_match(first, expected, ["txn_id"])
    assert_frames_match(second, expected, ["txn_id"])


def test_slices_do_not_change_features(spark, sf001):
    from ledgerlens.operators import features as FE
    from ledgerlens.plans.common import usable_txns

    u = usable_txns(spark, sf001)
    # Only users with more than 50 rows are sliced; without a budget all histories are whole.
    a = FE.engineer_features(u, "txn_id", slice_seconds=60, max_slice_rows=50).toPandas()
    b = FE.engineer_features(u, "txn_id").toPandas()
    assert_frames_match(a, b, ["txn_id"])


def test_split_slices_do_not_change_features(spark, sf001):
    from ledgerlens.operators import features as FE
    from ledgerlens.plans.common import usable_txns

    u = usable_txns(spark, sf001)
    whole = FE.engineer_features(u, "txn_id").toPandas()
    # Every week slice of an account with more than three rows and probes is cut into finer spans.
    split = FE.engineer_features(u, "txn_id", slice_seconds=7 * 86400, max_slice_rows=3).toPandas()
    assert_frames_match(split, whole, ["txn_id"])


def test_hot_slices_are_cut(spark):
    from pyspark.sql import functions as F

    from ledgerlens.operators import features as FE

    # Made-up rows: one account with 100 rows spread over one hour, another with 2.
    hour = 3600 * 1_000_000
    rows = spark.createDataFrame(
        [("busy", 5 * hour + i * 36_000_000) for i in range(100)] + [("calm", 5 * hour), ("calm", 5 * hour + 7)],
        "user_id string, __t long",
    ).withColumn("__s", F.floor(F.col("__t") / F.lit(hour)).cast("long"))
    cut = FE.split_hot_slices(rows, hour, 10)
    got = cut.groupBy("user_id").agg(F.countDistinct("__sub").alias("spans"), F.max(F.col("__sub")).alias("last"))
    by_user = {r["user_id"]: (r["spans"], r["last"]) for r in got.collect()}
    per_span = cut.where(F.col("user_id") == "busy").groupBy("__sub").count().agg(F.max("count")).first()[0]
    assert per_span <= 10
    assert by_user["calm"] == (1, 0)
    # 100 rows over a budget of 10 need 16 spans of equal time; each holds six or seven rows.
    assert by_user["busy"] == (16, 15)
