"""Review tables, loading mixed folders, and scoring new transactions with a stored model."""

import datetime

import pytest

from ledgerlens.plans import pipelines, review


@pytest.fixture(scope="module")
def judged(spark):
    day = datetime.datetime(2025, 3, 1, 23, 59)
    # Made-up verdicts: two users, one null type, two days.
    rows = [
        (1, "a", day, "refund", "X", "d", 1, 0, -0.9, -1), (2, "a", day, None, "X", "d", 1, 1, -0.8, -1),
        (3, "a", day + datetime.timedelta(minutes=1), "refund", "Y", "d", 0, 0, -0.5, 1), (4, "b", day, "refund", "Y", "d", 1, 0, -0.4, 1),
    ]
    return spark.createDataFrame(rows, "txn_id long, user_id string, timestamp timestamp_ntz, txn_type string, location string, device string, is_weekend int, geo_device_mismatch int, raw_score double, anomaly_label int")


def test_users_with_flagged_rows_and_their_reasons(spark, judged):
    top = spark.createDataFrame([(1, "f"), (1, "g"), (2, "h"), (2, "g")], "txn_id long, feature string")
    (row,) = review.by_user(judged, top, ["h", "g", "f"]).collect()
    assert (row["user_id"], row["n_txns"], row["n_flagged"]) == ("a", 3, 2) and row["flagged_share"] == pytest.approx(2 / 3)
    assert [tuple(r) for r in row["reasons"]] == [("g", 2), ("h", 1), ("f", 1)]
    assert review.by_user(judged.where("anomaly_label = 1"), top, ["f"]).count() == 0


def test_rates_keep_nulls_and_values_never_flagged(judged):
    found = {(r["dimension"], r["value"]): (r["n_txns"], r["n_flagged"], r["lift"]) for r in review.rates(judged).collect()}
    assert found["txn_type", None] == (1, 1, 2.0) and found["location", "Y"] == (2, 0, 0.0)
    assert found["is_weekend", "1"] == (3, 2, pytest.approx(4 / 3))
    assert {r["lift"] for r in review.rates(judged.where("anomaly_label = 1")).collect()} == {None}


def test_days_of_scores(judged):
    found = {r["day"].day: (r["n_txns"], r["n_flagged"], r["mean_raw_score"]) for r in review.drift(judged).collect()}
    assert found == {1: (3, 2, pytest.approx(-0.7)), 2: (1, 0, -0.5)}


def test_new_transactions_need_past_ones(spark, sf0001):
    assert pipelines.score_new_transactions(spark, sf0001).where("anomaly_label = -1 and anomaly_score >= 0").count() == 0
    with pytest.raises(ValueError, match="no transactions before"):
        pipelines.score_new_transactions(spark, sf0001, datetime.datetime(2000, 1, 1))
