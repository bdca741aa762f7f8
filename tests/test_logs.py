"""Log parsing of worked lines, and the laws of the parsed table and the quarantine."""

import itertools
import time
import unicodedata
from datetime import datetime

from pyspark.sql import functions as F

from ledgerlens.operators import logs as LG
from ledgerlens.plans import logs as P

FIELDS = ["timestamp", "user_id", "txn_type", "txn_amount", "location", "device"]

# Made-up log lines of each shape, with the outcome and the fields that the rules give them: an amount needs
# a decimal point, free-form places are one ASCII word, and dates that don't exist are missing.
WORKED = [
    ('2025-03-01 09:15:00::user1001::withdrawal::120.50::Leeds::Huawei P30', 'strict', ('2025-03-01 09:15:00', 'user1001', 'withdrawal', 120.5, 'Leeds', 'Huawei P30')),
    ('1/3/2025 :: usr:user1002 :: DEPOSIT :: 75 :: Cardiff :: Nokia 3310', 'strict', ('2025-03-01 00:00:00', 'user1002', 'deposit', None, 'Cardiff', 'Nokia 3310')),
    ('2025-03-01 22:00:00::user1003::refund::9.99::None::Xiaomi Mi 11', 'fallback', ('2025-03-01 22:00:00', 'user1003', 'refund', 9.99, 'No data', 'Xiaomi Mi 11')),
    ('2025-03-02 04:59:59::user1003::debit::10.00::Glasgow::None', 'fallback', ('2025-03-02 04:59:59', 'user1003', 'debit', 10.0, 'Glasgow', 'No data')),
    ('usr:user1004|top-up|£45.10|Glasgow|2025-03-02 08:00:00|Nokia 3310', 'fallback', ('2025-03-02 08:00:00', 'user1004', 'top-up', 45.1, 'Glasgow', 'Nokia 3310')),
    ('2025-03-02 10:30:00 >> [user1005] Transfer amt=€300.25 - Liverpool // dev:Samsung Galaxy S10', 'fallback', ('2025-03-02 10:30:00', 'user1005', 'transfer', 300.25, 'Liverpool', 'Samsung Galaxy S10')),
    ('02/03/2025 11:00:00 user:user1006 cashout 88.00$ from ATM: Birmingham <Huawei P30>', 'fallback', ('2025-03-02 11:00:00', 'user1006', 'cashout', 88.0, 'Birmingham', 'Huawei P30')),
    ('2025-03-03 user1007 purchase 5.25 at Leeds | Device= Xiaomi Mi 11 ##', 'fallback', ('2025-03-03 00:00:00', 'user1007', 'purchase', 5.25, 'Leeds', 'Xiaomi Mi 11')),
    ('03-03-2025 12:00:00 user1008 debit 1,234.56 in Cardiff', 'fallback', (None, 'user1008', 'debit', 234.56, 'Cardiff', 'No data')),
    ('2025-03-03T12:00:00 user1009 refund -7.50 @ New York', 'fallback', ('2025-03-03 00:00:00', 'user1009', 'refund', 7.5, 'New', 'York')),
    ('2025-03-04 09:00:00:::user1010:::debit:::3.00:::Leeds:::Nokia 3310', 'strict', ('2025-03-04 09:00:00', ':user1010', ':debit', None, ':Leeds', ':Nokia 3310')),
    ('2025-03-04 08:00:00 user1011 deposit 50 Leeds', 'partial', ('2025-03-04 08:00:00', 'user1011', 'deposit', None, 'No data', 'No data')),
    ('ref 12.50 Leeds', 'empty_record', (None, None, None, 12.5, 'Leeds', 'No data')),
    ('MALFORMED_LOG', 'junk', (None, None, None, None, None, None)),
    ('""', 'junk', (None, None, None, None, None, None)),
    ('   \t ', 'junk', (None, None, None, None, None, None)),
    ('01/03/2025 07:30:42 user:user1 purchase 1464.43$ from ATM: Grünwick <Kestrel X2>', 'fallback', ('2025-03-01 07:30:42', 'user1', 'purchase', 1464.43, 'ATM', 'Grünwick <Kestrel X2')),
    ('2025-04-31 10:00:00::user2::debit::1.00::Leeds::A', 'strict', (None, 'user2', 'debit', 1.0, 'Leeds', 'A')),
    ('2025-02-29::user2::debit::1.00::Leeds::A', 'strict', (None, 'user2', 'debit', 1.0, 'Leeds', 'A')),
    ('1.2.3 Leeds user5 debit', 'fallback', (None, 'user5', 'debit', 1.2, 'Leeds', 'user5 debit')),
    ('user6 refund 12.50 from', 'fallback', (None, 'user6', 'refund', 12.5, 'from', 'No data')),
    ('user7 purchase 3.10 at ab 4.20 to Kesford <X1>', 'fallback', (None, 'user7', 'purchase', 3.1, 'Kesford', 'X1')),
    ('\xa0user8 top-Up 9.99 @@ Dunmere dev:\tNimbus 4G##\xa0', 'fallback', (None, 'user8', 'top-up', 9.99, 'Dunmere', 'Nimbus 4G')),
    ('9/3/2025 7:5:3::user9::Purchase::1.5::Leeds::', 'strict', ('2025-03-09 07:05:03', 'user9', 'purchase', 1.5, 'Leeds', '')),
    ('::::::::::', 'empty_record', (None, '', '', None, '', '')),
    ('USER777 Deposit 15.00 at New Harlow 2025-03-05 10:00:00 / <Orion Note 8>', 'fallback', ('2025-03-05 10:00:00', 'USER777', 'deposit', 15.0, 'New', 'Harlow 2025-03-05 10:00:00 / <Orion Note 8')),
]


def test_worked_lines(spark):
    rows = [(i, "f.csv", i + 3, line) for i, (line, _, _) in enumerate(WORKED)]
    df = spark.createDataFrame(rows, "line_id long, log_file string, line_no long, raw_log string")
    got = {r["line_id"]: r for r in LG.classify_lines(df).collect()}
    for i, (line, outcome, (time, *fields)) in enumerate(WORKED):
        expected = [time and datetime.fromisoformat(time), *fields]
        assert (got[i]["outcome"], [got[i][f] for f in FIELDS]) == (outcome, expected), line


def test_long_separator_runs_never_stall(spark):
    # Made-up pathological lines: long separator runs with no place after them.
    lines = ["user1 debit 1.00 " + "-" * 20000, "user1 debit 1.00 " + "- " * 10000 + "é", "|" * 20000,
             "user2 debit 2.00" + " at" * 5000 + " 7"]
    df = spark.createDataFrame([(i, "f.csv", i + 3, s) for i, s in enumerate(lines)],
                               "line_id long, log_file string, line_no long, raw_log string")
    out = {r["line_id"]: r for r in LG.classify_lines(df).collect()}
    assert out[0]["outcome"] == "partial" and out[0]["location"] == "No data"
    assert out[2]["outcome"] == "empty_record"
    assert out[3]["location"] == "No data"


def test_long_lines_take_seconds(spark):
    # Made-up lines of up to two million characters: digits without end, amounts without a place, and runs before one.
    lines = [
        ("user1 debit " + "7" * 2_000_000, None, "No data"),
        ("user1 debit " + "7" * 1_000_000 + ".25 Leeds", None, "Leeds"),
        ("user1 debit" + " 1.25" * 200_000 + " at Leeds", 1.25, "Leeds"),
        ("user1 debit" + " 1.25 to" * 100_000, 1.25, "No data"),
        ("user1 debit 1" + ".2" * 400_000 + " Leeds", 1.2, "Leeds"),
        ("user1 debit 1.25" + " - at" * 200_000 + " Leeds", 1.25, "Leeds"),
        ("user1 debit 1.25" + " - from:" * 100_000, 1.25, "from"),
        ("user1 debit 1.25 " + "x" * 1_000_000, 1.25, "x" * 1_000_000),
        ("2025-" * 300_000 + " user1", None, "No data"),
        ("1.25::" * 300_000 + "user", 1.25, "user"),
    ]
    df = spark.createDataFrame([(i, "f.csv", i + 3, line) for i, (line, _, _) in enumerate(lines)], "line_id long, log_file string, line_no long, raw_log string")
    started = time.time()
    got = {r["line_id"]: r for r in LG.classify_lines(df).select("line_id", "txn_amount", "location").collect()}
    assert time.time() - started < 60
    for i, (_, amount, place) in enumerate(lines):
        assert got[i]["location"] == place and (i == 1 or got[i]["txn_amount"] == amount)


def test_shapes_of_incomplete_lines(spark, sf0001):
    def shape(line):
        kinds = ["a" if unicodedata.category(c)[0] == "L" else "9" if c in "0123456789" else c for c in line]
        return "".join(k for k, _ in itertools.groupby(kinds))

    lines = LG.classify_lines(P.log_lines(spark, sf0001)).collect()
    expected = {}
    for r in sorted(lines, key=lambda r: r["line_id"]):
        lost = [r["kind"] == "empty_record" or r[c] in (None, "", "No data") for c in FIELDS]
        if r["kind"] in ("record", "empty_record") and any(lost):
            counts = expected.setdefault(shape(r["line"]), [0] * 8 + [r["line_id"]])
            for i, n in enumerate([1, r["kind"] == "empty_record", *lost]):
                counts[i] += n
    got = {r["shape"]: list(r[1:]) for r in P.incomplete_log_shapes(spark, sf0001).collect()}
    assert got == expected and sum(c[1] for c in got.values()) == sum(r["kind"] == "empty_record" for r in lines)


def test_every_line_once(spark, sf001):
    parsed = P.parse_log_files(spark, sf001)
    quarantined = P.quarantine_log_lines(spark, sf001)
    total = P.log_lines(spark, sf001).count()
    ids = parsed.select(F.col("row_id").alias("id")).unionByName(quarantined.select(F.col("line_id").alias("id")))
    assert ids.count() == total
    assert ids.distinct().count() == total
    rep = P.parse_quality_report(spark, sf001).collect()
    for r in rep:
        assert r["n_lines"] == sum(r[c] for c in ["n_header", "n_junk", "n_empty", "n_strict", "n_fallback", "n_partial"])


def test_partitioning_does_not_matter(spark, sf001):
    a = sorted(map(tuple, P.parse_logs(spark, sf001).collect()))
    lines = P.log_lines(spark, sf001).repartition(13)
    b = sorted(map(tuple, LG.parsed_records(LG.classify_lines(lines)).select(
        F.col("row_id").alias("line_id"), "parse_mode", *FIELDS).collect()))
    assert a == b
