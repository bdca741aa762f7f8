"""Reference SQL (DuckDB dialect) for the profiling jobs."""

from ledgerlens.operators.features import NUMERIC_FEATURES
from ledgerlens.plans.transactions_sql import FEATURE_TABLE_SQL, USABLE_TXNS_CTE

_STACKED = USABLE_TXNS_CTE + """, st AS (
  SELECT 'user_id' AS column_name, user_id AS value FROM filled WHERE user_id IS NOT NULL
  UNION ALL SELECT 'txn_type', txn_type FROM filled WHERE txn_type IS NOT NULL
  UNION ALL SELECT 'location', location FROM filled WHERE location IS NOT NULL
  UNION ALL SELECT 'device', device FROM filled WHERE device IS NOT NULL
)"""

TABLE_PROFILE_SQL = """
WITH n AS (SELECT count(*) AS n_rows FROM txns),
nulls AS (
  SELECT 1 AS position, 'txn_id' AS column_name, 'bigint' AS data_type, count(*) FILTER (WHERE txn_id IS NULL) AS n_null FROM txns
  UNION ALL SELECT 2, 'timestamp', 'timestamp_ntz', count(*) FILTER (WHERE "timestamp" IS NULL) FROM txns
  UNION ALL SELECT 3, 'user_id', 'string', count(*) FILTER (WHERE user_id IS NULL) FROM txns
  UNION ALL SELECT 4, 'txn_type', 'string', count(*) FILTER (WHERE txn_type IS NULL) FROM txns
  UNION ALL SELECT 5, 'txn_amount', 'double', count(*) FILTER (WHERE txn_amount IS NULL OR isnan(txn_amount)) FROM txns
  UNION ALL SELECT 6, 'location', 'string', count(*) FILTER (WHERE location IS NULL) FROM txns
  UNION ALL SELECT 7, 'device', 'string', count(*) FILTER (WHERE device IS NULL) FROM txns
  UNION ALL SELECT 8, 'received_at', 'timestamp_ntz', count(*) FILTER (WHERE received_at IS NULL) FROM txns
)
SELECT position::INT AS position, column_name, data_type, n_rows, n_null, n_rows - n_null AS n_non_null FROM nulls, n
"""

VALUE_COUNTS_SQL = _STACKED + """
SELECT column_name, value, n, row_number() OVER (PARTITION BY column_name ORDER BY n DESC, value) AS rank
FROM (SELECT column_name, value, count(*) AS n FROM st GROUP BY column_name, value)
"""

DISTINCT_VALUES_SQL = _STACKED + """
SELECT column_name, count(*) AS n_distinct, list(value ORDER BY value) AS distinct_values
FROM (SELECT DISTINCT column_name, value FROM st) GROUP BY column_name
"""

_LONG = "WITH ft AS (" + FEATURE_TABLE_SQL.strip() + "), lf AS (\n" + "\n  UNION ALL\n".join(
    f"  SELECT '{f}' AS feature, {i + 1} AS fpos, {f}::DOUBLE AS value FROM ft" for i, f in enumerate(NUMERIC_FEATURES)
) + "\n)"

DESCRIBE_NUMERIC_SQL = _LONG + """
SELECT feature, count(value) AS n, avg(value) AS mean, stddev_samp(value) AS std, min(value) AS min,
       quantile_cont(value, 0.25) AS q25, quantile_cont(value, 0.5) AS q50, quantile_cont(value, 0.75) AS q75,
       max(value) AS max
FROM lf GROUP BY feature
"""

HISTOGRAM_SQL = _LONG + """,
rng AS (
  SELECT feature, CASE WHEN min(value) = max(value) THEN min(value) - 0.5 ELSE min(value) END AS lo,
         CASE WHEN min(value) = max(value) THEN min(value) + 0.5 ELSE max(value) END AS hi
  FROM lf WHERE value IS NOT NULL GROUP BY feature
),
edges AS (
  SELECT r.feature, b.bin, r.lo + b.bin * ((r.hi - r.lo) / 10) AS lower, r.lo + (b.bin + 1) * ((r.hi - r.lo) / 10) AS upper
  FROM rng r, (SELECT range::INT AS bin FROM range(10)) b
)
SELECT e.feature, e.bin, e.lower, e.upper,
       (SELECT count(*) FROM lf l WHERE l.feature = e.feature AND l.value >= e.lower
          AND (l.value < e.upper OR e.bin = 9)) AS n
FROM edges e
"""

CSV_ROUND_TRIP_SQL = USABLE_TXNS_CTE + """
SELECT txn_id, "timestamp", coalesce(user_id, 'No data') AS user_id, coalesce(txn_type, 'No data') AS txn_type,
       txn_amount, coalesce(location, 'No data') AS location, coalesce(device, 'No data') AS device, received_at
FROM cur
"""
