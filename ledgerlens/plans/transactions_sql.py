"""Reference SQL (DuckDB dialect) for the transaction jobs, over views named after the input tables.

Each constant states what one job returns, independently of how the Spark plan computes it; the
tests run both and compare.
"""

# Current transactions, filled categories and usable rows, shared by the statements below.
USABLE_TXNS_CTE = """
WITH cur AS (
  SELECT txn_id, "timestamp", user_id, txn_type,
         CASE WHEN isnan(txn_amount) THEN NULL ELSE txn_amount END AS txn_amount,
         location, device, received_at
  FROM (SELECT *, row_number() OVER (PARTITION BY txn_id ORDER BY received_at DESC) AS rn FROM txns)
  WHERE rn = 1
), filled AS (
  SELECT txn_id, "timestamp", user_id, txn_type, txn_amount,
         CASE WHEN location IS NULL OR location = 'None' THEN 'No data' ELSE location END AS location,
         CASE WHEN device IS NULL OR device = 'None' THEN 'No data' ELSE device END AS device,
         received_at
  FROM cur
), usable AS (
  SELECT * FROM filled WHERE user_id IS NOT NULL AND "timestamp" IS NOT NULL
), stats AS (
  SELECT user_id, avg(txn_amount) AS avg_user_transaction_amount,
         stddev_samp(txn_amount) AS std_user_transaction_amount,
         max(txn_amount) AS user_max_transaction_amount
  FROM usable GROUP BY user_id
), ent AS (
  SELECT u.user_id, coalesce(e.h, 0.0) AS transaction_type_entropy
  FROM (SELECT DISTINCT user_id FROM usable) u
  LEFT JOIN (
    SELECT user_id, -sum((c / tot) * ln(c / tot)) AS h
    FROM (SELECT user_id, txn_type, count(*)::DOUBLE AS c,
                 sum(count(*)) OVER (PARTITION BY user_id)::DOUBLE AS tot
          FROM usable WHERE txn_type IS NOT NULL GROUP BY user_id, txn_type)
    GROUP BY user_id) e ON u.user_id = e.user_id
), seq AS (
  SELECT *,
    row_number() OVER w AS seq,
    lag("timestamp") OVER w AS prev_ts,
    lag(location) OVER w AS prev_loc,
    lag(device) OVER w AS prev_dev
  FROM usable
  WINDOW w AS (PARTITION BY user_id ORDER BY "timestamp", txn_id)
), seqf AS (
  SELECT *,
    CASE WHEN prev_ts IS NULL THEN 0.0 ELSE epoch("timestamp") - epoch(prev_ts) END AS time_since_last_txn,
    CASE WHEN prev_ts IS NULL OR location IS DISTINCT FROM prev_loc THEN 1 ELSE 0 END AS is_new_location,
    CASE WHEN prev_ts IS NULL OR (location IS DISTINCT FROM prev_loc AND device IS DISTINCT FROM prev_dev)
         THEN 1 ELSE 0 END AS geo_device_mismatch
  FROM seq
), lcf AS (
  SELECT user_id, (sum(is_new_location) - 1)::DOUBLE / count(*) AS location_change_freq
  FROM seqf GROUP BY user_id
), c24 AS (
  SELECT a.txn_id, count(*) AS txn_count_24hr
  FROM usable a JOIN usable b
    ON a.user_id = b.user_id
   AND b."timestamp" > a."timestamp" - INTERVAL 24 HOUR
   AND (b."timestamp" < a."timestamp" OR (b."timestamp" = a."timestamp" AND b.txn_id <= a.txn_id))
  GROUP BY a.txn_id
)
"""

CURRENT_TXNS_SQL = USABLE_TXNS_CTE + """
SELECT txn_id, "timestamp", user_id, txn_type, txn_amount, location, device, received_at FROM cur
"""

FILLED_TXNS_SQL = USABLE_TXNS_CTE + "SELECT * FROM filled"

TXN_STATUS_SQL = USABLE_TXNS_CTE + """
SELECT txn_id,
  CASE WHEN user_id IS NULL AND "timestamp" IS NULL THEN 'no_user_no_time'
       WHEN user_id IS NULL THEN 'no_user'
       WHEN "timestamp" IS NULL THEN 'no_time' ELSE 'ok' END AS status
FROM filled
"""

CYCLIC_HOUR_SQL = USABLE_TXNS_CTE + """
SELECT txn_id, sin(2 * pi() * hour("timestamp") / 24) AS hour_of_day_sin,
       cos(2 * pi() * hour("timestamp") / 24) AS hour_of_day_cos FROM usable
"""

CALENDAR_FLAGS_SQL = USABLE_TXNS_CTE + """
SELECT txn_id, (isodow("timestamp") - 1)::INT AS day_of_week,
       CASE WHEN isodow("timestamp") >= 6 THEN 1 ELSE 0 END AS is_weekend,
       CASE WHEN hour("timestamp") >= 21 OR hour("timestamp") <= 4 THEN 1 ELSE 0 END AS is_night
FROM usable
"""

USER_AMOUNT_STATS_SQL = USABLE_TXNS_CTE + "SELECT * FROM stats"

USER_TYPE_ENTROPY_SQL = USABLE_TXNS_CTE + "SELECT * FROM ent"

USER_DISTINCT_COUNTS_SQL = USABLE_TXNS_CTE + """
SELECT user_id, count(DISTINCT device) AS device_count, count(DISTINCT location) AS location_count
FROM usable GROUP BY user_id
"""

LOCATION_CHANGE_FREQ_SQL = USABLE_TXNS_CTE + "SELECT * FROM lcf"

MOST_COMMON_LOCATION_SQL = USABLE_TXNS_CTE + """
SELECT user_id, location AS most_common_location FROM (
  SELECT user_id, location, row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, location) AS r
  FROM usable GROUP BY user_id, location) WHERE r = 1
"""

TIME_SINCE_LAST_TXN_SQL = USABLE_TXNS_CTE + "SELECT txn_id, time_since_last_txn FROM seqf"

TXN_COUNT_24HR_SQL = USABLE_TXNS_CTE + "SELECT txn_id, txn_count_24hr FROM c24"

IS_NEW_LOCATION_SQL = USABLE_TXNS_CTE + "SELECT txn_id, is_new_location FROM seqf"

GEO_DEVICE_MISMATCH_SQL = USABLE_TXNS_CTE + "SELECT txn_id, geo_device_mismatch FROM seqf"

AMOUNT_ZSCORE_SQL = USABLE_TXNS_CTE + """
SELECT u.txn_id,
  CASE WHEN s.std_user_transaction_amount IS NULL OR s.std_user_transaction_amount = 0 THEN NULL
       ELSE (u.txn_amount - s.avg_user_transaction_amount) / s.std_user_transaction_amount END AS amount_zscore
FROM usable u JOIN stats s USING (user_id)
"""

AMOUNT_TO_AVG_RATIO_SQL = USABLE_TXNS_CTE + """
SELECT u.txn_id,
  CASE WHEN s.avg_user_transaction_amount IS NULL OR s.avg_user_transaction_amount = 0 THEN NULL
       ELSE u.txn_amount / s.avg_user_transaction_amount END AS amount_to_avg_ratio
FROM usable u JOIN stats s USING (user_id)
"""

USER_TIMELINE_SQL = USABLE_TXNS_CTE + """
SELECT user_id, seq, txn_id, "timestamp" FROM seqf ORDER BY user_id, "timestamp", txn_id
"""

ATTACH_USER_PROFILE_SQL = USABLE_TXNS_CTE + """
SELECT u.txn_id, u.user_id, s.avg_user_transaction_amount, s.std_user_transaction_amount,
       s.user_max_transaction_amount, e.transaction_type_entropy
FROM usable u JOIN stats s USING (user_id) JOIN ent e USING (user_id)
"""

FEATURE_TABLE_SQL = USABLE_TXNS_CTE + """
SELECT f.txn_id, f."timestamp", f.user_id, f.txn_type, f.txn_amount, f.location, f.device,
  s.avg_user_transaction_amount, s.std_user_transaction_amount, s.user_max_transaction_amount,
  e.transaction_type_entropy,
  sin(2 * pi() * hour(f."timestamp") / 24) AS hour_of_day_sin,
  cos(2 * pi() * hour(f."timestamp") / 24) AS hour_of_day_cos,
  (isodow(f."timestamp") - 1)::INT AS day_of_week,
  CASE WHEN isodow(f."timestamp") >= 6 THEN 1 ELSE 0 END AS is_weekend,
  CASE WHEN hour(f."timestamp") >= 21 OR hour(f."timestamp") <= 4 THEN 1 ELSE 0 END AS is_night,
  f.time_since_last_txn, c.txn_count_24hr, l.location_change_freq, f.is_new_location, f.geo_device_mismatch,
  CASE WHEN s.std_user_transaction_amount IS NULL OR s.std_user_transaction_amount = 0 THEN NULL
       ELSE (f.txn_amount - s.avg_user_transaction_amount) / s.std_user_transaction_amount END AS amount_zscore,
  CASE WHEN s.avg_user_transaction_amount IS NULL OR s.avg_user_transaction_amount = 0 THEN NULL
       ELSE f.txn_amount / s.avg_user_transaction_amount END AS amount_to_avg_ratio
FROM seqf f JOIN stats s USING (user_id) JOIN ent e USING (user_id) JOIN lcf l USING (user_id)
JOIN c24 c USING (txn_id)
"""

SELECTED_FEATURES_SQL = (
    "WITH ft AS ("
    + FEATURE_TABLE_SQL.strip()
    + """)
SELECT txn_id, txn_amount, avg_user_transaction_amount, std_user_transaction_amount,
  user_max_transaction_amount, transaction_type_entropy, hour_of_day_sin, hour_of_day_cos, day_of_week,
  is_weekend, is_night, time_since_last_txn, txn_count_24hr, location_change_freq, is_new_location,
  geo_device_mismatch, amount_zscore, amount_to_avg_ratio FROM ft
"""
)
