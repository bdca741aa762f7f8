"""Reference SQL (DuckDB dialect) for indicator encoding, feature selection and scaling."""

from ledgerlens.operators.features import NUMERIC_FEATURES
from ledgerlens.operators.prep import MINMAX_COLUMNS, ROBUST_COLUMNS, SCALED_ORDER, STANDARD_COLUMNS
from ledgerlens.plans.transactions_sql import FEATURE_TABLE_SQL, USABLE_TXNS_CTE

_FT = "WITH ft AS (" + FEATURE_TABLE_SQL.strip() + ")"

# Numeric features in long form: one row per transaction and feature.
_LONG = _FT + """, lf AS (
""" + "\n  UNION ALL\n".join(
    f"  SELECT txn_id, '{f}' AS feature, {i + 1} AS fpos, {f}::DOUBLE AS value FROM ft"
    for i, f in enumerate(NUMERIC_FEATURES)
) + """
)"""

ONE_HOT_SQL = USABLE_TXNS_CTE + """
SELECT txn_id, 'txn_type_' || txn_type AS feature FROM usable WHERE txn_type IS NOT NULL
UNION ALL SELECT txn_id, 'location_' || location FROM usable WHERE location IS NOT NULL
UNION ALL SELECT txn_id, 'device_' || device FROM usable WHERE device IS NOT NULL
"""

VARIANCE_REPORT_SQL = _LONG + """
SELECT feature, variance, coalesce(variance < 0.01, false) AS below_threshold,
       (row_number() OVER (ORDER BY variance ASC NULLS LAST, feature))::INT AS rank
FROM (SELECT feature, var_pop(value) AS variance FROM lf GROUP BY feature)
"""

DROP_LOW_VARIANCE_SQL = _LONG + """
SELECT feature, sample_variance, coalesce(sample_variance < 0.01, false) AS dropped
FROM (SELECT feature, min(fpos) AS fpos, var_samp(value) AS sample_variance FROM lf GROUP BY feature)
ORDER BY fpos
"""


def _scaled_select(cols: list[str]) -> str:
    parts = []
    for c in cols:
        if c in STANDARD_COLUMNS:
            parts.append(
                f"({c} - (SELECT avg({c}) FROM ft)) / coalesce(nullif((SELECT stddev_pop({c}) FROM ft), 0), 1) AS {c}"
            )
        elif c in MINMAX_COLUMNS:
            parts.append(
                f"({c} - (SELECT min({c}) FROM ft))::DOUBLE / coalesce(nullif((SELECT max({c}) - min({c}) FROM ft), 0), 1)"
                f" AS {c}"
            )
        else:
            parts.append(
                f"({c} - (SELECT quantile_cont({c}, 0.5) FROM ft)) / coalesce(nullif((SELECT quantile_cont({c}, 0.75)"
                f" - quantile_cont({c}, 0.25) FROM ft), 0), 1) AS {c}"
            )
    return ", ".join(parts)


STANDARD_SCALE_SQL = _FT + f"SELECT txn_id, {_scaled_select(STANDARD_COLUMNS)} FROM ft"
MINMAX_SCALE_SQL = _FT + f"SELECT txn_id, {_scaled_select(MINMAX_COLUMNS)} FROM ft"
ROBUST_SCALE_SQL = _FT + f"SELECT txn_id, {_scaled_select(ROBUST_COLUMNS)} FROM ft"

SCALE_FEATURES_SQL = (
    _FT
    + f", sc AS (SELECT txn_id, {_scaled_select(SCALED_ORDER)} FROM ft)\n"
    + "\nUNION ALL\n".join(f"SELECT txn_id, '{c}' AS feature, {c}::DOUBLE AS value FROM sc" for c in SCALED_ORDER)
)

# Candidate columns: numeric features kept by the variance filter, then every indicator level.
_CANDIDATES = _LONG + """,
kept AS (SELECT feature, min(fpos) AS fpos FROM lf GROUP BY feature
         HAVING var_samp(value) IS NULL OR var_samp(value) >= 0.01),
lv AS (
  SELECT DISTINCT 1 AS cpos, 'txn_type' AS col, txn_type AS level FROM ft WHERE txn_type IS NOT NULL
  UNION ALL SELECT DISTINCT 2, 'location', location FROM ft WHERE location IS NOT NULL
  UNION ALL SELECT DISTINCT 3, 'device', device FROM ft WHERE device IS NOT NULL
),
cand AS (
  SELECT feature, row_number() OVER (ORDER BY grp, k1, k2) AS pos, col, level FROM (
    SELECT feature, 0 AS grp, fpos AS k1, '' AS k2, NULL AS col, NULL AS level FROM kept
    UNION ALL
    SELECT col || '_' || level, 1, cpos, level, col, level FROM lv)
),
cv AS (
  SELECT c.pos, c.feature, l.txn_id, l.value FROM cand c JOIN lf l ON l.feature = c.feature WHERE c.col IS NULL
  UNION ALL
  SELECT c.pos, c.feature, f.txn_id,
         CASE WHEN (c.col = 'txn_type' AND f.txn_type = c.level) OR (c.col = 'location' AND f.location = c.level)
                OR (c.col = 'device' AND f.device = c.level) THEN 1.0 ELSE 0.0 END
  FROM cand c, ft f WHERE c.col IS NOT NULL
),
pairs AS (
  SELECT a.feature AS feature_a, b.feature AS feature_b, a.pos::INT AS pos_a, b.pos::INT AS pos_b,
         CASE WHEN count(*) < 2 OR var_pop(a.value) = 0 OR var_pop(b.value) = 0 THEN NULL
              ELSE greatest(-1.0, least(1.0, corr(a.value, b.value))) END AS r
  FROM cv a JOIN cv b ON a.txn_id = b.txn_id AND a.pos < b.pos
  WHERE a.value IS NOT NULL AND b.value IS NOT NULL
  GROUP BY a.feature, b.feature, a.pos, b.pos
)"""

CORRELATION_MATRIX_SQL = _CANDIDATES + "\nSELECT feature_a, feature_b, pos_a, pos_b, r FROM pairs"

DROP_CORRELATED_SQL = _CANDIDATES + """
SELECT c.feature, c.pos::INT AS position,
       EXISTS (SELECT 1 FROM pairs p WHERE p.feature_b = c.feature AND p.r > 0.9) AS dropped
FROM cand c ORDER BY c.pos
"""
