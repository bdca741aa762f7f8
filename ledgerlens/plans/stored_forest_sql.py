"""Reference SQL (DuckDB dialect) for scoring with the stored forests.

Each transaction walks every tree with a recursive query over the node table, independently of the
vectorised scoring kernel; the raw score and the labels follow from the path lengths.
"""

from ledgerlens.operators.features import NUMERIC_FEATURES
from ledgerlens.plans.transactions_sql import FEATURE_TABLE_SQL

# Path length of every usable transaction under every stored model.
_PATHS = (
    "WITH RECURSIVE ft AS ("
    + FEATURE_TABLE_SQL.strip()
    + """),
fv AS (
""" + "\n  UNION ALL\n".join(
        f"  SELECT txn_id, '{f}' AS feature, coalesce({f}::DOUBLE, 0.0) AS value FROM ft" for f in NUMERIC_FEATURES
    ) + """
),
walk(model_id, tree_id, txn_id, node_id) AS (
  SELECT t.model_id, t.tree_id, f.txn_id, 0::BIGINT
  FROM (SELECT DISTINCT model_id, tree_id FROM forest_nodes) t, (SELECT txn_id FROM ft) f
  UNION ALL
  SELECT w.model_id, w.tree_id, w.txn_id,
         CASE WHEN v.value <= n.threshold THEN 2 * w.node_id + 1 ELSE 2 * w.node_id + 2 END
  FROM walk w
  JOIN forest_nodes n ON n.model_id = w.model_id AND n.tree_id = w.tree_id AND n.node_id = w.node_id
  JOIN fv v ON v.txn_id = w.txn_id AND v.feature = n.feature
  WHERE n.feature IS NOT NULL
),
cf AS (
  SELECT model_id, tree_id, node_id, depth, n_samples, feature,
         CASE WHEN n_samples <= 1 THEN 0.0 WHEN n_samples = 2 THEN 1.0
              ELSE 2 * (ln(n_samples - 1) + 0.5772156649) - 2.0 * (n_samples - 1) / n_samples END AS c
  FROM forest_nodes
),
psi AS (SELECT model_id, max(c) AS c_psi FROM cf WHERE node_id = 0 GROUP BY model_id),
paths AS (
  SELECT w.model_id, w.txn_id, avg(n.depth + n.c) AS mean_path
  FROM walk w JOIN cf n ON n.model_id = w.model_id AND n.tree_id = w.tree_id AND n.node_id = w.node_id
  WHERE n.feature IS NULL
  GROUP BY w.model_id, w.txn_id
),
scores AS (
  SELECT p.model_id, p.txn_id, p.mean_path, -pow(2.0, -p.mean_path / s.c_psi) AS raw_score
  FROM paths p JOIN psi s USING (model_id)
),
labelled AS (
  SELECT s.*, s.raw_score - q.p AS anomaly_score,
         CASE WHEN s.raw_score - q.p < 0 THEN -1 ELSE 1 END AS anomaly_label
  FROM scores s JOIN (
    SELECT 1 AS model_id, quantile_cont(raw_score, 0.01) AS p FROM scores WHERE model_id = 1
    UNION ALL
    SELECT 2 AS model_id, quantile_cont(raw_score, 0.02) AS p FROM scores WHERE model_id = 2) q USING (model_id)
)
"""
)

IFOREST_SCORES_SQL = _PATHS + "SELECT model_id, txn_id, mean_path, raw_score FROM scores"

SCORED_MODEL_1_SQL = _PATHS + """
SELECT txn_id, raw_score, anomaly_score, anomaly_label FROM labelled WHERE model_id = 1
"""

LABELLED_MODEL_2_SQL = _PATHS + """
SELECT txn_id, anomaly_score, anomaly_label FROM labelled WHERE model_id = 2
"""

FLAGGED_MODEL_1_SQL = _PATHS + """
SELECT l.txn_id, f."timestamp", f.user_id, f.txn_type, f.txn_amount, f.location, f.device, l.anomaly_score
FROM labelled l JOIN ft f USING (txn_id) WHERE l.model_id = 1 AND l.anomaly_label = -1
"""

TOP_50_MODEL_1_SQL = _PATHS + """
SELECT (row_number() OVER (ORDER BY l.anomaly_score, l.txn_id))::INT AS rank, l.txn_id, f."timestamp",
       f.user_id, f.txn_type, f.txn_amount, f.location, f.device, l.anomaly_score, l.anomaly_label
FROM labelled l JOIN ft f USING (txn_id) WHERE l.model_id = 1
ORDER BY rank LIMIT 50
"""

MODEL_1_NODES_SQL = """
SELECT model_id, tree_id, node_id, depth, n_samples, feature, threshold FROM forest_nodes WHERE model_id = 1
"""
