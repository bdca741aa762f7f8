"""Isolation forest: a node table, distributed fitting, scoring and labelling.

A forest is stored as a node table (``model_id, tree_id, node_id, depth, n_samples, feature,
threshold``) with heap numbering: root 0, children of ``i`` at ``2i+1`` (``<=`` threshold) and ``2i+2``.

* Scoring collects the node table of one model to the driver (its size is fixed by the number of trees
  and the depth limit, checked below), broadcasts it as dense arrays, and scores Arrow batches of rows
  on the executors, moving a whole batch down the trees one level at a time.
* Fitting draws a pool of rows by hash (the rows with the smallest ``u(seed:key)``, a distributed
  top-k), gives every tree its own ``psi`` rows from the pool by another hash, shuffles those samples
  on ``tree_id`` and grows each tree in one task. All random choices are hash-derived, so the same
  input and seed give the same forest on any cluster layout.
* Labels shift raw scores by their exact contamination quantile.

Path length of a row in a tree: ``h = depth + c(n_samples)`` at the leaf it reaches, with
``c(m) = 2(ln(m-1) + 0.5772156649) - 2(m-1)/m`` (0 for m <= 1, 1 for m = 2). Raw score:
``-2^(-mean h / c(psi))``; lower is more unusual.
"""

from __future__ import annotations

import hashlib
import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.operators.quantiles import exact_percentiles
from ledgerlens.session import cut_lineage, ship_package

EULER_GAMMA = 0.5772156649
MAX_FOREST_NODES = 5_000_000
#: Rows that go down the trees together.
WALKED = 4096

NODE_SCHEMA = T.StructType(
    [
        T.StructField("model_id", T.LongType()),
        T.StructField("tree_id", T.LongType()),
        T.StructField("node_id", T.LongType()),
        T.StructField("depth", T.IntegerType()),
        T.StructField("n_samples", T.LongType()),
        T.StructField("feature", T.StringType()),
        T.StructField("threshold", T.DoubleType()),
    ]
)


def c_factor(m):
    """Average path length of an unsuccessful search in a binary search tree of ``m`` rows."""
    m = np.asarray(m, dtype=np.float64)
    out = np.zeros_like(m)
    two = m == 2
    big = m > 2
    out[two] = 1.0
    mb = m[big]
    out[big] = 2.0 * (np.log(mb - 1.0) + EULER_GAMMA) - 2.0 * (mb - 1.0) / mb
    return out


@dataclass
class ForestArrays:
    """Dense per-tree arrays of one model, indexed by heap node id."""

    model_id: int
    features: list[str]
    feat: np.ndarray  # (trees, nodes) feature index; -1 at leaves, -2 where no node exists
    thr: np.ndarray  # (trees, nodes) threshold
    leaf_h: np.ndarray  # (trees, nodes) depth + c(n_samples) at leaves
    n_samples: np.ndarray  # (trees, nodes)
    depth: np.ndarray  # (trees, nodes)
    psi: int
    max_depth: int
    # Category column that each feature is a level of, or None for a number. Numbers come first.
    sources: list[str | None] | None = None

    def __post_init__(self):
        sources = self.sources or [None] * len(self.features)
        self.numbers = [f for f, s in zip(self.features, sources) if s is None]
        self.categories = list(dict.fromkeys(s for s in sources if s))
        self.codes = {c: {f[len(c) + 1 :]: i for i, (f, s) in enumerate(zip(self.features, sources)) if s == c} for c in self.categories}
        self.column = np.array([i if s is None else len(self.numbers) + self.categories.index(s) for i, s in enumerate(sources)], dtype=np.int64)
        self.level = np.array([-1 if s is None else i for i, s in enumerate(sources)], dtype=np.int64)

        # For walking down: the left child of each node and the threshold that leads there. A leaf leads to itself.
        node = np.arange(self.feat.shape[1])
        inner = self.feat >= 0
        self.next = np.where(inner, 2 * node + 1, node)
        self.split = np.where(inner, self.thr, np.inf)

    @property
    def n_trees(self) -> int:
        return self.feat.shape[0]

    def inputs(self, rows: pd.DataFrame) -> np.ndarray:
        """The numbers of ``rows``, then for each category column which feature its value is (-1 for none)."""
        x = rows[self.numbers].to_numpy(dtype=np.float64)
        codes = [rows[c].map(self.codes[c]).fillna(-1).to_numpy(dtype=np.float64) for c in self.categories]
        return np.column_stack([x, *codes]) if codes else x

    def goes_left(self, x: np.ndarray, feature: int, threshold: float) -> np.ndarray:
        """Which rows of ``inputs`` a split sends left; a level is 1 where the row has it and 0 elsewhere."""
        value = x[:, self.column[feature]]
        return (value if self.level[feature] < 0 else value == self.level[feature]) <= threshold


def forest_arrays(nodes: pd.DataFrame, features: list[str], model_id: int, categories: list[str] | None = None) -> ForestArrays:
    """The trees of one model. ``features`` names the numbers; levels of ``categories`` follow from the nodes' ``source``."""
    nodes = nodes[nodes["model_id"] == model_id]
    levels = []
    if categories:
        found = {(s, f) for s, f in zip(nodes["source"], nodes["feature"]) if isinstance(s, str)}
        levels = sorted(found, key=lambda k: (categories.index(k[0]), k[1].encode()))
    tree_ids = sorted(nodes["tree_id"].unique())
    tpos = {t: i for i, t in enumerate(tree_ids)}
    max_depth = int(nodes["depth"].max())
    width = 2 ** (max_depth + 1) - 1
    n_t = len(tree_ids)
    feat = np.full((n_t, width), -2, dtype=np.int32)
    thr = np.zeros((n_t, width))
    leaf_h = np.zeros((n_t, width))
    ns = np.zeros((n_t, width))
    dep = np.zeros((n_t, width), dtype=np.int32)
    keys = [(None, f) for f in features] + levels
    fpos = {k: i for i, k in enumerate(keys)}
    sources = nodes["source"].where(nodes["source"].notna(), None) if categories else [None] * len(nodes)
    ti = nodes["tree_id"].map(tpos).to_numpy()
    ni = nodes["node_id"].to_numpy().astype(np.int64)
    is_leaf = nodes["feature"].isna().to_numpy()
    fidx = np.array([-1 if leaf else fpos[s, f] for s, f, leaf in zip(sources, nodes["feature"], is_leaf)], dtype=np.int32)
    feat[ti, ni] = fidx
    thr[ti, ni] = np.nan_to_num(nodes["threshold"].to_numpy(dtype=np.float64))
    ns[ti, ni] = nodes["n_samples"].to_numpy(dtype=np.float64)
    dep[ti, ni] = nodes["depth"].to_numpy()
    leaf_h[ti, ni] = np.where(is_leaf, dep[ti, ni] + c_factor(ns[ti, ni]), 0.0)
    roots = nodes[nodes["node_id"] == 0]
    psi = int(roots["n_samples"].max())
    return ForestArrays(model_id, [f for _, f in keys], feat, thr, leaf_h, ns, dep, psi, max_depth, [s for s, _ in keys])


def mean_path(fa: ForestArrays, x: np.ndarray) -> np.ndarray:
    """Mean ``leaf_h`` of the leaves that each row reaches. All rows go down one tree together, so its nodes stay in the cache."""
    found = [np.zeros(0)]
    feature = np.maximum(fa.feat, 0)
    level = fa.level[feature] if fa.categories else None
    for lo in range(0, len(x), WALKED):
        part = x[lo : lo + WALKED]
        n = len(part)
        # Missing numbers go right, as infinite ones do, but stay at leaves.
        values = np.where(np.isnan(part), np.inf, part).T.ravel()
        start, rows = fa.column[feature] * n, np.arange(n)
        h = np.empty((fa.n_trees, n))
        for t in range(fa.n_trees):
            at = np.zeros(n, dtype=np.int64)
            for _ in range(fa.max_depth):
                value = values.take(start[t].take(at) + rows)
                if level is not None:
                    wanted = level[t].take(at)
                    value = np.where(wanted < 0, value, value == wanted)
                at = fa.next[t].take(at) + (value > fa.split[t].take(at))
            h[t] = fa.leaf_h[t].take(at)
        found.append(np.ascontiguousarray(h.T).mean(axis=1))
    return np.concatenate(found)


def raw_from_path(h: np.ndarray, psi: int) -> np.ndarray:
    return -np.power(2.0, -h / float(c_factor([psi])[0]))


# ---------------------------------------------------------------- node tables


def load_node_table(nodes: DataFrame) -> pd.DataFrame:
    """Bring a node table to the driver after checking its size (a forest does not grow with data)."""
    n = nodes.count()
    if n > MAX_FOREST_NODES:
        raise ValueError(f"forest has {n} nodes, more than {MAX_FOREST_NODES}")
    return nodes.toPandas()


def model_features(nodes_pd: pd.DataFrame, preferred: list[str] | None = None) -> list[str]:
    """The forest's feature order: ``preferred`` names first (in that order), then any others seen."""
    used = sorted(set(nodes_pd["feature"].dropna()))
    pref = list(preferred or [])
    return pref + [f for f in used if f not in pref]


# ---------------------------------------------------------------- scoring

SCORE_SCHEMA = "model_id long, {key} long, mean_path double, raw_score double"


def score(
    spark: SparkSession,
    rows: DataFrame,
    key: str,
    features: list[str],
    forests: list[ForestArrays],
) -> DataFrame:
    """Raw scores of every row under every forest: ``model_id, key, mean_path, raw_score``.

    ``rows`` holds ``key``, the columns ``features`` and the forests' category columns; a null number counts as 0.
    """
    ship_package(spark)
    bc = spark.sparkContext.broadcast(forests)
    categories = dict.fromkeys(c for fa in forests for c in fa.categories)
    data = rows.select(F.col(key), *[F.coalesce(F.col(f).cast("double"), F.lit(0.0)).alias(f) for f in features], *categories)

    def run(batches):
        fs = bc.value
        for pdf in batches:
            if len(pdf) == 0:
                continue
            for fa in fs:
                h = mean_path(fa, fa.inputs(pdf))
                yield pd.DataFrame(
                    {
                        "model_id": np.full(len(pdf), fa.model_id, dtype=np.int64),
                        key: pdf[key].to_numpy(dtype=np.int64),
                        "mean_path": h,
                        "raw_score": raw_from_path(h, fa.psi),
                    }
                )

    return data.mapInPandas(run, SCORE_SCHEMA.format(key=key))


def label(scored: DataFrame, contamination: float, score_col: str = "raw_score") -> DataFrame:
    """``anomaly_score = raw - P`` with P the exact contamination quantile; label -1 below 0, else 1."""
    (p,) = exact_percentiles(scored, score_col, [contamination])
    if p is None:
        p = 0.0
    s = F.col(score_col) - F.lit(p)
    return scored.withColumn("anomaly_score", s).withColumn(
        "anomaly_label", F.when(s < 0, F.lit(-1)).otherwise(F.lit(1)).cast("int")
    )


def lowest(df: DataFrame, order: list[str], k: int, partition: list[str] | None = None) -> DataFrame:
    """The ``k`` first rows in ``order`` (per partition when given), with ``rank`` from 1.

    Spark runs this as a per-task top-k before the shuffle, so only k rows per task move."""
    w = Window.orderBy(*order) if not partition else Window.partitionBy(*partition).orderBy(*order)
    return df.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)


# ---------------------------------------------------------------- fitting


def unit_hash(s: str) -> float:
    """Uniform number in [0, 1) from text: the first 13 hex digits of its MD5 over 2^52."""
    return int(hashlib.md5(s.encode("utf-8")).hexdigest()[:13], 16) / float(2**52)


def unit_hash_col(expr: F.Column) -> F.Column:
    return F.conv(F.substring(F.md5(expr.cast("string")), 1, 13), 16, 10).cast("double") / F.lit(float(2**52))


def grow_tree(x: np.ndarray, tree_id: int, seed: int, psi: int) -> list[tuple]:
    """Grow one isolation tree on the rows ``x``: ``(node_id, depth, n_samples, feature_idx, thr)``."""
    limit = int(math.ceil(math.log2(psi))) if psi > 1 else 0
    out = []
    stack = [(0, 0, np.arange(x.shape[0]))]
    while stack:
        node, depth, rows = stack.pop()
        sub = x[rows]
        lo = sub.min(axis=0) if len(rows) else None
        hi = sub.max(axis=0) if len(rows) else None
        varying = np.nonzero(hi > lo)[0] if len(rows) > 1 else np.array([], dtype=np.int64)
        if len(rows) <= 1 or depth >= limit or len(varying) == 0:
            out.append((node, depth, len(rows), -1, None))
            continue
        f = int(varying[min(int(unit_hash(f"{seed}:{tree_id}:{node}:f") * len(varying)), len(varying) - 1)])
        t = float(lo[f] + unit_hash(f"{seed}:{tree_id}:{node}:t") * (hi[f] - lo[f]))
        go_left = sub[:, f] <= t
        out.append((node, depth, len(rows), f, t))
        stack.append((2 * node + 2, depth + 1, rows[~go_left]))
        stack.append((2 * node + 1, depth + 1, rows[go_left]))
    return out


def tree_samples(data: DataFrame, key: str, seed: int, n_trees: int, psi: int, n: int) -> DataFrame:
    """Rows of every tree: of all ``n`` rows, the ``psi`` with the lowest hash of seed, tree and key.

    Only hashes under a cutoff that about four times ``psi`` rows pass are ranked. A tree that gets its
    ``psi`` rows from these would get the same from all; otherwise the cutoff is widened. The chosen
    keys number trees times ``psi`` whatever the size of the data, so they are sent to every task.
    """
    trees = F.explode(F.sequence(F.lit(0), F.lit(n_trees - 1)).cast("array<long>")).alias("tree_id")
    hashed = data.select(key, trees).withColumn("__v", F.xxhash64(F.lit(seed), "tree_id", key))
    share = min(1.0, (4.0 * psi + 50) / n)
    while True:
        under = hashed if share >= 1.0 else hashed.where(F.col("__v") < F.lit(int(-(2**63) + share * 2**64)))
        chosen = cut_lineage(lowest(under, ["__v", key], psi, ["tree_id"]).select(key, "tree_id"))
        if share >= 1.0 or chosen.count() == n_trees * psi:
            return data.join(F.broadcast(chosen), key, "inner")
        share = min(1.0, share * 4.0)


def fit(
    spark: SparkSession,
    rows: DataFrame,
    key: str,
    features: list[str],
    *,
    n_trees: int = 100,
    max_samples: int = 128,
    seed: int = 42,
    model_id: int = 1,
    categories: list[str] | None = None,
    dropped: DataFrame | None = None,
) -> DataFrame:
    """Grow an isolation forest on ``rows`` (``key`` and feature columns, nulls as 0); node table out.

    Each level of a column in ``categories`` is a 0/1 feature after the numbers, unless ``dropped`` (``source``, ``level``) lists it.
    Only levels that a tree's own rows have can split them, so a tree never sees the others. The node table then has the column ``source``.
    """
    ship_package(spark)
    n = rows.count()
    if n == 0:
        raise ValueError("cannot fit an isolation forest on no rows")
    psi = min(max_samples, n)
    categories = categories or []
    data = rows.select(F.col(key), *[F.coalesce(F.col(f).cast("double"), F.lit(0.0)).alias(f) for f in features], *categories)
    sample = tree_samples(data, key, seed, n_trees, psi, n)
    excluded = set()
    if categories and dropped is not None:
        sample = cut_lineage(sample)
        seen = sample.select(F.inline(F.array(*[F.struct(F.lit(c).alias("source"), F.col(c).alias("level")) for c in categories]))).distinct()
        # At most one for each column of each sampled row, however many levels there are.
        excluded = {(r["source"], r["level"]) for r in dropped.join(F.broadcast(seen), ["source", "level"], "left_semi").select("source", "level").collect()}

    def grow(pdf: pd.DataFrame) -> pd.DataFrame:
        tree_id = int(pdf["tree_id"].iloc[0])
        pdf = pdf.sort_values(key)
        x = pdf[features].to_numpy(dtype=np.float64)
        names, sources = list(features), [None] * len(features)
        for c in categories:
            levels = sorted({v for v in pdf[c] if v is not None and (c, v) not in excluded}, key=str.encode)
            x = np.column_stack([x, *[(pdf[c] == v).to_numpy(dtype=np.float64) for v in levels]])
            names, sources = names + [f"{c}_{v}" for v in levels], sources + [c] * len(levels)
        nodes = grow_tree(x, tree_id, seed, psi)
        grown = pd.DataFrame(
            {
                "model_id": np.full(len(nodes), model_id, dtype=np.int64),
                "tree_id": np.full(len(nodes), tree_id, dtype=np.int64),
                "node_id": np.array([r[0] for r in nodes], dtype=np.int64),
                "depth": np.array([r[1] for r in nodes], dtype=np.int32),
                "n_samples": np.array([r[2] for r in nodes], dtype=np.int64),
                "feature": [names[r[3]] if r[3] >= 0 else None for r in nodes],
                "threshold": [r[4] for r in nodes],
            }
        )
        return grown.assign(source=[sources[r[3]] if r[3] >= 0 else None for r in nodes]) if categories else grown

    schema = T.StructType([*NODE_SCHEMA, *([T.StructField("source", T.StringType())] if categories else [])])
    # The samples are small, so adaptive execution would merge them into one partition and grow every
    # tree in one task; an explicit partition count on tree_id keeps the trees spread over the cores.
    spread = min(n_trees, spark.sparkContext.defaultParallelism * 2)
    return sample.repartition(spread, "tree_id").groupBy("tree_id").applyInPandas(grow, schema)
