"""Exact path-dependent tree Shapley values of the isolation path length.

Tree output for a row is ``h`` of the leaf it reaches. With features outside a coalition following
both branches of their splits (weighted by each child's share of the parent's training rows), the
expected output is a sum over leaves of ``h_leaf`` times, for each distinct feature on the leaf's path,
either ``a_j`` (the product of the cover ratios of the path's splits on j, when j is absent) or
``b_j`` (1 when the row satisfies all the path's splits on j, else 0, when j is present). Each leaf is
therefore a product game over its path features, whose Shapley value for feature i is

    (b_i - a_i) * sum over S subset of the others of |S|!(d-|S|-1)!/d! * prod_{S} b_j * prod_{rest} a_j

and depends on the row only through the bits ``b``. So for every leaf the values for all ``2^d``
bit patterns are tabulated once (d is at most the depth limit). The leaves below a node share the bits of the path
to it, and the rest follows from the splits below it. Where both together are few bits, one table holds the
sum over all these leaves, so a batch of rows needs one lookup for each feature there. The result is exact:
``base + sum(shap) = mean h``.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators.iforest import ForestArrays
from ledgerlens.session import ship_package


#: Bits of the patterns for which the leaves below a node share one table.
SHARED_BITS = 8
#: Rows that are looked up together.
LOOKED_UP = 4096


@dataclass
class Split:
    """A node above all tables. Its feature has the bit ``slot`` in the pattern of the path, which is ``new`` here or was set before."""

    feature: int
    threshold: float
    slot: int
    new: bool
    below: list  # what follows on the left and on the right


@dataclass
class Table:
    """Shapley values by pattern: the bits of the path to a node, then one for each split below it that goes left."""

    path_bits: int
    splits: list[tuple[int, float]]
    features: list[int]
    values: np.ndarray  # (features, patterns), already divided by the tree count


@dataclass
class ShapTables:
    n_features: int
    base_value: float
    trees: list[Split | Table]


def _passed(pattern: np.ndarray, left: np.ndarray, slot: int, new: bool) -> tuple[np.ndarray, np.ndarray]:
    """The patterns on both sides of a split, where a bit stays set only if the row goes that way."""
    bit = pattern.dtype.type(1 << slot)
    if new:
        return pattern | left * bit, pattern | ~left * bit
    return pattern & ~(~left * bit), pattern & ~(left * bit)


def _product_game_table(a: np.ndarray) -> np.ndarray:
    """Shapley values of product games for all bit patterns.

    ``a``: (leaves, d) zero fractions. Returns (leaves, 2^d, d).
    """
    n_leaves, d = a.shape
    codes = np.arange(2**d)
    bits = ((codes[:, None] >> np.arange(d)[None, :]) & 1).astype(np.float64)  # (2^d, d)
    w = np.array([math.factorial(s) * math.factorial(d - 1 - s) / math.factorial(d) for s in range(d)])
    out = np.zeros((n_leaves, 2**d, d))
    for i in range(d):
        coef = np.zeros((n_leaves, 2**d, d))
        coef[:, :, 0] = 1.0
        for j in range(d):
            if j == i:
                continue
            aj = a[:, j][:, None, None]
            bj = bits[:, j][None, :, None]
            shifted = np.concatenate([np.zeros((n_leaves, 2**d, 1)), coef[:, :, :-1]], axis=2)
            coef = coef * aj + shifted * bj
        total = (coef * w[None, None, :]).sum(axis=2)
        out[:, :, i] = (bits[:, i][None, :] - a[:, i][:, None]) * total
    return out


def build_tables(fa: ForestArrays) -> ShapTables:
    """Tabulate every leaf of the forest (driver side; the forest's size is bounded)."""
    by_size: dict[int, list[tuple[tuple[int, int], list[float]]]] = {}
    base = 0.0
    for t in range(fa.n_trees):
        stack = [(0, {})]
        while stack:
            node, shares = stack.pop()
            f = int(fa.feat[t, node])
            if f < 0:
                by_size.setdefault(len(shares), []).append(((t, node), list(shares.values())))
                base += fa.leaf_h[t, node] * fa.n_samples[t, node] / fa.n_samples[t, 0] / fa.n_trees
                continue
            for child in (2 * node + 1, 2 * node + 2):
                ratio = fa.n_samples[t, child] / fa.n_samples[t, node] if fa.n_samples[t, node] > 0 else 0.0
                stack.append((child, {**shares, f: shares.get(f, 1.0) * ratio}))
    leaves = {}
    for d, found in by_size.items():
        if d:
            h = np.array([fa.leaf_h[at] for at, _ in found]) / fa.n_trees
            games = _product_game_table(np.array([a for _, a in found])) * h[:, None, None]
            leaves.update({at: game for (at, _), game in zip(found, games)})

    def splits(t: int, node: int) -> list[int]:
        return [node, *splits(t, 2 * node + 1), *splits(t, 2 * node + 2)] if fa.feat[t, node] >= 0 else []

    def table(t: int, top: int, path: list[int], below: list[int]) -> Table:
        pattern = np.arange(2 ** (len(path) + len(below)))
        features = path + sorted({int(fa.feat[t, n]) for n in below} - set(path))
        values = np.zeros((len(features), len(pattern)))
        stack = [(top, path, pattern & (2 ** len(path) - 1))]
        while stack:
            node, seen, own = stack.pop()
            f = int(fa.feat[t, node])
            if f >= 0:
                left = (pattern >> (len(path) + below.index(node)) & 1).astype(bool)
                now = seen if f in seen else [*seen, f]
                sides = _passed(own, left, now.index(f), f not in seen)
                stack += [(2 * node + 1, now, sides[0]), (2 * node + 2, now, sides[1])]
            elif seen:
                values[[features.index(s) for s in seen]] += leaves[t, node][own].T
        return Table(len(path), [(int(fa.feat[t, n]), float(fa.thr[t, n])) for n in below], features, values)

    def build(t: int, node: int, path: list[int]) -> Split | Table:
        below = splits(t, node)
        if not below or len(path) + len(below) <= SHARED_BITS:
            return table(t, node, path, below)
        f = int(fa.feat[t, node])
        now = path if f in path else [*path, f]
        return Split(f, float(fa.thr[t, node]), now.index(f), f not in path, [build(t, child, now) for child in (2 * node + 1, 2 * node + 2)])

    return ShapTables(len(fa.features), float(base), [build(t, 0, []) for t in range(fa.n_trees)])


def shap_values(tb: ShapTables, x: np.ndarray, fa: ForestArrays | None = None) -> np.ndarray:
    """Shapley values (rows, features) of the mean path length. With ``fa``, rows are given as its ``inputs``."""
    out = np.zeros((tb.n_features, len(x)))
    for lo in range(0, len(x), LOOKED_UP):
        part, total = np.asfortranarray(x[lo : lo + LOOKED_UP]), out[:, lo : lo + LOOKED_UP]
        goes_left = (lambda f, t: part[:, f] <= t) if fa is None else (lambda f, t: fa.goes_left(part, f, t))
        stack = [(tree, np.zeros(len(part), np.uint32)) for tree in tb.trees]
        while stack:
            node, pattern = stack.pop()
            if isinstance(node, Split):
                stack += zip(node.below, _passed(pattern, goes_left(node.feature, node.threshold), node.slot, node.new))
                continue
            for k, split in enumerate(node.splits, node.path_bits):
                pattern = pattern | goes_left(*split) * np.uint32(1 << k)
            pattern = pattern.astype(np.intp)
            for f, values in zip(node.features, node.values):
                total[f] += values.take(pattern)
    return out.T


def attributions(
    spark: SparkSession,
    rows: DataFrame,
    key: str,
    features: list[str],
    fa: ForestArrays,
    names: list[str] | None = None,
) -> DataFrame:
    """Long table ``key, feature, value, shap, base_value`` (one row per row and feature).

    ``rows`` holds ``key`` and the columns ``features`` (nulls count as 0); ``names`` are the feature
    names reported (default ``features``). The tables are built on the driver once and broadcast.
    """
    ship_package(spark)
    names = list(names or features)
    tb = build_tables(fa)
    bc = spark.sparkContext.broadcast(tb)
    data = rows.select(F.col(key), *[F.coalesce(F.col(f).cast("double"), F.lit(0.0)).alias(f"__x{i}") for i, f in enumerate(features)])
    xcols = [f"__x{i}" for i in range(len(features))]
    pos = [features.index(f) for f in fa.features]

    def run(batches):
        t = bc.value
        for pdf in batches:
            if len(pdf) == 0:
                continue
            x = pdf[xcols].to_numpy(dtype=np.float64)
            sv = shap_values(t, x[:, pos])
            shap_full = np.zeros_like(x)
            shap_full[:, pos] = sv
            n, d = x.shape
            yield pd.DataFrame(
                {
                    key: np.repeat(pdf[key].to_numpy(dtype=np.int64), d),
                    "feature_idx": np.tile(np.arange(d, dtype=np.int32), n),
                    "value": x.reshape(-1),
                    "shap": shap_full.reshape(-1),
                    "base_value": np.full(n * d, t.base_value),
                }
            )

    schema = f"{key} long, feature_idx int, value double, shap double, base_value double"
    out = data.mapInPandas(run, schema)
    name_arr = F.array(*[F.lit(n) for n in names])
    return out.select(
        F.col(key), F.get(name_arr, F.col("feature_idx")).alias("feature"), "feature_idx", "value", "shap", "base_value"
    )


def reasons(spark: SparkSession, rows: DataFrame, key: str, fa: ForestArrays) -> DataFrame:
    """``attributions`` of a forest with categories, for all numbers and the levels that a row has: other levels are 0.

    ``source`` is the category column behind a feature, null for numbers.
    """
    ship_package(spark)
    bc = spark.sparkContext.broadcast((fa, build_tables(fa)))
    numbers = [F.coalesce(F.col(f).cast("double"), F.lit(0.0)).alias(f) for f in fa.numbers]

    def run(batches):
        forest, tables = bc.value
        names = np.array(forest.features, dtype=object)
        sources = np.array(forest.sources, dtype=object)
        for batch in batches:
            for at in range(0, len(batch), LOOKED_UP):
                pdf = batch.iloc[at : at + LOOKED_UP]
                x = forest.inputs(pdf)
                shap, n = shap_values(tables, x, fa=forest), len(forest.numbers)
                features = np.column_stack([np.tile(np.arange(n), (len(pdf), 1)), x[:, n:].astype(np.int64)])
                row, place = np.nonzero(features >= 0)
                f = features[row, place]
                yield pd.DataFrame(
                    {
                        key: pdf[key].to_numpy(dtype=np.int64)[row], "feature": names[f], "source": sources[f], "feature_idx": f.astype(np.int32),
                        "value": np.where(place < n, x[row, place], 1.0), "shap": shap[row, f], "base_value": tables.base_value,
                    }
                )

    schema = f"{key} long, feature string, source string, feature_idx int, value double, shap double, base_value double"
    return rows.select(key, *numbers, *fa.categories).mapInPandas(run, schema)
