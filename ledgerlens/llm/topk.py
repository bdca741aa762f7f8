"""Exact best matches by inner product, from an impact-ordered index.

Queries and candidates meet in blocks. In a block, the components of the candidates are posted by
quantised impact: how far a component lies above its dimension's smallest value or, for queries with a
negative weight there, below the largest. Segments of equal impact are processed from the highest down. After each, a
candidate's score has a lower and an upper bound. Candidates whose upper bound is below the k-th lower one
are out for certain; once few remain, these are scored exactly.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.session import ship_package

LEVELS = 16
CANDIDATES, QUERIES = 1024, 2048
#: Possible members per wanted result at which exact scoring is cheaper than another segment.
FEW = 4


def possible_members(queries: np.ndarray, vectors: np.ndarray, own: np.ndarray, k: int) -> np.ndarray:
    """Which candidates may be among the ``k`` best of each query. ``own`` marks pairs that don't count."""
    low, high = vectors.min(0), vectors.max(0)
    reach = np.tile((high - low + 1.0) / LEVELS, 2)
    impacts = np.minimum(np.hstack([vectors - low, high - vectors]) / reach, LEVELS - 1).astype(np.int8)
    weights = np.hstack([np.maximum(queries, 0), np.maximum(-queries, 0)]) * reach
    total = weights.sum(1, keepdims=True)
    least = np.zeros(own.shape)
    seen = np.zeros(own.shape)
    possible = ~own
    if len(vectors) <= k:
        return possible
    for level in range(LEVELS - 1, 0, -1):
        segment = impacts == level
        if not segment.any():
            continue
        met = weights @ segment.T.astype(np.float64)
        least += level * met
        seen += met
        most = least + seen + level * (total - seen)
        bound = np.partition(np.where(own, -np.inf, least), -k, axis=1)[:, -k, None]
        possible = (most >= bound - 1e-9 * (total * LEVELS + 1)) & ~own
        if possible.sum() <= FEW * k * len(queries):
            break
    return possible


def _matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    lists = column.combine_chunks()
    lists = pa.concat_arrays(lists.chunks) if isinstance(lists, pa.ChunkedArray) else lists
    sizes = np.diff(lists.offsets.to_numpy())
    out = np.zeros((len(sizes), width), np.int64)
    place = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    out[np.repeat(np.arange(len(sizes)), sizes), place] = lists.flatten().to_numpy()
    return out


def best_matches(df: DataFrame, queries: DataFrame, k: int = 5, key: str = "vec_id", vector: str = "embedding", scale: int = 256) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score`` of the ``k`` rows of ``df`` that match each query best.

    Components x count as floor(``scale`` * x). Ties go to the smaller key, and a row is no match of its own
    key. Vectors that are null or hold a null or non-finite component take no part; short ones end in zeros.
    Repeated rows of a key count as one.
    """
    ship_package(df.sparkSession)
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("long")).alias("vector")
    tidy = lambda rows: rows.where(F.col(vector).isNotNull() & finite & F.col(key).isNotNull()).select(F.col(key).cast("long").alias("id"), whole)
    blocks = [max(1, -(-rows.count() // size)) for rows, size in ((queries, QUERIES), (df, CANDIDATES))]
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    part = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    asked = tidy(queries).withColumn("q", part(blocks[0])).withColumn("c", every(blocks[1]))
    posted = tidy(df).withColumn("c", part(blocks[1])).withColumn("q", every(blocks[0]))

    def match(left: pa.Table, right: pa.Table) -> pa.Table:
        names = ["query_id", "vec_id", "score"]
        tables = [(t["id"].to_numpy(), t["vector"]) for t in (left, right)]
        if not len(left) or not len(right):
            return pa.table({n: pa.array([], pa.int64()) for n in names})
        width = max(pc.max(pc.list_value_length(column)).as_py() for _, column in tables)
        (asked_ids, asked_vectors), (ids, vectors) = [(i[u], _matrix(c, width)[u]) for i, c in tables for u in [np.unique(i, return_index=True)[1]]]
        query, at = np.nonzero(possible_members(asked_vectors, vectors, asked_ids[:, None] == ids, k)) if width else np.nonzero(asked_ids[:, None] != ids)
        scores = np.einsum("ij,ij->i", asked_vectors[query], vectors[at])
        order = np.lexsort((ids[at], -scores, query))
        place = np.arange(len(order)) - np.searchsorted(query[order], query[order])
        best = order[place < k]
        return pa.table({n: pa.array(v, pa.int64()) for n, v in zip(names, (asked_ids[query[best]], ids[at[best]], scores[best]))})

    found = asked.groupBy("q", "c").cogroup(posted.groupBy("q", "c")).applyInArrow(match, "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
