"""Text quality as a ranking learned from preferences.

A document labelled good is preferred to one labelled bad. Bradley-Terry's model gives each document a
strength, here linear in properties of its text, and the chance that one is preferred is the logistic
function of the difference. Documents are then accepted above a quantile of the strengths.

Every labelled document is compared with all of the other kind. As only strengths matter there, documents are summed up in
groups of nearly equal strength, and each document meets the groups of the other kind.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.llm.blocks import slice_hashes, text_blocks, word_starts
from ledgerlens.operators.quantiles import exact_percentiles
from ledgerlens.session import cut_lineage, ship_package

#: Groups of nearly equal strength that the documents of each kind are summed up in.
GROUPS = 128
#: Score of a document whose strength lies exactly at the accepting quantile.
ACCEPT = 0.3


def text_properties(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One row of properties for each text: shares of its bytes or words, and their square roots."""
    rows = len(offsets) - 1
    byte = np.arange(256)
    upper, digit = (byte >= 65) & (byte <= 90), (byte >= 48) & (byte <= 57)
    letter = upper | (byte >= 97) & (byte <= 122) | (byte >= 128)
    marks = {m: byte == ord(m) for m in "!?.,|"}
    symbol = ~letter & ~digit & (byte > 32) & ~np.any(list(marks.values()), axis=0)
    sizes = np.diff(offsets)

    starts, inside = word_starts(data, offsets)
    owner = np.searchsorted(offsets, starts, "right") - 1
    words = np.bincount(owner, minlength=rows)
    hashes = slice_hashes(data, starts, inside)
    length = np.add.reduceat(inside, starts, dtype=np.int64) if len(starts) else starts
    by_word = lambda found: np.bincount(owner[found], minlength=rows) / np.maximum(words, 1)
    again = [np.append(np.zeros(k, bool), (hashes[k:] == hashes[:-k]) & (owner[k:] == owner[:-k]))[: len(starts)] for k in (1, 2)]
    first = np.zeros(len(starts), bool)
    first[np.unique(hashes ^ (owner.astype(np.uint64) << np.uint64(40)), return_index=True)[1]] = True

    count = lambda table: np.diff(np.append(0, np.cumsum(table[data], dtype=np.int64))[offsets])
    shares = [count(t) / np.maximum(sizes, 1) for t in (upper, digit, symbol)]
    shares += [np.minimum(1, count(t) / np.maximum(words, 1)) for t in marks.values()]
    shares += [by_word(length <= 3), by_word(length > 12), by_word(~first), *map(by_word, again)]
    table = np.stack([*shares, np.minimum(1, np.log1p(words) / 10)], axis=1)
    return np.hstack([table, np.sqrt(table)])


@dataclass
class Ranking:
    """Weights of the properties, and the strength at which documents are accepted."""

    weights: np.ndarray
    cut: float

    def scores(self, properties: np.ndarray) -> np.ndarray:
        """Chance of being preferred to a document at the cut, moved so that the cut itself scores ``ACCEPT``."""
        if not len(self.weights):
            return np.ones(len(properties))
        above = properties @ self.weights - self.cut + np.log(ACCEPT / (1 - ACCEPT))
        return 1 / (1 + np.exp(-np.clip(above, -500, 500)))


def _total(rows: DataFrame, shape: tuple[int, ...], part: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> np.ndarray:
    """Sum of ``part(properties, good)`` over all rows, added up inside the tasks first."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(shape)
        for batch in batches:
            if len(batch):
                total += part(np.stack(batch["properties"]), batch["good"].to_numpy() == 1)
        place = np.flatnonzero(total)
        yield pd.DataFrame({"place": place, "part": total.ravel()[place]})

    found = rows.mapInPandas(run, "place long, part double").groupBy("place").agg(F.sum("part").alias("part")).toPandas()
    total = np.zeros(int(np.prod(shape)))
    total[found["place"]] = found["part"]
    return total.reshape(shape)


def learn_ranking(rows: DataFrame, reject: float | None = None) -> Ranking:
    """Fit by Newton steps on the mean logistic loss of all pairs of one good and one bad document.

    ``rows`` holds ``properties`` and ``good`` (1 or 0) of each document. ``reject`` is the share of documents below the cut;
    by default that of the bad ones. Without both kinds there is nothing to prefer, and every document scores 1.
    """
    counts = {r["good"]: r["count"] for r in rows.groupBy("good").count().collect()}
    if len(counts) < 2:
        return Ranking(np.zeros(0), 0.0)
    n, pairs = sum(counts.values()), counts[0] * counts[1]
    width = len(rows.first()["properties"])
    with_one = lambda x: np.column_stack([np.ones(len(x)), x])
    moments = _total(rows, (width + 1, width + 1), lambda x, good: with_one(x).T @ with_one(x)) / n
    mean, spread = moments[0, 1:], moments[1:, 1:] - np.outer(moments[0, 1:], moments[0, 1:])
    weights = np.zeros(width)
    for _ in range(25):
        middle, scale = mean @ weights, 2 * np.sqrt(max(weights @ spread @ weights, 1e-18))

        def grouped(x: np.ndarray, good: np.ndarray) -> np.ndarray:
            z = (x @ weights - middle) / scale
            group = np.minimum((0.5 + z / np.sqrt(1 + z * z) / 2) * GROUPS, GROUPS - 1).astype(int)
            sums = np.zeros((2, GROUPS, width + 1))
            np.add.at(sums, (good.astype(int), group), with_one(x))
            return sums

        sums = _total(rows, (2, GROUPS, width + 1), grouped)
        size = sums[:, :, 0]
        centre = sums[:, :, 1:] / np.maximum(size, 1)[:, :, None]

        def against(x: np.ndarray, good: np.ndarray) -> np.ndarray:
            """Slope, then what the documents' own properties and those of their counterparts add to the bend."""
            out = np.zeros((1 + 2 * width, width))
            for kind, sign in ((0, -1), (1, 1)):
                own = x[good == bool(kind)]
                gap = sign * ((own @ weights)[:, None] - (centre[1 - kind] @ weights)[None, :])
                wrong = 1 / (1 + np.exp(np.clip(gap, -500, 500)))
                bend = wrong * (1 - wrong) * size[1 - kind]
                out[0] += sign * (wrong @ size[1 - kind]) @ own
                out[1 : 1 + width] += (own * bend.sum(axis=1)[:, None]).T @ own
                out[1 + width :] += own.T @ (bend @ centre[1 - kind])
            return out

        found = _total(rows, (1 + 2 * width, width), against) / pairs
        slope = found[0] - 1e-4 * weights
        # Both kinds add each product of a good and a bad document once, in either order.
        bend = found[1 : 1 + width] - (found[1 + width :] + found[1 + width :].T) / 2 + 1e-4 * np.eye(width)
        step = np.linalg.solve(bend, slope)
        weights = weights + step * min(1, 5 / max(np.abs(step).max(), 1e-9))
        if np.abs(step).max() < 1e-3:
            break
    strength = F.pandas_udf(lambda p: pd.Series(np.stack(p) @ weights if len(p) else [], dtype="float64"), "double")
    strengths = cut_lineage(rows.select(strength("properties").alias("strength")))
    (cut,) = exact_percentiles(strengths, "strength", [counts[0] / n if reject is None else reject])
    return Ranking(weights, cut)


def _map(df: DataFrame, text: str, name: str, kind: T.DataType, make) -> DataFrame:
    ship_package(df.sparkSession)
    kept = [f for f in df.schema if f.name != name]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, data, offsets in text_blocks(batch, text):
                columns = [part.column(f.name) for f in kept] + [make(text_properties(data, offsets))]
                yield pa.RecordBatch.from_arrays(columns, [f.name for f in kept] + [name])

    return df.mapInArrow(run, T.StructType([*kept, T.StructField(name, kind)]))


def fit(documents: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "quality") -> Ranking:
    """Learn from all ``labels`` (``key`` and ``label``, 1 good and 0 bad; others are ignored) and the texts they name."""
    known = labels.where(F.col(label).isin(0, 1) & F.col(key).isNotNull()).select(key, F.col(label).cast("int").alias("good"))
    # Texts are measured before the join, as their properties are much smaller.
    measured = _map(documents.select(key, text), text, text, T.ArrayType(T.DoubleType()), lambda p: pa.array(list(p), pa.list_(pa.float64())))
    return learn_ranking(cut_lineage(measured.join(known, key).select(F.col(text).alias("properties"), "good")))


def score(df: DataFrame, ranking: Ranking, text: str = "text", name: str = "score") -> DataFrame:
    """Add the score of each whole text, between 0 and 1. Null and empty texts are scored as texts without words."""
    return _map(df, text, name, T.DoubleType(), lambda p: pa.array(ranking.scores(p)))


def keep_good(df: DataFrame, ranking: Ranking, text: str = "text") -> DataFrame:
    """The rows whose text scores at least ``ACCEPT``, with their columns unchanged."""
    return score(df, ranking, text, "__score").where(F.col("__score") >= ACCEPT).select(*[F.col(f"`{c}`") for c in df.columns])
