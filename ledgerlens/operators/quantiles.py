"""Exact quantiles without gathering values in one place.

``percentile`` keeps every distinct value of a column in one aggregation buffer, which does not scale.
Here each wanted rank has a bracket of values that holds it. Each step counts the values in
equal parts of all brackets, inside the tasks first, and takes each part's own smallest and largest value; the part with the rank
is the next bracket. A bracket is solved once its ends are equal, so no value is ever read by itself.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PARTS = 1024


def exact_percentiles(df: DataFrame, col: str, qs: list[float]) -> list[float | None]:
    """Quantiles at ``qs`` of the non-null values of ``col``: the value at position q*(n-1) of the
    ascending values (counted from 0), interpolating linearly between neighbours."""
    return exact_percentiles_many(df.select(col), [col], qs)[col]


def exact_percentiles_many(df: DataFrame, cols: list[str], qs: list[float]) -> dict[str, list[float | None]]:
    """``exact_percentiles`` for several columns at once; all columns and ranks share each pass."""
    if not cols:
        return {}
    values = df.select(*[F.col(c).cast("double").alias(f"v{i}") for i, c in enumerate(cols)])
    ends = [f(f"v{i}").alias(f"{n}{i}") for i in range(len(cols)) for n, f in (("n", F.count), ("lo", F.min), ("hi", F.max))]
    stats = values.agg(*ends).first()
    # (column, rank) -> smallest and largest value of its bracket, and how many values are smaller.
    brackets = {
        (i, r): (stats[f"lo{i}"], stats[f"hi{i}"], 0)
        for i in range(len(cols))
        if stats[f"n{i}"]
        for q in qs
        for r in (math.floor(q * (stats[f"n{i}"] - 1)), math.ceil(q * (stats[f"n{i}"] - 1)))
    }
    while spans := sorted({(i, lo, hi) for (i, _), (lo, hi, _) in brackets.items() if lo < hi}):
        counted = _count_parts(values, spans)
        for (i, rank), (lo, hi, below) in brackets.items():
            for n, low, high in counted.get((i, lo, hi), []):
                if rank < below + n:
                    brackets[i, rank] = (low, high, below)
                    break
                below += n
    return {c: [_at(brackets, i, q * (stats[f"n{i}"] - 1)) if stats[f"n{i}"] else None for q in qs] for i, c in enumerate(cols)}


def _count_parts(values: DataFrame, spans: list[tuple[int, float, float]]) -> dict[tuple, list[tuple[int, float, float]]]:
    """Per span the count, smallest and largest value of each part that holds any, in ascending order."""
    columns = sorted({i for i, _, _ in spans})

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros((len(spans), PARTS), np.int64)
        least, most = np.full(found.shape, np.inf), np.full(found.shape, -np.inf)
        for batch in batches:
            given = {i: batch.column(f"v{i}").drop_null().to_numpy(zero_copy_only=False) for i in columns}
            for k, (i, lo, hi) in enumerate(spans):
                v = given[i][(given[i] >= lo) & (given[i] <= hi)]
                part = np.minimum((v / 2 - lo / 2) / (hi / 2 - lo / 2) * PARTS, PARTS - 1).astype(np.int64)
                found[k] += np.bincount(part, minlength=PARTS)
                np.minimum.at(least[k], part, v)
                np.maximum.at(most[k], part, v)
        k, part = np.nonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(a) for a in (k, part, found[k, part], least[k, part], most[k, part])], ["k", "part", "n", "lo", "hi"])

    found = values.select(*[f"v{i}" for i in columns]).mapInArrow(count, "k long, part long, n long, lo double, hi double")
    rows = found.groupBy("k", "part").agg(F.sum("n").alias("n"), F.min("lo").alias("lo"), F.max("hi").alias("hi")).collect()
    out: dict[tuple, list] = {}
    for r in sorted(rows, key=lambda r: (r["k"], r["part"])):
        out.setdefault(spans[r["k"]], []).append((r["n"], r["lo"], r["hi"]))
    return out


def _at(brackets: dict, i: int, position: float) -> float:
    low, high = brackets[i, math.floor(position)][0], brackets[i, math.ceil(position)][0]
    return low + (position - math.floor(position)) * (high - low) if high != low else low
