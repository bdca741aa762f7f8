"""Quality rules that people can read, learned from labelled documents.

Each text is counted: words, symbols, repeated lines and the like. Fixed rules reject what is too short or repeats
itself. The others form a decision list, learned by sequential covering: a rule grows condition by condition until it
covers rejected documents only, loses the conditions that don't help on documents it hasn't seen, and the next
rule is learned from what is left. The first rule that applies decides.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.llm.blocks import mix, text_blocks, word_starts
from ledgerlens.session import ship_package

SYMBOLS = b"#*$%&|<>"
#: Words in a window that may stand only once in a text.
WINDOW = 5
FEWEST_WORDS = 10
MOST_REPEATED = 20  # percent of the words
#: Most labelled documents that are read for learning: those with the lowest hash of their id.
MAX_LABELLED = 40_000

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_echoes"]
#: What rules compare with a threshold: one count divided by another.
RATIOS = {
    "symbols a word": ("n_symbols", "n_words"),
    "echoed words": ("n_echoes", "n_words"),
    "letters a word": ("word_chars", "n_words"),
    "repeated lines": ("n_dup_lines", "n_lines"),
    "repeated words": ("n_repeat_words", "n_words"),
}


def _slice_hashes(data: np.ndarray, starts: np.ndarray, counted: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the counted bytes of each slice and their places in it."""
    place = np.arange(len(data)) - np.repeat(starts, np.diff(np.append(starts, len(data))))
    values = mix((place.astype(np.uint64) << np.uint64(8) | data) + np.uint64(0x9E3779B97F4A7C15))
    values[~counted] = 0
    return mix(np.add.reduceat(values, starts))


def count_texts(data: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    """``COUNTS`` of each text in UTF-8 ``data``."""
    rows = len(offsets) - 1
    if not len(data):
        return [np.zeros(rows, np.int64)] * len(COUNTS)
    starts, inside = word_starts(data, offsets)
    sums = lambda found: np.diff(np.append(0, np.cumsum(found, dtype=np.int64))[offsets])
    owner = np.searchsorted(offsets, starts, "right") - 1
    by_text = lambda owners: np.bincount(owners, minlength=rows)

    new_line = np.zeros(len(data), bool)
    new_line[1:] = data[:-1] == 10
    new_line[offsets[:-1][np.diff(offsets) > 0]] = True
    lines = np.flatnonzero(new_line)
    filled = np.add.reduceat(inside, lines, dtype=np.int64) > 0
    line_owner = np.searchsorted(offsets, lines, "right") - 1
    line_names = _slice_hashes(data, lines, data != 10) ^ mix(line_owner.astype(np.uint64))
    again = filled.copy()
    again[filled] = pd.Series(line_names[filled]).duplicated()

    repeated, echoed = np.zeros((2, len(starts)), bool)
    words = _slice_hashes(data[starts[0] :], starts - starts[0], inside[starts[0] :]) if len(starts) else starts
    echoed[1:] = (words[1:] == words[:-1]) & (owner[1:] == owner[:-1])
    if len(starts) >= WINDOW:
        n = len(starts) - WINDOW + 1
        windows = mix(owner[:n].astype(np.uint64))
        for k in range(WINDOW):
            windows = mix(windows + words[k : k + n])
        whole = owner[:n] == owner[WINDOW - 1 :]
        twice = whole.copy()
        twice[whole] = pd.Series(windows[whole]).duplicated(keep=False)
        for k in range(WINDOW):
            repeated[k : k + n] |= twice
    return [
        by_text(owner),
        sums(inside & ((data & 0xC0) != 0x80)),
        sums(np.isin(data, list(SYMBOLS))),
        by_text(line_owner[again]),
        by_text(owner[repeated]),
        by_text(line_owner[filled]),
        by_text(owner[echoed]),
    ]


def measure(df: DataFrame, text: str = "text") -> DataFrame:
    """``df`` without ``text`` but with ``COUNTS`` of it, which replace columns of the same names. Null counts as empty."""
    ship_package(df.sparkSession)
    kept = [f for f in df.schema if f.name not in (text, *COUNTS)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, data, offsets in text_blocks(batch, text):
                counts = [pa.array(c, pa.int64()) for c in count_texts(data, offsets)]
                yield pa.RecordBatch.from_arrays([*(part.column(f.name) for f in kept), *counts], [*(f.name for f in kept), *COUNTS])

    return df.select(*[F.col(f"`{f.name}`") for f in kept], text).mapInArrow(run, T.StructType([*kept, *(T.StructField(c, T.LongType()) for c in COUNTS)]))


def base_failed() -> Column:
    """Whether a text has too few words, or too many that stand in repeated windows."""
    return (F.col("n_words") < FEWEST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))


@dataclass(frozen=True)
class Condition:
    """A ratio of ``RATIOS`` that is at least, or less than, a threshold."""

    ratio: str
    least: bool
    threshold: float

    def __str__(self) -> str:
        return f"{self.ratio} {'>=' if self.least else '<'} {self.threshold:.4g}"

    def holds(self, ratios: dict[str, np.ndarray]) -> np.ndarray:
        return (ratios[self.ratio] >= self.threshold) == self.least

    def column(self) -> Column:
        part, whole = RATIOS[self.ratio]
        value = F.coalesce(F.try_divide(F.col(part).cast("double"), F.col(whole)), F.lit(0.0))
        return value >= self.threshold if self.least else value < self.threshold


def _covered(rule: list[Condition], ratios: dict[str, np.ndarray]) -> np.ndarray:
    return np.logical_and.reduce([c.holds(ratios) for c in rule])


def _best_condition(ratios: dict[str, np.ndarray], bad: np.ndarray) -> Condition | None:
    """The condition that gains most: bad documents it keeps, times how much purer they are than before."""
    best, found, share = 1e-9, None, np.log2(bad.mean())
    for name, values in ratios.items():
        order = np.argsort(values, kind="stable")
        v, caught = values[order], np.append(0, np.cumsum(bad[order]))
        cuts = np.flatnonzero(v[1:] > v[:-1]) + 1
        for least, p, n in ((False, caught[cuts], cuts), (True, caught[-1] - caught[cuts], len(v) - cuts)):
            gain = p * (np.log2(np.maximum(p, 1e-9) / n) - share)
            if len(cuts) and gain.max() > best:
                at = cuts[gain.argmax()]
                best, found = gain.max(), Condition(name, least, float((v[at - 1] + v[at]) / 2))
    return found


def learn_rules(ratios: dict[str, np.ndarray], bad: np.ndarray, seed: int = 3) -> list[list[Condition]]:
    """Rules that reject, in order. Without bad documents, or where no rule is right more often than not, there are none.

    Two thirds of the documents left of each kind grow a rule, and the others decide how many of its conditions stay.
    """
    rules, left = [], np.arange(len(bad))
    draw = np.random.default_rng(seed)
    while bad[left].any():
        mixed = draw.permutation(left)
        kinds = [mixed[bad[mixed]], mixed[~bad[mixed]]]
        grow, prune = (np.concatenate([k[part(len(k) // 3)] for k in kinds]) for part in (lambda n: slice(n, None), slice))
        rule, inside = [], grow
        while bad[inside].any() and not bad[inside].all():
            condition = _best_condition({r: v[inside] for r, v in ratios.items()}, bad[inside])
            if condition is None:
                break
            rule.append(condition)
            inside = inside[condition.holds({r: v[inside] for r, v in ratios.items()})]
        held = {r: v[prune] for r, v in ratios.items()}
        worth = []
        for k in range(1, len(rule) + 1):
            caught = bad[prune][_covered(rule[:k], held)]
            worth.append((2 * caught.sum() - len(caught)) / max(len(caught), 1))
        if not worth or max(worth) <= 0:
            break
        rule = rule[: int(np.argmax(worth)) + 1]
        rules.append(rule)
        left = left[~_covered(rule, {r: v[left] for r, v in ratios.items()})]
    return rules


def fit(documents: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "quality", max_labelled: int = MAX_LABELLED) -> list[list[Condition]]:
    """Learn from ``labels`` (``key`` and ``label``, 1 good and 0 bad; others are ignored) and the texts they name.

    Documents that fail the fixed rules teach nothing.
    """
    chosen = labels.where(F.col(label).isin(0, 1) & F.col(key).isNotNull()).select(key, F.col(label).alias("__good"))
    chosen = chosen.orderBy(F.xxhash64(key), key, "__good").limit(max_labelled)
    counts = measure(documents.select(key, text).join(F.broadcast(chosen), key), text).where(~base_failed()).toPandas()
    counts = counts.sort_values([key, "__good", *COUNTS])
    ratios = {r: np.nan_to_num(counts[a].to_numpy(float) / np.maximum(counts[b].to_numpy(float), 1)) for r, (a, b) in RATIOS.items()}
    return learn_rules(ratios, counts["__good"].to_numpy() == 0)


def kept(rules: list[list[Condition]]) -> Column:
    """The verdict on measured texts: false where a fixed rule or, in order, a learned one rejects, and true otherwise."""
    verdict = F.when(base_failed(), False)
    for rule in rules:
        holds = rule[0].column()
        for condition in rule[1:]:
            holds &= condition.column()
        verdict = verdict.when(holds, False)
    return verdict.otherwise(True)
