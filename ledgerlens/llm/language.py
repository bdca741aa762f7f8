"""Languages of mixed texts, word by word.

The script of a word's first letter narrows its candidates. Every candidate scores the word by its letter
triples, and Viterbi's algorithm finds the best labels of a text's words, where each change of language
costs a penalty. Neighbouring words of one language form a span.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.llm.blocks import code_points, text_blocks
from ledgerlens.llm.bpe import LETTER, classes
from ledgerlens.session import ship_package

#: First code points of scripts. Each reaches to the next; the first is Latin.
SCRIPT_STARTS = {
    "Latin": 0, "Greek": 0x370, "Cyrillic": 0x400, "Armenian": 0x530, "Hebrew": 0x590, "Arabic": 0x600, "Syriac": 0x700,
    "Devanagari": 0x900, "Bengali": 0x980, "Gurmukhi": 0xA00, "Gujarati": 0xA80, "Oriya": 0xB00, "Tamil": 0xB80, "Telugu": 0xC00,
    "Kannada": 0xC80, "Malayalam": 0xD00, "Sinhala": 0xD80, "Thai": 0xE00, "Lao": 0xE80, "Tibetan": 0xF00, "Myanmar": 0x1000,
    "Georgian": 0x10A0, "Hangul Jamo": 0x1100, "Ethiopic": 0x1200, "Khmer": 0x1780, "Mongolian": 0x1800, "Latin Extended": 0x1E00,
    "Greek Extended": 0x1F00, "Kana": 0x3040, "Han": 0x3400, "Hangul": 0xAC00, "Han Extended": 0x20000,
}
TRIPLES = 1 << 15
#: Documents of each language that are read for learning, about: those with the lowest hash of their id.
MAX_PER_LANGUAGE = 5_000
#: A script that fewer of a language's words use is none of its own.
LEAST_SCRIPT_SHARE = 0.002
SWITCH = 12.0


@lru_cache(1)
def lower_case() -> np.ndarray:
    """The lower case of every code point, where it is a single one."""
    return np.fromiter((ord(x) if len(x := chr(c).lower()) == 1 else c for c in range(0x110000)), np.uint32, 0x110000)


def words_and_triples(points: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of words (runs of letters), their scripts, and the hashed triple that ends at each letter."""
    letter = classes()[points] == LETTER
    first = letter.copy()
    first[1:] &= ~letter[:-1]
    edges = rows[:-1][rows[:-1] < len(points)]
    first[edges] = letter[edges]
    starts = np.flatnonzero(first)
    last = letter.copy()
    last[:-1] &= ~letter[1:] | first[1:]
    ends = np.flatnonzero(last) + 1
    low = np.where(letter, lower_case()[points], 0)
    one, two = np.append(0, low[:-1]), np.append([0, 0], low[:-2])[: len(low)]
    one[first] = two[first] = 0
    second = np.append(False, first[:-1])
    two[second] = 0
    triples = ((low * 0x9E3779B1 + one * 0x85EBCA77 + two * 0xC2B2AE3D) & 0xFFFFFFFF) >> 17
    scripts = np.searchsorted(list(SCRIPT_STARTS.values()), points[starts], "right") - 1
    return starts, ends, scripts, triples


@dataclass
class Model:
    """Log chance of each triple in each language, and which scripts each language uses."""

    languages: list[str]
    triples: np.ndarray
    scripts: np.ndarray


def learn(df: DataFrame, text: str = "text", lang: str = "lang", key: str = "doc_id", max_per_language: int = MAX_PER_LANGUAGE) -> Model:
    """Count letter triples and scripts by language in the rows of ``df`` that name one."""
    ship_package(df.sparkSession)
    df = df.where(F.col(lang).isNotNull()).select(F.col(lang).alias("lang"), F.col(text).alias("text"), F.xxhash64(key).alias("at"))
    share = df.groupBy("lang").agg((F.lit(float(max_per_language)) / F.count(F.lit(1))).alias("share"))
    chosen = df.join(share, "lang").where(F.col("at") / F.lit(2.0**64) + 0.5 < F.col("share")).select("lang", "text")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, data, offsets in text_blocks(batch, "text"):
                if not len(data):
                    continue
                points, _, rows = code_points(data, offsets)
                starts, _, scripts, triples = words_and_triples(points, rows)
                names, own = np.unique(part.column("lang").to_numpy(zero_copy_only=False).astype(str), return_inverse=True)
                at = np.flatnonzero(classes()[points] == LETTER)
                width = TRIPLES + len(SCRIPT_STARTS)
                seen = np.concatenate([own[np.searchsorted(rows, at, "right") - 1] * width + triples[at], own[np.searchsorted(rows, starts, "right") - 1] * width + TRIPLES + scripts])
                found, n = np.unique(seen, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(names[found // width]), pa.array(found % width), pa.array(n)], ["lang", "item", "n"])

    rows = chosen.mapInArrow(count, "lang string, item long, n long").groupBy("lang", "item").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(rows["lang"].unique())
    counts = np.zeros((TRIPLES + len(SCRIPT_STARTS), len(languages)))
    counts[rows["item"], np.searchsorted(languages, rows["lang"])] = rows["n"]
    triples, scripts = counts[:TRIPLES] + 0.1, counts[TRIPLES:]
    return Model(languages, np.log(triples / triples.sum(0)).astype(np.float32), scripts > LEAST_SCRIPT_SHARE * scripts.sum(0))


def best_labels(scores: np.ndarray, offsets: np.ndarray, switch: float = SWITCH) -> np.ndarray:
    """For each word the language on the best path through its text; ``offsets`` has the texts' words.

    All texts take their n-th step together, the longest first, so that finished ones drop off the end.
    """
    sizes = np.diff(offsets)
    order = np.argsort(-sizes, kind="stable")
    first, sizes = offsets[:-1][order], sizes[order]
    came_from = np.zeros(scores.shape, np.uint8)
    labels = np.zeros(len(scores), np.uint8)
    steps = int(sizes[0]) if len(sizes) else 0
    alive = len(sizes) - np.searchsorted(sizes[::-1], np.arange(1, steps + 1), "left")
    stay = np.arange(scores.shape[1], dtype=np.uint8)
    best = np.zeros((len(sizes), scores.shape[1]), np.float32)
    for step, n in enumerate(alive.tolist()):
        now = first[:n] + step
        past = best[:n]
        top = past.argmax(1)
        changed = past.max(1) - np.float32(switch)
        moved = changed[:, None] > past
        came_from[now] = np.where(moved, top[:, None], stay)
        past = np.where(moved, changed[:, None], past) + scores[now]
        best[:n] = past - past.max(1)[:, None]
    label = best.argmax(1).astype(np.uint8)
    for step in range(steps - 1, -1, -1):
        n = alive[step]
        now = first[:n] + step
        labels[now] = label[:n]
        label[:n] = came_from[now, label[:n]]
    return labels


def identify(df: DataFrame, model: Model, text: str = "text", switch: float = SWITCH) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``spans`` (language, first code point, end) for each whole text.

    ``lang_pred`` is the language of most letters and ``score`` its share of them. Null texts, and texts
    without a letter, are ``und`` with score 0 and no span; so is every text if no language was learned.
    """
    ship_package(df.sparkSession)
    kept = [f for f in df.schema.names if f not in ("lang_pred", "score", "spans")]
    shared = df.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        n = len(model.languages)
        names = np.array([*model.languages, "und"], object)
        for batch in batches:
            for part, data, offsets in text_blocks(batch, text):
                points, _, rows = code_points(data, offsets)
                starts, ends, scripts, triples = words_and_triples(points, rows) if n and len(data) else [np.zeros(0, np.int64)] * 4
                owner, cuts = np.searchsorted(rows, starts, "right") - 1, np.searchsorted(starts, rows)
                labels = np.zeros(0, np.uint8)
                if len(starts):
                    each = model.triples[triples]
                    each[classes()[points] != LETTER] = 0
                    scores = np.add.reduceat(each, starts, axis=0)
                    fits = model.scripts[scripts]
                    scores = np.where(fits | ~fits.any(1)[:, None], scores - scores.max(1)[:, None], np.float32(-1e4))
                    scores[~fits.any(1)] = 0
                    labels = best_labels(scores, cuts, switch)
                letters = np.bincount(owner * (n + 1) + labels, ends - starts, len(part) * (n + 1)).reshape(len(part), n + 1)
                total = letters.sum(1)
                letters[:, n] = total == 0
                new = np.flatnonzero((np.diff(owner, prepend=-1) != 0) | (np.diff(labels.astype(int), prepend=-1) != 0))
                stop = ends[np.append(new[1:], len(starts)) - 1] if len(new) else new
                own = starts[new] - rows[owner[new]], stop - rows[owner[new]]
                spans = pa.StructArray.from_arrays([pa.array(names[labels[new]], pa.string()), *map(pa.array, own)], ["lang", "start", "end"])
                columns = [
                    pa.array(names[letters.argmax(1)], pa.string()),
                    pa.array(np.where(total > 0, letters.max(1) / np.maximum(total, 1), 0.0)),
                    pa.ListArray.from_arrays(pa.array(np.searchsorted(new, cuts), pa.int32()), spans),
                ]
                yield pa.RecordBatch.from_arrays([part.column(c) for c in kept] + columns, [*kept, "lang_pred", "score", "spans"])

    span = T.StructType().add("lang", "string").add("start", "long").add("end", "long")
    added = T.StructType().add("lang_pred", "string").add("score", "double").add("spans", T.ArrayType(span))
    return df.mapInArrow(run, T.StructType([f for f in df.schema if f.name in kept] + added.fields))
