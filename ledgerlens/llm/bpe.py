"""Byte-level BPE tokens of whole texts, and the texts back from their tokens.

Pre-tokens are located without regular expressions: every code point gets a class, the class and its
neighbours give a symbol, and a scan over the symbols' transition functions tells where pre-tokens
start. Composing such functions is associative, so the scan runs over arrays, not characters.
"""

from __future__ import annotations

import base64
import heapq
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.llm.blocks import code_points, slice_hashes, text_blocks
from ledgerlens.session import ship_package

LETTER, NUMBER, OTHER, WHITE = 0, 1, 2, 3
#: Unicode's White_Space property beyond the separator categories.
CONTROL_SPACES = [9, 10, 11, 12, 13, 0x85]
#: What may follow an apostrophe and stay with it.
SUFFIXES = ["s", "t", "m", "d", "re", "ve", "ll"]
CACHED_PIECES = 200_000
#: Text that is split at once; the arrays for it take some sixty times as much.
BLOCK_BYTES = 1 << 20
LONG_PIECE = 200

# What a code point does to the scan, and the states it moves between.
PLAIN, SPACE, QUOTE_1, QUOTE_2, SUFFIX = range(5)
REST, AFTER_SPACE, ONE_LEFT, TWO_LEFT, SUFFIX_OVER = range(5)
UNKNOWN = 9
#: Next state by symbol and present state.
STEPS = np.array(
    [
        [REST] * 5,
        [AFTER_SPACE] * 5,
        [ONE_LEFT, REST, ONE_LEFT, ONE_LEFT, ONE_LEFT],
        [TWO_LEFT, REST, TWO_LEFT, TWO_LEFT, TWO_LEFT],
        [REST, REST, SUFFIX_OVER, ONE_LEFT, REST],
    ],
    np.uint8,
)


@lru_cache(1)
def classes() -> np.ndarray:
    """The class of every code point."""
    kinds = {"L": LETTER, "N": NUMBER, "Z": WHITE}
    table = np.fromiter((kinds.get(unicodedata.category(chr(c))[0], OTHER) for c in range(0x110000)), np.uint8, 0x110000)
    table[CONTROL_SPACES] = WHITE
    return table


def scan(symbols: np.ndarray) -> np.ndarray:
    """The state after each symbol, starting at rest.

    Most symbols lead to one state from anywhere. For the others, each function is composed with that of
    its predecessor, doubling the reach each time, until it starts from a known state.
    """
    state = np.where(np.isin(symbols, [PLAIN, SPACE]), STEPS[symbols, 0], np.uint8(UNKNOWN))
    at = np.flatnonzero(state == UNKNOWN)
    if len(at) and at[0] == 0:
        state[0], at = STEPS[symbols[0], REST], at[1:]
    steps, before = STEPS[symbols[at]], at - 1
    while len(at):
        known = state[before] != UNKNOWN
        state[at[known]] = steps[known, state[before[known]]]
        if known.all():
            break
        chained = np.flatnonzero(~known)
        previous = np.searchsorted(at, before[chained])
        joined, reach = np.take_along_axis(steps[chained], steps[previous].astype(np.intp), 1), before[previous]
        steps[chained], before[chained] = joined, reach
    return state


def piece_starts(points: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Indices at which pre-tokens start; ``rows`` are the offsets of the texts, which no pre-token crosses."""
    if not len(points):
        return np.zeros(0, np.int64)
    kind = classes()[points]
    first = np.zeros(len(points) + 1, bool)
    first[rows] = True
    run = first[:-1].copy()
    run[1:] |= kind[1:] != kind[:-1]
    white = kind == WHITE
    last_white = white & ~first[1:]
    last_white[:-1] &= ~white[1:]
    last_white[-1] = False
    symbols = np.where(last_white & (points == 32), np.uint8(SPACE), np.uint8(PLAIN))
    quotes = np.flatnonzero((points == 39) & run)
    if len(quotes):
        ahead = [np.minimum(quotes + k, len(points) - 1) for k in (1, 2)]
        same = [(quotes + k < len(points)) & ~first[np.minimum(quotes + k, len(points))] for k in (1, 2)]
        same[1] &= same[0]
        one = same[0] & np.isin(points[ahead[0]], [ord(x) for x in SUFFIXES if len(x) == 1])
        pair = points[ahead[0]].astype(np.int64) << 21 | points[ahead[1]]
        two = same[1] & np.isin(pair, [ord(x[0]) << 21 | ord(x[1]) for x in SUFFIXES if len(x) == 2])
        for found, symbol, reach in ((one, QUOTE_1, 1), (two, QUOTE_2, 2)):
            symbols[quotes[found]] = symbol
            for k in range(1, reach + 1):
                symbols[quotes[found] + k] = SUFFIX
    before = np.append(np.uint8(REST), scan(symbols)[:-1])
    attached = ~white & np.isin(before, [AFTER_SPACE, ONE_LEFT, TWO_LEFT])
    return np.flatnonzero(first[:-1] | last_white | ((run | (before == SUFFIX_OVER)) & ~attached))


class Merger:
    """Token ids of pre-tokens as little-endian 32-bit integers. Pre-tokens seen before come from a cache."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks, self.cache = ranks, {}
        pairs = [(ranks[t[:i]], ranks[t[i:]], r) for t, r in ranks.items() for i in range(1, len(t)) if t[:i] in ranks and t[i:] in ranks]
        left, right, joined = np.array(pairs or [(0, 0, 0)], np.int64).T
        order = np.argsort(left << 32 | right)
        self.keys, self.joined = (left << 32 | right)[order], joined[order]
        self.none = max(ranks.values()) + 1
        self.letters = np.array([ranks[bytes([i])] for i in range(256)], np.int64)

    def __call__(self, pieces: list[bytes]) -> list[bytes]:
        new = [p for p in pieces if p not in self.cache]
        if len(self.cache) + len(new) > CACHED_PIECES:
            self.cache, new = {}, pieces
        self.cache |= {p: np.array(self.merge_long(p), "<u4").tobytes() for p in new if len(p) > LONG_PIECE}
        short = [p for p in new if len(p) <= LONG_PIECE]
        self.cache |= zip(short, self.merge(short))
        return [self.cache[p] for p in pieces]

    def tokens(self, data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all pre-tokens in ``data``, and how many each has. Equal ones are looked up once."""
        if not len(starts):
            return np.zeros(0, "<u4"), starts
        _, some, same = np.unique(slice_hashes(data, starts), return_index=True, return_inverse=True)
        raw, ends = data.tobytes(), np.append(starts[1:], len(data))
        # Different pre-tokens with one hash are looked up by themselves.
        sizes, first = ends - starts, starts[some][same]
        alike = data == data[np.minimum(np.arange(len(data)) + np.repeat(first - starts, sizes), len(data) - 1)]
        other = np.flatnonzero((sizes != sizes[some][same]) | ~np.logical_and.reduceat(alike, starts))
        same[other] = len(some) + np.arange(len(other))
        some = np.append(some, other)
        found = self([raw[a:b] for a, b in zip(starts[some].tolist(), ends[some].tolist())])
        sizes, flat = np.array([len(x) // 4 for x in found], np.int64), np.frombuffer(b"".join(found), "<u4")
        counts = sizes[same]
        first = (np.cumsum(sizes) - sizes)[same] - (np.cumsum(counts) - counts)
        return flat[np.arange(counts.sum()) + np.repeat(first, counts)], counts

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The token that two neighbours make, or ``none``. Lower tokens are joined first."""
        pair = left << 32 | right
        at = np.minimum(np.searchsorted(self.keys, pair), len(self.keys) - 1)
        return np.where(self.keys[at] == pair, self.joined[at], self.none)

    def merge(self, pieces: list[bytes]) -> list[bytes]:
        """In every piece at once, join the pair of lowest rank, the leftmost first, until none has a pair left."""
        if not pieces:
            return []
        ids = self.letters[np.frombuffer(b"".join(pieces), np.uint8)]
        owner = np.repeat(np.arange(len(pieces)), [len(p) for p in pieces])
        pair = self.rank(ids, np.append(ids[1:], 0))
        pair[np.flatnonzero(np.diff(owner, append=-1))] = self.none
        over = []
        while len(ids):
            starts = np.flatnonzero(np.diff(owner, prepend=-1))
            sizes = np.diff(np.append(starts, len(ids)))
            low = np.repeat(np.minimum.reduceat(pair, starts), sizes)
            left = low < self.none
            over.append((owner[~left], ids[~left]))
            owner, ids, pair, low = owner[left], ids[left], pair[left], low[left]
            at = np.flatnonzero(pair == low)
            at = at[np.diff(owner[at], prepend=-1) != 0]
            if not len(at):
                break
            ids[at] = pair[at]
            kept = np.ones(len(ids), bool)
            kept[at + 1] = False
            at = (np.cumsum(kept) - 1)[at]
            owner, ids, pair = owner[kept], ids[kept], pair[kept]
            for near in (at, np.maximum(at - 1, 0)):
                after = np.minimum(near + 1, len(ids) - 1)
                pair[near] = np.where((owner[after] == owner[near]) & (after > near), self.rank(ids[near], ids[after]), self.none)
        owner, ids = (np.concatenate(x) for x in zip(*over))
        order = np.argsort(owner, kind="stable")
        raw, ends = ids[order].astype("<u4").tobytes(), (np.cumsum(np.bincount(owner, minlength=len(pieces))) * 4).tolist()
        return [raw[a:b] for a, b in zip([0, *ends], ends)]

    def merge_long(self, piece: bytes) -> list[int]:
        """The same for one piece of any length, with a heap over linked neighbours."""
        parts = [piece[i : i + 1] for i in range(len(piece))]
        right, left = list(range(1, len(parts) + 1)), list(range(-1, len(parts) - 1))
        rank, end = self.ranks.get, len(parts)
        heap = [(r, i, 2) for i in range(end - 1) if (r := rank(parts[i] + parts[i + 1])) is not None]
        heapq.heapify(heap)
        while heap:
            _, i, size = heapq.heappop(heap)
            j = right[i] if parts[i] else end
            if j >= end or len(parts[i]) + len(parts[j]) != size:
                continue
            parts[i], parts[j] = parts[i] + parts[j], b""
            right[i] = right[j]
            if right[i] < end:
                left[right[i]] = i
            for a, b in ((left[i], i), (i, right[i])):
                if a >= 0 and b < end and (r := rank(parts[a] + parts[b])) is not None:
                    heapq.heappush(heap, (r, a, len(parts[a]) + len(parts[b])))
        return [self.ranks[p] for p in parts if p]


def read_ranks(path: str) -> dict[bytes, int]:
    """The vocabulary of a ``.tiktoken`` file: a token in base64 and its rank on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}


def _output(batch: pa.RecordBatch, columns: dict[str, pa.Array]) -> pa.RecordBatch:
    kept = [n for n in batch.schema.names if n not in columns]
    return pa.RecordBatch.from_arrays([batch.column(n) for n in kept] + list(columns.values()), kept + list(columns))


def _with(df: DataFrame, *names: str) -> T.StructType:
    return T.StructType([f for f in df.schema if f.name not in names] + [T.StructField(n, T.BinaryType()) for n in names])


def encode(df: DataFrame, ranks_path: str, text: str = "text", ids: str = "ids", ends: str = "ends") -> DataFrame:
    """Add the token ids of ``text`` and the byte offset at which each token ends.

    Both columns hold little-endian unsigned 32-bit integers as bytes. Null and empty texts have no token.
    Every row is encoded alone, so repeated rows repeat their result. Columns of the same names are replaced.
    """
    spark = df.sparkSession
    ship_package(spark)
    ranks = spark.sparkContext.broadcast(read_ranks(ranks_path))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merger = Merger(ranks.value)
        sizes = np.zeros(max(ranks.value.values()) + 1, np.uint32)
        sizes[list(ranks.value.values())] = [len(t) for t in ranks.value]
        for batch in batches:
            for part, data, offsets in text_blocks(batch, text, BLOCK_BYTES):
                points, at, rows = code_points(data, offsets)
                starts = at[piece_starts(points, rows)]
                tokens, counts = merger.tokens(data, starts)
                cuts = np.append(0, np.cumsum(counts))[np.searchsorted(starts, offsets)]
                own = [tokens[a:b] for a, b in zip(cuts, cuts[1:])]
                columns = {ids: [t.tobytes() for t in own], ends: [np.cumsum(sizes[t], dtype="<u4").tobytes() for t in own]}
                yield _output(part, {name: pa.array(values, pa.binary()) for name, values in columns.items()})

    return df.mapInArrow(run, _with(df, ids, ends))


def decode(df: DataFrame, ranks_path: str, ids: str = "ids", ends: str = "ends", decoded: str = "decoded") -> DataFrame:
    """Add the bytes that the tokens in ``ids`` stand for, each put where ``ends`` says it ends."""
    spark = df.sparkSession
    ship_package(spark)
    ranks = spark.sparkContext.broadcast(read_ranks(ranks_path))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = sorted(ranks.value, key=ranks.value.get)
        slot = np.zeros(max(ranks.value.values()) + 1, np.int64)
        slot[sorted(ranks.value.values())] = np.cumsum([0, *map(len, tokens)])[1:]
        letters = np.frombuffer(b"".join(tokens), np.uint8)
        for batch in batches:
            texts = []
            for own, stop in zip(batch.column(ids), batch.column(ends)):
                token, end = np.frombuffer(own.as_buffer() or b"", "<u4"), np.frombuffer(stop.as_buffer() or b"", "<u4").astype(np.int64)
                shift = np.repeat(slot[token] - end, np.diff(end, prepend=0))
                texts.append(letters[np.arange(len(shift)) + shift].tobytes())
            yield _output(batch, {decoded: pa.array(texts, pa.binary())})

    return df.mapInArrow(run, _with(df, decoded))


def count_tokens(ids: str = "ids") -> F.Column:
    return (F.octet_length(ids) / 4).cast("long")
