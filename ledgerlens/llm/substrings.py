"""Removing every long string of bytes that stands more than once in a corpus, exactly.

Each window of ``LENGTH`` bytes is named by its anchor, the short string in it that hashes lowest; equal windows
have equal anchors. So windows whose anchor stands nowhere else need no further look, and places of an anchor
with the same bytes all around have only repeated windows. Where an anchor has several surroundings, mostly at the
edges of shared passages, the windows of one place of each are sorted by a suffix array in every shard of texts.
Between shards, neighbouring windows meet by a digest of the bytes that they share. Only where that digest
repeats are they told apart, by the few bytes around it.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.blocks import mix, text_blocks
from ledgerlens.session import scratch_path, ship_package

LENGTH, ANCHOR = 200, 32
#: Windows that meet by one digest, if as far from their anchor as each other when divided by this.
NEAR = 8
SHARD_BYTES = 2 << 20
#: Never a byte of UTF-8; it ends each stretch of text in a suffix array.
END = 0xFF


@lru_cache(2)
def _powers(size: int, salt: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    base = int(np.random.default_rng(salt).integers(1, 1 << 62)) * 8 + 5
    letters = np.random.default_rng(salt + 1).integers(0, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
    inverse = pow(base, -1, 1 << 64)
    series = lambda x: np.cumprod(np.append(np.uint64(1), np.full(size, x, np.uint64)))
    return series(base % (1 << 64)), series(inverse), letters


def hasher(data: np.ndarray, salt: int):
    """A function that hashes ``data`` from given starts to given ends."""
    size = 1 << max(21, int(len(data)).bit_length())
    powers, inverse, letters = _powers(size, salt)
    sums = np.append(np.uint64(0), np.cumsum(letters[data] * powers[: len(data)]))
    return lambda starts, ends: mix((sums[ends] - sums[starts]) * inverse[starts])


def anchors(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Owner, first and last window start, place and hash of the anchor, and hash of all that its windows cover."""
    count = len(data) - LENGTH + 1
    if count <= 0:
        return tuple(np.zeros(0, t) for t in (np.int64,) * 4 + (np.uint64,) * 2)
    digest = hasher(data, 1)
    at = np.arange(len(data) - ANCHOR + 1)
    short = digest(at, at + ANCHOR)
    bits = np.uint64(max(22, int(len(data)).bit_length()))
    lowest = short >> bits << bits | at.astype(np.uint64)
    width, wanted = 1, LENGTH - ANCHOR + 1
    while width * 2 <= wanted:
        lowest = np.minimum(lowest[:-width], lowest[width:])
        width *= 2
    if wanted > width:
        lowest = np.minimum(lowest[: count], lowest[wanted - width : wanted - width + count])
    place = (lowest[:count] & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    start = np.arange(count)
    owner = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[:count]
    inside = start + LENGTH <= offsets[owner + 1]
    start, place, owner = start[inside], place[inside], owner[inside]
    new = np.flatnonzero((np.diff(place, prepend=-1) != 0) | (np.diff(owner, prepend=-1) != 0))
    first, last, place = start[new], start[np.append(new[1:], len(start))[: len(new)] - 1], place[new]
    around = digest(first, last + LENGTH) ^ mix((place - first).astype(np.uint64))
    return owner[new], first, last, place, short[place], around


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Starts of the suffixes of ``text`` in order, by Larsson and Sadakane's refinement.

    Suffixes are sorted by eight bytes, and then each group of equal ones by the rank of what follows, which
    doubles the compared length. Groups of one are left alone.
    """
    n = len(text)
    padded = np.append(text, np.zeros(8, np.uint8)).astype(np.uint64)
    key = np.zeros(n, np.uint64)
    for k in range(8):
        key = key << np.uint64(8) | padded[k : k + n]
    order = np.argsort(key, kind="stable")
    head = np.append(True, key[order][1:] != key[order][:-1])
    rank = np.empty(n + 1, np.int64)
    rank[order], rank[n] = np.maximum.accumulate(np.where(head, np.arange(n), 0)), -1
    depth = 8
    while True:
        alone = head & np.append(head[1:], True)
        open_ = np.flatnonzero(~alone)
        if not len(open_):
            return order
        at = order[open_]
        group, following = rank[at], rank[np.minimum(at + depth, n)]
        again = np.lexsort((following, group))
        at, group, following = at[again], group[again], following[again]
        order[open_] = at
        head[open_] = np.append(True, (group[1:] != group[:-1]) | (following[1:] != following[:-1]))
        rank[at] = np.maximum.accumulate(np.where(head[open_], open_, 0))
        depth *= 2


def common_prefixes(text: np.ndarray, order: np.ndarray) -> np.ndarray:
    """For each suffix the length it shares with its predecessor in ``order``.

    As in Kasai's algorithm, a suffix shares at least what the one before it in the text does, less one. Where
    both are preceded by the same byte it is exactly that, so only the others are compared.
    """
    n = len(text)
    before = np.full(n, n)
    before[order[1:]] = order[:-1]
    ended = np.append(text, np.uint8(0))
    at = np.arange(n)
    same = (at > 0) & (before > 0) & (before < n)
    same[same] = ended[at[same] - 1] == ended[before[same] - 1]
    shared = np.zeros(n, np.int64)
    left, other = np.flatnonzero(~same & (before < n)), before[~same & (before < n)]
    length = 0
    while len(left):
        inside = (left + length < n) & (other + length < n)
        inside[inside] = text[left[inside] + length] == text[other[inside] + length]
        shared[left[~inside]] = length
        left, other, length = left[inside], other[inside], length + 1
    source = np.maximum.accumulate(np.where(same, 0, at))
    return np.maximum(shared[source] - (at - source), 0)


def _anchor_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part, data, offsets in text_blocks(batch, "text", SHARD_BYTES):
            owner, *places, anchor, around = anchors(data, offsets)
            places = [pa.array((p - offsets[owner]).astype(np.int32)) for p in places]
            columns = [part.column("key").take(pa.array(owner)), *places, pa.array(anchor.view(np.int64)), pa.array(around.view(np.int64))]
            yield pa.RecordBatch.from_arrays(columns, ["key", "first", "last", "place", "anchor", "around"])


def _ranges(part: pa.RecordBatch, name: str) -> tuple[np.ndarray, ...]:
    """Owner and fields of the structs in a list column; null lists are empty."""
    lists = part.column(name)
    sizes = lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    flat = lists.flatten()
    return np.repeat(np.arange(len(part)), sizes), *(flat.field(i).to_numpy(zero_copy_only=False).astype(np.int64) for i in range(flat.type.num_fields))


def _covered(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Which of ``size`` places lie in any range."""
    steps = np.bincount(starts, minlength=size + 1) - np.bincount(ends, minlength=size + 1)
    return np.cumsum(steps[:size]) > 0


def _packed(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The ``NEAR - 1`` bytes from each start as one number, the first byte lowest; places outside ``data`` count as 0."""
    at = starts[:, None] + np.arange(NEAR - 1)
    letters = np.where((at >= 0) & (at < len(data)), data[np.clip(at, 0, len(data) - 1)], 0).astype(np.int64)
    return (letters << 8 * np.arange(NEAR - 1)).sum(axis=1)


def _runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last index of each run in which the first column counts up by one and the others stay the same."""
    if not len(columns[0]):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    new = np.diff(columns[0]) != 1
    for column in columns[1:]:
        new |= np.diff(column) != 0
    breaks = np.flatnonzero(new) + 1
    return np.append(0, breaks), np.append(breaks, len(columns[0])) - 1


def _window_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What each shard knows: ranges that are repeated in it (no digest), and its distinct windows in groups.

    The windows of a group share ``LENGTH - NEAR + 1`` bytes, which ``a`` and ``b`` digest; ``left`` and ``right`` are
    the bytes around these, and ``offset`` tells how far into them the first window starts. Windows that the shard
    holds several times are sent once, not as ``mine``, so that other shards can meet them.
    """
    for batch in batches:
        for part, data, offsets in text_blocks(batch, "text", SHARD_BYTES):
            owner, first, last, place = _ranges(part, "ranges")
            first, last, place = (x + offsets[owner] for x in (first, last, place))
            anchor = np.full(len(data), -1)
            sizes = last - first + 1
            anchor[np.arange(sizes.sum()) + np.repeat(first - np.cumsum(sizes) + sizes, sizes)] = np.repeat(place, sizes)
            row = np.repeat(np.arange(len(part)), np.diff(offsets))
            taken = np.flatnonzero(_covered(len(data), first, last + LENGTH))
            breaks = np.flatnonzero((np.diff(taken) != 1) | (np.diff(row[taken]) != 0)) + 1
            text, taken = np.insert(data[taken], breaks, END), np.insert(taken, breaks, -1)
            order = suffix_array(text)
            group = np.cumsum(common_prefixes(text, order)[order] < LENGTH) - 1
            start = taken[order]
            asked = (start >= 0) & (anchor[start] >= 0)
            many = np.bincount(group)[group[asked]] > 1 if len(group) else np.zeros(0, bool)
            lead = np.diff(group[asked], prepend=-1) != 0
            start = start[asked]
            known = np.sort(start[many])
            low, high = _runs(known, row[known])
            low, high = known[low], known[high]
            sent = np.flatnonzero(~many | lead)
            sent = sent[np.argsort(start[sent])]
            at, mine = start[sent], ~many[sent]
            core = anchor[at] - (anchor[at] - at) // NEAR * NEAR
            begin, end = _runs(at, core, mine, row[at])
            core, mine, begin, end = core[begin], mine[begin], at[begin], at[end]
            firsts, lasts = np.append(low, begin), np.append(high, end)
            none = np.zeros(len(low), np.int64)
            named = np.arange(len(firsts)) >= len(low)
            digests = [hasher(data, salt)(core, core + LENGTH - NEAR + 1).view(np.int64) for salt in (1, 5)]
            around = [_packed(data, core - NEAR + 1), _packed(data, core + LENGTH - NEAR + 1), begin - core + NEAR - 1]
            owner = row[firsts]
            columns = [pa.array(np.append(none, c), mask=~named) for c in (*digests, *around)]
            columns += [pa.array(np.append(none == 0, mine)), part.column("key").take(pa.array(owner))]
            columns += [pa.array((x - offsets[owner]).astype(np.int32)) for x in (firsts, lasts)]
            yield pa.RecordBatch.from_arrays(columns, ["a", "b", "left", "right", "offset", "mine", "key", "first", "last"])


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part, data, offsets in text_blocks(batch, "text", SHARD_BYTES):
            owner, first, last = _ranges(part, "ranges")
            gone = _covered(len(data), first + offsets[owner], last + LENGTH + offsets[owner])
            edge = gone.copy()
            edge[1:] &= ~gone[:-1]
            heads = offsets[:-1][offsets[:-1] < len(data)]
            edge[heads] = gone[heads]
            starts = np.flatnonzero(edge)
            close = gone.copy()
            close[:-1] &= ~gone[1:] | edge[1:]
            row = np.searchsorted(offsets, starts, "right") - 1
            spans = pa.StructArray.from_arrays([pa.array(starts - offsets[row]), pa.array(np.flatnonzero(close) + 1 - offsets[row])], ["start", "end"])
            lists = pa.ListArray.from_arrays(pa.array(np.searchsorted(starts, offsets), pa.int32()), spans)
            kept = [data[a:b][~gone[a:b]].tobytes() for a, b in zip(offsets, offsets[1:])]
            yield pa.RecordBatch.from_arrays([part.column("key"), pa.array(np.diff(offsets)), lists, pa.array(kept, pa.binary())], ["key", "n_bytes", "spans", "kept"])


def remove_repeats(df: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``n_bytes``, removed ``spans`` (byte ranges) and the ``kept`` bytes of every row.

    A byte goes if a string of ``LENGTH`` bytes that covers it also starts at another place, in the same text or
    another; all places of such a string go. Null counts as empty, and shorter texts stay whole. Keys are
    unique; a row without one is judged like the others only if it is the only such row.
    """
    ship_package(df.sparkSession)
    kind = dict(df.dtypes)[key]
    texts = df.select(F.col(key).alias("key"), F.col(text).alias("text"))
    # Null keys are equal inside a struct; a null-safe join would shuffle the grouped ranges again.
    by_text = lambda rows, *fields: rows.groupBy(F.struct("key").alias("own")).agg(F.collect_list(F.struct(*fields)).alias("ranges"))
    same_key = F.struct("key") == F.col("own")
    steps = _Steps(df.sparkSession)
    several = lambda rows, *names: steps.store(rows.groupBy(*names).agg(F.count(F.lit(1)).alias("n")).where("n > 1").drop("n"))

    found = steps.store(texts.mapInArrow(_anchor_rows, f"key {kind}, first int, last int, place int, anchor long, around long"))
    surroundings = steps.store(found.groupBy("anchor", "around").agg(F.count(F.lit(1)).alias("n")))
    edge = several(surroundings, "anchor").withColumn("edge", F.lit(True))
    shared = surroundings.join(edge, "anchor", "left").where("n > 1 or edge")
    live = steps.store(found.join(shared, ["anchor", "around"]))
    steps.drop(found)
    steps.drop(surroundings)
    whole = steps.store(live.where("n > 1").select("key", "first", "last"))
    one = F.min(F.struct("key", "first", "last", "place")).alias("one")
    edges = live.where("edge").groupBy("anchor", "around").agg(one).select("one.*")

    wanted = texts.join(by_text(edges, "first", "last", "place"), same_key).select("key", "text", "ranges")
    schema = f"a long, b long, left long, right long, offset long, mine boolean, key {kind}, first int, last int"
    rows = steps.store(wanted.mapInArrow(_window_rows, schema))
    steps.drop(live)
    known = steps.store(rows.where("a is null").select("key", "first", "last"))
    groups = rows.where("a is not null")
    windows = _single_windows(steps.store(groups.join(several(groups, "a"), "a")))
    steps.drop(rows)
    shared = windows.where("mine").join(several(windows, "a", "b"), ["a", "b"])
    shared = steps.store(shared.select("key", "first", F.col("first").alias("last")))

    ranges = by_text(whole.union(known).union(shared), "first", "last")
    final = texts.join(ranges, same_key, "left").select("key", "text", "ranges")
    return final.mapInArrow(_cut, f"key {kind}, n_bytes long, spans array<struct<start: long, end: long>>, kept binary").withColumnRenamed("key", key)


def _single_windows(groups: DataFrame) -> DataFrame:
    """Each window of the groups, named by the digests of its group, the second one mixed with the rest of its bytes.

    A window that starts ``i`` bytes into ``left`` has all of that from there on, and the first ``i`` bytes of ``right``.
    """
    bits = "cast(8 * i as int)"
    rest = f"shiftleft(i, {8 * (NEAR - 1)}) | shiftleft(shiftright(left, {bits}), {bits}) | (right & (shiftleft(1L, {bits}) - 1))"
    each = groups.withColumn("i", F.explode(F.expr("sequence(offset, offset + last - first)")))
    return each.select("a", F.xxhash64("b", F.expr(rest)).alias("b"), "mine", "key", F.expr("cast(first + i - offset as int)").alias("first"))


class _Steps:
    """Tables that one run writes for itself on shared storage, compressed, and deletes once later steps no longer read them."""

    def __init__(self, spark: SparkSession):
        self.spark, self.paths = spark, {}

    def store(self, df: DataFrame) -> DataFrame:
        """``df``, written and read again.

        Spark deletes the shuffle files of a finished step once its driver collects garbage, so that is asked for.
        """
        path = scratch_path(self.spark, "strings")
        df.write.parquet(path)
        self.spark.sparkContext._jvm.System.gc()
        table = self.spark.read.parquet(path)
        self.paths[id(table)] = path
        return table

    def drop(self, table: DataFrame) -> None:
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self.paths.pop(id(table)))
        path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
