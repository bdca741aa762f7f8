"""Prefix trie of conversations: which first turns they share, and what reading those once would save.

Conversations are sorted by their turns, so those with a common start stand together. Each stretch of the sorted
table becomes a trie of its own, written as balanced parentheses: a node opens before its first conversation and
closes behind its last. Blocks of the parentheses know their smallest excess, which leads from an opening one to the
one that closes it, and between the two lies the subtree. Only nodes on the way to the last conversation of a
stretch can go on in the next one; these spines are merged.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.manifest import digest
from ledgerlens.llm.mixing import WORD
from ledgerlens.session import cut_lineage, scratch_path, ship_package

#: Parentheses in a block with one smallest excess.
BLOCK = 32
#: Turns in one stretch, about.
STRETCH_TURNS = 1 << 20
#: Merged nodes are sent whole to every task while there are no more than this.
FEW_NODES = 500_000
NO_ENDS = hashlib.sha256(b"").hexdigest()
COUNTS = ["conv_id", "depth", "n_convs", "n_children", "n_leaves", "saved_tokens"]
FOUND = {**dict.fromkeys(COUNTS, pa.int64()), "ends_sha256": pa.string(), "id": pa.binary(), "parent_conv_id": pa.int64(), "parent": pa.binary()}
SPARK_TYPES = {pa.int64(): "long", pa.string(): "string", pa.binary(): "binary"}


def sequences(df: DataFrame, key: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """One row for each conversation: ``key`` and ``turns``, an array of a ``code`` (16 bytes) and the number of ``words``.

    Turns ascend, null first, and equal places are ordered by code. Role and text count as empty where they are null. A
    repeated row is a turn of its own. The codes of one conversation must fit in a task, not its texts.
    """
    said = F.coalesce(F.col(text), F.lit(""))
    code = F.unhex(F.left(digest(F.coalesce(F.col(role), F.lit("")), said), F.lit(32)))
    coded = df.select(F.col(key).cast("long").alias(key), F.struct(F.col(turn).alias("turn"), code.alias("code"), F.regexp_count(said, F.lit(WORD)).alias("words")).alias("t"))
    turns = F.transform(F.sort_array(F.collect_list("t")), lambda t: F.struct(t["code"].alias("code"), t["words"].alias("words")))
    return coded.groupBy(key).agg(turns.alias("turns"))


def find_close(excess: np.ndarray, opens: np.ndarray) -> np.ndarray:
    """For each opening parenthesis the place of its closing one: the first behind it where the excess is smaller."""
    least = [np.minimum.reduceat(excess, np.arange(0, len(excess), BLOCK))]
    while len(least[-1]) > 1:
        even = np.append(least[-1], np.full(len(least[-1]) % 2, np.iinfo(excess.dtype).max, excess.dtype))
        least.append(np.minimum(even[::2], even[1::2]))
    close, wanted = opens + 1, excess[opens]

    def scan(left: np.ndarray) -> np.ndarray:
        """Go on until the wanted place or the end of the block; return those that came to the end."""
        ended = []
        while len(left):
            over = close[left] % BLOCK == 0
            ended.append(left[over])
            left = left[~over]
            left = left[excess[close[left]] >= wanted[left]]
            close[left] += 1
        return np.concatenate(ended) if ended else left

    left = scan(np.arange(len(opens)))
    block, level = close[left] // BLOCK, np.full(len(left), -1)
    for k, minima in enumerate(least):
        going = level < 0
        odd = going & ((block % 2 == 1) | (len(minima) == 1))
        hit = odd.copy()
        hit[odd] = minima[block[odd]] < wanted[left[odd]]
        level[hit] = k
        going &= ~hit
        block[going] = (block[going] + 1) // 2
    for k in range(len(least) - 1, 0, -1):
        down = level == k
        block[down] *= 2
        block[down] += least[k - 1][block[down]] >= wanted[left[down]]
        level[down] = k - 1
    close[left] = block * BLOCK
    inside = left[excess[close[left]] >= wanted[left]]
    close[inside] += 1
    scan(inside)
    return close


def shared_turns(codes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """How many first turns each conversation shares with the one before it; -1 for the first one."""
    sizes = np.diff(starts)
    row = np.repeat(np.arange(len(sizes)), sizes)
    depth = np.arange(len(codes)) - starts[row]
    before = np.append(0, sizes[:-1])[row] > depth
    same = before & (codes == codes[np.where(before, starts[row - 1] + depth, 0)])
    shared = sizes.copy()
    rows, first = np.unique(row[~same], return_index=True)
    shared[rows] = depth[~same][first]
    shared[:1] = -1
    return shared


def prefix_ids(codes: np.ndarray) -> list[bytes]:
    """A name for each start of a sequence of turns, the empty one first."""
    state, names = hashlib.sha256(), []
    for code in [b"", *codes.tolist()]:
        state.update(code)
        names.append(state.digest()[:16])
    return names


def stretch_nodes(keys: np.ndarray, codes: np.ndarray, words: np.ndarray, starts: np.ndarray, shared: int, length: int) -> Iterator[list]:
    """The nodes of one stretch of sorted conversations, in the columns of ``FOUND``.

    The first conversation shares ``shared`` turns with the one before the stretch, which has ``length``. What was
    counted there already is left out here, so that the values of merged nodes add up. Nodes that other stretches may
    have too carry an ``id``. If conversations that end at such a node may go on elsewhere, they follow as rows without depth.
    """
    sizes, common = np.diff(starts), shared_turns(codes, starts)
    opened = sizes - common
    closed = np.append(0, sizes[:-1] - common[1:])
    steps = np.append(np.stack([closed, opened], 1).ravel(), sizes[-1] + 1)
    bits = np.repeat(np.arange(len(steps)) % 2, steps)
    row_at = np.repeat(np.arange(len(steps)) // 2, steps)
    excess = np.cumsum(2 * bits - 1)
    opens = np.flatnonzero(bits)
    close = find_close(excess, opens)

    first, last = row_at[opens], row_at[close]
    depth = excess[opens] - 1
    n = len(opens)
    size = (close - opens + 1) // 2
    pairs = np.append(0, np.cumsum((bits[:-1] == 1) & (bits[1:] == 0)))
    leaves = pairs[close] - pairs[opens]
    by_depth = np.argsort(depth, kind="stable")
    ranked = depth[by_depth] * n + by_depth
    parent = np.where(depth > 0, by_depth[np.searchsorted(ranked, (depth - 1) * n + np.arange(n)) - 1], -1)
    children = np.bincount(parent[1:], minlength=n)
    smallest = np.minimum.reduceat(np.append(keys, keys[:1]), np.stack([first, last], 1).ravel())[::2]

    known = np.arange(n) <= shared  # the first conversation opens its nodes in order of their depth
    weight = np.where(depth > 0, words[np.minimum(starts[first] + depth - 1, len(words) - 1)], 0) if len(words) else np.zeros(n, np.int64)
    total = np.append(0, np.cumsum(weight * (last - first - ~known)))
    saved = total[np.arange(n) + size] - total[:n]
    children[: max(shared, 0)] -= 1
    leaves[known] -= shared == length

    ids = [None] * n
    ends, members = list(ids), []
    ending = np.flatnonzero(last == len(keys))
    for nodes, row in ((np.flatnonzero(known), 0), (ending, len(keys) - 1)):
        for node, name in zip(nodes.tolist(), prefix_ids(codes[starts[row] : starts[row] + max(len(nodes) - 1, 0)])):
            ids[node] = name
    groups = np.flatnonzero(opened > 0)
    names = list(map(str, keys.tolist()))
    for node, a, b in zip((np.cumsum(opened)[groups] - 1).tolist(), groups.tolist(), [*groups[1:].tolist(), len(keys)]):
        if b == len(keys) or a == 0 and shared == length == sizes[0]:
            members += [(k, ids[node]) for k in keys[a:b].tolist()]
        else:
            ends[node] = hashlib.sha256(",".join(names[a:b]).encode()).hexdigest()

    above = [None if p < 0 else ids[p] for p in parent.tolist()]
    unknown = np.array([p < 0 or name is not None for p, name in zip(parent.tolist(), above)])
    numbers = [pa.array(c, pa.int64()) for c in (smallest, depth, last - first, children, leaves, saved)]
    yield [*numbers, ends, ids, pa.array(smallest[parent], pa.int64(), mask=unknown), above]
    none = [None] * len(members)
    yield [[k for k, _ in members], *[none] * 6, [name for _, name in members], none, none]


def _nodes(edges: dict[int, tuple[int, int]], most: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before = None
        for batch in batches:
            lists, keys = batch.column("turns"), batch.column("key").to_numpy()
            starts = np.append(0, np.cumsum(pc.list_value_length(lists).to_numpy(zero_copy_only=False).astype(np.int64)))
            turns = pc.list_flatten(lists)
            fixed = pc.struct_field(turns, "code").cast(pa.binary(16))
            codes = np.frombuffer(fixed.buffers()[1] or b"", "V16")[fixed.offset : fixed.offset + len(fixed)]
            words = pc.struct_field(turns, "words").to_numpy(zero_copy_only=False).astype(np.int64)
            row = 0
            while row < len(keys):
                end = max(row + 1, int(np.searchsorted(starts, starts[row] + most, "right")) - 1)
                own, part = starts[row : end + 1] - starts[row], slice(starts[row], starts[end])
                if before is None:
                    shared, length = edges[batch.column("part")[0].as_py()]
                else:
                    size, length = min(len(before), int(own[1])), len(before)
                    differ = np.flatnonzero(before[:size] != codes[part][:size])
                    shared = int(differ[0]) if len(differ) else size
                for columns in stretch_nodes(keys[row:end], codes[part], words[part], own, shared, length):
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) if isinstance(c, list) else c for c, t in zip(columns, FOUND.values())], list(FOUND))
                before = codes[starts[end - 1] : starts[end]]
                row = end

    return run


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The digest of each id's keys, from rows sorted by both, without holding all keys of an id."""
    name, state = None, None
    result = lambda: pa.RecordBatch.from_arrays([pa.array([name], pa.binary()), pa.array([state.hexdigest()])], ["id", "digest"])
    for batch in batches:
        ids, keys = np.array(batch.column("id").to_pylist(), "V16"), list(map(str, batch.column("conv_id").to_pylist()))
        cuts = [0, *(np.flatnonzero(ids[1:] != ids[:-1]) + 1).tolist(), len(keys)]
        for a, b in zip(cuts, cuts[1:]):
            if a == b:
                continue
            joined = ",".join(keys[a:b]).encode()
            if ids[a].tobytes() == name:
                state.update(b"," + joined)
            else:
                if name:
                    yield result()
                name, state = ids[a].tobytes(), hashlib.sha256(joined)
    if name:
        yield result()


def _edges(rows: DataFrame) -> dict[int, tuple[int, int]]:
    """For each partition the turns that its first conversation shares with the last one before, and that one's length."""
    ends = rows.groupBy("part").agg(F.min("turns").alias("first"), F.max("turns").alias("last"))
    ends = ends.withColumn("before", F.lag("last").over(Window.orderBy("part")))
    differ = F.array_position(F.zip_with("first", "before", lambda a, b: a.eqNullSafe(b)), False)
    shared = F.when(differ > 0, differ - 1).otherwise(F.size("first"))
    none = F.col("before").isNull()
    rows = ends.select("part", F.when(none, -1).otherwise(shared).alias("shared"), F.when(none, -1).otherwise(F.size("before")).alias("length"))
    return {r["part"]: (r["shared"], r["length"]) for r in rows.collect()}


def trie(df: DataFrame, key: str = "conv_id", stretch: int = STRETCH_TURNS) -> DataFrame:
    """The nodes of the trie of ``sequences``: every start that conversations have, from the empty one on.

    Columns: ``conv_id`` (the smallest key with this start), ``depth``, ``parent_conv_id`` (null for the empty start),
    ``n_convs``, ``n_children``, ``n_leaves`` (starts in the subtree that nothing follows), ``saved_tokens`` (words in the subtree
    that need not be read again) and ``ends_sha256`` (digest of the keys that end here, ascending and joined by commas).
    Conversations without turns belong to the empty start. Keys are unique; an empty table has no nodes.
    ``stretch`` bounds the turns that are held at once, unless one conversation has more.
    """
    spark = df.sparkSession
    ship_package(spark)
    rows = cut_lineage(df.select(F.col(key).alias("key"), "turns").orderBy("turns", "key")).withColumn("part", F.spark_partition_id())
    path = scratch_path(spark, "trie")
    rows.mapInArrow(_nodes(_edges(rows), stretch), ", ".join(f"{c} {SPARK_TYPES[t]}" for c, t in FOUND.items())).write.parquet(path)
    found = spark.read.parquet(path)

    members = found.where("depth is null").select("id", "conv_id").repartition("id").sortWithinPartitions("id", "conv_id")
    digests = members.mapInArrow(_digests, "id binary, digest string")
    sums = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    spine = found.where("depth is not null and id is not null").groupBy("id", "depth", "parent").agg(
        F.min("conv_id").alias("conv_id"), *sums, F.max("ends_sha256").alias("whole")
    )
    spine = cut_lineage(spine.join(digests, "id", "left").withColumn("ends_sha256", F.coalesce("digest", "whole")).drop("digest", "whole"))
    parents = spine.select(F.col("id").alias("parent"), F.col("conv_id").alias("above"))
    parents = F.broadcast(parents) if spine.count() <= FEW_NODES else parents
    nodes = found.where("depth is not null and id is null").unionByName(spine, allowMissingColumns=True).join(parents, "parent", "left")
    return nodes.select(
        "conv_id", "depth", F.coalesce("parent_conv_id", "above").alias("parent_conv_id"), "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.lit(NO_ENDS)).alias("ends_sha256"),
    )
