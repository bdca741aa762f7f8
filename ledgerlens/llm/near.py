"""Near duplicates by DartMinHash signatures.

A text is the multiset of its runs of five words. Every element, once for each time it occurs, owns a region
of ranks, into which darts are thrown at places that only the element's hash decides. Each dart also names a
coordinate, and the earliest dart of a coordinate is the text's value there. Two texts agree in a coordinate
with a chance equal to their weighted Jaccard similarity. About k log k darts fill k coordinates, however
long the text is. Texts that agree in all coordinates of a band meet. If their signatures agree in nearly enough
coordinates, the exact similarity of the texts decides whether they are linked.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.blocks import mix, text_blocks, word_hashes
from ledgerlens.session import cut_lineage, scratch_path, ship_package

WORDS, SIMILARITY = 5, 0.8
COORDINATES = 512
BANDS, ROWS = 21, 6
#: How far an estimate may fall short before the texts are not compared: over four standard errors.
MARGIN = 0.08
#: Texts, and characters, of one band that a task compares with each other, about half of them from each of two blocks.
BLOCK_TEXTS, BLOCK_CHARS = 1_000, 8_000_000
#: So many keys are sent whole to every task, so that the table of all texts needn't be moved to find theirs.
FEW_KEYS = 200_000
#: Texts whose darts are thrown together.
TOGETHER = 256
GOLDEN = np.uint64(0x9E3779B97F4A7C15)


def shingles(words: np.ndarray, offsets: np.ndarray, width: int = WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's runs of ``width`` words, and their owners. The n-th repeat of a run gets a hash of its own.

    A text of fewer words has one run of all its words.
    """
    sizes = np.diff(offsets)
    counts = np.where(sizes > 0, np.maximum(sizes - width + 1, 1), 0)
    owner = np.repeat(np.arange(len(sizes)), counts)
    first = np.arange(counts.sum()) + np.repeat(offsets[:-1] - (np.cumsum(counts) - counts), counts)
    runs = np.zeros(len(first), np.uint64)
    for k in range(width):
        at = first + k
        runs = runs * GOLDEN + np.where(at < offsets[owner + 1], words[np.minimum(at, max(len(words) - 1, 0))], np.uint64(k + 1))
    runs = mix(runs)
    order = np.lexsort((runs, owner))
    runs, owner = runs[order], owner[order]
    new = np.append(True, (runs[1:] != runs[:-1]) | (owner[1:] != owner[:-1]))[: len(runs)]
    start = np.flatnonzero(new)
    repeat = np.arange(len(runs)) - np.repeat(start, np.diff(np.append(start, len(runs))))
    return mix(runs + repeat.astype(np.uint64) * GOLDEN), owner


def signatures(elements: np.ndarray, owner: np.ndarray, texts: int, k: int = COORDINATES) -> np.ndarray:
    """The earliest dart of each coordinate, as 32 bits that name it. Few coordinates stay without one, and hold ones."""
    weight = np.bincount(owner, minlength=texts)
    reach = k * (np.log(k) + 2) / np.maximum(weight, 1)
    parts = np.ceil(reach).astype(np.int64)[owner]
    part = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
    text = np.repeat(owner, parts)
    state = mix(np.repeat(elements, parts) + (part + 1).astype(np.uint64) * GOLDEN)
    end = np.minimum(reach[text] - part, 1)
    rank = np.zeros(len(part))
    earliest = np.full(texts * k, np.iinfo(np.uint64).max)
    while len(state):
        state = mix(state + GOLDEN)
        rank -= np.log(((state >> np.uint64(11)) + np.uint64(1)) * 2.0**-53)
        hit = rank < end
        state, rank, end, part, text = state[hit], rank[hit], end[hit], part[hit], text[hit]
        dart = mix(state ^ GOLDEN)
        coordinate = ((dart >> np.uint64(32)) * np.uint64(k) >> np.uint64(32)).astype(np.int64)
        order = (part + rank).astype(np.float32).view(np.uint32).astype(np.uint64) << np.uint64(32)
        np.minimum.at(earliest, text * k + coordinate, order | dart & np.uint64(0xFFFFFFFF))
    return (earliest & np.uint64(0xFFFFFFFF)).astype(np.uint32).reshape(texts, k)


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part, data, offsets in text_blocks(batch, "text"):
            words, cuts = word_hashes(data, offsets)
            for low in range(0, len(part), TOGETHER):
                own = cuts[low : low + TOGETHER + 1]
                elements, owner = shingles(words[own[0] : own[-1]], own - own[0])
                n = len(own) - 1
                sign = signatures(elements, owner, n)
                values = sign[:, : BANDS * ROWS].astype(np.uint64).reshape(n, BANDS, ROWS)
                bands = np.broadcast_to(np.arange(1, BANDS + 1, dtype=np.uint64), (n, BANDS)).copy()
                for r in range(ROWS):
                    bands = mix(bands * GOLDEN + values[:, :, r])
                same = np.zeros((2, n), np.uint64)
                for sums, salt in zip(same, (np.uint64(3), GOLDEN)):
                    np.add.at(sums, owner, mix(elements ^ salt))
                empty = np.diff(own) == 0
                columns = [pa.array(x.view(np.int64), mask=empty) for x in same]
                lists = pa.ListArray.from_arrays(pa.array(np.arange(n + 1) * BANDS, pa.int32()), pa.array(bands.ravel().view(np.int64)))
                raw = pa.array([x.tobytes() for x in (sign & 0xFF).astype(np.uint8)], pa.binary())
                own_columns = [part.column(c).slice(low, n) for c in ("key", "version", "size")]
                yield pa.RecordBatch.from_arrays([*own_columns, *columns, lists, raw], ["key", "version", "size", "a", "b", "bands", "signature"])


def _agreement(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Similarity estimated from rows of signature bytes, of which one in 256 agrees by chance."""
    chance = 1 / 256
    return ((one == other).mean(-1) - chance) / (1 - chance)


def _promising(least: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            one, other = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint8).reshape(-1, COORDINATES) for c in ("one", "other"))
            near = _agreement(one, other) >= least - MARGIN
            yield pa.RecordBatch.from_arrays([batch.column(c).filter(pa.array(near)) for c in ("u", "v")], ["u", "v"])

    return run


def similarities(one: tuple[np.ndarray, np.ndarray], other: tuple[np.ndarray, np.ndarray], pairs: int) -> np.ndarray:
    """Weighted Jaccard similarity of each pair of texts, given the ``shingles`` of both sides."""
    elements, owner = (np.concatenate(x) for x in zip(one, other))
    order = np.lexsort((elements, owner))
    elements, owner = elements[order], owner[order]
    shared = np.bincount(owner[1:][(elements[1:] == elements[:-1]) & (owner[1:] == owner[:-1])], minlength=pairs)
    return shared / np.maximum(np.bincount(owner, minlength=pairs) - shared, 1)


def _alike(least: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for half, _, _ in text_blocks(batch, "one"):
                for part, data, offsets in text_blocks(half, "other"):
                    _, *first = next(text_blocks(part, "one"))
                    near = similarities(shingles(*word_hashes(*first)), shingles(*word_hashes(data, offsets)), len(part)) >= least
                    yield pa.RecordBatch.from_arrays([part.column(c).filter(pa.array(near)) for c in ("u", "v")], ["u", "v"])

    return run


def _links_within(least: float):
    """Compare the texts of a table that are in different classes. Found links join classes at once, so a table gives fewer links than texts."""

    def run(table: pa.Table) -> pa.Table:
        signs = np.frombuffer(b"".join(table.column("signature").to_pylist()), np.uint8).reshape(-1, COORDINATES)
        group = np.unique(table.column("root").to_numpy(), return_inverse=True)[1]
        texts, found, known = table.column("text"), [], {}

        def elements(i: int) -> np.ndarray:
            if i not in known:
                data = np.frombuffer(texts[i].as_py().encode(), np.uint8)
                known[i] = shingles(*word_hashes(data, np.array([0, len(data)])))[0]
            return known[i]

        for i in range(len(signs) - 1):
            others = i + 1 + np.flatnonzero(group[i + 1 :] != group[i])
            for j in others[_agreement(signs[others], signs[i]) >= least - MARGIN].tolist():
                if group[i] != group[j]:
                    shared = len(np.intersect1d(elements(i), elements(j), assume_unique=True))
                    if shared >= least * (len(elements(i)) + len(elements(j)) - shared):
                        found.append((i, j))
                        group[group == group[j]] = group[i]
        return pa.table({c: table.column("key").take(pa.array([x[k] for x in found], pa.int64())) for k, c in enumerate("uv")})

    return run


def _stored(df: DataFrame) -> DataFrame:
    """``df`` written and read again. Unlike a checkpoint, it has its true size, where joins would multiply estimates round by round."""
    path = scratch_path(df.sparkSession, "links")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def connected(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` for every node of ``links`` (``u``, ``v``); nodes have one root if links join them.

    In each step all nodes move to the neighbour that a fresh hash puts first, themselves included, and so do
    the links. That keeps what is joined together, and shrinks the rest by a constant factor on average.
    """
    links = _stored(links.where("u != v").distinct())
    roots = _stored(links.select(F.explode(F.array("u", "v")).alias("node")).distinct().withColumn("root", F.col("node")))
    step = 0
    while not links.isEmpty():
        step += 1
        first = lambda c: F.struct(F.xxhash64(F.lit(step), c).alias("h"), F.col(c).alias("node"))
        both = links.select("u", first("v").alias("v")).union(links.select(F.col("v").alias("u"), first("u")))
        moves = both.groupBy("u").agg(F.least(F.min("v"), F.min(first("u")))["node"].alias("to"))
        moves = _stored(moves)
        move = lambda df, c: df.join(moves.select(F.col("u").alias(c), "to"), c, "left").withColumn(c, F.coalesce("to", c)).drop("to")
        roots = _stored(move(roots, "root").select("node", "root"))
        links = _stored(move(move(links, "u"), "v").select("u", "v").where("u != v").distinct())
    return roots


def _texts_of(rows: DataFrame, keys: DataFrame) -> DataFrame:
    keys = cut_lineage(keys.distinct())
    few = F.broadcast(keys) if keys.count() <= FEW_KEYS else keys
    return cut_lineage(rows.join(few, ["key", "version"], "left_semi").select("key", "text").dropDuplicates(["key"]))


def _links_left(met: DataFrame, roots: DataFrame, texts: DataFrame, rows: DataFrame, similarity: float) -> DataFrame:
    """Links between texts that meet in a band (``met``: ``key``, ``band``, ``size``) and are in different classes so far.

    The texts of a crowded band are dealt to blocks, and every two blocks are compared in a task of their own.
    """
    placed = met.join(roots.select(F.col("node").alias("key"), "root"), "key", "left").withColumn("root", F.coalesce("root", "key"))
    blocks = F.ceil(F.greatest(2 * F.count(F.lit(1)) / BLOCK_TEXTS, 2 * F.sum("size") / BLOCK_CHARS) - 1)
    mixed = placed.groupBy("band").agg(F.min("root").alias("least"), F.max("root").alias("most"), F.greatest(F.lit(1), blocks).cast("int").alias("blocks"))
    left = cut_lineage(placed.join(mixed.where("least < most").select("band", "blocks"), "band").select("key", "root", "band", "blocks"))
    described = texts.select("key", "version", "signature").join(left.select("key").distinct(), "key")
    found = described.drop("version").join(_texts_of(rows, described.select("key", "version")), "key")
    dealt = left.withColumn("block", F.pmod(F.xxhash64("key"), "blocks")).withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)"))).where("other != block or blocks = 1")
    dealt = dealt.select("key", "root", "band", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"))
    kind = dict(met.dtypes)["key"]
    return dealt.join(found, "key").groupBy("band", "i", "j").applyInArrow(_links_within(similarity), f"u {kind}, v {kind}")


def classes(df: DataFrame, key: str = "doc_id", text: str = "text", similarity: float = SIMILARITY) -> DataFrame:
    """``key`` and ``class_id`` of every row with a key: the smallest key among the texts that links join.

    Texts without a word, null ones included, are classes of their own. In a band, every text is first held against
    the one that meets most others in all its bands, as an original does among its copies, and the one that meets
    fewest. Then those that are still in different classes are compared with each other.
    """
    ship_package(df.sparkSession)
    rows = df.where(F.col(key).isNotNull()).select(F.col(key).alias("key"), F.col(text).alias("text"), F.xxhash64(text).alias("version"), F.coalesce(F.length(text), F.lit(0)).alias("size"))
    signed = cut_lineage(rows.mapInArrow(_sign, f"key {dict(df.dtypes)[key]}, version long, size int, a long, b long, bands array<long>, signature binary"))
    copies = cut_lineage(signed.where("a is not null").groupBy("a", "b").agg(F.min("key").alias("node")))
    texts = cut_lineage(signed.join(copies.select(F.col("node").alias("key"), F.col("a").alias("x"), F.col("b").alias("y")), "key").where("a = x and b = y").select("key", "version", "size", "bands", "signature").dropDuplicates(["key"]))
    members = texts.select("key", "size", F.explode("bands").alias("band"))
    crowds = members.groupBy("band").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    met = cut_lineage(members.join(crowds, "band"))
    met = cut_lineage(met.join(met.groupBy("key").agg(F.sum("n").alias("meets")), "key").select("key", "size", "band", F.struct("meets", "key").alias("place")))
    ends = cut_lineage(met.groupBy("band").agg(F.max("place")["key"].alias("first"), F.min("place")["key"].alias("last")))
    met = met.join(ends, "band")
    pairs = met.select(F.col("key").alias("u"), F.explode(F.array("first", "last")).alias("v")).where("u != v")
    pairs = cut_lineage(pairs.select(F.least("u", "v").alias("u"), F.greatest("u", "v").alias("v")).distinct())
    sign = lambda c, name: texts.select(F.col("key").alias(c), F.col("signature").alias(name))
    near = cut_lineage(pairs.join(sign("u", "one"), "u").join(sign("v", "other"), "v").mapInArrow(_promising(similarity), pairs.schema))
    version = texts.select("key", "version")
    compared = _texts_of(rows, version.join(near.select(F.explode(F.array("u", "v")).alias("key")).distinct(), "key"))
    side = lambda c, name: compared.select(F.col("key").alias(c), F.col("text").alias(name))
    links = _stored(near.join(side("u", "one"), "u").join(side("v", "other"), "v").mapInArrow(_alike(similarity), near.schema))
    roots = connected(links)
    more = _stored(_links_left(met.where("key != first and key != last"), roots, texts, rows, similarity))
    if not more.isEmpty():
        roots = connected(links.union(more))
    smallest = cut_lineage(roots.groupBy("root").agg(F.min("node").alias("class_id")))
    named = roots.join(smallest, "root").select("node", "class_id")
    groups = cut_lineage(copies.join(named, "node", "left").select("a", "b", F.coalesce("class_id", "node").alias("class_id")))
    return signed.select("key", "a", "b").join(groups, ["a", "b"], "left").select(F.col("key").alias(key), F.coalesce("class_id", "key").alias("class_id"))


def keep_one(df: DataFrame, key: str = "doc_id", text: str = "text", similarity: float = SIMILARITY) -> DataFrame:
    """The row with the smallest key of each class, with its columns unchanged; rows without a key all stay."""
    kept = classes(df, key, text, similarity).where(F.col(key) == F.col("class_id")).select(F.col(key).alias("__key"), F.lit(True).alias("__first")).distinct()
    chosen = df.join(kept, F.col(key) == F.col("__key")).dropDuplicates([key]).select(*[F.col(f"`{c}`") for c in df.columns])
    return chosen.unionByName(df.where(F.col(key).isNull()))
