"""Manifests of datasets as Merkle trees, which prove that a row is part of a dataset and has not changed.

Rows are the leaves, in order of their key, of one tree for each part of the dataset, and the tops of these trees
are the leaves of the tree above. A node is labelled with the interval of leaves that it covers. So the ancestors of
a node are those whose intervals hold its own, at most one for each level, and its siblings are what the parent's
interval holds besides. Who knows a row's siblings on the way up can compute the root without the other rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.operators.ranks import number_rows
from ledgerlens.session import cut_lineage

#: Nodes that one parent covers.
FAN = 8
#: Parts are sent whole to every task while there are no more than this.
FEW_PARTS = 50_000


def digest(*values: Column) -> Column:
    """SHA-256 of some values, each as its length in UTF-8, a colon and its text, or ``-`` if it is null."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def fold(leaf: Column, path: Column) -> Column:
    """The root that follows from a leaf's digest and the siblings on its way up."""
    return F.aggregate(path, leaf, lambda own, run: F.sha2(F.concat(run["before"], own, run["after"]), 256))


def siblings(path: Column) -> Column:
    """The digests of all siblings on a way up in one text, lowest level first and left to right."""
    return F.array_join(F.transform(path, lambda run: F.concat(run["before"], run["after"])), "")


def _runs(nodes: DataFrame, width: int) -> DataFrame:
    """The parents of ``nodes``, which cover up to ``width`` leaves each, with what they cover as ``run``."""
    members = F.sort_array(F.collect_list(F.struct("lo", "hi", "digest", *[c for c in nodes.columns if c == "row"])))
    runs = nodes.groupBy("tree", "n", (F.col("lo") - F.col("lo") % width).alias("lo")).agg(members.alias("run"))
    joined = F.array_join(F.transform("run", lambda m: m["digest"]), "")
    return runs.select("tree", "n", "lo", F.get("run", F.size("run") - 1)["hi"].alias("hi"), F.sha2(joined, 256).alias("digest"), "run")


def _climb(leaves: DataFrame, most: int) -> list[DataFrame]:
    """The nodes of every level above ``leaves``. ``most`` is the size of the largest tree; trees end where one node is left."""
    levels, nodes, width = [], leaves, 1
    while width < most:
        width *= FAN
        levels.append(cut_lineage(_runs(nodes.where(F.col("n") > width // FAN), width)))
        nodes = levels[-1].drop("run")
    return levels


def _tops(leaves: DataFrame, levels: list[DataFrame]) -> DataFrame:
    """The last node of every tree, with its level."""
    found = leaves.where("n = 1").select("tree", F.lit(0).alias("level"), "digest")
    for level, nodes in enumerate(levels, 1):
        found = found.unionByName(nodes.where(F.col("n") <= FAN**level).select("tree", F.lit(level).alias("level"), "digest"))
    return found


def _descend(leaves: DataFrame, levels: list[DataFrame], tops: DataFrame) -> DataFrame:
    """Every leaf with ``path`` and the other columns that ``tops`` has for its tree."""
    of_tree = [c for c in tops.columns if c not in ("tree", "level", "path")]
    ending = lambda level: tops.where(F.col("level") == level).select("tree", F.lit(0).cast("long").alias("lo"), "path", *of_tree)
    others = lambda apart: F.array_join(F.transform(F.filter("run", apart), lambda s: s["digest"]), "")
    sides = F.struct(
        others(lambda s: s["hi"] <= F.col("own.lo")).alias("before"), others(lambda s: s["lo"] >= F.col("own.hi")).alias("after")
    )
    above = ending(len(levels))
    for level in range(len(levels) - 1, -1, -1):
        held = levels[level].select("tree", "lo", "run").join(above, ["tree", "lo"]).select("*", F.explode("run").alias("own"))
        reached = held.select("tree", "own.*", F.concat(F.array(sides), "path").alias("path"), *of_tree)
        if level:
            above = reached.drop("hi", "digest").unionByName(ending(level))
    alone = leaves.where("n = 1").drop("n").join(ending(0).drop("lo"), "tree")
    return reached.unionByName(alone) if levels else alone


def prove(df: DataFrame, key: str, part: str, leaf: Column, keep: dict[str, Column] | None = None) -> DataFrame:
    """``key``, ``part``, ``leaf``, ``subroot``, ``root`` and ``path`` of every row, and the columns named in ``keep``.

    ``leaf`` is the digest of a row and ``subroot`` the top of its part's tree. ``path`` holds, for each level, the
    digests ``before`` and ``after`` the own one (see ``fold`` and ``siblings``). Parts and keys ascend, null first; rows
    of equal keys are ordered by digest, so repeated rows are leaves of their own and the root doesn't depend on the
    order of the input. An empty table gives an empty result. Names in ``keep`` must differ from those above.
    """
    keep = keep or {}
    row = F.struct(F.col(key).alias("key"), F.col(part).alias("part"), *[c.alias(f"keep{i}") for i, c in enumerate(keep.values())])
    rows = cut_lineage(df.select(row.alias("row"), leaf.alias("digest")))
    ranked = number_rows(rows, ["row.part", "row.key", "digest"], "rank")
    parts = cut_lineage(ranked.groupBy("row.part").agg(F.min("rank").alias("tree"), F.count(F.lit(1)).alias("n")))
    n_parts, most = parts.agg(F.count(F.lit(1)), F.coalesce(F.max("n"), F.lit(0))).first()
    known = F.broadcast(parts) if n_parts <= FEW_PARTS else parts
    place = F.col("rank") - F.col("tree")
    leaves = ranked.join(known, F.col("row.part").eqNullSafe(F.col("part"))).select(
        "tree", "n", place.alias("lo"), (place + 1).alias("hi"), "digest", "row"
    )
    levels = _climb(leaves, most)

    tops = cut_lineage(_tops(leaves, levels))
    upper = number_rows(tops, ["tree"], "lo").select(
        F.lit(0).cast("long").alias("tree"), F.lit(n_parts).alias("n"), "lo", (F.col("lo") + 1).alias("hi"), "digest", F.struct("tree", "level").alias("row")
    )
    upper_levels = _climb(upper, n_parts)
    none = F.array().cast("array<struct<before: string, after: string>>")
    root = _tops(upper, upper_levels).select("tree", "level", F.col("digest").alias("root"), none.alias("path"))
    tops = _descend(upper, upper_levels, root).select("row.*", "path", F.col("digest").alias("subroot"), "root")

    kept = [F.col(f"row.keep{i}").alias(name) for i, name in enumerate(keep)]
    return _descend(leaves, levels, cut_lineage(tops)).select(
        F.col("row.key").alias(key), F.col("row.part").alias(part), *kept, F.col("digest").alias("leaf"), "subroot", "root", "path"
    )
