"""Neighbour distances and density clusters against brute force over all pairs."""

import numpy as np
from pyspark.sql import functions as F
from ledgerlens.operators.ranks import number_rows


def brute_kdist(x, k):
    out = np.empty(len(x))
    for lo in range(0, len(x), 512):
        d2 = ((x[lo:lo + 512, None, :] - x[None, :, :]) ** 2).sum(-1) if x.shape[1] < 8 else \
            np.maximum((x[lo:lo + 512] ** 2).sum(1)[:, None] + (x ** 2).sum(1)[None, :] - 2 * x[lo:lo + 512] @ x.T, 0)
        out[lo:lo + 512] = np.sqrt(np.sort(d2, axis=1)[:, k - 1])
    return out


def brute_dbscan(x, keys, eps, min_samples):
    n = len(x)
    sq = (x ** 2).sum(1)
    adj_rows = []
    deg = np.zeros(n, dtype=int)
    for lo in range(0, n, 512):
        d2 = np.maximum(sq[lo:lo + 512, None] + sq[None, :] - 2 * x[lo:lo + 512] @ x.T, 0)
        within = d2 <= eps * eps
        deg[lo:lo + 512] = within.sum(1)
        adj_rows.append(within)
    adj = np.vstack(adj_rows)
    core = deg >= min_samples
    label = np.full(n, -1)
    order = np.argsort(keys)
    comp = 0
    comp_of = {}
    for i in order:
        if not core[i] or label[i] != -1:
            continue
        frontier = np.zeros(n, bool)
        frontier[i] = True
        member = frontier.copy()
        while frontier.any():
            nxt = adj[frontier].any(0) & core & ~member
            member |= nxt
            frontier = nxt
        label[member] = comp
        comp += 1
    out = label.copy()
    for i in range(n):
        if not core[i]:
            cs = label[adj[i] & core]
            out[i] = cs.min() if len(cs) else -1
    return out, core


def test_rows_are_numbered_across_partitions(spark):
    df = spark.range(0, 1000, 1, 7).select("id", (F.col("id") % 10).alias("last"))
    numbers = {r["id"]: r["at"] for r in number_rows(df, [F.desc("last"), "id"], "at").collect()}
    assert [numbers[i] for i in (9, 19, 8, 0, 990)] == [0, 1, 100, 900, 999]
    assert number_rows(df.limit(0), ["id"], "at").collect() == []
