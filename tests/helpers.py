"""Comparison helpers: run reference SQL in DuckDB and compare it with a Spark result."""

from __future__ import annotations

import math

import duckdb
import numpy as np
import pandas as pd

TABLES = ["txns", "log_lines", "forest_nodes", "events", "embeddings"]


def duck(base_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base_dir}/{t}.parquet')")
    return con.execute(sql).df()


def to_pandas(df) -> pd.DataFrame:
    return df.toPandas()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (np.floating,)):
        return None if np.isnan(v) else float(v)
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if v is pd.NaT:
        return None
    if isinstance(v, np.ndarray):
        return [_norm(x) for x in v.tolist()]
    if isinstance(v, (list, tuple)):
        return [_norm(x) for x in v]
    return v


def _close(a, b, rel=1e-6, abs_=1e-7) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    if isinstance(a, list) and isinstance(b, list):
        return len(a) == len(b) and all(_close(x, y, rel, abs_) for x, y in zip(a, b))
    return a == b


def assert_frames_match(actual: pd.DataFrame, expected: pd.DataFrame, keys: list[str], ordered: bool = False,
                        rel: float = 1e-6, abs_: float = 1e-7) -> None:
    assert list(actual.columns) == list(expected.columns), (list(actual.columns), list(expected.columns))
    assert len(actual) == len(expected), (len(actual), len(expected))
    if not ordered:
        actual = actual.sort_values(keys, kind="mergesort").reset_index(drop=True)
        expected = expected.sort_values(keys, kind="mergesort").reset_index(drop=True)
    bad = []
    for i in range(len(actual)):
        for c in actual.columns:
            a, b = _norm(actual.at[i, c]), _norm(expected.at[i, c])
            if not _close(a, b, rel, abs_):
                bad.append((i, c, a, b))
                if len(bad) > 10:
                    break
        if len(bad) > 10:
            break
    assert not bad, bad
