"""Comparing a Spark result with a DuckDB statement over the same tables."""

import math
import os

import duckdb
import pandas as pd

TABLES = ("run_obs", "run_titers", "score_requests", "cde_history", "tree_trials")


def duck(sql: str, tables_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchdf()


def _norm(v):
    if v is None or v is pd.NA:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    if isinstance(v, (list, tuple)):
        return [_norm(x) for x in v]
    if isinstance(v, dict):
        return {k: _norm(x) for k, x in v.items()}
    return v


def _close(a, b, tol):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, list) and isinstance(b, list):
        return len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b))
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return abs(a - b) <= tol * max(1.0, abs(a), abs(b))
    return a == b


def rows_of(df: pd.DataFrame, cols):
    return [tuple(_norm(r[c]) for c in cols) for _, r in df.iterrows()]


def assert_same(spark_df, sql: str, tables_dir: str, key, tol: float = 1e-9):
    """Same column names, same row count and equal rows matched on `key`."""
    got = spark_df.toPandas()
    want = duck(sql, tables_dir)
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    assert len(got) == len(want), (len(got), len(want))
    cols = list(got.columns)
    key = [key] if isinstance(key, str) else list(key)
    if key:
        g = {tuple(_norm(r[k]) for k in key): r for _, r in got.iterrows()}
        w = {tuple(_norm(r[k]) for k in key): r for _, r in want.iterrows()}
        assert set(g) == set(w), sorted(set(g) ^ set(w), key=str)[:5]
        bad = []
        for k in g:
            for c in cols:
                a, b = _norm(g[k][c]), _norm(w[k][c])
                if not _close(a, b, tol):
                    bad.append((k, c, a, b))
        assert not bad, bad[:10]
    else:
        a = sorted(rows_of(got, cols), key=str)
        b = sorted(rows_of(want, cols), key=str)
        for x, y in zip(a, b):
            assert _close(list(x), list(y), tol), (x, y)
