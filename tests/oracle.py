"""Compare a Spark result with reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os

import duckdb


def duck(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for path in sorted(glob.glob(os.path.join(base_dir, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def _key(row):
    return tuple((x is None, str(type(x)), str(x)) for x in row)


def rows_of_spark(df) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=_key)


def rows_of_sql(con, sql: str) -> tuple[list[str], list[tuple]]:
    rel = con.sql(sql)
    cols = rel.columns
    return cols, sorted((tuple(_norm(v) for v in r) for r in rel.fetchall()), key=_key)


def close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-6, abs_tol=1e-6)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(close(x, y) for x, y in zip(a, b))
    return a == b


def diff(df, con, sql: str, limit: int = 5) -> list[str]:
    """Differences between a Spark frame and reference SQL (empty when they agree)."""
    cols, want = rows_of_sql(con, sql)
    if [c.lower() for c in cols] != [c.lower() for c in df.columns]:
        return [f"columns differ: spark {df.columns} vs sql {cols}"]
    got = rows_of_spark(df)
    problems = []
    if len(got) != len(want):
        problems.append(f"row count {len(got)} vs {len(want)}")
    gs = {}
    for r in got:
        gs[_key(r)] = gs.get(_key(r), 0) + 1
    ws = {}
    for r in want:
        ws[_key(r)] = ws.get(_key(r), 0) + 1
    only_got = [r for r in got if gs.get(_key(r), 0) > ws.get(_key(r), 0)]
    only_want = [r for r in want if ws.get(_key(r), 0) > gs.get(_key(r), 0)]
    if only_got or only_want:
        # tolerate float noise: pair the leftovers in sorted order
        if len(only_got) == len(only_want) and all(close(a, b) for a, b in zip(only_got, only_want)):
            return problems
        problems += [f"spark only: {r}" for r in only_got[:limit]]
        problems += [f"sql only: {r}" for r in only_want[:limit]]
    return problems
