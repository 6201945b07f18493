"""Run reference SQL with DuckDB over a folder of tables and compare rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in os.listdir(folder):
        if name.endswith(".parquet"):
            con.execute(f"CREATE VIEW {name[:-8]} AS SELECT * FROM read_parquet('{folder}/{name}')")
    return con


def _norm(v, places: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, places)
    if isinstance(v, decimal.Decimal):
        return round(float(v), places)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, places)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return _norm(v.asDict(), places)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, places) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist(), places)
    return v


def normalized_rows(rows, columns, places: int = 9):
    out = [tuple(_norm(r[c], places) for c in columns) for r in rows]
    return sorted(out, key=repr)


def sql_rows(folder: str, sql: str):
    con = duck(folder)
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [dict(zip(cols, r)) for r in cur.fetchall()]


def assert_same(df, folder: str, sql: str, places: int = 9):
    cols, expected = sql_rows(folder, sql)
    assert list(df.columns) == cols, (df.columns, cols)
    got = [r.asDict(recursive=True) for r in df.collect()]
    a = normalized_rows(got, cols, places)
    b = normalized_rows(expected, cols, places)
    assert len(a) == len(b), (len(a), len(b))
    diff = [(x, y) for x, y in zip(a, b) if x != y]
    assert not diff, diff[:3]
