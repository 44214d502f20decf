"""Helpers that compare a Spark result with a DuckDB result as multisets."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb


def duck(folder: str, sql: str, tables=None):
    """Run ``sql`` in DuckDB with every ``<folder>/<table>.parquet`` as a view."""
    import os

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for f in sorted(os.listdir(folder)):
        if f.endswith(".parquet") and (tables is None or f[: -len(".parquet")] in tables):
            con.execute(f"CREATE VIEW \"{f[:-8]}\" AS SELECT * FROM read_parquet('{folder}/{f}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def norm(v, digits: int = 9):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if v == 0:
            return 0.0
        return float(f"{v:.{digits}g}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    return v


def norm_rows(rows, digits: int = 9):
    return [tuple(norm(v, digits) for v in r) for r in rows]


def multiset_diff(a, b, digits: int = 9):
    """Rows only in ``a`` and rows only in ``b`` (with multiplicity)."""
    ca, cb = Counter(norm_rows(a, digits)), Counter(norm_rows(b, digits))
    return list((ca - cb).elements()), list((cb - ca).elements())
