"""Comparing query results as multisets of rows, with a tolerance for doubles."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb

from benchlake.sources.tables import INPUTS


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6) + 0.0
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6) + 0.0
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, bool):
        return bool(v)
    if isinstance(v, int):
        return int(v)
    return v


def spark_rows(df, columns):
    return [tuple(_norm(r[c]) for c in columns) for r in df.collect()]


def duckdb_rows(root: str, sql: str, columns):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in INPUTS:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{root}/{name}.parquet')")
    rel = con.execute(sql)
    names = [d[0] for d in rel.description]
    out = [dict(zip(names, r)) for r in rel.fetchall()]
    return [tuple(_norm(r[c]) for c in columns) for r in out]


def assert_same_rows(got, want):
    g, w = Counter(got), Counter(want)
    if g != w:
        extra = list((g - w).elements())[:5]
        missing = list((w - g).elements())[:5]
        raise AssertionError(
            f"{len(got)} rows vs {len(want)} expected; unexpected {extra}; missing {missing}"
        )
