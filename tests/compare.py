"""Comparing a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb

TABLES = ("impressions", "ad_clicks", "feed_files", "ad_log")


def duck(base_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with the log tables of ``base_dir`` as views."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for table in TABLES:
        path = os.path.join(base_dir, f"{table}.parquet")
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value):
    if isinstance(value, float):
        if math.isnan(value):
            return "NaN"
        if math.isinf(value):
            return value
        return round(value, 9)
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if hasattr(value, "asDict"):
        return tuple(_norm(v) for v in value)
    if isinstance(value, dict):
        return tuple(sorted((k, _norm(v)) for k, v in value.items()))
    return value


def normalized(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in rows)


def sql_rows(base_dir: str, sql: str):
    con = duck(base_dir)
    try:
        cursor = con.execute(sql)
        names = [d[0] for d in cursor.description]
        return names, cursor.fetchall()
    finally:
        con.close()


def assert_same(df, base_dir: str, sql: str) -> None:
    """Same column names and the same multiset of rows (floats to 9 decimals)."""
    names, expected = sql_rows(base_dir, sql)
    assert df.columns == names, (df.columns, names)
    got = normalized(df.collect())
    want = normalized(expected)
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, e.g. {list(missing)[:3]}; "
        f"{sum(extra.values())} extra, e.g. {list(extra)[:3]}"
    )
