"""Comparison of a Spark result with the same rows stated in DuckDB SQL."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = (
    "raw_transactions",
    "customer_master",
    "account_master",
    "merchant_master",
    "stream_records",
    "transaction_batches",
)


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(root, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return v
    if isinstance(v, dt.datetime):
        # reference SQL must state instants as naive UTC, as Spark returns them
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return _norm(v.item())
    return v


def _sort_key(row):
    return tuple((x is None, str(type(x)), str(round(x, 6) if isinstance(x, float) else x)) for x in row)


def rows_of_spark(df):
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def rows_of_duck(con, sql):
    return [tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall()]


def _close(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-6)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-6)
    return a == b


def assert_same(df, root: str, sql: str) -> int:
    """Asserts that ``df`` and ``sql`` hold the same multiset of rows; returns the count."""
    got = sorted(rows_of_spark(df), key=_sort_key)
    want = sorted(rows_of_duck(duck(root), sql), key=_sort_key)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    for g, w in zip(got, want):
        assert len(g) == len(w), (g, w)
        assert all(_close(a, b) for a, b in zip(g, w)), f"\n got {g}\nwant {w}"
    return len(got)
