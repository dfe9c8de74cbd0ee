"""Compare a Spark result with a DuckDB query over the same raw tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

RAW = ("trade_fills", "instruments", "price_bars", "statement_sheets", "name_changes",
       "ticker_overrides", "prior_ranges")


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in RAW:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def _close(a, b, tol: float) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        return abs(float(a) - float(b)) <= tol * max(1.0, abs(float(a)))
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b))
    return a == b


def mismatches(spark_df, con, sql: str, tol: float = 1e-9, limit: int = 5):
    """Rows that differ between the two results, as (spark, duckdb) pairs."""
    rel = con.sql(sql)
    assert [c.lower() for c in rel.columns] == [c.lower() for c in spark_df.columns], (
        rel.columns, spark_df.columns)
    left = sorted((tuple(_norm(x) for x in r) for r in spark_df.collect()), key=_key)
    right = sorted((tuple(_norm(x) for x in r) for r in rel.fetchall()), key=_key)
    out = []
    if len(left) != len(right):
        out.append(("row count", len(left), len(right)))
    for a, b in zip(left, right):
        if not _close(a, b, tol):
            out.append((a, b))
            if len(out) >= limit:
                break
    return out
