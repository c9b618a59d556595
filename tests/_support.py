"""Helpers shared by the tests: table folders and result comparison."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pandas as pd

TABLES = [
    "call_metrics",
    "caller_profiles",
    "task_ends",
    "executor_changes",
    "sql_executions",
    "query_progress",
    "query_events",
    "query_state",
    "event_log",
    "pages",
]


def data_dir(scale: str) -> str:
    """Folder of the tables at one scale (``sf0.01``) or the ``odd`` copy."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duckdb_rows(sql: str, folder: str) -> list[tuple]:
    """Rows of a DuckDB query over the tables of ``folder``, as Python values."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchall()


def _norm(v):
    if v is None:
        return None
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        if math.isinf(v):
            return "inf" if v > 0 else "-inf"
        return v
    if isinstance(v, pd.Timestamp):
        if pd.isna(v):
            return None
        if v.tzinfo is None:
            v = v.tz_localize("UTC")
        return int(v.value // 1000)
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return int(v.timestamp() * 1_000_000)
    if isinstance(v, dt.date):
        return int(dt.datetime(v.year, v.month, v.day, tzinfo=dt.timezone.utc).timestamp() * 1_000_000)
    if hasattr(v, "item"):
        return _norm(v.item())
    if v is pd.NaT:
        return None
    return v


def _close(a, e) -> bool:
    if isinstance(a, float) and isinstance(e, (float, int)) and not isinstance(e, bool):
        return math.isclose(a, e, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(e, float) and isinstance(a, int) and not isinstance(a, bool):
        return math.isclose(a, e, rel_tol=1e-9, abs_tol=1e-9)
    return a == e


def _key(r):
    return tuple((x is None, str(type(x)) if not isinstance(x, (int, float)) else "num",
                  round(x, 6) if isinstance(x, float) else x) if not isinstance(x, str) else (False, "str", x) for x in r)


def rows_of(rows: list[tuple]) -> list[tuple]:
    out = [tuple(_norm(x) for x in rec) for rec in rows]
    return sorted(out, key=lambda r: tuple(str(k) for k in _key(r)))


def spark_rows(df) -> list[tuple]:
    out = []
    for row in df.collect():
        out.append(tuple(_norm(x) for x in row))
    return sorted(out, key=lambda r: tuple(str(k) for k in _key(r)))


def assert_same(spark_df, sql: str, folder: str) -> None:
    """The Spark result equals the DuckDB result as a multiset of rows."""
    expected = rows_of(duckdb_rows(sql, folder))
    actual = spark_rows(spark_df)
    assert len(actual) == len(expected), (len(actual), len(expected))
    for a, e in zip(actual, expected):
        assert len(a) == len(e) and all(_close(x, y) for x, y in zip(a, e)), (a, e)
