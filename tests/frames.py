"""Helpers to compare a Spark result with a reference result as unordered multisets of rows."""

from __future__ import annotations

import math

import datetime as dt

import duckdb
import numpy as np
import pandas as pd

TABLES = ("tx_archive", "tx_messages", "alerts", "pending_alerts")


def duck(base: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{base}/{name}.parquet')")
    return con


def _norm_value(v):
    if v is None:
        return None
    if isinstance(v, np.generic):
        v = v.item()
    if isinstance(v, dt.datetime):
        v = pd.Timestamp(v)
    elif isinstance(v, dt.date):
        return int(pd.Timestamp(v).value // 1_000_000)
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return v
    if isinstance(v, pd.Timestamp):
        return int(v.tz_localize(None).value // 1_000_000) if v.tzinfo else int(v.value // 1_000_000)
    if hasattr(v, "isoformat") and not isinstance(v, str):
        return str(v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm_value(x) for x in v)
    if hasattr(v, "tolist"):
        return tuple(_norm_value(x) for x in v.tolist())
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def rows_of(records: list[tuple], names: list[str], columns: list[str]) -> list[tuple]:
    idx = [names.index(c) for c in columns]
    return [tuple(_norm_value(rec[i]) for i in idx) for rec in records]


def spark_rows(df, columns: list[str] | None = None) -> list[tuple]:
    cols = columns or df.columns
    return rows_of([tuple(r) for r in df.collect()], df.columns, cols)


def duck_rows(con: duckdb.DuckDBPyConnection, sql: str, columns: list[str]) -> list[tuple]:
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return rows_of(cur.fetchall(), names, columns)


def _key(row):
    parts = []
    for v in row:
        if v is None:
            parts.append((0, 0, ""))
        elif isinstance(v, bool) or not isinstance(v, (int, float)):
            parts.append((1, 0, repr(v)))
        else:
            parts.append((2, round(float(v), 6) if isinstance(v, float) else v, ""))
    return tuple(parts)


def _close(a, b) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None or isinstance(a, str) or isinstance(b, str):
            return a == b
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def diff_rows(got: list[tuple], want: list[tuple], limit: int = 5) -> str | None:
    """None when equal as multisets (floats compared with a relative tolerance), else a short report."""
    if len(got) != len(want):
        g, w = sorted(got, key=_key), sorted(want, key=_key)
        extra = [r for r in g if r not in w][:limit]
        missing = [r for r in w if r not in g][:limit]
        return f"row counts differ: got {len(got)}, want {len(want)}; extra {extra}; missing {missing}"
    g, w = sorted(got, key=_key), sorted(want, key=_key)
    bad = [(a, b) for a, b in zip(g, w) if len(a) != len(b) or not all(_close(x, y) for x, y in zip(a, b))]
    if bad:
        return f"{len(bad)} rows differ, e.g. {bad[:limit]}"
    return None


def compare(spark_df, con: duckdb.DuckDBPyConnection, sql: str, columns: list[str] | None = None) -> str | None:
    """Compare a Spark result with a DuckDB statement on the Spark result's columns."""
    cols = columns or spark_df.columns
    return diff_rows(spark_rows(spark_df, cols), duck_rows(con, sql, cols))
