"""Small hand-built transaction tables for rule tests."""

from __future__ import annotations

from txwatch.config import TRANSACTION_DDL

BASE_MS = 1704067200000  # 2024-01-01 00:00:00 UTC, a window boundary


def tx_frame(spark, rows):
    """rows: dicts with user_id and any of ts (ms after BASE_MS), amount, lat, lon; seq follows list order."""
    out = []
    for i, r in enumerate(rows, start=1):
        out.append((r.get("seq", i), r.get("transaction_id", f"t{i}"), r["user_id"], float(r.get("amount", 1.0)),
                    BASE_MS + int(r.get("ts", 0)), float(r.get("lat", 0.0)), float(r.get("lon", 0.0))))
    return spark.createDataFrame(out, TRANSACTION_DDL)
