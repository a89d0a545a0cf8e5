"""Narrow reads of the history give the same alerts as a full run."""

import datetime as dt
import random

from frames import spark_rows
from rows import BASE_MS
from txwatch.config import ALERT_COLUMNS
from txwatch.sinks.history import HISTORY_DDL, HistoryTable


def _rows(count=400):
    """Transactions of two accounts over some minutes; a few with an event time far off."""
    rnd = random.Random(8)
    rows = [{"user_id": rnd.choice("ab"), "ts": i * 1500 + rnd.randint(-4000, 4000), "amount": rnd.choice([5, 20, 1500]),
             "lat": rnd.choice([0, 0, 0, 30])} for i in range(count)]
    for i in (50, count - 20, count - 10):
        rows[i]["ts"] = -BASE_MS + i
    return rows


def _sorted(alerts):
    return sorted(map(tuple, alerts.select(*ALERT_COLUMNS).collect()), key=repr)


def test_repair_of_the_history(spark, scratch):
    day, noon = dt.date(2026, 10, 5), 1_791_201_600_000
    times = [noon, noon // 1000, noon + 86_400_000, (noon - 86_400_000) // 1000, (noon + 3 * 86_400_000) // 1000, 0, -5, 1 << 62, -(1 << 63)]
    rows = [(i, None, "a ", float("nan"), t, 0.0, 0.0, day) for i, t in enumerate(times)]
    spark.createDataFrame(rows + rows[:3], HISTORY_DDL).write.parquet(f"{scratch}/old")
    fixed = HistoryTable(spark, f"{scratch}/old").repair_to(f"{scratch}/new")
    got = {r.seq: r.ts_ms for r in fixed.read().collect()}
    assert got == dict(enumerate([noon, noon, times[2], noon - 86_400_000, *times[4:]]))
    assert fixed.read().count() == len(times) and fixed.read().select("user_id", "load_date").distinct().collect() == [("a ", day)]
    again = fixed.repair_to(f"{scratch}/again").read()
    assert spark_rows(again.orderBy("seq")) == spark_rows(fixed.read().orderBy("seq"))
