"""High-frequency rule: more than ``min_count`` transactions of an account in one sliding window."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txwatch.config import HIGH_FREQUENCY, MIN_COUNT_EXCLUSIVE, SLIDE_MS, WINDOW_MS
from txwatch.functions.alerts import alert_id, high_frequency_message
from txwatch.operators.windows import aggregate_windows, assign_windows


def frequency_alerts_from_counts(counts: DataFrame, min_count: int = MIN_COUNT_EXCLUSIVE,
                                 size_ms: int = WINDOW_MS) -> DataFrame:
    """Every window with n > min_count alerts, naming the window's first-arrived row.

    ``counts`` are those of :func:`aggregate_windows`. Two overlapping windows
    of one burst both alert; their ids differ by the window start.
    """
    hits = counts.where(F.col("n") > F.lit(min_count))
    return hits.select(
        alert_id(F.lit(HIGH_FREQUENCY), F.col("user_id"), F.col("window_start_ms")).alias("alert_id"),
        F.col("first_transaction_id").alias("transaction_id"),
        "user_id",
        F.lit(HIGH_FREQUENCY).alias("alert_type"),
        high_frequency_message(F.col("n"), size_ms).alias("message"),
        F.col("first_seq").alias("seq"),
        "window_start", "window_start_ms",
    )


def high_frequency_alerts(tx: DataFrame, min_count: int = MIN_COUNT_EXCLUSIVE,
                          size_ms: int = WINDOW_MS, slide_ms: int = SLIDE_MS) -> DataFrame:
    pairs = assign_windows(tx.select("user_id", "seq", "transaction_id", "ts_ms"), size_ms, slide_ms)
    return frequency_alerts_from_counts(aggregate_windows(pairs, size_ms), min_count, size_ms)
