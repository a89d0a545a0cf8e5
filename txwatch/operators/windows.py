"""Epoch-aligned event-time windows per account.

Window starts are computed with integer arithmetic on epoch milliseconds, so
every row counts whatever its event time (negative or far-off values too)
and each row lies in exactly ``size / slide`` windows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txwatch.config import SLIDE_MS, WINDOW_MS
from txwatch.functions.timecols import instant

WINDOW_COUNT_COLUMNS = ("user_id", "window_start", "window_end", "n", "first_seq", "first_transaction_id")


def window_starts(ts_ms: Column, size_ms: int, slide_ms: int) -> Column:
    """Array of the starts (epoch ms) of all windows holding ``ts_ms``: start <= ts < start + size.

    A window that starts before the least 64-bit number has the start null.
    """
    into = F.pmod(ts_ms, F.lit(slide_ms))
    whole, rest = divmod(size_ms, slide_ms)
    starts = F.array(*[F.try_subtract(ts_ms, into + F.lit(i * slide_ms)) for i in range(whole)])
    if rest:
        last = F.array(F.try_subtract(ts_ms, into + F.lit(whole * slide_ms)))
        starts = F.when(into < rest, F.concat(starts, last)).otherwise(starts)
    return starts


def still_open(start_ms: Column, watermark_ms: Column, size_ms: int) -> Column:
    """Whether a window's last millisecond is ahead of the watermark (null: no watermark yet)."""
    return F.coalesce(start_ms > F.try_subtract(watermark_ms, F.lit(size_ms - 1)), F.lit(True))


def assign_windows(df: DataFrame, size_ms: int = WINDOW_MS, slide_ms: int = SLIDE_MS,
                   ts_col: str = "ts_ms", out_col: str = "window_start_ms") -> DataFrame:
    """One row per (row, window holding it); a row without event time is in no window."""
    timed = df.where(F.col(ts_col).isNotNull())
    return timed.withColumn(out_col, F.explode(window_starts(F.col(ts_col), size_ms, slide_ms)))


def aggregate_windows(pairs: DataFrame, size_ms: int, start_col: str = "window_start_ms") -> DataFrame:
    """Count rows per account and window and name the first-arrived row (least seq).

    Runs as a partial (map-side) aggregation followed by one shuffle on
    (account, window); a busy account spreads over its many windows.
    """
    first = F.min(F.struct(F.col("seq"), F.col("transaction_id")))
    agg = pairs.groupBy("user_id", start_col).agg(F.count(F.lit(1)).alias("n"), first.alias("_first"))
    return with_window_times(agg.select("user_id", F.col(start_col).alias("window_start_ms"), "n",
                                        F.col("_first.seq").alias("first_seq"),
                                        F.col("_first.transaction_id").alias("first_transaction_id")), size_ms)


def with_window_times(counts: DataFrame, size_ms: int) -> DataFrame:
    """Add the start and end of each window as timestamps; they are null outside the range of timestamps."""
    start = F.col("window_start_ms")
    return counts.select("user_id", instant(start).alias("window_start"),
                         instant(F.try_add(start, F.lit(size_ms))).alias("window_end"),
                         "n", "first_seq", "first_transaction_id", "window_start_ms")


def window_counts(tx: DataFrame, size_ms: int = WINDOW_MS, slide_ms: int = SLIDE_MS) -> DataFrame:
    """Per account and sliding window: n rows, and the first-arrived row's seq and transaction id."""
    pairs = assign_windows(tx.select("user_id", "seq", "transaction_id", "ts_ms"), size_ms, slide_ms)
    return aggregate_windows(pairs, size_ms).select(*WINDOW_COUNT_COLUMNS)


def tumbling_window_counts(tx: DataFrame, size_ms: int = WINDOW_MS) -> DataFrame:
    """As :func:`window_counts` with non-overlapping windows: each row lies in exactly one."""
    return window_counts(tx, size_ms, size_ms)
