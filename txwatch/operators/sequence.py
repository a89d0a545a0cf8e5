"""Spend-sequence rule: two small amounts immediately followed by a large one.

Rows of an account are taken in event-time order (ts_ms, then seq); any other
row between the three breaks the run. Overlapping runs are all reported.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txwatch.config import (CEP_SEQUENCE_FRAUD, LARGE_LIMIT, ROWS_PER_SPLIT, SEQUENCE_BOUND_MS,
                            SMALL_LIMIT)
from txwatch.functions.alerts import alert_id, sequence_message
from txwatch.operators.ordered import previous_rows

MATCH_COLUMNS = ("seq3", "seq1", "seq2", "user_id", "transaction_id", "amount1", "amount2", "amount3",
                 "span_ms")


def is_small(amount: Column, limit: float) -> Column:
    """Strictly below the limit; NaN is never small."""
    return ~F.isnan(amount) & (amount < F.lit(limit))


def is_large(amount: Column, limit: float) -> Column:
    """Strictly above the limit; NaN is never large."""
    return ~F.isnan(amount) & (amount > F.lit(limit))


def sequence_candidates(tx: DataFrame, rows_per_split: int = ROWS_PER_SPLIT) -> DataFrame:
    """Every row with its two predecessors (``prev1``, ``prev2``) in (ts_ms, seq) order.

    A row without event time has no place in that order and is left out.
    """
    return previous_rows(
        tx.select("seq", "transaction_id", "user_id", "amount", "ts_ms").where(F.col("ts_ms").isNotNull()),
        keys=["user_id"], order_cols=["ts_ms", "seq"], fields=["seq", "amount", "ts_ms"], k=2,
        rows_per_split=rows_per_split)


def is_run(small_limit: float = SMALL_LIMIT, large_limit: float = LARGE_LIMIT) -> Column:
    """Whether a row is large and its predecessors ``prev2`` and ``prev1`` are small."""
    r1, r2 = F.col("prev2"), F.col("prev1")
    return (r1.isNotNull() & is_small(r1["amount"], small_limit) & is_small(r2["amount"], small_limit)
            & is_large(F.col("amount"), large_limit))


def runs_from_candidates(cands: DataFrame, small_limit: float = SMALL_LIMIT,
                         large_limit: float = LARGE_LIMIT) -> DataFrame:
    """Small-small-large runs of three adjacent rows, whatever their time span."""
    r1, r2 = F.col("prev2"), F.col("prev1")
    return cands.where(is_run(small_limit, large_limit)).select(
        F.col("seq").alias("seq3"), r1["seq"].alias("seq1"), r2["seq"].alias("seq2"),
        "user_id", "transaction_id",
        r1["amount"].alias("amount1"), r2["amount"].alias("amount2"), F.col("amount").alias("amount3"),
        F.try_subtract("ts_ms", r1["ts_ms"]).alias("span_ms"))


def sequence_matches(tx: DataFrame, small_limit: float = SMALL_LIMIT, large_limit: float = LARGE_LIMIT,
                     bound_ms: int = SEQUENCE_BOUND_MS, rows_per_split: int = ROWS_PER_SPLIT) -> DataFrame:
    runs = runs_from_candidates(sequence_candidates(tx, rows_per_split), small_limit, large_limit)
    return runs.where(F.col("span_ms") < F.lit(bound_ms))


def sequence_near_misses(tx: DataFrame, small_limit: float = SMALL_LIMIT, large_limit: float = LARGE_LIMIT,
                         bound_ms: int = SEQUENCE_BOUND_MS, rows_per_split: int = ROWS_PER_SPLIT) -> DataFrame:
    """Runs that would match but take ``bound_ms`` or longer; a span beyond 64 bits is null."""
    runs = runs_from_candidates(sequence_candidates(tx, rows_per_split), small_limit, large_limit)
    return runs.where(F.coalesce(F.col("span_ms") >= F.lit(bound_ms), F.lit(True)))


def sequence_alerts_from_matches(matches: DataFrame, bound_ms: int = SEQUENCE_BOUND_MS) -> DataFrame:
    return matches.select(
        alert_id(F.lit(CEP_SEQUENCE_FRAUD), F.col("user_id"), F.col("seq1"), F.col("seq2"),
                 F.col("seq3")).alias("alert_id"),
        "transaction_id", "user_id",
        F.lit(CEP_SEQUENCE_FRAUD).alias("alert_type"),
        sequence_message(F.col("amount1"), F.col("amount2"), F.col("amount3"), bound_ms).alias("message"),
        F.col("seq3").alias("seq"),
    )


def spend_sequence_alerts(tx: DataFrame, small_limit: float = SMALL_LIMIT, large_limit: float = LARGE_LIMIT,
                          bound_ms: int = SEQUENCE_BOUND_MS, rows_per_split: int = ROWS_PER_SPLIT) -> DataFrame:
    return sequence_alerts_from_matches(
        sequence_matches(tx, small_limit, large_limit, bound_ms, rows_per_split), bound_ms)
