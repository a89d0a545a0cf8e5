"""Impossible-travel rule over legs between successively arrived transactions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txwatch.config import IMPOSSIBLE_TRAVEL, ROWS_PER_SPLIT, SPEED_LIMIT_KMH
from txwatch.functions.alerts import alert_id, impossible_travel_message
from txwatch.functions.geo import elapsed_hours, haversine_km, speed_kmh
from txwatch.operators.ordered import previous_rows

LEG_COLUMNS = ("seq", "prev_seq", "user_id", "transaction_id", "km", "hours", "speed")


def legs_from_previous(rows: DataFrame, prev: str = "prev1") -> DataFrame:
    """Measure legs given each row and a struct ``prev`` (seq, ts_ms, lat, lon) of its predecessor."""
    p = F.col(prev)
    return leg_measures(rows.where(p.isNotNull()), prev).select(
        "seq", p["seq"].alias("prev_seq"), "user_id", "transaction_id", "km", "hours", "speed")


def leg_measures(rows: DataFrame, prev: str) -> DataFrame:
    """Add ``km``, ``hours`` and ``speed`` from the row ``prev`` to each row."""
    p = F.col(prev)
    measured = rows.withColumns({"km": haversine_km(p["lat"], p["lon"], F.col("lat"), F.col("lon")),
                                 "hours": elapsed_hours(F.col("ts_ms"), p["ts_ms"])})
    return measured.withColumn("speed", speed_kmh(F.col("km"), F.col("hours")))


def travel_legs(tx: DataFrame, rows_per_split: int = ROWS_PER_SPLIT) -> DataFrame:
    """Every transaction paired with the account's previously arrived one (by seq).

    Event time never reorders legs; it only breaks ties between rows that
    share a seq, so the result is deterministic even for such input. Copies
    of a repeated row follow one another and form zero-length legs.
    """
    with_prev = previous_rows(
        tx.select("seq", "transaction_id", "user_id", "ts_ms", "lat", "lon"),
        keys=["user_id"], order_cols=["seq", "ts_ms"], fields=["seq", "ts_ms", "lat", "lon"], k=1,
        rows_per_split=rows_per_split)
    return legs_from_previous(with_prev)


def alerting_legs(legs: DataFrame, speed_limit: float = SPEED_LIMIT_KMH) -> DataFrame:
    """Legs with positive elapsed time and speed above the limit, compared before rounding.

    Each leg passes through a generator, so the filter reads its finished
    measures. Pushed down into the scan, it would repeat the distance formula
    for every mention of the speed.
    """
    speed = F.col("speed")
    measured = legs.select(F.inline(F.array(F.struct(*legs.columns))))
    return measured.where((F.col("hours") > 0) & ~F.isnan(speed) & (speed > F.lit(speed_limit)))


def travel_alerts_from_legs(legs: DataFrame, speed_limit: float = SPEED_LIMIT_KMH) -> DataFrame:
    hits = alerting_legs(legs, speed_limit)
    return hits.select(
        alert_id(F.lit(IMPOSSIBLE_TRAVEL), F.col("user_id"), F.col("seq"), F.col("prev_seq")).alias("alert_id"),
        "transaction_id", "user_id",
        F.lit(IMPOSSIBLE_TRAVEL).alias("alert_type"),
        impossible_travel_message(F.col("km"), F.col("hours"), F.col("speed")).alias("message"),
        "seq", "km", "hours", "speed",
    )


def impossible_travel_alerts(tx: DataFrame, speed_limit: float = SPEED_LIMIT_KMH,
                             rows_per_split: int = ROWS_PER_SPLIT) -> DataFrame:
    return travel_alerts_from_legs(travel_legs(tx, rows_per_split), speed_limit)
