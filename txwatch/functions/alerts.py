"""Alert identity and message text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from txwatch.config import CEP_SEQUENCE_TEMPLATE, HIGH_FREQUENCY_TEMPLATE, IMPOSSIBLE_TRAVEL_TEMPLATE


def alert_id(*parts: Column) -> Column:
    """A deterministic, UUID-shaped alert id from the alert's identifying values.

    The same finding always gets the same id, so re-running a job, retrying a
    failed write or replaying a micro-batch can never store an alert twice.
    Parts are joined with U+0001 and a null part is written as U+0002 before
    hashing with SHA-256; pass strings and integers only, whose text is the
    same in every engine.
    """
    text = F.concat_ws("\u0001", *[F.coalesce(p.cast("string"), F.lit("\u0002")) for p in parts])
    h = F.sha2(text, 256)
    return F.concat_ws("-", F.substring(h, 1, 8), F.substring(h, 9, 4), F.substring(h, 13, 4),
                       F.substring(h, 17, 4), F.substring(h, 21, 12))


def _seconds_text(ms: int) -> str:
    return str(ms // 1000) if ms % 1000 == 0 else repr(ms / 1000)


def high_frequency_message(n: Column, window_ms: int) -> Column:
    template = HIGH_FREQUENCY_TEMPLATE.replace("in 10 seconds", f"in {_seconds_text(window_ms)} seconds")
    return F.format_string(template, n)


def impossible_travel_message(km: Column, hours: Column, speed: Column) -> Column:
    """Two decimals, rounded half up from the shortest decimal text of each double."""
    return F.format_string(IMPOSSIBLE_TRAVEL_TEMPLATE, km, hours, speed)


def sequence_message(a1: Column, a2: Column, a3: Column, bound_ms: int) -> Column:
    template = CEP_SEQUENCE_TEMPLATE.replace("within 60s", f"within {_seconds_text(bound_ms)}s")
    return F.format_string(template, a1, a2, a3)
