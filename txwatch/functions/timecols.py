"""UTC calendar helpers that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_DAY_MS = 86_400_000
#: The first and the last calendar date, in days from 1970-01-01.
_FIRST_DAY, _LAST_DAY = -719_162, 2_932_896


#: Greatest epoch-millisecond value, either side of 0, that a timestamp can hold.
_LAST_MS = (2 ** 63 - 1) // 1000


def instant(ms: Column) -> Column:
    """The timestamp of an epoch-millisecond value; null where it lies outside the range of timestamps."""
    return F.when(ms.between(-_LAST_MS, _LAST_MS), F.timestamp_millis(ms))


def utc_date_of_ms(ms: Column) -> Column:
    """UTC calendar date of an epoch-millisecond value; null outside the years 1 to 9999."""
    days = F.floor(ms / F.lit(_DAY_MS))
    return F.when(days.between(_FIRST_DAY, _LAST_DAY), F.date_from_unix_date(days.cast("int")))


def elapsed_ms(later: Column, earlier: Column) -> Column:
    """``later - earlier`` as a double, also where the difference does not fit in 64 bits."""
    exact = F.try_subtract(later, earlier).cast("double")
    return F.coalesce(exact, later.cast("double") - earlier.cast("double"))


def utc_date_of_ts(ts: Column) -> Column:
    return utc_date_of_ms(F.unix_millis(ts))


def utc_minute(ts: Column) -> Column:
    """The instant truncated to its UTC minute."""
    ms = F.unix_millis(ts)
    return F.timestamp_millis(ms - F.pmod(ms, F.lit(60_000)))
