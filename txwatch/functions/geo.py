"""Great-circle distance and leg measures as native column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from txwatch.config import EARTH_RADIUS_KM
from txwatch.functions.timecols import elapsed_ms


def haversine_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column,
                 radius_km: float = EARTH_RADIUS_KM) -> Column:
    """Distance in km on a sphere; coordinates in degrees, used as given (no range check).

    ``a`` is capped at 1 so that rounding near antipodal points cannot turn
    the distance into NaN; NaN inputs still give NaN.
    """
    p1, p2 = F.radians(lat1), F.radians(lat2)
    l1, l2 = F.radians(lon1), F.radians(lon2)
    a = (F.pow(F.sin((p2 - p1) / 2), 2)
         + F.cos(p1) * F.cos(p2) * F.pow(F.sin((l2 - l1) / 2), 2))
    capped = F.when(F.isnan(a), a).when(a > 1, F.lit(1.0)).otherwise(a)
    return F.lit(2 * radius_km) * F.atan2(F.sqrt(capped), F.sqrt(F.lit(1.0) - capped))


def elapsed_hours(ts_ms: Column, prev_ts_ms: Column) -> Column:
    """Signed elapsed time in fractional hours."""
    return elapsed_ms(ts_ms, prev_ts_ms) / F.lit(3_600_000.0)


def speed_kmh(km: Column, hours: Column) -> Column:
    """km / hours; null when hours is 0."""
    return F.try_divide(km, hours)
