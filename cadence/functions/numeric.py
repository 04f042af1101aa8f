"""Null-safe arithmetic and geographic distance as native ``Column`` expressions."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# Earth radius used for great-circle distances, in miles, and miles to km.
EARTH_RADIUS_MILES = 3961.0
KM_PER_MILE = 1.60934


def safe_add(*cols: Column) -> Column:
    """Sum in which NULL counts as 0; all NULL gives 0."""
    return reduce(lambda a, b: a + b, [F.coalesce(c, F.lit(0)) for c in cols])


def safe_subtract(*cols: Column) -> Column:
    """First value minus the rest, NULL counting as 0."""
    vals = [F.coalesce(c, F.lit(0)) for c in cols]
    return reduce(lambda a, b: a - b, vals)


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Division that is NULL when the denominator is 0 or NULL."""
    return F.try_divide(numerator, F.when(denominator != 0, denominator))


def log_natural(x: Column) -> Column:
    """Natural logarithm, NULL for values that are not positive."""
    return F.when(x > 0, F.ln(x))


def haversine_distance(lat1: Column, lon1: Column, lat2: Column, lon2: Column,
                       unit: str = "mi") -> Column:
    """Great-circle distance between two points given in degrees, in miles or km."""
    if unit not in ("mi", "km"):
        raise ValueError(f"unit must be 'mi' or 'km', got {unit!r}")
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dlat = F.radians(lat2 - lat1)
    dlon = F.radians(lon2 - lon1)
    a = F.pow(F.sin(dlat / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlon / 2), 2)
    miles = F.lit(2 * EARTH_RADIUS_MILES) * F.asin(F.sqrt(a))
    return miles * F.lit(KM_PER_MILE) if unit == "km" else miles
