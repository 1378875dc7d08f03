"""Unit conversions, planar distance and count flooring."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ridecast import config


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def planar_distance(lat1: Column | str, lon1: Column | str, lat2: Column | str, lon2: Column | str) -> Column:
    """Euclidean distance in raw degrees (not geodesic)."""
    dlat = _c(lat1) - _c(lat2)
    dlon = _c(lon1) - _c(lon2)
    return F.sqrt(dlat * dlat + dlon * dlon)


def fahrenheit_to_celsius(col: Column | str) -> Column:
    return (_c(col) - 32.0) * 5.0 / 9.0


def inches_to_mm(col: Column | str, factor: float = config.MM_PER_INCH) -> Column:
    return _c(col) * factor


def floor_count(col: Column | str) -> Column:
    """Floor a prediction to a whole count; negatives are kept, NaN becomes null."""
    c = _c(col)
    return F.when(F.isnan(c), F.lit(None)).otherwise(F.floor(c)).cast("bigint")
