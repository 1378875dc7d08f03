"""Parsing helpers for text fields of the raw deliveries."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse_grouped_int(col: Column | str, type_name: str = "int") -> Column:
    """``"4,747"`` -> 4747. Unparsable text gives null (checked later), never an error."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(c, ",", "").try_cast(type_name)


def from_tenths(col: Column | str) -> Column:
    """Observation values arrive in tenths of a unit (tenths of a degree C or of a mm)."""
    c = F.col(col) if isinstance(col, str) else col
    return c.cast("double") / 10.0
