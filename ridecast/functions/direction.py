"""Direction-name recoding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Direction names and their codes; matching is exact (case and spaces count).
DIRECTION_CODES = {
    "NORTH": 1,
    "SOUTH": 1,
    "EAST": 2,
    "WEST": 2,
    "NORTHBOUND": 3,
    "SOUTHBOUND": 3,
    "LOOP": 4,
    "REVERSE": 4,
}


def recode_direction(col: Column | str) -> Column:
    """Direction code of a raw direction name; anything else (null included) is 0."""
    c = F.col(col) if isinstance(col, str) else col
    expr = None
    for code in sorted(set(DIRECTION_CODES.values())):
        names = [n for n, v in DIRECTION_CODES.items() if v == code]
        expr = (F.when(c.isin(names), code) if expr is None else expr.when(c.isin(names), code))
    return expr.otherwise(0).cast("int")
