"""Column -> Column functions built from Spark's built-in expressions (no Python UDFs)."""

from ridecast.functions.calendar import (
    calendar_parts,
    date_from_ordinal,
    date_key,
    day_name,
    parse_date_key,
    parse_service_date,
    roll_service_day,
    service_code,
    weekday,
)
from ridecast.functions.parse import from_tenths, parse_grouped_int
from ridecast.functions.units import (
    fahrenheit_to_celsius,
    floor_count,
    inches_to_mm,
    planar_distance,
)
from ridecast.functions.direction import recode_direction

__all__ = [
    "calendar_parts",
    "date_from_ordinal",
    "date_key",
    "day_name",
    "fahrenheit_to_celsius",
    "floor_count",
    "from_tenths",
    "inches_to_mm",
    "parse_date_key",
    "parse_grouped_int",
    "parse_service_date",
    "planar_distance",
    "recode_direction",
    "roll_service_day",
    "service_code",
    "weekday",
]
