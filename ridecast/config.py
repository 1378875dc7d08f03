"""Domain constants and defaults, gathered in one place so jobs can override them."""

from __future__ import annotations

from dataclasses import dataclass

# Modelling calendar: one row per day, both ends included (1,461 days).
CALENDAR_START = "2014-01-01"
CALENDAR_END = "2017-12-31"


@dataclass(frozen=True)
class Box:
    """Inclusive latitude/longitude box, compared as doubles."""

    min_lat: float
    max_lat: float
    min_lon: float
    max_lon: float


# Region of interest for weather stations (degrees).
REGION_BOX = Box(36.97, 37.56, -122.18, -121.54)

# Daily weather elements kept from the long observation table.
WEATHER_ELEMENTS = ("TMAX", "TMIN", "PRCP")

# IVR numbers below this value (or null) are rebuilt as stop id + offset.
IVR_OFFSET = 60000

# A station is reliable when the null share of TMAX and of PRCP over its
# reported days is each strictly below this limit.
COMPLETENESS_LIMIT = 0.05

# Raw boarding dates look like "1/5/2014 12:00:00 AM" or "01/25/2017 12:00:00 AM".
SERVICE_DATE_FORMAT = "M/d/yyyy h:mm:ss a"

# Seconds in a service day; later trip starts belong to the next calendar day.
SECONDS_PER_DAY = 86400

# First day of the held-out test year.
TEST_CUTOFF = "2017-01-01"

# Millimetres per inch (request precipitation arrives in inches).
MM_PER_INCH = 25.4

# Fixed seed shared by every learner.
SEED = 42

# Feature sets: the label is boardings; year, stop id, date and alightings are
# never features.
BASE_FEATURES = ("day", "line", "service", "direction", "sequence", "latitude", "longitude")
WEATHER_FEATURES = BASE_FEATURES + ("tmax", "tmin", "prcp")
LABEL = "boardings"

FEATURE_SETS = {"weather": WEATHER_FEATURES, "no_weather": BASE_FEATURES}

#: The raw tables that models are trained on.
MODEL_TABLES = ("ridership_raw", "stop_survey_2020", "stop_counts_2022", "gtfs_stops", "weather_stations", "weather_obs")
