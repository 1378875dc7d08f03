"""The modelling table and its train/test split."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridecast import config

FEATURE_TABLE_COLUMNS = (
    "stop_id", "date", "year", "day", "line", "service", "direction", "sequence",
    "latitude", "longitude", "tmax", "tmin", "prcp", "boardings", "alightings",
)

SPLIT_COLUMNS = (
    "stop_id", "date", "split", "day", "line", "service", "direction", "sequence",
    "latitude", "longitude", "tmax", "tmin", "prcp", "boardings",
)


def stop_weather_keys(pairs: DataFrame, nearest: DataFrame) -> DataFrame:
    """Each distinct coordinate pair of a stop with its nearest station (null when not located)."""
    return pairs.join(
        nearest.select("stop_id", "latitude", "longitude", "station_id"),
        ["stop_id", "latitude", "longitude"],
        "left",
    )


def build_features(
    daily: DataFrame,
    pairs: DataFrame,
    nearest: DataFrame,
    climate: DataFrame,
    start: str = config.CALENDAR_START,
    end: str = config.CALENDAR_END,
) -> DataFrame:
    """Daily ridership with stop coordinates and the nearest station's weather of that date.

    A stop's nearest station does not depend on the date (every kept station
    has every calendar day), so stations are ranked once per coordinate pair
    instead of once per stop and day. A daily row inside the calendar yields
    one row per distinct coordinate pair of its stop; a row outside the
    calendar keeps a single row with null coordinates and weather.
    """
    dim = stop_weather_keys(pairs, nearest)
    in_calendar = daily["date"].between(F.to_date(F.lit(start)), F.to_date(F.lit(end)))
    located = daily.join(dim, (daily["stop_id"] == dim["stop_id"]) & in_calendar, "left").select(
        daily["*"], dim["latitude"], dim["longitude"], dim["station_id"]
    )
    weather = climate.select("station_id", "date", "tmax", "tmin", "prcp")
    joined = located.join(weather, ["station_id", "date"], "left")
    return joined.select(
        "stop_id",
        "date",
        F.year("date").alias("year"),
        F.dayofyear("date").alias("day"),
        "line",
        "service",
        "direction",
        "sequence",
        "latitude",
        "longitude",
        "tmax",
        "tmin",
        "prcp",
        "boardings",
        "alightings",
    )


def train_test_split(features: DataFrame, cutoff: str = config.TEST_CUTOFF) -> DataFrame:
    """Complete feature rows labelled 'train' (before ``cutoff``) or 'test'.

    Rows with a null coordinate, weather value or label are dropped, so the
    weather and no-weather feature sets see the same rows.
    """
    complete = features.dropna(subset=["latitude", "longitude", "tmax", "tmin", "prcp", "boardings"])
    split = F.when(F.col("date") >= F.to_date(F.lit(cutoff)), "test").otherwise("train")
    return complete.withColumn("split", split).select(*SPLIT_COLUMNS)
