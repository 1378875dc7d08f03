"""Declared schemas of the raw inputs and of the conformed staging table.

Reading with a declared schema binds Parquet columns by name and never infers
types, so a new or reordered column in a delivery cannot shift the others.
"""

from __future__ import annotations

from pyspark.sql import types as T

RIDERSHIP_RAW = T.StructType(
    [
        T.StructField("date", T.StringType()),
        T.StructField("line", T.IntegerType()),
        T.StructField("service", T.IntegerType()),
        T.StructField("direction", T.IntegerType()),
        T.StructField("from_time", T.LongType()),
        T.StructField("boardings", T.IntegerType()),
        T.StructField("alightings", T.IntegerType()),
        T.StructField("stop_id", T.StringType()),
        T.StructField("sequence", T.IntegerType()),
        T.StructField("ivr_number", T.StringType()),
        T.StructField("stop_name", T.StringType()),
        T.StructField("direction_name", T.StringType()),
    ]
)

STOP_SURVEY_2020 = T.StructType(
    [
        T.StructField("stop_id", T.IntegerType()),
        T.StructField("lat_num", T.DoubleType()),
        T.StructField("lon_num", T.DoubleType()),
    ]
)

STOP_COUNTS_2022 = T.StructType(
    [
        T.StructField("stop_id_text", T.LongType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("long", T.DoubleType()),
        T.StructField("routes", T.StringType()),
    ]
)

GTFS_STOPS = T.StructType(
    [
        T.StructField("stop_id", T.IntegerType()),
        T.StructField("stop_code", T.LongType()),
        T.StructField("stop_name", T.StringType()),
        T.StructField("stop_lat", T.DoubleType()),
        T.StructField("stop_lon", T.DoubleType()),
        T.StructField("zone_id", T.StringType()),
        T.StructField("location_type", T.IntegerType()),
        T.StructField("parent_station", T.LongType()),
    ]
)

WEATHER_STATIONS = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("elevation", T.DoubleType()),
        T.StructField("state", T.StringType()),
        T.StructField("name", T.StringType()),
    ]
)

WEATHER_OBS = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("date", T.IntegerType()),
        T.StructField("element", T.StringType()),
        T.StructField("data_value", T.IntegerType()),
        T.StructField("m_flag", T.StringType()),
        T.StructField("q_flag", T.StringType()),
        T.StructField("s_flag", T.StringType()),
        T.StructField("obs_time", T.StringType()),
    ]
)

FORECAST_REQUESTS = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("date", T.DateType()),
        T.StructField("holiday", T.BooleanType()),
        T.StructField("special", T.BooleanType()),
        T.StructField("name_pattern", T.StringType()),
        T.StructField("stop_ids", T.ArrayType(T.IntegerType())),
        T.StructField("tmax_f", T.DoubleType()),
        T.StructField("tmin_f", T.DoubleType()),
        T.StructField("prcp_in", T.DoubleType()),
        T.StructField("submitted_at", T.TimestampNTZType()),
    ]
)

SPECIAL_DAYS = T.StructType(
    [
        T.StructField("date", T.DateType()),
        T.StructField("name", T.StringType()),
        T.StructField("holiday", T.BooleanType()),
        T.StructField("special", T.BooleanType()),
    ]
)

RAW_TABLES = {
    "ridership_raw": RIDERSHIP_RAW,
    "stop_survey_2020": STOP_SURVEY_2020,
    "stop_counts_2022": STOP_COUNTS_2022,
    "gtfs_stops": GTFS_STOPS,
    "weather_stations": WEATHER_STATIONS,
    "weather_obs": WEATHER_OBS,
    "forecast_requests": FORECAST_REQUESTS,
    "special_days": SPECIAL_DAYS,
}

# Conformed boarding records (one row per raw row that passes every check).
RIDERSHIP = T.StructType(
    [
        T.StructField("date", T.DateType()),
        T.StructField("line", T.IntegerType()),
        T.StructField("service", T.ShortType()),
        T.StructField("direction", T.ShortType()),
        T.StructField("from_time", T.LongType()),
        T.StructField("boardings", T.ShortType()),
        T.StructField("alightings", T.ShortType()),
        T.StructField("stop_id", T.IntegerType()),
        T.StructField("sequence", T.ShortType()),
        T.StructField("ivr_number", T.LongType()),
        T.StructField("stop_name", T.StringType()),
        T.StructField("direction_name", T.StringType()),
    ]
)

DAILY_KEYS = ("line", "service", "direction", "sequence", "stop_id", "date")
