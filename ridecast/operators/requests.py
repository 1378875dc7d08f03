"""Forecast requests: normalisation, stop search and expansion to model rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridecast import config
from ridecast.functions.calendar import service_code
from ridecast.functions.units import fahrenheit_to_celsius, inches_to_mm


def unique_requests(requests: DataFrame) -> DataFrame:
    """One row per request id; re-sent copies are identical rows."""
    return requests.dropDuplicates(["request_id"])


def normalize_requests(requests: DataFrame, mm_per_inch: float = config.MM_PER_INCH) -> DataFrame:
    """Model inputs of each request: year, day of year, service code and metric weather."""
    return unique_requests(requests).select(
        "request_id",
        "date",
        F.year("date").alias("year"),
        F.dayofyear("date").alias("day"),
        service_code("date", "holiday", "special").alias("service"),
        fahrenheit_to_celsius("tmax_f").alias("tmax"),
        fahrenheit_to_celsius("tmin_f").alias("tmin"),
        inches_to_mm("prcp_in", mm_per_inch).alias("prcp"),
    )


def search_stops(requests: DataFrame, names: DataFrame) -> DataFrame:
    """Stops named by each request: id in its list and name matching its pattern.

    Only the pattern is upper-cased; it is used as an unanchored regular
    expression, so the name's case, accents and spaces count.
    """
    wanted = unique_requests(requests).select(
        "request_id", F.upper("name_pattern").alias("_pattern"), F.explode("stop_ids").alias("stop_id")
    ).distinct()
    joined = wanted.join(names, "stop_id")
    return joined.filter(F.expr("stop_name RLIKE _pattern")).select(
        "request_id", "stop_id", "stop_name"
    )


def expand_requests(
    matches: DataFrame, located: DataFrame, routes: DataFrame, normalized: DataFrame
) -> DataFrame:
    """One model row per request, matching stop, coordinate pair and route position."""
    return (
        matches.join(located, "stop_id")
        .join(routes, "stop_id")
        .join(normalized, "request_id")
        .select(
            "request_id",
            "date",
            "stop_name",
            "stop_id",
            "day",
            "line",
            "service",
            "direction",
            "sequence",
            "latitude",
            "longitude",
            "tmax",
            "tmin",
            "prcp",
        )
    )


def match_report(requests: DataFrame, matches: DataFrame, located: DataFrame, expanded: DataFrame) -> DataFrame:
    """Per request: listed ids, matched and located stops, route positions and weather presence."""
    base = unique_requests(requests).select(
        "request_id",
        F.size(F.array_distinct("stop_ids")).alias("listed"),
        (F.col("tmax_f").isNotNull() & F.col("tmin_f").isNotNull() & F.col("prcp_in").isNotNull()).alias("has_weather"),
    )
    matched = matches.select("request_id", "stop_id").distinct()
    located_ids = located.select("stop_id").distinct()
    per_req = matched.join(located_ids.withColumn("_loc", F.lit(True)), "stop_id", "left").groupBy("request_id").agg(
        F.count(F.lit(1)).alias("matched_stops"), F.count_if(F.coalesce("_loc", F.lit(False))).alias("located_stops")
    )
    positions = expanded.groupBy("request_id").agg(F.count(F.lit(1)).alias("positions"))
    return base.join(per_req, "request_id", "left").join(positions, "request_id", "left").select(
        "request_id",
        "listed",
        F.coalesce("matched_stops", F.lit(0)).cast("bigint").alias("matched_stops"),
        F.coalesce("located_stops", F.lit(0)).cast("bigint").alias("located_stops"),
        F.coalesce("positions", F.lit(0)).cast("bigint").alias("positions"),
        "has_weather",
    )
