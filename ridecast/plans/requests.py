"""Forecast-request jobs: normalisation, stop search, expansion and match report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ridecast.operators import requests as R
from ridecast.operators import ridership, stops
from ridecast.plans import tables as T
from ridecast.sources.tables import read_table


def _requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "forecast_requests")


def normalize_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Service code, day of year and metric weather of every request."""
    return R.normalize_requests(_requests(spark, data_dir))


def search_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stops each request names: in its id list and matching its upper-cased pattern."""
    names = ridership.stop_names(T.build_columns(spark, data_dir, "stop_id", "stop_name"))
    return R.search_stops(_requests(spark, data_dir), names)


def build_expanded(
    spark: SparkSession, data_dir: str, one_place: bool = False
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(matches, located points, expanded rows) for the requests of ``data_dir``.

    ``one_place`` keeps one coordinate pair per stop, so that a route position gives one row.
    """
    raw = T.build_lookup_records(spark, data_dir)
    reqs = _requests(spark, data_dir)
    matches = R.search_stops(reqs, ridership.stop_names(T.build_columns(spark, data_dir, "stop_id", "stop_name", raw=raw)))
    coordinates = T.build_stop_coordinates(spark, data_dir, raw)
    located = stops.located_points(stops.one_per_stop(coordinates) if one_place else coordinates)
    routes = ridership.route_stops(T.build_columns(spark, data_dir, "line", "direction", "sequence", "stop_id", raw=raw))
    expanded = R.expand_requests(matches, located, routes, R.normalize_requests(reqs))
    return matches, located, expanded


def expand_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model-ready rows: one per request, matching stop, coordinate pair and route position."""
    return build_expanded(spark, data_dir)[2]


def request_match_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per request: listed, matched and located stops, route positions, weather presence."""
    matches, located, expanded = build_expanded(spark, data_dir)
    return R.match_report(_requests(spark, data_dir), matches, located, expanded)
