"""Raw files to modelling tables.

Builders (``build_*``) compose lazy plans from the raw tables of a folder.
Jobs named after the tables they produce write them under the shared work
folder (or to ``output``) and return the table read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridecast import config
from ridecast.operators import conform, features, geo, ridership, stops, weather
from ridecast.plans.store import save
from ridecast.schemas import RAW_TABLES, RIDERSHIP
from ridecast.session import checkpoint_root, open_folders, work_path
from ridecast.sources.calendar import service_calendar as _service_calendar
from ridecast.sources.exports import read_exports, write_exports
from ridecast.sources.tables import read_table


def _out(spark: SparkSession, data_dir: str, output: str | None, name: str) -> str:
    return output or work_path(spark, data_dir, "tables", name)


# ---------------------------------------------------------------- builders


def build_conformed(spark: SparkSession, data_dir: str) -> DataFrame:
    return conform.conform_ridership(read_table(spark, data_dir, "ridership_raw"))


def build_columns(spark: SparkSession, data_dir: str, *columns: str, raw: DataFrame | None = None) -> DataFrame:
    """Typed columns of all raw rows, also of those that fail a check in another column."""
    return conform.conform_columns(raw if raw is not None else read_table(spark, data_dir, "ridership_raw"), list(columns))


def build_lookup_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """The distinct raw values behind all stop and route lookups, stored, so that several lookups scan the records once."""
    checkpoint_root(spark)
    raw = read_table(spark, data_dir, "ridership_raw")
    used = ["line", "direction", "sequence", "stop_id", "ivr_number", "stop_name"]
    rest = {f.name: F.lit(None).cast(f.dataType) for f in raw.schema if f.name not in used}
    return raw.select(*used).distinct().checkpoint(eager=True).withColumns(rest)


def build_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return ridership.daily_totals(build_conformed(spark, data_dir))


def build_coordinate_candidates(spark: SparkSession, data_dir: str, raw: DataFrame | None = None) -> DataFrame:
    keys = stops.stop_keys(build_columns(spark, data_dir, "stop_id", "ivr_number", raw=raw))
    return stops.coordinate_candidates(
        keys,
        read_table(spark, data_dir, "stop_survey_2020"),
        read_table(spark, data_dir, "stop_counts_2022"),
        read_table(spark, data_dir, "gtfs_stops"),
    )


def build_stop_coordinates(spark: SparkSession, data_dir: str, raw: DataFrame | None = None) -> DataFrame:
    return stops.stop_coordinates(build_coordinate_candidates(spark, data_dir, raw))


def build_stations_in_box(spark: SparkSession, data_dir: str) -> DataFrame:
    return weather.stations_in_box(read_table(spark, data_dir, "weather_stations"))


def build_station_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return weather.station_day_weather(read_table(spark, data_dir, "weather_obs"), build_stations_in_box(spark, data_dir))


def build_reliable_stations(spark: SparkSession, data_dir: str, station_days: DataFrame | None = None) -> DataFrame:
    days = station_days if station_days is not None else build_station_days(spark, data_dir)
    return weather.reliable_stations(days, build_stations_in_box(spark, data_dir))


def build_densified(spark: SparkSession, data_dir: str) -> DataFrame:
    days = build_station_days(spark, data_dir)
    return weather.densify(days, build_reliable_stations(spark, data_dir, days))


def build_daily_climate(spark: SparkSession, data_dir: str) -> DataFrame:
    days = build_station_days(spark, data_dir)
    reliable = build_reliable_stations(spark, data_dir, days)
    return weather.daily_climate(weather.densify(days, reliable), reliable)


def build_nearest_station(spark: SparkSession, data_dir: str, coords: DataFrame | None = None) -> DataFrame:
    """Each located stop coordinate with its nearest reliable station.

    The search joins the stations once per grid round; the reliable stations
    (one row per station) and the stop coordinates (a few rows per stop) are
    checkpointed first so the rounds do not rescan the raw tables.
    """
    checkpoint_root(spark)
    coords = coords if coords is not None else build_stop_coordinates(spark, data_dir).checkpoint(eager=True)
    points = stops.located_points(coords)
    sites = build_reliable_stations(spark, data_dir).checkpoint(eager=True)
    return geo.nearest_site(points, sites, ["stop_id", "latitude", "longitude"])


def build_feature_table(spark: SparkSession, data_dir: str, daily=None, coords=None, climate=None) -> DataFrame:
    """The modelling table; small shared inputs are checkpointed once and reused.

    The reliable stations (one row per station) and the stop coordinates (a
    few rows per stop) feed the climate build and every round of the
    nearest-station search; checkpointing them keeps the weather observations
    and raw boarding records from being rescanned for each use.
    """
    checkpoint_root(spark)
    daily = daily if daily is not None else build_daily(spark, data_dir)
    coords = coords if coords is not None else build_stop_coordinates(spark, data_dir).checkpoint(eager=True)
    if climate is None:
        days = build_station_days(spark, data_dir)
        sites = build_reliable_stations(spark, data_dir, days).checkpoint(eager=True)
        climate = weather.daily_climate(weather.densify(days, sites), sites)
    else:
        sites = climate.select("station_id", "latitude", "longitude").distinct()
    points = stops.located_points(coords)
    nearest = geo.nearest_site(points, sites, ["stop_id", "latitude", "longitude"])
    return features.build_features(daily, stops.coordinate_pairs(coords), nearest, climate)


def build_train_test_split(spark: SparkSession, data_dir: str, feature_table: DataFrame | None = None) -> DataFrame:
    ft = feature_table if feature_table is not None else build_feature_table(spark, data_dir)
    return features.train_test_split(ft)


# ---------------------------------------------------------------- jobs


def ingest_ridership(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Conform raw boarding records and write the typed staging table in one pass.

    Rows failing a parse or range check go to ``status=quarantine`` with their
    raw values and a reason; conforming rows go to ``status=ok``. Returns the
    conformed rows.
    """
    path = _out(spark, data_dir, output, "staging_ridership")
    split = conform.conform_split(read_table(spark, data_dir, "ridership_raw"))
    status = F.when(F.col("reason").isNull(), "ok").otherwise("quarantine")
    with open_folders(spark, 2):
        split.withColumn("status", status).write.mode("overwrite").partitionBy("status").parquet(path)
    stored = spark.read.parquet(path)
    return stored.filter(F.col("status") == "ok").select(*[F.col(f.name).cast(f.dataType) for f in RIDERSHIP.fields])


def quarantine(spark: SparkSession, staging_path: str) -> DataFrame:
    """Quarantined rows of a staging table written by :func:`ingest_ridership`."""
    stored = spark.read.parquet(staging_path)
    return stored.filter(F.col("status") == "quarantine").drop("status")


def daily_ridership(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Daily boardings and alightings per line, service, direction, sequence, stop and date."""
    return save(build_daily(spark, data_dir), _out(spark, data_dir, output, "daily_ridership"))


def stop_coordinates(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Coordinates of every stop seen in the raw records, from three sources in priority order."""
    return save(build_stop_coordinates(spark, data_dir), _out(spark, data_dir, output, "stop_coordinates"))


def service_calendar(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """The modelling calendar with its integer date key."""
    return save(_service_calendar(spark), _out(spark, data_dir, output, "service_calendar"))


def daily_climate(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Gap-free daily TMAX, TMIN and PRCP for reliable stations inside the region box."""
    return save(build_daily_climate(spark, data_dir), _out(spark, data_dir, output, "daily_climate"))


def feature_table(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Daily ridership with stop coordinates and the nearest reliable station's weather."""
    return save(build_feature_table(spark, data_dir), _out(spark, data_dir, output, "feature_table"))


def train_test_split(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Complete feature rows split by date; writes the split table and the four model inputs.

    Besides the combined table, ``train``/``test`` tables with weather features
    and ``train_no_weather``/``test_no_weather`` without them are written
    beside it.
    """
    path = _out(spark, data_dir, output, "train_test_split")
    split = save(build_train_test_split(spark, data_dir), path)
    write_model_inputs(split, path)
    return split


def write_model_inputs(split: DataFrame, path: str) -> None:
    keys = ["stop_id", "date"]
    for part in ("train", "test"):
        rows = split.filter(F.col("split") == part)
        rows.select(*keys, *config.WEATHER_FEATURES, config.LABEL).write.mode("overwrite").parquet(f"{path}_{part}")
        rows.select(*keys, *config.BASE_FEATURES, config.LABEL).write.mode("overwrite").parquet(
            f"{path}_{part}_no_weather"
        )


def route_stops(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Every route position (line, direction, sequence, stop) of the unfiltered raw records."""
    return save(ridership.route_stops(build_columns(spark, data_dir, "line", "direction", "sequence", "stop_id")), _out(spark, data_dir, output, "route_stops"))


def stop_names(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Every name under which each stop appears in the raw records."""
    return save(ridership.stop_names(build_columns(spark, data_dir, "stop_id", "stop_name")), _out(spark, data_dir, output, "stop_names"))


def load_exports(spark: SparkSession, paths: str | list[str], output: str) -> DataFrame:
    """Load CSV exports of boarding records and hand the typed table on as CSV below ``output``.

    Records that are cut off, do not parse or fail a range check go to ``output``/quarantine with their text and a reason.
    """
    records = read_exports(spark, paths, RAW_TABLES["ridership_raw"])
    stored = save(records, f"{output}/records")
    checked = conform.with_quarantine_reason(stored).withColumn("reason", F.coalesce("broken_reason", "reason"))
    raw = F.coalesce("broken_text", F.to_csv(F.struct(*RAW_TABLES["ridership_raw"].names))).alias("record")
    save(checked.where("reason is not null").select(raw, "reason"), f"{output}/quarantine")
    good = conform.conform_ridership(stored.where("broken_reason is null").drop("broken_text", "broken_reason"))
    typed = good.withColumns({c: F.col(c).cast("int") for c in ("boardings", "alightings")})
    write_exports(typed, f"{output}/ridership")
    return read_exports(spark, f"{output}/ridership", typed.schema).drop("broken_text", "broken_reason")
