"""Report and profile jobs over the raw records, the stop and weather tables and the feature table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridecast import config
from ridecast.functions.calendar import roll_service_day as _roll
from ridecast.functions.direction import recode_direction
from ridecast.operators import conform, geo, profile, ridership, stops, weather
from ridecast.plans import tables as T
from ridecast.plans.store import save
from ridecast.session import checkpoint_root, work_path
from ridecast.sources.tables import read_table, table_path


# ------------------------------------------------------------ raw records


def conform_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw boarding values failing each type, range or sign check."""
    return conform.conform_report(read_table(spark, data_dir, "ridership_raw"))


def repair_ivr_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each (stop, raw IVR number) with its repaired IVR number."""
    return stops.repaired_ivr_numbers(T.build_columns(spark, data_dir, "stop_id", "ivr_number"))


def recode_direction_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw direction names, their direction codes and row counts."""
    raw = read_table(spark, data_dir, "ridership_raw")
    counts = raw.groupBy("direction_name").agg(F.count(F.lit(1)).alias("rows"))
    return counts.select("direction_name", recode_direction("direction_name").alias("code"), "rows")


def roll_service_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily ridership with after-midnight trips moved to the next calendar day."""
    kept = ridership.keep_non_negative(T.build_conformed(spark, data_dir))
    return ridership.daily_totals(_roll(kept))


def ridership_before_year(spark: SparkSession, data_dir: str, year: int = 2018) -> DataFrame:
    """Daily ridership on dates before January 1 of ``year``."""
    conformed = T.build_conformed(spark, data_dir).filter(F.col("date") < F.make_date(F.lit(year), F.lit(1), F.lit(1)))
    return ridership.daily_totals(conformed)


def repeated_raw_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Surplus copies of exactly repeated raw rows per date."""
    return ridership.repeated_records(read_table(spark, data_dir, "ridership_raw"))


def late_raw_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per service date: rows that arrived after a row with a later date.

    Arrival order is the delivery file name, then the row's position in the
    file (Parquet's ``_metadata.row_index``).
    """
    raw = spark.read.schema(read_table(spark, data_dir, "ridership_raw").schema).parquet(
        table_path(data_dir, "ridership_raw")
    )
    with_pos = raw.select(
        "*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_row")
    )
    return ridership.late_records(with_pos)


def stop_name_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stops recorded under more than one name, with each name's date range."""
    return ridership.stop_name_conflicts(T.build_conformed(spark, data_dir))


# ------------------------------------------------------------ daily ridership


def weekday_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total boardings and alightings per weekday, Monday first."""
    return profile.weekday_totals(T.build_daily(spark, data_dir))


def year_day_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total boardings and alightings per year and day of year, for year-over-year plots."""
    return profile.year_day_totals(T.build_daily(spark, data_dir))


def year_over_year_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Network boardings per day of year against the same day of the previous year."""
    return profile.year_over_year(profile.year_day_totals(T.build_daily(spark, data_dir)))


def earliest_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first five days of the network's daily boardings series."""
    return profile.earliest_days(T.build_daily(spark, data_dir), 5)


def line_service_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average daily boardings per line and service type."""
    return profile.line_service_daily(T.build_daily(spark, data_dir))


def top_stops_per_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten busiest stops of each line by total boardings."""
    return profile.top_stops_per_line(T.build_daily(spark, data_dir), 10)


def monthly_line_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly boardings per line and direction."""
    return profile.monthly_line_totals(T.build_daily(spark, data_dir))


# ------------------------------------------------------------ stops


def coordinate_source_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per stop and axis, whether the first available coordinate agrees with the published stop list."""
    return stops.source_agreement(T.build_coordinate_candidates(spark, data_dir))


def one_coordinate_per_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exactly one coordinate row per stop, chosen deterministically among conflicting rows."""
    return stops.one_per_stop(T.build_stop_coordinates(spark, data_dir))


def stops_missing_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stops seen in ridership that no coordinate source locates, with their boardings."""
    return stops.missing_coordinates(T.build_stop_coordinates(spark, data_dir), T.build_daily(spark, data_dir))


def stop_coordinate_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stops whose coordinate rows disagree."""
    return stops.coordinate_conflicts(T.build_stop_coordinates(spark, data_dir))


def region_extent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extent of the located stops and the station box around it, rounded outward."""
    return geo.extent(T.build_stop_coordinates(spark, data_dir))


def nearest_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each located stop coordinate with its nearest reliable station and the distance."""
    return T.build_nearest_station(spark, data_dir)


# ------------------------------------------------------------ weather


def stations_in_box(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weather stations inside the region box."""
    return T.build_stations_in_box(spark, data_dir)


def station_day_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per in-box station and day, one value per weather element."""
    return T.build_station_days(spark, data_dir)


def station_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reported days and missing TMAX, TMIN and PRCP counts per station."""
    return weather.null_profile(T.build_station_days(spark, data_dir))


def reliable_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stations whose TMAX and PRCP are each missing on fewer than 5% of reported days."""
    return T.build_reliable_stations(spark, data_dir)


def densified_station_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every calendar day for each reliable station, null where nothing was reported."""
    return T.build_densified(spark, data_dir)


def imputation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per reliable station, how many weather values each fill rule supplied."""
    return weather.imputation_summary(T.build_densified(spark, data_dir))


def imputation_period_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well weekly, monthly and quarterly medians reproduce known weather; writes the daily climate filled by each."""
    days = T.build_station_days(spark, data_dir)
    reliable = T.build_reliable_stations(spark, data_dir, days)
    densified = save(weather.densify(days, reliable), work_path(spark, data_dir, "tables", "densified_station_days"))
    parts = []
    for period in weather.PERIODS:
        save(weather.daily_climate(densified, reliable, period), work_path(spark, data_dir, "tables", f"daily_climate_by_{period}"))
        parts.append(weather.imputation_error(densified, period))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def nearest_reported_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every located stop and day, the measured weather of the nearest station that reported all of it."""
    checkpoint_root(spark)
    complete = T.build_station_days(spark, data_dir).dropna().checkpoint(eager=True)
    points = stops.located_points(T.build_stop_coordinates(spark, data_dir)).select("stop_id", "latitude", "longitude").distinct()
    found = geo.nearest_site_by_day(points, T.build_stations_in_box(spark, data_dir), complete)
    return found.join(complete, ["station_id", "date"]).select(
        "stop_id", "latitude", "longitude", "date", "station_id", "distance", *weather.WEATHER_COLUMNS
    )


def approx_global_weather_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate all-station TMAX and TMIN medians after the month fill."""
    month_filled = weather.impute_period_median(T.build_densified(spark, data_dir))
    return weather.approx_global_median(month_filled)


def station_coverage_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reported days per in-box station, year and element."""
    return weather.coverage_by_year(T.build_station_days(spark, data_dir))


# ------------------------------------------------------------ feature table


def feature_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, nulls, mean, deviation, extremes and exact quartiles of every feature column."""
    return profile.describe(T.build_feature_table(spark, data_dir))


def approx_feature_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature summary with approximate quartiles, for tables too large to sort."""
    return profile.describe(T.build_feature_table(spark, data_dir), approx_accuracy=10000)


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation between every pair of feature columns."""
    return profile.correlations(T.build_feature_table(spark, data_dir))


def ridership_by_rain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average daily boardings per line on wet and dry days at each stop's nearest station."""
    return profile.ridership_by_rain(T.build_feature_table(spark, data_dir))


def stop_ridership_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-stop demand with location, nearest station, lines served and name count."""
    conformed = T.build_conformed(spark, data_dir)
    daily = ridership.daily_totals(conformed)
    # a few rows per stop, used by two joins and the nearest-station rounds
    checkpoint_root(spark)
    coords = T.build_stop_coordinates(spark, data_dir).checkpoint(eager=True)
    per_stop = daily.groupBy("stop_id").agg(
        F.sum("boardings").cast("bigint").alias("boardings"),
        F.sum("alightings").cast("bigint").alias("alightings"),
        F.countDistinct("date").alias("days"),
        F.countDistinct("line").alias("lines"),
    )
    names = ridership.stop_names(conformed).groupBy("stop_id").agg(F.count(F.lit(1)).alias("names"))
    one = stops.one_per_stop(coords)
    nearest = T.build_nearest_station(spark, data_dir, coords).select("stop_id", "latitude", "longitude", "station_id")
    return (
        per_stop.join(names, "stop_id", "left")
        .join(one, "stop_id", "left")
        .join(nearest, ["stop_id", "latitude", "longitude"], "left")
        .select(
            "stop_id",
            "boardings",
            "alightings",
            F.col("days").cast("bigint"),
            F.col("lines").cast("bigint"),
            F.coalesce("names", F.lit(0)).cast("bigint").alias("names"),
            "latitude",
            "longitude",
            "station_id",
        )
    )


__all__ = [n for n in dir() if not n.startswith("_") and n not in {"DataFrame", "SparkSession", "F", "config"}]
