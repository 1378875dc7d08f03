"""Daily weather per station: box filter, widening, reliability, densifying and imputation."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridecast import config
from ridecast.config import Box
from ridecast.functions.calendar import parse_date_key

WEATHER_COLUMNS = ("tmax", "tmin", "prcp")


def within_box(df: DataFrame, box: Box = config.REGION_BOX, lat: str = "latitude", lon: str = "longitude") -> DataFrame:
    """Rows whose coordinates lie in ``box``; both ends of each range are included."""
    return df.filter(F.col(lat).between(box.min_lat, box.max_lat) & F.col(lon).between(box.min_lon, box.max_lon))


def stations_in_box(stations: DataFrame, box: Box = config.REGION_BOX) -> DataFrame:
    return within_box(stations, box).select(F.col("id").alias("station_id"), "latitude", "longitude")


def station_day_weather(
    obs: DataFrame,
    stations: DataFrame,
    start: str = config.CALENDAR_START,
    end: str = config.CALENDAR_END,
    elements: tuple[str, ...] = config.WEATHER_ELEMENTS,
) -> DataFrame:
    """One row per (station, day) with at least one wanted observation, one value per element.

    Observations are limited to ``stations`` (a station-id table), the calendar
    and the wanted elements; the integer date range and element list reach the
    Parquet scan as pushed filters. Repeated (station, date, element) rows keep
    their lowest value, never an average: the reduction and the widening are
    one pivoted aggregate, so there is a single shuffle. Values are in tenths
    and are divided by 10.
    """
    lo = int(start.replace("-", ""))
    hi = int(end.replace("-", ""))
    kept = obs.filter(F.col("element").isin(list(elements)) & F.col("date").between(lo, hi)).join(
        stations.select(F.col("station_id").alias("id")), "id", "left_semi"
    )
    wide = kept.groupBy("id", "date").pivot("element", list(elements)).agg(F.min("data_value"))
    return wide.select(
        F.col("id").alias("station_id"),
        parse_date_key("date").alias("date"),
        *[(F.col(e).cast("double") / 10.0).alias(e.lower()) for e in elements],
    ).filter(F.col("date").isNotNull())


def null_profile(station_days: DataFrame) -> DataFrame:
    """Reported days and null counts per station, with TMAX and PRCP null shares."""
    prof = station_days.groupBy("station_id").agg(
        F.count(F.lit(1)).alias("days"),
        *[F.count_if(F.col(c).isNull()).alias(f"{c}_nulls") for c in WEATHER_COLUMNS],
    )
    return prof.withColumns(
        {
            "tmax_share": F.col("tmax_nulls") / F.col("days"),
            "prcp_share": F.col("prcp_nulls") / F.col("days"),
        }
    )


def reliable_stations(
    station_days: DataFrame, stations: DataFrame, limit: float = config.COMPLETENESS_LIMIT
) -> DataFrame:
    """Stations whose TMAX and PRCP null shares over reported days are each strictly below ``limit``.

    TMIN is not tested, and the denominator is reported days, so a short-lived
    but complete station passes.
    """
    ok = null_profile(station_days).filter((F.col("tmax_share") < limit) & (F.col("prcp_share") < limit))
    return stations.join(ok.select("station_id"), "station_id", "left_semi").select(
        "station_id", "latitude", "longitude"
    )


def densify(
    station_days: DataFrame,
    stations: DataFrame,
    start: str = config.CALENDAR_START,
    end: str = config.CALENDAR_END,
) -> DataFrame:
    """Every station of ``stations`` gets every calendar day; days without a report hold nulls.

    The calendar is generated per station with ``explode(sequence(...))``, so no
    join with a date table is needed.
    """
    grid = stations.select(
        "station_id",
        F.explode(F.sequence(F.to_date(F.lit(start)), F.to_date(F.lit(end)))).alias("date"),
    )
    return grid.join(station_days, ["station_id", "date"], "left").select(
        "station_id", "date", *WEATHER_COLUMNS
    )


#: Parts of a year whose medians can fill gaps. The week is the ISO week number, so late December may fall into week 1 of its year.
PERIODS = {"week": F.weekofyear, "month": F.month, "quarter": F.quarter}


def impute_period_median(df: DataFrame, period: str = "month", columns: tuple[str, ...] = WEATHER_COLUMNS) -> DataFrame:
    """Fill nulls with the exact median of the column for the same station, year and period.

    The median of an even count is the mean of the two middle values. Windows
    hold at most 92 rows.
    """
    group = Window.partitionBy("station_id", F.year("date"), PERIODS[period]("date"))
    return df.withColumns({c: F.coalesce(F.col(c), F.median(c).over(group)) for c in columns})


def imputation_error(densified: DataFrame, period: str) -> DataFrame:
    """How well the medians of a period reproduce known values, per element.

    Each known value is compared with the median of the other values of its station, year and period. In the sorted values of a group that median is found
    by rank, without removing anything. Returns element, period, gaps, filled (gaps whose group has a value), tested and mean_abs_error.
    """
    values = F.array(*[F.struct(F.lit(c.upper()).alias("element"), F.col(c).alias("value")) for c in WEATHER_COLUMNS])
    long = densified.select("station_id", F.year("date").alias("year"), PERIODS[period]("date").alias("part"), F.inline(values))
    groups = long.groupBy("element", "station_id", "year", "part").agg(
        F.count_if(F.col("value").isNull()).alias("gaps"), F.array_sort(F.collect_list("value")).alias("sorted")
    )
    known = F.size("sorted")

    def of_others(i, rank):
        """The value at ``rank`` once place ``i`` is left out."""
        return F.get("sorted", rank + F.when(i <= rank, 1).otherwise(0))

    low, high = F.floor((known - 2) / 2).cast("int"), F.floor((known - 1) / 2).cast("int")
    errors = F.transform("sorted", lambda v, i: F.abs(v - (of_others(i, low) + of_others(i, high)) / 2))
    scored = groups.select(
        "element", "gaps", F.when(known > 0, F.col("gaps")).otherwise(0).alias("filled"), F.when(known > 1, known).otherwise(0).alias("tested"),
        F.when(known > 1, F.aggregate(errors, F.lit(0.0), lambda a, x: a + x)).alias("error"),
    )
    total = scored.groupBy("element").agg(*[F.sum(c).cast("bigint").alias(c) for c in ("gaps", "filled", "tested")], F.sum("error").alias("error"))
    return total.select("element", F.lit(period).alias("period"), "gaps", "filled", "tested", F.try_divide("error", "tested").alias("mean_abs_error"))


def impute_global_median(df: DataFrame, columns: tuple[str, ...] = ("tmax", "tmin")) -> DataFrame:
    """Fill remaining nulls with the median of the column over all rows.

    The medians come from a one-row scalar subquery evaluated once. The exact
    median buffers distinct values, which for weather in tenths stay few.
    """
    medians = df.agg(*[F.median(c).alias(c) for c in columns])
    return df.withColumns({c: F.coalesce(F.col(c), medians.select(c).scalar()) for c in columns})


def approx_global_median(df: DataFrame, columns: tuple[str, ...] = ("tmax", "tmin"), accuracy: int = 10000) -> DataFrame:
    """Approximate medians (rank error at most 1/accuracy of the count) and exact non-null counts."""
    return df.agg(
        *[F.percentile_approx(c, 0.5, accuracy).alias(f"{c}_median") for c in columns],
        *[F.count(c).alias(f"n_{c}") for c in columns],
    )


def fill_constant(df: DataFrame, column: str = "prcp", value: float = 0.0) -> DataFrame:
    return df.withColumn(column, F.coalesce(F.col(column), F.lit(value)))


def fill_weather(densified: DataFrame, period: str = "month") -> DataFrame:
    """The three fills in order: station-year-period median, all-station median, zero precipitation."""
    return fill_constant(impute_global_median(impute_period_median(densified, period)), "prcp", 0.0)


def daily_climate(densified: DataFrame, stations: DataFrame, period: str = "month") -> DataFrame:
    """Gap-free daily weather per station, with the station's coordinates."""
    filled = fill_weather(densified, period)
    return filled.join(stations.select("station_id", "latitude", "longitude"), "station_id").select(
        "station_id", "date", "latitude", "longitude", *WEATHER_COLUMNS
    )


def imputation_summary(densified: DataFrame) -> DataFrame:
    """How many values each fill rule supplied, per station and column.

    Per column: observed (non-null before filling), month_filled (filled by the
    station-year-month median) and, for the rest, global_filled (tmax, tmin)
    or zero_filled (prcp).
    """
    orig = densified.select(
        "station_id", "date", *[F.col(c).alias(f"_o_{c}") for c in WEATHER_COLUMNS], *WEATHER_COLUMNS
    )
    staged = impute_period_median(orig)
    aggs = []
    for c in WEATHER_COLUMNS:
        observed = F.col(f"_o_{c}").isNotNull()
        month_filled = F.col(f"_o_{c}").isNull() & F.col(c).isNotNull()
        rest = "prcp_zero_filled" if c == "prcp" else f"{c}_global_filled"
        aggs += [
            F.count_if(observed).alias(f"{c}_observed"),
            F.count_if(month_filled).alias(f"{c}_month_filled"),
            F.count_if(F.col(c).isNull()).alias(rest),
        ]
    return staged.groupBy("station_id").agg(*aggs)


def coverage_by_year(station_days: DataFrame) -> DataFrame:
    """Reported days per station, year and element, against the days of that year."""
    per_year = station_days.groupBy("station_id", F.year("date").alias("year")).agg(
        *[F.count(c).alias(c) for c in WEATHER_COLUMNS]
    )
    stacked = F.array(
        *[F.struct(F.lit(c.upper()).alias("element"), F.col(c).alias("days_reported")) for c in WEATHER_COLUMNS]
    )
    days_in_year = F.datediff(F.make_date(F.col("year") + 1, F.lit(1), F.lit(1)), F.make_date("year", F.lit(1), F.lit(1)))
    return (
        per_year.select("station_id", "year", F.inline(stacked))
        .withColumn("days_in_year", days_in_year.cast("int"))
        .withColumn("share", F.col("days_reported") / F.col("days_in_year"))
        .select("station_id", "year", "element", F.col("days_reported").cast("bigint"), "days_in_year", "share")
    )


__all__ = [
    "approx_global_median",
    "coverage_by_year",
    "daily_climate",
    "densify",
    "fill_constant",
    "fill_weather",
    "impute_global_median",
    "imputation_error",
    "imputation_summary",
    "impute_period_median",
    "null_profile",
    "reliable_stations",
    "station_day_weather",
    "stations_in_box",
    "within_box",
]
