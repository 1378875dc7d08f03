"""The modelling calendar: one row per day."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridecast import config


def date_spine(spark: SparkSession, start: str = config.CALENDAR_START, end: str = config.CALENDAR_END) -> DataFrame:
    """One row per day from ``start`` to ``end``, both included, as column ``date``.

    The range is validated because ``sequence`` would silently count backwards.
    The spine's size is fixed by its two parameters, so it is safe to broadcast.
    """
    if dt.date.fromisoformat(start) > dt.date.fromisoformat(end):
        raise ValueError(f"calendar start {start} is after end {end}")
    return spark.range(1).select(
        F.explode(F.sequence(F.to_date(F.lit(start)), F.to_date(F.lit(end)))).alias("date")
    )


def service_calendar(spark: SparkSession, start: str = config.CALENDAR_START, end: str = config.CALENDAR_END) -> DataFrame:
    """The calendar with its integer ``yyyyMMdd`` key and calendar parts."""
    from ridecast.functions.calendar import date_key

    spine = date_spine(spark, start, end)
    return spine.select(
        date_key(F.col("date")).alias("id"),
        "date",
        F.year("date").alias("year"),
        F.month("date").alias("month"),
        F.dayofyear("date").alias("day"),
        F.weekday("date").alias("weekday"),
    )
