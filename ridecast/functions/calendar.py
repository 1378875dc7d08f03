"""Date functions: parsing, keys, calendar parts and the service-code rule."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridecast import config


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def parse_service_date(col: Column | str, fmt: str = config.SERVICE_DATE_FORMAT) -> Column:
    """US 12-hour timestamp text (padded or not) cut to a date; null when unparsable."""
    return F.to_date(F.try_to_timestamp(_c(col), F.lit(fmt)))


def date_key(col: Column | str) -> Column:
    """Date -> integer ``yyyyMMdd``."""
    return F.date_format(_c(col), "yyyyMMdd").cast("int")


def parse_date_key(col: Column | str) -> Column:
    """Integer ``yyyyMMdd`` -> date; null when it is not a real day."""
    return F.to_date(F.try_to_timestamp(_c(col).cast("string"), F.lit("yyyyMMdd")))


def weekday(col: Column | str) -> Column:
    """Day of week with Monday = 0 ... Sunday = 6."""
    return F.weekday(_c(col))


def day_name(col: Column | str) -> Column:
    """Full English weekday name, e.g. ``Monday``."""
    return F.date_format(_c(col), "EEEE")


def date_from_ordinal(year: Column | str, day: Column | str) -> Column:
    """Rebuild a date from its year and day of year."""
    return F.date_add(F.make_date(_c(year), F.lit(1), F.lit(1)), _c(day) - 1)


def calendar_parts(col: Column | str) -> dict[str, Column]:
    """Year, ISO week, month, quarter and day of year of a date."""
    d = _c(col)
    return {
        "year": F.year(d),
        "week": F.weekofyear(d),
        "month": F.month(d),
        "quarter": F.quarter(d),
        "day": F.dayofyear(d),
    }


def service_code(date: Column | str, holiday: Column | str, special: Column | str) -> Column:
    """Service code of a day; the first matching rule wins.

    July 4 -> 4; special Monday-Friday -> 5, special Saturday -> 6, special
    Sunday -> 7; holiday -> 3; Saturday -> 2; Sunday -> 3; otherwise 1.
    Null flags count as false.
    """
    d = _c(date)
    wd = F.weekday(d)
    special_c = F.coalesce(_c(special), F.lit(False))
    holiday_c = F.coalesce(_c(holiday), F.lit(False))
    code = (
        F.when((F.month(d) == 7) & (F.dayofmonth(d) == 4), 4)
        .when(special_c & (wd <= 4), 5)
        .when(special_c & (wd == 5), 6)
        .when(special_c & (wd == 6), 7)
        .when(holiday_c, 3)
        .when(wd == 5, 2)
        .when(wd == 6, 3)
        .otherwise(1)
    )
    return code.cast("smallint")


def roll_service_day(
    df: DataFrame,
    date_col: str = "date",
    time_col: str = "from_time",
    day_seconds: int = config.SECONDS_PER_DAY,
) -> DataFrame:
    """Move trips that start strictly after the end of the service day to the next date.

    The date and the time change together: the date advances by one day and
    the time loses one day of seconds. A time equal to ``day_seconds`` stays.
    """
    late = F.col(time_col) > day_seconds
    return df.withColumns(
        {
            date_col: F.when(late, F.date_add(F.col(date_col), 1)).otherwise(F.col(date_col)),
            time_col: F.when(late, F.col(time_col) - day_seconds).otherwise(F.col(time_col)),
        }
    )
