"""Aggregates and lookups over conformed boarding records.

Every aggregate here is a hash aggregate with a map-side partial step, so a
stop holding a large share of all rows is pre-summed inside each task before
anything is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridecast.functions.calendar import parse_service_date
from ridecast.schemas import DAILY_KEYS


def keep_non_negative(df: DataFrame, col: str = "boardings") -> DataFrame:
    """Keep rows with ``col >= 0``; null values are dropped too."""
    return df.filter(F.col(col) >= 0)


def daily_totals(conformed: DataFrame, keys: tuple[str, ...] = DAILY_KEYS) -> DataFrame:
    """Daily boardings and alightings per line, service, direction, sequence, stop and date.

    Rows with null or negative boardings are dropped first; alightings are not
    checked. Repeated rows each count. Alightings of a group whose values are
    all null sum to 0.
    """
    return (
        keep_non_negative(conformed)
        .groupBy(*keys)
        .agg(
            F.sum("boardings").cast("bigint").alias("boardings"),
            F.coalesce(F.sum("alightings"), F.lit(0)).cast("bigint").alias("alightings"),
        )
    )


def route_stops(conformed: DataFrame) -> DataFrame:
    """Every route position (line, direction, sequence, stop) of the unfiltered records."""
    return conformed.select("line", "direction", "sequence", "stop_id").distinct()


def stop_names(conformed: DataFrame) -> DataFrame:
    """Every (stop, name) pair, names compared exactly."""
    return conformed.select("stop_id", "stop_name").distinct()


def stop_name_conflicts(conformed: DataFrame) -> DataFrame:
    """Stops recorded under two or more names, with each name's date range and row count."""
    per_name = conformed.groupBy("stop_id", "stop_name").agg(
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.count(F.lit(1)).alias("rows"),
    )
    names = F.count(F.lit(1)).over(Window.partitionBy("stop_id"))
    return per_name.withColumn("_names", names).filter(F.col("_names") >= 2).drop("_names")


def repeated_records(raw: DataFrame) -> DataFrame:
    """Surplus copies of exactly repeated raw rows, per parsed date.

    Rows are grouped on all of their columns (nulls compare equal in a
    grouping); a group of ``n`` copies has ``n - 1`` surplus rows. Most rows are
    unlike all others, and those are left out by their hash. The rest is shuffled
    before any counting: a task then holds the rows of its share of the shuffle,
    not those of a whole piece of a file.
    """
    groups = maybe_repeated(raw).repartition(*raw.columns).groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("_n"))
    surplus = groups.filter(F.col("_n") > 1).select(
        parse_service_date("date").alias("date"),
        (F.col("_n") - 1).alias("_surplus"),
        ((F.col("_n") - 1) * F.coalesce(F.col("boardings"), F.lit(0))).alias("_boardings"),
    )
    return surplus.groupBy("date").agg(
        F.sum("_surplus").cast("bigint").alias("surplus_rows"),
        F.sum("_boardings").cast("bigint").alias("surplus_boardings"),
    )


def maybe_repeated(raw: DataFrame) -> DataFrame:
    """All rows that have exact copies, and few others.

    The rows are read twice, but only their hashes are shuffled. Each hash that
    comes more than once sets one of 64 bits in one of 2^20 words, so the table
    that is sent to all tasks never passes 40 MB, however many rows are repeated.
    """
    # With a given number, partitions are not merged by their size in bytes: hashes are short, and merged ones would hold too many to count in memory.
    parts = int(raw.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    word = F.shiftrightunsigned("_hash", 44)
    bit = F.col("_hash").bitwiseAND(63).cast("int")
    hashed = raw.withColumn("_hash", F.xxhash64(*raw.columns))
    often = hashed.select("_hash").repartition(parts, "_hash").groupBy("_hash").agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > 1)
    bits = often.select(word.alias("_word"), F.call_function("shiftleft", F.lit(1).cast("bigint"), bit).alias("_bit"))
    words = bits.groupBy("_word").agg(F.bit_or("_bit").alias("_bits"))
    marked = hashed.withColumn("_word", word).join(F.broadcast(words), "_word")
    return marked.filter(F.getbit("_bits", bit) == 1).select(*raw.columns)


def late_records(raw_with_position: DataFrame) -> DataFrame:
    """Rows that arrive after a row with a later service date, summarised per date.

    ``raw_with_position`` carries the arrival position as ``_file`` (delivery
    file, ordered by name) and ``_row`` (row index within the file). A row is
    late when some earlier-arriving row has a later date, which is when it
    arrives after the first row of any later date. So each date needs one
    position only, and no window sees more than one or two rows per date.
    """
    rows = raw_with_position.select("_file", "_row", parse_service_date("date").alias("date"), "boardings")
    ends = rows.where("date is not null").groupBy("_file", "date").agg(F.min("_row").alias("_first"), F.max("_row").alias("_last"))
    dates = ends.groupBy("date").agg(
        F.min(F.struct("_file", F.col("_first").alias("_row"))).alias("_first"), F.max(F.struct("_file", F.col("_last").alias("_row"))).alias("_last")
    )
    later = Window.orderBy(F.desc("date")).rowsBetween(Window.unboundedPreceding, -1)
    limits = dates.select("date", F.min("_first").over(later).alias("_limit"))
    # The latest date seen before a date's last row.
    events = dates.select("date", F.inline(F.array(*[F.struct(F.col(c).alias("_at"), F.lit(c == "_first").alias("_opens")) for c in ("_first", "_last")])))
    earlier = Window.orderBy("_at", F.desc("_opens")).rowsBetween(Window.unboundedPreceding, -1)
    seen = events.select("date", "_opens", F.max(F.when(F.col("_opens"), F.col("date"))).over(earlier).alias("_seen")).where("not _opens")

    late = F.coalesce(F.struct("_file", "_row") > F.col("_limit"), F.lit(False))
    totals = rows.join(F.broadcast(limits), "date", "left").withColumn("late", late).groupBy("date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if("late").alias("late_rows"),
        F.coalesce(F.sum(F.when(F.col("late"), F.col("boardings"))), F.lit(0)).cast("bigint").alias("late_boardings"),
    )
    return totals.join(seen.select("date", "_seen"), "date", "left").select(
        "date", "rows", "late_rows", "late_boardings", F.when(F.col("late_rows") > 0, F.col("_seen")).alias("latest_date_before"),
        (F.col("late_rows") / F.col("rows")).alias("late_share"),
    )
