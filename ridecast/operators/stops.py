"""Stop identifiers and coordinates from three sources in priority order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridecast import config


def repair_ivr(stop_id: Column | str, raw_ivr: Column | str, offset: int = config.IVR_OFFSET) -> Column:
    """An IVR number that is null or below ``offset`` becomes stop id + offset (in 64 bits)."""
    s = F.col(stop_id) if isinstance(stop_id, str) else stop_id
    r = F.col(raw_ivr) if isinstance(raw_ivr, str) else raw_ivr
    return F.when(r.isNull() | (r < offset), s.cast("bigint") + offset).otherwise(r)


def repaired_ivr_numbers(conformed: DataFrame, offset: int = config.IVR_OFFSET) -> DataFrame:
    """One row per distinct (stop id, raw IVR number) with the repaired number."""
    pairs = conformed.select("stop_id", F.col("ivr_number").alias("raw_ivr")).distinct()
    ivr = repair_ivr("stop_id", "raw_ivr", offset)
    return pairs.select(
        "stop_id",
        "raw_ivr",
        ivr.alias("ivr"),
        (~ivr.eqNullSafe(F.col("raw_ivr"))).alias("repaired"),
    )


def stop_keys(conformed: DataFrame, offset: int = config.IVR_OFFSET) -> DataFrame:
    """Distinct (stop id, repaired IVR number) over all conformed rows."""
    return conformed.select("stop_id", repair_ivr("stop_id", "ivr_number", offset).alias("ivr")).distinct()


def coordinate_candidates(keys: DataFrame, survey: DataFrame, counts: DataFrame, gtfs: DataFrame) -> DataFrame:
    """Each stop joined to every matching row of the three sources.

    The 2020 survey and the published list join on stop id, the 2022 counts on
    the repaired IVR number. Each source is made distinct first; a key that
    matches several rows multiplies rows. ``latitude`` and ``longitude`` take
    the first non-null source value, each axis on its own.
    """
    first = survey.select("stop_id", "lat_num", "lon_num").distinct()
    second = counts.select(F.col("stop_id_text").alias("ivr"), "lat", "long").distinct()
    third = gtfs.select("stop_id", "stop_lat", "stop_lon").distinct()
    joined = keys.join(first, "stop_id", "left").join(second, "ivr", "left").join(third, "stop_id", "left")
    return joined.withColumns(
        {
            "latitude": F.coalesce("lat_num", "lat", "stop_lat"),
            "longitude": F.coalesce("lon_num", "long", "stop_lon"),
        }
    )


def stop_coordinates(candidates: DataFrame) -> DataFrame:
    """(stop id, IVR number, latitude, longitude) with exact repeats collapsed."""
    return candidates.select("stop_id", "ivr", "latitude", "longitude").distinct()


def source_agreement(candidates: DataFrame, tolerance: float = 1e-4) -> DataFrame:
    """Whether the chosen coordinate agrees with the published list within ``tolerance``, per axis."""
    rows = candidates.select("stop_id", "latitude", "longitude", "stop_lat", "stop_lon").distinct()
    return rows.withColumns(
        {
            "lat_agree": F.abs(F.col("latitude") - F.col("stop_lat")) <= tolerance,
            "lon_agree": F.abs(F.col("longitude") - F.col("stop_lon")) <= tolerance,
        }
    )


def coordinate_pairs(coords: DataFrame) -> DataFrame:
    """Distinct (stop id, latitude, longitude), nulls included."""
    return coords.select("stop_id", "latitude", "longitude").distinct()


def located_points(coords: DataFrame) -> DataFrame:
    """Distinct (stop id, latitude, longitude) with both coordinates present."""
    return coordinate_pairs(coords).filter(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())


def one_per_stop(coords: DataFrame) -> DataFrame:
    """Exactly one coordinate row per stop, chosen deterministically.

    A row with both coordinates wins; then the smallest latitude, then the
    smallest longitude (nulls last).
    """
    complete = (F.col("latitude").isNotNull() & F.col("longitude").isNotNull()).cast("int")
    order = Window.partitionBy("stop_id").orderBy(
        complete.desc(), F.col("latitude").asc_nulls_last(), F.col("longitude").asc_nulls_last()
    )
    return (
        coords.select("stop_id", "latitude", "longitude")
        .withColumn("_rank", F.row_number().over(order))
        .filter(F.col("_rank") == 1)
        .drop("_rank")
    )


def coordinate_conflicts(coords: DataFrame) -> DataFrame:
    """Stops with two or more distinct coordinate rows and the spread between them."""
    return (
        coordinate_pairs(coords)
        .groupBy("stop_id")
        .agg(
            F.count(F.lit(1)).alias("pairs"),
            (F.max("latitude") - F.min("latitude")).alias("lat_spread"),
            (F.max("longitude") - F.min("longitude")).alias("lon_spread"),
        )
        .filter(F.col("pairs") >= 2)
    )


def missing_coordinates(coords: DataFrame, daily: DataFrame) -> DataFrame:
    """Stops no source locates, with their total boardings and which axes are missing."""
    status = coords.groupBy("stop_id").agg(
        F.max(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()).alias("_located"),
        F.max(F.col("latitude").isNotNull() | F.col("longitude").isNotNull()).alias("_any"),
    )
    totals = daily.groupBy("stop_id").agg(F.sum("boardings").alias("boardings"))
    return (
        status.filter(~F.col("_located"))
        .join(totals, "stop_id", "left")
        .select(
            "stop_id",
            F.coalesce("boardings", F.lit(0)).cast("bigint").alias("boardings"),
            F.when(F.col("_any"), "one").otherwise("both").alias("missing_axis"),
        )
    )
