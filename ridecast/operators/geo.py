"""Nearest-site search and extents in raw degrees.

``nearest_site`` is an exact nearest-neighbour join that never pairs every
point with every site. Points and sites are put on square grids whose cell
doubles each round. In a round, a point is compared only with sites in the
3 x 3 block of cells around it, found by an equi-join on cell keys. A site
outside that block is strictly farther than one cell width, so a best
distance of at most one cell is final; other points go on to the next, coarser
round. Once a cell spans the whole extent of points and sites, the block holds
every site and the search ends, so the result is exact with no distance cap.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridecast.functions.units import planar_distance

_NEIGHBOURS = [(i, j) for i in (-1, 0, 1) for j in (-1, 0, 1)]


def _cell(c: str, size: float):
    return F.floor(F.col(c) / F.lit(size)).cast("bigint")


def nearest_site(
    points: DataFrame,
    sites: DataFrame,
    point_keys: list[str],
    lat: str = "latitude",
    lon: str = "longitude",
    site_id: str = "station_id",
    site_lat: str = "latitude",
    site_lon: str = "longitude",
    base_cell: float = 0.02,
) -> DataFrame:
    """For each point, the site at least planar distance; ties go to the lowest site id.

    ``points`` must have non-null coordinates and unique ``point_keys``.
    Returns ``point_keys``, ``lat``, ``lon``, ``site_id`` and ``distance``.
    Points are dropped only when there is no site at all.
    """
    pts = points.select(*point_keys, *[c for c in (lat, lon) if c not in point_keys]).filter(
        F.col(lat).isNotNull() & F.col(lon).isNotNull()
    )
    st = sites.select(
        F.col(site_id).alias("_sid"), F.col(site_lat).alias("_slat"), F.col(site_lon).alias("_slon")
    ).filter(F.col("_slat").isNotNull() & F.col("_slon").isNotNull())

    bounds = pts.select(F.col(lat).alias("_a"), F.col(lon).alias("_b")).unionByName(
        st.select(F.col("_slat").alias("_a"), F.col("_slon").alias("_b"))
    ).agg(F.min("_a"), F.max("_a"), F.min("_b"), F.max("_b"), F.count(F.lit(1))).first()
    if bounds is None or bounds[4] == 0 or bounds[0] is None:
        return _empty(pts, point_keys, lat, lon, site_id)
    span = max(bounds[1] - bounds[0], bounds[3] - bounds[2], base_cell)
    rounds = max(1, math.ceil(math.log2(span / base_cell)) + 1)

    offsets = F.array(*[F.struct(F.lit(i).alias("_di"), F.lit(j).alias("_dj")) for i, j in _NEIGHBOURS])
    pending = pts
    results = []
    for k in range(rounds):
        size = base_cell * (2**k)
        last = k == rounds - 1
        site_cells = st.select("*", _cell("_slat", size).alias("_ci"), _cell("_slon", size).alias("_cj"))
        # Each pending point asks for the 9 cells around it.
        asks = pending.select("*", F.inline(offsets)).select(
            *pending.columns,
            (_cell(lat, size) + F.col("_di")).alias("_ci"),
            (_cell(lon, size) + F.col("_dj")).alias("_cj"),
        )
        cand = asks.join(site_cells, ["_ci", "_cj"]).select(
            *pending.columns,
            "_sid",
            planar_distance(F.col(lat), F.col(lon), F.col("_slat"), F.col("_slon")).alias("_d"),
        )
        best = cand.groupBy(*pending.columns).agg(F.min(F.struct("_d", "_sid")).alias("_best"))
        best = best.select(*pending.columns, F.col("_best._sid").alias(site_id), F.col("_best._d").alias("distance"))
        if last:
            results.append(best)
            break
        # Checkpoint (reliable, in the shared checkpoint folder) so each round
        # starts from stored rows instead of a plan that nests every earlier round.
        best = best.checkpoint(eager=True)
        resolved = F.col("distance") <= F.lit(size * (1 - 1e-12))
        results.append(best.filter(resolved))
        pending = (
            pending.join(best.filter(resolved).select(*point_keys), point_keys, "left_anti").checkpoint(eager=True)
        )
        if pending.isEmpty():
            break
    out = results[0]
    for r in results[1:]:
        out = out.unionByName(r)
    return out


def nearest_site_by_day(points: DataFrame, sites: DataFrame, reports: DataFrame, base_cell: float = 0.05) -> DataFrame:
    """For each point and day, the nearest of the stations that reported on it; ties go to the lowest station id.

    ``points`` has stop_id, latitude and longitude, ``sites`` station_id and its coordinates, ``reports`` one row per station_id and date. A point
    keeps the days that it still lacks as one array, and each station the days that it reported. In each round of the grid search (see above) a point meets
    the stations around it once, and days found within one cell width are done. Stations far away are only met for days on which nearer ones were silent.
    """
    keys = ["stop_id", "latitude", "longitude"]
    days = reports.groupBy("station_id").agg(F.array_sort(F.collect_set("date")).alias("days"))  # no longer than the calendar
    sites = sites.join(days, "station_id").select(
        "station_id", F.col("latitude").alias("_slat"), F.col("longitude").alias("_slon"), "days"
    ).checkpoint(eager=True)
    every = [r[0] for r in sites.select(F.explode("days")).distinct().orderBy("col").collect()]
    a, b, c, d = points.select(F.col("latitude").alias("_slat"), F.col("longitude").alias("_slon")).unionByName(sites.select("_slat", "_slon")).agg(
        F.min("_slat"), F.max("_slat"), F.min("_slon"), F.max("_slon")
    ).first()
    todo = F.lit(every) if every else F.array().cast("array<date>")
    pending = points.withColumn("todo", todo).where(F.size("todo") > 0).checkpoint(eager=True)
    offsets = F.array(*[F.struct(F.lit(i).alias("_di"), F.lit(j).alias("_dj")) for i, j in _NEIGHBOURS])
    size, parts = base_cell, []
    while True:
        last = not every or a is None or size > max(b - a, d - c)
        cells = sites.select("*", _cell("_slat", size).alias("_ci"), _cell("_slon", size).alias("_cj"))
        asks = pending.select("*", F.inline(offsets)).withColumns(
            {"_ci": _cell("latitude", size) + F.col("_di"), "_cj": _cell("longitude", size) + F.col("_dj")}
        )
        near = asks.join(cells, ["_ci", "_cj"]).withColumn("distance", planar_distance(F.col("latitude"), F.col("longitude"), F.col("_slat"), F.col("_slon")))
        near = near if last else near.where(F.col("distance") <= size * (1 - 1e-12))
        met = near.select(*keys, "distance", "station_id", F.explode(F.array_intersect("todo", "days")).alias("date"))
        best = met.groupBy(*keys, "date").agg(F.min(F.struct("distance", "station_id")).alias("best"))
        parts.append(best.select(*keys, "date", "best.*").checkpoint(eager=True))
        if last:
            break
        done = parts[-1].groupBy(*keys).agg(F.collect_list("date").alias("done"))
        left = pending.join(done, keys, "left").withColumn("todo", F.when(F.col("done").isNull(), F.col("todo")).otherwise(F.array_except("todo", "done")))
        pending = left.drop("done").where(F.size("todo") > 0).checkpoint(eager=True)
        if pending.isEmpty():
            break
        size *= 2
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def _empty(pts: DataFrame, keys: list[str], lat: str, lon: str, site_id: str) -> DataFrame:
    return pts.limit(0).select(
        *pts.columns, F.lit(None).cast("string").alias(site_id), F.lit(None).cast("double").alias("distance")
    )


def extent(points: DataFrame, lat: str = "latitude", lon: str = "longitude", key: str = "stop_id") -> DataFrame:
    """Distinct keys and coordinate extremes of located points, plus the box rounded outward to 0.01."""
    agg = points.filter(F.col(lat).isNotNull() & F.col(lon).isNotNull()).agg(
        F.countDistinct(key).alias("stops"),
        F.min(lat).alias("min_lat"),
        F.max(lat).alias("max_lat"),
        F.min(lon).alias("min_lon"),
        F.max(lon).alias("max_lon"),
    )
    return agg.withColumns(
        {
            "box_min_lat": F.floor(F.col("min_lat") * 100) / 100,
            "box_max_lat": F.ceil(F.col("max_lat") * 100) / 100,
            "box_min_lon": F.floor(F.col("min_lon") * 100) / 100,
            "box_max_lon": F.ceil(F.col("max_lon") * 100) / 100,
        }
    ).select(
        F.col("stops").cast("bigint"),
        *[F.col(c).cast("double") for c in ("min_lat", "max_lat", "min_lon", "max_lon")],
        *[F.col(c).cast("double") for c in ("box_min_lat", "box_max_lat", "box_min_lon", "box_max_lon")],
    )
