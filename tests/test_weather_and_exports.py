"""Weather by day and period and CSV exports, against plain Python on small rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict
from statistics import median

import pytest

from ridecast.operators import conform, geo, ridership, weather
from ridecast.schemas import RAW_TABLES

START = dt.date(2014, 12, 1)


def test_period_medians_are_tested_on_known_values(spark):
    rng = random.Random(3)
    rows = [
        (s, START + dt.timedelta(days=i), *(None if rng.random() < 0.4 else rng.randrange(-50, 300) / 10 for _ in range(2)), None)
        for s in ("a", "b") for i in range(60)
    ]
    df = spark.createDataFrame(rows, "station_id string, date date, tmax double, tmin double, prcp double")
    part = {"week": lambda d: d.isocalendar()[1], "month": lambda d: d.month, "quarter": lambda d: (d.month + 2) // 3}
    for period, number in part.items():
        got = {r["element"]: r for r in weather.imputation_error(df, period).collect()}
        for at, element in enumerate(("TMAX", "TMIN", "PRCP"), 2):
            groups = defaultdict(list)
            for r in rows:
                groups[r[0], r[1].year, number(r[1])].append(r[at])
            known = [[v for v in g if v is not None] for g in groups.values()]
            gaps = [len(g) - len(k) for g, k in zip(groups.values(), known)]
            errors = [abs(v - median(k[:i] + k[i + 1 :])) for k in known if len(k) > 1 for i, v in enumerate(k)]
            r = got[element]
            assert (r["gaps"], r["filled"], r["tested"]) == (sum(gaps), sum(n for n, k in zip(gaps, known) if k), len(errors))
            assert r["mean_abs_error"] == (pytest.approx(sum(errors) / len(errors)) if errors else None)


def test_nearest_reporting_station_matches_all_pairs(spark):
    rng = random.Random(5)
    sites = [(f"s{i}", 37 + rng.randrange(60) / 100, -122 + rng.randrange(60) / 100) for i in range(12)] + [("far", 39.0, -125.0)]
    points = [(i, 37 + rng.random() / 2, -122 + rng.random() / 2) for i in range(25)] + [(99, sites[0][1], sites[0][2])]
    reports = [(s[0], START + dt.timedelta(days=d)) for s in sites for d in range(20) if rng.random() < 0.15 or s[0] == "far" and d < 18]
    got = geo.nearest_site_by_day(
        spark.createDataFrame(points, "stop_id int, latitude double, longitude double"),
        spark.createDataFrame(sites, "station_id string, latitude double, longitude double"),
        spark.createDataFrame(reports, "station_id string, date date"),
    )
    place, want = {s: (a, b) for s, a, b in sites}, {}
    for p, a, b in points:
        for s, day in reports:
            far = (((a - place[s][0]) ** 2 + (b - place[s][1]) ** 2) ** 0.5, s)
            want[p, day] = min(want.get((p, day), far), far)
    found = {(r["stop_id"], r["date"]): (r["distance"], r["station_id"]) for r in got.collect()}
    assert {k: v[1] for k, v in found.items()} == {k: v[1] for k, v in want.items()}
    assert all(found[k][0] == pytest.approx(want[k][0]) for k in want)


RAW = RAW_TABLES["ridership_raw"]


def _record(**values) -> tuple:
    row = {
        "date": "1/5/2014 12:00:00 AM", "line": 10, "service": 1, "direction": 0, "from_time": 3600, "boardings": 3, "alightings": None,
        "stop_id": "4,747", "sequence": 2, "ivr_number": None, "stop_name": "MAIN ST", "direction_name": "NORTH",
    } | values
    return tuple(row[c] for c in RAW.names)


def test_late_records_match_a_walk_in_arrival_order_without_sorting_rows(spark):
    rng = random.Random(7)
    days = [None, *(START + dt.timedelta(days=i) for i in range(12))]
    rows = [(f"f{f}", i, rng.choice(days[: 4 + 3 * f]), rng.randrange(9)) for f in range(4) for i in range(25)]
    text = lambda d: d and f"{d.month}/{d.day}/{d.year} 12:00:00 AM"
    df = spark.createDataFrame([(f, i, text(d), b) for f, i, d, b in rows], "_file string, _row long, date string, boardings int").repartition(5)
    want, latest = defaultdict(lambda: [0, 0, 0, None]), None
    for _, _, day, boardings in rows:
        w = want[day]
        w[0] += 1
        if day and latest and day < latest:
            w[1:] = [w[1] + 1, w[2] + boardings, latest]
        latest = max(filter(None, (day, latest)), default=None)
    found = ridership.late_records(df)
    assert {r[0]: list(r[1:5]) for r in found.collect()} == dict(want)
    assert "windowspecdefinition(_file" not in found._jdf.queryExecution().optimizedPlan().toString()


def test_lookups_keep_stops_of_rows_that_fail_elsewhere(spark):
    df = spark.createDataFrame([_record(), _record(stop_id="12", service=999), _record(stop_id="13", sequence=400), _record(stop_id="x")], RAW)
    assert {r[0] for r in conform.conform_columns(df, ["stop_id", "stop_name"]).collect()} == {4747, 12, 13}
    assert {r[0] for r in conform.conform_columns(df, ["stop_id", "sequence"]).collect()} == {4747, 12}
