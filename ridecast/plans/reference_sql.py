"""Independent SQL statements (DuckDB dialect) of what the jobs return.

Each statement reads the raw tables as views named after them
(``ridership_raw``, ``weather_obs``, ...). They restate the rules of the
jobs in plain, unoptimised SQL - brute-force nearest station, whole-table
windows - and serve as the tests' second opinion. The shared steps are
common table expressions, composed into one ``WITH`` statement per job.
"""

from __future__ import annotations

CONFORMED = """conformed AS (
  SELECT CAST(strptime(date, '%m/%d/%Y %I:%M:%S %p') AS DATE) AS date,
         line, service, direction, from_time, boardings, alightings,
         CAST(replace(stop_id, ',', '') AS INTEGER) AS stop_id, sequence,
         CAST(replace(ivr_number, ',', '') AS BIGINT) AS ivr_number,
         stop_name, direction_name
  FROM ridership_raw)"""

DAILY = """daily AS (
  SELECT line, service, direction, sequence, stop_id, date,
         SUM(boardings) AS boardings, COALESCE(SUM(alightings), 0) AS alightings
  FROM conformed WHERE boardings >= 0
  GROUP BY line, service, direction, sequence, stop_id, date)"""

STOP_KEYS = """stop_keys AS (
  SELECT DISTINCT stop_id,
         CASE WHEN ivr_number IS NULL OR ivr_number < 60000 THEN CAST(stop_id AS BIGINT) + 60000
              ELSE ivr_number END AS ivr
  FROM conformed)"""

CANDIDATES = """candidates AS (
  SELECT k.stop_id, k.ivr, s.lat_num, s.lon_num, c.lat, c.long, g.stop_lat, g.stop_lon,
         COALESCE(s.lat_num, c.lat, g.stop_lat) AS latitude,
         COALESCE(s.lon_num, c.long, g.stop_lon) AS longitude
  FROM stop_keys k
  LEFT JOIN (SELECT DISTINCT stop_id, lat_num, lon_num FROM stop_survey_2020) s ON s.stop_id = k.stop_id
  LEFT JOIN (SELECT DISTINCT stop_id_text, lat, long FROM stop_counts_2022) c ON c.stop_id_text = k.ivr
  LEFT JOIN (SELECT DISTINCT stop_id, stop_lat, stop_lon FROM gtfs_stops) g ON g.stop_id = k.stop_id)"""

COORDS = """coords AS (SELECT DISTINCT stop_id, ivr, latitude, longitude FROM candidates)"""

POINTS = """points AS (
  SELECT DISTINCT stop_id, latitude, longitude FROM coords
  WHERE latitude IS NOT NULL AND longitude IS NOT NULL)"""

BOX = """box AS (
  SELECT id AS station_id, latitude, longitude FROM weather_stations
  WHERE latitude BETWEEN 36.97 AND 37.56 AND longitude BETWEEN -122.18 AND -121.54)"""

STATION_DAYS = """obs AS (
  SELECT id AS station_id, CAST(strptime(CAST(date AS VARCHAR), '%Y%m%d') AS DATE) AS date,
         element, MIN(data_value) AS v
  FROM weather_obs
  WHERE element IN ('TMAX', 'TMIN', 'PRCP') AND date BETWEEN 20140101 AND 20171231
    AND id IN (SELECT station_id FROM box)
  GROUP BY ALL),
station_days AS (
  SELECT station_id, date,
         MAX(CASE WHEN element = 'TMAX' THEN v END) / 10.0 AS tmax,
         MAX(CASE WHEN element = 'TMIN' THEN v END) / 10.0 AS tmin,
         MAX(CASE WHEN element = 'PRCP' THEN v END) / 10.0 AS prcp
  FROM obs GROUP BY station_id, date)"""

PROFILE = """profile AS (
  SELECT station_id, COUNT(*) AS days,
         COUNT(*) FILTER (WHERE tmax IS NULL) AS tmax_nulls,
         COUNT(*) FILTER (WHERE tmin IS NULL) AS tmin_nulls,
         COUNT(*) FILTER (WHERE prcp IS NULL) AS prcp_nulls
  FROM station_days GROUP BY station_id)"""

RELIABLE = """reliable AS (
  SELECT b.station_id, b.latitude, b.longitude FROM box b JOIN profile p USING (station_id)
  WHERE p.tmax_nulls / p.days < 0.05 AND p.prcp_nulls / p.days < 0.05)"""

DENSE = """calendar AS (
  SELECT CAST(d AS DATE) AS date
  FROM unnest(generate_series(TIMESTAMP '2014-01-01', TIMESTAMP '2017-12-31', INTERVAL 1 DAY)) t(d)),
dense AS (
  SELECT r.station_id, c.date, s.tmax, s.tmin, s.prcp
  FROM reliable r CROSS JOIN calendar c
  LEFT JOIN station_days s ON s.station_id = r.station_id AND s.date = c.date)"""

MONTH_FILLED = """month_filled AS (
  SELECT station_id, date,
         COALESCE(tmax, MEDIAN(tmax) OVER (PARTITION BY station_id, year(date), month(date))) AS tmax,
         COALESCE(tmin, MEDIAN(tmin) OVER (PARTITION BY station_id, year(date), month(date))) AS tmin,
         COALESCE(prcp, MEDIAN(prcp) OVER (PARTITION BY station_id, year(date), month(date))) AS prcp
  FROM dense)"""

CLIMATE = """climate AS (
  SELECT m.station_id, m.date, r.latitude, r.longitude,
         COALESCE(m.tmax, (SELECT MEDIAN(tmax) FROM month_filled)) AS tmax,
         COALESCE(m.tmin, (SELECT MEDIAN(tmin) FROM month_filled)) AS tmin,
         COALESCE(m.prcp, 0.0) AS prcp
  FROM month_filled m JOIN reliable r USING (station_id))"""

NEAREST = """ranked AS (
  SELECT p.stop_id, p.latitude, p.longitude, r.station_id,
         sqrt((p.latitude - r.latitude) * (p.latitude - r.latitude)
              + (p.longitude - r.longitude) * (p.longitude - r.longitude)) AS distance
  FROM points p CROSS JOIN reliable r),
nearest AS (
  SELECT stop_id, latitude, longitude, station_id, distance FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY stop_id, latitude, longitude ORDER BY distance, station_id) AS rn
    FROM ranked) WHERE rn = 1)"""

FEATURES = """pairs AS (SELECT DISTINCT stop_id, latitude, longitude FROM coords),
dim AS (
  SELECT pr.stop_id, pr.latitude, pr.longitude, n.station_id FROM pairs pr
  LEFT JOIN nearest n ON n.stop_id = pr.stop_id AND n.latitude = pr.latitude AND n.longitude = pr.longitude),
features AS (
  SELECT d.stop_id, d.date, year(d.date) AS year, dayofyear(d.date) AS day, d.line, d.service,
         d.direction, d.sequence, m.latitude, m.longitude, c.tmax, c.tmin, c.prcp, d.boardings, d.alightings
  FROM daily d
  LEFT JOIN dim m ON m.stop_id = d.stop_id AND d.date BETWEEN DATE '2014-01-01' AND DATE '2017-12-31'
  LEFT JOIN climate c ON c.station_id = m.station_id AND c.date = d.date)"""

SPLIT = """split_rows AS (
  SELECT stop_id, date, CASE WHEN date >= DATE '2017-01-01' THEN 'test' ELSE 'train' END AS split,
         day, line, service, direction, sequence, latitude, longitude, tmax, tmin, prcp, boardings
  FROM features
  WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND tmax IS NOT NULL AND tmin IS NOT NULL
    AND prcp IS NOT NULL AND boardings IS NOT NULL)"""

REQUESTS = """req AS (SELECT DISTINCT ON (request_id) * FROM forecast_requests ORDER BY request_id),
names AS (SELECT DISTINCT stop_id, stop_name FROM conformed),
routes AS (SELECT DISTINCT line, direction, sequence, stop_id FROM conformed),
normalized AS (
  SELECT request_id, date, year(date) AS year, dayofyear(date) AS day,
         CASE WHEN month(date) = 7 AND day(date) = 4 THEN 4
              WHEN special AND isodow(date) <= 5 THEN 5
              WHEN special AND isodow(date) = 6 THEN 6
              WHEN special AND isodow(date) = 7 THEN 7
              WHEN holiday THEN 3
              WHEN isodow(date) = 6 THEN 2
              WHEN isodow(date) = 7 THEN 3
              ELSE 1 END AS service,
         (tmax_f - 32) * 5 / 9 AS tmax, (tmin_f - 32) * 5 / 9 AS tmin, prcp_in * 25.4 AS prcp
  FROM req),
matches AS (
  SELECT DISTINCT r.request_id, n.stop_id, n.stop_name
  FROM (SELECT request_id, upper(name_pattern) AS pattern, unnest(stop_ids) AS stop_id FROM req) r
  JOIN names n ON n.stop_id = r.stop_id
  WHERE regexp_matches(n.stop_name, r.pattern)),
expanded AS (
  SELECT m.request_id, q.date, m.stop_name, m.stop_id, q.day, rt.line, q.service, rt.direction, rt.sequence,
         p.latitude, p.longitude, q.tmax, q.tmin, q.prcp
  FROM matches m JOIN points p ON p.stop_id = m.stop_id
  JOIN routes rt ON rt.stop_id = m.stop_id
  JOIN normalized q ON q.request_id = m.request_id)"""

STOPS = [CONFORMED, STOP_KEYS, CANDIDATES, COORDS]
WEATHER = [BOX, STATION_DAYS, PROFILE, RELIABLE]
FEATURE_STEPS = [CONFORMED, DAILY, STOP_KEYS, CANDIDATES, COORDS, POINTS, *WEATHER, DENSE, MONTH_FILLED, CLIMATE, NEAREST, FEATURES]


def _with(steps: list[str], select: str) -> str:
    return "WITH " + ",\n".join(steps) + "\n" + select


DAILY_SELECT = "SELECT line, service, direction, sequence, stop_id, date, boardings, alightings FROM daily"

PROFILE_COLUMNS = (
    "year", "day", "line", "service", "direction", "sequence",
    "latitude", "longitude", "tmax", "tmin", "prcp", "boardings", "alightings",
)


def _describe_select(approx: bool) -> str:
    parts = []
    for c in PROFILE_COLUMNS:
        x = f"CAST({c} AS DOUBLE)"
        parts.append(
            f"SELECT '{c}' AS column_name, COUNT({x}) AS count, COUNT(*) - COUNT({x}) AS nulls, AVG({x}) AS mean, "
            f"STDDEV_SAMP({x}) AS std, MIN({x}) AS min, QUANTILE_CONT({x}, 0.25) AS p25, "
            f"QUANTILE_CONT({x}, 0.5) AS p50, QUANTILE_CONT({x}, 0.75) AS p75, MAX({x}) AS max FROM features"
        )
    return "\nUNION ALL\n".join(parts)


def _correlation_select() -> str:
    parts = []
    for a in PROFILE_COLUMNS:
        for b in PROFILE_COLUMNS:
            xa, xb = f"CAST({a} AS DOUBLE)", f"CAST({b} AS DOUBLE)"
            parts.append(
                f"SELECT '{a}' AS x, '{b}' AS y, CASE WHEN STDDEV_SAMP({xa}) = 0 OR STDDEV_SAMP({xb}) = 0 THEN NULL "
                f"ELSE GREATEST(LEAST(COVAR_SAMP({xa}, {xb}) / (STDDEV_SAMP({xa}) * STDDEV_SAMP({xb})), 1.0), -1.0) END AS r "
                f"FROM features WHERE {a} IS NOT NULL AND {b} IS NOT NULL"
            )
    return "\nUNION ALL\n".join(parts)


QUERIES: dict[str, str] = {
    "ingest_ridership": _with(
        [CONFORMED],
        "SELECT date, line, CAST(service AS SMALLINT) AS service, CAST(direction AS SMALLINT) AS direction, "
        "from_time, CAST(boardings AS SMALLINT) AS boardings, CAST(alightings AS SMALLINT) AS alightings, stop_id, "
        "CAST(sequence AS SMALLINT) AS sequence, ivr_number, stop_name, direction_name FROM conformed",
    ),
    "daily_ridership": _with([CONFORMED, DAILY], DAILY_SELECT),
    "route_stops": _with([CONFORMED], "SELECT DISTINCT line, direction, sequence, stop_id FROM conformed"),
    "stop_names": _with([CONFORMED], "SELECT DISTINCT stop_id, stop_name FROM conformed"),
    "stop_coordinates": _with(STOPS, "SELECT stop_id, ivr, latitude, longitude FROM coords"),
    "daily_climate": _with(
        [*WEATHER, DENSE, MONTH_FILLED, CLIMATE], "SELECT station_id, date, latitude, longitude, tmax, tmin, prcp FROM climate"
    ),
    "feature_table": _with(
        FEATURE_STEPS,
        "SELECT stop_id, date, year, day, line, service, direction, sequence, latitude, longitude, "
        "tmax, tmin, prcp, boardings, alightings FROM features",
    ),
    "train_test_split": _with([*FEATURE_STEPS, SPLIT], "SELECT * FROM split_rows"),
    "conform_report": """WITH p AS (
  SELECT *, try_strptime(date, '%m/%d/%Y %I:%M:%S %p') AS pd,
         TRY_CAST(replace(stop_id, ',', '') AS INTEGER) AS ps,
         TRY_CAST(replace(ivr_number, ',', '') AS BIGINT) AS pi
  FROM ridership_raw),
c AS (
  SELECT COUNT(*) AS n,
    COUNT(*) FILTER (WHERE date IS NOT NULL AND pd IS NULL) AS date_unparsable,
    COUNT(*) FILTER (WHERE stop_id IS NOT NULL AND ps IS NULL) AS stop_id_unparsable,
    COUNT(*) FILTER (WHERE ps < 0 OR ps > 65535) AS stop_id_range,
    COUNT(*) FILTER (WHERE line < 0 OR line > 65535) AS line_range,
    COUNT(*) FILTER (WHERE service < 0 OR service > 255) AS service_range,
    COUNT(*) FILTER (WHERE direction < 0 OR direction > 255) AS direction_range,
    COUNT(*) FILTER (WHERE sequence < 0 OR sequence > 255) AS sequence_range,
    COUNT(*) FILTER (WHERE pi < 0) AS ivr_negative,
    COUNT(*) FILTER (WHERE boardings IS NULL) AS boardings_null,
    COUNT(*) FILTER (WHERE boardings < 0) AS boardings_negative,
    COUNT(*) FILTER (WHERE alightings IS NULL) AS alightings_null,
    COUNT(*) FILTER (WHERE alightings < 0) AS alightings_negative,
    COUNT(*) FILTER (WHERE from_time > 86400) AS from_time_over_day
  FROM p)
SELECT rule, violations, n AS rows FROM c
UNPIVOT (violations FOR rule IN (date_unparsable, stop_id_unparsable, stop_id_range, line_range, service_range,
  direction_range, sequence_range, ivr_negative, boardings_null, boardings_negative, alightings_null,
  alightings_negative, from_time_over_day))""",
    "repair_ivr_numbers": _with(
        [CONFORMED],
        "SELECT stop_id, raw_ivr, ivr, (raw_ivr IS NULL OR ivr <> raw_ivr) AS repaired FROM ("
        "SELECT DISTINCT stop_id, ivr_number AS raw_ivr, CASE WHEN ivr_number IS NULL OR ivr_number < 60000 "
        "THEN CAST(stop_id AS BIGINT) + 60000 ELSE ivr_number END AS ivr FROM conformed)",
    ),
    "coordinate_source_agreement": _with(
        [CONFORMED, STOP_KEYS, CANDIDATES],
        "SELECT stop_id, latitude, longitude, stop_lat, stop_lon, abs(latitude - stop_lat) <= 0.0001 AS lat_agree, "
        "abs(longitude - stop_lon) <= 0.0001 AS lon_agree FROM (SELECT DISTINCT stop_id, latitude, longitude, "
        "stop_lat, stop_lon FROM candidates)",
    ),
    "one_coordinate_per_stop": _with(
        STOPS,
        "SELECT stop_id, latitude, longitude FROM (SELECT stop_id, latitude, longitude, ROW_NUMBER() OVER ("
        "PARTITION BY stop_id ORDER BY (latitude IS NOT NULL AND longitude IS NOT NULL) DESC, "
        "latitude ASC NULLS LAST, longitude ASC NULLS LAST) AS rn FROM coords) WHERE rn = 1",
    ),
    "stops_missing_coordinates": _with(
        [*STOPS, DAILY],
        "SELECT s.stop_id, COALESCE(t.b, 0) AS boardings, CASE WHEN s.any_axis THEN 'one' ELSE 'both' END AS missing_axis "
        "FROM (SELECT stop_id, bool_or(latitude IS NOT NULL AND longitude IS NOT NULL) AS located, "
        "bool_or(latitude IS NOT NULL OR longitude IS NOT NULL) AS any_axis FROM coords GROUP BY stop_id) s "
        "LEFT JOIN (SELECT stop_id, SUM(boardings) AS b FROM daily GROUP BY stop_id) t USING (stop_id) "
        "WHERE NOT s.located",
    ),
    "stop_coordinate_conflicts": _with(
        STOPS,
        "SELECT stop_id, COUNT(*) AS pairs, MAX(latitude) - MIN(latitude) AS lat_spread, "
        "MAX(longitude) - MIN(longitude) AS lon_spread FROM (SELECT DISTINCT stop_id, latitude, longitude FROM coords) "
        "GROUP BY stop_id HAVING COUNT(*) >= 2",
    ),
    "region_extent": _with(
        STOPS,
        "SELECT COUNT(DISTINCT stop_id) AS stops, MIN(latitude) AS min_lat, MAX(latitude) AS max_lat, "
        "MIN(longitude) AS min_lon, MAX(longitude) AS max_lon, floor(MIN(latitude) * 100) / 100 AS box_min_lat, "
        "ceil(MAX(latitude) * 100) / 100 AS box_max_lat, floor(MIN(longitude) * 100) / 100 AS box_min_lon, "
        "ceil(MAX(longitude) * 100) / 100 AS box_max_lon FROM coords "
        "WHERE latitude IS NOT NULL AND longitude IS NOT NULL",
    ),
    "stations_in_box": _with([BOX], "SELECT station_id, latitude, longitude FROM box"),
    "station_day_weather": _with([BOX, STATION_DAYS], "SELECT station_id, date, tmax, tmin, prcp FROM station_days"),
    "station_null_profile": _with(
        [BOX, STATION_DAYS, PROFILE],
        "SELECT station_id, days, tmax_nulls, tmin_nulls, prcp_nulls, tmax_nulls / days AS tmax_share, "
        "prcp_nulls / days AS prcp_share FROM profile",
    ),
    "reliable_stations": _with(WEATHER, "SELECT station_id, latitude, longitude FROM reliable"),
    "densified_station_days": _with([*WEATHER, DENSE], "SELECT station_id, date, tmax, tmin, prcp FROM dense"),
    "imputation_summary": _with(
        [*WEATHER, DENSE, MONTH_FILLED],
        "SELECT d.station_id, "
        "COUNT(*) FILTER (WHERE d.tmax IS NOT NULL) AS tmax_observed, "
        "COUNT(*) FILTER (WHERE d.tmax IS NULL AND m.tmax IS NOT NULL) AS tmax_month_filled, "
        "COUNT(*) FILTER (WHERE m.tmax IS NULL) AS tmax_global_filled, "
        "COUNT(*) FILTER (WHERE d.tmin IS NOT NULL) AS tmin_observed, "
        "COUNT(*) FILTER (WHERE d.tmin IS NULL AND m.tmin IS NOT NULL) AS tmin_month_filled, "
        "COUNT(*) FILTER (WHERE m.tmin IS NULL) AS tmin_global_filled, "
        "COUNT(*) FILTER (WHERE d.prcp IS NOT NULL) AS prcp_observed, "
        "COUNT(*) FILTER (WHERE d.prcp IS NULL AND m.prcp IS NOT NULL) AS prcp_month_filled, "
        "COUNT(*) FILTER (WHERE m.prcp IS NULL) AS prcp_zero_filled "
        "FROM dense d JOIN month_filled m ON m.station_id = d.station_id AND m.date = d.date GROUP BY d.station_id",
    ),
    "nearest_station": _with(
        [*STOPS, POINTS, *WEATHER, NEAREST], "SELECT stop_id, latitude, longitude, station_id, distance FROM nearest"
    ),
    "weekday_totals": _with(
        [CONFORMED, DAILY],
        "SELECT isodow(date) - 1 AS weekday, dayname(date) AS day_name, SUM(boardings) AS boardings, "
        "SUM(alightings) AS alightings FROM daily GROUP BY ALL",
    ),
    "year_day_totals": _with(
        [CONFORMED, DAILY],
        "SELECT year(date) AS year, dayofyear(date) AS day, SUM(boardings) AS boardings, SUM(alightings) AS alightings "
        "FROM daily GROUP BY ALL",
    ),
    "year_over_year_change": _with(
        [CONFORMED, DAILY],
        "SELECT a.year, a.day, a.boardings, b.boardings AS previous, a.boardings - b.boardings AS change, "
        "CASE WHEN b.boardings IS NULL OR b.boardings = 0 THEN NULL ELSE (a.boardings - b.boardings) / b.boardings END "
        "AS pct_change FROM (SELECT year(date) AS year, dayofyear(date) AS day, SUM(boardings) AS boardings FROM daily "
        "GROUP BY ALL) a LEFT JOIN (SELECT year(date) AS year, dayofyear(date) AS day, SUM(boardings) AS boardings "
        "FROM daily GROUP BY ALL) b ON b.year = a.year - 1 AND b.day = a.day",
    ),
    "earliest_daily_totals": _with(
        [CONFORMED, DAILY],
        "SELECT date, year(date) AS year, dayofyear(date) AS day, SUM(boardings) AS boardings, "
        "SUM(alightings) AS alightings FROM daily GROUP BY date ORDER BY date LIMIT 5",
    ),
    "line_service_daily_totals": _with(
        [CONFORMED, DAILY],
        "SELECT line, service, COUNT(DISTINCT date) AS days, SUM(boardings) AS boardings, "
        "SUM(boardings) / COUNT(DISTINCT date) AS avg_daily_boardings FROM daily GROUP BY line, service",
    ),
    "top_stops_per_line": _with(
        [CONFORMED, DAILY],
        "SELECT line, rank, stop_id, boardings FROM (SELECT line, stop_id, SUM(boardings) AS boardings, "
        "ROW_NUMBER() OVER (PARTITION BY line ORDER BY SUM(boardings) DESC, stop_id) AS rank FROM daily "
        "GROUP BY line, stop_id) WHERE rank <= 10",
    ),
    "monthly_line_totals": _with(
        [CONFORMED, DAILY],
        "SELECT line, direction, CAST(date_trunc('month', date) AS DATE) AS month, SUM(boardings) AS boardings, "
        "SUM(alightings) AS alightings FROM daily GROUP BY ALL",
    ),
    "roll_service_day": _with(
        [CONFORMED],
        "SELECT line, service, direction, sequence, stop_id, d AS date, SUM(boardings) AS boardings, "
        "COALESCE(SUM(alightings), 0) AS alightings FROM (SELECT *, CASE WHEN from_time > 86400 "
        "THEN CAST(date + INTERVAL 1 DAY AS DATE) ELSE date END AS d FROM conformed WHERE boardings >= 0) "
        "GROUP BY line, service, direction, sequence, stop_id, d",
    ),
    "ridership_before_year": _with([CONFORMED, DAILY], DAILY_SELECT + " WHERE date < DATE '2018-01-01'"),
    "recode_direction_names": """SELECT direction_name,
  CASE WHEN direction_name IN ('NORTH', 'SOUTH') THEN 1 WHEN direction_name IN ('EAST', 'WEST') THEN 2
       WHEN direction_name IN ('NORTHBOUND', 'SOUTHBOUND') THEN 3 WHEN direction_name IN ('LOOP', 'REVERSE') THEN 4
       ELSE 0 END AS code,
  COUNT(*) AS rows
FROM ridership_raw GROUP BY direction_name""",
    "repeated_raw_records": """SELECT CAST(strptime(date, '%m/%d/%Y %I:%M:%S %p') AS DATE) AS date,
  SUM(n - 1) AS surplus_rows, SUM((n - 1) * COALESCE(boardings, 0)) AS surplus_boardings
FROM (SELECT date, boardings, COUNT(*) AS n FROM ridership_raw
      GROUP BY date, line, service, direction, from_time, boardings, alightings, stop_id, sequence,
               ivr_number, stop_name, direction_name HAVING COUNT(*) > 1)
GROUP BY 1""",
    "stop_name_conflicts": _with(
        [CONFORMED],
        "SELECT stop_id, stop_name, first_date, last_date, rows FROM (SELECT stop_id, stop_name, MIN(date) AS first_date, "
        "MAX(date) AS last_date, COUNT(*) AS rows, COUNT(*) OVER (PARTITION BY stop_id) AS names FROM conformed "
        "GROUP BY stop_id, stop_name) WHERE names >= 2",
    ),
    "station_coverage_by_year": _with(
        [BOX, STATION_DAYS],
        "SELECT station_id, year, element, days_reported, days_in_year, days_reported / days_in_year AS share FROM ("
        "SELECT station_id, year(date) AS year, COUNT(tmax) AS TMAX, COUNT(tmin) AS TMIN, COUNT(prcp) AS PRCP, "
        "CAST(date_diff('day', make_date(year(date), 1, 1), make_date(year(date) + 1, 1, 1)) AS INTEGER) AS days_in_year "
        "FROM station_days GROUP BY station_id, year(date)) UNPIVOT (days_reported FOR element IN (TMAX, TMIN, PRCP))",
    ),
    "feature_summary": _with(FEATURE_STEPS, _describe_select(False)),
    "feature_correlations": _with(FEATURE_STEPS, _correlation_select()),
    "ridership_by_rain": _with(
        FEATURE_STEPS,
        "SELECT line, prcp >= 1.0 AS wet, COUNT(*) AS rows, SUM(boardings) AS boardings, "
        "SUM(boardings) / COUNT(*) AS avg_boardings FROM features WHERE prcp IS NOT NULL GROUP BY ALL",
    ),
    "stop_ridership_profile": _with(
        [*STOPS, DAILY, POINTS, *WEATHER, NEAREST],
        "SELECT d.stop_id, d.boardings, d.alightings, d.days, d.lines, COALESCE(n.names, 0) AS names, "
        "o.latitude, o.longitude, ns.station_id FROM (SELECT stop_id, SUM(boardings) AS boardings, "
        "SUM(alightings) AS alightings, COUNT(DISTINCT date) AS days, COUNT(DISTINCT line) AS lines FROM daily "
        "GROUP BY stop_id) d LEFT JOIN (SELECT stop_id, COUNT(DISTINCT stop_name) AS names FROM conformed "
        "GROUP BY stop_id) n USING (stop_id) LEFT JOIN (SELECT stop_id, latitude, longitude FROM ("
        "SELECT stop_id, latitude, longitude, ROW_NUMBER() OVER (PARTITION BY stop_id ORDER BY "
        "(latitude IS NOT NULL AND longitude IS NOT NULL) DESC, latitude ASC NULLS LAST, longitude ASC NULLS LAST) "
        "AS rn FROM coords) WHERE rn = 1) o USING (stop_id) LEFT JOIN nearest ns ON ns.stop_id = o.stop_id "
        "AND ns.latitude = o.latitude AND ns.longitude = o.longitude",
    ),
    "normalize_requests": _with(
        [CONFORMED, STOP_KEYS, CANDIDATES, COORDS, POINTS, REQUESTS],
        "SELECT request_id, date, year, day, service, tmax, tmin, prcp FROM normalized",
    ),
    "search_stops": _with(
        [CONFORMED, STOP_KEYS, CANDIDATES, COORDS, POINTS, REQUESTS], "SELECT request_id, stop_id, stop_name FROM matches"
    ),
    "expand_requests": _with([CONFORMED, STOP_KEYS, CANDIDATES, COORDS, POINTS, REQUESTS], "SELECT * FROM expanded"),
    "request_match_report": _with(
        [CONFORMED, STOP_KEYS, CANDIDATES, COORDS, POINTS, REQUESTS],
        "SELECT r.request_id, CAST(len(list_distinct(r.stop_ids)) AS INTEGER) AS listed, "
        "COALESCE(m.matched, 0) AS matched_stops, COALESCE(m.located, 0) AS located_stops, "
        "COALESCE(e.positions, 0) AS positions, "
        "(r.tmax_f IS NOT NULL AND r.tmin_f IS NOT NULL AND r.prcp_in IS NOT NULL) AS has_weather FROM req r "
        "LEFT JOIN (SELECT request_id, COUNT(DISTINCT stop_id) AS matched, COUNT(DISTINCT stop_id) FILTER (WHERE "
        "stop_id IN (SELECT stop_id FROM points)) AS located FROM matches GROUP BY request_id) m USING (request_id) "
        "LEFT JOIN (SELECT request_id, COUNT(*) AS positions FROM expanded GROUP BY request_id) e USING (request_id)",
    ),
}
