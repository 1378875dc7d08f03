"""Helpers to compare a job's result with an SQL statement of it, run by DuckDB."""

from __future__ import annotations

import math

import pandas as pd

RAW_TABLE_NAMES = (
    "ridership_raw",
    "stop_survey_2020",
    "stop_counts_2022",
    "gtfs_stops",
    "weather_stations",
    "weather_obs",
    "forecast_requests",
)


def duckdb_result(sql: str, data_dir: str) -> pd.DataFrame:
    """Run ``sql`` in a private in-process DuckDB with the raw tables of ``data_dir`` as views."""
    import duckdb

    con = duckdb.connect()
    try:
        for name in RAW_TABLE_NAMES:
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
        return con.execute(sql).fetchdf()
    finally:
        con.close()


def _normalise(value, digits: int):
    if value is None:
        return None
    try:
        if pd.isna(value) is True:
            return None
    except (TypeError, ValueError):
        pass
    if isinstance(value, float):
        if math.isnan(value):
            return None
        return float(f"{value:.{digits}g}")
    if hasattr(value, "item") and not isinstance(value, (str, bytes)):
        try:
            value = value.item()
        except (ValueError, AttributeError):
            pass
        if isinstance(value, float):
            return _normalise(value, digits)
    if isinstance(value, pd.Timestamp):
        return value.date()
    if hasattr(value, "date") and callable(value.date) and type(value).__name__ == "datetime":
        return value.date()
    return value


def as_rows(df: pd.DataFrame, columns: list[str], digits: int = 9) -> list[tuple]:
    """Rows of ``df`` as sortable tuples, floats rounded to ``digits`` significant digits."""
    out = []
    for rec in df[columns].itertuples(index=False, name=None):
        out.append(tuple(_normalise(v, digits) for v in rec))
    return sorted(out, key=lambda r: tuple((v is None, str(type(v)), v if v is not None else 0) for v in r))


def _rows_close(x: tuple, y: tuple, rel: float = 1e-7) -> bool:
    for u, v in zip(x, y):
        if isinstance(u, float) and isinstance(v, (float, int)) or isinstance(v, float) and isinstance(u, (float, int)):
            if not math.isclose(float(u), float(v), rel_tol=rel, abs_tol=1e-9):
                return False
        elif u != v:
            return False
    return True


def compare(spark_pdf: pd.DataFrame, sql_pdf: pd.DataFrame, digits: int = 7) -> str | None:
    """None when both frames hold the same multiset of rows, else a short description."""
    cols = list(spark_pdf.columns)
    missing = [c for c in cols if c not in sql_pdf.columns]
    if missing:
        return f"columns missing from SQL result: {missing}"
    a, b = as_rows(spark_pdf, cols, digits), as_rows(sql_pdf, cols, digits)
    if len(a) != len(b):
        return f"row counts differ: job {len(a)}, sql {len(b)}"
    diffs = [(x, y) for x, y in zip(a, b) if not _rows_close(x, y)]
    if diffs:
        return f"{len(diffs)} rows differ, first: job {diffs[0][0]} sql {diffs[0][1]}"
    return None
