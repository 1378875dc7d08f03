"""Each job equals an independent SQL statement of it, on the regular and the odd-row tables."""

from __future__ import annotations

import pytest

from ridecast.catalog import JOBS
from ridecast.plans.reference_sql import QUERIES
from ridecast.testing import compare, duckdb_result

NAMES = sorted(QUERIES)


@pytest.mark.parametrize("name", NAMES)
def test_job_matches_sql(spark, sf001, name):
    got = JOBS[name](spark, sf001).toPandas()
    want = duckdb_result(QUERIES[name], sf001)
    assert compare(got, want) is None, compare(got, want)


ODD_NAMES = [
    "daily_ridership", "stop_coordinates", "daily_climate", "feature_table", "train_test_split",
    "conform_report", "repeated_raw_records", "one_coordinate_per_stop", "nearest_station",
    "expand_requests", "request_match_report", "imputation_summary", "feature_summary",
]


@pytest.mark.parametrize("name", ODD_NAMES)
def test_job_matches_sql_on_odd_rows(spark, odd, name):
    got = JOBS[name](spark, odd).toPandas()
    want = duckdb_result(QUERIES[name], odd)
    assert compare(got, want) is None, compare(got, want)
