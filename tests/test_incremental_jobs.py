"""Streaming and incremental jobs reproduce the batch tables and survive reruns."""

from __future__ import annotations

import pandas as pd
from ridecast.operators.ridership import maybe_repeated, repeated_records
from ridecast.plans import tables
from ridecast.session import dataset_key

KEYS = ["line", "service", "direction", "sequence", "stop_id", "date"]


def _sorted(df) -> pd.DataFrame:
    pdf = df.select(*KEYS, "boardings", "alightings").toPandas()
    return pdf.sort_values(KEYS, na_position="first").reset_index(drop=True)


def test_replaced_inputs_get_another_key_through_a_uri(spark, tmp_path):
    (tmp_path / "t.parquet").write_text("one")
    before = dataset_key(spark, f"file://{tmp_path}")
    (tmp_path / "t.parquet").write_text("other")
    assert dataset_key(spark, f"file://{tmp_path}") != before


def test_keys_depend_on_the_named_tables_only(spark, tmp_path):
    folder = str(tmp_path)
    (tmp_path / "ridership_raw.parquet").write_text("one")
    keys = lambda: [dataset_key(spark, folder, tables) for tables in (None, ("ridership_raw",), ())]
    first = keys()
    (tmp_path / "forecast_requests.parquet").write_text("new")
    second = keys()
    assert second[0] != first[0] and second[1:] == first[1:]
    (tmp_path / "ridership_raw.parquet").write_text("longer")
    third = keys()
    assert third[1] != second[1] and third[2] == second[2]


def test_raw_records_are_staged_without_sorting(spark, sf0001, tmp_path):
    before = spark.conf.get("spark.sql.maxConcurrentOutputFileWriters")
    staged = tables.ingest_ridership(spark, sf0001, str(tmp_path / "staged"))
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    runs = spark._jsparkSession.sharedState().statusStore().executionsList()
    plans = [runs.apply(i).physicalPlanDescription() for i in range(runs.size())]
    written = [p for p in plans if str(tmp_path) in p and "InsertIntoHadoopFsRelationCommand" in p]
    assert len(written) == 1 and "Sort" not in written[0]
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == before
    assert staged.count() == tables.read_table(spark, sf0001, "ridership_raw").count()


def test_repeated_records_are_counted_after_the_shuffle(spark):
    # Records made up for this test: one three times, one twice with nulls, one once.
    rows = [("1/2/2017 12:00:00 AM", 1, 5)] * 3 + [("1/2/2017 12:00:00 AM", None, None)] * 2 + [("1/3/2017 12:00:00 AM", 1, 5)]
    found = repeated_records(spark.createDataFrame(rows, "date string, line int, boardings int"))
    assert [(str(r.date), r.surplus_rows, r.surplus_boardings) for r in found.collect()] == [("2017-01-02", 3, 10)]
    plan = found._jdf.queryExecution().sparkPlan().toString()
    below = plan[plan.rindex("HashAggregate") :]
    assert "Exchange" in below


def test_only_records_that_may_be_repeated_are_compared_whole(spark):
    # Records made up for this test: many that come once, one three times, one twice without any value.
    once = [(f"1/{i % 28 + 1}/2017 12:00:00 AM", i, 5) for i in range(2000)]
    copies = [("1/2/2017 12:00:00 AM", 7, None)] * 3 + [(None, None, None)] * 2
    raw = spark.createDataFrame(once + copies, "date string, line int, boardings int").repartition(4)
    assert sorted(map(tuple, maybe_repeated(raw).collect()), key=str) == sorted(copies, key=str)
    assert maybe_repeated(raw.limit(0)).count() == 0


def test_records_with_equal_hashes_are_told_apart(spark):
    # Records made up for this test: nulls do not change a row's hash, so these two have the same.
    raw = spark.createDataFrame([("1/2/2017 12:00:00 AM", None, 5), ("1/2/2017 12:00:00 AM", 5, None)], "date string, line int, boardings int")
    assert maybe_repeated(raw).count() == 2
    assert repeated_records(raw).count() == 0
