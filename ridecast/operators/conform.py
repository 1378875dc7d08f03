"""Conform raw boarding records to typed columns, with a quarantine for bad rows.

Every check is a built-in expression, so conformance runs inside whole-stage
code generation in the same pass as the scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridecast import config
from ridecast.functions.calendar import parse_service_date
from ridecast.functions.parse import parse_grouped_int
from ridecast.schemas import RIDERSHIP

UINT8_MAX = 255
UINT16_MAX = 65535
SMALLINT_MIN, SMALLINT_MAX = -32768, 32767


def _outside(c: Column, lo: int, hi: int) -> Column:
    return c.isNotNull() & ((c < lo) | (c > hi))


def parsed_ridership(raw: DataFrame) -> DataFrame:
    """Raw rows plus their parsed date, stop id and IVR number (``_``-prefixed)."""
    return raw.withColumns(
        {
            "_date": parse_service_date("date"),
            "_stop_id": parse_grouped_int("stop_id", "int"),
            "_ivr": parse_grouped_int("ivr_number", "bigint"),
        }
    )


def _quarantine_reason(p: DataFrame, columns: list[str] | None = None) -> Column:
    """First failing rule of a parsed row, or null when the row conforms; only rules on ``columns`` where these are given."""
    rules = [
        ("date_unparsable", F.col("_date").isNull()),
        ("stop_id_unparsable", F.col("_stop_id").isNull()),
        ("stop_id_range", _outside(F.col("_stop_id"), 0, UINT16_MAX)),
        ("line_range", _outside(F.col("line"), 0, UINT16_MAX)),
        ("service_range", _outside(F.col("service"), 0, UINT8_MAX)),
        ("direction_range", _outside(F.col("direction"), 0, UINT8_MAX)),
        ("sequence_range", _outside(F.col("sequence"), 0, UINT8_MAX)),
        ("ivr_number_unparsable", F.col("ivr_number").isNotNull() & F.col("_ivr").isNull()),
        ("boardings_range", _outside(F.col("boardings"), SMALLINT_MIN, SMALLINT_MAX)),
        ("alightings_range", _outside(F.col("alightings"), SMALLINT_MIN, SMALLINT_MAX)),
    ]
    reason = None
    for name, failed in rules:
        if columns is not None and name.rsplit("_", 1)[0] not in columns:
            continue
        reason = F.when(failed, name) if reason is None else reason.when(failed, name)
    return reason


def with_quarantine_reason(raw: DataFrame) -> DataFrame:
    """Raw rows with their typed values and a ``reason`` column (null when the row conforms)."""
    p = parsed_ridership(raw)
    return p.withColumn("reason", _quarantine_reason(p))


def _typed(p: DataFrame) -> DataFrame:
    return p.select(
        F.col("_date").alias("date"),
        F.col("line").cast("int"),
        F.col("service").cast("smallint"),
        F.col("direction").cast("smallint"),
        F.col("from_time").cast("bigint"),
        F.col("boardings").cast("smallint"),
        F.col("alightings").cast("smallint"),
        F.col("_stop_id").alias("stop_id"),
        F.col("sequence").cast("smallint"),
        F.col("_ivr").alias("ivr_number"),
        "stop_name",
        "direction_name",
    )


def conform_ridership(raw: DataFrame) -> DataFrame:
    """Typed boarding records: every raw row that passes all checks, repeats kept."""
    q = with_quarantine_reason(raw)
    out = _typed(q.filter(F.col("reason").isNull()))
    assert [f.name for f in out.schema.fields] == RIDERSHIP.names
    return out


def conform_columns(raw: DataFrame, columns: list[str]) -> DataFrame:
    """Some typed columns of every raw row in which these conform, whatever the others hold."""
    p = parsed_ridership(raw)
    return _typed(p.where(_quarantine_reason(p, columns).isNull())).select(*columns)


def quarantined_ridership(raw: DataFrame) -> DataFrame:
    """Raw rows that fail a check, unchanged, with the first failing rule as ``reason``."""
    q = with_quarantine_reason(raw)
    return q.filter(F.col("reason").isNotNull()).select(*raw.columns, "reason")


def conform_split(raw: DataFrame) -> DataFrame:
    """Typed columns of every raw row plus ``reason``, for a single-pass write of both outputs.

    Conforming rows have a null ``reason``. For quarantined rows the typed
    columns may be null, so their raw text and numbers are kept alongside in
    ``raw_*`` columns.
    """
    q = with_quarantine_reason(raw)
    ok = F.col("reason").isNull()
    return q.select(
        F.col("_date").alias("date"),
        F.col("line").cast("int"),
        F.when(ok, F.col("service")).cast("smallint").alias("service"),
        F.when(ok, F.col("direction")).cast("smallint").alias("direction"),
        F.col("from_time").cast("bigint"),
        F.when(ok, F.col("boardings")).cast("smallint").alias("boardings"),
        F.when(ok, F.col("alightings")).cast("smallint").alias("alightings"),
        F.col("_stop_id").alias("stop_id"),
        F.when(ok, F.col("sequence")).cast("smallint").alias("sequence"),
        F.col("_ivr").alias("ivr_number"),
        "stop_name",
        "direction_name",
        F.col("date").alias("raw_date"),
        F.col("stop_id").alias("raw_stop_id"),
        F.col("ivr_number").alias("raw_ivr_number"),
        F.col("service").alias("raw_service"),
        F.col("direction").alias("raw_direction"),
        F.col("sequence").alias("raw_sequence"),
        F.col("boardings").alias("raw_boardings"),
        F.col("alightings").alias("raw_alightings"),
        "reason",
    )


# Checks of the conformance report, in report order: (rule, failing-row predicate).
def _report_checks(p: DataFrame) -> list[tuple[str, Column]]:
    return [
        ("date_unparsable", F.col("date").isNotNull() & F.col("_date").isNull()),
        ("stop_id_unparsable", F.col("stop_id").isNotNull() & F.col("_stop_id").isNull()),
        ("stop_id_range", _outside(F.col("_stop_id"), 0, UINT16_MAX)),
        ("line_range", _outside(F.col("line"), 0, UINT16_MAX)),
        ("service_range", _outside(F.col("service"), 0, UINT8_MAX)),
        ("direction_range", _outside(F.col("direction"), 0, UINT8_MAX)),
        ("sequence_range", _outside(F.col("sequence"), 0, UINT8_MAX)),
        ("ivr_negative", F.col("_ivr") < 0),
        ("boardings_null", F.col("boardings").isNull()),
        ("boardings_negative", F.col("boardings") < 0),
        ("alightings_null", F.col("alightings").isNull()),
        ("alightings_negative", F.col("alightings") < 0),
        ("from_time_over_day", F.col("from_time") > config.SECONDS_PER_DAY),
    ]


def conform_report(raw: DataFrame) -> DataFrame:
    """Violations per rule over all raw rows, all rules always present, in one scan."""
    p = parsed_ridership(raw)
    checks = _report_checks(p)
    counts = p.agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.count_if(F.coalesce(pred, F.lit(False))).alias(name) for name, pred in checks],
    )
    stacked = F.array(
        *[F.struct(F.lit(name).alias("rule"), F.col(name).alias("violations")) for name, _ in checks]
    )
    return counts.select(F.inline(stacked), F.col("rows")).select(
        "rule", F.col("violations").cast("bigint"), F.col("rows").cast("bigint")
    )
