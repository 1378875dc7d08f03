"""Table readers and writers.

Raw tables are read with their declared schema so columns bind by name. CSV
deliveries are read as text, picked by name and cast, because a CSV schema
binds by position even when the file has a header.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridecast.schemas import RAW_TABLES


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one raw Parquet table of ``data_dir`` with its declared schema."""
    return spark.read.schema(RAW_TABLES[name]).parquet(table_path(data_dir, name))


def read_csv_table(
    spark: SparkSession,
    paths: str | list[str],
    schema: T.StructType,
    rename: dict[str, str] | None = None,
) -> DataFrame:
    """Read headered CSV files as text, pick columns by (source) name and cast.

    ``rename`` maps source column names to the schema's names, e.g.
    ``{"Stop Id": "stop_id"}``. Columns not named in the schema are ignored.
    Casts use ``try_cast`` so a bad value becomes null for later checks
    instead of failing the scan.
    """
    rename = rename or {}
    source_of = {v: k for k, v in rename.items()}
    raw = spark.read.option("header", True).option("inferSchema", False).csv(paths)
    cols = []
    for field in schema.fields:
        src = source_of.get(field.name, field.name)
        cols.append(F.col(f"`{src}`").try_cast(field.dataType).alias(field.name))
    return raw.select(*cols)


def write_table(df: DataFrame, path: str, fmt: str = "parquet", partition_by: list[str] | None = None) -> None:
    """Overwrite ``path`` with ``df`` (Parquet by default, headered CSV with ``fmt='csv'``)."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if fmt == "csv":
        writer.option("header", True).csv(path)
    else:
        writer.format(fmt).save(path)
