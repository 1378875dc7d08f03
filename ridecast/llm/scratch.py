"""Intermediate tables in the cluster's shared work folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from ridecast.session import checkpoint_root


class Scratch:
    """A new folder below ``spark.checkpoint.dir`` for the tables of one run.

    Saving a table and reading it back cuts its lineage, so work that is done
    survives the loss of any executor.
    """

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.root = f"{checkpoint_root(spark)}/ridecast-{name}-{uuid.uuid4().hex[:12]}"
        self._saved = 0

    def save(self, df: DataFrame) -> DataFrame:
        self._saved += 1
        path = f"{self.root}/{self._saved}"
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)
