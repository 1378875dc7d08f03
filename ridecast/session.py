"""Session helpers: recommended settings and the shared work folder."""

from __future__ import annotations

import hashlib
from contextlib import contextmanager

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.driver.memory": "8g",
}


def build_session(master: str = "local[*]", app: str = "ridecast", **conf: str) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs assume."""
    builder = SparkSession.builder.master(master).appName(app)
    quiet = {"spark.ui.enabled": "false", "spark.ui.showConsoleProgress": "false"}
    for key, value in {**RECOMMENDED_CONF, **quiet, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Intermediate tables, models and streaming checkpoints are written below it
    so that they survive the loss of any executor. Raises when the session has
    no such folder: a machine-local fallback would not be visible to the
    other nodes of a cluster.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


@contextmanager
def freed_shuffles(spark: SparkSession):
    """Within the block, Spark removes the shuffle files of each action once it is over, not when the driver happens to collect its garbage."""
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name, "false")
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        spark.conf.set(name, before)


@contextmanager
def open_folders(spark: SparkSession, folders: int):
    """Within the block, a task that writes to up to ``folders`` partition folders keeps a file open in each, in place of sorting its rows by folder."""
    name = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(name)
    spark.conf.set(name, str(folders))
    try:
        yield
    finally:
        spark.conf.set(name, before)


def dataset_key(spark: SparkSession, data_dir: str, tables: tuple[str, ...] | None = None) -> str:
    """Short key for an input folder and its current files, used to keep derived artefacts apart.

    The name, size and modification time of every file of the given ``tables`` (all if not given) count, on any file
    system that Spark reads, so replaced inputs get fresh artefacts and other tables' new files change nothing. Without
    any table, the key is that of the folder alone.
    """
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(data_dir)
    fs = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    root = str(fs.makeQualified(folder))
    found = [root]
    if fs.exists(folder):
        files = fs.listFiles(folder, True)
        while files.hasNext():
            f = files.next()
            path = f.getPath().toString()
            if tables is None or path[len(root) :].strip("/").split("/")[0].split(".")[0] in tables:
                found.append(f"{path}:{f.getLen()}:{f.getModificationTime()}")
    return hashlib.sha1("\n".join(sorted(found)).encode()).hexdigest()[:12]


def work_path(spark: SparkSession, data_dir: str, *parts: str, tables: tuple[str, ...] | None = None) -> str:
    """Path under the shared work folder for artefacts derived from these ``tables`` of ``data_dir``."""
    return "/".join([checkpoint_root(spark), "ridecast", dataset_key(spark, data_dir, tables), *parts])
