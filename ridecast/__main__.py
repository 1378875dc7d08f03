"""Run one job by name and write its result as Parquet.

    python -m ridecast JOB DATA_DIR OUTPUT [--master local[*]] [--conf key=value ...]
    python -m ridecast --list

DATA_DIR holds the raw tables as ``<table>.parquet``. Intermediate tables and
models go under the folder named by ``spark.checkpoint.dir``, which must be
reachable from every executor (pass it with ``--conf`` when the cluster does
not set it).
"""

from __future__ import annotations

import argparse
import sys


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m ridecast")
    parser.add_argument("job", nargs="?")
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("output", nargs="?")
    parser.add_argument("--master", default=None)
    parser.add_argument("--conf", action="append", default=[], metavar="KEY=VALUE")
    parser.add_argument("--list", action="store_true", help="print the job names and exit")
    args = parser.parse_args(argv)

    from ridecast.catalog import JOBS

    if args.list:
        for name, fn in sorted(JOBS.items()):
            print(f"{name}: {(fn.__doc__ or '').strip().splitlines()[0] if fn.__doc__ else ''}")
        return 0
    if not (args.job and args.data_dir and args.output):
        parser.error("JOB, DATA_DIR and OUTPUT are required")
    if args.job not in JOBS:
        parser.error(f"unknown job {args.job!r}; see --list")

    from pyspark.sql import SparkSession

    from ridecast.session import RECOMMENDED_CONF

    builder = SparkSession.builder.appName(f"ridecast-{args.job}")
    if args.master:
        builder = builder.master(args.master)
    conf = dict(RECOMMENDED_CONF)
    conf.update(kv.split("=", 1) for kv in args.conf)
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    JOBS[args.job](spark, args.data_dir).write.mode("overwrite").parquet(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
