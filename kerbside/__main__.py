"""Run one named query over a folder of tables and write its result.

    python -m kerbside latest_fill_per_bin /data/city /data/out/latest_fill
    spark-submit --py-files kerbside.zip kerbside/__main__.py refresh_bin_snapshot /data/city
    python -m kerbside --list

The result is written as Parquet (or shown with ``--show``). Session
settings come from ``kerbside.session.CLUSTER_SETTINGS`` unless the cluster
already sets them.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from kerbside.plans import catalog
from kerbside.session import CLUSTER_SETTINGS


def query_names() -> list[str]:
    return sorted(
        name for name, fn in inspect.getmembers(catalog, inspect.isfunction)
        if not name.startswith("_") and fn.__module__ == catalog.__name__)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="kerbside", description=__doc__.splitlines()[0])
    parser.add_argument("query", nargs="?", help="query name (see --list)")
    parser.add_argument("tables", nargs="?", help="folder holding <table>.parquet datasets")
    parser.add_argument("output", nargs="?", help="Parquet folder for the result")
    parser.add_argument("--list", action="store_true", help="list the query names")
    parser.add_argument("--show", type=int, default=0, help="print this many result rows")
    args = parser.parse_args(argv)
    if args.list or not args.query:
        print("\n".join(query_names()))
        return 0
    if args.query not in query_names() or not args.tables:
        parser.error("give a known query name and the tables folder")
    builder = SparkSession.builder.appName(f"kerbside-{args.query}")
    spark = builder.getOrCreate()
    submitted = spark.sparkContext.getConf()
    for key, value in CLUSTER_SETTINGS.items():
        if not submitted.contains(key):
            spark.conf.set(key, value)
    result = getattr(catalog, args.query)(spark, args.tables)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    if args.show:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
