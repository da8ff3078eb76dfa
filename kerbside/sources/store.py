"""Versioned tables on plain files, for snapshots, routes and cursors.

Parquet has no upsert, and overwriting a folder in place leaves readers a
window in which the table is half written. Instead each run writes a new
``version=<n>`` folder; Spark's committer marks it complete with a
``_SUCCESS`` file, and readers take the newest complete version. A failed
or retried run never exposes a partial table, and replacing a table never
deletes what an earlier run wrote.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_PREFIX = "version="


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def has_data(spark: SparkSession, table: str) -> bool:
    """True when the folder exists and holds more than markers and temporary files."""
    fs, root = _fs(spark, table)
    return fs.exists(root) and any(
        status.getPath().getName()[0] not in "_." for status in fs.listStatus(root))


def complete_versions(spark: SparkSession, table: str) -> list[int]:
    """Numbers of the versions of ``table`` whose write completed, ascending."""
    fs, root = _fs(spark, table)
    if not fs.exists(root):
        return []
    jvm = spark.sparkContext._jvm
    done = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(_PREFIX):
            marker = jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")
            if fs.exists(marker):
                done.append(int(name[len(_PREFIX):]))
    return sorted(done)


def latest_version_path(spark: SparkSession, table: str) -> str | None:
    versions = complete_versions(spark, table)
    return f"{table}/{_PREFIX}{versions[-1]}" if versions else None


def read_latest(spark: SparkSession, table: str, schema: str | None = None) -> DataFrame | None:
    """The newest complete version of ``table``, or None if it has none."""
    path = latest_version_path(spark, table)
    if path is None:
        return None
    reader = spark.read.schema(schema) if schema else spark.read
    return reader.parquet(path)


def read_all(spark: SparkSession, table: str, schema: StructType) -> DataFrame:
    """The rows of all complete versions together, for a table whose versions are additions."""
    paths = [f"{table}/{_PREFIX}{n}" for n in complete_versions(spark, table)]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def write_version(df: DataFrame, table: str, number: int | None = None,
                  partition_by: Sequence[str] = (), compression: str | None = None) -> str:
    """Write ``df`` as a version of ``table`` and return its path.

    ``number`` fixes the version (a retry of the same number rewrites only
    that version); without it the next free number is used. ``compression``
    replaces the session's Parquet codec.
    """
    spark = df.sparkSession
    if number is None:
        versions = complete_versions(spark, table)
        number = (versions[-1] + 1) if versions else 1
    path = f"{table}/{_PREFIX}{number}"
    df.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(
        *partition_by).parquet(path, compression=compression)
    return path
