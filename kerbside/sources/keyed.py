"""Keyed tables kept by a stream: per-batch deltas plus periodic compactions.

A stream that keeps one row per key (a device's status, its registration)
writes, per micro-batch, only the rows of the keys that batch changed, into
a ``deltas/ingest_batch=<id>`` partition (dynamic partition overwrite, so a
retried batch replaces exactly its own files). The current table is the
merge of the newest compaction with the deltas written after it; the merge
rule is associative (greatest or least by an explicit order), so the
order and split of batches do not matter. Every ``compact_every`` batches
the current table is written as ``compacted/version=<id>``, which bounds
how many deltas a reader merges. A batch therefore costs work in proportion
to what it changed, not to the size of the table.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.sources import store

BATCH_COLUMN = "ingest_batch"

Merge = Callable[[DataFrame], DataFrame]


def write_delta(changed: DataFrame, table: str, batch_id: int) -> None:
    """Write the rows a batch changed as that batch's delta partition."""
    (changed.withColumn(BATCH_COLUMN, F.lit(batch_id))
            .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
            .partitionBy(BATCH_COLUMN).parquet(f"{table}/deltas"))


def read_current(spark: SparkSession, table: str, merge: Merge,
                 upto_batch: int | None = None) -> DataFrame | None:
    """The table as of ``upto_batch`` (default: everything written), or None.

    Delta rows carry their batch id in ``ingest_batch``, so a merge may
    order by it (newest batch wins); compacted rows keep whatever columns
    the merge returned.
    """
    compactions = store.complete_versions(spark, f"{table}/compacted")
    if upto_batch is not None:
        compactions = [v for v in compactions if v <= upto_batch]
    parts = []
    since = -1
    if compactions:
        since = compactions[-1]
        parts.append(spark.read.parquet(f"{table}/compacted/version={since}"))
    if store.has_data(spark, f"{table}/deltas"):
        deltas = spark.read.parquet(f"{table}/deltas").where(F.col(BATCH_COLUMN) > since)
        if upto_batch is not None:
            deltas = deltas.where(F.col(BATCH_COLUMN) <= upto_batch)
        parts.append(deltas)
    if not parts:
        return None
    union = parts[0]
    for part in parts[1:]:
        union = union.unionByName(part, allowMissingColumns=True)
    return merge(union)


def keep(changed: DataFrame, table: str, batch_id: int, merge: Merge,
         compact_every: int = 100) -> None:
    """Record a batch's changed rows; compact every ``compact_every`` batches."""
    write_delta(changed, table, batch_id)
    if compact_every and batch_id > 0 and batch_id % compact_every == 0:
        current = read_current(changed.sparkSession, table, merge, upto_batch=batch_id)
        if current is not None:
            store.write_version(current, f"{table}/compacted", batch_id)
