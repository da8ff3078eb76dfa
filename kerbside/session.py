"""Session settings the jobs rely on, and where they keep durable state.

Jobs compute instants, so the session clock must be UTC for timestamps to
render and compare the same on every machine. Durable job state (stream
checkpoints, snapshot versions, cursors) lives in the shared folder the
cluster names in ``spark.checkpoint.dir``; a local folder is created only
when the session names none, as in a test or a laptop run.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, set to a new local one if unset."""
    configured = spark.conf.get(CHECKPOINT_SETTING, None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if not configured:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder on storage shared by all executors")
        configured = tempfile.mkdtemp(prefix="kerbside-")
        spark.conf.set(CHECKPOINT_SETTING, configured)
    spark.sparkContext.setCheckpointDir(configured)
    return configured.rstrip("/")


def job_dir(spark: SparkSession, job: str, run: str | None = None) -> str:
    """A folder for one job's state under the shared folder.

    ``run`` names a run; without it every call gets a fresh folder, which
    keeps independent runs of a query from reading each other's state.
    """
    run = run or uuid.uuid4().hex
    return f"{shared_dir(spark)}/{job}/{run}"


# Settings the jobs are designed for on a large cluster. Adaptive execution
# re-plans joins from measured sizes (a side is broadcast only when its
# measured size is under the threshold), coalesces small shuffle partitions
# and splits skewed ones; the advisory size keeps shuffle partitions near
# 128 MB whatever the input volume.
CLUSTER_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    "spark.sql.autoBroadcastJoinThreshold": "64m",
    "spark.sql.shuffle.partitions": "4000",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "20000",
}


def configure(builder: SparkSession.Builder,
              overrides: dict[str, str] | None = None) -> SparkSession.Builder:
    """Apply :data:`CLUSTER_SETTINGS` (and ``overrides``) to a session builder."""
    for key, value in {**CLUSTER_SETTINGS, **(overrides or {})}.items():
        builder = builder.config(key, value)
    return builder


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once under the shared folder and read it back.

    For an intermediate result used more than once: it is computed in one
    job, survives lost executors (it lives on shared storage, not in
    executor memory) and cuts the lineage of what is built on it.
    """
    path = job_dir(df.sparkSession, name)
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
