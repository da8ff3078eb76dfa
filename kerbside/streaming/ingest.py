"""Structured Streaming ingest of the three feeds.

``ingest_feed`` runs one ``foreachBatch`` query per topic that fans each
micro-batch out to: the typed history (partitioned by event date), the
quarantine of undecodable messages, the registry of new devices (bins and
stations) and the live status table. Every write is keyed by the batch id:

* history and quarantine rows land in ``ingest_batch=<id>`` partitions
  written with dynamic partition overwrite, so a retried batch replaces its
  own files and never duplicates rows;
* registry and status are keyed tables (``kerbside.sources.keyed``): each
  batch writes the rows it changed as its own delta partition, and readers
  merge the newest compaction with later deltas. Both merges are
  associative (min/max by an explicit order), so the result does not depend
  on how messages are split into batches or in what order partitions
  arrive, and a batch costs work in proportion to its own size.

The checkpoint records which offsets each batch covered; a restart resumes
after the last committed batch.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from kerbside.operators.cleaning import identifies_device
from kerbside.operators.latest import latest_by
from kerbside.sources import keyed, store
from kerbside.sources.tables import FEED_MESSAGES
from kerbside.streaming.decode import (
    BINS_TOPIC, DECODERS, PEDESTRIAN_TOPIC, WEATHER_TOPIC, WEATHER_FIELDS, rejection_reason,
)

BATCH_COLUMN = "ingest_batch"

HISTORY_COLUMNS = {
    BINS_TOPIC: ["partition", "offset", "dev_id", "time_text", "time", "temperature",
                 "distance", "filllevel", "battery", "latitude", "longitude", "sensor_name",
                 "fill_level", "event_date"],
    WEATHER_TOPIC: ["partition", "offset", "dev_id", "sensor_name", "time_text", "time",
                    *WEATHER_FIELDS, "latitude", "longitude", "event_date"],
    PEDESTRIAN_TOPIC: ["partition", "offset", "dev_id", "region", "datetime_text", "datetime",
                       "num_visitors", "event_date"],
}

# Ordering of competing status messages: event time (invalid lowest), then
# the broker's arrival timestamp, then partition and offset.
STATUS_ORDER = {
    BINS_TOPIC: ["time", "timestamp", "partition", "offset"],
    WEATHER_TOPIC: ["time", "timestamp", "partition", "offset"],
    PEDESTRIAN_TOPIC: ["datetime", "timestamp", "partition", "offset"],
}
STATUS_KEYS = {BINS_TOPIC: ["dev_id"], WEATHER_TOPIC: ["dev_id"],
               PEDESTRIAN_TOPIC: ["dev_id", "region"]}
STATUS_VALUES = {
    BINS_TOPIC: ["time", "battery", "filllevel", "temperature"],
    WEATHER_TOPIC: ["time", "battery", "precipitation", "airtemp", "windspeed",
                    "winddirection", "gustspeed", "vapourpressure", "atmosphericpressure",
                    "relativehumidity"],
    PEDESTRIAN_TOPIC: ["datetime", "num_visitors"],
}


def source_glob(path: str) -> str:
    """A path a file stream can watch: folders as they are, one file as a one-file glob."""
    if os.path.isfile(path):
        return path[:-1] + "[" + path[-1] + "]"
    return path


def read_messages(spark: SparkSession, path: str,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream raw topic messages from Parquet files (the broker's message log)."""
    reader = spark.readStream.schema(FEED_MESSAGES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source_glob(path))


def status_candidates(decoded: DataFrame, topic: str) -> DataFrame:
    """Each key's newest message in ``decoded``, with the fields that order it."""
    keys, order = STATUS_KEYS[topic], STATUS_ORDER[topic]
    rows = decoded
    for k in keys:
        rows = rows.where(F.col(k).isNotNull())
    values = [v for v in STATUS_VALUES[topic] if v not in order]
    return latest_by(rows, keys, order, [*order, *values])


def status_merge(topic: str) -> Callable[[DataFrame], DataFrame]:
    """Merge rule of status rows: the newest message per key wins."""
    return lambda rows: status_candidates(rows, topic)


def registry_candidates(decoded: DataFrame, topic: str) -> DataFrame:
    """Per new-device candidate, its first valid message by (partition, offset)."""
    valid = decoded.where(identifies_device())
    if topic == WEATHER_TOPIC:
        valid = valid.where(F.col("time").isNotNull() & F.col("airtemp").isNotNull())
        values = ["sensor_name", "latitude", "longitude", "time", *WEATHER_FIELDS]
    else:
        values = ["sensor_name", "latitude", "longitude"]
    first = latest_by(valid, ["dev_id"], [-F.col("partition"), -F.col("offset")],
                      ["partition", "offset", *values])
    return first


def registry_merge(topic: str) -> Callable[[DataFrame], DataFrame]:
    """Merge rule of registrations: the first message by (partition, offset) wins."""
    def merge(rows: DataFrame) -> DataFrame:
        values = [c for c in rows.columns
                  if c not in ("dev_id", "partition", "offset", keyed.BATCH_COLUMN)]
        return latest_by(rows, ["dev_id"], [-F.col("partition"), -F.col("offset")],
                         ["partition", "offset", *values])
    return merge


def read_status(spark: SparkSession, out_dir: str, topic: str) -> DataFrame | None:
    """Current status rows an ingest keeps (with their ordering fields)."""
    return keyed.read_current(spark, f"{out_dir}/status", status_merge(topic))


def read_registry_additions(spark: SparkSession, out_dir: str,
                            topic: str) -> DataFrame | None:
    """New devices an ingest registered, from their first valid message."""
    return keyed.read_current(spark, f"{out_dir}/registry_additions", registry_merge(topic))


def write_batch_partitioned(df: DataFrame, path: str, batch_id: int,
                             partitions: list[str]) -> None:
    # Clustering rows by the partition columns first gives one file per
    # partition and task group instead of one per task and partition; the
    # rebalance hint lets adaptive execution split an oversized partition.
    rows = df.withColumn(BATCH_COLUMN, F.lit(batch_id))
    if partitions:
        rows = rows.hint("rebalance", *partitions)
    (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(*partitions, BATCH_COLUMN).parquet(path))


def feed_batch_writer(topic: str, out_dir: str,
                      known_devices: DataFrame | None) -> Callable[[DataFrame, int], None]:
    """The ``foreachBatch`` function that fans one micro-batch out to all tables."""
    decode = DECODERS[topic]

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.where(F.col("topic") == topic).persist()
        try:
            decoded = decode(batch).persist()
            write_batch_partitioned(decoded.select(*HISTORY_COLUMNS[topic]),
                                     f"{out_dir}/history", batch_id, ["event_date"])
            rejects = batch.withColumn("reason", rejection_reason("value")).where(
                F.col("reason").isNotNull())
            write_batch_partitioned(rejects, f"{out_dir}/quarantine", batch_id, [])
            keyed.keep(status_candidates(decoded, topic), f"{out_dir}/status", batch_id,
                       status_merge(topic))
            if topic in (BINS_TOPIC, WEATHER_TOPIC):
                fresh = registry_candidates(decoded, topic)
                if known_devices is not None:
                    fresh = fresh.join(
                        known_devices.select("dev_id").where(F.col("dev_id").isNotNull()),
                        "dev_id", "left_anti")
                keyed.keep(fresh, f"{out_dir}/registry_additions", batch_id,
                           registry_merge(topic))
            decoded.unpersist()
        finally:
            batch.unpersist()

    return write


def ingest_feed(messages: DataFrame, topic: str, out_dir: str, checkpoint: str,
                known_devices: DataFrame | None = None,
                available_now: bool = True, processing_time: str | None = None
                ) -> StreamingQuery:
    """Start the fan-out ingest of ``topic`` from a stream of raw messages."""
    writer = (messages.writeStream
              .foreachBatch(feed_batch_writer(topic, out_dir, known_devices))
              .option("checkpointLocation", checkpoint))
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    elif available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_history(spark: SparkSession, out_dir: str, topic: str) -> DataFrame:
    """The typed history an ingest wrote, in the feed's column order; empty before any message."""
    nothing = DECODERS[topic](spark.createDataFrame([], FEED_MESSAGES)).select(
        *HISTORY_COLUMNS[topic])
    if not store.has_data(spark, f"{out_dir}/history"):
        return nothing
    return (spark.read.schema(nothing.schema).parquet(f"{out_dir}/history")
            .select(*HISTORY_COLUMNS[topic]))


def read_quarantine(spark: SparkSession, out_dir: str) -> DataFrame:
    schema = StructType.fromDDL(f"{FEED_MESSAGES}, reason string")
    if not store.has_data(spark, f"{out_dir}/quarantine"):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{out_dir}/quarantine")
