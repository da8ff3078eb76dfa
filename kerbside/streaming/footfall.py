"""Hourly visitor totals kept from the live counter messages.

Counters send a message again when they get no answer, so equal messages count
once, in whatever batch they arrive. The messages counted so far are stored by
event date; a batch looks for its own only in the dates that it touches. Its new
messages are added to the totals of their own hours as increments, so a message
may be late by any time and no state is held in memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kerbside.sources import keyed, store
from kerbside.streaming.decode import decode_pedestrians
from kerbside.streaming.ingest import BATCH_COLUMN, write_batch_partitioned

MESSAGE = ["dev_id", "region", "datetime", "num_visitors"]
COUNTED = "dev_id string, region string, datetime timestamp, num_visitors bigint, event_date date"
TOTALS = "region string, hour timestamp, messages bigint, visitors bigint"


def counted_messages(messages: DataFrame) -> DataFrame:
    """Distinct messages with a region, a valid time and a count."""
    return (
        decode_pedestrians(messages)
        .where(F.col("region").isNotNull() & F.col("datetime").isNotNull() & (F.col("num_visitors") >= 0))
        .select(*MESSAGE, "event_date").distinct())


def hourly_totals(counted: DataFrame) -> DataFrame:
    hour = F.timestamp_seconds(F.floor(F.unix_seconds("datetime") / 3600) * 3600)
    return counted.groupBy("region", hour.alias("hour")).agg(
        F.count("*").alias("messages"), F.sum("num_visitors").alias("visitors"))


def add_totals(rows: DataFrame) -> DataFrame:
    """Merge rule of the totals: increments of an hour add up."""
    return rows.groupBy("region", "hour").agg(F.sum("messages").alias("messages"),
                                              F.sum("visitors").alias("visitors"))


def _not_counted(batch: DataFrame, path: str, batch_id: int) -> DataFrame:
    """Messages of a batch that no earlier batch holds; a repeated batch doesn't see itself."""
    spark = batch.sparkSession
    if not store.has_data(spark, path):
        return batch
    dates = [row[0] for row in batch.select("event_date").distinct().collect()]  # one for each day
    before = (
        spark.read.schema(f"{COUNTED}, {BATCH_COLUMN} bigint").parquet(path)
        .where((F.col(BATCH_COLUMN) < batch_id) & F.col("event_date").isin(dates)))
    return batch.join(before, [batch[name].eqNullSafe(before[name]) for name in MESSAGE], "left_anti")


def keep_hourly_footfall(messages: DataFrame, table: str, checkpoint: str,
                         processing_time: str | None = None, compact_every: int = 100) -> StreamingQuery:
    """Keep ``table`` current from a stream of raw messages, until it is drained by default."""

    def write(batch: DataFrame, batch_id: int) -> None:
        counted = counted_messages(batch).persist()
        fresh = _not_counted(counted, f"{table}/counted", batch_id).persist()
        try:
            keyed.keep(hourly_totals(fresh), f"{table}/totals", batch_id, add_totals, compact_every)
            write_batch_partitioned(fresh, f"{table}/counted", batch_id, ["event_date"])
        finally:
            fresh.unpersist()
            counted.unpersist()

    trigger = {"processingTime": processing_time} if processing_time else {"availableNow": True}
    return (messages.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
            .trigger(**trigger).start())


def read_hourly_footfall(spark: SparkSession, table: str) -> DataFrame:
    """The totals so far: one row for each region and UTC hour with messages."""
    totals = keyed.read_current(spark, f"{table}/totals", add_totals)
    return spark.createDataFrame([], TOTALS) if totals is None else totals
