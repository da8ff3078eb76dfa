"""Live latest-per-key tables kept by stateful streaming aggregation.

The state store holds one aggregate row per device (not per reading), so
state grows with the fleet, needs no watermark and accepts any lateness.
Each trigger emits the keys it changed (update mode); ``foreachBatch``
records them as that batch's delta of a keyed table, so a retried batch
rewrites only its own delta and a restart resumes from the checkpoint.
Because the aggregates are max/min by an explicit order, the final table
does not depend on how the stream was split into batches.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kerbside.operators.cleaning import identifies_device, merged_fill, valid_fill
from kerbside.operators.latest import latest_by
from kerbside.sources import keyed
from kerbside.streaming.decode import decode_bins, decode_pedestrians, decode_weather
from kerbside.streaming.ingest import STATUS_ORDER, BINS_TOPIC, WEATHER_TOPIC, PEDESTRIAN_TOPIC

BIN_STATUS = [("time", "lastEdit"), ("battery", "battery"), ("filllevel", "fillLevel"),
              ("temperature", "temperature")]
WEATHER_STATUS = [("time", "lastEdit"), ("battery", "battery"),
                  ("precipitation", "precipitation"), ("airtemp", "airTemp"),
                  ("windspeed", "windSpeed"), ("winddirection", "windDirection"),
                  ("gustspeed", "gustSpeed"), ("vapourpressure", "vapourPressure"),
                  ("atmosphericpressure", "atmosphericPressure"),
                  ("relativehumidity", "relativeHumidity")]
PEDESTRIAN_STATUS = [("datetime", "lastEdit"), ("num_visitors", "numVisitors")]


def _latest(decoded: DataFrame, keys: Sequence[str], order: Sequence[Column | str],
            fields: Sequence[tuple[str, str]]) -> DataFrame:
    payload = F.struct(*[F.col(s).alias(n) for s, n in fields])
    order_struct = F.struct(*[F.col(c) if isinstance(c, str) else c for c in order])
    return (
        decoded.groupBy(*keys)
        .agg(F.max_by(payload, order_struct).alias("_v"))
        .select(*keys, *[F.col(f"_v.{n}").alias(n) for _, n in fields])
    )


def bin_status(messages: DataFrame) -> DataFrame:
    """Live bin status: newest message per bin, values as sent."""
    d = decode_bins(messages).where(F.col("dev_id").isNotNull())
    return _latest(d, ["dev_id"], STATUS_ORDER[BINS_TOPIC], BIN_STATUS) \
        .withColumnRenamed("dev_id", "id")


def weather_status(messages: DataFrame) -> DataFrame:
    d = decode_weather(messages).where(F.col("dev_id").isNotNull())
    return _latest(d, ["dev_id"], STATUS_ORDER[WEATHER_TOPIC], WEATHER_STATUS) \
        .withColumnRenamed("dev_id", "id")


def pedestrian_status(messages: DataFrame) -> DataFrame:
    d = decode_pedestrians(messages).where(
        F.col("dev_id").isNotNull() & F.col("region").isNotNull())
    return _latest(d, ["dev_id", "region"], STATUS_ORDER[PEDESTRIAN_TOPIC],
                   PEDESTRIAN_STATUS).withColumnRenamed("dev_id", "id")


def latest_fill(messages: DataFrame) -> DataFrame:
    """Live flagship: last valid fill per located bin, newest message wins."""
    d = (
        decode_bins(messages)
        .withColumn("fill_level", merged_fill())
        .where(F.col("dev_id").isNotNull() & F.col("time").isNotNull()
               & F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
               & valid_fill("fill_level"))
    )
    order = F.struct(*[F.col(c) for c in STATUS_ORDER[BINS_TOPIC]])
    return d.groupBy("dev_id").agg(
        F.max_by("fill_level", order).alias("fill_level"), F.max("time").alias("time"))


def registry_additions(messages: DataFrame) -> DataFrame:
    """Per valid bin, its first message by (partition, offset): the registration."""
    d = decode_bins(messages).where(identifies_device())
    payload = F.struct("partition", "offset", "sensor_name", "latitude", "longitude")
    return (
        d.groupBy("dev_id")
        .agg(F.min_by(payload, F.struct("partition", "offset")).alias("_v"))
        .select("dev_id", "_v.partition", "_v.offset", "_v.sensor_name", "_v.latitude",
                "_v.longitude")
    )


def newest_batch_wins(keys: Sequence[str]):
    """Merge rule of update-mode output: each key's row from the newest batch.

    In update mode a batch emits the whole current aggregate of every key
    it changed, so the newest emitted row of a key is its current row.
    """
    keys = list(keys)

    def merge(rows: DataFrame) -> DataFrame:
        values = [c for c in rows.columns if c not in keys]
        return latest_by(rows, keys, [keyed.BATCH_COLUMN], values)
    return merge


def keep_table(aggregate: DataFrame, keys: Sequence[str], table: str, checkpoint: str,
               available_now: bool = True, processing_time: str | None = None,
               compact_every: int = 100) -> StreamingQuery:
    """Run a streaming aggregate in update mode, keeping ``table`` current.

    Each batch writes only the keys it changed (``kerbside.sources.keyed``).
    """
    merge = newest_batch_wins(keys)

    def write(changed: DataFrame, batch_id: int) -> None:
        keyed.keep(changed, table, batch_id, merge, compact_every)

    writer = (aggregate.writeStream.outputMode("update")
              .foreachBatch(write)
              .option("checkpointLocation", checkpoint))
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    elif available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_kept_table(spark: SparkSession, table: str, keys: Sequence[str],
                    schema: str) -> DataFrame:
    """Current rows of a kept table, or an empty frame with ``schema``."""
    df = keyed.read_current(spark, table, newest_batch_wins(keys))
    if df is None:
        return spark.createDataFrame([], schema)
    return df.drop(keyed.BATCH_COLUMN)


def registry_with_additions(registry: DataFrame, additions: DataFrame) -> DataFrame:
    """The bin registry as the stream keeps it: base rows plus new devices."""
    base = registry.select("id", "dev_id", "sensor_name", "latitude", "longitude",
                           F.lit(True).alias("registered"))
    known = registry.select("dev_id").where(F.col("dev_id").isNotNull())
    new = additions.join(known, "dev_id", "left_anti").select(
        F.lit(None).cast("bigint").alias("id"), "dev_id", "sensor_name", "latitude",
        "longitude", F.lit(False).alias("registered"))
    return base.unionByName(new)
