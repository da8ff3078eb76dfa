"""Arrival bursts: the collector's write batches, reconstructed from the message log.

Per topic, messages in arrival order (timestamp, partition, offset) form a
burst until more than ``gap`` of silence passes or the burst holds ``cap``
messages. Between silences the cap cuts a run of messages into consecutive
chunks of ``cap``, so every boundary follows from three running aggregates:

1. the previous arrival time (a silence starts a new run) and each message's
   position in the topic;
2. the position at which the current run started;
3. the running count of burst starts, which is the burst number.

Each running aggregate is computed per (topic, time bucket) with a small
per-bucket prefix (see ``kerbside.operators.scan``), so a topic is spread
over many tasks instead of one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kerbside.operators.scan import running_aggregate
from kerbside.sources import store

ORDER = ["timestamp", "partition", "offset"]


def arrival_bursts(messages: DataFrame, gap_seconds: float = 5.0, cap: int = 100,
                   bucket_seconds: int = 60) -> DataFrame:
    rows = messages.select("topic", "timestamp", "partition", "offset").withColumn(
        "_bucket", F.floor(F.unix_micros("timestamp") / (bucket_seconds * 1_000_000)))
    keys = ["topic"]
    # Exclusive pass: the previous arrival time and the number of earlier messages.
    step1 = running_aggregate(
        rows, keys, "_bucket", ORDER,
        [("_prev_us", "max", F.unix_micros("timestamp")), ("_before", "sum", F.lit(1))],
        inclusive=False).withColumn("_pos", F.col("_before") + 1)
    gap_us = int(gap_seconds * 1_000_000)
    run_start = F.col("_prev_us").isNull() | (
        F.unix_micros("timestamp") - F.col("_prev_us") > gap_us)
    step2 = running_aggregate(
        step1.withColumn("_run_pos", F.when(run_start, F.col("_pos"))),
        keys, "_bucket", ORDER, [("_run_start", "max", F.col("_run_pos"))], inclusive=True)
    starts = ((F.col("_pos") - F.col("_run_start")) % cap == 0).cast("long")
    step3 = running_aggregate(step2.withColumn("_starts", starts), keys, "_bucket", ORDER,
                              [("burst_no", "sum", F.col("_starts"))], inclusive=True)
    return (
        step3.groupBy("topic", "burst_no")
        .agg(F.min("timestamp").alias("first_arrival"),
             F.max("timestamp").alias("last_arrival"),
             F.count(F.lit(1)).alias("messages"))
        .select("topic", F.col("burst_no").cast("bigint").alias("burst_no"),
                "first_arrival", "last_arrival", "messages")
    )


BURST_TABLE_SCHEMA = (
    "topic string, burst_no bigint, first_arrival timestamp, last_arrival timestamp, "
    "messages bigint, first_partition int, first_offset bigint"
)


def _bursts_with_first_key(messages: DataFrame, gap_seconds: float, cap: int,
                           bucket_seconds: int) -> DataFrame:
    """Bursts plus the (partition, offset) of each burst's first message."""
    bursts = arrival_bursts(messages, gap_seconds, cap, bucket_seconds)
    firsts = (
        messages.groupBy("topic", "timestamp")
        .agg(F.min(F.struct("partition", "offset")).alias("k"))
    )
    return bursts.join(
        firsts.select("topic", F.col("timestamp").alias("first_arrival"),
                      F.col("k.partition").alias("first_partition"),
                      F.col("k.offset").alias("first_offset")),
        ["topic", "first_arrival"], "left")


def burst_batch_writer(out_dir: str, gap_seconds: float = 5.0, cap: int = 100,
                       bucket_seconds: int = 60):
    """``foreachBatch`` function keeping the burst table of a message stream.

    Each batch is appended to a message log (one partition per batch id, so a
    retry replaces its own files). A new message can only change bursts
    from the one holding the message just before it, so per topic the job
    finds the last stored burst starting at or before the batch's earliest
    message and recomputes bursts from that burst's first message on, over
    the log. The result is written as version ``batch_id`` of the burst
    table; it equals the batch query over all messages, whatever the split.
    """
    log_dir, table = f"{out_dir}/log", f"{out_dir}/bursts"
    key = F.struct("timestamp", "partition", "offset")

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = batch.select("topic", "partition", "offset", "timestamp")
        (rows.withColumn("ingest_batch", F.lit(batch_id))
             .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy("ingest_batch").parquet(log_dir))
        versions = [v for v in store.complete_versions(spark, table) if v < batch_id]
        log = spark.read.parquet(log_dir).where(F.col("ingest_batch") <= batch_id) \
            .drop("ingest_batch")
        if not versions:
            result = _bursts_with_first_key(log, gap_seconds, cap, bucket_seconds)
        else:
            old = spark.read.schema(BURST_TABLE_SCHEMA).parquet(
                f"{table}/version={versions[-1]}")
            earliest = rows.groupBy("topic").agg(F.min(key).alias("k"))
            old_key = F.struct(F.col("first_arrival").alias("timestamp"),
                               F.col("first_partition").alias("partition"),
                               F.col("first_offset").alias("offset"))
            # per topic, the last burst starting at or before the earliest new message
            anchor = (
                old.join(earliest, "topic").where(old_key <= F.col("k"))
                .groupBy("topic").agg(F.max_by(F.struct(old_key.alias("start"), "burst_no"),
                                               "burst_no").alias("a"))
                .select("topic", F.col("a.start").alias("start"),
                        F.col("a.burst_no").alias("from_no"))
            )
            touched = earliest.select("topic", F.lit(True).alias("touched")) \
                .join(anchor, "topic", "left")
            redo_log = log.join(touched, "topic").where(
                F.col("start").isNull() | (key >= F.col("start")))
            redone = _bursts_with_first_key(redo_log.drop("start", "from_no", "touched"),
                                            gap_seconds, cap, bucket_seconds)
            redone = redone.join(touched, "topic").select(
                "topic", (F.col("burst_no") + F.coalesce(F.col("from_no"), F.lit(1)) - 1)
                .alias("burst_no"), "first_arrival", "last_arrival", "messages",
                "first_partition", "first_offset")
            kept = old.join(touched, "topic", "left").where(
                F.col("touched").isNull() | (F.col("burst_no") < F.col("from_no"))
            ).select(*redone.columns)
            result = kept.unionByName(redone)
        store.write_version(result.select(*[c.split()[0] for c in
                                            BURST_TABLE_SCHEMA.split(", ")]), table, batch_id)

    return write


def keep_arrival_bursts(messages: DataFrame, out_dir: str, checkpoint: str,
                        available_now: bool = True) -> StreamingQuery:
    """Keep the arrival-burst table of a message stream (see ``burst_batch_writer``)."""
    writer = (messages.writeStream.foreachBatch(burst_batch_writer(out_dir))
              .option("checkpointLocation", checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
