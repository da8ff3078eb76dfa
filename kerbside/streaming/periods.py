"""Every bin's past statuses, kept from the live messages.

The table holds, for each bin and day, at which times its status changed. A
batch works out anew the days of the bins that it touches, from the messages
stored for them, so a late message may split, shorten or join periods of its day.
What spans days is put together when the table is read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kerbside.operators.latest import latest_by
from kerbside.operators.scan import running_aggregate
from kerbside.sources import keyed
from kerbside.streaming.decode import decode_bins
from kerbside.streaming.ingest import BATCH_COLUMN, write_batch_partitioned
from kerbside.streaming.status import newest_batch_wins

KEYS = ["dev_id", "event_date"]
VALUES = ["battery", "filllevel", "temperature"]
MESSAGE = ["time", "timestamp", "partition", "offset", *VALUES]
PERIODS = ("id string, valid_from timestamp, valid_to timestamp, battery double, fillLevel double, "
           "temperature double")


def day_changes(messages: DataFrame) -> DataFrame:
    """Per bin and day, the first message of each run of equal statuses, in order."""
    status = F.struct(*VALUES)
    by_time = Window.partitionBy(*KEYS).orderBy("time")
    return (
        latest_by(messages, [*KEYS, "time"], ["timestamp", "partition", "offset"], VALUES)
        .withColumn("same", F.lag(status).over(by_time).eqNullSafe(status)).where("not same")
        .groupBy(*KEYS).agg(F.sort_array(F.collect_list(F.struct("time", *VALUES))).alias("changes")))


def keep_status_periods(messages: DataFrame, table: str, checkpoint: str,
                        processing_time: str | None = None, compact_every: int = 100) -> StreamingQuery:
    """Keep ``table`` current from a stream of raw messages, until it is drained by default."""

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = decode_bins(batch).where(F.col("dev_id").isNotNull() & F.col("time").isNotNull()).select(
            *KEYS, *MESSAGE)
        write_batch_partitioned(rows, f"{table}/messages", batch_id, ["event_date"])
        touched = rows.select(*KEYS).distinct().persist()
        try:
            dates = [row[0] for row in touched.select("event_date").distinct().collect()]  # one for each day
            if dates:
                stored = batch.sparkSession.read.parquet(f"{table}/messages").where(
                    (F.col(BATCH_COLUMN) <= batch_id) & F.col("event_date").isin(dates))
                keyed.keep(day_changes(stored.join(touched, KEYS, "left_semi")), f"{table}/changes",
                           batch_id, newest_batch_wins(KEYS), compact_every)
        finally:
            touched.unpersist()

    trigger = {"processingTime": processing_time} if processing_time else {"availableNow": True}
    return (messages.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
            .trigger(**trigger).start())


def read_status_periods(spark: SparkSession, table: str) -> DataFrame:
    """One row for each period in which a bin's status stayed the same; the last one is open."""
    days = keyed.read_current(spark, f"{table}/changes", newest_batch_wins(KEYS))
    if days is None:
        return spark.createDataFrame([], PERIODS)
    changes = days.select("dev_id", F.explode("changes").alias("change")).select(
        "dev_id", "change", "change.*", F.date_trunc("month", "change.time").alias("month"))
    changes = running_aggregate(changes, ["dev_id"], "month", ["time"], [("before", "max", "change")],
                                inclusive=False)
    same = F.struct(*VALUES).eqNullSafe(F.struct(*[f"before.{name}" for name in VALUES]))
    starts = changes.where(F.col("before").isNull() | ~same).select(
        F.col("dev_id").alias("id"), F.col("time").alias("valid_from"), "battery",
        F.col("filllevel").alias("fillLevel"), "temperature", (-F.unix_seconds("month")).alias("back"))
    # Seen from the end, a period lasts until the earliest start so far.
    return running_aggregate(starts, ["id"], "back", [F.col("valid_from").desc()],
                             [("valid_to", "min", "valid_from")], inclusive=False
                             ).select("id", "valid_from", "valid_to", "battery", "fillLevel", "temperature")
