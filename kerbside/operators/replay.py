"""The nightly fill snapshot job replayed over a span of nights in one pass.

A message is seen by the runs after its arrival, and counts until its event
time leaves the look-back: it competes in a range of runs, and only there.
So the history is read once, however many runs are replayed.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kerbside.operators.cleaning import LOOKBACK_HOURS, instant, merged_fill, valid_fill
from kerbside.operators.snapshots import utc_text

MICROS_PER_DAY = 86_400_000_000


def _day(time):
    """The number of the UTC day that holds an instant."""
    return F.floor(F.unix_micros(time) / MICROS_PER_DAY)


def nightly_winners(decoded: DataFrame, first: datetime | str, last: datetime | str,
                    hours: int = LOOKBACK_HOURS) -> DataFrame:
    """The reading that each midnight run from ``first`` to ``last`` takes for each bin.

    ``decoded`` has typed messages with ``timestamp``, their arrival. Messages
    of one bin that compete in the same runs are reduced to their best before
    they are spread over the runs, so what is spread does not grow with them.
    """
    look_back = F.make_dt_interval(F.lit(0), F.lit(hours))
    readings = (
        decoded.withColumn("fill_level", merged_fill())
        .where(F.col("dev_id").isNotNull() & F.col("latitude").isNotNull()
               & F.col("longitude").isNotNull() & F.col("time").isNotNull() & valid_fill("fill_level"))
        .select("dev_id", F.greatest(_day("timestamp") + 1, _day(instant(first))).alias("from"),
                F.least(_day(F.col("time") + look_back), _day(instant(last))).alias("to"),
                F.struct("time", "timestamp", "partition", "offset", "fill_level").alias("reading"))
        .where(F.col("from") <= F.col("to")))
    best = readings.groupBy("dev_id", "from", "to").agg(F.max("reading").alias("reading"))
    return (best.withColumn("day", F.explode(F.sequence("from", "to")))
            .groupBy("dev_id", "day").agg(F.max("reading").alias("reading"))
            .select(F.timestamp_micros(F.col("day") * MICROS_PER_DAY).alias("as_of"), "dev_id",
                    "reading.fill_level", utc_text("reading.time").alias("time")))


def snapshot_changes(winners: DataFrame, previous: DataFrame) -> DataFrame:
    """Entries that each run adds to or changes in the snapshot that the run before it left.

    The first run follows ``previous``. A window holds one row for each run of a bin.
    """
    runs = Window.partitionBy("dev_id").orderBy("as_of")
    entry = F.struct("fill_level", "time")
    old = previous.where(F.col("dev_id").isNotNull()).select("dev_id", entry.alias("stored"))
    return (
        winners.withColumn("entry", entry).join(old, "dev_id", "left")
        .withColumn("old", F.coalesce(F.lag("entry").over(runs), "stored"))
        .where(~F.col("entry").eqNullSafe(F.col("old")))
        .select("as_of", "dev_id", "fill_level", "time", F.col("old.fill_level").alias("old_fill_level"),
                F.col("old.time").alias("old_time")))


def snapshot_after(winners: DataFrame, previous: DataFrame) -> DataFrame:
    """The snapshot as the last run leaves it."""
    newest = winners.groupBy("dev_id").agg(F.max_by(F.struct("fill_level", "time"), "as_of").alias("e"))
    kept = previous.select("dev_id", "fill_level", "time").join(newest, "dev_id", "left_anti")
    return kept.unionByName(newest.select("dev_id", "e.fill_level", "e.time"))
