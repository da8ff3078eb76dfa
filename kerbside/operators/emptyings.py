"""Emptyings of bins, read from their fill history, to judge the collection rounds."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kerbside.functions.timeparse import parse_instant
from kerbside.operators.cleaning import is_typed, merged_fill, valid_fill
from kerbside.operators.scan import running_aggregate

# A fall of this many points from one reading to the next is an emptying.
EMPTYING_DROP = 30.0


def fill_history(bins: DataFrame) -> DataFrame:
    """One valid fill per bin and time, that of the latest arrival: ``dev_id, time, fill_level``."""
    time = F.col("time") if is_typed(bins) else parse_instant("time")
    return (
        bins.select("seq", "dev_id", time.alias("time"), merged_fill().alias("fill_level"))
        .where(F.col("dev_id").isNotNull() & F.col("time").isNotNull() & valid_fill("fill_level"))
        .groupBy("dev_id", "time").agg(F.max_by("fill_level", "seq").alias("fill_level"))
    )


def bin_emptyings(bins: DataFrame, drop: float = EMPTYING_DROP) -> DataFrame:
    """Every emptying: how full the bin was, and the hours since the one before (null for the first).

    The reading before each reading is the newest earlier one, a running
    maximum in buckets of a month, so a busy bin's history is not one task.
    Only the emptyings themselves meet per bin.
    """
    history = fill_history(bins).select(
        "*", F.date_trunc("month", "time").alias("month"),
        F.struct("time", "fill_level").alias("reading"))
    fallen = (
        running_aggregate(history, ["dev_id"], "month", ["time"],
                          [("before", "max", "reading")], inclusive=False)
        .where(F.col("before.fill_level") - F.col("fill_level") >= drop)
    )
    last = F.lag("time").over(Window.partitionBy("dev_id").orderBy("time"))
    hours = (F.unix_micros("time") - F.unix_micros(last)) / 3.6e9
    return fallen.select(
        "dev_id", F.col("time").alias("emptied_by"), F.col("before.time").alias("last_full"),
        F.col("before.fill_level").alias("fill_before"), F.col("fill_level").alias("fill_after"),
        hours.alias("hours_since_last"))
