"""Fill and weather snapshots: the batch job's last-observed values.

The fill snapshot holds the last valid fill level of every bin seen in the
look-back window; the weather snapshot the newest cleaned weather reading.
A new fill snapshot is merged into the previous one so that bins absent
from this run keep their old entry.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbside.operators.cleaning import (
    LOOKBACK_HOURS, clean_bins, clean_weather, lookback_threshold, valid_fill,
)

# Text form of snapshot times: UTC wall clock, whole seconds.
SNAPSHOT_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"


def utc_text(ts: Column | str) -> Column:
    """Format an instant as UTC ``yyyy-MM-dd HH:mm:ss`` whatever the session zone."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    wall = F.to_utc_timestamp(ts, F.current_timezone())
    return F.date_format(wall, SNAPSHOT_TIME_FORMAT)


def latest_fill_per_bin(bins: DataFrame, as_of: datetime | str,
                        hours: int = LOOKBACK_HOURS, tie: str = "seq") -> DataFrame:
    """Last valid fill level and its time for every bin seen since ``as_of - hours``.

    Readings must be clean (valid time and position) with a fill within
    0..100. The fill is that of the newest reading, ties by greatest arrival
    number or another column ``tie``; ``time`` is the newest time. A null ``dev_id`` forms its own group.
    """
    recent = (
        clean_bins(bins)
        .where(valid_fill("fill_level") & (F.col("time") >= lookback_threshold(as_of, hours)))
    )
    return (
        recent.groupBy("dev_id")
        .agg(F.max_by("fill_level", F.struct("time", tie)).alias("fill_level"),
             F.max("time").alias("time"))
    )


def merge_fill_snapshot(previous: DataFrame, new_rows: DataFrame) -> DataFrame:
    """Upsert: bins in ``new_rows`` take the new fill and time; others keep theirs.

    ``new_rows`` carries a timestamp ``time``; the snapshot stores it as text.
    """
    fresh = new_rows.where(F.col("dev_id").isNotNull()).select(
        "dev_id", "fill_level", utc_text("time").alias("time"))
    kept = previous.select("dev_id", "fill_level", "time").join(
        fresh.select("dev_id"), "dev_id", "left_anti")
    return kept.unionByName(fresh)


def latest_weather(weather: DataFrame, as_of: datetime | str,
                   hours: int = LOOKBACK_HOURS) -> DataFrame:
    """The newest cleaned weather reading since ``as_of - hours``; no row if none.

    ``orderBy().limit(1)`` plans as a top-k (``TakeOrderedAndProject``): each
    partition keeps its best row and only those reach the final task.
    """
    recent = clean_weather(weather).where(F.col("time") >= lookback_threshold(as_of, hours))
    return (
        recent.orderBy(F.col("time").desc()).limit(1)
        .select(utc_text("time").alias("time"), "precipitation", "strikes", "windspeed",
                "airtemp")
    )
