"""Service reports and repairs of the bin history."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbside.functions.location import parse_lat_lon
from kerbside.functions.numbers import parse_measure
from kerbside.functions.timeparse import parse_instant
from kerbside.operators.cleaning import is_typed
from kerbside.operators.emptyings import fill_history
from kerbside.operators.scan import running_aggregate

FULL_LEVEL = 80.0


def bin_full_hours(bins: DataFrame, zone: str, full: float = FULL_LEVEL) -> DataFrame:
    """Per bin and local month, the hours with a known fill and those at ``full`` or above.

    A reading holds until the bin's next one. Such a span is cut where months
    begin on the wall clock of ``zone``; each part counts in its own month.
    """
    rows = fill_history(bins).select(
        "*", F.date_trunc("month", "time").alias("bucket"), F.struct("time", "fill_level").alias("reading"))
    spans = running_aggregate(rows, ["dev_id"], "bucket", ["time"], [("before", "max", "reading")],
                              inclusive=False).where("before is not null")
    first, last = (F.trunc(F.from_utc_timestamp(time, zone), "month") for time in ("before.time", "time"))
    parts = spans.withColumn("month", F.explode(F.sequence(first, last, F.expr("interval 1 month"))))
    start, end = (F.to_utc_timestamp(F.add_months("month", k).cast("timestamp"), zone) for k in (0, 1))
    micros = F.unix_micros(F.least("time", end)) - F.unix_micros(F.greatest("before.time", start))
    return (
        parts.select("dev_id", "month", micros.alias("micros"),
                     (F.col("before.fill_level") >= full).alias("full")).where("micros > 0")
        .groupBy("dev_id", "month")
        .agg((F.sum("micros") / 3.6e9).alias("hours_known"),
             (F.sum(F.when(F.col("full"), F.col("micros")).otherwise(0)) / 3.6e9).alias("hours_full")))


def missing_readings(bins: DataFrame, backfill: DataFrame) -> DataFrame:
    """Readings of the portal export that the history lacks, each once.

    A reading is there already when the same bin has one at the same instant,
    however its time is spelled and whatever else it holds.
    """
    def measure(name: str):
        value = parse_measure(name)
        return F.when(F.abs(value) < float("inf"), value).alias(name)

    position = parse_lat_lon("lat_long")
    exported = (
        backfill.where(F.col("dev_id") != "")
        .select("dev_id", parse_instant("time").alias("time"), measure("battery"), measure("fill_level"),
                measure("filllevel"), position["latitude"].alias("latitude"),
                position["longitude"].alias("longitude"),
                F.when(F.col("sensor_name") != "", F.col("sensor_name")).alias("sensor_name"),
                measure("temperature"))
        .where(F.col("time").isNotNull()).distinct())
    time = F.col("time") if is_typed(bins) else parse_instant("time")
    return exported.join(bins.select("dev_id", time.alias("time")), ["dev_id", "time"], "left_anti")
