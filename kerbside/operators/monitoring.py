"""Feed health and audit queries: counts, late arrivals, faults, newest rows."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbside.functions.location import parse_lat_lon
from kerbside.functions.numbers import parse_count
from kerbside.functions.timeparse import parse_instant, utc_date
from kerbside.operators.cleaning import instant
from kerbside.operators.scan import running_aggregate

# Sensor fault codes sent in place of a measurement.
FAULT_DISTANCE = 65535
FAULT_FILLLEVEL = 255
FAULT_FILL_LEVEL = -8877

# Width of the arrival-number ranges the late-arrival scan works in.
SEQ_BUCKET = 1 << 20


def sensor_count(bins: DataFrame) -> DataFrame:
    """Distinct device ids in history; a missing id counts as one value."""
    return (
        bins.select("dev_id").distinct()
        .agg(F.count(F.lit(1)).alias("sensors"))
    )


def stage_counts(bins: DataFrame) -> DataFrame:
    """Rows after loading, after time parsing and after location parsing, in one pass."""
    timed = parse_instant("time").isNotNull()
    located = timed & parse_lat_lon("lat_long").isNotNull()
    return bins.agg(
        F.count(F.lit(1)).alias("loaded"),
        F.count_if(timed).alias("timed"),
        F.count_if(located).alias("located"),
    )


def late_arrivals(bins: DataFrame, seq_bucket: int = SEQ_BUCKET) -> DataFrame:
    """Readings that arrived after a newer reading of the same bin.

    For each reading, the newest time among the bin's earlier arrivals is a
    running maximum in arrival order, computed in arrival-number buckets so
    that a bin sending a large share of all readings is not one task. A
    replay repeats its row, time included, so it makes no reading late; only
    replays of late readings need to be dropped, and those are few.
    """
    rows = (bins.select("seq", "dev_id", parse_instant("time").alias("time"))
            .where(F.col("dev_id").isNotNull() & F.col("time").isNotNull())
            .withColumn("_bucket", F.floor(F.col("seq") / seq_bucket)))
    scanned = running_aggregate(rows, ["dev_id"], "_bucket", ["seq"],
                                [("newer_time", "max", "time")], inclusive=False)
    late = scanned.where(F.col("newer_time") > F.col("time"))
    micros = F.unix_micros("newer_time") - F.unix_micros("time")
    return late.select("seq", "dev_id", "time", "newer_time",
                       F.floor(micros / 1_000_000).cast("bigint").alias("lateness_seconds")).distinct()


def is_fault() -> Column:
    return (
        (F.col("distance") == FAULT_DISTANCE)
        | (F.col("filllevel") == FAULT_FILLLEVEL)
        | (F.col("fill_level") == FAULT_FILL_LEVEL)
    )


def sensor_fault_report(bins: DataFrame) -> DataFrame:
    """Per bin with faults: readings, fault readings and the last fault's time."""
    rows = (
        bins.where(F.col("dev_id").isNotNull())
        .select("seq", "dev_id", F.coalesce(is_fault(), F.lit(False)).alias("fault"),
                parse_instant("time").alias("time"))
        .distinct()
    )
    return (
        rows.groupBy("dev_id")
        .agg(F.count(F.lit(1)).alias("readings"),
             F.count_if("fault").alias("fault_readings"),
             F.max(F.when(F.col("fault"), F.col("time"))).alias("last_fault_time"))
        .where(F.col("fault_readings") > 0)
    )


def approx_device_count(bins: DataFrame, weather: DataFrame, events: DataFrame,
                        rsd: float = 0.01) -> DataFrame:
    """Estimated distinct reporting devices per feed and UTC day (HyperLogLog++)."""
    def feed(df: DataFrame, name: str, time_col: str) -> DataFrame:
        return (
            df.select(F.lit(name).alias("feed"), "dev_id",
                      parse_instant(time_col).alias("t"))
            .where(F.col("dev_id").isNotNull() & F.col("t").isNotNull())
            .select("feed", utc_date("t").alias("day"), "dev_id")
        )
    rows = (feed(bins, "bins", "time")
            .unionByName(feed(weather, "weather", "time"))
            .unionByName(feed(events, "pedestrians", "datetime")))
    return (
        rows.groupBy("feed", "day")
        .agg(F.approx_count_distinct("dev_id", rsd).cast("double").alias("approx_devices"))
    )


def latest_rows_with_ties(bins: DataFrame) -> DataFrame:
    """Every reading at each bin's newest time, ties kept, one row per arrival.

    Spark applies the limit to rank 1 before the shuffle too, so a busy bin
    sends each task's newest readings only.
    """
    rows = (
        bins.select("dev_id", "seq", parse_instant("time").alias("time"))
        .where(F.col("dev_id").isNotNull() & F.col("time").isNotNull())
    )
    newest_first = Window.partitionBy("dev_id").orderBy(F.col("time").desc())
    return (
        rows.withColumn("place", F.rank().over(newest_first)).where(F.col("place") == 1)
        .select("dev_id", "seq", "time").distinct()
    )


def newest_readings(bins: DataFrame, cursor: datetime | str, n: int = 100) -> DataFrame:
    """The newest ``n`` distinct readings after ``cursor``, newest first, ranked."""
    rows = (
        bins.select("seq", "dev_id", parse_instant("time").alias("time"))
        .where(F.col("time") > instant(cursor))
        .distinct()
    )
    order = [F.col("time").desc(), F.col("seq").desc()]
    top = rows.orderBy(*order).limit(n)
    w = Window.orderBy(*order)
    return top.select(F.row_number().over(w).cast("bigint").alias("rank"), "seq", "dev_id",
                      "time")


def newest_footfall(events: DataFrame, n: int = 4) -> DataFrame:
    """The newest ``n`` counter messages: time descending, region, then seq."""
    rows = (
        events.select("seq", "dev_id", "region", parse_instant("datetime").alias("datetime"),
                      parse_count("numVisitors").alias("num_visitors"))
        .where(F.col("datetime").isNotNull())
    )
    order = [F.col("datetime").desc(), F.col("region").asc(), F.col("seq").asc()]
    top = rows.orderBy(*order).limit(n)
    w = Window.orderBy(*order)
    return top.select(F.row_number().over(w).cast("bigint").alias("rank"), "seq", "dev_id",
                      "region", "datetime", "num_visitors")
