"""Cleaning stages of the snapshot job: typed times, positions and fills.

Each function maps a DataFrame of raw readings to a DataFrame; none triggers
an action. They are meant to be chained with ``DataFrame.transform``.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbside.functions.location import parse_lat_lon
from kerbside.functions.numbers import parse_measure
from kerbside.functions.timeparse import parse_instant, unwrap_date

# Look-back of the snapshot and routing jobs.
LOOKBACK_HOURS = 300

WEATHER_MEASURES = [
    "airtemp", "atmosphericpressure", "command", "gustspeed", "precipitation",
    "relativehumidity", "rtc", "solar", "solarpanel", "strikes", "vapourpressure",
    "winddirection", "windspeed",
]


def instant(value: datetime | str) -> Column:
    """A UTC instant literal from a ``datetime`` (naive = UTC) or ISO-like text.

    The wall clock is read as UTC whatever the session time zone is, so
    thresholds and cursors mean the same instant on every cluster.
    """
    if not isinstance(value, datetime):
        value = datetime.fromisoformat(str(value).replace("Z", ""))
    if value.tzinfo is not None:
        value = value.astimezone(timezone.utc).replace(tzinfo=None)
    text = value.strftime("%Y-%m-%d %H:%M:%S.%f") + "+00:00"
    return F.to_timestamp(F.lit(text), "yyyy-MM-dd HH:mm:ss.SSSSSSXXX")


def lookback_threshold(as_of: datetime | str, hours: int = LOOKBACK_HOURS) -> Column:
    """``as_of`` minus ``hours`` hours, as a timestamp literal."""
    return instant(as_of) - F.make_dt_interval(F.lit(0), F.lit(hours))


def parse_time(bins: DataFrame) -> DataFrame:
    """Rows with a valid event time, as ``seq, dev_id, time_text, time``."""
    return (
        bins.select("seq", "dev_id", F.col("time").alias("time_text"),
                    parse_instant("time").alias("time"))
        .where(F.col("time").isNotNull())
    )


def unwrap_dates(bins: DataFrame) -> DataFrame:
    """Every row with its time text and the ``$date``-unwrapped value."""
    return bins.select("seq", F.col("time").alias("time_text"),
                       unwrap_date("time").alias("unwrapped"))


def parse_location(bins: DataFrame) -> DataFrame:
    """Rows with a usable position, as ``seq, dev_id, latitude, longitude``."""
    pos = parse_lat_lon("lat_long")
    return (
        bins.select("seq", "dev_id", pos.alias("_pos"))
        .where(F.col("_pos").isNotNull())
        .select("seq", "dev_id", "_pos.latitude", "_pos.longitude")
    )


def merged_fill() -> Column:
    """``filllevel`` when present, else ``fill_level``."""
    return F.coalesce(F.col("filllevel"), F.col("fill_level"))


def valid_fill(c: Column | str = "fill_level") -> Column:
    """A fill is a valid percentage: not null and within 0..100 inclusive."""
    c = F.col(c) if isinstance(c, str) else c
    return c.between(0, 100)


def merge_fill_level(bins: DataFrame) -> DataFrame:
    """Merged fill per reading; the range check follows the merge."""
    return (
        bins.select("seq", "dev_id", merged_fill().alias("fill_level"),
                    F.col("temperature").alias("bin_temperature"))
        .where(valid_fill("fill_level"))
    )


def recent_readings(bins: DataFrame, as_of: datetime | str,
                    hours: int = LOOKBACK_HOURS) -> DataFrame:
    """Readings with a valid time at or after ``as_of - hours``; no upper bound."""
    return parse_time(bins).where(F.col("time") >= lookback_threshold(as_of, hours))


TYPED_BIN_COLUMNS = ["seq", "dev_id", "time", "latitude", "longitude", "filllevel",
                     "fill_level", "temperature", "battery", "distance", "sensor_name"]


def is_typed(bins: DataFrame) -> bool:
    """True for a typed history (parsed ``time`` and position columns)."""
    types = dict(bins.dtypes)
    return types.get("time") == "timestamp" and "latitude" in types and "longitude" in types


def typed_bins(bins: DataFrame) -> DataFrame:
    """Bin readings with time and position parsed once; typed input passes through.

    Jobs that run often read a typed history written by ingest or compaction
    (partitioned by event date, so a look-back prunes whole partitions);
    raw readings are parsed here on the fly.
    """
    if is_typed(bins):
        return bins
    pos = parse_lat_lon("lat_long")
    return bins.select(
        "seq", "dev_id", parse_instant("time").alias("time"),
        pos["latitude"].alias("latitude"), pos["longitude"].alias("longitude"),
        "filllevel", "fill_level", "temperature", "battery", "distance", "sensor_name",
    )


def clean_bins(bins: DataFrame) -> DataFrame:
    """Valid time, usable position, merged fill and renamed temperature.

    No fill range check happens here; the snapshot applies it afterwards.
    """
    return (
        typed_bins(bins)
        .where(F.col("time").isNotNull() & F.col("latitude").isNotNull()
               & F.col("longitude").isNotNull())
        .select("seq", "dev_id", "time", "latitude", "longitude",
                merged_fill().alias("fill_level"), F.col("temperature").alias("bin_temperature"),
                "battery", "sensor_name")
    )


def first_per_time(df: DataFrame, columns: list[str]) -> DataFrame:
    """One row per distinct ``time``: the one with the smallest ``seq``.

    Rows sharing a ``seq`` are replays of one message, so the choice is exact.
    ``min_by`` aggregates partially before the shuffle, so a popular time
    costs one row per map task, not one row per reading.
    """
    payload = F.struct(*[F.col(c) for c in columns])
    return (
        df.groupBy("time")
        .agg(F.min("seq").alias("seq"), F.min_by(payload, F.col("seq")).alias("_row"))
        .select("time", "seq", *[F.col(f"_row.{c}").alias(c) for c in columns])
    )


def dedupe_weather(weather: DataFrame) -> DataFrame:
    """One weather row per timestamp across all stations, earliest arrival."""
    timed = weather.withColumn("time", parse_instant("time")).where(F.col("time").isNotNull())
    return first_per_time(timed, ["dev_id"])


def clean_weather(weather: DataFrame) -> DataFrame:
    """Valid time and position, then one reading per timestamp (smallest seq)."""
    timed = (
        weather.withColumn("time", parse_instant("time"))
        .where(F.col("time").isNotNull() & parse_lat_lon("lat_long").isNotNull())
    )
    return first_per_time(timed, WEATHER_MEASURES)


def valid_devices(bins: DataFrame) -> DataFrame:
    """Readings naming their device: ``dev_id`` and ``sensor_name`` not null or ''."""
    return bins.select("seq", "dev_id", "sensor_name").where(identifies_device())


def identifies_device() -> Column:
    return (
        F.col("dev_id").isNotNull() & (F.col("dev_id") != "")
        & F.col("sensor_name").isNotNull() & (F.col("sensor_name") != "")
    )


def typed_backfill(backfill: DataFrame) -> DataFrame:
    """Portal CSV rows (all text) with typed time, measures and position."""
    pos = parse_lat_lon("lat_long")
    return backfill.select(
        "dev_id", "sensor_name", parse_instant("time").alias("time"),
        parse_measure("filllevel").alias("filllevel"),
        parse_measure("fill_level").alias("fill_level"),
        parse_measure("temperature").alias("temperature"),
        parse_measure("battery").alias("battery"),
        pos["latitude"].alias("latitude"), pos["longitude"].alias("longitude"),
    )


def union_history(live: DataFrame, backfill: DataFrame) -> DataFrame:
    """Live readings and the CSV backfill as one typed history, tagged by source."""
    pos = parse_lat_lon("lat_long")
    live_typed = live.select(
        F.lit("live").alias("source"), "seq", "dev_id", parse_instant("time").alias("time"),
        "filllevel", "fill_level", "temperature", "battery",
        pos["latitude"].alias("latitude"), pos["longitude"].alias("longitude"), "sensor_name",
    )
    back_typed = typed_backfill(backfill).select(
        F.lit("backfill").alias("source"), F.lit(None).cast("bigint").alias("seq"),
        "dev_id", "time", "filllevel", "fill_level", "temperature", "battery",
        "latitude", "longitude", "sensor_name",
    )
    return live_typed.unionByName(back_typed)


def dedupe_history(bins: DataFrame, tasks: int) -> DataFrame:
    """One row per arrival number: replays of a message collapse to one row.

    A replay repeats its row exactly, so de-duplicating whole rows is the
    same as keeping one row per ``seq``, and runs as a hash aggregate. Few
    rows are replays, so rows are dealt to ``tasks`` tasks by ``seq`` first:
    a reader of a large file would otherwise hold nearly all of its rows.
    """
    return bins.repartition(tasks, "seq").distinct()


def scan_bins(bins: DataFrame) -> DataFrame:
    """The batch job's fixed eight-column view of bin history."""
    return bins.select("battery", "dev_id", "fill_level", "filllevel", "lat_long",
                       "sensor_name", "temperature", "time")


def scan_weather(weather: DataFrame) -> DataFrame:
    """The batch job's fixed eighteen-column view of weather history."""
    cols = sorted(c for c in weather.columns if c != "seq")
    return weather.select(*cols)
