"""Current device status for the dashboard, and its registry-joined details.

Status is the newest reading per device: greatest parsed event time (invalid
times rank below every valid one), ties broken by the greatest arrival
number. Values are shown as sent - status is not validated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbside.functions.numbers import parse_count
from kerbside.functions.timeparse import parse_instant
from kerbside.operators.latest import latest_by

BIN_STATUS_COLUMNS = ["id", "lastEdit", "battery", "fillLevel", "temperature"]

# How the status row is chosen: by event time (then arrival), or by arrival
# alone, as a collector that overwrites status with each message would.
ORDERS = {"time": ["t", "seq"], "arrival": ["seq"]}

# Dashboard names of the weather measures, in display order.
WEATHER_STATUS_FIELDS = [
    ("battery", "battery"),
    ("precipitation", "precipitation"),
    ("airtemp", "airTemp"),
    ("windspeed", "windSpeed"),
    ("winddirection", "windDirection"),
    ("gustspeed", "gustSpeed"),
    ("vapourpressure", "vapourPressure"),
    ("atmosphericpressure", "atmosphericPressure"),
    ("relativehumidity", "relativeHumidity"),
]


def bin_status_list(bins: DataFrame, order: str = "time") -> DataFrame:
    """Newest reading of every bin: last edit, battery, raw fill, temperature."""
    rows = bins.where(F.col("dev_id").isNotNull()).withColumn("t", parse_instant("time"))
    latest = latest_by(rows, ["dev_id"], ORDERS[order],
                       ["t", "battery", "filllevel", "temperature"])
    return latest.select(
        F.col("dev_id").alias("id"), F.col("t").alias("lastEdit"), "battery",
        F.col("filllevel").alias("fillLevel"), "temperature",
    )


def bin_status_lookup(bins: DataFrame, dev_id: str) -> DataFrame:
    """Status of one bin; no rows for an unknown bin.

    The id filter is applied before the aggregation, so only that device's
    readings are grouped.
    """
    return bin_status_list(bins.where(F.col("dev_id") == F.lit(dev_id)))


def weather_status_list(weather: DataFrame, order: str = "time") -> DataFrame:
    """Newest reading of every station: last edit and the dashboard measures."""
    rows = weather.where(F.col("dev_id").isNotNull()).withColumn("t", parse_instant("time"))
    sources = [s for s, _ in WEATHER_STATUS_FIELDS]
    latest = latest_by(rows, ["dev_id"], ORDERS[order], ["t", *sources])
    return latest.select(
        F.col("dev_id").alias("id"), F.col("t").alias("lastEdit"),
        *[F.col(s).alias(n) for s, n in WEATHER_STATUS_FIELDS],
    )


def weather_status_lookup(weather: DataFrame, dev_id: str) -> DataFrame:
    return weather_status_list(weather.where(F.col("dev_id") == F.lit(dev_id)))


def pedestrian_status_list(events: DataFrame, order: str = "time") -> DataFrame:
    """Newest count per counter and region (region text kept whole)."""
    rows = (
        events.where(F.col("dev_id").isNotNull() & F.col("region").isNotNull())
        .withColumn("t", parse_instant("datetime"))
        .withColumn("n", parse_count("numVisitors"))
    )
    latest = latest_by(rows, ["dev_id", "region"], ORDERS[order], ["t", "n"])
    return latest.select(
        F.col("dev_id").alias("id"), "region", F.col("t").alias("lastEdit"),
        F.col("n").alias("numVisitors"),
    )


def pedestrian_status_lookup(events: DataFrame, dev_id: str, region: str) -> DataFrame:
    return pedestrian_status_list(
        events.where((F.col("dev_id") == F.lit(dev_id)) & (F.col("region") == F.lit(region)))
    )


def first_registration(registry: DataFrame) -> DataFrame:
    """Per device, its registry row with the smallest surrogate id."""
    return latest_by(
        registry.where(F.col("dev_id").isNotNull()), ["dev_id"],
        [-F.col("id")], [c for c in registry.columns if c != "dev_id"],
    )


def bin_details(bins: DataFrame, registry: DataFrame, dev_id: str | None = None) -> DataFrame:
    """Bin status joined to its first registry row; optional single-bin filter."""
    if dev_id is not None:
        bins = bins.where(F.col("dev_id") == F.lit(dev_id))
        registry = registry.where(F.col("dev_id") == F.lit(dev_id))
    reg = first_registration(registry).select(
        F.col("dev_id").alias("id"), "latitude", "longitude",
        F.col("sensor_name").alias("sensorName"))
    return bin_status_list(bins).join(reg, "id", "inner")


def weather_details(weather: DataFrame, registry: DataFrame,
                    dev_id: str | None = None) -> DataFrame:
    """Station status joined to its first registry row; optional single-station filter."""
    if dev_id is not None:
        weather = weather.where(F.col("dev_id") == F.lit(dev_id))
        registry = registry.where(F.col("dev_id") == F.lit(dev_id))
    reg = first_registration(registry).select(
        F.col("dev_id").alias("id"), "latitude", "longitude",
        F.col("sensor_name").alias("sensorName"))
    return weather_status_list(weather).join(reg, "id", "inner")
