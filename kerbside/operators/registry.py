"""Device registries: registering new devices and auditing the registry.

A device is registered once, from its first valid reading (smallest arrival
number); existing entries are never updated. New devices are found with an
anti join, so the registry is read once per run instead of once per reading.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbside.functions.location import parse_lat_lon
from kerbside.functions.timeparse import parse_instant
from kerbside.operators.cleaning import LOOKBACK_HOURS, identifies_device, lookback_threshold
from kerbside.operators.latest import latest_by
from kerbside.operators.routing import device_locations
from kerbside.operators.status import first_registration

# Registry column names of the weather measures a station registers with.
STATION_MEASURES = [
    ("airtemp", "air_temp"),
    ("battery", "battery"),
    ("precipitation", "precipitation"),
    ("windspeed", "wind_speed"),
    ("winddirection", "wind_direction"),
    ("gustspeed", "gust_speed"),
    ("vapourpressure", "vapour_pressure"),
    ("atmosphericpressure", "atmospheric_pressure"),
    ("relativehumidity", "relative_humidity"),
]


def _first_valid(df: DataFrame, values: list[str]) -> DataFrame:
    """Per device, the values of its valid row with the smallest ``seq``."""
    first = latest_by(df, ["dev_id"], [-F.col("seq")], ["seq", *values])
    return first.withColumnRenamed("seq", "first_seq")


def register_bins(bins: DataFrame, registry: DataFrame) -> DataFrame:
    """New bins: valid devices absent from the registry, from their first valid reading."""
    first = _first_valid(bins.where(identifies_device()), ["sensor_name", "lat_long"])
    known = registry.select("dev_id").where(F.col("dev_id").isNotNull())
    pos = parse_lat_lon("lat_long")
    return (
        first.join(known, "dev_id", "left_anti")
        .select("dev_id", "sensor_name", pos["latitude"].alias("latitude"),
                pos["longitude"].alias("longitude"), "first_seq")
    )


def register_stations(weather: DataFrame, registry: DataFrame) -> DataFrame:
    """New stations: valid, timed readings with an air temperature, first per device."""
    valid = (
        weather.withColumn("time", parse_instant("time"))
        .where(identifies_device() & F.col("time").isNotNull() & F.col("airtemp").isNotNull())
    )
    measures = [s for s, _ in STATION_MEASURES]
    first = _first_valid(valid, ["sensor_name", "lat_long", "time", *measures])
    known = registry.select("dev_id").where(F.col("dev_id").isNotNull())
    pos = parse_lat_lon("lat_long")
    return (
        first.join(known, "dev_id", "left_anti")
        .select("dev_id", "sensor_name", pos["latitude"].alias("latitude"),
                pos["longitude"].alias("longitude"), "time",
                *[F.col(s).alias(n) for s, n in STATION_MEASURES])
    )


def registry_lookup(registry: DataFrame, dev_id: str) -> DataFrame:
    """The registry row of one device with the smallest id; no rows if unknown."""
    return (
        registry.where(F.col("dev_id") == F.lit(dev_id))
        .orderBy("id").limit(1)
        .select("id", "dev_id", "sensor_name", "latitude", "longitude")
    )


def registry_conflicts(registry: DataFrame) -> DataFrame:
    """Devices registered more than once, with how many distinct positions they got."""
    return (
        registry.where(F.col("dev_id").isNotNull())
        .groupBy("dev_id")
        .agg(F.count(F.lit(1)).alias("registrations"), F.min("id").alias("first_id"),
             F.max("id").alias("last_id"),
             F.count_distinct(F.struct("latitude", "longitude")).alias("positions"))
        .where(F.col("registrations") >= 2)
    )


def registry_drift(bins: DataFrame, registry: DataFrame, as_of: datetime | str,
                   hours: int = LOOKBACK_HOURS) -> DataFrame:
    """Registered bins whose recent position differs from the registered one."""
    reg = (
        first_registration(registry)
        .where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
        .select("dev_id", F.col("latitude").alias("reg_latitude"),
                F.col("longitude").alias("reg_longitude"))
    )
    now = device_locations(bins, as_of, hours).select("dev_id", "latitude", "longitude")
    dlat = F.col("latitude") - F.col("reg_latitude")
    dlon = F.col("longitude") - F.col("reg_longitude")
    return (
        reg.join(now, "dev_id", "inner")
        .where((F.col("latitude") != F.col("reg_latitude"))
               | (F.col("longitude") != F.col("reg_longitude")))
        .select("dev_id", "reg_latitude", "reg_longitude", "latitude", "longitude",
                F.sqrt(dlat * dlat + dlon * dlon).alias("distance"))
    )


def stale_devices(bins: DataFrame, registry: DataFrame, as_of: datetime | str,
                  hours: int = LOOKBACK_HOURS) -> DataFrame:
    """Registered bins with no valid reading since ``as_of - hours``, and when last seen."""
    last_seen = (
        bins.select("dev_id", parse_instant("time").alias("time"))
        .where(F.col("dev_id").isNotNull() & F.col("time").isNotNull())
        .groupBy("dev_id").agg(F.max("time").alias("last_seen"))
    )
    registered = registry.select("dev_id").where(F.col("dev_id").isNotNull()).distinct()
    return (
        registered.join(last_seen, "dev_id", "left")
        .where(F.col("last_seen").isNull()
               | (F.col("last_seen") < lookback_threshold(as_of, hours)))
        .select("dev_id", "last_seen")
    )
