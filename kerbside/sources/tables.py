"""Reading the sensor tables.

Every table is a Parquet dataset named ``<root>/<name>.parquet``. Readers
apply an explicit schema, so a drifting writer cannot silently change column
types, and Spark prunes the columns a query does not use at the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Column types of each feed table as stored.
BIN_READINGS = (
    "seq bigint, dev_id string, time string, temperature double, distance bigint, "
    "filllevel double, battery double, lat_long string, sensor_name string, fill_level double"
)
WEATHER_READINGS = (
    "seq bigint, dev_id string, time string, airtemp double, atmosphericpressure double, "
    "battery double, command double, gustspeed double, lat_long string, precipitation double, "
    "relativehumidity double, rtc double, sensor_name string, solar double, solarpanel double, "
    "strikes double, vapourpressure double, winddirection double, windspeed double"
)
FOOTFALL_HISTORY = "region string, datetime string, numvisitors bigint"
FOOTFALL_EVENTS = "seq bigint, dev_id string, datetime string, region string, numVisitors string"
BIN_REGISTRY = "id bigint, dev_id string, sensor_name string, latitude double, longitude double"
STATION_REGISTRY = (
    "id bigint, dev_id string, sensor_name string, latitude double, longitude double, "
    "time timestamp, air_temp double, battery double, precipitation double, wind_speed double, "
    "wind_direction double, gust_speed double, vapour_pressure double, "
    "atmospheric_pressure double, relative_humidity double"
)
FILL_SNAPSHOT = "dev_id string, fill_level double, time string"
BIN_BACKFILL = (
    "time string, dev_id string, battery string, fill_level string, filllevel string, "
    "lat_long string, sensor_name string, temperature string"
)
FEED_MESSAGES = "topic string, partition int, offset bigint, timestamp timestamp, value string"

SCHEMAS = {
    "bin_readings": BIN_READINGS,
    "weather_readings": WEATHER_READINGS,
    "footfall_history": FOOTFALL_HISTORY,
    "footfall_events": FOOTFALL_EVENTS,
    "bin_registry": BIN_REGISTRY,
    "station_registry": STATION_REGISTRY,
    "fill_snapshot": FILL_SNAPSHOT,
    "bin_backfill": BIN_BACKFILL,
    "feed_messages": FEED_MESSAGES,
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` under ``root`` with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(root, name))


def bin_readings(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "bin_readings")


def weather_readings(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "weather_readings")
