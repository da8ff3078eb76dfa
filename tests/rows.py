"""Builders of small bin, weather and message tables for unit tests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kerbside.sources.tables import (
    BIN_READINGS, BIN_REGISTRY, FEED_MESSAGES, FOOTFALL_EVENTS, FOOTFALL_HISTORY,
    WEATHER_READINGS,
)

BIN_FIELDS = ["seq", "dev_id", "time", "temperature", "distance", "filllevel", "battery",
              "lat_long", "sensor_name", "fill_level"]
WEATHER_FIELDS = ["seq", "dev_id", "time", "airtemp", "atmosphericpressure", "battery",
                  "command", "gustspeed", "lat_long", "precipitation", "relativehumidity",
                  "rtc", "sensor_name", "solar", "solarpanel", "strikes", "vapourpressure",
                  "winddirection", "windspeed"]


def bins(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """Bin readings from dicts; missing fields are null."""
    data = [tuple(r.get(f) for f in BIN_FIELDS) for r in rows]
    return spark.createDataFrame(data, BIN_READINGS)


def weather(spark: SparkSession, rows: list[dict]) -> DataFrame:
    data = [tuple(r.get(f) for f in WEATHER_FIELDS) for r in rows]
    return spark.createDataFrame(data, WEATHER_READINGS)


def registry(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, BIN_REGISTRY)


def footfall_history(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, FOOTFALL_HISTORY)


def footfall_events(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, FOOTFALL_EVENTS)


def messages(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, FEED_MESSAGES)
