"""The three feeds merged: each bin reading with the weather and the footfall around it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbside.operators.cleaning import clean_bins, clean_weather, valid_fill
from kerbside.operators.footfall import scan_pedestrians
from kerbside.operators.scan import running_aggregate

WEATHER_VALUES = ["precipitation", "strikes", "windspeed", "airtemp"]


def _whole(time: str, seconds: int) -> Column:
    """How many whole periods of ``seconds`` lie before a time."""
    return F.floor(F.unix_seconds(time) / seconds)


def _hourly_visitors(events: DataFrame) -> DataFrame:
    counted = scan_pedestrians(events).where(F.col("datetime").isNotNull() & (F.col("num_visitors") >= 0))
    return counted.groupBy(_whole("datetime", 3600).alias("hour")).agg(
        F.sum("num_visitors").alias("visitors"))


def merge_feeds(bins: DataFrame, weather: DataFrame, events: DataFrame) -> DataFrame:
    """Each valid reading with the newest weather at or before it and the visitors of its hour.

    Readings meet both by the minute: a minute's row holds the weather of that
    minute, the last weather before it and the visitors of its hour. So a busy
    bin is spread over its minutes and a busy hour over sixty keys, and what
    runs over all time is one row for each minute, in day-long pieces.

    The weather may be of any age; its missing values stay null. Without any
    earlier weather its columns are null, as is ``visitors`` without a count.
    """
    readings = (
        clean_bins(bins)
        .where(F.col("dev_id").isNotNull() & valid_fill("fill_level"))
        .select("seq", "dev_id", "time", "fill_level", "bin_temperature").distinct()
        .withColumn("minute", _whole("time", 60)))
    observation = F.struct(F.col("time").alias("weather_time"), *WEATHER_VALUES)
    observed = clean_weather(weather).groupBy(_whole("time", 60).alias("minute")).agg(
        F.collect_list(observation).alias("observations"), F.max(observation).alias("last"))
    wanted = readings.select("minute").distinct()
    minutes = (
        observed.join(wanted, "minute", "full")
        .withColumn("day", F.floor(F.col("minute") / 1440)))
    minutes = running_aggregate(minutes, [], "day", ["minute"], [("before", "max", "last")],
                                inclusive=False)
    minutes = (
        minutes.withColumn("hour", F.floor(F.col("minute") / 60))
        .join(_hourly_visitors(events), "hour", "left")
        .select("minute", "observations", "before", "visitors"))
    newest = F.array_max(F.filter("observations", lambda o: o["weather_time"] <= F.col("time")))
    return (
        readings.join(minutes, "minute", "left")
        .withColumn("weather", F.coalesce(newest, "before"))
        .select("seq", "dev_id", "time", "fill_level", "bin_temperature", "weather.weather_time",
                *[f"weather.{name}" for name in WEATHER_VALUES], "visitors"))
