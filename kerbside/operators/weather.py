"""Weather summaries for the dashboard's charts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbside.functions.timeparse import parse_instant


def utc_hour(ts: Column) -> Column:
    """The instant truncated to its UTC hour, whatever the session time zone."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(ts) / 3600) * 3600)


def weather_hourly_summary(weather: DataFrame) -> DataFrame:
    """Per station and UTC hour: readings, air temperature range and mean, wind, rain.

    Replayed messages are counted once (a replay repeats its row exactly).
    Hourly groups are small and many, so this is one partial aggregation.
    """
    rows = (
        weather.where(F.col("dev_id").isNotNull())
        .select("seq", "dev_id", parse_instant("time").alias("t"), "airtemp", "windspeed",
                "gustspeed", "precipitation")
        .where(F.col("t").isNotNull())
        .distinct()
    )
    return (
        rows.groupBy("dev_id", utc_hour(F.col("t")).alias("hour"))
        .agg(F.count(F.lit(1)).alias("readings"),
             F.min("airtemp").alias("airtemp_min"), F.avg("airtemp").alias("airtemp_mean"),
             F.max("airtemp").alias("airtemp_max"), F.avg("windspeed").alias("windspeed_mean"),
             F.max("gustspeed").alias("gustspeed_max"),
             F.max("precipitation").alias("precipitation_max"))
    )
