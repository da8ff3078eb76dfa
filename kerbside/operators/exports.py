"""Raw history exports for the dashboard's download buttons."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BIN_EXPORT_COLUMNS = ["seq", "dev_id", "time", "temperature", "distance", "filllevel",
                      "battery", "lat_long", "sensor_name"]


def _one_device(df: DataFrame, dev_id: str | None) -> DataFrame:
    return df if dev_id is None else df.where(F.col("dev_id") == F.lit(dev_id))


def export_bins(bins: DataFrame, dev_id: str | None = None) -> DataFrame:
    """Raw bin history, all bins or one, without the secondary ``fill_level`` sensor."""
    return _one_device(bins, dev_id).select(*BIN_EXPORT_COLUMNS)


def export_weather(weather: DataFrame, dev_id: str | None = None) -> DataFrame:
    """Raw weather history, all stations or one, every column."""
    return _one_device(weather, dev_id)
