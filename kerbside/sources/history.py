"""The typed bin history: parsed once, partitioned by event date.

Raw readings carry their time and position as text, so every query over
them parses every row and no filter reaches the scan. Compaction writes the
history once in typed form, partitioned by the UTC event date and sorted by
device within each partition. A look-back job then names the partitions it
needs (``event_date >= ...`` is a partition filter, read from the folder
names) and its time filter is pushed into the Parquet reader, so a 300-hour
look-back reads about two weeks of data whatever the history's length.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.functions.timeparse import utc_date
from kerbside.operators.cleaning import TYPED_BIN_COLUMNS, typed_bins

TYPED_BIN_SCHEMA = (
    "seq bigint, dev_id string, time timestamp, latitude double, longitude double, "
    "filllevel double, fill_level double, temperature double, battery double, "
    "distance bigint, sensor_name string, event_date date"
)


def write_typed_history(bins: DataFrame, path: str) -> None:
    """Write readings (raw or typed) as the typed, date-partitioned history.

    Rows are clustered by event date (one shuffle, through a rebalance hint
    so adaptive execution splits a day that is much larger than the others
    instead of writing it from one task) and sorted by device inside each
    file, so Parquet min/max statistics let single-device lookups skip most
    row groups.
    """
    typed = typed_bins(bins).select(*TYPED_BIN_COLUMNS).withColumn("event_date",
                                                                   utc_date("time"))
    (typed.hint("rebalance", "event_date")
          .sortWithinPartitions("dev_id", "time")
          .write.mode("errorifexists").partitionBy("event_date").parquet(path))


def read_typed_history(spark: SparkSession, path: str,
                       since: datetime | str | None = None) -> DataFrame:
    """The typed history, limited to event dates from ``since``'s date on.

    Rows without a valid time sit in the null partition and are only read
    when ``since`` is None.
    """
    df = spark.read.schema(TYPED_BIN_SCHEMA).parquet(path)
    if since is None:
        return df
    if not isinstance(since, datetime):
        since = datetime.fromisoformat(str(since).replace("Z", ""))
    if since.tzinfo is not None:
        since = since.astimezone(timezone.utc).replace(tzinfo=None)
    return df.where(F.col("event_date") >= F.lit(since.date()))


def lookback_start(as_of: datetime | str, hours: int) -> datetime:
    """``as_of - hours`` as a naive UTC datetime, for choosing partitions."""
    if not isinstance(as_of, datetime):
        as_of = datetime.fromisoformat(str(as_of).replace("Z", ""))
    return as_of - timedelta(hours=hours)
