"""File and broker connectors: portal CSV exports, JSON history exports, Kafka.

Readers take explicit schemas (no inference on large inputs) and return
DataFrames shaped like the sensor tables, so the operators work on them
unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.sources.tables import BIN_BACKFILL, FOOTFALL_HISTORY

# The portal's export separator.
PORTAL_SEPARATOR = ";"
# Standard CSV: quotes inside a field are doubled, and outer spaces belong to the value.
STANDARD_CSV = {"header": True, "escape": '"', "ignoreLeadingWhiteSpace": False,
                "ignoreTrailingWhiteSpace": False}


def read_portal_csv(spark: SparkSession, path: str, schema: str = BIN_BACKFILL,
                    multi_line: bool = False) -> DataFrame:
    """A ``;``-separated portal export with a header, every field read as text.

    The portal writes a missing value as an empty field, so empty fields
    are read as empty strings, never null; typing happens in cleaning.
    ``multi_line`` admits line breaks inside quoted fields; each file is
    then read by one task.
    """
    df = (spark.read.schema(schema).options(**STANDARD_CSV)
          .option("sep", PORTAL_SEPARATOR).option("mode", "PERMISSIVE")
          .option("multiLine", multi_line).csv(path))
    return df.na.fill("")


def write_portal_csv(df: DataFrame, path: str) -> None:
    """Write rows in the portal's ``;``-separated form with a header."""
    (df.write.mode("errorifexists").options(**STANDARD_CSV).option("sep", PORTAL_SEPARATOR)
       .csv(path))


def read_json_history(spark: SparkSession, path: str, schema: str = FOOTFALL_HISTORY,
                      multi_line: bool = False) -> DataFrame:
    """A JSON history export: JSON Lines by default, or one JSON array per file.

    JSON Lines splits across tasks; a single multi-line document is read by
    one task per file, so large exports should use JSON Lines.
    """
    return spark.read.schema(schema).option("multiLine", multi_line).json(path)


def read_kafka_messages(spark: SparkSession, servers: str, topics: list[str],
                        starting_offsets: str = "earliest",
                        max_offsets_per_trigger: int | None = None) -> DataFrame:
    """Stream topic messages from Kafka in the message-log shape.

    Needs the Spark Kafka connector on the classpath. Messages keyed by
    device keep one device in one partition, so offsets order its messages.
    """
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", servers)
              .option("subscribe", ",".join(topics))
              .option("startingOffsets", starting_offsets))
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", max_offsets_per_trigger)
    return reader.load().select(
        "topic", F.col("partition").cast("int"), F.col("offset").cast("bigint"),
        F.col("timestamp").cast("timestamp"), F.col("value").cast("string"))


def publish_to_kafka(messages: DataFrame, servers: str, topic: str,
                     key_column: str | None = "dev_id") -> None:
    """Publish a ``value`` column of JSON text to a topic (batch write).

    With ``key_column`` the device id is the message key, so a device's
    messages land in one partition in order.
    """
    cols = [F.col("value")]
    if key_column and key_column in messages.columns:
        cols.append(F.col(key_column).alias("key"))
    (messages.select(*cols).write.format("kafka")
             .option("kafka.bootstrap.servers", servers).option("topic", topic).save())
