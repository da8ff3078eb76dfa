"""Publishing each reading exactly once, however late it reaches the history.

A cursor by time misses readings that arrive late. Here the cursor is the set
of arrival numbers sent so far, stored as ranges: few, as numbers mostly
follow each other. Each pull sends what the ranges don't cover.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kerbside.functions.timeparse import parse_instant
from kerbside.sources import store

BLOCK = 1 << 10  # arrival numbers that are compared with their ranges in one window
RANGES = "block bigint, first bigint, last bigint"
SENT = "seq bigint, time timestamp, value string"


def in_blocks(ranges: DataFrame) -> DataFrame:
    """Ranges from ``first`` to ``last``, cut at the borders of blocks."""
    start = F.col("block") * BLOCK
    return ranges.select("first", "last", F.explode(F.sequence(
        F.floor(F.col("first") / BLOCK), F.floor(F.col("last") / BLOCK))).alias("block")).select(
        "block", F.greatest("first", start).alias("first"), F.least("last", start + BLOCK - 1).alias("last"))


def number_ranges(rows: DataFrame) -> DataFrame:
    """Ranges of consecutive ``seq``, cut at the borders of blocks."""
    place = F.dense_rank().over(Window.partitionBy("block").orderBy("seq"))
    return (rows.select("seq", F.floor(F.col("seq") / BLOCK).alias("block"))
            .withColumn("run", F.col("seq") - place)
            .groupBy("block", "run").agg(F.min("seq").alias("first"), F.max("seq").alias("last"))
            .select("block", "first", "last"))


def outside_filled_blocks(rows: DataFrame, ranges: DataFrame) -> DataFrame:
    """Rows but those of blocks that a range fills, the bulk of a history sent before.

    They stay where they are if the list of these blocks is small enough to go to each task.
    """
    filled = in_blocks(ranges).where(F.col("last") - F.col("first") == BLOCK - 1).select("block")
    return rows.withColumn("block", F.floor(F.col("seq") / BLOCK)).join(
        filled, "block", "left_anti").select(rows.columns)


def outside_ranges(rows: DataFrame, ranges: DataFrame) -> DataFrame:
    """Rows whose ``seq`` lies in none of the ranges, one for each ``seq``."""
    columns = rows.columns
    line = rows.withColumns({"block": F.floor(F.col("seq") / BLOCK), "first": F.col("seq")}).unionByName(
        in_blocks(ranges), allowMissingColumns=True)
    # Ranges do not overlap, so one that covers a number is the last to start before it.
    # It has no ``seq`` itself and so stands before a row of the same number.
    order = Window.partitionBy("block").orderBy("first", "seq")
    covered = F.max("last").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    before = F.max("seq").over(order.rowsBetween(Window.unboundedPreceding, -1))
    return line.withColumns({"covered": covered, "before": before}).where(
        F.col("seq").isNotNull() & (F.col("seq") > F.coalesce(F.greatest("covered", "before"), F.col("seq") - 1))
    ).select(columns)


def publish_unsent(readings: DataFrame, outbox: str) -> int:
    """Send the readings that no earlier pull sent, as JSON messages; returns the pull's number.

    Rows of equal ``seq`` are copies and sent once; a null measure is written as
    null. The messages are complete before their numbers count as sent. A pull
    that broke off in between has its number taken again and its messages
    replaced, so none is there twice.
    """
    spark = readings.sparkSession
    pull = len(store.complete_versions(spark, f"{outbox}/sent")) + 1
    sent = store.read_all(spark, f"{outbox}/sent", spark.createDataFrame([], RANGES).schema)
    value = F.to_json(F.struct(*readings.columns), {"ignoreNullFields": "false"})
    rows = readings if pull == 1 else outside_filled_blocks(readings, sent)
    # Messages are made last, as readings are smaller while they move between tasks.
    rows = outside_ranges(rows, sent).select("seq", parse_instant("time").alias("time"), value.alias("value"))
    path = store.write_version(rows, f"{outbox}/messages", pull, compression="zstd")
    store.write_version(number_ranges(spark.read.schema(SENT).parquet(path)), f"{outbox}/sent", pull)
    return pull


def published(spark: SparkSession, outbox: str) -> DataFrame:
    """All messages sent so far with the number of their pull."""
    pulls = store.complete_versions(spark, f"{outbox}/sent")
    found = spark.createDataFrame([], f"seq bigint, pull bigint, {SENT.split(', ', 1)[1]}")
    for pull in pulls:
        messages = spark.read.schema(SENT).parquet(f"{outbox}/messages/version={pull}")
        found = found.unionByName(messages.withColumn("pull", F.lit(pull).cast("bigint")))
    return found
