"""Pedestrian footfall: the region-by-local-hour profile and counts drawn from it.

The profile (mean visitors per region and local hour of day) is built from
the history export; expected and imputed counts pair a grid of ticks with
the profile on the local hour. The profile has at most 24 rows per region,
so joining it to a grid is cheap; the adaptive planner broadcasts it once
its measured size is known to be small.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.functions.numbers import parse_count
from kerbside.functions.poisson import hashed_uniform, poisson_draw
from kerbside.functions.timeparse import local_hour, parse_instant, utc_date
from kerbside.operators.cleaning import instant

HOURS = list(range(24))


def local_to_instant(local_wall_clock: str, zone: str):
    """The instant at which ``zone``'s wall clock shows ``local_wall_clock``."""
    return F.to_utc_timestamp(instant(local_wall_clock), zone)


def clean_pedestrians(history: DataFrame, cutoff_local: str, zone: str) -> DataFrame:
    """Usable history rows: valid time, count >= 0, at or before the local cutoff."""
    rows = history.select(parse_instant("datetime").alias("datetime"), "region", "numvisitors")
    return (
        rows.where(F.col("datetime").isNotNull() & (F.col("numvisitors") >= 0)
                   & (F.col("datetime") <= local_to_instant(cutoff_local, zone)))
        .select("datetime", local_hour("datetime", zone).alias("local_hour"), "region",
                "numvisitors")
    )


def footfall_profile(clean: DataFrame) -> DataFrame:
    """Mean visitors per region and local hour (partial aggregation absorbs busy regions)."""
    return (
        clean.groupBy("region", "local_hour")
        .agg(F.avg("numvisitors").cast("double").alias("mean_visitors"))
    )


def footfall_pivot(profile: DataFrame) -> DataFrame:
    """The profile as one row per region with columns ``h0`` .. ``h23``."""
    wide = profile.groupBy("region").pivot("local_hour", HOURS).agg(F.first("mean_visitors"))
    return wide.select("region", *[F.col(str(h)).cast("double").alias(f"h{h}") for h in HOURS])


def footfall_quantiles(clean: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of hourly visitors per region and hour.

    ``percentile_approx`` keeps a mergeable sketch per group, so it runs as a
    partial aggregate; rank error is at most 1/accuracy of the group's rows.
    """
    q = F.percentile_approx("numvisitors", [0.5, 0.9], accuracy)
    return (
        clean.groupBy("region", "local_hour").agg(q.alias("_q"))
        .select("region", "local_hour", F.col("_q")[0].cast("double").alias("p50"),
                F.col("_q")[1].cast("double").alias("p90"))
    )


def _epoch_seconds(text: str) -> int:
    value = datetime.fromisoformat(text.replace("Z", ""))
    if value.tzinfo is None:
        value = value.replace(tzinfo=timezone.utc)
    return int(value.timestamp())


def tick_grid(spark: SparkSession, start_utc: str, end_utc: str, step_seconds: int,
              include_end: bool) -> DataFrame:
    """Instants from ``start_utc`` every ``step_seconds``, as column ``datetime``.

    Built with ``spark.range``, so the grid is generated in parallel. Steps
    are taken on the UTC clock; local hours are derived afterwards, so a
    daylight-saving change repeats or skips a local hour, never a tick.
    """
    start, end = _epoch_seconds(start_utc), _epoch_seconds(end_utc)
    count = (end - start) // step_seconds + (1 if include_end else 0)
    if not include_end and (end - start) % step_seconds:
        count += 1
    return spark.range(0, max(count, 0)).select(
        F.timestamp_seconds(F.lit(start) + F.col("id") * step_seconds).alias("datetime"))


def expected_footfall(ticks: DataFrame, profile: DataFrame, zone: str) -> DataFrame:
    """Each tick paired with each region whose profile mean at its local hour is > 0."""
    grid = ticks.select("datetime", local_hour("datetime", zone).alias("local_hour"))
    means = profile.where(F.col("mean_visitors") > 0)
    return grid.join(means, "local_hour", "inner").select(
        "datetime", "region", "local_hour", "mean_visitors")


def fill_footfall_hourly(expected: DataFrame, seed: int) -> DataFrame:
    """One Poisson count per expected row, drawn at the profile mean."""
    u = hashed_uniform(seed, F.unix_micros("datetime"), F.col("region"))
    return expected.withColumn("num_visitors", poisson_draw("mean_visitors", u))


def fill_footfall_5min(expected: DataFrame, seed: int) -> DataFrame:
    """Five-minute counts: a Poisson draw at the hourly mean, / 12, rounded half to even."""
    u = hashed_uniform(seed, F.unix_micros("datetime"), F.col("region"))
    draw = poisson_draw("mean_visitors", u)
    return expected.withColumn(
        "num_visitors", F.bround(draw.cast("double") / 12.0, 0).cast("bigint"))


def import_footfall_history(history: DataFrame) -> DataFrame:
    """Typed history rows with their UTC date; invalid times stay with null."""
    t = parse_instant("datetime")
    return history.select(
        F.col("datetime").alias("datetime_text"), t.alias("datetime"), "region",
        "numvisitors", utc_date(t).alias("event_date"))


def scan_pedestrians(events: DataFrame) -> DataFrame:
    """Counter messages with typed time and count; region kept whole."""
    return events.select(
        "seq", "dev_id", "region", F.col("datetime").alias("datetime_text"),
        parse_instant("datetime").alias("datetime"),
        parse_count("numVisitors").alias("num_visitors"))


def footfall_anomalies(events: DataFrame, clean_history: DataFrame, zone: str,
                       low: float = 0.1, high: float = 0.9, accuracy: int = 10_000,
                       spread: float = 3.0) -> DataFrame:
    """Five-minute counter messages far outside what the history's hours suggest.

    The history holds hourly counts, a message five minutes. The band per
    region and local hour is therefore a twelfth of the hourly [low, high]
    quantiles, widened by ``spread`` standard deviations of a Poisson count
    of that size. The bands (a few hundred rows at most) are joined to the
    messages on (region, local hour); messages without a valid time or
    count (a negative one stands for a missing one), or without a band, are
    not judged.
    """
    q = F.percentile_approx("numvisitors", [low, high], accuracy)
    least, most = F.col("_q")[0] / 12.0, F.col("_q")[1] / 12.0
    bands = (
        clean_history.groupBy("region", "local_hour").agg(q.alias("_q"))
        .select("region", "local_hour",
                F.greatest(F.lit(0.0), least - spread * F.sqrt(least)).alias("band_low"),
                (most + spread * F.sqrt(most)).alias("band_high"))
    )
    counted = (
        scan_pedestrians(events)
        .where(F.col("datetime").isNotNull() & (F.col("num_visitors") >= 0))
        .withColumn("local_hour", local_hour("datetime", zone))
    )
    direction = (F.when(F.col("num_visitors") > F.col("band_high"), F.lit("high"))
                 .when(F.col("num_visitors") < F.col("band_low"), F.lit("low")))
    return (
        counted.join(bands, ["region", "local_hour"], "inner")
        .select("seq", "dev_id", "region", "datetime", "local_hour", "num_visitors",
                "band_low", "band_high", direction.alias("direction"))
        .where(F.col("direction").isNotNull())
    )
