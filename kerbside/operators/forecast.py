"""Fill-level forecast per bin.

A bin fills roughly linearly between collections and drops sharply when it
is emptied. The forecast keeps the last clean, valid reading of each bin and
hour in the look-back window, starts at the last sharp drop (or at the first
reading when there is none), fits fill = a + b * hours by least squares from
there, and extrapolates from the newest reading to ``horizon_hours`` after
the run clock, clipped to 0..100.

The hourly rows come from a partial aggregate, so a busy bin is spread over
tasks; what then meets per bin is one row per hour of the window.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbside.operators.cleaning import (
    LOOKBACK_HOURS, clean_bins, instant, lookback_threshold, typed_bins, valid_fill,
)
from kerbside.operators.routing import device_locations, zone_of, zone_route
from kerbside.session import materialize

# A fall of this many points between two hours is an emptying; the two fill
# sensors of a bin differ by a few points only.
EMPTYING_DROP = 20.0


def _hours(later: Column, earlier: Column) -> Column:
    return (F.unix_micros(later) - F.unix_micros(earlier)) / 3.6e9


def hours_until(level: float, as_of: datetime | str) -> Column:
    """Hours from the run clock until a forecast bin reaches ``level``; 0 when it has by then."""
    since_last = (F.lit(level) - F.col("last_fill")) / F.col("fill_rate_per_hour")
    left = since_last - _hours(instant(as_of), F.col("last_time"))
    return F.when(F.col("fill_rate_per_hour") > 0, F.greatest(F.lit(0.0), left))


def predict_fill_level(bins: DataFrame, as_of: datetime | str, horizon_hours: float = 24.0,
                       hours: int = LOOKBACK_HOURS,
                       emptying_drop: float = EMPTYING_DROP) -> DataFrame:
    """Per-bin fill forecast (see the module notes)."""
    hourly = (
        clean_bins(bins)
        .where(F.col("dev_id").isNotNull() & valid_fill("fill_level")
               & (F.col("time") >= lookback_threshold(as_of, hours))
               & (F.col("time") <= instant(as_of)))
        .groupBy("dev_id", F.floor(F.unix_seconds("time") / 3600).alias("hour"))
        .agg(F.max_by(F.struct("time", "fill_level"), F.struct("time", "seq")).alias("r"))
        .select("dev_id", "r.time", "r.fill_level")
    )
    bin_rows = Window.partitionBy("dev_id")
    drop = F.lag("fill_level").over(bin_rows.orderBy("time")) - F.col("fill_level")
    cycle = (
        hourly.withColumn("emptied", F.when(drop >= emptying_drop, F.col("time")))
        .withColumn("cycle_start", F.coalesce(F.max("emptied").over(bin_rows),
                                              F.min("time").over(bin_rows)))
        .where(F.col("time") >= F.col("cycle_start"))
        .withColumn("x", _hours(F.col("time"), F.col("cycle_start")))
        .withColumn("y", F.col("fill_level"))
    )
    sums = cycle.groupBy("dev_id").agg(
        F.max("time").alias("last_time"), F.max_by("fill_level", "time").alias("last_fill"),
        F.count(F.lit(1)).alias("n"), F.sum("x").alias("sx"), F.sum("y").alias("sy"),
        F.sum(F.col("x") * F.col("x")).alias("sxx"), F.sum(F.col("x") * F.col("y")).alias("sxy"),
    )
    denom = F.col("n") * F.col("sxx") - F.col("sx") * F.col("sx")
    slope = F.when((F.col("n") >= 2) & (denom > 1e-12),
                   (F.col("n") * F.col("sxy") - F.col("sx") * F.col("sy")) / denom) \
        .otherwise(F.lit(0.0))
    ahead = _hours(instant(as_of), F.col("last_time")) + horizon_hours
    predicted = F.least(F.lit(100.0), F.greatest(
        F.lit(0.0), F.col("last_fill") + F.col("fill_rate_per_hour") * ahead))
    return (
        sums.select("dev_id", "last_time", "last_fill", F.col("n").alias("readings_used"),
                    slope.alias("fill_rate_per_hour"))
        .select("*", F.lit(float(horizon_hours)).alias("horizon_hours"),
                predicted.alias("predicted_fill"),
                hours_until(100.0, as_of).alias("hours_to_full"))
    )


def bins_due_for_collection(bins: DataFrame, as_of: datetime | str, threshold: float = 80.0,
                            horizon_hours: float = 24.0, hours: int = LOOKBACK_HOURS,
                            cells_per_degree: int = 256) -> DataFrame:
    """Bins to empty within the horizon, with their zone and position.

    A bin is due when its last valid fill is at or above ``threshold``
    ('full'), or when its forecast reaches the threshold by
    ``horizon_hours`` after ``as_of`` ('filling'). Both inputs are per-bin aggregates, so
    the join between them is on one row per bin.
    """
    # The look-back window of located readings feeds both the forecast and the
    # positions; writing it once means the history is scanned and parsed once.
    window = materialize(
        typed_bins(bins)
        .where((F.col("time") >= lookback_threshold(as_of, hours))
               & F.col("latitude").isNotNull() & F.col("longitude").isNotNull()),
        "collection_window")
    forecast = predict_fill_level(window, as_of, horizon_hours, hours)
    hours_to_threshold = hours_until(threshold, as_of)
    reason = (F.when(F.col("last_fill") >= threshold, F.lit("full"))
              .when(hours_to_threshold <= horizon_hours, F.lit("filling")))
    located = device_locations(window, as_of, hours).select(
        "dev_id", "latitude", "longitude", *zone_of(cells_per_degree))
    return (
        forecast.select("dev_id", "last_time", "last_fill", "predicted_fill",
                        hours_to_threshold.alias("hours_to_threshold"), reason.alias("reason"))
        .where(F.col("reason").isNotNull())
        .join(located, "dev_id", "inner")
        .select("zone_lat", "zone_lon", "dev_id", "latitude", "longitude", "last_time",
                "last_fill", "predicted_fill", "hours_to_threshold", "reason")
    )


def zone_collection_plan(bins: DataFrame, as_of: datetime | str, threshold: float = 80.0,
                         horizon_hours: float = 24.0, hours: int = LOOKBACK_HOURS,
                         cells_per_degree: int = 256) -> DataFrame:
    """Per zone, a nearest-neighbour visiting order over the bins due for collection.

    The route rule is that of ``routing.zone_route`` (start at the smallest
    id, then always the nearest unvisited bin), applied to the due bins only,
    so a crew skips bins that can wait.
    """
    due = bins_due_for_collection(bins, as_of, threshold, horizon_hours, hours, cells_per_degree)
    route = zone_route(due.select("zone_lat", "zone_lon", "dev_id", "latitude", "longitude"))
    return route.join(due.select("dev_id", "reason", "last_fill"), "dev_id", "inner").select(
        "zone_lat", "zone_lon", "stop_no", "dev_id", "leg_distance", "reason", "last_fill")
