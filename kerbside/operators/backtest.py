"""A test of the fill forecast on readings that it has not seen.

A bin fills at a steady rate of its own and is emptied when it is full. The
forecast learns the rate from the bin's own past, carries the last known fill
forward with it and starts again from empty at each full level. For every
reading it may use only what was known a given time before.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbside.operators.cleaning import instant
from kerbside.operators.emptyings import fill_history
from kerbside.operators.scan import running_aggregate
from kerbside.session import materialize

FULL = 100.0
# Two readings tell the rate if no emptying lies between them: they are at most this far
# apart, and the fill did not fall by more than the sensors differ.
RATE_HOURS = 24
SENSOR_DIFFERENCE = 10.0
MICROS_PER_HOUR = 3_600_000_000


def known_rates(history: DataFrame) -> DataFrame:
    """Each reading with its bin's total rise and the time it took, as known at that reading.

    Both are whole numbers (thousandths of a point, microseconds), so sums do
    not depend on their order.
    """
    rows = history.withColumn("month", F.date_trunc("month", "time")).withColumn(
        "reading", F.struct("time", "fill_level"))
    steps = running_aggregate(rows, ["dev_id"], "month", ["time"], [("before", "max", "reading")],
                              inclusive=False)
    took = F.unix_micros("time") - F.unix_micros("before.time")
    rise = F.col("fill_level") - F.col("before.fill_level")
    tells = (took <= RATE_HOURS * MICROS_PER_HOUR) & (rise >= -SENSOR_DIFFERENCE)
    steps = steps.select("dev_id", "time", "fill_level", "month",
                         F.when(tells, F.round(rise * 1000).cast("bigint")).otherwise(0).alias("rise"),
                         F.when(tells, took).otherwise(0).alias("took"))
    return running_aggregate(steps, ["dev_id"], "month", ["time"],
                             [("total_rise", "sum", "rise"), ("total_took", "sum", "took")]
                             ).select("dev_id", "time", "fill_level", "total_rise", "total_took")


def backtest_fill_forecast(bins: DataFrame, start: datetime | str, ahead_hours: int = 24) -> DataFrame:
    """Every reading from ``start`` on with its forecast from what was known ``ahead_hours`` before.

    Readings of bins without one that old are left out. A bin whose rate is not
    known yet is expected to stay at its last fill.
    """
    # Each is read several times below; written once, the readings are parsed and the rates summed up once.
    history = materialize(fill_history(bins), "fill_history")
    states = materialize(known_rates(history), "known_rates").withColumn(
        "state", F.struct("time", "fill_level", "total_rise", "total_took"))
    ahead = F.make_dt_interval(F.lit(0), F.lit(ahead_hours))
    targets = states.where(F.col("time") >= instant(start)).select(
        "dev_id", (F.col("time") - ahead).alias("known_at"), "time", F.col("fill_level").alias("actual"))
    # A target stands among its bin's states where its forecast is made, after a state of that time.
    line = targets.unionByName(
        states.select("dev_id", F.col("time").alias("known_at"), "state"), allowMissingColumns=True
    ).withColumns({"month": F.date_trunc("month", "known_at"), "is_target": F.col("actual").isNotNull()})
    known = running_aggregate(line, ["dev_id"], "month", ["known_at", "is_target"],
                              [("last", "max", "state")]).where("is_target and last is not null")
    hours = (F.unix_micros("time") - F.unix_micros("last.time")) / MICROS_PER_HOUR
    rate = F.when(F.col("last.total_took") > 0,
                  F.greatest(F.lit(0.0), F.col("last.total_rise") / 1000
                             / (F.col("last.total_took") / MICROS_PER_HOUR))).otherwise(0.0)
    return known.select(
        "dev_id", "time", "actual", F.col("last.time").alias("last_time"),
        F.col("last.fill_level").alias("last_value"),
        F.when(rate > 0, F.pmod(F.col("last.fill_level") + rate * hours, F.lit(FULL)))
        .otherwise(F.col("last.fill_level")).alias("predicted"))
