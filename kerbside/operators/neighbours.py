"""The nearest other bins of every bin, found ring by ring on a grid.

Bins are kept by grid cell. A bin first looks at the cells around its own; it is
done when its list is full and no cell further out can hold a nearer one. The
others look again on a grid of double the width. So a bin meets those near it
only, in a crowded street as in an empty suburb, and all pairs are never formed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbside.session import materialize

CROWD = 8  # bins that a cell of the first grid holds on average


def _cell(position: str, width: float) -> Column:
    return F.floor(F.col(position) / width)


def _width(located: DataFrame) -> tuple[float, float]:
    """Width of the first grid's cells, and the extent of all positions."""
    box = located.agg(F.count("*").alias("bins"), *[
        (F.max(axis) - F.min(axis)).alias(axis) for axis in ("latitude", "longitude")]).first()
    extent = max(box.latitude or 0.0, box.longitude or 0.0)
    return (extent * (CROWD / max(box.bins, CROWD)) ** 0.5 or 1.0), extent


def _candidates(seekers: DataFrame, located: DataFrame, width: float, k: int) -> DataFrame:
    """The best ``k`` bins of the nine cells around each seeker, with their distances.

    A crowded cell is first reduced to distinct positions with their first
    few ids, as more bins at one position can't be among the nearest.
    """
    ids = Window.partitionBy("latitude", "longitude").orderBy("dev_id")
    known = (
        located.withColumn("nth", F.row_number().over(ids)).where(F.col("nth") <= k + 1)
        .select(_cell("latitude", width).alias("row"), _cell("longitude", width).alias("column"),
                F.col("dev_id").alias("neighbour"), F.col("latitude").alias("lat"),
                F.col("longitude").alias("lon")))
    steps = F.array(*map(F.lit, (-1, 0, 1)))
    around = (
        seekers.withColumn("down", F.explode(steps)).withColumn("right", F.explode(steps))
        .select("dev_id", "latitude", "longitude", (_cell("latitude", width) + F.col("down")).alias("row"),
                (_cell("longitude", width) + F.col("right")).alias("column")))
    north, east = F.col("latitude") - F.col("lat"), F.col("longitude") - F.col("lon")
    met = (
        around.join(known, ["row", "column"]).where(F.col("dev_id") != F.col("neighbour"))
        .select("dev_id", "neighbour", F.sqrt(north * north + east * east).alias("distance")))
    order = Window.partitionBy("dev_id").orderBy("distance", "neighbour")
    return met.withColumn("rank", F.row_number().over(order).cast("bigint")).where(F.col("rank") <= k)


def nearest_bins(located: DataFrame, k: int = 5) -> DataFrame:
    """Up to ``k`` other bins for each bin of ``located`` (dev_id, latitude, longitude), nearest first.

    Equal distances go by the smallest id. Bins at one position are neighbours
    at distance 0. Distances are Euclidean in degrees.
    """
    located = materialize(located.select("dev_id", "latitude", "longitude"), "located_bins")
    seekers, found = located, None
    width, extent = _width(located)
    while True:
        near = materialize(_candidates(seekers, located, width, k), "near_bins")
        everything = width > extent  # the nine cells then hold all bins
        # Whatever lies beyond the nine cells is further away than a cell's width.
        full = near.groupBy("dev_id").agg(F.count("*").alias("n"), F.max("distance").alias("far")).where(
            (F.col("n") == k) & (F.col("far") < width))
        done = near if everything else near.join(full, "dev_id", "left_semi")
        found = done if found is None else found.unionByName(done)
        if everything:
            break
        seekers = materialize(seekers.join(full, "dev_id", "left_anti"), "seeking_bins")
        if seekers.isEmpty():
            break
        width *= 2
    return found.select("dev_id", "rank", "neighbour", "distance")
