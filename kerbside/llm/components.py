"""Connected components of a large graph by repeated star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbside.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """(id, component) of every id in ``links``: the smallest id that links lead to.

    ``links`` has two bigint columns of linked ids. Each round ties the
    larger neighbours of every id to the smallest one, then the smaller ones
    (large-star and small-star), until all ids of a component hang on its
    smallest id. Rounds grow with the logarithm of the longest chain. A
    round's links are written to shared storage, never to the driver.
    """
    a, b = links.columns
    links = links.where(F.col(a) != F.col(b)).select(
        F.greatest(a, b).alias("id"), F.least(a, b).alias("other")).distinct()
    links = materialize(links, "links")
    before = None
    while (now := _fingerprint(links)) != before:
        before = now
        links = materialize(_small_star(_large_star(links)), "links")
    return links.withColumnRenamed("other", "component")


def _fingerprint(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("id", "other"))).first())


def _large_star(links: DataFrame) -> DataFrame:
    both = links.union(links.select("other", "id"))
    lowest = both.groupBy("id").agg(F.min("other").alias("low"))
    return (both.join(lowest, "id").where("other > id")
            .select(F.col("other").alias("id"), F.least("low", "id").alias("other")).distinct())


def _small_star(links: DataFrame) -> DataFrame:
    lowest = links.groupBy("id").agg(F.min("other").alias("low"))
    moved = (links.join(lowest, "id").where("other != low")
             .select(F.col("other").alias("id"), F.col("low").alias("other")))
    return moved.union(lowest).distinct()
