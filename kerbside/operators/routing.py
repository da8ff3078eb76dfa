"""Collection routing per zone.

Routing works on one current position per recently seen bin. Bins are
grouped into zones (a latitude/longitude grid cell), which are the unit of
parallel work: distances, assignments and visiting orders are computed per
zone, on the executors, and never gathered on the driver. Distances are
Euclidean in degrees, not metres.
"""

from __future__ import annotations

from datetime import datetime

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbside.operators.cleaning import (
    LOOKBACK_HOURS, lookback_threshold, merged_fill, typed_bins, valid_fill,
)

ZONE_CELLS_PER_DEGREE = 256
ZONE_KEYS = ["zone_lat", "zone_lon"]

# The per-zone solvers run in Python workers; ship their code with the task
# so the workers need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def device_locations(bins: DataFrame, as_of: datetime | str,
                     hours: int = LOOKBACK_HOURS) -> DataFrame:
    """One position per recently seen bin and the arrival number of its first recent reading.

    The position is that of the newest reading (greatest time, then seq);
    fill is not checked.
    """
    recent = (
        typed_bins(bins)
        .where(F.col("dev_id").isNotNull() & F.col("latitude").isNotNull()
               & F.col("longitude").isNotNull()
               & (F.col("time") >= lookback_threshold(as_of, hours)))
        .select("seq", "dev_id", "time",
                F.struct("latitude", "longitude").alias("pos"))
    )
    return (
        recent.groupBy("dev_id")
        .agg(F.max_by("pos", F.struct("time", "seq")).alias("pos"),
             F.min("seq").alias("first_seq"))
        .select("dev_id", "pos.latitude", "pos.longitude", "first_seq")
    )


def zone_of(cells_per_degree: int = ZONE_CELLS_PER_DEGREE) -> list[Column]:
    """Grid-cell columns ``zone_lat``, ``zone_lon`` of a position."""
    return [
        F.floor(F.col("latitude") * cells_per_degree).cast("bigint").alias("zone_lat"),
        F.floor(F.col("longitude") * cells_per_degree).cast("bigint").alias("zone_lon"),
    ]


def zoned_locations(bins: DataFrame, as_of: datetime | str, hours: int = LOOKBACK_HOURS,
                    cells_per_degree: int = ZONE_CELLS_PER_DEGREE) -> DataFrame:
    locs = device_locations(bins, as_of, hours)
    return locs.select(*zone_of(cells_per_degree), "dev_id", "latitude", "longitude",
                       "first_seq")


def pairwise_distances(zoned: DataFrame) -> DataFrame:
    """Every ordered pair of bins in one zone with their distance (diagonal included).

    An equi-join on the zone: a zone of n bins yields its n * n pairs, and
    only bins of the same zone ever meet.
    """
    a = zoned.select(*ZONE_KEYS, F.col("dev_id").alias("src"),
                     F.col("latitude").alias("a_lat"), F.col("longitude").alias("a_lon"))
    b = zoned.select(*ZONE_KEYS, F.col("dev_id").alias("dst"),
                     F.col("latitude").alias("b_lat"), F.col("longitude").alias("b_lon"))
    dlat = F.col("a_lat") - F.col("b_lat")
    dlon = F.col("a_lon") - F.col("b_lon")
    return a.join(b, ZONE_KEYS, "inner").select(
        *ZONE_KEYS, "src", "dst", F.sqrt(dlat * dlat + dlon * dlon).alias("distance"))


def route_stops(zoned: DataFrame) -> DataFrame:
    """Stops of each zone numbered by first appearance (smallest first arrival)."""
    w = Window.partitionBy(*ZONE_KEYS).orderBy("first_seq", "dev_id")
    return zoned.select(*ZONE_KEYS, F.row_number().over(w).cast("bigint").alias("stop_no"),
                        "dev_id")


def _distance_matrix(lat: np.ndarray, lon: np.ndarray) -> np.ndarray:
    dlat = lat[:, None] - lat[None, :]
    dlon = lon[:, None] - lon[None, :]
    return np.sqrt(dlat * dlat + dlon * dlon)


def min_cost_assignment(cost: np.ndarray) -> np.ndarray:
    """Row-to-column assignment of minimum total cost (Kuhn's Hungarian method).

    Shortest augmenting paths with row and column potentials, O(n^3) time;
    returns ``col[i]``, the column given to row ``i``.
    """
    n = cost.shape[0]
    u = np.zeros(n + 1)
    v = np.zeros(n + 1)
    match = np.zeros(n + 1, dtype=np.int64)  # match[j]: row (1-based) holding column j
    way = np.zeros(n + 1, dtype=np.int64)
    for i in range(1, n + 1):
        match[0] = i
        j0 = 0
        minv = np.full(n + 1, np.inf)
        used = np.zeros(n + 1, dtype=bool)
        while True:
            used[j0] = True
            i0 = match[j0]
            free = ~used[1:]
            cur = cost[i0 - 1] - u[i0] - v[1:]
            better = free & (cur < minv[1:])
            minv[1:][better] = cur[better]
            way[1:][better] = j0
            cand = np.where(free, minv[1:], np.inf)
            j1 = int(np.argmin(cand)) + 1
            delta = cand[j1 - 1]
            used_idx = np.nonzero(used)[0]
            u[match[used_idx]] += delta
            v[used_idx] -= delta
            minv[1:][free] -= delta
            j0 = j1
            if match[j0] == 0:
                break
        while j0:
            j1 = way[j0]
            match[j0] = match[j1]
            j0 = j1
    col = np.empty(n, dtype=np.int64)
    col[match[1:] - 1] = np.arange(n)
    return col


def _assign_zone(pdf: pd.DataFrame) -> pd.DataFrame:
    pdf = pdf.sort_values("dev_id", kind="stable").reset_index(drop=True)
    n = len(pdf)
    if n < 2:
        return pd.DataFrame({
            "zone_lat": pd.Series([], dtype="int64"), "zone_lon": pd.Series([], dtype="int64"),
            "src": pd.Series([], dtype="object"), "dst": pd.Series([], dtype="object"),
            "distance": pd.Series([], dtype="float64"),
            "zone_cost": pd.Series([], dtype="float64"),
        })
    dist = _distance_matrix(pdf["latitude"].to_numpy(float), pdf["longitude"].to_numpy(float))
    # Forbid self-matches with a cost no derangement can reach.
    forbid = float(n) * (float(dist.max()) + 1.0) + 1.0
    cost = dist.copy()
    np.fill_diagonal(cost, forbid)
    col = min_cost_assignment(cost)
    chosen = dist[np.arange(n), col]
    ids = pdf["dev_id"].to_numpy()
    return pd.DataFrame({
        "zone_lat": pdf["zone_lat"].to_numpy(), "zone_lon": pdf["zone_lon"].to_numpy(),
        "src": ids, "dst": ids[col], "distance": chosen,
        "zone_cost": np.full(n, float(chosen.sum())),
    })


def zone_assignment(zoned: DataFrame) -> DataFrame:
    """Per zone, a minimum-total-distance one-to-one map of bins onto other bins.

    Each zone is solved in one pandas task (``applyInPandas`` over a shuffle
    on the zone); the input is one row per bin, so a task holds one zone's
    bins and its n * n distance matrix, never readings.
    """
    schema = ("zone_lat bigint, zone_lon bigint, src string, dst string, distance double, "
              "zone_cost double")
    return (
        zoned.select(*ZONE_KEYS, "dev_id", "latitude", "longitude")
        .groupBy(*ZONE_KEYS).applyInPandas(_assign_zone, schema)
    )


def nearest_neighbour_order(lat: np.ndarray, lon: np.ndarray):
    """Open path from point 0, always to the nearest unvisited point (ties: lowest index).

    Returns the visiting order and the leg lengths; O(n^2) time, O(n) memory.
    """
    n = len(lat)
    order = np.empty(n, dtype=np.int64)
    legs = np.zeros(n)
    visited = np.zeros(n, dtype=bool)
    cur = 0
    order[0] = 0
    visited[0] = True
    for step in range(1, n):
        dlat = lat - lat[cur]
        dlon = lon - lon[cur]
        d = np.sqrt(dlat * dlat + dlon * dlon)
        d[visited] = np.inf
        nxt = int(np.argmin(d))
        order[step] = nxt
        legs[step] = d[nxt]
        visited[nxt] = True
        cur = nxt
    return order, legs


def _route_zone(pdf: pd.DataFrame) -> pd.DataFrame:
    # sorted by id, so index 0 is the smallest id and index ties favour smaller ids
    pdf = pdf.sort_values("dev_id", kind="stable").reset_index(drop=True)
    order, legs = nearest_neighbour_order(pdf["latitude"].to_numpy(float),
                                          pdf["longitude"].to_numpy(float))
    return pd.DataFrame({
        "zone_lat": pdf["zone_lat"].to_numpy(), "zone_lon": pdf["zone_lon"].to_numpy(),
        "stop_no": np.arange(1, len(pdf) + 1, dtype=np.int64),
        "dev_id": pdf["dev_id"].to_numpy()[order], "leg_distance": legs,
    })


def zone_route(zoned: DataFrame) -> DataFrame:
    """Per zone, a nearest-neighbour visiting order from the smallest id, with leg lengths."""
    schema = "zone_lat bigint, zone_lon bigint, stop_no bigint, dev_id string, leg_distance double"
    return (
        zoned.select(*ZONE_KEYS, "dev_id", "latitude", "longitude")
        .groupBy(*ZONE_KEYS).applyInPandas(_route_zone, schema)
    )


def zone_fill_summary(bins: DataFrame, as_of: datetime | str, hours: int = LOOKBACK_HOURS,
                      cells_per_degree: int = ZONE_CELLS_PER_DEGREE) -> DataFrame:
    """Per zone: positioned bins, how many have a current fill, mean and max fill.

    A bin's position and its current valid fill come from one aggregation
    over its recent located readings: the position of the newest reading,
    and the fill of the newest reading whose fill is a valid percentage
    (the ordering is null for the others, so ``max_by`` skips them).
    """
    order = F.struct("time", "seq")
    fill = merged_fill()
    recent = (
        typed_bins(bins)
        .where(F.col("dev_id").isNotNull() & F.col("latitude").isNotNull()
               & F.col("longitude").isNotNull()
               & (F.col("time") >= lookback_threshold(as_of, hours)))
    )
    per_bin = recent.groupBy("dev_id").agg(
        F.max_by(F.struct("latitude", "longitude"), order).alias("pos"),
        F.max_by(fill, F.when(valid_fill(fill), order)).alias("fill_level"),
    ).select("dev_id", "pos.latitude", "pos.longitude", "fill_level")
    return (
        per_bin.select(*zone_of(cells_per_degree), "fill_level")
        .groupBy(*ZONE_KEYS)
        .agg(F.count(F.lit(1)).alias("bins"), F.count("fill_level").alias("bins_with_fill"),
             F.avg("fill_level").alias("mean_fill"), F.max("fill_level").alias("max_fill"))
    )
