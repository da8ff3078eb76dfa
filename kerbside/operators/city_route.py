"""One short collection route through all bins of a city.

A space-filling curve puts the bins into an order in which neighbours mostly
stay together. That order is cut into stretches, and each stretch is made
shorter by exchanging legs and moving stops while its ends stay in place, so the
stretches still join. A second pass cuts in the middle of the first one's
stretches, to mend the joins too. Stretches are solved in parallel; no task
ever holds the whole city.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbside.operators.scan import running_aggregate
from kerbside.session import materialize

STRETCH = 400  # stops that are ordered together
PASSES = 3
MOST_TASKS = 10_000
CURVE_BITS = 16  # per axis
FAR = 1e6  # degrees; no leg is worth this much

# The solver runs in Python workers, which need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def curve_place(x: np.ndarray, y: np.ndarray, bits: int = CURVE_BITS) -> np.ndarray:
    """Place of grid points on the Hilbert curve over a square of 2^bits cells a side."""
    x, y = x.astype(np.int64), y.astype(np.int64)
    place = np.zeros(len(x), np.int64)
    for bit in reversed(range(bits)):
        right, upper = (x >> bit) & 1, (y >> bit) & 1
        place = place * 4 + ((3 * right) ^ upper)
        # The curve inside a quarter is turned so that its ends meet those of the next one.
        flip = (upper == 0) & (right == 1)
        x, y = np.where(flip, ~x, x), np.where(flip, ~y, y)
        x, y = np.where(upper == 0, y, x), np.where(upper == 0, x, y)
    return place


def shorter_order(points: np.ndarray, free_start: bool, free_end: bool) -> np.ndarray:
    """An order of the points of a path that no single change makes shorter.

    Changes are turning a part of the path round and moving up to three stops
    elsewhere; the best one is made until none helps. An end that is not free
    stays where it is.
    """
    n = len(points)
    # Points 0 and n + 1 stand for what comes before and after; a fixed end is near them alone.
    legs = np.zeros((n + 2, n + 2))
    legs[1:-1, 1:-1] = np.hypot(*(axis[:, None] - axis for axis in points.T))
    for outside, end, free in ((0, 1, free_start), (n + 1, n, free_end)):
        if not free:
            legs[outside, :] = legs[:, outside] = FAR
            legs[outside, end] = legs[end, outside] = 0
    path = np.arange(n + 2)
    while True:
        between = legs[np.ix_(path, path)]
        step = np.diagonal(between, 1)
        # Turning the stops after i up to j round replaces the legs after i and after j.
        turned = between[:-1, :-1] + between[1:, 1:] - step[:, None] - step
        turned[np.tril_indices(n + 1)] = 0
        best, change = turned.min(), ("turn", *np.unravel_index(turned.argmin(), turned.shape))
        for size in range(1, min(3, n - 1) + 1):
            first = np.arange(1, n + 2 - size)
            last = first + size - 1
            saved = step[first - 1] + step[last] - between[first - 1, last + 1]
            for head, tail in ((first, last), (last, first)):
                moved = between[head, :-1] + between[tail, 1:] - step - saved[:, None]
                for k in range(-1, size):
                    moved[np.arange(len(first)), first + k] = 0
                if moved.min() < best:
                    at, to = np.unravel_index(moved.argmin(), moved.shape)
                    best, change = moved.min(), ("move", first[at], size, to, head is last)
        if best > -1e-12:
            return path[1:-1] - 1
        if change[0] == "turn":
            _, i, j = change
            path[i + 1:j + 1] = path[i + 1:j + 1][::-1].copy()
        else:
            _, start, size, to, back = change
            block = path[start:start + size]
            rest = np.delete(path, slice(start, start + size))
            at = to + 1 - (size if to >= start else 0)
            path = np.concatenate([rest[:at], block[::-1] if back else block, rest[at:]])


def _ordered_stretch(stops: pd.DataFrame) -> pd.DataFrame:
    stops = stops.sort_values("stop_no", ignore_index=True)
    order = shorter_order(stops[["latitude", "longitude"]].to_numpy(),
                          stops.stop_no.iloc[0] == 1, stops.stop_no.iloc[-1] == stops.total.iloc[0])
    found = stops.iloc[order].drop(columns="stretch")
    found["stop_no"] = stops.stop_no.to_numpy()
    return found


def _shorter_stretches(route: DataFrame, shift: int, tasks: int) -> DataFrame:
    """The route with each stretch made shorter; ``shift`` moves the places where it is cut."""
    stretch = F.floor((F.col("stop_no") + shift) / STRETCH)
    return route.withColumn("stretch", stretch).repartition(tasks, "stretch").groupBy("stretch").applyInPandas(
        _ordered_stretch, route.schema)


def _curve_order(located: DataFrame) -> DataFrame:
    """All stops numbered from 1 along the curve; counted in parts of the curve."""
    box = located.agg(*[f(axis).alias(f"{f.__name__}_{axis}") for axis in ("latitude", "longitude")
                        for f in (F.min, F.max)], F.count("*").alias("total")).first()
    side = max((box.max_latitude or 0) - (box.min_latitude or 0),
               (box.max_longitude or 0) - (box.min_longitude or 0)) or 1.0
    cells = (1 << CURVE_BITS) - 1

    def place(parts):
        for part in parts:
            part["place"] = curve_place((part.latitude - box.min_latitude).to_numpy() / side * cells,
                                        (part.longitude - box.min_longitude).to_numpy() / side * cells)
            yield part

    stops = located.select("dev_id", "latitude", "longitude").mapInPandas(
        place, "dev_id string, latitude double, longitude double, place bigint")
    stops = stops.withColumns({"part": F.shiftright("place", 2 * CURVE_BITS - 8), "one": F.lit(1).cast("bigint"),
                               "total": F.lit(box.total).cast("bigint")})
    return running_aggregate(stops, [], "part", ["place", "dev_id"], [("stop_no", "sum", "one")]).select(
        "stop_no", "dev_id", "latitude", "longitude", "total")


def city_route(located: DataFrame) -> DataFrame:
    """One open route through all stops of ``located`` (dev_id, latitude, longitude), in order.

    ``leg_distance`` is the distance from the stop before, in degrees, and 0 for
    the first. The same stops give the same route, in whatever order they come.
    """
    located = materialize(located.select("dev_id", "latitude", "longitude"), "city_located")
    route = materialize(_curve_order(located), "city_stops")
    # Stops are few bytes but much work, so the number of tasks follows from the stretches, not from the size.
    tasks = min(located.count() // STRETCH + 1, MOST_TASKS)
    for k in range(PASSES):
        route = materialize(_shorter_stretches(route, (k % 2) * STRETCH // 2, tasks), "city_stops")
    before = route.select((F.col("stop_no") + 1).alias("stop_no"), F.col("latitude").alias("lat"),
                          F.col("longitude").alias("lon"))
    north, east = F.col("latitude") - F.col("lat"), F.col("longitude") - F.col("lon")
    return route.join(before, "stop_no", "left").select(
        "stop_no", "dev_id", "latitude", "longitude",
        F.coalesce(F.sqrt(north * north + east * east), F.lit(0.0)).alias("leg_distance"))
