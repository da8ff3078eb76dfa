"""Routing: assignment against brute force, the nearest-neighbour rule, zone laws."""

from __future__ import annotations

import itertools
import math
import random

import numpy as np
import pytest

from kerbside.operators import routing
from tests import rows as R

AS_OF = "2024-05-01 00:00:00"


def _zoned(spark, points):
    """One zone of bins at the given (id, lat, lon)."""
    return spark.createDataFrame(
        [(0, 0, i, lat, lon, n) for n, (i, lat, lon) in enumerate(points)],
        "zone_lat bigint, zone_lon bigint, dev_id string, latitude double, longitude double, "
        "first_seq bigint")


def test_line_example_route_and_assignment(spark):
    zoned = _zoned(spark, [("a", 0.0, 0.0), ("b", 10.0, 0.0), ("c", 1.0, 0.0), ("d", 11.0, 0.0)])
    stops = [r.dev_id for r in routing.route_stops(zoned).orderBy("stop_no").collect()]
    assert stops == ["a", "b", "c", "d"]
    route = routing.zone_route(zoned).orderBy("stop_no").collect()
    assert [r.dev_id for r in route] == ["a", "c", "b", "d"]
    assert sum(r.leg_distance for r in route) == pytest.approx(11.0)
    assert route[0].leg_distance == 0.0
    assign = routing.zone_assignment(zoned).collect()
    assert [r.zone_cost for r in assign] == [pytest.approx(4.0)] * 4
    assert all(r.src != r.dst for r in assign)


def _brute_force(cost):
    n = len(cost)
    best = math.inf
    for perm in itertools.permutations(range(n)):
        if any(perm[i] == i for i in range(n)):
            continue
        best = min(best, sum(cost[i][perm[i]] for i in range(n)))
    return best


@pytest.mark.parametrize("seed", range(12))
def test_hungarian_matches_brute_force(seed):
    rng = random.Random(seed)
    n = rng.randint(2, 7)
    pts = np.array([[rng.uniform(0, 1), rng.uniform(0, 1)] for _ in range(n)])
    if seed % 3 == 0:
        pts[1] = pts[0]  # co-located bins
    dist = routing._distance_matrix(pts[:, 0], pts[:, 1])
    cost = dist.copy()
    np.fill_diagonal(cost, n * (dist.max() + 1) + 1)
    col = routing.min_cost_assignment(cost)
    assert sorted(col) == list(range(n))
    assert all(col[i] != i for i in range(n))
    assert dist[np.arange(n), col].sum() == pytest.approx(_brute_force(dist.tolist()))


def test_assignment_laws_on_random_zones(spark):
    rng = random.Random(7)
    rows = []
    for z in range(4):
        for k in range(rng.randint(1, 6)):
            rows.append((z, 0, f"z{z}b{k}", rng.random(), rng.random(), k))
    zoned = spark.createDataFrame(rows, "zone_lat bigint, zone_lon bigint, dev_id string, "
                                        "latitude double, longitude double, first_seq bigint")
    out = routing.zone_assignment(zoned).collect()
    by_zone = {}
    for r in out:
        by_zone.setdefault(r.zone_lat, []).append(r)
    sizes = {}
    for z, *_ in rows:
        sizes[z] = sizes.get(z, 0) + 1
    assert set(by_zone) == {z for z, n in sizes.items() if n >= 2}
    for z, rs in by_zone.items():
        assert sorted(r.src for r in rs) == sorted(r.dst for r in rs)
        assert all(r.src != r.dst for r in rs)
        assert sum(r.distance for r in rs) == pytest.approx(rs[0].zone_cost)


def test_device_locations_take_newest_position(spark):
    df = R.bins(spark, [
        {"seq": 9, "dev_id": "a", "time": "2024-04-30T00:00:00Z", "lat_long": "1, 2"},
        {"seq": 3, "dev_id": "a", "time": "2024-04-30T05:00:00Z", "lat_long": '{"lat": 3, "lon": 4}'},
        {"seq": 1, "dev_id": "a", "time": "2024-01-01T00:00:00Z", "lat_long": "5, 6"},
        {"seq": 4, "dev_id": "a", "time": "2024-04-30T06:00:00Z", "lat_long": "junk"},
        {"seq": 5, "dev_id": None, "time": "2024-04-30T06:00:00Z", "lat_long": "1, 1"},
    ])
    out = routing.device_locations(df, AS_OF).collect()
    assert [(r.dev_id, r.latitude, r.longitude, r.first_seq) for r in out] == [
        ("a", 3.0, 4.0, 3)]


def test_pairwise_distances_are_symmetric_with_zero_diagonal(spark):
    zoned = _zoned(spark, [("a", 0.0, 0.0), ("b", 3.0, 4.0), ("c", 1.0, 1.0)])
    d = {(r.src, r.dst): r.distance for r in routing.pairwise_distances(zoned).collect()}
    assert len(d) == 9
    assert d[("a", "b")] == d[("b", "a")] == 5.0
    assert all(d[(x, x)] == 0.0 for x in "abc")
