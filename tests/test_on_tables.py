"""Queries whose results are approximate or open, checked on the sample tables."""

from __future__ import annotations

import itertools
import math
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from kerbside.functions.timeparse import parse_instant, utc_date
from kerbside.plans import catalog
from kerbside.sources.tables import read_table


@pytest.fixture(scope="module")
def root(data_root):
    return f"{data_root}/sf0.01"


def test_hourly_imputation_is_poisson_around_the_profile(spark, root):
    drawn = catalog.fill_footfall_hourly(spark, root)
    expected = catalog.expected_footfall(spark, root)
    key = ["datetime", "region"]
    assert drawn.select(*key).exceptAll(expected.select(*key)).count() == 0
    assert expected.select(*key).exceptAll(drawn.select(*key)).count() == 0
    assert drawn.where(F.col("num_visitors") < 0).count() == 0
    rows = drawn.groupBy("local_hour").agg(F.sum("num_visitors").alias("k"),
                                           F.sum("mean_visitors").alias("m")).collect()
    for r in rows:
        assert abs(r.k - r.m) <= 4 * math.sqrt(r.m)
    total = drawn.agg(F.sum("num_visitors"), F.sum("mean_visitors")).first()
    assert abs(total[0] - total[1]) <= 4 * math.sqrt(total[1])
    again = catalog.fill_footfall_hourly(spark, root)
    assert drawn.select(*key, "num_visitors").exceptAll(
        again.select(*key, "num_visitors")).count() == 0


def test_five_minute_counts_follow_the_hourly_mean(spark, root):
    out = catalog.fill_footfall_5min(spark, root)
    assert out.select("datetime").distinct().count() <= 288
    assert out.agg(F.min("datetime")).first()[0].isoformat() >= "2024-04-30T00:00:00"
    assert out.where(F.col("num_visitors") < 0).count() == 0
    stats = out.agg(F.sum("mean_visitors"), F.sum("num_visitors")).first()
    # rounding each draw / 12 moves the total by at most half a count per row
    n = out.count()
    assert abs(stats[1] * 12 - stats[0]) <= 4 * math.sqrt(stats[0]) + 6 * n


def test_quantiles_within_one_percent_of_exact_ranks(spark, root):
    clean = catalog.clean_pedestrians(spark, root)
    groups = defaultdict(list)
    for r in clean.select("region", "local_hour", "numvisitors").collect():
        groups[(r.region, r.local_hour)].append(r.numvisitors)
    got = {(r.region, r.local_hour): (r.p50, r.p90)
           for r in catalog.footfall_quantiles(spark, root).collect()}
    assert set(got) == set(groups)
    for k, values in groups.items():
        values.sort()
        n = len(values)
        for q, v in zip((0.5, 0.9), got[k]):
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks, (k, v)
            target = q * n
            assert min(abs(rk - target) for rk in ranks) <= max(1.0, 0.01 * n) + 1


def test_device_counts_within_five_percent(spark, root):
    got = {(r.feed, r.day): r.approx_devices
           for r in catalog.approx_device_count(spark, root).collect()}
    exact = {}
    for feed, table, col in [("bins", "bin_readings", "time"),
                             ("weather", "weather_readings", "time"),
                             ("pedestrians", "footfall_events", "datetime")]:
        timed = read_table(spark, root, table).select("dev_id", parse_instant(col).alias("t"))
        rows = (timed.where(F.col("dev_id").isNotNull() & F.col("t").isNotNull())
                .groupBy(utc_date("t").alias("day"))
                .agg(F.count_distinct("dev_id").alias("n")).collect())
        exact.update({(feed, r.day): r.n for r in rows})
    assert set(got) == set(exact)
    for k, n in exact.items():
        assert abs(got[k] - n) <= 0.05 * n


def _nn_route(points):
    ids = sorted(points)
    order, cur = [ids[0]], ids[0]
    left = set(ids[1:])
    legs = [0.0]
    while left:
        def d(b):
            dl = points[cur][0] - points[b][0]
            dn = points[cur][1] - points[b][1]
            return math.sqrt(dl * dl + dn * dn)
        nxt = min(sorted(left), key=d)
        legs.append(d(nxt))
        order.append(nxt)
        left.remove(nxt)
        cur = nxt
    return order, legs


def test_routes_and_assignments_on_sample_zones(spark, root):
    locs = catalog.device_locations(spark, root).collect()
    zones = defaultdict(dict)
    for r in locs:
        zones[(math.floor(r.latitude * 256), math.floor(r.longitude * 256))][r.dev_id] = (
            r.latitude, r.longitude)
    route = defaultdict(list)
    for r in catalog.zone_route(spark, root).collect():
        route[(r.zone_lat, r.zone_lon)].append((r.stop_no, r.dev_id, r.leg_distance))
    assert set(route) == set(zones)
    for z, pts in zones.items():
        stops = sorted(route[z])
        order, legs = _nn_route(pts)
        assert [s[1] for s in stops] == order
        assert [s[2] for s in stops] == pytest.approx(legs)
    assign = defaultdict(list)
    for r in catalog.zone_assignment(spark, root).collect():
        assign[(r.zone_lat, r.zone_lon)].append(r)
    assert set(assign) == {z for z, p in zones.items() if len(p) >= 2}
    for z, rs in assign.items():
        pts = zones[z]
        ids = sorted(pts)
        assert sorted(r.src for r in rs) == ids == sorted(r.dst for r in rs)
        if len(ids) <= 7:
            def dist(a, b):
                dl = pts[a][0] - pts[b][0]
                dn = pts[a][1] - pts[b][1]
                return math.sqrt(dl * dl + dn * dn)
            best = min(sum(dist(a, b) for a, b in zip(ids, p))
                       for p in itertools.permutations(ids)
                       if all(a != b for a, b in zip(ids, p)))
            assert rs[0].zone_cost == pytest.approx(best)


def test_forecast_covers_recent_bins(spark, root):
    out = catalog.predict_fill_level(spark, root)
    assert out.count() > 0
    assert out.where((F.col("predicted_fill") < 0) | (F.col("predicted_fill") > 100)).count() == 0
    latest = catalog.latest_fill_per_bin(spark, root).where(F.col("dev_id").isNotNull())
    assert out.select("dev_id").exceptAll(latest.select("dev_id")).count() == 0
