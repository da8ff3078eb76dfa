"""Footfall profile, grids and seeded Poisson draws."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from kerbside.functions.poisson import hashed_uniform, poisson_draw
from kerbside.operators import footfall
from tests import rows as R

ZONE = "Australia/Melbourne"


def test_cutoff_is_local_midnight_inclusive(spark):
    hist = R.footfall_history(spark, [
        ("r", "2021-06-29T14:00:00Z", 5), ("r", "2021-06-29T14:00:01Z", 6),
        ("r", "2021-06-29T10:00:00Z", -1), ("r", "junk", 3), ("r", None, 3),
        ("r", "2021-06-29T10:00:00Z", None),
    ])
    out = footfall.clean_pedestrians(hist, "2021-06-30 00:00:00", ZONE).collect()
    assert [(r.numvisitors, r.local_hour) for r in out] == [(5, 0)]


def test_profile_means_and_pivot(spark):
    hist = R.footfall_history(spark, [
        ("a", "2024-01-01T00:00:00Z", 2), ("a", "2024-01-02T00:00:00Z", 4),
        ("a", "2024-01-02T00:00:00Z", 4), ("a ", "2024-01-01T01:00:00Z", 9),
    ])
    clean = footfall.clean_pedestrians(hist, "2024-03-01 00:00:00", ZONE)
    prof = {(r.region, r.local_hour): r.mean_visitors
            for r in footfall.footfall_profile(clean).collect()}
    assert prof == {("a", 11): pytest.approx(10 / 3), ("a ", 12): 9.0}
    wide = {r.region: r for r in footfall.footfall_pivot(footfall.footfall_profile(clean)).collect()}
    assert wide["a"].h11 == pytest.approx(10 / 3) and wide["a"].h0 is None
    assert len(wide["a"]) == 25


def test_hourly_grid_over_daylight_saving_end(spark):
    ticks = footfall.tick_grid(spark, "2024-04-06 13:00:00", "2024-04-07 14:00:00", 3600, False)
    hours = [r.h for r in ticks.select(
        footfall.local_hour("datetime", ZONE).alias("h")).orderBy("datetime").collect()]
    assert len(hours) == 25
    assert hours.count(2) == 2


def test_five_minute_grid_excludes_end(spark):
    ticks = footfall.tick_grid(spark, "2024-04-30 00:00:00", "2024-05-01 00:00:00", 300, False)
    assert ticks.count() == 288
    assert ticks.agg(F.max("datetime")).first()[0] == dt.datetime(2024, 4, 30, 23, 55)


def test_expected_drops_zero_means(spark):
    ticks = footfall.tick_grid(spark, "2024-01-01 13:00:00", "2024-01-02 13:00:00", 3600, True)
    prof = spark.createDataFrame([("a", 0, 5.0), ("b", 0, 0.0), ("a", 1, 2.0)],
                                 "region string, local_hour int, mean_visitors double")
    out = footfall.expected_footfall(ticks, prof, ZONE).collect()
    assert sorted((r.datetime, r.region) for r in out) == [
        (dt.datetime(2024, 1, 1, 13), "a"), (dt.datetime(2024, 1, 1, 14), "a"),
        (dt.datetime(2024, 1, 2, 13), "a")]


def test_draw_then_divide_rounds_half_to_even(spark):
    df = spark.createDataFrame([(6,), (18,), (30,)], "d long")
    out = [r[0] for r in df.select(F.bround(F.col("d") / 12.0, 0).cast("long")).collect()]
    assert out == [0, 2, 2]


@pytest.mark.parametrize("mean", [0.3, 4.0, 57.5, 900.0])
def test_poisson_mean_and_variance(spark, mean):
    n = 20000
    df = spark.range(n).select(F.lit(mean).alias("m"), F.col("id"))
    draws = df.select(poisson_draw("m", hashed_uniform(42, "id")).alias("k"))
    stats = draws.agg(F.avg("k"), F.var_samp("k"), F.min("k")).first()
    se = math.sqrt(mean / n)
    assert abs(stats[0] - mean) < 5 * se
    assert stats[1] == pytest.approx(mean, rel=0.1)
    assert stats[2] >= 0


def test_draws_do_not_depend_on_partitioning(spark):
    prof = spark.createDataFrame([("a", h, float(h + 1)) for h in range(24)],
                                 "region string, local_hour int, mean_visitors double")
    ticks = footfall.tick_grid(spark, "2024-03-01 00:00:00", "2024-03-03 00:00:00", 3600, True)
    one = footfall.fill_footfall_hourly(
        footfall.expected_footfall(ticks.coalesce(1), prof, ZONE), 42)
    many = footfall.fill_footfall_hourly(
        footfall.expected_footfall(ticks.repartition(7), prof.repartition(3), ZONE), 42)
    key = ["datetime", "region"]
    assert sorted(map(tuple, one.select(*key, "num_visitors").collect())) == sorted(
        map(tuple, many.select(*key, "num_visitors").collect()))
    other_seed = footfall.fill_footfall_hourly(
        footfall.expected_footfall(ticks, prof, ZONE), 43)
    assert sorted(map(tuple, one.select(*key, "num_visitors").collect())) != sorted(
        map(tuple, other_seed.select(*key, "num_visitors").collect()))


def test_quantiles_are_close_to_exact_ranks(spark):
    hist = R.footfall_history(
        spark, [("a", "2024-01-01T00:00:00Z", v) for v in range(1, 1001)])
    clean = footfall.clean_pedestrians(hist, "2024-03-01 00:00:00", ZONE)
    q = footfall.footfall_quantiles(clean).first()
    assert abs(q.p50 - 500) <= 10 and abs(q.p90 - 900) <= 10


def test_inverse_cdf_matches_exact_quantiles():
    from kerbside.functions.poisson import inverse_poisson_cdf

    for lam in [0.5, 3.0, 20.0]:
        cdf, k, p = [], 0, math.exp(-lam)
        total = p
        while total < 1 - 1e-12:
            cdf.append(total)
            k += 1
            p *= lam / k
            total += p
        cdf.append(total)
        us = [0.001, 0.2, 0.5, 0.77, 0.999]
        want = [next(i for i, c in enumerate(cdf) if c >= u) for u in us]
        got = inverse_poisson_cdf([lam] * len(us), us).tolist()
        assert got == want


def test_null_mean_gives_null_draw(spark):
    df = spark.createDataFrame([(None, 1), (2.0, 2)], "m double, id long")
    out = df.select("id", poisson_draw("m", hashed_uniform(1, "id")).alias("k")).orderBy("id")
    assert [r.k is None for r in out.collect()] == [True, False]


def test_anomalies_compare_five_minutes_with_a_twelfth_of_the_hour(spark):
    hist = R.footfall_history(
        spark, [("r", "2024-01-01T00:00:00Z", v) for v in range(1200, 2401, 12)])
    clean = footfall.clean_pedestrians(hist, "2024-03-01 00:00:00", ZONE)
    events = R.footfall_events(spark, [
        (1, "p", "2024-04-01T11:00:00.1+11:00", "r", "900"),
        (2, "p", "2024-04-01T11:05:00.1+11:00", "r", "150"),
        (3, "p", "2024-04-01T11:10:00.1+11:00", "r", "3"),
        (4, "p", "2024-04-01T11:10:00.1+11:00", "r", "n/a"),
        (5, "p", "2024-04-01T05:00:00.1+11:00", "r", "500"),
        (6, "p", "2024-04-01T11:15:00.1+11:00", "r", "-1"),
    ])
    out = {r.seq: r.direction for r in footfall.footfall_anomalies(events, clean, ZONE).collect()}
    assert out == {1: "high", 3: "low"}


def test_ordinary_five_minute_counts_are_rarely_flagged(spark):
    hourly = spark.range(500).select(
        F.lit("r").alias("region"), F.lit(11).alias("local_hour"),
        poisson_draw(F.lit(240.0), hashed_uniform(1, "id")).alias("numvisitors"))
    events = spark.range(2000).select(
        F.col("id").alias("seq"), F.lit("p").alias("dev_id"), F.lit("r").alias("region"),
        F.lit("2024-04-01T11:00:00.1+11:00").alias("datetime"),
        poisson_draw(F.lit(20.0), hashed_uniform(2, "id")).cast("string").alias("numVisitors"))
    assert footfall.footfall_anomalies(events, hourly, ZONE).count() < 20
