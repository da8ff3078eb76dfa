"""City routes, nearest bins, service reports, repairs, the outbox and past statuses."""

from __future__ import annotations

import datetime as dt
import itertools
import json

import numpy as np
import pytest
from pyspark.sql import functions as F

from kerbside.operators import city_route, neighbours, service
from kerbside.plans import catalog, jobs, outbox
from kerbside.sources.tables import BIN_BACKFILL, read_table
from kerbside.streaming import ingest, periods
from tests import rows

PLACES = "dev_id string, latitude double, longitude double"


def places(spark, points):
    return spark.createDataFrame([(f"b{k:03}", float(x), float(y)) for k, (x, y) in enumerate(points)], PLACES)


def length(points: np.ndarray) -> float:
    return float(np.hypot(*np.diff(points, axis=0).T).sum())


def test_small_paths_are_nearly_the_shortest():
    pick = np.random.default_rng(1)
    for k in range(200):
        points = pick.random((pick.integers(2, 8), 2)) * [1, k % 2]  # every second one on a line
        order = city_route.shorter_order(points, True, True)
        best = min(length(points[list(way)]) for way in itertools.permutations(range(len(points))))
        assert sorted(order) == list(range(len(points)))
        assert length(points[order]) <= 1.25 * best + 1e-9


def test_route_of_many_stretches_is_short_and_repeatable(spark, monkeypatch):
    monkeypatch.setattr(city_route, "STRETCH", 40)
    points = np.random.default_rng(2).random((400, 2))
    route = city_route.city_route(places(spark, points)).orderBy("stop_no").collect()
    assert [stop.stop_no for stop in route] == list(range(1, 401))
    assert len({stop.dev_id for stop in route}) == 400
    total = sum(stop.leg_distance for stop in route)
    assert total == pytest.approx(length(np.array([(s.latitude, s.longitude) for s in route])))
    assert total <= 1.25 * 0.7124 * np.sqrt(400)  # the usual length of a shortest route
    again = city_route.city_route(places(spark, points).repartition(7)).orderBy("stop_no").collect()
    assert again == route
    assert city_route.city_route(places(spark, points).limit(0)).count() == 0


def test_stretches_are_shared_out_to_many_tasks(spark):
    route = spark.range(1, 5 * city_route.STRETCH).select(
        F.col("id").alias("stop_no"), F.col("id").cast("string").alias("dev_id"), F.lit(0.0).alias("latitude"),
        F.col("id").cast("double").alias("longitude"), F.lit(5 * city_route.STRETCH - 1).cast("bigint").alias("total"))
    shorter = city_route._shorter_stretches(route, 0, 20)
    assert shorter.select(F.spark_partition_id()).distinct().count() > 1


@pytest.mark.parametrize("spread", ["even", "crowded"])
def test_nearest_bins_equal_brute_force(spark, spread):
    pick = np.random.default_rng(3)
    points = pick.random((150, 2))
    if spread == "crowded":
        points[:120] = np.round(points[:120] / 100, 3)  # many at one position, far from the others
    found = {}
    for row in neighbours.nearest_bins(places(spark, points), 4).collect():
        found.setdefault(int(row.dev_id[1:]), {})[row.rank] = int(row.neighbour[1:])
    for k, point in enumerate(points):
        away = np.sqrt(((points - point) ** 2).sum(axis=1))
        order = sorted((j for j in range(150) if j != k), key=lambda j: (away[j], j))[:4]
        assert [found[k][rank] for rank in range(1, 5)] == order


@pytest.mark.parametrize("bins", [0, 1, 3])
def test_few_bins_have_all_others_as_neighbours(spark, bins):
    assert neighbours.nearest_bins(places(spark, [(1, 1)] * bins)).count() == bins * max(bins - 1, 0)


def test_full_hours_are_cut_at_local_months(spark):
    readings = rows.bins(spark, [
        {"seq": 1, "dev_id": "b", "time": "2024-01-31T12:00:00Z", "filllevel": 80.0},
        {"seq": 2, "dev_id": "b", "time": "2024-01-31T15:00:00Z", "filllevel": 10.0},
        {"seq": 3, "dev_id": "b", "time": "2024-01-31T17:30:00Z", "filllevel": 99.0}])
    found = {str(r.month): (r.hours_known, r.hours_full)
             for r in service.bin_full_hours(readings, "Australia/Melbourne").collect()}
    assert found == {"2024-01-01": (1.0, 1.0), "2024-02-01": (4.5, 2.0)}


def test_repaired_history_has_nothing_left_to_repair(spark, scratch):
    bins = rows.bins(spark, [{"seq": 1, "dev_id": "b", "time": "2024-01-01T11:00:00+11:00"}])
    export = spark.createDataFrame(
        [(time, dev, "1e999", "5", "", "", "", "") for time, dev in (
            ("2024-01-01T00:00:00+00:00", "b"), ("2024-01-01T00:01:00+00:00", "b"),
            ("2024-01-01T00:01:00+00:00", "b"), ("2024-01-01T00:00:00+00:00", "c"), ("junk", "b"),
            ("2024-01-01T00:02:00+00:00", ""))], BIN_BACKFILL)
    added = jobs.repair_history(bins, export, scratch).collect()
    assert sorted((r.dev_id, r.time.minute, r.battery, r.fill_level) for r in added) == [
        ("b", 1, None, 5.0), ("c", 0, None, 5.0)]
    assert jobs.repair_history(bins, export, scratch).count() == 0


def test_each_reading_is_sent_once_also_after_a_broken_pull(spark, data_root, scratch, monkeypatch):
    readings = read_table(spark, f"{data_root}/sf0.001", "bin_readings")
    monkeypatch.setattr(outbox, "BLOCK", 100)
    assert outbox.publish_unsent(readings.where("seq % 5 != 0"), scratch) == 1
    with monkeypatch.context() as broken:
        broken.setattr(outbox, "number_ranges", None)
        with pytest.raises(TypeError):
            outbox.publish_unsent(readings, scratch)
    assert outbox.publish_unsent(readings, scratch) == 2
    assert outbox.publish_unsent(readings, scratch) == 3
    sent = outbox.published(spark, scratch).collect()
    assert {row.seq: row.pull for row in sent} == {
        row.seq: 2 if row.seq % 5 == 0 else 1 for row in readings.collect()}
    assert len(sent) == readings.select("seq").distinct().count()
    assert set(json.loads(sent[0].value)) == set(readings.columns)


def test_readings_move_once_and_sent_blocks_not_at_all(spark):
    numbers = spark.range(0, 5 * outbox.BLOCK).select(F.col("id").alias("seq"))
    sent = spark.createDataFrame([(0, 0, 2 * outbox.BLOCK + 9)], outbox.RANGES)  # longer than a block
    left = outbox.outside_filled_blocks(numbers, sent)
    assert left.agg(F.min("seq")).first()[0] == 2 * outbox.BLOCK
    unsent = outbox.outside_ranges(left.union(left), sent)
    assert [row.seq for row in unsent.orderBy("seq").collect()] == list(range(2 * outbox.BLOCK + 10, 5 * outbox.BLOCK))
    plan = outbox.outside_ranges(numbers, sent)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1


def test_late_messages_correct_past_statuses(spark, scratch):
    def message(offset, time, fill):
        value = json.dumps({"dev_id": "b", "time": time, "filllevel": fill})
        return ("bins", 0, offset, dt.datetime(2024, 3, 1), value)

    batches = [[("2024-01-31T10:00:00Z", 5), ("2024-01-31T12:00:00Z", 5), ("2024-02-02T09:00:00Z", 5)],
               [("2024-01-31T11:00:00Z", 7), ("2024-02-03T00:00:00Z", 5)],  # splits the first period
               [("2024-01-31T11:00:00Z", 5), ("2024-02-02T12:00:00Z", None)]]  # joins it again
    expected = [
        [("31T10", 5.0, None)],
        [("31T10", 5.0, "31T11"), ("31T11", 7.0, "31T12"), ("31T12", 5.0, None)],
        [("31T10", 5.0, "02T12"), ("02T12", None, "03T00"), ("03T00", 5.0, None)]]
    for k, (batch, wanted) in enumerate(zip(batches, expected)):  # each is drained by a restarted query
        log = rows.messages(spark, [message(10 * k + i, *row) for i, row in enumerate(batch)])
        log.repartition(2).write.mode("append").parquet(f"{scratch}/log")
        periods.keep_status_periods(ingest.read_messages(spark, f"{scratch}/log", 1), f"{scratch}/table",
                                    f"{scratch}/checkpoint", compact_every=2).awaitTermination()
        found = [(f"{r.valid_from:%dT%H}", r.fillLevel, r.valid_to and f"{r.valid_to:%dT%H}")
                 for r in periods.read_status_periods(spark, f"{scratch}/table").orderBy("valid_from").collect()]
        assert found == wanted


def test_last_period_is_the_current_status(spark, data_root):
    root = f"{data_root}/sf0.001"
    last = {r.id: (r.battery, r.fillLevel, r.temperature)
            for r in catalog.stream_status_history(spark, root).where("valid_to is null").collect()}
    now = {r.id: (r.battery, r.fillLevel, r.temperature)
           for r in catalog.stream_bin_status(spark, root).where("lastEdit is not null").collect()}
    assert last == now
