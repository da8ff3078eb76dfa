"""Jobs with durable output: versions, idempotent reruns, exports, cursors, forecast."""

from __future__ import annotations

import datetime as dt
import glob
import logging
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from kerbside.operators import forecast, routing
from kerbside.plans import jobs
from kerbside.sources import store
from tests import rows as R

AS_OF = "2024-05-01 00:00:00"
LOC = "-37.8, 144.9"


def test_snapshot_versions_and_rerun(spark, scratch, caplog):
    caplog.set_level(logging.INFO, logger="kerbside.plans.jobs")
    table = f"{scratch}/fill"
    bins = R.bins(spark, [
        {"seq": 1, "dev_id": "b", "time": "2024-04-30T00:00:00Z", "filllevel": 40.0,
         "lat_long": LOC}])
    prev = spark.createDataFrame([("a", 1.0, "2024-01-01 00:00:00"),
                                  ("b", 2.0, "2024-01-01 00:00:00")],
                                 "dev_id string, fill_level double, time string")
    first = jobs.refresh_bin_snapshot(bins, prev, table, AS_OF, 300)
    second = jobs.refresh_bin_snapshot(bins, store.read_latest(spark, table), table, AS_OF, 300)
    rows = sorted(map(tuple, first.collect()))
    assert rows == [("a", 1.0, "2024-01-01 00:00:00"), ("b", 40.0, "2024-04-30 00:00:00")]
    assert sorted(map(tuple, second.collect())) == rows
    assert store.complete_versions(spark, table) == [1, 2]
    assert "loaded=1 timed=1 located=1" in caplog.text


def test_route_saved_twice_reads_one_copy(spark, scratch):
    zoned = spark.createDataFrame([(0, 0, "a", 0.0, 0.0, 1), (0, 0, "b", 1.0, 1.0, 2)],
                                  "zone_lat bigint, zone_lon bigint, dev_id string, "
                                  "latitude double, longitude double, first_seq bigint")
    route = routing.route_stops(zoned)
    jobs.save_route(route, f"{scratch}/route")
    jobs.save_route(route, f"{scratch}/route")
    stored = jobs.read_route(spark, f"{scratch}/route").collect()
    assert [(r.stop_no, r.dev_id) for r in stored] == [(1, "a"), (2, "b")]


def test_weather_snapshot_unchanged_without_rows(spark, scratch):
    weather = R.weather(spark, [{"seq": 1, "dev_id": "w", "time": "2020-01-01T00:00:00Z",
                                 "lat_long": LOC}])
    out = jobs.refresh_weather_snapshot(weather, f"{scratch}/wx", AS_OF, 300)
    assert out.count() == 0
    assert store.complete_versions(spark, f"{scratch}/wx") == []


def test_backfill_loads_once(spark, scratch):
    backfill = spark.createDataFrame(
        [("2024-02-14T23:51:00+00:00", "d1", "3.21", "1", "", LOC, "bin 1", "19.4"),
         ("2024-02-01T00:00:00+00:00", "d2", "", "", "255", "", "", "x"),
         ("2024-02-01T00:00:01+00:00", "", "", "n/a", "7", "", "", "")],
        "time string, dev_id string, battery string, fill_level string, filllevel string, "
        "lat_long string, sensor_name string, temperature string")
    table = f"{scratch}/history"
    empty = R.bins(spark, [])
    loaded = jobs.load_backfill(empty, backfill, AS_OF, 3, table)
    got = sorted(((r.dev_id, r.fill_level, r.filllevel, r.latitude, r.sensor_name)
                  for r in loaded.collect()), key=str)
    assert got == [("d1", 1.0, None, -37.8, "bin 1"), (None, None, 7.0, None, None)]
    history = spark.read.parquet(table)
    again = jobs.load_backfill(history, backfill, AS_OF, 3, table)
    assert again.count() == 0
    assert spark.read.parquet(table).count() == 2


def test_csv_export_writes_header_even_when_empty(spark, scratch):
    bins = R.bins(spark, [{"seq": 1, "dev_id": "a", "time": "t"}])
    path = jobs.export_csv(bins.where(F.col("dev_id") == "nobody"), f"{scratch}/csv")
    text = "".join(open(p).read() for p in glob.glob(os.path.join(path, "part-*")))
    assert text.splitlines()[0].startswith("seq,dev_id,time")
    back = spark.read.option("header", True).csv(f"{scratch}/csv")
    assert back.count() == 0


def test_relay_sends_each_arrival_once_and_moves_cursor(spark, scratch):
    bins = R.bins(spark, [
        {"seq": 1, "dev_id": "a", "time": "2024-04-30T00:00:00Z"},
        {"seq": 2, "dev_id": "a", "time": "2024-04-30T05:00:00+01:00", "filllevel": 3.0},
        {"seq": 2, "dev_id": "a", "time": "2024-04-30T05:00:00+01:00", "filllevel": 3.0},
        {"seq": 3, "dev_id": None, "time": "2024-04-30T06:00:00.5Z"},
    ])
    out = jobs.relay_new_rows(bins, "2024-04-30 00:00:00", f"{scratch}/topic",
                              f"{scratch}/cursor").orderBy("seq").collect()
    assert [r.seq for r in out] == [2, 3]
    assert {r.next_cursor for r in out} == {dt.datetime(2024, 4, 30, 6, 0, 0, 500000)}
    assert '"sensor_name":null' in out[0].value and '"filllevel":3.0' in out[0].value
    assert spark.read.text(f"{scratch}/topic").count() == 2
    cursor = store.read_latest(spark, f"{scratch}/cursor").first().cursor
    assert cursor == dt.datetime(2024, 4, 30, 6, 0, 0, 500000)
    none = jobs.relay_new_rows(bins, "2024-05-01 00:00:00", None, None)
    assert none.count() == 0


def test_forecast_matches_least_squares(spark):
    rows = []
    t0 = dt.datetime(2024, 4, 29)
    fills = [80.0, 10.0, 15.0, 22.0, 26.0, 35.0]
    for k, f in enumerate(fills):
        t = t0 + dt.timedelta(hours=4 * k)
        rows.append({"seq": k, "dev_id": "a", "time": t.strftime("%Y-%m-%dT%H:%M:%SZ"),
                     "filllevel": f, "lat_long": LOC})
    rows.append({"seq": 99, "dev_id": "a", "time": "2024-04-30T01:00:00Z", "filllevel": 300.0,
                 "lat_long": LOC})
    out = forecast.predict_fill_level(R.bins(spark, rows), AS_OF, horizon_hours=10).first()
    x = np.array([4.0 * k for k in range(1, 6)]) - 4.0
    y = np.array(fills[1:])
    slope = np.polyfit(x, y, 1)[0]
    assert out.readings_used == 5
    assert out.fill_rate_per_hour == pytest.approx(slope)
    # The newest reading is 28 hours older than the run clock.
    assert out.predicted_fill == pytest.approx(min(100.0, 35.0 + (28 + 10) * slope))
    assert out.hours_to_full == pytest.approx((100 - 35.0) / slope - 28)


@pytest.mark.parametrize(("fills", "step", "since_last", "rate"), [
    ([2.0, 30.0, 60.0, 90.0, 5.0, 25.0, 45.0], 10, 0, 2.0),  # emptied after the lowest reading
    ([20.0, 25.0, 30.0], 10, 104, 0.5),  # silent for days, yet filling
])
def test_forecast_starts_at_last_emptying_and_ends_after_the_run_clock(
        spark, fills, step, since_last, rate):
    last = dt.datetime(2024, 5, 1) - dt.timedelta(hours=since_last)
    times = [last - dt.timedelta(hours=step * k) for k in reversed(range(len(fills)))]
    bins = R.bins(spark, [
        {"seq": k, "dev_id": "a", "time": t.strftime("%Y-%m-%dT%H:%M:%SZ"), "filllevel": fill,
         "lat_long": LOC} for k, (t, fill) in enumerate(zip(times, fills))])
    out = forecast.predict_fill_level(bins, AS_OF).first()
    assert out.fill_rate_per_hour == pytest.approx(rate)
    assert out.predicted_fill == pytest.approx(min(100.0, fills[-1] + rate * (since_last + 24)))
    assert forecast.bins_due_for_collection(bins, AS_OF).first().reason == "filling"


def test_bins_due_for_collection(spark):
    t0 = dt.datetime(2024, 4, 30)

    def reading(seq, dev, hours, fill, loc=LOC):
        t = t0 + dt.timedelta(hours=hours)
        return {"seq": seq, "dev_id": dev, "time": t.strftime("%Y-%m-%dT%H:%M:%SZ"),
                "filllevel": fill, "lat_long": loc}

    rows = [reading(1, "full", 0, 85.0),
            reading(2, "fills", 0, 50.0), reading(3, "fills", 10, 70.0),
            reading(4, "slow", 0, 10.0), reading(5, "slow", 10, 11.0),
            reading(6, "nowhere", 0, 95.0, loc=None)]
    out = {r.dev_id: r for r in forecast.bins_due_for_collection(
        R.bins(spark, rows), AS_OF).collect()}
    assert set(out) == {"full", "fills"}
    assert out["full"].reason == "full"
    assert out["fills"].reason == "filling"
    # 80 % was reached 5 hours after the last reading, before the run clock.
    assert out["fills"].hours_to_threshold == 0.0


def test_zone_collection_plan_routes_only_due_bins(spark):
    rows = [
        {"seq": 1, "dev_id": "a", "time": "2024-04-30T00:00:00Z", "filllevel": 90.0,
         "lat_long": "0.001, 0.001"},
        {"seq": 2, "dev_id": "b", "time": "2024-04-30T00:00:00Z", "filllevel": 95.0,
         "lat_long": "0.003, 0.001"},
        {"seq": 3, "dev_id": "c", "time": "2024-04-30T00:00:00Z", "filllevel": 10.0,
         "lat_long": "0.002, 0.001"},
    ]
    out = forecast.zone_collection_plan(R.bins(spark, rows), AS_OF).orderBy("stop_no").collect()
    assert [(r.stop_no, r.dev_id, r.reason) for r in out] == [(1, "a", "full"), (2, "b", "full")]
    assert out[1].leg_distance == pytest.approx(0.002)


def test_command_line_runner(spark, data_root, scratch, capsys):
    from kerbside.__main__ import main
    from kerbside.session import CLUSTER_SETTINGS

    before = {k: spark.conf.get(k, None) for k in CLUSTER_SETTINGS}
    try:
        assert main(["--list"]) == 0
        assert "latest_fill_per_bin" in capsys.readouterr().out.split()
        assert main(["sensor_count", f"{data_root}/sf0.001", f"{scratch}/out"]) == 0
        assert spark.read.parquet(f"{scratch}/out").first().sensors > 0
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
