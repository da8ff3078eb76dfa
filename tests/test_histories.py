"""Merged feeds, forecast test, replayed snapshots, streamed totals and the first start."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from kerbside.operators.backtest import backtest_fill_forecast
from kerbside.operators.feeds import merge_feeds
from kerbside.plans import catalog, jobs
from kerbside.sources import store
from kerbside.sources.tables import BIN_BACKFILL, read_table
from kerbside.streaming import footfall, ingest
from tests import rows


@pytest.fixture()
def root(data_root) -> str:
    return f"{data_root}/sf0.001"


def as_rows(frame):
    return sorted(map(tuple, frame.collect()), key=str)


def test_readings_meet_the_last_weather_and_their_hour(spark):
    def reading(seq, time, fill=50.0):
        return {"seq": seq, "dev_id": "b", "time": time, "filllevel": fill, "lat_long": "1, 2"}

    bins = rows.bins(spark, [
        reading(1, "2024-01-01T00:59:59Z"), reading(2, "2024-01-01T01:00:00Z"),
        reading(2, "2024-01-01T01:00:00Z"), reading(3, "2024-01-01T01:00:30Z"),
        reading(4, "2024-03-01T09:30:00Z"), reading(5, "2024-03-01T09:30:00Z", 101.0)])
    weather = rows.weather(spark, [
        {"seq": 9, "time": "2024-01-01T01:00:00Z", "airtemp": 20.0, "windspeed": 3.0, "lat_long": "1, 2"},
        {"seq": 8, "time": "2024-01-01T01:00:20Z", "airtemp": None, "windspeed": 4.0, "lat_long": "1, 2"}])
    events = rows.footfall_events(spark, [
        (1, "p", "2024-01-01T12:05:00+11:00", "r", "7"), (2, "q", "2024-01-01T01:59:00Z", None, "4"),
        (3, "q", "2024-01-01T01:10:00Z", "r", "-1")])
    found = {r.seq: (r.airtemp, r.windspeed, r.visitors) for r in merge_feeds(bins, weather, events).collect()}
    assert found == {1: (None, None, None), 2: (20.0, 3.0, 11), 3: (None, 4.0, 11), 4: (None, 4.0, None)}


def sawtooth(hours: int) -> list[dict]:
    """A bin that fills by two points an hour and is emptied when it is full."""
    start = dt.datetime(2024, 3, 20)
    return [{"seq": k, "dev_id": "b", "filllevel": float(2 * k % 100),
             "time": (start + dt.timedelta(hours=k)).isoformat() + "Z"} for k in range(hours)]


def test_forecast_follows_the_rate_and_sees_no_later_reading(spark):
    history = sawtooth(400)
    found = {r.time: r for r in backtest_fill_forecast(rows.bins(spark, history), "2024-04-01").collect()}
    assert len(found) == 400 - 12 * 24
    assert all(abs(r.actual - r.predicted) < 1e-6 or r.predicted > 100 - 1e-6 for r in found.values())
    time = dt.datetime(2024, 4, 3, 5)
    last = time - dt.timedelta(hours=24)
    assert found[time].last_time == last
    changed = [row if row["time"] <= last.isoformat() + "Z" or row["time"] == time.isoformat() + "Z"
               else {**row, "filllevel": 1.0} for row in history]
    again = {r.time: r for r in backtest_fill_forecast(rows.bins(spark, changed), "2024-04-01").collect()}
    assert again[time] == found[time]


def test_forecast_halves_the_error_of_the_last_value(spark, root):
    found = catalog.backtest_fill_forecast(spark, root).collect()
    error = sum(abs(r.actual - r.predicted) for r in found)
    assert found and error <= 0.5 * sum(abs(r.actual - r.last_value) for r in found)
    assert all(0 <= r.predicted <= 100 for r in found)


def test_replay_goes_on_from_the_stored_snapshot(spark, root, scratch):
    run = scratch[-8:]
    whole = as_rows(catalog.replay_snapshot_runs(spark, root))
    first = as_rows(catalog.replay_snapshot_runs(spark, root, run, last="2024-03-01"))
    rest = as_rows(catalog.replay_snapshot_runs(spark, root, run, first="2024-03-02"))
    assert first and rest and sorted(first + rest, key=str) == whole
    assert catalog.replay_snapshot_runs(spark, root, run, first="2024-05-01").count() == 0


def counter_message(offset, dev_id, region, time, count):
    value = json.dumps({"dev_id": dev_id, "region": region, "datetime": time, "numVisitors": count})
    return ("pedestrian_data", 0, offset, dt.datetime(2024, 1, 2), value)


def test_retried_messages_count_once_over_batches_and_restarts(spark, scratch):
    sent = [("p", "r", "2024-01-01T01:05:00Z", 3), (None, "r", "2024-01-01T01:05:00Z", 3),
            ("p", "r ", "2024-01-01T01:05:00Z", 1), ("p", "r", "2024-01-01T02:00:00Z", 5)]
    late = [sent[0], sent[1], ("p", "r", "2023-12-01T01:00:00Z", 2), ("q", "r", "2024-01-01T01:59:59Z", 4),
            ("q", None, "2024-01-01T01:00:00Z", 4), ("q", "r", "junk", 4), ("q", "r", sent[0][2], -1)]
    path, table = f"{scratch}/log", f"{scratch}/table"
    for k, batch in enumerate([sent, late, sent + late]):  # each is drained by a restarted query
        rows.messages(spark, [counter_message(100 * k + i, *row) for i, row in enumerate(batch)]) \
            .repartition(3).write.mode("append").parquet(path)
        footfall.keep_hourly_footfall(ingest.read_messages(spark, path, 1), table, f"{scratch}/checkpoint",
                                      compact_every=2).awaitTermination()
    found = {(r.region, r.hour.isoformat()): (r.messages, r.visitors)
             for r in footfall.read_hourly_footfall(spark, table).collect()}
    assert found == {("r", "2024-01-01T01:00:00"): (3, 10), ("r ", "2024-01-01T01:00:00"): (1, 1),
                     ("r", "2024-01-01T02:00:00"): (1, 5), ("r", "2023-12-01T01:00:00"): (1, 2)}


def test_first_start_goes_on_where_it_broke_off(spark, root, scratch, monkeypatch):
    def start():
        return jobs.first_start(read_table(spark, root, "bin_backfill"), "2024-02-15", 3, 300, 256, scratch)

    with monkeypatch.context() as broken:
        broken.setattr(jobs.snapshots, "merge_fill_snapshot", None)
        with pytest.raises(TypeError):
            start()
    history = as_rows(store.read_latest(spark, f"{scratch}/history"))
    first = as_rows(start())
    assert history and first == as_rows(catalog.first_start(spark, root))
    assert as_rows(start()) == first
    assert as_rows(store.read_latest(spark, f"{scratch}/history")) == history
    assert store.read_latest(spark, f"{scratch}/route").count() == len(first)
    nothing = spark.createDataFrame([], BIN_BACKFILL)
    assert jobs.first_start(nothing, "2024-02-15", 3, 300, 256, f"{scratch}/none").count() == 0


def test_forecast_parses_the_readings_once(spark, scratch):
    rows.bins(spark, sawtooth(400)).write.parquet(f"{scratch}/bins")
    found = backtest_fill_forecast(spark.read.parquet(f"{scratch}/bins"), "2024-04-01")
    assert not [name for name in found.inputFiles() if f"{scratch}/bins" in name]


def test_replays_are_found_by_more_tasks_in_a_longer_history(spark, monkeypatch):
    monkeypatch.setattr(jobs, "TASK_READINGS", 10)
    once = jobs.without_replays(rows.bins(spark, sawtooth(200) + sawtooth(50)))
    assert once.count() == 200
    assert once.select(F.spark_partition_id()).distinct().count() > spark.sparkContext.defaultParallelism
