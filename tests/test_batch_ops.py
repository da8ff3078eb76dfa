"""Edge cases of cleaning, status, snapshots and registry on small built tables."""

from __future__ import annotations

import datetime as dt

from kerbside.operators import cleaning, monitoring, registry, snapshots, status
from tests import rows as R

AS_OF = "2024-05-01 00:00:00"
LOC = "-37.8, 144.9"


def _sorted(df, *cols):
    return [tuple(r) for r in df.orderBy(*cols).collect()]


def test_merge_fill_checks_range_after_merge(spark):
    df = R.bins(spark, [
        {"seq": 1, "filllevel": 0.0, "fill_level": 5.0},
        {"seq": 2, "filllevel": 100.0, "fill_level": 5.0},
        {"seq": 3, "filllevel": None, "fill_level": 40.0},
        {"seq": 4, "filllevel": 255.0, "fill_level": 40.0},
        {"seq": 5},
    ])
    out = _sorted(cleaning.merge_fill_level(df).select("seq", "fill_level"), "seq")
    assert out == [(1, 0.0), (2, 100.0), (3, 40.0)]


def test_lookback_keeps_threshold_and_future(spark):
    df = R.bins(spark, [
        {"seq": 1, "time": "2024-04-18T12:00:00Z"},
        {"seq": 2, "time": "2024-04-18T11:59:59Z"},
        {"seq": 3, "time": "2024-05-02T00:00:00Z"},
    ])
    assert [r.seq for r in cleaning.recent_readings(df, AS_OF).orderBy("seq").collect()] == [1, 3]


def test_newest_reading_wins_not_last_arrival(spark):
    df = R.bins(spark, [
        {"seq": 1, "dev_id": "a", "time": "2024-04-30T10:00:00Z", "filllevel": 80.0,
         "lat_long": LOC},
        {"seq": 2, "dev_id": "a", "time": "2024-04-30T09:00:00Z", "filllevel": 20.0,
         "lat_long": LOC},
    ])
    latest = snapshots.latest_fill_per_bin(df, AS_OF).collect()
    assert [(r.dev_id, r.fill_level) for r in latest] == [("a", 80.0)]
    st = status.bin_status_list(df).collect()
    assert [(r.id, r.fillLevel) for r in st] == [("a", 80.0)]
    last_arrival = status.bin_status_list(df, order="arrival").collect()
    assert [(r.id, r.fillLevel) for r in last_arrival] == [("a", 20.0)]


def test_status_prefers_valid_time_and_greater_seq(spark):
    df = R.bins(spark, [
        {"seq": 5, "dev_id": "a", "time": "junk", "filllevel": 1.0},
        {"seq": 1, "dev_id": "a", "time": "2024-01-01T00:00:00Z", "filllevel": 2.0},
        {"seq": 2, "dev_id": "b", "time": "2024-01-01T00:00:00Z", "filllevel": 3.0},
        {"seq": 3, "dev_id": "b", "time": "2024-01-01T00:00:00Z", "filllevel": 255.0},
        {"seq": 4, "dev_id": "c", "time": None, "filllevel": 7.0},
        {"seq": 6, "dev_id": None, "time": "2024-01-01T00:00:00Z", "filllevel": 9.0},
    ])
    out = _sorted(status.bin_status_list(df).select("id", "fillLevel", "lastEdit"), "id")
    assert out == [("a", 2.0, dt.datetime(2024, 1, 1)), ("b", 255.0, dt.datetime(2024, 1, 1)),
                   ("c", 7.0, None)]


def test_unknown_device_gives_no_rows(spark):
    df = R.bins(spark, [{"seq": 1, "dev_id": "a", "time": "2024-01-01T00:00:00Z"}])
    reg = R.registry(spark, [(1, "a", "bin a", 1.0, 2.0)])
    assert status.bin_status_lookup(df, "zzz").count() == 0
    assert status.bin_details(df, reg, "zzz").count() == 0
    assert registry.registry_lookup(reg, "zzz").count() == 0


def test_details_use_first_registration(spark):
    df = R.bins(spark, [{"seq": 1, "dev_id": "a", "time": "2024-01-01T00:00:00Z"},
                        {"seq": 2, "dev_id": "x", "time": "2024-01-01T00:00:00Z"}])
    reg = R.registry(spark, [(7, "a", "second", 5.0, 6.0), (3, "a", "first", None, None),
                             (9, "b", "no readings", 1.0, 1.0)])
    out = status.bin_details(df, reg).collect()
    assert [(r.id, r.sensorName, r.latitude) for r in out] == [("a", "first", None)]


def test_region_with_colon_kept_whole(spark):
    ev = R.footfall_events(spark, [
        (1, "p", "2024-01-01T11:05:00.861123+11:00", "north:gate", "14.0"),
        (2, "p", "2024-01-01T11:10:00.000001+11:00", "north:gate", " 3"),
        (3, "p", None, "north:gate", "99"),
    ])
    out = status.pedestrian_status_lookup(ev, "p", "north:gate").collect()
    assert [(r.region, r.numVisitors) for r in out] == [("north:gate", 3)]


def test_weather_dedupe_ignores_station(spark):
    df = R.weather(spark, [
        {"seq": 2, "dev_id": "s1", "time": "2024-01-01T00:00:00Z", "lat_long": LOC,
         "airtemp": 1.0},
        {"seq": 1, "dev_id": "s2", "time": "2024-01-01T00:00:00+00:00", "lat_long": None,
         "airtemp": 2.0},
        {"seq": 3, "dev_id": "s3", "time": "2024-01-01T00:00:00Z", "lat_long": LOC,
         "airtemp": 3.0},
    ])
    assert [r.seq for r in cleaning.dedupe_weather(df).collect()] == [1]
    cleaned = cleaning.clean_weather(df).collect()
    assert [(r.seq, r.airtemp) for r in cleaned] == [(2, 1.0)]


def test_register_bins_first_valid_row_wins(spark):
    df = R.bins(spark, [
        {"seq": 5, "dev_id": "new", "sensor_name": "later", "lat_long": LOC},
        {"seq": 2, "dev_id": "new", "sensor_name": "first", "lat_long": "junk"},
        {"seq": 1, "dev_id": "new", "sensor_name": None},
        {"seq": 3, "dev_id": "known", "sensor_name": "k"},
        {"seq": 4, "dev_id": "empty", "sensor_name": ""},
        {"seq": 6, "dev_id": "", "sensor_name": "blank id"},
    ])
    reg = R.registry(spark, [(1, "known", "k", None, None)])
    out = registry.register_bins(df, reg).collect()
    assert [(r.dev_id, r.sensor_name, r.latitude, r.first_seq) for r in out] == [
        ("new", "first", None, 2)]


def test_snapshot_merge_keeps_unseen_bins(spark):
    prev = spark.createDataFrame([("a", 10.0, "2024-01-01 00:00:00"),
                                  ("b", 20.0, "2024-01-01 00:00:00")],
                                 "dev_id string, fill_level double, time string")
    new = spark.createDataFrame([("b", 30.0, dt.datetime(2024, 4, 30, 1, 2, 3, 999000)),
                                 (None, 1.0, dt.datetime(2024, 4, 30))],
                                "dev_id string, fill_level double, time timestamp")
    out = _sorted(snapshots.merge_fill_snapshot(prev, new), "dev_id")
    assert out == [("a", 10.0, "2024-01-01 00:00:00"), ("b", 30.0, "2024-04-30 01:02:03")]


def test_sensor_count_counts_null_and_empty(spark):
    df = R.bins(spark, [{"seq": 1, "dev_id": None}, {"seq": 2, "dev_id": ""},
                        {"seq": 3, "dev_id": "a"}, {"seq": 4, "dev_id": "A"},
                        {"seq": 5, "dev_id": "a "}, {"seq": 6, "dev_id": None}])
    assert monitoring.sensor_count(df).first().sensors == 5


def test_latest_rows_keep_ties_once(spark):
    t = "2024-01-01T00:00:00Z"
    df = R.bins(spark, [{"seq": 1, "dev_id": "a", "time": t}, {"seq": 1, "dev_id": "a", "time": t},
                        {"seq": 2, "dev_id": "a", "time": "2024-01-01T11:00:00+11:00"},
                        {"seq": 3, "dev_id": "a", "time": "2023-12-31T00:00:00Z"}])
    assert [r.seq for r in monitoring.latest_rows_with_ties(df).orderBy("seq").collect()] == [1, 2]
