"""Bucketed running aggregates: late arrivals and arrival bursts against brute force."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from kerbside.operators import monitoring
from kerbside.streaming.bursts import arrival_bursts
from tests import rows as R

BASE = dt.datetime(2024, 1, 1)


def _random_bins(rng, n):
    out = []
    for seq in range(n):
        dev = "hot" if rng.random() < 0.4 else f"d{rng.randint(0, 5)}"
        t = BASE + dt.timedelta(minutes=seq * 5 - rng.choice([0, 0, 0, 90, 600]))
        out.append({"seq": seq, "dev_id": dev, "time": t.strftime("%Y-%m-%dT%H:%M:%SZ")})
        if rng.random() < 0.1:
            out.append(dict(out[-1]))  # a replayed copy of the same message
    return out


def _late_brute_force(rows):
    seen = {}
    for r in rows:
        seen[r["seq"]] = r
    ordered = sorted(seen.values(), key=lambda r: r["seq"])
    newest, out = {}, {}
    for r in ordered:
        t = dt.datetime.strptime(r["time"], "%Y-%m-%dT%H:%M:%SZ")
        prev = newest.get(r["dev_id"])
        if prev is not None and prev > t:
            out[r["seq"]] = (prev, int((prev - t).total_seconds()))
        newest[r["dev_id"]] = t if prev is None else max(prev, t)
    return out


def test_late_arrivals_match_brute_force_across_buckets(spark):
    rng = random.Random(3)
    rows = _random_bins(rng, 400)
    df = R.bins(spark, rows)
    got = {r.seq: (r.newer_time, r.lateness_seconds)
           for r in monitoring.late_arrivals(df, seq_bucket=16).collect()}
    assert got == _late_brute_force(rows)
    assert got


def _bursts_brute_force(times, gap, cap):
    bursts = []
    prev = None
    for t in times:
        if prev is None or (t - prev).total_seconds() > gap or bursts[-1][2] >= cap:
            bursts.append([t, t, 1])
        else:
            bursts[-1][1] = t
            bursts[-1][2] += 1
        prev = t
    return [(i + 1, b[0], b[1], b[2]) for i, b in enumerate(bursts)]


def test_burst_example_gap_is_exclusive(spark):
    msgs = R.messages(spark, [("bins", 0, i, BASE + dt.timedelta(seconds=s), None)
                              for i, s in enumerate([0, 5, 11])])
    out = arrival_bursts(msgs).orderBy("burst_no").collect()
    assert [(r.burst_no, r.messages) for r in out] == [(1, 2), (2, 1)]


def test_bursts_match_brute_force(spark):
    rng = random.Random(11)
    rows, expected = [], {}
    for topic in ["bins", "weather"]:
        t = BASE
        times = []
        for i in range(700):
            t += dt.timedelta(seconds=rng.choice([0, 1, 2, 5, 5.5, 30, 4000]))
            times.append(t)
            rows.append((topic, rng.randint(0, 2), i, t, "x"))
        expected[topic] = _bursts_brute_force(times, 5, 100)
    msgs = R.messages(spark, rows)
    out = arrival_bursts(msgs, bucket_seconds=60).collect()
    for topic in expected:
        got = sorted((r.burst_no, r.first_arrival, r.last_arrival, r.messages)
                     for r in out if r.topic == topic)
        assert got == expected[topic]


def test_approx_device_count_close_to_exact(spark):
    bins = R.bins(spark, [{"seq": i, "dev_id": f"b{i % 300}",
                           "time": f"2024-01-0{1 + i % 2}T10:00:00Z"} for i in range(3000)])
    weather = R.weather(spark, [{"seq": 1, "dev_id": "w", "time": "2024-01-01T00:00:00Z"},
                                {"seq": 2, "dev_id": "w", "time": "bad"}])
    events = R.footfall_events(spark, [(1, "p", "2024-01-01T23:30:00.5-01:00", "r", "1")])
    out = {(r.feed, r.day): r.approx_devices
           for r in monitoring.approx_device_count(bins, weather, events).collect()}
    assert set(out) == {("bins", dt.date(2024, 1, 1)), ("bins", dt.date(2024, 1, 2)),
                        ("weather", dt.date(2024, 1, 1)), ("pedestrians", dt.date(2024, 1, 2))}
    assert abs(out[("bins", dt.date(2024, 1, 1))] - 150) <= 0.05 * 150
    assert out[("weather", dt.date(2024, 1, 1))] == 1.0


def test_fault_report_counts_distinct_arrivals(spark):
    df = R.bins(spark, [
        {"seq": 1, "dev_id": "a", "distance": 65535, "time": "2024-01-01T00:00:00Z"},
        {"seq": 1, "dev_id": "a", "distance": 65535, "time": "2024-01-01T00:00:00Z"},
        {"seq": 2, "dev_id": "a", "filllevel": 255.0, "time": "junk"},
        {"seq": 3, "dev_id": "a", "fill_level": 10.0},
        {"seq": 4, "dev_id": "b", "fill_level": 10.0},
    ])
    out = monitoring.sensor_fault_report(df).collect()
    assert [(r.dev_id, r.readings, r.fault_readings, r.last_fault_time) for r in out] == [
        ("a", 3, 2, dt.datetime(2024, 1, 1))]
    assert df.where(F.col("dev_id") == "b").count() == 1
