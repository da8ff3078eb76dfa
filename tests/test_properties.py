"""Latest-per-key results equal brute force with a hot key and survive repartitioning."""

from __future__ import annotations

import datetime as dt
import random

from kerbside.operators import snapshots, status
from tests import rows as R

AS_OF = "2024-05-01 00:00:00"


def _readings(seed, n=600):
    rng = random.Random(seed)
    base = dt.datetime(2024, 4, 20)
    out = []
    for seq in range(n):
        dev = "hot" if rng.random() < 0.34 else rng.choice(["a", "b", "", None])
        t = base + dt.timedelta(minutes=rng.randint(0, 20000))
        spelled = rng.choice([t.strftime("%Y-%m-%dT%H:%M:%SZ"),
                              (t + dt.timedelta(hours=10)).strftime("%Y-%m-%dT%H:%M:%S+10:00"),
                              "junk"])
        out.append({"seq": seq, "dev_id": dev, "time": spelled,
                    "filllevel": rng.choice([None, 50.0, 101.0, float(rng.randint(0, 100))]),
                    "fill_level": float(rng.randint(0, 100)),
                    "lat_long": rng.choice(["-37.8, 144.9", None, "NaN, 1"])})
    return out


def _instant(text):
    if text == "junk":
        return None
    if text.endswith("Z"):
        return dt.datetime.strptime(text, "%Y-%m-%dT%H:%M:%SZ")
    return dt.datetime.strptime(text[:19], "%Y-%m-%dT%H:%M:%S") - dt.timedelta(hours=10)


def _brute_latest_fill(rows):
    threshold = dt.datetime(2024, 4, 18, 12)
    best = {}
    for r in rows:
        t = _instant(r["time"])
        fill = r["filllevel"] if r["filllevel"] is not None else r["fill_level"]
        if (t is None or r["lat_long"] != "-37.8, 144.9" or fill is None
                or not 0 <= fill <= 100 or t < threshold):
            continue
        key = (t, r["seq"])
        cur = best.get(r["dev_id"])
        if cur is None or key > cur[0]:
            best[r["dev_id"]] = (key, fill, max(t, cur[2]) if cur else t)
        elif t > cur[2]:
            best[r["dev_id"]] = (cur[0], cur[1], t)
    return {k: (v[1], v[2]) for k, v in best.items()}


def test_latest_fill_with_a_hot_bin_matches_brute_force(spark):
    rows = _readings(1)
    df = R.bins(spark, rows)
    want = _brute_latest_fill(rows)
    for frame in (df, df.repartition(7), df.repartition(3, "dev_id")):
        got = {r.dev_id: (r.fill_level, r.time)
               for r in snapshots.latest_fill_per_bin(frame, AS_OF).collect()}
        assert got == want


def test_status_with_a_hot_bin_matches_brute_force(spark):
    rows = _readings(2)
    best = {}
    for r in rows:
        if r["dev_id"] is None:
            continue
        t = _instant(r["time"])
        key = (t is not None, t or dt.datetime.min, r["seq"])
        if r["dev_id"] not in best or key > best[r["dev_id"]][0]:
            best[r["dev_id"]] = (key, r["filllevel"])
    df = R.bins(spark, rows).repartition(5)
    got = {r.id: r.fillLevel for r in status.bin_status_list(df).collect()}
    assert got == {k: v[1] for k, v in best.items()}
