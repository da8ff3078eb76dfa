"""The typed, date-partitioned history gives the same answers with pruned reads."""

from __future__ import annotations

from kerbside.operators import routing, snapshots
from kerbside.sources.history import lookback_start, read_typed_history, write_typed_history
from kerbside.sources.tables import read_table

AS_OF = "2024-05-01 00:00:00"


def test_lookback_jobs_on_typed_history(spark, data_root, scratch):
    raw = read_table(spark, f"{data_root}/sf0.01", "bin_readings")
    path = f"{scratch}/history"
    write_typed_history(raw.distinct(), path)
    recent = read_typed_history(spark, path, lookback_start(AS_OF, 300))

    want = sorted(map(tuple, snapshots.latest_fill_per_bin(raw, AS_OF).collect()), key=str)
    got_df = snapshots.latest_fill_per_bin(recent, AS_OF)
    assert sorted(map(tuple, got_df.collect()), key=str) == want

    want_loc = sorted(map(tuple, routing.device_locations(raw, AS_OF).collect()))
    got_loc = sorted(map(tuple, routing.device_locations(recent, AS_OF).collect()))
    assert got_loc == want_loc

    plan = got_df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(event_date" in plan
    assert "GreaterThanOrEqual(time," in plan
    assert "(event_date" in plan and ">= 2024-04-18)" in plan
    days = recent.select("event_date").distinct().count()
    assert days < spark.read.parquet(path).select("event_date").distinct().count()
