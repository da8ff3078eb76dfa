"""Jobs called twice under one run name continue from the state they left; empty inputs work."""

from __future__ import annotations

import pytest

from kerbside.plans import catalog, jobs
from kerbside.sources.files import write_portal_csv
from kerbside.sources.tables import BIN_BACKFILL, FEED_MESSAGES


@pytest.fixture()
def root(data_root) -> str:
    return f"{data_root}/sf0.001"


@pytest.mark.parametrize("job", [catalog.register_bins, catalog.register_stations,
                                 catalog.relay_new_readings])
def test_second_run_finds_nothing_new(spark, root, scratch, job):
    assert job(spark, root, run=scratch[-8:]).count() > 0
    assert job(spark, root, run=scratch[-8:]).count() == 0
    assert job(spark, root).count() > 0


def test_restarted_stream_adds_no_rows(spark, root, scratch):
    first = catalog.ingest_pedestrian_feed(spark, root, run=scratch[-8:]).count()
    assert catalog.ingest_pedestrian_feed(spark, root, run=scratch[-8:]).count() == first > 0


def test_one_current_route_is_readable(spark, root, scratch):
    planned = catalog.plan_collection_route(spark, root, run=scratch[-8:])
    catalog.plan_collection_route(spark, root, run=scratch[-8:])
    stored = catalog.read_route(spark, root, run=scratch[-8:])
    assert sorted(stored.collect()) == sorted(planned.collect())


def test_snapshot_continues_from_its_last_version(spark, root, scratch):
    first = catalog.refresh_bin_snapshot(spark, root, run=scratch[-8:])
    later = catalog.refresh_bin_snapshot(spark, root, run=scratch[-8:], as_of="2030-01-01")
    assert sorted(later.collect()) == sorted(first.collect())


def test_streams_over_an_empty_log(spark, scratch):
    spark.createDataFrame([], FEED_MESSAGES).write.parquet(f"{scratch}/feed_messages.parquet")
    for name in ("bin_registry", "station_registry"):
        schema = "id bigint, dev_id string, sensor_name string, latitude double, longitude double"
        spark.createDataFrame([(1, "a", "b", 1.0, 2.0)], schema).write.parquet(
            f"{scratch}/{name}.parquet")
    assert catalog.ingest_bin_feed(spark, scratch).count() == 0
    assert catalog.stream_bin_status(spark, scratch).count() == 0
    assert catalog.stream_registry(spark, scratch).count() == 1


def test_imported_csv_keeps_every_value(spark, scratch):
    # Values made up to hold everything that CSV has to quote.
    odd = [' a "b"; c\\', "line\nbreak", "line\r\nbreak", "", None, '"', "\u00e9 ",
           '{"lat": 1, "lon": 2}']
    rows = [("2024-02-14T23:51:00+00:00", name, "3.5", "n/a", "", name, name, "1") for name in odd]
    write_portal_csv(spark.createDataFrame(rows, BIN_BACKFILL), f"{scratch}/csv")
    loaded = jobs.import_portal_csv(spark, f"{scratch}/csv", f"{scratch}/history", multi_line=True).collect()
    assert sorted(str(r.sensor_name) for r in loaded) == sorted(str(v or None) for v in odd)
    assert all(r.dev_id == r.sensor_name == r.lat_long for r in loaded)
    assert {(r.battery, r.fill_level, r.filllevel, r.temperature) for r in loaded} == {
        (3.5, None, None, 1.0)}
    assert spark.read.parquet(f"{scratch}/history").count() == len(odd)
