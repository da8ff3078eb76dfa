"""Plan checks: Python only where intended, partial aggregation, no all-pairs joins."""

from __future__ import annotations

import pytest

from kerbside.plans import catalog

PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "FlatMapGroupsInPandas", "MapInPandas")
# Queries whose plans run Python on purpose: the per-zone solvers and the Poisson draws.
PYTHON_QUERIES = {"zone_assignment", "zone_route", "fill_footfall_hourly", "fill_footfall_5min"}
PLAIN_QUERIES = [
    "parse_time", "parse_location", "unwrap_date", "merge_fill_level", "recent_readings",
    "clean_bins", "clean_weather", "dedupe_weather", "valid_devices", "union_history",
    "scan_pedestrians", "clean_pedestrians", "footfall_profile", "footfall_pivot",
    "expected_footfall", "footfall_quantiles", "latest_fill_per_bin", "device_locations",
    "latest_rows_with_ties", "newest_readings", "newest_footfall", "sensor_count",
    "stage_counts", "late_arrivals", "sensor_fault_report", "stale_devices",
    "registry_conflicts", "bin_status_list", "weather_status_list", "pedestrian_status_list",
    "pairwise_distances", "zone_fill_summary", "quarantine_messages", "predict_fill_level",
    "registry_drift", "bin_details", "weather_details", "arrival_bursts",
    "approx_device_count", "zone_assignment", "fill_footfall_hourly",
    "weather_hourly_summary", "footfall_anomalies", "bins_due_for_collection",
]


def _plan(spark, root, name):
    df = getattr(catalog, name)(spark, root)
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def root(data_root):
    return f"{data_root}/sf0.001"


@pytest.mark.parametrize("name", PLAIN_QUERIES)
def test_no_python_outside_solvers_and_no_all_pairs(spark, root, name):
    plan = _plan(spark, root, name)
    uses_python = any(node in plan for node in PYTHON_NODES)
    assert uses_python == (name in PYTHON_QUERIES)
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan


@pytest.mark.parametrize("name", ["latest_fill_per_bin", "bin_status_list", "device_locations",
                                  "weather_status_list", "pedestrian_status_list",
                                  "clean_weather"])
def test_latest_per_key_aggregates_before_the_shuffle(spark, root, name):
    plan = _plan(spark, root, name)
    assert "partial_max_by" in plan or "partial_min_by" in plan


@pytest.mark.parametrize("name", ["late_arrivals", "arrival_bursts"])
def test_running_scans_are_bucketed(spark, root, name):
    plan = _plan(spark, root, name)
    windows = [line for line in plan.splitlines() if "Window [" in line]
    assert windows
    assert any("_bucket" in line for line in windows)


def test_lookups_push_the_device_filter_to_the_scan(spark, root):
    plan = _plan(spark, root, "bin_status_lookup")
    assert "EqualTo(dev_id,lvl7-1a9599)" in plan.split("PushedFilters: ")[1].split("]")[0]


@pytest.mark.parametrize("name, unused", [
    ("latest_fill_per_bin", ["temperature", "battery", "distance", "sensor_name"]),
    ("sensor_count", ["time", "lat_long", "temperature", "filllevel"]),
    ("footfall_profile", []),
    ("device_locations", ["temperature", "battery", "distance", "filllevel", "fill_level"]),
])
def test_scans_read_only_the_columns_used(spark, root, name, unused):
    plan = _plan(spark, root, name)
    schemas = [part.split("\n")[0] for part in plan.split("ReadSchema: ")[1:]]
    assert schemas
    for schema in schemas:
        for column in unused:
            assert f"{column}:" not in schema
