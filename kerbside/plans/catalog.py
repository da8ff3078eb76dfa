"""Named queries over a folder of sensor tables.

Each function takes a session and the folder holding the tables
(``<root>/<table>.parquet``) and returns a DataFrame; jobs that must leave
durable output also write it (snapshots, routes, histories, registries)
under the session's shared checkpoint folder before returning the result.

Such a job takes the name of a ``run``: calls with the same name continue
from each other's state (snapshot, registry additions, cursor, checkpoint).
Without a name a call starts afresh.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.operators import (
    backtest, city_route, cleaning, emptyings, exports, feeds, footfall, forecast, monitoring,
    neighbours, registry, routing, service, snapshots, status, weather,
)
from kerbside.plans import jobs
from kerbside.plans import settings as S
from kerbside.session import job_dir, use_utc
from kerbside.sources import store
from kerbside.sources.history import read_typed_history
from kerbside.sources.tables import read_table, table_path
from kerbside.streaming import bursts, decode, ingest, periods
from kerbside.streaming import footfall as live_footfall
from kerbside.streaming import status as live

# Devices looked up by the single-device endpoints when no id is given: the
# busiest bin, station and counter of the city feeds.
HOT_BIN = "lvl7-1a9599"
HOT_STATION = "atm41-399999"
HOT_COUNTER = "ped-399999"


def _bins(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, root, "bin_readings")


def _weather(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, root, "weather_readings")


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, root, name)


# Cleaning -------------------------------------------------------------------

def parse_time(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.parse_time(_bins(spark, root))


def parse_location(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.parse_location(_bins(spark, root))


def unwrap_date(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.unwrap_dates(_bins(spark, root))


def merge_fill_level(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.merge_fill_level(_bins(spark, root))


def recent_readings(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.recent_readings(_bins(spark, root), S.AS_OF, S.LOOKBACK_HOURS)


def clean_bins(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.clean_bins(_bins(spark, root))


def clean_weather(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.clean_weather(_weather(spark, root))


def dedupe_weather(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.dedupe_weather(_weather(spark, root))


def valid_devices(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.valid_devices(_bins(spark, root))


def union_history(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.union_history(_bins(spark, root), _table(spark, root, "bin_backfill"))


def scan_bins(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.scan_bins(_bins(spark, root))


def scan_weather(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.scan_weather(_weather(spark, root))


# Snapshots and status -------------------------------------------------------

def latest_fill_per_bin(spark: SparkSession, root: str) -> DataFrame:
    return snapshots.latest_fill_per_bin(_bins(spark, root), S.AS_OF, S.LOOKBACK_HOURS)


def bin_status_list(spark: SparkSession, root: str) -> DataFrame:
    return status.bin_status_list(_bins(spark, root))


def weather_status_list(spark: SparkSession, root: str) -> DataFrame:
    return status.weather_status_list(_weather(spark, root))


def pedestrian_status_list(spark: SparkSession, root: str) -> DataFrame:
    return status.pedestrian_status_list(_table(spark, root, "footfall_events"))


def bin_details(spark: SparkSession, root: str) -> DataFrame:
    return status.bin_details(_bins(spark, root), _table(spark, root, "bin_registry"))


def weather_details(spark: SparkSession, root: str) -> DataFrame:
    return status.weather_details(_weather(spark, root), _table(spark, root, "station_registry"))


def bin_status_lookup(spark: SparkSession, root: str, dev_id: str = HOT_BIN) -> DataFrame:
    return status.bin_status_lookup(_bins(spark, root), dev_id)


def weather_status_lookup(spark: SparkSession, root: str,
                          dev_id: str = HOT_STATION) -> DataFrame:
    return status.weather_status_lookup(_weather(spark, root), dev_id)


def pedestrian_status_lookup(spark: SparkSession, root: str, dev_id: str = HOT_COUNTER,
                             region: str = "north:gate") -> DataFrame:
    return status.pedestrian_status_lookup(_table(spark, root, "footfall_events"), dev_id,
                                           region)


# Registry -------------------------------------------------------------------

def register_bins(spark: SparkSession, root: str, run: str | None = None) -> DataFrame:
    """New bins, appended to the run's registry additions."""
    return jobs.register_new(registry.register_bins, _bins(spark, root),
                             _table(spark, root, "bin_registry"),
                             job_dir(spark, "bin_registry_additions", run))


def register_stations(spark: SparkSession, root: str, run: str | None = None) -> DataFrame:
    """New stations, appended to the run's registry additions."""
    return jobs.register_new(registry.register_stations, _weather(spark, root),
                             _table(spark, root, "station_registry"),
                             job_dir(spark, "station_registry_additions", run))


def registry_lookup(spark: SparkSession, root: str, dev_id: str = HOT_BIN) -> DataFrame:
    return registry.registry_lookup(_table(spark, root, "bin_registry"), dev_id)


def registry_conflicts(spark: SparkSession, root: str) -> DataFrame:
    return registry.registry_conflicts(_table(spark, root, "bin_registry"))


def registry_drift(spark: SparkSession, root: str) -> DataFrame:
    return registry.registry_drift(_bins(spark, root), _table(spark, root, "bin_registry"),
                                   S.AS_OF, S.LOOKBACK_HOURS)


def stale_devices(spark: SparkSession, root: str) -> DataFrame:
    return registry.stale_devices(_bins(spark, root), _table(spark, root, "bin_registry"),
                                  S.AS_OF, S.LOOKBACK_HOURS)


# Monitoring -----------------------------------------------------------------

def sensor_count(spark: SparkSession, root: str) -> DataFrame:
    return monitoring.sensor_count(_bins(spark, root))


def stage_counts(spark: SparkSession, root: str) -> DataFrame:
    return monitoring.stage_counts(_bins(spark, root))


def late_arrivals(spark: SparkSession, root: str) -> DataFrame:
    return monitoring.late_arrivals(_bins(spark, root))


def sensor_fault_report(spark: SparkSession, root: str) -> DataFrame:
    return monitoring.sensor_fault_report(_bins(spark, root))


def approx_device_count(spark: SparkSession, root: str) -> DataFrame:
    return monitoring.approx_device_count(_bins(spark, root), _weather(spark, root),
                                          _table(spark, root, "footfall_events"))


def bin_emptyings(spark: SparkSession, root: str) -> DataFrame:
    """Every emptying of every bin."""
    return emptyings.bin_emptyings(_bins(spark, root))


def bin_full_hours(spark: SparkSession, root: str) -> DataFrame:
    """How many hours each bin stood full in each local month."""
    return service.bin_full_hours(_bins(spark, root), S.LOCAL_ZONE)


def latest_rows_with_ties(spark: SparkSession, root: str) -> DataFrame:
    return monitoring.latest_rows_with_ties(_bins(spark, root))


def newest_readings(spark: SparkSession, root: str) -> DataFrame:
    return monitoring.newest_readings(_bins(spark, root), S.RELAY_CURSOR, S.RELAY_PAGE)


def newest_footfall(spark: SparkSession, root: str) -> DataFrame:
    return monitoring.newest_footfall(_table(spark, root, "footfall_events"), S.NEWEST_FOOTFALL)


def typed_bin_history(spark: SparkSession, root: str) -> DataFrame:
    """Replays dropped, time and position parsed once, written by UTC event date.

    The table the scheduled look-back jobs read with partition pruning.
    """
    path = job_dir(spark, "typed_bin_history")
    jobs.compact_typed_history(_bins(spark, root), path)
    return read_typed_history(spark, path)


def dedupe_history(spark: SparkSession, root: str) -> DataFrame:
    """Replays removed; the compacted history is written under the shared folder."""
    rows = jobs.without_replays(_bins(spark, root))
    path = store.write_version(rows, job_dir(spark, "compacted_bin_history"))
    return spark.read.parquet(path)


# Footfall -------------------------------------------------------------------

def _clean_pedestrians(spark: SparkSession, root: str) -> DataFrame:
    return footfall.clean_pedestrians(_table(spark, root, "footfall_history"),
                                      S.PROFILE_CUTOFF_LOCAL, S.LOCAL_ZONE)


def clean_pedestrians(spark: SparkSession, root: str) -> DataFrame:
    return _clean_pedestrians(spark, root)


def footfall_profile(spark: SparkSession, root: str) -> DataFrame:
    return footfall.footfall_profile(_clean_pedestrians(spark, root))


def footfall_pivot(spark: SparkSession, root: str) -> DataFrame:
    return footfall.footfall_pivot(footfall_profile(spark, root))


def footfall_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return footfall.footfall_quantiles(_clean_pedestrians(spark, root))


def footfall_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """Counter messages outside their region and hour's p10-p90 band."""
    return footfall.footfall_anomalies(_table(spark, root, "footfall_events"),
                                       _clean_pedestrians(spark, root), S.LOCAL_ZONE)


def weather_hourly_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per station and UTC hour: temperature, wind and rain figures."""
    return weather.weather_hourly_summary(_weather(spark, root))


def expected_footfall(spark: SparkSession, root: str) -> DataFrame:
    ticks = footfall.tick_grid(spark, S.HOURLY_FILL_START, S.HOURLY_FILL_END, 3600, True)
    return footfall.expected_footfall(ticks, footfall_profile(spark, root), S.LOCAL_ZONE)


def fill_footfall_hourly(spark: SparkSession, root: str) -> DataFrame:
    return footfall.fill_footfall_hourly(expected_footfall(spark, root), S.SEED)


def fill_footfall_5min(spark: SparkSession, root: str) -> DataFrame:
    ticks = footfall.tick_grid(spark, S.FIVE_MIN_FILL_START, S.FIVE_MIN_FILL_END, 300, False)
    expected = footfall.expected_footfall(ticks, footfall_profile(spark, root), S.LOCAL_ZONE)
    return footfall.fill_footfall_5min(expected, S.SEED)


def import_footfall_history(spark: SparkSession, root: str) -> DataFrame:
    """Typed history, written partitioned by event date under the shared folder."""
    rows = footfall.import_footfall_history(_table(spark, root, "footfall_history"))
    return jobs.write_partitioned_history(rows, job_dir(spark, "footfall_history")) \
        .select(*rows.columns)


def scan_pedestrians(spark: SparkSession, root: str) -> DataFrame:
    return footfall.scan_pedestrians(_table(spark, root, "footfall_events"))


# Routing --------------------------------------------------------------------

def _zoned(spark: SparkSession, root: str) -> DataFrame:
    return routing.zoned_locations(_bins(spark, root), S.AS_OF, S.LOOKBACK_HOURS,
                                   S.ZONE_CELLS_PER_DEGREE)


def device_locations(spark: SparkSession, root: str) -> DataFrame:
    return routing.device_locations(_bins(spark, root), S.AS_OF, S.LOOKBACK_HOURS)


def nearest_bins(spark: SparkSession, root: str) -> DataFrame:
    """The five nearest other bins of every recently seen bin."""
    return neighbours.nearest_bins(device_locations(spark, root))


def pairwise_distances(spark: SparkSession, root: str) -> DataFrame:
    return routing.pairwise_distances(_zoned(spark, root))


def zone_assignment(spark: SparkSession, root: str) -> DataFrame:
    return routing.zone_assignment(_zoned(spark, root))


def zone_route(spark: SparkSession, root: str, run: str | None = None) -> DataFrame:
    """Nearest-neighbour routes, stored as the new route version."""
    return jobs.zone_route_job(_zoned(spark, root), job_dir(spark, "zone_route", run))


def plan_collection_route(spark: SparkSession, root: str, run: str | None = None) -> DataFrame:
    """Stops per zone by first appearance, stored as the new route version."""
    route = routing.route_stops(_zoned(spark, root))
    return jobs.save_route(route, job_dir(spark, "collection_route", run))


def plan_city_route(spark: SparkSession, root: str, run: str | None = None) -> DataFrame:
    """One route through all recently seen bins, stored as the new route version."""
    return jobs.save_route(city_route.city_route(device_locations(spark, root)),
                           job_dir(spark, "city_route", run)).orderBy("stop_no")


def read_route(spark: SparkSession, root: str, run: str | None = None) -> DataFrame:
    """The run's stored collection route in stop order; planned first where none is stored."""
    run = run or uuid.uuid4().hex
    table = job_dir(spark, "collection_route", run)
    if not store.complete_versions(spark, table):
        plan_collection_route(spark, root, run)
    return jobs.read_route(spark, table)


def zone_fill_summary(spark: SparkSession, root: str) -> DataFrame:
    return routing.zone_fill_summary(_bins(spark, root), S.AS_OF, S.LOOKBACK_HOURS,
                                     S.ZONE_CELLS_PER_DEGREE)


# Batch jobs -----------------------------------------------------------------

def refresh_bin_snapshot(spark: SparkSession, root: str, run: str | None = None,
                         as_of: str = S.AS_OF) -> DataFrame:
    """The run's last snapshot, or the given one on its first run, brought up to date."""
    table = job_dir(spark, "fill_snapshot", run)
    previous = store.read_latest(spark, table)
    if previous is None:
        previous = _table(spark, root, "fill_snapshot")
    return jobs.refresh_bin_snapshot(_bins(spark, root), previous, table, as_of,
                                     S.LOOKBACK_HOURS)


def refresh_weather_snapshot(spark: SparkSession, root: str, run: str | None = None,
                             as_of: str = S.AS_OF) -> DataFrame:
    return jobs.refresh_weather_snapshot(_weather(spark, root),
                                         job_dir(spark, "weather_snapshot", run), as_of,
                                         S.LOOKBACK_HOURS)


def _relay(readings: DataFrame, name: str, run: str | None, cursor: str) -> DataFrame:
    """Relay what is newer than the run's stored cursor, or than ``cursor`` on its first run."""
    spark = readings.sparkSession
    out = job_dir(spark, name, run)
    stored = store.read_latest(spark, f"{out}/cursor")
    if stored is not None:
        cursor = stored.select(F.date_format("cursor", "yyyy-MM-dd HH:mm:ss.SSSSSS")).first()[0]
    return jobs.relay_new_rows(readings, cursor, f"{out}/topic", f"{out}/cursor")


def relay_new_readings(spark: SparkSession, root: str, run: str | None = None,
                       cursor: str = S.RELAY_CURSOR) -> DataFrame:
    return _relay(_bins(spark, root), "relay_bins", run, cursor)


def relay_new_weather(spark: SparkSession, root: str, run: str | None = None,
                      cursor: str = S.RELAY_CURSOR) -> DataFrame:
    return _relay(_weather(spark, root), "relay_weather", run, cursor)


def backfill_history(spark: SparkSession, root: str, run: str | None = None,
                     as_of: str = S.AS_OF) -> DataFrame:
    return jobs.load_backfill(_bins(spark, root), _table(spark, root, "bin_backfill"), as_of,
                              S.BACKFILL_MONTHS, job_dir(spark, "bin_history", run))


def repair_history(spark: SparkSession, root: str, run: str | None = None) -> DataFrame:
    """Readings of the portal export that the history lacked, added to the run's repairs."""
    return jobs.repair_history(_bins(spark, root), _table(spark, root, "bin_backfill"),
                               job_dir(spark, "repaired_readings", run))


def first_start(spark: SparkSession, root: str, run: str | None = None) -> DataFrame:
    """The fill snapshot of an installation set up from the portal export."""
    return jobs.first_start(_table(spark, root, "bin_backfill"), S.FIRST_START, S.BACKFILL_MONTHS,
                            S.LOOKBACK_HOURS, S.ZONE_CELLS_PER_DEGREE, job_dir(spark, "first_start", run))


def replay_snapshot_runs(spark: SparkSession, root: str, run: str | None = None,
                         first: str = S.REPLAY_FIRST, last: str = S.REPLAY_LAST) -> DataFrame:
    """What each nightly snapshot run changed, from the run's last stored snapshot on."""
    table = job_dir(spark, "replayed_snapshot", run)
    previous = store.read_latest(spark, table)
    if previous is None:
        previous = _table(spark, root, "fill_snapshot")
    return jobs.replay_snapshot_runs(decode.decode_bins(_table(spark, root, "feed_messages")), previous,
                                     table, first, last, S.LOOKBACK_HOURS)


def export_bins_csv(spark: SparkSession, root: str, dev_id: str | None = None) -> DataFrame:
    """Raw bin history without ``fill_level``, also written as CSV with a header."""
    rows = exports.export_bins(_bins(spark, root), dev_id)
    jobs.export_csv(rows, job_dir(spark, "bins_export"))
    return rows


def export_weather_csv(spark: SparkSession, root: str, dev_id: str | None = None) -> DataFrame:
    rows = exports.export_weather(_weather(spark, root), dev_id)
    jobs.export_csv(rows, job_dir(spark, "weather_export"))
    return rows


def predict_fill_level(spark: SparkSession, root: str) -> DataFrame:
    return forecast.predict_fill_level(_bins(spark, root), S.AS_OF)


def backtest_fill_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Readings of the last month with their forecast from a day before."""
    return backtest.backtest_fill_forecast(_bins(spark, root), S.BACKTEST_START)


def merge_feeds(spark: SparkSession, root: str) -> DataFrame:
    """Each valid bin reading with the weather at its time and the footfall of its hour."""
    return feeds.merge_feeds(_bins(spark, root), _weather(spark, root),
                             _table(spark, root, "footfall_events"))


def zone_collection_plan(spark: SparkSession, root: str) -> DataFrame:
    """Nearest-neighbour order per zone over the bins due for collection."""
    return forecast.zone_collection_plan(_bins(spark, root), S.AS_OF,
                                         cells_per_degree=S.ZONE_CELLS_PER_DEGREE)


def bins_due_for_collection(spark: SparkSession, root: str) -> DataFrame:
    """Bins that are full or forecast to fill within a day, by zone."""
    return forecast.bins_due_for_collection(_bins(spark, root), S.AS_OF,
                                            cells_per_degree=S.ZONE_CELLS_PER_DEGREE)


# Streams --------------------------------------------------------------------

def _messages_path(root: str) -> str:
    return table_path(root, "feed_messages")


def quarantine_messages(spark: SparkSession, root: str, run: str | None = None) -> DataFrame:
    """Undecodable messages, written as the new version of the run's quarantine table."""
    rows = decode.quarantine_messages(_table(spark, root, "feed_messages"))
    path = store.write_version(rows, job_dir(spark, "quarantine", run))
    return spark.read.schema(rows.schema).parquet(path)


def arrival_bursts(spark: SparkSession, root: str) -> DataFrame:
    return bursts.arrival_bursts(_table(spark, root, "feed_messages"))


def stream_arrival_bursts(spark: SparkSession, root: str, run: str | None = None) -> DataFrame:
    """Arrival bursts kept from the message stream, read after draining it."""
    use_utc(spark)
    base = job_dir(spark, "live_arrival_bursts", run)
    query = bursts.keep_arrival_bursts(ingest.read_messages(spark, _messages_path(root)),
                                       f"{base}/out", f"{base}/checkpoint")
    query.awaitTermination()
    kept = store.read_latest(spark, f"{base}/out/bursts")
    if kept is None:
        return spark.createDataFrame(
            [], "topic string, burst_no bigint, first_arrival timestamp, "
                "last_arrival timestamp, messages bigint")
    return kept.select("topic", "burst_no", "first_arrival", "last_arrival", "messages")


def _ingest(spark: SparkSession, root: str, topic: str, registry_table: str | None,
            run: str | None) -> DataFrame:
    use_utc(spark)
    base = job_dir(spark, f"ingest_{topic}", run)
    known = _table(spark, root, registry_table) if registry_table else None
    query = ingest.ingest_feed(ingest.read_messages(spark, _messages_path(root)), topic,
                               f"{base}/out", f"{base}/checkpoint", known)
    query.awaitTermination()
    return ingest.read_history(spark, f"{base}/out", topic)


def ingest_bin_feed(spark: SparkSession, root: str, run: str | None = None) -> DataFrame:
    return _ingest(spark, root, decode.BINS_TOPIC, "bin_registry", run)


def ingest_weather_feed(spark: SparkSession, root: str, run: str | None = None) -> DataFrame:
    return _ingest(spark, root, decode.WEATHER_TOPIC, "station_registry", run)


def ingest_pedestrian_feed(spark: SparkSession, root: str, run: str | None = None) -> DataFrame:
    return _ingest(spark, root, decode.PEDESTRIAN_TOPIC, None, run)


def stream_footfall_hourly(spark: SparkSession, root: str, run: str | None = None) -> DataFrame:
    """Hourly visitor totals per region kept from the message stream, read after draining it."""
    use_utc(spark)
    base = job_dir(spark, "live_footfall", run)
    live_footfall.keep_hourly_footfall(ingest.read_messages(spark, _messages_path(root)),
                                       f"{base}/table", f"{base}/checkpoint").awaitTermination()
    return live_footfall.read_hourly_footfall(spark, f"{base}/table")


def stream_status_history(spark: SparkSession, root: str, run: str | None = None) -> DataFrame:
    """Every bin's past statuses kept from the message stream, read after draining it."""
    use_utc(spark)
    base = job_dir(spark, "live_status_periods", run)
    periods.keep_status_periods(ingest.read_messages(spark, _messages_path(root)), f"{base}/table",
                                f"{base}/checkpoint").awaitTermination()
    return periods.read_status_periods(spark, f"{base}/table")


def _keep(spark: SparkSession, root: str, run: str | None, name: str, build, keys,
          schema: str) -> DataFrame:
    use_utc(spark)
    base = job_dir(spark, name, run)
    messages = ingest.read_messages(spark, _messages_path(root))
    query = live.keep_table(build(messages), keys, f"{base}/table", f"{base}/checkpoint")
    query.awaitTermination()
    return live.read_kept_table(spark, f"{base}/table", keys, schema)


def stream_bin_status(spark: SparkSession, root: str, run: str | None = None) -> DataFrame:
    return _keep(spark, root, run, "live_bin_status", live.bin_status, ["id"],
                 "id string, lastEdit timestamp, battery double, fillLevel double, "
                 "temperature double")


def stream_weather_status(spark: SparkSession, root: str, run: str | None = None) -> DataFrame:
    return _keep(spark, root, run, "live_weather_status", live.weather_status, ["id"],
                 "id string, lastEdit timestamp, battery double, precipitation double, "
                 "airTemp double, windSpeed double, windDirection double, gustSpeed double, "
                 "vapourPressure double, atmosphericPressure double, relativeHumidity double")


def stream_pedestrian_status(spark: SparkSession, root: str, run: str | None = None) -> DataFrame:
    return _keep(spark, root, run, "live_pedestrian_status", live.pedestrian_status,
                 ["id", "region"],
                 "id string, region string, lastEdit timestamp, numVisitors bigint")


def stream_latest_fill(spark: SparkSession, root: str, run: str | None = None) -> DataFrame:
    return _keep(spark, root, run, "live_latest_fill", live.latest_fill, ["dev_id"],
                 "dev_id string, fill_level double, time timestamp")


def stream_registry(spark: SparkSession, root: str, run: str | None = None) -> DataFrame:
    additions = _keep(spark, root, run, "live_bin_registry", live.registry_additions, ["dev_id"],
                      "dev_id string, partition int, offset bigint, sensor_name string, "
                      "latitude double, longitude double")
    return live.registry_with_additions(_table(spark, root, "bin_registry"), additions)
