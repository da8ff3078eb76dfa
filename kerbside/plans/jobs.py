"""Batch jobs that leave durable output: snapshots, routes, relays, exports, loads.

Every job computes its result as a DataFrame with the operators, writes it
to its store, and returns what it wrote, read back from storage (which also
cuts the lineage of anything built on top of it).
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from kerbside.functions.location import parse_lat_lon
from kerbside.functions.numbers import parse_measure
from kerbside.functions.timeparse import parse_instant, utc_date
from kerbside.operators import footfall, replay, routing, service, snapshots
from kerbside.operators.cleaning import dedupe_history, instant, typed_bins
from kerbside.session import materialize
from kerbside.sources import store
from kerbside.sources.files import STANDARD_CSV, read_portal_csv
from kerbside.sources.history import write_typed_history
from kerbside.sources.json_arrays import read_json_arrays
from kerbside.sources.tables import FILL_SNAPSHOT, FOOTFALL_HISTORY

log = logging.getLogger(__name__)

TASK_READINGS = 250_000  # readings that one task holds to find replays


def refresh_bin_snapshot(bins: DataFrame, previous: DataFrame | None, table: str,
                         as_of: datetime | str, hours: int) -> DataFrame:
    """Merge the latest fill per bin into the previous snapshot; write a new version.

    The stage counts (loaded, timed, located) are observed on the same pass
    that computes the latest fills. Those are written once, one row for each
    bin, as the merge reads them twice; the history is scanned once.
    """
    spark = bins.sparkSession
    if previous is None:
        previous = spark.createDataFrame([], "dev_id string, fill_level double, time string")
    stages = Observation("bin_history_stages")
    typed = typed_bins(bins).observe(
        stages, F.count(F.lit(1)).alias("loaded"),
        F.count_if(F.col("time").isNotNull()).alias("timed"),
        F.count_if(F.col("time").isNotNull() & F.col("latitude").isNotNull()
                   & F.col("longitude").isNotNull()).alias("located"))
    new_rows = materialize(snapshots.latest_fill_per_bin(typed, as_of, hours), "latest_fills")
    merged = snapshots.merge_fill_snapshot(previous, new_rows)
    path = store.write_version(merged, table)
    log.info("bin history rows: loaded=%(loaded)d timed=%(timed)d located=%(located)d",
             stages.get)
    return spark.read.parquet(path)


def refresh_weather_snapshot(weather: DataFrame, table: str, as_of: datetime | str,
                             hours: int) -> DataFrame:
    """Replace the weather snapshot with the newest reading; keep it when there is none."""
    spark = weather.sparkSession
    newest = snapshots.latest_weather(weather, as_of, hours).persist()
    try:
        if not newest.isEmpty():
            path = store.write_version(newest, table)
            return spark.read.parquet(path)
        return newest.limit(0)
    finally:
        newest.unpersist()


def save_route(route: DataFrame, table: str) -> DataFrame:
    """Store a route as a new version; readers see only the newest route, in stop order."""
    path = store.write_version(route, table)
    return route.sparkSession.read.parquet(path)


def read_route(spark: SparkSession, table: str) -> DataFrame | None:
    route = store.read_latest(spark, table)
    return None if route is None else route.orderBy("zone_lat", "zone_lon", "stop_no")


def relay_new_rows(readings: DataFrame, cursor: datetime | str, topic_dir: str | None,
                   cursor_table: str | None) -> DataFrame:
    """Readings after ``cursor`` as JSON messages, with the advanced cursor.

    Replayed copies (same ``seq``) are sent once. The new cursor is the
    newest time sent; it is one value, computed by an aggregate and stored
    as a new version of ``cursor_table`` after the messages are written.
    The selected messages are written once under the shared folder, so the
    history is scanned once for the messages, the cursor and the result.
    """
    columns = readings.columns
    rows = materialize(
        readings.withColumn("_t", parse_instant("time"))
        .where(F.col("_t") > instant(cursor))
        .distinct()
        .select("seq", F.col("_t").alias("time"),
                F.to_json(F.struct(*[F.col(c) for c in columns]),
                          {"ignoreNullFields": "false"}).alias("value")),
        "relay_selection")
    newest = rows.agg(F.max(F.unix_micros("time")).alias("t")).first()["t"]
    if newest is None:
        return rows.withColumn("next_cursor", F.lit(None).cast("timestamp")).limit(0)
    next_cursor = F.timestamp_micros(F.lit(newest))
    out = rows.withColumn("next_cursor", next_cursor)
    if topic_dir is not None:
        out.select("value").write.mode("append").text(topic_dir)
    if cursor_table is not None:
        store.write_version(out.sparkSession.range(1).select(
            next_cursor.alias("cursor")), cursor_table)
    return out


def recent_export_rows(backfill: DataFrame, as_of: datetime | str, months: int) -> DataFrame:
    """Typed rows of the portal export after ``as_of - months``; empty ids and names are null."""
    limit = instant(as_of) - F.make_ym_interval(F.lit(0), F.lit(months))
    pos = parse_lat_lon("lat_long")
    blank_to_null = {c: F.when(F.col(c) != "", F.col(c)) for c in ("dev_id", "sensor_name")}
    return backfill.select(
        blank_to_null["dev_id"].alias("dev_id"), parse_instant("time").alias("time"),
        parse_measure("battery").alias("battery"),
        parse_measure("fill_level").alias("fill_level"),
        parse_measure("filllevel").alias("filllevel"),
        pos["latitude"].alias("latitude"), pos["longitude"].alias("longitude"),
        blank_to_null["sensor_name"].alias("sensor_name"),
        parse_measure("temperature").alias("temperature"),
    ).where(F.col("time") > limit)


def load_backfill(history: DataFrame, backfill: DataFrame, as_of: datetime | str,
                  months: int, table: str | None) -> DataFrame:
    """Seed an empty history from the portal export (rows after ``as_of - months``).

    If the history or ``table`` holds any row, nothing is loaded, so a second
    run adds nothing. The emptiness check reads at most one row.
    """
    rows = recent_export_rows(backfill, as_of, months)
    if not history.isEmpty() or (table is not None and store.has_data(backfill.sparkSession, table)):
        return rows.limit(0)
    if table is None:
        return rows
    dated = rows.withColumn("event_date", utc_date("time"))
    return write_partitioned_history(dated, table).select(*rows.columns)


def first_start(backfill: DataFrame, as_of: datetime | str, months: int, hours: int,
                cells_per_degree: int, base: str) -> DataFrame:
    """Set up an empty installation from the portal export; returns the fill snapshot.

    Three tables under ``base`` follow from each other: ``history``, the fill
    ``snapshot`` and the collection ``route``. Each is complete or absent, so
    a start that broke off goes on with the first one that is missing, and a
    later start changes nothing.
    """
    spark = backfill.sparkSession

    def stored(name: str, build: Callable[[], DataFrame], partition_by: tuple[str, ...] = ()) -> DataFrame:
        table, rows = f"{base}/{name}", build()
        if not store.complete_versions(spark, table):
            log.info("first start: building %s", name)
            store.write_version(rows, table, 1, partition_by)
        return spark.read.schema(rows.schema).parquet(store.latest_version_path(spark, table))

    def history_rows() -> DataFrame:
        rows = recent_export_rows(backfill, as_of, months)
        # The export has no arrival numbers; a hash of the row decides ties the same way each time.
        return (rows.withColumn("seq", F.xxhash64(*rows.columns))
                .withColumn("event_date", utc_date("time")).hint("rebalance", "event_date"))

    def snapshot() -> DataFrame:
        nothing = spark.createDataFrame([], FILL_SNAPSHOT)
        return snapshots.merge_fill_snapshot(nothing, snapshots.latest_fill_per_bin(
            history, as_of, hours, tie="fill_level"))

    history = stored("history", history_rows, ("event_date",))
    entries = stored("snapshot", snapshot)
    stored("route", lambda: routing.route_stops(
        routing.zoned_locations(history, as_of, hours, cells_per_degree)))
    return entries


def repair_history(bins: DataFrame, backfill: DataFrame, table: str) -> DataFrame:
    """Add the export's readings that neither the history nor earlier repairs hold to ``table``.

    Each run adds one version; its rows are returned.
    """
    spark = bins.sparkSession
    found = service.missing_readings(bins, backfill)
    rows = found.join(store.read_all(spark, table, found.schema).select("dev_id", "time"),
                      ["dev_id", "time"], "left_anti").select(found.columns)
    return spark.read.schema(found.schema).parquet(store.write_version(rows, table))


def replay_snapshot_runs(decoded: DataFrame, previous: DataFrame, table: str, first: datetime | str,
                         last: datetime | str, hours: int) -> DataFrame:
    """What each nightly run from ``first`` to ``last`` changes in the fill snapshot.

    The snapshot that the last run leaves becomes the new version of ``table``.
    """
    winners = materialize(replay.nightly_winners(decoded, first, last, hours), "nightly_winners")
    store.write_version(replay.snapshot_after(winners, previous), table)
    return replay.snapshot_changes(winners, previous)


def import_json_history(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Load a JSON export of pedestrian history into ``table``/history; returns the loaded rows.

    Texts stay as the export has them, and rows with an invalid time stay with
    a null one. Documents that cannot be read give no rows; they are listed
    with the reason in ``table``/rejected.
    """
    rows, broken = read_json_arrays(spark, path, FOOTFALL_HISTORY)
    loaded = materialize(footfall.import_footfall_history(rows), "json_rows")
    write_partitioned_history(loaded, f"{table}/history")
    store.write_version(broken, f"{table}/rejected")
    return loaded.select("region", "datetime_text", "datetime", "numvisitors")


def export_csv(rows: DataFrame, path: str) -> str:
    """Write rows as comma CSV with a header from the schema (also when empty)."""
    rows.write.mode("errorifexists").options(**STANDARD_CSV).csv(path)
    return path


def write_partitioned_history(rows: DataFrame, path: str) -> DataFrame:
    """Append typed history partitioned by ``event_date`` and read it back.

    Rows are clustered by date before the write (a rebalance, so a busy day
    is split across tasks) to avoid one small file per task and day.
    """
    rows.hint("rebalance", "event_date").write.mode("append").partitionBy(
        "event_date").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def register_new(find: Callable[[DataFrame, DataFrame], DataFrame], readings: DataFrame,
                 registry: DataFrame, table: str) -> DataFrame:
    """Append the devices that neither the registry nor an earlier run's additions hold.

    ``find`` takes the readings and the known devices and returns the new
    ones. Each run adds one version to ``table``; its rows are returned.
    """
    spark = readings.sparkSession
    added = store.read_all(spark, table, registry.select("dev_id").schema)
    rows = find(readings, registry.select("dev_id").unionByName(added))
    return spark.read.schema(rows.schema).parquet(store.write_version(rows, table))


def import_portal_csv(spark: SparkSession, path: str, table: str, multi_line: bool = False) -> DataFrame:
    """Load a portal CSV export into the bin history ``table``; returns the loaded rows.

    Texts stay as the file has them, an empty field becomes null, and rows
    with an invalid time stay with a null one. Many tasks read a large file,
    unless ``multi_line`` says that quoted fields may hold line breaks; then
    each file is read by one task.
    """
    text = read_portal_csv(spark, path, multi_line=multi_line)
    filled = {c: F.when(F.col(c) != "", F.col(c)).alias(c)
              for c in ("dev_id", "lat_long", "sensor_name")}
    measures = {c: parse_measure(c).alias(c)
                for c in ("battery", "fill_level", "filllevel", "temperature")}
    rows = materialize(text.select(
        F.when(F.col("time") != "", F.col("time")).alias("time_text"),
        parse_instant("time").alias("time"), filled["dev_id"], measures["battery"],
        measures["fill_level"], measures["filllevel"], filled["lat_long"],
        filled["sensor_name"], measures["temperature"]), "portal_rows")
    write_partitioned_history(rows.withColumn("event_date", utc_date("time")), table)
    return rows


def zone_route_job(zoned: DataFrame, table: str) -> DataFrame:
    """Nearest-neighbour routes per zone, stored as a new route version."""
    return save_route(routing.zone_route(zoned), table)


def without_replays(bins: DataFrame) -> DataFrame:
    """The readings without replays, found by tasks of about TASK_READINGS rows whatever the history's length."""
    return dedupe_history(bins, bins.count() // TASK_READINGS + 1)


def compact_typed_history(bins: DataFrame, path: str) -> None:
    """Drop replays and write the typed history partitioned by event date.

    Scheduled look-back jobs read this table with
    ``kerbside.sources.history.read_typed_history`` and prune partitions.
    """
    write_typed_history(without_replays(bins), path)
