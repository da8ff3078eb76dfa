"""Streams equal the batch rule whatever the micro-batch split, also after a restart."""

from __future__ import annotations

import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from kerbside.sources import store
from kerbside.sources.tables import FEED_MESSAGES
from kerbside.streaming import ingest
from kerbside.streaming import status as live

ARROW_SCHEMA = pa.schema([("topic", pa.string()), ("partition", pa.int32()),
                          ("offset", pa.int64()), ("timestamp", pa.timestamp("us", tz="UTC")),
                          ("value", pa.string())])


def _split_into_files(spark, data_root, folder, parts):
    """Write the sample message log as ``parts`` files, interleaving partitions."""
    pdf = (spark.read.schema(FEED_MESSAGES).parquet(f"{data_root}/sf0.001/feed_messages.parquet")
           .toPandas().sample(frac=1.0, random_state=5).reset_index(drop=True))
    # made-up extra messages: truncated JSON, a bare word, an array, blank text, a number
    extra = [("bins", 9, 0, '{"dev_id": "x", "time": "2024-'), ("bins", 9, 1, "ping"),
             ("bins", 9, 2, "[1, 2]"), ("weather", 9, 0, "  "), ("pedestrian_data", 9, 0, "5")]
    for topic, part, off, value in extra:
        pdf.loc[len(pdf)] = [topic, part, off, pdf["timestamp"].iloc[0], value]
    paths = []
    chunks = [pdf.iloc[i::parts] for i in range(parts)]
    for i, chunk in enumerate(chunks):
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        paths.append((path, pa.Table.from_pandas(chunk, schema=ARROW_SCHEMA,
                                                 preserve_index=False)))
    return pdf, paths


def _rows(df, cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_live_status_and_flagship_equal_batch(spark, data_root, scratch):
    src = os.path.join(scratch, "src")
    os.makedirs(src)
    _, files = _split_into_files(spark, data_root, src, 5)
    for path, table in files[:3]:
        pq.write_table(table, path)

    def run(name, build, keys):
        stream = ingest.read_messages(spark, src, max_files_per_trigger=2)
        live.keep_table(build(stream), keys, f"{scratch}/{name}",
                        f"{scratch}/{name}-ckpt", compact_every=2).awaitTermination()

    jobs = [("status", live.bin_status, ["id"]), ("fill", live.latest_fill, ["dev_id"]),
            ("peds", live.pedestrian_status, ["id", "region"]),
            ("reg", live.registry_additions, ["dev_id"])]
    for name, build, keys in jobs:
        run(name, build, keys)
    for path, table in files[3:]:
        pq.write_table(table, path)
    for name, build, keys in jobs:
        run(name, build, keys)

    messages = spark.read.schema(FEED_MESSAGES).parquet(src)
    for name, build, keys in jobs:
        kept = live.read_kept_table(spark, f"{scratch}/{name}", keys, "x int")
        want = build(messages)
        assert _rows(kept, want.columns) == _rows(want, want.columns), name


def test_status_order_breaks_time_ties_by_arrival(spark):
    import datetime as dt
    t0 = dt.datetime(2024, 1, 1)
    rows = [
        ("bins", 0, 1, t0, '{"dev_id": "a", "time": "2024-01-01T00:00:00Z", "filllevel": 1}'),
        ("bins", 1, 0, t0 + dt.timedelta(seconds=1),
         '{"dev_id": "a", "time": "2024-01-01T00:00:00Z", "filllevel": 2}'),
        ("bins", 0, 2, t0 + dt.timedelta(seconds=9),
         '{"dev_id": "a", "time": "bad", "filllevel": 3}'),
    ]
    msgs = spark.createDataFrame(rows, FEED_MESSAGES)
    out = live.bin_status(msgs).collect()
    assert [(r.id, r.fillLevel) for r in out] == [("a", 2.0)]


def test_stream_bursts_equal_batch_whatever_the_split(spark, data_root, scratch):
    from kerbside.streaming.bursts import arrival_bursts, keep_arrival_bursts

    src = os.path.join(scratch, "src")
    os.makedirs(src)
    _, files = _split_into_files(spark, data_root, src, 4)
    for path, table in files[:2]:
        pq.write_table(table, path)

    def run():
        stream = ingest.read_messages(spark, src, max_files_per_trigger=1)
        keep_arrival_bursts(stream, f"{scratch}/bursts", f"{scratch}/ckpt").awaitTermination()

    run()
    for path, table in files[2:]:
        pq.write_table(table, path)
    run()
    kept = spark.read.parquet(
        store.latest_version_path(spark, f"{scratch}/bursts/bursts"))
    want = arrival_bursts(spark.read.schema(FEED_MESSAGES).parquet(src))
    assert _rows(kept, want.columns) == _rows(want, want.columns)


def test_stream_bursts_with_dense_arrivals(spark, scratch):
    import datetime as dt
    import random

    import pandas as pd

    from kerbside.streaming.bursts import arrival_bursts, keep_arrival_bursts

    rng = random.Random(4)
    t = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    rows = []
    for i in range(900):
        t += dt.timedelta(seconds=rng.choices([0, 0.5, 1, 5, 6, 60], [50, 50, 50, 50, 1, 1])[0])
        rows.append(("bins", rng.randint(0, 1), i, t, "x"))
    pdf = pd.DataFrame(rows, columns=["topic", "partition", "offset", "timestamp", "value"])
    src = os.path.join(scratch, "src")
    os.makedirs(src)
    # mostly in arrival order, with one batch arriving late
    chunks = [pdf.iloc[0:300], pdf.iloc[600:900], pdf.iloc[300:600]]
    for i, chunk in enumerate(chunks):
        pq.write_table(pa.Table.from_pandas(chunk, schema=ARROW_SCHEMA, preserve_index=False),
                       os.path.join(src, f"part-{i:03d}.parquet"))
        os.utime(os.path.join(src, f"part-{i:03d}.parquet"), (1000 + i, 1000 + i))
    stream = ingest.read_messages(spark, src, max_files_per_trigger=1)
    keep_arrival_bursts(stream, f"{scratch}/bursts", f"{scratch}/ckpt").awaitTermination()
    kept = spark.read.parquet(
        store.latest_version_path(spark, f"{scratch}/bursts/bursts"))
    want = arrival_bursts(spark.read.schema(FEED_MESSAGES).parquet(src))
    assert want.where(F.col("messages") == 100).count() > 0
    assert _rows(kept, want.columns) == _rows(want, want.columns)
