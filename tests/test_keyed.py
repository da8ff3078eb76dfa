"""Keyed tables: retried batches, compactions and reads as of a batch."""

from __future__ import annotations

from kerbside.operators.latest import latest_by
from kerbside.sources import keyed, store


def _newest(rows):
    return latest_by(rows, ["k"], [keyed.BATCH_COLUMN], ["v", keyed.BATCH_COLUMN])


def _as_dict(df):
    return {r.k: r.v for r in df.collect()}


def test_retries_compactions_and_reads(spark, scratch):
    table = f"{scratch}/kept"
    batches = [
        [("a", 1), ("b", 1)],
        [("a", 2)],
        [("c", 3), ("b", 3)],
        [("a", 4)],
    ]
    for batch_id, rows in enumerate(batches):
        df = spark.createDataFrame(rows, "k string, v int")
        keyed.keep(df, table, batch_id, _newest, compact_every=2)
        if batch_id == 1:
            # a retry of the same batch replaces its own delta
            keyed.keep(df, table, batch_id, _newest, compact_every=2)
    assert store.complete_versions(spark, f"{table}/compacted") == [2]
    assert _as_dict(keyed.read_current(spark, table, _newest)) == {"a": 4, "b": 3, "c": 3}
    assert _as_dict(keyed.read_current(spark, table, _newest, upto_batch=1)) == {"a": 2, "b": 1}
    assert keyed.read_current(spark, f"{scratch}/missing", _newest) is None
