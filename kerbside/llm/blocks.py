"""Running functions over batches of texts and over groups of rows that lie together.

Python workers live on from task to task and from stage to stage, beside each
other and the executor's own heap. So a task gives back the memory it no
longer uses, and what a worker remembers for a stage goes with that stage.
"""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterable, Iterator
from functools import wraps
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

BATCH_ROWS = 1_000
BATCH_BYTES = "16m"


def in_small_batches(rows: DataFrame) -> DataFrame:
    """Lets Python tasks of the session take about BATCH_ROWS rows or BATCH_BYTES at a time.

    Whole texts are large rows: the usual ten thousand of them, held as Arrow
    data, as strings and as bytes, would take much of a worker's memory.
    """
    rows.sparkSession.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(BATCH_ROWS))
    rows.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)
    return rows


def map_in_small_batches(rows: DataFrame, function: Callable[[Iterator[pa.RecordBatch]], Iterable[pa.RecordBatch]],
                         schema: str | StructType) -> DataFrame:
    """``mapInArrow`` over small batches, by tasks that leave no unused memory behind."""

    def task(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _forget_other_stages()
        yield from function(parts)
        _give_back_memory()

    return in_small_batches(rows).mapInArrow(task, schema)


_kept: dict[tuple, Any] = {}  # results of functions that are kept for a stage
_kept_for: list[int] = []  # that stage


def kept_for_stage(make: Callable[[str], Any]) -> Callable[[str], Any]:
    """Makes an object once per worker and path; it is dropped when the worker turns to another stage."""

    @wraps(make)
    def kept(path: str) -> Any:
        key = (make.__module__, make.__qualname__, path)
        if key not in _kept:
            _kept[key] = make(path)
        return _kept[key]

    return kept


def _forget_other_stages() -> None:
    context = TaskContext.get()
    stage = [context.stageId()] if context else []
    if stage != _kept_for:
        _kept.clear()
        _kept_for[:] = stage
        _give_back_memory()


def _give_back_memory() -> None:
    """The C library keeps freed memory for later unless it is asked to return it."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def over_groups(rows: DataFrame, keys: list[str], function: Callable[[pa.Table], pa.RecordBatch],
                schema: str, least_rows: int = 1) -> DataFrame:
    """Apply ``function`` to the rows of each value of the bigint columns ``keys``.

    Small groups are handed over together until they make ``least_rows`` rows.

    Unlike a grouped pandas function this sets up nothing per group, which
    matters where most groups hold a few rows. A group is held in memory, so
    the caller bounds its size.
    """

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        rows = 0
        for part in parts:
            if not part.num_rows:
                continue
            if rows >= least_rows and not _same_key(held[-1], part):
                yield function(pa.Table.from_batches(held))
                held, rows = [], 0
            changed = np.zeros(part.num_rows - 1, bool)
            for key in keys:
                values = part.column(key).to_numpy()
                changed |= values[1:] != values[:-1]
            cuts = [0, *(np.flatnonzero(changed) + 1).tolist(), part.num_rows]
            for start, end in zip(cuts[:-1], cuts[1:]):
                held.append(part.slice(start, end - start))
                rows += end - start
                if end < part.num_rows and rows >= least_rows:
                    yield function(pa.Table.from_batches(held))
                    held, rows = [], 0
        if held:
            yield function(pa.Table.from_batches(held))

    def _same_key(before: pa.RecordBatch, after: pa.RecordBatch) -> bool:
        return all(before.column(key)[-1] == after.column(key)[0] for key in keys)

    return rows.repartition(*keys).sortWithinPartitions(*keys).transform(
        map_in_small_batches, batches, schema)


def paired_parts(rows: DataFrame, by: str) -> DataFrame:
    """Spread each group over pairs of parts, so that all its rows still meet in some pair.

    Column ``parts`` is the number of parts of a row's group; its own part
    follows from the hash of ``by``. Adds bigint columns ``part``, ``low``
    and ``high``; a row is in all pairs with its part.
    """
    return (rows.withColumn("part", F.pmod(F.xxhash64(by), F.col("parts")).cast("bigint"))
            .withColumn("with", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("parts") - 1)))
            .withColumn("low", F.least("part", "with"))
            .withColumn("high", F.greatest("part", "with")).drop("parts", "with"))
