"""Documents linked by the Jaccard similarity of their word n-gram sets.

The join is a product of the sparse document by n-gram matrix with itself,
taken in blocks: overlap counts add up over the n-grams of a block's rows, and a
pair is linked if its count reaches the bound that follows from both sizes.

Which documents share a block is found in two steps that hold for any size of
group. Documents with equal sets are one. For the others, the smallest hashes
of a set are a fair sample of it: two sets of similarity 0.9 have none of ten
such hashes in common with a probability of about 10^-10, that of a hash
collision. Documents that share one, are of like size and whose samples overlap
enough form a loose group, and whole sets are compared within loose groups only.
Sizes matter as the corpus grows: short texts that share a common phrase with
long ones would else tie ever more texts into one group.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.llm.bit_filter import BitFilter
from kerbside.llm.blocks import map_in_small_batches, over_groups, paired_parts
from kerbside.llm.components import connected_components
from kerbside.llm.shingles import mixed, shingle_sets
from kerbside.session import materialize
from kerbside.sources.tables import read_table

SKETCH = 32  # smallest hashes that are compared when documents meet
SKETCH_SHARE = 0.44  # of the wanted similarity; sketches of linked documents overlap far more
BANDS = 2  # of set sizes, for each doubling
BLOCK_ROWS = 8_192
BLOCK_HASHES = 1_500_000
SUMMARY = "doc_id bigint, n_shingles bigint, sum bigint, xor bigint, sketch binary"
LINKS = "id bigint, other bigint"


def set_summaries(docs: DataFrame, width: int) -> DataFrame:
    """Size, two fingerprints and smallest hashes of each document's set of word n-grams."""

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            rows = [(len(own), int(own.sum().astype(np.int64)),
                     int(np.bitwise_xor.reduce(mixed(own)).astype(np.int64)), own[:SKETCH].tobytes())
                    for own in shingle_sets(part.column("text").to_pylist(), width)]
            size, total, xor, sketch = zip(*rows) if rows else ((),) * 4
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), *(pa.array(v, pa.int64()) for v in (size, total, xor)),
                 pa.array(sketch, pa.binary())],
                ["doc_id", "n_shingles", "sum", "xor", "sketch"])

    return docs.select("doc_id", "text").transform(map_in_small_batches, batches, SUMMARY)


Linked = Callable[[int, np.ndarray, np.ndarray], np.ndarray]


def linked_groups(ids: np.ndarray, sets: list[np.ndarray], linked: Linked) -> pa.RecordBatch:
    """Each linked row's id with the smallest id of its group.

    The sets are the rows of a sparse incidence matrix. A row that has joined a
    group is multiplied with the rows that no group has reached yet; the sums
    are its overlaps with them. ``linked`` takes the row, those rows and the
    overlaps and tells which ones are linked. Rows that a group has reached are
    not compared again, so a group of near copies costs little more than one
    product, however large it is.
    """
    names, columns, uses = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = uses[columns] > 1  # an element of one set only adds to no overlap
    owner = np.repeat(np.arange(len(sets)), [len(own) for own in sets])[shared]
    columns, size = columns[shared], np.bincount(owner, minlength=len(sets))
    rows = np.flatnonzero(size)
    present = np.zeros(len(names), bool)
    found: list[tuple[np.ndarray, np.ndarray]] = []
    while len(rows):
        group, waiting = [rows[0]], [columns[:size[rows[0]]]]
        columns, rows = columns[size[rows[0]]:], rows[1:]
        for row in group:  # grows while it is read
            if not len(rows):
                break
            own = waiting.pop(0)
            present[own] = True
            ends = np.cumsum(size[rows])
            overlaps = np.add.reduceat(present[columns], ends - size[rows], dtype=np.int64)
            present[own] = False
            reached = linked(row, rows, overlaps)
            if reached.any():
                group += rows[reached].tolist()
                waiting += [columns[end - size[k]:end] for k, end in zip(rows[reached], ends[reached])]
                columns, rows = columns[np.repeat(~reached, size[rows])], rows[~reached]
        if len(group) > 1:
            members = np.unique(ids[group])
            found.append((members, np.full(len(members), members[0])))
    return pa.RecordBatch.from_arrays(
        [pa.array(np.concatenate([np.zeros(0, np.int64), *side])) for side in zip(*found)]
        or [pa.array([], pa.int64())] * 2, ["id", "other"])


def _sets(rows: pa.Table) -> list[np.ndarray]:
    return [np.frombuffer(own, np.uint64) for own in rows.column("hashes").to_pylist()]


def _loose_links(percent: int) -> Callable[[pa.Table], pa.RecordBatch]:
    """Links of sets that may be similar enough, judged by their sizes and smallest hashes."""
    def links(rows: pa.Table) -> pa.RecordBatch:
        size = rows.column("n_shingles").to_numpy()
        held = np.minimum(size, SKETCH)
        share = SKETCH_SHARE * percent / 100

        def linked(row: int, others: np.ndarray, both: np.ndarray) -> np.ndarray:
            small, large = np.minimum(size[row], size[others]), np.maximum(size[row], size[others])
            # Small sets are held whole, so their overlap is known.
            enough = np.where(large <= SKETCH, (100 + percent) * both >= percent * (small + large),
                              both >= share * np.minimum(held[row], held[others]))
            return enough & (100 * small >= percent * large)

        return linked_groups(rows.column("doc_id").to_numpy(), _sets(rows), linked)
    return links


def _exact_links(percent: int) -> Callable[[pa.Table], pa.RecordBatch]:
    def links(rows: pa.Table) -> pa.RecordBatch:
        size = rows.column("n_shingles").to_numpy()
        # both / (size + other size - both) >= percent / 100, in whole numbers
        return linked_groups(
            rows.column("doc_id").to_numpy(), _sets(rows),
            lambda row, others, both: (100 + percent) * both >= percent * (size[row] + size[others]))
    return links


def _loose_groups(distinct: DataFrame, percent: int) -> DataFrame:
    """(id, component) of documents of like size whose sketches overlap, directly or through others."""
    sketch = F.col("sketch")
    wanted = math.ceil(10 / -math.log10(1 - min(percent, 99) / 100))
    keys = F.transform(
        F.sequence(F.lit(0), F.least(F.lit(wanted), F.octet_length(sketch) / 8).cast("int") - 1),
        lambda k: F.conv(F.hex(F.substring(sketch, k * 8 + 1, 8)), 16, -10).cast("bigint"))
    # Sets of like size share a band: each is in its own and, near the upper end, in the next one too.
    place = F.log2("n_shingles") * BANDS
    reach = BANDS * math.log2(100 / percent) + 1e-6
    bands = F.array_distinct(F.array(F.floor(place), F.floor(place + reach)))
    met = distinct.select("doc_id", keys.alias("keys"), F.explode(bands).alias("band")).select(
        "doc_id", "band", F.explode("keys").alias("key")).select(F.xxhash64("key", "band").alias("key"), "doc_id")
    parts = met.groupBy("key").agg(F.count("*").alias("n")).where("n > 1").select(
        "key", F.ceil(F.col("n") / BLOCK_ROWS).cast("bigint").alias("parts"))
    blocks = paired_parts(met.join(parts, "key"), "doc_id").join(
        distinct.select("doc_id", "n_shingles", sketch.alias("hashes")), "doc_id")
    return connected_components(over_groups(blocks, ["key", "low", "high"], _loose_links(percent), LINKS))


def jaccard_groups(docs: DataFrame, percent: int = 80, width: int = 5) -> DataFrame:
    """Set size of each document, and the smallest doc_id that links lead to.

    ``docs`` has ``doc_id`` and ``text``; other columns are not read. Two
    documents are linked if their sets of ``width``-word n-grams share at
    least ``percent`` percent of all their n-grams (80 at the lowest). A text
    of fewer words has all of them as its one n-gram; one that is null or
    without words has none and is linked with nothing. Rows with one doc_id
    are one document each, named alike.
    """
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    summaries = materialize(set_summaries(docs, width), "set_summaries")
    same = ["n_shingles", "sum", "xor"]
    distinct = materialize(summaries.where("n_shingles > 0").groupBy(*same).agg(
        F.min(F.struct("doc_id", "sketch")).alias("first")).select(*same, "first.*"), "distinct_sets")
    loose = materialize(_loose_groups(distinct, percent), "loose_groups").select(
        F.col("id").alias("doc_id"), F.col("component").alias("group"))

    roots = loose.select(F.col("group").alias("doc_id"), "group").distinct()
    members = loose.union(roots).distinct().join(
        distinct.select("doc_id", "n_shingles", _place().alias("place")), "doc_id")
    parts = members.groupBy("group").agg(F.ceil(F.greatest(
        F.count("*") / BLOCK_ROWS, F.sum("n_shingles") / BLOCK_HASHES)).cast("bigint").alias("parts"))
    members = materialize(members.join(parts, "group"), "loose_members")
    # Both sides grow with the corpus, so neither is broadcast.
    sets = _whole_sets(docs, width, BitFilter(members.select("place"))).join(
        members.drop("place").hint("merge"), "doc_id")
    blocks = paired_parts(sets, "doc_id")
    links = over_groups(blocks, ["group", "low", "high"], _exact_links(percent), LINKS)
    groups = connected_components(links)

    classes = distinct.join(groups.withColumnRenamed("id", "doc_id"), "doc_id", "left").select(
        *same, F.coalesce("component", "doc_id").alias("component_id"))
    return summaries.join(classes, same, "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def _place() -> Column:
    """A hash of a document's set and id, to find it again when its text is read once more."""
    return F.col("sum").bitwiseXOR(F.shiftleft("doc_id", 20))


def _whole_sets(docs: DataFrame, width: int, wanted: BitFilter) -> DataFrame:
    """Whole sets of the documents that ``wanted`` may hold, so texts are not shuffled."""
    shared = docs.sparkSession.sparkContext.broadcast(wanted)

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            sets = list(shingle_sets(part.column("text").to_pylist(), width))
            total = np.fromiter((own.sum() for own in sets), np.uint64, len(sets))
            ids = part.column("doc_id").to_numpy().astype(np.uint64)
            kept = np.flatnonzero(shared.value.may_hold(total ^ ids << np.uint64(20)))
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id").take(pa.array(kept)),
                 pa.array([sets[k].tobytes() for k in kept], pa.binary())], ["doc_id", "hashes"])

    return docs.transform(map_in_small_batches, batches, "doc_id bigint, hashes binary")


def document_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of all documents linked by a similarity of 0.9 of their 3-word n-grams."""
    return jaccard_groups(read_table(spark, root, "documents"), percent=90, width=3)
