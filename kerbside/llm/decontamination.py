"""Finding benchmark passages in documents by multi-pattern search with shift tables.

Every run of ten benchmark words is a pattern. A table over blocks of bytes
tells how far the search may move on when a block ends at the current
position (Wu and Manber's method): nearly all positions of unrelated text are
skipped. Where the shift is zero, the block's bucket names the patterns that
may start there, and comparing the bytes decides. Texts are cut into many
stretches that are searched side by side in array operations.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.llm.blocks import map_in_small_batches
from kerbside.session import materialize
from kerbside.sources.tables import read_table

WINDOW = 10
BLOCK = 12  # bytes of a shift-table block; shorter where patterns are
TABLE_BITS = 20
STRETCH = 2048
PART_BYTES = 32_000_000  # benchmark text searched at once; a larger benchmark takes several passes
SLICE_BYTES = 2_000_000
# Lower-cases A-Z and turns ASCII other than letters and digits into spaces.
WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128
                   else 32 for b in range(256))
FOUND = ("n_words bigint, spans array<struct<first: bigint, last: bigint>>, items array<string>")


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(WORD_BYTES).split()


@dataclass
class Hits:
    """Occurrences in a batch of texts: text number, first and last word, and pattern number."""

    text: np.ndarray
    first: np.ndarray
    last: np.ndarray
    pattern: np.ndarray
    n_words: np.ndarray


class ShiftTable:
    """Shift table and suffix buckets for patterns of similar length."""

    def __init__(self, patterns: list[tuple[int, bytes]]):
        self.length = min(len(pattern) for _, pattern in patterns)
        self.block = min(BLOCK, self.length)
        farthest = self.length - self.block + 1
        self.shift = np.full(1 << TABLE_BITS, farthest, np.int64)
        self.buckets: dict[int, list[tuple[int, bytes]]] = defaultdict(list)
        heads = np.frombuffer(b"".join(pattern[:self.length] for _, pattern in patterns)
                              + bytes(8), np.uint8)
        starts = np.arange(len(patterns)) * self.length
        for end in range(self.block - 1, self.length):
            np.minimum.at(self.shift, self.hash(heads, starts + end), self.length - 1 - end)
        for key, pattern in zip(self.hash(heads, starts + self.length - 1).tolist(), patterns):
            self.buckets[key].append(pattern)

    def hash(self, data: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Table slots of the blocks that end at ``end``; ``data`` has 8 spare bytes."""
        eights = np.ndarray(len(data) - 7, "<u8", data, 0, (1,))
        head = eights[end - self.block + 1]
        if self.block < 8:
            head = head & np.uint64((1 << 8 * self.block) - 1)
            tail = head
        else:
            tail = eights[end - 7]
        mixed = head * np.uint64(0x9E3779B97F4A7C15) ^ tail * np.uint64(0xC2B2AE3D27D4EB4F)
        mixed ^= mixed >> np.uint64(29)
        return (mixed * np.uint64(0xBF58476D1CE4E5B9) >> np.uint64(64 - TABLE_BITS)).astype(np.int64)

    def search(self, text: bytes, data: np.ndarray) -> Iterator[tuple[int, int]]:
        """Start and number of every pattern that occurs in ``text``."""
        size = len(text)
        at = np.arange(self.length - 1, size, STRETCH)
        stop = np.minimum(at + STRETCH, size)
        while len(at):
            slots = self.hash(data, at)
            shift = self.shift[slots]
            for k in np.flatnonzero(shift == 0):
                start = int(at[k]) - self.length + 1
                for number, pattern in self.buckets.get(int(slots[k]), ()):
                    if text.startswith(pattern, start):
                        yield start, number
            at = at + np.maximum(shift, 1)
            going = at < stop
            if not going.all():
                at, stop = at[going], stop[going]


class PassageSearch:
    """All windows of a set of benchmark items, ready to be searched for."""

    def __init__(self, items: list[tuple[str | None, str]]):
        owners: dict[bytes, set[str]] = defaultdict(set)
        self.widths: list[int] = []
        for item, text in items:
            words = words_of(text)
            for k in range(max(len(words) - WINDOW, 0) + 1) if words else ():
                owners[b" " + b" ".join(words[k:k + WINDOW]) + b" "].update([item] if item is not None else [])
        patterns = list(enumerate(owners))
        self.items = list(owners.values())
        self.widths = [pattern.count(b" ") - 1 for _, pattern in patterns]
        # One short pattern would shorten the shifts of all, so each doubling of length has a table.
        by_length: dict[int, list[tuple[int, bytes]]] = defaultdict(list)
        for number, pattern in patterns:
            by_length[min(len(pattern), 32).bit_length()].append((number, pattern))
        self.tables = [ShiftTable(group) for group in by_length.values()]

    def search(self, texts: list[str | None]) -> Hits:
        words = [words_of(text) for text in texts]
        n_words = np.fromiter(map(len, words), np.int64, len(texts))
        joined = b"".join(b" " + b" ".join(own) + b" \n" for own in words)
        data = np.frombuffer(joined + bytes(8), np.uint8)
        found = [hit for table in self.tables for hit in table.search(joined, data)]
        if not found:
            none = np.zeros(0, np.int64)
            return Hits(none, none, none, none, n_words)
        start, pattern = np.array(found, np.int64).T
        ends = np.flatnonzero(data[:len(joined)] == 10)
        spaces = np.flatnonzero(data[:len(joined)] == 32)
        text = np.searchsorted(ends, start)
        text_start = np.concatenate([[0], ends + 1])[text]
        first = np.searchsorted(spaces, start) - np.searchsorted(spaces, text_start)
        return Hits(text, first, first + np.array(self.widths)[pattern] - 1, pattern, n_words)

    def slices(self, texts: list[str | None]) -> Iterator[tuple[int, Hits]]:
        """Hits of consecutive slices of ``texts``, each with the number of its first text."""
        start = size = 0
        for k, text in enumerate(texts):
            size += len(text or "")
            if size >= SLICE_BYTES or k == len(texts) - 1:
                yield start, self.search(texts[start:k + 1])
                start, size = k + 1, 0


def _benchmark_parts(benchmark: DataFrame) -> Iterator[list[tuple[str | None, str]]]:
    """The benchmark's items, at most PART_BYTES of text at a time (but never half an item)."""
    items = benchmark.where("text is not null").select(
        F.col("item_id").cast("string").alias("item"), "text")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = size // PART_BYTES + 1
    for part in range(parts):
        yield [tuple(row) for row in
               items.where(F.pmod(F.xxhash64("item", "text"), F.lit(parts)) == part).collect()]


def find_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Word count, hit words and benchmark items of each document's whole text.

    ``docs`` has ``doc_id`` and ``text``, ``benchmark`` ``item_id`` and
    ``text``; other columns are not read. A null or wordless text has no
    words and no hits; items without words match nothing; repeated rows give
    repeated results. Items that share an id count once; passages of an item
    without id are found, but it is not among the items.
    """
    found = docs.selectExpr("cast(doc_id as bigint) doc_id", "text").selectExpr(
        "*", "0L n_words", "cast(array() as array<struct<first: bigint, last: bigint>>) spans",
        "cast(array() as array<string>) items")
    for number, items in enumerate(_benchmark_parts(benchmark)):
        found = _search_part(materialize(found, "passages") if number else found, items)
    return found.select("doc_id", "n_words", "spans", "items")


def _search_part(found: DataFrame, items: list[tuple[str | None, str]]) -> DataFrame:
    shared = found.sparkSession.sparkContext.broadcast(items)

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search = PassageSearch(shared.value)
        for part in parts:
            spans, names = part.column("spans").to_pylist(), part.column("items").to_pylist()
            counts = []
            for start, hits in search.slices(part.column("text").to_pylist()):
                counts.append(hits.n_words)
                for text, first, last, pattern in zip(*(values.tolist() for values in (
                        hits.text, hits.first, hits.last, hits.pattern))):
                    spans[start + text].append({"first": first, "last": last})
                    names[start + text] += search.items[pattern]
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), part.column("text"),
                 pa.array(np.concatenate([np.zeros(0, np.int64), *counts])),
                 pa.array([_joined(own) for own in spans], SPANS),
                 pa.array([sorted(set(own)) for own in names], pa.list_(pa.string()))],
                ["doc_id", "text", "n_words", "spans", "items"])

    return found.transform(map_in_small_batches, batches, "doc_id bigint, text string, " + FOUND)


SPANS = pa.list_(pa.struct([("first", pa.int64()), ("last", pa.int64())]))


def _joined(spans: list[dict]) -> list[dict]:
    """Spans in order, with overlapping and touching ones made one."""
    joined: list[dict] = []
    for span in sorted(spans, key=lambda span: span["first"]):
        if joined and span["first"] <= joined[-1]["last"] + 1:
            joined[-1]["last"] = max(joined[-1]["last"], span["last"])
        else:
            joined.append(dict(span))
    return joined


def without_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark passage, with all their columns."""
    for items in _benchmark_parts(benchmark):
        docs = _filter_part(docs, items)
    return docs


def _filter_part(docs: DataFrame, items: list[tuple[str | None, str]]) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(items)

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search = PassageSearch(shared.value)
        for part in parts:
            clean = np.ones(part.num_rows, bool)
            for start, hits in search.slices(part.column("text").to_pylist()):
                clean[start + hits.text] = False
            yield part.filter(pa.array(clean))

    return docs.transform(map_in_small_batches, batches, docs.schema)


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """For all documents, how many words lie in benchmark passages, and of which items."""
    found = find_passages(read_table(spark, root, "documents"),
                          read_table(spark, root, "benchmark"))
    hit = F.aggregate("spans", F.lit(0).cast("bigint"),
                      lambda total, span: total + span["last"] - span["first"] + 1)
    return found.select(
        "doc_id", "n_words", hit.alias("n_hit"),
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
        (F.size("spans") > 0).alias("contaminated"))
