"""Which tokens of one tokenizer stand for which of another, counted over a corpus.

Both tokenizers cut a text into tokens; where both end one at the same byte, a
group ends (``kerbside.llm.fragments``). Tokens of one group are linked. How
many documents link a pair of ids tells which id of the second tokenizer an id
of the first usually stands for, for instance to carry embeddings over.

Texts above a size are cut into byte ranges that are encoded by different tasks
and combined in a tree.
"""

from __future__ import annotations

import hashlib
import os
import pickle
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.llm.blocks import in_small_batches, map_in_small_batches, over_groups
from kerbside.llm.bpe_files import tokenizer_path
from kerbside.llm.fragments import (
    NO_GROUPS, NO_TOKENS, SIDE, Fragment, Groups, Tokens, fragment, summed,
)
from kerbside.llm.pieces import PieceMemo
from kerbside.session import materialize
from kerbside.sources.tables import read_table

RANGE_BYTES = 1 << 16  # longer texts are cut into ranges of this size
BRANCHES = 16  # fragments combined by one call
JOINED = 500  # pieces encoded as one text
HELD_PAIRS = 2_000_000  # distinct id pairs that a task holds before it hands their counts over
# A pair that makes up this share of all documents' pairs is looked up, not joined; there are
# at most as many such pairs as its inverse, so their counts may be sent to every task.
COMMON_SHARE = 1 / 1_000_000

SECOND = np.uint32(1 << 31)  # marks ids of the second tokenizer
DIFFERS = np.uint32((1 << 32) - 1)  # stands for a piece that tokens do not give back
# No token of either tokenizer reaches over such a space: it follows no other, and a visible
# character comes next. In bytes, characters whose first byte begins some white space are left out.
_BETWEEN_WORDS = re.compile(r"(?<! )(?= \S)")
_BETWEEN_WORD_BYTES = re.compile(rb"(?<! ) (?=[\x21-\x7e\xc3-\xe0\xe4-\xf4])")

COUNTS = "doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups_sha256 string"
ALIGNED = f"{COUNTS}, pairs binary, uses binary"
RANGES = "text_no bigint, doc_id bigint, range_no bigint, text string, skipped bigint, taken bigint"
FRAGMENTS = "text_no bigint, range_no bigint, doc_id bigint, fragment binary"


class TokenPairs(PieceMemo):
    """Ids of texts by a byte-level and a piece tokenizer, each distinct word encoded once."""

    def __init__(self, byte_level: str, pieces: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a worker for each core
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        super().__init__(self._encode, limit=60_000_000)
        self.first = Tokenizer.from_file(byte_level)
        self.first.no_truncation()
        self.first.no_padding()
        self.first.encode_special_tokens = True
        vocab = self.first.get_vocab(with_added_tokens=True)
        self.size_a = np.zeros(max(vocab.values()) + 1, np.int64)
        self.size_a[list(vocab.values())] = [len(token) for token in vocab]  # a letter is a byte
        self.second = SentencePieceProcessor(model_file=pieces)
        self.size_b = np.array([
            1 if self.second.is_byte(k) else len(self.second.id_to_piece(k).replace("▁", " ").encode())
            for k in range(self.second.get_piece_size())], np.int64)

    def tokens(self, texts: list[str]) -> Iterator[Tokens | None]:
        """Tokens of texts that start with a space; None where they give back other bytes."""
        for codes in self.joined(texts):
            codes = np.frombuffer(codes, np.uint32)
            if len(codes) and codes.max() == DIFFERS:
                yield None
            else:
                second = codes >= SECOND
                yield Tokens(codes[~second].astype(np.int64), (codes[second] - SECOND).astype(np.int64))

    def ends(self, tokens: Tokens) -> tuple[np.ndarray, np.ndarray]:
        return np.cumsum(self.size_a[tokens.a]), np.cumsum(self.size_b[tokens.b])

    def _cut(self, text: str) -> tuple[list[str], set[str]]:
        keys = [piece + " " for piece in _BETWEEN_WORDS.split(text) if piece]
        return keys, self._unknown(keys)

    def _encode(self, pieces: list[str]) -> list[bytes]:
        """Codes of each piece. A library call costs more than a word, so words are encoded joined."""
        groups, alone = [], []
        for start in range(0, len(pieces), JOINED):
            group = pieces[start:start + JOINED]
            if all(piece[:1] == " " != piece[1:2] and piece[-1] != " " and not piece[1:2].isspace()
                   for piece in group):
                groups.append(group)
            else:
                alone += [[piece] for piece in group]
        found: dict[str, bytes] = {}
        for group, codes in zip(groups, self._codes(groups)):
            if codes is None:
                alone += [[piece] for piece in group]
            else:
                found.update(zip(group, codes))
        for (piece,), codes in zip(alone, self._codes(alone)):
            found[piece] = DIFFERS.tobytes() if codes is None else codes[0]
        return [found[piece] for piece in pieces]

    def _codes(self, groups: list[list[str]]) -> Iterator[list[bytes] | None]:
        texts = ["".join(group) for group in groups]
        for start in range(0, len(texts), 64):
            some = texts[start:start + 64]
            first = self.first.encode_batch_fast(some, add_special_tokens=False)
            second = self.second.encode([text[1:] for text in some], num_threads=1)
            for group, text, a, b in zip(groups[start:start + 64], some, first, second):
                tokens = Tokens(np.array(a.ids, np.int64), np.array(b if text else [], np.int64))
                yield self._by_piece(group, tokens)

    def _by_piece(self, group: list[str], tokens: Tokens) -> list[bytes] | None:
        until = np.cumsum([len(piece.encode()) for piece in group])
        ends = self.ends(tokens)
        if any((end[-1] if len(end) else 0) != until[-1] for end in ends):
            return None
        cut_a, cut_b = (np.searchsorted(end, until, "right").tolist() for end in ends)
        a, b = tokens.a.astype(np.uint32), tokens.b.astype(np.uint32) + SECOND
        return [a[i:j].tobytes() + b[k:m].tobytes()
                for i, j, k, m in zip([0, *cut_a], cut_a, [0, *cut_b], cut_b)]


@lru_cache(maxsize=1)
def _token_pairs(byte_level: str, pieces: str) -> TokenPairs:
    return TokenPairs(byte_level, pieces)


def _packed(values: np.ndarray) -> bytes:
    """Whole numbers with all first bytes together, then all second ones: high ones compress well."""
    return values.astype("<i8").view(np.uint8).reshape(-1, 8).T.tobytes()


def _unpacked(data: bytes) -> np.ndarray:
    return np.frombuffer(data, np.uint8).reshape(8, -1).T.copy().view("<i8").ravel()


def _aligned_rows(ids: pa.Array, found: list[Groups | None]) -> pa.RecordBatch:
    every = [groups or NO_GROUPS for groups in found]
    return pa.RecordBatch.from_arrays(
        [ids, *(pa.array([own[k] for own in every], pa.int64()) for k in (1, 2, 3)),
         pa.array([int(own.uses.sum()) for own in every], pa.int64()),
         pa.array([hashlib.sha256(own.text[:-1]).hexdigest() if own.text else "" for own in every]),
         pa.array([_packed(np.diff(own.pairs, prepend=0)) for own in every]),
         pa.array([_packed(own.uses) for own in every])],
        ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "pairs", "uses"])


def _align_short(docs: DataFrame, files: tuple[str, str]) -> DataFrame:
    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _token_pairs(*files)
        for part in parts:
            texts = [" " + text if text else "" for text in part.column("text").to_pylist()]
            found = [fragment(tokens, *encoder.ends(tokens), True).whole() if tokens else None
                     for tokens in encoder.tokens(texts)]
            yield _aligned_rows(part.column("doc_id"), found)

    return docs.transform(map_in_small_batches, batches, ALIGNED)


def byte_ranges(data: bytes, size: int) -> Iterator[tuple[int, int, int, int]]:
    """Start and end of each range of a text, and of the words around it that its tokens depend on.

    A range ends after ``size`` bytes, wherever that is, but not within a run of
    more than ``size`` bytes that can only be encoded whole.
    """
    start = before = 0
    while start < len(data):
        end = min(start + size, len(data))
        space = _BETWEEN_WORD_BYTES.search(data, end)
        after = space.start() if space and end < len(data) else len(data)
        last = end
        while last > 0 and not _BETWEEN_WORD_BYTES.match(data, last):
            last = max(data.rfind(b" ", 0, last), 0)
        if after - last > size:
            end = last = after
        yield start, end, before, after
        start, before = end, last


def _align_long(docs: DataFrame, files: tuple[str, str], size: int) -> DataFrame:
    """Texts of any length: ranges are encoded apart, then their fragments combined in a tree."""

    def cut(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            for row in part.to_pylist():
                data = b" " + row["text"].encode()
                for k, (start, end, before, after) in enumerate(byte_ranges(data, size)):
                    yield pa.RecordBatch.from_pylist([{
                        "text_no": row["text_no"], "doc_id": row["doc_id"], "range_no": k,
                        "text": data[before:after].decode(), "skipped": start - before,
                        "taken": end - before}], schema=ranges_schema)

    def encode(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _token_pairs(*files)
        for part in parts:
            found = []
            for tokens, range_no, low, high in zip(
                    encoder.tokens(part.column("text").to_pylist()),
                    *(part.column(name).to_pylist() for name in ("range_no", "skipped", "taken"))):
                if tokens is not None:
                    ends = encoder.ends(tokens)
                    at = [slice(*np.searchsorted(end, [low, high], "right")) for end in ends]
                    tokens = fragment(Tokens(*(ids[own] for ids, own in zip(tokens, at))),
                                      *(end[own] for end, own in zip(ends, at)), range_no == 0)
                found.append(pickle.dumps(tokens))
            yield pa.RecordBatch.from_arrays(
                [*map(part.column, ("text_no", "range_no", "doc_id")), pa.array(found, pa.binary())],
                ["text_no", "range_no", "doc_id", "fragment"])

    def combined(rows: pa.Table) -> Iterator[tuple[int, int, int, Fragment | None]]:
        rows = rows.sort_by([("text_no", "ascending"), ("range_no", "ascending"), ("place", "ascending")])
        key, total = None, None
        for row in rows.to_pylist():
            own = pickle.loads(row["fragment"])
            if key is not None and key[:2] == (row["text_no"], row["range_no"]):
                total = None if total is None or own is None else total + own
            else:
                if key is not None:
                    yield *key, total
                key, total = (row["text_no"], row["range_no"], row["doc_id"]), own
        yield *key, total

    def combine(rows: pa.Table) -> pa.RecordBatch:
        text_no, range_no, doc_id, found = zip(*combined(rows))
        return pa.RecordBatch.from_arrays(
            [*(pa.array(v, pa.int64()) for v in (text_no, range_no, doc_id)),
             pa.array(map(pickle.dumps, found), pa.binary())],
            ["text_no", "range_no", "doc_id", "fragment"])

    def finish(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            found = [pickle.loads(own) for own in part.column("fragment").to_pylist()]
            yield _aligned_rows(part.column("doc_id"), [own and own.whole() for own in found])

    ranges_schema = pa.schema([(name, pa.string() if name == "text" else pa.int64()) for name in
                               ("text_no", "doc_id", "range_no", "text", "skipped", "taken")])
    # Written once, so that a text keeps its number whichever task is repeated.
    ranges = materialize(docs.withColumn("text_no", F.monotonically_increasing_id())
                         .transform(map_in_small_batches, cut, RANGES), "text_ranges")
    last = ranges.agg(F.max("range_no")).first()[0] or 0
    found = (ranges.repartition("text_no", "range_no").transform(
        map_in_small_batches, encode, FRAGMENTS))
    while last > 0:
        found = over_groups(
            found.withColumn("place", F.col("range_no"))
            .withColumn("range_no", F.floor(F.col("range_no") / BRANCHES)),
            ["text_no", "range_no"], combine, FRAGMENTS)
        last //= BRANCHES
    return found.transform(map_in_small_batches, finish, ALIGNED)


def _pair_counts(aligned: DataFrame) -> DataFrame:
    """How many documents link each pair of ids, counted in each task before they are merged."""

    def counted(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [np.zeros(0, np.int64)] * 2
        for part in parts:
            new = np.concatenate([np.zeros(0, np.int64), *(
                np.cumsum(_unpacked(own)) for own in part.column("pairs").to_pylist())])
            held = summed(np.concatenate([held[0], new]),
                          np.concatenate([held[1], np.ones(len(new), np.int64)]))
            if len(held[0]) > HELD_PAIRS:
                yield pa.RecordBatch.from_arrays(list(map(pa.array, held)), ["pair", "documents"])
                held = [np.zeros(0, np.int64)] * 2
        yield pa.RecordBatch.from_arrays(list(map(pa.array, held)), ["pair", "documents"])

    return (aligned.select("pairs").mapInArrow(counted, "pair bigint, documents bigint")
            .groupBy("pair").agg(F.sum("documents").alias("documents")))


def align_tokens(docs: DataFrame, byte_level: str, pieces: str,
                 range_bytes: int = RANGE_BYTES) -> DataFrame:
    """Groups and links of each document's whole text, and how usual its links are.

    ``docs`` has ``doc_id`` and ``text``; other columns are not read. The
    tokenizers are files of a byte-level and of a piece vocabulary, the latter
    with byte pieces. A text that is null or empty has no tokens; nor has one
    whose tokens give back other bytes, as when it holds the sign that stands
    for a space in piece vocabularies. Per row: tokens of each tokenizer,
    groups, links, ``n_best`` links whose pair of ids is the most frequent of
    its first id (ties included), ``count_sum`` of how many documents hold each
    link's pair, and a digest of the groups. Repeated rows count as documents
    of their own. An empty table gives no rows.
    """
    files = (byte_level, pieces)
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    is_long = F.coalesce(F.octet_length("text") > range_bytes, F.lit(False))
    aligned = materialize(
        _align_short(docs.where(~is_long), files)
        .union(_align_long(docs.where(is_long), files, range_bytes))
        .withColumn("text_no", F.monotonically_increasing_id()), "aligned_texts")
    counts = materialize(_pair_counts(aligned.transform(in_small_batches)), "pair_counts")

    first = F.floor(F.col("pair") / int(SIDE))
    highest = counts.groupBy(first.alias("id")).agg(F.max("documents").alias("documents")).toArrow()
    total = counts.agg(F.sum("documents")).first()[0] or 0
    least = total * COMMON_SHARE
    common = counts.where(F.col("documents") >= least).sort("pair").toArrow()
    best = np.zeros(1 << 16, np.int64)
    best[highest.column("id").to_numpy()] = highest.column("documents").to_numpy()
    shared = docs.sparkSession.sparkContext.broadcast(
        (best, common.column("pair").to_numpy(), common.column("documents").to_numpy()))

    def known(data: bytes, uses: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Pairs and uses of a row, the documents of common pairs, and which pairs are common."""
        _, names, documents = shared.value
        pairs = np.cumsum(_unpacked(data))
        at = np.minimum(np.searchsorted(names, pairs), max(len(names) - 1, 0))
        found = names[at] == pairs if len(names) else np.zeros(len(pairs), bool)
        return pairs, _unpacked(uses), documents[at] if len(names) else pairs, found

    def common_links(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            sums = []
            for row in zip(part.column("pairs").to_pylist(), part.column("uses").to_pylist()):
                pairs, uses, documents, found = known(*row)
                usual = shared.value[0][pairs // SIDE] == documents
                sums.append((int(uses[found & usual].sum()), int((uses * documents)[found].sum())))
            n_best, count_sum = (pa.array(v, pa.int64()) for v in (zip(*sums) if sums else ((), ())))
            rest = [name for name in part.schema.names if name not in ("pairs", "uses")]
            yield pa.RecordBatch.from_arrays([*map(part.column, rest), n_best, count_sum],
                                             [*rest, "n_best", "count_sum"])

    def rare_links(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            for text, *row in zip(part.column("text_no").to_pylist(), part.column("pairs").to_pylist(),
                                  part.column("uses").to_pylist()):
                pairs, uses, _, found = known(*row)
                if not found.all():
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full((~found).sum(), text)), pa.array(pairs[~found]),
                         pa.array(uses[~found]), pa.array(shared.value[0][pairs[~found] // SIDE])],
                        ["text_no", "pair", "uses", "highest"])

    rare = (aligned.select("text_no", "pairs", "uses")
            .mapInArrow(rare_links, "text_no bigint, pair bigint, uses bigint, highest bigint")
            .join(counts.where(F.col("documents") < least), "pair")
            .groupBy("text_no").agg(
                F.sum(F.when(F.col("documents") == F.col("highest"), F.col("uses"))).alias("rare_best"),
                F.sum(F.col("documents") * F.col("uses")).alias("rare_sum")))
    return (aligned.mapInArrow(common_links, f"{COUNTS}, text_no bigint, n_best bigint, count_sum bigint")
            .join(rare, "text_no", "left")
            .select("doc_id", "n_a", "n_b", "n_groups", "n_links",
                    (F.col("n_best") + F.coalesce("rare_best", F.lit(0))).alias("n_best"),
                    (F.col("count_sum") + F.coalesce("rare_sum", F.lit(0))).alias("count_sum"),
                    "groups_sha256"))


def document_alignments(spark: SparkSession, root: str) -> DataFrame:
    """Alignment of the 50k byte-level and the 32k piece vocabulary over all documents."""
    return align_tokens(read_table(spark, root, "documents"), tokenizer_path("byte_bpe_50k.json"),
                        tokenizer_path("piece_bpe_32k.model"))
