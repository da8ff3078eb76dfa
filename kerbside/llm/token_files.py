"""Token ids of a corpus in a compact word-aligned binary format.

A file set is a Parquet dataset of blocks. A block holds the ids of some
consecutive documents as Simple-8b words: each 64-bit word starts with a
4-bit selector that says how many ids of how many bits follow. Ids of more
than 60 bits follow an escape selector as a raw word of their own. Blocks
note their document ids and lengths and their own place in their part, so
any block can be decoded alone and a reader can start at any document.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kerbside.llm.blocks import kept_for_stage, map_in_small_batches
from kerbside.llm.bpe_files import tokenizer_path
from kerbside.llm.pieces import PieceMemo
from kerbside.session import job_dir
from kerbside.sources.tables import read_table

# Bits per id for selectors 1 to 14; a word holds as many ids as fit into 60 bits.
WIDTHS = np.array([1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60])
ESCAPE = 15
CAPACITY = np.array([0, *(60 // WIDTHS), 1])  # ids taken by a word of each selector
LANE_IDS = 512  # ids are packed in lanes of this many, side by side
BLOCK_IDS = 1 << 20
JOINED = 50  # pieces encoded as one text; longer texts leave the processor's caches
BLOCKS = ("part int, part_start bigint, n_ids bigint, doc_ids array<bigint>, "
          "lengths array<bigint>, lane_words binary, words binary")
READ = "doc_id bigint, part int, part_start bigint, n_tokens bigint, ids_crc32 bigint"


def _bit_lengths(ids: np.ndarray) -> np.ndarray:
    length = np.frexp(ids.astype(np.float64))[1]
    # Rounding to a double may carry a value of over 53 bits up to the next power of two.
    length -= (length > 53) & (ids >> np.clip(length - 1, 0, 63).astype(np.uint64) == 0)
    return length.astype(np.uint8)


def _selectors(bits: np.ndarray, at: np.ndarray) -> np.ndarray:
    """The selector that takes the most ids from each position on."""
    widest = bits[at]
    selector = np.where(widest <= 60, len(WIDTHS), ESCAPE)
    reach = 1
    left = np.flatnonzero(widest <= 30)  # positions that may take more ids than found so far
    widest = widest[left]
    for code in range(len(WIDTHS) - 1, 0, -1):
        if not len(left):
            break
        for k in range(reach, CAPACITY[code]):
            widest = np.maximum(widest, bits[at[left] + k])
        reach = CAPACITY[code]
        fits = widest <= WIDTHS[code - 1]
        selector[left[fits]] = code
        # An id too wide for this selector is too wide for all that take more ids.
        left, widest = left[fits], widest[fits]
    return selector


def pack_ids(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Simple-8b words of unsigned ids, and how many words each lane takes."""
    ids = ids.astype(np.uint64)
    if not len(ids):
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    size = len(ids)
    lanes = -(-size // LANE_IDS)
    lane_end = np.minimum(np.arange(1, lanes + 1) * LANE_IDS, size)
    bits = np.zeros(size + 60, np.uint8)  # zeros after the end always fit
    bits[:size] = _bit_lengths(ids)
    # All lanes step from word to word together. A word at the end of a lane may look beyond
    # it; the ids there are not stored with it and start the next lane.
    at, lane = np.arange(lanes) * LANE_IDS, np.arange(lanes)
    steps: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    while len(lane):
        selector = _selectors(bits, at)
        steps.append((at, lane, selector))
        at = at + CAPACITY[selector]
        going = at < lane_end[lane]
        at, lane = at[going], lane[going]
    start, owner, code = map(np.concatenate, zip(*steps))
    order = np.argsort(start)
    start, owner, code = start[order], owner[order], code[order]
    raw = code == ESCAPE
    out_at = np.cumsum(1 + raw) - (1 + raw)
    words = np.zeros(int((1 + raw).sum()), np.uint64)
    packed = code.astype(np.uint64) << np.uint64(60)
    end = lane_end[owner]
    for used in np.unique(code[~raw]):
        width = int(WIDTHS[used - 1])
        rows = np.flatnonzero(code == used)
        for k in range(60 // width):
            inside = start[rows] + k < end[rows]
            packed[rows[inside]] |= ids[start[rows[inside]] + k] << np.uint64(k * width)
    words[out_at] = packed
    words[out_at[raw] + 1] = ids[start[raw]]
    return words, np.bincount(owner, weights=1 + raw, minlength=lanes).astype(np.int64)


def unpack_ids(words: np.ndarray, lane_words: np.ndarray, size: int) -> np.ndarray:
    """The ``size`` ids behind :func:`pack_ids`, decoded for all words at once."""
    if not size:
        return np.zeros(0, np.uint64)
    lanes = len(lane_words)
    lane_start = np.arange(lanes) * LANE_IDS
    owner = np.repeat(np.arange(lanes), lane_words)
    code = (words >> np.uint64(60)).astype(np.int64)
    # A word after an escape is raw, whatever its upper bits look like.
    raw = np.zeros(len(words), bool)
    for at in np.flatnonzero(code == ESCAPE):
        if not raw[at]:
            raw[at + 1] = True
    holds = np.where(raw, 1, np.where(code == ESCAPE, 0, CAPACITY[code]))
    before = np.cumsum(holds) - holds
    first = np.cumsum(lane_words) - lane_words
    start = before - before[first][owner] + lane_start[owner]
    end = np.minimum(lane_start + LANE_IDS, size)[owner]
    ids = np.zeros(size, np.uint64)
    ids[start[raw]] = words[raw]
    for used in np.unique(code[~raw & (code != ESCAPE)]):
        width = int(WIDTHS[used - 1])
        rows = np.flatnonzero((code == used) & ~raw)
        for k in range(60 // width):
            inside = rows[start[rows] + k < end[rows]]
            ids[start[inside] + k] = (words[inside] >> np.uint64(k * width)) & np.uint64(
                (1 << width) - 1)
    return ids


class IdEncoder:
    """Token ids of texts by the tokenizers library, each distinct piece encoded once."""

    def __init__(self, path: str):
        # Spark runs a worker for each core; threads of the library would only wait for each other.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        vocab = self.tokenizer.get_vocab(with_added_tokens=True)
        self.id_bytes = np.zeros(max(vocab.values()) + 1, np.int64)
        for token, k in vocab.items():
            self.id_bytes[k] = len(token)  # a letter stands for a byte
        self.memo = PieceMemo(self._piece_ids)

    def _piece_ids(self, pieces: list[str]) -> list[bytes]:
        """Ids of each piece. Pieces that start with a space and a word are encoded joined.

        The library spends more time on a call's text than on its letters, and
        no token crosses the start of such a piece, so the ids are cut apart
        again where the bytes they stand for reach the end of a piece.
        """
        found: list[bytes] = [b""] * len(pieces)
        words = [k for k, piece in enumerate(pieces) if piece[:1] == " " and piece.strip()]
        apart = sorted(set(range(len(pieces))).difference(words))
        for k, encoding in zip(apart, self._encode([pieces[k] for k in apart])):
            found[k] = np.array(encoding.ids, "<u4").tobytes()
        groups = [words[k:k + JOINED] for k in range(0, len(words), JOINED)]
        texts = ["".join([pieces[k] for k in group]) for group in groups]
        for group, encoding in zip(groups, self._encode(texts)):
            ids = np.array(encoding.ids, "<u4")
            ends = np.cumsum([len(pieces[k].encode()) for k in group])
            cuts = (np.searchsorted(np.cumsum(self.id_bytes[ids]), ends) + 1) * 4
            data, start = ids.tobytes(), 0
            for k, end in zip(group, cuts.tolist()):
                found[k] = data[start:end]
                start = end
        return found

    def _encode(self, texts: list[str]) -> Iterator:
        for k in range(0, len(texts), 64):
            yield from self.tokenizer.encode_batch_fast(texts[k:k + 64], add_special_tokens=False)

    def ids(self, texts: list[str]) -> Iterator[bytes]:
        """For each text its ids as little-endian 32-bit integers."""
        return self.memo.joined(texts)


@kept_for_stage
def _encoder(path: str) -> IdEncoder:
    return IdEncoder(path)


def write_token_files(docs: DataFrame, tokenizer: str, end_id: int, path: str) -> None:
    """Encode each document's whole text, append ``end_id`` and write all ids in doc_id order.

    ``docs`` has ``doc_id`` and ``text``; other columns are not read. A null
    text has the end id only. Rows that share a doc_id are all written, next
    to each other. Each part of the file set holds one range of doc_ids.
    """
    spark = docs.sparkSession
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), 1)
    ordered = (docs.selectExpr("cast(doc_id as bigint) doc_id", "text")
               .repartitionByRange(parts, "doc_id").sortWithinPartitions("doc_id")
               .withColumn("part", F.spark_partition_id()))
    end = np.array([end_id], "<u4").tobytes()

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(tokenizer)
        held: list[tuple[int, bytes]] = []
        start = size = 0
        part = 0

        def block() -> pa.RecordBatch:
            words, lane_words = pack_ids(np.frombuffer(b"".join(ids for _, ids in held), "<u4"))
            row = {"part": part, "part_start": start, "n_ids": size,
                   "doc_ids": [doc for doc, _ in held],
                   "lengths": [len(ids) // 4 for _, ids in held],
                   "lane_words": lane_words.astype("<u2").tobytes(),
                   "words": words.astype("<u8").tobytes()}
            return pa.RecordBatch.from_pylist([row], schema=BLOCK_SCHEMA)

        for batch in batches:
            if batch.num_rows:
                part = batch.column("part")[0].as_py()
            texts = [text or "" for text in batch.column("text").to_pylist()]
            for doc, ids in zip(batch.column("doc_id").to_pylist(), encoder.ids(texts)):
                held.append((doc, ids + end))
                size += len(ids) // 4 + 1
                if size >= BLOCK_IDS:
                    yield block()
                    held, start, size = [], start + size, 0
        if held:
            yield block()

    ordered.transform(map_in_small_batches, blocks, BLOCKS).write.parquet(path)


BLOCK_SCHEMA = pa.schema([
    ("part", pa.int32()), ("part_start", pa.int64()), ("n_ids", pa.int64()),
    ("doc_ids", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int64())),
    ("lane_words", pa.binary()), ("words", pa.binary())])


def decode_block(row: dict) -> Iterator[tuple[int, np.ndarray]]:
    """Each document id of a block with its token ids."""
    ids = unpack_ids(np.frombuffer(row["words"], "<u8"),
                     np.frombuffer(row["lane_words"], "<u2").astype(np.int64), row["n_ids"])
    ends = np.cumsum(row["lengths"])
    for doc, end, length in zip(row["doc_ids"], ends, row["lengths"]):
        yield doc, ids[end - length:end]


def read_token_documents(spark: SparkSession, path: str) -> DataFrame:
    """Per document of a file set: where its ids start in the whole order, their number and crc32.

    Only the parts' totals, one row for each part, are summed in one task.
    """
    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                lengths = np.array(row["lengths"], np.int64)
                crcs = [zlib.crc32(ids.astype("<u4").tobytes()) for _, ids in decode_block(row)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row["doc_ids"], pa.int64()),
                     pa.array(np.full(len(lengths), row["part"], np.int32)),
                     pa.array(row["part_start"] + np.cumsum(lengths) - lengths),
                     pa.array(lengths), pa.array(crcs, pa.int64())],
                    ["doc_id", "part", "part_start", "n_tokens", "ids_crc32"])

    blocks = spark.read.schema(BLOCKS).parquet(path)
    totals = blocks.groupBy("part").agg(F.sum("n_ids").alias("ids"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("part", F.coalesce(F.sum("ids").over(before), F.lit(0)).alias("before"))
    return (blocks.transform(map_in_small_batches, documents, READ).join(offsets, "part")
            .select("doc_id", (F.col("before") + F.col("part_start")).alias("start"),
                    "n_tokens", "ids_crc32"))


def corpus_token_files(spark: SparkSession, root: str) -> DataFrame:
    """Write all documents' ids under the 50k byte-level vocabulary and report them from the files."""
    path = job_dir(spark, "token_files")
    write_token_files(read_table(spark, root, "documents"), tokenizer_path("byte_bpe_50k.json"),
                      2, path)
    return read_token_documents(spark, path)
