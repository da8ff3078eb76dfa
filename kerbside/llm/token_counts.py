"""Token counts by merging many pre-tokens at once as ragged arrays.

A batch of pre-tokens lies in one flat array of symbols. In each round every
pre-token merges its lowest-ranked neighbouring pair, all of them in the same
array operations, and pre-tokens without a pair left leave the batch. What
counts is how many symbols survive; token texts are never built.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from kerbside.llm.blocks import kept_for_stage, map_in_small_batches
from kerbside.llm.bpe_files import (
    BYTE_LEVEL_PATTERN,
    BpeFile,
    byte_letters,
    pretoken_finder,
    read_bpe_file,
    tokenizer_path,
)
from kerbside.llm.pieces import PieceMemo
from kerbside.sources.tables import read_table

NO_RANK = np.iinfo(np.int32).max
RESULT = "doc_id bigint, n_bytes bigint, n_tokens bigint, over_limit boolean"


class RankMerger:
    """The merge list as sorted arrays, applied to ragged batches of pre-tokens."""

    def __init__(self, file: BpeFile):
        self.base = np.int64(len(file.vocab))
        pairs = np.array([file.vocab[a] * len(file.vocab) + file.vocab[b] for a, b in file.merges],
                         dtype=np.int64)
        self.order = np.argsort(pairs, kind="stable").astype(np.int32)
        self.pairs = pairs[self.order]
        self.merged = np.array([file.vocab[a + b] for a, b in file.merges], dtype=np.int32)
        self.symbol_of_byte = np.array([file.vocab[letter] for letter in byte_letters()], np.int32)

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        wanted = left * self.base + right
        at = np.minimum(np.searchsorted(self.pairs, wanted), len(self.pairs) - 1)
        return np.where(self.pairs[at] == wanted, self.order[at], NO_RANK).astype(np.int32)

    def counts(self, pretokens: list[bytes]) -> np.ndarray:
        """Number of tokens of each pre-token; an empty one has none."""
        sizes = np.fromiter(map(len, pretokens), np.int64, len(pretokens))
        found = np.zeros(len(pretokens), np.int64)
        ids = np.flatnonzero(sizes)
        sizes = sizes[ids]
        symbols = self.symbol_of_byte[np.frombuffer(b"".join(pretokens), np.uint8)]
        ranks = np.full(len(symbols), NO_RANK, np.int32)
        if len(symbols) > 1:
            ranks[:-1] = self._ranks(symbols[:-1], symbols[1:])
        while len(ids):
            ends = np.cumsum(sizes)
            ranks[ends - 1] = NO_RANK  # no pair reaches over the end of a pre-token
            lowest = np.minimum.reduceat(ranks, ends - sizes)
            active = lowest < NO_RANK
            if not active.all():
                found[ids[~active]] = sizes[~active]
                stays = np.repeat(active, sizes)
                symbols, ranks = symbols[stays], ranks[stays]
                ids, sizes, lowest = ids[active], sizes[active], lowest[active]
                if not len(ids):
                    break
            owner = np.repeat(np.arange(len(ids)), sizes)
            at = np.flatnonzero(ranks == lowest[owner])
            at = _without_overlaps(at)
            symbols[at] = self.merged[ranks[at]]
            stays = np.ones(len(symbols), bool)
            stays[at + 1] = False
            sizes = sizes - np.bincount(owner[at], minlength=len(ids))
            at = at - np.arange(len(at))  # positions after the right halves are gone
            symbols, ranks = symbols[stays], ranks[stays]
            beside = np.zeros(len(symbols), bool)
            beside[at] = beside[at - (at > 0)] = True
            beside[-1] = False
            changed = np.flatnonzero(beside)
            ranks[changed] = self._ranks(symbols[changed], symbols[changed + 1])
            ranks[-1] = NO_RANK
        return found


def _without_overlaps(at: np.ndarray) -> np.ndarray:
    """Of pairs at neighbouring positions (as in a run of one letter), every second one."""
    touching = np.diff(at, prepend=-2) == 1
    if not touching.any():
        return at
    order = np.arange(len(at))
    run_start = np.maximum.accumulate(np.where(touching, 0, order))
    return at[(order - run_start) % 2 == 0]


class TokenCounter:
    """Counts the tokens of texts under a byte-level BPE tokenizer file.

    Special strings inside a text count as one token each.
    """

    def __init__(self, path: str):
        file = read_bpe_file(path)
        self.specials = file.specials
        self.splitter = file.special_splitter()
        self.find = pretoken_finder(BYTE_LEVEL_PATTERN)
        self.merger = RankMerger(file)
        self.memo = PieceMemo(self._piece_counts)

    def _piece_counts(self, pieces: list[str]) -> list[int]:
        pretokens: list[bytes] = []
        ends, extra = [], []
        for piece in pieces:
            special = 0
            for part in self.splitter.split(piece) if "<" in piece else (piece,):
                if part in self.specials:
                    special += 1
                else:
                    pretokens += [token.encode() for token in self.find(part)]
            ends.append(len(pretokens))
            extra.append(special)
        total = np.concatenate([[0], np.cumsum(self.merger.counts(pretokens))])
        ends = np.array(ends, np.int64)
        starts = np.concatenate([[0], ends[:-1]]).astype(np.int64)
        return (total[ends] - total[starts] + np.array(extra, np.int64)).tolist()

    def counts(self, texts: list[str]) -> list[int]:
        return [sum(values) for values in self.memo.lookup(texts)]


@kept_for_stage
def _counter(path: str) -> TokenCounter:
    return TokenCounter(path)


def count_tokens(docs: DataFrame, tokenizer: str, limit: int = 512) -> DataFrame:
    """Bytes and tokens of each document's whole text, and whether they exceed ``limit`` tokens.

    ``docs`` has ``doc_id`` and ``text``; other columns are not read. A null
    text counts as empty: no bytes, no tokens. Repeated rows give repeated
    results, an empty table an empty one.
    """

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(tokenizer)
        for part in parts:
            texts = [text or "" for text in part.column("text").to_pylist()]
            tokens = np.array(counter.counts(texts), np.int64)
            size = np.fromiter((len(text.encode()) for text in texts), np.int64, len(texts))
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(size), pa.array(tokens), pa.array(tokens > limit)],
                ["doc_id", "n_bytes", "n_tokens", "over_limit"])

    return docs.selectExpr("cast(doc_id as bigint) doc_id", "text").transform(map_in_small_batches, batches, RESULT)


def document_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Token counts of all documents under the 50k byte-level vocabulary."""
    return count_tokens(read_table(spark, root, "documents"), tokenizer_path("byte_bpe_50k.json"))
