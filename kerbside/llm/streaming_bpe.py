"""Byte-pair encoding and decoding as streaming machines with constant memory.

The encoder reads the symbols of a pre-token from left to right. From the
merge list it computes how far to the right of a token text can still change
that token (the lookahead). Once that many symbols lie behind a token, it is
emitted and forgotten, so even a word of any length is held in part only.
The decoder turns ids back into text as they come, keeping at most the bytes
of one unfinished character.
"""

from __future__ import annotations

import codecs
import hashlib
import re
import unicodedata
from array import array
from collections.abc import Iterable, Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from kerbside.llm.blocks import kept_for_stage, map_in_small_batches
from kerbside.llm.bpe_files import byte_letters, pretoken_finder, read_bpe_file, tokenizer_path
from kerbside.llm.pieces import WordMemo
from kerbside.sources.tables import read_table

# Pre-token pattern of vocabularies with word ends: contractions, words, single digits, signs.
# A line break, which ends a run of visible characters here, comes first.
WORD_PATTERN = r"\n|'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+"
# Capitals of Unicode 16 and 17 with their small letters, which the tokenizers library knows.
NEWER_CAPITALS = {
    0x1C89: 0x1C8A, 0xA7CB: 0x264, 0xA7CC: 0xA7CD, 0xA7CE: 0xA7CF, 0xA7D2: 0xA7D3, 0xA7D4: 0xA7D5,
    0xA7DA: 0xA7DB, 0xA7DC: 0x19B, **{k: k + 0x20 for k in range(0x10D50, 0x10D66)},
    **{k: k + 0x1B for k in range(0x16EA0, 0x16EB9)}}
_NEWER_CAPITAL = re.compile("[" + "".join(map(chr, NEWER_CAPITALS)) + "]")
NO_RANK = 1 << 60
RUN_IDS = 1 << 16  # ids decoded at a time
KEPT_WORDS = 150_000  # distinct words a worker remembers before it starts anew
RESULT = "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string"


def sufficient_lookahead(merges: list[tuple[str, str]], word_end: str = "") -> int | None:
    """How many symbols after a token's start decide all merges up to its end.

    Whether a pair merges depends on text behind it through merges of lower
    rank only: those that could take one of its halves first, and those that
    make its halves. Going through the list in rank order, each merge's reach
    therefore follows from the reaches before it. The argument needs every
    token to come from one merge; for other lists there is no bound (None).
    """
    def width(token: str) -> int:
        return len(token.removesuffix(word_end)) if word_end else len(token)

    made: dict[str, int] = {}
    as_left: dict[str, int] = {}
    as_right: dict[str, int] = {}
    for left, right in merges:
        if left + right in made:
            return None
        step = width(left)
        reach = max(step + width(right), step + as_left.get(right, 0), step + made.get(right, 0),
                    made.get(left, 0), as_left.get(left, 0), as_right.get(left, 0))
        made[left + right] = reach
        as_left[left] = max(as_left.get(left, 0), reach)
        as_right[right] = max(as_right.get(right, 0), reach - step)
    return max(made.values(), default=0) + 1  # the last symbol seen may still turn out a word end


class MergeTransducer:
    """Applies a merge list to one pre-token's symbols as they come."""

    def __init__(self, merges: list[tuple[str, str]], word_end: str = ""):
        self.ranks = {pair: rank for rank, pair in enumerate(merges)}
        self.word_end = word_end
        self.lookahead = sufficient_lookahead(merges, word_end)

    def _merge(self, parts: list[str]) -> list[str]:
        """Merge the lowest-ranked pair, leftmost first, until none is left."""
        rank = self.ranks.get
        ranks = [rank(pair, NO_RANK) for pair in zip(parts, parts[1:])]
        while ranks:
            lowest = min(ranks)
            if lowest == NO_RANK:
                break
            at = ranks.index(lowest)
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
            del ranks[at]
            if at:
                ranks[at - 1] = rank((parts[at - 1], parts[at]), NO_RANK)
            if at < len(ranks):
                ranks[at] = rank((parts[at], parts[at + 1]), NO_RANK)
        return parts

    def tokens(self, symbols: str) -> Iterable[str]:
        """Tokens of one pre-token; a short one is merged at once, a long one as a stream."""
        if 0 < len(symbols) <= (self.lookahead or 0):
            return self._merge([*symbols[:-1], symbols[-1] + self.word_end])
        return self.stream(symbols)

    def stream(self, symbols: Iterable[str]) -> Iterator[str]:
        """Tokens of one pre-token, each as soon as no later symbol can change it."""
        symbols = iter(symbols)
        step = 2 * self.lookahead if self.lookahead else None
        held = list(islice(symbols, step))
        while step and (more := list(islice(symbols, step))):
            stable = len(held) - self.lookahead
            end = 0
            for token in self._merge(held.copy()):
                if end + len(token) > stable:
                    break
                end += len(token)
                yield token
            held = held[end:] + more
        if held:
            held[-1] += self.word_end
            yield from self._merge(held)


class WordEncoder:
    """Ids of texts under a tokenizer file with word ends, lower case and dropped white space."""

    def __init__(self, path: str):
        file = read_bpe_file(path)
        self.vocab, self.specials = file.vocab, file.specials
        self.splitter = file.special_splitter()
        self.find = pretoken_finder(WORD_PATTERN)
        self.letters = dict(enumerate(byte_letters()))
        self.transducer = MergeTransducer(file.merges, file.word_end)
        self.word_ids: dict[str, bytes] = {}
        self.memo = WordMemo(self._run_ids)

    def _run_ids(self, runs: list[str]) -> list[bytes]:
        """Ids of each run of visible characters, all runs cut into words as one text of lines."""
        if len(self.word_ids) > KEPT_WORDS:
            self.word_ids = {}
        known = self.word_ids
        found: list[bytes] = []
        ids: list[bytes] = []
        for part in self.splitter.split("\n".join(runs) + "\n"):
            if part in self.specials:
                ids.append(array("I", [self.specials[part]]).tobytes())
                continue
            for word in self.find(_lower(unicodedata.normalize("NFC", part))):
                if word == "\n":
                    found.append(b"".join(ids))
                    ids = []
                    continue
                if word not in known:
                    symbols = word.encode().decode("latin-1").translate(self.letters)
                    tokens = [self.vocab[token] for token in self.transducer.tokens(symbols)]
                    known[word] = array("I", tokens).tobytes()
                ids.append(known[word])
        return found

    def ids(self, texts: Iterable[str]) -> Iterator[np.ndarray]:
        for values in self.memo.lookup(texts):
            yield np.frombuffer(b"".join(values), "<u4")


def _lower(text: str) -> str:
    """Lower case letter by letter, so a final sigma is written like any other."""
    lower = "".join(map(str.lower, text)) if "Σ" in text else text.lower()
    if lower.isascii() or not _NEWER_CAPITAL.search(lower):
        return lower
    return lower.translate(NEWER_CAPITALS)


class TextDecoder:
    """Turns ids into text piece by piece.

    Files with a byte-level decoder give the bytes behind the ids as UTF-8,
    with U+FFFD for what is not; others give the tokens with spaces between.
    """

    def __init__(self, path: str):
        file = read_bpe_file(path)
        tokens = {**{k: token for token, k in file.vocab.items()},
                  **{k: token for token, k in file.specials.items()}}
        self.by_bytes = file.has_decoder
        if self.by_bytes:
            byte_of = {letter: byte for byte, letter in enumerate(byte_letters())}
            special = set(file.specials.values())
            self.parts = {k: token.encode() if k in special else bytes(map(byte_of.get, token))
                          for k, token in tokens.items()}
        else:
            self.parts = tokens

    def decode(self, id_runs: Iterable[list[int]]) -> Iterator[str]:
        """The text of one id sequence that comes in runs, in as many parts."""
        if self.by_bytes:
            state = codecs.getincrementaldecoder("utf-8")("replace")
            for ids in id_runs:
                yield state.decode(b"".join(map(self.parts.__getitem__, ids)))
            yield state.decode(b"", final=True)
        else:
            started = False
            for ids in filter(None, id_runs):
                yield " " * started + " ".join(map(self.parts.__getitem__, ids))
                started = True


@kept_for_stage
def _encoder(path: str) -> WordEncoder:
    return WordEncoder(path)


@kept_for_stage
def _decoder(path: str) -> TextDecoder:
    return TextDecoder(path)


def _sha256(parts: Iterable[str]) -> str:
    digest = hashlib.sha256()
    for part in parts:
        digest.update(part.encode())
    return digest.hexdigest()


def encode_and_decode(docs: DataFrame, tokenizer: str, keep_ids: bool = False) -> DataFrame:
    """Encode each document's whole text, decode the ids again, and return digests of both.

    ``docs`` has ``doc_id`` and ``text``; other columns are not read. A null
    text counts as empty: no ids, and the digests of an empty string.
    Repeated rows give repeated results, an empty table an empty one. With
    ``keep_ids`` a column ``ids`` holds the token ids, for training on them.
    """

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, decoder = _encoder(tokenizer), _decoder(tokenizer)
        decimal = {k: str(k) for k in decoder.parts}
        for part in parts:
            sizes, ids_digests, text_digests, kept = [], [], [], []
            for ids in encoder.ids(text or "" for text in part.column("text").to_pylist()):
                runs = [ids[k:k + RUN_IDS].tolist() for k in range(0, len(ids), RUN_IDS)]
                sizes.append(len(ids))
                ids_digests.append(_sha256(" " * (k > 0) + " ".join(map(decimal.__getitem__, run))
                                           for k, run in enumerate(runs)))
                text_digests.append(_sha256(decoder.decode(runs)))
                if keep_ids:
                    kept.append(ids.astype(np.int32))
            columns = {"doc_id": part.column("doc_id"), "n_tokens": pa.array(sizes, pa.int64()),
                       "ids_sha256": pa.array(ids_digests, pa.string()),
                       "decoded_sha256": pa.array(text_digests, pa.string())}
            if keep_ids:
                columns["ids"] = pa.array(kept, pa.list_(pa.int32()))
            yield pa.RecordBatch.from_pydict(columns)

    return docs.selectExpr("cast(doc_id as bigint) doc_id", "text").transform(
        map_in_small_batches, batches, RESULT + ", ids array<int>" * keep_ids)


def document_round_trips(spark: SparkSession, root: str) -> DataFrame:
    """Digests of all documents' ids and decoded texts under the 49k vocabulary with word ends."""
    return encode_and_decode(read_table(spark, root, "documents"),
                             tokenizer_path("word_bpe_49k.json"))
