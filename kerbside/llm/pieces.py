"""Cutting texts at spaces where no token can cross, so each distinct piece is encoded once.

A byte-level pre-token never extends over a space that is followed by a
visible character, so the pieces between such spaces can be encoded apart
and joined. Natural text repeats its words, and a worker that remembers the
result of each piece calls the encoder for a small share of them only.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator
from itertools import filterfalse
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

_BEFORE_WORD = re.compile(r"(?= \S)")


def piece_keys(text: str) -> list[str]:
    """Keys of the text's pieces when single spaces separate all its words.

    A key stands for a space and the word after it; a key that ends with a
    space stands for the text before that space as it is.
    """
    if not text:
        return []
    keys = text.split(" ")
    keys[0] += " "
    return keys


def piece_text(key: str) -> str:
    return key[:-1] if key.endswith(" ") else " " + key


def _irregular(key: str) -> bool:
    return not key or (key[0].isspace() and key[-1] != " ")


class PieceMemo:
    """Remembers ``compute(pieces)`` for the pieces of all texts seen by a worker.

    ``compute`` takes a list of piece texts and returns one value for each.
    The memo is emptied when it holds more than ``limit`` characters, with
    about 100 bytes of overhead per piece counted in, so its memory is bounded.
    """

    def __init__(self, compute: Callable[[list[str]], Iterable[Any]], limit: int = 80_000_000):
        self.compute, self.limit = compute, limit
        self.values: dict[str, Any] = {}
        self.held = 0

    def lookup(self, texts: Iterable[str], slice_chars: int = 1_000_000) -> Iterator[Iterator[Any]]:
        """For each text, the values of its pieces in order."""
        waiting: list[list[str]] = []
        missing: set[str] = set()
        chars = 0
        for text in texts:
            keys, new = self._cut(text)
            missing |= new
            waiting.append(keys)
            chars += len(text)
            if chars >= slice_chars:
                yield from self._answer(waiting, missing)
                waiting, missing, chars = [], set(), 0
        yield from self._answer(waiting, missing)

    def _cut(self, text: str) -> tuple[list[str], set[str]]:
        """Keys of the text's pieces, and those without a value so far."""
        keys = piece_keys(text)
        new = self._unknown(keys)
        if any(map(_irregular, new)):
            keys = [piece + " " for piece in _BEFORE_WORD.split(text) if piece]
            new = self._unknown(keys)
        return keys, new

    def _unknown(self, keys: list[str]) -> set[str]:
        return set(filterfalse(self.values.__contains__, keys))

    piece_text = staticmethod(piece_text)

    def joined(self, texts: Iterable[str], slice_chars: int = 3_000_000) -> Iterator[bytes]:
        """For each text, the values of its pieces, which must be bytes, as one string.

        Arrow keeps the memory of a slice for later; it is given back, as a
        worker lives on for tasks that need the room.
        """
        waiting: list[str] = []
        chars = 0
        for text in texts:
            waiting.append(text)
            chars += len(text)
            if chars >= slice_chars:
                yield from self._joined(waiting)
                waiting, chars = [], 0
                pa.default_memory_pool().release_unused()
        if waiting:
            yield from self._joined(waiting)
            pa.default_memory_pool().release_unused()

    def _joined(self, texts: list[str]) -> Iterator[bytes]:
        """Arrow splits the texts and numbers their words, so each distinct one is looked up once."""
        cut = [text.partition(" ") for text in texts]
        heads = [head + " " for head, _, _ in cut]
        words = pc.split_pattern(
            pa.array([rest if space else None for _, space, rest in cut], pa.large_string()), " ")
        numbered = words.flatten().dictionary_encode()
        distinct = numbered.dictionary.to_numpy(zero_copy_only=False).tolist()
        self._learn(self._unknown(heads) | {
            key for key in self._unknown(distinct) if not _irregular(key)})
        first = [self.values[head] for head in heads]
        # An irregular word has no value; the texts that hold one are cut with more care.
        found = pa.array(map(self.values.get, distinct), pa.large_binary()).take(numbered.indices)
        lists = words.offsets.to_numpy()
        ends = np.frombuffer(found.buffers()[1], np.int64, len(found) + 1)[lists].tolist()
        gaps = np.concatenate([[0], np.cumsum(found.is_null().to_numpy(zero_copy_only=False))])[lists]
        whole = (np.diff(gaps) == 0).tolist()
        apart = self.lookup([text for text, fits in zip(texts, whole) if not fits])
        data = memoryview(found.buffers()[2] or b"")
        for head, fits, start, end in zip(first, whole, ends, ends[1:]):
            yield head + data[start:end] if fits else b"".join(next(apart))
        self._forget()

    def _learn(self, missing: set[str]) -> None:
        if missing:
            new = list(missing)
            self.values.update(zip(new, self.compute([self.piece_text(key) for key in new])))
            self.held += sum(map(len, new)) + 100 * len(new)

    def _forget(self) -> None:
        if self.held > self.limit:
            self.values, self.held = {}, 0

    def _answer(self, waiting: list[list[str]], missing: set[str]) -> Iterator[Iterator[Any]]:
        self._learn(missing)
        for keys in waiting:
            yield map(self.values.__getitem__, keys)
        self._forget()


# White space to str.split(), yet not in Unicode's White_Space property.
_SEPARATORS = re.compile("[\x1c-\x1f]")
_WHITE_SPACE = regex.compile(r"\p{White_Space}+")


class WordMemo(PieceMemo):
    """As :class:`PieceMemo`, for tokenizers that drop white space: a piece is a run of other characters."""

    def _cut(self, text: str) -> tuple[list[str], set[str]]:
        if _SEPARATORS.search(text):
            keys = [word for word in _WHITE_SPACE.split(text) if word]
        else:
            keys = text.split()
        return keys, self._unknown(keys)

    piece_text = staticmethod(str)
