"""Hashes of all word n-grams of many texts, by array operations on their bytes."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np

BASE = 0x9E3779B97F4A7C15 | 1
INVERSE = pow(BASE, -1, 1 << 64)
SLICE_BYTES = 1_000_000
# Lower-cases A-Z and turns white space (tab to carriage return) into spaces.
SPACED = bytes(b + 32 if 65 <= b <= 90 else 32 if 9 <= b <= 13 else b for b in range(256))


@lru_cache(maxsize=4)
def _powers(size: int, base: int) -> np.ndarray:
    """1, base, base^2, ... modulo 2^64."""
    powers = np.full(size, base, np.uint64)
    powers[0] = 1
    return np.cumprod(powers, dtype=np.uint64)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spreads 64-bit values evenly (the final steps of the splitmix generator)."""
    values = (values ^ values >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> np.uint64(31)


def shingle_sets(texts: list[str | None], width: int = 3) -> Iterator[np.ndarray]:
    """The sorted distinct hashes of each text's runs of ``width`` words.

    A text of fewer words has one run, all of them; one without words none.
    """
    start = size = 0
    for k, text in enumerate(texts):
        size += len(text or "")
        if size >= SLICE_BYTES or k == len(texts) - 1:
            yield from _slice_sets(texts[start:k + 1], width)
            start, size = k + 1, 0


def _slice_sets(texts: list[str | None], width: int) -> Iterator[np.ndarray]:
    words = [(text or "").encode().translate(SPACED).split(b" ") for text in texts]
    words = [[word for word in own if word] for own in words]
    counts = np.fromiter(map(len, words), np.int64, len(words))
    data = np.frombuffer(b"".join(b" ".join(own) + b" " for own in words if own), np.uint8)
    if not len(data):
        yield from (np.zeros(0, np.uint64) for _ in texts)
        return
    room = 1 << int(len(data)).bit_length()
    # Hash of bytes s to e: the sum of byte i times base^(i - s), from running sums.
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(
        (data.astype(np.uint64) + np.uint64(1)) * _powers(room, BASE)[:len(data)], dtype=np.uint64)])
    ends = np.flatnonzero(data == 32)
    starts = np.concatenate([[0], ends[:-1] + 1])
    first = np.cumsum(counts) - counts
    for at, count in zip(first.tolist(), counts.tolist()):
        if not count:
            yield np.zeros(0, np.uint64)
            continue
        span = min(width, count)
        begin = starts[at:at + count - span + 1]
        end = ends[at + span - 1:at + count]
        yield np.unique(mixed((sums[end] - sums[begin]) * _powers(room, INVERSE)[begin]))
