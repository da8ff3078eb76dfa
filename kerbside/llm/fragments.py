"""Alignment of two token sequences of one text, in pieces that can be put together in any order.

Where a token of both sequences ends at the same byte, a group of tokens ends.
A byte range of a text does not show where its first group began nor where its
last one will end, so it yields a fragment: an open prefix, closed groups and an
open suffix. Fragments of neighbouring ranges combine, and combining is
associative. Closed groups are kept in summary only: as text and as counts.
"""

from __future__ import annotations

from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SIDE = np.int64(1 << 20)  # id pairs are numbered first id * SIDE + second id


class Tokens(NamedTuple):
    """Token ids of both sequences, in order."""
    a: np.ndarray
    b: np.ndarray

    def __add__(self, other: Tokens) -> Tokens:
        return Tokens(np.concatenate([self.a, other.a]), np.concatenate([self.b, other.b]))


class Groups(NamedTuple):
    """Closed groups: their ids as ``a1,a2|b1;`` each, and how often each pair of ids is linked."""
    text: bytes
    n_a: int
    n_b: int
    n_groups: int
    pairs: np.ndarray
    uses: np.ndarray

    def __add__(self, other: Groups) -> Groups:
        pairs, uses = summed(np.concatenate([self.pairs, other.pairs]),
                             np.concatenate([self.uses, other.uses]))
        return Groups(self.text + other.text, self.n_a + other.n_a, self.n_b + other.n_b,
                      self.n_groups + other.n_groups, pairs, uses)


class Fragment(NamedTuple):
    """What a byte range tells; without ``closed`` no group ends in it and all tokens are prefix."""
    prefix: Tokens
    closed: Groups | None
    suffix: Tokens

    def __add__(self, other: Fragment) -> Fragment:
        if self.closed is None:
            return Fragment(self.prefix + other.prefix, other.closed, other.suffix)
        if other.closed is None:
            return Fragment(self.prefix, self.closed, self.suffix + other.prefix)
        return Fragment(self.prefix, self.closed + one_group(self.suffix + other.prefix) + other.closed,
                        other.suffix)

    def whole(self) -> Groups | None:
        """All groups of a text from its first byte to its last; None if a group is still open."""
        return None if any(map(len, self.prefix + self.suffix)) else self.closed


NO_TOKENS = Tokens(np.zeros(0, np.int64), np.zeros(0, np.int64))
NO_GROUPS = Groups(b"", 0, 0, 0, np.zeros(0, np.int64), np.zeros(0, np.int64))


def summed(names: np.ndarray, amounts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct names in order, with their total amounts."""
    if not len(names):
        return names, amounts
    order = np.argsort(names)
    names = names[order]
    first = np.flatnonzero(np.concatenate([[True], names[1:] != names[:-1]]))
    return names[first], np.add.reduceat(amounts[order], first)


def fragment(tokens: Tokens, ends_a: np.ndarray, ends_b: np.ndarray, starts_text: bool) -> Fragment:
    """The fragment of a byte range from the tokens that end in it, at bytes counted from 1.

    Where the text starts no group is open, so its first range has no prefix.
    """
    common = np.intersect1d(ends_a, ends_b, assume_unique=True)
    if starts_text:
        common = np.concatenate([[0], common])
    if not len(common):
        return Fragment(tokens, None, NO_TOKENS)
    # Group 0 is the prefix, and what follows the last common end is the suffix.
    group_a, group_b = np.searchsorted(common, ends_a), np.searchsorted(common, ends_b)
    first_a, first_b = np.searchsorted(group_a, 1), np.searchsorted(group_b, 1)
    last_a, last_b = np.searchsorted(group_a, len(common)), np.searchsorted(group_b, len(common))
    closed = _closed(Tokens(tokens.a[first_a:last_a], tokens.b[first_b:last_b]),
                     group_a[first_a:last_a] - 1, group_b[first_b:last_b] - 1, len(common) - 1)
    return Fragment(Tokens(tokens.a[:first_a], tokens.b[:first_b]), closed,
                    Tokens(tokens.a[last_a:], tokens.b[last_b:]))


def one_group(tokens: Tokens) -> Groups:
    zeros = [np.zeros(len(side), np.int64) for side in tokens]
    return _closed(tokens, *zeros, 1)


def _closed(tokens: Tokens, group_a: np.ndarray, group_b: np.ndarray, groups: int) -> Groups:
    """``groups`` groups from tokens and the number of each one's group."""
    if not groups:
        return NO_GROUPS
    size_a, size_b = np.bincount(group_a, minlength=groups), np.bincount(group_b, minlength=groups)
    until_a, until_b = np.cumsum(size_a), np.cumsum(size_b)
    # In the text a group's first ids stand before its second ones.
    order = np.empty(len(tokens.a) + len(tokens.b), np.int64)
    order[np.arange(len(tokens.a)) + (until_b - size_b)[group_a]] = tokens.a * 3
    order[np.arange(len(tokens.b)) + until_a[group_b]] = tokens.b * 3
    order[until_a + until_b - size_b - 1] += 1
    order[until_a + until_b - 1] += 2
    text = _decimals().take(pa.array(order)).buffers()[2].to_pybytes()

    left, uses_a = group_a * SIDE + tokens.a, np.ones(len(group_a), np.int64)
    right, uses_b = group_b * SIDE + tokens.b, np.ones(len(group_b), np.int64)
    if (size_a * size_b).sum() > 4 * len(order):
        # Ids that a long group repeats are paired once and counted.
        (left, uses_a), (right, uses_b) = summed(left, uses_a), summed(right, uses_b)
    partners = np.bincount(right // SIDE, minlength=groups)
    own = partners[left // SIDE]
    a = np.repeat(np.arange(len(left)), own)
    b = np.arange(len(a)) + np.repeat((np.cumsum(partners) - partners)[left // SIDE]
                                      - (np.cumsum(own) - own), own)
    pairs, uses = summed((left[a] % SIDE) * SIDE + right[b] % SIDE, uses_a[a] * uses_b[b])
    return Groups(text, len(tokens.a), len(tokens.b), groups, pairs, uses)


@lru_cache(maxsize=1)
def _decimals() -> pa.Array:
    """Each id below 65,536 as decimal text, followed by each of the three signs."""
    return pa.array([b"%d%c" % (k, sign) for k in range(1 << 16) for sign in b",|;"], pa.large_binary())
