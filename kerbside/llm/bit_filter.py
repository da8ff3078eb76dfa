"""A filter of bounded size that tells which 64-bit hashes are surely not in a table."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MOST_BITS = 1 << 27  # 16 MB, however large the table is; a full filter only lets more rows through
BITS_PER_HASH = 16


class BitFilter:
    """Two bits of a hash, taken from its lower and its upper half, must both be set."""

    def __init__(self, hashes: DataFrame):
        """``hashes`` has one bigint column of evenly spread values."""
        (name,) = hashes.columns
        size = 1 << max(int(hashes.count()) * BITS_PER_HASH, 64).bit_length()
        self.mask = min(size, MOST_BITS) - 1
        bits = hashes.select(F.explode(F.array(
            F.col(name).bitwiseAND(self.mask),
            F.shiftrightunsigned(name, 32).bitwiseAND(self.mask))).alias("bit"))
        # Each row that reaches the driver holds 64 bits, so their number is bounded too.
        words = bits.groupBy(F.shiftright("bit", 6).alias("word")).agg(F.bit_or(
            F.expr("shiftleft(1L, cast(bit & 63 as int))")).alias("bits")).toArrow()
        self.words = np.zeros(self.mask + 1 >> 6, np.uint64)
        self.words[words.column("word").to_numpy()] = words.column("bits").to_numpy().view(np.uint64)

    def may_hold(self, hashes: np.ndarray) -> np.ndarray:
        found = np.ones(len(hashes), bool)
        for part in (hashes, hashes >> np.uint64(32)):
            bit = part & np.uint64(self.mask)
            found &= self.words[(bit >> np.uint64(6)).astype(np.int64)] >> (bit & np.uint64(63)) & np.uint64(1) == 1
        return found
