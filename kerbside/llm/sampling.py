"""Bounded samples of labelled rows for fitting models."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BUCKETS = 1 << 40


def sample_per_class(rows: DataFrame, label: str, key: str | Column, per_class: int) -> DataFrame:
    """About ``per_class`` rows of each value of ``label``, all rows of rarer values.

    Whether a row is taken depends on the hash of ``key`` alone, so a repeated
    or retried read takes the same rows. ``label`` must have few values.
    """
    totals = {row[0]: row[1] for row in
              rows.where(F.col(label).isNotNull()).groupBy(label).count().collect()}
    place = F.pmod(F.xxhash64(key), F.lit(BUCKETS))
    taken = F.lit(False)
    for value, total in totals.items():
        # Asking for exactly per_class leaves a deviation of about its square root.
        share = min(BUCKETS, BUCKETS * per_class // total)
        taken = taken | ((F.col(label) == F.lit(value)) & (place < F.lit(share)))
    return rows.where(taken)
