"""Latest-value-per-key aggregation, the core of status tables and snapshots.

"Latest" is decided by an explicit ordering (event time, then arrival number
or message position), never by the order rows happen to arrive in. The
aggregate is ``max_by`` over a struct, which Spark combines partially on the
map side, so a key that holds a third of all rows still shuffles only one
row per map task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _cols(cs: Sequence[Column | str]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cs]


def latest_by(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str],
              values: Sequence[str]) -> DataFrame:
    """One row per ``keys``: the ``values`` of the row greatest by ``order``.

    ``order`` compares field by field; a null field sorts below any value,
    so rows with an invalid (null) time lose to rows with a valid one.
    """
    order_struct = F.struct(*_cols(order))
    payload = F.struct(*[F.col(v) for v in values])
    return (
        df.groupBy(*keys)
        .agg(F.max_by(payload, order_struct).alias("_latest"))
        .select(*keys, *[F.col(f"_latest.{v}").alias(v) for v in values])
    )
