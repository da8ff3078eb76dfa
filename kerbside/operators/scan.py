"""Running (prefix) aggregates over ordered rows without one task per key.

A window partitioned only by a key sends all of that key's rows to one task;
when one key holds a third of the data, that task is the whole job. Here
each key's rows are cut into ordered buckets (a range of the ordering
column). A window runs per (key, bucket) in parallel, a small per-bucket
summary gets its own running aggregate, and the two are combined with a
join on (key, bucket). Results equal a plain per-key window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_FUNCS = {"max": F.max, "min": F.min, "sum": F.sum}


def running_aggregate(df: DataFrame, keys: Sequence[str], bucket: str,
                      order: Sequence[Column | str],
                      specs: Sequence[tuple[str, str, Column | str]],
                      inclusive: bool = True) -> DataFrame:
    """Add running aggregates per ``keys`` in ``order``.

    ``bucket`` names a column that never decreases along ``order`` within a
    key. ``specs`` holds ``(output, "max" | "min" | "sum", column)``. With
    ``inclusive`` the current row counts; otherwise only earlier rows do
    (an empty prefix gives null for max/min and 0 for sum).
    """
    keys = list(keys)
    end = Window.currentRow if inclusive else -1
    w_in = (Window.partitionBy(*keys, bucket).orderBy(*order)
            .rowsBetween(Window.unboundedPreceding, end))
    w_prior = (Window.partitionBy(*keys).orderBy(bucket)
               .rowsBetween(Window.unboundedPreceding, -1))

    within = df.select("*", *[
        _FUNCS[fn](c).over(w_in).alias(f"_in_{out}") for out, fn, c in specs])
    # The summary is taken from the windowed rows, which are already
    # partitioned by (keys, bucket): the input is read and shuffled once.
    summary = within.groupBy(*keys, bucket).agg(*[
        _FUNCS[fn](c).alias(f"_bk_{out}") for out, fn, c in specs])
    prior = summary.select(*keys, bucket, *[
        _FUNCS[fn](F.col(f"_bk_{out}")).over(w_prior).alias(f"_pr_{out}")
        for out, fn, _ in specs])

    # null-safe join on the keys: a null key is a group of its own
    cond = [within[k].eqNullSafe(prior[k]) for k in [*keys, bucket]]
    joined = within.join(prior, cond, "left").select(
        within["*"], *[prior[f"_pr_{out}"] for out, _, _ in specs])

    outputs = []
    for out, fn, _ in specs:
        a, b = F.col(f"_in_{out}"), F.col(f"_pr_{out}")
        if fn == "sum":
            outputs.append((F.coalesce(a, F.lit(0)) + F.coalesce(b, F.lit(0))).alias(out))
        elif fn == "max":
            outputs.append(F.greatest(a, b).alias(out))
        else:
            outputs.append(F.least(a, b).alias(out))
    drop = [f"_in_{o}" for o, _, _ in specs] + [f"_pr_{o}" for o, _, _ in specs]
    return joined.select(*[c for c in joined.columns if c not in drop], *outputs)
