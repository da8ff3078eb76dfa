"""Repeatable Poisson draws.

Each row's uniform number comes from a 64-bit hash of the seed and the row's
key columns (JVM-side), so a draw depends only on the row, never on
partitioning or task order. The draw inverts the Poisson CDF: the smallest
k whose cumulative probability reaches the uniform. That loop over k has no
built-in equivalent, so it runs as a vectorised pandas UDF over Arrow
batches: every step advances all rows of a batch that are still below their
uniform. Probabilities are kept in log space, as p(0) = exp(-mean)
underflows for large means.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

# Shipped with the task so Python workers need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_MANTISSA = (1 << 53) - 1


def hashed_uniform(seed: int, *keys: Column | str) -> Column:
    """A uniform number in (0, 1) determined by ``seed`` and the key columns."""
    h = F.xxhash64(F.lit(seed), *[F.col(k) if isinstance(k, str) else k for k in keys])
    return (h.bitwiseAND(F.lit(_MANTISSA)).cast("double") + 0.5) / float(1 << 53)


def inverse_poisson_cdf(mean: np.ndarray, u: np.ndarray) -> np.ndarray:
    """Smallest k with P(X <= k) >= u for X ~ Poisson(mean), element-wise.

    Beyond the mean a draw ends where a further term no longer changes the sum.
    """
    lam = np.asarray(mean, dtype=float)
    u = np.asarray(u, dtype=float)
    k = np.zeros(len(lam), dtype=np.int64)
    positive = lam > 0
    log_lam = np.log(np.where(positive, lam, 1.0))
    logp = -lam
    cdf = np.exp(logp)
    active = np.nonzero(positive & (cdf < u))[0]
    step = 0
    while active.size:
        step += 1
        logp[active] += log_lam[active] - np.log(step)
        before = cdf[active]
        cdf[active] += np.exp(logp[active])
        k[active] += 1
        keep = (cdf[active] < u[active]) & ((cdf[active] > before) | (step < lam[active]))
        active = active[keep]
    return k


def _draw_batch(mean: pd.Series, u: pd.Series) -> pd.Series:
    missing = (mean.isna() | u.isna()).to_numpy()
    draws = inverse_poisson_cdf(mean.fillna(0).to_numpy(), u.fillna(0.5).to_numpy())
    return pd.Series(draws).astype("Int64").mask(missing)


def poisson_draw(mean: Column | str, u: Column) -> Column:
    """Poisson draw (bigint) with mean ``mean`` for uniform ``u``; null mean gives null."""
    lam = F.col(mean) if isinstance(mean, str) else mean
    draw = F.pandas_udf(_draw_batch, "bigint")
    return draw(lam, u)
