"""Spherical k-means over rows of unit length."""

from __future__ import annotations

import numpy as np


def spherical_k_means(rows: np.ndarray, clusters: int, rounds: int = 15) -> np.ndarray:
    """Centroids of unit length; starts from rows far from each other, so repeated runs agree."""
    centres = rows[:1]
    nearest = (rows @ centres.T).max(axis=1) if len(rows) else np.zeros(0)
    while len(centres) < min(clusters, len(rows)):
        farthest = int(nearest.argmin())
        centres = np.concatenate([centres, rows[farthest:farthest + 1]])
        nearest = np.maximum(nearest, rows @ rows[farthest])
    for _ in range(rounds):
        own = (rows @ centres.T).argmax(axis=1)
        sums = np.zeros_like(centres)
        for k in range(len(centres)):
            sums[k] = rows[own == k].sum(axis=0)
        length = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(length > 0, sums / np.maximum(length, 1e-12), centres)
    return centres
