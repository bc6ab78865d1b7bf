"""Local Outlier Factor (LOF) from neighbor lists, with all training points in a single task."""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np

# Added to the mean reachability distance to keep the density finite when many rows are identical.
REACHABILITY_EPSILON = 1e-10


class Lists(NamedTuple):
    """Neighbor lists with one row per query: training point indices and distances, nearest first."""

    neighbors: np.ndarray
    distances: np.ndarray

    def first(self, k: int) -> Lists:
        return Lists(self.neighbors[:, :k], self.distances[:, :k])

    def without(self, self_idx: np.ndarray) -> Lists:
        """Remove each query's own index from its list, or the farthest neighbor if it is absent."""
        drop_mask = self.neighbors == self_idx[:, None]
        drop_mask[:, -1] |= ~drop_mask.any(axis=1)
        return Lists(*(array[~drop_mask].reshape(len(self_idx), -1) for array in self))

    def densities(self, k_distances: np.ndarray) -> np.ndarray:
        reachability_distances = np.maximum(self.distances, k_distances[self.neighbors])
        return 1 / (REACHABILITY_EPSILON + reachability_distances.mean(axis=1))

    def factors(self, k_distances: np.ndarray, densities: np.ndarray) -> np.ndarray:
        return densities[self.neighbors].mean(axis=1) / self.densities(k_distances)


def quantile(scores: np.ndarray, level: float) -> float:
    """Compute a linearly interpolated quantile, matching the rounding of Spark's ``percentile``."""
    position = (len(scores) - 1) * level
    low = math.floor(position)
    high = math.ceil(position)
    low_value, high_value = np.partition(scores, [low, high])[[low, high]]
    return (
        low_value
        if low_value == high_value
        else (high - position) * low_value + (position - low) * high_value
    )
