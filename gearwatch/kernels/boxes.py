"""Spatial partitioning and distances from query points to bounding boxes.

``power`` is the order of the Minkowski distance: 1, 2 or infinity.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

TIE_DECIMALS = 9
TIE_MARGIN = 2e-9
_SPREAD_SAMPLE_SIZE = 256


class Region(NamedTuple):
    """A spatial partition: the row indices of its points and its lower and upper bounds."""

    members: np.ndarray
    low: np.ndarray
    high: np.ndarray


def compute_principal_axes(
    points: np.ndarray, power: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the origin and principal axes, by descending variance, for tight bounding boxes.

    Only Euclidean distance is rotation-invariant, so other metrics keep the original axes.
    """
    origin = points.mean(axis=0)
    if power != 2:
        return origin, np.eye(points.shape[1])
    centered = points - origin
    axes = np.linalg.eigh(centered.T @ centered)[1][:, ::-1]
    return origin, axes * np.where(axes.sum(axis=0) < 0, -1, 1)


def partition_space(points: np.ndarray, max_size: int) -> list[Region]:
    """Partition all space into regions with at most ``max_size`` points or only identical points."""
    unbounded = np.full(points.shape[1], np.inf)
    return list(
        _split_region(
            points, Region(np.arange(len(points)), -unbounded, unbounded), max_size
        )
    )


def partition_point_indices(
    points: np.ndarray, max_size: int, k: int
) -> list[np.ndarray]:
    """Return the point indices of each ``partition_space`` region.

    Oversized regions contain only identical points, so only their first ``k`` are needed.
    """
    return [
        indices if len(indices) <= max_size else indices[:k]
        for indices, _, _ in partition_space(points, max_size)
    ]


def _split_region(
    points: np.ndarray, region: Region, max_size: int
) -> Iterator[Region]:
    members, low, high = region
    axis = _find_widest_axis(points, members) if len(members) > max_size else None
    if axis is None:
        yield region
        return
    coords = points[members, axis]
    median = np.partition(coords, len(coords) // 2)[len(coords) // 2]
    left_mask = coords < median if median > coords.min() else coords <= median
    split_value = (coords[left_mask].max() + coords[~left_mask].min()) / 2
    axis_mask = np.arange(len(low)) == axis
    yield from _split_region(
        points,
        Region(members[left_mask], low, np.where(axis_mask, split_value, high)),
        max_size,
    )
    yield from _split_region(
        points,
        Region(members[~left_mask], np.where(axis_mask, split_value, low), high),
        max_size,
    )


def _find_widest_axis(points: np.ndarray, members: np.ndarray) -> int | None:
    """Find the highest-variance axis from a sample, using all points if the sample is constant."""
    for stride in (len(members) // _SPREAD_SAMPLE_SIZE + 1, 1):
        variance = (points[members[::stride]] - points[members[0]]).var(axis=0)
        if variance.max() > 0:
            return int(variance.argmax())
    return None


def min_box_distances(
    queries: np.ndarray, low: np.ndarray, high: np.ndarray, power: float
) -> np.ndarray:
    """Return minimum query-to-box distances, with one row per box and one column per query."""
    columns = np.ascontiguousarray(queries.T)
    distances = np.empty((len(low), len(queries)))
    buffer = np.empty_like(columns)
    for box_idx, (box_low, box_high) in enumerate(zip(low, high)):
        np.clip(columns, box_low[:, None], box_high[:, None], out=buffer)
        distances[box_idx] = lengths(np.subtract(buffer, columns, out=buffer).T, power)
    return distances


def lengths(vectors: np.ndarray, power: float) -> np.ndarray:
    if power == 2:
        return np.sqrt(np.einsum("ij,ij->i", vectors, vectors))
    return np.linalg.norm(vectors, power, axis=1)


def reach(
    radius: np.ndarray, nearest_box_distance: np.ndarray, slack: float
) -> np.ndarray:
    """Return the maximum box distance to search for a query with neighbors within ``radius``.

    ``slack`` shrinks only the part of the radius beyond the nearest box. All boxes are roughly
    equidistant from an outlier, so shrinking the whole radius would prune every one of them.
    """
    return (radius + slack * nearest_box_distance) / (1 + slack) * (
        1 + 1e-12
    ) + TIE_MARGIN
