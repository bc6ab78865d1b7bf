"""Distance metrics, each with a coordinate system in which bounding boxes give a lower bound.

A tree of bounding boxes over those coordinates lets a search prune distant points for any metric.
A Minkowski distance has native coordinates. A metric that only satisfies the triangle inequality
uses distances to vantage points: splitting points at the median distance gives a vantage-point tree
(Yianilos, 1993), and a box is then a node's minimum and maximum distance to each vantage point.
"""

from __future__ import annotations

import math
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import product

import numpy as np

from gearwatch.kernels.boxes import (
    TIE_DECIMALS,
    TIE_MARGIN,
    partition_space,
    min_box_distances,
    compute_principal_axes,
    reach,
)
from gearwatch.kernels.nearest import nearest

_TIE_STEP = 10.0**-TIE_DECIMALS
_NUM_VANTAGE_POINTS = 24
_NUM_BINS = 16
_LEAF_SIZE = 144
_QUERY_BATCH_SIZE = 4096
_PAIRS_PER_BATCH = 512


@dataclass(frozen=True)
class MinkowskiSpace:
    """Minkowski distance of order ``power``, also used for distances to bounding boxes."""

    power: float

    def frame(self, points: np.ndarray) -> np.ndarray:
        """Return the reference vectors that define a coordinate system fitted to ``points``."""
        return np.vstack(compute_principal_axes(points, self.power))

    def place(self, vectors: np.ndarray, frame: np.ndarray) -> np.ndarray:
        """Project ``vectors`` onto ``frame``.

        Avoids a matrix product so that a vector's rounding is independent of the rest of the batch.
        """
        centred = np.ascontiguousarray((vectors - frame[0]).T)
        return np.column_stack(
            [sum(map(np.multiply, centred, axis)) for axis in frame[1:].T]
        )

    def gap_of(self, distance: np.ndarray) -> np.ndarray:
        """Return the maximum projected distance between two vectors within ``distance``."""
        return distance

    def nearest(
        self,
        queries: np.ndarray,
        points: np.ndarray,
        k: int,
        radius: np.ndarray | None = None,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Find the ``k`` nearest neighbours of each query. See ``kernels.nearest.nearest``."""
        return nearest(queries, points, k, self.power, radius)


class _ScreenedSpace(MinkowskiSpace, ABC):
    """Base class for distances that cannot be computed from the projected coordinates. Leaves in
    range are prefiltered with a matrix product, and the remaining pairs get exact distances.

    Distances below the comparison precision are treated as 0.
    """

    @abstractmethod
    def between(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Compute distances between vectors along the last axis, broadcasting the other axes."""

    @abstractmethod
    def screen(
        self, points: np.ndarray
    ) -> tuple[Callable[[np.ndarray], np.ndarray], np.ndarray]:
        """Return a query encoder and encoded ``points`` whose dot products lower-bound distances."""

    def nearest(
        self,
        queries: np.ndarray,
        points: np.ndarray,
        k: int,
        radius: np.ndarray | None = None,
    ) -> tuple[np.ndarray, np.ndarray]:
        frame, k = self.frame(points), min(k, len(points))
        radius = np.full(len(queries), np.inf) if radius is None else radius
        projected, (encode_queries, encoded_points) = self.place(
            points, frame
        ), self.screen(points)
        leaves = [
            region.members[chunk]
            for region in partition_space(projected, _LEAF_SIZE)
            for chunk in _lots(len(region.members), _LEAF_SIZE)
        ]
        low = np.array([projected[members].min(axis=0) for members in leaves])
        high = np.array([projected[members].max(axis=0) for members in leaves])

        neighbors = np.empty((len(queries), k), int)
        distances = np.empty((len(queries), k))
        for batch in _lots(len(queries), _QUERY_BATCH_SIZE):
            query_batch = queries[batch]
            top_k = _TopKNeighbors(self, query_batch, points, k, radius[batch])
            encoded_queries = encode_queries(query_batch)
            for rows, leaf in top_k.visits(
                min_box_distances(self.place(query_batch, frame), low, high, self.power)
            ):
                lower_bounds = (
                    encoded_queries[rows]
                    @ encoded_points[leaves[leaf]].astype(encoded_queries.dtype).T
                )
                top_k.offer(rows, leaves[leaf], lower_bounds)
            neighbors[batch] = top_k.neighbors()
            distances[batch] = self.between(
                query_batch[:, None], points[neighbors[batch]]
            )
        return neighbors, distances * (distances >= _TIE_STEP)


class _TopKNeighbors:
    """Top ``k`` candidates per query, as integer keys ordered by rounded distance, then row index."""

    _NOTHING = np.iinfo(np.int64).max

    def __init__(
        self,
        space: _ScreenedSpace,
        queries: np.ndarray,
        points: np.ndarray,
        k: int,
        radius,
    ):
        self._space = space
        self._queries = queries
        self._points = points
        self._finds = np.full((len(queries), k), self._NOTHING)
        self._limit = radius + TIE_MARGIN

    def visits(self, box_distances: np.ndarray) -> Iterator[tuple[np.ndarray, int]]:
        """Yield ``(query rows, leaf)`` in tiers, nearest first, pruning leaves out of range."""
        tiers = np.searchsorted(
            [1, 4, 16], box_distances.argsort(axis=0).argsort(axis=0), "right"
        )
        for tier, leaf in product(np.unique(tiers), range(len(box_distances))):
            rows = np.flatnonzero(tiers[leaf] == tier)
            in_range = box_distances[leaf, rows] <= reach(
                self._space.gap_of(self._limit[rows]), 0.0, 0.0
            )
            if in_range.any():
                yield rows[in_range], leaf

    def offer(
        self, rows: np.ndarray, members: np.ndarray, lower_bounds: np.ndarray
    ) -> None:
        (_, k), n_points = self._finds.shape, len(self._points)
        hit_rows, hit_cols = np.divmod(
            np.flatnonzero(lower_bounds <= self._limit[rows, None]), len(members)
        )
        if not len(hit_rows):
            return
        query_ids = rows[hit_rows]
        point_ids = members[hit_cols]
        distances = np.empty(len(hit_rows))
        for batch in _lots(len(hit_rows), _PAIRS_PER_BATCH):
            pairs = self._queries.take(query_ids[batch], 0), self._points.take(
                point_ids[batch], 0
            )
            distances[batch] = self._space.between(*pairs)
        quantized = np.rint(
            distances * (distances >= _TIE_STEP) * 10.0**TIE_DECIMALS
        ).astype(np.int64)
        keys = np.where(
            distances <= self._limit[query_ids],
            quantized * n_points + point_ids,
            self._NOTHING,
        )

        rows, counts = np.unique(query_ids, return_counts=True)
        padded_keys = np.full((len(rows), counts.max()), self._NOTHING)
        padded_keys[np.arange(counts.max()) < counts[:, None]] = keys
        self._finds[rows] = top_keys = np.sort(
            np.hstack([self._finds[rows], padded_keys])
        )[:, :k]
        self._limit[rows] = np.minimum(
            self._limit[rows], top_keys[:, -1] // n_points * _TIE_STEP + TIE_MARGIN
        )

    def neighbors(self) -> np.ndarray:
        return np.where(
            self._finds < self._NOTHING, self._finds % len(self._points), -1
        )


@dataclass(frozen=True)
class Canberra(_ScreenedSpace):
    """Canberra distance: the sum of ``|a - b| / (|a| + |b|)`` over components, with 0/0 as 0."""

    power: float = math.inf

    def between(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return np.einsum("...i->...", _relative_differences(left, right))

    def frame(self, points: np.ndarray) -> np.ndarray:
        """Select vantage points by farthest-point sampling."""
        selected = [0]
        min_distances = np.full(len(points), np.inf)
        while len(selected) < _NUM_VANTAGE_POINTS:
            min_distances = np.minimum(
                min_distances, self.between(points[selected[-1]], points)
            )
            selected.append(int(min_distances.argmax()))
        return points[selected]

    def place(self, vectors: np.ndarray, frame: np.ndarray) -> np.ndarray:
        return np.column_stack([self.between(vantage, vectors) for vantage in frame])

    def screen(
        self, points: np.ndarray
    ) -> tuple[Callable[[np.ndarray], np.ndarray], np.ndarray]:
        """One-hot encode point components by bin, and encode queries as their minimum term per bin."""
        edges = np.quantile(
            points, np.linspace(0, 1, _NUM_BINS + 1), axis=0, method="nearest"
        ).T
        bins = (points[:, :, None] > edges[:, 1:-1]).sum(axis=2)

        def encode_queries(queries: np.ndarray) -> np.ndarray:
            components = queries[:, :, None]
            terms = _relative_differences(
                components, np.clip(components, edges[:, :-1], edges[:, 1:])
            )
            # Scale down slightly so the lower bound still holds after float32 rounding.
            return (0.999 * terms).astype(np.float32).reshape(len(queries), -1)

        return encode_queries, (bins[:, :, None] == np.arange(_NUM_BINS)).reshape(
            len(points), -1
        )


@dataclass(frozen=True)
class Correlation(_ScreenedSpace):
    """Correlation distance: 1 minus the dot product of already centred, unit-length vectors."""

    power: float = 2

    def between(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return np.einsum("...i,...i->...", *[left - right] * 2) / 2

    def gap_of(self, distance: np.ndarray) -> np.ndarray:
        return np.sqrt(2 * (distance + TIE_MARGIN))

    def screen(
        self, points: np.ndarray
    ) -> tuple[Callable[[np.ndarray], np.ndarray], np.ndarray]:
        return partial(np.insert, obj=0, values=1 - 1e-12, axis=1), np.insert(
            -points, 0, 1, axis=1
        )


def _relative_differences(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.abs(left - right) / (np.abs(left) + np.finfo(float).tiny + np.abs(right))


def _lots(count: int, batch_size: int) -> list[slice]:
    return [slice(start, start + batch_size) for start in range(0, count, batch_size)]
