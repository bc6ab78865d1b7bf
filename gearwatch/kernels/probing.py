"""Approximate nearest-neighbor search that probes only the small clusters with the nearest centroids.

Every query uses the same number of probes, so its cost does not grow with the number of points. The
probe count is increased only for weakly clustered data, where a sample shows recall would be too low.
"""

from __future__ import annotations

import numpy as np

from gearwatch.kernels.boxes import (
    partition_point_indices,
    partition_space,
    compute_principal_axes,
)
from gearwatch.kernels.nearest import nearest

_CLUSTER_SIZE = 192
_COARSE_PARTITION_SIZE = 16_384
_KMEANS_ITERATIONS = 3
_RECALL_SAMPLE_SIZE = 96
_TARGET_RECALL = 0.93


def search(
    queries: np.ndarray, points: np.ndarray, k: int, power: float, probes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Run ``nearest`` over each query's closest ``probes`` clusters, or more if recall requires."""
    index = ClusterIndex(points, k, power)
    return index.nearest(
        queries, np.full(len(queries), max(probes, index.needed_probes()))
    )


class ClusterIndex:
    """Index of k-means clusters with at least ``k`` points, fitted within bounded-size partitions.

    Pass ``precomputed`` to reuse the ``centres`` and ``members`` from an earlier fit on the same points.
    """

    def __init__(
        self,
        points: np.ndarray,
        k: int,
        power: float,
        precomputed: tuple[np.ndarray, list[np.ndarray]] | None = None,
    ):
        self._origin, axes = compute_principal_axes(points, 2)
        self._points = points
        self._k = min(k, len(points))
        self._power = power
        if precomputed is not None:
            self.centres, self._members = precomputed
            return
        rotated_points = (points - self._origin) @ axes
        cluster_size = max(_CLUSTER_SIZE, 3 * k)
        partitions = (
            region.members
            for region in partition_space(rotated_points, _COARSE_PARTITION_SIZE)
        )
        clusters = [
            indices[members]
            for indices in partitions
            for members in _fit_kmeans(rotated_points[indices], cluster_size, k)
        ]
        clusters.sort(key=len, reverse=True)
        self._members = clusters[
            : max(sum(len(indices) >= k for indices in clusters), 1)
        ]
        self.centres = _compute_centroids(points, self._members)
        for small_cluster in clusters[len(self._members) :]:
            nearest_cluster_id = self._from_centres(
                _compute_centroids(points, [small_cluster])
            ).argmin()
            self._members[nearest_cluster_id] = np.union1d(
                self._members[nearest_cluster_id], small_cluster
            )

    @property
    def members(self) -> list[np.ndarray]:
        return self._members

    def needed_probes(self) -> int:
        """Estimate the number of probes needed to reach the target recall.

        Rows close in time to a sampled point are excluded because they are easy to find.
        """
        point_idx = np.concatenate(self._members)
        n = len(self._points)
        cluster_ids = np.repeat(
            np.arange(len(self._members)), list(map(len, self._members))
        )
        centered = self._points[point_idx] - self._origin
        probe_ranks = []
        for sample_idx in (
            np.linspace(0, n - 1, _RECALL_SAMPLE_SIZE).astype(int).reshape(-1, 16)
        ):
            distances = _shifted_squared_distances(
                self._points[sample_idx] - self._origin, centered
            )
            distances[np.abs(point_idx - sample_idx[:, None]) < n // 16] = np.inf
            neighbor_clusters = cluster_ids[
                np.argpartition(distances, self._k - 1)[:, : self._k]
            ]
            cluster_ranks = (
                self._from_centres(self._points[sample_idx]).argsort().argsort()
            )
            probe_ranks.append(np.take_along_axis(cluster_ranks, neighbor_clusters, 1))
        return int(np.quantile(probe_ranks, _TARGET_RECALL, method="higher")) + 1

    def nearest(
        self, queries: np.ndarray, probes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return neighbor indices and distances, nearest first, using per-query ``probes`` counts."""

        def select_clusters(query_idx: np.ndarray) -> np.ndarray:
            distances = self._from_centres(queries[query_idx])
            max_probes = min(probes.max(), len(self.centres))
            top_clusters = np.argpartition(distances, max_probes - 1)[:, :max_probes]
            ranked_clusters = np.take_along_axis(
                top_clusters,
                np.take_along_axis(distances, top_clusters, 1).argsort(),
                1,
            )
            return np.where(
                np.arange(max_probes) < probes[query_idx, None], ranked_clusters, -1
            )

        return nearest(
            queries,
            self._points,
            self._k,
            self._power,
            None,
            (self._members, select_clusters),
        )

    def _from_centres(self, queries: np.ndarray) -> np.ndarray:
        return _shifted_squared_distances(
            queries - self._origin, self.centres - self._origin
        )


def _fit_kmeans(points: np.ndarray, cluster_size: int, k: int) -> list[np.ndarray]:
    clusters = partition_point_indices(points, cluster_size, k)
    point_idx = np.sort(np.concatenate(clusters))
    for _ in range(_KMEANS_ITERATIONS):
        assignments = _shifted_squared_distances(
            points[point_idx], _compute_centroids(points, clusters)
        ).argmin(axis=1)
        clusters = [
            point_idx[assignments == cluster_id]
            for cluster_id in np.unique(assignments)
        ]
    return clusters


def _compute_centroids(points: np.ndarray, clusters: list[np.ndarray]) -> np.ndarray:
    return np.array(
        [points[members].sum(axis=0) / len(members) for members in clusters]
    )


def _shifted_squared_distances(queries: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Return squared Euclidean distances minus a per-query constant (the query's squared norm)."""
    products = queries @ (-2 * points.T)
    return np.add(products, np.einsum("ij,ij->i", points, points), out=products)
