"""k-nearest-neighbor search within one cell for one chunk of queries.

Bounding boxes prune most of the cell. The remaining points are filtered using fast approximate
distances with a margin for rounding error, and exact distances are computed only for the candidates
that pass.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np

from gearwatch.kernels.boxes import (
    TIE_DECIMALS,
    TIE_MARGIN,
    partition_point_indices,
    partition_space,
    min_box_distances,
    lengths,
    compute_principal_axes,
    reach,
)

_LEAF_SIZE = 384
_BOX_AXES = 9
# Slack for the first pass over the closest leaves, which shrinks the radius for the remaining ones.
_INITIAL_SLACK = 3.0
_QUERY_BATCH_SIZE = 4096
# Rows per batch, sized so that intermediate arrays fit in the CPU cache.
_SCREEN_BATCH_SIZE = 384
_DISTANCE_BATCH_SIZE = 1024


def nearest(
    queries: np.ndarray,
    points: np.ndarray,
    k: int,
    power: float,
    radius: np.ndarray | None = None,
    probe_spec: (
        tuple[list[np.ndarray], Callable[[np.ndarray], np.ndarray]] | None
    ) = None,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and distances of each query's ``k`` nearest ``points``, nearest first.

    Distances are compared to nine decimal places, with ties broken by lowest index. Points beyond a
    query's ``radius`` are not searched, and unfilled slots are padded with index -1.
    ``probe_spec`` restricts the search. It holds groups of point indices and a function that selects
    which groups to probe for the given query indices.
    """
    k = min(k, len(points))
    radius = np.full(len(queries), np.inf) if radius is None else radius
    origin, axes = compute_principal_axes(points, power)
    rotated_points = (points - origin) @ axes
    rotated_queries = (queries - origin) @ axes
    groups, select_groups = probe_spec or (
        partition_point_indices(rotated_points, _LEAF_SIZE, k),
        None,
    )
    leaves = [_Leaf.of(rotated_points, members, power) for members in groups]
    # Batch nearby queries together because they visit the same leaves.
    query_order = np.concatenate(
        [
            region.members
            for region in partition_space(rotated_queries, _QUERY_BATCH_SIZE)
        ]
    )

    neighbors = np.full((len(queries), k), -1)
    distances = np.zeros((len(queries), k))
    for batch in _split_into_batches(query_order, _QUERY_BATCH_SIZE):
        candidates = _CandidatePairs(rotated_queries[batch], k, power, radius[batch])
        pairs = (
            candidates.probe(leaves, select_groups(batch))
            if probe_spec
            else candidates.search(leaves)
        )
        query_idx, members = pairs
        exact_distances = _compute_exact_distances(
            queries, batch[query_idx], points, members, power
        )
        order, rank = select_top_k_pairs(query_idx, exact_distances, members, k)
        neighbors[batch[query_idx[order]], rank] = members[order]
        distances[batch[query_idx[order]], rank] = exact_distances[order]
    return neighbors, distances


def select_top_k_pairs(
    query_idx: np.ndarray, distances: np.ndarray, members: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and ranks of each query's ``k`` nearest pairs, by query and then rank."""
    order = _argsort_pairs(query_idx, distances.round(TIE_DECIMALS), members)
    rank = np.arange(len(order)) - _compute_row_offsets(query_idx, 0)[query_idx[order]]
    return order[rank < k], rank[rank < k]


class NearestNeighborAccumulator:
    """Accumulates each query's ``k`` nearest neighbors across cells, ranked as in ``nearest``."""

    def __init__(self, queries: int, k: int):
        self._k, self._sizes = k, np.zeros(queries, int)
        self._pos = np.zeros((queries, k), np.int64)
        self._distances = np.zeros((queries, k))

    def radius(self, query_idx: np.ndarray) -> np.ndarray:
        """Return each query's search radius: its k-th distance, or infinity until it has ``k``."""
        return np.where(
            self._sizes[query_idx] == self._k, self._distances[query_idx, -1], np.inf
        )

    def offer(
        self,
        query_idx: np.ndarray,
        pos: np.ndarray,
        neighbors: np.ndarray,
        distances: np.ndarray,
    ) -> None:
        """Merge ``nearest`` results for the given queries. ``pos`` maps indices to positions."""
        for batch in _split_into_batches(
            np.flatnonzero((neighbors >= 0).any(axis=1)), _QUERY_BATCH_SIZE
        ):
            batch_query_idx = query_idx[batch]
            valid_mask = np.hstack(
                [self._filled(batch_query_idx), neighbors[batch] >= 0]
            )
            merged_pos = np.hstack([self._pos[batch_query_idx], pos[neighbors[batch]]])[
                valid_mask
            ]
            merged_distances = np.hstack(
                [self._distances[batch_query_idx], distances[batch]]
            )[valid_mask]
            row_idx = np.nonzero(valid_mask)[0]
            order, rank = select_top_k_pairs(
                row_idx, merged_distances, merged_pos, self._k
            )
            self._pos[batch_query_idx[row_idx[order]], rank] = merged_pos[order]
            self._distances[batch_query_idx[row_idx[order]], rank] = merged_distances[
                order
            ]
            self._sizes[batch_query_idx] = np.minimum(valid_mask.sum(axis=1), self._k)

    def entries(self, query_slice: slice) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return flattened neighbor positions and distances, and the neighbor count per query."""
        filled_mask = self._filled(query_slice)
        return (
            self._pos[query_slice][filled_mask],
            self._distances[query_slice][filled_mask],
            self._sizes[query_slice],
        )

    def _filled(self, query_idx) -> np.ndarray:
        return np.arange(self._k) < self._sizes[query_idx, None]


class _Leaf(NamedTuple):
    """A small group of points, its bounding box on the leading axes, and its distance operands."""

    members: np.ndarray
    low: np.ndarray
    high: np.ndarray
    columns: np.ndarray

    @classmethod
    def of(cls, points: np.ndarray, members: np.ndarray, power: float) -> _Leaf:
        columns = np.ascontiguousarray(points[members].T)
        low = columns[:_BOX_AXES].min(axis=1)
        high = columns[:_BOX_AXES].max(axis=1)
        if power == 2:
            columns = np.vstack(
                [-2 * columns, (columns**2).sum(axis=0), np.ones(len(members))]
            )
        return cls(members, low, high, columns)


class _CandidatePairs:
    """Candidate (query, point) pairs covering each query's ``k`` nearest so far, including ties.

    Candidates are filtered by approximate distance. Euclidean distances are squared and computed as
    one matrix product of the queries' ``operands`` and a leaf's ``columns``; ``error`` and ``noise``
    bound its rounding error.
    """

    def __init__(self, queries: np.ndarray, k: int, power: float, radius: np.ndarray):
        self.queries = queries
        self.k = k
        self.power = power
        self.radius = radius
        self.exponent = 2 if power == 2 else 1
        norms = lengths(queries, power) ** self.exponent
        self.error = 8 * (queries.shape[1] + 8) * np.finfo(float).eps
        self.noise = 4 * self.error * norms
        norm_terms = [np.ones(len(norms)), norms] if power == 2 else []
        self.operands = np.column_stack([queries, *norm_terms])
        self.pairs, self.count = [], 0

    def search(self, leaves: list[_Leaf]) -> tuple[np.ndarray, np.ndarray]:
        """Scan each query's nearest leaf, then nearby leaves, then all others within its radius.

        The leaves that a query visits are independent of the other queries in the batch.
        """
        _, low, high, _ = zip(*leaves)
        unvisited_distances = min_box_distances(
            self.queries[:, :_BOX_AXES], np.array(low), np.array(high), self.power
        )
        nearest_box_distance = unvisited_distances.min(axis=0)
        unassigned = np.ones(len(self.queries), bool)
        for leaf, box_distances in zip(leaves, unvisited_distances):
            query_idx = np.flatnonzero(
                unassigned & (box_distances == nearest_box_distance)
            )
            unassigned[query_idx], box_distances[query_idx] = False, np.nan
            self._screen(query_idx, leaf, at_home=True)
        for slack in (_INITIAL_SLACK, 0.0):
            visit_mask = unvisited_distances <= reach(
                self.radius, nearest_box_distance, slack
            )
            np.putmask(unvisited_distances, visit_mask, np.nan)
            for leaf in np.flatnonzero(visit_mask.any(axis=1)):
                self._screen(np.flatnonzero(visit_mask[leaf]), leaves[leaf])
            self._trim()
        return self.pairs[0][:2]

    def probe(
        self, leaves: list[_Leaf], selected_leaves: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Scan only the leaves in each query's row of ``selected_leaves``, skipping -1 padding."""
        for pass_idx, probe_batch in enumerate(np.hsplit(selected_leaves, [1, 3])):
            order = probe_batch.argsort(axis=None, kind="stable")
            leaf_ids, starts = np.unique(probe_batch.ravel()[order], return_index=True)
            for leaf_id, flat_idx in zip(leaf_ids, np.split(order, starts[1:])):
                if leaf_id >= 0:
                    self._screen(
                        flat_idx // probe_batch.shape[1],
                        leaves[leaf_id],
                        at_home=pass_idx == 0,
                    )
            self._trim()
        return self.pairs[0][:2]

    def _screen(
        self, query_idx: np.ndarray, leaf: _Leaf, at_home: bool = False
    ) -> None:
        leaf_size = len(leaf.members)
        for batch in _split_into_batches(query_idx, _SCREEN_BATCH_SIZE):
            approx_distances = _rough_distances(
                self.operands.take(batch, 0), leaf.columns, self.power
            )
            if not at_home:
                in_range_idx = np.flatnonzero(
                    approx_distances.min(axis=1) <= self._limit(batch)
                )
                batch = batch[in_range_idx]
                approx_distances = approx_distances.take(in_range_idx, 0)
            elif leaf_size >= self.k:
                self._tighten(
                    batch,
                    np.partition(approx_distances, self.k - 1, axis=1)[:, self.k - 1],
                )
            hits = np.flatnonzero(approx_distances <= self._limit(batch)[:, None])
            row_idx = hits // leaf_size
            self.pairs.append(
                (
                    batch[row_idx],
                    leaf.members[hits - row_idx * leaf_size],
                    approx_distances.ravel()[hits],
                )
            )
            self.count += len(hits)
        if self.count > 4 * self.k * len(self.queries):
            self._trim()

    def _trim(self) -> None:
        """Shrink each radius to the current k-th distance and prune the pairs outside it."""
        query_idx, members, approx_distances = map(np.concatenate, zip(*self.pairs))
        offsets = _compute_row_offsets(query_idx, len(self.queries))
        full_query_idx = np.flatnonzero(np.diff(offsets) >= self.k)
        kth_keys = np.sort(_build_sort_keys(query_idx, approx_distances))[
            offsets[full_query_idx] + self.k - 1
        ]
        self._tighten(full_query_idx, (kth_keys.astype(np.uint32) + 1).view(np.float32))
        keep_idx = np.flatnonzero(
            approx_distances <= self._limit(slice(None))[query_idx]
        )
        self.pairs, self.count = [
            (query_idx[keep_idx], members[keep_idx], approx_distances[keep_idx])
        ], self.k * len(full_query_idx)

    def _tighten(self, query_idx: np.ndarray, kth_distances: np.ndarray) -> None:
        upper_bound = (np.maximum(kth_distances, 0) + self.noise[query_idx]) * (
            1 + 2 * self.error
        )
        self.radius[query_idx] = np.minimum(
            self.radius[query_idx], upper_bound ** (1 / self.exponent)
        )

    def _limit(self, query_idx) -> np.ndarray:
        threshold = (self.radius[query_idx] + TIE_MARGIN) ** self.exponent
        return threshold * (1 + self.error) + self.noise[query_idx]


def _rough_distances(
    queries: np.ndarray, columns: np.ndarray, power: float
) -> np.ndarray:
    if power == 2:
        return queries @ columns
    combine = np.add if power == 1 else np.maximum
    distances = np.zeros((len(queries), columns.shape[1]))
    diff = np.empty_like(distances)
    for query_coords, point_coords in zip(queries.T, columns):
        combine(
            distances,
            np.abs(
                np.subtract(query_coords[:, None], point_coords, out=diff), out=diff
            ),
            out=distances,
        )
    return distances


def _compute_exact_distances(queries, query_idx, points, members, power) -> np.ndarray:
    distances = np.empty(len(query_idx))
    for start in range(0, len(query_idx), _DISTANCE_BATCH_SIZE):
        batch = slice(start, start + _DISTANCE_BATCH_SIZE)
        distances[batch] = lengths(
            queries.take(query_idx[batch], 0) - points.take(members[batch], 0), power
        )
    return distances


def _argsort_pairs(
    query_idx: np.ndarray, distances: np.ndarray, members: np.ndarray
) -> np.ndarray:
    """Argsort pairs by query, distance and member, using the slower lexsort only for near ties."""
    keys = _build_sort_keys(query_idx, distances)
    order = keys.argsort()
    equals_next = np.diff(keys[order]) == 0
    tied_idx = np.flatnonzero(
        np.append(equals_next, False) | np.append(False, equals_next)
    )
    order[tied_idx] = order[tied_idx][
        np.lexsort([key[order[tied_idx]] for key in (members, distances, query_idx)])
    ]
    return order


def _build_sort_keys(query_idx: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Pack each pair into an integer key that sorts by query index, then by float32 value."""
    return query_idx << 32 | np.maximum(values.astype(np.float32).view(np.int32), 0)


def _compute_row_offsets(query_idx: np.ndarray, count: int) -> np.ndarray:
    return np.append(0, np.bincount(query_idx, minlength=count).cumsum())


def _split_into_batches(items: np.ndarray, size: int) -> list[np.ndarray]:
    return [items[start : start + size] for start in range(0, len(items), size)]
