"""Distance metrics for nearest neighbour search."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from gearwatch.functions.literals import double_literal
from gearwatch.functions.numeric import TOLERANCE
from gearwatch.kernels.arrays import append_columns, matrix, pack_rows
from gearwatch.kernels.spaces import Canberra, Correlation, MinkowskiSpace
from gearwatch.operators.chunks import build_schema_ddl
from gearwatch.operators.packs import Packs, Rows

VectorTransform = Callable[[np.ndarray], np.ndarray]


class DistanceMetric(NamedTuple):
    """A metric defined by a search ``space`` and an optional preprocessing step, ``prepared``.

    If ``squared`` is set, the reported distance is ``squared * search_distance ** 2``.
    """

    space: MinkowskiSpace
    prepared: VectorTransform | None = None
    squared: float | None = None

    def from_searched(self, sql: str) -> str:
        return (
            f"({double_literal(self.squared)} * {sql} * {sql})" if self.squared else sql
        )

    def to_searched(self, sql: str) -> str:
        return f"sqrt({sql} / {double_literal(self.squared)})" if self.squared else sql


def _remove_rounding_noise(vectors: np.ndarray) -> np.ndarray:
    """Set near-zero components to 0 so that ratios do not amplify rounding error."""
    return np.where(np.abs(vectors) < TOLERANCE, 0.0, vectors)


def _row_sums(vectors: np.ndarray) -> np.ndarray:
    """Sum each row from left to right so that equal vectors get equal sums in any memory layout."""
    return vectors.cumsum(axis=1)[:, -1:]


def _normalize_vectors(vectors: np.ndarray, least_deviation: float = 0.0) -> np.ndarray:
    """Scale vectors to unit length, mapping zero vectors onto an extra dimension.

    Zero vectors end up at cosine distance 0 from each other and 1 from all other vectors.
    """
    norm = np.sqrt(_row_sums(vectors * vectors))
    is_zero = (norm == 0) | (norm / math.sqrt(vectors.shape[1]) < least_deviation)
    return np.hstack(
        [np.where(is_zero, 0.0, vectors / np.where(is_zero, 1, norm)), is_zero]
    )


def _center_and_normalize(vectors: np.ndarray) -> np.ndarray:
    vectors = _remove_rounding_noise(vectors)
    return _normalize_vectors(
        vectors - _row_sums(vectors) / vectors.shape[1], TOLERANCE
    )


_DISTANCE_METRICS = {
    **dict.fromkeys(
        ["euclidean", "minkowski", "l2"], DistanceMetric(MinkowskiSpace(2))
    ),
    **dict.fromkeys(
        ["manhattan", "cityblock", "l1"], DistanceMetric(MinkowskiSpace(1))
    ),
    "chebyshev": DistanceMetric(MinkowskiSpace(math.inf)),
    "sqeuclidean": DistanceMetric(MinkowskiSpace(2), squared=1.0),
    "cosine": DistanceMetric(MinkowskiSpace(2), _normalize_vectors, squared=0.5),
    "canberra": DistanceMetric(Canberra(), _remove_rounding_noise),
    "correlation": DistanceMetric(Correlation(), _center_and_normalize),
}


def get_distance_metric(metric: str, probes: int = 0) -> DistanceMetric:
    if metric not in _DISTANCE_METRICS:
        raise ValueError(
            f"the distance must be one of {sorted(_DISTANCE_METRICS)}, got {metric!r}"
        )
    if probes and type(_DISTANCE_METRICS[metric].space) is not MinkowskiSpace:
        raise ValueError(f"clusters cannot be probed by the distance {metric!r}")
    return _DISTANCE_METRICS[metric]


def prepare_search_vectors(points: Rows, metric: str) -> Rows:
    """Preprocess vectors for ``metric``; packed vectors are assumed to be preprocessed already."""
    transform = get_distance_metric(metric).prepared
    return pack_vectors(points, transform) if transform else points


def pack_vectors(points: Rows, transform: VectorTransform = np.asarray) -> Rows:
    """Transform the ``vector`` column and serialize it to binary, unless it is already binary.

    Spark shuffles and stores one binary value several times faster than an array of doubles.
    """
    if dict(points.dtypes)["vector"] == "binary":
        return points

    def pack_table(table: pa.Table) -> pa.Table:
        vectors = pack_rows(transform(matrix(table["vector"])))
        return append_columns(table.drop_columns("vector"), vector=vectors)

    if isinstance(points, Packs):
        return points.deriving(lambda table, _: pack_table(table), vector="binary")

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in map(pa.table, batches):
            yield from pack_table(table).to_batches()

    other_columns = [name for name in points.columns if name != "vector"]
    return points.mapInArrow(
        pack_batches, build_schema_ddl(points, other_columns, "vector binary")
    )
