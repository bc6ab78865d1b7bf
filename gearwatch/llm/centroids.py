"""K-means clustering with exact integer arithmetic and an incrementally updated distance matrix.

Each vector is stored with its dot product with every centroid. When a centroid moves, the products
are updated using only the changed components, and the nearest centroid is found from
``|x - c|^2 = |x|^2 - 2 x.c + |c|^2``. Integer arithmetic makes results independent of partitioning.
Vectors are never shuffled; each iteration collects one sum per cluster and component.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gearwatch.kernels.arrays import matrix_to_list_array
from gearwatch.llm.ragged import slice_by_cost, find_run_offsets
from gearwatch.llm.texts import cut, get_bytes_and_offsets, quoted_col
from gearwatch.staging import drop_staged_table, stage, cleanup_staged_tables

_VALUES_PER_BATCH = 2**21


@dataclass(frozen=True)
class ClusterSettings:
    """K-means parameters.

    Each component ``x`` is quantized to ``floor(scale * x)``. ``seed`` selects initial centroids.
    """

    dimensions: int
    clusters: int = 16
    rounds: int = 3
    scale: float = 64.0
    seed: int = 1

    def __post_init__(self) -> None:
        if (
            min(self.dimensions, self.clusters, self.rounds + 1) < 1
            or not self.scale > 0
        ):
            raise ValueError(
                f"need positive sizes and scale, and no negative rounds: {self}"
            )

    @property
    def largest_component(self) -> int:
        """Maximum component magnitude for which squared distances cannot overflow int64."""
        return math.isqrt((2**63 - 1) // self.dimensions) // 2


class Clustering(NamedTuple):
    """K-means result. ``members`` has ``vec_id``, ``cluster`` and squared centroid ``distance``."""

    members: DataFrame
    centroids: np.ndarray


def cluster_vectors(
    vectors: DataFrame,
    settings: ClusterSettings,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    start: np.ndarray | None = None,
) -> Clustering:
    """Run Lloyd's algorithm, initialized from the vectors with the lowest ``<seed>:<id>`` SHA-256.

    Each iteration assigns vectors to the nearest centroid, breaking ties by lowest index, and sets
    each centroid to the floor of its cluster's mean; empty clusters keep their centroid. Vectors
    are reassigned after the last iteration. Pass existing centroids as ``start`` to warm-start;
    with ``rounds=0``, this assigns new vectors to the existing clusters.

    Vectors that are null, have the wrong length or contain a null or non-finite component are
    dropped. All other rows are used, including duplicates; rows with a null id are chosen last as
    initial centroids. Fewer vectors than clusters give fewer centroids, and empty input gives none.
    Extra columns are ignored. Components too large for exact distances raise ``ValueError``.
    """
    if start is not None:
        start = _validate_centroids(start, settings)
    points = _quantize_vectors(vectors, settings, id_col, vector_col)
    max_magnitude = points.selectExpr(
        "max(greatest(array_max(point), -array_min(point)))"
    ).first()[0]
    if (max_magnitude or 0) > settings.largest_component:
        raise ValueError(
            f"a component is too large for exact distances at scale {settings.scale}"
        )
    storage_dtype = np.min_scalar_type(-(max_magnitude or 0) - 1)

    centroids = _init_centroids(points, settings) if start is None else start
    matrix_df = stage(
        _update_distance_matrix(
            points, storage_dtype, np.zeros_like(centroids), centroids
        )
    )
    for _ in range(settings.rounds):
        new_centroids = _recompute_centroids(matrix_df, storage_dtype, centroids)
        if (new_centroids == centroids).all():
            break
        updated_df = stage(
            _update_distance_matrix(matrix_df, storage_dtype, centroids, new_centroids)
        )
        drop_staged_table(matrix_df)
        matrix_df, centroids = updated_df, new_centroids
    return Clustering(
        matrix_df.selectExpr("id AS vec_id", "cluster", "distance"), centroids
    )


@cleanup_staged_tables
def build_cluster_report(
    vectors: DataFrame, settings: ClusterSettings, **options
) -> DataFrame:
    """Return the assignments from ``cluster_vectors`` with their ``centroid`` and the sum of squared
    distances per cluster (``cluster_inertia``) and overall (``inertia``), null on int64 overflow.
    """
    members, centroids = cluster_vectors(vectors, settings, **options)
    totals = members.groupBy("cluster").agg(
        F.sum(F.col("distance").cast("decimal(38, 0)"))
    )
    inertias = {cluster: int(total) for cluster, total in totals.collect()}

    def null_if_overflow(total: int) -> int | None:
        return total if total < 2**63 else None

    total_inertia = null_if_overflow(sum(inertias.values()))
    clusters = vectors.sparkSession.createDataFrame(
        [
            (
                cluster,
                null_if_overflow(total),
                total_inertia,
                centroids[cluster].tolist(),
            )
            for cluster, total in inertias.items()
        ],
        "cluster int, cluster_inertia long, inertia long, centroid array<long>",
    )
    report_df = members.join(F.broadcast(clusters), "cluster")
    return report_df.select(*members.columns, *clusters.columns[1:])


def update_dot_products(
    products: np.ndarray, points: np.ndarray, deltas: np.ndarray
) -> None:
    """Apply centroid ``deltas`` in place to the dot products, which have a column per centroid."""
    for centroid in np.flatnonzero(deltas.any(axis=1)):
        changed_dims = np.flatnonzero(deltas[centroid])
        products[:, centroid] += (
            points[:, changed_dims] @ deltas[centroid, changed_dims]
        )


def _validate_centroids(centroids: np.ndarray, settings: ClusterSettings) -> np.ndarray:
    centroids = np.asarray(centroids)
    expected_shape = (settings.clusters, settings.dimensions)
    if centroids.shape != expected_shape or centroids.dtype.kind != "i":
        raise ValueError(
            f"the centroids must be integers of the shape {expected_shape}"
        )
    if np.abs(centroids, dtype=float).max() > settings.largest_component:
        raise ValueError("a centroid's component is too large for exact distances")
    return centroids.astype(np.int64)


def _quantize_vectors(
    vectors: DataFrame, settings: ClusterSettings, id_col: str, vector_col: str
) -> DataFrame:
    df = vectors.select(
        quoted_col(id_col).alias("id"),
        quoted_col(vector_col).cast("array<double>").alias("vector"),
    )
    is_finite = F.forall(
        "vector", lambda x: F.coalesce(F.abs(x) < math.inf, F.lit(False))
    )
    bound = F.lit(settings.largest_component + 1.0)
    quantized = F.transform(
        "vector",
        lambda x: F.floor(F.greatest(-bound, F.least(bound, x * settings.scale))),
    )
    valid_df = df.where((F.size("vector") == settings.dimensions) & is_finite)
    return valid_df.select("id", quantized.alias("point"))


def _init_centroids(points: DataFrame, settings: ClusterSettings) -> np.ndarray:
    sort_key = F.sha2(
        F.concat(F.lit(f"{settings.seed}:"), F.col("id").cast("string")), 256
    )
    sorted_df = points.select(sort_key.alias("draw"), "point").orderBy(
        F.asc_nulls_last("draw"), "point"
    )
    sampled_points = [row.point for row in sorted_df.take(settings.clusters)]
    return np.array(sampled_points, np.int64).reshape(-1, settings.dimensions)


def _split_batches(
    batches: Iterator[pa.RecordBatch], centroids: np.ndarray
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        costs = np.full(len(batch), sum(centroids.shape))
        yield from (batch[chunk] for chunk in slice_by_cost(costs, _VALUES_PER_BATCH))


def _pack_matrix(values: np.ndarray) -> pa.Array:
    row_bytes = np.ascontiguousarray(values).view(np.uint8)
    return cut(
        row_bytes.ravel(), np.arange(len(row_bytes) + 1) * row_bytes.shape[1]
    ).cast(pa.binary())


def _unpack_matrix(column: pa.Array, storage_dtype: np.dtype) -> np.ndarray:
    return (
        get_bytes_and_offsets(column)[0]
        .view(storage_dtype)
        .reshape(len(column), -1)
        .astype(np.int64)
    )


def _update_distance_matrix(
    df: DataFrame,
    storage_dtype: np.dtype,
    old_centroids: np.ndarray,
    centroids: np.ndarray,
) -> DataFrame:
    """Update the distance matrix for new ``centroids``. Dot products start at 0 on the first pass."""
    is_first_pass = "products" not in df.columns

    def update_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        if is_first_pass:
            points = batch["point"].flatten().to_numpy().reshape(len(batch), -1)
            packed = _pack_matrix(points.astype(storage_dtype))
            squared_norms = (points**2).sum(axis=1)
            products = np.zeros((len(batch), len(centroids)), np.int64)
        else:
            packed = batch["point"]
            squared_norms = batch["norm"].to_numpy()
            points = _unpack_matrix(packed, storage_dtype)
            products = _unpack_matrix(batch["products"], np.int64)
        update_dot_products(products, points, centroids - old_centroids)
        distances = squared_norms[:, None] - 2 * products + (centroids**2).sum(axis=1)
        nearest = distances.argmin(axis=1).astype(np.int32)
        columns = [
            batch["id"],
            packed,
            squared_norms,
            _pack_matrix(products),
            nearest,
            distances.min(axis=1),
        ]
        return pa.record_batch(
            columns, ["id", "point", "norm", "products", "cluster", "distance"]
        )

    id_type = df.schema["id"].dataType.simpleString()
    schema = f"id {id_type}, point binary, norm long, products binary, cluster int, distance long"
    return df.mapInArrow(
        lambda batches: map(update_batch, _split_batches(batches, centroids)), schema
    )


def _recompute_centroids(
    matrix_df: DataFrame, storage_dtype: np.dtype, centroids: np.ndarray
) -> np.ndarray:
    """Recompute centroids from per-partition partial sums, so large clusters do not cause skew."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The last column holds the vector count.
        sums = np.zeros((len(centroids), centroids.shape[1] + 1), np.int64)
        for batch in _split_batches(batches, centroids):
            batch = batch.sort_by("cluster")
            clusters = batch["cluster"].to_numpy()
            run_offsets = find_run_offsets(clusters)
            totals = np.add.reduceat(
                _unpack_matrix(batch["point"], storage_dtype), run_offsets[:-1]
            )
            sums[clusters[run_offsets[:-1]]] += np.column_stack(
                [totals, np.diff(run_offsets)]
            )
        nonempty_clusters = np.flatnonzero(sums[:, -1])
        yield pa.record_batch(
            {
                "cluster": nonempty_clusters,
                "sums": matrix_to_list_array(sums[nonempty_clusters]),
            }
        )

    partial_sums = matrix_df.select("cluster", "point").mapInArrow(
        sum_partition, "cluster long, sums array<long>"
    )
    exploded_df = partial_sums.select(
        "cluster", F.posexplode("sums").alias("component", "total")
    )
    totals = exploded_df.groupBy("cluster", "component").sum("total").toArrow()
    cluster, component, total = (column.to_numpy() for column in totals.columns)
    sums = np.zeros((len(centroids), centroids.shape[1] + 1), np.int64)
    sums[cluster, component] = total
    counts = sums[:, -1:]
    return np.where(counts > 0, sums[:, :-1] // np.maximum(counts, 1), centroids)
