"""Linear window autoencoder (PCA): projects windows onto the best-fit affine subspace.

The optimal subspace and its losses are computed from the windows' first and second moments. The
moment matrix size depends only on the window shape, so one distributed pass handles any data
volume. For windows too wide for this matrix, ``subspace`` fits the same model iteratively.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from gearwatch.kernels.arrays import append_columns
from gearwatch.limits import BLOCK_ROWS
from gearwatch.models.sharding import (
    Blocks,
    TrainingWindows,
    as_part,
    cut_blocks,
    reduce_parts,
    sum_of_parts,
)
from gearwatch.models.tensors import TENSOR_COLUMNS, Tensors, as_arrow
from gearwatch.operators.chunks import build_schema_ddl
from gearwatch.operators.relational import aggregate, assign, join_lookup
from gearwatch.operators.windows import WindowShape
from gearwatch.staging import stage

SPLITS = ("train", "val")
MAX_DIRECT_VALUES = 2000
FIT_SCHEMA = (
    "train_windows bigint, val_windows bigint, zero_loss double, train_loss double, "
    f"val_loss double, tensors array<struct<{TENSOR_COLUMNS}>>"
)
_BLOCKS_PER_SHARD = 32


def reconstruct_with_window_mean(windows: np.ndarray) -> np.ndarray:
    """Reconstruct each feature as its window mean, a baseline that requires no training."""
    window_size = windows.shape[1]
    return np.repeat(
        np.ones((1, window_size)) @ windows / window_size, window_size, axis=1
    )


@dataclass(frozen=True)
class LinearAutoencoder:
    """PCA autoencoder. ``axes`` has one orthonormal row per latent dimension."""

    mean: np.ndarray
    axes: np.ndarray

    def __call__(self, windows: np.ndarray) -> np.ndarray:
        latent = (windows.reshape(len(windows), -1) - self.mean) @ self.axes.T
        return (latent @ self.axes + self.mean).reshape(windows.shape)

    @property
    def tensors(self) -> Tensors:
        return {"mean": self.mean, "axes": self.axes}


@dataclass(frozen=True)
class LinearFit:
    """A fitted model and its mean squared errors using the first 0, 1, 2, ... components."""

    model: LinearAutoencoder
    train_windows: int
    val_windows: int
    zero_loss: float
    train_losses: list[float]
    val_losses: list[float | None]

    def as_row(self, key: pa.Table) -> pa.Table:
        """Append the ``FIT_SCHEMA`` columns to the single-row ``key`` table."""
        tensors = as_arrow(self.model.tensors).to_struct_array().combine_chunks()
        return append_columns(
            key,
            train_windows=[self.train_windows],
            val_windows=[self.val_windows],
            zero_loss=[self.zero_loss],
            train_loss=self.train_losses[-1:],
            val_loss=pa.array(self.val_losses[-1:], pa.float64()),
            tensors=pa.ListArray.from_arrays([0, len(tensors)], tensors),
        )


@dataclass(frozen=True)
class Moments:
    """Moment matrix: the sum of ``outer(v, v)`` over flattened windows with a 1 prepended."""

    matrix: np.ndarray

    @property
    def count(self) -> int:
        return int(self.matrix[0, 0])

    def scatter(self, center: np.ndarray) -> np.ndarray:
        correction = np.outer(center, self.matrix[0, 1:] - self.count * center / 2)
        return self.matrix[1:, 1:] - correction - correction.T

    def best_model(self, latent_size: int) -> LinearAutoencoder:
        """Fit the top ``latent_size`` principal components, or fewer if the data has lower rank."""
        mean = self.matrix[0, 1:] / self.count
        eigenvalues, eigenvectors = np.linalg.eigh(self.scatter(mean))
        components = eigenvectors.T[eigenvalues > 1e-13 * np.trace(self.matrix)]
        return LinearAutoencoder(mean, components[::-1][:latent_size].copy())

    def losses(self, model: LinearAutoencoder) -> list[float | None]:
        """Return these windows' mean squared errors using the first 0, 1, 2, ... components."""
        if not self.count:
            return [None] * (len(model.axes) + 1)
        scatter = self.scatter(model.mean)
        explained = np.cumsum(
            [0, *np.einsum("kd,kd->k", model.axes @ scatter, model.axes)]
        )
        return (
            np.maximum(np.trace(scatter) - explained, 0) / self.count / len(scatter)
        ).tolist()

    @property
    def mean_square(self) -> float:
        return float(np.diag(self.matrix)[1:].mean() / self.count)


def _compute_moment_matrices(blocks: Blocks, values: int) -> np.ndarray:
    """Compute the moment matrices for the training and validation windows."""
    sums = np.zeros((len(SPLITS), values + 1, values + 1))
    for split, windows in blocks:
        design_matrix = np.column_stack(
            [np.ones(len(windows)), windows.reshape(len(windows), -1)]
        )
        sums[SPLITS.index(split)] += design_matrix.T @ design_matrix
    return sums


def _fit_from_moments(sums: np.ndarray, values: int, latent_size: int) -> LinearFit:
    train, val = (
        Moments(matrix) for matrix in sums.reshape(len(SPLITS), values + 1, values + 1)
    )
    model = train.best_model(latent_size)
    losses = train.losses(model), val.losses(model)
    return LinearFit(model, train.count, val.count, train.mean_square, *losses)


def fit_fleet_model(windows: TrainingWindows, latent_size: int) -> LinearFit:
    input_dim = windows.shape.size * windows.features
    return _fit_from_moments(
        windows.total(lambda _, blocks: _compute_moment_matrices(blocks, input_dim)),
        input_dim,
        latent_size,
    )


def assign_shards(blocks: DataFrame, shape: WindowShape) -> DataFrame:
    """Add a ``shard`` column that splits each key's blocks into shards of bounded size."""
    windows_per_shard = max(
        _BLOCKS_PER_SHARD * BLOCK_ROWS.of(blocks) // shape.stride, 1
    )
    return assign(blocks, shard=f"first_window DIV {windows_per_shard}")


def get_sorted_blocks(shard: pa.Table, shape: WindowShape) -> Blocks:
    return cut_blocks(
        shard.sort_by([("split", "ascending"), ("first_window", "ascending")]), shape
    )


def fit_models_per_key(
    blocks: DataFrame,
    keys: Sequence[str],
    shape: WindowShape,
    features: int,
    latent_size: int,
) -> DataFrame:
    """Fit one model per key from staged blocks. Every key must have training windows.

    Returns window counts, losses and ``tensors``. Single-shard keys are fitted directly in one
    task. For larger keys, moments are computed per shard and only those partial sums are merged.
    """
    keys, input_dim = list(keys), shape.size * features

    def compute_shard_moments(shard: pa.Table) -> pa.Table:
        partial_sum = as_part(
            _compute_moment_matrices(get_sorted_blocks(shard, shape), input_dim)
        )
        return (
            shard.select([*keys, "shard"])
            .slice(0, 1)
            .append_column("part", partial_sum)
        )

    def fit_model(partial_sums: pa.Table) -> pa.Table:
        return _fit_from_moments(
            sum_of_parts(partial_sums), input_dim, latent_size
        ).as_row(partial_sums.select(keys)[:1])

    blocks = assign_shards(blocks, shape)
    multi_shard_keys = stage(
        aggregate(blocks, keys, "max(shard) + 1 AS shards").where("shards > 1")
    )
    max_shards = multi_shard_keys.selectExpr("max(shards)").first()[0]

    output_schema = build_schema_ddl(blocks, keys, FIT_SCHEMA)
    n_partitions = max(
        blocks.sparkSession.sparkContext.defaultParallelism, len(blocks.inputFiles())
    )
    single_shard_blocks = join_lookup(
        blocks, multi_shard_keys, keys, "left_anti"
    ).repartition(n_partitions, *keys)
    models = single_shard_blocks.groupBy(*keys).applyInArrow(
        lambda shard: fit_model(compute_shard_moments(shard)), output_schema
    )
    if max_shards is None:
        return models
    shards = join_lookup(blocks, multi_shard_keys, keys, "left_semi").groupBy(
        *keys, "shard"
    )
    partial_sums = shards.applyInArrow(
        compute_shard_moments,
        build_schema_ddl(blocks, keys, "shard bigint, part binary"),
    )
    multi_shard_models = (
        reduce_parts(partial_sums, keys, max_shards)
        .groupBy(*keys)
        .applyInArrow(fit_model, output_schema)
    )
    return models.unionByName(multi_shard_models)
