"""The Local Outlier Factor (Breunig, Kriegel, Ng and Sander, 2000) in novelty mode.

Input rows have ``pos`` and ``vector`` columns, and only training rows can be neighbours. A model's
k is the requested neighbour count, capped at its training row count minus one. A single search for
k + 1 neighbours serves both fitting (which drops the row itself) and scoring (which drops the
farthest neighbour).

Most models are small and are computed in the same task as their neighbour search. For large models,
fitted values are sent to the neighbour batches that reference them, so model size is unbounded.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from gearwatch.functions.literals import array_literal
from gearwatch.kernels.arrays import append_columns, matrix, matrix_to_list_array
from gearwatch.kernels.memory import released
from gearwatch.kernels.outliers import REACHABILITY_EPSILON, Lists, quantile
from gearwatch.limits import CELL_ROWS
from gearwatch.operators.chunks import Chunks, build_schema_ddl
from gearwatch.operators.distances import prepare_search_vectors
from gearwatch.operators.neighbors import (
    find_neighbors_in_batches,
    find_nearest_neighbors,
    search_in_task,
)
from gearwatch.operators.packs import (
    Rows,
    get_backing_df,
    with_condition_flag,
    transform_backing_df,
    make_unpacker,
    estimate_tasks_for_rows,
    unpack_rows,
)
from gearwatch.operators.quantiles import check_quantile_levels, exact_quantile
from gearwatch.operators.relational import aggregate, assign, join_lookup
from gearwatch.operators.scaling import standardize
from gearwatch.staging import run_concurrently, stage

# Columns that fitting adds to each training row.
FITTED_COLUMNS = ("k_distance", "density", "anomaly_score")

_NEIGHBOR_LIST_COLUMNS = ("neighbor_pos", "distances")
_FIT_SCHEMA = "n_neighbors int, anomaly_score double, k_distance double, density double"
_DENSITY_SQL = (
    f"(1 / ({REACHABILITY_EPSILON} + avg(greatest(distance, neighbor_k_distance))))"
)
_SMALL_MODELS_PER_CELL = 2
# Model sizes are skewed, so use more partitions than the data size alone would suggest.
_TASK_FACTOR = 3


def drop_farthest_neighbor(neighbors: DataFrame) -> DataFrame:
    return assign(
        neighbors,
        **{
            name: f"slice({name}, 1, size({name}) - 1)"
            for name in _NEIGHBOR_LIST_COLUMNS
        },
    )


def drop_self_neighbor(neighbors: DataFrame) -> DataFrame:
    """Remove each row from its own neighbour list; if absent, remove the farthest neighbour."""
    drop_position_sql = (
        "int(nvl(nullif(array_position(neighbor_pos, pos), 0), size(distances)))"
    )
    trimmed_lists = {
        name: f"concat(slice({name}, 1, _place - 1), slice({name}, _place + 1, size({name})))"
        for name in _NEIGHBOR_LIST_COLUMNS
    }
    return assign(assign(neighbors, _place=drop_position_sql), **trimmed_lists).drop(
        "_place"
    )


class PointsByModelSize(NamedTuple):
    """Points split into ``small`` models (partitioned by key) and ``large`` models, if any."""

    small: Rows
    large: Rows | None


@dataclass(frozen=True)
class OutlierFactor:
    """Fits and scores one model per key. The ``keep`` columns are passed through to the output.

    With ``scores_only``, ``fit`` does not store the fitted values needed to score new rows.
    """

    keys: Sequence[str]
    metric: str = "euclidean"
    probes: int = 0
    keep: Sequence[str] = ()
    scores_only: bool = False

    def search(
        self, points: Rows, training_points: Rows, n_neighbors: int
    ) -> DataFrame:
        """Return the ``n_neighbors + 1`` nearest training neighbours of each point."""
        return find_nearest_neighbors(
            points, training_points, *self._search_for(n_neighbors)
        )

    def search_within(
        self, points: PointsByModelSize, training_filter: str, n_neighbors: int
    ) -> DataFrame:
        """Run ``search`` against the points matching ``training_filter``, for single-use results.

        Neighbour lists are ten times the size of their points, so small models compute them lazily.
        """
        (small, large), passthrough_columns, metric, probes = (
            points,
            self._kept,
            self.metric,
            self.probes,
        )

        def search_model(rows: pa.Table) -> pa.Table:
            vectors = matrix(rows["vector"])
            is_training = rows["_trains"].to_numpy()
            search_inputs = vectors, vectors[is_training]
            neighbors, distances = search_in_task(
                *search_inputs, n_neighbors + 1, metric, probes
            )
            return append_columns(
                rows.select(passthrough_columns),
                neighbor_pos=matrix_to_list_array(
                    rows["pos"].to_numpy()[is_training][neighbors]
                ),
                distances=matrix_to_list_array(distances),
            )

        added_schema = "neighbor_pos array<bigint>, distances array<double>"
        neighbors_df = self._per_model(
            small, training_filter, search_model, added_schema
        )
        if large is None:
            return neighbors_df
        return neighbors_df.unionByName(
            self.search(large, large.where(training_filter), n_neighbors)
        )

    def standardized(
        self,
        rows: Rows,
        scaler: DataFrame,
        features: Sequence[str],
        max_model_rows: int,
    ) -> PointsByModelSize:
        """Standardize rows for ``fit``. One shuffle co-locates a small model's rows and scaler."""
        keys = self.keys
        row_limit = _get_small_model_row_limit(rows)
        large = None
        if max_model_rows > row_limit:
            large_scalers = stage(scaler.where(f"model_rows > {row_limit}"))
            points = standardize(rows, large_scalers, keys, features).select(
                *self._kept, "vector"
            )
            large = transform_backing_df(points, stage)
            rows = transform_backing_df(
                rows, join_lookup, large_scalers.select(*keys), keys, "left_anti"
            )
        return PointsByModelSize(
            standardize(self._by_key(rows), scaler, keys, features, by_key=True), large
        )

    def fit(
        self,
        points: Rows | PointsByModelSize,
        training_filter: str,
        neighbor_counts: Sequence[int],
        max_model_rows: int,
        leave_self_out: bool = False,
        level: float | None = None,
    ) -> DataFrame:
        """Fit on the training rows and score all rows, once per value in ``neighbor_counts``.

        ``training_filter`` is a predicate on the ``keep`` columns that must match at least two rows
        per key. Unless already split by model size, ``points`` must have ``model_rows``, the row
        count of its key, which is at most ``max_model_rows``.

        Returns staged rows with ``n_neighbors`` and ``anomaly_score``; training rows also have
        ``k_distance`` and ``density``. If ``level`` is given, every row gets that quantile of its
        model's training scores as ``threshold``. Small models compute the threshold in their own
        task, so only the few large models need a join.
        """
        if level is not None:
            check_quantile_levels([level])
        small, large = (
            points
            if isinstance(points, PointsByModelSize)
            else self._by_size(points, max_model_rows)
        )

        def fit_large_models() -> DataFrame:
            scores = self._fit_by_joins(
                large, training_filter, neighbor_counts, leave_self_out
            )
            if level is None:
                return scores
            model_keys = [*self.keys, "n_neighbors"]
            training_scores = scores.where(training_filter)
            thresholds = exact_quantile(
                training_scores,
                model_keys,
                "anomaly_score",
                level,
                "threshold",
                max_model_rows,
            )
            return join_lookup(scores, stage(thresholds), model_keys, reused=True)

        fit_jobs = [
            lambda: self._fit_in_tasks(
                small, training_filter, neighbor_counts, leave_self_out, level
            )
        ]
        if large is not None:
            fit_jobs.append(fit_large_models)
        return reduce(
            DataFrame.unionByName, run_concurrently(small.sparkSession, *fit_jobs)
        )

    def score(self, points: Rows, fitted: Rows, n_neighbors: int) -> DataFrame:
        """Compute and stage ``anomaly_score`` for new points using the ``fitted`` training rows."""
        passthrough_columns = self._kept
        metric = self.metric
        probes = self.probes

        def score_chunk(rows: pa.Table, model: pa.Table) -> pa.Table:
            rows = rows.sort_by("pos")
            model = model.sort_by("pos")
            k = min(n_neighbors, len(model) - 1)
            search_inputs = matrix(rows["vector"]), matrix(model["vector"])
            neighbors = Lists(*search_in_task(*search_inputs, k, metric, probes))
            factors = neighbors.factors(
                model["k_distance"].to_numpy(), model["density"].to_numpy()
            )
            return append_columns(
                rows.select(passthrough_columns), anomaly_score=factors
            )

        def score_batch(
            rows: pa.Table, neighbor_positions: np.ndarray, values: np.ndarray
        ) -> pa.Table:
            factors = (
                _extract_neighbor_lists(rows, neighbor_positions)
                .first(-1)
                .factors(*values.T)
            )
            return append_columns(
                rows.select(passthrough_columns), anomaly_score=factors
            )

        row_limit = CELL_ROWS.of(points)
        fitted = fitted.select(*self.keys, "pos", "vector", "k_distance", "density")
        query_points = prepare_search_vectors(
            points.select(*passthrough_columns, "vector"), metric
        )
        chunks = Chunks(query_points, prepare_search_vectors(fitted, metric), self.keys)
        schema = build_schema_ddl(points, passthrough_columns, "anomaly_score double")
        small_model_scores = stage(
            chunks.apply(score_chunk, schema, f"side_rows <= {row_limit}"), compact=True
        )
        if chunks.largest_side <= row_limit:
            return small_model_scores
        large_model_keys = chunks.sizes.where(f"side_rows > {row_limit}").select(
            *self.keys
        )
        points = transform_backing_df(
            points, join_lookup, large_model_keys, self.keys, "left_semi"
        )
        fitted = transform_backing_df(
            fitted, join_lookup, large_model_keys, self.keys, "left_semi"
        )
        values = unpack_rows(fitted.select(*self.keys, "pos", "k_distance", "density"))
        values = assign(values, values="array(k_distance, density)")
        with find_neighbors_in_batches(
            points, fitted, *self._search_for(n_neighbors)
        ) as batches:
            return small_model_scores.union(
                stage(batches.apply_with(values, score_batch, schema), compact=True)
            )

    def _search_for(self, n_neighbors: int) -> tuple:
        return self.keys, n_neighbors + 1, self.metric, self.probes, self.keep

    @property
    def _kept(self) -> list[str]:
        return [*self.keys, "pos", *self.keep]

    def _by_key(self, rows: Rows) -> Rows:
        return transform_backing_df(
            rows,
            DataFrame.repartition,
            _TASK_FACTOR * estimate_tasks_for_rows(rows),
            *self.keys,
        )

    def _by_size(self, points: Rows, max_model_rows: int) -> PointsByModelSize:
        row_limit = _get_small_model_row_limit(points)
        small = points.where(f"model_rows <= {row_limit}").select(*self._kept, "vector")
        large = (
            points.where(f"model_rows > {row_limit}")
            if max_model_rows > row_limit
            else None
        )
        return PointsByModelSize(
            self._by_key(prepare_search_vectors(small, self.metric)), large
        )

    def _per_model(
        self,
        points: Rows,
        training_filter: str,
        func: Callable[[pa.Table], pa.Table],
        added_schema: str,
    ) -> DataFrame:
        """Apply ``func`` to each small model's rows, sorted by ``pos`` and with a ``_trains`` flag."""
        prepared_points = prepare_search_vectors(
            points.select(*self._kept, "vector"), self.metric
        )
        points = with_condition_flag(prepared_points, "_trains", training_filter)
        unpack = make_unpacker(points)
        schema = build_schema_ddl(points, self._kept, added_schema)

        def apply_to_model(model: pa.Table) -> pa.Table:
            return released(func(pa.concat_tables(unpack(model)).sort_by("pos")))

        return (
            get_backing_df(points)
            .groupBy(*self.keys)
            .applyInArrow(apply_to_model, schema)
        )

    def _fit_in_tasks(
        self,
        points: Rows,
        training_filter: str,
        neighbor_counts: Sequence[int],
        leave_self_out: bool,
        level: float | None,
    ) -> DataFrame:
        metric, probes = self.metric, self.probes
        score = partial(_score_rows, self._kept, leave_self_out)

        def fit_model(rows: pa.Table) -> pa.Table:
            vectors = matrix(rows["vector"])
            is_training = rows["_trains"].to_numpy()
            self_indices = np.where(is_training, is_training.cumsum() - 1, -1)
            search_result = search_in_task(
                vectors, vectors[is_training], max(neighbor_counts) + 1, metric, probes
            )
            neighbors = Lists(*search_result)
            training_neighbors = Lists(*(array[is_training] for array in search_result))
            results = []
            for count in neighbor_counts:
                non_self_neighbors = training_neighbors.first(count + 1).without(
                    self_indices[is_training]
                )
                k_distances = non_self_neighbors.distances[:, -1]
                fitted = k_distances, non_self_neighbors.densities(k_distances)
                scored = score(rows, neighbors, self_indices, count, *fitted)
                if level is not None:
                    threshold = quantile(
                        scored["anomaly_score"].to_numpy()[is_training], level
                    )
                    scored = append_columns(
                        scored, threshold=np.full(len(scored), threshold)
                    )
                results.append(scored)
            return pa.concat_tables(results)

        added_schema = (
            _FIT_SCHEMA if level is None else f"{_FIT_SCHEMA}, threshold double"
        )
        return self._staged(
            self._per_model(points, training_filter, fit_model, added_schema)
        )

    def _fit_by_joins(
        self,
        points: Rows,
        training_filter: str,
        neighbor_counts: Sequence[int],
        leave_self_out: bool,
    ) -> DataFrame:
        """Fit large models by joining fitted values to batches of neighbour lists.

        A training row's ``values`` holds its k-distance per neighbour count, then its densities.
        """
        point_keys = [*self.keys, "pos"]
        score = partial(_score_rows, self._kept, leave_self_out)

        def build_training_values(
            rows: pa.Table, columns: list[np.ndarray]
        ) -> pa.Table:
            values = matrix_to_list_array(np.column_stack(columns))
            return append_columns(rows.select(point_keys), values=values).filter(
                rows["_trains"]
            )

        def compute_k_distances(rows: pa.Table) -> pa.Table:
            neighbors = Lists(*(matrix(rows[name]) for name in _NEIGHBOR_LIST_COLUMNS))
            self_positions = rows["pos"].to_numpy()
            non_self_neighbors = (
                neighbors.first(count + 1).without(self_positions)
                for count in neighbor_counts
            )
            return build_training_values(
                rows, [lists.distances[:, -1] for lists in non_self_neighbors]
            )

        def compute_densities(
            rows: pa.Table, neighbor_positions: np.ndarray, values: np.ndarray
        ) -> pa.Table:
            neighbors = _extract_neighbor_lists(rows, neighbor_positions)
            self_indices = _find_self_indices(rows, neighbor_positions)
            non_self_neighbors = [
                neighbors.first(count + 1).without(self_indices)
                for count in neighbor_counts
            ]
            k_distances = (lists.distances[:, -1] for lists in non_self_neighbors)
            return build_training_values(
                rows,
                [*k_distances, *map(Lists.densities, non_self_neighbors, values.T)],
            )

        def compute_scores(
            rows: pa.Table, neighbor_positions: np.ndarray, values: np.ndarray
        ) -> pa.Table:
            score_for_count = partial(
                score,
                rows,
                _extract_neighbor_lists(rows, neighbor_positions),
                _find_self_indices(rows, neighbor_positions),
            )
            return pa.concat_tables(
                map(score_for_count, neighbor_counts, *np.split(values.T, 2))
            )

        values_schema = build_schema_ddl(points, point_keys, "values array<double>")
        search_args = replace(self, keep=[*self.keep, "_trains"])._search_for(
            max(neighbor_counts)
        )
        query_points = with_condition_flag(points, "_trains", training_filter)
        with find_neighbors_in_batches(
            query_points, points.where(training_filter), *search_args
        ) as batches:
            fitted = batches.apply_with(
                batches.apply(compute_k_distances, values_schema),
                compute_densities,
                values_schema,
            )
            scored = batches.apply_with(
                fitted,
                compute_scores,
                build_schema_ddl(points, self._kept, _FIT_SCHEMA),
            )
            return self._staged(scored)

    def _staged(self, scored: DataFrame) -> DataFrame:
        columns_to_drop = ("k_distance", "density") if self.scores_only else ()
        return stage(scored.drop(*columns_to_drop), compact=True)


def _get_small_model_row_limit(rows: Rows) -> int:
    return CELL_ROWS.of(rows) // _SMALL_MODELS_PER_CELL


def _extract_neighbor_lists(rows: pa.Table, neighbor_positions: np.ndarray) -> Lists:
    """Return the neighbour lists of ``rows`` as indices into the sorted ``neighbor_positions``."""
    return Lists(
        neighbor_positions.searchsorted(matrix(rows["neighbor_pos"])),
        matrix(rows["distances"]),
    )


def _find_self_indices(rows: pa.Table, neighbor_positions: np.ndarray) -> np.ndarray:
    """Return each row's own index in ``neighbor_positions``, or -1 if it is absent."""
    pos = rows["pos"].to_numpy()
    indices = neighbor_positions.searchsorted(pos) % len(neighbor_positions)
    return np.where(neighbor_positions[indices] == pos, indices, -1)


def _score_rows(
    kept: Sequence[str],
    leave_self_out: bool,
    rows: pa.Table,
    found: Lists,
    own: np.ndarray,
    count: int,
    k_distances: np.ndarray,
    densities: np.ndarray,
) -> pa.Table:
    """Score ``rows`` from their neighbours' fitted values.

    Returns the ``kept`` columns followed by the ``_FIT_SCHEMA`` columns.
    """
    candidates = found.first(count + 1)
    is_non_training = ~rows["_trains"].to_numpy()
    non_self_neighbors = candidates.without(own)
    scoring_neighbors = non_self_neighbors if leave_self_out else candidates.first(-1)
    return append_columns(
        rows.select(kept),
        n_neighbors=np.full(len(rows), count, np.int32),
        anomaly_score=scoring_neighbors.factors(k_distances, densities),
        k_distance=pa.array(non_self_neighbors.distances[:, -1], mask=is_non_training),
        density=pa.array(
            non_self_neighbors.densities(k_distances), mask=is_non_training
        ),
    )


@dataclass(frozen=True)
class NeighborLists:
    """Computes LOF values by joining ``OutlierFactor.search`` rows to their neighbours' values.

    ``n_neighbors`` is a SQL expression. Each method returns the keys, ``pos`` and the value it is
    named after.
    """

    rows: DataFrame
    keys: Sequence[str]
    n_neighbors: str

    def k_distances(self) -> DataFrame:
        k_distance_sql = "get(distances, IF(_skip = _k, _k - 1, _k)) AS k_distance"
        return self._counted(leave_self_out=True).selectExpr(
            *self.keys, "pos", k_distance_sql
        )

    def densities(self, fitted: DataFrame) -> DataFrame:
        edges = self._edges(fitted, ["k_distance"], leave_self_out=True)
        measures = "max(distance) AS k_distance", f"{_DENSITY_SQL} AS density"
        return aggregate(edges, [*self.keys, "pos"], *measures)

    def factors(self, fitted: DataFrame, leave_self_out: bool = False) -> DataFrame:
        edges = self._edges(fitted, ["k_distance", "density"], leave_self_out)
        factor_sql = f"avg(neighbor_density) / {_DENSITY_SQL} AS anomaly_score"
        return aggregate(edges, [*self.keys, "pos"], factor_sql)

    def _counted(self, leave_self_out: bool) -> DataFrame:
        """Add ``_k``, the last list index to use, and ``_skip``, the index to exclude.

        The excluded entry is either the row itself or its farthest neighbour.
        """
        k_sql = f"least({self.n_neighbors}, size(distances) - 1)"
        self_index_sql = "nullif(array_position(neighbor_pos, pos), 0) - 1"
        skip_index_sql = (
            f"int(least({self_index_sql}, {k_sql}))" if leave_self_out else k_sql
        )
        return assign(self.rows, _k=k_sql, _skip=skip_index_sql)

    def _edges(
        self, fitted: DataFrame, columns: Sequence[str], leave_self_out: bool
    ) -> DataFrame:
        """Explode the lists into one row per neighbour and join that neighbour's fitted values.

        The join is salted because one point can be every row's neighbour, e.g. with a frozen logger.
        """
        keys = self.keys
        neighbor_columns = (f"{name} AS neighbor_{name}" for name in columns)
        edges = (
            self._counted(leave_self_out)
            .selectExpr("*", "posexplode(neighbor_pos) AS (_entry, neighbor)")
            .where("_entry <= _k AND _entry != _skip")
            .selectExpr(*keys, "pos", "neighbor", "get(distances, _entry) AS distance")
        )
        neighbor_values = fitted.selectExpr(*keys, "pos AS neighbor", *neighbor_columns)
        return join_lookup(edges, neighbor_values, [*keys, "neighbor"])
