"""Per-key Local Outlier Factor models, stored as DataFrames."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import DataFrame

from gearwatch.functions.numeric import meets_threshold
from gearwatch.operators.outlier_factor import (
    FITTED_COLUMNS,
    PointsByModelSize,
    OutlierFactor,
)
from gearwatch.operators.packs import (
    Rows,
    transform_backing_df,
    unpack_rows,
    with_values,
)
from gearwatch.operators.relational import assign, join_lookup
from gearwatch.operators.scaling import fit_scaler, standardize
from gearwatch.settings import DensitySettings
from gearwatch.staging import stage

TRAIN_SPLIT_FILTER = "split = 'train'"


def _add_anomaly_flag(scores: DataFrame) -> DataFrame:
    return assign(scores, is_anomaly=meets_threshold("anomaly_score"))


@dataclass(frozen=True)
class DensityModel:
    """Model state for scoring new rows. ``fitted`` holds the training rows, packed or unpacked."""

    keys: Sequence[str]
    features: Sequence[str]
    settings: DensitySettings
    scaler: DataFrame
    fitted: Rows
    thresholds: DataFrame

    @property
    def points(self) -> DataFrame:
        """Unpacked training rows with their keys, ``pos``, ``ts``, ``vector`` and fitted values."""
        return unpack_rows(self.fitted)

    def score(self, rows: Rows, passthrough_cols: Sequence[str] = ("ts",)) -> DataFrame:
        """Return ``anomaly_score``, ``threshold`` and ``is_anomaly`` for rows whose key has a model.

        Thresholds are joined to the rows along with the scaler, which avoids a join after scoring.
        """
        keys, settings = list(self.keys), self.settings
        scaler = self.scaler.join(self.thresholds.select(*keys, "threshold"), keys)
        points = standardize(rows, scaler, keys, self.features, ["threshold"])
        lof = OutlierFactor(
            keys, settings.metric, settings.probes, [*passthrough_cols, "threshold"]
        )
        scores = lof.score(points, self.fitted, settings.n_neighbors)
        return _add_anomaly_flag(
            scores.select(*keys, "pos", *passthrough_cols, "anomaly_score", "threshold")
        )

    def standardized(self, rows: Rows) -> Rows:
        return standardize(rows, self.scaler, self.keys, self.features)

    def flagged(self, scores: DataFrame) -> DataFrame:
        return _add_anomaly_flag(
            join_lookup(
                scores, self.thresholds.select(*self.keys, "threshold"), self.keys
            )
        )


@dataclass(frozen=True)
class DensityFit:
    """Per-key models fitted lazily to the rows of ``series`` where ``split`` is 'train'.

    ``pos`` must be unique within a key and breaks distance ties. Keys with fewer than two training
    rows get no model. Results cover the rows matching the ``scored`` predicate and pass through the
    ``keep`` columns. With ``scores_only``, less data is stored and ``model`` is unavailable.
    """

    series: Rows
    keys: Sequence[str]
    features: Sequence[str]
    settings: DensitySettings
    keep: Sequence[str] = ("ts",)
    scored: str = "true"
    scores_only: bool = False

    def for_saving(self) -> DensityFit:
        """Return a fit that produces the same models but skips scoring non-training rows."""
        return replace(self, scored=TRAIN_SPLIT_FILTER)

    def only(self, condition: str) -> DensityFit:
        """Return a fit filtered by ``condition``. Models are unchanged if all training rows match."""
        return replace(self, series=self.series.where(condition))

    def keeping_features(self) -> DensityFit:
        """Return a fit whose results include the feature columns, to avoid joining them back."""
        missing = [name for name in self.features if name not in self.keep]
        return replace(self, keep=[*self.keep, *missing]) if missing else self

    @property
    def rows(self) -> DataFrame:
        return unpack_rows(self.series)

    @property
    def factor(self) -> OutlierFactor:
        passthrough_cols = [*self.keep, "split"]
        settings = self.settings
        return OutlierFactor(
            self.keys,
            settings.metric,
            settings.probes,
            passthrough_cols,
            self.scores_only,
        )

    @cached_property
    def scaler(self) -> DataFrame:
        scaler = fit_scaler(self.rows, self.keys, self.features, TRAIN_SPLIT_FILTER)
        return stage(scaler.where("train_rows > 1"))

    @cached_property
    def largest_model(self) -> int:
        return self.scaler.selectExpr("nvl(max(model_rows), 0)").first()[0]

    @cached_property
    def points(self) -> Rows:
        rows = self.series.where(self.scored)
        return standardize(rows, self.scaler, self.keys, self.features, ["model_rows"])

    @cached_property
    def neighbors(self) -> DataFrame:
        """Each row's ``n_neighbors + 1`` nearest training rows, possibly including itself."""
        train_points = self.points.where(TRAIN_SPLIT_FILTER)
        return self.factor.search(self.points, train_points, self.settings.n_neighbors)

    def neighbors_once(self) -> DataFrame:
        """Compute ``neighbors`` without materializing them, for callers that read them once."""
        points = self._points_by_size()
        return self.factor.search_within(
            points, TRAIN_SPLIT_FILTER, self.settings.n_neighbors
        )

    def scores_for(
        self, neighbor_counts: Sequence[int], quantile: float | None = None
    ) -> DataFrame:
        """Compute scores and fitted values for several ``n_neighbors`` values in one search."""
        points = self._points_by_size()
        leave_self_out = self.settings.leave_self_out
        return self.factor.fit(
            points,
            TRAIN_SPLIT_FILTER,
            neighbor_counts,
            self.largest_model,
            leave_self_out,
            quantile,
        )

    def _points_by_size(self) -> PointsByModelSize:
        rows = self.series.where(self.scored)
        return self.factor.standardized(
            rows, self.scaler, self.features, self.largest_model
        )

    @cached_property
    def _with_threshold(self) -> DataFrame:
        quantile = 1 - self.settings.contamination
        return self.scores_for([self.settings.n_neighbors], quantile).drop(
            "n_neighbors"
        )

    @cached_property
    def scores(self) -> DataFrame:
        return self._with_threshold.drop("threshold")

    @cached_property
    def thresholds(self) -> DataFrame:
        return stage(self._with_threshold.select(*self.keys, "threshold").distinct())

    @cached_property
    def results(self) -> DataFrame:
        """The scores of all rows, with ``threshold`` and ``is_anomaly``."""
        return _add_anomaly_flag(self._with_threshold.drop("k_distance", "density"))

    def results_with_features(self) -> DataFrame:
        """Return ``results`` with the features of a packed ``series``, without staging features."""
        rows = transform_backing_df(
            self.series.where(self.scored), join_lookup, self.thresholds, self.keys
        )
        scores = self.scores.select(*self.keys, "pos", "anomaly_score")
        columns = "pos", "ts", *self.features, "split", "anomaly_score", "threshold"
        scored_rows = with_values(rows, scores, self.keys).select(*self.keys, *columns)
        return _add_anomaly_flag(unpack_rows(scored_rows))

    @cached_property
    def model(self) -> DensityModel:
        """The fitted model, storing samples instead of vectors. Requires a packed ``series``."""
        fitted_values = self.scores.where(TRAIN_SPLIT_FILTER).select(
            *self.keys, "pos", *FITTED_COLUMNS
        )
        train_points = with_values(
            self.points.where(TRAIN_SPLIT_FILTER), fitted_values, self.keys
        )
        points = train_points.select(*self.keys, "pos", "ts", "vector", *FITTED_COLUMNS)
        return DensityModel(
            self.keys,
            self.features,
            self.settings,
            self.scaler,
            points,
            self.thresholds,
        )
