"""Score windows by reconstruction error and map the scores and flags back to rows."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame

from gearwatch.functions.gearbox import MODEL_FEATURES
from gearwatch.functions.numeric import TOLERANCE, exceeds_threshold
from gearwatch.models.linear import reconstruct_with_window_mean
from gearwatch.operators.quantiles import exact_quantile
from gearwatch.operators.relational import assign, join_lookup
from gearwatch.operators.windows import Reconstructor, map_window_scores_to_rows
from gearwatch.plans.sequences import PreparedFeed, Sequences
from gearwatch.schema import SAMPLE_KEY, TURBINE_KEY
from gearwatch.settings import ScoringSettings
from gearwatch.staging import stage

# Baseline errors of overlapping windows often differ only by floating-point noise.
BASELINE_SCORING = ScoringSettings(margin=TOLERANCE, score_decimals=6)


def get_included_features(excluded: Collection[str]) -> dict[str, int]:
    """Map each feature included in a window's error to its index in ``errors``."""
    indices = {name: i for i, name in enumerate(MODEL_FEATURES)}
    return {name: i for name, i in indices.items() if name not in excluded} or indices


def mean_error_sql(excluded: Collection[str] = ()) -> str:
    indices = get_included_features(excluded).values()
    return f"({' + '.join(f'get(errors, {i})' for i in indices)}) / {len(indices)}"


@dataclass(frozen=True)
class Detection:
    """Scores for one model on one feed. Each table is computed on first access."""

    sequences: Sequences
    model: Reconstructor
    settings: ScoringSettings = ScoringSettings()

    @cached_property
    def errors(self) -> DataFrame:
        """All windows with their per-feature ``errors`` and mean ``error``."""
        windows_df = self.sequences.windows(self.model, self.settings.label_rule)
        return stage(
            assign(windows_df, error=mean_error_sql(self.settings.exclude_features))
        )

    @cached_property
    def thresholds(self) -> DataFrame:
        training_df = self.errors.where("is_training")
        quantile = self.settings.threshold_quantile
        return self.error_quantile(training_df, quantile)

    @cached_property
    def windows(self) -> DataFrame:
        """``errors`` with ``threshold`` and ``flagged`` columns added."""
        return self.flag(self.errors, self.thresholds, "error")

    @cached_property
    def row_scores(self) -> DataFrame:
        """Every row with the ``max_score`` and ``mean_score`` of the windows that cover it."""
        series_df = self.sequences.prepared.filled.select(
            *SAMPLE_KEY, "pos", "series_rows", "is_anomaly"
        )
        scores_df = map_window_scores_to_rows(
            series_df,
            self.errors,
            TURBINE_KEY,
            self.sequences.shape,
            max_score=("max", "error"),
            mean_score=("mean", "error"),
        )
        return stage(scores_df.drop("series_rows"))

    @cached_property
    def rows(self) -> DataFrame:
        """``row_scores`` with ``threshold`` and ``flagged`` columns added."""
        return self.flag(self.row_scores, self.thresholds, "max_score")

    @cached_property
    def levels(self) -> DataFrame:
        """Union of window and row scores, with ``level``, ``truth``, ``score`` and ``is_training``."""
        windows_df = self.errors.selectExpr(
            *TURBINE_KEY,
            "'window' AS level",
            "label AS truth",
            "error AS score",
            "is_training",
        )
        rows_df = self.row_scores.selectExpr(
            *TURBINE_KEY, "'row'", "is_anomaly", "max_score", "false"
        )
        return windows_df.union(rows_df)

    def error_quantile(
        self, windows_df: DataFrame, quantile: float, keys: Sequence[str] = TURBINE_KEY
    ) -> DataFrame:
        """Compute a ``threshold`` per key as the given quantile of the errors in ``windows_df``."""
        max_windows = (
            self.sequences.prepared.longest_series // self.sequences.shape.stride + 1
        )
        return stage(
            exact_quantile(
                windows_df, keys, "error", quantile, "threshold", max_windows
            )
        )

    def flag(
        self,
        scored_df: DataFrame,
        thresholds_df: DataFrame,
        score_col: str,
        keys: Sequence[str] = TURBINE_KEY,
    ) -> DataFrame:
        flag_expr = exceeds_threshold(score_col, margin=self.settings.margin)
        return assign(join_lookup(scored_df, thresholds_df, keys), flagged=flag_expr)

    def ranked(self, score_col: str) -> str:
        """Return a SQL expression for ``score_col`` at the precision used for ranking."""
        decimals = self.settings.score_decimals
        return score_col if decimals is None else f"round({score_col}, {decimals})"


def build_baseline_detection(feed: DataFrame) -> Detection:
    """Build a ``Detection`` for the window-mean baseline, which needs no training."""
    return Detection(
        PreparedFeed(feed).standardized(),
        reconstruct_with_window_mean,
        BASELINE_SCORING,
    )
