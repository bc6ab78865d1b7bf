"""Build standardized windows from a labelled feed for autoencoder training and scoring."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame

from gearwatch.functions.gearbox import (
    DERIVED_FEATURES,
    MODEL_FEATURES,
    row_level_feature_exprs,
)
from gearwatch.functions.numeric import all_not_null
from gearwatch.operators.counters import compute_delta_limits, clean_counter_deltas
from gearwatch.operators.gaps import interpolate
from gearwatch.operators.relational import assign
from gearwatch.operators.scaling import fit_scaler, standardize
from gearwatch.operators.splits import compute_normal_prefix
from gearwatch.operators.windows import (
    Reconstructor,
    WindowShape,
    unpack_windows,
    build_window_blocks,
    with_reconstruction_errors,
)
from gearwatch.plans.feeds import build_labeled_series
from gearwatch.schema import CHANNELS, COUNTER, SAMPLE_KEY, TURBINE_KEY
from gearwatch.settings import SequenceSettings
from gearwatch.staging import stage

COUNTER_DELTA = f"{COUNTER}_delta"
FEATURE_COLUMNS = (*SAMPLE_KEY, "pos", *CHANNELS, "is_anomaly", *DERIVED_FEATURES)
_NORMAL_TRAINING_CONDITION = "pos < train_rows AND is_anomaly IS DISTINCT FROM 1"


@dataclass(frozen=True)
class PreparedFeed:
    """Preprocessing pipeline for a labelled feed. Intermediate results are cached on first use."""

    feed: DataFrame
    settings: SequenceSettings = SequenceSettings()

    @property
    def skips_faults(self) -> bool:
        """Whether the training history skips faults instead of ending at the first one."""
        return self.settings.history == "all_normal"

    @cached_property
    def filled(self) -> DataFrame:
        """The interpolated series, with raw oil pressure and counter deltas."""
        series = build_labeled_series(self.feed)
        return stage(
            interpolate(series, TURBINE_KEY, CHANNELS, ["oil_pressure", COUNTER])
        )

    @cached_property
    def longest_series(self) -> int:
        return self.filled.selectExpr("nvl(max(series_rows), 0)").first()[0]

    @cached_property
    def _engineered(self) -> DataFrame:
        """The engineered features, with each turbine's ``normal_rows`` and ``train_rows``."""
        quantiles = self.settings.reset_quantile, self.settings.clip_quantile
        limits = compute_delta_limits(
            self.filled, TURBINE_KEY, COUNTER_DELTA, *quantiles, self.longest_series
        )
        usable_history = (
            assign(self.filled, is_anomaly="0") if self.skips_faults else self.filled
        )
        prefixes = compute_normal_prefix(
            usable_history, TURBINE_KEY, self.settings.val_split
        )
        row_counts = prefixes.select(*TURBINE_KEY, "normal_rows", "train_rows").hint(
            "shuffle_hash"
        )
        turbine_stats = stage(limits.join(row_counts, list(TURBINE_KEY)))
        complete_rows = self.filled.where(all_not_null(CHANNELS))
        cleaned = clean_counter_deltas(
            complete_rows, turbine_stats, TURBINE_KEY, COUNTER_DELTA
        )
        return cleaned.selectExpr("*", *row_level_feature_exprs())

    @property
    def features(self) -> DataFrame:
        """The engineered features for turbines that have data in every channel."""
        return self._engineered.selectExpr(*FEATURE_COLUMNS)

    def standardized(self, scaler: DataFrame | None = None) -> Sequences:
        """Standardize features with a saved ``scaler``, or fit one on each turbine's training rows.

        Turbines without a training window are excluded.
        """
        rows = self._engineered.where(f"train_rows >= {self.settings.window_size}")
        if scaler is None:
            scaler = fit_scaler(
                rows, TURBINE_KEY, MODEL_FEATURES, _NORMAL_TRAINING_CONDITION
            )
            if self.skips_faults:
                scaler = scaler.join(
                    self._trainable(rows), list(TURBINE_KEY), "left_semi"
                )
            scaler = stage(scaler)
        return Sequences(
            self, scaler, standardize(rows, scaler, TURBINE_KEY, MODEL_FEATURES)
        )

    def standardized_as_new(self, scaler: DataFrame) -> Sequences:
        """Standardize all turbines that have a saved ``scaler``, regardless of training history."""
        points = standardize(self._engineered, scaler, TURBINE_KEY, MODEL_FEATURES)
        return Sequences(self, scaler, assign(points, train_rows="0L"))

    def _trainable(self, rows: DataFrame) -> DataFrame:
        shape = self.settings.shape
        blocks = build_window_blocks(
            rows.where("pos < train_rows"), TURBINE_KEY, shape, ["is_anomaly"]
        )
        normal_windows = unpack_windows(blocks, TURBINE_KEY, shape).where(
            "anomalous_rows = 0"
        )
        return normal_windows.select(*TURBINE_KEY).distinct()


@dataclass(frozen=True)
class Sequences:
    """Standardized rows, ready for windowing."""

    prepared: PreparedFeed
    scaler: DataFrame
    points: DataFrame

    @property
    def shape(self) -> WindowShape:
        return self.prepared.settings.shape

    def windows(
        self, model: Reconstructor | None = None, label_rule: str = "any"
    ) -> DataFrame:
        """Return all windows with their ``steps``, or their ``errors`` if ``model`` is given."""
        keys = [*TURBINE_KEY, "train_rows"]
        shape = self.shape
        blocks = build_window_blocks(
            self.points, keys, shape, ["ts", "is_anomaly", "vector"]
        )
        if model is not None:
            blocks = with_reconstruction_errors(blocks, shape, model)
        return assign(
            unpack_windows(blocks, keys, shape),
            label=shape.label(label_rule),
            is_training=f"window_no < {shape.count('train_rows')} AND anomalous_rows = 0",
        ).drop("train_rows", "anomalous_rows")

    def training_blocks(self, windows_per_block: int | None = None) -> DataFrame:
        """Return staged blocks of training and validation windows, identified by ``split``.

        When training on the normal prefix, windowing restarts at the first row of each split.
        """
        if self.prepared.skips_faults:
            return stage(self._normal_runs(windows_per_block))
        normal_prefix = assign(
            self.points.where("pos < normal_rows"),
            split="IF(pos < train_rows, 'train', 'val')",
            pos="IF(pos < train_rows, pos, pos - train_rows)",
        )
        keys, shape = [*TURBINE_KEY, "split"], self.shape
        return stage(
            build_window_blocks(
                normal_prefix, keys, shape, ["vector"], windows_per_block
            )
        )

    def _normal_runs(self, windows_per_block: int | None) -> DataFrame:
        """Split the full series' blocks at every fault and at the train/validation boundary."""
        shape = self.shape
        columns = ["is_anomaly", "vector"]
        keys = [*TURBINE_KEY, "train_rows"]
        start_expr = f"w * {shape.stride} + 1"
        blocks = build_window_blocks(
            self.points, keys, shape, columns, windows_per_block
        )
        indices_expr = "sequence(0, int(window_count) - 1)"
        splits_expr = f"""transform({indices_expr}, w -> CASE
            WHEN array_contains(slice(is_anomaly, {start_expr}, {shape.size}), 1) THEN NULL
            WHEN first_window + w < {shape.count("train_rows")} THEN 'train'
            WHEN (first_window + w) * {shape.stride} >= train_rows THEN 'val' END)"""

        def run_bounds(adjacent_index: str) -> str:
            return f"filter({indices_expr}, w -> splits[w] != nvl(get(splits, {adjacent_index}), ''))"

        bounds_expr = f"inline(arrays_zip({run_bounds('w - 1')}, {run_bounds('w + 1')})) AS (head, tail)"
        row_count_expr = f"(tail - head) * {shape.stride} + {shape.size}"
        return (
            assign(blocks, splits=splits_expr)
            .selectExpr("*", bounds_expr)
            .selectExpr(
                *TURBINE_KEY,
                "splits[head] AS split",
                "first_window + head AS first_window",
                "tail - head + 1L AS window_count",
                f"slice(vector, head * {shape.stride} + 1, {row_count_expr}) AS vector",
            )
        )
