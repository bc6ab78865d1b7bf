"""Streaming reconstruction-based detection: window scores, daily alarm rates and alarms."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import asdict

from pyspark.sql import DataFrame

from gearwatch.functions.gearbox import MODEL_FEATURES, row_level_feature_exprs
from gearwatch.functions.numeric import exceeds_threshold
from gearwatch.models.linear import reconstruct_with_window_mean
from gearwatch.operators.relational import aggregate, assign, join_lookup
from gearwatch.operators.rolling import with_previous
from gearwatch.operators.runs import run_members, summarize_runs
from gearwatch.operators.scaling import standardize
from gearwatch.operators.windows import (
    unpack_windows,
    build_window_blocks,
    with_reconstruction_errors,
)
from gearwatch.plans.detection import BASELINE_SCORING, Detection, mean_error_sql
from gearwatch.plans.sequences import COUNTER_DELTA, Sequences
from gearwatch.schema import GAUGES, TURBINE_KEY
from gearwatch.settings import ScoringSettings, SequenceSettings
from gearwatch.sources.daily_table import DailyTable
from gearwatch.sources.datasets import OutputFolder
from gearwatch.sources.model_store import ModelStore
from gearwatch.staging import run_concurrently, stage
from gearwatch.streaming.job import AppendTable, Carry, LiveJob
from gearwatch.streaming.series import GrowingSeries

# Maps a micro-batch and its ID to the scored windows it completes. See ``WindowScores``.
NewWindows = Callable[[DataFrame, int], DataFrame]


def save_baseline(
    sequences: Sequences,
    output: OutputFolder,
    scoring: ScoringSettings = BASELINE_SCORING,
) -> None:
    """Save the scalers and window-mean thresholds used by ``WindowScores``."""
    if COUNTER_DELTA not in scoring.exclude_features:
        raise ValueError(
            f"{COUNTER_DELTA} needs the whole series; exclude it from live scores"
        )
    thresholds = Detection(sequences, reconstruct_with_window_mean, scoring).thresholds
    manifest = {"data": asdict(sequences.prepared.settings), "scoring": asdict(scoring)}
    with ModelStore(output / "baseline").publish(manifest) as folder:
        folder.write_all(
            {"scalers.parquet": sequences.scaler, "thresholds.parquet": thresholds}
        )


class WindowScores(LiveJob):
    """Scores each window against the baseline saved in ``trained`` once its last row arrives."""

    def __init__(self, output: OutputFolder, trained: OutputFolder):
        super().__init__(output)
        _, folder, manifest = ModelStore(trained / "baseline").require()
        self.shape = SequenceSettings(**manifest["data"]).shape
        self.scoring = ScoringSettings(**manifest["scoring"])
        self.scaler = folder.read("scalers.parquet")
        self.thresholds = folder.read("thresholds.parquet")
        self.series = GrowingSeries(output, GAUGES, lookback=self.shape.size, fill=True)
        self.windows = AppendTable(
            output / "windows",
            "turbine_id bigint, window_no bigint, mid_ts timestamp_ntz, end_ts timestamp_ntz, "
            "error double, threshold double, flagged int",
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        self.new_windows(batch, batch_id)

    def new_windows(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Score, store and return the windows completed by this micro-batch."""
        return self.series.extend(
            batch, batch_id, lambda df: self.windows.append(self._score(df), batch_id)
        )

    def _score(self, df: DataFrame) -> DataFrame:
        features = with_previous(
            df, TURBINE_KEY, "oil_pressure", "earlier_pressure"
        ).selectExpr(
            "*",
            *row_level_feature_exprs(),
            "nvl(oil_pressure - earlier_pressure, 0D) AS oil_pressure_delta",
            f"0D AS {COUNTER_DELTA}",
        )
        scaled = standardize(features, self.scaler, TURBINE_KEY, MODEL_FEATURES)
        blocks = build_window_blocks(
            scaled, TURBINE_KEY, self.shape, ["ts", "is_new", "vector"]
        )
        scored = with_reconstruction_errors(
            blocks, self.shape, reconstruct_with_window_mean
        )
        windows = unpack_windows(
            scored, TURBINE_KEY, self.shape, at_end=["is_new"]
        ).where("is_new")
        errors = assign(windows, error=mean_error_sql(self.scoring.exclude_features))
        return join_lookup(errors, self.thresholds, TURBINE_KEY).selectExpr(
            *TURBINE_KEY,
            "window_no",
            "mid_ts",
            "end_ts",
            "error",
            "threshold",
            f"{exceeds_threshold('error', margin=self.scoring.margin)} AS flagged",
        )

    def result(self) -> DataFrame:
        return self.windows.read()


class DailyAlarmRate(LiveJob):
    """Maintains the fraction of flagged windows per site and day."""

    def __init__(
        self, output: OutputFolder, new_windows: NewWindows, register: DataFrame
    ):
        super().__init__(output)
        self.new_windows = new_windows
        self.sites = register.select(*TURBINE_KEY, "site_id").where(
            "site_id IS NOT NULL"
        )
        common_fields = "alarm_date date, window_count bigint, flagged_windows bigint"
        # Store partial aggregates per batch so a replay replaces its rows without double counting.
        self.shares = DailyTable(
            output / "batch_shares",
            f"turbine_id bigint, {common_fields}, peak_error double, batch_id bigint, site_id bigint",
            TURBINE_KEY,
            "alarm_date",
        )
        self.days = DailyTable(
            output / "daily_alarm_rate",
            f"site_id bigint, {common_fields}, alarm_rate double, alarmed_turbines bigint, "
            "peak_error double",
            ["site_id"],
            "alarm_date",
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        batch_aggregates = aggregate(
            assign(self.new_windows(batch, batch_id), alarm_date="date(end_ts)"),
            [*TURBINE_KEY, "alarm_date"],
            "count(*) AS window_count",
            "sum(flagged) AS flagged_windows",
            "max(error) AS peak_error",
            f"{batch_id}L AS batch_id",
        )
        merged_aggregates = self.shares.merge(
            stage(join_lookup(batch_aggregates, self.sites, TURBINE_KEY)),
            lambda existing, new: existing.where(f"batch_id != {batch_id}").unionByName(
                new
            ),
        )
        self.days.replace(
            aggregate(
                merged_aggregates,
                ["site_id", "alarm_date"],
                "sum(window_count) AS window_count",
                "sum(flagged_windows) AS flagged_windows",
                "sum(flagged_windows) / sum(window_count) AS alarm_rate",
                "count(DISTINCT IF(flagged_windows > 0, turbine_id, NULL)) AS alarmed_turbines",
                "max(peak_error) AS peak_error",
            )
        )

    def result(self) -> DataFrame:
        return self.days.read()


class LiveAlarms(LiveJob):
    """Opens an alarm at a flagged window, extends it, and closes it at the next unflagged one."""

    def __init__(self, output: OutputFolder, new_windows: NewWindows):
        super().__init__(output)
        self.new_windows = new_windows
        schema = (
            "turbine_id bigint, first_window bigint, start_ts timestamp_ntz, end_ts timestamp_ntz, "
            "window_count bigint, peak_error double, is_open boolean"
        )
        self.alarms = DailyTable(
            output / "alarms", schema, [*TURBINE_KEY, "first_window"], "start_ts"
        )
        self.still_open = Carry(output / "open_alarms", schema)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        windows = self.new_windows(batch, batch_id).selectExpr(
            *TURBINE_KEY,
            "window_no",
            "flagged",
            "window_no AS first_window",
            "mid_ts AS start_ts",
            "mid_ts AS end_ts",
            "1L AS window_count",
            "error AS peak_error",
        )
        # Represent each open alarm as a single flagged row at its last window number.
        open_alarms = assign(
            self.still_open.receive(batch_id).drop("is_open"),
            window_no="first_window + window_count - 1",
            flagged="1",
        )
        runs = summarize_runs(
            run_members(
                windows.unionByName(open_alarms),
                TURBINE_KEY,
                "window_no",
                "flagged = 1",
            ),
            TURBINE_KEY,
            "min(first_window) AS first_window",
            "min(start_ts) AS start_ts",
            "max(end_ts) AS end_ts",
            "sum(IF(in_run, window_count, 0)) AS window_count",
            "max(IF(in_run, peak_error, NULL)) AS peak_error",
        )
        updates = stage(runs.drop("run_id", "run_length"))
        keys = list(self.alarms.keys)
        run_concurrently(
            self.output.spark,
            lambda: self.still_open.hand_on(updates.where("is_open"), batch_id),
            lambda: self.alarms.merge(
                updates,
                lambda existing, new: existing.join(new, keys, "left_anti").unionByName(
                    new
                ),
            ),
        )

    def result(self) -> DataFrame:
        return self.alarms.read()
