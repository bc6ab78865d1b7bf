"""Maintenance alarms and detection delays for labelled faults."""

from __future__ import annotations

from pyspark.sql import DataFrame

from gearwatch.functions.clock import seconds_between
from gearwatch.functions.literals import array_literal
from gearwatch.functions.numeric import round_for_ranking
from gearwatch.operators.relational import aggregate
from gearwatch.operators.runs import number_runs, run_members, summarize_runs
from gearwatch.plans.detection import Detection, get_included_features
from gearwatch.schema import SAMPLE_KEY, TURBINE_KEY
from gearwatch.staging import stage


def find_alarm_intervals(detection: Detection) -> DataFrame:
    """Group consecutive flagged windows into alarms, with peak error and top contributing feature."""
    mean_errors = {
        name: round_for_ranking(f"avg(IF(in_run, get(errors, {index}), NULL))")
        for name, index in get_included_features(
            detection.settings.exclude_features
        ).items()
    }
    feature_ranks = array_literal(
        f"struct(-{mean} AS rank, '{name}' AS name)"
        for name, mean in mean_errors.items()
    )
    runs_df = summarize_runs(
        run_members(detection.windows, TURBINE_KEY, "window_no", "flagged = 1"),
        TURBINE_KEY,
        "min(mid_ts) AS start_ts",
        "max(mid_ts) AS end_ts",
        "max(IF(in_run, error, NULL)) AS peak_error",
        f"array_min({feature_ranks}).name AS top_feature",
        "any(in_run AND label = 1) AS is_confirmed",
    )
    return number_runs(runs_df, TURBINE_KEY, "alarm_no").selectExpr(
        *TURBINE_KEY,
        "alarm_no",
        "start_ts",
        "end_ts",
        "run_length AS window_count",
        "peak_error",
        "top_feature",
        "is_confirmed",
    )


def compute_alarm_delays(detection: Detection) -> DataFrame:
    """Return each fault interval's flagged window count and the delay until the first one ends."""
    fault_key = [*TURBINE_KEY, "run_id"]
    labels_df = detection.row_scores.select(*SAMPLE_KEY, "pos", "is_anomaly")
    fault_rows_df = stage(
        run_members(labels_df, TURBINE_KEY, "pos", "is_anomaly = 1").where("in_run")
    )
    faults_df = summarize_runs(
        fault_rows_df, TURBINE_KEY, "min(ts) AS start_ts", "max(ts) AS end_ts"
    )

    window_no_expr = (
        f"explode({detection.sequences.shape.covering('pos')}) AS window_no"
    )
    flagged_df = detection.windows.where("flagged = 1").select(
        *TURBINE_KEY, "window_no", "end_ts"
    )
    alarms_df = aggregate(
        fault_rows_df.selectExpr(*fault_key, window_no_expr)
        .distinct()
        .join(flagged_df, [*TURBINE_KEY, "window_no"]),
        fault_key,
        "count(*) AS flagged_windows",
        "min(end_ts) AS alarm_ts",
    )
    return number_runs(
        faults_df.join(alarms_df, fault_key, "left"), TURBINE_KEY, "fault_no"
    ).selectExpr(
        *TURBINE_KEY,
        "fault_no",
        "start_ts",
        "end_ts",
        "run_length AS row_count",
        "nvl(flagged_windows, 0) AS flagged_windows",
        "alarm_ts",
        f"{seconds_between('start_ts', 'alarm_ts')} AS delay_seconds",
    )
