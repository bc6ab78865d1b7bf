"""Preprocessing queries for the labelled feed: interpolation, features, windows and labels."""

from pyspark.sql import DataFrame, SparkSession

from gearwatch.operators.counters import count_delta_corrections, compute_delta_limits
from gearwatch.operators.gaps import interpolate
from gearwatch.plans import labels, reconstruction
from gearwatch.plans.feeds import build_labeled_series, find_missing_turbines
from gearwatch.plans.sequences import COUNTER_DELTA, PreparedFeed
from gearwatch.queries import new_output
from gearwatch.schema import CHANNELS, COUNTER, SAMPLE_KEY, TURBINE_KEY
from gearwatch.sources.tables import read_table
from gearwatch.staging import stage, cleanup_staged_tables


def read_labeled_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "labeled_readings")


@cleanup_staged_tables
def gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest record of each sample, with missing values interpolated by position."""
    interpolated = interpolate(
        build_labeled_series(read_labeled_feed(spark, data_dir)), TURBINE_KEY, CHANNELS
    )
    return interpolated.select(
        *SAMPLE_KEY, "pos", *CHANNELS, "is_anomaly", "filled_count"
    )


@cleanup_staged_tables
def reconstruction_preprocess(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the interpolated channels and the nine features derived from them."""
    return reconstruction.preprocess(
        read_labeled_feed(spark, data_dir), new_output(spark)
    )


@cleanup_staged_tables
def counter_delta_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each turbine's counter reset and clipping limits, and count the corrected deltas."""
    series = build_labeled_series(read_labeled_feed(spark, data_dir), [COUNTER])
    interpolated = interpolate(series, TURBINE_KEY, [COUNTER], deltas=[COUNTER])
    deltas = stage(
        interpolated.where(f"{COUNTER} IS NOT NULL").select(*TURBINE_KEY, COUNTER_DELTA)
    )
    limits = compute_delta_limits(
        deltas, TURBINE_KEY, COUNTER_DELTA, reset_quantile=0.01, clip_quantile=0.99
    )
    return count_delta_corrections(
        deltas, stage(limits), TURBINE_KEY, COUNTER_DELTA
    ).select(
        *TURBINE_KEY,
        "negative_deltas",
        "reset_limit",
        "reset_count",
        "clip_limit",
        "clipped_count",
    )


@cleanup_staged_tables
def normal_prefix_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each turbine's history before its first fault and whether it is enough to train on."""
    return labels.describe_prefixes(read_labeled_feed(spark, data_dir))


@cleanup_staged_tables
def normal_zscores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each reading's z-scores relative to its turbine's normal rows."""
    return labels.normal_zscores(read_labeled_feed(spark, data_dir), new_output(spark))


@cleanup_staged_tables
def sequence_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the standardized 50-row input windows used by all reconstruction models."""
    feed = read_labeled_feed(spark, data_dir)
    sequences = PreparedFeed(feed).standardized()
    skipped_turbines = find_missing_turbines(
        feed, sequences.scaler, "too few usable normal rows"
    )
    new_output(spark).write("skipped_turbines.csv", skipped_turbines)
    return sequences.windows().selectExpr(
        *TURBINE_KEY,
        "window_no",
        "start_ts",
        "mid_ts",
        "end_ts",
        "label",
        "is_training",
        "CAST(steps AS ARRAY<ARRAY<FLOAT>>) AS z_values",
    )


@cleanup_staged_tables
def window_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each window's timestamp and its labels under the ``any`` and ``majority`` rules."""
    feed = read_labeled_feed(spark, data_dir)
    windows = labels.label_windows(feed, label_any="any", label_majority="majority")
    return windows.drop("start_ts", "end_ts")


@cleanup_staged_tables
def normal_training_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all fault-free windows, numbered as training samples."""
    return labels.normal_windows(read_labeled_feed(spark, data_dir), new_output(spark))


@cleanup_staged_tables
def fault_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge consecutive faulty windows into time intervals for shading the error timeline."""
    windows = labels.label_windows(read_labeled_feed(spark, data_dir), label="any")
    return labels.fault_intervals(stage(windows))
