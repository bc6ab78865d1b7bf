"""Scores, thresholds, alarms and detection metrics for the window-mean baseline."""

from pyspark.sql import DataFrame, SparkSession

from gearwatch.functions.gearbox import MODEL_FEATURES
from gearwatch.functions.literals import string_array_literal
from gearwatch.operators.curves import compact_curve, exact_curve
from gearwatch.operators.metrics import COUNTS
from gearwatch.operators.quantiles import approx_tail_quantiles
from gearwatch.plans import alarms, ensemble, quality
from gearwatch.plans.detection import Detection, build_baseline_detection
from gearwatch.plans.error_summaries import ErrorSketchStore
from gearwatch.queries import new_output
from gearwatch.queries.sequences import read_labeled_feed
from gearwatch.schema import SAMPLE_KEY, TURBINE_KEY
from gearwatch.sources.tables import read_table
from gearwatch.staging import cleanup_staged_tables


def _build_baseline(spark: SparkSession, data_dir: str) -> Detection:
    return build_baseline_detection(read_labeled_feed(spark, data_dir))


def _compute_row_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    detection = _build_baseline(spark, data_dir)
    return exact_curve(
        detection.row_scores, detection.ranked("max_score"), "is_anomaly"
    )


@cleanup_staged_tables
def window_feature_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reconstruction error per window and feature."""
    unpivot_expr = f"inline(arrays_zip({string_array_literal(MODEL_FEATURES)}, errors)) AS (feature, error)"
    return _build_baseline(spark, data_dir).errors.selectExpr(
        *TURBINE_KEY, "window_no", unpivot_expr
    )


@cleanup_staged_tables
def window_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score and flag each window using a threshold fitted on its turbine's training windows."""
    return _build_baseline(spark, data_dir).windows.drop(
        "start_ts", "errors", "zero_error"
    )


@cleanup_staged_tables
def row_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each reading by the maximum and mean error of the windows that contain it."""
    return _build_baseline(spark, data_dir).rows.select(
        *SAMPLE_KEY,
        "pos",
        "is_anomaly",
        "max_score",
        "mean_score",
        "threshold",
        "flagged",
    )


@cleanup_staged_tables
def error_diagnostics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each turbine's threshold, error ranges and false alarm rate."""
    return quality.diagnostics(_build_baseline(spark, data_dir))


@cleanup_staged_tables
def feature_error_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank features by their contribution to each turbine's scores."""
    return quality.feature_ranking(_build_baseline(spark, data_dir))


@cleanup_staged_tables
def feature_flag_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reading's features with true and predicted labels, for investigating alarms."""
    return quality.feature_series(_build_baseline(spark, data_dir))


@cleanup_staged_tables
def feature_exclusion_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how excluding a feature from the error changes the threshold and detections."""
    return quality.sweep_exclusions(_build_baseline(spark, data_dir))


@cleanup_staged_tables
def alarm_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge consecutive flagged windows into alarms, with their peak error and top feature."""
    return alarms.find_alarm_intervals(_build_baseline(spark, data_dir))


@cleanup_staged_tables
def fault_alarm_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the detection status and delay for each labelled fault."""
    return alarms.compute_alarm_delays(_build_baseline(spark, data_dir))


@cleanup_staged_tables
def detection_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute confusion counts, rates and exact ROC AUC per turbine, at window and row level."""
    return quality.turbine_metrics(_build_baseline(spark, data_dir)).drop(
        "positives", "negatives"
    )


@cleanup_staged_tables
def fleet_metrics_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pooled fleet metrics to JSON and read them back."""
    metrics = quality.fleet_metrics(_build_baseline(spark, data_dir))
    return new_output(spark).store("metrics.json", metrics)


@cleanup_staged_tables
def roc_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC curve and its AUC over all rows."""
    return _compute_row_curve(spark, data_dir).select(
        "point_no", "cutoff", "tp", "fp", "tpr", "fpr", "auc"
    )


@cleanup_staged_tables
def precision_recall_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact precision-recall curve, its AUC and the chance baseline over all rows."""
    curve = _compute_row_curve(spark, data_dir)
    return curve.select(
        "point_no", "cutoff", "precision", "recall", "pr_auc", "baseline"
    )


@cleanup_staged_tables
def approx_roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a downsampled ROC curve over all rows for plotting."""
    detection = _build_baseline(spark, data_dir)
    curve = compact_curve(
        detection.row_scores, detection.ranked("max_score"), "is_anomaly"
    )
    return curve.where("auc IS NOT NULL").select(
        "point_no", "cutoff", "tpr", "fpr", "positives", "negatives", "auc"
    )


@cleanup_staged_tables
def rethreshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the scores once and evaluate detections at four threshold quantiles."""
    saved_scores = new_output(spark).store(
        "scores.parquet", _build_baseline(spark, data_dir).levels
    )
    detections = quality.rethreshold(
        saved_scores, quantiles=(0.99, 0.999, 0.9999, 0.99999)
    )
    return detections.drop("accuracy", "specificity")


@cleanup_staged_tables
def adaptive_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and evaluate a per-turbine threshold that flags 1% of normal windows."""
    metrics = quality.adapt_threshold(_build_baseline(spark, data_dir))
    return metrics.select(
        *TURBINE_KEY, "normal_windows", "threshold", *COUNTS, "fpr", "recall"
    )


@cleanup_staged_tables
def threshold_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calibrate a fleet-wide cutoff on held-out windows and evaluate it on later windows."""
    metrics = quality.calibrate_threshold(_build_baseline(spark, data_dir))
    return metrics.select("split", "cutoff", *COUNTS, "precision", "recall", "f1")


@cleanup_staged_tables
def approx_error_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate upper quantiles of normal-window errors, with rank error under 10% of each tail."""
    quantiles = (0.9, 0.99, 0.999, 0.9999)
    normal_errors = _build_baseline(spark, data_dir).errors.where("label = 0")
    estimates = approx_tail_quantiles(
        normal_errors, "error", quantiles, "threshold", tail_error=0.05
    )
    return estimates.selectExpr("quantile", "value_count AS window_count", "threshold")


@cleanup_staged_tables
def period_error_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute week, month and year thresholds from saved daily sketches of normal-window errors."""
    sketch_store = ErrorSketchStore(new_output(spark))
    sketch_store.record(_build_baseline(spark, data_dir).windows.where("label = 0"))
    return sketch_store.by_calendar(("week", "month", "year"), (0.99, 0.999))


@cleanup_staged_tables
def ensemble_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the density and reconstruction detections per labelled reading, and their union."""
    return ensemble.combine_detector_scores(read_labeled_feed(spark, data_dir))


@cleanup_staged_tables
def track_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare both detectors and their ensembles on the same readings, by gearbox model."""
    combined_scores = ensemble.combine_detector_scores(
        read_labeled_feed(spark, data_dir)
    )
    comparison = ensemble.compare_detectors(
        combined_scores, read_table(spark, data_dir, "turbines")
    )
    return comparison.drop("accuracy", "specificity")


@cleanup_staged_tables
def learned_ensemble(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a model on both detectors' scores to predict fault probability per labelled reading."""
    combined_scores = ensemble.combine_detector_scores(
        read_labeled_feed(spark, data_dir)
    )
    return ensemble.fit_and_predict_probabilities(combined_scores, new_output(spark))
