"""Local Outlier Factor (LOF) scores, intermediate results and reports for the unlabelled feed."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from gearwatch.models.density import TRAIN_SPLIT_FILTER, DensityFit
from gearwatch.operators.neighbor_graph import refined_neighbors
from gearwatch.operators.outlier_factor import (
    drop_farthest_neighbor,
    drop_self_neighbor,
)
from gearwatch.operators.packs import unpack_rows
from gearwatch.operators.profiling import drift
from gearwatch.operators.relational import join_lookup
from gearwatch.operators.scaling import explode_scaler
from gearwatch.plans import density, density_update, explanations
from gearwatch.plans import density_reports as reports
from gearwatch.plans import density_variants as variants
from gearwatch.plans.density_registry import ModelRegistry
from gearwatch.queries import new_output
from gearwatch.schema import CHANNELS, TURBINE_KEY
from gearwatch.settings import DensitySettings
from gearwatch.sources.datasets import OutputFolder
from gearwatch.sources.tables import read_table, table_path
from gearwatch.staging import shuffle_cleanup, temporary_staging, cleanup_staged_tables

VIBRATION_SETTINGS = DensitySettings(
    include=(
        "vibration_x",
        "vibration_y",
        "vibration_z",
        "oil_pressure",
        "rotor_speed",
    ),
    exclude=("oil_pressure",),
    rolling_window=36,
    n_neighbors=25,
    contamination=0.02,
    metric="manhattan",
)
APPROXIMATE_SETTINGS = DensitySettings(probes=10)

_POINT_COLUMNS = (*TURBINE_KEY, "pos", "ts")
_NEIGHBOR_LIST_COLUMNS = ("neighbor_pos", "distances")


def _read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "readings")


def _get_source(data_dir: str) -> density.Source:
    return density.Source(table_path(data_dir, "readings"))


def _fit_default_models(spark: SparkSession, data_dir: str) -> DensityFit:
    return density.fit(_read_feed(spark, data_dir))


def _results(
    spark: SparkSession, data_dir: str, settings: DensitySettings
) -> DataFrame:
    return density.fit(_read_feed(spark, data_dir), settings).results.select(
        *density.RESULT_COLUMNS
    )


def train_default_models(spark: SparkSession, data_dir: str) -> OutputFolder:
    """Train and save the default models, and return their new output folder."""
    output = new_output(spark)
    with temporary_staging():
        density.save_models(
            _fit_default_models(spark, data_dir).for_saving(),
            output,
            _get_source(data_dir),
        )
    return output


@cleanup_staged_tables
def density_preprocess(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the features: seven channels and their 60-row rolling mean and stddev."""
    return density.preprocess(_read_feed(spark, data_dir), new_output(spark))


@cleanup_staged_tables
def density_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a model on each turbine's early history, then score and flag all its rows."""
    return density.train(
        _read_feed(spark, data_dir), new_output(spark), source=_get_source(data_dir)
    )


@cleanup_staged_tables
def density_evaluate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each turbine's top ten scores and anomaly rate using the saved models."""
    return density.evaluate(
        _read_feed(spark, data_dir), train_default_models(spark, data_dir)
    )


@cleanup_staged_tables
def density_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the report for the saved models and return each split's start and anomaly rate."""
    return density.report(
        _read_feed(spark, data_dir), train_default_models(spark, data_dir)
    )


@cleanup_staged_tables
def density_model_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the saved models' metadata from JSON."""
    saved_models = density.SavedModels.load(train_default_models(spark, data_dir))
    return saved_models.metadata.drop("train_until", *density.Source._fields)


@cleanup_staged_tables
def density_score_new_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the later, labelled feed as unseen data using the saved models."""
    labeled_feed = read_table(spark, data_dir, "labeled_readings")
    return density.score_labeled(labeled_feed, train_default_models(spark, data_dir))


@cleanup_staged_tables
def density_scaler(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and reload the training mean and standard deviation per turbine and feature."""
    saved_scaler = new_output(spark).store(
        "scalers.parquet", _fit_default_models(spark, data_dir).scaler
    )
    return explode_scaler(saved_scaler, TURBINE_KEY)


@cleanup_staged_tables
def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each feature's drift from the training period; drift inflates anomaly rates."""
    fitted = _fit_default_models(spark, data_dir)
    return drift(unpack_rows(fitted.points), TURBINE_KEY, fitted.features)


@cleanup_staged_tables
def train_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each training row's nearest neighbours in the training set, excluding itself."""
    neighbors = (
        _fit_default_models(spark, data_dir).only(TRAIN_SPLIT_FILTER).neighbors_once()
    )
    return drop_self_neighbor(neighbors).select(
        *_POINT_COLUMNS, *_NEIGHBOR_LIST_COLUMNS
    )


@cleanup_staged_tables
def query_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each row's nearest neighbours in the training set, including self-matches."""
    neighbors = _fit_default_models(spark, data_dir).neighbors_once()
    return drop_farthest_neighbor(neighbors).select(
        *_POINT_COLUMNS, "split", *_NEIGHBOR_LIST_COLUMNS
    )


@cleanup_staged_tables
def local_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each training row's fitted k-distance and local reachability density."""
    fitted = _fit_default_models(spark, data_dir).only(TRAIN_SPLIT_FILTER)
    k_expr = (
        f"int(least({fitted.settings.n_neighbors}, train_rows - 1)) AS neighbor_count"
    )
    scores = join_lookup(
        fitted.scores, fitted.scaler.selectExpr(*TURBINE_KEY, k_expr), TURBINE_KEY
    )
    return scores.select(*_POINT_COLUMNS, "neighbor_count", "k_distance", "density")


@cleanup_staged_tables
def density_leave_self_out(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score readings with self-matches excluded, which gives a less biased threshold."""
    return _results(spark, data_dir, DensitySettings(leave_self_out=True))


@cleanup_staged_tables
def density_custom_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score only the vibration channels, with a shorter rolling window and Manhattan distance."""
    return _results(spark, data_dir, VIBRATION_SETTINGS)


@cleanup_staged_tables
def density_parameter_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute thresholds and anomaly rates over a grid of neighbour count and contamination."""
    return variants.sweep_parameters(
        _read_feed(spark, data_dir), (10, 20, 25, 50), (0.005, 0.01, 0.02)
    )


@cleanup_staged_tables
def density_weekly_retrain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each week with a model trained on the preceding four weeks."""
    return variants.retrain_weekly(_read_feed(spark, data_dir), new_output(spark))


@cleanup_staged_tables
def density_site_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score readings with one model per site, fitted on its turbines' pooled training rows."""
    return variants.score_by_site(
        _read_feed(spark, data_dir), read_table(spark, data_dir, "turbines")
    )


@cleanup_staged_tables
def density_distance_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score readings with three distance metrics to show which anomalies they agree on."""
    feed = _read_feed(spark, data_dir)
    metrics = ("euclidean", "canberra", "correlation")
    return variants.compare_distances(
        feed, new_output(spark), metrics, source=_get_source(data_dir)
    )


@cleanup_staged_tables
def density_model_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the saved models with the backfill and return each reading's old and new flag."""
    feed = _read_feed(spark, data_dir)
    output = new_output(spark)
    backfill = read_table(spark, data_dir, "backfill_readings")
    with shuffle_cleanup(spark):
        with temporary_staging():
            density.train(feed, output, source=_get_source(data_dir))
        return density_update.update_and_score(feed, backfill, output)


@cleanup_staged_tables
def density_model_promotion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register default and challenger models, and promote the best on the labelled feed."""
    registry = ModelRegistry(new_output(spark))
    fitted = _fit_default_models(spark, data_dir)
    labeled_feed = read_table(spark, data_dir, "labeled_readings")
    challenger_settings = replace(fitted.settings, n_neighbors=25, contamination=0.02)
    for candidate in (fitted, replace(fitted, settings=challenger_settings)):
        registry.promote(
            registry.register(candidate, labeled_feed, _get_source(data_dir)),
            labeled_feed,
        )
    return registry.records()


@cleanup_staged_tables
def density_flag_explanations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three features in which each flagged reading differs most from its neighbours."""
    output = new_output(spark)
    with temporary_staging():
        explanations.save_run(
            _fit_default_models(spark, data_dir), output, _get_source(data_dir)
        )
    return explanations.explain_flags(output)


@cleanup_staged_tables
def approx_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find approximate nearest neighbours by probing ten clusters per row; write sampled recall."""
    fitted = density.fit(_read_feed(spark, data_dir), APPROXIMATE_SETTINGS)
    new_output(spark).write("recall.csv", variants.sampled_recall(fitted))
    return drop_farthest_neighbor(fitted.neighbors).select(
        *_POINT_COLUMNS, *_NEIGHBOR_LIST_COLUMNS
    )


@cleanup_staged_tables
def graph_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find approximate nearest neighbours by refining the k-NN graph to a target recall."""
    fitted = _fit_default_models(spark, data_dir)
    points = fitted.points.select(*TURBINE_KEY, "pos", "vector")
    k = fitted.settings.n_neighbors
    with shuffle_cleanup(spark):
        search_inputs = unpack_rows(points), unpack_rows(
            points.where(TRAIN_SPLIT_FILTER)
        )
        neighbors = refined_neighbors(*search_inputs, TURBINE_KEY, k + 1)
    return unpack_rows(fitted.series.select(*_POINT_COLUMNS)).join(
        drop_farthest_neighbor(neighbors), [*TURBINE_KEY, "pos"]
    )


@cleanup_staged_tables
def approx_density_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score readings using approximate neighbours, for series too long for exact search."""
    return _results(spark, data_dir, APPROXIMATE_SETTINGS)


@cleanup_staged_tables
def fleet_anomaly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each turbine's anomaly rate with its site's, including unscored turbines."""
    feed = _read_feed(spark, data_dir)
    turbines = read_table(spark, data_dir, "turbines")
    return reports.fleet_summary(density.fit(feed).results, feed, turbines)


@cleanup_staged_tables
def fleet_top_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most anomalous readings across the fleet."""
    return reports.fleet_top_anomalies(_fit_default_models(spark, data_dir).results)


@cleanup_staged_tables
def score_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each turbine's score histogram (50 equal-width bins) and threshold."""
    return reports.score_histogram(_fit_default_models(spark, data_dir).results)


@cleanup_staged_tables
def daily_score_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate scores and anomalies by turbine and day."""
    return reports.daily_timeline(_fit_default_models(spark, data_dir).results)


@cleanup_staged_tables
def rolling_anomaly_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each turbine's rolling anomaly rate over a trailing 144-row window."""
    return reports.rate_timeline(_fit_default_models(spark, data_dir).results)


@cleanup_staged_tables
def top_channel_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return time series of each turbine's four most variable channels, with flags and splits."""
    results = density.fit(_read_feed(spark, data_dir), keep=CHANNELS).results
    return reports.channel_series(results, CHANNELS)
