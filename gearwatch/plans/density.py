"""Density-based pipeline: rolling features, a Local Outlier Factor model per turbine, and reports."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gearwatch.functions.clock import to_micros
from gearwatch.models.density import TRAIN_SPLIT_FILTER, DensityFit, DensityModel
from gearwatch.operators.cleaning import select_channels
from gearwatch.operators.metrics import summarize_anomalies
from gearwatch.operators.ordering import drop_leading_rows
from gearwatch.operators.outlier_factor import FITTED_COLUMNS
from gearwatch.operators.packs import (
    CONTENT,
    FIRST_TS,
    Packs,
    Rows,
    get_backing_df,
    transform_backing_df,
    unpack_rows,
)
from gearwatch.operators.profiling import missing_by_channel, overview
from gearwatch.operators.relational import (
    aggregate,
    assign,
    join_lookup,
    estimate_task_count,
)
from gearwatch.operators.rolling import (
    rolling_stats_in_packs,
    get_rolling_column_names,
    rolling_stats,
)
from gearwatch.operators.scaling import standardize_in_packs
from gearwatch.operators.splits import with_split
from gearwatch.plans import density_reports as reports
from gearwatch.plans.feeds import (
    build_complete_series,
    read_csv_feed,
    get_earliest_records,
    build_packed_series,
    find_missing_turbines,
)
from gearwatch.schema import SAMPLE_KEY, TURBINE_KEY
from gearwatch.settings import DensitySettings
from gearwatch.sources.datasets import GZIP_OPTIONS, OutputFolder
from gearwatch.sources.model_store import ModelStore
from gearwatch.staging import run_concurrently, stage

log = logging.getLogger(__name__)

RESULT_COLUMNS = (
    *SAMPLE_KEY,
    "pos",
    "split",
    "anomaly_score",
    "threshold",
    "is_anomaly",
)
METADATA_SCHEMA = (
    "turbine_id bigint, base_features array<string>, feature_columns array<string>, "
    "rolling_window int, contamination double, neighbor_count int, scored_rows bigint, "
    "train_end bigint, val_end bigint, threshold double, train_until timestamp_ntz, "
    "input_path string, timestamp_col string"
)
_NON_CHANNEL_COLUMNS = (*SAMPLE_KEY, "reading_id", "is_anomaly")


class Source(NamedTuple):
    """Input feed provenance, recorded in the model metadata."""

    input_path: str = ""
    timestamp_col: str = "ts"


def select_feed_channels(feed: DataFrame, settings: DensitySettings) -> tuple[str, ...]:
    return select_channels(
        feed, settings.include, (*_NON_CHANNEL_COLUMNS, *settings.exclude)
    )


def get_feature_names(channels: Sequence[str]) -> list[str]:
    return [*channels, *get_rolling_column_names(channels)]


def with_rolling_features(series: Rows, channels: Sequence[str], window: int) -> Rows:
    """Add rolling statistics, drop the leading rows without a full window, and reindex ``pos``."""
    return drop_leading_rows(
        rolling_stats(series, TURBINE_KEY, channels, window), window - 1
    )


def build_feature_matrix(
    samples: DataFrame, channels: Sequence[str], settings: DensitySettings
) -> DataFrame:
    """Build the features and ``split`` for each complete sample with a full rolling window."""
    return _build_features(
        build_complete_series(samples.drop("reading_id"), channels), channels, settings
    )


def _build_features(
    series: Rows, channels: Sequence[str], settings: DensitySettings
) -> Rows:
    feature_rows = with_rolling_features(series, channels, settings.rolling_window)
    adjusted_rows = transform_backing_df(
        feature_rows, assign, series_rows=f"series_rows - {settings.rolling_window - 1}"
    )
    return with_split(adjusted_rows, settings.fractions)


def fit(
    feed: DataFrame,
    settings: DensitySettings = DensitySettings(),
    keep: Sequence[str] = (),
) -> DensityFit:
    """Fit one model per turbine, passing the feature columns in ``keep`` through to the results."""
    channels = select_feed_channels(feed, settings)
    feature_rows = _build_features(
        build_packed_series(feed, channels), channels, settings
    )
    resolved_settings = replace(settings, include=channels, exclude=())
    return DensityFit(
        feature_rows,
        TURBINE_KEY,
        get_feature_names(channels),
        resolved_settings,
        ["ts", *keep],
    )


def apply_revisions(
    points: DataFrame, updates: DataFrame, keep_tombstones: bool = False
) -> DataFrame:
    """Upsert ``updates`` into the fitted points.

    An update with a null ``density`` marks a deletion and is dropped unless ``keep_tombstones`` is
    set. ``pos`` becomes the timestamp in microseconds, so old and new points sort consistently.
    """
    unchanged_df = points.join(
        updates.select(*SAMPLE_KEY), list(SAMPLE_KEY), "left_anti"
    )
    merged_df = unchanged_df.unionByName(
        updates if keep_tombstones else updates.where("density IS NOT NULL")
    )
    return assign(merged_df, pos=to_micros("ts"))


def _load_fitted_points(
    stored_df: DataFrame, channels: Sequence[str], window: int
) -> Rows:
    """Load fitted points from a saved table of either packs or rows with precomputed vectors."""
    if CONTENT not in stored_df.columns:
        return stored_df
    types = {"pos": "bigint", "ts": dict(stored_df.dtypes)[FIRST_TS]} | dict.fromkeys(
        FITTED_COLUMNS, "double"
    )
    samples = Packs(
        stored_df, types, estimate_task_count(stored_df), lookback=window - 1
    )
    feature_rows = rolling_stats_in_packs(samples, channels, window, window)
    points = standardize_in_packs(feature_rows, get_feature_names(channels))
    return points.select(*TURBINE_KEY, "pos", "ts", "vector", *FITTED_COLUMNS)


@dataclass(frozen=True)
class SavedModels:
    """Per-turbine models saved by a training run, with one ``metadata`` row per model."""

    channels: Sequence[str]
    model: DensityModel
    metadata: DataFrame

    @classmethod
    def load(cls, output: OutputFolder) -> SavedModels:
        """Load the latest models from ``output`` and apply any subsequent updates."""
        store = ModelStore(output / "model")
        (_, folder, manifest), update = store.require(), store.amendment()
        settings = DensitySettings(**manifest["settings"])
        features = manifest["feature_columns"]
        scaler, stored_df = (
            folder.read(f"{name}.parquet") for name in ("scalers", "points")
        )
        points = _load_fitted_points(
            stored_df, manifest["base_features"], settings.rolling_window
        )
        if update:
            points = apply_revisions(
                unpack_rows(points), update.folder.read("points.parquet")
            )
        metadata_df = (update.folder if update else folder).read(
            "metadata.json", METADATA_SCHEMA
        )
        model = DensityModel(
            TURBINE_KEY, features, settings, scaler, points, metadata_df
        )
        return cls(manifest["base_features"], model, metadata_df)

    def features(self, feed: DataFrame, keep: Sequence[str] = ()) -> Packs:
        """Build features for ``feed`` as in training, passing through the columns in ``keep``."""
        series = build_packed_series(feed, self.channels, keep)
        return _build_features(series, self.channels, self.model.settings)


def save_models(
    fitted: DensityFit,
    output: OutputFolder,
    source: Source = Source(),
    keep_others: bool = False,
) -> None:
    """Save the models, replacing all previous ones, or upserting by turbine with ``keep_others``."""
    settings, model = fitted.settings, fitted.model
    channels = list(settings.include)
    manifest = {
        "base_features": channels,
        "feature_columns": list(fitted.features),
        "settings": asdict(settings) | {"include": channels, "exclude": []},
    }
    row_counts_df = model.scaler.selectExpr(*TURBINE_KEY, "model_rows AS scored_rows")
    train_end = settings.fractions.train_end("scored_rows")
    cutoffs_df = aggregate(
        fitted.scores.where(TRAIN_SPLIT_FILTER), TURBINE_KEY, "max(ts) AS train_until"
    )
    stats_df = row_counts_df.join(cutoffs_df, list(TURBINE_KEY)).join(
        model.thresholds, list(TURBINE_KEY)
    )
    metadata_df = stats_df.select(
        *TURBINE_KEY,
        F.lit(channels).alias("base_features"),
        F.lit(manifest["feature_columns"]).alias("feature_columns"),
        F.lit(settings.rolling_window).alias("rolling_window"),
        F.lit(settings.contamination).alias("contamination"),
        F.expr(
            f"int(least({settings.n_neighbors}, {train_end} - 1)) AS neighbor_count"
        ),
        "scored_rows",
        F.expr(f"{train_end} AS train_end"),
        F.expr(f"{settings.fractions.val_end('scored_rows')} AS val_end"),
        "threshold",
        "train_until",
        *(F.lit(value).alias(name) for name, value in source._asdict().items()),
    )
    tables = {
        "scalers.parquet": model.scaler,
        "points.parquet": get_backing_df(model.fitted),
        "metadata.json": metadata_df,
    }
    store = ModelStore(output / "model")
    if keep_others and (previous_version := store.latest()):
        if any(
            previous_version.manifest[name] != value for name, value in manifest.items()
        ):
            raise ValueError(
                "to retrain only some turbines, use the settings of the saved models"
            )
        retrained_df = model.thresholds.select(*TURBINE_KEY)
        old_model = SavedModels.load(output).model
        if not isinstance(old_model.fitted, Packs):
            tables["points.parquet"] = model.points
        for name, old_df in zip(
            tables,
            (old_model.scaler, get_backing_df(old_model.fitted), old_model.thresholds),
        ):
            tables[name] = tables[name].unionByName(
                join_lookup(old_df, retrained_df, TURBINE_KEY, "left_anti")
            )
    with store.publish(manifest) as folder:
        folder.write_all(tables)


def preprocess(
    feed: DataFrame, output: OutputFolder, settings: DensitySettings = DensitySettings()
) -> DataFrame:
    """Profile the raw feed, and write and return its feature matrix."""
    channels = select_feed_channels(feed, settings)
    samples_df = stage(
        get_earliest_records(feed, channels, measures=["count(*) AS deliveries"])
    )

    def write_profile() -> None:
        raw_rows_expr = "sum(deliveries) AS raw_rows"
        output.write(
            "overview.csv", overview(samples_df, TURBINE_KEY, channels, raw_rows_expr)
        )
        output.write(
            "missing_rates.csv", missing_by_channel(samples_df, TURBINE_KEY, channels)
        )

    def write_features() -> DataFrame:
        matrix_df = build_feature_matrix(
            samples_df.drop("deliveries"), channels, settings
        )
        features_df = matrix_df.select(*SAMPLE_KEY, "pos", *get_feature_names(channels))
        return output.store("features.csv", features_df, **GZIP_OPTIONS)

    return run_concurrently(output.spark, write_features, write_profile)[0]


def train(
    feed: DataFrame,
    output: OutputFolder,
    settings: DensitySettings = DensitySettings(),
    source: Source = Source(),
    keep_others: bool = False,
) -> DataFrame:
    """Fit the models, score the feed and flag anomalies; write the results, summary and models.

    With ``keep_others``, the saved models of turbines not trained in this run are retained.
    """
    fitted = fit(feed, settings)
    results_df = fitted.results
    datasets = {
        "summary.csv": summarize_anomalies(results_df, TURBINE_KEY),
        "untrained_turbines.csv": find_missing_turbines(
            feed, fitted.scaler, "too short to train"
        ),
    }
    run_concurrently(
        output.spark,
        lambda: output.write(
            "results.csv", fitted.results_with_features(), **GZIP_OPTIONS
        ),
        lambda: output.write_all(datasets),
        lambda: save_models(fitted, output, source, keep_others),
    )
    log.info("saved density models and results in %s", output.path)
    return results_df.select(*RESULT_COLUMNS)


def train_from_csv(
    path: str,
    output: OutputFolder,
    settings: DensitySettings = DensitySettings(),
    timestamp_col: str = "timestamp",
) -> DataFrame:
    """Run ``train`` on a plain CSV file, keeping the first row for each duplicate timestamp."""
    feed = read_csv_feed(path, output, timestamp_col)
    return train(feed, output, settings, Source(path, timestamp_col))


def evaluate(feed: DataFrame, output: OutputFolder, top_n: int = 10) -> DataFrame:
    """Score with the saved models; write and return each turbine's summary and highest scores."""
    saved = SavedModels.load(output)
    results_df = saved.model.score(saved.features(feed))
    output.write(
        "unscored_turbines.csv", find_missing_turbines(feed, saved.metadata, "no model")
    )
    return output.store("top_anomalies.csv", reports.top_anomalies(results_df, top_n))


def score_labeled(feed: DataFrame, output: OutputFolder) -> DataFrame:
    """Score with the saved models; return predictions as ``flagged`` and labels as ``is_anomaly``."""
    saved = SavedModels.load(output)
    feature_rows = saved.features(
        feed.withColumnRenamed("is_anomaly", "label"), ["label"]
    )
    output.write(
        "unscored_turbines.csv", find_missing_turbines(feed, saved.metadata, "no model")
    )
    return saved.model.score(feature_rows, ["ts", "label"]).selectExpr(
        *SAMPLE_KEY,
        "anomaly_score",
        "threshold",
        "is_anomaly AS flagged",
        "label AS is_anomaly",
    )


def report(feed: DataFrame, output: OutputFolder, top_n: int = 10) -> DataFrame:
    """Score with the saved models, write reports to ``report/`` and return anomaly rates by split."""
    saved = SavedModels.load(output)
    results_df = saved.model.score(
        saved.features(feed), ["ts", "split", *saved.channels]
    )
    split_rates_df = reports.rate_by_split(results_df)
    folder = output / "report"
    folder.write_all(
        {
            "channel_series.parquet": reports.channel_series(
                results_df, saved.channels
            ),
            "score_timeline.parquet": results_df.select(*RESULT_COLUMNS),
            "daily_score_timeline.parquet": reports.daily_timeline(results_df),
            "score_histogram.csv": reports.score_histogram(results_df),
            "rate_timeline.parquet": reports.rate_timeline(results_df),
            "rate_by_split.csv": split_rates_df,
            "summary.csv": summarize_anomalies(results_df, TURBINE_KEY),
            "top_anomalies.csv": reports.top_anomalies(results_df, top_n),
        }
    )
    return folder.read("rate_by_split.csv", split_rates_df.schema)
