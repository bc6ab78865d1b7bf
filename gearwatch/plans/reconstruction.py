"""Reconstruction pipeline: train window autoencoders on normal history and report the results."""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import asdict, dataclass
from functools import partial

from pyspark.sql import DataFrame

from gearwatch.functions.gearbox import MODEL_FEATURES
from gearwatch.functions.numeric import all_not_null
from gearwatch.models.epochs import HISTORY_COLUMNS, EarlyStopping, train_by_epochs
from gearwatch.models.linear import LinearAutoencoder
from gearwatch.models.recurrent import AveragedAdam, RecurrentAutoencoder
from gearwatch.models.sharding import TrainingWindows, sharded
from gearwatch.models.subspace import (
    SubspaceIteration,
    choose_latent_size,
    fit_linear,
    fit_linear_per_key,
)
from gearwatch.models.tensors import Tensors, as_table, from_table
from gearwatch.operators.curves import exact_curve
from gearwatch.operators.metrics import COUNTS, compute_confusion_metrics
from gearwatch.operators.relational import aggregate, assign, join_lookup
from gearwatch.operators.windows import (
    Reconstructor,
    unpack_windows,
    with_reconstruction_errors,
)
from gearwatch.plans import quality
from gearwatch.plans.detection import Detection, mean_error_sql
from gearwatch.plans.feeds import (
    InsufficientDataError,
    report_skipped_turbines,
    find_missing_turbines,
)
from gearwatch.plans.labels import fault_intervals
from gearwatch.plans.sequences import PreparedFeed, Sequences
from gearwatch.schema import CHANNELS, SAMPLE_KEY, TURBINE_KEY
from gearwatch.settings import ReconstructionConfig, ScoringSettings, SequenceSettings
from gearwatch.sources.datasets import GZIP_OPTIONS, OutputFolder
from gearwatch.sources.model_store import ModelStore, NotTrainedError
from gearwatch.staging import run_concurrently

log = logging.getLogger(__name__)

TIMELINE_COLUMNS = (
    *TURBINE_KEY,
    "window_no",
    "mid_ts",
    "label",
    "is_training",
    f"{mean_error_sql()} AS error_all",
    "error",
    "threshold",
    "flagged",
)

# Use small blocks for gradient descent so that mini-batches mix turbines and time ranges.
_WINDOWS_PER_MIXED_BLOCK = 16


@dataclass(frozen=True)
class SavedAutoencoder:
    """The fleet-wide autoencoder and related artifacts saved by a training run."""

    config: ReconstructionConfig
    model: Reconstructor
    scaler: DataFrame
    history: DataFrame | None

    @classmethod
    def load(cls, output: OutputFolder) -> SavedAutoencoder:
        _, folder, manifest = ModelStore(output / "model").require()
        config = ReconstructionConfig.from_mapping(manifest)
        tensors = from_table(folder.read("weights.parquet"))
        if config.model.kind == "recurrent":
            model = RecurrentAutoencoder(tensors, len(MODEL_FEATURES))
        else:
            model = LinearAutoencoder(**tensors)
        has_history = folder.has("history.json")
        history_df = (
            folder.read("history.json", HISTORY_COLUMNS) if has_history else None
        )
        return cls(config, model, folder.read("scalers.parquet"), history_df)

    def prepare(self, feed: DataFrame) -> PreparedFeed:
        return PreparedFeed(feed, self.config.data)

    def detect(
        self, prepared: PreparedFeed, scoring: ScoringSettings = ScoringSettings()
    ) -> Detection:
        """Score with the saved scalers and model, fitting only the thresholds."""
        return Detection(prepared.standardized(self.scaler), self.model, scoring)


def _write_features(prepared: PreparedFeed, output: OutputFolder) -> None:
    incomplete_df = find_missing_turbines(
        prepared.feed, prepared.features, "a channel is wholly missing"
    )
    run_concurrently(
        output.spark,
        partial(output.write, "features.csv", prepared.features, **GZIP_OPTIONS),
        partial(output.write, "incomplete_turbines.csv", incomplete_df),
    )


def preprocess(
    feed: DataFrame,
    output: OutputFolder,
    settings: SequenceSettings = SequenceSettings(),
) -> DataFrame:
    """Clean the feed, fill its gaps, and write and return its engineered features."""
    prepared = PreparedFeed(feed, settings)
    _write_features(prepared, output)
    return prepared.features


@dataclass(frozen=True)
class Trainer:
    """Fits the fleet-wide autoencoder to prepared sequences and saves it with their scalers."""

    sequences: Sequences
    blocks: DataFrame
    config: ReconstructionConfig
    output: OutputFolder

    @classmethod
    def prepare(
        cls,
        feed: DataFrame,
        output: OutputFolder,
        config: ReconstructionConfig = ReconstructionConfig(),
    ) -> Trainer:
        sequences = PreparedFeed(feed, config.data).standardized()
        windows_per_block = (
            _WINDOWS_PER_MIXED_BLOCK if config.model.kind == "recurrent" else None
        )
        return cls(
            sequences, sequences.training_blocks(windows_per_block), config, output
        )

    def fit(self) -> DataFrame:
        """Train the configured model and return the training history, with one row per epoch.

        If the required windows are missing, nothing is saved and the history is empty.
        """
        model_config = self.config.model
        training_config = self.config.training
        if model_config.kind == "linear":
            return self._run(
                partial(fit_linear, latent_size=model_config.latent_size),
                validated=False,
            )
        if model_config.kind == "recurrent":
            learner = AveragedAdam(model_config, training_config)
        else:
            learner = SubspaceIteration(
                model_config.latent_size, training_config.random_seed
            )
        checkpoint_store = ModelStore(self.output / "progress")
        return self._run(
            partial(
                train_by_epochs,
                learner,
                settings=training_config,
                progress=checkpoint_store,
            )
        )

    def fit_best_latent_size(
        self, max_size: int, patience: int, min_delta: float
    ) -> DataFrame:
        """Like ``fit`` for the linear model, with a history row for each latent size tried."""
        if self.config.model.kind == "recurrent":
            raise ValueError(
                "only the latent size of a linear model can be chosen in one pass"
            )
        return self._run(
            lambda windows: choose_latent_size(windows, max_size, patience, min_delta)
        )

    def _run(
        self,
        train_fn: Callable[[TrainingWindows], tuple[Tensors, EarlyStopping]],
        validated: bool = True,
    ) -> DataFrame:
        spark, config = self.output.spark, self.config
        training_config = config.training if config.model.kind == "recurrent" else None
        windows = sharded(
            self.blocks,
            TURBINE_KEY,
            config.data.shape,
            len(MODEL_FEATURES),
            training_config,
        )
        if not windows.train_count or (validated and not windows.val_count):
            return EarlyStopping().history(spark, windows)
        tensors, early_stopping = train_fn(windows)
        with ModelStore(self.output / "model").publish(
            self._manifest(tensors)
        ) as folder:
            folder.write_all(
                {
                    "weights.parquet": as_table(spark, tensors).coalesce(1),
                    "scalers.parquet": self.sequences.scaler,
                    "history.json": early_stopping.history(spark, windows).coalesce(1),
                }
            )
        log.info(
            "saved step %d of %d in %s",
            early_stopping.best,
            len(early_stopping.steps),
            folder.path,
        )
        return folder.read("history.json", HISTORY_COLUMNS)

    def _manifest(self, tensors: Tensors) -> dict:
        """Return the config as a dict, using the fitted latent size for a linear model."""
        manifest = asdict(self.config)
        if len(tensors.get("axes", ())):
            manifest["model"]["latent_size"] = len(tensors["axes"])
        return manifest

    def losses(self, model: Reconstructor) -> DataFrame:
        """Return the MSE of ``model`` and of an all-zero reconstruction, per turbine and split."""
        keys = [*TURBINE_KEY, "split"]
        shape = self.config.data.shape
        windows_df = unpack_windows(
            with_reconstruction_errors(self.blocks, shape, model), keys, shape
        )
        loss_exprs = "avg(zero_error) AS zero_loss", f"avg({mean_error_sql()}) AS loss"
        return aggregate(windows_df, keys, "count(*) AS window_count", *loss_exprs)


def train(
    feed: DataFrame,
    output: OutputFolder,
    config: ReconstructionConfig = ReconstructionConfig(),
) -> DataFrame:
    """Train one autoencoder on the fleet's normal history and return its losses."""
    trainer = Trainer.prepare(feed, output, config)
    report_skipped_turbines(
        feed, trainer.sequences.scaler, output, "too few usable normal rows"
    )
    history_df, _ = run_concurrently(
        output.spark,
        trainer.fit,
        lambda: _write_features(trainer.sequences.prepared, output),
    )
    if history_df.isEmpty():
        raise InsufficientDataError(
            "no turbine has enough normal rows for a validation window"
        )
    return output.store(
        "losses.csv", trainer.losses(SavedAutoencoder.load(output).model)
    )


def evaluate(
    feed: DataFrame, output: OutputFolder, scoring: ScoringSettings = ScoringSettings()
) -> DataFrame:
    """Score with the saved autoencoder; write and return each turbine's detection metrics."""
    autoencoder = SavedAutoencoder.load(output)
    detection = autoencoder.detect(autoencoder.prepare(feed), scoring)
    metrics_df = quality.turbine_metrics(detection)
    output.write_all(
        {"metrics.json": metrics_df, "diagnostics.csv": quality.diagnostics(detection)}
    )
    return output.read("metrics.json", metrics_df.schema)


def report(
    feed: DataFrame, output: OutputFolder, scoring: ScoringSettings = ScoringSettings()
) -> DataFrame:
    """Write the dashboard datasets to the ``report`` subfolder and return the error timeline."""
    autoencoder = SavedAutoencoder.load(output)
    detection = autoencoder.detect(autoencoder.prepare(feed), scoring)
    timeline_df = detection.windows.selectExpr(*TIMELINE_COLUMNS)
    confusion_df = compute_confusion_metrics(
        timeline_df, TURBINE_KEY, "label", "flagged"
    ).select(*TURBINE_KEY, *COUNTS)
    folder = output / "report"

    def write_curves() -> None:
        curve_df = exact_curve(
            detection.row_scores, detection.ranked("max_score"), "is_anomaly"
        )
        point_cols = ["point_no", "cutoff"]
        folder.write_all(
            {
                "roc_points.parquet": curve_df.select(*point_cols, "tpr", "fpr", "auc"),
                "precision_recall_points.parquet": curve_df.select(
                    *point_cols, "precision", "recall", "pr_auc", "baseline"
                ),
            }
        )

    datasets = {
        "error_timeline.parquet": timeline_df,
        "feature_ranking.csv": quality.feature_ranking(detection),
        "feature_series.parquet": quality.feature_series(detection),
        "confusion.csv": confusion_df,
    } | ({} if autoencoder.history is None else {"history.json": autoencoder.history})
    run_concurrently(
        output.spark,
        write_curves,
        lambda: folder.write("metrics.json", quality.turbine_metrics(detection)),
        lambda: folder.write("metrics_table.csv", quality.fleet_metrics(detection)),
        lambda: folder.write("fault_intervals.csv", fault_intervals(detection.errors)),
        lambda: folder.write_all(datasets),
    )
    return folder.read("error_timeline.parquet", timeline_df.schema)


def deploy(detection: Detection, tensors: Tensors, output: OutputFolder) -> None:
    """Save a recurrent network with the scalers and thresholds fitted on a labeled feed."""
    sequences = detection.sequences
    manifest = {
        "data": asdict(sequences.prepared.settings),
        "scoring": asdict(detection.settings),
    }
    with ModelStore(output / "deployed").publish(manifest) as folder:
        folder.write_all(
            {
                "weights.parquet": as_table(output.spark, tensors).coalesce(1),
                "scalers.parquet": sequences.scaler,
                "thresholds.parquet": detection.thresholds,
            }
        )


def score_unlabeled(feed: DataFrame, output: OutputFolder) -> DataFrame:
    """Score and flag every reading using the artifacts saved by ``deploy``, without refitting.

    Turbines missing from the result are listed with a reason in ``unscored_turbines.csv``.
    """
    _, folder, manifest = ModelStore(output / "deployed").require()
    model = RecurrentAutoencoder(
        from_table(folder.read("weights.parquet")), len(MODEL_FEATURES)
    )
    scaler_df = folder.read("scalers.parquet")
    thresholds_df = folder.read("thresholds.parquet")
    prepared = PreparedFeed(
        assign(feed, is_anomaly="0"), SequenceSettings(**manifest["data"])
    )
    scoring = ScoringSettings(**manifest["scoring"])
    detection = Detection(prepared.standardized_as_new(scaler_df), model, scoring)

    series_stats_df = aggregate(
        prepared.filled,
        TURBINE_KEY,
        "count(*) AS n",
        f"every({all_not_null(CHANNELS)}) AS complete",
    )
    known_turbines_df = scaler_df.selectExpr(*TURBINE_KEY, "true AS known")
    turbines_df = (
        feed.select(*TURBINE_KEY).distinct().join(series_stats_df, *TURBINE_KEY, "left")
    )
    skip_reasons_df = turbines_df.join(
        known_turbines_df, *TURBINE_KEY, "left"
    ).selectExpr(
        *TURBINE_KEY,
        f"""CASE WHEN known IS NULL THEN 'no saved scaler'
                 WHEN NOT complete THEN 'a channel is wholly missing'
                 WHEN nvl(n, 0) < {prepared.settings.window_size} THEN 'too few rows for a window'
            END AS reason""",
    )
    output.write("unscored_turbines.csv", skip_reasons_df.where("reason IS NOT NULL"))
    return detection.flag(detection.row_scores, thresholds_df, "max_score").selectExpr(
        *SAMPLE_KEY, "pos", "max_score AS anomaly_score", "threshold", "flagged"
    )


def train_per_turbine(
    feed: DataFrame,
    output: OutputFolder,
    config: ReconstructionConfig = ReconstructionConfig(),
) -> DataFrame:
    """Fit and save a linear autoencoder for every turbine with training and validation windows."""
    sequences = PreparedFeed(feed, config.data).standardized()
    blocks_df = sequences.training_blocks()
    val_turbines_df = blocks_df.where("split = 'val'").select(*TURBINE_KEY).distinct()
    models_df = fit_linear_per_key(
        join_lookup(blocks_df, val_turbines_df, TURBINE_KEY, "left_semi"),
        TURBINE_KEY,
        config.data.shape,
        len(MODEL_FEATURES),
        config.model.latent_size,
    )
    with ModelStore(output / "turbine_models").publish(asdict(config)) as folder:
        folder.write_all(
            {
                "models.parquet": models_df,
                "scalers.parquet": sequences.scaler.join(
                    val_turbines_df, list(TURBINE_KEY), "left_semi"
                ),
                "skipped_turbines.csv": find_missing_turbines(
                    feed, val_turbines_df, "no training or no validation window"
                ),
            }
        )
    return folder.read("models.parquet", models_df.schema).drop("tensors")


def load_turbine_autoencoder(output: OutputFolder, turbine_id: int) -> SavedAutoencoder:
    """Load the model and scaler that ``train_per_turbine`` saved for one turbine."""
    _, folder, manifest = ModelStore(output / "turbine_models").require()
    turbine_filter = f"turbine_id = {turbine_id:d}"
    tensors = from_table(
        folder.read("models.parquet")
        .where(turbine_filter)
        .selectExpr("inline(tensors)")
    )
    if not tensors:
        raise NotTrainedError(f"turbine {turbine_id} has no model in {folder.path}")
    config = ReconstructionConfig.from_mapping(manifest)
    scaler_df = folder.read("scalers.parquet")
    return SavedAutoencoder(
        config, LinearAutoencoder(**tensors), scaler_df.where(turbine_filter), None
    )
