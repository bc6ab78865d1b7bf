"""Settings for the two detection pipelines, validated before any processing starts."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field, fields

from gearwatch.operators.counters import check_counter_quantiles
from gearwatch.operators.distances import get_distance_metric
from gearwatch.operators.quantiles import check_quantile_levels
from gearwatch.operators.splits import SplitFractions, check_val_fraction
from gearwatch.operators.windows import WindowShape

MODEL_KINDS = ("linear", "linear_by_epochs", "recurrent")
HISTORY_MODES = ("prefix", "all_normal")


def _check_positive(settings: object, *names: str) -> None:
    for name in names:
        if not getattr(settings, name) > 0:
            raise ValueError(f"{name} must be positive, got {getattr(settings, name)}")


@dataclass(frozen=True)
class DensitySettings:
    """Settings for feature engineering and Local Outlier Factor scoring.

    Attributes:
        include: Channels to model; missing ones are ignored. Defaults to all numeric columns.
        exclude: Channels to exclude.
        rolling_window: Window size, in rows, for the rolling means and standard deviations.
        n_neighbors: Neighbours per reading; reduced when a model has too few training rows.
        contamination: Fraction of training rows that the threshold flags.
        metric: Distance between standardized feature vectors: euclidean, sqeuclidean, manhattan,
            chebyshev, cosine, canberra or correlation. The last two do not support ``probes``.
        leave_self_out: Exclude a training row from its own neighbours when scoring it.
        probes: Number of training clusters to search per reading; 0 means exact search.
    """

    include: tuple[str, ...] | None = None
    exclude: tuple[str, ...] = ()
    rolling_window: int = 60
    n_neighbors: int = 20
    contamination: float = 0.01
    metric: str = "euclidean"
    train_frac: float = 0.7
    val_frac: float = 0.15
    leave_self_out: bool = False
    probes: int = 0

    def __post_init__(self) -> None:
        _check_positive(self, "n_neighbors")
        get_distance_metric(self.metric, self.probes)
        SplitFractions(self.train_frac, self.val_frac)
        if self.include is not None and not self.include:
            raise ValueError("the list of channels is empty")
        if self.rolling_window < 2:
            raise ValueError(
                f"rolling_window must be at least 2, got {self.rolling_window}"
            )
        if not 0 < self.contamination <= 0.5:
            raise ValueError(
                f"contamination must lie in (0, 0.5], got {self.contamination}"
            )
        if self.probes < 0:
            raise ValueError(f"probes must not be negative, got {self.probes}")

    @property
    def fractions(self) -> SplitFractions:
        return SplitFractions(self.train_frac, self.val_frac)


@dataclass(frozen=True)
class SequenceSettings:
    """Settings for building sliding windows from a labelled series.

    With ``history='prefix'``, a model trains on the rows before the first fault. With
    ``history='all_normal'``, it trains on all fault-free windows, including those between and after
    faults. The last ``val_split`` fraction of the prefix or of the full series, respectively, is
    held out for validation.
    """

    window_size: int = 50
    stride: int = 5
    val_split: float = 0.1
    reset_quantile: float = 0.01
    clip_quantile: float = 0.99
    history: str = "prefix"

    def __post_init__(self) -> None:
        WindowShape(self.window_size, self.stride)
        check_val_fraction(self.val_split)
        check_counter_quantiles(self.reset_quantile, self.clip_quantile)
        if self.history not in HISTORY_MODES:
            raise ValueError(
                f"the history must be one of {HISTORY_MODES}, got {self.history!r}"
            )

    @property
    def shape(self) -> WindowShape:
        return WindowShape(self.window_size, self.stride)


@dataclass(frozen=True)
class ModelSettings:
    """Autoencoder settings. All but ``kind`` and ``latent_size`` apply only to recurrent models."""

    kind: str = "linear"
    latent_size: int = 16
    hidden_size: int = 128
    num_layers: int = 2
    dropout: float = 0.1
    recurrent_dropout: float = 0.1

    def __post_init__(self) -> None:
        _check_positive(self, "latent_size", "hidden_size", "num_layers")
        if self.kind not in MODEL_KINDS:
            raise ValueError(
                f"the model kind must be one of {MODEL_KINDS}, got {self.kind!r}"
            )
        if not (0 <= self.dropout < 1 and 0 <= self.recurrent_dropout < 1):
            raise ValueError("dropout rates must lie in [0, 1)")


@dataclass(frozen=True)
class TrainingSettings:
    """Settings for epoch-based training. A patience or gradient clip of 0 disables that feature.

    Up to ``shards`` replicas of the recurrent network train in parallel and are averaged every
    ``local_steps`` batches, with momentum from the previous update capped at ``block_momentum``.
    These settings affect the trained model; the number of cores does not. For a large fleet,
    increase ``shards`` and ``local_steps``.
    """

    epochs: int = 50
    early_stopping_patience: int = 10
    early_stopping_min_delta: float = 0.0001
    batch_size: int = 32
    learning_rate: float = 0.001
    weight_decay: float = 0.001
    grad_clip: float = 1.0
    random_seed: int = 1
    shards: int = 256
    local_steps: int = 12
    block_momentum: float = 0.8

    def __post_init__(self) -> None:
        _check_positive(
            self, "epochs", "batch_size", "learning_rate", "shards", "local_steps"
        )
        if not 0 <= self.block_momentum < 1:
            raise ValueError(
                f"block_momentum must lie in [0, 1), got {self.block_momentum}"
            )


@dataclass(frozen=True)
class ScoringSettings:
    """Settings for computing anomaly flags and metrics from reconstruction errors.

    Attributes:
        threshold_quantile: Quantile of a turbine's training errors used as its anomaly threshold.
        exclude_features: Features excluded from a window's error; ignored if all are listed.
        label_rule: Whether ``any`` or a ``majority`` of faulty rows makes a window faulty.
        margin: Amount by which a score must exceed the threshold to be flagged.
        score_decimals: Decimal places at which scores tie in curves and AUCs; exact by default.
    """

    threshold_quantile: float = 0.999
    exclude_features: tuple[str, ...] = ("particle_count_delta",)
    label_rule: str = "any"
    margin: float = 0.0
    score_decimals: int | None = None

    def __post_init__(self) -> None:
        check_quantile_levels([self.threshold_quantile])
        WindowShape().label(self.label_rule)


@dataclass(frozen=True)
class ReconstructionConfig:
    """All settings that affect a trained autoencoder, grouped by config file section."""

    data: SequenceSettings = field(default_factory=SequenceSettings)
    model: ModelSettings = field(default_factory=ModelSettings)
    training: TrainingSettings = field(default_factory=TrainingSettings)

    @classmethod
    def from_mapping(cls, config: Mapping) -> ReconstructionConfig:
        """Build an instance from a parsed config file. Data and model settings are required.

        If ``kind`` is omitted, a model with a ``hidden_size`` is treated as recurrent. Recurrent
        models also require training settings. Unknown keys, such as paths and devices, are ignored.
        """
        data, model, training = (
            config.get(name) or {} for name in ("data", "model", "training")
        )
        model = {"kind": "recurrent" if "hidden_size" in model else "linear", **model}
        recurrent_keys = ["hidden_size", "num_layers", "dropout", "recurrent_dropout"]
        model_keys = [
            "latent_size",
            *(recurrent_keys if model["kind"] == "recurrent" else []),
        ]
        training_keys = (
            ["epochs", "batch_size", "learning_rate"]
            if model["kind"] == "recurrent"
            else []
        )
        return cls(
            _parse_config_section(
                SequenceSettings, data, ["window_size", "stride", "val_split"]
            ),
            _parse_config_section(ModelSettings, model, model_keys),
            _parse_config_section(TrainingSettings, training, training_keys),
        )


def _parse_config_section(
    settings_cls: type, section: Mapping, required_keys: list[str]
):
    missing_keys = [name for name in required_keys if name not in section]
    if missing_keys:
        raise ValueError(f"the configuration lacks the settings {missing_keys}")
    provided_fields = [f for f in fields(settings_cls) if f.name in section]
    return settings_cls(
        **{f.name: type(f.default)(section[f.name]) for f in provided_fields}
    )
