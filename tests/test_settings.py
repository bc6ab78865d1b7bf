"""Tests for settings validation, which does not require a Spark session."""

from dataclasses import asdict

import pytest
from gearwatch.settings import (
    DensitySettings,
    ModelSettings,
    ReconstructionConfig,
    ScoringSettings,
    SequenceSettings,
    TrainingSettings,
)

DATA_SETTINGS = {"window_size": 20, "stride": 2, "val_split": 0.2}
MODEL_SETTINGS = {"latent_size": 4}


@pytest.mark.parametrize(
    "kind, values",
    [
        (DensitySettings, {"train_frac": 0, "val_frac": 0.5}),
        (DensitySettings, {"train_frac": 0.6, "val_frac": 0.4}),
        (DensitySettings, {"val_frac": -0.1}),
        (DensitySettings, {"metric": "haversine"}),
        (DensitySettings, {"include": ()}),
        (DensitySettings, {"n_neighbors": 0}),
        (DensitySettings, {"contamination": 0}),
        (DensitySettings, {"rolling_window": 1}),
        (SequenceSettings, {"window_size": 0}),
        (SequenceSettings, {"stride": 0}),
        (SequenceSettings, {"val_split": 1}),
        (SequenceSettings, {"reset_quantile": 1}),
        (SequenceSettings, {"clip_quantile": 0}),
        (ModelSettings, {"kind": "forest"}),
        (ModelSettings, {"dropout": 1}),
        (TrainingSettings, {"epochs": 0}),
        (ScoringSettings, {"threshold_quantile": 1.5}),
        (ScoringSettings, {"label_rule": "all"}),
    ],
)
def test_invalid_settings(kind, values):
    with pytest.raises(ValueError):
        kind(**values)


def test_config_requires_window_and_model_settings():
    with pytest.raises(ValueError, match="stride"):
        ReconstructionConfig.from_mapping(
            {"data": {"window_size": 20}, "model": MODEL_SETTINGS}
        )
    with pytest.raises(ValueError, match="num_layers"):
        ReconstructionConfig.from_mapping(
            {"data": DATA_SETTINGS, "model": MODEL_SETTINGS | {"hidden_size": 8}}
        )


def test_config_round_trips_through_dict():
    config = ReconstructionConfig.from_mapping(
        {
            "data": DATA_SETTINGS,
            "model": MODEL_SETTINGS,
            "training": {"learning_rate": "1e-2", "device": "cpu"},
        }
    )
    assert (config.model.kind, config.training.learning_rate) == ("linear", 0.01)
    assert ReconstructionConfig.from_mapping(asdict(config)) == config
