"""Tests for training, sharding and persistence of the window autoencoders."""

from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from numpy.testing import assert_allclose
from gearwatch.models import linear
from gearwatch.operators.relational import assign
from gearwatch.plans import reconstruction
from gearwatch.plans.reconstruction import SavedAutoencoder, Trainer
from gearwatch.settings import (
    ModelSettings,
    ReconstructionConfig,
    SequenceSettings,
    TrainingSettings,
)
from gearwatch.sources.datasets import OutputFolder
from gearwatch.sources.model_store import NotTrainedError
from tests import fleet
from tests.comparing import assert_same_rows

SHORT_WINDOWS = ReconstructionConfig(
    data=SequenceSettings(window_size=8, stride=2, val_split=0.25),
    model=ModelSettings(latent_size=3, hidden_size=8),
)


def make_feed(spark, *lengths):
    rows = [
        row
        for turbine, length in enumerate(lengths)
        for row in fleet.series(turbine, length)
    ]
    return fleet.to_feed_df(spark, rows)


def test_early_stopping_saves_best_epoch(spark, output):
    config = replace(
        SHORT_WINDOWS,
        model=ModelSettings("linear_by_epochs", 3),
        training=TrainingSettings(
            early_stopping_patience=3, early_stopping_min_delta=0.01
        ),
    )
    trainer = Trainer.prepare(make_feed(spark, 400, 300), output, config)
    best_epoch = trainer.fit().where("is_best").first()
    assert best_epoch.stopped_at == best_epoch.step + 3
    assert_saved_model_is_best_epoch(trainer, 1e-9)


def assert_saved_model_is_best_epoch(trainer: Trainer, tolerance: float) -> None:
    saved = SavedAutoencoder.load(trainer.output)
    loss_expr = "sum(loss * window_count) / sum(window_count)"
    actual = (
        trainer.losses(saved.model)
        .where("split = 'val'")
        .selectExpr(loss_expr)
        .first()[0]
    )
    assert actual == pytest.approx(
        saved.history.where("is_best").first().val_loss, rel=tolerance
    )


def test_loaded_recurrent_model_reproduces_validation_loss(spark, output):
    model = replace(SHORT_WINDOWS.model, kind="recurrent")
    config = replace(SHORT_WINDOWS, model=model, training=TrainingSettings(epochs=3))
    trainer = Trainer.prepare(make_feed(spark, 500, 400), output, config)
    assert trainer.fit().count() == 3
    assert_saved_model_is_best_epoch(trainer, 1e-5)


def test_turbine_models_are_independent_of_sharding_and_other_turbines(spark, output):
    single_df = reconstruction.train_per_turbine(
        make_feed(spark, 2000), output / "alone", SHORT_WINDOWS
    )
    session = spark.newSession()
    session.conf.set("spark.gearwatch.blockRows", 2)
    fleet_output = OutputFolder(session, output.path)
    feed_df = make_feed(session, 2000, 60, 20)
    fleet_df = reconstruction.train_per_turbine(feed_df, fleet_output, SHORT_WINDOWS)
    assert_same_rows(fleet_df.where("turbine_id = 0").toArrow(), single_df.toArrow())
    assert reconstruction.load_turbine_autoencoder(
        fleet_output, 1
    ).model.axes.shape == (3, 8 * 15)
    with pytest.raises(NotTrainedError):
        reconstruction.load_turbine_autoencoder(fleet_output, 2)


def test_latent_size_is_capped_at_rank_of_training_windows(spark, output):
    losses = reconstruction.train(make_feed(spark, 70, 20), output).collect()
    assert [(row.split, row.window_count) for row in losses] == [("train", 3)]
    assert losses[0].loss == pytest.approx(0, abs=1e-20)
    assert len(SavedAutoencoder.load(output).model.axes) == 2
    assert [
        row.turbine_id for row in output.read("skipped_turbines.csv").collect()
    ] == ["1"]


def test_training_fails_without_enough_normal_rows(spark, output):
    with pytest.raises(ValueError, match="every turbine was skipped"):
        reconstruction.train(make_feed(spark, 55), output)


def test_all_normal_history_includes_turbine_with_early_fault(spark, output):
    rows = [
        row | {"is_anomaly": int(i in (2, 101))}
        for i, row in enumerate(fleet.series(1, 200))
    ]
    faulty_rows = [
        row | {"is_anomaly": i % 2} for i, row in enumerate(fleet.series(2, 200))
    ]
    feed_df = fleet.to_feed_df(spark, rows + faulty_rows)
    config = replace(
        SHORT_WINDOWS, data=replace(SHORT_WINDOWS.data, history="all_normal")
    )
    losses_df = reconstruction.train(feed_df, output, config)
    # The first 150 rows yield 72 windows; two overlap the fault at row 2 and four at row 101.
    assert dict(losses_df.select("split", "window_count").collect()) == {
        "train": 66,
        "val": 22,
    }
    assert [
        row.turbine_id for row in output.read("skipped_turbines.csv").collect()
    ] == ["2"]


def test_iterative_solver_matches_direct_solver_for_wide_windows(
    spark, output, monkeypatch
):
    config = ReconstructionConfig(
        SequenceSettings(144, 5, 0.25), ModelSettings(latent_size=6)
    )
    feed_df = make_feed(spark, 800, 600)
    trainer = Trainer.prepare(feed_df, output, config)

    def run_training():
        sweep = trainer.fit_best_latent_size(
            max_size=8, patience=3, min_delta=0.01
        ).toArrow()
        return (
            sweep,
            reconstruction.train_per_turbine(feed_df, output, config).toArrow(),
        )

    iterative_results = run_training()
    assert reconstruction.load_turbine_autoencoder(output, 0).model.axes.shape == (
        6,
        144 * 15,
    )
    monkeypatch.setattr(linear, "MAX_DIRECT_VALUES", 144 * 15)
    for actual, expected in zip(iterative_results, run_training()):
        assert_same_rows(actual, expected, rtol=1e-3)
