"""Tests that a model kept in the state store across batches scores the same as the saved model."""

import json
import shutil
from contextlib import closing

import pytest

from gearwatch import staging
from gearwatch.plans import density
from gearwatch.settings import DensitySettings
from gearwatch.sources.datasets import OutputFolder
from gearwatch.sources.tables import read_table
from gearwatch.streaming.resident import StatefulModel
from tests.comparing import assert_same_rows
from tests.fleet import to_feed_df, series


@pytest.mark.parametrize("cell_points", [48, 4096])
def test_hot_cell_is_fetched_instead_of_queried_per_row(spark, tmp_path, cell_points):
    session = spark.newSession()
    output = OutputFolder(session, str(tmp_path))
    drifting_rows = series(2**62 + 1, 1500)
    for row in drifting_rows[300:]:
        row["vibration_x"] += 40
    feed_df = to_feed_df(session, drifting_rows + series(2, 100))
    fitted = density.fit(feed_df, DensitySettings(train_frac=0.15)).keeping_features()
    density.save_models(fitted, output)
    session.conf.set("spark.gearwatch.blockRows", cell_points)
    session.conf.set("spark.gearwatch.questionRows", 100)
    stateful_model = StatefulModel(
        density.SavedModels.load(output).model, output / "resident"
    )
    with closing(stateful_model), staging.temporary_staging():
        actual = stateful_model.score(fitted.rows).toArrow()
        messages_df = session.read.parquet(f"{output.path}/resident/*/inbox")
        task_counts_df = messages_df.groupBy("lot", "turbine_id", "_cell").count()
        assert 1 < task_counts_df.selectExpr("max(count)").first()[0] <= 100
    assert_same_rows(
        actual, fitted.results.select(actual.column_names).toArrow(), rtol=1e-12
    )


def test_backlog_is_scored_in_chunks_and_messages_are_cleaned_up(spark, tmp_path):
    session = spark.newSession()
    output = OutputFolder(session, str(tmp_path))
    fitted = density.fit(to_feed_df(session, series(1, 500))).keeping_features()
    density.save_models(fitted, output)
    session.conf.set("spark.gearwatch.questionRows", 10)
    stateful_model = StatefulModel(
        density.SavedModels.load(output).model, output / "resident"
    )
    with closing(stateful_model), staging.temporary_staging():
        actual = stateful_model.score(fitted.rows).toArrow()
        assert not list(tmp_path.glob("resident/*/inbox/part-*"))
    assert_same_rows(
        actual, fitted.results.select(actual.column_names).toArrow(), rtol=1e-12
    )
