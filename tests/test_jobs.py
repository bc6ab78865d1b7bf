"""Tests for batch job outputs on initial runs and reruns."""

import json
from datetime import date

import pandas as pd
import pytest

from gearwatch.__main__ import main
from gearwatch.plans import density
from gearwatch.settings import DensitySettings
from gearwatch.sources.tables import read_table
from tests.fleet import to_feed_df, format_export_csv, series

FAST_SETTINGS = DensitySettings(
    include=("vibration_x", "oil_pressure"), rolling_window=5, n_neighbors=5
)


def test_cli_trains_and_reports_from_config_file(spark, output, tmp_path):
    rows = series(1, 300)
    for row in rows[260:]:
        row.update(is_anomaly=1, vibration_z=row["vibration_z"] + 5)
    (tmp_path / "turbine.csv").write_text(
        format_export_csv(rows, ("timestamp", *list(rows[0])[2:-1]))
    )
    config = {
        "data": {"window_size": 10, "stride": 2, "val_split": 0.2},
        "model": {"latent_size": 4},
    }
    (tmp_path / "config.json").write_text(json.dumps(config))
    options = f"--input {tmp_path}/turbine.csv --output {output.path}"
    options += f" --config {tmp_path}/config.json"
    for command in ("train", "report"):
        main(
            [
                command,
                "--track",
                "reconstruction",
                "--exclude-features",
                "",
                *options.split(),
            ]
        )
    report = output / "reconstruction" / "report"
    metrics = report.read("metrics.json").where("level = 'window'").first()
    assert (metrics.positives, metrics.recall) == (20, 1)
    top_ranked = report.read("feature_ranking.csv").where("error_rank = 1").first()
    assert top_ranked.feature == "vibration_z"
    assert (
        report.read("fault_intervals.csv").count()
        == report.read("history.json").count()
        == 1
    )
    assert report.read("feature_series.parquet").count() == 300


def test_partial_retraining_preserves_other_turbine_models(spark, output):
    def load_scored_row_counts():
        saved = density.SavedModels.load(output)
        train_counts = dict(saved.metadata.select("turbine_id", "train_end").collect())
        assert (
            dict(saved.model.points.groupBy("turbine_id").count().collect())
            == train_counts
        )
        return sorted(saved.metadata.select("turbine_id", "scored_rows").collect())

    density.train(
        to_feed_df(spark, series(1, 34) + series(2, 44) + series(3, 6)),
        output,
        FAST_SETTINGS,
    )
    assert [
        row.turbine_id for row in output.read("untrained_turbines.csv").collect()
    ] == ["3"]
    retrained = density.fit(to_feed_df(spark, series(2, 54)), FAST_SETTINGS)
    density.save_models(retrained, output, keep_others=True)
    assert load_scored_row_counts() == [(1, 30), (2, 50)]
    density.save_models(retrained, output)
    assert load_scored_row_counts() == [(2, 50)]
