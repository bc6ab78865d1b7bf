"""Tests for registering, comparing, promoting and rolling back density model versions."""

from dataclasses import replace

import pytest
from pyspark.errors import AnalysisException

from gearwatch.plans import density
from gearwatch.plans.density_registry import ModelRegistry, UnknownVersionError
from gearwatch.settings import DensitySettings
from gearwatch.sources.model_store import NotTrainedError
from tests.fleet import to_feed_df, series
from tests.test_streaming import count_rows_by_file

SENSITIVE_SETTINGS = DensitySettings(
    ("vibration_x",), rolling_window=2, n_neighbors=5, contamination=0.4
)


def test_model_version_lifecycle(spark, output):
    labeled_rows = series(1, 100, seed=1)
    for row in labeled_rows[-20:]:
        row.update(vibration_x=row["vibration_x"] + 5, is_anomaly=1)
    feed_df = to_feed_df(spark, series(1, 200) + series(2, 200))
    labeled_df = to_feed_df(spark, labeled_rows)
    registry = ModelRegistry(output)
    sensitive_fit = density.fit(feed_df, SENSITIVE_SETTINGS)
    conservative_fit = replace(
        sensitive_fit, settings=replace(SENSITIVE_SETTINGS, contamination=0.01)
    )
    registry.promote(registry.register(sensitive_fit, labeled_df), labeled_df)
    v1_row_counts = count_rows_by_file(f"{output.path}/versions/1")

    # Registration fails after the models are written because there are no labels to evaluate them on.
    with pytest.raises(AnalysisException):
        registry.register(conservative_fit, labeled_df.drop("is_anomaly"))
    assert registry.versions() == [1]
    with pytest.raises(UnknownVersionError):
        registry.activate(2)

    for fitted in (conservative_fit, sensitive_fit, conservative_fit):
        registry.promote(registry.register(fitted, labeled_df), labeled_df)
    assert registry.versions() == [1, 2]
    assert count_rows_by_file(f"{output.path}/versions/1") == v1_row_counts

    def get_scoring_versions(version=None):
        return dict(
            registry.score(feed_df, version).select("turbine_id", "version").collect()
        )

    assert (get_scoring_versions(), get_scoring_versions(2)) == (
        {1: 2, 2: 1},
        {1: 2, 2: 2},
    )
    registry.activate(1, reason="taken back")
    registry.activate(2, [2])
    registry.promote(
        2, labeled_df.withColumn("is_anomaly", 1 + 0 * labeled_df["is_anomaly"])
    )
    assert sorted(registry.promotions().drop("promoted_at").collect()) == [
        (1, 1, 1, None, "first"),
        (1, 2, 1, None, "first"),
        (2, 1, 2, 1, "higher F1"),
        (3, 1, 1, 2, "taken back"),
        (4, 2, 2, 1, "chosen"),
    ]


def test_scoring_with_empty_registry_raises(spark, output):
    registry = ModelRegistry(output)
    feed_df = to_feed_df(spark, [])
    with pytest.raises(NotTrainedError):
        registry.score(feed_df)
    with pytest.raises(UnknownVersionError):
        registry.score(feed_df, version=3)
