"""Tests that saved density models store samples and restore their training vectors on load."""

from pathlib import Path

from gearwatch.models.density import TRAIN_SPLIT_FILTER
from gearwatch.operators.outlier_factor import FITTED_COLUMNS
from gearwatch.operators.packs import unpack_rows
from gearwatch.plans import density
from gearwatch.schema import SAMPLE_KEY
from gearwatch.settings import DensitySettings
from gearwatch.sources.datasets import OutputFolder
from gearwatch.staging import temporary_staging
from tests.comparing import assert_same_rows
from tests.fleet import to_feed_df, series
from tests.sessions import get_staged_bytes


def test_saved_and_staged_data_is_smaller_than_raw_vectors(spark, output):
    with temporary_staging() as staging_dirs:
        fitted = density.fit(
            to_feed_df(spark, [row for n in range(6) for row in series(n, 3000)])
        )
        density.save_models(fitted.for_saving(), output)
        point_count = density.SavedModels.load(output).model.points.count()
        saved_bytes = sum(
            file.stat().st_size for file in Path(output.path).rglob("part-*.parquet")
        )
        assert (
            saved_bytes + get_staged_bytes(staging_dirs)
            < 8 * len(fitted.features) * point_count
        )


def test_models_with_multiple_packs_and_cells_round_trip(cramped, tmp_path):
    output = OutputFolder(cramped, str(tmp_path))
    settings = DensitySettings(rolling_window=9)
    feed_df = to_feed_df(cramped, series(1, 420) + series(2, 11) + series(3, 40))
    fitted = density.fit(feed_df, settings)
    density.save_models(fitted, output)
    saved = density.SavedModels.load(output)
    vectors_df = unpack_rows(
        fitted.points.where(TRAIN_SPLIT_FILTER).select(*SAMPLE_KEY, "pos", "vector")
    )
    expected_df = vectors_df.join(
        fitted.scores.select(*SAMPLE_KEY, *FITTED_COLUMNS), list(SAMPLE_KEY)
    )
    loaded_df = saved.model.points.select(expected_df.columns)
    assert sorted(loaded_df.collect()) == sorted(expected_df.collect())
    scored_df = saved.model.score(saved.features(feed_df))
    assert_same_rows(
        scored_df.toArrow(), fitted.results.select(scored_df.columns).toArrow()
    )
