"""Tests that fitting small models, which shuffles the samples once, stages only the scores."""

from gearwatch.plans import density
from gearwatch.staging import temporary_staging
from tests.feeds import make_random_walk_feed, session_without_broadcasts


def test_fit_stages_only_scores(spark):
    fitted = density.fit(
        make_random_walk_feed(session_without_broadcasts(spark), 200, 300, 400)
    )
    assert fitted.largest_model == 400 - 59
    with temporary_staging() as staging_dirs:
        assert fitted.scores.where("anomaly_score > 0").count() == 900 - 3 * 59
        assert len(staging_dirs) == 1
