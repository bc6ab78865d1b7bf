"""Tests that shuffle file cleanup is enabled for long jobs and the session config is restored."""

from gearwatch.staging import shuffle_cleanup

SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def test_shuffle_cleanup_is_scoped_to_outermost_block_and_respects_user_config(spark):
    session = spark.newSession()
    with shuffle_cleanup(session):
        with shuffle_cleanup(session):
            pass
        assert session.conf.get(SHUFFLE_CLEANUP_KEY) == "true"
    assert session.conf.get(SHUFFLE_CLEANUP_KEY, None) is None
    session.conf.set(SHUFFLE_CLEANUP_KEY, False)
    with shuffle_cleanup(session):
        assert session.conf.get(SHUFFLE_CLEANUP_KEY) == "false"
