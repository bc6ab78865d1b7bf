"""Tests for starting and resuming streaming jobs from the command line."""

import pytest

from gearwatch.streaming.__main__ import main
from gearwatch.streaming.silence import SilenceAlarms
from tests.fleet import to_feed_df, series


def test_rerun_resumes_with_new_files(spark, output):
    rows = series(1, 9)
    landing_dir = f"{output.path}/landing"
    command = f"silence --landing {landing_dir} --output {output.path}/job --limit-seconds 900"
    for batch in (rows[:3], rows[4:]):
        to_feed_df(spark, batch).write.mode("append").parquet(landing_dir)
        main(command.split())
    alarms_df = SilenceAlarms(output / "job", limit_seconds=900).result()
    assert alarms_df.select("silent_seconds", "is_open").collect() == [(1200, False)]
