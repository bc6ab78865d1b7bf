"""Tests for event-time windows, which the watermark closes once regardless of batch boundaries."""

import pytest
from gearwatch.sources.tables import read_table
from gearwatch.streaming.time_windows import TimeWindows
from tests.fleet import START, to_feed_df

SLIDING_WINDOWS = TimeWindows(
    seconds=200, slide_seconds=100, late_seconds=50, early_seconds=9
)


@pytest.mark.parametrize(
    "wrong",
    [
        {"seconds": 0},
        {"slide_seconds": 0},
        {"slide_seconds": 3601},
        {"late_seconds": -1},
    ],
)
def test_invalid_time_window_settings_are_rejected(wrong):
    with pytest.raises(ValueError, match="slide"):
        TimeWindows(**wrong)
