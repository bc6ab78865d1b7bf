"""Tests for silence alarms, which fire once, on elapsed time alone, with microsecond precision."""

from datetime import timedelta

import pytest
from gearwatch.sources.tables import read_table
from gearwatch.streaming.silence import SilenceAlarms
from tests.fleet import START

ARRIVALS_SCHEMA = "turbine_id bigint, received_at timestamp_ntz"
# 30 minutes before daylight saving time starts in the session time zone.
FIRST_ARRIVAL = START + timedelta(hours=3, minutes=45)
TICK, QUIET = 1e-6, 2**62 + 1


def test_zero_limit_and_negative_disorder_are_rejected(output):
    with pytest.raises(ValueError, match="positive"):
        SilenceAlarms(output, limit_seconds=0)
    with pytest.raises(ValueError, match="negative"):
        SilenceAlarms(output, disorder_seconds=-1)
