"""Date and time arithmetic on ``timestamp_ntz``, independent of the session time zone."""

from __future__ import annotations

_EPOCH = "TIMESTAMP_NTZ '1970-01-01'"


def seconds_between(start: str, end: str) -> str:
    """Return ``end - start`` in fractional seconds."""
    return f"double(CAST({end} - {start} AS DECIMAL(18, 6)))"


def hour_start(ts: str) -> str:
    return f"(CAST(date({ts}) AS TIMESTAMP_NTZ) + make_dt_interval(0, hour({ts})))"


def to_epoch_hours(ts: str) -> str:
    """Convert ``ts`` to whole hours since the Unix epoch."""
    return f"(24 * unix_date(date({ts})) + hour(CAST({ts} AS TIMESTAMP_NTZ)))"


def week_start(ts: str) -> str:
    """Return the Monday on or before ``ts``."""
    return f"date_sub(date({ts}), weekday(date({ts})))"


def day_angle(ts: str) -> str:
    """Encode the time of day as an angle in radians, ignoring seconds."""
    return f"(2 * pi() * (hour({ts}) + minute({ts}) / 60) / 24)"


def year_angle(ts: str) -> str:
    """Encode the month as an angle in radians, with January at 0."""
    return f"(2 * pi() * (month({ts}) - 1) / 12)"


def to_micros(ts: str) -> str:
    """Convert ``ts`` to microseconds since the Unix epoch."""
    return f"bigint(CAST({ts} - {_EPOCH} AS DECIMAL(18, 6)) * 1000000)"


def from_micros(micros: str) -> str:
    return f"({_EPOCH} + INTERVAL '0.000001' SECOND * {micros})"
