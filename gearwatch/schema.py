"""Column names and DDL schemas for the fleet tables."""

from collections.abc import Iterable

TURBINE_KEY = ("turbine_id",)
SAMPLE_KEY = ("turbine_id", "ts")

GAUGES = (
    "gearbox_oil_temp",
    "gearbox_bearing_temp",
    "vibration_x",
    "vibration_y",
    "vibration_z",
    "oil_pressure",
)
COUNTER = "particle_count"
CHANNELS = (*GAUGES, COUNTER)


def build_measurement_schema(columns: Iterable[str]) -> str:
    """Build the DDL for measured or derived columns: bigint for the counter, double otherwise."""
    return ", ".join(
        f"{name} {'bigint' if name == COUNTER else 'double'}" for name in columns
    )


SAMPLE_KEY_SCHEMA = "turbine_id bigint, ts timestamp_ntz"
CHANNEL_SCHEMA = build_measurement_schema(CHANNELS)
_BASE_READING_SCHEMA = f"reading_id bigint, {SAMPLE_KEY_SCHEMA}, {CHANNEL_SCHEMA}"

READINGS_SCHEMA = f"{_BASE_READING_SCHEMA}, received_at timestamp_ntz"
LABELED_READINGS_SCHEMA = (
    f"{_BASE_READING_SCHEMA}, is_anomaly int, received_at timestamp_ntz"
)

TABLE_SCHEMAS = {
    "readings": READINGS_SCHEMA,
    "labeled_readings": LABELED_READINGS_SCHEMA,
    "backfill_readings": READINGS_SCHEMA,
    "logger_files": (
        "file_id bigint, turbine_id bigint, file_name string, uploaded_at timestamp_ntz, "
        "content string"
    ),
    "turbines": (
        "turbine_id bigint, site_id bigint, gearbox_model string, rated_kw int, "
        "commissioned_on date"
    ),
    "network_weights": "tensor_name string, shape array<int>, weights array<float>",
}
