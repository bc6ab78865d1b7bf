"""Synthetic sensor feeds for tests."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from gearwatch.schema import CHANNELS


def make_random_walk_feed(spark: SparkSession, *lengths: int) -> DataFrame:
    """Generate one turbine series per length, with random-walk channels rounded to two decimals."""
    n_rows = sum(lengths)
    values = (
        np.random.default_rng(1)
        .normal(size=(len(CHANNELS), n_rows))
        .cumsum(axis=1)
        .round(2)
    )
    columns = {
        "reading_id": np.arange(n_rows),
        "turbine_id": np.repeat(np.arange(len(lengths)), lengths),
        "ts": np.datetime64("2020-01-01", "us")
        + np.arange(n_rows) * np.timedelta64(10, "m"),
    }
    table = pa.table(columns | dict(zip(CHANNELS, values + 0.0)))
    schema = "reading_id bigint, turbine_id bigint, ts timestamp_ntz, "
    return spark.createDataFrame(
        table, schema + ", ".join(f"{c} double" for c in CHANNELS)
    )


def session_without_broadcasts(spark: SparkSession) -> SparkSession:
    """Create a session with auto-broadcast disabled, to mimic per-turbine joins in a huge fleet."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    return session
