"""Tests that approximate search across cells avoids staging or sorting packed series vectors."""

import numpy as np
import pyarrow as pa

from gearwatch.plans import density
from gearwatch.schema import CHANNELS
from gearwatch.settings import DensitySettings
from tests.sessions import track_shuffle_bytes


def test_approximate_search_on_long_series_has_bounded_shuffle_size(spark):
    session, count = spark.newSession(), 12_000
    session.conf.set("spark.gearwatch.cellRows", 5000)
    # Generate synthetic random-walk readings.
    values = (
        np.random.default_rng(1)
        .normal(size=(len(CHANNELS), count))
        .cumsum(axis=1)
        .round(2)
    )
    timestamps = np.datetime64("2020-01-01", "us") + np.arange(count) * np.timedelta64(
        10, "m"
    )
    columns = {
        "reading_id": np.arange(count),
        "turbine_id": np.ones(count, int),
        "ts": timestamps,
    }
    table = pa.table(columns | dict(zip(CHANNELS, values)))
    schema = "reading_id bigint, turbine_id bigint, ts timestamp_ntz, "
    feed_df = session.createDataFrame(
        table, schema + ", ".join(f"{c} double" for c in CHANNELS)
    )
    fitted = density.fit(feed_df, DensitySettings(n_neighbors=3, probes=2))
    assert fitted.largest_model == count - 59
    with track_shuffle_bytes(spark) as shuffle_bytes:
        assert fitted.scores.where("anomaly_score > 0").count() == count - 59
    vector_bytes = 8 * len(fitted.features)
    assert sum(shuffle_bytes) / count < 6 * vector_bytes
