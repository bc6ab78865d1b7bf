"""Tests that scoring with saved models encodes samples compactly and never shuffles scores."""

import numpy as np
import pyarrow as pa
import pytest

from gearwatch.operators.packs import CONTENT, pack_slice, decode_samples
from gearwatch.plans import density
from tests.feeds import make_random_walk_feed, session_without_broadcasts
from tests.sessions import track_shuffle_bytes


def round_trip_pack(values) -> tuple[pa.Table, pa.Table, int]:
    samples = pa.table(
        {"ts": np.arange(len(values)).astype("datetime64[us]"), "x": values}
    )
    (content,) = pack_slice(samples, 0, 0, len(samples), 0)[CONTENT]
    return samples, decode_samples(pa.scalar(content)), len(content)


def test_two_decimal_readings_encode_to_under_two_bytes_each():
    values = (900 + np.random.default_rng(1).normal(size=4000).cumsum()).round(2)
    samples, decoded, size_bytes = round_trip_pack(values)
    assert decoded.equals(samples)
    assert size_bytes < 2 * len(values)


@pytest.mark.parametrize(
    "odd", [-0.0, 0.1 + 0.2, 1e-300, 1.7e308, 2.0**60, np.inf, np.nan, None]
)
def test_pack_round_trip_is_bit_exact(odd):
    samples, decoded, _ = round_trip_pack([1.25, odd, -3.5])
    assert (decoded.schema, decoded["x"].null_count) == (
        samples.schema,
        samples["x"].null_count,
    )
    assert decoded["x"].to_numpy().tobytes() == samples["x"].to_numpy().tobytes()


def test_new_scores_are_flagged_without_a_shuffle(spark):
    session = session_without_broadcasts(spark)
    fitted = density.fit(make_random_walk_feed(session, 200, 300))
    scored_df = fitted.model.score(fitted.series)
    with track_shuffle_bytes(session) as shuffle_bytes:
        actual = scored_df.toArrow()
    assert sum(shuffle_bytes) == 0
    expected = fitted.results.select(actual.column_names).toArrow().sort_by("ts")
    assert actual.sort_by("ts")["threshold"].equals(expected["threshold"])
    assert len(actual) == 500 - 2 * 59
