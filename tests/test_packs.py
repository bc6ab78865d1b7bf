"""Tests that packed series produce the same rows as unpacked series while using less storage."""

from datetime import datetime, timedelta

import pytest

from gearwatch.operators.ordering import pool_series
from gearwatch.operators.packs import unpack_rows
from gearwatch.plans import density
from gearwatch.plans.feeds import get_earliest_records, build_packed_series
from gearwatch.schema import CHANNELS, TURBINE_KEY
from gearwatch.settings import DensitySettings
from gearwatch.staging import temporary_staging
from tests.comparing import assert_same_rows
from tests.fleet import to_feed_df, series
from tests.sessions import get_staged_bytes


@pytest.mark.parametrize("window", [5, 200])
def test_packed_features_exactly_match_unpacked_features(cramped, window):
    lengths = [3, 900, 60, 128, 129, 1, 256, 70, 4, 300]
    rows = [
        row for turbine, count in enumerate(lengths) for row in series(turbine, count)
    ]
    feed_df = to_feed_df(cramped, rows + rows[::7])
    settings = DensitySettings(rolling_window=window)
    expected_df = density.build_feature_matrix(
        get_earliest_records(feed_df), CHANNELS, settings
    )
    actual_df = density.fit(feed_df, settings).rows
    assert actual_df.dtypes == expected_df.dtypes
    assert_same_rows(actual_df.toArrow(), expected_df.toArrow())
    assert sorted(actual_df.collect()) == sorted(expected_df.collect())


def test_fit_stages_fewer_bytes_than_raw_features(spark):
    with temporary_staging() as staging_dirs:
        fitted = density.fit(
            to_feed_df(spark, [row for n in range(30) for row in series(n, 700)])
        )
        row_count = fitted.results.count()
        assert (
            get_staged_bytes(staging_dirs) < 0.75 * 8 * len(fitted.features) * row_count
        )


@pytest.mark.parametrize("last_year", [2020, 9999])
def test_pooled_positions_are_ordered_by_timestamp_then_turbine(spark, last_year):
    rows = [row for turbine in range(40) for row in series(turbine, 3)]
    rows[-1]["ts"] = datetime(last_year, 6, 1) + timedelta(microseconds=1)
    sites_df = spark.range(40).selectExpr("id AS turbine_id", "7L AS site_id")
    pooled = pool_series(
        build_packed_series(to_feed_df(spark, rows)), sites_df, TURBINE_KEY, ["site_id"]
    )
    ordered_rows = unpack_rows(pooled).orderBy("pos").collect()
    assert len({row.pos for row in ordered_rows}) == len(rows)
    expected = sorted((row["ts"], row["turbine_id"]) for row in rows)
    assert [(row.ts, row.turbine_id) for row in ordered_rows] == expected
