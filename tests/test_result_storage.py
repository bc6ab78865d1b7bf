"""Tests that training results include the features, which are not persisted anywhere else."""

from pathlib import Path

import pandas as pd

from gearwatch.plans import density
from gearwatch.schema import CHANNELS, SAMPLE_KEY
from gearwatch.staging import temporary_staging
from tests.fleet import to_feed_df, series
from tests.sessions import get_staged_bytes


def test_training_writes_all_features_once_and_compressed(spark, output):
    feed_df = to_feed_df(
        spark, [row for turbine_id in range(6) for row in series(turbine_id, 3000)]
    )
    feature_cols = density.get_feature_names(CHANNELS)
    with temporary_staging() as staged:
        results_df = density.train(feed_df, output)
        expected = results_df.join(
            density.fit(feed_df).rows.select(*SAMPLE_KEY, *feature_cols),
            list(SAMPLE_KEY),
        )
        expected = expected.orderBy(*SAMPLE_KEY).toPandas()
        assert get_staged_bytes(staged) < 0.75 * 8 * len(feature_cols) * len(expected)

    files = list(Path(output.path, "results.csv").glob("part-*"))
    assert sum(file.stat().st_size for file in files) < 200 * len(expected)
    actual = pd.concat(
        pd.read_csv(file, float_precision="round_trip") for file in files
    )
    actual = actual.sort_values(["turbine_id", "pos"], ignore_index=True)
    score_cols = ["split", "anomaly_score", "threshold", "is_anomaly"]
    assert list(actual) == ["turbine_id", "pos", "ts", *feature_cols, *score_cols]
    actual = actual.assign(ts=pd.to_datetime(actual.ts))[list(expected)]
    pd.testing.assert_frame_equal(actual, expected, check_dtype=False, check_exact=True)
