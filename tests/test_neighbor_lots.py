"""Tests that neighbor lists from multiple cells are merged and scored without being staged."""

from numpy.testing import assert_allclose

from gearwatch.operators.outlier_factor import OutlierFactor
from gearwatch.staging import temporary_staging
from tests.sessions import get_staged_bytes
from tests.test_neighbors import (
    make_points_df,
    collect_by_key,
    make_point_cloud,
    reference_outlier_factors,
)


def test_multi_cell_sweep_does_not_stage_neighbor_lists(spark):
    session = spark.newSession()
    vectors = make_point_cloud("plain", 1500, dimensions=3)
    session.conf.set("spark.gearwatch.cellRows", 400)
    session.conf.set("spark.gearwatch.blockRows", 128)
    lof = OutlierFactor(["key"], keep=["trains"])
    points_df = make_points_df(session, [vectors])
    with temporary_staging() as staging_dirs:
        scores_df = lof.fit(points_df, "trains", [10, 50], len(vectors))
        for k in (10, 50):
            actual = (
                collect_by_key(scores_df.where(f"n_neighbors = {k}"))
                .get_group(0)
                .anomaly_score
            )
            assert_allclose(
                actual, reference_outlier_factors(vectors, k, False), rtol=1e-9
            )
        assert get_staged_bytes(staging_dirs) < 8 * 50 * len(vectors)
