"""Tests that exact search shuffles each query once, regardless of how many cells it scans."""

import numpy as np
import pyarrow as pa
import pytest
from numpy.testing import assert_allclose, assert_array_equal

from gearwatch.operators.neighbors import find_nearest_neighbors
from gearwatch.sources.files import HadoopPath
from tests.sessions import track_shuffle_bytes


def noise(spark, num_points: int, cell_rows: int):
    """Generate unclustered points so a query scans nearly every cell. Positions start below 0."""
    session = spark.newSession()
    vectors = np.random.default_rng(num_points).normal(size=(num_points, 21))
    session.conf.set("spark.gearwatch.cellRows", cell_rows)
    columns = {
        "key": ["a/b"] * num_points,
        "pos": np.arange(num_points) - 9,
        "vector": vectors.tolist(),
    }
    return session.createDataFrame(pa.table(columns)), vectors


def test_shuffle_bytes_per_query_do_not_grow_with_cell_count(spark):
    bytes_per_query = []
    for num_points in (2000, 8000):
        points_df, _ = noise(spark, num_points, 600)
        with track_shuffle_bytes(spark) as shuffle_bytes:
            assert (
                find_nearest_neighbors(points_df, points_df, ["key"], 3).count()
                == num_points
            )
        bytes_per_query.append(sum(shuffle_bytes) / num_points)
    assert bytes_per_query[1] < 1.2 * bytes_per_query[0]


@pytest.mark.parametrize("readable", [True, False])
def test_neighbors_are_exact_whether_or_not_tasks_can_read_cells(
    spark, monkeypatch, readable
):
    if not readable:
        monkeypatch.setattr(HadoopPath, "uri", "unknown://cluster/checkpoints")
    (points_df, vectors), k = noise(spark, 400, 60), 70
    actual = (
        find_nearest_neighbors(points_df, points_df, ["key"], k)
        .toArrow()
        .sort_by("pos")
    )
    distances = np.linalg.norm(vectors[:, None] - vectors, axis=2)
    assert_array_equal(
        actual["neighbor_pos"].to_pylist(), distances.argsort()[:, :k] - 9
    )
    assert_allclose(
        actual["distances"].to_pylist(), np.sort(distances)[:, :k], atol=1e-12
    )
