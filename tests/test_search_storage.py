"""Tests that a cross-cell search leaves only its result staged, with no copies of the vectors."""

from gearwatch.operators.neighbors import find_nearest_neighbors
from gearwatch.staging import temporary_staging
from tests.sessions import get_staged_bytes
from tests.test_neighbors import make_points_df, make_point_cloud


def test_cross_cell_search_retains_only_neighbor_lists(spark):
    session = spark.newSession()
    vectors = make_point_cloud("plain", 3000, dimensions=21)
    session.conf.set("spark.gearwatch.cellRows", 600)
    points_df = make_points_df(session, [vectors])
    for probes in (0, 4):
        with temporary_staging() as staged:
            neighbors_df = find_nearest_neighbors(
                points_df, points_df.where("trains"), ["key"], 3, probes=probes
            )
            assert neighbors_df.where("size(distances) = 3").count() == len(vectors)
            assert get_staged_bytes(staged) < vectors.nbytes / 2
