"""Tests that approximate search shuffles each query once, regardless of how many cells it probes."""

from gearwatch.operators.neighbors import find_nearest_neighbors
from gearwatch.sources.files import HadoopPath
from tests.sessions import track_shuffle_bytes
from tests.test_stored_cells import noise


def test_direct_cluster_reads_match_fallback_with_under_half_the_shuffle(
    spark, monkeypatch
):
    points_df, _ = noise(spark, 4000, 600)

    def run_search():
        with track_shuffle_bytes(spark) as shuffle_bytes:
            neighbors_df = find_nearest_neighbors(
                points_df, points_df, ["key"], 5, probes=6
            )
        return neighbors_df.toArrow().sort_by("pos"), sum(shuffle_bytes)

    direct_result, direct_shuffle_bytes = run_search()
    monkeypatch.setattr(HadoopPath, "uri", "unknown://cluster/checkpoints")
    fallback_result, fallback_shuffle_bytes = run_search()
    assert len(direct_result) == 4000
    assert direct_result.to_pydict() == fallback_result.to_pydict()
    assert direct_shuffle_bytes < fallback_shuffle_bytes / 2
