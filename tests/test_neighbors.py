"""Tests that the k-NN join and local outlier factor (LOF) match brute force on every code path."""

import math

import numpy as np
import pyarrow as pa
import pytest
from numpy.testing import assert_allclose, assert_array_equal

from gearwatch.kernels import nearest as kernel
from gearwatch.kernels import spaces
from gearwatch.kernels.arrays import matrix_to_list_array
from gearwatch.kernels.nearest import nearest
from gearwatch.kernels.probing import search
from gearwatch.operators.distances import get_distance_metric
from gearwatch.operators.neighbors import (
    find_nearest_neighbors,
    recall,
    find_reverse_neighbors,
    search_in_task,
)
from gearwatch.operators.outlier_factor import OutlierFactor


def brute_force_knn(queries, points, k, power=2):
    distances = np.array(
        [np.linalg.norm(points - query, power, axis=1) for query in queries]
    )
    indices = distances.round(9).argsort(axis=1, kind="stable")[:, :k]
    return indices, np.take_along_axis(distances, indices, axis=1)


def make_point_cloud(kind: str, count: int, dimensions: int = 5) -> np.ndarray:
    rng = np.random.default_rng(count)
    points = rng.normal(size=(count, dimensions)) @ rng.normal(
        size=(dimensions, dimensions)
    )
    if kind == "lattice":
        points = points.round()
    if kind == "copies":
        points[::3] = points[0]
    if kind == "outliers":
        points[::41] *= 1e5
    if kind == "far off":
        points = points * 1e-3 + 1e6
    return points * (kind != "all equal")


POINT_CLOUD_KINDS = ["plain", "lattice", "copies", "outliers", "far off", "all equal"]


def make_points_df(spark, clouds: list[np.ndarray], training_share: float = 0.7):
    """Build a DataFrame with one key per point cloud, marking its first rows as training data."""
    return spark.createDataFrame(
        pa.concat_tables(
            pa.table(
                {
                    "key": [key] * len(points),
                    "pos": np.arange(len(points)),
                    "vector": matrix_to_list_array(points),
                    "trains": np.arange(len(points))
                    < int(training_share * len(points)),
                    "model_rows": [len(points)] * len(points),
                }
            )
            for key, points in enumerate(clouds)
        )
    )


def collect_by_key(df):
    return df.toArrow().to_pandas().sort_values(["key", "pos"]).groupby("key")


@pytest.mark.parametrize("power", [1, 2, math.inf])
@pytest.mark.parametrize("kind", POINT_CLOUD_KINDS)
def test_in_task_search_matches_brute_force(kind, power):
    vectors = make_point_cloud(kind, 2500, dimensions=12)
    actual = nearest(vectors[1500:], vectors[:2000], 21, power)
    expected = brute_force_knn(vectors[1500:], vectors[:2000], 21, power)
    assert_array_equal(actual[0], expected[0])
    assert_allclose(actual[1], expected[1], rtol=1e-12)


@pytest.mark.parametrize("metric", ["euclidean", "manhattan"])
def test_search_across_cells_matches_brute_force(cramped, metric):
    clouds = [
        *(make_point_cloud(kind, 700) for kind in POINT_CLOUD_KINDS),
        make_point_cloud("plain", 6),
        make_point_cloud("plain", 1),
    ]
    points_df = make_points_df(cramped, clouds)
    actual = collect_by_key(
        find_nearest_neighbors(points_df, points_df.where("trains"), ["key"], 8, metric)
    )
    assert len(actual) == len(clouds) - 1
    for key, neighbors in actual:
        train_vectors = clouds[key][: int(0.7 * len(clouds[key]))]
        power = get_distance_metric(metric).space.power
        indices, distances = brute_force_knn(clouds[key], train_vectors, 8, power)
        assert_array_equal(np.stack(neighbors.neighbor_pos), indices)
        assert_allclose(np.stack(neighbors.distances), distances, rtol=1e-12)


def test_multi_level_search_with_cells_smaller_than_k(spark):
    session = spark.newSession()
    session.conf.set("spark.gearwatch.cellRows", 12)
    vectors = make_point_cloud("plain", 1500, dimensions=2)
    points_df = make_points_df(session, [vectors], training_share=1)
    neighbors = collect_by_key(
        find_nearest_neighbors(points_df, points_df, ["key"], 10)
    ).get_group(0)
    assert_array_equal(
        np.stack(neighbors.neighbor_pos), brute_force_knn(vectors, vectors, 10)[0]
    )


def test_approximate_neighbors_are_independent_of_other_queries():
    vectors = make_point_cloud("plain", 12_000, dimensions=10)
    full_result = search(vectors, vectors, 20, 2, probes=10)
    subset_result = search(vectors[::7], vectors, 20, 2, probes=10)
    assert_array_equal(full_result[0][::7], subset_result[0])


@pytest.mark.parametrize("power", [1, 2])
@pytest.mark.parametrize("kind", POINT_CLOUD_KINDS)
def test_approximate_search_returns_k_distinct_neighbors_with_exact_distances(
    kind, power
):
    vectors = make_point_cloud(kind, 6000)
    indices, distances = search(vectors[::20], vectors, 21, power, probes=4)
    assert (
        all(len(set(neighbors)) == 21 for neighbors in indices) and indices.min() >= 0
    )
    assert_allclose(
        distances, np.linalg.norm(vectors[indices] - vectors[::20, None], power, axis=2)
    )
    k_distance = brute_force_knn(vectors[::20], vectors, 21, power)[1][:, -1:]
    assert np.mean(distances <= k_distance + 1e-9) > 0.9


def test_approximate_query_cost_does_not_grow_with_point_count(monkeypatch):
    original_distances = kernel._rough_distances
    comparison_counts = [0]

    def count_comparisons(queries, columns, power):
        comparison_counts[-1] += len(queries) * columns.shape[1]
        return original_distances(queries, columns, power)

    monkeypatch.setattr(kernel, "_rough_distances", count_comparisons)
    vectors = make_point_cloud("plain", 160_000, dimensions=7)
    for point_count in (10_000, 40_000, 160_000):
        comparison_counts.append(0)
        search(vectors[:2000], vectors[:point_count], 20, 2, probes=10)
    assert max(comparison_counts) < 1.15 * comparison_counts[1] < 2000 * 2000


@pytest.mark.parametrize("cell_rows", [200_000, 3000, 70])
def test_approximate_search_recall_is_high_and_reported_correctly(spark, cell_rows):
    session = spark.newSession()
    session.conf.set("spark.gearwatch.cellRows", cell_rows)
    vectors = make_point_cloud("plain", 12_000, dimensions=10 if cell_rows > 70 else 4)
    points_df = make_points_df(session, [vectors], training_share=1)
    queries_df = points_df.where("pos < 400")
    approx_df, exact_df = (
        find_nearest_neighbors(queries_df, points_df, ["key"], 20, probes=n)
        for n in (10, 0)
    )
    distances = np.stack(collect_by_key(approx_df).get_group(0).distances)
    exact_distances = brute_force_knn(vectors[:400], vectors, 20)[1]
    expected_recall = np.mean(distances <= exact_distances[:, -1:] + 1e-9)
    assert distances.shape == exact_distances.shape and (np.diff(distances) >= 0).all()
    assert 0.9 < expected_recall < 1
    assert recall(approx_df, exact_df, ["key"]).first().recall == pytest.approx(
        expected_recall
    )


def reference_distances(queries, points, metric):
    if metric == "euclidean":
        return np.linalg.norm(queries[:, None] - points, axis=2)
    if metric == "canberra":
        abs_sums = abs(queries[:, None]) + abs(points)
        distances = (
            abs(queries[:, None] - points) / np.where(abs_sums, abs_sums, 1)
        ).sum(axis=2)
        return distances * (distances >= 1e-9)
    if metric == "correlation":
        centered = (
            vectors - vectors.mean(axis=1, keepdims=True)
            for vectors in (queries, points)
        )
        distances = reference_distances(
            *(c * (c.std(axis=1) >= 1e-9)[:, None] for c in centered), "cosine"
        )
        return distances * (distances >= 1e-9)
    query_norms = np.linalg.norm(queries, axis=1)[:, None]
    point_norms = np.linalg.norm(points, axis=1)
    cosines = (
        queries
        @ points.T
        / np.where(query_norms * point_norms == 0, 1, query_norms * point_norms)
    )
    return np.where(query_norms + point_norms == 0, 0, np.maximum(1 - cosines, 0))


def reference_outlier_factors(vectors, n_neighbors, leave_self_out, metric="euclidean"):
    train_count = int(0.7 * len(vectors))
    train_vectors = vectors[:train_count]
    k = min(n_neighbors, train_count - 1)
    pairwise = reference_distances(vectors, train_vectors, metric)
    non_self = pairwise + np.where(np.eye(*pairwise.shape), np.inf, 0)
    k_distance = np.sort(non_self[:train_count])[:, k - 1]

    def compute_knn_and_density(distances):
        knn = distances.round(9).argsort(kind="stable")[:, :k]
        reachability = np.maximum(
            np.take_along_axis(distances, knn, axis=1), k_distance[knn]
        )
        return knn, 1 / (1e-10 + reachability.mean(axis=1))

    knn, query_density = compute_knn_and_density(
        non_self if leave_self_out else pairwise
    )
    return compute_knn_and_density(non_self)[1][knn].mean(axis=1) / query_density


@pytest.mark.parametrize("leave_self_out", [False, True])
@pytest.mark.parametrize("session", ["spark", "cramped"])
def test_in_task_and_join_based_lof_match_reference(request, session, leave_self_out):
    clouds = [
        make_point_cloud("outliers", 400),
        make_point_cloud("copies", 300),
        make_point_cloud("plain", 70),
        make_point_cloud("plain", 3),
    ]
    points_df = make_points_df(request.getfixturevalue(session), clouds)
    lof = OutlierFactor(["key"], keep=["trains"])
    scores_df = lof.fit(points_df, "trains", [5, 60], 400, leave_self_out)
    results = [(k, scores_df.where(f"n_neighbors = {k}")) for k in (5, 60)]
    if not leave_self_out:
        fitted_df = scores_df.where("trains AND n_neighbors = 5").drop("trains")
        model_df = fitted_df.join(
            points_df.select("key", "pos", "vector"), ["key", "pos"]
        )
        results.append((5, lof.score(points_df, model_df, 5)))
    for k, result_df in results:
        actual = collect_by_key(result_df)
        for key, vectors in enumerate(clouds):
            expected = reference_outlier_factors(vectors, k, leave_self_out)
            assert_allclose(actual.get_group(key).anomaly_score, expected, rtol=1e-9)


def test_in_task_and_join_based_squared_distances_match_brute_force(spark):
    vectors = make_point_cloud("plain", 50)
    points_df = make_points_df(spark, [vectors], training_share=1)
    neighbors = collect_by_key(
        find_nearest_neighbors(points_df, points_df, ["key"], 4, "sqeuclidean")
    ).get_group(0)
    expected = brute_force_knn(vectors, vectors, 4)[1] ** 2
    assert_allclose(np.stack(neighbors.distances), expected)
    assert_allclose(search_in_task(vectors, vectors, 4, "sqeuclidean", 0)[1], expected)


@pytest.mark.parametrize("metric", ["cosine", "canberra", "correlation"])
def test_fit_and_score_across_cells_with_non_minkowski_metrics(cramped, metric):
    clouds = [make_point_cloud("outliers", 400), make_point_cloud("plain", 50)]
    for vectors in clouds:
        vectors[[3, 9, -1]], vectors[[5, -2]] = 0, 0.1
    points_df = make_points_df(cramped, clouds)
    lof = OutlierFactor(["key"], metric, keep=["trains"])
    scores_df = lof.fit(points_df, "trains", [5], 400)
    fitted_df = scores_df.where("trains").select("key", "pos", "k_distance", "density")
    model_df = fitted_df.join(points_df.select("key", "pos", "vector"), ["key", "pos"])
    for actual in map(collect_by_key, (scores_df, lof.score(points_df, model_df, 5))):
        for key, vectors in enumerate(clouds):
            expected = reference_outlier_factors(vectors, 5, False, metric)
            assert_allclose(actual.get_group(key).anomaly_score, expected, rtol=1e-9)


@pytest.mark.parametrize("kind", POINT_CLOUD_KINDS)
def test_vantage_point_tree_matches_brute_force(kind):
    vectors = make_point_cloud(kind, 2300, dimensions=8)
    pairwise = reference_distances(vectors[1800:], vectors[:2000], "canberra")
    expected = pairwise.round(9).argsort(kind="stable")[:, :21]
    indices, distances = spaces.Canberra().nearest(vectors[1800:], vectors[:2000], 21)
    assert_array_equal(indices, expected)
    assert_allclose(
        distances, np.take_along_axis(pairwise, expected, axis=1), rtol=1e-12
    )


def test_vantage_point_tree_prunes_most_points(monkeypatch):
    vectors = make_point_cloud("plain", 20_000)
    original_offer = spaces._TopKNeighbors.offer
    comparison_counts = []

    def count_comparisons(top_k, rows, candidates, lower_bounds):
        comparison_counts.append(lower_bounds.size)
        original_offer(top_k, rows, candidates, lower_bounds)

    monkeypatch.setattr(spaces._TopKNeighbors, "offer", count_comparisons)
    spaces.Canberra().nearest(vectors[:2000], vectors, 20)
    assert sum(comparison_counts) < 0.15 * 2000 * len(vectors)


@pytest.mark.parametrize("metric", ["euclidean", "cosine", "canberra"])
def test_reverse_neighbors_match_brute_force(cramped, metric):
    clouds = [make_point_cloud("lattice", 900), make_point_cloud("plain", 60)]
    points_df = make_points_df(cramped, clouds, training_share=0.2)
    queries_df = points_df.selectExpr(
        "*", f"pos % 3 / {30 if metric == 'cosine' else 1} AS reach"
    )
    actual = find_reverse_neighbors(
        queries_df, points_df.where("trains"), ["key"], "reach", metric
    ).collect()
    min_distances = [
        reference_distances(c, c[: len(c) // 5], metric).min(axis=1) for c in clouds
    ]
    expected = [
        (r.key, r.pos)
        for r in queries_df.collect()
        if min_distances[r.key][r.pos] <= r.reach + 1e-12
    ]
    assert sorted(actual) == expected and 200 < len(expected) < 900


def test_approximate_search_for_noisy_key_is_independent_of_other_keys(spark):
    session = spark.newSession()
    session.conf.set("spark.gearwatch.cellRows", 3000)
    noisy_cloud = np.random.default_rng(1).normal(size=(9000, 16))
    low_rank_cloud = np.pad(
        make_point_cloud("plain", 3100, dimensions=2), [(0, 0), (0, 14)]
    )
    distances = []
    for clouds in ([noisy_cloud], [noisy_cloud, *[low_rank_cloud] * 20]):
        points_df = make_points_df(session, clouds, training_share=1)
        neighbors_df = find_nearest_neighbors(
            points_df.where("pos < 200"), points_df, ["key"], 20, probes=4
        )
        distances.append(np.stack(collect_by_key(neighbors_df).get_group(0).distances))
    assert_array_equal(*distances)
    assert (
        np.mean(
            distances[1]
            <= brute_force_knn(noisy_cloud[:200], noisy_cloud, 20)[1][:, -1:] + 1e-9
        )
        >= 0.9
    )
