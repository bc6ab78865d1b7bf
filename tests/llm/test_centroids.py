"""Test k-means against a reference Lloyd's algorithm using Python integers. Vectors are synthetic."""

import hashlib
import math
import random
from dataclasses import replace

import numpy as np
import pyarrow.parquet as pq
import pytest

from gearwatch.llm import queries
from gearwatch.llm.centroids import (
    ClusterSettings,
    build_cluster_report,
    cluster_vectors,
    update_dot_products,
)
from tests.llm.corpus import with_clashing_columns

VECTORS_SCHEMA = "vec_id long, embedding array<double>"


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def reference_report(rows, settings):
    points = [
        (i, [math.floor(settings.scale * x) for x in vector])
        for i, vector in rows
        if vector is not None
        and len(vector) == settings.dimensions
        and all(x is not None and math.isfinite(x) for x in vector)
    ]
    candidates = sorted(
        (i is None, sha256(f"{settings.seed}:{i}"), point) for i, point in points
    )
    centroids = [point for _, _, point in candidates[: settings.clusters]]

    def find_nearest_centroid(point):
        distances = [
            sum((x - c) ** 2 for x, c in zip(point, centroid)) for centroid in centroids
        ]
        return min(distances), distances.index(min(distances))

    for _ in range(settings.rounds):
        labels = [find_nearest_centroid(point)[1] for _, point in points]
        for n in set(labels):
            members = [point for label, (_, point) in zip(labels, points) if label == n]
            centroids[n] = [sum(column) // len(members) for column in zip(*members)]
    assignments = [(i, *find_nearest_centroid(point)) for i, point in points]
    inertias = [
        sum(d for _, d, label in assignments if label == n)
        for n in range(len(centroids))
    ]
    return [
        (i, n, d, inertias[n], sum(inertias), centroids[n]) for i, d, n in assignments
    ]


def assert_matches_reference(spark, rows, settings):
    df = with_clashing_columns(spark.createDataFrame(rows, VECTORS_SCHEMA)).repartition(
        3
    )
    actual = map(tuple, build_cluster_report(df, settings).collect())
    assert sorted(actual, key=repr) == sorted(
        reference_report(rows, settings), key=repr
    )


def test_cluster_query_matches_reference(spark, smallest_tables):
    table = pq.read_table(f"{smallest_tables}/embeddings.parquet").to_pydict()
    reference = reference_report(
        zip(table["vec_id"], table["embedding"]), ClusterSettings(64)
    )
    expected = [
        (*row, sha256(",".join(map(str, centroid)))) for *row, centroid in reference
    ]
    assert sorted(
        queries.embedding_clusters(spark, smallest_tables).collect()
    ) == sorted(expected)


@pytest.mark.parametrize("spread, rounds", [(0.03, 3), (1, 0), (100, 30), (100_000, 2)])
def test_handles_invalid_rows_ties_and_many_duplicates(spark, spread, rounds):
    rng = random.Random(rounds)
    rows = [(i, [rng.uniform(-spread, spread) for _ in range(3)]) for i in range(120)]
    rows += [(200 + i, rows[0][1]) for i in range(80)]
    rows += [rows[1], (1, [0.0] * 3), (None, [1.0] * 3)]
    invalid_vectors = [
        None,
        [],
        [1.0] * 4,
        [1.0, None, 1.0],
        [math.nan] * 3,
        [0.0, 0.0, -math.inf],
    ]
    rows += [(-1 - i, vector) for i, vector in enumerate(invalid_vectors)]
    assert_matches_reference(
        spark, rows, ClusterSettings(3, clusters=7, rounds=rounds, seed=rounds)
    )


@pytest.mark.parametrize(
    "rows", [[], [(1, None)], [(None, [2.0]), (4, [-2.0]), (5, [-2.0])]]
)
def test_fewer_vectors_than_clusters(spark, rows):
    assert_matches_reference(spark, rows, ClusterSettings(1))


def test_inertia_overflow_returns_null_and_distance_overflow_raises(spark):
    settings = ClusterSettings(1, clusters=1, rounds=0, scale=1)
    rows = [(i, [(-1.0) ** i * settings.largest_component]) for i in range(8)]
    actual = build_cluster_report(
        spark.createDataFrame(rows, VECTORS_SCHEMA), settings
    ).collect()
    assert {(row.distance, row.inertia) for row in actual} == {
        (0, None),
        (4 * settings.largest_component**2, None),
    }
    with pytest.raises(ValueError, match="too large"):
        build_cluster_report(
            spark.createDataFrame([(1, [-1e300])], VECTORS_SCHEMA), settings
        )


def test_warm_start_resumes_clustering_and_assigns_new_vectors(spark):
    rng = random.Random(5)
    settings = ClusterSettings(2, clusters=4, rounds=1)
    rows = [(i, [rng.gauss(0, 1), rng.gauss(0, 1)]) for i in range(80)]
    df = spark.createDataFrame(rows, VECTORS_SCHEMA)
    resumed = build_cluster_report(
        df, settings, start=cluster_vectors(df, settings).centroids
    )
    assert sorted(resumed.collect()) == reference_report(
        rows, replace(settings, rounds=2)
    )

    new_df = spark.createDataFrame(
        [(1, [1.0, 0.0]), (2, [-1.0, -1.0]), (3, None)], VECTORS_SCHEMA
    )
    initial_centroids = np.array(
        [[1000, 0], [0, 1000], [-1000, 0], [0, -1000]], np.int16
    )
    clustering = cluster_vectors(
        new_df, replace(settings, rounds=0), start=initial_centroids
    )
    assert sorted(clustering.members.collect()) == [
        (1, 0, 936**2),
        (2, 2, 936**2 + 64**2),
    ]


@pytest.mark.parametrize("start", [[[1, 2]], [[0.5]], [[-(2**63)]]])
def test_rejects_invalid_initial_centroids(spark, start):
    with pytest.raises(ValueError, match="centroid"):
        cluster_vectors(
            spark.createDataFrame([], VECTORS_SCHEMA),
            ClusterSettings(1, 1),
            start=start,
        )


def test_dot_product_update_skips_unchanged_components():
    points = np.array([[1, np.nan, 3], [4, np.nan, 6]])
    products = np.array([[10.0, 20.0], [30.0, 40.0]])
    update_dot_products(products, points, np.array([[0, 0, 0], [2, 0, -1]]))
    assert products.tolist() == [[10, 19], [30, 42]]
