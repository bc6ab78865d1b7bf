import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from gearwatch.llm.hamming_search import MultiIndex, find_nearest_codes, binarize_vector
from gearwatch.llm.similar_vectors import (
    SimilarityJoinSettings,
    _assign_cells,
    _assign_tiles,
    find_similar_vector_components,
)
from tests.llm.corpus import find_connected_components, with_clashing_columns

VECTORS_SCHEMA = "vec_id long, embedding array<double>, label int"
INVALID_VECTORS = [
    None,
    [],
    [0.0, -0.0, 0.0],
    *([1.0, value, 1.0] for value in (None, math.nan, math.inf)),
]


@pytest.fixture(scope="module")
def vectors():
    """Generate scattered low-dimensional points with matches across cell boundaries, plus one dense cluster."""
    rng = np.random.default_rng(1)
    rows = [(v, int(rng.integers(3))) for v in rng.normal(size=(450, 5))]
    rows += [(v + 3, 0) for v in rng.normal(size=(150, 5))]
    rows += [(v, 0) for v in rng.normal(size=(40, 3))]
    rows += [rows[0]] * 120 + [
        (rows[1][0] * 1e200, rows[1][1]),
        (np.ones(3), 7),
        (np.ones(3), 8),
    ]
    ids = rng.permutation(len(rows)).tolist()
    return [(i, vector.tolist(), label) for i, (vector, label) in zip(ids, rows)]


@pytest.mark.parametrize(
    "session, settings",
    [
        ("spark", SimilarityJoinSettings()),
        ("cramped", SimilarityJoinSettings(cell_rows=5, block_rows=16)),
    ],
)
def test_degrees_and_components_match_all_pairs_comparison(
    request, vectors, session, settings
):
    normalized = [
        (i, np.array(v) / math.hypot(*v), (label, len(v))) for i, v, label in vectors
    ]
    edges = [
        (i, j)
        for i, a, left_key in normalized
        for j, b, right_key in normalized
        if i != j and left_key == right_key and a @ b >= 0.93
    ]
    invalid_rows = [(vector, 0) for vector in INVALID_VECTORS * 2] + [
        ([1.0, 1.0, 1.0], None)
    ] * 2
    rows = vectors + [(-1 - i, *row) for i, row in enumerate(invalid_rows)]
    roots = find_connected_components((r[0] for r in rows), edges)
    degrees = Counter(i for i, _ in edges)

    rows += [rows[5], (None, *rows[0][1:])]
    df = with_clashing_columns(
        request.getfixturevalue(session).createDataFrame(rows, VECTORS_SCHEMA)
    )
    actual = find_similar_vector_components(df, settings, group_col="label").collect()
    assert sorted(actual) == sorted(
        (i, degrees[i], root, i == root) for i, root in roots.items()
    )


def test_clustered_vectors_are_assigned_to_few_cells(spark):
    rng = np.random.default_rng(2)
    points = np.eye(16)[rng.integers(16, size=800)] + rng.normal(0, 0.01, (800, 16))
    rows = [(i, "", 1, point.tolist()) for i, point in enumerate(points)]
    df = spark.createDataFrame(
        rows, "id long, label string, copies long, vector array<double>"
    )
    assert _assign_cells(df, SimilarityJoinSettings(min_pivots=100)).count() < 6 * len(
        rows
    )


def test_tile_size_decreases_with_vector_dimension(spark):
    cell_exprs = [
        "'' AS label",
        "IF(id < 12000, 64, 4096) AS width",
        "0 AS cell",
        "true AS home",
    ]
    tiles_df = _assign_tiles(
        spark.range(24_000).selectExpr("id", *cell_exprs), SimilarityJoinSettings()
    )
    block_sizes_df = tiles_df.groupBy("width", "low", "high", "block").count()
    max_block_sizes = dict(block_sizes_df.groupBy("width").max("count").collect())
    assert max_block_sizes[64] == 12_000 and max_block_sizes[4096] < 1200


def test_empty_input_returns_no_components_or_neighbors(spark):
    empty_df = spark.createDataFrame([], VECTORS_SCHEMA)
    assert find_similar_vector_components(empty_df).collect() == []
    single_row_df = spark.createDataFrame([(1, b"a")], "vec_id long, code binary")
    assert find_nearest_codes(single_row_df, single_row_df.limit(0)).collect() == []
    assert find_nearest_codes(single_row_df.limit(0), single_row_df).collect() == []


@pytest.mark.parametrize(
    "rows, width, k", [(1, 1, 3), (40, 1, 40), (3000, 8, 10), (500, 21, 5)]
)
def test_multi_index_matches_brute_force(rows, width, k):
    rng = np.random.default_rng(rows)
    codes, queries = (
        rng.integers(256, size=(n, width), dtype=np.uint8) for n in (rows, 30)
    )
    queries[0], queries[1] = codes[0], ~codes[0]
    all_distances = np.bitwise_count(queries[:, None] ^ codes).sum(axis=2)
    expected = np.argsort(all_distances, axis=1, kind="stable")[:, :k]
    _, actual, distances = MultiIndex(codes).nearest(queries, k)
    assert actual.tolist() == expected.ravel().tolist()
    assert (
        distances.tolist()
        == np.take_along_axis(all_distances, expected, 1).ravel().tolist()
    )


def test_distance_bound_from_other_shards_terminates_search_early(monkeypatch):
    rng = np.random.default_rng(1)
    codes = rng.integers(256, size=(3000, 8), dtype=np.uint8)
    index, probe_calls = MultiIndex(codes), []
    original_probe = index._probe
    monkeypatch.setattr(
        index, "_probe", lambda *args: probe_calls.append(args) or original_probe(*args)
    )
    actual = index.nearest(
        codes[:2] ^ np.eye(2, 8, dtype=np.uint8), 10, np.array([0, 3])
    )
    assert [column.tolist() for column in actual] == [[1], [1], [1]] and len(
        probe_calls
    ) == 4


@pytest.mark.parametrize("session, rows_per_task", [("spark", 2**14), ("cramped", 25)])
def test_hamming_search_is_exact_with_ties_and_skewed_codes(
    request, session, rows_per_task
):
    rng = np.random.default_rng(3)
    codes = [rng.bytes(2) for _ in range(300)] + [b"zz"] * 200 + [b"abc", b"abd"]
    codes_by_id = dict(zip(rng.permutation(len(codes)).tolist(), codes))

    def rank_neighbors(query_id, code):
        candidates = {
            i: c
            for i, c in codes_by_id.items()
            if i != query_id and len(c) == len(code)
        }
        query_bits = int.from_bytes(code, "big")
        distances = {
            i: (int.from_bytes(c, "big") ^ query_bits).bit_count()
            for i, c in candidates.items()
        }
        top_k = sorted(distances, key=lambda i: (distances[i], i))[:4]
        return [(query_id, i, distances[i], rank) for rank, i in enumerate(top_k, 1)]

    rows = [
        *codes_by_id.items(),
        (0, codes_by_id[0]),
        (None, b"zz"),
        (-1, None),
        (-2, b""),
    ]
    df = request.getfixturevalue(session).createDataFrame(
        rows, "vec_id long, code binary"
    )
    df = with_clashing_columns(df)
    actual_df = find_nearest_codes(
        df, df, 4, shard_rows=rows_per_task, block_rows=4 * rows_per_task
    )
    assert sorted(actual_df.collect()) == sorted(
        row for q in codes_by_id.items() for row in rank_neighbors(*q)
    )


def test_binarize_vector_packs_sign_bits(spark):
    vectors = [
        [1.0, -1.0, 0.0, 2.0, 1.0, 1.0, -3.0, -1.0, 5.0],
        [-1.0],
        *INVALID_VECTORS,
    ]
    df = spark.createDataFrame(
        [(i, v, 0) for i, v in enumerate(vectors)], VECTORS_SCHEMA
    )
    codes = [
        code for (code,) in df.select(binarize_vector(F.col("embedding"))).collect()
    ]
    assert codes == [bytes([0b10011100, 0b10000000]), b"\0"] + [None] * len(
        INVALID_VECTORS
    )
