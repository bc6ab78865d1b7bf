import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from gearwatch.llm.components import connected_components
from gearwatch.llm.near_duplicates import (
    MinHashSettings,
    drop_near_duplicates,
    find_duplicate_clusters,
)
from gearwatch.llm.shingles import Shingles
from tests.llm.corpus import (
    mutate_words,
    generate_words,
    find_connected_components,
    make_texts_df,
    with_clashing_columns,
)


def weighted_shingles(text):
    words = (text or "").lower().split()
    return Counter(tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1)))


def probability_jaccard(x, y):
    """Compute the exact probability Jaccard similarity from its definition."""
    if x.keys().isdisjoint(y):
        return 0.0
    a, b = np.array([(x[shingle], y[shingle]) for shingle in x | y], float).T
    common = a * b > 0
    return (1 / np.maximum(a / a[common, None], b / b[common, None]).sum(axis=1)).sum()


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(1)
    hub, dense_base, passage, chain = (
        generate_words(rng, n) for n in (100, 200, 60, 100)
    )
    texts = [hub, *(mutate_words(rng, hub, rng.randint(1, 4)) for _ in range(60))]
    texts += [mutate_words(rng, dense_base, rng.randint(1, 3)) for _ in range(40)]
    texts += [passage + generate_words(rng, rng.randint(2, 30)) for _ in range(60)]
    texts += [chain := mutate_words(rng, chain, 2) for _ in range(30)]
    texts += [
        passage[:10] * repeats + generate_words(rng, 12) for repeats in (1, 2, 12, 20)
    ]
    texts += [generate_words(rng, rng.randint(1, 300)) for _ in range(30)]
    texts += [texts[3]] * 100
    texts = [
        *map(" ".join, texts),
        None,
        "",
        " \n",
        "Two words",
        "two\tWORDS ",
        "words two",
    ]
    docs = dict(zip(rng.sample(range(-(10**12), 10**12), len(texts)), texts))

    shingles = {i: weighted_shingles(text) for i, text in docs.items()}
    pairs = combinations(docs, 2)
    edges = [
        (a, b)
        for a, b in pairs
        if probability_jaccard(shingles[a], shingles[b]) >= 0.8 - 1e-12
    ]
    return docs, find_connected_components(docs, edges)


@pytest.mark.parametrize("session, block_rows", [("spark", 1024), ("cramped", 7)])
def test_clusters_match_all_pairs_comparison(request, corpus, session, block_rows):
    docs, expected = corpus
    df = make_texts_df(request.getfixturevalue(session), docs.items())
    actual = find_duplicate_clusters(
        df, MinHashSettings(block_rows=block_rows)
    ).collect()
    assert sorted(actual) == sorted(
        (i, root, i == root) for i, root in expected.items()
    )
    assert 50 < len(set(expected.values())) < 200


def test_sketches_and_verification_match_probability_jaccard():
    rng = random.Random(2)
    lines = [" ".join(generate_words(rng, 12)) + " " for _ in range(4)]
    texts = ["".join(line * rng.randint(1, 9) for line in lines) for _ in range(8)]
    shingles = Shingles(pa.array(texts), 5)
    sketches = shingles.sketches(4096)
    for a, b in combinations(range(len(texts)), 2):
        similarity = probability_jaccard(
            weighted_shingles(texts[a]), weighted_shingles(texts[b])
        )
        assert (sketches[a] == sketches[b]).mean() == pytest.approx(
            similarity, abs=0.03
        )
        pairs = np.array([a, b]), np.array([b, a])
        assert shingles.are_similar(*pairs, similarity).all()
        assert not shingles.are_similar(*pairs, similarity + 1e-6).any()


def test_sketch_is_independent_of_other_texts_in_batch():
    rng = random.Random(3)
    texts = [" ".join(generate_words(rng, n)) for n in (0, 1, 5, 40, 30_000)]
    batch_sketches = Shingles(pa.array(texts), 5).sketches(160)
    for text, sketch in zip(texts, batch_sketches):
        assert (Shingles(pa.array([text]), 5).sketches(160) == sketch).all()


def test_distinct_single_shingle_texts_have_no_band_collisions():
    sketches = Shingles(pa.array(f"word{i}" for i in range(3000)), 5).sketches(20)
    assert len(np.unique(sketches[:, :5], axis=0)) == 3000


def test_keeps_one_row_per_cluster_and_preserves_schema(spark):
    rng = random.Random(4)
    long_doc = generate_words(rng, 200_000)
    shared_prefix_doc = long_doc[:100_000] + generate_words(rng, 100_000)
    rows = list(
        enumerate(
            map(
                " ".join,
                [long_doc, mutate_words(rng, long_doc, 500), shared_prefix_doc],
            )
        )
    )
    rows += [
        (5, "twice"),
        (5, "twice"),
        (6, None),
        (7, ""),
        (None, "twice"),
        (8, "b"),
        (8, "a"),
    ]
    df = with_clashing_columns(make_texts_df(spark, rows))
    deduplicated_df = drop_near_duplicates(df)
    assert deduplicated_df.dtypes == df.dtypes
    expected = [rows[0], rows[2], (5, "twice"), (6, None), (None, "twice"), (8, "a")]
    assert Counter(
        map(tuple, deduplicated_df.select("doc_id", "text").collect())
    ) == Counter(expected)


def test_empty_input_returns_no_clusters(spark):
    assert find_duplicate_clusters(make_texts_df(spark, [])).collect() == []


def test_rejects_invalid_settings():
    for invalid_kwargs in ({"threshold": 0}, {"bands": 257}, {"shingle_words": 0}):
        with pytest.raises(ValueError):
            MinHashSettings(**invalid_kwargs)


@pytest.mark.parametrize("links_per_task", [60, 500_000])
def test_connected_components_on_path_star_and_random_graphs(spark, links_per_task):
    spark = spark.newSession()
    spark.conf.set("spark.gearwatch.saltRows", links_per_task)
    rng = random.Random(5)
    shuffled = rng.sample(range(1000, 1100), 100)
    edges = [(i, i + 1) for i in range(200)] + list(zip(shuffled, shuffled[1:]))
    edges += [(2999, i) for i in range(2000, 2300)] + [(5000, 5000), (3, 2), (3, 2)]
    edges += [
        (rng.randrange(4000, 4200), rng.randrange(4000, 4200)) for _ in range(150)
    ]
    expected = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    actual = connected_components(
        spark.createDataFrame(edges, "a long, b long")
    ).collect()
    assert sorted(actual) == sorted(
        (i, root) for i, root in expected.items() if i != root
    )
