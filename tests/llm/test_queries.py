import hashlib
import os
import random
import struct
import zlib
from collections import Counter
from itertools import combinations, cycle

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from gearwatch.llm import queries
from gearwatch.llm.repeated_lines import LineDedupRule
from gearwatch.llm.vocabulary import DEFAULT_FILE
from gearwatch.staging import stage
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    mutate_words,
    generate_words,
    find_connected_components,
    with_clashing_columns,
)
from tests.llm.test_near_duplicates import probability_jaccard, weighted_shingles
from tests.llm.test_repeated_lines import reference_line_deduplication

QUERIES_WITH_REFERENCE_SQL = (
    "deduplicated_lines",
    "source_mix",
    "embedding_duplicates",
    "hamming_neighbors",
    "embedding_clusters",
)


@pytest.fixture(scope="module")
def tables(smallest_tables, tmp_path_factory):
    """Extend the smallest dataset with synthetic edge cases and near-duplicate vectors; return its path."""
    data_dir = tmp_path_factory.mktemp("corpus")
    docs = pq.read_table(f"{smallest_tables}/documents.parquet")
    vectors = pq.read_table(f"{smallest_tables}/embeddings.parquet")
    notices = "GNU General Public License, version 3; CC BY-NC or under the MIT License. cc by nc"
    edge_cases = [
        {"doc_id": -1 - i, "text": text}
        for i, text in enumerate([None, "", "1 2\n", notices])
    ]
    extra_vectors = [
        row
        | {
            "vec_id": -50 * (5 * i + n),
            "embedding": [x + 0.03 * n for x in row["embedding"]],
        }
        for i, row in enumerate(vectors.slice(0, 9).to_pylist(), 1)
        for n in range(5)
    ]
    extra_vectors.append({"vec_id": -50, "embedding": None, "label": 1})
    for name, table, rows in (
        ("documents", docs, edge_cases),
        ("embeddings", vectors, extra_vectors),
    ):
        extra_table = pa.Table.from_pylist(rows, table.schema)
        pq.write_table(
            pa.concat_tables([table, extra_table]), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


@pytest.fixture(scope="module")
def docs(tables):
    return {
        row["doc_id"]: row
        for row in pq.read_table(f"{tables}/documents.parquet").to_pylist()
    }


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_FILE))


@pytest.mark.parametrize("name", QUERIES_WITH_REFERENCE_SQL)
def test_query_matches_reference_sql(spark, tables, name):
    conn = duckdb.connect()
    for table in ("documents", "embeddings"):
        conn.read_parquet(f"{tables}/{table}.parquet").create_view(table)
    expected = conn.sql(queries.get_reference_sql(name))
    actual_df = getattr(queries, name)(spark, tables)
    assert actual_df.columns == expected.columns
    expected_rows = [
        [
            pytest.approx(value, rel=1e-12) if isinstance(value, float) else value
            for value in row
        ]
        for row in sorted(expected.fetchall())
    ]
    assert expected_rows and sorted(map(list, actual_df.collect())) == expected_rows


def test_duplicate_clusters_match_all_pairs_comparison(spark, tables, docs):
    shingles = {i: weighted_shingles(doc["text"]) for i, doc in docs.items()}
    candidates = (
        (a, b)
        for (a, x), (b, y) in combinations(shingles.items(), 2)
        if 2 * sum(x[shingle] for shingle in x.keys() & y.keys()) > x.total()
    )
    edges = [
        (a, b)
        for a, b in candidates
        if probability_jaccard(shingles[a], shingles[b]) >= 0.8
    ]
    expected = [
        (i, root, i == root)
        for i, root in find_connected_components(docs, edges).items()
    ]
    actual = queries.near_duplicate_classes(spark, tables).collect()
    assert edges and sorted(actual) == sorted(expected)


def test_deduplicated_lines_match_reference(spark, tables, docs):
    expected = reference_line_deduplication(
        [(i, doc["text"] or "") for i, doc in docs.items()], LineDedupRule()
    )
    actual = (
        queries.deduplicated_lines(spark, tables)
        .select("doc_id", "kept_sha256")
        .collect()
    )
    assert dict(actual) == {
        i: hashlib.sha256(text.encode()).hexdigest() for i, text in expected
    }


def test_source_mix_approximates_reference_targets(spark, tables, docs):
    sizes, sampled_sizes = Counter(), Counter()
    for doc in docs.values():
        sizes[doc["source"]] += len((doc["text"] or "").encode().split())
    weights = dict(
        zip(sorted(sizes, key=lambda name: (name is None, name)), cycle([5, 2, 1]))
    )
    targets = {}
    while weights:
        words_per_weight = (sizes.total() - sum(targets.values())) / sum(
            weights.values()
        )
        capped = [
            name
            for name in weights
            if words_per_weight * weights[name] > 3 * sizes[name]
        ]
        targets |= {
            n: min(words_per_weight * weights.pop(n), 3 * sizes[n])
            for n in capped or list(weights)
        }
    for row in queries.source_mix(spark, tables).collect():
        source = docs[row.doc_id]["source"]
        sampled_sizes[source] += row.taken
        assert (row.source_size, row.target) == (
            sizes[source],
            pytest.approx(targets[source]),
        )
        assert (
            row.taken == row.copies * row.size
            and abs(row.copies - row.target / row[2]) < 1
        )
    assert (
        sum(abs(sampled_sizes[name] - targets[name]) for name in sizes)
        < 0.03 * sizes.total()
    )


def test_vector_queries_match_brute_force(spark, tables):
    pdf = (
        pq.read_table(f"{tables}/embeddings.parquet")
        .drop_null()
        .sort_by("vec_id")
        .to_pandas()
    )
    ids = pdf.vec_id.values
    vectors = np.stack(pdf.embedding).astype(float)
    labels = pdf.label
    normalized = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (normalized @ normalized.T >= 0.93) & np.equal.outer(
        labels.values, labels.values
    )
    roots = find_connected_components(ids, ids[np.argwhere(adjacency)])
    expected_clusters = [
        (i, n - 1, roots[i], roots[i] == i) for i, n in zip(ids, adjacency.sum(axis=1))
    ]
    actual = queries.embedding_duplicates(spark, tables).collect()
    assert sorted(actual) == sorted([*expected_clusters, (-50, 0, -50, True)])

    expected_neighbors = []
    for query_id, vector in zip(ids[ids % 50 == 0], vectors[ids % 50 == 0]):
        distances = ((vectors > 0) != (vector > 0)).sum(axis=1)
        top_k = sorted(
            (distance, i) for distance, i in zip(distances, ids) if i != query_id
        )[:10]
        expected_neighbors += [
            (query_id, i, distance, rank) for rank, (distance, i) in enumerate(top_k, 1)
        ]
    assert sorted(queries.hamming_neighbors(spark, tables).collect()) == sorted(
        expected_neighbors
    )


def test_token_queries_match_reference_tokenizer(spark, tables, docs, library):
    counts, digests = [], []
    for doc_id, doc in sorted(docs.items()):
        text = doc["text"] or ""
        ids = library.encode(text, add_special_tokens=False).ids
        payloads = struct.pack(f"<{len(ids)}I", *ids), text.encode()
        counts.append((doc_id, len(text.encode()), len(ids), len(ids) > 1024))
        digests.append(
            (doc_id, len(ids), *(hashlib.sha256(p).hexdigest() for p in payloads))
        )
    assert sorted(queries.token_counts(spark, tables).collect()) == counts
    assert sorted(queries.token_round_trip(spark, tables).collect()) == digests


def test_license_scan_separates_base_and_extended_labels(spark, tables, docs):
    actual = {row[0]: row[1:] for row in queries.license_scan(spark, tables).collect()}
    assert actual.keys() == docs.keys()
    assert actual[-1] == (0, 0, None, None, "", "", 0.0)
    assert actual[-4] == (17, 3, 6, 14, "cc-by-nc,mit", "cc-by-nc,gpl-3,mit", 0.5)


def test_predicts_held_out_languages_without_leakage(spark, tables, docs, tmp_path):
    held_out = {i for i in docs if zlib.crc32(str(i).encode()) % 4 == 2}
    masked_docs = [
        doc | {"lang": "secret"} if i in held_out else doc for i, doc in docs.items()
    ]
    pq.write_table(pa.Table.from_pylist(masked_docs), tmp_path / "documents.parquet")
    predictions = {
        row[0]: row
        for row in queries.language_predictions(spark, str(tmp_path)).collect()
    }
    assert {i for i, row in predictions.items() if row.held_out} == held_out
    is_correct = [
        predictions[i].lang_pred == docs[i]["lang"] for i in held_out if docs[i]["lang"]
    ]
    assert sum(is_correct) >= 0.95 * len(is_correct)
    assert [predictions[i].lang_pred for i in (-1, -2, -3)] == ["und"] * 3
    assert all(
        0 <= row.score <= 1 and row.lang_pred != "secret"
        for row in predictions.values()
    )


@pytest.mark.parametrize(
    "name", ["token_counts", "token_round_trip", "license_scan", "language_predictions"]
)
def test_row_wise_queries_read_text_once_without_shuffle(spark, tables, name):
    plan = (
        getattr(queries, name)(spark, tables)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert plan.count("in_pieces(") == 1 and "Exchange" not in plan
    assert "ReadSchema: struct<doc_id:bigint,text:string>" in plan


def test_each_pipeline_stage_produces_expected_output(spark, library):
    rng = random.Random(1)
    footer = " ".join(generate_words(rng, 9))
    original = generate_words(rng, 200)
    texts = [" ".join(generate_words(rng, 80)) + f"\n{footer}" for _ in range(40)]
    texts += [
        " ".join(original),
        " ".join(mutate_words(rng, original, 2)),
        None,
        "12 34 ++",
    ]
    rows = [
        (i, text, "en", "a" if i in (0, 40) else None, None)
        for i, text in enumerate(texts)
    ]
    df = with_clashing_columns(
        spark.createDataFrame([*rows, rows[3]], DOCUMENTS_SCHEMA)
    )
    input_dtypes, results = df.dtypes, []
    for _, transform in corpus_pipeline.STAGES:
        assert df.dtypes == input_dtypes
        df = stage(transform(spark, df, ""))
        results.append(df.collect())

    language_filtered, line_deduplicated, doc_deduplicated, mixed, encoded = results
    assert sorted(row.doc_id for row in language_filtered) == sorted([*range(42), 3])
    assert [row.doc_id for row in line_deduplicated if footer in row.text] == [39]
    assert all(row.n_chars == len(row.text) for row in line_deduplicated)
    assert sorted(row.doc_id for row in doc_deduplicated) == list(range(41))
    copies = Counter(row.doc_id for row in mixed)
    assert (
        copies.pop(0) == copies.pop(40) == 3
        and set(copies.values()) == {1}
        and len(copies) < 39
    )
    decoded = [(row.doc_id, library.decode(row.token_ids)) for row in encoded]
    assert sorted(decoded) == sorted((row.doc_id, row.text) for row in mixed)


def test_pipeline_does_not_truncate_very_long_text(spark, tmp_path):
    rng = random.Random(2)
    text = "\n".join(" ".join(generate_words(rng, 12)) for _ in range(20_000))
    df = spark.createDataFrame(
        [(i, text, "en", "a", None) for i in (1, 2)], DOCUMENTS_SCHEMA
    )
    df.write.parquet(str(tmp_path / "documents.parquet"))
    actual = (
        corpus_pipeline.run(spark, str(tmp_path))
        .select("doc_id", "decoded_sha256")
        .collect()
    )
    assert actual == [(1, hashlib.sha256(text.encode()).hexdigest())]


@pytest.mark.parametrize("rows", [[], [(None,) * 5] * 2], ids=["no rows", "only nulls"])
def test_pipeline_handles_empty_and_all_null_input(spark, tmp_path, rows):
    spark.createDataFrame(rows, DOCUMENTS_SCHEMA).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
