"""Test quality ranking against plain gradient descent and held-out labels. Noisy text is synthetic."""

import math
import random
import shutil
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from gearwatch.llm import quality, queries
from gearwatch.llm.text_features import N_FEATURES, extract_text_features
from tests.llm.corpus import (
    generate_words,
    make_texts_df,
    evaluate_expression,
    with_clashing_columns,
)

LABELS = "doc_id long, quality int"
PAIRS = "better long, worse long"


def generate_noisy_text(rng, noise_rate):
    """Generate text where each word is uppercased and suffixed with "!!" with probability ``noise_rate``."""
    return " ".join(
        f"{w.upper()}!!" if rng.random() < noise_rate else w
        for w in generate_words(rng, 150)
    )


def test_features_are_independent_of_other_texts_in_batch():
    texts = [
        "",
        "a b a b a b",
        "a b",
        " \n",
        "x\nx\ny",
        "Ünï 12 ##",
        "b a b " * 100_000,
    ]
    batch_features = extract_text_features(pa.array(texts))
    assert (
        batch_features.shape == (len(texts), N_FEATURES) and not batch_features[0].any()
    )
    np.testing.assert_array_equal(
        batch_features, [extract_text_features(pa.array([t]))[0] for t in texts]
    )
    repeated_phrases = batch_features[1, -7:-3]
    repeated_lines = batch_features[4, -3]
    np.testing.assert_allclose(
        [*repeated_phrases, repeated_lines], [4 / 6, 3 / 5, 1 / 3, 0, 1 / 3]
    )


def test_weights_minimize_pairwise_logistic_loss(cramped):
    rng, ridge = random.Random(1), 0.01
    texts = [generate_noisy_text(rng, i / 30) for i in range(30)] + [""]
    pairs = [tuple(sorted(rng.sample(range(31), 2))) for _ in range(90)]
    pairs += [(20, 3), (5, 5), *[(0, 29)] * 150]
    docs_df = make_texts_df(
        cramped, [*enumerate(texts[:30]), (30, None), (3, texts[3]), (None, "x")]
    )
    preferences_df = cramped.createDataFrame([*pairs, (1, 77), (None, 2)], PAIRS)
    actual = quality.fit_weights(
        with_clashing_columns(docs_df), with_clashing_columns(preferences_df), ridge
    )

    features = extract_text_features(pa.array(texts)).astype(float)
    differences = np.array([features[a] - features[b] for a, b in pairs])
    weights = 0 * actual
    for _ in range(5000):
        residuals = 1 / (1 + np.exp(differences @ weights))
        weights += residuals @ differences / len(pairs) - ridge * weights
    np.testing.assert_allclose(actual, weights, atol=2e-3)


def test_model_fit_on_noisy_preferences_ranks_and_filters_unseen_texts(spark):
    rng = random.Random(2)
    train_df = make_texts_df(
        spark, [(i, generate_noisy_text(rng, i / 100)) for i in range(100)]
    )
    pairs = [
        sorted(rng.sample(range(100), 2), reverse=n % 10 == 0) for n in range(1500)
    ]
    weights = quality.fit_weights(
        train_df, spark.createDataFrame(pairs, PAIRS), ridge=0.01
    )
    test_texts = [
        generate_noisy_text(rng, noise_rate) for noise_rate in (0, 0.3, 0.6, 1)
    ]
    *scores, null_score, empty_score = evaluate_expression(
        spark, [*test_texts, None, ""], quality.quality_score("text", weights)
    )
    assert scores == sorted(scores, reverse=True) and null_score == empty_score == 0

    test_df = with_clashing_columns(
        make_texts_df(spark, enumerate([*test_texts, test_texts[1]]))
    )
    for fraction, expected_ids in [
        (0, []),
        (0.2, [0]),
        (0.4, [0, 1, 4]),
        (1, [0, 1, 2, 3, 4]),
    ]:
        filtered_df = quality.filter_top_quality(test_df, weights, fraction)
        assert (
            filtered_df.columns == test_df.columns
            and sorted(row[0] for row in filtered_df.collect()) == expected_ids
        )


@pytest.mark.parametrize(
    "good, bad, bound", [(300, 2, None), (5, 40, None), (90, 60, 20)]
)
def test_preferences_from_labels_limits_pair_count(cramped, good, bad, bound):
    rows = [(i, int(i < good)) for i in range(good + bad)]
    rows += [(0, 1), (None, 0), (-1, None), (-2, 7)]
    labels_df = with_clashing_columns(cramped.createDataFrame(rows, LABELS))
    pairs = quality.preferences_from_labels(labels_df, bound).collect()
    class_sizes = [min(size, bound or size) for size in (good, bad)]
    assert len(set(pairs)) == len(pairs) == max(class_sizes) * min(4, *class_sizes)
    assert all(0 <= better < good <= worse for better, worse in pairs)
    assert [len(Counter(ids)) for ids in zip(*pairs)] == class_sizes


def test_pairwise_accuracy_skips_unscored_pairs_and_counts_ties_as_half(cramped):
    rows = [(1, 3.0), (2, 1.0), (2, -5.0), (3, 1.0), (4, None), (None, 9.0)]
    scores_df = with_clashing_columns(
        cramped.createDataFrame(rows, "doc_id long, strength double")
    )
    pairs = [*[(1, 2)] * 150, (3, 1), (2, 3), (4, 1), (None, 1), (1, 77)]
    preferences_df = with_clashing_columns(cramped.createDataFrame(pairs, PAIRS))
    assert quality.compute_pairwise_accuracy(
        scores_df, preferences_df
    ) == pytest.approx(150.5 / 152)
    assert quality.compute_pairwise_accuracy(scores_df.limit(0), preferences_df) is None


def test_threshold_is_exact_when_quantiles_are_bracketed(cramped):
    scores_df = cramped.range(1000).selectExpr("double(id) AS strength")
    thresholds = [
        quality.compute_threshold(scores_df, fraction) for fraction in (0, 0.25, 1)
    ]
    assert thresholds == [-math.inf, pytest.approx(249.5), math.inf]


@pytest.mark.parametrize(
    "labels, score", [([], 0.5), ([1] * 9, 1), ([0] * 9, 0), ([None], 0.5)]
)
@pytest.mark.parametrize("n_docs", [0, 9])
def test_quality_predictions_handle_missing_label_classes(
    spark, tmp_path, labels, score, n_docs
):
    docs_df = make_texts_df(spark, [(i, "word " * i or None) for i in range(n_docs)])
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    labels_df = spark.createDataFrame(list(enumerate(labels)), LABELS)
    labels_df.write.parquet(str(tmp_path / "labels.parquet"))
    predictions = collect_quality_predictions(spark, tmp_path)
    assert [(row.score, row.predicted) for row in predictions.values()] == [
        (score, score > 0)
    ] * n_docs


def collect_quality_predictions(spark, data_dir):
    return {
        row.doc_id: row
        for row in queries.quality_predictions(spark, str(data_dir)).collect()
    }


def test_predicts_held_out_labels_without_leakage(spark, smallest_tables, tmp_path):
    predictions = collect_quality_predictions(spark, smallest_tables)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % i) % 3 == 1)
        for i, row in predictions.items()
    )
    assert all(
        0 <= r.score <= 1 and r.predicted == (r.score >= 0.5)
        for r in predictions.values()
    )
    labels = pq.read_table(f"{smallest_tables}/labels.parquet").to_pylist()
    held_out = [row for row in labels if predictions[row["doc_id"]].held_out]
    is_correct = [
        predictions[row["doc_id"]].predicted == row["quality"] for row in held_out
    ]
    assert sum(is_correct) >= 0.95 * len(is_correct)

    for row in held_out:
        row["quality"] = 1 - row["quality"]
    shutil.copy(f"{smallest_tables}/documents.parquet", tmp_path)
    pq.write_table(pa.Table.from_pylist(labels), tmp_path / "labels.parquet")
    predictions_after_flip = collect_quality_predictions(spark, tmp_path)
    assert all(
        predictions_after_flip[i].score == pytest.approx(row.score)
        for i, row in predictions.items()
    )
