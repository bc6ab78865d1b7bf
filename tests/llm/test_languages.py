import random
from itertools import pairwise, product

import numpy as np
import pytest

from gearwatch.llm.languages import (
    viterbi_decode,
    fit_language_model,
    detect_language,
    filter_by_language_score,
)
from tests.llm.corpus import (
    SYLLABLES,
    generate_words,
    make_texts_df,
    evaluate_expression,
    with_clashing_columns,
)

LABELLED_SCHEMA = "text string, lang string"


@pytest.fixture(scope="module")
def training(spark):
    rng = random.Random(1)
    languages = ["en"] * 300 + ["de", "fr", "ru"] * 20
    rows = [(" ".join(generate_words(rng, 60, lang)), lang) for lang in languages]
    rows += [(None, "en"), ("", "xx"), ("12 + 3", "yy"), ("thing", None), rows[0]]
    return with_clashing_columns(spark.createDataFrame(rows, LABELLED_SCHEMA))


@pytest.fixture(scope="module")
def model(training):
    return fit_language_model(training)


@pytest.mark.parametrize("bound", [None, 10])
def test_detects_language_of_unseen_texts(spark, training, bound):
    rng = random.Random(2)
    expected = [*SYLLABLES] * 50
    texts = [
        " ".join(generate_words(rng, rng.randint(2, 40), lang)).title()
        for lang in expected
    ]
    model = fit_language_model(training, bound)
    results = evaluate_expression(spark, texts, detect_language("text", model))
    assert model.languages == sorted(SYLLABLES)
    assert [result.lang for result in results] == expected
    assert all(0.9 < result.score <= 1 and len(result.spans) == 1 for result in results)


def test_splits_mixed_text_at_language_boundaries(spark, model):
    rng = random.Random(3)
    lengths = {"fr": 20, "ru": 1, "de": 50_000, "en": 10_000}
    segments = {
        lang: " ".join(generate_words(rng, n, lang)) for lang, n in lengths.items()
    }
    text = "🙂 " + ", 42: ".join(segments.values())
    mostly_english = " ".join(
        generate_words(rng, 9) + generate_words(rng, 1, "fr") + generate_words(rng, 9)
    )
    mixed, english = evaluate_expression(
        spark, [text, mostly_english], detect_language("text", model)
    )
    assert {span.lang: text[span.start : span.end] for span in mixed.spans} == segments
    assert mixed.lang == "de" and 0.8 < mixed.score < 0.9
    assert [span.lang for span in english.spans] == ["en"]


def test_handles_texts_without_letters_or_in_unknown_script(spark, model):
    texts = [None, "", " \n", "12 + 3 = 15", "́́", "日本語", "ж", "é"]
    results = evaluate_expression(spark, texts, detect_language("text", model))
    assert results[:5] == [("und", 0.0, [])] * 5
    assert results[5][:2] == ("de", 0.0)
    assert results[6] == ("ru", 1.0, [(0, 1, "ru")])
    assert results[7].spans[0][:2] == (0, 2)


def test_filter_keeps_prose_and_preserves_columns(spark, model):
    clean_text = " ".join(generate_words(random.Random(4), 30, "fr"))
    rows = [
        (1, clean_text),
        (1, clean_text),
        (None, clean_text),
        (2, None),
        (3, "#4711 $$ 0815 %% a"),
        (4, "日本"),
    ]
    df = with_clashing_columns(make_texts_df(spark, rows))
    assert filter_by_language_score(df, model).collect() == df.collect()[:3]
    assert filter_by_language_score(df.limit(0), model).collect() == []


def test_empty_model_returns_undetermined(spark):
    model = fit_language_model(spark.createDataFrame([], LABELLED_SCHEMA))
    assert evaluate_expression(spark, ["word"], detect_language("text", model)) == [
        ("und", 0.0, [])
    ]
    assert (
        filter_by_language_score(make_texts_df(spark, [(1, "word")]), model).count()
        == 1
    )


def test_model_stays_small_and_accurate_with_noisy_labels(spark, training):
    rng = random.Random(7)
    noisy_rows = [(" ".join(generate_words(rng, 3)), f"typo {n}") for n in range(1000)]
    labelled_df = training.select("text", "lang").union(
        spark.createDataFrame(noisy_rows, LABELLED_SCHEMA)
    )
    model = fit_language_model(labelled_df)
    expected = [*SYLLABLES] * 5
    assert len(model.languages) == 1004 and model.gains.nbytes < 2**19
    texts = [" ".join(generate_words(rng, 50, lang)) for lang in expected]
    assert [
        result.lang
        for result in evaluate_expression(spark, texts, detect_language("text", model))
    ] == expected


def test_word_score_matches_naive_bayes_posterior(spark):
    def extract_ngrams(word):
        padded = f" {word} "
        return [
            padded[i - (n > 1) :][:n]
            for i in range(1, len(word) + 1)
            for n in (1, 2, 3)
        ]

    texts = {"x": "ab abc cab ba", "y": "ab bca ac ac"}
    features = {
        lang: [f for w in texts[lang].split() for f in [(w,), *extract_ngrams(w)]]
        for lang in texts
    }

    def likelihood(lang, word):
        def smoothed_prob(feature):
            freqs = {
                name: values.count(feature) / len(values)
                for name, values in features.items()
            }
            return 0.99 * freqs[lang] + 0.01 * (sum(freqs.values()) + 2**-17) / 3

        return smoothed_prob((word,)) * np.prod(
            [smoothed_prob(ngram) for ngram in extract_ngrams(word)]
        ) ** (1 / 3)

    model = fit_language_model(
        spark.createDataFrame([(t, lang) for lang, t in texts.items()], LABELLED_SCHEMA)
    )
    words = ["ab", "bc", "aca", "cb"]
    for word, result in zip(
        words, evaluate_expression(spark, words, detect_language("text", model))
    ):
        likelihoods = {lang: likelihood(lang, word) for lang in texts}
        assert likelihoods[result.lang] == max(likelihoods.values())
        assert result.score == pytest.approx(
            max(likelihoods.values()) / sum(likelihoods.values()), rel=1e-5
        )


def test_viterbi_finds_optimal_path():
    rng = np.random.default_rng(5)
    offsets = np.cumsum([0, *rng.integers(0, 7, 60)])
    scores = rng.normal(0, 2, (3, offsets[-1]))
    decoded = viterbi_decode(scores, offsets, 1.5)

    def score_path(path, start):
        emission_score = sum(
            scores[language, start + i] for i, language in enumerate(path)
        )
        return emission_score - 1.5 * sum(a != b for a, b in pairwise(path))

    for start, end in pairwise(offsets):
        best_score = max(
            score_path(path, start) for path in product(range(3), repeat=end - start)
        )
        assert score_path(decoded[start:end], start) == pytest.approx(best_score)


@pytest.mark.parametrize("evidence", [3.0, 0.02, 0.0], ids=["clear", "faint", "none"])
def test_chunked_viterbi_matches_single_pass(evidence):
    rng, penalty = np.random.default_rng(6), 5.0
    offsets = np.cumsum([0, 0, 1, 128, 129, 20_000, 0, 700])
    scores = rng.normal(0, evidence, (3, offsets[-1]))
    # When evidence is weak, these few words determine the path across many chunks.
    scores[:, ::3000] = rng.normal(0, 6, scores[:, ::3000].shape)

    def decode_single_pass(emissions):
        totals, prev_scores = [], np.zeros(3)
        for emission in emissions:
            totals.append(prev_scores + emission)
            prev_scores = np.maximum(totals[-1] - totals[-1].max(), -penalty)
        path = []
        for total in reversed(totals):
            same_language = path and total[path[-1]] >= total.max() - penalty
            path.append(path[-1] if same_language else total.argmax())
        return path[::-1]

    expected = [
        state
        for a, b in pairwise(offsets)
        for state in decode_single_pass(scores.T[a:b])
    ]
    assert viterbi_decode(scores, offsets, penalty).tolist() == expected
