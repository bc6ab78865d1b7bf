import json
import os
import random
import sys

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from gearwatch.llm import tokens
from gearwatch.llm.pre_tokens import find_pre_token_boundaries
from gearwatch.llm.texts import cut, get_bytes_and_offsets
from gearwatch.llm.vocabulary import DEFAULT_FILE, Vocabulary
from tests.llm.corpus import generate_words, make_texts_df, evaluate_expression

RNG = random.Random(1)
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "a",
    "a",
    "it's we'll  they're I'M 'tis ''s x'",
    "s",
    "tab\tend  \n\n  next  word \x1c\x85 ",
    "<|endoftext|>",
    "before <|endoftext|> 's after<|endoftext|><|endoftext|>",
    "<|endof",
    "text|>",
    "naïve 日本語 🙂👍🏽 ١٢٣ é \x00�",
    "a" * 20_001,
    "=" * 999 + " " * 1000 + "0" * 1001,
    "".join(RNG.choices("abcdefghijklmnopqrstuvwxyz", k=30_000)),
    " ".join(generate_words(RNG, 400_000, "fr")),
]
FRAGMENTS = [*"ast1!' \n\t　é²", "re", "ll", "'ve", "  ", "<|endoftext|>", "<|", "🙂"]
ALPHABETS = ["ab", "aaaab", "ACGT", "01", "=-", "日本é"]


def get_vocabulary_path(name=DEFAULT_FILE):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.load()


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(get_vocabulary_path())


@pytest.fixture(scope="module")
def expected_ids(library):
    return [
        library.encode(text or "", add_special_tokens=False).ids
        for text in EDGE_CASE_TEXTS
    ]


def get_merged_token_ids(texts, vocabulary):
    data, offsets = get_bytes_and_offsets(pa.array(texts, pa.string()))
    boundaries = np.flatnonzero(
        find_pre_token_boundaries(data, offsets, vocabulary.specials)
    )
    return vocabulary.merged(cut(data, boundaries)).flatten().to_pylist()


def test_token_counts_match_reference(spark, vocabulary, expected_ids):
    counts = evaluate_expression(
        spark, EDGE_CASE_TEXTS, tokens.token_count("text", vocabulary)
    )
    assert counts == [len(ids) for ids in expected_ids]


def test_token_ids_match_reference_and_round_trip(spark, vocabulary, expected_ids):
    ids_col = tokens.encode("text", vocabulary)
    assert evaluate_expression(spark, EDGE_CASE_TEXTS, ids_col) == expected_ids
    decoded = evaluate_expression(
        spark, EDGE_CASE_TEXTS, tokens.decode(ids_col, vocabulary)
    )
    assert decoded == [text or "" for text in EDGE_CASE_TEXTS]


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text(), min_size=1)
)
def test_batch_encoding_matches_per_text_reference(vocabulary, library, texts):
    expected = [
        i for text in texts for i in library.encode(text, add_special_tokens=False).ids
    ]
    assert get_merged_token_ids(texts, vocabulary) == expected


@settings(max_examples=60, deadline=None)
@given(st.randoms(use_true_random=True), st.sampled_from(ALPHABETS))
def test_long_words_merge_correctly_across_chunk_boundaries(
    vocabulary, library, rng, alphabet
):
    random_word = "".join(rng.choices(alphabet, k=rng.randint(2000, 4000)))
    periodic_word = " " + random_word[: rng.randint(1, 9)] * 2100
    texts = [
        random_word,
        "short",
        periodic_word,
        random_word + periodic_word[1:] + random_word,
    ]
    assert get_merged_token_ids(texts, vocabulary) == [
        i for text in texts for i in library.encode(text).ids
    ]


def test_long_word_does_not_require_one_pass_per_merge_rank(vocabulary, library):
    lookup_sizes = []

    class SpyVocabulary(Vocabulary):
        def _ranks(self, left, right):
            lookup_sizes.append(len(left))
            return super()._ranks(left, right)

    words = [
        t.strip().decode() for t in vocabulary.tokens.to_pylist() if t.strip().isalpha()
    ]
    word = "".join(random.Random(5).choices(words, k=30_000))
    expected = library.encode(word).ids
    assert get_merged_token_ids([word], SpyVocabulary(**vars(vocabulary))) == expected
    assert len(lookup_sizes) < len(set(expected)) / 3


def test_encoding_matches_reference_across_unicode_range(vocabulary, library):
    code_points = [p for p in range(0, sys.maxunicode, 97) if not 0xD800 <= p < 0xE000]
    text = "".join(f"{chr(point)}'s {chr(point)}1" for point in code_points)
    assert get_merged_token_ids([text], vocabulary) == library.encode(text).ids


def test_no_token_spans_a_forced_boundary(vocabulary):
    token_bytes = vocabulary.tokens.to_pylist()
    intra_token_pairs = {
        pair for token in token_bytes for pair in zip(token, token[1:])
    }
    is_boundary = tokens.find_forced_boundaries(vocabulary)
    assert {
        tuple(pair) for pair in np.argwhere(~is_boundary).tolist()
    } == intra_token_pairs
    assert is_boundary[ord("q"), ord("z")]


def test_decoding_invalid_id_sequences_matches_reference(spark, vocabulary, library):
    rng = random.Random(2)
    rows = [[], [50256, 60000, 64], *(rng.choices(range(256), k=9) for _ in range(200))]
    rows_with_nulls = list(enumerate([*rows, None, [None, -1, 64]]))
    df = spark.createDataFrame(rows_with_nulls, "n int, ids array<int>")
    decoded = sorted(df.select("n", tokens.decode("ids", vocabulary)).collect())
    expected = library.decode_batch(rows, skip_special_tokens=False)
    assert [text for _, text in decoded] == [*expected, "", "a"]


def test_invalid_utf8_is_encoded_as_replacement_characters(spark, vocabulary, library):
    # The input is intentionally invalid UTF-8.
    encoded_df = spark.range(1).select(
        tokens.encode(F.lit(b"a\xffb").cast("string"), vocabulary)
    )
    assert encoded_df.first()[0] == library.encode("a�b").ids


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_handles_empty_and_null_input(spark, vocabulary, texts):
    ids_col = tokens.encode("text", vocabulary)
    df = make_texts_df(spark, enumerate(texts))
    result_df = df.select(
        tokens.token_count("text", vocabulary), tokens.decode(ids_col, vocabulary)
    )
    assert result_df.collect() == [(0, "")] * len(texts)


def test_rejects_unsupported_vocabularies(tmp_path, library):
    with pytest.raises(ValueError, match="plain byte-level"):
        Vocabulary.load(get_vocabulary_path("word_bpe_49k.json"))
    config = json.loads(library.to_str())
    config["model"]["merges"].reverse()
    (tmp_path / "reversed.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match="ranks before"):
        Vocabulary.load(str(tmp_path / "reversed.json"))
