"""Test alignment against tokenizer libraries and a byte-level reference. Edge cases are synthetic."""

import hashlib
import os
import random
from collections import Counter, defaultdict
from itertools import accumulate, pairwise

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from gearwatch.llm import queries
from gearwatch.llm.alignment import (
    AlignedCorpus,
    align_tokens,
    split_by_alignment_groups,
)
from gearwatch.llm.encoders import load_encoder
from tests.llm.corpus import (
    generate_words,
    make_texts_df,
    evaluate_expression,
    with_clashing_columns,
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "a",
    "ends with a blank ",
    "  two   and\tmore \n\n blanks  ",
    "it's <|endoftext|> <s></s> <unk> <0x41>",
    "点検 \U0001f32c\ufe0f ﬁ e\u0301 \0 \ufeff",
    "holds the ▁ mark",
    " " * 100 + "x" * 5000,
]


@pytest.fixture(scope="module")
def paths():
    return [
        os.path.join(os.environ["TOKENIZER_DIR"], name)
        for name in queries.ALIGNED_TOKENIZERS
    ]


@pytest.fixture(scope="module")
def encoders(paths):
    return [load_encoder(path) for path in paths]


@pytest.fixture(scope="module")
def libraries(paths):
    hf_tokenizer = Tokenizer.from_file(paths[0])
    hf_tokenizer.encode_special_tokens = True
    return hf_tokenizer, SentencePieceProcessor(model_file=paths[1])


def reference_alignment(text, hf_tokenizer, sp_model):
    a = hf_tokenizer.encode(f" {text}", add_special_tokens=False)
    b_ids = sp_model.encode(text or "")
    b_bytes = [
        (
            bytes([int(piece[1:-1], 16)])
            if sp_model.is_byte(i)
            else piece.replace("▁", " ").encode()
        )
        for i, piece in zip(b_ids, map(sp_model.id_to_piece, b_ids))
    ]
    if not text or b"".join(b_bytes) != f" {text}".encode():
        return [[]] * 6
    # Byte-level tokens use one character per byte, so string length equals byte length.
    sizes = [list(map(len, a.tokens)), list(map(len, b_bytes))]
    byte_to_token = (
        [token for token, size in enumerate(side) for _ in range(size)]
        for side in sizes
    )
    links = sorted(set(zip(*byte_to_token)))
    shared_offsets = set(accumulate(sizes[0])) & set(accumulate(sizes[1]))
    group_ends = (
        [n for n, end in enumerate(accumulate(side), 1) if end in shared_offsets]
        for side in sizes
    )
    return [a.ids, b_ids, *map(list, zip(*links)), *group_ends]


def reference_statistics(rows, libraries):
    aligned = [(i, *reference_alignment(text, *libraries)) for i, text in rows]
    doc_pairs = [
        [(a[x], b[y]) for x, y in zip(xs, ys)] for _, a, b, xs, ys, _, _ in aligned
    ]
    counts = Counter(pair for pairs in doc_pairs for pair in pairs)
    max_counts = defaultdict(int)
    for (_, b_id), count in counts.items():
        max_counts[b_id] = max(max_counts[b_id], count)
    documents = []
    for (i, a, b, _, _, a_ends, b_ends), pairs in zip(aligned, doc_pairs):
        sides = (
            [",".join(map(str, ids[start:end])) for start, end in pairwise([0, *ends])]
            for ids, ends in ((a, a_ends), (b, b_ends))
        )
        serialized = ";".join(map("|".join, zip(*sides)))
        sums = sum(counts[p] == max_counts[p[1]] for p in pairs), sum(
            counts[p] for p in pairs
        )
        digest = serialized and hashlib.sha256(serialized.encode()).hexdigest()
        documents.append((i, len(a), len(b), len(a_ends), len(pairs), *sums, digest))
    return documents, [
        (*pair, n, n == max_counts[pair[1]]) for pair, n in counts.items()
    ]


@settings(max_examples=200, deadline=None)
@given(
    st.lists(
        st.text(st.sampled_from(" \n'se1é▁") | st.characters(codec="utf-8"), min_size=1)
    )
)
def test_encoders_match_tokenizer_libraries(encoders, libraries, texts):
    prefixed = [f" {text}" for text in texts]
    a, b = (
        encoder.encode(pa.array(prefixed, pa.string())).to_pylist()
        for encoder in encoders
    )
    assert a == [
        libraries[0].encode(text, add_special_tokens=False).ids for text in prefixed
    ]
    assert all(
        ids == libraries[1].encode(text) or "▁" in text for ids, text in zip(b, texts)
    )


def test_links_and_groups_match_byte_level_reference(spark, encoders, libraries):
    texts = [
        *EDGE_CASE_TEXTS,
        " ".join(generate_words(random.Random(1), 200_000, "ru")),
    ]
    actual = evaluate_expression(spark, texts, align_tokens("text", *encoders))
    assert [list(row) for row in actual] == [
        reference_alignment(text, *libraries) for text in texts
    ]


def test_aligned_groups_decode_to_same_bytes(spark, encoders):
    aligned = make_texts_df(spark, enumerate(EDGE_CASE_TEXTS)).withColumn(
        "both", align_tokens("text", *encoders)
    )
    sides = (
        split_by_alignment_groups(
            aligned.both[f"{side}_ids"], aligned.both[f"{side}_ends"]
        )
        for side in "ab"
    )
    for text, *groups in aligned.select("text", *sides).collect():
        a, b = (
            [b"".join(encoder.tokens.take(ids).to_pylist()) for ids in side]
            for encoder, side in zip(encoders, groups)
        )
        assert a == b
        assert b"".join(a).decode() == (f" {text}" if text and "▁" not in text else "")


@pytest.mark.parametrize("broadcast_pairs", [0, 40, 2**21])
def test_counts_are_independent_of_broadcast_limit(
    cramped, encoders, libraries, broadcast_pairs
):
    rng = random.Random(2)
    texts = EDGE_CASE_TEXTS + [
        " ".join(generate_words(rng, 30, lang)) for lang in ("en", "fr", "de") * 5
    ]
    rows = [*enumerate(texts), (None, "no id"), *[(99, "the same row")] * 150]
    docs = with_clashing_columns(make_texts_df(cramped, rows))
    corpus = AlignedCorpus(docs, *encoders, broadcast_pairs=broadcast_pairs)
    documents, pair_counts = reference_statistics(rows, libraries)
    assert Counter(corpus.documents.collect()) == Counter(documents)
    assert sorted(corpus.pair_counts.collect()) == sorted(pair_counts)


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_corpus_without_tokens_has_zero_counts(spark, encoders, rows):
    corpus = AlignedCorpus(make_texts_df(spark, rows), *encoders)
    assert sorted(corpus.documents.collect()) == [
        (i, 0, 0, 0, 0, 0, 0, "") for i, _ in rows
    ]
    assert corpus.pair_counts.isEmpty()


def test_alignment_query_matches_reference(spark, smallest_tables, libraries):
    docs = pq.read_table(f"{smallest_tables}/documents.parquet").to_pydict()
    expected, _ = reference_statistics(zip(docs["doc_id"], docs["text"]), libraries)
    assert sorted(
        queries.tokenizer_alignment(spark, smallest_tables).collect()
    ) == sorted(expected)
