import random
import re

import pyarrow.parquet as pq
from hypothesis import given, settings
from hypothesis import strategies as st

from gearwatch.llm.licenses import (
    NOTICES,
    LicenseTemplate,
    find_license_spans,
    load_standard_templates,
)
from gearwatch.llm.queries import BASE_PHRASES, license_scan
from gearwatch.llm.suffix_automaton import SuffixAutomaton
from tests.llm.corpus import (
    mutate_words,
    generate_words,
    make_texts_df,
    evaluate_expression,
)

LICENSE_TEXTS = {
    template.name: template.text
    for template in load_standard_templates()
    if not template.exact
}
TOKENS = st.lists(st.integers(0, 2), max_size=14)


def tokenize_words(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


@settings(max_examples=400, deadline=None)
@given(
    st.lists(TOKENS, max_size=4),
    st.lists(st.integers(0, 3), max_size=20),
    st.integers(1, 3),
)
def test_suffix_automaton_finds_all_maximal_matches(templates, text, min_length):
    expected, max_lengths = [], [0] * len(text)
    for template_index, template in enumerate(templates):
        for end in range(1, len(text) + 1):
            for template_end in range(1, len(template) + 1):
                lengths = range(min(end, template_end) + 1)
                length = max(
                    n
                    for n in lengths
                    if text[end - n : end] == template[template_end - n : template_end]
                )
                max_lengths[end - 1] = max(max_lengths[end - 1], length)
                can_extend = (
                    end < len(text)
                    and text[end : end + 1] == template[template_end : template_end + 1]
                )
                if length >= min_length and not can_extend:
                    expected.append((template_index, end, template_end, length))
    automaton = SuffixAutomaton(templates, min_length)
    assert [length for _, length in automaton.matching_statistics(text)] == max_lengths
    assert sorted(automaton.maximal_matches(text)) == sorted(expected)


def test_finds_all_notice_occurrences(spark):
    rng = random.Random(1)
    parts = "Under the|MIT|license|the|CC-BY|nc|é|Apache License,|Version 2".split("|")
    texts = [rng.choice(" \n_").join(rng.choices(parts, k=40)) for _ in range(100)]
    texts += [
        None,
        "",
        "...",
        "under the",
        "MIT license",
        "cc by nc",
        "cc by nc",
        "cc by nc",
    ]
    texts += [" ".join(generate_words(rng, 300_000)) + " under the MIT license"]
    notices = {
        t.name: tokenize_words(t.text) for t in load_standard_templates() if t.exact
    }
    for text, result in zip(
        texts, evaluate_expression(spark, texts, find_license_spans("text"))
    ):
        words = tokenize_words(text)
        expected = [
            (start, name)
            for start, word in enumerate(words)
            for name, phrase in notices.items()
            if word == phrase[0] and words[start : start + len(phrase)] == phrase
        ]
        assert result.n_words == len(words)
        assert [(span.first_word, span.template) for span in result.spans] == expected


def test_distinguishes_similar_license_texts(spark):
    filler = " ".join(generate_words(random.Random(2), 50))
    texts = [
        f"{filler}\n" + text.replace("\n", "\n * ") + filler
        for text in LICENSE_TEXTS.values()
    ]
    for (name, text), result in zip(
        LICENSE_TEXTS.items(),
        evaluate_expression(spark, texts, find_license_spans("text")),
    ):
        n_words = len(tokenize_words(text))
        full_text_spans = [
            span[1:] for span in result.spans if span.template.endswith(".txt")
        ]
        assert full_text_spans == [
            (name.split(".")[0], 50, 50 + n_words, 0, n_words, 1.0, 1.0)
        ]


def test_chains_matches_across_edits_but_not_out_of_order(spark):
    rng = random.Random(3)
    words = [word.decode() for word in tokenize_words(LICENSE_TEXTS["mit.txt"])]
    edited = mutate_words(rng, words[:80], 4) + generate_words(rng, 15) + words[90:]
    reordered = [
        word for start in range(160, -1, -20) for word in words[start : start + 20]
    ]
    texts = [
        " ".join(variant) for variant in (edited, words * 2, words[:60], reordered)
    ]
    spans = [
        result.spans
        for result in evaluate_expression(spark, texts, find_license_spans("text"))
    ]
    assert [span.label for span in spans[0]] == ["mit"]
    assert 0.85 < spans[0][0].coverage <= (len(words) - 14) / len(words)
    assert [(span.first_word, span.coverage) for span in spans[1]] == [
        (0, 1),
        (len(words), 1),
    ]
    assert spans[2:] == [[], []]


def test_custom_template_handles_overlapping_matches_and_empty_input(spark):
    spans_col = find_license_spans(
        "text", [LicenseTemplate("refrain", "song", "la la", exact=True)]
    )
    assert [
        span.first_word
        for span in evaluate_expression(spark, ["La la la"], spans_col)[0].spans
    ] == [0, 1]
    assert evaluate_expression(spark, [None, ""], spans_col) == [(0, [])] * 2
    assert evaluate_expression(spark, [], spans_col) == []


def test_labels_ignore_shared_boilerplate_and_license_cross_references(spark, tmp_path):
    # Synthetic license headers that reuse the wording of real licenses.
    synthetic_headers = [
        LICENSE_TEXTS["apache-2.txt"].replace(
            "Apache License, Version 2.0", "Example License, Version 7"
        ),
        LICENSE_TEXTS["gpl-3.txt"].replace("version 3", "version 1"),
    ]
    cases = {text: (name.split(".")[0], 1.0) for name, text in LICENSE_TEXTS.items()}
    cases |= dict.fromkeys(synthetic_headers, ("", 0.0)) | {
        "// SPDX-License-Identifier: GPL-3.0-only": ("gpl-3", 0.9),
        "# SPDX-License-Identifier: LGPL-2.1-or-later": ("lgpl", 0.9),
        "a talk about the GNU Affero General Public License": ("agpl", 0.5),
        LICENSE_TEXTS["mpl-2.full.txt"] + "Pictures: CC BY-SA": ("cc-by-sa,mpl-2", 1.0),
    }
    make_texts_df(spark, enumerate(cases)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    actual = sorted(license_scan(spark, str(tmp_path)).collect())
    assert [(row.labels, row.score) for row in actual] == list(cases.values())


def test_license_scan_base_columns_match_naive_search(spark, smallest_tables):
    expected = []
    for doc in pq.read_table(f"{smallest_tables}/documents.parquet").to_pylist():
        words, matches = tokenize_words(doc["text"]), []
        for phrase, pattern in zip(BASE_PHRASES, map(tokenize_words, BASE_PHRASES)):
            matches += [
                (pos, phrase)
                for pos in range(len(words))
                if words[pos : pos + len(pattern)] == pattern
            ]
        starts = [agg([pos for pos, _ in matches], default=None) for agg in (min, max)]
        labels = ",".join(sorted({NOTICES[phrase] for _, phrase in matches}))
        expected.append((doc["doc_id"], len(words), len(matches), *starts, labels))
    actual = sorted(row[:6] for row in license_scan(spark, smallest_tables).collect())
    assert actual == sorted(expected) and any(row[2] for row in actual)
