import random
from collections import Counter, defaultdict

import pytest

from gearwatch.llm.repeated_lines import (
    LineDedupRule,
    drop_repeated_lines,
    build_keep_bitmaps,
)
from tests.llm.corpus import generate_words, make_texts_df, with_clashing_columns
from tests.sessions import session_with_low_limits

FOOTER = "This footer is made up and stands under many documents."


def reference_line_deduplication(rows, rule):
    def normalize(line):
        return line.encode().strip().lower().decode()

    doc_ids_by_line = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n") if doc_id is not None else ():
            doc_ids_by_line[normalize(line)].add(doc_id)

    def filter_lines(doc_id, text):
        seen = set()
        for line in text.split("\n"):
            ids = doc_ids_by_line[normalize(line)]
            if len(normalize(line)) < rule.min_chars or len(ids) < rule.min_documents:
                yield line
            elif doc_id == (max(ids) if rule.keep_largest_id else min(ids)):
                if rule.keep_repeats or normalize(line) not in seen:
                    yield line
            seen.add(normalize(line))

    return [
        (i, t if None in (i, t) else "\n".join(filter_lines(i, t))) for i, t in rows
    ]


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(1)
    pool = [" ".join(generate_words(rng, rng.randint(3, 9))) for _ in range(150)]
    pool += [
        "",
        "é" * 39,
        "é" * 40,
        "É" * 40,
        f" {FOOTER}",
        f" \t{FOOTER.upper()}\r",
    ] * 3
    pool += [FOOTER] * 80
    rows = [
        (i - 20, "\n".join(rng.choices(pool, k=rng.randint(1, 14)))) for i in range(150)
    ]
    rows += [
        (200, None),
        (201, ""),
        (202, "\n"),
        (None, FOOTER),
        rows[5],
        (7, FOOTER + "\nother"),
    ]
    return [
        *rows,
        (-99, "\n".join(rng.choices(pool, k=50_000))),
        (300, f"{FOOTER}\n" * 3),
    ]


@pytest.mark.parametrize(
    "rule",
    [LineDedupRule(), LineDedupRule(0, 1, keep_largest_id=False, keep_repeats=False)],
    ids=str,
)
@pytest.mark.parametrize("cramped", [False, True])
def test_line_deduplication_matches_reference(spark, rows, rule, cramped):
    if cramped:
        spark = session_with_low_limits(spark)
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 700)
    df = with_clashing_columns(make_texts_df(spark, rows))
    deduplicated_df = drop_repeated_lines(df, rule)
    assert deduplicated_df.dtypes == df.dtypes
    actual = deduplicated_df.select("doc_id", "text").collect()
    assert Counter(map(tuple, actual)) == Counter(
        reference_line_deduplication(rows, rule)
    )


def test_bitmaps_are_run_length_encoded_and_require_min_documents(spark):
    four_docs = [
        (1, f"a\nb\n{FOOTER}\n{FOOTER}\nc\n{FOOTER}\nd"),
        *((i, FOOTER) for i in (2, 3, 4, 4)),
    ]
    assert build_keep_bitmaps(make_texts_df(spark, four_docs)).collect() == []
    bitmaps_df = build_keep_bitmaps(
        make_texts_df(spark, [*four_docs, (5, FOOTER)])
    ).select("doc_id", "keep_runs")
    assert dict(bitmaps_df.collect()) == {
        1: [2, 2, 1, 1],
        2: [0, 1],
        3: [0, 1],
        4: [0, 1],
    }


def test_empty_input_returns_no_rows(spark):
    assert drop_repeated_lines(make_texts_df(spark, [])).collect() == []
