"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

SYLLABLES = {
    "en": "th an ing er wh ly ed sh ou ea".split(),
    "fr": "eau é oi ment è eux ç ai que elle".split(),
    "de": "sch ü ung keit pf tz ä ver ge ein".split(),
    "ru": "ско жи ны пре ть ов ща ел мо да".split(),
}

# Column names that collide with the operators' internal columns or need quoting in SQL.
CLASHING_NAMES = (
    "id doc row label size rate copies target place load score n n_lines kept keep_runs "
    "text_hash name draw col _salt note _file _row turn a.b `quoted`"
).split()


def generate_words(rng: random.Random, n_words: int, lang: str = "en") -> list[str]:
    syllables = SYLLABLES[lang]
    return [
        "".join(rng.choices(syllables, k=rng.randint(2, 5))) for _ in range(n_words)
    ]


def mutate_words(rng: random.Random, words: Sequence[str], n_edits: int) -> list[str]:
    mutated = list(words)
    for index in rng.sample(range(len(mutated)), n_edits):
        mutated[index] = f"edit{rng.getrandbits(32)}"
    return mutated


def make_texts_df(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    return spark.createDataFrame(list(rows), "doc_id long, text string")


def with_clashing_columns(df: DataFrame) -> DataFrame:
    extra_columns = [
        F.lit(name).alias(name) for name in CLASHING_NAMES if name not in df.columns
    ]
    return df.select(
        "*", *extra_columns, F.create_map(F.lit(1), F.lit(2)).alias("unordered")
    )


def evaluate_expression(
    spark: SparkSession, texts: Sequence[str | None], column
) -> list:
    """Evaluate a column expression over ``text`` and return the results in input order."""
    df = with_clashing_columns(make_texts_df(spark, enumerate(texts)))
    return [value for _, value in sorted(df.select("doc_id", column).collect())]


def find_connected_components(
    ids: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    roots, edges = {i: i for i in ids}, list(edges)
    while unmerged_edges := [(a, b) for a, b in edges if roots[a] != roots[b]]:
        for a, b in unmerged_edges:
            roots[a] = roots[b] = min(roots[a], roots[b])
    return roots
