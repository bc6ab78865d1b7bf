"""Five-stage pipeline that converts raw documents into token IDs for training.

Each stage takes the SparkSession, the previous stage's output, and the table directory. All stages
except the last preserve the input columns, including any extra ones. Every stage returns an empty
DataFrame for empty input, and text is never truncated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gearwatch.llm import languages, mixing, near_duplicates, queries, repeated_lines
from gearwatch.staging import stage, cleanup_staged_tables


def filter_by_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, has no letters, or is not mostly in one known language.

    The language model is fitted on rows with a ``lang`` label. If there are none, all rows are kept.
    """
    return languages.filter_by_language_score(docs, languages.fit_language_model(docs))


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate long lines shared by five documents and recompute ``n_chars``.

    Each such line is kept only in the last document. No rows are dropped, even if their text becomes
    empty. Null text and the text of rows without an ID are left unchanged.
    """
    deduplicated_df = repeated_lines.drop_repeated_lines(docs)
    return deduplicated_df.withColumn("n_chars", F.length("text").cast("long"))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest ID in each near-duplicate group, and a single copy of any duplicate rows.

    Null and blank texts form one group. Rows without an ID are always kept.
    """
    return near_duplicates.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents so each source, including null, matches its target weight.

    Upsampled copies keep their ``doc_id``. Sources with no words are dropped.
    """
    return mixing.resample_documents(
        docs, queries.compute_cycled_rates(queries.compute_word_counts(docs))
    )


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row, treating null text as empty, and decode it for a round-trip checksum."""
    return queries.encode_documents(docs)


STAGES = [
    ("language_id", filter_by_language),
    ("line_dedup", deduplicate_lines),
    ("near_dedup", drop_near_duplicates),
    ("source_mix", mix_sources),
    ("bpe_encoding", encode_tokens),
]


@cleanup_staged_tables
def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet for the next stage."""
    docs = queries.documents(spark, sf_dir)
    for _, stage_fn in STAGES:
        docs = stage(stage_fn(spark, docs, sf_dir))
    return docs
