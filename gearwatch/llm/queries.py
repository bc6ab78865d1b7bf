"""Predefined corpus queries: ``query(spark, data_dir)`` returns a DataFrame.

``data_dir`` contains the Parquet tables ``documents`` (doc_id, text, lang, source, n_chars),
``labels`` (doc_id, quality) and ``embeddings`` (vec_id, embedding, label). Every query does a full
scan of its input tables.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gearwatch.llm import languages, licenses, mixing, quality, repeated_lines, tokens
from gearwatch.llm.alignment import AlignedCorpus
from gearwatch.llm.centroids import ClusterSettings, build_cluster_report
from gearwatch.llm.encoders import load_encoder
from gearwatch.llm.hamming_search import find_nearest_codes, binarize_vector
from gearwatch.llm.near_duplicates import find_duplicate_clusters
from gearwatch.llm.similar_vectors import find_similar_vector_components
from gearwatch.llm.texts import sanitize_text
from gearwatch.llm.vocabulary import Vocabulary
from gearwatch.sources.tables import table_path
from gearwatch.staging import stage, cleanup_staged_tables

CONTEXT_TOKENS = 1024
SOURCE_WEIGHTS = (5, 2, 1)
BASE_PHRASES = ("under the mit license", "apache license version 2", "cc by nc")
ALIGNED_TOKENIZERS = ("byte_bpe_50k.json", "piece_bpe_32k.model")


def get_reference_sql(name: str) -> str:
    """Return the DuckDB SQL that defines the expected result of the query ``name``."""
    return (Path(__file__).parent / "sql" / f"{name}.sql").read_text(encoding="utf-8")


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "documents"))


def embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "embeddings"))


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster exact and near-duplicate documents (five-word shingles, similarity >= 0.8)."""
    return find_duplicate_clusters(documents(spark, data_dir))


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize line deduplication: long lines in 5+ documents are kept only in the last one."""
    docs = documents(spark, data_dir).select("doc_id", "text")
    deduplicated = repeated_lines.apply_keep_bitmaps(
        docs, repeated_lines.build_keep_bitmaps(docs)
    )
    digest = F.sha2(F.coalesce("kept_text", F.lit("")), 256).alias("kept_sha256")
    return deduplicated.select("doc.doc_id", "n_lines", "n_dropped", digest)


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bytes and tokens per document and flag those over the 1,024-token context limit."""
    counts = documents(spark, data_dir).select(
        "doc_id",
        F.octet_length(sanitize_text("text")).cast("long").alias("n_bytes"),
        tokens.token_count("text", Vocabulary.load()).alias("n_tokens"),
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def compute_word_counts(docs: DataFrame) -> DataFrame:
    """Return a staged table of each row's ``doc_id``, ``source`` and word count (``size``)."""
    return stage(
        docs.select("doc_id", "source", mixing.word_count(F.col("text")).alias("size"))
    )


@cleanup_staged_tables
def compute_cycled_rates(sized: DataFrame) -> DataFrame:
    """Compute mixing rates from ``compute_word_counts``, weighting sources 5, 2, 1, 5, ... in order."""
    sources = mixing.compute_source_sizes(sized, F.col("size"))
    rates = mixing.compute_mixing_rates(
        mixing.with_cycled_weights(sources, SOURCE_WEIGHTS)
    )
    return mixing.with_best_draws(sized, rates, F.col("size"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words sampled per document in a weighted source mix (at most three copies)."""
    word_counts = compute_word_counts(documents(spark, data_dir))
    return mixing.with_copy_counts(
        word_counts, compute_cycled_rates(word_counts)
    ).selectExpr(
        "doc.doc_id",
        "doc.size",
        "source_size",
        "target",
        "doc.size * copies AS taken",
        "copies",
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's link count (same label, cosine >= 0.93), component and keep flag."""
    return find_similar_vector_components(
        embeddings(spark, data_dir), group_col="label"
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each document's licenses and locate the three notices in ``BASE_PHRASES``.

    Licenses referenced within another license's text are not labeled. ``score`` is 0.5 for a
    mention, 0.9 for an SPDX tag, and the matched fraction for a header or full license text.
    """

    def join_labels(spans: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(spans.label)), ",")

    scanned = documents(spark, data_dir).select(
        "doc_id", licenses.find_license_spans("text").alias("s")
    )
    spans = F.col("s.spans")
    base_spans = F.filter(spans, lambda span: span.template.isin(*BASE_PHRASES))
    return scanned.select(
        "doc_id",
        "s.n_words",
        F.size(base_spans).cast("long").alias("n_base"),
        F.array_min(base_spans.first_word).alias("first_word"),
        F.array_max(base_spans.first_word).alias("last_word"),
        join_labels(base_spans).alias("base_labels"),
        join_labels(
            F.concat(base_spans, F.filter(spans, lambda s: s.confidence > 0))
        ).alias("labels"),
        F.coalesce(F.array_max(spans.confidence), F.lit(0.0)).alias("score"),
    )


def hamming_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 10 nearest neighbors of every 50th vector by Hamming distance on sign bits."""
    codes = embeddings(spark, data_dir).withColumn(
        "code", binarize_vector(F.col("embedding"))
    )
    return find_nearest_codes(codes.where("vec_id % 50 = 0"), codes, k=10)


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    docs = documents(spark, data_dir)
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    prediction = languages.detect_language(
        "text", languages.fit_language_model(docs.where(~held_out))
    )
    return docs.select(
        "doc_id", held_out.alias("held_out"), prediction.alias("found")
    ).selectExpr(
        "doc_id",
        "held_out",
        "found.lang AS lang_pred",
        "found.score",
        "size(found.spans) n_spans",
    )


def encode_documents(docs: DataFrame, keep_ids: bool = True) -> DataFrame:
    """Return each row's token count, digests of its ids and decoded text, and optionally the ids."""
    vocabulary = Vocabulary.load()
    encoded = tokens.summarize_encoding(
        tokens.encode("text", vocabulary), vocabulary, keep_ids
    )
    return docs.select("doc_id", encoded.alias("encoded")).select("doc_id", "encoded.*")


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return digests of each document's token ids and decoded text."""
    return encode_documents(documents(spark, data_dir), keep_ids=False)


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's cluster assignment (16 clusters, 3 iterations) and centroid digest."""
    report = build_cluster_report(
        embeddings(spark, data_dir), ClusterSettings(dimensions=64)
    )
    digest = F.sha2(F.array_join("centroid", ","), 256)
    return report.withColumn("centroid_sha256", digest).drop("centroid")


@cleanup_staged_tables
def tokenizer_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align each document's byte-level and SentencePiece tokens and score how typical the result is."""
    paths = (
        os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ALIGNED_TOKENIZERS
    )
    return AlignedCorpus(
        documents(spark, data_dir), *map(load_encoder, paths)
    ).documents


@cleanup_staged_tables
def quality_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict document quality with a ranking model, holding out a third of the labels."""
    docs = documents(spark, data_dir)
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    labels = spark.read.parquet(table_path(data_dir, "labels")).select(
        "doc_id", "quality"
    )
    labels = labels.where(~held_out).join(docs.select("doc_id"), "doc_id", "left_semi")
    weights = quality.fit_weights(docs, quality.preferences_from_labels(labels))

    strengths = stage(
        docs.select("doc_id", quality.quality_score("text", weights).alias("strength"))
    )
    score = quality.score(
        F.col("strength"), quality.compute_threshold_from_labels(strengths, labels)
    )
    predicted = (score >= 0.5).cast("int").alias("predicted")
    return strengths.select(
        "doc_id", held_out.alias("held_out"), score.alias("score"), predicted
    )
