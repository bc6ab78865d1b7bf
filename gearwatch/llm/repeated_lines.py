"""Cross-document line deduplication using a range-partitioned sort of line hashes.

A line's key is the line with ASCII whitespace trimmed and A-Z lowercased. Only the key's 128-bit
hash, the document key and the line position are shuffled. The resulting bitmaps are attached to
the documents as annotations (see ``notes``), so text read from Parquet files is never shuffled.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gearwatch.llm.groups import with_group_aggregates
from gearwatch.llm.notes import (
    get_location_columns,
    with_annotations,
    with_row_locations,
)
from gearwatch.llm.ragged import sizes_to_segment_ids, find_run_offsets
from gearwatch.llm.texts import WHITE_SPACE, quoted_col, sanitize_text
from gearwatch.operators.relational import aggregate
from gearwatch.staging import stage, cleanup_staged_tables

_DOCUMENT_KEY = ["id", "text_hash"]


@dataclass(frozen=True)
class LineDedupRule:
    """Deduplicate keys of at least ``min_chars`` code points in at least ``min_documents`` documents.

    Only one document keeps the key: the largest id if ``keep_largest_id``, otherwise the smallest.
    That document keeps every occurrence if ``keep_repeats``, otherwise only the first.
    """

    min_chars: int = 40
    min_documents: int = 5
    keep_largest_id: bool = True
    keep_repeats: bool = True


@cleanup_staged_tables
def build_keep_bitmaps(
    docs: DataFrame,
    rule: LineDedupRule = LineDedupRule(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return ``doc_id``, ``text_hash`` and ``keep_runs`` for each document with lines to drop.

    ``keep_runs`` is a run-length encoded bitmap: alternating counts of kept and dropped lines, with
    all remaining lines kept. Texts are read in full, and null or empty text counts as one empty
    line. Rows that share an id count as one document but get a bitmap for each distinct text. Rows
    with a null id are neither counted nor deduplicated. Empty input returns an empty result.

    Documents read from Parquet files get one bitmap per row, along with the row's location.
    """
    staged_lines = stage(_occurrences(docs, rule, id_col, text_col))
    occurrences = staged_lines.drop(*get_location_columns(staged_lines))
    id_order = F.desc("id") if rule.keep_largest_id else F.asc("id")
    sort_keys = ["high", "low", id_order, "position"]
    sorted_lines = occurrences.repartitionByRange(*sort_keys).sortWithinPartitions(
        *sort_keys
    )
    schema = occurrences.withColumn("decided", F.lit(True)).schema
    candidates = stage(
        sorted_lines.mapInArrow(
            lambda batches: (_find_batch_duplicates(b, rule) for b in batches), schema
        )
    )

    dropped = candidates.where("decided").unionByName(
        _find_boundary_duplicates(candidates, rule)
    )
    positions = aggregate(
        dropped, _DOCUMENT_KEY, "sort_array(collect_set(position)) AS p"
    )
    # The bitmap flips at the start and end of each run of dropped lines.
    flips_expr = """array_compact(flatten(transform(p, (line, i) -> array(
        IF(get(p, i - 1) <=> line - 1, NULL, line), IF(get(p, i + 1) <=> line + 1, NULL, line + 1)
    ))))"""
    runs_expr = "transform(flips, (line, i) -> line - coalesce(get(flips, i - 1), 0))"
    flips_df = positions.withColumn("flips", F.expr(flips_expr))
    location_cols = get_location_columns(staged_lines)
    if location_cols:
        flips_df = flips_df.join(
            staged_lines.select(*_DOCUMENT_KEY, *location_cols).distinct(),
            _DOCUMENT_KEY,
        )
    return stage(
        flips_df.selectExpr(
            "id AS doc_id", "text_hash", f"{runs_expr} AS keep_runs", *location_cols
        )
    )


def apply_keep_bitmaps(
    docs: DataFrame, bitmaps: DataFrame, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Return each row of ``docs`` as the struct ``doc``, with ``n_lines``, ``n_dropped`` and
    ``kept_text`` (the remaining lines joined by LF). Null text stays null. ``bitmaps`` must have
    been built from the same ``docs``.
    """
    rows = with_row_locations(
        docs,
        quoted_col(id_col).alias("doc_id"),
        F.xxhash64(quoted_col(text_col)).alias("text_hash"),
        F.struct(*map(quoted_col, docs.columns)).alias("doc"),
    )
    annotated = with_annotations(
        rows, bitmaps.withColumnRenamed("keep_runs", "note"), rows.columns[:2]
    )
    text = F.col("doc")[text_col]
    drop_mask = F.flatten(
        F.transform(
            "note", lambda run_length, i: F.array_repeat(i % 2 == 1, run_length)
        )
    )
    split_docs = annotated.select(
        "doc",
        F.split(sanitize_text(text), "\n").alias("lines"),
        drop_mask.alias("goes"),
    )
    kept_text = F.expr(
        r"array_join(zip_with(lines, goes, (line, go) -> IF(go, NULL, line)), '\n')"
    )
    return split_docs.select(
        "doc",
        F.expr("bigint(size(lines)) AS n_lines"),
        F.expr("bigint(nvl(array_size(array_remove(goes, false)), 0)) AS n_dropped"),
        F.when(text.isNotNull(), F.coalesce(kept_text, text)).alias("kept_text"),
    )


def drop_repeated_lines(
    docs: DataFrame,
    rule: LineDedupRule = LineDedupRule(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Remove repeated lines from ``docs``, preserving all rows and all other columns."""
    deduplicated = apply_keep_bitmaps(
        docs, build_keep_bitmaps(docs, rule, id_col, text_col), id_col, text_col
    )
    columns = {name: F.col("doc")[name] for name in docs.columns} | {
        text_col: F.col("kept_text")
    }
    return deduplicated.select(
        *(column.alias(name) for name, column in columns.items())
    )


def _occurrences(
    docs: DataFrame, rule: LineDedupRule, id_col: str, text_col: str
) -> DataFrame:
    """Return one row per line of at least ``min_chars``, with its hash split into ``high`` and ``low``."""
    rows = with_row_locations(
        docs.where(quoted_col(id_col).isNotNull()),
        quoted_col(id_col).alias("id"),
        F.xxhash64(quoted_col(text_col)).alias("text_hash"),
        sanitize_text(text_col).alias("text"),
    )
    doc_cols = [*_DOCUMENT_KEY, *get_location_columns(rows)]
    lines = rows.select(
        *doc_cols, F.posexplode(F.split("text", "\n")).alias("position", "line")
    )
    trimmed = lines.withColumn("line", F.btrim("line", F.lit(WHITE_SPACE.decode())))
    long_lines = trimmed.where(F.length("line") >= rule.min_chars)
    # lower() is much faster than translate() but also changes non-ASCII letters.
    key = F.when(F.length("line") == F.octet_length("line"), F.lower("line")).otherwise(
        F.translate("line", string.ascii_uppercase, string.ascii_lowercase)
    )
    hash_exprs = (f"xxhash64('{half}', key) AS {half}" for half in ("high", "low"))
    return long_lines.withColumn("key", key).selectExpr(
        *doc_cols, "position", *hash_exprs
    )


def _find_batch_duplicates(
    batch: pa.RecordBatch, rule: LineDedupRule
) -> pa.RecordBatch:
    """Return the duplicate line occurrences to drop from a sorted batch.

    The first and last key may span other batches and partitions, as very frequent lines do. Their
    rows are passed through with ``decided`` set to false.
    """
    high, low, ids, position = (
        batch[name].to_numpy(zero_copy_only=False)
        for name in ("high", "low", "id", "position")
    )
    run_offsets = find_run_offsets(high, low)
    run_ids = sizes_to_segment_ids(np.diff(run_offsets))
    run_starts = run_offsets[run_ids]
    doc_counts = np.diff(np.searchsorted(find_run_offsets(high, low, ids), run_offsets))
    is_duplicate = ids != ids[run_starts]
    if not rule.keep_repeats:
        is_duplicate |= position != position[run_starts]
    is_decided = (run_ids > 0) & (run_ids < len(doc_counts) - 1)
    should_drop = is_duplicate & (doc_counts[run_ids] >= rule.min_documents)
    return batch.append_column("decided", pa.array(is_decided)).filter(
        should_drop | ~is_decided
    )


def _find_boundary_duplicates(candidates: DataFrame, rule: LineDedupRule) -> DataFrame:
    """Return the occurrences to drop for keys at batch boundaries (two keys per batch)."""
    agg_func, sign = ("max", "-") if rule.keep_largest_id else ("min", "")
    with_key_stats = with_group_aggregates(
        candidates.where("NOT decided"),
        ["high", "low"],
        f"{agg_func}(struct(id, {sign}position AS at)) AS keeper",
        "count(DISTINCT id) AS documents",
        having=f"documents >= {rule.min_documents}",
    )
    repeat_condition = "false" if rule.keep_repeats else "position != abs(keeper.at)"
    return with_key_stats.where(f"id != keeper.id OR {repeat_condition}").select(
        candidates.columns
    )
