"""Token alignment between two tokenizers, A and B, applied to the same texts.

A link is an A token and a B token whose byte spans overlap. A group is a run of tokens between two
consecutive boundaries shared by both tokenizers. Corpus-wide link counts per id pair give a mapping
between the vocabularies, which is needed to transfer a model to a new tokenizer.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from gearwatch.kernels.arrays import to_list_array
from gearwatch.llm.encoders import Encoder
from gearwatch.llm.ragged import (
    sizes_to_offsets,
    sizes_to_segment_ids,
    find_run_offsets,
)
from gearwatch.llm.texts import (
    cut,
    get_bytes_and_offsets,
    quoted_col,
    apply_text_kernel,
    iter_chunk_slices,
)
from gearwatch.operators.relational import aggregate, join_staged_lookup
from gearwatch.staging import stage

_ALIGNMENT_TYPE = pa.struct(
    dict.fromkeys(
        ["a_ids", "b_ids", "link_a", "link_b", "a_ends", "b_ends"], pa.list_(pa.int32())
    )
)
_COUNT_FIELDS = {
    "n_a": "a_ids",
    "n_b": "b_ids",
    "n_groups": "a_ends",
    "n_links": "link_a",
}
_SUMMARY_TYPE = pa.struct(
    dict.fromkeys(_COUNT_FIELDS, pa.int64())
    | {"groups_sha256": pa.string(), "pairs": pa.binary(), "times": pa.binary()}
)
# Separator after an id in serialized groups: within a side, after A, after B, and at end of text.
_SEPARATORS = (",", "|", ";", "")
_CHUNK_BYTES = 2 * 2**20
_PAIR_BYTES_PER_BATCH = 8 * 2**20


def align_tokens(text: Column | str, a_encoder: Encoder, b_encoder: Encoder) -> Column:
    """Tokenize the text, prefixed with a space, with both encoders and align the tokens.

    Returns a struct of arrays: token ids (``a_ids``, ``b_ids``), the token positions of each link
    in order (``link_a``, ``link_b``), and each group's exclusive end (``a_ends``, ``b_ends``).

    All arrays are empty if the text is null or empty, or if either tokenization does not round-trip
    exactly. Texts are never truncated. Rows are processed independently, so duplicate rows, empty
    tables and extra columns need no special handling.
    """

    def align_batch(texts: pa.Array) -> pa.Array:
        prefixed = pc.binary_join_element_wise(b"", texts.cast(pa.binary()), b" ")
        prefixed = pc.if_else(pc.equal(prefixed, b" "), b"", prefixed).cast(
            pa.large_binary()
        )
        a_ids, b_ids = a_encoder.encode(prefixed), b_encoder.encode(prefixed)
        is_lossless = pc.and_(
            pc.equal(_ids_to_bytes(a_ids, a_encoder), prefixed),
            pc.equal(_ids_to_bytes(b_ids, b_encoder), prefixed),
        )
        if is_lossless.false_count:
            a_ids, b_ids = (
                pc.if_else(is_lossless, ids, pa.scalar([], ids.type))
                for ids in (a_ids, b_ids)
            )
        links = _compute_links_and_groups(
            _spans(a_ids, a_encoder), _spans(b_ids, b_encoder), len(texts)
        )
        return pa.StructArray.from_arrays([a_ids, b_ids, *links], type=_ALIGNMENT_TYPE)

    return apply_text_kernel(
        align_batch, _ALIGNMENT_TYPE, text, _CHUNK_BYTES, once=True
    )


def split_by_alignment_groups(values: Column, ends: Column) -> Column:
    """Split one side's array of per-token values at that side's group ``ends``.

    Corresponding groups on both sides cover the same bytes. Use this to compare their ids, or to
    sum a teacher's log-probabilities for a student that uses the other tokenizer. Both arguments
    must be columns that have already been selected. A row with no tokens has no groups.
    """

    def slice_group(end: Column, index: Column) -> Column:
        start = F.coalesce(F.get(ends, index - 1), F.lit(0))
        return F.slice(values, start + 1, end - start)

    return F.transform(ends, slice_group)


@dataclass(frozen=True)
class AlignedCorpus:
    """Lazily computed link statistics over all rows of ``docs``.

    Texts are tokenized once. All rows are counted, including duplicates and rows with a null id,
    and empty input gives empty results. Only ``id_col`` and ``text_col`` are read. Counts for at
    most ``broadcast_pairs`` id pairs are broadcast; this limit does not affect the results.
    """

    docs: DataFrame
    a: Encoder
    b: Encoder
    id_col: str = "doc_id"
    text_col: str = "text"
    broadcast_pairs: int = 2**21

    @property
    def pair_counts(self) -> DataFrame:
        """Link ``count`` per ``a_id`` and ``b_id``, with ``is_best`` marking the pairs that have
        the highest count for their B id.
        """
        vocab_size = len(self.a.tokens)
        id_exprs = (
            f"int(pair % {vocab_size}) AS a_id",
            f"int(pair DIV {vocab_size}) AS b_id",
        )
        return self._counts.selectExpr(*id_exprs, "count", "is_best")

    @cached_property
    def documents(self) -> DataFrame:
        """Per-row statistics: ``doc_id``, ``n_a``, ``n_b``, ``n_groups``, ``n_links``, ``n_best``
        (links whose pair ``is_best``, including ties), ``count_sum`` (pair counts summed over all
        links) and ``groups_sha256`` (digest of the groups serialized as ``a1,a2|b1;a3|b2,b3``, or
        an empty string if there are no tokens).

        Frequent pairs use a map-side broadcast lookup. Only the remaining rare pairs are joined.
        """
        min_count = self._least_broadcast_count()
        partial_stats = stage(
            _lookup_pair_counts(
                self._summaries, self._counts, min_count, self._pair_type
            )
        )
        rare_pairs = join_staged_lookup(
            partial_stats.selectExpr(
                "row", "inline(arrays_zip(pairs, times)) AS (pair, times)"
            ),
            stage(self._counts.where(F.col("count") < min_count)),
            ["pair"],
            counted="count",
        )
        agg_exprs = (
            "sum(times * int(is_best)) AS more_best",
            "sum(times * count) AS more_counts",
        )
        return partial_stats.join(
            aggregate(rare_pairs, ["row"], *agg_exprs), "row", "left"
        ).selectExpr(
            "doc_id",
            *_COUNT_FIELDS,
            "n_best + nvl(more_best, 0) AS n_best",
            "count_sum + nvl(more_counts, 0) AS count_sum",
            "groups_sha256",
        )

    @property
    def _pair_type(self) -> np.dtype:
        return np.min_scalar_type(len(self.a.tokens) * len(self.b.tokens))

    @cached_property
    def _summaries(self) -> DataFrame:
        summary = _summarize_alignment(
            align_tokens(self.text_col, self.a, self.b), self.a, self.b, self._pair_type
        )
        summary_df = self.docs.select(
            quoted_col(self.id_col).alias("doc_id"), summary.alias("summary")
        )
        return stage(
            summary_df.selectExpr(
                "monotonically_increasing_id() AS row", "doc_id", "summary.*"
            )
        )

    @cached_property
    def _counts(self) -> DataFrame:
        pair_type = self._pair_type

        def count_pairs(batch: pa.RecordBatch) -> pa.RecordBatch:
            pairs, occurrences, _ = _unpack_pair_counts(batch, pair_type)
            codes, unique_pairs = pd.factorize(pairs)
            totals = np.bincount(codes, occurrences).astype(np.int64)
            return pa.record_batch({"pair": unique_pairs, "times": totals})

        packed_df = self._summaries.select("pairs", "times")
        partial_counts = packed_df.mapInArrow(
            lambda batches: map(count_pairs, _split_batches(batches)),
            "pair long, times long",
        )
        # Each window partition holds one B id, so its size is bounded by A's vocabulary size.
        is_best_expr = f"count = max(count) OVER (PARTITION BY pair DIV {len(self.a.tokens)}) AS is_best"
        return stage(
            aggregate(partial_counts, ["pair"], "sum(times) AS count").selectExpr(
                "*", is_best_expr
            )
        )

    def _least_broadcast_count(self) -> int:
        """Return the lowest power-of-two count threshold met by at most ``broadcast_pairs`` pairs."""
        histogram = self._counts.groupBy(F.length(F.bin("count"))).count().collect()
        total_pairs = 0
        for bits, n_pairs in sorted(histogram, reverse=True):
            total_pairs += n_pairs
            if total_pairs > self.broadcast_pairs:
                return 2**bits
        return 1


def _ids_to_bytes(ids: pa.ListArray, encoder: Encoder) -> pa.Array:
    data, offsets = get_bytes_and_offsets(encoder.tokens.take(ids.values))
    return cut(data, offsets[ids.offsets.to_numpy()])


def _spans(ids: pa.ListArray, encoder: Encoder) -> pd.DataFrame:
    """Return each token's byte span. Offsets accumulate across texts to keep ``start`` sorted."""
    sizes = ids.value_lengths().to_numpy()
    offsets = sizes_to_offsets(
        np.diff(get_bytes_and_offsets(encoder.tokens)[1])[ids.flatten().to_numpy()]
    )
    token_indices = np.arange(len(offsets) - 1, dtype=np.int32)
    positions = token_indices - np.repeat(
        sizes_to_offsets(sizes)[:-1].astype(np.int32), sizes
    )
    columns = {
        "doc": sizes_to_segment_ids(sizes),
        "start": offsets[:-1],
        "end": offsets[1:],
    }
    return pd.DataFrame(
        columns | {"token": token_indices, "place": positions}, copy=False
    )


def _find_covering_tokens(spans: pd.DataFrame, other_spans: pd.DataFrame) -> np.ndarray:
    """For each span, return the index of the token in ``other_spans`` containing its first byte."""
    left = spans[["doc", "start"]]
    right = other_spans[["doc", "start", "token"]]
    return pd.merge_asof(left, right, on="start", by="doc")["token"].to_numpy(np.int32)


def _compute_links_and_groups(
    a_spans: pd.DataFrame, b_spans: pd.DataFrame, n_texts: int
) -> list[pa.ListArray]:
    """Compute the link positions and group ends for each text.

    When two tokens overlap, one contains the other's start; both do if their starts are equal.
    """
    covering_a = _find_covering_tokens(a_spans, b_spans)
    covering_b = _find_covering_tokens(b_spans, a_spans)
    b_starts_later = (
        a_spans["start"].to_numpy()[covering_b] < b_spans["start"].to_numpy()
    )
    # The alignment is monotonic, so each side can be sorted independently.
    link_a = np.sort(
        np.concatenate([a_spans["token"], covering_b[b_starts_later]]), kind="stable"
    )
    link_b = np.sort(
        np.concatenate([covering_a, b_spans["token"].to_numpy()[b_starts_later]]),
        kind="stable",
    )
    is_group_end = (
        a_spans["end"].to_numpy()[link_a] == b_spans["end"].to_numpy()[link_b]
    )

    doc_indices = a_spans["doc"].to_numpy()[link_a]
    positions = a_spans["place"].to_numpy()[link_a], b_spans["place"].to_numpy()[link_b]
    n_links, n_groups = (
        np.bincount(indices, minlength=n_texts)
        for indices in (doc_indices, doc_indices[is_group_end])
    )
    return [
        *(to_list_array(p, n_links) for p in positions),
        *(to_list_array(p[is_group_end] + 1, n_groups) for p in positions),
    ]


def _summarize_alignment(
    alignment: Column, a_encoder: Encoder, b_encoder: Encoder, pair_type: np.dtype
) -> Column:
    """Return an alignment's sizes, digest, and distinct id pairs with their occurrence counts.

    When applied directly to ``align_tokens``, both UDFs run in the same Python worker.
    """
    a_vocab_size = len(a_encoder.tokens)
    b_vocab_size = len(b_encoder.tokens)

    def summarize_batch(alignments: pa.StructArray, id_strings: pa.Array) -> pa.Array:
        sizes = [
            alignments.field(name).value_lengths().cast(pa.int64())
            for name in _COUNT_FIELDS.values()
        ]
        a_ids, b_ids = (
            _flatten_field(alignments, f"{side}_ids")[
                _to_batch_indices(alignments, f"link_{side}", side)
            ]
            for side in "ab"
        )
        keys = np.sort(
            (sizes_to_segment_ids(sizes[-1].to_numpy()) * b_vocab_size + b_ids)
            * a_vocab_size
            + a_ids
        )
        run_offsets = find_run_offsets(keys)
        doc_indices, pairs = np.divmod(
            keys[run_offsets[:-1]], a_vocab_size * b_vocab_size
        )
        offsets = np.searchsorted(doc_indices, np.arange(len(alignments) + 1))
        packed = [
            cut(values, offsets * values.itemsize).cast(pa.binary())
            for values in (
                pairs.astype(pair_type),
                np.diff(run_offsets).astype(np.uint32),
            )
        ]
        columns = [*sizes, _compute_group_digests(alignments, id_strings), *packed]
        return pa.StructArray.from_arrays(columns, type=_SUMMARY_TYPE)

    @F.arrow_udf(from_arrow_type(_SUMMARY_TYPE))
    def summarize_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        id_strings = pa.array(
            [
                f"{i}{sep}"
                for i in range(max(a_vocab_size, b_vocab_size))
                for sep in _SEPARATORS
            ]
        )
        return (summarize_batch(batch, id_strings) for batch in batches)

    return summarize_udf(alignment)


def _flatten_field(alignments: pa.StructArray, name: str) -> np.ndarray:
    return alignments.field(name).flatten().to_numpy()


def _offsets(alignments: pa.StructArray, name: str) -> np.ndarray:
    return sizes_to_offsets(alignments.field(name).value_lengths().to_numpy())


def _to_batch_indices(alignments: pa.StructArray, name: str, side: str) -> np.ndarray:
    """Convert per-text token positions to indices into the batch's flattened tokens."""
    text_offsets = np.repeat(
        _offsets(alignments, f"{side}_ids")[:-1], np.diff(_offsets(alignments, name))
    )
    return _flatten_field(alignments, name) + text_offsets


def _compute_group_digests(
    alignments: pa.StructArray, id_strings: pa.Array
) -> pa.Array:
    a_ends, b_ends = (
        np.append(0, _to_batch_indices(alignments, f"{side}_ends", side))
        for side in "ab"
    )
    run_lengths = np.column_stack([np.diff(a_ends), np.diff(b_ends)]).ravel()
    is_a = np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)
    string_indices = np.empty(len(is_a), np.int32)
    string_indices[is_a], string_indices[~is_a] = _flatten_field(
        alignments, "a_ids"
    ), _flatten_field(alignments, "b_ids")
    string_indices *= len(_SEPARATORS)

    text_offsets = _offsets(alignments, "a_ids") + _offsets(alignments, "b_ids")
    string_indices[a_ends[1:] + b_ends[:-1] - 1] += 1
    string_indices[a_ends[1:] + b_ends[1:] - 1] += 2
    string_indices[np.unique(text_offsets)[1:] - 1] += 1
    data, offsets = get_bytes_and_offsets(id_strings.take(string_indices))
    serialized = (text.as_buffer() for text in cut(data, offsets[text_offsets]))
    return pa.array(
        [hashlib.sha256(s).hexdigest() if s.size else "" for s in serialized],
        pa.string(),
    )


def _split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (
        batch[chunk]
        for batch in batches
        for chunk in iter_chunk_slices(batch["pairs"], _PAIR_BYTES_PER_BATCH)
    )


def _unpack_pair_counts(
    batch: pa.RecordBatch, pair_type: np.dtype
) -> tuple[np.ndarray, ...]:
    """Unpack a batch of summaries into pairs, occurrence counts, and row offsets into both."""
    (pairs, offsets), (occurrences, _) = get_bytes_and_offsets(
        batch["pairs"]
    ), get_bytes_and_offsets(batch["times"])
    columns = (
        pairs.view(pair_type),
        occurrences.view(np.uint32),
        offsets // pair_type.itemsize,
    )
    return tuple(column.astype(np.int64) for column in columns)


def _lookup_pair_counts(
    summaries: DataFrame, counts: DataFrame, min_count: int, pair_type: np.dtype
) -> DataFrame:
    """Compute per-row sums over pairs with ``count >= min_count``; pass the other pairs through."""
    frequent_pairs = (
        counts.where(F.col("count") >= min_count)
        .select("pair", "count", "is_best")
        .toArrow()
    )
    broadcast_counts = summaries.sparkSession.sparkContext.broadcast(frequent_pairs)
    passthrough_schema = summaries.drop("pairs", "times").schema

    def lookup_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair_index = pd.Index(broadcast_counts.value["pair"].to_numpy())
        # Unmatched pairs get index -1, which selects the appended zero weight.
        weights = [
            np.append(broadcast_counts.value[name].to_numpy(), 0)
            for name in ("is_best", "count")
        ]
        for batch in _split_batches(batches):
            pairs, occurrences, offsets = _unpack_pair_counts(batch, pair_type)
            indices = pair_index.get_indexer(pairs)
            sums = [
                np.diff(sizes_to_offsets(occurrences * weight[indices])[offsets])
                for weight in weights
            ]
            rare_indices = np.flatnonzero(indices < 0)
            rare_columns = [
                to_list_array(
                    v[rare_indices], np.diff(np.searchsorted(rare_indices, offsets))
                )
                for v in (pairs, occurrences)
            ]
            added_columns = dict(
                zip(["n_best", "count_sum", "pairs", "times"], sums + rare_columns)
            )
            yield pa.record_batch(
                {name: batch[name] for name in passthrough_schema.names} | added_columns
            )

    added_ddl = "n_best long, count_sum long, pairs array<long>, times array<long>"
    return summaries.mapInArrow(
        lookup_batches, f"{passthrough_schema.toDDL()}, {added_ddl}"
    )
