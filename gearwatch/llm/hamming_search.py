"""Exact k-nearest-neighbour search over binary codes using incremental multi-index hashing.

See Norouzi, Punjani and Fleet, "Fast Exact Search in Hamming Space with Multi-Index Hashing"
(2014). Duplicate codes are pruned first. The corpus is partitioned into shards of bounded size.
Each shard is shuffled and indexed once, then queried in blocks. Shards are searched in rounds of
increasing size, and a query's k-th distance over all earlier rounds bounds its search radius.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gearwatch.llm.ragged import (
    sizes_to_offsets,
    slice_by_cost,
    concat_ranges,
    find_run_offsets,
)
from gearwatch.llm.similar_vectors import is_valid_vector
from gearwatch.llm.texts import get_bytes_and_offsets, quoted_col
from gearwatch.operators.relational import aggregate, join_lookup, top_n_per_key
from gearwatch.staging import stage, cleanup_staged_tables

_CANDIDATES_PER_BATCH = 2**18
_ROUND_GROWTH_FACTOR = 8
_GROUP_KEYS = ["shard", "width", "asks"]
_RANK_COLUMNS = ["distance", "neighbor_id"]


def binarize_vector(vector: Column) -> Column:
    """Encode a vector as one bit per component (1 if positive), zero-padded to whole bytes.

    Returns null if the vector is null, is all zeros, or has a null or non-finite component.
    """

    def to_hex_digit(index: Column) -> Column:
        bits = (
            F.when(F.get(vector, 4 * index + i) > 0, 8 >> i).otherwise(0)
            for i in range(4)
        )
        return F.hex(sum(bits))

    indices = F.sequence(F.lit(0), 2 * F.ceil(F.size(vector) / 8).cast("int") - 1)
    return F.when(
        is_valid_vector(vector),
        F.unhex(F.array_join(F.transform(indices, to_hex_digit), "")),
    )


@cleanup_staged_tables
def find_nearest_codes(
    queries: DataFrame,
    corpus: DataFrame,
    k: int = 10,
    exclude_self: bool = True,
    id_col: str = "vec_id",
    code_col: str = "code",
    shard_rows: int = 2**18,
    block_rows: int = 2**14,
) -> DataFrame:
    """Return each query's ``k`` nearest neighbours in ``corpus``, or all rows if there are fewer.

    The output columns are ``query_id``, ``neighbor_id``, Hamming ``distance`` and 1-based ``rank``.
    Ties are broken by the smaller id, and ``exclude_self`` excludes the query's own id. Codes are
    binary values, and only codes of equal length are compared. Rows with a null id or a null or
    empty code are dropped from both inputs. Rows are deduplicated by id, keeping the smallest code.
    Other columns are not read, and an empty input produces an empty result.
    """
    if min(k, shard_rows, block_rows) < 1:
        raise ValueError("k, shard_rows and block_rows must be positive")
    search_k = k + exclude_self
    query_df = stage(_prepare_codes(queries, id_col, code_col))
    query_codes = stage(
        query_df.selectExpr("code", "8 * length(code) AS bound").distinct()
    )
    # Ties are broken by id, so only the search_k smallest ids per code can appear in any result.
    corpus_codes = top_n_per_key(
        _prepare_codes(corpus, id_col, code_col), ["code"], ["id"], search_k, "twin"
    )
    corpus_codes = stage(corpus_codes.drop("twin"))

    parallelism = corpus.sparkSession.sparkContext.defaultParallelism
    n_shards = max(parallelism, math.ceil(corpus_codes.count() / shard_rows))
    top_k = corpus_codes.selectExpr("code", "id AS neighbor_id", "0 AS distance").limit(
        0
    )
    shard_ids = range(parallelism)
    while shard_ids:
        kth_distances = aggregate(
            top_k, ["code"], f"IF(count(*) < {search_k}, NULL, max(distance)) AS kth"
        )
        bounded_codes = query_codes.join(kth_distances, "code", "left").selectExpr(
            "code", "nvl(kth, bound) AS bound"
        )
        matches = _run_search_round(
            bounded_codes, corpus_codes, shard_ids, n_shards, search_k, block_rows
        )
        top_k = stage(
            top_n_per_key(
                top_k.union(matches), ["code"], _RANK_COLUMNS, search_k, "n"
            ).drop("n")
        )
        shard_ids = range(
            shard_ids.stop, min(_ROUND_GROWTH_FACTOR * shard_ids.stop, n_shards)
        )

    neighbors = join_lookup(
        query_df.withColumnRenamed("id", "query_id"), top_k, ["code"]
    ).drop("code")
    filtered_neighbors = (
        neighbors.where("query_id != neighbor_id") if exclude_self else neighbors
    )
    return top_n_per_key(filtered_neighbors, ["query_id"], _RANK_COLUMNS, k, "rank")


def _run_search_round(
    query_codes: DataFrame,
    corpus_codes: DataFrame,
    shard_ids: range,
    n_shards: int,
    k: int,
    block_rows: int,
) -> DataFrame:
    """Search each given shard for up to ``k`` nearest rows within each query code's ``bound``."""

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index_key = None
        for (*shard_key, is_query), group in groupby(
            _iter_group_batches(batches, block_rows), key=_get_group_key
        ):
            if not is_query:
                shard = pa.concat_batches(list(group)).sort_by("id")
                index_key = shard_key
                index = MultiIndex(_to_code_matrix(shard))
            for block in group if is_query and shard_key == index_key else ():
                query_idx, row_idx, distances = index.nearest(
                    _to_code_matrix(block), k, block["bound"].to_numpy()
                )
                columns = (
                    block["code"].take(query_idx),
                    shard["id"].take(row_idx),
                    distances.astype(np.int32),
                )
                yield pa.record_batch(
                    list(columns), ["code", "neighbor_id", "distance"]
                )

    shards = corpus_codes.selectExpr(
        "*", f"int(pmod(xxhash64(id), {n_shards})) AS shard", "0 AS asks"
    )
    explode_shards_expr = f"explode(sequence({shard_ids[0]}, {shard_ids[-1]})) AS shard"
    combined = shards.where(
        F.col("shard").between(shard_ids[0], shard_ids[-1])
    ).unionByName(
        query_codes.selectExpr("*", explode_shards_expr, "1 AS asks"),
        allowMissingColumns=True,
    )
    partitioned = combined.repartitionById(len(shard_ids), "shard").withColumn(
        "width", F.length("code")
    )
    schema = corpus_codes.selectExpr(
        "code", "id AS neighbor_id", "0 AS distance"
    ).schema
    return partitioned.sortWithinPartitions(*_GROUP_KEYS).mapInArrow(
        search_partition, schema
    )


def _iter_group_batches(
    batches: Iterator[pa.RecordBatch], max_rows: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, end in pairwise(
            find_run_offsets(*(batch[name].to_numpy() for name in _GROUP_KEYS))
        ):
            yield from (
                batch[offset : min(offset + max_rows, end)]
                for offset in range(start, end, max_rows)
            )


def _get_group_key(run: pa.RecordBatch) -> list[int]:
    return [run[name][0].as_py() for name in _GROUP_KEYS]


def _prepare_codes(df: DataFrame, id_col: str, code_col: str) -> DataFrame:
    codes = df.select(
        quoted_col(id_col).alias("id"), quoted_col(code_col).alias("code")
    )
    min_code = F.min(F.nullif("code", F.lit(b""))).alias("code")
    return codes.groupBy("id").agg(min_code).dropna()


def _to_code_matrix(batch: pa.RecordBatch) -> np.ndarray:
    return get_bytes_and_offsets(batch["code"])[0].reshape(len(batch), -1)


class MultiIndex:
    """Index of one shard's codes, with a hash table per segment of about log2(rows) bits."""

    def __init__(self, codes: np.ndarray):
        self._bits = 8 * codes.shape[1]
        self._words = _words(codes)
        n_segments = math.ceil(self._bits / len(codes).bit_length())
        self._cuts = np.arange(n_segments + 1) * self._bits // n_segments
        self._tables = [
            (
                np.argsort(values),
                sizes_to_offsets(np.bincount(values, minlength=1 << width)),
            )
            for values, width in zip(self._segments(codes), np.diff(self._cuts))
        ]

    def nearest(
        self, queries: np.ndarray, k: int, bounds: np.ndarray | None = None
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return query indices, row indices and distances for each query's ``k`` nearest rows.

        Each step increases one segment's search radius by one bit. After step ``t``, any unseen code
        differs in more than ``t`` bits, so a query terminates once its k-th distance is at most ``t``.
        Rows beyond a query's distance bound are excluded. Ties are broken by the lower row index.
        """
        n = len(self._words)
        words = _words(queries)
        segments = self._segments(queries)
        k = min(k, n)
        bounds = (
            np.full(len(queries), self._bits)
            if bounds is None
            else bounds.astype(np.int64)
        )
        # A candidate's sort key is distance * n + row. Initialize with sentinels just beyond the bounds.
        top_k = (bounds[:, None] + 1) * n + np.arange(k)
        stride = (self._bits + 2) * n
        active_idx = np.arange(len(queries))
        step = 0
        while len(active_idx):
            radius, segment = divmod(step, len(segments))
            for query_idx, row_idx in self._probe(
                segment, radius, active_idx, segments[segment]
            ):
                word_distances = np.bitwise_count(
                    self._words[row_idx] ^ words[query_idx]
                )
                candidate_keys = (
                    word_distances.sum(axis=1, dtype=np.int64) * n + row_idx
                )
                better_idx = np.flatnonzero(candidate_keys < top_k[query_idx, -1])
                updated_queries = np.unique(query_idx[better_idx])
                previous_keys = (
                    updated_queries[:, None] * stride + top_k[updated_queries]
                )
                merged_keys = np.union1d(
                    previous_keys,
                    query_idx[better_idx] * stride + candidate_keys[better_idx],
                )
                starts = np.searchsorted(merged_keys, updated_queries * stride)
                top_k[updated_queries] = (
                    merged_keys[starts[:, None] + np.arange(k)] % stride
                )
            active_idx = active_idx[
                np.minimum(top_k[active_idx, -1] // n, bounds[active_idx]) > step
            ]
            step += 1
        in_bounds = top_k // n <= bounds[:, None]
        return np.nonzero(in_bounds)[0], top_k[in_bounds] % n, top_k[in_bounds] // n

    def _segments(self, codes: np.ndarray) -> list[np.ndarray]:
        bits = np.unpackbits(codes, axis=1)
        return [
            bits[:, start:end] @ (1 << np.arange(end - start))
            for start, end in pairwise(self._cuts)
        ]

    def _probe(
        self, segment: int, radius: int, active_idx: np.ndarray, values: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of query and row indices whose segment values differ in exactly ``radius`` bits."""
        row_idx, offsets = self._tables[segment]
        xor_masks = np.flatnonzero(
            np.bitwise_count(np.arange(len(offsets) - 1)) == radius
        )
        for query_slice in slice_by_cost(
            np.full(len(active_idx), len(xor_masks)), _CANDIDATES_PER_BATCH
        ):
            query_idx = np.repeat(active_idx[query_slice], len(xor_masks))
            buckets = (values[active_idx[query_slice], None] ^ xor_masks).ravel()
            starts = offsets[buckets]
            sizes = offsets[buckets + 1] - offsets[buckets]
            for batch in slice_by_cost(sizes, _CANDIDATES_PER_BATCH):
                yield np.repeat(query_idx[batch], sizes[batch]), row_idx[
                    concat_ranges(starts[batch], sizes[batch])
                ]


def _words(codes: np.ndarray) -> np.ndarray:
    return np.pad(codes, [(0, 0), (0, -codes.shape[1] % 8)]).view(np.uint64)
