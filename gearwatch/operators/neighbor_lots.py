"""Merge neighbour lists and look up neighbour values in batches of bounded size.

Queries in a batch are close together and share most of their neighbours. Each batch requests a
neighbour's values only once, so a point that appears in every list does not cause skew.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData

from gearwatch.kernels.arrays import append_columns, to_list_array, matrix
from gearwatch.kernels.memory import released
from gearwatch.kernels.nearest import select_top_k_pairs
from gearwatch.operators.bundles import bundle_rows, unbundle
from gearwatch.operators.chunks import build_schema_ddl, fill_null_arrays

# Positions may all be multiples of a round number; taking them modulo a prime reduces shard skew.
_PRIME = 2**31 - 1


def bundle_neighbor_lists(neighbors_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Bundle the neighbour lists from a search into the format ``NeighborBatches`` expects."""
    return bundle_rows(fill_null_arrays(neighbors_df), [*keys, "_lot"])


@dataclass(frozen=True)
class NeighborBatches:
    """Neighbour lists grouped into batches by ``_lot``.

    ``found`` holds bundles with one or more lists per query, all in the same batch. The row flagged
    ``_own`` also carries the query's other columns. Merged lists keep the ``k`` nearest entries; see
    ``DistanceMetric`` for ``squared``. Each key's value lookup is split into ``shards`` shards.
    """

    found: DataFrame
    keys: Sequence[str]
    k: int
    squared: float | None = None
    shards: int = 1

    def apply(self, func: Callable[[pa.Table], pa.Table], schema: str) -> DataFrame:
        """Apply ``func(queries)`` to groups of queries whose merged lists have the same length."""
        merge = self._merge

        def process_batch(batch: pa.Table) -> pa.Table:
            return pa.concat_tables(map(func, _group_by_list_length(merge(batch))))

        return self._lots().applyInArrow(
            lambda batch: released(process_batch(batch)), schema
        )

    def apply_with(
        self,
        values: DataFrame,
        func: Callable[[pa.Table, np.ndarray, np.ndarray], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Like ``apply``, but call ``func(queries, pos, neighbor_values)``.

        ``pos`` holds the neighbour positions in ascending order, with one row of ``neighbor_values``
        each. ``values`` must contain the keys, ``pos`` and a ``values`` array for every candidate.
        """
        keys = list(self.keys)
        merge = self._merge
        num_shards = self.shards

        def lookup_values(requests: pa.Table, shard_table: pa.Table) -> pa.Table:
            if not len(requests):
                return pa.table({})
            shard_table = shard_table.sort_by("pos")
            pos = shard_table["pos"].to_numpy()
            shard_values = matrix(shard_table["values"])
            requested_pos = (
                np.frombuffer(message.as_buffer(), np.int64)
                for message in requests["_message"]
            )
            messages = [
                shard_values[pos.searchsorted(target_pos)].tobytes()
                for target_pos in requested_pos
            ]
            return append_columns(requests, _message=messages)

        def process_batch(batch: pa.Table, responses: pa.Table) -> pa.Table:
            queries = merge(batch)
            pos, shard_ids = _wanted(queries, num_shards)
            payload = b"".join(responses.sort_by("_shard")["_message"].to_pylist())
            values_by_shard = np.frombuffer(payload).reshape(len(pos), -1)
            neighbor_values = np.empty_like(values_by_shard)
            neighbor_values[shard_ids.argsort(kind="stable")] = values_by_shard
            return pa.concat_tables(
                func(group, pos, neighbor_values)
                for group in _group_by_list_length(queries)
            )

        shard_sql = f"bigint(pmod(pos, {_PRIME}) % {num_shards}) AS _shard"
        grouped_values = values.selectExpr(*keys, shard_sql, "pos", "values").groupBy(
            *keys, "_shard"
        )
        grouped_requests = self._requests.select("*").groupBy(*keys, "_shard")
        responses_df = grouped_requests.cogroup(grouped_values).applyInArrow(
            lookup_values, self._requests.schema
        )
        cogrouped = self._lots().cogroup(responses_df.groupBy(*keys, "_lot"))
        return cogrouped.applyInArrow(
            lambda batch, responses: released(process_batch(batch, responses)), schema
        )

    @property
    def _merge(self) -> Callable[[pa.Table], pa.Table]:
        return partial(_merge_neighbor_lists, k=self.k, squared=self.squared)

    def _lots(self) -> GroupedData:
        return self.found.select("*").groupBy(*self.keys, "_lot")

    @cached_property
    def _requests(self) -> DataFrame:
        batch_keys = [*self.keys, "_lot"]
        merge = self._merge
        num_shards = self.shards

        def build_requests(batch: pa.Table) -> pa.Table:
            pos, shard_ids = _wanted(merge(batch), num_shards)
            target_shards = np.unique(shard_ids)
            messages = [
                pos[shard_ids == shard_id].tobytes() for shard_id in target_shards
            ]
            return append_columns(
                batch.select(batch_keys).take(0 * target_shards),
                _shard=target_shards,
                _message=messages,
            )

        schema = build_schema_ddl(
            self.found, batch_keys, "_shard bigint, _message binary"
        )
        return self._lots().applyInArrow(build_requests, schema)


def _merge_neighbor_lists(bundles: pa.Table, k: int, squared: float | None) -> pa.Table:
    batch = pa.concat_tables(unbundle(bundles))
    query_pos, query_idx = np.unique(batch["pos"].to_numpy(), return_inverse=True)
    pair_query_idx = np.repeat(
        query_idx, pc.list_value_length(batch["distances"]).to_numpy()
    )
    pos, distances = (
        pc.list_flatten(batch[name]).to_numpy()
        for name in ("neighbor_pos", "distances")
    )
    if (np.diff(query_idx) <= 0).any():
        top_k_idx, _ = select_top_k_pairs(pair_query_idx, distances, pos, k)
        pair_query_idx = pair_query_idx[top_k_idx]
        pos = pos[top_k_idx]
        distances = distances[top_k_idx]
    primary_idx = np.flatnonzero(batch["_own"].to_numpy())
    primary_by_query = np.empty(len(query_pos), int)
    primary_by_query[query_idx[primary_idx]] = primary_idx
    lengths = np.bincount(pair_query_idx, minlength=len(query_pos))
    return append_columns(
        batch.drop_columns(["neighbor_pos", "distances"]).take(primary_by_query),
        neighbor_pos=to_list_array(pos, lengths),
        distances=to_list_array(
            squared * distances**2 if squared else distances, lengths
        ),
    )


def _wanted(queries: pa.Table, num_shards: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct neighbour positions of ``queries``, sorted ascending, and their shard IDs."""
    pos = np.sort(pc.unique(pc.list_flatten(queries["neighbor_pos"])).to_numpy())
    return pos, pos % _PRIME % num_shards


def _group_by_list_length(queries: pa.Table) -> Iterator[pa.Table]:
    lengths = pc.list_value_length(queries["distances"]).to_numpy()
    return (queries.filter(lengths == length) for length in np.unique(lengths))
