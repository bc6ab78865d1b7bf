"""Grouped operations for skewed data, where one group may hold a large share of the table."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from gearwatch.llm.ragged import slice_by_cost, find_run_offsets
from gearwatch.operators.relational import aggregate, assign, join_staged_lookup
from gearwatch.staging import stage

_BLOCK_CAPACITY = 2**20


def with_group_aggregates(
    df: DataFrame, keys: Sequence[str], *agg_exprs: str, having: str = "true"
) -> DataFrame:
    """Add ``n_rows`` and other group aggregates to each row, keeping groups that meet ``having``.

    Unlike a window function, this never collects a group in one partition: it uses partial
    aggregation, then joins the result back with a salt derived from the ``id`` column.
    """
    group_stats = stage(
        aggregate(df, keys, "count(*) AS n_rows", *agg_exprs).where(having)
    )
    return join_staged_lookup(df, group_stats, keys, counted="n_rows", spread_by=["id"])


def get_partition_count(df: DataFrame) -> int:
    """Return an explicit partition count, so Spark does not coalesce small but CPU-heavy work."""
    spark = df.sparkSession
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)


def replicate_into_tiles(df: DataFrame, active: str) -> DataFrame:
    """Replicate rows into tiles, pairing each ``active`` row once with every other in its group.

    Each group is hashed by ``id`` into blocks, and ``load`` is the fraction of a block that a row
    occupies. Rows must carry their group's load totals, ``active_load`` and ``passive_load``. A
    tile is a pair of blocks, ``low`` and ``high``, which may be equal; ``block`` is the row's own
    block. Passive blocks are never paired with each other.
    """
    with_block_counts = assign(
        df, n_active="int(ceil(active_load))", n_passive="int(ceil(passive_load))"
    )
    output_cols = [
        name for name in df.columns if name not in ("active_load", "passive_load")
    ]
    id_hash = "xxhash64('block', id)"
    replicated = with_block_counts.selectExpr(
        *output_cols,
        f"int(IF({active}, pmod({id_hash}, n_active), n_active + pmod({id_hash}, n_passive))) AS block",
        f"explode(sequence(0, n_active - 1 + IF({active}, n_passive, 0))) AS partner",
    )
    tile_exprs = ["least(block, partner) AS low", "greatest(block, partner) AS high"]
    return replicated.selectExpr(*output_cols, "block", *tile_exprs)


def map_tiles(
    tiles: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.RecordBatch, np.ndarray], Iterable[pa.RecordBatch]],
    schema: StructType | str,
) -> DataFrame:
    """Apply ``func`` to batches of complete tiles and their offsets. Tiles are sorted by block."""
    tile_keys = [*keys, "low", "high"]

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch, offsets in _rebatch_by_key(batches, tile_keys):
            loads = np.add.reduceat(batch["load"].to_numpy(), offsets[:-1])
            for chunk in slice_by_cost(
                np.ceil(loads * _BLOCK_CAPACITY).astype(int), _BLOCK_CAPACITY
            ):
                bounds = offsets[chunk.start : chunk.stop + 1]
                yield from func(batch[bounds[0] : bounds[-1]], bounds - bounds[0])

    partitioned = tiles.repartition(
        get_partition_count(tiles), *tile_keys
    ).sortWithinPartitions(*tile_keys, "block")
    return partitioned.mapInArrow(process_partition, schema)


def _rebatch_by_key(
    batches: Iterator[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rebatch sorted input so that no key spans batches, yielding each with its group offsets."""
    pending: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        rows = pa.concat_batches([*pending, batch])
        offsets = find_run_offsets(
            *(rows[key].to_numpy(zero_copy_only=False) for key in keys)
        )[:-1]
        yield rows[: offsets[-1]], offsets
        pending = [rows[offsets[-1] :]]
    for rows in pending:
        yield rows, np.array([0, len(rows)])
