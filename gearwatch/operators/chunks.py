"""Combine an unbounded number of rows per key with that key's bounded side table.

Each key's rows, which must have a ``pos`` column, are split into chunks, and the side table is
replicated to every chunk. A task holds one side table and one batch of rows in memory at a time.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gearwatch.functions.literals import double_literal
from gearwatch.kernels.arrays import rebatch_tables, iter_key_groups
from gearwatch.kernels.memory import with_memory_release
from gearwatch.limits import BLOCK_ROWS, CELL_ROWS
from gearwatch.operators import packs
from gearwatch.operators.bundles import bundle_rows, unbundle
from gearwatch.operators.packs import (
    Packs,
    Rows,
    get_backing_df,
    make_unpacker,
    logical_row_count_sql,
)
from gearwatch.operators.relational import aggregate, assign, join_lookup
from gearwatch.staging import stage

# Empirical cost of a neighbour search as a function of the number of points searched.
_WORK_PER_ROW = "sqrt(side_rows + 1000)"
_MOST_COPIES_PER_ROW, _MOST_ROWS_PER_COPY = 8, 4
_BATCHES_PER_CELL = 4
_WORK_PER_TASK = 16_000_000


def build_schema_ddl(df: Rows, columns: Sequence[str], *extra_fields: str) -> str:
    """Build a DDL schema string for the given columns of ``df``, followed by ``extra_fields``."""
    dtypes = dict(df.dtypes)
    return ", ".join([*(f"{name} {dtypes[name]}" for name in columns), *extra_fields])


def fill_null_arrays(df: DataFrame) -> DataFrame:
    """Replace null arrays with empty arrays.

    Spark's Arrow writer takes quadratic time on consecutive null arrays, but not on empty ones.
    """
    array_columns = [name for name, dtype in df.dtypes if dtype.startswith("array")]
    return assign(df, **{name: f"nvl({name}, array())" for name in array_columns})


def get_max_batch_rows(rows: Rows) -> int:
    """Return the maximum number of rows processed at once against a side table."""
    return max(BLOCK_ROWS.of(rows), CELL_ROWS.of(rows) // _BATCHES_PER_CELL)


class Chunks:
    """Chunked ``rows`` and their ``side`` table, for keys present in both inputs.

    ``sizes`` holds the row counts of both inputs per key.
    """

    def __init__(self, rows: Rows, side: Rows, keys: Sequence[str]):
        self._rows = rows
        self._side = side
        self._keys = keys
        main_df = assign(get_backing_df(rows), _side="false")
        side_df = assign(get_backing_df(side), _side="true")
        self._both = fill_null_arrays(
            main_df.unionByName(side_df, allowMissingColumns=True)
        )
        sizes = aggregate(
            self._both,
            keys,
            f"sum(IF(_side, {logical_row_count_sql(side)}, 0)) AS side_rows",
            f"sum(IF(_side, 0, {logical_row_count_sql(rows)})) AS dealt_rows",
        )
        self.sizes = stage(sizes.where("side_rows > 0 AND dealt_rows > 0"))
        self.largest_side = self.sizes.selectExpr("nvl(max(side_rows), 0)").first()[0]

    def apply(
        self,
        func: Callable[[pa.Table, pa.Table], pa.Table],
        schema: str,
        where: str = "true",
    ) -> DataFrame:
        """Apply ``func(batch, side_table)`` to all rows of keys whose ``sizes`` match ``where``."""
        keys = self._keys
        batch_size = get_max_batch_rows(self._rows)
        unpack_rows = self._opener(self._rows)
        unpack_side = self._opener(self._side)

        def process_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for (*_, is_side), tables in iter_key_groups(
                batches, [*keys, "_chunk", "_side"]
            ):
                if is_side:
                    side = pa.concat_tables(
                        chain.from_iterable(map(unpack_side, tables))
                    )
                    continue
                for batch in rebatch_tables(
                    chain.from_iterable(map(unpack_rows, tables)), batch_size
                ):
                    yield from func(batch, side).to_batches()

        return self._dealt(self.sizes.where(where)).mapInArrow(
            with_memory_release(process_partition), schema
        )

    def _opener(self, rows: Rows) -> Callable[[pa.Table], Iterator[pa.Table]]:
        return make_unpacker(rows)

    def _for_transport(self, chunked_df: DataFrame) -> DataFrame:
        return chunked_df

    def _dealt(self, sizes: DataFrame) -> DataFrame:
        """Partition by chunk and sort each side table first, in a stable order across task retries."""
        keys = self._keys
        num_cores = sizes.sparkSession.sparkContext.defaultParallelism
        min_rows = BLOCK_ROWS.of(sizes)
        salt_sql = "xxhash64(pos)"
        order_sql = "pos"
        if isinstance(self._rows, Packs):
            min_rows = packs.get_max_pack_rows(sizes)
            order_sql = f"xxhash64({packs.CONTENT})"
            salt_sql = f"(element_at({packs.BOUNDS}, -1) - 1) DIV {min_rows}"
        total_cost = sizes.selectExpr(
            f"nvl(sum(dealt_rows * {_WORK_PER_ROW}), 0)"
        ).first()[0]
        num_partitions = max(num_cores, int(total_cost / _WORK_PER_TASK))
        num_chunks_sql = f"ceil(dealt_rows / {_chunk_size_sql(min_rows, total_cost / num_cores)}) AS _chunks"
        chunk_ids_sql = (
            f"IF(_side, sequence(0, _chunks - 1), array(pmod({salt_sql}, _chunks)))"
        )
        chunked_df = join_lookup(
            self._both, sizes.selectExpr(*keys, num_chunks_sql), keys
        ).selectExpr(*self._both.columns, f"explode({chunk_ids_sql}) AS _chunk")
        # Assign a key's chunks to partitions round-robin; hash partitioning could cause collisions.
        partition_id = F.expr(
            f"int(pmod(hash({', '.join(keys)}) + _chunk, {num_partitions}))"
        )
        partitioned_df = self._for_transport(chunked_df).repartitionById(
            num_partitions, partition_id
        )
        return partitioned_df.sortWithinPartitions(
            *keys, "_chunk", F.desc("_side"), F.expr(order_sql)
        )


class BundledChunks(Chunks):
    """``Chunks`` of plain rows with packed vectors, bundled for the shuffle.

    Batches are deterministic across task retries only if ``repeatable`` is set, which adds a sort.
    """

    def __init__(
        self, rows: DataFrame, side: DataFrame, keys: Sequence[str], repeatable: bool
    ):
        super().__init__(rows, side, keys)
        self._repeatable = repeatable

    def _opener(self, rows: Rows) -> Callable[[pa.Table], Iterator[pa.Table]]:
        return unbundle

    def _for_transport(self, chunked_df: DataFrame) -> DataFrame:
        group_keys = [*self._keys, "_chunk", "_side"]
        if self._repeatable:
            chunked_df = chunked_df.sortWithinPartitions(*group_keys, "pos")
        return bundle_rows(chunked_df, group_keys)


def _chunk_size_sql(min_rows: int, cost_per_core: float) -> str:
    """Return SQL for a chunk size that balances parallelism against side table replication.

    Replication is capped at a few side rows per input row, and drops below one as long as every
    core still gets a chunk. A key's replication factor is capped at the square root of its row count.
    """
    return f"""greatest(
        {min_rows},
        side_rows / {_MOST_COPIES_PER_ROW},
        least(side_rows * {_MOST_ROWS_PER_COPY}, ceil({double_literal(cost_per_core)} / {_WORK_PER_ROW})),
        sqrt(dealt_rows))"""
