"""Time series stored and shuffled as compressed packs of consecutive rows.

Rolling statistics and standardized vectors are ten times the size of their source samples and are
cheap to recompute. A pack therefore stores only samples, and derived columns are added in the task
that unpacks it. Operators between a feed and its outlier scores accept either packs or plain rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from gearwatch.kernels.arrays import append_columns, rebatch_tables, iter_key_groups
from gearwatch.kernels.memory import with_memory_release
from gearwatch.limits import BLOCK_ROWS
from gearwatch.operators.relational import assign, estimate_task_count
from gearwatch.staging import stage

# Prefix for internal pack columns, which are not part of the unpacked rows.
PACK_COLUMN_PREFIX = "_pack_"
CONTENT, START, BOUNDS, SPLITS = (
    PACK_COLUMN_PREFIX + name for name in ("content", "start", "bounds", "splits")
)
FIRST_TS, LAST_TS, IS_WHOLE = (
    PACK_COLUMN_PREFIX + name for name in ("first_ts", "last_ts", "is_whole")
)
UNSPLIT_COLUMNS = {SPLITS: "array('all')"}
ROW_COUNT_SQL = f"""aggregate(
    transform({SPLITS}, (part, i) -> IF(part IS NULL, 0, {BOUNDS}[i + 1] - {BOUNDS}[i])),
    0L, (total, part) -> total + part)"""

_BLOCKS_PER_PACK = 4
# In a pack's content, separates a column name from the power of ten the column was scaled by.
_SCALE_SEPARATOR = "*10^"
_MOST_DECIMALS, _LARGEST_DECIMAL = 6, 1e9

# Takes a pack's rows and metadata and returns the rows with derived columns added.
PackTransform = Callable[[pa.Table, dict], pa.Table]


@dataclass(frozen=True)
class Packs:
    """Rows with the schema ``types``, backed by a ``table`` with one row per pack.

    Columns shared by all rows of a pack are stored once. The samples in ``CONTENT`` are numbered
    from ``START``. Samples between consecutive ``BOUNDS`` take the matching ``SPLITS`` entry as their
    ``split``, and are filtered out if it is null. Up to ``lookback`` earlier samples are included
    only as input to ``steps``. ``tasks`` is the task count to use when processing all packs.
    """

    table: DataFrame
    types: Mapping[str, str]
    tasks: int
    steps: tuple[PackTransform, ...] = ()
    lookback: int = 0

    @property
    def sparkSession(self) -> SparkSession:
        return self.table.sparkSession

    @property
    def dtypes(self) -> list[tuple[str, str]]:
        shared_types = {
            name: dtype
            for name, dtype in self.table.dtypes
            if not name.startswith(PACK_COLUMN_PREFIX)
        }
        return list({**self.types, **shared_types}.items())

    @property
    def columns(self) -> list[str]:
        return [name for name, _ in self.dtypes]

    def select(self, *names: str) -> Packs:
        types = dict(self.dtypes)
        backing_columns = [
            name
            for name in self.table.columns
            if name in names or name.startswith(PACK_COLUMN_PREFIX)
        ]
        return replace(
            self,
            table=self.table.select(backing_columns),
            types={n: types[n] for n in names},
        )

    def where(self, condition: str) -> Packs:
        """Filter rows by a SQL condition on ``split`` and the shared columns."""
        filtered_splits_sql = (
            f"transform({SPLITS}, split -> IF({condition}, split, NULL))"
        )
        return replace(
            self,
            table=assign(self.table, **{SPLITS: filtered_splits_sql}).where(
                f"{ROW_COUNT_SQL} > 0"
            ),
        )

    def assign(self, **expressions: str) -> Packs:
        """Add or replace columns of the backing DataFrame."""
        return replace(self, table=assign(self.table, **expressions))

    def deriving(self, step: PackTransform, **types: str) -> Packs:
        """Register ``step`` to add or replace columns of the given ``types`` when unpacking."""
        return replace(self, types=dict(self.dtypes) | types, steps=(*self.steps, step))

    def cut(self, period: np.timedelta64, origin: np.datetime64) -> Packs:
        """Split packs at ``period`` boundaries, measured from ``origin``, and stage the result."""
        lookback = self.lookback

        def split_by_period(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for pack in rebatch_tables(map(pa.table, batches), 1):
                samples = decode_samples(pack[CONTENT][0])
                start = pack[START][0].as_py()
                bounds = np.array(pack[BOUNDS][0].as_py()) - start
                periods = (
                    samples["ts"].to_numpy()[bounds[0] : bounds[-1]] - origin
                ) // period
                period_starts = bounds[0] + np.unique(periods, return_index=True)[1]
                for low, high in pairwise([*period_starts, bounds[-1]]):
                    pack_columns = pack_slice(samples, start, low, high, lookback)
                    pack_columns[BOUNDS] = [start + bounds.clip(low, high)]
                    yield from append_columns(pack, **pack_columns).to_batches()

        schema = self.table.schema.toNullable()
        return replace(
            self, table=stage(self.table.mapInArrow(split_by_period, schema))
        )


Rows = DataFrame | Packs


def get_max_pack_rows(rows: Rows) -> int:
    """Return the maximum number of rows per pack."""
    return _BLOCKS_PER_PACK * BLOCK_ROWS.of(rows)


def pack_samples(samples: DataFrame, keys: Sequence[str]) -> Packs:
    """Pack and stage ``samples``, which must be range-partitioned by ``keys`` and ``ts``.

    ``ts`` must be non-null and unique within a key. Each pack numbers its rows from 0. ``IS_WHOLE``
    marks packs known to hold an entire series: the pack is the series' only one in its partition,
    and other series come both before and after it.
    """
    keys, max_pack_rows = list(keys), get_max_pack_rows(samples)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending_pack, starts_series = None, False
        for series_index, (_, series_tables) in enumerate(
            iter_key_groups(batches, keys)
        ):
            for pack_index, rows in enumerate(
                rebatch_tables(series_tables, max_pack_rows)
            ):
                if pending_pack is not None:
                    yield from append_columns(
                        pending_pack, **{IS_WHOLE: [starts_series and not pack_index]}
                    ).to_batches()
                pack_columns = pack_slice(rows.drop_columns(keys), 0, 0, len(rows), 0)
                pending_pack = append_columns(
                    rows.select(keys).slice(0, 1), **pack_columns
                )
                starts_series = series_index > 0 and not pack_index
        if pending_pack is not None:
            yield from append_columns(pending_pack, **{IS_WHOLE: [False]}).to_batches()

    schema = f"{build_slice_schema(samples, keys)}, {IS_WHOLE} boolean"
    packed_df = stage(
        samples.sortWithinPartitions(*keys, "ts").mapInArrow(pack_partition, schema)
    )
    return Packs(
        packed_df, dict(samples.dtypes), estimate_task_count(packed_df)
    ).assign(**UNSPLIT_COLUMNS)


def with_values(series: Packs, values: DataFrame, keys: Sequence[str]) -> Packs:
    """Join the extra columns of ``values`` to ``series`` and pack them alongside its samples.

    ``values`` must match the rows of ``series`` exactly on ``keys`` and ``pos``. Samples that those
    rows do not need are dropped.
    """
    max_pack_rows = get_max_pack_rows(series)
    lookback = series.lookback
    block_keys = [*keys, "_block"]
    added_types = {
        name: dtype for name, dtype in values.dtypes if name not in (*keys, "pos")
    }

    def merge_block(block_packs: pa.Table, block_values: pa.Table) -> pa.Table:
        merged_packs = [block_packs.slice(0, 0)]
        for pack in rebatch_tables([block_packs], 1):
            samples = decode_samples(pack[CONTENT][0])
            start = pack[START][0].as_py()
            bounds = np.array(pack[BOUNDS][0].as_py()) - start
            value_indices = pc.index_in(
                start + np.arange(len(samples)), block_values["pos"].combine_chunks()
            )
            matched_indices = bounds[0] + np.flatnonzero(
                value_indices[bounds[0] : bounds[-1]].is_valid()
            )
            if len(matched_indices):
                low = matched_indices[0]
                high = matched_indices[-1] + 1
                joined_samples = append_columns(
                    samples,
                    **{
                        name: block_values[name].take(value_indices)
                        for name in added_types
                    },
                )
                pack_columns = pack_slice(joined_samples, start, low, high, lookback)
                pack_columns[BOUNDS] = [start + bounds.clip(low, high)]
                merged_packs.append(
                    append_columns(pack, **pack_columns).cast(block_packs.schema)
                )
        return pa.concat_tables(merged_packs)

    block_range_sql = f"sequence({BOUNDS}[0] DIV {max_pack_rows}, (element_at({BOUNDS}, -1) - 1) DIV {max_pack_rows})"
    packs_df = series.table.selectExpr("*", f"explode({block_range_sql}) AS _block")
    values_df = assign(values, _block=f"pos DIV {max_pack_rows}")
    left, right = (
        df.repartition(series.tasks, *block_keys).groupBy(*block_keys)
        for df in (packs_df, values_df)
    )
    merged_df = (
        left.cogroup(right).applyInArrow(merge_block, packs_df.schema).drop("_block")
    )
    return replace(series, table=merged_df, types={**series.types, **added_types})


def build_slice_schema(rows: Rows, shared_columns: Sequence[str]) -> str:
    """Return the DDL schema for ``shared_columns`` followed by the ``pack_slice`` columns."""
    types = dict(rows.dtypes)
    pack_fields = f"{CONTENT} binary, {START} bigint, {BOUNDS} array<bigint>"
    timestamp_fields = f"{FIRST_TS} {types['ts']}, {LAST_TS} {types['ts']}"
    return ", ".join(
        [
            *(f"{name} {types[name]}" for name in shared_columns),
            pack_fields,
            timestamp_fields,
        ]
    )


def pack_slice(
    samples: pa.Table, start: int, low: int, high: int, lookback: int
) -> dict:
    """Encode ``samples[low:high]`` as pack columns. ``samples`` is numbered from ``start``."""
    lookback_start = max(low - lookback, 0)
    sink = pa.BufferOutputStream()
    content = _encode_scaled_integers(samples[lookback_start:high])
    delta_columns = [
        "ts",
        *(field.name for field in content.schema if field.type == pa.int64()),
    ]
    column_encodings = dict.fromkeys(delta_columns, "DELTA_BINARY_PACKED")
    encoding_options = {"use_dictionary": False, "column_encoding": column_encodings}
    metadata_options = {"write_statistics": False, "store_schema": False}
    pq.write_table(
        content, sink, compression="zstd", **encoding_options, **metadata_options
    )
    return {
        CONTENT: [sink.getvalue().to_pybytes()],
        START: [start + lookback_start],
        BOUNDS: [[start + low, start + high]],
        FIRST_TS: samples["ts"].slice(low, 1),
        LAST_TS: samples["ts"].slice(high - 1, 1),
    }


def _encode_scaled_integers(samples: pa.Table) -> pa.Table:
    """Encode double columns as scaled integers if every value round-trips bit for bit.

    Sensors report few decimal places, and delta-encoded integers are far smaller than doubles.
    """

    def encode_column(
        name: str, column: pa.ChunkedArray
    ) -> tuple[str, np.ndarray | pa.ChunkedArray]:
        if (
            column.type == pa.float64()
            and (np.abs(column.to_numpy()) < _LARGEST_DECIMAL).all()
        ):
            values = column.to_numpy()
            for decimals in range(_MOST_DECIMALS + 1):
                scaled = np.rint(values * 10**decimals).astype(np.int64)
                if (scaled / 10**decimals).tobytes() == values.tobytes():
                    return f"{name}{_SCALE_SEPARATOR}{decimals}", scaled
        return name, column

    return pa.table(dict(map(encode_column, samples.column_names, samples.columns)))


def decode_samples(content: pa.BinaryScalar) -> pa.Table:
    parquet_file = pq.ParquetFile(pa.BufferReader(content.as_buffer()))
    columns = {}
    for encoded_name, column in zip(
        parquet_file.schema_arrow.names, parquet_file.read(use_threads=False).columns
    ):
        name, _, decimals = encoded_name.partition(_SCALE_SEPARATOR)
        columns[name] = column.to_numpy() / 10 ** int(decimals) if decimals else column
    return pa.table(columns)


def make_unpacker(rows: Rows) -> Callable[[pa.Table], Iterator[pa.Table]]:
    """Return a task-side function that unpacks a batch of ``get_backing_df(rows)`` pack by pack."""
    if not isinstance(rows, Packs):
        return lambda batch: iter([batch])
    steps = rows.steps
    columns = rows.columns
    backing_columns = rows.table.columns
    shared_columns = [
        name for name in backing_columns if not name.startswith(PACK_COLUMN_PREFIX)
    ]
    metadata_columns = [
        name
        for name in backing_columns
        if name not in (*shared_columns, CONTENT, FIRST_TS, LAST_TS)
    ]

    def unpack(batch: pa.Table) -> Iterator[pa.Table]:
        for i, metadata in enumerate(batch.select(metadata_columns).to_pylist()):
            unpacked = decode_samples(batch[CONTENT][i])
            pos = metadata[START] + np.arange(len(unpacked))
            splits = pa.array([None, *metadata[SPLITS], None], pa.string())
            split = splits.take(np.searchsorted(metadata[BOUNDS], pos, "right"))
            shared_values = {
                name: pa.repeat(batch[name][i], len(pos)) for name in shared_columns
            }
            unpacked = append_columns(unpacked, pos=pos, split=split, **shared_values)
            for step in steps:
                unpacked = step(unpacked, metadata)
            yield unpacked.select(columns).filter(split.is_valid())

    return unpack


def get_backing_df(rows: Rows) -> DataFrame:
    """Return the DataFrame that backs packed ``rows``, or ``rows`` itself if it is not packed."""
    return rows.table if isinstance(rows, Packs) else rows


def estimate_tasks_for_rows(rows: Rows) -> int:
    """Return the task count for packs or plain rows. See ``estimate_task_count``."""
    return rows.tasks if isinstance(rows, Packs) else estimate_task_count(rows)


def logical_row_count_sql(rows: Rows) -> str:
    """Return SQL for the number of logical rows in each row of the backing DataFrame."""
    return ROW_COUNT_SQL if isinstance(rows, Packs) else "1L"


def transform_backing_df(
    rows: Rows, func: Callable[..., DataFrame], *args, **kwargs
) -> Rows:
    """Apply ``func``, e.g. a join, to the backing DataFrame. It may only use shared pack columns."""
    transformed_df = func(get_backing_df(rows), *args, **kwargs)
    return (
        replace(rows, table=transformed_df)
        if isinstance(rows, Packs)
        else transformed_df
    )


def unpack_rows(rows: Rows) -> DataFrame:
    """Unpack ``rows`` into a DataFrame. Spark cannot prune through this, so select columns first."""
    if not isinstance(rows, Packs):
        return rows
    unpack = make_unpacker(rows)

    def unpack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in map(pa.table, batches):
            for unpacked in unpack(batch):
                yield from unpacked.to_batches()

    return rows.table.mapInArrow(
        with_memory_release(unpack_partition), ", ".join(map(" ".join, rows.dtypes))
    )


def with_condition_flag(rows: Rows, name: str, condition: str) -> Rows:
    """Add a boolean column ``name`` that flags the rows ``rows.where(condition)`` would keep."""
    if not isinstance(rows, Packs):
        return assign(rows, **{name: condition})

    def add_flag(unpacked: pa.Table, metadata: dict) -> pa.Table:
        matching_splits = pa.array(metadata[PACK_COLUMN_PREFIX + name], pa.string())
        return append_columns(
            unpacked, **{name: pc.is_in(unpacked["split"], matching_splits)}
        )

    annotated_packs = rows.assign(
        **{PACK_COLUMN_PREFIX + name: f"filter({SPLITS}, split -> {condition})"}
    )
    return annotated_packs.deriving(add_flag, **{name: "boolean"})
