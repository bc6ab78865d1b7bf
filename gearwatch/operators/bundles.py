"""Pack rows into compressed bundles, each belonging to one group, to reduce shuffle size.

Spark compresses shuffle data in row format, which is ineffective for vectors and lists of doubles.
In columnar format, the same values take about half the space.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from gearwatch.kernels.arrays import (
    append_columns,
    rebatch_tables,
    matrix,
    pack_rows,
    iter_key_groups,
)
from gearwatch.kernels.memory import with_memory_release
from gearwatch.limits import BLOCK_ROWS

BUNDLE = "_bundle"

_COMPONENT_PREFIX = "_component_"
_BLOCKS_PER_BATCH = 24
_DENSE_ENCODINGS = {
    pa.float64(): "BYTE_STREAM_SPLIT",
    pa.int64(): "DELTA_BINARY_PACKED",
}


def bundle_rows(df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Return one row per bundle: ``group_cols``, the minimum ``pos`` and its rows in ``BUNDLE``.

    A ``vector`` column must already be packed. Output is deterministic for a given row order.
    """
    batch_size = _BLOCKS_PER_BATCH * BLOCK_ROWS.of(df)
    dtypes = dict(df.dtypes)
    header_cols = [*group_cols, "pos"]

    def bundle_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in rebatch_tables(map(pa.table, batches), batch_size):
            for _, group_tables in iter_key_groups(
                [table.sort_by([(name, "ascending") for name in header_cols])],
                group_cols,
            ):
                group = next(group_tables)
                header = group.select(header_cols).slice(0, 1)
                yield from append_columns(
                    header, **{BUNDLE: [_encode_bundle(group)]}
                ).to_batches()

    schema = ", ".join(
        [*(f"{name} {dtypes[name]}" for name in header_cols), f"{BUNDLE} binary"]
    )
    return df.mapInArrow(with_memory_release(bundle_partition), schema)


def unbundle(bundles: pa.Table) -> Iterator[pa.Table]:
    """Decode ``bundles`` within a task, yielding one table per bundle."""
    for bundle in bundles[BUNDLE]:
        table = pq.ParquetFile(pa.BufferReader(bundle.as_buffer())).read(
            use_threads=False
        )
        if component_cols := [
            name for name in table.column_names if name.startswith(_COMPONENT_PREFIX)
        ]:
            vectors = np.column_stack(
                [table[name].to_numpy() for name in component_cols]
            )
            table = append_columns(
                table.drop_columns(component_cols), vector=pack_rows(vectors)
            )
        yield table


def _encode_bundle(table: pa.Table) -> bytes:
    """Serialize ``table`` as zstd-compressed Parquet.

    Low-cardinality columns, such as repeated sensor readings, are dictionary-encoded. Other float64
    and int64 columns, and lists of those types, use ``_DENSE_ENCODINGS``.
    """
    if "vector" in table.column_names:
        columns = np.ascontiguousarray(matrix(table["vector"]).T)
        components = {
            f"{_COMPONENT_PREFIX}{i}": column for i, column in enumerate(columns)
        }
        table = append_columns(table.drop_columns("vector"), **components)
    dictionary_cols = []
    encodings = {}
    sink = pa.BufferOutputStream()
    for name, column in zip(table.column_names, table.columns):
        is_list = pa.types.is_list(column.type)
        dense_encoding = _DENSE_ENCODINGS.get(
            column.type.value_type if is_list else column.type
        )
        if dense_encoding and is_list:
            encodings[f"{name}.list.element"] = dense_encoding
        elif dense_encoding and 2 * len(pc.unique(column)) > len(column):
            encodings[name] = dense_encoding
        else:
            dictionary_cols.append(name)
    options = {
        "use_dictionary": dictionary_cols,
        "column_encoding": encodings,
        "write_statistics": False,
    }
    pq.write_table(table, sink, compression="zstd", **options)
    return sink.getvalue().to_pybytes()
