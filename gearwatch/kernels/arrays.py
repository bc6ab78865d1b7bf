"""Conversions between Arrow columns and NumPy matrices, plus Arrow stream grouping and batching."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa


def matrix(column: pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty column of equal-length lists or ``pack_rows`` output to a matrix."""
    if pa.types.is_list(column.type):
        values = column.combine_chunks().flatten().to_numpy(zero_copy_only=False)
    else:
        packed_rows = pa.concat_arrays(column.chunks)
        values = np.frombuffer(
            packed_rows.buffers()[-1], count=packed_rows.total_values_length // 8
        )
    return values.reshape(len(column), -1)


def pack_rows(rows: np.ndarray) -> pa.BinaryArray:
    """Serialize each row of a matrix of doubles into one binary value."""
    row_bytes = rows.shape[1] * 8
    buffer = pa.py_buffer(np.ascontiguousarray(rows, float))
    return pa.Array.from_buffers(pa.binary(row_bytes), len(rows), [None, buffer]).cast(
        pa.binary()
    )


def to_list_array(
    values: np.ndarray | pa.Array, sizes: np.ndarray | list[int]
) -> pa.ListArray:
    """Split flat ``values`` into consecutive lists of the given sizes."""
    offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, values)


def matrix_to_list_array(rows: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow array with one list per row."""
    return to_list_array(rows.ravel(), np.full(len(rows), rows.shape[1]))


def append_columns(table: pa.Table, **columns: np.ndarray | pa.Array) -> pa.Table:
    """Return ``table`` with the given columns appended."""
    return pa.table(dict(zip(table.column_names, table.columns)) | columns)


def iter_key_groups(
    batches: Iterable[pa.RecordBatch | pa.Table], keys: Sequence[str]
) -> Iterator[tuple[tuple, Iterator[pa.Table]]]:
    """Group consecutive rows by ``keys``, yielding each group's key values and table slices."""

    def iter_keyed_slices() -> Iterator[tuple[tuple, pa.Table]]:
        for table in map(pa.table, batches):
            codes = (
                table[key].combine_chunks().dictionary_encode("encode").indices
                for key in keys
            )
            starts = np.flatnonzero(
                np.diff([c.to_numpy() for c in codes], prepend=-1).any(axis=0)
            )
            for start, end in pairwise([*starts, len(table)]):
                yield tuple(table[key][start].as_py() for key in keys), table[start:end]

    return (
        (key, map(itemgetter(1), group))
        for key, group in groupby(iter_keyed_slices(), itemgetter(0))
    )


def rebatch_tables(tables: Iterable[pa.Table], batch_size: int) -> Iterator[pa.Table]:
    """Rebatch ``tables`` in order into ``batch_size`` rows each. The last batch may be smaller."""
    buffer, num_buffered = [], 0
    for table in tables:
        buffer.append(table)
        num_buffered += len(table)
        while num_buffered >= batch_size:
            combined = pa.concat_tables(buffer)
            yield combined.slice(0, batch_size)
            buffer = [combined.slice(batch_size)] if num_buffered > batch_size else []
            num_buffered = num_buffered - batch_size
    if num_buffered:
        yield pa.concat_tables(buffer)
