"""Utilities for processing text columns as flat byte arrays in bounded-size chunks."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from gearwatch.llm.ragged import (
    sizes_to_offsets,
    slice_by_cost,
    concat_ranges,
    splitmix64,
)

WHITE_SPACE = b" \t\n\v\f\r"
CHUNK_BYTES = 2**20
_ROW_BYTES = 64


def quoted_col(name: str) -> Column:
    """Return the column with this exact name, even if it contains dots or backticks."""
    return F.col(f"`{name.replace('`', '``')}`")


def sanitize_text(text: Column | str) -> Column:
    """Cast to string, replacing nulls with empty strings and invalid UTF-8 with U+FFFD."""
    text = quoted_col(text) if isinstance(text, str) else text
    return F.make_valid_utf8(F.coalesce(text.cast("string"), F.lit("")))


def apply_text_kernel(
    kernel: Callable[[pa.Array], pa.Array],
    return_type: pa.DataType,
    text: Column | str,
    chunk_bytes: int = CHUNK_BYTES,
    once: bool = False,
) -> Column:
    """Apply ``kernel`` to chunks of whole texts in an Arrow UDF, producing one value per text.

    Spark re-evaluates a Python UDF inside every other UDF that uses its result. Set ``once`` to
    prevent this by marking the UDF as nondeterministic.
    """

    @F.arrow_udf(from_arrow_type(return_type))
    def kernel_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return (
            kernel(texts[chunk])
            for texts in batches
            for chunk in iter_chunk_slices(texts, chunk_bytes)
        )

    return (kernel_udf.asNondeterministic() if once else kernel_udf)(
        sanitize_text(text)
    )


def iter_chunk_slices(
    texts: pa.Array, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[slice]:
    """Yield slices of about ``chunk_bytes``. A longer text gets its own chunk and is not split."""
    return slice_by_cost(
        np.diff(get_bytes_and_offsets(texts)[1]) + _ROW_BYTES, chunk_bytes
    )


def get_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and offsets of a string or binary array that contains no nulls."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def cut(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from bytes and offsets; the inverse of ``get_bytes_and_offsets``."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def split_words(texts: pa.Array, separators: bytes) -> tuple[pa.Array, np.ndarray]:
    """Split on ``separators`` and return all non-empty words with each text's word offsets."""
    data, offsets = get_bytes_and_offsets(texts)
    translation_table = bytes(byte not in separators for byte in range(256))
    is_word_byte = np.frombuffer(data.tobytes().translate(translation_table), bool)
    is_boundary = np.ones(len(data) + 1, bool)
    np.logical_not(is_word_byte, out=is_boundary[1:])
    is_boundary[offsets] = True
    word_starts = np.flatnonzero(is_word_byte & is_boundary[:-1])
    word_bytes = data[is_word_byte]
    words = cut(
        word_bytes,
        np.append(np.flatnonzero(is_boundary[:-1][is_word_byte]), len(word_bytes)),
    )
    return words, np.searchsorted(word_starts, offsets)


def hash_words(words: pa.Array) -> np.ndarray:
    """Compute a 64-bit hash of each non-empty value, reading eight bytes at a time."""
    data, offsets = get_bytes_and_offsets(words)
    uint64_view = np.ndarray(len(data) + 1, "<u8", np.pad(data, (0, 8)), strides=(1,))
    block_counts = (np.diff(offsets) + 7) // 8
    block_starts = np.repeat(offsets[:-1], block_counts) + 8 * concat_ranges(
        0, block_counts
    )
    remaining = (np.repeat(offsets[1:], block_counts) - block_starts).astype(np.uint64)
    blocks = uint64_view[block_starts] << (64 - 8 * np.minimum(remaining, 8))
    return np.add.reduceat(
        splitmix64(blocks ^ splitmix64(remaining)), sizes_to_offsets(block_counts)[:-1]
    )
