"""Column expressions for counting, encoding and decoding byte-level BPE tokens.

Results match the ``tokenizers`` library without added special tokens, truncation or padding. A
special token's string within a text is encoded as that token. Null text is treated as empty, and
texts of any length are processed in full. Rows are processed independently, without a shuffle, so
duplicate rows, empty tables and extra columns need no special handling.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from gearwatch.llm.pre_tokens import find_pre_token_boundaries
from gearwatch.llm.ragged import sizes_to_offsets, slice_by_cost
from gearwatch.llm.texts import cut, get_bytes_and_offsets, apply_text_kernel
from gearwatch.llm.vocabulary import Vocabulary

# BPE runs once per distinct word in a chunk, so larger chunks reduce repeated work.
_CHUNK_BYTES = 2 * 2**20
_CHUNK_TOKENS = 2**19


def token_count(text: Column | str, vocabulary: Vocabulary) -> Column:
    """Count the tokens in each text after applying BPE merges to all of its pre-tokens."""

    def count_tokens(texts: pa.Array) -> pa.Array:
        data, offsets = get_bytes_and_offsets(texts)
        boundaries = np.flatnonzero(
            find_pre_token_boundaries(data, offsets, vocabulary.specials)
        )
        pre_tokens = cut(data, boundaries).dictionary_encode()
        token_counts = vocabulary.merged(pre_tokens.dictionary).value_lengths()
        token_offsets = sizes_to_offsets(
            token_counts.take(pre_tokens.indices).to_numpy()
        )
        return pa.array(np.diff(token_offsets[np.searchsorted(boundaries, offsets)]))

    return apply_text_kernel(count_tokens, pa.int64(), text, _CHUNK_BYTES)


def encode(text: Column | str, vocabulary: Vocabulary) -> Column:
    """Encode each text as an array of integer token ids.

    A merge cannot span two bytes that are never adjacent in any token. Pre-tokens are split at all
    such boundaries, each distinct fragment is encoded independently, and the ids are concatenated.
    """
    forced_boundaries = find_forced_boundaries(vocabulary).ravel()

    def encode_chunk(texts: pa.Array) -> pa.Array:
        data, offsets = get_bytes_and_offsets(texts)
        is_boundary = find_pre_token_boundaries(data, offsets, vocabulary.specials)
        is_boundary[1:-1] |= forced_boundaries[
            data[:-1].astype(np.uint16) << 8 | data[1:]
        ]
        boundaries = np.flatnonzero(is_boundary)
        fragments = cut(data, boundaries).dictionary_encode()
        encoded = vocabulary.merged(fragments.dictionary).take(fragments.indices)
        token_offsets = encoded.offsets.take(np.searchsorted(boundaries, offsets))
        return pa.ListArray.from_arrays(token_offsets, encoded.values)

    return apply_text_kernel(
        encode_chunk, pa.list_(pa.int32()), text, _CHUNK_BYTES, once=True
    )


def find_forced_boundaries(vocabulary: Vocabulary) -> np.ndarray:
    """Return a mask where ``[a, b]`` is true if no token contains byte ``a`` followed by ``b``."""
    data, offsets = get_bytes_and_offsets(vocabulary.tokens)
    interior_positions = np.setdiff1d(np.arange(len(data)), offsets)
    forced_boundaries = np.ones((256, 256), bool)
    forced_boundaries[data[interior_positions - 1], data[interior_positions]] = False
    return forced_boundaries


def decode(ids: Column | str, vocabulary: Vocabulary) -> Column:
    """Decode token ids to text, including special tokens.

    Null and unknown ids are skipped, a null array decodes to an empty string, and invalid UTF-8
    is replaced with U+FFFD.
    """

    @F.arrow_udf("string")
    def decode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return (
            _decode_tokens(id_lists, vocabulary) for id_lists in _iter_chunks(batches)
        )

    return decode_udf(ids)


def summarize_encoding(
    ids: Column | str, vocabulary: Vocabulary, keep_ids: bool = True
) -> Column:
    """Return a struct for validating an encoding: ``n_tokens``, ``ids_sha256``, ``decoded_sha256``
    and, if ``keep_ids`` is set, ``token_ids``.

    The digests cover the ids as little-endian 32-bit integers and the ``decode`` output as UTF-8.
    When applied directly to the result of ``encode``, both run in the same Python process.
    """
    fields = {
        "n_tokens": pa.int64(),
        "ids_sha256": pa.string(),
        "decoded_sha256": pa.string(),
    }
    return_type = pa.struct(
        fields | ({"token_ids": pa.list_(pa.int32())} if keep_ids else {})
    )

    def summarize_chunk(id_lists: pa.Array) -> pa.Array:
        sizes = id_lists.value_lengths().fill_null(0).cast(pa.int64())
        id_bytes = cut(
            id_lists.flatten().to_numpy().astype("<u4"),
            4 * sizes_to_offsets(sizes.to_numpy()),
        )
        columns = [
            sizes,
            _sha256(id_bytes),
            _sha256(_decode_tokens(id_lists, vocabulary)),
            id_lists,
        ]
        return pa.StructArray.from_arrays(
            columns[: len(return_type)], return_type.names
        )

    @F.arrow_udf(from_arrow_type(return_type))
    def summarize_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(summarize_chunk, _iter_chunks(batches))

    return summarize_udf(ids)


def _iter_chunks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for batch in batches:
        sizes = batch.value_lengths().fill_null(0).to_numpy()
        yield from (batch[chunk] for chunk in slice_by_cost(sizes, _CHUNK_TOKENS))


def _decode_tokens(id_lists: pa.Array, vocabulary: Vocabulary) -> pa.Array:
    ids = id_lists.flatten()
    tokens = vocabulary.tokens
    is_known = pc.and_(pc.greater_equal(ids, 0), pc.less(ids, len(tokens)))
    data, offsets = get_bytes_and_offsets(
        tokens.take(pc.if_else(is_known, ids, None)).fill_null(b"")
    )
    text_bytes = cut(
        data,
        offsets[sizes_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())],
    )
    return pa.array(
        [text.decode(errors="replace") for text in text_bytes.to_pylist()], pa.string()
    )


def _sha256(values: pa.Array) -> pa.Array:
    return pa.array([hashlib.sha256(value.as_buffer()).hexdigest() for value in values])
