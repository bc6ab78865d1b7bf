"""Fixed-length text feature vectors built from character, repetition and word statistics."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from gearwatch.llm.ragged import sizes_to_segment_ids, find_run_offsets, splitmix64
from gearwatch.llm.texts import (
    WHITE_SPACE,
    get_bytes_and_offsets,
    split_words,
    hash_words,
)

_BYTE_CLASSES = (
    bytes(range(128, 256)),
    string.ascii_lowercase.encode(),
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    *(char.encode() for char in " \n" + string.punctuation),
)
_WORD_LENGTH_BINS = (2, 3, 4, 6, 9, 13, 21)
_NGRAM_SIZES = (1, 2, 4, 8)
_NUM_WORD_BUCKETS = 64
_TEXT_BITS = np.uint64(20)

N_FEATURES = (
    len(_BYTE_CLASSES)
    + len(_WORD_LENGTH_BINS)
    + len(_NGRAM_SIZES)
    + _NUM_WORD_BUCKETS
    + 5
)


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Return ``N_FEATURES`` values per text, roughly in [0, 1]. Empty text produces all zeros.

    Class fractions are square-root transformed to give rare classes more weight.
    """
    data, offsets = get_bytes_and_offsets(texts)
    words, word_offsets = split_words(pc.utf8_lower(texts), WHITE_SPACE)
    lines, line_offsets = split_words(texts, b"\n")
    n_bytes, n_words, n_lines = map(np.diff, (offsets, word_offsets, line_offsets))
    hashes = hash_words(words)
    lengths = np.diff(get_bytes_and_offsets(words)[1])

    byte_to_class = np.full(256, len(_BYTE_CLASSES))
    for class_id, members in enumerate(_BYTE_CLASSES):
        byte_to_class[list(members)] = class_id
    fractions = [
        _compute_class_fractions(byte_to_class[data], len(_BYTE_CLASSES) + 1, n_bytes),
        _compute_class_fractions(
            np.searchsorted(_WORD_LENGTH_BINS, lengths),
            len(_WORD_LENGTH_BINS) + 1,
            n_words,
        ),
        _compute_class_fractions(
            (hashes % _NUM_WORD_BUCKETS).view(np.int64), _NUM_WORD_BUCKETS, n_words
        ),
    ]
    text_ids = sizes_to_segment_ids(n_words)
    n_runs = np.bincount(
        text_ids[find_run_offsets(text_ids, hashes)[:-1]], minlength=len(texts)
    )
    return np.column_stack(
        [
            *map(np.sqrt, fractions),
            *(
                _compute_repeated_ngram_fraction(hashes, n_words, ngram_size)
                for ngram_size in _NGRAM_SIZES
            ),
            _compute_repeated_ngram_fraction(hash_words(lines), n_lines, 1),
            (n_words - n_runs) / np.maximum(n_words, 1),
            np.log1p(n_words) / 10,
        ]
    ).astype(np.float32)


def _compute_class_fractions(
    class_ids: np.ndarray, n_classes: int, sizes: np.ndarray
) -> np.ndarray:
    flat_indices = np.repeat(np.arange(len(sizes)) * n_classes, sizes) + class_ids
    counts = np.bincount(flat_indices, minlength=len(sizes) * n_classes).reshape(
        -1, n_classes
    )
    return counts / np.maximum(sizes, 1)[:, None]


def _compute_repeated_ngram_fraction(
    hashes: np.ndarray, sizes: np.ndarray, ngram_size: int
) -> np.ndarray:
    """Return the fraction of each text's n-grams that already occurred earlier in that text."""
    text_ids = sizes_to_segment_ids(sizes).astype(np.uint64)
    count = max(len(hashes) - ngram_size + 1, 0)
    ngram_hashes = np.zeros(count, np.uint64)
    for shift in range(ngram_size):
        ngram_hashes = splitmix64(ngram_hashes) ^ hashes[shift : shift + count]
    in_same_text = text_ids[:count] == text_ids[ngram_size - 1 :]
    keys = np.sort(
        (text_ids[:count] << (64 - _TEXT_BITS) | ngram_hashes >> _TEXT_BITS)[
            in_same_text
        ]
    )
    repeat_text_ids = (keys[1:][keys[1:] == keys[:-1]] >> (64 - _TEXT_BITS)).view(
        np.int64
    )
    return np.bincount(repeat_text_ids, minlength=len(sizes)) / np.maximum(
        sizes - ngram_size + 1, 1
    )
