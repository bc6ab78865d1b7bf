r"""Vectorized pre-tokenization for byte-level BPE.

Boundaries are derived from the classes of adjacent characters and match those of this regex:

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+
"""

from __future__ import annotations

import re
from collections.abc import Collection, Iterable
from itertools import pairwise

import numpy as np
import pandas as pd
import tokenizers

_CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")

# A letter, a digit and a symbol. A character that merges with none of them is whitespace.
_CHAR_CLASS_SAMPLES = "a1!"
_SPACE_CLASS = len(_CHAR_CLASS_SAMPLES)


def find_pre_token_boundaries(
    data: np.ndarray, offsets: np.ndarray, special_tokens: Collection[bytes]
) -> np.ndarray:
    """Return a mask of pre-token boundaries, with an entry before each byte and after the last.

    Each special token is a single pre-token, and the text on either side is split independently.
    """
    special_spans = _find_special_tokens(special_tokens, data, offsets)
    segment_edges = np.zeros(len(data) + 1, bool)
    segment_edges[offsets] = True
    segment_edges[[end for span in special_spans for end in span]] = True

    char_classes = _classify_bytes(data)
    boundaries = segment_edges.copy()
    boundaries[1:-1] |= char_classes[1:] != char_classes[:-1]

    # Split off the last character of non-trailing whitespace. A plain space joins the next pre-token.
    is_whitespace = char_classes == _SPACE_CLASS
    next_starts = (
        np.flatnonzero(is_whitespace[:-1] & ~is_whitespace[1:] & ~segment_edges[1:-1])
        + 1
    )
    follows_space = data[next_starts - 1] == ord(" ")
    boundaries[next_starts[follows_space] - 1] = True
    boundaries[next_starts[follows_space]] = False
    standalone_starts = next_starts[~follows_space] - 1
    while (is_continuation := data[standalone_starts] & 0xC0 == 0x80).any():
        standalone_starts -= is_continuation
    boundaries[standalone_starts] = True

    apostrophes = np.flatnonzero((data == ord("'")) & boundaries[:-1])
    for suffix in _CONTRACTIONS:
        matches = apostrophes
        for offset, byte in enumerate(suffix, 1):
            matches = matches[~segment_edges[matches + offset]]
            matches = matches[data[matches + offset] == byte]
        boundaries[matches + 1] = False
        boundaries[matches + 1 + len(suffix)] = True

    for start, end in special_spans:
        boundaries[start + 1 : end] = False
    return boundaries


def _find_special_tokens(
    special_tokens: Collection[bytes], data: np.ndarray, offsets: np.ndarray
) -> list[tuple[int, int]]:
    content = data.tobytes()
    present_tokens = sorted(
        (token for token in special_tokens if token in content), key=len, reverse=True
    )
    if not present_tokens:
        return []
    pattern = re.compile(b"|".join(map(re.escape, present_tokens)))
    text_spans = pairwise(offsets.tolist())
    return [
        match.span()
        for span in text_spans
        for match in pattern.finditer(content, *span)
    ]


def _classify_bytes(data: np.ndarray) -> np.ndarray:
    """Map each byte of valid UTF-8 to the class of the character it belongs to."""
    ascii_classes = _classify_code_points(range(128)).tobytes().ljust(256)
    char_classes = np.frombuffer(
        bytearray(data.data).translate(ascii_classes), np.uint8
    )
    non_ascii = np.flatnonzero(data >= 128)
    code_points = np.frombuffer(
        data[non_ascii].tobytes().decode().encode("utf-32-le"), np.uint32
    )
    indices, uniques = pd.factorize(code_points)
    byte_widths = 2 + (code_points >= 0x800) + (code_points >= 0x10000)
    char_classes[non_ascii] = np.repeat(
        _classify_code_points(uniques.tolist())[indices], byte_widths
    )
    return char_classes


def _classify_code_points(code_points: Iterable[int]) -> np.ndarray:
    """Classify code points using ``tokenizers``, since classes depend on the Unicode version."""
    pre_tokenize = tokenizers.pre_tokenizers.ByteLevel(
        add_prefix_space=False
    ).pre_tokenize_str

    def classify(character: str) -> int:
        merges_with = [
            len(pre_tokenize(sample + character)) == 1 for sample in _CHAR_CLASS_SAMPLES
        ]
        return merges_with.index(True) if any(merges_with) else _SPACE_CLASS

    return np.array([classify(chr(code_point)) for code_point in code_points], np.uint8)
