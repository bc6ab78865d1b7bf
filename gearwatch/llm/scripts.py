"""Split a batch of texts into words, each a run of letters in a single Unicode script."""

from __future__ import annotations

import sys
import unicodedata
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from gearwatch.llm.ragged import sizes_to_offsets
from gearwatch.llm.texts import cut, get_bytes_and_offsets

# Unicode blocks for each script. Letters outside these ranges are classified as "other".
SCRIPT_RANGES = {
    "other": [],
    "latin": [(0x0041, 0x02FF), (0x1D00, 0x1EFF), (0x2C60, 0x2C7F), (0xA720, 0xA7FF)],
    "greek": [(0x0370, 0x03FF), (0x1F00, 0x1FFF)],
    "cyrillic": [(0x0400, 0x052F), (0xA640, 0xA69F)],
    "armenian": [(0x0530, 0x058F)],
    "hebrew": [(0x0590, 0x05FF), (0xFB1D, 0xFB4F)],
    "arabic": [(0x0600, 0x06FF), (0x0750, 0x077F), (0xFB50, 0xFDFF), (0xFE70, 0xFEFF)],
    "devanagari": [(0x0900, 0x097F)],
    "bengali": [(0x0980, 0x09FF)],
    "gurmukhi": [(0x0A00, 0x0A7F)],
    "gujarati": [(0x0A80, 0x0AFF)],
    "oriya": [(0x0B00, 0x0B7F)],
    "tamil": [(0x0B80, 0x0BFF)],
    "telugu": [(0x0C00, 0x0C7F)],
    "kannada": [(0x0C80, 0x0CFF)],
    "malayalam": [(0x0D00, 0x0D7F)],
    "sinhala": [(0x0D80, 0x0DFF)],
    "thai": [(0x0E00, 0x0E7F)],
    "lao": [(0x0E80, 0x0EFF)],
    "tibetan": [(0x0F00, 0x0FFF)],
    "myanmar": [(0x1000, 0x109F)],
    "georgian": [(0x10A0, 0x10FF)],
    "hangul": [(0x1100, 0x11FF), (0x3130, 0x318F), (0xAC00, 0xD7FF)],
    "ethiopic": [(0x1200, 0x139F)],
    "khmer": [(0x1780, 0x17FF)],
    "kana": [(0x3040, 0x30FF), (0xFF66, 0xFF9F)],
    "han": [(0x3400, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x323AF)],
}
_SPACE, _SIGN, _MARK = -1, -2, -3


def build_script_table() -> np.ndarray:
    """Build a lookup table from code point to script index, with negative values for non-letters."""
    characters = np.arange(sys.maxunicode + 1, dtype=np.uint32).view("U1")
    table = np.zeros(len(characters), np.int8)
    for script, blocks in enumerate(SCRIPT_RANGES.values()):
        for first, last in blocks:
            table[first : last + 1] = script
    table[~np.strings.isalpha(characters)] = _SIGN
    table[np.strings.isspace(characters)] = _SPACE
    table[
        [c for c in range(0x20000) if unicodedata.category(chr(c)).startswith("M")]
    ] = _MARK
    return table


class WordBatch(NamedTuple):
    """Words grouped into texts by ``offsets``; ``starts`` are code point offsets within each text.

    ``spellings`` holds each word, lowercased and UTF-32 encoded. ``visible`` is the number of
    non-whitespace characters per text.
    """

    offsets: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    scripts: np.ndarray
    spellings: pa.DictionaryArray
    visible: np.ndarray


def split_words_by_script(texts: pa.Array, script_table: np.ndarray) -> WordBatch:
    data = get_bytes_and_offsets(pc.utf8_lower(texts))[0]
    code_points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)
    text_offsets = sizes_to_offsets(pc.utf8_length(texts).to_numpy())
    classes = script_table[code_points]
    is_boundary = np.zeros(len(code_points) + 1, bool)
    is_boundary[text_offsets] = True
    if (is_mark := classes == _MARK).any():
        # A combining mark inherits the class of the preceding character.
        classes = classes[
            np.maximum.accumulate(
                np.arange(len(classes)) * (is_boundary[:-1] | ~is_mark)
            )
        ]
    is_boundary[1:-1] |= classes[1:] != classes[:-1]

    run_offsets = np.flatnonzero(is_boundary)
    run_classes = classes[run_offsets[:-1]]
    run_lengths = np.diff(run_offsets)
    visible_offsets = sizes_to_offsets(run_lengths * (run_classes != _SPACE))[
        np.searchsorted(run_offsets, text_offsets)
    ]
    word_runs = np.flatnonzero(run_classes >= 0)
    starts = run_offsets[word_runs]
    lengths = run_lengths[word_runs]
    offsets = np.searchsorted(starts, text_offsets)
    return WordBatch(
        offsets=offsets,
        starts=starts - np.repeat(text_offsets[:-1], np.diff(offsets)),
        lengths=lengths,
        scripts=run_classes[word_runs],
        spellings=cut(
            code_points[classes >= 0], 4 * sizes_to_offsets(lengths)
        ).dictionary_encode(),
        visible=np.diff(visible_offsets),
    )
