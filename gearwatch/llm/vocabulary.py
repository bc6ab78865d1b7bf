"""Byte-level BPE vocabulary with merges vectorized across many sequences."""

from __future__ import annotations

import json
import os
from dataclasses import dataclass
from itertools import count
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from gearwatch.kernels.arrays import to_list_array
from gearwatch.llm.ragged import sizes_to_offsets, sizes_to_segment_ids, concat_ranges
from gearwatch.llm.texts import get_bytes_and_offsets

DEFAULT_FILE = "byte_bpe_50k.json"

# Sentinel ranks for a pair with no merge rule and for the last symbol of a sequence.
_NO_MERGE, _LAST = 2**31 - 2, 2**31 - 1

_LONG_PRE_TOKEN_BYTES = 2048
_SEGMENT_BYTES = 64
_MAX_BOUNDARY_ATTEMPTS = 4


@dataclass(frozen=True)
class Vocabulary:
    """BPE tokens and merges, serialized with tasks (a few megabytes regardless of corpus size)."""

    tokens: pa.Array
    byte_ids: np.ndarray
    pair_by_rank: pd.Index
    result_by_rank: np.ndarray
    specials: dict[bytes, int]

    @classmethod
    def load(cls, path: str | None = None) -> Vocabulary:
        """Read a ``tokenizers`` JSON file, by default ``$TOKENIZER_DIR/byte_bpe_50k.json``.

        Raises ``ValueError`` if the file configures anything other than plain byte-level BPE.
        """
        path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        if not _is_plain_byte_level(config):
            raise ValueError(f"{path} does not describe plain byte-level BPE")

        ids = config["model"]["vocab"]
        alphabet = _build_byte_alphabet()
        merges = [
            m.split(" ") if isinstance(m, str) else m for m in config["model"]["merges"]
        ]
        merge_ids = np.array(
            [(ids[a], ids[b], ids[a + b]) for a, b in merges], np.int32
        )
        left, right, result = merge_ids.reshape(-1, 3).T
        specials = {t["content"].encode(): t["id"] for t in config["added_tokens"]}
        byte_decoder = {ord(character): byte for byte, character in enumerate(alphabet)}
        bytes_by_id = {
            i: t.translate(byte_decoder).encode("latin-1", "replace")
            for t, i in ids.items()
        }
        bytes_by_id |= {i: content for content, i in specials.items()}

        rank_by_id = np.full(max(bytes_by_id) + 1, -1)
        ranks = np.arange(len(result))
        np.maximum.at(rank_by_id, result, ranks)
        if (np.maximum(rank_by_id[left], rank_by_id[right]) >= ranks).any():
            raise ValueError(f"{path} has a merge that ranks before one of its parts")
        return cls(
            tokens=pa.array(
                [bytes_by_id.get(i, b"") for i in range(len(rank_by_id))],
                pa.large_binary(),
            ),
            byte_ids=np.array([ids[character] for character in alphabet], np.int32),
            pair_by_rank=pd.Index(_build_pair_keys(left, right)),
            result_by_rank=result.copy(),
            specials=specials,
        )

    def merged(self, sequences: pa.Array) -> pa.ListArray:
        """Apply BPE merges to non-empty byte sequences and return their token ids.

        Each iteration merges all occurrences of the lowest-ranked pair in each sequence. Sequences
        with no mergeable pairs left are dropped from the working arrays.
        """
        data, offsets = get_bytes_and_offsets(sequences)
        token_ids = self._survivors_of_stretches(data, offsets)
        for content, special_id in self.specials.items():
            for row in pc.indices_nonzero(pc.equal(sequences, content)).to_pylist():
                token_ids[offsets[row] : offsets[row + 1]] = [special_id] + [-1] * (
                    len(content) - 1
                )
        is_token_start = token_ids >= 0
        return to_list_array(
            token_ids[is_token_start],
            np.add.reduceat(is_token_start, offsets[:-1], dtype=np.int32),
        )

    def _survivors_of_stretches(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        """Compute ``_survivors`` in segments to avoid scanning a long sequence once per merge rank.

        Merging segments independently matches merging the whole sequence if the two tokens at each
        boundary stay separate when their bytes are re-encoded together. Boundaries that fail this
        check are removed. If that only shifts the mismatch to another boundary, as in a long run of
        one letter, the sequence is merged without segmentation.
        """
        sizes = np.diff(offsets)
        n_boundaries = np.where(
            sizes > _LONG_PRE_TOKEN_BYTES, (sizes - 1) // _SEGMENT_BYTES, 0
        )
        sequence_ids = sizes_to_segment_ids(n_boundaries)
        boundaries = offsets[sequence_ids] + _SEGMENT_BYTES * concat_ranges(
            1, n_boundaries
        )
        for attempt in count(1):
            token_ids = self._survivors(
                data, np.insert(offsets, sequence_ids + 1, boundaries)
            )
            if (
                not len(boundaries)
                or (is_valid := self._holding(data, token_ids, boundaries)).all()
            ):
                return token_ids
            if attempt >= _MAX_BOUNDARY_ATTEMPTS:
                is_valid = ~np.isin(sequence_ids, sequence_ids[~is_valid])
            sequence_ids = sequence_ids[is_valid]
            boundaries = boundaries[is_valid]

    def _holding(
        self, data: np.ndarray, token_ids: np.ndarray, boundaries: np.ndarray
    ) -> np.ndarray:
        starts = np.append(np.flatnonzero(token_ids >= 0), len(data))
        right_indices = np.searchsorted(starts, boundaries)
        pair_starts = starts[right_indices - 1]
        sizes = starts[right_indices + 1] - starts[right_indices - 1]
        offsets = sizes_to_offsets(sizes)
        reencoded_ids = self._survivors(
            data[concat_ranges(pair_starts, sizes)], offsets
        )
        return reencoded_ids[offsets[:-1] + boundaries - pair_starts] >= 0

    def _survivors(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the id of the token starting at each byte after all merges, or -1 if none does."""
        token_ids = np.full(len(data), -1, np.int32)
        symbols = self.byte_ids[data]
        positions = np.arange(len(data))
        sizes = np.diff(offsets)
        ranks = self._ranks(symbols, np.roll(symbols, -1))
        ranks[offsets[1:] - 1] = _LAST
        while len(sizes):
            active_offsets = sizes_to_offsets(sizes)
            min_ranks = np.minimum.reduceat(ranks, active_offsets[:-1])
            target_ranks = np.repeat(min_ranks, sizes)
            is_active = target_ranks < _NO_MERGE
            finished_indices = np.flatnonzero(~is_active)
            token_ids[positions[finished_indices]] = symbols[finished_indices]

            matches = _drop_overlapping_matches(
                np.flatnonzero(is_active & (ranks == target_ranks))
            )
            symbols[matches] = self.result_by_rank[ranks[matches]]
            ranks[matches] = ranks[matches + 1]
            is_active[matches + 1] = False
            is_stale = np.zeros(len(symbols), bool)
            is_stale[matches] = is_stale[matches - 1] = True

            active_indices = np.flatnonzero(is_active)
            symbols = symbols[active_indices]
            positions = positions[active_indices]
            ranks = ranks[active_indices]
            sizes = np.add.reduceat(is_active, active_offsets[:-1], dtype=np.int32)[
                min_ranks < _NO_MERGE
            ]
            stale_indices = np.flatnonzero(is_stale[active_indices] & (ranks != _LAST))
            ranks[stale_indices] = self._ranks(
                symbols[stale_indices], symbols[stale_indices + 1]
            )
        return token_ids

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        ranks = self.pair_by_rank.get_indexer(_build_pair_keys(left, right))
        return np.where(ranks < 0, _NO_MERGE, ranks).astype(np.int32)


def _build_pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return left.astype(np.int64) * _LAST + right


def _drop_overlapping_matches(matches: np.ndarray) -> np.ndarray:
    """Keep every other match in a run of adjacent matches (e.g. ``aaaa``), leftmost first."""
    is_run_start = np.diff(matches, prepend=-2) > 1
    return matches[(matches - np.maximum.accumulate(matches * is_run_start)) & 1 == 0]


def _build_byte_alphabet() -> list[str]:
    """Map each byte to a character: itself if visible, else the next unused one from U+0100."""
    unused_code_points = iter(range(256, 512))
    return [
        chr(b if chr(b).isprintable() and b != ord(" ") else next(unused_code_points))
        for b in range(256)
    ]


def _is_plain_byte_level(config: dict) -> bool:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    token_options = ("single_word", "lstrip", "rstrip")
    return (
        model["type"] == "BPE"
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not config["normalizer"]
        and not any(map(model.get, model_options))
        and not any(
            token[option]
            for token in config["added_tokens"]
            for option in token_options
        )
    )
