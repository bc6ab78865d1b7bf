"""Weighted word shingles, ProbMinHash sketches and exact similarity for a batch of texts.

See Ertl, "ProbMinHash" (2020), and Moulton and Jiang, "Maximally Consistent Sampling and the
Jaccard Index of Probability Distributions" (2018).
"""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from gearwatch.llm.ragged import (
    sizes_to_offsets,
    sizes_to_segment_ids,
    concat_ranges,
    find_run_offsets,
    splitmix64,
)
from gearwatch.llm.texts import WHITE_SPACE, split_words, hash_words

# Keys pack the text index (high bits) and shingle hash (low bits), so one sort covers all texts.
_HASH_BITS = np.uint64(44)
_HASH_MASK = np.uint64(2**44 - 1)

# A register stores an arrival time with its low bits replaced by a tag identifying that arrival.
_TAG_MASK = np.uint64(2**16 - 1)
_INFINITY_BITS = np.float64(np.inf).view(np.uint64)
_ARRIVALS_PER_BATCH = 2**13
_ROUNDING_TOLERANCE = 1e-9


class Shingles:
    """Each text's distinct n-grams of ``size`` lowercased words, weighted by frequency.

    A text with fewer words, including an empty text, has a single shingle containing all of them.
    """

    def __init__(self, texts: pa.Array, size: int):
        words, word_offsets = split_words(pc.utf8_lower(texts), WHITE_SPACE)
        n_words = np.diff(word_offsets)
        starts = sizes_to_offsets(n_words + size)
        padded = np.zeros(starts[-1] + size, np.uint64)
        padded[concat_ranges(starts[:-1], n_words)] = hash_words(words)
        rolling_hashes = np.zeros(starts[-1], np.uint64)
        for shift in range(size):
            rolling_hashes *= np.uint64(0x9E3779B97F4A7C15)
            rolling_hashes += padded[shift : shift + len(rolling_hashes)]

        self._totals = np.maximum(n_words - size + 1, 1)
        hashes = (
            splitmix64(rolling_hashes[concat_ranges(starts[:-1], self._totals)])
            & _HASH_MASK
        )
        self._occurrences = np.sort(
            sizes_to_segment_ids(self._totals).astype(np.uint64) << _HASH_BITS | hashes
        )
        run_offsets = find_run_offsets(self._occurrences)
        self._keys = self._occurrences[run_offsets[:-1]]
        self._counts = np.diff(run_offsets)
        self._offsets = np.searchsorted(run_offsets, sizes_to_offsets(self._totals))
        self.sizes = np.diff(self._offsets)

    def fingerprints(self) -> list[bytes]:
        """Return a 128-bit hash per text, equal for texts with the same shingles and weights."""
        hashes = self._occurrences & _HASH_MASK
        spans = pairwise(sizes_to_offsets(self._totals).tolist())
        return [xxhash.xxh3_128_digest(hashes[start:end]) for start, end in spans]

    def sketches(self, n_registers: int) -> np.ndarray:
        """Return a row of 16-bit tags per text; each tag's collision probability is the similarity.

        Each shingle generates arrivals at random registers as a Poisson process whose rate is its
        weight. Each register keeps its earliest arrival. Sampling stops for a shingle once its
        arrival time exceeds the values in all of its text's registers.
        """
        min_arrivals = np.full((len(self.sizes), n_registers), _INFINITY_BITS)
        text_ids = sizes_to_segment_ids(self.sizes)
        seeds = splitmix64(self._keys & _HASH_MASK)
        rates = self._counts
        elapsed, draw_offset = np.zeros(len(seeds)), 0
        while len(seeds):
            n_draws = max(1, _ARRIVALS_PER_BATCH // len(seeds))
            random_bits = splitmix64(
                seeds
                + np.arange(draw_offset, draw_offset + n_draws, dtype=np.uint64)[
                    :, None
                ]
            )
            uniform = random_bits >> np.uint64(24)
            wait_times = -np.log((uniform + 0.5) / 2**40)
            wait_times[0] += elapsed
            if n_draws > 1:
                np.cumsum(wait_times, axis=0, out=wait_times)
            arrivals = (wait_times / rates).view(
                np.uint64
            ) & ~_TAG_MASK | uniform & _TAG_MASK
            register_ids = (random_bits.view(np.int64) & 2**24 - 1) * n_registers >> 24
            np.minimum.at(
                min_arrivals.ravel(),
                (text_ids * n_registers + register_ids).ravel(),
                arrivals.ravel(),
            )
            active = np.flatnonzero(arrivals[-1] < min_arrivals.max(axis=1)[text_ids])
            text_ids = text_ids[active]
            seeds = seeds[active]
            rates = rates[active]
            elapsed = wait_times[-1][active]
            draw_offset += n_draws
        return min_arrivals.astype(np.uint16)

    def are_similar(
        self, left: np.ndarray, right: np.ndarray, threshold: float
    ) -> np.ndarray:
        """Return whether each text pair's probability Jaccard similarity is at least ``threshold``.

        For weights x and y, the similarity is the sum over common shingles i of
        ``1 / sum_j max(x_j / x_i, y_j / y_i)``. With no repeated shingles, this is standard Jaccard.
        """
        n_pairs = len(left)
        threshold = threshold - _ROUNDING_TOLERANCE
        pair_ids = sizes_to_segment_ids(self.sizes[left])
        left_idx = concat_ranges(self._offsets[left], self.sizes[left])
        lookup_keys = (right.astype(np.uint64) << _HASH_BITS)[pair_ids] | self._keys[
            left_idx
        ] & _HASH_MASK
        right_idx = np.searchsorted(self._keys[:-1], lookup_keys)
        common = np.flatnonzero(self._keys[right_idx] == lookup_keys)
        pair_ids = pair_ids[common]
        x = self._counts[left_idx[common]] / self._totals[left][pair_ids]
        y = self._counts[right_idx[common]] / self._totals[right][pair_ids]

        # Treating all common shingles as one gives an upper bound on the similarity.
        x_common = np.bincount(pair_ids, x, n_pairs)
        y_common = np.bincount(pair_ids, y, n_pairs)
        is_candidate = x_common * y_common >= threshold * (
            x_common + y_common - x_common * y_common
        )
        order = np.flatnonzero(is_candidate[pair_ids])
        order = order[np.lexsort((x[order] / y[order], pair_ids[order]))]
        pair_ids = pair_ids[order]
        x = x[order]
        y = y[order]

        # When sorted by x / y, the maximum is y_j / y_i for j < i and x_j / x_i for j >= i.
        pair_starts = sizes_to_offsets(np.bincount(pair_ids, minlength=n_pairs))[
            pair_ids
        ]
        x_before = np.cumsum(x) - x
        y_before = np.cumsum(y) - y
        x_suffix_sum = 1 - (x_before - x_before[pair_starts])
        y_prefix_sum = 1 - y_common[pair_ids] + (y_before - y_before[pair_starts])
        return (
            np.bincount(pair_ids, 1 / (x_suffix_sum / x + y_prefix_sum / y), n_pairs)
            >= threshold
        )
