"""Rolling mean and standard deviation over a single block of rows."""

from __future__ import annotations

import numpy as np


def compute_rolling_mean_std(
    values: np.ndarray, window: int, min_periods: int
) -> tuple[np.ndarray, np.ndarray]:
    """Compute each column's mean and sample standard deviation over the last ``window`` rows.

    NaN values are ignored. Spans of 1, 2, 4, ... rows are merged pairwise (Chan, Golub and LeVeque,
    1979). Unlike running sums, this gives a standard deviation of exactly 0 for constant values, and
    a spike leaves no rounding error behind once it exits the window.
    """
    padded = np.vstack([np.full((window - 1, values.shape[1]), np.nan), values])
    valid_mask = ~np.isnan(padded)
    row_stats = (
        valid_mask.astype(float),
        np.where(valid_mask, padded, 0.0),
        np.zeros_like(padded),
    )
    window_stats, span = row_stats, 1
    for bit in f"{window:b}"[1:]:
        window_stats = _merge(window_stats, window_stats, span)
        span = 2 * span
        if bit == "1":
            window_stats = _merge(window_stats, row_stats, span)
            span = span + 1
    count, mean, m2 = window_stats
    std = np.sqrt(m2 / np.maximum(count - 1, 1))
    return (
        np.where(count >= min_periods, mean, np.nan),
        np.where(count >= max(min_periods, 2), std, np.nan),
    )


def _merge(left: tuple, right: tuple, offset: int) -> tuple:
    """Merge (count, mean, M2) of each ``left`` span with the ``right`` span ``offset`` rows later."""
    count_b, mean_b, m2_b = (stat[offset:] for stat in right)
    count_a, mean_a, m2_a = (stat[: len(count_b)] for stat in left)
    count = count_a + count_b
    delta = mean_b - mean_a
    weighted_delta = delta * (count_b / np.maximum(count, 1))
    return (
        count,
        mean_a + weighted_delta,
        m2_a + m2_b + delta * weighted_delta * count_a,
    )
