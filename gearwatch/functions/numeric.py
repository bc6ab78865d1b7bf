"""Numeric SQL expressions that safely handle missing values and empty groups."""

from __future__ import annotations

from collections.abc import Iterable

from gearwatch.functions.literals import double_literal

# Values within this tolerance are treated as equal in rankings and threshold comparisons.
TOLERANCE = 1e-9


def finite_or_null(value: str) -> str:
    """Replace NaN and infinite values with null."""
    return f"IF(abs(double({value})) < double('inf'), {value}, NULL)"


def all_not_null(columns: Iterable[str]) -> str:
    return "(" + " AND ".join(f"{name} IS NOT NULL" for name in columns) + ")"


def count_nulls(columns: Iterable[str]) -> str:
    return "(" + " + ".join(f"int({name} IS NULL)" for name in columns) + ")"


def safe_divide(numerator: str, denominator: str) -> str:
    """Return the quotient, or 0 if the denominator is 0."""
    return f"IF(({denominator}) = 0, 0D, ({numerator}) / ({denominator}))"


def fraction_to_row_count(total_rows: str, fraction: float) -> str:
    """Return ``floor(total_rows * fraction)``, computed in double precision."""
    return f"floor({total_rows} * {double_literal(fraction)})"


def round_for_ranking(value: str) -> str:
    """Round ``value`` to nine decimal places so floating-point noise does not affect rankings."""
    return f"round({value}, 9)"


def meets_threshold(score: str, threshold: str = "threshold") -> str:
    """Return 1 if the score is at or above the threshold, within ``TOLERANCE``, else 0."""
    return f"int({score} >= {threshold} - {double_literal(TOLERANCE)})"


def exceeds_threshold(
    score: str, threshold: str = "threshold", margin: float = TOLERANCE
) -> str:
    """Return 1 if the score exceeds the threshold by more than ``margin``, else 0."""
    return f"int({score} > {threshold} + {double_literal(margin)})"
