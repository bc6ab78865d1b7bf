"""Helpers for formatting Python values as Spark SQL literals."""

from __future__ import annotations

from collections.abc import Iterable


def double_literal(value: float) -> str:
    """Format ``value`` so Spark parses it as the exact same double rather than as a decimal."""
    return f"{float(value)!r}D"


def array_literal(items: Iterable[object]) -> str:
    """Build an array expression from SQL expressions or integers."""
    return f"array({', '.join(map(str, items))})"


def string_array_literal(names: Iterable[str]) -> str:
    return array_literal(f"'{name}'" for name in names)


def shares(num_steps: int) -> str:
    """Build an array of evenly spaced fractions: 0, 1/num_steps, ..., 1."""
    return array_literal(
        double_literal(step / num_steps) for step in range(num_steps + 1)
    )
