"""Exact per-group quantiles and low-cost approximations of upper-tail quantiles."""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame

from gearwatch.functions.literals import array_literal, double_literal, shares
from gearwatch.limits import QUANTILE_ROWS
from gearwatch.operators.ordering import (
    RunningAggregate,
    with_ordered_running_aggregates,
)
from gearwatch.operators.relational import aggregate, assign, join_lookup
from gearwatch.staging import stage

# Each narrowing pass computes _GRID_STEPS + 1 approximate quantiles, accurate to a tenth of a step.
# With a one-step margin on each side of the target rank, fewer than _BRACKET_STEPS steps remain.
_GRID_STEPS = 1000
_BRACKET_STEPS = 5
_MARGIN_ROWS = 8
# The lower 33 bits of monotonically_increasing_id() hold the row number within the partition.
_RANK_IN_TASK = f"monotonically_increasing_id() % {2**33} + 1"


def check_quantile_levels(levels: Sequence[float]) -> None:
    if not levels or not all(0 <= level <= 1 for level in levels):
        raise ValueError(f"quantiles must lie in [0, 1], got {list(levels)}")


def get_max_group_size(df: DataFrame, keys: Sequence[str]) -> int:
    return (
        aggregate(df, keys, "count(*) AS rows").selectExpr("max(rows)").first()[0] or 0
    )


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_column: str,
    levels: Sequence[float],
    output_column: str,
    max_group_size: int | None = None,
) -> DataFrame:
    """Compute linearly interpolated quantiles of ``value_column`` for each group.

    Returns ``keys``, ``quantile`` and ``output_column``. Nulls are ignored, and an all-null group
    yields null. ``max_group_size`` is an upper bound on rows per group; it is computed if omitted.

    Spark's ``percentile`` buffers the distinct values of a group. If there may be too many, all
    values are first clamped to a narrow bracket around the target rank. This preserves the order
    statistics inside the bracket while leaving few distinct values.
    """
    check_quantile_levels(levels)
    max_group_size = (
        get_max_group_size(df, keys) if max_group_size is None else max_group_size
    )
    row_limit = max(QUANTILE_ROWS.of(df), 2 * _MARGIN_ROWS)
    values = df.selectExpr(*keys, f"double({value_column}) AS _value")
    if max_group_size <= row_limit:
        quantiles_df = aggregate(
            values, keys, f"percentile(_value, {_levels_array_sql(levels)}) AS _found"
        )
        return _explode_levels(quantiles_df, levels, output_column)

    num_passes = 0
    while max_group_size > row_limit:
        num_passes, max_group_size = (
            num_passes + 1,
            max_group_size * _BRACKET_STEPS // _GRID_STEPS + _MARGIN_ROWS,
        )
    level_dfs = (
        _explode_levels(
            _compute_bracketed_percentile(values, keys, level, num_passes),
            [level],
            output_column,
        )
        for level in levels
    )
    return reduce(DataFrame.unionByName, level_dfs)


def exact_quantile(
    df: DataFrame,
    keys: Sequence[str],
    value_column: str,
    level: float,
    output_column: str,
    max_group_size: int | None = None,
) -> DataFrame:
    """Compute ``exact_quantiles`` for a single level, returning ``keys`` and ``output_column``."""
    return exact_quantiles(
        df, keys, value_column, [level], output_column, max_group_size
    ).drop("quantile")


def build_tail_sketch(
    df: DataFrame, value_column: str, relative_error: float
) -> DataFrame:
    """Sample a few hundred values per partition, with ``weight`` counting the values each represents.

    The largest values are all retained, and sampling gets sparser further down. The total weight at
    or above any cutoff underestimates the true count by less than ``relative_error`` times that total.
    """
    precision_bits = math.ceil(math.log2(1 / relative_error)) + 1
    values = df.selectExpr(f"double({value_column}) AS value").dropna()
    ranked = values.sortWithinPartitions("value", ascending=False).selectExpr(
        "value", "spark_partition_id() AS task", f"{_RANK_IN_TASK} AS rank"
    )
    weighted = assign(
        ranked,
        weight=f"shiftleft(1L, greatest(length(bin(rank)) - {precision_bits}, 0))",
    )
    return weighted.where("rank % weight = 0")


def approx_tail_quantiles(
    df: DataFrame,
    value_column: str,
    levels: Sequence[float],
    output_column: str,
    tail_error: float,
) -> DataFrame:
    """Estimate upper-tail quantiles without shuffling the input values.

    Returns ``quantile``, ``value_count`` and ``output_column``. The rank error is at most
    ``tail_error`` times the number of values above the quantile. The per-partition sketches are
    summed by range, so even they are never collected into a single task.
    """
    check_quantile_levels(levels)
    value_count, min_value = df.selectExpr(
        f"count({value_column})", f"nvl(min(double({value_column})), 0)"
    ).first()
    sketches = assign(
        stage(build_tail_sketch(df, value_column, tail_error)), _all="0", _down="-value"
    )
    cumulative_weights = with_ordered_running_aggregates(
        sketches,
        ["_all"],
        ["_down", "task", "rank"],
        above=RunningAggregate("sum", "weight"),
    )
    estimates_sql = array_literal(
        f"nvl(max(IF(above >= {double_literal((1 - level) * value_count)}, value, NULL)), {double_literal(min_value)})"
        for level in levels
    )
    quantiles_df = aggregate(
        cumulative_weights,
        [],
        f"{estimates_sql} AS _found",
        f"{value_count}L AS value_count",
    )
    return _explode_levels(quantiles_df.where("value_count > 0"), levels, output_column)


def _levels_array_sql(levels: Sequence[float]) -> str:
    return array_literal(map(double_literal, levels))


def _explode_levels(
    quantiles_df: DataFrame, levels: Sequence[float], output_column: str
) -> DataFrame:
    exploded = quantiles_df.selectExpr(
        "*", f"posexplode({_levels_array_sql(levels)}) AS (_level, quantile)"
    )
    return exploded.selectExpr("*", f"_found[_level] AS {output_column}").drop(
        "_found", "_level"
    )


def _compute_bracketed_percentile(
    values: DataFrame, keys: Sequence[str], level: float, num_passes: int
) -> DataFrame:
    """Compute the percentile of values clamped to their group's bracket.

    The query fails if row counts show that the bracket does not contain the target rank.
    """
    rank_sql = f"(count(_value) - 1) * {double_literal(level)}"
    bounded = assign(values, _low="double('-inf')", _high="double('inf')")
    for _ in range(num_passes):
        bounded = join_lookup(
            values, stage(_narrow_bounds(bounded, keys, rank_sql)), keys
        )
    bracket_valid_sql = (
        f"count_if(_value < _low) <= floor({rank_sql}) AND count_if(_value <= _high) > ceil({rank_sql})"
        " OR count(_value) = 0"
    )
    clamped_sql = "nvl2(_value, least(greatest(_value, _low), _high), NULL)"
    percentile_sql = f"percentile({clamped_sql}, {_levels_array_sql([level])})"
    raise_error_sql = "raise_error('a quantile sketch exceeded its error bound')"
    return aggregate(
        bounded,
        keys,
        f"IF({bracket_valid_sql}, {percentile_sql}, {raise_error_sql}) AS _found",
    )


def _narrow_bounds(bounded: DataFrame, keys: Sequence[str], rank_sql: str) -> DataFrame:
    """Tighten each group's ``_low`` and ``_high`` around the two values adjacent to the target rank."""
    interior_value_sql = "IF(_value > _low AND _value < _high, _value, NULL)"
    sketch = aggregate(
        bounded,
        [*keys, "_low", "_high"],
        f"{rank_sql} - count_if(_value <= _low) AS _rank",
        f"greatest(count({interior_value_sql}), 1) AS _inside",
        f"approx_percentile({interior_value_sql}, {shares(_GRID_STEPS)}, {10 * _GRID_STEPS}) AS _marks",
    )

    def build_grid_value_sql(step: str) -> str:
        return f"get(_marks, int(least(greatest({step}, -1), {_GRID_STEPS + 1})))"

    lower_sql = build_grid_value_sql(
        f"least(floor((_rank - 2) / _inside * {_GRID_STEPS}) - 1, {_GRID_STEPS})"
    )
    upper_sql = build_grid_value_sql(
        f"greatest(ceil((_rank + 3) / _inside * {_GRID_STEPS}) + 1, 0)"
    )
    return sketch.selectExpr(
        *keys,
        f"coalesce({lower_sql}, _low) AS _low",
        f"coalesce({upper_sql}, _high) AS _high",
    )
