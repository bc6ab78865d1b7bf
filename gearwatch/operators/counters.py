"""Reset detection and outlier clipping for the deltas of a noisy counter."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from gearwatch.functions.literals import double_literal
from gearwatch.functions.numeric import TOLERANCE
from gearwatch.operators.quantiles import exact_quantile, get_max_group_size
from gearwatch.operators.relational import aggregate, assign, join_lookup


def check_counter_quantiles(reset_quantile: float, clip_quantile: float) -> None:
    if not 0 < reset_quantile < 1:
        raise ValueError(f"the reset quantile must lie in (0, 1), got {reset_quantile}")
    if not 0 < clip_quantile <= 1:
        raise ValueError(f"the clip quantile must lie in (0, 1], got {clip_quantile}")


def _is_reset_sql(delta_col: str) -> str:
    return f"{delta_col} < reset_limit - {double_literal(TOLERANCE)}"


def _zero_resets_sql(delta_col: str) -> str:
    return f"IF({_is_reset_sql(delta_col)}, 0D, {delta_col})"


def compute_delta_limits(
    df: DataFrame,
    keys: Sequence[str],
    delta_col: str,
    reset_quantile: float,
    clip_quantile: float,
    max_group_size: int | None = None,
) -> DataFrame:
    """Compute ``reset_limit`` and ``clip_limit`` for each series.

    A delta below the ``reset_quantile`` of the negative deltas is a reset and is treated as 0. The
    clip limit is the ``clip_quantile`` of all absolute deltas after zeroing resets. See
    ``exact_quantiles`` for ``max_group_size``.
    """
    check_counter_quantiles(reset_quantile, clip_quantile)
    deltas_df = df.select(*keys, delta_col)
    max_group_size = (
        get_max_group_size(deltas_df, keys)
        if max_group_size is None
        else max_group_size
    )
    negative_sql = f"IF({delta_col} < 0, {delta_col}, NULL)"
    reset_limits_df = exact_quantile(
        deltas_df, keys, negative_sql, reset_quantile, "reset_limit", max_group_size
    )
    # The reset limit is carried through as a grouping key, so it must not be null.
    reset_limits_df = assign(
        reset_limits_df, reset_limit="coalesce(reset_limit, double('-inf'))"
    )
    abs_delta_sql = f"abs({_zero_resets_sql(delta_col)})"
    limits_df = exact_quantile(
        join_lookup(deltas_df, reset_limits_df, keys),
        [*keys, "reset_limit"],
        abs_delta_sql,
        clip_quantile,
        "clip_limit",
        max_group_size,
    )
    return assign(limits_df, reset_limit="nullif(reset_limit, double('-inf'))")


def clean_counter_deltas(
    df: DataFrame, limits_df: DataFrame, keys: Sequence[str], delta_col: str
) -> DataFrame:
    """Set resets to 0 and clip all other deltas; a clip limit of 0 disables clipping.

    Extra columns in ``limits_df`` are included in the result, which avoids a separate join.
    """
    delta_sql = _zero_resets_sql(delta_col)
    clipped_sql = f"IF(clip_limit > 0, greatest(-clip_limit, least(clip_limit, {delta_sql})), {delta_sql})"
    joined_df = join_lookup(df, limits_df, keys, reused=True)
    cleaned_df = assign(
        joined_df, **{delta_col: f"nvl2({delta_col}, {clipped_sql}, 0D)"}
    )
    return cleaned_df.drop("reset_limit", "clip_limit")


def count_delta_corrections(
    df: DataFrame, limits_df: DataFrame, keys: Sequence[str], delta_col: str
) -> DataFrame:
    """Return the limits and the counts of negative, reset and clipped deltas for each series."""
    exceeds_limit_sql = (
        f"abs({_zero_resets_sql(delta_col)}) > clip_limit + {double_literal(TOLERANCE)}"
    )
    return aggregate(
        join_lookup(df.select(*keys, delta_col), limits_df, keys),
        [*keys, "reset_limit", "clip_limit"],
        f"count_if({delta_col} < 0) AS negative_deltas",
        f"count_if({_is_reset_sql(delta_col)}) AS reset_count",
        f"count_if(clip_limit > 0 AND {exceeds_limit_sql}) AS clipped_count",
    )
