"""Rolling statistics over a series with consecutive positions in ``pos``.

Each series is split into blocks, and each block includes a copy of its lookback rows. Blocks can
then be processed independently, so one long series parallelizes as well as many short ones.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from gearwatch.kernels.arrays import append_columns, matrix_to_list_array
from gearwatch.kernels.moving import compute_rolling_mean_std
from gearwatch.limits import BLOCK_ROWS
from gearwatch.operators.chunks import build_schema_ddl
from gearwatch.operators.ordering import FRAME_THROUGH_CURRENT_ROW
from gearwatch.operators.packs import (
    BOUNDS,
    CONTENT,
    IS_WHOLE,
    START,
    UNSPLIT_COLUMNS,
    Packs,
    Rows,
    get_max_pack_rows,
    pack_slice,
    decode_samples,
    build_slice_schema,
)
from gearwatch.operators.relational import assign, over
from gearwatch.staging import stage


def get_rolling_column_names(columns: Sequence[str]) -> list[str]:
    """Return the column names added by ``rolling_stats``: all means, then all standard deviations."""
    return [
        f"{name}_roll_{statistic}" for statistic in ("mean", "std") for name in columns
    ]


def _build_overlapping_blocks(series: DataFrame, lookback: int) -> DataFrame:
    block_size = max(BLOCK_ROWS.of(series), lookback)
    block_expr = f"explode(sequence(pos DIV {block_size}, (pos + {lookback}) DIV {block_size})) AS _block"
    return series.selectExpr("*", block_expr).selectExpr(
        "*", f"_block > pos DIV {block_size} AS _copy"
    )


def _build_overlapping_packs(
    series: Packs, keys: Sequence[str], lookback: int
) -> Packs:
    """Repack multi-pack series so that each pack includes the preceding ``lookback`` samples."""
    pack_size = max(get_max_pack_rows(series), lookback)
    series_columns = [*keys, "series_rows"]

    def repack(group: pa.Table) -> pa.Table:
        group = group.sort_by(START)
        samples = pa.concat_tables(map(decode_samples, group[CONTENT]))
        start = group[START][0].as_py()
        offset = group["_block"][0].as_py() * pack_size - start
        block = pack_slice(
            samples, start, offset, min(offset + pack_size, len(samples)), lookback
        )
        return append_columns(group.select(series_columns).slice(0, 1), **block)

    last_dependent_pos = f"least({BOUNDS}[1] + {lookback}, series_rows) - 1"
    block_expr = f"explode(sequence({START} DIV {pack_size}, ({last_dependent_pos}) DIV {pack_size})) AS _block"
    exploded_df = series.table.where(f"NOT {IS_WHOLE}").selectExpr("*", block_expr)
    grouped = exploded_df.repartition(series.tasks, *keys, "_block").groupBy(
        *keys, "_block"
    )
    repacked_df = stage(
        grouped.applyInArrow(repack, build_slice_schema(series, series_columns))
    )
    packs_df = (
        series.table.where(IS_WHOLE).select(repacked_df.columns).union(repacked_df)
    )
    return replace(series, table=packs_df, lookback=lookback).assign(**UNSPLIT_COLUMNS)


def _compute_rolling_moments(
    table: pa.Table, columns: Sequence[str], window: int, min_periods: int
) -> np.ndarray:
    values = np.column_stack([table[name].to_numpy() for name in columns]).astype(float)
    return np.hstack(compute_rolling_mean_std(values, window, min_periods))


def rolling_stats_in_packs(
    series: Packs, columns: Sequence[str], window: int, min_periods: int
) -> Packs:
    """Compute ``rolling_stats`` for packs that already include ``window - 1`` lookback samples."""

    def add_moments(table: pa.Table, _: dict) -> pa.Table:
        values = np.ascontiguousarray(
            _compute_rolling_moments(table, columns, window, min_periods).T
        )
        moments = zip(get_rolling_column_names(columns), values)
        return append_columns(
            table, **{name: pa.array(x, mask=np.isnan(x)) for name, x in moments}
        )

    return series.deriving(
        add_moments, **dict.fromkeys(get_rolling_column_names(columns), "double")
    )


def rolling_stats(
    series: Rows,
    keys: Sequence[str],
    columns: Sequence[str],
    window: int,
    min_periods: int | None = None,
) -> Rows:
    """Add each column's rolling mean and sample standard deviation over the last ``window`` rows.

    The frame includes the current row. Both statistics are null unless it has at least
    ``min_periods`` non-missing values (default: ``window``). Blocks are computed in NumPy because
    Spark re-aggregates every sliding frame from scratch.
    """
    min_periods = window if min_periods is None else min_periods
    if not 1 <= min_periods <= window:
        raise ValueError(
            f"need 1 <= min_periods <= window, got {min_periods} and {window}"
        )
    if isinstance(series, Packs):
        overlapping_packs = _build_overlapping_packs(series, keys, window - 1)
        return rolling_stats_in_packs(overlapping_packs, columns, window, min_periods)
    input_columns = series.columns

    def add_moments(block: pa.Table) -> pa.Table:
        block = block.sort_by("pos")
        lookback_count = int(block["_copy"].to_numpy().sum())
        moments = matrix_to_list_array(
            _compute_rolling_moments(block, columns, window, min_periods)
        )
        return append_columns(block.select(input_columns), _moments=moments).slice(
            lookback_count
        )

    blocks_df = _build_overlapping_blocks(series, window - 1)
    schema = build_schema_ddl(series, input_columns, "_moments array<double>")
    moments_df = blocks_df.groupBy(*keys, "_block").applyInArrow(add_moments, schema)
    stat_columns = enumerate(get_rolling_column_names(columns))
    return moments_df.selectExpr(
        *input_columns,
        *(f"nanvl(get(_moments, {i}), NULL) AS {c}" for i, c in stat_columns),
    )


def rolling_rate(
    series: DataFrame, keys: Sequence[str], flag_col: str, window: int, output_col: str
) -> DataFrame:
    """Add the fraction of the last ``window`` rows (fewer at the start) where ``flag_col`` is 1."""
    if window < 1:
        raise ValueError(f"window must be positive, got {window}")
    partition_keys = [*keys, "_block"]
    cumulative_df = _build_overlapping_blocks(series, window - 1).selectExpr(
        "*",
        f"sum({flag_col}) {over(partition_keys, ['pos'], FRAME_THROUGH_CURRENT_ROW)} AS _flags",
    )
    flag_count = f"_flags - lag(_flags, {window}, 0) {over(partition_keys, ['pos'])}"
    rate_df = cumulative_df.selectExpr(
        "*", f"({flag_count}) / least(pos + 1, {window}) AS {output_col}"
    )
    return rate_df.where("NOT _copy").drop("_block", "_copy", "_flags")


def with_previous(
    series: DataFrame, keys: Sequence[str], input_col: str, output_col: str
) -> DataFrame:
    """Add ``input_col`` lagged by one row, which is null for the first row of each series."""
    lag_expr = f"lag({input_col}) {over([*keys, '_block'], ['pos'])}"
    lagged_df = assign(_build_overlapping_blocks(series, 1), **{output_col: lag_expr})
    return lagged_df.where("NOT _copy").drop("_block", "_copy")
