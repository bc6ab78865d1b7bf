"""Missing value imputation and sampling gap detection for time series."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from gearwatch.functions.clock import seconds_between
from gearwatch.functions.literals import array_literal, double_literal
from gearwatch.kernels.arrays import append_columns, matrix, matrix_to_list_array
from gearwatch.operators.chunks import build_schema_ddl
from gearwatch.operators.ordering import segment_id_sql, with_position
from gearwatch.operators.relational import aggregate, assign, over
from gearwatch.operators.rolling import with_previous

# Maps (target positions, known positions, known values) to the values at the target positions.
_FillStrategy = Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]


def interpolate(
    df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    deltas: Sequence[str] = (),
) -> DataFrame:
    """Linearly interpolate nulls by ``pos``, with no limit on gap length.

    Leading and trailing nulls take the nearest value. ``columns`` are cast to double and stay null
    only if they are null for the entire series. Adds ``filled_count``, the number of values imputed
    in the row, and a ``<name>_delta`` column for each of ``deltas``: the change in the filled value
    from the previous row, or 0 in the first row.
    """
    return _fill(df, keys, columns, "pos", np.interp, deltas)


def fill_forward(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str], index_col: str = "pos"
) -> DataFrame:
    """Forward-fill nulls in ``index_col`` order, casting ``columns`` to double."""

    def get_last_known(
        target_pos: np.ndarray, known_pos: np.ndarray, values: np.ndarray
    ) -> np.ndarray:
        return np.append(np.nan, values)[
            known_pos.searchsorted(target_pos, side="right")
        ]

    return _fill(df, keys, columns, index_col, get_last_known).drop("filled_count")


def _fill(
    df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    index_col: str,
    strategy: _FillStrategy,
    deltas: Sequence[str] = (),
) -> DataFrame:
    """Fill nulls per segment, using boundary rows for the known values outside each segment."""
    other_columns = [name for name in df.columns if name not in columns]

    def fill_segment(segment: pa.Table) -> pa.Table:
        segment = segment.sort_by(index_col)
        pos = segment[index_col].to_numpy()
        values = matrix(segment["_values"])
        row_idx = np.flatnonzero(segment["_own"].to_numpy())

        def impute_column(name: str, target_pos: np.ndarray) -> np.ndarray:
            column = values[:, columns.index(name)]
            is_known = ~np.isnan(column)
            return (
                strategy(target_pos, pos[is_known], column[is_known])
                if is_known.any()
                else target_pos * np.nan
            )

        filled = {name: impute_column(name, pos[row_idx]) for name in columns}
        delta_values = [
            np.nan_to_num(filled[name] - impute_column(name, pos[row_idx] - 1))
            for name in deltas
        ]
        results = np.column_stack([*filled.values(), *delta_values])
        is_imputed = np.isnan(values[row_idx]) & ~np.isnan(results[:, : len(columns)])
        return append_columns(
            segment.select(other_columns).take(row_idx),
            _results=matrix_to_list_array(results),
            filled_count=is_imputed.sum(axis=1, dtype=np.int32),
        )

    values_sql = array_literal(f"double({name})" for name in columns)
    segments_df = df.selectExpr(
        *other_columns,
        f"{segment_id_sql(df, index_col)} AS _piece",
        f"{values_sql} AS _values",
        "true AS _own",
    )
    schema = build_schema_ddl(
        df, other_columns, "_results array<double>, filled_count int"
    )
    filled_df = (
        segments_df.unionByName(
            _get_boundary_values(segments_df, keys, index_col, len(columns)),
            allowMissingColumns=True,
        )
        .groupBy(*keys, "_piece")
        .applyInArrow(fill_segment, schema)
    )
    delta_columns = [f"{name}_delta" for name in deltas]
    result_exprs = {
        c: f"nanvl(get(_results, {i}), NULL)"
        for i, c in enumerate([*columns, *delta_columns])
    }
    return assign(filled_df, **result_exprs).selectExpr(
        *df.columns, "filled_count", *delta_columns
    )


def _get_boundary_values(
    segments_df: DataFrame, keys: Sequence[str], index_col: str, num_columns: int
) -> DataFrame:
    """Return each column's nearest non-null values before and after each segment, one per row."""
    known_pos_sql = f"nvl2(_x, {index_col}, NULL)"
    endpoints_df = aggregate(
        segments_df.selectExpr(
            *keys, "_piece", index_col, "posexplode(_values) AS (_column, _x)"
        ),
        [*keys, "_column", "_piece"],
        f"struct(min({known_pos_sql}) AS at, min_by(_x, {known_pos_sql}) AS value) AS _first",
        f"struct(max({known_pos_sql}) AS at, max_by(_x, {known_pos_sql}) AS value) AS _last",
    )
    window_sql = over([*keys, "_column"], ["_piece"])
    previous_sql = f"lag(nvl2(_last.at, _last, NULL)) IGNORE NULLS {window_sql}"
    next_sql = f"lead(nvl2(_first.at, _first, NULL)) IGNORE NULLS {window_sql}"
    boundaries_df = endpoints_df.selectExpr(
        "*", f"array_compact(array({previous_sql}, {next_sql})) AS _nearest"
    )
    values_sql = array_literal(
        f"IF(_column = {i}, _anchor.value, NULL)" for i in range(num_columns)
    )
    return boundaries_df.selectExpr("*", "explode(_nearest) AS _anchor").selectExpr(
        *keys,
        "_piece",
        f"_anchor.at AS {index_col}",
        f"{values_sql} AS _values",
        "false AS _own",
    )


def find_sampling_gaps(
    df: DataFrame, keys: Sequence[str], interval_seconds: float
) -> DataFrame:
    """Find gaps between consecutive timestamps that skip at least one sample at the given interval."""
    timestamps_df = with_position(
        df.where("ts IS NOT NULL").select(*keys, "ts").distinct(), keys
    )
    intervals_df = with_previous(timestamps_df, keys, "ts", "gap_start").selectExpr(
        *keys,
        "gap_start",
        "ts AS gap_end",
        f"{seconds_between('gap_start', 'ts')} AS gap_seconds",
    )
    missed_samples_sql = (
        f"floor(gap_seconds / {double_literal(interval_seconds)} + 0.5D) - 1"
    )
    return assign(intervals_df, missed_samples=missed_samples_sql).where(
        "missed_samples >= 1"
    )
