"""Row positions and running aggregates for series of any length.

A window over an entire series would run in a single task. Instead, each series is split into
segments that are aggregated separately, and only those partial aggregates are combined per series.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from gearwatch.functions.clock import to_micros
from gearwatch.kernels.arrays import append_columns
from gearwatch.limits import BLOCK_ROWS
from gearwatch.operators import packs
from gearwatch.operators.packs import Packs, Rows, transform_backing_df, unpack_rows
from gearwatch.operators.relational import aggregate, assign, join_lookup, over
from gearwatch.staging import stage

FRAME_THROUGH_CURRENT_ROW = "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
FRAME_BEFORE_CURRENT_ROW = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
_BLOCKS_PER_SEGMENT = 16


class RunningAggregate(NamedTuple):
    """A running ``sum`` or ``max`` of the expression ``value`` over ``frame``."""

    function: str
    value: str
    frame: str = FRAME_THROUGH_CURRENT_ROW


def _sort_into_segments(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Sort the rows and split them into fixed-size segments, regardless of key or time skew.

    ``_serial`` increases in sort order and is consecutive within a segment. Range partition
    boundaries are sampled and vary between evaluations, so the result is staged.
    """
    sort_columns = [*keys, *order]
    sorted_df = df.repartitionByRange(*sort_columns).sortWithinPartitions(*sort_columns)
    numbered = stage(
        sorted_df.selectExpr("*", "monotonically_increasing_id() AS _serial")
    )
    return assign(
        numbered, _piece=f"_serial DIV {_BLOCKS_PER_SEGMENT * BLOCK_ROWS.of(df)}"
    )


def with_position(
    df: Rows, keys: Sequence[str], order: Sequence[str] = ("ts",)
) -> Rows:
    """Add ``pos``, the zero-based position in the series, and ``series_rows``, the series length.

    The ``order`` columns must be unique within a series; nulls sort first. Packed input must come
    directly from ``packs.pack_samples``, so it is already in time order.
    """
    if isinstance(df, Packs):
        return _assign_pack_positions(df, keys)
    rows = _sort_into_segments(df, keys, order)
    segment_keys = [*keys, "_piece"]
    offsets = aggregate(
        rows, segment_keys, "count(*) AS _rows", "min(_serial) AS _first"
    ).selectExpr(
        *segment_keys,
        f"sum(_rows) {over(keys, ['_piece'], FRAME_THROUGH_CURRENT_ROW)} - _rows - _first AS _shift",
        f"sum(_rows) {over(keys)} AS series_rows",
    )
    # Each join key has at most one segment of rows; Spark broadcasts the offsets if they are small.
    with_offsets = rows.join(stage(offsets), segment_keys, "left")
    return with_offsets.selectExpr(
        *df.columns, "_serial + _shift AS pos", "series_rows"
    )


def _assign_pack_positions(series: Packs, keys: Sequence[str]) -> Packs:
    """Add positions to packs, computing offsets only for series that may span multiple packs."""
    with_counts = assign(series.table, _rows=packs.ROW_COUNT_SQL)
    pack_keys = [*keys, packs.FIRST_TS]
    single_pack = with_counts.where(packs.IS_WHOLE)
    multi_pack = with_counts.where(f"NOT {packs.IS_WHOLE}")
    offsets = multi_pack.selectExpr(
        *pack_keys,
        f"sum(_rows) {over(keys, [packs.FIRST_TS], FRAME_THROUGH_CURRENT_ROW)} - _rows AS _shift",
        f"sum(_rows) {over(keys)} AS series_rows",
    )
    with_offsets = multi_pack.join(stage(offsets), pack_keys)
    table = with_offsets.unionByName(
        assign(single_pack, _shift="0L", series_rows="_rows")
    )
    shifted = assign(table.dropna(subset=list(keys)), **_shift_positions_sql("_shift"))
    types = {**series.types, "pos": "bigint"}
    return replace(series, table=shifted.drop("_rows", "_shift"), types=types)


def _shift_positions_sql(offset: str) -> dict[str, str]:
    """Return expressions that shift a pack's positions by ``offset``, dropping any below 0."""
    bounds_sql = f"transform({packs.BOUNDS}, bound -> greatest(bound + {offset}, 0))"
    return {packs.START: f"{packs.START} + {offset}", packs.BOUNDS: bounds_sql}


def drop_leading_rows(series: Rows, count: int) -> Rows:
    """Drop the first ``count`` rows of each series and renumber ``pos`` from 0."""
    if isinstance(series, Packs):
        return series.assign(**_shift_positions_sql(f"{-count}")).where("true")
    return assign(series.where(f"pos >= {count}"), pos=f"pos - {count}")


def pool_series(
    series: Packs, members: DataFrame, keys: Sequence[str], pool_keys: Sequence[str]
) -> Rows:
    """Pool the series listed in ``members`` by ``pool_keys``, ordering ``pos`` by time, then key.

    Time and key usually fit into one integer, which avoids a sort but leaves gaps in ``pos``.
    """
    rank_column = packs.PACK_COLUMN_PREFIX + "rank"
    ranked = stage(
        assign(members, **{rank_column: f"row_number() {over(pool_keys, keys)} - 1"})
    )
    max_pool_size = ranked.selectExpr(f"nvl(max({rank_column}), 0) + 1").first()[0]
    time_bounds_sql = f"min({packs.FIRST_TS})", f"max({packs.LAST_TS})"
    micros_sql = (f"nvl({to_micros(bound)}, 0)" for bound in time_bounds_sql)
    min_micros, max_micros = series.table.selectExpr(*micros_sql).first()
    joined = transform_backing_df(series, join_lookup, ranked, keys, reused=True)
    if (max_micros - min_micros + 1) * max_pool_size >= 2**62:
        return with_position(
            unpack_rows(joined).drop("pos", "series_rows"), pool_keys, ["ts", *keys]
        )

    def assign_positions(rows: pa.Table, pack_metadata: dict) -> pa.Table:
        elapsed = rows["ts"].cast(pa.int64()).to_numpy() - min_micros
        return append_columns(
            rows, pos=elapsed * max_pool_size + pack_metadata[rank_column]
        )

    return joined.deriving(assign_positions)


def with_position_nulls_last(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Apply ``with_position`` ordered by ``ts``, with null timestamps last in each series."""
    flagged = df.selectExpr("*", "ts IS NULL AS _untimed")
    return with_position(flagged, keys, ["_untimed", "ts"]).drop("_untimed")


def segment_id_sql(df: DataFrame, index: str) -> str:
    """Return a SQL expression that maps a position to its segment ID.

    Segments start at the block size and grow with the square root of the position, which keeps both
    rows per segment and segments per series within two million for 10^12 rows.
    """
    return f"floor(2 * sqrt({index} + {BLOCK_ROWS.of(df) ** 2}L))"


def with_running_aggregates(
    df: DataFrame, keys: Sequence[str], index: str, **totals: RunningAggregate
) -> DataFrame:
    """Add running aggregates ordered by ``index``, a non-negative integer unique within a series.

    ``df`` is read twice, so it should be staged or cheap to recompute.
    """
    return _accumulate_across_segments(
        assign(df, _piece=segment_id_sql(df, index)), keys, [index], totals
    )


def with_ordered_running_aggregates(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], **totals: RunningAggregate
) -> DataFrame:
    """Add running aggregates ordered by any columns that are unique within a series."""
    return _accumulate_across_segments(
        _sort_into_segments(df, keys, order).drop("_serial"), keys, order, totals
    )


def _accumulate_across_segments(
    segments: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    totals: dict[str, RunningAggregate],
) -> DataFrame:
    """Compute running aggregates, seeding each segment with a row aggregating all earlier ones."""
    segment_keys = [*keys, "_piece"]
    rows = assign(
        segments, **{name: agg.value for name, agg in totals.items()}, _seed="false"
    )
    agg_sql = {name: f"{agg.function}({name})" for name, agg in totals.items()}
    segment_totals = aggregate(
        rows, segment_keys, *(f"{sql} AS {name}" for name, sql in agg_sql.items())
    )
    preceding_window = over(keys, ["_piece"], FRAME_BEFORE_CURRENT_ROW)
    seeds = assign(
        segment_totals,
        **{name: f"{sql} {preceding_window}" for name, sql in agg_sql.items()},
        _seed="true",
    )
    accumulated = assign(
        rows.unionByName(seeds, allowMissingColumns=True),
        **{
            name: f"{agg_sql[name]} {over(segment_keys, ['_seed DESC', *order], agg.frame)}"
            for name, agg in totals.items()
        },
    )
    return accumulated.where("NOT _seed").drop("_seed", "_piece")
