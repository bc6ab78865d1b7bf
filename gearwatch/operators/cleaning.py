"""Channel selection, missing value handling and sample deduplication."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import NumericType

from gearwatch.functions import csv_text
from gearwatch.functions.numeric import finite_or_null
from gearwatch.operators.relational import aggregate, assign


def select_channels(
    df: DataFrame, include: Sequence[str] | None = None, exclude: Iterable[str] = ()
) -> tuple[str, ...]:
    """Return the columns to model: those in ``include`` that exist and are not in ``exclude``.

    ``include`` defaults to all numeric columns.
    """
    if include is None:
        include = [
            field.name for field in df.schema if isinstance(field.dataType, NumericType)
        ]
    available_columns = set(df.columns).difference(exclude)
    channels = tuple(
        name for name in dict.fromkeys(include) if name in available_columns
    )
    if not channels:
        raise ValueError(f"no channel is left to model among the columns {df.columns}")
    return channels


def clean_measurements(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Parse strings in ``columns`` and replace anything that is not a finite number with null."""
    dtypes = dict(df.dtypes)
    return assign(
        df,
        **{
            name: (
                csv_text.number(name)
                if dtypes[name] == "string"
                else finite_or_null(name)
            )
            for name in columns
        },
    )


def deduplicate_keep_first(
    df: DataFrame, keys: Sequence[str], order_by: str, *agg_exprs: str
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the entire row with the smallest ``order_by`` value.

    Rows that tie on ``order_by`` must be exact duplicates. ``agg_exprs`` are additional aggregates
    over all rows of each key. Null keys are treated as equal.
    """
    return _deduplicate("min_by", df, keys, order_by, agg_exprs)


def deduplicate_keep_last(
    df: DataFrame, keys: Sequence[str], order_by: str, *agg_exprs: str
) -> DataFrame:
    """Like ``deduplicate_keep_first``, but keep the row with the largest ``order_by`` value."""
    return _deduplicate("max_by", df, keys, order_by, agg_exprs)


def _deduplicate(
    agg_func: str,
    df: DataFrame,
    keys: Sequence[str],
    order_by: str,
    agg_exprs: Sequence[str],
) -> DataFrame:
    value_columns = [name for name in df.columns if name not in keys]
    if dict(df.dtypes).get(order_by) == "bigint":
        # Aggregating each column separately keeps the buffer flat, which allows a hash aggregation.
        value_exprs = [
            f"{agg_func}({name}, {order_by}) AS {name}" for name in value_columns
        ]
        return aggregate(df, keys, *value_exprs, *agg_exprs)
    deduped_df = aggregate(
        df,
        keys,
        f"{agg_func}(struct({', '.join(value_columns)}), {order_by}) AS _row",
        *agg_exprs,
    )
    return deduped_df.selectExpr(
        *("_row.*" if name == "_row" else name for name in deduped_df.columns)
    )
