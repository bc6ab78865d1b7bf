"""Feature standardization per series or model.

A scaler is a DataFrame with one row per key: ``train_rows``, ``model_rows`` (the key's total row
count), and the arrays ``features``, ``means`` and ``deviations``.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from gearwatch.functions.literals import (
    array_literal,
    double_literal,
    string_array_literal,
)
from gearwatch.functions.numeric import TOLERANCE
from gearwatch.kernels.arrays import append_columns, matrix_to_list_array
from gearwatch.operators.packs import (
    PACK_COLUMN_PREFIX,
    Packs,
    Rows,
    transform_backing_df,
)
from gearwatch.operators.relational import aggregate, join_lookup

_PACK_SCALER_COLUMNS = {
    name: PACK_COLUMN_PREFIX + name for name in ("means", "factors")
}


def fit_scaler(
    df: DataFrame, keys: Sequence[str], features: Sequence[str], train_filter: str
) -> DataFrame:
    """Compute each feature's mean and population standard deviation where ``train_filter`` is true.

    Nulls are ignored, and a standard deviation below ``TOLERANCE`` is set to 0. Keys without
    training rows are dropped.
    """
    values_expr = f"IF({train_filter}, {array_literal(f'double({name})' for name in features)}, array(NULL))"
    moments_df = aggregate(
        df.selectExpr(
            *keys,
            f"{train_filter} AS _trains",
            f"posexplode({values_expr}) AS (_place, _x)",
        ),
        [*keys, "_place"],
        "count_if(_trains) AS train_rows",
        "count(*) AS model_rows",
        "avg(_x) AS mean",
        f"IF(stddev_pop(_x) < {double_literal(TOLERANCE)}, 0D, stddev_pop(_x)) AS deviation",
    )
    sorted_moments = "sort_array(collect_list(struct(_place, mean, deviation)))"
    return aggregate(
        moments_df.where("train_rows > 0"),
        keys,
        "max(train_rows) AS train_rows",
        "max(model_rows) AS model_rows",
        f"{string_array_literal(features)} AS features",
        f"{sorted_moments}.mean AS means",
        f"{sorted_moments}.deviation AS deviations",
    )


def _safe_divisor_sql(stddev: str) -> str:
    return f"IF({stddev} = 0, 1D, {stddev})"


def standardize(
    rows: Rows,
    scaler: DataFrame,
    keys: Sequence[str],
    features: Sequence[str],
    extra_columns: Sequence[str] = (),
    by_key: bool = False,
) -> Rows:
    """Add the standardized features as ``vector``, plus ``extra_columns`` from the scaler.

    ``features`` must be in the scaler's order. Rows whose key has no scaler are dropped. Set
    ``by_key`` if the rows are already partitioned by key, so that only the scaler is shuffled.
    """

    def join_scaler(df: DataFrame, scaler: DataFrame) -> DataFrame:
        if by_key:
            return df.join(scaler.hint("shuffle_hash"), list(keys))
        return join_lookup(df, scaler, keys, reused=True)

    factors_expr = f"transform(deviations, deviation -> 1 / {_safe_divisor_sql('deviation')}) AS factors"
    scaler = scaler.selectExpr(*keys, *extra_columns, "means", factors_expr)
    if isinstance(rows, Packs):
        joined_packs = transform_backing_df(
            rows, join_scaler, scaler.withColumnsRenamed(_PACK_SCALER_COLUMNS)
        )
        return standardize_in_packs(joined_packs, features)
    # Checked indexing and division would make the generated method too long for the JVM to compile.
    vector_expr = array_literal(
        f"({c} - get(means, {i})) * get(factors, {i})" for i, c in enumerate(features)
    )
    return join_scaler(rows, scaler).selectExpr(
        *rows.columns, *extra_columns, f"{vector_expr} AS vector"
    )


def standardize_in_packs(packs: Packs, features: Sequence[str]) -> Packs:
    """Standardize packs that have already been joined to their scaler."""

    def scale(samples: pa.Table, pack_metadata: dict) -> pa.Table:
        values = np.column_stack(
            [samples[name].to_numpy() for name in features]
        ).astype(float)
        means, factors = (
            np.array(pack_metadata[name], float)
            for name in _PACK_SCALER_COLUMNS.values()
        )
        return append_columns(
            samples, vector=matrix_to_list_array((values - means) * factors)
        )

    return packs.deriving(scale, vector="array<double>")


def inverse_scale_sql(value: str, index: str) -> str:
    """Build SQL to restore the feature at ``index`` to its original units; needs the scaler columns."""
    return f"(means[{index}] + {value} * {_safe_divisor_sql(f'deviations[{index}]')})"


def explode_scaler(scaler: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Explode a scaler into one row per key and feature."""
    inline_expr = (
        "inline(arrays_zip(features, means, deviations)) AS (feature, mean, deviation)"
    )
    return scaler.selectExpr(*keys, "train_rows", inline_expr).selectExpr(
        *keys,
        "feature",
        "train_rows",
        "mean",
        "deviation",
        f"{_safe_divisor_sql('deviation')} AS divisor",
    )
