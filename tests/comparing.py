"""Helpers for comparing result tables regardless of row order."""

from __future__ import annotations

import math

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa

from gearwatch.queries.statements import load_query_sql
from gearwatch.schema import TABLE_SCHEMAS


def run_reference_sql(name: str, data_dir: str) -> pa.Table:
    """Run the named SQL statement or step in DuckDB against the tables in ``data_dir``."""
    with duckdb.connect() as conn:
        for table in TABLE_SCHEMAS:
            conn.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        return pa.table(conn.sql(load_query_sql(name)))


def _sort_table(table: pa.Table) -> pa.Table:
    scalar_fields = [
        field for field in table.schema if not pa.types.is_nested(field.type)
    ]
    sort_fields = sorted(
        scalar_fields, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in sort_fields])


def _assert_same_values(
    name: str, actual: pa.Array, expected: pa.Array, rtol: float
) -> None:
    np.testing.assert_array_equal(
        actual.is_null(), expected.is_null(), f"nulls in {name}"
    )
    if pa.types.is_list(expected.type):
        assert actual.value_lengths().equals(
            expected.value_lengths()
        ), f"lengths of {name}"
        _assert_same_values(name, actual.flatten(), expected.flatten(), rtol)
        return
    assert actual.type == expected.type, f"{name} is {actual.type}, not {expected.type}"
    values = [
        column.drop_null().to_numpy(zero_copy_only=False)
        for column in (actual, expected)
    ]
    if pa.types.is_floating(expected.type):
        atol = 1e-9 if expected.type == pa.float64() else 1e-6
        np.testing.assert_allclose(
            *values, rtol=rtol, atol=atol, equal_nan=False, err_msg=name
        )
    else:
        np.testing.assert_array_equal(*values, name)


def assert_same_rows(actual: pa.Table, expected: pa.Table, rtol: float = 1e-7) -> None:
    assert actual.column_names == expected.column_names, (
        actual.schema,
        expected.schema,
    )
    assert actual.num_rows == expected.num_rows, (actual.num_rows, expected.num_rows)
    actual, expected = _sort_table(actual), _sort_table(expected)
    for name in expected.column_names:
        columns = (table[name].combine_chunks() for table in (actual, expected))
        _assert_same_values(name, *columns, rtol)


def compute_roc_auc(labels: pd.Series, scores: pd.Series) -> float:
    positives = labels.sum()
    negatives = len(labels) - labels.sum()
    u_statistic = scores.rank()[labels == 1].sum() - positives * (positives + 1) / 2
    return u_statistic / positives / negatives if positives and negatives else math.nan
