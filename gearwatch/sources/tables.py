"""Readers for Parquet inputs with explicit schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gearwatch.schema import TABLE_SCHEMAS


def read_parquet(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read ``path`` with ``schema``. Raise on a missing path or column instead of filling nulls."""
    df = spark.read.schema(schema).parquet(path)
    source_columns = set(spark.read.parquet(path).columns)
    missing_columns = [name for name in df.columns if name not in source_columns]
    if missing_columns:
        raise ValueError(f"{path} lacks the columns {missing_columns}")
    return df


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a fleet table from ``data_dir/<name>.parquet``."""
    return read_parquet(spark, table_path(data_dir, name), TABLE_SCHEMAS[name])


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"
