"""Tests that table and model storage handles reruns and interrupted writes."""

from pathlib import Path

import pytest
from gearwatch.sources.datasets import IncompleteDatasetError
from gearwatch.sources.model_store import ModelStore, NotTrainedError
from gearwatch.sources.tables import read_parquet
from gearwatch.staging import (
    run_concurrently,
    stage,
    temporary_staging,
    cleanup_staged_tables,
)


def to_local_path(uri: str) -> Path:
    return Path(uri.removeprefix("file:"))


@pytest.mark.parametrize("name", ["rows.csv", "rows.json", "rows.parquet"])
def test_rerun_overwrites_dataset_and_values_round_trip(spark, output, name):
    output.write(name, spark.range(9))
    df = spark.sql(
        """SELECT TIMESTAMP_NTZ '2019-03-31 02:30:00.000001' AS ts, 1 / 3 AS value,
                  double(NULL) AS absent, 'say "a, b"' AS note"""
    )
    assert output.store(name, df).collect() == df.collect()


def test_failed_write_is_not_read_as_complete(spark, output):
    output.write("rows.csv", spark.range(3))
    failing_df = spark.range(3).selectExpr(
        "IF(id < 2, id, raise_error('stopped')) AS id"
    )
    with pytest.raises(Exception, match="stopped"):
        output.write("rows.csv", failing_df)
    with pytest.raises(IncompleteDatasetError):
        output.read("rows.csv")


def test_failed_training_preserves_previous_model(output):
    store = ModelStore(output)
    with pytest.raises(NotTrainedError):
        store.require()
    for name in ("first", "second", "third"):
        store.save({"name": name})
    with pytest.raises(InterruptedError), store.publish({"name": "fourth"}):
        raise InterruptedError
    assert store.require().manifest["name"] == "third"


def days(spark, *values):
    rows_sql = ", ".join(
        f"(TIMESTAMP_NTZ '2020-01-0{day} 23:30:00', {value})" for day, value in values
    )
    return spark.sql(f"SELECT * FROM VALUES {rows_sql} t(ts, value)")


def read_sorted_rows(table):
    return sorted((row.ts.day, row.value) for row in table.read().collect())


def test_cleanup_keeps_only_staged_tables_referenced_by_result(spark):
    intermediate_files = []

    @cleanup_staged_tables
    def build_result():
        (intermediate_df,) = run_concurrently(spark, lambda: stage(spark.range(5)))
        intermediate_files.extend(intermediate_df.inputFiles())
        return stage(intermediate_df.where("id > 2"))

    assert build_result().count() == 2
    assert intermediate_files and not any(
        to_local_path(file).exists() for file in intermediate_files
    )
    with temporary_staging():
        result_files = build_result().inputFiles()
        assert all(to_local_path(file).exists() for file in result_files)
    assert result_files and not any(
        to_local_path(file).exists() for file in result_files
    )
