"""Tests that streaming output is independent of micro-batch boundaries and idempotent on replay."""

from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from gearwatch.sources.model_store import NotTrainedError
from gearwatch.sources.tables import read_table
from gearwatch.streaming.windows import LiveAlarms, WindowScores
from tests.fleet import to_feed_df, series


def inject_crash(job, crash_batch_id: int):
    """Patch ``job`` to fail once after a batch is written but before it commits, then resume."""
    process = job.process
    drain = job.drain
    processed_batch_ids = []

    def process_then_crash(batch_df, batch_id):
        process(batch_df, batch_id)
        processed_batch_ids.append(batch_id)
        if processed_batch_ids == list(range(crash_batch_id + 1)):
            raise InterruptedError("stopped on purpose")

    def drain_and_resume(stream):
        if len(processed_batch_ids) == crash_batch_id:
            with pytest.raises(StreamingQueryException, match="stopped on purpose"):
                drain(stream)
        drain(stream)

    job.process, job.drain = process_then_crash, drain_and_resume
    return job


def test_alarm_is_inserted_on_open_and_updated_in_place(spark, output):
    job = LiveAlarms(output, lambda df, _: df)
    window_offset = 0
    snapshots = []
    for batch_id, errors in enumerate([[0, 5], [], [7, 6], [0, 0, 3]]):
        windows_df = spark.sql(
            f"SELECT posexplode(CAST(array({str(errors)[1:-1]}) AS ARRAY<DOUBLE>))"
        )
        job.process(
            windows_df.selectExpr(
                "1L AS turbine_id",
                f"pos + {window_offset}L AS window_no",
                f"make_timestamp_ntz(2020, 1, 1 + pos + {window_offset}, 0, 0, 0) AS mid_ts",
                "col AS error",
                "int(col > 0) AS flagged",
            ),
            batch_id,
        )
        window_offset += len(errors)
        columns = [
            "first_window",
            "day(end_ts)",
            "window_count",
            "peak_error",
            "is_open",
        ]
        snapshots.append(sorted(job.result().selectExpr(*columns).collect()))
    assert snapshots == [
        [(1, 2, 1, 5, True)],
        [(1, 2, 1, 5, True)],
        [(1, 4, 3, 7, True)],
        [(1, 5, 3, 7, False), (6, 7, 1, 3, True)],
    ]


@pytest.mark.parametrize("kind", [WindowScores])
def test_scoring_requires_saved_models(output, kind):
    with pytest.raises(NotTrainedError):
        kind(output / "live", output / "never trained")


def count_rows_by_file(directory: str) -> dict[Path, int]:
    return {
        file: pq.read_metadata(file).num_rows
        for file in Path(directory).rglob("part-*.parquet")
    }


def count_scanned_rows(df) -> int:
    df.collect()
    scans = df._jdf.queryExecution().executedPlan().collectLeaves()
    metrics = (scans.apply(i).metrics() for i in range(scans.size()))
    return sum(metric.apply("numOutputRows").value() for metric in metrics)
