"""Tests that stored sketches and matched tables can be queried without recomputing them."""

import math
from datetime import date

import numpy as np
import pandas as pd
import pytest
from gearwatch.plans.error_summaries import ErrorSketchStore
from gearwatch.queries.detection import period_error_thresholds
from tests.fleet import to_feed_df, series
from tests.test_streaming import count_rows_by_file


def assert_within_rank_error(errors, quantile, count, estimate):
    errors, tolerance = np.sort(errors), 1 + 0.0005 * len(errors)
    ranks = math.floor(quantile * count - tolerance), math.ceil(
        quantile * count + tolerance
    )
    low, high = errors[np.clip(ranks, 1, count) - 1]
    assert count == len(errors) and low - 1e-9 <= estimate <= high + 1e-9


def windows(spark, num_windows: int, error_expr: str, day: str = "id % 5"):
    columns = "least(id % 9, 2) AS turbine_id", f"double({error_expr}) AS error"
    mid_ts = f"make_timestamp_ntz(2019, 12, 27 + int({day}), 23, 30, 0) AS mid_ts"
    return spark.range(num_windows, numPartitions=6).selectExpr(*columns, mid_ts)


def test_daily_sketches_stay_compact_and_within_rank_error_at_scale(spark, output):
    scored_df = windows(spark, 1_500_000, "round(exp(hash(id) / 5e8) + id % 5, 3)")
    store = ErrorSketchStore(output)
    errors = scored_df.toArrow().to_pandas()
    store.record(scored_df)
    sketch_stats = (
        store.table.read().selectExpr("count(*)", "max(length(sketch))").first()
    )
    assert sketch_stats[0] == 15 and sketch_stats[1] < 3.1 * 8 * store.size
    errors = errors[errors.mid_ts.dt.day.between(28, 30)]
    thresholds_df = store.between(
        date(2019, 12, 28), date(2019, 12, 30), [0, 0.5, 0.99, 0.999, 1]
    )
    for row in thresholds_df.collect():
        turbine_errors = errors.error[errors.turbine_id == row.turbine_id]
        assert_within_rank_error(
            turbine_errors, row.quantile, row.window_count, row.threshold
        )
        assert_within_rank_error(errors.error, row.quantile, *row[-2:])


def test_reprocessing_a_day_is_idempotent_and_preserves_other_partitions(spark, output):
    store = ErrorSketchStore(output)
    store.record(windows(spark, 450, "1"))
    original_row_counts = count_rows_by_file(
        f"{output.path}/error_summaries/rows/day=2019-12-27"
    )
    for _ in range(2):
        store.record(windows(spark, 2, "7", day="1"), days=[date(2019, 12, 31)])
    assert (
        count_rows_by_file(f"{output.path}/error_summaries/rows/day=2019-12-27")
        == original_row_counts
    )
    weekly_rows = store.by_calendar(["week"], [1]).where("turbine_id = 0").collect()
    assert sorted((row.period_start.day, *row[-2:]) for row in weekly_rows) == [
        (23, 182, 7),
        (30, 90, 1),
    ]
    for periods, quantile in [(["week"], 1.5), (["fortnight"], 0.5)]:
        with pytest.raises(ValueError):
            store.by_calendar(periods, [quantile])
