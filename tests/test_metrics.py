"""Tests for classification metrics and quantiles, using cases that can be checked by hand."""

import numpy as np
import pyarrow as pa
import pytest
from gearwatch.operators.metrics import summarize_anomalies, compute_confusion_metrics
from gearwatch.operators.quantiles import approx_tail_quantiles, build_tail_sketch


def scored(spark, labels, scores):
    return spark.createDataFrame(
        pa.table(
            {
                "truth": pa.array(labels, pa.int32()),
                "score": pa.array(scores, pa.float64()),
            }
        )
    )


def test_metrics_match_confusion_counts(spark):
    metrics = compute_confusion_metrics(
        scored(spark, [1, 1, 1, 0, 0], [1, 1, 0, 0, 0]), [], "truth", "score"
    ).first()
    assert (metrics.tp, metrics.fp, metrics.fn, metrics.tn) == (2, 0, 1, 2)
    assert (metrics.accuracy, metrics.precision, metrics.f1, metrics.specificity) == (
        0.8,
        1,
        0.8,
        1,
    )


def test_rates_are_zero_when_denominator_is_zero(spark):
    metrics = compute_confusion_metrics(
        scored(spark, [0, 0], [0, 0]), [], "truth", "score"
    ).first()
    assert (metrics.precision, metrics.recall, metrics.f1, metrics.accuracy) == (
        0,
        0,
        0,
        1,
    )
    assert summarize_anomalies(scored(spark, [], []), [], flag="truth").first() == (
        0,
        0,
        0,
    )


def test_anomaly_summary_reports_counts_and_rate(spark):
    flags_df = scored(spark, [0, 1, 0, 0, 1], [0] * 5)
    assert summarize_anomalies(flags_df, [], flag="truth").first() == (5, 2, 0.4)


@pytest.mark.parametrize("value", ["id", "id * 7919 % 1000000"])
def test_tail_quantiles_have_bounded_rank_error_and_sketch_size(spark, value):
    levels = [0.0, 0.5, 0.9, 0.999, 0.9999, 1.0]
    values_df = spark.range(0, 1_000_000, numPartitions=5).selectExpr(
        f"{value} AS value"
    )
    actual = sorted(
        approx_tail_quantiles(values_df, "value", levels, "estimate", 0.05).collect()
    )
    assert [row[:2] for row in actual] == [(1_000_000, level) for level in levels]
    for count, level, estimate in actual:
        assert abs(estimate - level * count) <= 1 + 0.05 * (1 - level) * count
    assert build_tail_sketch(values_df, "value", 0.05).count() < 5 * 450
