"""Confusion matrix counts and derived classification metrics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from gearwatch.functions.numeric import safe_divide
from gearwatch.operators.relational import aggregate, assign

COUNTS = ("tp", "fp", "fn", "tn")
RATES = {
    "accuracy": safe_divide("tp + tn", "tp + fp + fn + tn"),
    "precision": safe_divide("tp", "tp + fp"),
    "recall": safe_divide("tp", "tp + fn"),
    "f1": safe_divide("2 * tp", "2 * tp + fp + fn"),
    "fpr": safe_divide("fp", "fp + tn"),
    "specificity": safe_divide("tn", "fp + tn"),
}


def confusion_counts_sql(label: str, flag: str, prefix: str = "") -> list[str]:
    cells = zip(COUNTS, [(1, 1), (0, 1), (1, 0), (0, 0)])
    return [
        f"count_if({label} = {actual} AND {flag} = {pred}) AS {prefix}{name}"
        for name, (actual, pred) in cells
    ]


def compute_confusion_metrics(
    df: DataFrame, keys: Sequence[str], label: str, flag: str, *agg_exprs: str
) -> DataFrame:
    """Compute ``COUNTS`` and ``RATES`` per key, with 1 as the positive class.

    A rate is 0 when its denominator is 0.
    """
    return assign(
        aggregate(df, keys, *agg_exprs, *confusion_counts_sql(label, flag)), **RATES
    )


def summarize_anomalies(
    df: DataFrame, keys: Sequence[str], *agg_exprs: str, flag: str = "is_anomaly"
) -> DataFrame:
    """Compute ``total_rows``, ``anomalies`` and ``anomaly_rate`` per key.

    With no keys, an empty input yields zeros.
    """
    anomaly_count_sql = f"count_if({flag} = 1)"
    return aggregate(
        df,
        keys,
        "count(*) AS total_rows",
        f"{anomaly_count_sql} AS anomalies",
        f"{safe_divide(anomaly_count_sql, 'count(*)')} AS anomaly_rate",
        *agg_exprs,
    )
