"""Tests for the auxiliary datasets that jobs write alongside their results."""

import numpy as np
import pandas as pd
import pytest
from numpy.testing import assert_allclose

from gearwatch.plans import ensemble
from gearwatch.sources.datasets import OutputFolder
from gearwatch.sources.tables import read_table
from tests.comparing import compute_roc_auc


def numbers(folder: OutputFolder, name: str, sort_by: str | list[str]) -> pd.DataFrame:
    pdf = folder.read(name).toArrow().to_pandas()
    numeric_cols = [
        c for c in pdf if pd.to_numeric(pdf[c], errors="coerce").notna().any()
    ]
    return pdf.assign(**{c: pd.to_numeric(pdf[c]) for c in numeric_cols}).sort_values(
        sort_by
    )


def test_learned_ensemble_writes_roc_auc_per_split(spark, output):
    scores_df = spark.range(800).selectExpr(
        "id % 8 AS turbine_id",
        "timestamp_ntz '2020-01-01' + INTERVAL 1 HOUR * id AS ts",
        "int(id % 5 = 0) AS is_anomaly",
        "is_anomaly + id % 13 / 7 AS density_score",
        "is_anomaly + id % 11 / 3 AS reconstruction_score",
    )
    pdf = (
        ensemble.fit_and_predict_probabilities(scores_df, output).toArrow().to_pandas()
    )
    expected = [
        compute_roc_auc(group.is_anomaly, group.probability)
        for _, group in pdf.groupby("split")
    ]
    assert_allclose(numbers(output, "roc_areas.json", "split").auc, expected)
