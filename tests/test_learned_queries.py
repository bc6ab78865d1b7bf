"""Tests for ML and approximate queries against brute-force NumPy reference implementations."""

import math

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from numpy.testing import assert_allclose, assert_array_equal

from gearwatch.functions.gearbox import MODEL_FEATURES
from gearwatch.queries import density
from gearwatch.staging import run_concurrently
from tests.fleet import READINGS_SCHEMA, assign_reading_ids, series

WINDOW = ["turbine_id", "window_no"]
SAMPLE = ["turbine_id", "ts"]
COMPARED_FEATURE_MASK = [name != "particle_count_delta" for name in MODEL_FEATURES]


def runs_queries(*queries):
    return pytest.mark.runs(queries=queries)


def to_sorted_pandas(table, sort_by) -> pd.DataFrame:
    return table.to_pandas().sort_values(sort_by, ignore_index=True)


def concat_turbine_arrays(arrays_by_turbine: dict) -> np.ndarray:
    return np.concatenate(list(arrays_by_turbine.values()))


def reference_pca_errors(train_windows: np.ndarray):
    """Fit PCA with a plain SVD and return a function computing squared reconstruction errors."""
    flat = train_windows.reshape(len(train_windows), -1)
    _, singular_values, axes = np.linalg.svd(
        flat - flat.mean(axis=0), full_matrices=False
    )

    def compute_squared_errors(windows: np.ndarray, size: int = 16) -> np.ndarray:
        centered = windows.reshape(len(windows), -1) - flat.mean(axis=0)
        components = axes[singular_values > 1e-6][:size]
        return (centered - centered @ components.T @ components).reshape(
            windows.shape
        ) ** 2

    return compute_squared_errors


def assert_thresholds(
    scores: pd.DataFrame, score_col: str, is_train: pd.Series, q: float
) -> None:
    expected = (
        scores[score_col]
        .where(is_train)
        .groupby(scores.turbine_id)
        .transform("quantile", q)
    )
    assert_allclose(scores.threshold, expected, rtol=1e-9, atol=1e-12)


def assert_early_stopping(
    history: pd.DataFrame, min_delta: float, patience: int, max_steps: int
):
    best_step, best_loss = 0, math.inf
    for step, row in enumerate(history.itertuples(), 1):
        assert step - best_step <= patience
        assert row.improved == (row.val_loss < best_loss - min_delta)
        if row.improved:
            best_step, best_loss = step, row.val_loss
    assert len(history) == min(best_step + patience, max_steps)
    assert np.flatnonzero(history.is_best).tolist() == [best_step - 1]


def reference_autoencoder(tensors: dict, window: np.ndarray) -> np.ndarray:
    """Reconstruct one window with a naive, step-by-step LSTM autoencoder forward pass."""

    def dense(name, x):
        return tensors[f"{name}.weight"] @ x + tensors[f"{name}.bias"]

    def lstm(module, inputs, initial_hidden):
        for layer in (0, 1):
            h, c, outputs = initial_hidden, 0, []
            for x in inputs:
                projections = (
                    tensors[f"{module}.weight_{kind}_l{layer}"] @ v
                    + tensors[f"{module}.bias_{kind}_l{layer}"]
                    for kind, v in (("ih", x), ("hh", h))
                )
                i, f, g, o = np.split(sum(projections), 4)
                c = c / (1 + np.exp(-f)) + np.tanh(g) / (1 + np.exp(-i))
                h = np.tanh(c) / (1 + np.exp(-o))
                outputs.append(h)
            inputs = outputs
        return inputs

    encoded = lstm("encoder", window, 0 * tensors["decoder_fc.bias"])[-1]
    context = np.tanh(dense("decoder_fc", dense("encoder_fc", encoded)))
    return np.array(
        [dense("output_layer", h) for h in lstm("decoder", [context] * 50, context)]
    )


def assert_high_neighbor_recall(approx: pd.DataFrame, exact: pd.DataFrame) -> pd.Series:
    assert_array_equal(
        approx.neighbor_pos.map(set).map(len), exact.neighbor_pos.map(len)
    )
    pairs = zip(approx.distances, exact.distances)
    query_recall = [
        np.mean(actual <= expected[-1] + 1e-9) for actual, expected in pairs
    ]
    recall = pd.Series(query_recall).groupby(approx.turbine_id).mean()
    assert recall.min() >= 0.9
    return recall


def assert_close_scores(approx: pd.DataFrame, exact: pd.DataFrame) -> None:
    is_close = (approx.anomaly_score / exact.anomaly_score - 1).abs() <= 0.05
    assert is_close.groupby(approx.turbine_id).mean().min() >= 0.95
    assert_allclose(approx.threshold, exact.threshold, rtol=0.1)
    assert_thresholds(approx, "anomaly_score", approx.split == "train", 0.99)
    assert approx.is_anomaly[exact.is_anomaly == 1].mean() >= 0.9


@pytest.mark.parametrize("cell_rows", [200_000, 8000])
def test_error_bounds_hold_with_imperfect_recall(spark, output, monkeypatch, cell_rows):
    feed = pa.Table.from_pylist(assign_reading_ids(series(1, 40_000)), READINGS_SCHEMA)
    pq.write_table(feed, f"{output.path}/readings.parquet")
    session = spark.newSession()
    session.conf.set("spark.gearwatch.cellRows", cell_rows)
    original_fn = density.new_output
    monkeypatch.setattr(
        density, "new_output", lambda s: output if s is session else original_fn(s)
    )

    def make_query_task(query, query_session):
        return lambda: to_sorted_pandas(
            query(query_session, output.path).toArrow(), SAMPLE
        )

    approx_neighbors, exact_neighbors, approx_scores, exact_scores = run_concurrently(
        spark,
        make_query_task(density.approx_neighbors, session),
        make_query_task(density.query_neighbors, spark),
        make_query_task(density.approx_density_scores, session),
        make_query_task(density.density_train, spark),
    )
    (recall,) = assert_high_neighbor_recall(approx_neighbors, exact_neighbors)
    assert recall < 0.999
    assert float(output.read("recall.csv").first().recall) == pytest.approx(
        recall, abs=0.03
    )
    assert_close_scores(approx_scores, exact_scores)
