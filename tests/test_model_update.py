"""Tests that incremental density model updates match a refit and change only affected points."""

from pathlib import Path

import numpy as np
import pytest
from gearwatch.plans import density
from gearwatch.settings import DensitySettings
from gearwatch.sources.model_store import ModelStore
from tests.fleet import to_feed_df, series
from tests.test_neighbors import reference_distances

SETTINGS = DensitySettings(
    ("vibration_x", "oil_pressure"), rolling_window=3, n_neighbors=4
)
POINTS_SCHEMA = (
    "key long, pos long, vector array<double>, k_distance double, density double, "
    "anomaly_score double"
)


def reference_fit(
    points: dict, n_neighbors: int, metric: str, leave_self_out: bool
) -> dict:
    fitted = {}
    for key in {key for key, _ in points}:
        ids = sorted(point_id for point_id in points if point_id[0] == key)
        vectors, k = np.array([points[point_id] for point_id in ids]), min(
            n_neighbors, len(ids) - 1
        )
        pairwise = reference_distances(vectors, vectors, metric)
        non_self = pairwise + np.diag([np.inf] * len(ids))
        fit_knn, score_knn = (
            d.round(9).argsort(kind="stable")[:, :k] for d in (non_self, pairwise)
        )
        score_knn, k_distance = fit_knn if leave_self_out else score_knn, np.sort(
            non_self
        )[:, k - 1]
        fit_density, query_density = (
            1
            / (
                1e-10
                + np.maximum(np.take_along_axis(pairwise, n, 1), k_distance[n]).mean(
                    axis=1
                )
            )
            for n in (fit_knn, score_knn)
        )
        values = zip(
            k_distance, fit_density, fit_density[score_knn].mean(axis=1) / query_density
        )
        fitted |= {p: (points[p], *map(float, v)) for p, v in zip(ids, values)}
    return fitted


def test_incomplete_or_stale_amendment_is_ignored(output):
    store = ModelStore(output)
    store.save({})
    with pytest.raises(InterruptedError), store.amend() as folder:
        folder.file("points").write_bytes(b"half")
        raise InterruptedError
    assert store.amendment() is None
    with store.amend() as folder:
        folder.file("points").write_bytes(b"whole")
    assert Path(store.amendment().folder.path, "points").read_bytes() == b"whole"
    for _ in range(2):
        store.save({})
        assert store.amendment() is None
