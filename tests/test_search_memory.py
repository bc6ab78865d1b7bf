"""Tests that search tasks use little memory beyond queries and neighbor lists, and release it."""

import tracemalloc

import numpy as np
import pyarrow as pa
from numpy.testing import assert_array_equal

from gearwatch.kernels import memory
from gearwatch.kernels.arrays import pack_rows
from gearwatch.kernels.spaces import MinkowskiSpace
from gearwatch.operators.neighbors import _search_cells


class SingleCellStub:
    """Cell store stub that returns its points in two batches, with later positions first."""

    def __init__(self, points: np.ndarray):
        self._rows = pa.table(
            {"pos": np.arange(len(points)), "vector": pack_rows(points)}
        )

    def points(self, folder: str, cell: str):
        return iter([self._rows.slice(10), self._rows.slice(0, 10)])


def test_large_query_chunk_is_searched_in_batches():
    rng = np.random.default_rng(1)
    queries = rng.normal(size=(60_000, 21))
    points = rng.normal(size=(50, 21))
    tracemalloc.start()
    try:
        neighbors = _search_cells(
            "", queries, SingleCellStub(points), "", MinkowskiSpace(2), 3, 2000
        )
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < queries.nbytes
    distances = np.linalg.norm(queries[-100:, None] - points, axis=2)
    assert_array_equal(
        neighbors.entries(slice(-100, None))[0], distances.argsort()[:, :3].ravel()
    )


def test_memory_is_released_after_last_batch(monkeypatch):
    events = []
    monkeypatch.setattr(memory, "release", lambda: events.append("released"))
    for batch in memory.with_memory_release(iter)(["first", "second"]):
        events.append(batch)
    assert events == ["first", "second", "released"]
