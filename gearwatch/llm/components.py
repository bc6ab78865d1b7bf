"""Connected components of a graph given as an edge list."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from gearwatch.limits import SALT_ROWS
from gearwatch.llm.ragged import batch_by_cost
from gearwatch.operators.relational import aggregate, join_staged_lookup
from gearwatch.staging import stage


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root node ``id`` to its ``root``, the smallest id in its component.

    ``edges`` has two columns of node ids. Edges are first contracted locally in bounded batches.
    Each iteration then points a node at the smallest neighbour of its smallest neighbour and
    rewires its other edges to smaller ids. The edge count never grows, path lengths halve, and the
    edges of a high-degree node are never collected in a single partition.
    """
    edges = _contract_edges(_canonicalize_edges(edges.toDF("a", "b")))
    while True:
        endpoints = edges.selectExpr("explode(array(id, root)) AS node", "root")
        nodes = stage(
            aggregate(
                endpoints,
                ["node"],
                "min(root) AS lowest",
                "count(*) AS degree",
                "count_if(root < node) AS downward",
            )
        )
        if nodes.where("downward > 0 AND degree > 1").isEmpty():
            return edges
        for key in ("id", "root"):
            lookup = nodes.selectExpr(
                f"node AS {key}", f"lowest AS below_{key}", "degree"
            )
            edges = join_staged_lookup(edges, lookup, [key], counted="degree").drop(
                "degree"
            )
        rewired = edges.selectExpr(
            "IF(root = below_id, id, below_id) AS a", "below_root AS b"
        )
        edges = _canonicalize_edges(rewired)


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    endpoint_exprs = ["greatest(a, b) AS id", "least(a, b) AS root"]
    return stage(edges.where("a != b").selectExpr(*endpoint_exprs).distinct())


def _contract_edges(edges: DataFrame) -> DataFrame:
    batch_size = SALT_ROWS.of(edges)

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in map(pa.concat_batches, batch_by_cost(batches, len, batch_size)):
            ids, endpoints = np.unique(
                pa.concat_arrays(batch.columns), return_inverse=True
            )
            roots = np.arange(len(ids))
            union_components(roots, *endpoints.reshape(2, -1))
            yield pa.record_batch([ids, ids[roots]], batch.schema).filter(
                ids != ids[roots]
            )

    partitioned = edges.repartition(max(math.ceil(edges.count() / batch_size), 1))
    return stage(partitioned.mapInArrow(contract_partition, edges.schema))


def union_components(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Merge the components joined by the given edges, updating the local ``roots`` in place.

    Before and after the call, ``roots[i]`` is the smallest index in the component of node i.
    """
    while (is_unmerged := roots[left] != roots[right]).any():
        left = roots[left[is_unmerged]]
        right = roots[right[is_unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots[:] = grandparents
