"""Find near-duplicate embeddings using an exact range join with pivot-based partitioning.

Unit vectors with cosine similarity at least ``t`` are within ``r = sqrt(2 - 2t)`` of each other.
A vector's home cell is that of its nearest pivot. By the triangle inequality, it can have a match
in another cell only if that pivot is at most ``2r`` further away, so it is replicated only to those
cells. Replication between two cells is one-way, so each pair is compared once. Cells are joined
independently, large ones in bounded tiles, and emit counts and spanning edges instead of all pairs.

The bound prunes well on clustered data. Uniformly distributed high-dimensional vectors are
replicated to half of their group's cells and the cost is quadratic, as for any exact method.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gearwatch.kernels.arrays import to_list_array
from gearwatch.llm.components import connected_components, union_components
from gearwatch.llm.groups import map_tiles, replicate_into_tiles, with_group_aggregates
from gearwatch.llm.ragged import slice_by_cost, find_run_offsets
from gearwatch.llm.texts import quoted_col
from gearwatch.operators.relational import aggregate, join_staged_lookup
from gearwatch.staging import stage, cleanup_staged_tables

_CELL_KEY = ["label", "width", "cell"]
_VALUES_PER_BATCH = 2**22
_MAX_PIVOT_VALUES = 2**22
_MAX_BLOCK_VALUES = 2**22
_ROUNDING_TOLERANCE = 1e-6


@dataclass(frozen=True)
class SimilarityJoinSettings:
    """Settings for the similarity join. Only ``threshold`` affects the result.

    One pivot is sampled per ``cell_rows`` vectors, with a minimum of ``min_pivots`` and a hard cap
    of four million values across all pivots. Each side of a tile holds up to about ``block_rows``
    vectors, or fewer if they would exceed the same cap. When pruning is ineffective, the number of
    shuffled replicas per vector is inversely proportional to cell and tile size.
    """

    threshold: float = 0.93
    cell_rows: int = 16_384
    min_pivots: int = 32
    block_rows: int = 16_384

    def __post_init__(self) -> None:
        if min(self.cell_rows, self.block_rows) < 1 or not -1 <= self.threshold <= 1:
            raise ValueError(
                f"need positive sizes and a cosine between -1 and 1: {self}"
            )


def is_valid_vector(vector: Column) -> Column:
    """Return whether all of a vector's elements are finite and at least one is nonzero."""
    all_finite = F.forall(vector, lambda x: F.abs(x) < math.inf)
    return F.coalesce(all_finite & F.exists(vector, lambda x: x != 0), F.lit(False))


@cleanup_staged_tables
def find_similar_vector_components(
    table: DataFrame,
    settings: SimilarityJoinSettings = SimilarityJoinSettings(),
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    group_col: str | None = None,
) -> DataFrame:
    """Return one row per id with ``vec_id``, ``n_links``, ``component_id`` and ``kept``.

    Vectors are linked if they have the same dimension and ``group_col`` value and their cosine
    similarity, in double precision, is at least the threshold. ``component_id`` is the smallest id
    in the connected component, and that vector is kept. A vector has no links if its group is null
    or if it is null, zero, or has a null or non-finite element. Duplicate ids resolve to the
    smallest valid row, and rows with a null id are dropped. Other columns are not read, and empty
    input returns an empty result.
    """
    label = quoted_col(group_col).cast("string") if group_col else F.lit("")
    rows = table.select(quoted_col(id_col), label, quoted_col(vector_col)).toDF(
        "id", "label", "vector"
    )
    valid_row = F.when(
        is_valid_vector(rows.vector) & rows.label.isNotNull(),
        F.struct("label", "vector"),
    )
    by_id = (
        rows.where("id IS NOT NULL").groupBy("id").agg(F.min(valid_row).alias("usable"))
    )
    rows = stage(by_id.select("id", "usable.*"))

    dedup_keys = ["label", "vector"]
    valid_vectors = rows.where("vector IS NOT NULL")
    distinct_vectors = stage(
        aggregate(valid_vectors, dedup_keys, "min(id) AS id", "count(*) AS copies")
    )
    matches = stage(
        _join_within_tiles(
            _assign_tiles(_assign_cells(distinct_vectors, settings), settings), settings
        )
    )

    link_counts = distinct_vectors.join(
        aggregate(matches, ["id"], "sum(links) AS links"), "id", "left"
    )
    linked = link_counts.selectExpr(
        *dedup_keys,
        "id AS original",
        "copies",
        "coalesce(links, 0) + copies - 1 AS n_links",
    ).where("n_links > 0")
    with_links = join_staged_lookup(
        valid_vectors, stage(linked), dedup_keys, counted="copies"
    )
    members = stage(with_links.drop(*dedup_keys))
    roots = connected_components(
        matches.select("id", "root").union(members.select("id", "original"))
    )
    with_components = (
        rows.select("id").join(members, "id", "left").join(roots, "id", "left")
    )
    return with_components.selectExpr(
        "id AS vec_id",
        "coalesce(n_links, 0) AS n_links",
        "coalesce(root, id) AS component_id",
        "root IS NULL AS kept",
    )


def _normalize_vectors(vectors: pa.Array) -> np.ndarray:
    values = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    values /= np.abs(values).max(axis=1, keepdims=True)
    return values / np.linalg.norm(values, axis=1, keepdims=True)


def _sample_pivots(
    points: DataFrame, settings: SimilarityJoinSettings
) -> dict[int, np.ndarray]:
    """Sample a bounded set of pivots, keyed by ``space``. Large groups get many, small ones none."""
    n_points, max_width = points.agg(F.count("*"), F.max("width")).first()
    n_pivots = max(settings.min_pivots, math.ceil(n_points / settings.cell_rows))
    n_pivots = min(n_pivots, _MAX_PIVOT_VALUES // (max_width or 1))
    sample_key = F.pmod(F.xxhash64("id"), F.lit(n_points + 1))
    sampled = (
        points.where(sample_key < 2 * n_pivots)
        .orderBy(sample_key, "id")
        .limit(n_pivots)
    )
    table = sampled.select("space", "vector").toArrow()
    indices_by_space = defaultdict(list)
    for index, space in enumerate(table["space"].to_pylist()):
        indices_by_space[space].append(index)
    vectors = table["vector"].combine_chunks()
    return {
        space: _normalize_vectors(vectors.take(indices))
        for space, indices in indices_by_space.items()
    }


def _assign_cells(
    distinct_vectors: DataFrame, settings: SimilarityJoinSettings
) -> DataFrame:
    """Assign each vector to its ``home`` cell and replicate it to cells that may contain matches."""
    points = distinct_vectors.selectExpr(
        "*", "size(vector) AS width", "xxhash64(label, width) AS space"
    )
    pivots = _sample_pivots(points, settings)
    margin = 2 * math.sqrt(2 - 2 * settings.threshold) + _ROUNDING_TOLERANCE

    def with_cell_columns(
        rows: pa.RecordBatch, space_pivots: np.ndarray
    ) -> pa.RecordBatch:
        distances = np.sqrt(
            np.maximum(2 - 2 * _normalize_vectors(rows["vector"]) @ space_pivots.T, 0)
        )
        home = distances.argmin(axis=1)[:, None]
        cell = np.arange(len(space_pivots))
        is_eligible = (cell == home) | ((cell < home) == ((cell + home) % 2 == 0))
        is_assigned = is_eligible & (
            distances <= distances.min(axis=1, keepdims=True) + margin
        )
        cells = to_list_array(
            np.nonzero(is_assigned)[1].astype(np.int32), is_assigned.sum(axis=1)
        )
        home_cells = pa.array(home.ravel(), pa.int32())
        return rows.append_column("home_cell", home_cells).append_column("cells", cells)

    def assign_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (batch.sort_by("space") for batch in batches):
            spaces = batch["space"].to_numpy()
            widths = batch["width"].to_numpy()
            for start, end in pairwise(find_run_offsets(spaces)):
                space_pivots = pivots.get(spaces[start], np.zeros((1, widths[start])))
                for chunk in slice_by_cost(
                    np.full(end - start, len(space_pivots)), _VALUES_PER_BATCH
                ):
                    yield with_cell_columns(batch[start:end][chunk], space_pivots)

    schema = points.selectExpr(
        "*", "0 AS home_cell", "array(int(NULL)) AS cells"
    ).schema
    assignments = stage(points.mapInArrow(assign_batches, schema)).withColumn(
        "cell", F.explode("cells")
    )
    return assignments.selectExpr(
        *_CELL_KEY, "id", "copies", "vector", "cell = home_cell AS home"
    )


def _assign_tiles(
    assignments: DataFrame, settings: SimilarityJoinSettings
) -> DataFrame:
    """Split cells into tiles that pair home vectors with each other and with replicas."""
    load = F.greatest(
        F.col("width") / _MAX_BLOCK_VALUES, F.lit(1 / settings.block_rows)
    )
    with_cell_loads = with_group_aggregates(
        assignments.withColumn("load", load),
        _CELL_KEY,
        "sum(IF(home, load, 0)) AS active_load",
        "sum(IF(home, 0, load)) AS passive_load",
        having="active_load > 0 AND n_rows > 1",
    )
    return replicate_into_tiles(with_cell_loads.drop("n_rows"), active="home")


def _join_within_tiles(tiles: DataFrame, settings: SimilarityJoinSettings) -> DataFrame:
    """Return each linked vector's ``links`` count and component ``root`` within each tile."""

    def join_tile(tile: pa.RecordBatch) -> pa.RecordBatch:
        unit_vectors = _normalize_vectors(tile["vector"])
        copies = tile["copies"].to_numpy()
        n_low = int((tile["block"].to_numpy() == tile["low"].to_numpy()).sum())
        high_start = 0 if tile["low"][0] == tile["high"][0] else n_low
        links = np.zeros(len(tile), np.int64)
        roots = np.arange(len(tile))
        for chunk in slice_by_cost(
            np.full(n_low, len(tile) - high_start), _VALUES_PER_BATCH // 4
        ):
            left, right = np.nonzero(
                unit_vectors[chunk] @ unit_vectors[high_start:].T >= settings.threshold
            )
            left = left + chunk.start
            right = right + high_start
            left, right = left[left < right], right[left < right]
            np.add.at(links, left, copies[right])
            np.add.at(links, right, copies[left])
            union_components(roots, left, right)
        columns = {"id": tile["id"], "root": tile["id"].take(roots), "links": links}
        return pa.record_batch(columns).filter(links > 0)

    def join_tiles(
        rows: pa.RecordBatch, offsets: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        return (join_tile(rows[start:end]) for start, end in pairwise(offsets))

    schema = tiles.selectExpr("id", "id AS root", "copies AS links").schema
    return map_tiles(tiles, _CELL_KEY, join_tiles, schema)
