"""A k-nearest-neighbor join that uses spatial partitioning to prune candidates.

The candidates of each key are partitioned into cells of bounded size; most keys need only one.
Larger keys are partitioned by a bounding-box tree built level by level from samples. A query
searches its home cell first. That gives a search radius, and only the other cells whose bounding
box is within that radius are searched next. The same pruning is applied within each task using
smaller boxes. Boxes use the coordinate system that ``kernels.spaces`` defines for the metric.

Queries are shuffled once, by home cell, and their tasks read the cells from the checkpoint
folder. A query is replicated to every cell it searches only if Arrow cannot open that folder.

Approximate search splits every cell into small clusters. A query probes a fixed number of clusters
with the nearest centroids, which are found by running the same search over the centroids. Here too
the query is shuffled once, and its task reads the cells that contain those clusters.

Input rows have ``pos``, unique within their key, and ``vector``. They may be packed.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass, field, replace
from functools import reduce
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gearwatch.functions.literals import array_literal
from gearwatch.kernels import boxes, probing
from gearwatch.kernels.arrays import (
    append_columns,
    to_list_array,
    matrix,
    matrix_to_list_array,
    iter_key_groups,
)
from gearwatch.kernels.memory import release, with_memory_release
from gearwatch.kernels.nearest import NearestNeighborAccumulator
from gearwatch.kernels.spaces import MinkowskiSpace
from gearwatch.limits import BLOCK_ROWS, CELL_ROWS
from gearwatch.operators.bundles import bundle_rows, unbundle
from gearwatch.operators.chunks import (
    BundledChunks,
    Chunks,
    get_max_batch_rows,
    build_schema_ddl,
)
from gearwatch.operators.distances import (
    get_distance_metric,
    pack_vectors,
    prepare_search_vectors,
)
from gearwatch.operators.neighbor_lots import NeighborBatches, bundle_neighbor_lists
from gearwatch.operators.packs import (
    Packs,
    Rows,
    get_backing_df,
    transform_backing_df,
    make_unpacker,
    estimate_tasks_for_rows,
    unpack_rows,
)
from gearwatch.operators.relational import (
    aggregate,
    assign,
    join_lookup,
    over,
    top_n_per_key,
)
from gearwatch.operators.stored_cells import (
    FOLDER_COLUMN,
    StoredCells,
    store_cells,
    with_folder,
)
from gearwatch.staging import stage, cleanup_staged_tables

_SAMPLE_ROWS = 16_384
_MAX_CHILDREN = 64
_CLUSTERS_PER_CELL = 2**20
_PROBE_GROWTH = 1.5
_TASKS_PER_CELL = 4
_MIN_ROWS_PER_TASK = 4096
_ASSIGNMENT_BATCH_ROWS = 4096
# Consecutive rows share most neighbors, so they are assigned to chunks in contiguous ranges.
_RANGES_PER_CHUNK = 128
# A tree is sent to every task if it has at most one box per this many rows of a block.
_BLOCK_ROWS_PER_BOX = 4
_SEARCH_RESULT_SCHEMA = (
    "neighbor_pos array<bigint>, distances array<double>, _lot bigint, _own boolean"
)


def search_in_task(
    queries: np.ndarray, points: np.ndarray, k: int, metric: str, probes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices and distances of the nearest ``points`` for each query.

    Both inputs must come from ``prepare_search_vectors``.
    """
    space, _, squared = get_distance_metric(metric, probes)
    indices, distances = _search_space(space, queries, points, k, probes)
    return indices, squared * distances**2 if squared else distances


def _search_space(
    space: MinkowskiSpace, queries: np.ndarray, points: np.ndarray, k: int, probes: int
) -> tuple[np.ndarray, np.ndarray]:
    if probes:
        return probing.search(queries, points, k, space.power, probes)
    return space.nearest(queries, points, k)


@cleanup_staged_tables
def find_nearest_neighbors(
    queries: Rows,
    candidates: Rows,
    keys: Sequence[str],
    k: int,
    metric: str = "euclidean",
    probes: int = 0,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Find each query's ``k`` nearest candidates with the same key, or all if there are fewer.

    Returns a staged table with the queries' ``keys``, ``pos`` and ``keep`` columns plus the arrays
    ``neighbor_pos`` and ``distances``, nearest first. Distances are compared to nine decimal
    places, and ties go to the lower ``pos``. Queries whose key has no candidates are dropped. The
    search is exact unless ``probes`` is positive, which limits the clusters each query probes.
    """
    if k < 1:
        raise ValueError(f"k must be positive, got {k}")
    distance_metric = get_distance_metric(metric, probes)
    join = _NeighborJoin(keys, keep, k, distance_metric.space, probes)
    with join.caches:
        neighbors = join.merged(
            join.search_all(*join.sides(queries, candidates, metric))
        )
        if distance_metric.squared:
            squared_sql = (
                f"transform(distances, d -> {distance_metric.from_searched('d')})"
            )
            neighbors = assign(neighbors, distances=squared_sql)
        return stage(neighbors, compact=True)


@contextmanager
def find_neighbors_in_batches(
    queries: Rows,
    candidates: Rows,
    keys: Sequence[str],
    k: int,
    metric: str = "euclidean",
    probes: int = 0,
    keep: Sequence[str] = (),
) -> Iterator[NeighborBatches]:
    """Like ``find_nearest_neighbors``, but yield batches that support multiple passes.

    The neighbor lists stay cached in their partitions until the context exits.
    """
    distance_metric = get_distance_metric(metric, probes)
    join = _NeighborJoin(keys, keep, k, distance_metric.space, probes)
    with join.caches:
        result = join.search_all(*join.sides(queries, candidates, metric))
        num_tasks = max(
            estimate_tasks_for_rows(queries), _TASKS_PER_CELL * result.cells
        )
        partitioned = join.cached(
            bundle_neighbor_lists(result.all(), keys).repartition(
                num_tasks, *keys, "_lot"
            )
        )
        yield NeighborBatches(
            partitioned, keys, k, distance_metric.squared, result.cells
        )


@cleanup_staged_tables
def find_reverse_neighbors(
    points: DataFrame,
    others: DataFrame,
    keys: Sequence[str],
    reach: str,
    metric: str = "euclidean",
) -> DataFrame:
    """Return the staged ``keys`` and ``pos`` of points with any of ``others`` within ``reach``.

    When ``reach`` is the k-distance, these are all the points that have one of ``others`` as a
    neighbor, including ties. Only ``others`` is indexed, so the smaller it is, the lower the cost.
    """
    distance_metric = get_distance_metric(metric)
    queries = points.selectExpr(
        *keys, "pos", "vector", f"{distance_metric.to_searched(reach)} AS _radius"
    )
    inputs = (
        prepare_search_vectors(df, metric)
        for df in (queries, others.select(*keys, "pos", "vector"))
    )
    result = _NeighborJoin(keys, (), 1, distance_metric.space).search_all(*inputs)
    return stage(result.all().select(*keys, "pos").distinct())


def build_cell_index(
    candidates: DataFrame, keys: Sequence[str], k: int, metric: str, max_cell_rows: int
) -> tuple[DataFrame, list[DataFrame]]:
    """Build a reusable index: the candidates with their ``_cell``, and the boxes per tree level.

    A key that fits in one cell has no boxes, and its ``_cell`` is the empty string.
    """
    join = _NeighborJoin(keys, (), k, get_distance_metric(metric).space)
    return join.grow(
        assign(pack_vectors(prepare_search_vectors(candidates, metric)), _cell="''"),
        max_cell_rows,
    )


def assign_cells(
    rows: DataFrame, levels: list[DataFrame], keys: Sequence[str], metric: str
) -> DataFrame:
    """Assign each row to its home cell by traversing the tree ``levels``.

    Rows must come from ``prepare_search_vectors`` and have an empty ``_cell``. Rows with
    ``_radius`` and ``_home`` are instead replicated to all other cells within that radius.
    """
    return _NeighborJoin(keys, (), 1, get_distance_metric(metric).space).descend(
        rows, levels
    )


def recall(approximate: DataFrame, exact: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the per-key fraction of ``approximate`` neighbors within the ``exact`` k-distance."""
    radius_sql = f"element_at(distances, -1) + {boxes.TIE_MARGIN} AS _radius"
    return aggregate(
        approximate.join(exact.selectExpr(*keys, "pos", radius_sql), [*keys, "pos"]),
        keys,
        "count(*) AS sampled_rows",
        "sum(size(filter(distances, d -> d <= _radius))) / sum(size(distances)) AS recall",
    )


class _SearchResult(NamedTuple):
    """Complete neighbor lists (``whole``) and partial lists from multiple tasks (``parts``).

    ``cells`` is the number of cells that the candidates of the largest key would fill.
    """

    whole: DataFrame
    parts: DataFrame | None = None
    cells: int = 1

    def all(self) -> DataFrame:
        return self.whole if self.parts is None else self.whole.unionByName(self.parts)


class _ChildBoxes(NamedTuple):
    """The bounding boxes of a cell's children, in the coordinate system defined by ``frame``."""

    space: MinkowskiSpace
    numbers: np.ndarray
    frame: np.ndarray
    low: np.ndarray
    high: np.ndarray

    @classmethod
    def of(cls, space: MinkowskiSpace, children: pa.Table) -> _ChildBoxes:
        children = children.sort_by("_child")
        frames, low, high = (
            matrix(children[name]) for name in ("_frame", "_low", "_high")
        )
        return cls(space, children["_child"].to_numpy(), frames[0], low, high)

    def enter(self, rows: pa.Table) -> pa.Table:
        """Assign each row to its nearest child, or to all within ``_radius`` except ``_home``."""
        box_distances = boxes.min_box_distances(
            self._placed(rows), self.low, self.high, self.space.power
        )
        if "_radius" in rows.column_names:
            radius = self.space.gap_of(rows["_radius"].to_numpy())
            box_indices, row_indices = np.nonzero(
                box_distances <= boxes.reach(radius, box_distances.min(axis=0), 0.0)
            )
        else:
            box_indices = box_distances.argmin(axis=0)
            row_indices = np.arange(len(rows))
        child_paths = pa.array(
            [f"{rows['_cell'][0].as_py()}/{child_id}" for child_id in self.numbers]
        )
        assigned = append_columns(
            rows.take(row_indices), _cell=child_paths.take(box_indices)
        )
        if "_home" in rows.column_names:
            return assigned.filter(pc.not_equal(assigned["_cell"], assigned["_home"]))
        return assigned

    def extents(self, rows: pa.Table, cell_keys: Sequence[str]) -> pa.Table:
        """Compute the bounding box of the rows nearest to each child."""
        projected = self._placed(rows)
        box_indices = boxes.min_box_distances(
            projected, self.low, self.high, self.space.power
        ).argmin(axis=0)
        nonempty_boxes = np.unique(box_indices)
        points_per_box = [projected[box_indices == box] for box in nonempty_boxes]
        return append_columns(
            rows.select(cell_keys).take(0 * nonempty_boxes),
            _child=self.numbers[nonempty_boxes],
            _low=matrix_to_list_array(
                np.array([points.min(axis=0) for points in points_per_box])
            ),
            _high=matrix_to_list_array(
                np.array([points.max(axis=0) for points in points_per_box])
            ),
        )

    def gaps_in_turn(
        self, vectors: np.ndarray, rows: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each child's ID and distances to ``rows``, nearest to their centroid first."""
        batches = np.array_split(rows, math.ceil(len(rows) / _ASSIGNMENT_BATCH_ROWS))
        projected = [
            np.asfortranarray(self._place(vectors[batch])) for batch in batches
        ]
        centroid = sum(batch.sum(axis=0) for batch in projected) / len(rows)
        power = self.space.power
        for box in boxes.min_box_distances(centroid[None], self.low, self.high, power)[
            :, 0
        ].argsort():
            box_distances = (
                boxes.min_box_distances(
                    batch, self.low[[box]], self.high[[box]], power
                )[0]
                for batch in projected
            )
            yield self.numbers[box], np.concatenate(list(box_distances))

    def _placed(self, rows: pa.Table) -> np.ndarray:
        return self._place(matrix(rows["vector"]))

    def _place(self, vectors: np.ndarray) -> np.ndarray:
        return self.space.place(vectors, self.frame.reshape(-1, vectors.shape[1]))


def _group_by_cell(
    rows: pa.Table, cell_keys: Sequence[str]
) -> Iterator[tuple[tuple, pa.Table]]:
    sorted_rows = rows.sort_by([(name, "ascending") for name in cell_keys])
    return (
        (key, next(tables)) for key, tables in iter_key_groups([sorted_rows], cell_keys)
    )


def _sort_and_split_vectors(tables: Iterable[pa.Table]) -> tuple[pa.Table, np.ndarray]:
    """Sort rows by ``pos`` and return their vectors separately, retaining no extra copies."""
    rows, vectors = [], []
    for table in tables:
        rows.append(table.drop_columns("vector"))
        vectors.append(matrix(table["vector"]).copy())
    rows = pa.concat_tables(rows)
    vectors = np.concatenate(vectors)
    release()
    order = rows["pos"].to_numpy().argsort()
    return rows.take(order), vectors[order]


def _search_cells(
    home_cell: str,
    vectors: np.ndarray,
    stored_cells: StoredCells,
    folder: str,
    space: MinkowskiSpace,
    k: int,
    batch_size: int,
) -> NearestNeighborAccumulator:
    """Search ``home_cell``, then every other cell that is still within a query's search radius.

    Loads one cell at a time and searches it in batches of at most ``batch_size`` queries.
    """
    accumulator = NearestNeighborAccumulator(len(vectors), k)
    all_rows = np.arange(len(vectors))
    nodes = _group_by_cell(stored_cells.boxes(folder), ["_cell"]) if home_cell else ()
    tree = {cell: _ChildBoxes.of(space, children) for (cell,), children in nodes}

    def search_cell(cell: str, rows: np.ndarray) -> None:
        candidates, points = _sort_and_split_vectors(stored_cells.points(folder, cell))
        pos = candidates["pos"].to_numpy()
        for batch in np.array_split(rows, math.ceil(len(rows) / batch_size)):
            accumulator.offer(
                batch,
                pos,
                *space.nearest(vectors[batch], points, k, accumulator.radius(batch)),
            )

    def iter_children_in_radius(
        cell: str, rows: np.ndarray
    ) -> Iterator[tuple[str, np.ndarray]]:
        for child_id, box_distances in tree[cell].gaps_in_turn(vectors, rows):
            rows_in_radius = rows[
                box_distances
                <= boxes.reach(space.gap_of(accumulator.radius(rows)), 0.0, 0.0)
            ]
            if len(rows_in_radius):
                yield f"{cell}/{child_id}", rows_in_radius

    search_cell(home_cell, all_rows)
    stack = [iter_children_in_radius("", all_rows)] if tree else []
    while stack:
        cell, rows = next(stack[-1], (None, None))
        if cell is None:
            stack.pop()
        elif cell in tree:
            stack.append(iter_children_in_radius(cell, rows))
        elif cell != home_cell:
            search_cell(cell, rows)
    return accumulator


def _probe_cells(
    cells_to_probe: pa.ChunkedArray,
    vectors: np.ndarray,
    stored_cells: StoredCells,
    folder: str,
    power: float,
    k: int,
    batch_size: int,
) -> NearestNeighborAccumulator:
    """Probe one cluster of a cell for each time it appears in a query's ``cells_to_probe``."""
    accumulator = NearestNeighborAccumulator(len(vectors), k)
    cells = pc.list_flatten(cells_to_probe).to_numpy()
    query_indices = np.repeat(
        np.arange(len(vectors)), pc.list_value_length(cells_to_probe).to_numpy()
    )
    for cell in np.unique(cells):
        rows, probes = np.unique(query_indices[cells == cell], return_counts=True)
        candidates, points = _sort_and_split_vectors(
            stored_cells.points(folder, str(cell))
        )
        stored_clusters, pos = (
            stored_cells.clusters(folder, str(cell)).sort_by("pos"),
            candidates["pos"].to_numpy(),
        )
        members = [
            member_list.values.to_numpy() for member_list in stored_clusters["members"]
        ]
        clusters = probing.ClusterIndex(
            points, k, power, (matrix(stored_clusters["vector"]), members)
        )
        for batch in np.array_split(
            np.arange(len(rows)), math.ceil(len(rows) / batch_size)
        ):
            accumulator.offer(
                rows[batch], pos, *clusters.nearest(vectors[rows[batch]], probes[batch])
            )
    return accumulator


def _with_query_vector(rows: pa.Table, _: dict) -> pa.Table:
    return append_columns(rows, _asked=rows["vector"])


def _stage_points(points: Rows) -> Rows:
    """Stage ``points`` with packed vectors for cheap repeated reads across many tasks."""
    if isinstance(points, Packs):
        points = transform_backing_df(points, DataFrame.repartition, points.tasks)
    return transform_backing_df(pack_vectors(points), stage)


@dataclass(frozen=True)
class _NeighborJoin:
    keys: Sequence[str]
    keep: Sequence[str]
    k: int
    space: MinkowskiSpace
    probes: int = 0
    caches: ExitStack = field(default_factory=ExitStack)

    @property
    def cell(self) -> list[str]:
        return [*self.keys, "_cell"]

    @property
    def query(self) -> list[str]:
        return [*self.keys, "pos", *self.keep]

    def cached(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` and cache it on the executors until ``caches`` is closed."""
        self.caches.callback(df.persist().unpersist)
        df.count()
        return df

    def sides(self, queries: Rows, candidates: Rows, metric: str) -> tuple[Rows, Rows]:
        """Select the required columns from both join inputs and prepare their search vectors."""
        query_rows = queries.select(*self.query, "vector")
        candidate_rows = candidates.select(*self.keys, "pos", "vector")
        return prepare_search_vectors(query_rows, metric), prepare_search_vectors(
            candidate_rows, metric
        )

    def answering(
        self, queries: Rows, extra_columns: Sequence[str] = ()
    ) -> tuple[Callable, str]:
        """Return a function that searches one cell, and its output schema.

        The function honors any per-query ``_radius`` or ``_probes`` and drops empty neighbor lists.
        Queries without a batch ID (``_lot``) share a new one with those searched in the same call.
        ``_own`` is false for lists that were limited to a radius.
        """
        query_columns = [*self.query, *extra_columns]
        k = self.k
        space = self.space
        probes = self.probes

        def search_batch(query_batch: pa.Table, points: pa.Table) -> pa.Table:
            query_batch = query_batch.sort_by("pos")
            points = points.sort_by("pos")
            query_vectors = matrix(query_batch["vector"])
            candidate_vectors = matrix(points["vector"])
            if "_radius" in query_batch.column_names:
                indices, distances = space.nearest(
                    query_vectors,
                    candidate_vectors,
                    k,
                    query_batch["_radius"].to_numpy(),
                )
            elif "_probes" in query_batch.column_names:
                clusters = probing.ClusterIndex(candidate_vectors, k, space.power)
                indices, distances = clusters.nearest(
                    query_vectors, query_batch["_probes"].to_numpy()
                )
            else:
                indices, distances = _search_space(
                    space, query_vectors, candidate_vectors, k, probes
                )
            is_valid = indices >= 0
            input_columns = query_batch.column_names
            new_batch_ids = pa.repeat(
                query_batch["pos"][0].cast(pa.int64()), len(indices)
            )
            return append_columns(
                query_batch.select(query_columns),
                neighbor_pos=to_list_array(
                    points["pos"].to_numpy()[indices[is_valid]], is_valid.sum(axis=1)
                ),
                distances=to_list_array(distances[is_valid], is_valid.sum(axis=1)),
                _lot=query_batch["_lot"] if "_lot" in input_columns else new_batch_ids,
                _own=np.full(len(indices), "_radius" not in input_columns),
            ).filter(is_valid.any(axis=1))

        return search_batch, build_schema_ddl(
            queries, query_columns, _SEARCH_RESULT_SCHEMA
        )

    def search(
        self, queries: DataFrame, cells: DataFrame, extra_columns: Sequence[str] = ()
    ) -> DataFrame:
        """Search each query's assigned cell.

        Batches created here are referenced later, so they must be reproducible on task retry.
        """
        chunks = BundledChunks(
            queries, cells, self.cell, repeatable="_lot" not in queries.columns
        )
        return chunks.apply(*self.answering(queries, extra_columns))

    def search_all(self, queries: Rows, candidates: Rows) -> _SearchResult:
        """Return, for each query, a neighbor list from every cell that has matches for it."""
        queries, candidates = (
            transform_backing_df(x, assign, _cell="''") for x in (queries, candidates)
        )
        chunks = Chunks(queries, candidates, self.cell)
        max_cell_rows = CELL_ROWS.of(queries)
        complete = chunks.apply(
            *self.answering(queries), where=f"side_rows <= {max_cell_rows}"
        )
        if chunks.largest_side <= max_cell_rows:
            return _SearchResult(complete)
        large_keys = chunks.sizes.where(f"side_rows > {max_cell_rows}").select(
            *self.keys
        )
        queries = _stage_points(
            transform_backing_df(
                queries, join_lookup, large_keys, self.keys, "left_semi"
            )
        )
        candidates = _stage_points(
            transform_backing_df(
                candidates, join_lookup, large_keys, self.keys, "left_semi"
            )
        )
        neighbors, is_complete = self.search_many_cells(
            queries, candidates, max_cell_rows
        )
        num_cells = math.ceil(chunks.largest_side / max_cell_rows)
        return (
            _SearchResult(complete.union(neighbors), None, num_cells)
            if is_complete
            else _SearchResult(complete, neighbors, num_cells)
        )

    def merged(self, result: _SearchResult) -> DataFrame:
        """Merge partial results into one neighbor list per query."""
        columns = [*self.query, "neighbor_pos", "distances"]
        complete = result.whole.select(columns)
        if result.parts is None:
            return complete
        batches = NeighborBatches(
            bundle_neighbor_lists(result.parts, self.keys), self.keys, self.k
        )
        schema = build_schema_ddl(complete, columns)
        return complete.union(
            batches.apply(lambda queries: queries.select(columns), schema)
        )

    def search_many_cells(
        self, queries: Rows, candidates: Rows, max_cell_rows: int
    ) -> tuple[DataFrame, bool]:
        """Search multi-cell keys. Return the neighbor lists and whether each query has only one."""
        if self.probes:
            # Duplicate vectors would leave cells with too few distinct points to fill a list.
            cells, _ = self.grow(self._thinned(unpack_rows(candidates)), max_cell_rows)
            return self.probe_cells(queries, cells)
        cells, levels = self.grow(candidates, max_cell_rows)
        if "_radius" in queries.columns:
            return self.search(self.descend(queries, levels), cells), False
        if stored_cells := store_cells(cells, levels, self.keys):
            return self.search_stored(self.descend(queries, levels), stored_cells), True
        return self.search_tree(queries, cells, levels), False

    def grow(
        self, source: Rows, max_cell_rows: int
    ) -> tuple[DataFrame, list[DataFrame]]:
        """Repeatedly split oversized cells. Return the points and the child boxes per level."""
        points = unpack_rows(source)
        levels = []
        duplicates_capped = False
        while True:
            sizes = aggregate(points, self.cell, "count(*) AS _size").where(
                f"_size > {max_cell_rows}"
            )
            if (sizes := stage(sizes)).isEmpty():
                return points, levels
            oversized = join_lookup(points, sizes, self.cell)
            regions = stage(self._plan_regions(oversized, max_cell_rows))
            if first_region := regions.selectExpr("size(_low) AS dimensions").first():
                levels.append(
                    stage(self._shrink(regions, points, first_region.dimensions))
                )
                # Restarting from the source avoids one Python worker per level in each task.
                from_source = (
                    not duplicates_capped and self._small_tree(levels) is not None
                )
                points = (
                    self.descend(source, levels)
                    if from_source
                    else self.descend(points, levels[-1:])
                )
            elif duplicates_capped:
                return points, levels
            else:
                within_limit = join_lookup(points, sizes, self.cell, "left_anti")
                points = within_limit.unionByName(
                    self._thinned(oversized.drop("_size"))
                )
                duplicates_capped = True

    def _thinned(self, points: DataFrame) -> DataFrame:
        """Keep only the first k duplicates of each vector per key.

        Later duplicates can never be neighbors, and no split can separate identical vectors.
        Hash counts identify vectors that may occur more than k times, so only those are shuffled.
        """
        hashed = assign(points, _hash="xxhash64(vector)")
        hash_keys = [*self.keys, "_hash"]
        counts = aggregate(hashed, hash_keys, "count(*) AS _n")
        if (
            frequent_hashes := stage(counts.where(f"_n > {self.k}").select(hash_keys))
        ).isEmpty():
            return points
        infrequent, duplicates = (
            join_lookup(hashed, frequent_hashes, hash_keys, how).select(points.columns)
            for how in ("left_anti", "left_semi")
        )
        first_k = top_n_per_key(
            duplicates, ["vector", *self.keys], ["pos"], self.k, "_n"
        ).drop("_n")
        return infrequent.union(stage(first_k))

    def probe_cells(self, queries: Rows, cells: DataFrame) -> tuple[DataFrame, bool]:
        """Probe the clusters nearest to each query.

        Returns the neighbor lists and whether each query has only one.
        """
        keys = list(self.keys)
        k = self.k
        power = self.space.power

        def build_clusters(bundles: pa.Table) -> pa.Table:
            points = pa.concat_tables(unbundle(bundles))
            clusters = probing.ClusterIndex(
                matrix(points.sort_by("pos")["vector"]), k, power
            )
            cluster_ids = np.arange(len(clusters.centres))
            return append_columns(
                points.select(keys).take(0 * cluster_ids),
                pos=points["_cell"][0].as_py() * _CLUSTERS_PER_CELL + cluster_ids,
                vector=matrix_to_list_array(clusters.centres),
                needed=np.full(len(cluster_ids), clusters.needed_probes()),
                members=to_list_array(
                    np.concatenate(clusters.members), list(map(len, clusters.members))
                ),
            )

        # Assign numeric cell IDs so that a centroid's pos can encode its cell.
        min_positions = aggregate(cells, self.cell, "min(pos) AS _first")
        cell_ids = min_positions.selectExpr(
            *self.cell, f"row_number() {over(keys, ['_first'])} AS _number"
        )
        numbered = assign(
            join_lookup(cells, stage(cell_ids), self.cell), _cell="bigint(_number)"
        )
        cells = numbered.drop("_number")
        extra_fields = "vector array<double>, needed bigint, members array<bigint>"
        cluster_schema = build_schema_ddl(cells, [*keys, "pos"], extra_fields)
        by_cell = bundle_rows(cells, self.cell).groupBy(*self.cell)
        centroids = stage(by_cell.applyInArrow(build_clusters, cluster_schema))
        nearest_centroids = self.cached(
            self._nearest_centres(queries, centroids.drop("members"))
        )
        probe_cells_sql = (
            f"transform(neighbor_pos, centre -> centre DIV {_CLUSTERS_PER_CELL})"
        )
        cell_centroids = assign(centroids, _cell=f"pos DIV {_CLUSTERS_PER_CELL}")
        if stored_cells := store_cells(cells, [], keys, cell_centroids):
            probe_queries = nearest_centroids.selectExpr(
                *self.query, "_asked AS vector", f"{probe_cells_sql} AS _homes"
            )
            return (
                self.search_stored(
                    assign(probe_queries, _cell="_homes[0]"), stored_cells
                ),
                True,
            )
        explode_cells_sql = "explode(array_distinct(_homes)) AS _cell"
        query_cells = assign(nearest_centroids, _homes=probe_cells_sql).selectExpr(
            "*", explode_cells_sql
        )
        probe_count_sql = "size(_homes) - size(array_remove(_homes, _cell)) AS _probes"
        num_batches = math.ceil(
            nearest_centroids.count() / get_max_batch_rows(nearest_centroids)
        )
        batch_id_sql = f"pmod(xxhash64(pos DIV {BLOCK_ROWS.of(nearest_centroids)}), {num_batches}) AS _lot"
        probe_queries = query_cells.selectExpr(
            *self.query, "_asked AS vector", "_cell", probe_count_sql, batch_id_sql
        )
        return self.search(probe_queries, cells), False

    def _nearest_centres(self, queries: Rows, centroids: DataFrame) -> DataFrame:
        """Find each query's nearest centroids, using the probe count estimated for its key.

        The estimate comes from trial searches in the key's cells. It is rounded up to one of a few
        tiers, and keys in the same tier share a search. The query vector is returned as ``_asked``.
        """
        # A trial search within one cell misses the neighbors in other cells.
        probe_factor_sql = f"greatest(2 * percentile(needed, 0.9) / {self.probes}, 1)"
        tier_sql = (
            f"pow({_PROBE_GROWTH}, ceil(log({_PROBE_GROWTH}, {probe_factor_sql})))"
        )
        probes_per_key = stage(
            aggregate(
                centroids, self.keys, f"ceil({self.probes} * {tier_sql}) AS _probes"
            )
        )
        passthrough_columns = sorted({*self.keep, "_asked"})
        candidates = pack_vectors(centroids)
        if isinstance(queries, Packs):
            queries = queries.deriving(_with_query_vector, _asked="binary")
        else:
            queries = assign(queries, _asked="vector")

        def search_tier(probes: int) -> DataFrame:
            tier_keys = probes_per_key.where(f"_probes = {probes}")
            tier_queries = transform_backing_df(
                queries, join_lookup, tier_keys, self.keys, "left_semi"
            )
            join = _NeighborJoin(
                self.keys,
                passthrough_columns,
                probes,
                MinkowskiSpace(2),
                probes,
                self.caches,
            )
            result = join.search_all(*join.sides(tier_queries, candidates, "euclidean"))
            return join.merged(result).drop("distances")

        tiers = probes_per_key.selectExpr("collect_set(_probes)").first()[0]
        return reduce(DataFrame.union, map(search_tier, tiers))

    def search_stored(self, queries: DataFrame, stored_cells: StoredCells) -> DataFrame:
        """Return complete neighbor lists for queries already assigned to their home cells.

        Batches are reproducible on task retry. Queries with ``_homes`` probe only those cells.
        """
        query_columns = self.query
        k = self.k
        space = self.space
        batch_size = get_max_batch_rows(queries)
        chunk_keys = [FOLDER_COLUMN, "_cell", "_chunk"]

        def search_chunk(
            folder: str, home_cell: str, bundles: Iterator[pa.Table]
        ) -> Iterator[pa.Table]:
            query_rows, vectors = _sort_and_split_vectors(
                chain.from_iterable(map(unbundle, bundles))
            )
            if "_homes" in query_rows.column_names:
                accumulator = _probe_cells(
                    query_rows["_homes"],
                    vectors,
                    stored_cells,
                    folder,
                    space.power,
                    k,
                    batch_size,
                )
            else:
                accumulator = _search_cells(
                    home_cell, vectors, stored_cells, folder, space, k, batch_size
                )
            for start in range(0, len(query_rows), batch_size):
                pos, distances, neighbor_counts = accumulator.entries(
                    slice(start, start + batch_size)
                )
                yield append_columns(
                    query_rows.select(query_columns).slice(start, batch_size),
                    neighbor_pos=to_list_array(pos, neighbor_counts),
                    distances=to_list_array(distances, neighbor_counts),
                    _lot=pa.repeat(
                        query_rows["pos"][start].cast(pa.int64()), len(neighbor_counts)
                    ),
                    _own=np.full(len(neighbor_counts), True),
                ).filter(neighbor_counts > 0)

        def search_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for (folder, home_cell, _), bundles in iter_key_groups(batches, chunk_keys):
                for result in search_chunk(folder, home_cell, bundles):
                    yield from result.to_batches()

        partitioned = with_folder(self._dealt(queries), self.keys).sortWithinPartitions(
            *chunk_keys
        )
        return partitioned.mapInArrow(
            with_memory_release(search_partition),
            build_schema_ddl(queries, query_columns, _SEARCH_RESULT_SCHEMA),
        )

    def _dealt(self, queries: DataFrame) -> DataFrame:
        """Bundle and repartition ``queries`` into single-cell chunks of up to about a cell's size.

        Larger chunks mean fewer reads of other cells, but the size is reduced to avoid idle cores.
        """
        keys = self.keys
        parallelism = queries.sparkSession.sparkContext.defaultParallelism
        sizes = stage(aggregate(queries, self.cell, "count(*) AS _size"))
        total_rows = sizes.selectExpr("nvl(sum(_size), 0)").first()[0]
        chunk_size = min(
            CELL_ROWS.of(queries),
            max(get_max_batch_rows(queries), math.ceil(total_rows / parallelism)),
        )
        # Assign a key's chunks to tasks round-robin; hash partitioning could make them collide.
        first_chunk_sql = (
            f"hash({', '.join(keys)}) + sum(_chunks) {over(keys, ['_cell'])} - _chunks"
        )
        chunk_counts = assign(sizes, _chunks=f"ceil(_size / {chunk_size})")
        chunk_ranges = chunk_counts.selectExpr(
            *self.cell, "_chunks", f"{first_chunk_sql} AS _first"
        )
        range_id_sql = f"pos DIV {max(chunk_size // _RANGES_PER_CHUNK, 1)}"
        chunk_id_sql = f"_first + pmod(xxhash64({range_id_sql}), _chunks) AS _chunk"
        chunked = join_lookup(queries, chunk_ranges, self.cell).selectExpr(
            *queries.columns, chunk_id_sql
        )
        num_tasks = max(
            parallelism, math.ceil(2 * total_rows / max(chunk_size, _MIN_ROWS_PER_TASK))
        )
        bundles = bundle_rows(chunked, [*self.cell, "_chunk"])
        return bundles.repartitionById(
            num_tasks, F.expr(f"int(pmod(_chunk, {num_tasks}))")
        )

    def search_tree(
        self, queries: Rows, cells: DataFrame, levels: list[DataFrame]
    ) -> DataFrame:
        home_results = self.cached(
            self.search(self.descend(queries, levels), cells, ["_cell", "vector"])
        )
        radius_join = replace(self, keep=())
        radius_queries = home_results.selectExpr(
            *radius_join.query,
            "vector",
            "_lot",
            "'' AS _cell",
            "_cell AS _home",
            f"coalesce(get(distances, {self.k - 1}), double('inf')) AS _radius",
        )
        radius_results = radius_join.search(
            self.descend(radius_queries.where("_home != ''"), levels), cells
        )
        return home_results.drop("_cell", "vector").unionByName(
            radius_results, allowMissingColumns=True
        )

    def _plan_regions(self, oversized: DataFrame, max_cell_rows: int) -> DataFrame:
        """Partition each oversized cell into regions with roughly equal row counts."""
        cell_keys, space = self.cell, self.space

        def split_cell(sample: pa.Table) -> pa.Table:
            points = matrix(sample.sort_by("pos")["vector"])
            child_fraction = max(
                0.9 * max_cell_rows / sample["_size"][0].as_py(), 1 / _MAX_CHILDREN
            )
            frame = space.frame(points)
            _, low, high = zip(
                *boxes.partition_space(
                    space.place(points, frame), int(child_fraction * len(points))
                )
            )
            children = append_columns(
                sample.select(cell_keys).take([0] * len(low)),
                _child=np.arange(len(low)),
                _frame=matrix_to_list_array(np.tile(frame.ravel(), (len(low), 1))),
                _low=matrix_to_list_array(np.array(low)),
                _high=matrix_to_list_array(np.array(high)),
            )
            return children if len(children) > 1 else children.slice(0, 0)

        # The sample only determines the cell boundaries; every point is assigned to a cell later.
        sample = oversized.where(f"pmod(xxhash64(_cell, pos), _size) < {_SAMPLE_ROWS}")
        extra_fields = "_child bigint, _frame array<double>, _low array<double>, _high array<double>"
        return sample.groupBy(*cell_keys).applyInArrow(
            split_cell, build_schema_ddl(sample, cell_keys, extra_fields)
        )

    def _shrink(
        self, regions: DataFrame, points: DataFrame, dimensions: int
    ) -> DataFrame:
        """Replace each region with the bounding box of the points it contains."""
        cell_keys = self.cell
        space = self.space
        tree = self._small_tree([regions])
        schema = build_schema_ddl(regions, [*cell_keys, "_child", "_low", "_high"])

        def compute_partition_extents(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for rows in map(pa.table, batches):
                for key, group in _group_by_cell(rows, cell_keys):
                    if key in tree:
                        yield from tree[key].extents(group, cell_keys).to_batches()

        def compute_batch_extents(batch: pa.Table, children: pa.Table) -> pa.Table:
            return _ChildBoxes.of(space, children).extents(batch, cell_keys)

        def build_bound_sql(agg_func: str, column: str) -> str:
            return (
                array_literal(
                    f"{agg_func}(get({column}, {i}))" for i in range(dimensions)
                )
                + f" AS {column}"
            )

        if tree is None:
            extents = Chunks(points, regions, cell_keys).apply(
                compute_batch_extents, schema
            )
        else:
            extents = points.mapInArrow(compute_partition_extents, schema)
        child_keys = [*cell_keys, "_child"]
        bounds = aggregate(
            extents,
            child_keys,
            build_bound_sql("min", "_low"),
            build_bound_sql("max", "_high"),
        )
        return bounds.join(regions.drop("_low", "_high"), child_keys)

    def _small_tree(self, levels: list[DataFrame]) -> dict[tuple, _ChildBoxes] | None:
        """Collect each split cell's children, or return None if too many to send to every task."""
        max_boxes = BLOCK_ROWS.of(levels[0]) // _BLOCK_ROWS_PER_BOX
        collected = reduce(DataFrame.unionByName, levels).limit(max_boxes + 1).toArrow()
        if len(collected) > max_boxes:
            return None
        return {
            key: _ChildBoxes.of(self.space, children)
            for key, children in _group_by_cell(collected, self.cell)
        }

    def descend(self, rows: Rows, levels: list[DataFrame]) -> DataFrame:
        """Assign rows to leaf cells, excluding any ``_home`` cell they have already searched.

        A small tree needs no shuffle. Otherwise the rows are joined to it one level at a time.
        """
        if not levels:
            return unpack_rows(rows)
        cell_keys = self.cell
        space = self.space
        columns = rows.columns
        tree = self._small_tree(levels)
        schema = build_schema_ddl(rows, columns)
        unpack = make_unpacker(rows)

        def assign_to_leaves(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for unpacked in chain.from_iterable(map(unpack, map(pa.table, batches))):
                stack = [append_columns(unpacked)]
                while stack:
                    for key, group in _group_by_cell(stack.pop(), cell_keys):
                        if key in tree:
                            stack.append(tree[key].enter(group))
                        else:
                            yield from group.to_batches()

        def assign_to_children(batch: pa.Table, children: pa.Table) -> pa.Table:
            return _ChildBoxes.of(space, children).enter(batch.select(columns))

        if tree is not None:
            return get_backing_df(rows).mapInArrow(
                with_memory_release(assign_to_leaves), schema
            )
        rows = unpack_rows(rows)
        for level in levels:
            leaf_rows = join_lookup(
                rows, level.select(cell_keys).distinct(), cell_keys, "left_anti"
            )
            rows = stage(
                leaf_rows.unionByName(
                    Chunks(rows, level, cell_keys).apply(assign_to_children, schema)
                )
            )
        return rows
