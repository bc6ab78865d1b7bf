"""A density model held in Spark's state store, so scoring shuffles input rows, not the model.

The model's points are partitioned into cells once, and each cell is stored under one state key of a
streaming query. The query then serves nearest-neighbor requests: a row routed to a cell gets its
nearest points in that cell, along with their fitted values. Each row searches its home cell first,
then every other cell within the resulting search radius, so the result is exact.

Each state key is processed by a single task, and a backlog or a drifting turbine can route any
number of rows to one cell. To handle this skew, a hot cell's points are fetched from the query and
its rows are salted across as many tasks as needed. Each task gets a replica of the cell, which is
much smaller than the rows it processes.

Requests do not modify the state. Each request batch has a unique ID (``lot``), so a retry after a
restart cannot be confused with leftover data from the first attempt.
"""

from __future__ import annotations

import hashlib
import math
import uuid
from collections.abc import Callable, Iterator, Sequence
from functools import partial, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from gearwatch.kernels.arrays import append_columns, matrix
from gearwatch.kernels.boxes import TIE_DECIMALS
from gearwatch.kernels.outliers import REACHABILITY_EPSILON
from gearwatch.kernels.spaces import MinkowskiSpace
from gearwatch.limits import BLOCK_ROWS, QUERY_ROWS
from gearwatch.models.density import DensityModel
from gearwatch.operators.chunks import build_schema_ddl
from gearwatch.operators.distances import (
    get_distance_metric,
    pack_vectors,
    prepare_search_vectors,
)
from gearwatch.operators.neighbors import assign_cells, build_cell_index
from gearwatch.operators.relational import aggregate, assign, join_staged_lookup
from gearwatch.sources.datasets import OutputFolder
from gearwatch.sources.model_store import ModelStore
from gearwatch.staging import (
    shuffle_cleanup,
    register_for_cleanup,
    stage,
    temporary_staging,
    cleanup_staged_tables,
)

_POINT_COLUMNS = ("positions", "fitted")
_STATE_SCHEMA = "positions binary, fitted binary"
_CANDIDATE_COLUMNS = ("neighbor_pos", "distances", "k_distances", "densities")
_POINTS_PER_PARTITION = 4_000_000
# Score a backlog in waves of this many tasks' worth of requests to bound the message volume.
_TASKS_PER_WAVE = 40
# RocksDB keeps cells on executor disk, off the heap; changelog checkpoints upload only the changes.
_STREAM_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.pollingDelay": "50ms",
    # Keep Arrow batches small, since any row sent to Python may contain an entire cell.
    "spark.sql.execution.arrow.maxRecordsPerBatch": 256,
}


class StatefulModel:
    """Produces the same scores as ``model``, with separate state per saved model in ``folder``."""

    def __init__(self, model: DensityModel, folder: OutputFolder):
        model_hash = hashlib.sha256(
            repr(sorted(model.points.inputFiles())).encode()
        ).hexdigest()
        self._model = model
        self._folder = folder / model_hash[:16]
        self._keys = list(model.keys)
        self._metric = model.settings.metric
        self._wanted = model.settings.n_neighbors + 1
        space = get_distance_metric(self._metric).space
        self._offer = partial(
            _find_neighbor_candidates, space, self._wanted, self._keys
        )
        self._levels: list[DataFrame] = []
        self.query: StreamingQuery | None = None

    def open(self) -> None:
        """Start the stateful query. The model is read only once, to initialize the state."""
        if self.query and self.query.isActive:
            return
        store = ModelStore(self._folder / "tree")
        if store.latest() and self._folder.file("checkpoint").exists():
            self.query = self._start(store.require().manifest["partitions"])
        else:
            self._seed(store)
        _, folder, manifest = store.require()
        self._levels = [
            folder.read(f"boxes-{n}.parquet") for n in range(manifest["levels"])
        ]

    def close(self) -> None:
        if self.query:
            self.query.stop()

    def score(self, df: DataFrame, keep: Sequence[str] = ("ts",)) -> DataFrame:
        """Like ``DensityModel.score`` with exact neighbors. Call inside ``temporary_staging``."""
        self.open()
        rows_per_task = QUERY_ROWS.of(df)
        num_waves = math.ceil(df.count() / rows_per_task / _TASKS_PER_WAVE)
        if num_waves <= 1:
            return self._model.flagged(self._scores(df, keep))
        wave_expr = f"pmod(xxhash64({', '.join(self._keys)}, pos DIV {rows_per_task}), {num_waves})"
        with shuffle_cleanup(df.sparkSession):
            wave_scores = [
                cleanup_staged_tables(self._scores)(
                    df.where(f"{wave_expr} = {n}"), keep
                )
                for n in range(num_waves)
            ]
        return self._model.flagged(reduce(DataFrame.union, wave_scores))

    def _scores(self, df: DataFrame, keep: Sequence[str]) -> DataFrame:
        point_keys = [*self._keys, "pos"]
        points = prepare_search_vectors(self._model.standardized(df), self._metric)
        requests = stage(
            pack_vectors(points.selectExpr(*point_keys, *keep, "vector", "'' AS _cell"))
        )
        search = (
            self._ask_or_borrow if requests.count() > QUERY_ROWS.of(df) else self._ask
        )
        responses = search(self._addressed(requests.drop(*keep)))
        if self._levels:
            radius_expr = (
                f"nvl(get(distances, {self._wanted - 1}), double('inf')) AS _radius"
            )
            radii = responses.where("_cell != ''").selectExpr(
                *point_keys, "_cell AS _home", radius_expr
            )
            radius_requests = self._addressed(
                stage(requests.drop(*keep).join(radii, point_keys))
            )
            responses = responses.union(search(radius_requests))
        return stage(
            requests.select(*point_keys, *keep).join(
                self._factors(responses), point_keys
            )
        )

    def _seed(self, store: ModelStore) -> None:
        points = self._model.points
        cell_keys = [*self._keys, "_cell"]

        def serialize_cell(cell: pa.Table) -> pa.Table:
            cell = cell.sort_by("pos")
            fitted = np.column_stack(
                [cell["k_distance"], cell["density"], matrix(cell["vector"])]
            )
            state = {
                "positions": [cell["pos"].to_numpy().tobytes()],
                "fitted": [fitted.tobytes()],
            }
            return append_columns(cell.select(cell_keys)[:1], **state)

        parallelism = points.sparkSession.sparkContext.defaultParallelism
        num_partitions = max(
            parallelism, math.ceil(points.count() / _POINTS_PER_PARTITION)
        )
        self.query = self._start(num_partitions)
        with temporary_staging(), shuffle_cleanup(points.sparkSession):
            fitted = points.select(
                *self._keys, "pos", "vector", "k_distance", "density"
            )
            index_args = self._keys, self._wanted, self._metric, BLOCK_ROWS.of(points)
            cells, levels = build_cell_index(fitted, *index_args)
            self._send(
                cells.groupBy(*cell_keys).applyInArrow(
                    serialize_cell, build_schema_ddl(cells, cell_keys, _STATE_SCHEMA)
                )
            )
            with store.publish(
                {"levels": len(levels), "partitions": num_partitions}
            ) as folder:
                folder.write_all(
                    {f"boxes-{n}.parquet": boxes for n, boxes in enumerate(levels)}
                )

    def _start(self, num_partitions: int) -> StreamingQuery:
        session = self._folder.spark.newSession()
        folder = self._folder
        for key, value in {
            **_STREAM_SETTINGS,
            "spark.sql.shuffle.partitions": num_partitions,
        }.items():
            session.conf.set(key, value)

        def write_responses(responses: DataFrame, _: int) -> None:
            responses.write.mode("append").partitionBy("lot").parquet(
                f"{folder.path}/answers"
            )

        folder.file("inbox").create_folder()
        message_schema = self._columns(
            f"lot string, vector binary, _radius double, {_STATE_SCHEMA}"
        )
        reader = session.readStream.schema(message_schema).option(
            "ignoreMissingFiles", True
        )
        messages_by_cell = reader.parquet(f"{folder.path}/inbox").groupBy(
            *self._keys, "_cell"
        )
        responses = messages_by_cell.applyInPandasWithState(
            partial(_process_cell_messages, self._offer),
            f"{self._answer_columns}, {_STATE_SCHEMA}, lot string",
            _STATE_SCHEMA,
            "append",
            GroupStateTimeout.NoTimeout,
        )
        writer = responses.writeStream.foreachBatch(write_responses)
        return writer.start(checkpointLocation=f"{folder.path}/checkpoint")

    def _columns(self, extra_ddl: str) -> str:
        return build_schema_ddl(
            self._model.points, self._keys, f"_cell string, pos bigint, {extra_ddl}"
        )

    @property
    def _answer_columns(self) -> str:
        values_ddl = ", ".join(
            f"{name} array<double>" for name in _CANDIDATE_COLUMNS[1:]
        )
        return self._columns(f"neighbor_pos array<bigint>, {values_ddl}")

    def _send(self, messages: DataFrame) -> None:
        """Append messages to the query's inbox and block until they are processed."""
        inbox = self._folder.file("inbox")
        existing_files = {file.name for file in inbox.files("part-*")}
        messages.write.mode("append").parquet(f"{self._folder.path}/inbox")
        # Wait twice: the first call may return based on a file listing that predates the write.
        self.query.processAllAvailable()
        self.query.processAllAvailable()
        if not self.query.isActive:
            raise RuntimeError("the query that holds the model has been stopped")
        register_for_cleanup(
            *(file for file in inbox.files("part-*") if file.name not in existing_files)
        )

    def _addressed(self, df: DataFrame) -> DataFrame:
        """Route each row to its home cell or, given a ``_radius``, to the other cells within it."""
        requests = assign_cells(df, self._levels, self._keys, self._metric)
        return (
            requests
            if "_radius" in df.columns
            else assign(requests, _radius="double(NULL)")
        )

    def _ask(self, requests: DataFrame) -> DataFrame:
        """Send requests and return the responses. A null vector fetches the cell's points."""
        request_batch_id = uuid.uuid4().hex
        self._send(assign(requests, lot=f"'{request_batch_id}'"))
        response_dir = self._folder / "answers" / f"lot={request_batch_id}"
        response_dir.file("").create_folder()
        register_for_cleanup(response_dir.file(""))
        reader = self._folder.spark.read.schema(
            f"{self._answer_columns}, {_STATE_SCHEMA}"
        )
        return reader.parquet(response_dir.path)

    def _ask_or_borrow(self, requests: DataFrame) -> DataFrame:
        """Like ``_ask``, but salt requests to hot cells and process them outside the query."""
        cell_keys = [*self._keys, "_cell"]
        requests = stage(requests)
        salt_count_expr = f"ceil(count(*) / {QUERY_ROWS.of(requests)}) AS _salts"
        hot_cells = stage(
            aggregate(requests, cell_keys, salt_count_expr).where("_salts > 1")
        )
        tagged_requests = join_staged_lookup(
            requests, hot_cells, cell_keys, "left", spread_by=["pos"]
        )
        unsalted_requests = tagged_requests.where("_salts IS NULL").drop("_salts")
        responses = self._ask(
            unsalted_requests.unionByName(
                hot_cells.select(*cell_keys), allowMissingColumns=True
            )
        )

        hot_cell_points = (
            responses.where("pos IS NULL")
            .select(*cell_keys, *_POINT_COLUMNS)
            .join(hot_cells, cell_keys)
        )
        replicas = assign(
            stage(hot_cell_points), _salt="explode(sequence(0, _salts - 1))"
        )
        salted_requests = assign(
            tagged_requests.where("_salts > 1"), _salt="pmod(xxhash64(pos), _salts)"
        )
        shards = salted_requests.groupBy(*cell_keys, "_salt").cogroup(
            replicas.groupBy(*cell_keys, "_salt")
        )
        shard_responses = shards.applyInPandas(
            partial(_search_cell_shard, self._offer), self._answer_columns
        )
        return (
            responses.where("pos IS NOT NULL")
            .drop(*_POINT_COLUMNS)
            .union(stage(shard_responses))
        )

    def _factors(self, responses: DataFrame) -> DataFrame:
        """Merge the neighbor candidates from all cells and compute local outlier factors.

        The farthest neighbor is always dropped, matching a model fitted on very few points.
        """
        point_keys = [*self._keys, "pos"]
        distance_expr = get_distance_metric(self._metric).from_searched("d")
        candidates_expr = f"""transform(distances, (d, i) -> named_struct(
            'tie', rint(d * 1e{TIE_DECIMALS}), 'pos', neighbor_pos[i],
            'reach', greatest({distance_expr}, k_distances[i]), 'density', densities[i]))"""
        top_k_expr = f"slice(sort_array(flatten(collect_list({candidates_expr}))), 1, {self._wanted}) AS best"
        neighbors = assign(
            aggregate(responses, point_keys, top_k_expr),
            best="slice(best, 1, size(best) - 1)",
        )

        def build_mean_expr(field: str) -> str:
            return f"aggregate(best.{field}, 0D, (total, x) -> total + x) / size(best)"

        lof_expr = f"{build_mean_expr('density')} * ({REACHABILITY_EPSILON} + {build_mean_expr('reach')})"
        return neighbors.selectExpr(*point_keys, f"{lof_expr} AS anomaly_score")


def _process_cell_messages(
    offer: Callable, _: tuple, messages: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Handle a cell's messages: initialize its state, search for neighbors, or fetch all points."""
    for chunk in messages:
        for init_message in chunk[chunk["lot"].isna()].itertuples():
            state.update((init_message.positions, init_message.fitted))
        if not state.exists:
            continue
        search_requests = chunk[chunk["vector"].notna()]
        if not search_requests.empty:
            yield offer(search_requests, *state.get).join(
                search_requests[[*_POINT_COLUMNS, "lot"]]
            )
        fetch_requests = chunk[chunk["lot"].notna() & chunk["vector"].isna()]
        if not fetch_requests.empty:
            payload = dict.fromkeys(_CANDIDATE_COLUMNS) | dict(
                zip(_POINT_COLUMNS, state.get)
            )
            columns = {
                n: pd.Series([v] * len(fetch_requests), fetch_requests.index, object)
                for n, v in payload.items()
            }
            yield fetch_requests.drop(columns=["vector", "_radius"]).assign(**columns)


def _search_cell_shard(
    offer: Callable, asked: pd.DataFrame, cell: pd.DataFrame
) -> pd.DataFrame:
    return (
        pd.DataFrame()
        if asked.empty
        else offer(asked, *cell.iloc[0][list(_POINT_COLUMNS)])
    )


def _find_neighbor_candidates(
    space: MinkowskiSpace, k: int, keys: list[str], asked: pd.DataFrame, *points: bytes
) -> pd.DataFrame:
    """Return a cell's ``k`` nearest points per request, omitting requests with none in radius."""
    positions = np.frombuffer(points[0], np.int64)
    fitted = np.frombuffer(points[1]).reshape(len(positions), -1)
    vectors = np.frombuffer(b"".join(asked["vector"])).reshape(len(asked), -1)
    radius = asked["_radius"].to_numpy(float, na_value=np.inf)
    indices, distances = space.nearest(
        vectors, np.ascontiguousarray(fitted[:, 2:]), k, radius
    )
    neighbor_counts = (indices >= 0).sum(axis=1)
    candidate_arrays = (
        positions[indices],
        distances,
        fitted[indices, 0],
        fitted[indices, 1],
    )
    candidates = {
        name: pd.Series(
            [row[:count] for row, count in zip(values, neighbor_counts)],
            asked.index,
            object,
        )
        for name, values in zip(_CANDIDATE_COLUMNS, candidate_arrays)
    }
    return asked[[*keys, "_cell", "pos"]].assign(**candidates)[neighbor_counts > 0]
