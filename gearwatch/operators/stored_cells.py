"""Nearest-neighbour search cells, written once to the shared checkpoint directory.

A query may have neighbours in many cells, and that number grows with the length of its series. To
avoid shuffling a copy of the query to each cell, its task reads the candidate cells one at a time.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSelector, FileSystem
from pyspark.sql import DataFrame

from gearwatch.operators.bundles import bundle_rows, unbundle
from gearwatch.operators.relational import assign
from gearwatch.sources.files import HadoopPath
from gearwatch.staging import register_for_cleanup, new_scratch_path

FOLDER_COLUMN = "_folder"

_CELL_NAME_SQL = "concat('cell', replace(string(_cell), '/', '-'))"


def with_folder(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``FOLDER_COLUMN``, a hash of the key that names the partition directory for its cells."""
    return assign(
        df, **{FOLDER_COLUMN: f"sha2(to_json(struct({', '.join(keys)})), 256)"}
    )


@dataclass(frozen=True)
class StoredCells:
    """Executor-side reader for each key's points by cell and the bounding boxes of its tree."""

    store: FileSystem
    root: str

    def boxes(self, folder: str) -> pa.Table:
        """Read the bounding boxes at all tree levels for a key with multiple cells."""
        return pa.concat_tables(
            self._read(f"boxes/{FOLDER_COLUMN}={folder}"), promote_options="default"
        )

    def points(self, folder: str, cell: str) -> Iterator[pa.Table]:
        """Yield a cell's points, one bundle at a time."""
        for bundles in self._read(
            f"points/{FOLDER_COLUMN}={folder}/_part=cell{cell.replace('/', '-')}"
        ):
            yield from unbundle(bundles)

    def clusters(self, folder: str, cell: str) -> pa.Table:
        """Read the clusters within a cell."""
        return pa.concat_tables(
            self._read(f"clusters/{FOLDER_COLUMN}={folder}/_part=cell{cell}")
        )

    def _read(self, path: str) -> Iterator[pa.Table]:
        for file_info in self.store.get_file_info(FileSelector(f"{self.root}/{path}")):
            if file_info.extension == "parquet":
                with self.store.open_input_file(file_info.path) as input_file:
                    yield pq.ParquetFile(input_file).read(use_threads=False)


def store_cells(
    cells: DataFrame,
    levels: list[DataFrame],
    keys: Sequence[str],
    clusters: DataFrame | None = None,
) -> StoredCells | None:
    """Write the cells as partitioned Parquet and return a reader for them.

    Return None without writing if Arrow cannot open the checkpoint directory.
    """
    scratch_dir = new_scratch_path(cells.sparkSession, "cells")
    target_path = HadoopPath(cells.sparkSession, scratch_dir)
    try:
        filesystem, root = FileSystem.from_uri(target_path.uri)
    except (pa.ArrowException, OSError):
        return None
    register_for_cleanup(target_path)
    bundles_df = with_folder(bundle_rows(cells, [*keys, "_cell"]), keys)
    points_df = assign(bundles_df, _part=_CELL_NAME_SQL)
    writer = points_df.write.option("parquet.enable.dictionary", "false").partitionBy(
        FOLDER_COLUMN, "_part"
    )
    writer.parquet(f"{scratch_dir}/points", compression="none")
    if levels:
        boxes_df = with_folder(reduce(DataFrame.unionByName, levels), keys)
        boxes_df.write.partitionBy(FOLDER_COLUMN).parquet(f"{scratch_dir}/boxes")
    if clusters is not None:
        cell_clusters_df = assign(with_folder(clusters, keys), _part=_CELL_NAME_SQL)
        cell_clusters_df.write.partitionBy(FOLDER_COLUMN, "_part").parquet(
            f"{scratch_dir}/clusters"
        )
    return StoredCells(filesystem, root)
