"""Attach small annotations to rows without shuffling the rows.

A list of documents to drop or lines to remove grows with the corpus, so it cannot be broadcast,
and a regular join would shuffle every text. Instead, annotations are stored by source file and row
index, and each scan task reads only the annotations for its own rows.
"""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from gearwatch.llm.groups import get_partition_count
from gearwatch.llm.ragged import find_run_offsets
from gearwatch.operators.relational import join_staged_lookup
from gearwatch.sources.files import HadoopPath
from gearwatch.staging import register_for_cleanup, new_scratch_path, stage

ROW_LOCATION_COLUMNS = ("_file", "_row")

_ROWS_PER_BLOCK = 2**16
_ROW_GROUP_BYTES = 2**20
_ROW_PRESERVING_PLAN_NODES = ("Project", "Filter", "SubqueryAlias")


def with_row_locations(docs: DataFrame, *columns: Column) -> DataFrame:
    """Select ``columns``, plus ``ROW_LOCATION_COLUMNS`` if ``docs`` is read directly from Parquet."""
    node = plan = docs._jdf.queryExecution().analyzed()
    while node.nodeName() in _ROW_PRESERVING_PLAN_NODES:
        node = node.child()
    if node.nodeName() != "LogicalRelation" or plan.metadataOutput().isEmpty():
        return docs.select(*columns)
    metadata = docs.metadataColumn("_metadata")
    if "row_index" not in docs.select(metadata).schema[0].dataType.names:
        return docs.select(*columns)
    location = F.xxhash64(metadata["file_path"]), metadata["row_index"]
    return docs.select(
        *columns,
        *(column.alias(name) for column, name in zip(location, ROW_LOCATION_COLUMNS)),
    )


def get_location_columns(df: DataFrame) -> list[str]:
    """Return the ``ROW_LOCATION_COLUMNS`` present in ``df``, if any."""
    return [name for name in ROW_LOCATION_COLUMNS if name in df.columns]


def with_annotations(
    df: DataFrame, annotations_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add the ``note`` column from ``annotations_df`` to ``df``, with null for unmatched rows.

    If both have ``ROW_LOCATION_COLUMNS``, annotations are looked up by row location. Otherwise they
    are joined on ``keys``. A join is also used if Arrow cannot open the shared directory.
    The stored annotations are deleted when the enclosing ``temporary_staging`` or
    ``cleanup_staged_tables`` scope exits, so consume the result within that scope.
    """
    spark = df.sparkSession
    scratch_dir = new_scratch_path(df.sparkSession, "notes")
    scratch_path = HadoopPath(spark, scratch_dir)
    if not get_location_columns(df) or not _can_open(scratch_path.uri):
        keys = get_location_columns(df) or keys
        return join_staged_lookup(
            df, stage(annotations_df.select(*keys, "note")), keys, "left", counted="1"
        )

    num_partitions = get_partition_count(df)
    partition_id = F.expr(
        f"int(pmod(xxhash64(_file, _row DIV {_ROWS_PER_BLOCK}), {num_partitions}))"
    )
    partitioned = annotations_df.select(
        partition_id.alias("shelf"), *ROW_LOCATION_COLUMNS, "note"
    ).repartitionById(num_partitions, "shelf")
    writer = partitioned.sortWithinPartitions(
        "shelf", *ROW_LOCATION_COLUMNS
    ).write.partitionBy("shelf")
    writer.option("parquet.block.size", _ROW_GROUP_BYTES).parquet(scratch_dir)
    register_for_cleanup(scratch_path)
    nonempty_partitions = {
        int(part.name.removeprefix("shelf=")) for part in scratch_path.files("shelf=*")
    }
    lookup_udf = _make_annotation_udf(
        scratch_path.uri,
        nonempty_partitions,
        annotations_df.schema.toNullable()["note"].dataType,
    )
    return df.withColumn("note", lookup_udf(partition_id, *ROW_LOCATION_COLUMNS))


def _can_open(uri: str) -> bool:
    try:
        FileSystem.from_uri(uri)
    except (pa.ArrowException, OSError):
        return False
    return True


def _make_annotation_udf(
    uri: str, nonempty_partitions: set[int], annotation_type: DataType
):
    arrow_type = to_arrow_type(annotation_type)

    def read_annotations(
        partition_id: int, file_hash: int, row_indices: pa.Array
    ) -> pa.Array:
        if partition_id not in nonempty_partitions:
            return pa.nulls(len(row_indices), arrow_type)
        file_system, path = FileSystem.from_uri(uri)
        filters = [
            ("_file", "=", file_hash),
            ("_row", ">=", pc.min(row_indices)),
            ("_row", "<=", pc.max(row_indices)),
        ]
        table = pq.read_table(
            f"{path}/shelf={partition_id}",
            filesystem=file_system,
            filters=filters,
            use_threads=False,
        )
        positions = pc.index_in(row_indices, table["_row"].combine_chunks())
        return table["note"].combine_chunks().cast(arrow_type).take(positions)

    @F.arrow_udf(annotation_type)
    def lookup_annotations(
        partition_ids: pa.Array, file_hashes: pa.Array, row_indices: pa.Array
    ) -> pa.Array:
        run_offsets = find_run_offsets(partition_ids.to_numpy(), file_hashes.to_numpy())
        chunks = (
            read_annotations(
                partition_ids[start].as_py(),
                file_hashes[start].as_py(),
                row_indices[start:end],
            )
            for start, end in zip(run_offsets, run_offsets[1:])
        )
        return pa.concat_arrays([pa.nulls(0, arrow_type), *chunks])

    return lookup_annotations.asNondeterministic()
