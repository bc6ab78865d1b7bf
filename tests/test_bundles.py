"""Tests that bundles compress rows losslessly and do not depend on arrival order."""

import numpy as np
import pyarrow as pa

from gearwatch.kernels.arrays import pack_rows
from gearwatch.operators.bundles import BUNDLE, bundle_rows, unbundle
from gearwatch.operators.neighbor_lots import NeighborBatches, bundle_neighbor_lists


def test_bundles_compress_vectors_losslessly(spark):
    rng, count = np.random.default_rng(1), 20_000
    vectors = rng.normal(size=(count, 21))
    vectors[:, :7] = vectors[:, :7].round(2) / 0.37
    columns = {
        "cell": np.arange(count) % 2,
        "pos": np.arange(count),
        "vector": pack_rows(vectors),
    }
    table = pa.table(
        columns | {"radius": pa.array(vectors[:, 0], mask=vectors[:, 1] > 0)}
    )
    bundles = bundle_rows(spark.createDataFrame(table), ["cell"]).toArrow()
    assert bundles[BUNDLE].nbytes < 0.75 * vectors.nbytes
    unbundled = list(unbundle(bundles))
    assert [part["cell"].unique().to_pylist() for part in unbundled] == [
        [cell] for cell in bundles["cell"].to_pylist()
    ]
    actual = pa.concat_tables(unbundled).sort_by("pos").select(table.column_names)
    assert actual.to_pydict() == table.to_pydict()


def test_neighbor_lists_match_queries_when_batch_spans_partitions(spark):
    neighbors_df = spark.range(0, 12, numPartitions=3).selectExpr(
        "1 AS key",
        "id * 5 % 12 AS pos",
        "array(100 + id * 5 % 12) AS neighbor_pos",
        "array(1D) AS distances",
        "0L AS _lot",
        "true AS _own",
    )
    batches = NeighborBatches(bundle_neighbor_lists(neighbors_df, ["key"]), ["key"], 1)
    schema = "pos bigint, neighbor_pos array<bigint>"
    merged_df = batches.apply(
        lambda queries: queries.select(["pos", "neighbor_pos"]), schema
    )
    assert dict(merged_df.collect()) == {pos: [100 + pos] for pos in range(12)}
