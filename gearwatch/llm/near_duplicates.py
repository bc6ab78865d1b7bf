"""Near-duplicate detection using ProbMinHash, LSH banding and exact verification.

1. Compute a sketch for each text and deduplicate texts with identical weighted shingles.
2. Bucket together texts whose sketches match in a band.
3. Verify each text against its leader, the most central text in its largest buckets. This resolves
   a group of duplicates of any size with one comparison per member.
4. Split buckets that still contain multiple clusters into bounded tiles. Prefilter on sketches,
   then fetch and verify only the texts with a candidate match. Tiles emit only the edges that
   merge two clusters, never the candidate pairs.

For documents read from Parquet files, only texts that share a bucket are shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gearwatch.llm.components import connected_components, union_components
from gearwatch.llm.groups import map_tiles, replicate_into_tiles, with_group_aggregates
from gearwatch.llm.notes import (
    get_location_columns,
    with_annotations,
    with_row_locations,
)
from gearwatch.llm.ragged import sizes_to_segment_ids, slice_by_cost, concat_ranges
from gearwatch.llm.shingles import Shingles
from gearwatch.llm.texts import (
    CHUNK_BYTES,
    cut,
    get_bytes_and_offsets,
    quoted_col,
    apply_text_kernel,
    sanitize_text,
)
from gearwatch.operators.relational import aggregate, join_staged_lookup
from gearwatch.staging import stage, cleanup_staged_tables

_BAND_MASK = 255
_NUM_TOP_BUCKETS = 3
_PAIRS_PER_BATCH = 2**13
_SHINGLES_PER_BATCH = 2**18
_SCREEN_STDDEVS = 5


@dataclass(frozen=True)
class MinHashSettings:
    """MinHash LSH settings. The default false negative rate at the threshold is about 4e-6.

    ``block_rows`` and ``block_bytes`` limit one side of a tile and do not affect the result.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 32
    band_size: int = 5
    block_rows: int = 1024
    block_bytes: int = 4 * 2**20

    def __post_init__(self) -> None:
        sizes = (
            self.shingle_words,
            self.bands,
            self.band_size,
            self.block_rows,
            self.block_bytes,
        )
        if min(sizes) < 1 or self.bands > _BAND_MASK + 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                f"need positive sizes, 256 bands at most, 0 < threshold <= 1: {self}"
            )

    @property
    def registers(self) -> int:
        return self.bands * self.band_size

    @property
    def least_agreement(self) -> float:
        """Minimum number of matching registers for a pair to be worth verifying."""
        expected = self.registers * self.threshold
        return expected - _SCREEN_STDDEVS * math.sqrt(expected * (1 - self.threshold))


@cleanup_staged_tables
def find_duplicate_clusters(
    docs: DataFrame,
    settings: MinHashSettings = MinHashSettings(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return one row per id: ``doc_id``, ``class_id`` (its cluster's smallest id) and ``kept``.

    Two texts are linked if the probability Jaccard similarity of their count-weighted word shingles
    is at least the threshold; clusters are the connected components. Texts are not truncated. Those
    shorter than a shingle only match texts with the same words, and null, empty and blank texts
    form one cluster. Rows that share an id are treated as one document with the links of all its
    texts; rows with a null id are excluded. Other columns are not read, and empty input produces
    an empty result.
    """
    rows = with_row_locations(
        docs, quoted_col(id_col).alias("id"), sanitize_text(text_col).alias("text")
    )
    rows = rows.where("id IS NOT NULL")
    sketches = stage(_with_minhash_sketches(rows, settings))
    agg_exprs = [
        "min(id) AS id",
        "first(sketch) AS sketch",
        "max(load) AS load",
        "count(*) AS n",
    ]
    unique_docs = stage(aggregate(sketches, ["fingerprint"], *agg_exprs))

    members = stage(_get_bucket_members(unique_docs, settings))
    flagged = _annotate_by_id(
        rows, members.where("place = 1").selectExpr("id", "true AS note")
    )
    texts = stage(flagged.where("note").select("id", "text").distinct())
    leader_links = stage(_link_to_leaders(members, texts, settings))
    remaining_links = _find_remaining_links(
        members, leader_links, unique_docs, texts, settings
    )

    canonical_ids = unique_docs.where("n > 1").selectExpr(
        "fingerprint", "id AS original", "n"
    )
    exact_duplicates = join_staged_lookup(
        sketches.select("id", "fingerprint"),
        canonical_ids,
        ["fingerprint"],
        counted="n",
    )
    roots = connected_components(
        leader_links.union(remaining_links).union(
            exact_duplicates.select("id", "original")
        )
    )
    clusters = sketches.select("id").distinct().join(roots, "id", "left")
    return clusters.selectExpr(
        "id AS doc_id", "coalesce(root, id) AS class_id", "root IS NULL AS kept"
    )


def drop_near_duplicates(
    docs: DataFrame,
    settings: MinHashSettings = MinHashSettings(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep the row with the smallest id in each cluster, breaking ties by the smallest text.

    Rows with a null id are always kept. Columns are unchanged, regardless of their names.
    """
    clusters = find_duplicate_clusters(docs, settings, id_col, text_col).selectExpr(
        "doc_id id", "kept"
    )
    row_struct = F.struct(*map(quoted_col, docs.columns)).alias("row")
    rows = with_row_locations(docs, quoted_col(id_col).alias("id"), row_struct)
    duplicates = clusters.join(rows.groupBy("id").count(), "id").where(
        "NOT kept OR count > 1"
    )
    annotations = stage(
        duplicates.selectExpr("id", "IF(kept, 'repeated', 'dropped') AS note")
    )
    annotated = _annotate_by_id(rows, annotations)
    unique_rows = annotated.where("note IS NULL").select("row.*")
    if annotations.where("note = 'repeated'").isEmpty():
        return unique_rows
    row_number = F.row_number().over(
        Window.partitionBy("id").orderBy(F.col("row")[text_col])
    )
    ranked = annotated.where("note = 'repeated'").withColumn("turn", row_number)
    return unique_rows.union(ranked.where("turn = 1").select("row.*"))


def _annotate_by_id(rows: DataFrame, annotations: DataFrame) -> DataFrame:
    """Add each id's ``note`` to ``rows``. Only the ids are read to resolve row locations."""
    if location_cols := get_location_columns(rows):
        annotations = join_staged_lookup(
            rows.select("id", *location_cols), annotations, ["id"]
        )
    return with_annotations(rows, annotations, ["id"])


def _with_minhash_sketches(rows: DataFrame, settings: MinHashSettings) -> DataFrame:
    def compute_sketches(texts: pa.Array) -> pa.Array:
        shingles = Shingles(texts, settings.shingle_words)
        sketch_bytes = shingles.sketches(settings.registers).view(np.uint8)
        packed = cut(
            sketch_bytes.ravel(),
            np.arange(len(sketch_bytes) + 1) * sketch_bytes.shape[1],
        ).cast(pa.binary())
        fields = [pa.array(shingles.fingerprints(), pa.binary()), packed]
        return pa.StructArray.from_arrays(fields, ["fingerprint", "sketch"])

    sketch_struct = apply_text_kernel(
        compute_sketches,
        pa.struct({"fingerprint": pa.binary(), "sketch": pa.binary()}),
        "text",
    )
    load = F.greatest(
        F.octet_length("text") / settings.block_bytes, F.lit(1 / settings.block_rows)
    )
    return rows.withColumn("found", sketch_struct).select(
        "id", load.alias("load"), "found.*"
    )


def _get_bucket_members(unique_docs: DataFrame, settings: MinHashSettings) -> DataFrame:
    """Return the members of LSH buckets that contain more than one text.

    A text's ``centrality`` is the total size of its buckets, and ``place`` ranks them by size.
    """
    band_bytes = 2 * settings.band_size
    band_expr = f"substring(sketch, band * {band_bytes} + 1, {band_bytes})"
    banded = unique_docs.selectExpr(
        "*", f"explode(sequence(0, {settings.bands - 1})) AS band"
    )
    banded = banded.selectExpr(
        "id", f"xxhash64({band_expr}) & ~{_BAND_MASK} | band AS bucket"
    )
    members = with_group_aggregates(banded, ["bucket"], having="n_rows > 1")
    centrality = "sum(n_rows) OVER (PARTITION BY id) AS centrality"
    bucket_rank = (
        "row_number() OVER (PARTITION BY id ORDER BY n_rows DESC, bucket) AS place"
    )
    return members.selectExpr("bucket", "id", centrality, bucket_rank)


def _link_to_leaders(
    members: DataFrame, texts: DataFrame, settings: MinHashSettings
) -> DataFrame:
    """Return ``id`` and ``leader`` for texts similar to the most central text in their buckets."""

    def verify_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = sum(
                np.diff(get_bytes_and_offsets(batch[side])[1]) + 8
                for side in ("text", "leader_text")
            )
            for pairs in (batch[chunk] for chunk in slice_by_cost(sizes, CHUNK_BYTES)):
                pair_texts = pa.concat_arrays([pairs["text"], pairs["leader_text"]])
                shingles = Shingles(pair_texts, settings.shingle_words)
                indices = np.arange(len(pairs))
                is_similar = shingles.are_similar(
                    indices, indices + len(pairs), settings.threshold
                )
                yield pairs.select(["id", "leader"]).filter(is_similar)

    is_top_bucket = f"place <= {_NUM_TOP_BUCKETS}"
    agg_exprs = (
        "max(struct(centrality, id)) AS best",
        f"count_if({is_top_bucket}) AS askers",
    )
    leaders = stage(aggregate(members, ["bucket"], *agg_exprs).where("askers > 0"))
    candidates = join_staged_lookup(
        members.where(is_top_bucket), leaders, ["bucket"], counted="askers"
    )
    assignments = stage(
        aggregate(candidates, ["id"], "max(best).id AS leader").where("id != leader")
    )
    pairs = join_staged_lookup(
        assignments, texts.toDF("leader", "leader_text"), ["leader"]
    )
    return pairs.join(texts, "id").mapInArrow(verify_pairs, assignments.schema)


def _find_remaining_links(
    members: DataFrame,
    leader_links: DataFrame,
    unique_docs: DataFrame,
    texts: DataFrame,
    settings: MinHashSettings,
) -> DataFrame:
    """Find links between clusters, identified by ``label``, that the leader pass did not merge."""

    def filter_candidates(
        rows: pa.RecordBatch, offsets: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        sketches = (
            get_bytes_and_offsets(rows["sketch"])[0]
            .view(np.uint16)
            .reshape(len(rows), -1)
        )
        is_candidate = np.zeros(len(rows), bool)
        for left, right in _iter_candidate_pairs(rows, offsets, sketches, settings):
            is_candidate[left] = is_candidate[right] = True
        yield rows.drop_columns("sketch").filter(is_candidate)

    def verify_candidates(
        rows: pa.RecordBatch, offsets: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        shingles = Shingles(rows["text"], settings.shingle_words)
        sketches = shingles.sketches(settings.registers)
        labels = rows["label"].dictionary_encode()
        clusters = labels.indices.to_numpy()
        roots = np.arange(len(labels.dictionary))
        for left, right in _iter_candidate_pairs(rows, offsets, sketches, settings):
            for chunk in slice_by_cost(shingles.sizes[left], _SHINGLES_PER_BATCH):
                is_unmerged = (
                    roots[clusters[left[chunk]]] != roots[clusters[right[chunk]]]
                )
                a = left[chunk][is_unmerged]
                b = right[chunk][is_unmerged]
                is_similar = shingles.are_similar(a, b, settings.threshold)
                union_components(
                    roots, clusters[a[is_similar]], clusters[b[is_similar]]
                )
        links = pa.record_batch(
            {"id": labels.dictionary, "leader": labels.dictionary.take(roots)}
        )
        yield links.filter(roots != np.arange(len(roots)))

    tiles = replicate_into_tiles(
        _get_unresolved_members(members, leader_links, unique_docs),
        active="label != core",
    ).drop("core")
    candidates = map_tiles(
        tiles, ["bucket"], filter_candidates, tiles.drop("sketch").schema
    )
    return map_tiles(
        candidates.join(texts, "id"), ["bucket"], verify_candidates, leader_links.schema
    )


def _get_unresolved_members(
    members: DataFrame, leader_links: DataFrame, unique_docs: DataFrame
) -> DataFrame:
    """Return the members of buckets with multiple labels. The highest-load label, ``core``, has
    many members in a bucket of duplicates, and these need not be compared with each other.
    """
    loads = aggregate(unique_docs, ["id"], "sum(load) AS load")
    joined = members.join(loads, "id").join(leader_links, "id", "left")
    labelled = stage(
        joined.selectExpr("bucket", "id", "load", "nvl(leader, id) AS label")
    )
    clusters = aggregate(
        labelled, ["bucket", "label"], "sum(load) AS load", "count(*) AS n"
    )
    buckets = aggregate(
        clusters,
        ["bucket"],
        "max_by(label, load) AS core",
        "max(load) AS passive_load",
        "sum(load) - max(load) AS active_load",
        "sum(n) AS n",
    ).where("active_load > 0")
    unresolved = join_staged_lookup(labelled, stage(buckets), ["bucket"], counted="n")
    return unresolved.drop("n").join(unique_docs.select("id", "sketch"), "id")


def _iter_candidate_pairs(
    rows: pa.RecordBatch,
    offsets: np.ndarray,
    sketches: np.ndarray,
    settings: MinHashSettings,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield index pairs of rows in a tile that have different labels and similar sketches.

    Each pair is emitted only for its first matching band.
    """
    block, low, high = (rows[name].to_numpy() for name in ("block", "low", "high"))
    labels = rows["label"].dictionary_encode().indices.to_numpy()
    bands = rows["bucket"].to_numpy() & _BAND_MASK
    tile_ids = sizes_to_segment_ids(np.diff(offsets))
    indices = np.arange(len(rows))
    high_starts = offsets[:-1] + np.add.reduceat(
        block == low, offsets[:-1], dtype=np.int64
    )
    right_starts = np.where(low == high, indices + 1, high_starts[tile_ids])
    pair_counts = np.where(block == low, offsets[1:][tile_ids] - right_starts, 0)
    for chunk in slice_by_cost(pair_counts, _PAIRS_PER_BATCH):
        left = np.repeat(indices[chunk], pair_counts[chunk])
        right = concat_ranges(right_starts[chunk], pair_counts[chunk])
        register_matches = sketches[left] == sketches[right]
        candidates = (
            register_matches.sum(axis=1, dtype=np.int32) >= settings.least_agreement
        )
        candidates = np.flatnonzero(candidates & (labels[left] != labels[right]))
        band_matches = (
            register_matches[candidates]
            .reshape(-1, settings.bands, settings.band_size)
            .all(axis=2)
        )
        selected = candidates[band_matches.argmax(axis=1) == bands[left[candidates]]]
        yield left[selected], right[selected]
