"""Text quality scoring, learned from pairwise preferences with the Bradley-Terry (1952) model.

Each text has a strength, a weighted sum of its features, and is preferred over another with
probability ``sigmoid(difference of strengths)``. The weights minimize the logistic loss on the
feature differences of the training pairs. Preferences define a ranking but no threshold between
good and bad, so the threshold is set at a quantile of the strengths.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gearwatch.llm.text_features import N_FEATURES, extract_text_features
from gearwatch.llm.texts import (
    cut,
    get_bytes_and_offsets,
    quoted_col,
    apply_text_kernel,
)
from gearwatch.operators.ordering import with_position
from gearwatch.operators.quantiles import exact_quantile
from gearwatch.operators.relational import (
    aggregate,
    assign,
    join_lookup,
    join_staged_lookup,
)
from gearwatch.staging import stage, temporary_staging, cleanup_staged_tables

_MAX_ITERATIONS = 40
_CONVERGENCE_TOLERANCE = 1e-7


@cleanup_staged_tables
def preferences_from_labels(
    labels: DataFrame,
    examples_per_label: int | None = 20_000,
    opponents: int = 4,
    id_col: str = "doc_id",
    label_col: str = "quality",
) -> DataFrame:
    """Build preference pairs of ids, where ``better`` has label 1 and ``worse`` has label 0.

    Up to ``examples_per_label`` ids per label are sampled by hash; ``None`` uses all of them.
    Each majority-class id is paired round-robin with ``opponents`` minority-class ids, so the pair
    count grows linearly with the ids. Rows with a null id or any other label are ignored, and
    duplicates count once. The result is empty unless both labels are present.
    """
    if opponents < 1 or (examples_per_label is not None and examples_per_label < 1):
        raise ValueError("examples_per_label and opponents must be positive")
    hashed = assign(_clean_labels(labels, id_col, label_col), draw="xxhash64(doc_id)")
    ranked = with_position(hashed, ["label"], ["draw", "doc_id"])
    examples = stage(ranked.where(F.col("pos") < (examples_per_label or math.inf)))
    label_counts = dict(examples.groupBy("label").count().collect())
    if len(label_counts) < 2:
        return examples.selectExpr("doc_id AS better", "doc_id AS worse").limit(0)

    minority_label = min(label_counts, key=lambda label: (label_counts[label], label))
    offsets_expr = f"explode(sequence(0, {min(opponents, label_counts[minority_label]) - 1})) AS turn"
    majority = examples.where(f"label != {minority_label}").selectExpr(
        "doc_id", "pos", offsets_expr
    )
    keyed_majority = majority.selectExpr(
        "doc_id", f"(pos + turn) % {label_counts[minority_label]} AS pos"
    )
    minority = examples.where(f"label = {minority_label}").selectExpr(
        "pos", "doc_id AS opponent"
    )
    better_col, worse_col = (
        ("opponent", "doc_id") if minority_label else ("doc_id", "opponent")
    )
    pairs = join_staged_lookup(keyed_majority, minority, ["pos"])
    return stage(pairs.selectExpr(f"{better_col} AS better", f"{worse_col} AS worse"))


def fit_weights(
    docs: DataFrame,
    preferences: DataFrame,
    ridge: float = 1e-4,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> np.ndarray:
    """Fit feature weights to ``preferences`` (``better``, ``worse``) using Newton's method.

    Each iteration scans the staged pairs and returns one gradient and one Hessian to the driver.
    Duplicate pairs count each time, and contradictory pairs are allowed. Pairs with an id missing
    from ``docs`` are ignored; if there are no pairs, all weights are 0. When rows share an id, one
    is chosen deterministically.
    """
    if not ridge > 0:
        raise ValueError(f"the ridge penalty must be positive, got {ridge}")
    with temporary_staging():
        pairs = _build_pair_features(docs, preferences, id_col, text_col)
        weights, step, best_loss = np.zeros(N_FEATURES), np.zeros(N_FEATURES), math.inf
        for _ in range(_MAX_ITERATIONS):
            loss, gradient, hessian = _compute_loss_and_derivatives(
                pairs, weights - step, ridge
            )
            if loss > best_loss:
                step /= 2
                continue
            weights, best_loss, step = (
                weights - step,
                loss,
                np.linalg.solve(hessian, gradient),
            )
            if step @ gradient < _CONVERGENCE_TOLERANCE:
                break
    return weights


def quality_score(text: Column | str, weights: np.ndarray) -> Column:
    """Return a text's Bradley-Terry strength; higher is better. Null or empty text scores 0.

    Texts are never truncated, and identical texts get identical scores. Rows are scored
    independently, so duplicate rows, empty input and other columns need no special handling.
    """

    def score_batch(texts: pa.Array) -> pa.Array:
        return pa.array((extract_text_features(texts) * weights).sum(axis=1))

    return apply_text_kernel(score_batch, pa.float64(), text)


def compute_pairwise_accuracy(
    scores: DataFrame, preferences: DataFrame, id_col: str = "doc_id"
) -> float | None:
    """Return the fraction of ``preferences`` that ``strength`` ranks correctly. Ties count as 0.5.

    Use this on held-out pairs to evaluate a ranking that has no ground-truth labels.
    Duplicate pairs count each time, and duplicate ids use their maximum strength. Pairs with an id
    that has no strength are ignored; returns ``None`` if no pairs remain.
    """
    with temporary_staging():
        rows = scores.select(quoted_col(id_col).alias("id"), "strength")
        score_lookup = stage(aggregate(rows, ["id"], "max(strength) AS strength"))
        pairs = preferences.select("better", "worse")
        for side in ("better", "worse"):
            pairs = join_staged_lookup(
                pairs, score_lookup.toDF(side, f"{side}_strength"), [side]
            )
        return pairs.selectExpr(
            "avg((1 + sign(better_strength - worse_strength)) / 2)"
        ).first()[0]


def compute_threshold(scores: DataFrame, drop_fraction: float) -> float:
    """Return the exact quantile of materialized ``strength`` with ``drop_fraction`` of rows below.

    The threshold lies midway between two rows; rows equal to it do not count as below. It is
    infinite for fractions 0 and 1, and 0 for empty input.
    """
    if not 0 <= drop_fraction <= 1:
        raise ValueError(f"the share must lie in [0, 1], got {drop_fraction}")
    n_rows = scores.count()
    rank = drop_fraction * n_rows - 0.5
    if not 0 < rank < n_rows - 1:
        return math.copysign(math.inf, drop_fraction - 0.5) if n_rows else 0.0
    with temporary_staging():
        pooled = scores.selectExpr("0 AS corpus", "strength")
        quantile = exact_quantile(
            pooled, ["corpus"], "strength", rank / (n_rows - 1), "q", n_rows
        )
        return quantile.first().q


def compute_threshold_from_labels(
    scores: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    label_col: str = "quality",
) -> float:
    """Run ``compute_threshold`` on the labelled rows of ``scores``, at their fraction of label 0.

    Applying that fraction to the whole corpus would shift the threshold into one class by the
    sampling error of the labels.
    """
    with temporary_staging():
        rows = scores.select(quoted_col(id_col).alias("doc_id"), "strength")
        labelled = stage(rows.join(_clean_labels(labels, id_col, label_col), "doc_id"))
        return compute_threshold(
            labelled, labelled.selectExpr("nvl(avg(1 - label), 0)").first()[0]
        )


def score(strength_col: Column, threshold: float) -> Column:
    """Return the probability of being preferred over a text whose strength equals ``threshold``."""
    return (1 + F.tanh((strength_col - threshold) / 2)) / 2


def filter_top_quality(
    docs: DataFrame, weights: np.ndarray, keep_fraction: float, text_col: str = "text"
) -> DataFrame:
    """Return the top ``keep_fraction`` of rows by quality score, unchanged and including ties."""
    strength_col = quality_score(text_col, weights)
    with temporary_staging():
        threshold = compute_threshold(
            stage(docs.select(strength_col.alias("strength"))), 1 - keep_fraction
        )
    return docs.where(strength_col >= threshold)


def _clean_labels(labels: DataFrame, id_col: str, label_col: str) -> DataFrame:
    rows = labels.select(
        quoted_col(id_col).alias("doc_id"), quoted_col(label_col).alias("label")
    )
    valid_rows = rows.where("doc_id IS NOT NULL AND double(label) IN (0, 1)")
    return assign(valid_rows, label="int(label)").distinct()


def _build_pair_features(
    docs: DataFrame, preferences: DataFrame, id_col: str, text_col: str
) -> DataFrame:
    """Return the packed features of both texts in each pair. The ids may be arbitrarily skewed."""

    def pack_features(texts: pa.Array) -> pa.Array:
        features = extract_text_features(texts)
        return cut(features.ravel(), np.arange(len(texts) + 1) * 4 * N_FEATURES).cast(
            pa.binary()
        )

    rows = docs.select(
        quoted_col(id_col).alias("id"), quoted_col(text_col).alias("text")
    )
    referenced_ids = preferences.selectExpr(
        "explode(array(better, worse)) AS id"
    ).distinct()
    featurized = join_lookup(rows, referenced_ids, ["id"], "left_semi").select(
        "id", apply_text_kernel(pack_features, pa.binary(), "text").alias("features")
    )
    features = stage(aggregate(featurized, ["id"], "min(features) AS features"))
    pairs = preferences.select("better", "worse")
    for side in ("better", "worse"):
        pairs = join_staged_lookup(
            pairs, features.toDF(side, f"{side}_features"), [side]
        )
    return stage(pairs.select("better_features", "worse_features"))


def _compute_loss_and_derivatives(
    pairs: DataFrame, weights: np.ndarray, ridge: float
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the mean logistic loss plus the ridge penalty, with its gradient and Hessian."""
    offsets = np.cumsum([1, 1, N_FEATURES, N_FEATURES**2])

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(offsets[-1])
        for batch in batches:
            better, worse = (
                get_bytes_and_offsets(column)[0].view(np.float32)
                for column in batch.columns
            )
            differences = np.subtract(better, worse, dtype=float).reshape(
                -1, N_FEATURES
            )
            losses = np.logaddexp(0, -differences @ weights)
            error_prob = -np.expm1(-losses)
            hessian = (differences.T * (error_prob * (1 - error_prob))) @ differences
            sums += np.hstack(
                [len(batch), losses.sum(), -error_prob @ differences, hessian.ravel()]
            )
        nonzero = np.flatnonzero(sums)
        yield pa.record_batch({"place": nonzero, "part": sums[nonzero]})

    totals = (
        pairs.mapInArrow(sum_partition, "place long, part double")
        .groupBy("place")
        .sum("part")
    )
    indices, values = (column.to_numpy() for column in totals.toArrow().columns)
    sums = np.bincount(indices, values, offsets[-1])
    _, loss, gradient, hessian = np.split(sums / max(sums[0], 1), offsets[:-1])
    return (
        loss[0] + ridge / 2 * weights @ weights,
        gradient + ridge * weights,
        hessian.reshape(N_FEATURES, -1) + ridge * np.eye(N_FEATURES),
    )
