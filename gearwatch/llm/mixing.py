"""Mix data sources to target weights by upsampling and downsampling their documents.

Build a source table with ``compute_source_sizes`` and one of the weighting functions.
``compute_mixing_rates`` then derives a sampling rate per source, ``with_best_draws`` selects random
draws that come close to the target sizes, and ``resample_documents`` applies them. Any number of
sources is supported: they stay in a DataFrame and only aggregates are collected to the driver.
A null source is treated like any other source.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gearwatch.functions.literals import double_literal
from gearwatch.llm.texts import quoted_col
from gearwatch.operators.ordering import with_position
from gearwatch.operators.relational import aggregate, join_staged_lookup
from gearwatch.staging import stage

MAX_DRAWS = 1024

_SOURCE_KEY = ["unnamed", "name"]
_HASH_HEX_DIGITS = 13
# Double hashing gives each row any number of uniform draws, each independent of other rows' draws.
_UNIFORM_EXPR = (
    f"(origin + draw * stride) % {16**_HASH_HEX_DIGITS} / {16**_HASH_HEX_DIGITS}"
)
_COPY_COUNT_EXPR = f"floor(rate) + int({_UNIFORM_EXPR} < rate - floor(rate))"


def word_count(text: Column) -> Column:
    """Count the words separated by ASCII whitespace. Null text counts as 0."""
    num_words = F.regexp_count(text.cast("string"), F.lit(r"[^\x20\x09-\x0D]+"))
    return F.coalesce(num_words, F.lit(0)).cast("long")


def compute_source_sizes(
    docs: DataFrame, size: Column, source_col: str = "source"
) -> DataFrame:
    """Return ``source_size`` and ``source_rows`` per ``source``. ``size`` may be words or tokens."""
    doc_sizes = docs.select(
        quoted_col(source_col).cast("string").alias("source"), size.alias("size")
    )
    agg_exprs = [F.coalesce(F.sum("size"), F.lit(0)), F.count("*")]
    return stage(
        doc_sizes.groupBy("source")
        .agg(*agg_exprs)
        .toDF("source", "source_size", "source_rows")
    )


def with_named_weights(
    sources: DataFrame, weights: Mapping[str | None, float], default_weight: float = 0.0
) -> DataFrame:
    """Add each source's ``weight`` from a mapping. Unlisted sources get ``default_weight``."""
    weight_rows = [(source, float(weight)) for source, weight in weights.items()]
    weights_df = sources.sparkSession.createDataFrame(
        weight_rows, "name string, weight double"
    )
    joined = sources.join(weights_df, F.col("source").eqNullSafe(F.col("name")), "left")
    return joined.drop("name").fillna({"weight": float(default_weight)})


def with_cycled_weights(sources: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Add ``weight`` by cycling ``weights`` over the sources in code point order, nulls last."""
    keyed = sources.selectExpr("*", "0 AS corpus", "source IS NULL AS unnamed")
    ranked = with_position(keyed, ["corpus"], ["unnamed", "source"])
    weight = F.get(
        F.lit([float(w) for w in weights]), (F.col("pos") % len(weights)).cast("int")
    )
    return ranked.select(*sources.columns, weight.alias("weight"))


def compute_mixing_rates(
    sources: DataFrame, fraction: float = 1.0, max_rate: float = 3.0
) -> DataFrame:
    """Add each source's ``target`` size and the sampling ``rate`` needed to reach it.

    A ``fraction`` of the total size is allocated in proportion to weight. Each target is capped at
    ``max_rate`` times the source's size, and the excess is redistributed until no target exceeds its
    cap. Sources with zero size or zero weight get rate 0. ``draw`` is initialized to 0.
    """
    sources = stage(sources)
    total_size, min_weight = sources.agg(F.sum("source_size"), F.min("weight")).first()
    if min(fraction, max_rate, min_weight or 0) < 0:
        raise ValueError(
            "the share, the highest rate and all weights must not be negative"
        )

    weight = F.col("weight")
    size_cap = F.col("source_size") * float(max_rate)
    size_per_weight, prev_n_capped = 0.0, None
    while True:
        is_capped = size_cap <= weight * size_per_weight
        agg_exprs = [
            F.count_if(is_capped),
            F.sum(F.when(is_capped, size_cap)),
            F.sum(F.when(~is_capped, weight)),
        ]
        n_capped, capped_size, uncapped_weight = sources.agg(*agg_exprs).first()
        if n_capped == prev_n_capped or not uncapped_weight:
            break
        prev_n_capped = n_capped
        size_per_weight = max(
            size_per_weight,
            (fraction * total_size - (capped_size or 0)) / uncapped_weight,
        )

    target = F.least(size_cap, weight * size_per_weight)
    rate = F.when(size_cap == 0, 0.0).when(is_capped, float(max_rate))
    rate = rate.otherwise(target / F.col("source_size"))
    return stage(
        sources.withColumns({"target": target, "rate": rate, "draw": F.lit(0)})
    )


def with_best_draws(
    docs: DataFrame,
    rates: DataFrame,
    size: Column,
    draws: int = 64,
    seed: int = 0,
    tolerance: float = 0.01,
    id_col: str = "doc_id",
    source_col: str = "source",
) -> DataFrame:
    """Return ``rates`` with each source's first ``draw`` within the relative ``tolerance`` of its
    target, falling back to the closest of ``draws`` attempts.

    Large sources keep the default draw 0. That draw can be far off when a few long documents
    dominate a source; taking the best of n reduces the error roughly n-fold. The trade-off is bias:
    a document too long for any close draw either never or always gets its extra copy. Ties go to
    the lower draw, and null sizes count as 0. Pass the same ``seed`` to ``resample_documents``.
    """
    if not 1 <= draws <= MAX_DRAWS:
        raise ValueError(f"draws must lie between 1 and {MAX_DRAWS}, got {draws}")
    rows = _join_rates(docs, size.alias("size"), rates, seed, id_col, source_col).drop(
        "draw"
    )
    trials = rows.selectExpr("*", f"explode(sequence(0, {draws - 1})) AS draw")
    abs_error = f"abs(coalesce(sum(size * ({_COPY_COUNT_EXPR})), 0) - max(target))"
    clamped_error = f"round(greatest({abs_error}, {double_literal(tolerance)} * max(target)), 3) AS miss"
    draw_errors = aggregate(trials, [*_SOURCE_KEY, "draw"], clamped_error)
    best_draws = aggregate(
        draw_errors, _SOURCE_KEY, "min(struct(miss, draw)).draw AS draw"
    )
    keyed = rates.drop("draw").select("*", *_build_source_key(F.col("source")))
    return stage(
        keyed.join(best_draws, _SOURCE_KEY, "left")
        .drop(*_SOURCE_KEY)
        .fillna({"draw": 0})
    )


def with_copy_counts(
    docs: DataFrame,
    rates: DataFrame,
    seed: int = 0,
    id_col: str = "doc_id",
    source_col: str = "source",
) -> DataFrame:
    """Return each row of ``docs`` as a ``doc`` struct, with its source's ``source_size``,
    ``target`` and ``rate``, and its number of ``copies`` in the resampled output.

    A row gets ``floor(rate)`` copies, plus one if a hash of the seed, the id and the source's
    ``draw`` is below the fractional part of the rate. Sampling is therefore deterministic, and rows
    of a source with the same id (including null) get the same count. Sources missing from ``rates``
    get no copies. The text is not inspected, and empty input produces an empty result.
    """
    rows = _join_rates(
        docs, F.struct("*").alias("doc"), rates, seed, id_col, source_col
    )
    copies_expr = f"coalesce({_COPY_COUNT_EXPR}, 0) AS copies"
    return rows.selectExpr("doc", "source_size", "target", "rate", copies_expr)


def resample_documents(
    docs: DataFrame,
    rates: DataFrame,
    seed: int = 0,
    id_col: str = "doc_id",
    source_col: str = "source",
) -> DataFrame:
    """Repeat each row of ``docs`` by its count from ``with_copy_counts``, keeping all columns."""
    copy_counts = with_copy_counts(docs, rates, seed, id_col, source_col)
    return copy_counts.selectExpr(
        "doc", "explode(array_repeat(0, int(copies)))"
    ).select("doc.*")


def _build_source_key(source: Column) -> list[Column]:
    return [
        source.isNull().alias("unnamed"),
        F.coalesce(source, F.lit("")).alias("name"),
    ]


def _join_rates(
    docs: DataFrame,
    payload: Column,
    rates: DataFrame,
    seed: int,
    id_col: str,
    source_col: str,
) -> DataFrame:
    """Return each row's ``payload``, ``origin`` and ``stride`` hashes, and source sampling rate."""
    digest = F.md5(
        F.concat_ws(":", F.lit(str(seed)), quoted_col(id_col).cast("string"))
    )
    hashes = [
        F.conv(digest.substr(start, _HASH_HEX_DIGITS), 16, 10).cast("long").alias(name)
        for name, start in (("origin", 1), ("stride", 1 + _HASH_HEX_DIGITS))
    ]
    rows = docs.select(
        *_build_source_key(quoted_col(source_col).cast("string")), *hashes, payload
    )
    rate_lookup = rates.select(
        *_build_source_key(F.col("source")),
        "source_size",
        "source_rows",
        "target",
        "rate",
        "draw",
    )
    return join_staged_lookup(
        rows, rate_lookup, _SOURCE_KEY, "left", "source_rows", ["origin"]
    )
