"""Per-key aggregations and joins that tolerate heavy key skew."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gearwatch.functions.literals import array_literal
from gearwatch.limits import SALT_ROWS
from gearwatch.staging import stage

_BYTES_PER_TASK = 32 * 2**20
_TASKS_PER_CORE = 64
_SALTED_KEYS = 10_000


def aggregate(df: DataFrame, keys: Sequence[str], *measures: str) -> DataFrame:
    """Group by ``keys`` and compute named SQL aggregates."""
    return df.groupBy(*keys).agg(*map(F.expr, measures))


def aggregate_per_column(
    df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    label_column: str,
    **measures: str,
) -> DataFrame:
    """Aggregate many columns in one pass and return a row per key and column.

    In ``measures``, ``{0}`` is replaced by the column name and ``{1}`` by its index in ``columns``.
    """
    fields_template = ", ".join(
        [
            f"'{{0}}' AS {label_column}",
            *(f"{sql} AS {alias}" for alias, sql in measures.items()),
        ]
    )
    entries_sql = array_literal(
        f"struct({fields_template.format(column, i)})"
        for i, column in enumerate(columns)
    )
    wide_df = aggregate(df, keys, f"{entries_sql} AS _entries")
    return wide_df.selectExpr(*keys, "inline(_entries)")


def assign(df: DataFrame, **expressions: str) -> DataFrame:
    """Add or replace columns using SQL expressions over the columns of ``df``."""
    columns = {name: name for name in df.columns} | expressions
    return df.selectExpr(
        *(name if sql == name else f"{sql} AS {name}" for name, sql in columns.items())
    )


def over(keys: Sequence[str], order_by: Sequence[str] = (), frame: str = "") -> str:
    """Build a SQL ``OVER`` clause. The window partitions must be bounded in size."""
    order_clause = f"ORDER BY {', '.join(order_by)}" if order_by else ""
    return f"OVER (PARTITION BY {', '.join(keys)} {order_clause} {frame})"


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    n: int,
    rank_column: str,
) -> DataFrame:
    """Return each key's first ``n`` rows by ``order_by``, numbered from 1 in ``rank_column``.

    Spark applies the limit in every task before the shuffle, so skewed keys are not a bottleneck.
    """
    if n < 1:
        raise ValueError(f"the number of rows to keep must be positive, got {n}")
    return df.selectExpr(
        "*", f"row_number() {over(keys, order_by)} AS {rank_column}"
    ).where(f"{rank_column} <= {n}")


def _estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, which is based on file sizes for a stored table."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def estimate_task_count(stored_df: DataFrame) -> int:
    """Estimate the task count for work on a stored table that costs far more than its size implies."""
    cores = stored_df.sparkSession.sparkContext.defaultParallelism
    return min(
        max(cores, _estimate_size_bytes(stored_df) // _BYTES_PER_TASK),
        _TASKS_PER_CORE * cores,
    )


def _fits_broadcast(table: DataFrame) -> bool:
    threshold = (
        table.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return _estimate_size_bytes(table) <= threshold


def prepare_for_broadcast(table: DataFrame) -> tuple[DataFrame, bool]:
    """``table`` and whether it is within ``spark.sql.autoBroadcastJoinThreshold``.

    Unless the files that it derives from are small enough already, it is staged to be measured.
    """
    if _fits_broadcast(table):
        return table, True
    staged = stage(table)
    return staged, _fits_broadcast(staged)


def join_lookup(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    reused: bool = False,
) -> DataFrame:
    """Join a lookup table with a few rows per key to ``rows``, whose keys may be heavily skewed.

    The lookup table grows with the number of keys, so it is broadcast only if it passes a size check.
    Otherwise hot keys are salted and their lookup rows are replicated for each salt. ``how`` is
    ``inner``, ``left``, ``left_semi`` or ``left_anti``. If ``reused`` is set, a salted join is staged
    to avoid repeating its shuffle.
    """
    table, can_broadcast = prepare_for_broadcast(table)
    if can_broadcast:
        return rows.join(F.broadcast(table), list(keys), how)
    joined = join_staged_lookup(rows, table, keys, how)
    return stage(joined) if reused else joined


def join_staged_lookup(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    counted: str | None = None,
    spread_by: Sequence[str] = (),
) -> DataFrame:
    """Like ``join_lookup``, but for a lookup table that is already stored and so has a known size.

    If it has one row per key, ``counted`` can name a column with that key's row count in ``rows``,
    which avoids a scan. Salts are hashed from the ``spread_by`` columns, or all columns by default.
    """
    keys = list(keys)
    if _fits_broadcast(lookup_df):
        return rows.join(F.broadcast(lookup_df), keys, how)

    # Salt only the largest keys; any key beyond the limit has under 1/_SALTED_KEYS of the rows.
    salt_count_sql = f"ceil({counted or 'count(*)'} / {SALT_ROWS.of(rows)}) AS _salts"
    salt_counts = (
        lookup_df.selectExpr(*keys, salt_count_sql)
        if counted
        else aggregate(rows, keys, salt_count_sql)
    )
    hot_keys = (
        salt_counts.where("_salts > 1")
        .orderBy(F.desc("_salts"))
        .limit(_SALTED_KEYS)
        .toArrow()
    )
    if not len(hot_keys):
        return rows.join(lookup_df.hint("shuffle_hash"), keys, how)
    hot_keys_df = rows.sparkSession.createDataFrame(hot_keys, salt_counts.schema)

    def add_salt(df: DataFrame, salt_sql: str) -> DataFrame:
        with_salt_count = df.join(F.broadcast(hot_keys_df), keys, "left")
        return with_salt_count.selectExpr("*", f"{salt_sql} AS _salt").drop("_salts")

    hash_columns_sql = ", ".join(spread_by or rows.columns)
    salted_rows = add_salt(
        rows, f"pmod(xxhash64({hash_columns_sql}), coalesce(_salts, 1))"
    )
    replicated_lookup = add_salt(
        lookup_df, "explode(sequence(0, coalesce(_salts, 1) - 1))"
    )
    return salted_rows.join(
        replicated_lookup.hint("shuffle_hash"), [*keys, "_salt"], how
    ).drop("_salt")
