"""Sliding windows with a fixed number of rows.

Shuffling individual windows would duplicate every row ``size / stride`` times. Instead, rows are
packed into blocks of consecutive windows, and windows are extracted in the task that uses them.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from gearwatch.kernels.arrays import to_list_array, matrix_to_list_array
from gearwatch.limits import BLOCK_ROWS
from gearwatch.operators.chunks import build_schema_ddl
from gearwatch.operators.relational import aggregate, assign

# Maps windows of shape (windows, rows, features) to reconstructions of the same shape.
Reconstructor = Callable[[np.ndarray], np.ndarray]

LABEL_RULES = ("any", "majority")
_SCORE_AGGREGATES = {"max": "max", "mean": "avg", "sum": "sum"}
_WINDOWS_PER_BATCH = 128


@dataclass(frozen=True)
class WindowShape:
    """Sliding window size and stride. Window ``i`` covers ``[i * stride, i * stride + size)``."""

    size: int = 50
    stride: int = 5

    def __post_init__(self) -> None:
        if self.size < 1 or self.stride < 1:
            raise ValueError(f"window size and stride must be at least 1, got {self}")

    def count(self, row_count: str) -> str:
        """Build SQL for the number of windows in a series of ``row_count`` rows."""
        return f"IF({row_count} < {self.size}, 0L, ({row_count} - {self.size}) DIV {self.stride} + 1)"

    def covering(self, pos: str) -> str:
        """Build SQL for the indices of the windows covering ``pos``, assuming an unbounded series."""
        first = self.count(pos)
        last = f"{pos} DIV {self.stride}"
        return f"IF({first} <= {last}, sequence({first}, {last}), array())"

    def label(self, rule: str) -> str:
        """Build SQL that derives a window's label from ``anomalous_rows``."""
        if rule not in LABEL_RULES:
            raise ValueError(
                f"the label rule must be one of {LABEL_RULES}, got {rule!r}"
            )
        return f"int(anomalous_rows > {0 if rule == 'any' else self.size // 2})"

    def cut(self, vectors: pa.ListScalar) -> np.ndarray:
        """Return a read-only sliding window view of one block's ``vectors``."""
        matrix = vectors.values.flatten().to_numpy().reshape(len(vectors), -1)
        views = np.lib.stride_tricks.sliding_window_view(matrix, self.size, axis=0)
        return views[:: self.stride].transpose(0, 2, 1)


def build_window_blocks(
    series: DataFrame,
    keys: Sequence[str],
    shape: WindowShape,
    columns: Sequence[str],
    windows_per_block: int | None = None,
) -> DataFrame:
    """Pack rows with consecutive ``pos`` into blocks of complete windows.

    Each block has ``first_window``, ``window_count``, and each of ``columns`` as an array starting
    at the first row of its first window.
    """
    span = shape.stride * (
        windows_per_block or max(BLOCK_ROWS.of(series) // shape.stride, 1)
    )
    overlap = max(shape.size - shape.stride, 0)
    block_expr = f"explode(sequence(greatest(pos - {overlap}, 0) DIV {span}, pos DIV {span})) AS _block"
    blocks_df = aggregate(
        series.selectExpr(*keys, "pos", *columns, block_expr),
        [*keys, "_block"],
        f"sort_array(collect_list(struct(pos, {', '.join(columns)}))) AS _rows",
        f"(min(pos) + {shape.stride - 1}) DIV {shape.stride} AS first_window",
        f"pmod(-min(pos), {shape.stride}) AS _skipped",
        "max(pos) + 1 AS _end",
    )
    return blocks_df.selectExpr(
        *keys,
        "first_window",
        f"{shape.count('_end')} - first_window AS window_count",
        *(
            f"slice(_rows.{name}, _skipped + 1, size(_rows)) AS {name}"
            for name in columns
        ),
    ).where("window_count > 0")


def with_reconstruction_errors(
    blocks: DataFrame, shape: WindowShape, model: Reconstructor
) -> DataFrame:
    """Replace the blocks' ``vector`` with ``errors``, the mean squared error per window and feature.

    Also add ``zero_error``, each window's baseline MSE for an all-zero reconstruction.
    """

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            block_windows = [shape.cut(block) for block in batch["vector"]]
            errors = np.concatenate(
                [compute_feature_errors(model, windows) for windows in block_windows]
            )
            zero_errors = np.concatenate(
                [np.einsum("wrf,wrf->w", w, w) / w[0].size for w in block_windows]
            )
            window_counts = list(map(len, block_windows))
            passthrough = batch.drop_columns("vector")
            scored = passthrough.append_column(
                "errors", to_list_array(matrix_to_list_array(errors), window_counts)
            )
            yield scored.append_column(
                "zero_error", to_list_array(zero_errors, window_counts)
            )

    passthrough_columns = [name for name in blocks.columns if name != "vector"]
    errors_ddl = "errors array<array<double>>, zero_error array<double>"
    return blocks.mapInArrow(
        score_batches, build_schema_ddl(blocks, passthrough_columns, errors_ddl)
    )


def compute_feature_errors(model: Reconstructor, windows: np.ndarray) -> np.ndarray:
    """Return the mean squared reconstruction errors, with shape (windows, features)."""
    errors = []
    for start in range(0, len(windows), _WINDOWS_PER_BATCH):
        batch = windows[start : start + _WINDOWS_PER_BATCH]
        reconstructed = np.asarray(model(batch.copy()))
        if reconstructed.shape != batch.shape:
            raise ValueError(
                f"the model turned shape {batch.shape} into {reconstructed.shape}"
            )
        residual = batch - reconstructed
        errors.append(
            np.ones(batch.shape[1]) @ np.square(residual, out=residual) / batch.shape[1]
        )
    return np.concatenate(errors)


def unpack_windows(
    blocks: DataFrame,
    keys: Sequence[str],
    shape: WindowShape,
    at_end: Sequence[str] = (),
) -> DataFrame:
    """Explode blocks into one row per window, with ``window_no`` and the derived columns.

    ``ts`` yields ``start_ts``, ``mid_ts`` and ``end_ts``; ``is_anomaly`` yields ``anomalous_rows``;
    ``vector`` yields ``steps``, the window's vectors in time order; ``errors`` and ``zero_error``
    yield the window's own element. Columns in ``at_end`` take the value of the window's last row.
    """
    start = f"int(_window * {shape.stride})"
    labels = f"slice(is_anomaly, {start} + 1, {shape.size})"
    exprs_by_column = {
        "ts": [
            f"ts[{start}] AS start_ts",
            f"ts[{start} + {shape.size // 2}] AS mid_ts",
            f"ts[{start} + {shape.size - 1}] AS end_ts",
        ],
        "is_anomaly": [
            f"{shape.size} - size(array_remove({labels}, 1)) AS anomalous_rows"
        ],
        "vector": [f"slice(vector, {start} + 1, {shape.size}) AS steps"],
        "errors": ["errors[int(_window)] AS errors"],
        "zero_error": ["zero_error[int(_window)] AS zero_error"],
    } | {name: [f"{name}[{start} + {shape.size - 1}] AS {name}"] for name in at_end}
    return blocks.selectExpr(
        "*", "explode(sequence(0, window_count - 1)) AS _window"
    ).selectExpr(
        *keys,
        "first_window + _window AS window_no",
        *(expr for name in blocks.columns for expr in exprs_by_column.get(name, ())),
    )


def map_window_scores_to_rows(
    series: DataFrame,
    windows: DataFrame,
    keys: Sequence[str],
    shape: WindowShape,
    **scores: tuple[str, str],
) -> DataFrame:
    """Score each row by aggregating the scores of the windows that cover it.

    Each value in ``scores`` pairs an aggregation (``max``, ``mean`` or ``sum``) with a column of
    ``windows``. Uncovered rows are forward-filled from the last covered row. Series without windows
    are dropped. Rows that belong to the same windows are aggregated together as one tile.
    """
    unsupported = {agg for agg, _ in scores.values()}.difference(_SCORE_AGGREGATES)
    if unsupported:
        raise ValueError(
            f"window scores combine by {sorted(_SCORE_AGGREGATES)}, not {sorted(unsupported)}"
        )
    tile_size = math.gcd(shape.size, shape.stride)
    first_tile = f"window_no * {shape.stride // tile_size}"
    tile_expr = f"explode(sequence({first_tile}, {first_tile} + {shape.size // tile_size - 1})) AS _tile"
    tile_scores_df = aggregate(
        windows.selectExpr("*", tile_expr),
        [*keys, "_tile"],
        *(
            f"{_SCORE_AGGREGATES[agg]}({column}) AS {name}"
            for name, (agg, column) in scores.items()
        ),
    )
    latest_window = f"least(pos DIV {shape.stride}, {shape.count('series_rows')} - 1)"
    covered_pos = f"least(pos, {latest_window} * {shape.stride} + {shape.size - 1})"
    tiled_df = assign(series, _tile=f"{covered_pos} DIV {tile_size}")
    return tiled_df.join(tile_scores_df, [*keys, "_tile"]).drop("_tile")
