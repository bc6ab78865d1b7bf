"""Chronological train/validation/test splits for time series."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from gearwatch.functions.literals import array_literal, string_array_literal
from gearwatch.functions.numeric import fraction_to_row_count
from gearwatch.operators import packs
from gearwatch.operators.packs import Packs, Rows
from gearwatch.operators.relational import aggregate, assign

SPLITS = ("train", "val", "test")


@dataclass(frozen=True)
class SplitFractions:
    """Leading fractions of a series used for training and validation; the rest is the test set."""

    train: float = 0.7
    val: float = 0.15

    def __post_init__(self) -> None:
        if not (self.train > 0 and self.val >= 0 and self.train + self.val < 1):
            raise ValueError(
                f"need train > 0, val >= 0 and train + val < 1, got {self.train} and {self.val}"
            )

    def train_end(self, row_count: str) -> str:
        return fraction_to_row_count(row_count, self.train)

    def val_end(self, row_count: str) -> str:
        return fraction_to_row_count(row_count, self.train + self.val)


def with_split(series: Rows, fractions: SplitFractions) -> Rows:
    """Add a ``split`` column based on ``pos`` and ``series_rows``."""
    if isinstance(series, Packs):
        lower = f"{packs.BOUNDS}[0]"
        upper = f"element_at({packs.BOUNDS}, -1)"
        split_ends = fractions.train_end("series_rows"), fractions.val_end(
            "series_rows"
        )
        bounds = array_literal(
            [
                lower,
                *(f"least(greatest({end}, {lower}), {upper})" for end in split_ends),
                upper,
            ]
        )
        split_packs = series.assign(
            **{packs.BOUNDS: bounds, packs.SPLITS: string_array_literal(SPLITS)}
        )
        return replace(split_packs, types=dict(series.dtypes, split="string"))
    return assign(
        series,
        split=f"""CASE WHEN pos < {fractions.train_end("series_rows")} THEN 'train'
                       WHEN pos < {fractions.val_end("series_rows")} THEN 'val'
                       ELSE 'test' END""",
    )


def check_val_fraction(val_fraction: float) -> None:
    if not 0 < val_fraction < 1:
        raise ValueError(f"the validation share must lie in (0, 1), got {val_fraction}")


def compute_normal_prefix(
    series: DataFrame, keys: Sequence[str], val_fraction: float
) -> DataFrame:
    """Count the rows before each series' first anomaly, and how many of them are training rows."""
    check_val_fraction(val_fraction)
    normal_rows = "coalesce(min(IF(is_anomaly = 1, pos, NULL)), count(*))"
    return aggregate(
        series,
        keys,
        "count(*) AS total_rows",
        "min(IF(is_anomaly = 1, ts, NULL)) AS first_anomaly_ts",
        f"{normal_rows} AS normal_rows",
        f"{fraction_to_row_count(normal_rows, 1 - val_fraction)} AS train_rows",
    )
