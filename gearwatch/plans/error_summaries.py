"""Daily quantile sketches of window errors, merged to estimate thresholds for any period."""

from __future__ import annotations

import datetime
from collections.abc import Sequence

from pyspark.sql import DataFrame

from gearwatch.functions.clock import week_start
from gearwatch.functions.literals import array_literal, double_literal
from gearwatch.operators.quantiles import check_quantile_levels
from gearwatch.operators.relational import aggregate, assign, join_lookup
from gearwatch.schema import TURBINE_KEY
from gearwatch.sources.daily_table import DailyTable
from gearwatch.sources.datasets import OutputFolder
from gearwatch.staging import stage

PERIOD_STARTS = {
    "week": week_start("error_date"),
    "month": "trunc(error_date, 'month')",
    "quarter": "trunc(error_date, 'quarter')",
    "year": "trunc(error_date, 'year')",
}


class ErrorSketchStore:
    """Stores one KLL sketch (Karnin, Lang and Liberty, 2016) per turbine and day.

    A sketch is exact up to ``size`` values and retains at most about three times that many.
    Above ``size``, the normalized rank error is below 2.3 / size^0.97 (0.02% by default) with 99%
    confidence, however many sketches are merged. Compaction is randomized, so estimates from these
    larger sketches may vary between runs within that bound.
    """

    def __init__(self, output: OutputFolder, size: int = 16_384):
        schema = "turbine_id bigint, error_date date, sketch binary"
        self.table = DailyTable(
            output / "error_summaries", schema, TURBINE_KEY, "error_date"
        )
        self.size = size

    def record(self, windows_df: DataFrame, days: Sequence[datetime.date] = ()) -> None:
        """Write sketches of window ``error``, grouped by turbine and the date of ``mid_ts``.

        Overwrites the dates present in ``windows_df`` and those listed in ``days``. Other dates
        are unchanged, so a day can be added or reprocessed without double counting.
        """
        dated_df = assign(windows_df, error_date="date(mid_ts)").dropna(
            subset=["error_date", "error"]
        )
        sketch_expr = f"kll_sketch_agg_double(error, {self.size:d}) AS sketch"
        sketches_df = aggregate(dated_df, [*TURBINE_KEY, "error_date"], sketch_expr)
        self.table.replace(sketches_df, [day.isoformat() for day in days])

    def between(
        self,
        first_day: datetime.date,
        last_day: datetime.date,
        quantiles: Sequence[float],
    ) -> DataFrame:
        """Return thresholds for an inclusive date range, reading only the days in that range."""
        if first_day > last_day:
            raise ValueError(f"the range from {first_day} to {last_day} is empty")
        days = [
            day for day in self.table.days() if str(first_day) <= day <= str(last_day)
        ]
        sketches_df = self.table.read(days)
        date_bounds = {
            "first_day": f"DATE '{first_day}'",
            "last_day": f"DATE '{last_day}'",
        }
        return self._thresholds(
            assign(sketches_df, **date_bounds), list(date_bounds), quantiles
        )

    def by_calendar(
        self, periods: Sequence[str], quantiles: Sequence[float]
    ) -> DataFrame:
        """Return the thresholds and start date of each recorded week, month, quarter or year."""
        if not periods or not set(periods) <= set(PERIOD_STARTS):
            raise ValueError(
                f"periods must be among {list(PERIOD_STARTS)}, got {list(periods)}"
            )
        periods_expr = array_literal(
            f"struct('{name}' AS period, {PERIOD_STARTS[name]} AS period_start)"
            for name in dict.fromkeys(periods)
        )
        sketches_df = self.table.read().selectExpr("*", f"inline({periods_expr})")
        return self._thresholds(sketches_df, ["period", "period_start"], quantiles)

    def _thresholds(
        self, sketches_df: DataFrame, period_cols: list[str], quantiles: Sequence[float]
    ) -> DataFrame:
        """Return turbine and fleet window counts and thresholds per turbine, period and quantile."""
        check_quantile_levels(quantiles)
        quantiles_expr = array_literal(map(double_literal, quantiles))
        merge_expr = f"kll_merge_agg_double(sketch, {self.size:d}) AS sketch"

        def estimate_thresholds(keys: list[str], prefix: str) -> DataFrame:
            return aggregate(sketches_df, keys, merge_expr).selectExpr(
                *keys,
                f"kll_sketch_get_n_double(sketch) AS {prefix}window_count",
                f"kll_sketch_get_quantile_double(sketch, {quantiles_expr}) AS {prefix}thresholds",
            )

        fleet_df = stage(estimate_thresholds(period_cols, "fleet_"))
        joined_df = join_lookup(
            stage(estimate_thresholds([*TURBINE_KEY, *period_cols], "")),
            fleet_df,
            period_cols,
        )
        return joined_df.selectExpr(
            "*", f"posexplode({quantiles_expr}) AS (level, quantile)"
        ).selectExpr(
            *TURBINE_KEY,
            *period_cols,
            "quantile",
            "window_count",
            "thresholds[level] AS threshold",
            "fleet_window_count",
            "fleet_thresholds[level] AS fleet_threshold",
        )
