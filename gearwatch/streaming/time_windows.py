"""Streaming aggregations over event-time windows, each emitted once when the window is final.

With a watermark alone, whether a late row is dropped depends on which batch it lands in. Instead,
rows are filtered by their own arrival delay, and the watermark lags enough to keep all remaining
rows. This bounds the state and makes results independent of batch boundaries and restarts.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gearwatch.functions.clock import from_micros, seconds_between, to_micros
from gearwatch.operators.cleaning import clean_measurements, deduplicate_keep_first
from gearwatch.operators.relational import aggregate_per_column
from gearwatch.schema import TURBINE_KEY

# Observation name for the ``deliveries`` and ``untimely`` counts in the query's progress metrics.
TIMELINESS = "timeliness"


@dataclass(frozen=True)
class TimeWindows:
    """Windows of length ``seconds``: sliding if ``slide_seconds`` is set, otherwise tumbling.

    A record is on time if it arrives at most ``late_seconds`` after its ``ts`` and at most
    ``early_seconds`` before it. The early bound prevents a logger with clock skew from advancing
    the watermark and closing windows for the whole fleet.
    """

    seconds: int = 3600
    slide_seconds: int | None = None
    late_seconds: int = 3600
    early_seconds: int = 60

    def __post_init__(self) -> None:
        if (
            not 0 < self._slide <= self.seconds
            or min(self.late_seconds, self.early_seconds) < 0
        ):
            raise ValueError(
                f"need 0 < slide <= length, and no negative tolerance: {self}"
            )

    @property
    def _slide(self) -> int:
        return self.seconds if self.slide_seconds is None else self.slide_seconds

    @property
    def timely(self) -> Column:
        """Whether a row is on time. ``ts`` must be after the epoch, Spark's initial watermark."""
        delay = F.expr(seconds_between("ts", "received_at"))
        within_tolerance = delay.between(-self.early_seconds, self.late_seconds)
        return F.coalesce(
            within_tolerance & (F.expr(to_micros("ts")) > 0), F.lit(False)
        )

    @property
    def trail(self) -> str:
        """The watermark delay. No on-time row lags an earlier arrival by this much."""
        return f"{self.late_seconds + self.early_seconds + 1} seconds"

    def around(self, time_column: str) -> Column:
        return F.window(
            time_column, f"{self.seconds} seconds", f"{self._slide} seconds"
        )


def compute_window_means(
    stream: DataFrame, windows: TimeWindows, channels: Sequence[str]
) -> DataFrame:
    """Compute ``sample_count`` and ``mean_value`` per turbine, ``window_start`` and ``channel``.

    On-time readings are deduplicated, keeping the first, and missing values are ignored. A window
    is emitted for all turbines in one batch, once the fleet's latest event time is ``trail`` past
    its end. Batches must be in arrival order. State is keyed by turbine and time, and rows are
    pre-aggregated before the shuffle, so the query tolerates skew toward a single turbine.
    """
    metrics = F.count("*").alias("deliveries"), F.count_if(~windows.timely).alias(
        "untimely"
    )
    on_time_readings = stream.observe(TIMELINESS, *metrics).where(windows.timely)
    cleaned = clean_measurements(on_time_readings, channels).selectExpr(
        *TURBINE_KEY,
        f"timestamp_micros({to_micros('ts')}) AS at",
        "reading_id",
        *channels,
    )
    watermarked = cleaned.withWatermark("at", windows.trail)
    samples = deduplicate_keep_first(watermarked, [*TURBINE_KEY, "at"], "reading_id")
    means = aggregate_per_column(
        samples.withColumn("window", windows.around("at")),
        [*TURBINE_KEY, "window"],
        channels,
        "channel",
        sample_count="count({0})",
        mean_value="avg({0})",
    )
    window_start_expr = f"{from_micros('unix_micros(window.start)')} AS window_start"
    columns = *TURBINE_KEY, window_start_expr, "channel", "sample_count", "mean_value"
    return means.where("sample_count > 0").selectExpr(*columns)
