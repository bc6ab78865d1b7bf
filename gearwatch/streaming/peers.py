"""Compare each turbine with its peers at the same site, which share its wind and weather.

High gearbox temperatures across a site point to ambient conditions. A single hot gearbox is worth
investigating, even if the turbine has too little history to train a model.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from gearwatch.operators.relational import (
    aggregate,
    assign,
    join_lookup,
    join_staged_lookup,
)
from gearwatch.schema import GAUGES, TURBINE_KEY
from gearwatch.sources.datasets import OutputFolder
from gearwatch.staging import stage
from gearwatch.streaming.job import AppendTable, LiveJob
from gearwatch.streaming.time_windows import TimeWindows, compute_window_means

_PEER_GROUP_KEYS = ("site_id", "window_start", "channel")


class PeerDeviations(LiveJob):
    """Appends each turbine's deviations from its peer means as each window closes."""

    def __init__(
        self,
        output: OutputFolder,
        register: DataFrame,
        windows: TimeWindows = TimeWindows(),
        channels: Sequence[str] = GAUGES,
    ):
        super().__init__(output)
        self.register = register
        self.windows = windows
        self.channels = channels
        self.deviations = AppendTable(
            output / "deviations",
            "turbine_id bigint, site_id bigint, window_start timestamp_ntz, channel string, "
            "sample_count bigint, mean_value double, peer_count bigint, peer_mean double, "
            "deviation double",
        )

    def start(self, stream: DataFrame, **trigger) -> StreamingQuery:
        return super().start(
            compute_window_means(stream, self.windows, self.channels), **trigger
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        self.deviations.append(
            add_peer_deviations(stage(batch), self.register), batch_id
        )

    def result(self) -> DataFrame:
        return self.deviations.read()


def add_peer_deviations(means: DataFrame, turbines: DataFrame) -> DataFrame:
    """Add ``site_id``, ``peer_count``, ``peer_mean`` and ``deviation`` to staged window means.

    Peers are the site's other turbines with a mean in the same window, weighted equally regardless
    of sample count. ``peer_mean`` and ``deviation`` are null if a turbine has no site or no peers.
    """
    site_means = join_lookup(
        means,
        turbines.select(*TURBINE_KEY, "site_id"),
        TURBINE_KEY,
        "left",
        reused=True,
    )
    agg_exprs = "count(*) AS _turbines", "sum(mean_value) AS _total"
    site_totals = aggregate(
        site_means.where("site_id IS NOT NULL"), _PEER_GROUP_KEYS, *agg_exprs
    )
    peer_groups = stage(site_totals.where("_turbines > 1"))
    peer_mean = "(_total - mean_value) / (_turbines - 1)"
    return assign(
        join_staged_lookup(
            site_means, peer_groups, _PEER_GROUP_KEYS, "left", counted="_turbines"
        ),
        peer_count="nvl(_turbines - 1, 0)",
        peer_mean=peer_mean,
        deviation=f"mean_value - {peer_mean}",
    ).drop("_turbines", "_total")
