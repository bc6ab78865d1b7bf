"""Alarms for turbines that have stopped reporting.

A silent turbine produces no rows to process, so each turbine's last arrival is kept in Spark's
state store with an event-time timeout. The timeout fires as data from the rest of the fleet
advances the watermark. Each batch writes only the alarms it raises, clears or corrects.

Batches from different collectors may arrive out of order. The watermark lags the latest arrival by
the allowed lateness, and the state retains any silence intervals the watermark has not yet passed.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from gearwatch.functions.clock import from_micros, seconds_between
from gearwatch.operators.relational import aggregate, assign
from gearwatch.schema import TURBINE_KEY
from gearwatch.sources.daily_table import DailyTable
from gearwatch.sources.datasets import OutputFolder
from gearwatch.sources.model_store import ModelStore
from gearwatch.sources.revised_table import BATCHES_PER_COMPACTION, RevisedTable
from gearwatch.staging import stage
from gearwatch.streaming.job import LiveJob

_ALARM_KEYS = (*TURBINE_KEY, "last_seen_at")
_EVENT_SCHEMA = "turbine_id bigint, last_seen bigint, seen_again bigint"
# Spark drops rows at the watermark, so add a small lag to let equal timestamps span two batches.
_WATERMARK_LAG_MS = 1


class SilenceAlarms(LiveJob):
    """Raises an alarm once a turbine has been silent for more than ``limit_seconds``.

    The current event time is the fleet's latest ``received_at``; wall-clock time is not used. Any
    record counts as a heartbeat, even a duplicate or empty one. Records may arrive up to
    ``disorder_seconds`` late: alarms do not wait for them, but are shortened, split or retracted
    when they arrive. Older records may be dropped, as reported in the query's progress metrics.
    """

    def __init__(
        self,
        output: OutputFolder,
        limit_seconds: int = 1800,
        compact_every: int = BATCHES_PER_COMPACTION,
        disorder_seconds: int = 3600,
    ):
        if limit_seconds < 1:
            raise ValueError(f"limit_seconds must be positive, got {limit_seconds}")
        if disorder_seconds < 0:
            raise ValueError(
                f"disorder_seconds must not be negative, got {disorder_seconds}"
            )
        super().__init__(output)
        self.limit_seconds = limit_seconds
        self.disorder_seconds = disorder_seconds
        schema = (
            "turbine_id bigint, last_seen_at timestamp_ntz, cleared_at timestamp_ntz"
        )
        self.silences = RevisedTable(
            DailyTable(output / "silences", schema, _ALARM_KEYS, "last_seen_at"),
            lambda versions: aggregate(
                versions, _ALARM_KEYS, "min(cleared_at) AS cleared_at"
            ),
            compact_every,
        )
        self._progress = ModelStore(output / "clock")

    def start(self, stream: DataFrame, **trigger) -> StreamingQuery:
        events = detect_silence_events(
            stream, self.limit_seconds, self.disorder_seconds
        )
        return super().start(events, **trigger)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        events = stage(batch)
        silences = events.where("last_seen IS DISTINCT FROM seen_again").selectExpr(
            *TURBINE_KEY,
            f"{from_micros('last_seen')} AS last_seen_at",
            f"{from_micros('seen_again')} AS cleared_at",
        )
        self.silences.revise(silences, batch_id)
        max_event_time = events.selectExpr(
            f"greatest(max(seen_again), {self._clock()})"
        ).first()[0]
        if max_event_time is not None:
            self._progress.save({"clock_micros": max_event_time})

    def result(self) -> DataFrame:
        """Return one row per alarm. Open alarms are measured up to the current event time."""
        alarms = assign(
            self.silences.read(),
            raised_at=f"last_seen_at + INTERVAL {self.limit_seconds:d} SECONDS",
            end_at=f"nvl(cleared_at, {from_micros(self._clock())})",
        )
        return alarms.where("end_at > raised_at").selectExpr(
            *_ALARM_KEYS,
            "raised_at",
            "cleared_at",
            f"{seconds_between('last_seen_at', 'end_at')} AS silent_seconds",
            "cleared_at IS NULL AS is_open",
        )

    def _clock(self) -> str:
        progress = self._progress.latest()
        return f"bigint({progress.manifest['clock_micros'] if progress else 'NULL'})"


def detect_silence_events(
    stream: DataFrame, limit_seconds: int, disorder_seconds: int
) -> DataFrame:
    """Return a stream of per-turbine ``last_seen`` and ``seen_again`` times, in microseconds.

    ``seen_again`` is null when an ongoing silence is detected. The event is re-emitted with an end
    time when the silence ends or is shortened; the earliest end takes precedence. Timeouts have
    millisecond precision, so they are set to fire early rather than late. An event with equal
    timestamps reports the turbine's latest arrival.
    """
    limit = limit_seconds * 10**6
    trail_ms = disorder_seconds * 1000 + _WATERMARK_LAG_MS
    slots = stream.select(*TURBINE_KEY, "received_at").dropna()
    slots = slots.mapInArrow(
        partial(_aggregate_arrivals_by_slot, limit),
        "turbine_id long, first long, last long",
    )
    timestamped_slots = assign(slots, clock="timestamp_micros(greatest(last, 1))")
    slots_by_turbine = timestamped_slots.withWatermark(
        "clock", f"{trail_ms} milliseconds"
    ).groupBy(*TURBINE_KEY)
    return slots_by_turbine.applyInPandasWithState(
        partial(_update_silence_state, limit, trail_ms),
        _EVENT_SCHEMA,
        "first array<bigint>, last array<bigint>, is_raised boolean",
        "append",
        GroupStateTimeout.EventTimeTimeout,
    )


def _aggregate_arrivals_by_slot(
    limit: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each turbine's first and last arrival per time slot of ``limit`` microseconds.

    Arrivals in between cannot affect an alarm. Pre-aggregating before the shuffle bounds the work
    per turbine, regardless of how often it reports.
    """
    for batch in batches:
        micros = batch["received_at"].cast(pa.int64()).to_numpy()
        arrivals = pa.table(
            {"turbine_id": batch["turbine_id"], "slot": micros // limit, "at": micros}
        )
        slots = arrivals.group_by([*TURBINE_KEY, "slot"], use_threads=False)
        bounds = slots.aggregate([("at", "min"), ("at", "max")]).drop_columns("slot")
        yield from bounds.rename_columns([*TURBINE_KEY, "first", "last"]).to_batches()


def _update_silence_state(
    limit: int,
    trail_ms: int,
    key: tuple,
    slots: Iterator[pd.DataFrame],
    state: GroupState,
) -> Iterator[pd.DataFrame]:
    """Update a turbine's recent activity intervals and open-alarm flag, and emit the changes."""
    starts, ends, is_raised = state.get if state.exists else ([], [], False)
    previous_silences = _get_silence_intervals(starts, ends, is_raised)
    starts = np.array(starts, np.int64)
    ends = np.array(ends, np.int64)
    for chunk in () if state.hasTimedOut else slots:
        intervals = np.append(starts, chunk["first"]), np.append(ends, chunk["last"])
        starts, ends = _merge_intervals(*intervals, limit)
    starts, ends = starts.tolist(), ends.tolist()

    watermark_ms = state.getCurrentWatermarkMs()
    timeout_ms = (ends[-1] + limit) // 1000 - trail_ms - 1
    is_raised = timeout_ms < watermark_ms
    if not is_raised:
        state.setTimeoutTimestamp(max(timeout_ms, 1))
    num_expired = max(bisect_right(starts, watermark_ms * 1000) - 1, 0)
    state.update((starts[num_expired:], ends[num_expired:], is_raised))

    silences = _get_silence_intervals(starts, ends, is_raised)
    # Retract an alarm by emitting an end time within the limit.
    silences |= {
        start: start + 1 for start in previous_silences.keys() - silences.keys()
    }
    events = [*(silences.items() - previous_silences.items()), (ends[-1], ends[-1])]
    events_pdf = pd.DataFrame(events, columns=["last_seen", "seen_again"], dtype=object)
    yield events_pdf.assign(turbine_id=pd.Series(key[0], events_pdf.index, object))


def _get_silence_intervals(
    starts: list[int], ends: list[int], is_raised: bool
) -> dict[int, int | None]:
    """Return the gaps after activity intervals as ``{start: end}``, with ``None`` if still open."""
    return dict(zip(ends, [*starts[1:], None] if is_raised else starts[1:]))


def _merge_intervals(
    starts: np.ndarray, ends: np.ndarray, limit: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort time intervals and merge those at most ``limit`` apart."""
    order = starts.argsort()
    starts = starts[order]
    ends = np.maximum.accumulate(ends[order])
    gap_indices = np.flatnonzero(starts[1:] - ends[:-1] > limit)
    return starts[np.append(0, gap_indices + 1)], ends[np.append(gap_indices, -1)]
