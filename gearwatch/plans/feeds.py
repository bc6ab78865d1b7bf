"""Deduplicate a feed to one sample per turbine and timestamp.

A feed has ``turbine_id``, ``ts``, the channels, and ``reading_id``, which orders duplicate records
of a sample. The density pipeline keeps the earliest record; the reconstruction pipeline keeps the
latest, since it may correct the label.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from gearwatch.functions.numeric import all_not_null
from gearwatch.operators.cleaning import (
    clean_measurements,
    deduplicate_keep_first,
    deduplicate_keep_last,
)
from gearwatch.operators.ordering import with_position
from gearwatch.operators.packs import Packs, pack_samples
from gearwatch.schema import CHANNELS, SAMPLE_KEY, TURBINE_KEY
from gearwatch.sources.datasets import OutputFolder
from gearwatch.sources.sensor_csv import read_sensor_csv


class InsufficientDataError(ValueError):
    """Raised when no turbine has enough usable rows for a job."""


def read_csv_feed(
    path: str,
    output: OutputFolder,
    timestamp_col: str = "timestamp",
    label_col: str = "is_anomaly",
    require_timestamp: bool = True,
) -> DataFrame:
    """The usable lines of plain CSV files; the others go to ``quarantine.parquet``."""
    feed, quarantine_df = read_sensor_csv(
        output.spark, path, timestamp_col, label_col, require_timestamp
    )
    output.write("quarantine.parquet", quarantine_df)
    return feed


def get_earliest_records(
    feed: DataFrame,
    channels: Sequence[str] = CHANNELS,
    keep: Sequence[str] = (),
    measures: Sequence[str] = (),
) -> DataFrame:
    """Return the earliest record for each sample, with missing values as nulls.

    A turbine's records with a null ``ts`` are treated as duplicates of one sample.
    """
    cleaned_df = clean_measurements(
        feed.select(*SAMPLE_KEY, "reading_id", *channels, *keep), channels
    )
    return deduplicate_keep_first(cleaned_df, SAMPLE_KEY, "reading_id", *measures)


def get_latest_records(
    feed: DataFrame, channels: Sequence[str] = CHANNELS, keep: Sequence[str] = ()
) -> DataFrame:
    """Return the latest record for each sample that has a ``ts``, with missing values as nulls."""
    timestamped_df = feed.select(*SAMPLE_KEY, "reading_id", *channels, *keep).where(
        "ts IS NOT NULL"
    )
    return deduplicate_keep_last(
        clean_measurements(timestamped_df, channels), SAMPLE_KEY, "reading_id"
    )


def build_complete_series(
    samples_df: DataFrame, channels: Sequence[str] = CHANNELS
) -> DataFrame:
    """Drop samples with a null timestamp or channel and add row positions per turbine."""
    return with_position(samples_df.where(all_not_null(["ts", *channels])), TURBINE_KEY)


def build_packed_series(
    feed: DataFrame, channels: Sequence[str] = CHANNELS, keep: Sequence[str] = ()
) -> Packs:
    """Return the packed equivalent of ``build_complete_series`` for a feed's earliest records.

    Range partitioning by sample key colocates duplicates, so deduplication and packing share a
    single shuffle.
    """
    samples_df = get_earliest_records(
        feed.repartitionByRange(*SAMPLE_KEY), channels, keep
    ).drop("reading_id")
    return with_position(
        pack_samples(samples_df.where(all_not_null(["ts", *channels])), TURBINE_KEY),
        TURBINE_KEY,
    )


def build_labeled_series(
    feed: DataFrame, channels: Sequence[str] = CHANNELS
) -> DataFrame:
    """Return the latest records of a labeled feed, with row positions per turbine."""
    return with_position(
        get_latest_records(feed, channels, ["is_anomaly"]).drop("reading_id"),
        TURBINE_KEY,
    )


def find_missing_turbines(
    feed: DataFrame, processed_df: DataFrame, reason: str
) -> DataFrame:
    """Return the turbines in ``feed`` but not in ``processed_df``, tagged with ``reason``."""
    missing_df = (
        feed.select(*TURBINE_KEY)
        .distinct()
        .subtract(processed_df.select(*TURBINE_KEY).distinct())
    )
    return missing_df.selectExpr(*TURBINE_KEY, f"'{reason}' AS reason")


def report_skipped_turbines(
    feed: DataFrame, processed_df: DataFrame, output: OutputFolder, reason: str
) -> None:
    """List the turbines that a job leaves out in ``skipped_turbines.csv``; fail if that is all."""
    output.write(
        "skipped_turbines.csv", find_missing_turbines(feed, processed_df, reason)
    )
    if processed_df.isEmpty():
        raise InsufficientDataError(f"every turbine was skipped: {reason}")
