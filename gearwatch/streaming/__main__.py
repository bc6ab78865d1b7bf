"""Usage: ``python -m gearwatch.streaming <job> --landing <folder> --output <folder>``."""

from __future__ import annotations

import argparse
from collections.abc import Sequence
from contextlib import closing

from pyspark.sql import DataFrame, SparkSession

from gearwatch.schema import LABELED_READINGS_SCHEMA, READINGS_SCHEMA
from gearwatch.sources.datasets import OutputFolder
from gearwatch.sources.tables import read_parquet
from gearwatch.streaming.density import DensityScores, RollingFeatures
from gearwatch.streaming.feeds import export_stream, reading_stream
from gearwatch.streaming.ingest import (
    ExportLoader,
    FeedHealth,
    LabeledUpsert,
    ReadingIngest,
)
from gearwatch.streaming.job import LiveJob
from gearwatch.streaming.peers import PeerDeviations
from gearwatch.streaming.silence import SilenceAlarms
from gearwatch.streaming.time_windows import TimeWindows

# Maps each job name to its class and integer CLI options.
_JOBS = {
    "ingest": (ReadingIngest, ()),
    "labels": (LabeledUpsert, ()),
    "exports": (ExportLoader, ()),
    "health": (FeedHealth, ("--late-after-seconds",)),
    "features": (RollingFeatures, ("--window",)),
    "density": (DensityScores, ("--rate-window",)),
    "silence": (SilenceAlarms, ("--limit-seconds", "--disorder-seconds")),
    "peers": (PeerDeviations, ("--seconds", "--slide-seconds", "--late-seconds")),
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="gearwatch.streaming",
        description="Start a live job, or resume it where it stopped.",
    )
    subparsers = parser.add_subparsers(dest="name", required=True)
    for name, (job_class, int_options) in _JOBS.items():
        help_text = job_class.__doc__.splitlines()[0].replace("``", "")
        subparser = subparsers.add_parser(
            name, help=help_text, argument_default=argparse.SUPPRESS
        )
        subparser.add_argument(
            "--landing", required=True, help="the folder in which new files arrive"
        )
        subparser.add_argument(
            "--output", required=True, help="the folder of tables and checkpoint"
        )
        subparser.add_argument(
            "--every", help="keep running, with a batch every '10 minutes', say"
        )
        subparser.add_argument(
            "--max-files", type=int, help="the most files in one batch"
        )
        for option in int_options:
            subparser.add_argument(option, type=int)
    subparsers.choices["density"].add_argument(
        "--trained", required=True, help="<output>/density"
    )
    subparsers.choices["peers"].add_argument(
        "--register", required=True, help="the turbines table"
    )
    return parser


def _create_job(spark: SparkSession, name: str, output: str, **options) -> LiveJob:
    if name == "density":
        options["trained"] = OutputFolder(spark, options["trained"])
    if name == "peers":
        turbines = read_parquet(
            spark, options.pop("register"), "turbine_id bigint, site_id bigint"
        )
        options = {"register": turbines, "windows": TimeWindows(**options)}
    return _JOBS[name][0](OutputFolder(spark, output), **options)


def _open_stream(
    spark: SparkSession, name: str, landing_dir: str, max_files: int | None
) -> DataFrame:
    if name == "exports":
        return export_stream(spark, landing_dir, max_files)
    schema = LABELED_READINGS_SCHEMA if name == "labels" else READINGS_SCHEMA
    return reading_stream(spark, landing_dir, schema, max_files)


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job. Without ``--every``, process the available data and exit, for scheduled runs."""
    parser = _build_parser()
    options = vars(parser.parse_args(argv))
    landing_dir, interval, max_files = (
        options.pop(key, None) for key in ("landing", "every", "max_files")
    )
    spark = SparkSession.builder.appName("gearwatch").getOrCreate()
    try:
        job = _create_job(spark, **options)
    except (ValueError, OSError) as error:
        parser.error(str(error))

    stream = _open_stream(spark, options["name"], landing_dir, max_files)
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    with closing(job):
        job.start(stream, **trigger).awaitTermination()


if __name__ == "__main__":
    main()
