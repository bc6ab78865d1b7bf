"""Usage: ``python -m gearwatch <command> --track <track> --input <path> --output <folder>``."""

from __future__ import annotations

import argparse
import json
import logging
from collections.abc import Sequence
from dataclasses import fields
from pathlib import Path

from pyspark.sql import SparkSession

from gearwatch.plans.commands import COMMANDS, INPUT_FORMATS, TRACKS, UPDATE, Job, run
from gearwatch.settings import (
    DensitySettings,
    ModelSettings,
    ReconstructionConfig,
    ScoringSettings,
)

# Method names are accepted as track aliases; "lstm" also makes the recurrent model the default.
_TRACK_BY_METHOD = {"lof": "density", "lstm": "reconstruction"}


def _parse_name_list(text: str) -> tuple[str, ...]:
    return tuple(name.strip() for name in text.split(",") if name.strip())


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="gearwatch",
        description="Find gearbox faults in turbine sensor series.",
        argument_default=argparse.SUPPRESS,
    )
    parser.add_argument("command", choices=[*COMMANDS, "all", UPDATE])
    parser.add_argument("--track", choices=[*TRACKS, *_TRACK_BY_METHOD], required=True)
    parser.add_argument("--input", "--data-path", dest="input_path", required=True)
    parser.add_argument("--output", "--output-dir", dest="output_dir", required=True)
    parser.add_argument(
        "--input-format", choices=INPUT_FORMATS, help="by default by file name"
    )
    parser.add_argument("--timestamp-col", help="the time column of a plain CSV file")
    parser.add_argument("--label-col", help="the label column of a plain CSV file")
    parser.add_argument(
        "--resume", action="store_true", help="skip commands that have finished"
    )

    density_group = parser.add_argument_group("density track")
    density_group.add_argument(
        "--include",
        type=_parse_name_list,
        help="channels to model, separated by commas",
    )
    density_group.add_argument(
        "--exclude", type=_parse_name_list, help="channels to leave out"
    )
    density_group.add_argument("--rolling-window", type=int)
    density_group.add_argument("--n-neighbors", type=int)
    density_group.add_argument("--contamination", type=float)
    density_group.add_argument("--metric")
    density_group.add_argument("--train-frac", type=float)
    density_group.add_argument("--val-frac", type=float)
    density_group.add_argument("--leave-self-out", action="store_true")
    density_group.add_argument(
        "--probes", type=int, help="above 0, search neighbours approximately"
    )
    density_group.add_argument("--top-n", type=int)
    density_group.add_argument(
        "--backfill", dest="backfill_path", help="late samples, for update"
    )

    reconstruction_group = parser.add_argument_group("reconstruction track")
    reconstruction_group.add_argument("--config", type=Path, help="a JSON or YAML file")
    reconstruction_group.add_argument("--threshold-quantile", type=float)
    reconstruction_group.add_argument("--exclude-features", type=_parse_name_list)
    reconstruction_group.add_argument("--label-rule")
    return parser


def _read_config(path: Path) -> dict:
    if path.suffix == ".json":
        return json.loads(path.read_text(encoding="utf-8"))
    try:
        import yaml
    except ImportError as error:
        raise ValueError(
            "reading YAML needs PyYAML; a JSON file works without it"
        ) from error
    return yaml.safe_load(path.read_text(encoding="utf-8"))


def _build_job(options: dict) -> Job:
    def get_cli_overrides(dataclass_type: type) -> dict:
        return {
            f.name: options[f.name] for f in fields(dataclass_type) if f.name in options
        }

    job_kwargs = {}
    if options["track"] == "lstm":
        job_kwargs["reconstruction"] = ReconstructionConfig(
            model=ModelSettings(kind="recurrent")
        )
    if "config" in options:
        config = _read_config(options["config"])
        job_kwargs["reconstruction"] = ReconstructionConfig.from_mapping(config)
        column_keys = {"timestamp_col", "label_col"}.intersection(config["data"])
        job_kwargs |= {key: config["data"][key] for key in column_keys}
    if options["input_path"].rstrip("/").endswith((".csv", ".csv.gz")):
        job_kwargs["input_format"] = "csv"
    track = _TRACK_BY_METHOD.get(options["track"], options["track"])
    return Job(
        **job_kwargs | get_cli_overrides(Job) | {"track": track},
        density=DensitySettings(**get_cli_overrides(DensitySettings)),
        scoring=ScoringSettings(**get_cli_overrides(ScoringSettings)),
    )


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    options = vars(parser.parse_args(argv))
    try:
        job = _build_job(options)
    except (ValueError, OSError) as error:
        parser.error(str(error))

    logging.basicConfig(format="%(message)s")
    logging.getLogger("gearwatch").setLevel(logging.INFO)
    spark = SparkSession.builder.appName("gearwatch").getOrCreate()
    for command in COMMANDS if options["command"] == "all" else [options["command"]]:
        summary_df = run(spark, command, job, options.get("resume", False))
        if summary_df is not None:
            summary_df.show(truncate=False)


if __name__ == "__main__":
    main()
