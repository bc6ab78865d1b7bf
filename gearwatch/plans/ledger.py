"""Load a single long export and record the outcome of every line in an audit ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame

from gearwatch.operators.relational import aggregate, assign, join_staged_lookup
from gearwatch.plans.logger_exports import parse_long_files
from gearwatch.schema import CHANNELS
from gearwatch.sources.datasets import OutputFolder
from gearwatch.sources.numbered_lines import IndexedFiles
from gearwatch.staging import stage

_LINE_POSITION_COLUMNS = ("line_no", "byte_offset")
_QUARANTINE_CONDITION = "outcome IN ('malformed', 'bad_timestamp', 'conflict')"


def with_outcomes(lines_df: DataFrame) -> DataFrame:
    """Add ``outcome`` and ``kept_line_no`` to the materialized, parsed lines of one export.

    The first valid line for each timestamp is 'kept'. A later duplicate is a 'repeat' if its values
    match and a 'conflict' otherwise. Invalid lines use their status as the outcome. Only timestamps
    and line numbers are aggregated; values are looked up only for duplicated timestamps.
    """
    valid_df = lines_df.where("status = 'ok'")
    first_lines_df = aggregate(
        valid_df, ["ts"], "min(line_no) AS kept_line_no", "count(*) AS _lines"
    )
    values_expr = f"struct({', '.join(CHANNELS)})"
    originals_df = join_staged_lookup(
        valid_df.selectExpr("line_no AS kept_line_no", f"{values_expr} AS _original"),
        stage(first_lines_df.where("_lines > 1")),
        ["kept_line_no"],
        counted="1",
    )
    # Exclude lines without a timestamp from the join to avoid skew on the null key.
    invalid_df = lines_df.where("status != 'ok'")
    joined_df = join_staged_lookup(
        valid_df, stage(originals_df), ["ts"], "left", "_lines", ["line_no"]
    )
    outcome_expr = f"""CASE
        WHEN status != 'ok' THEN status
        WHEN nvl(kept_line_no, line_no) = line_no THEN 'kept'
        WHEN {values_expr} <=> _original THEN 'repeat'
        ELSE 'conflict' END"""
    return assign(
        joined_df.unionByName(invalid_df, allowMissingColumns=True),
        outcome=outcome_expr,
        kept_line_no="nvl2(ts, nvl(kept_line_no, line_no), NULL)",
    ).drop("_original", "_lines")


def load_export(
    path: str, output: OutputFolder, range_bytes: int | None = None
) -> DataFrame:
    """Load the CSV file at ``path`` and return its ledger, with one row per line after the header.

    Writes the ledger to ``ledger.parquet`` and kept lines to ``readings.parquet``. Lines that are
    malformed, conflicting or lack a valid timestamp go to ``quarantine.parquet`` with their raw
    text. Existing outputs are overwritten. ``range_bytes`` sets the input split size per task and
    does not affect the results.
    """
    files = IndexedFiles(output.spark, [path], range_bytes)
    lines_df = stage(parse_long_files(files).drop("file_no"))
    columns = (*_LINE_POSITION_COLUMNS, "outcome", "kept_line_no", "ts", *CHANNELS)
    ledger_df = output.store(
        "ledger.parquet", with_outcomes(lines_df.drop("text")).select(*columns)
    )
    rejected_df = ledger_df.where(_QUARANTINE_CONDITION).select(
        *_LINE_POSITION_COLUMNS, "outcome", "kept_line_no"
    )
    raw_text_df = lines_df.select("line_no", "text")
    output.write_all(
        {
            "readings.parquet": ledger_df.where("outcome = 'kept'").select(
                "line_no", "ts", *CHANNELS
            ),
            "quarantine.parquet": join_staged_lookup(
                raw_text_df, stage(rejected_df), ["line_no"], counted="1"
            ),
        }
    )
    return ledger_df
