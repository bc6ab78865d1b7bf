"""Tests that large exports load the same rows for any split size. Malformed input is synthetic."""

import json
import re
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from gearwatch.plans.ledger import load_export
from gearwatch.sources.datasets import OutputFolder
from gearwatch.sources.tables import read_table

CONTENTS = [
    "\ufeffhead\r\n\n点検\r\r\n\ufeffa\rb\n".encode()
    + b"x" * 90
    + b"\n\xff\xc3\nno end\r",
    b"",
    b"\n",
    b"one\ntwo\n",
]
LINES = [
    ('vibration_x,"timestamp",note', None, None),
    ("1.5,2019-03-31 02:30:00,é", "kept", 2),
    ("", "empty", None),
    (",2019-03-31 02:40:00", "kept", 4),
    (" 15e-1 ,2019-03-31T02:30:00.000Z,other", "repeat", 2),
    ("7,2019-03-31 02:40:00", "conflict", 4),
    ("ERR,2019-03-31 02:40:00\r", "repeat", 4),
    ("\r", "empty", None),
    ("3,2019-03-31 02:50:00+02:00", "bad_timestamp", None),
    ("3,75,2019-03-31 02:50:00,x", "malformed", None),
    ('3,2019-03-31 02:50:00,"open', "malformed", None),
    ("0,2019-03-31 02:50:00", "kept", 12),
    *[("-0.0,2019-03-31 02:50:00", "repeat", 12)] * 250,
]


def reference_lines(file_no: int, content: bytes) -> list[tuple]:
    raw_lines = re.findall(rb"[^\n]*\n|[^\n]+", content)
    texts = [
        re.sub(rb"\r?\n\Z", b"", line).decode(errors="replace") for line in raw_lines
    ]
    offsets = accumulate(map(len, raw_lines), initial=0)
    return [
        (file_no, line_no, offset, text if line_no > 1 else text.removeprefix("\ufeff"))
        for line_no, (offset, text) in enumerate(zip(offsets, texts), 1)
    ]


def write_files(folder, contents: list[bytes]) -> list[str]:
    paths = [folder / f"é {n}%20.csv" for n in range(len(contents))]
    for path, content in zip(paths, contents):
        path.write_bytes(content)
    return list(map(str, paths))


def test_ledger_records_every_line_and_rerun_overwrites_tables(cramped, tmp_path):
    output = OutputFolder(cramped, str(tmp_path / "output"))
    content = "".join(f"{text}\n" for text, _, _ in LINES).encode()
    path, header_only_path, empty_path = write_files(
        tmp_path, [content, b"timestamp\n", b""]
    )
    ledger_df = load_export(path, output, range_bytes=700)
    positions = [row[1:3] for row in reference_lines(0, content)]
    expected = [(*position, *line[1:]) for position, line in zip(positions, LINES)][1:]
    assert sorted(row[:4] for row in ledger_df.collect()) == expected
    assert (
        ledger_df.where(F.col("line_no").isin(9, 10))
        .agg(F.sum("vibration_x"))
        .first()[0]
        == 3
    )
    valid_rows = (
        output.read("readings.parquet").select("line_no", "vibration_x").collect()
    )
    assert dict(valid_rows) == {2: 1.5, 4: None, 12: 0}
    quarantined_rows = (
        output.read("quarantine.parquet").select("line_no", "text").collect()
    )
    assert dict(quarantined_rows) == {n: LINES[n - 1][0] for n in (6, 9, 10, 11)}

    for no_data_path in (header_only_path, empty_path):
        assert (
            load_export(no_data_path, output).isEmpty()
            and output.read("readings.parquet").isEmpty()
        )
    with pytest.raises(FileNotFoundError):
        load_export(f"{tmp_path}/absent.csv", output)
