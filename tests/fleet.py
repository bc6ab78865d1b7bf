"""A small test fleet covering data quality edge cases. All values and malformed text are synthetic."""

from __future__ import annotations

import math
from datetime import date, datetime, timedelta

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from gearwatch.schema import CHANNELS, COUNTER, GAUGES, TABLE_SCHEMAS

# Start on the evening before Central Europe skips an hour for daylight saving time.
START = datetime(2019, 3, 30, 22)
STEP = timedelta(minutes=10)
LARGE, STEADY, NINETY, BLIND, SINGLE, TIMELESS, SHORT, BROKEN, FROZEN = range(
    2**33, 2**33 + 9
)

_TIMESTAMP_TYPE = pa.timestamp("us")
_READING_FIELDS = [
    ("reading_id", pa.int64()),
    ("turbine_id", pa.int64()),
    ("ts", _TIMESTAMP_TYPE),
    *((name, pa.float64()) for name in GAUGES),
    (COUNTER, pa.int64()),
]
READINGS_SCHEMA = pa.schema([*_READING_FIELDS, ("received_at", _TIMESTAMP_TYPE)])
LABELED_READINGS_SCHEMA = pa.schema(
    [*_READING_FIELDS, ("is_anomaly", pa.int32()), ("received_at", _TIMESTAMP_TYPE)]
)


def series(
    turbine_id: int, n_rows: int, seed: int = 0, step: timedelta = STEP
) -> list[dict]:
    """Generate clean readings that follow a daily load cycle with noise."""
    rng = np.random.default_rng([turbine_id, seed])
    cycle = np.sin(np.arange(n_rows) / 23 + rng.random())
    load = cycle[:, None] + rng.normal(0, 0.3, (n_rows, 6))
    gauges = (
        np.array([55, 66, 2.2, 1.6, 1.3, 4.1]) + load * [3, 4, 0.4, 0.3, 0.2, 0.1]
    ).round(3)
    counter = 120 + np.arange(n_rows) % 170 + rng.integers(0, 12, n_rows)
    return [
        {
            "turbine_id": turbine_id,
            "ts": START + i * step,
            **dict(zip(CHANNELS, [*gauges[i].tolist(), int(counter[i])])),
            "is_anomaly": 0,
            "received_at": START + i * step + timedelta(seconds=3),
        }
        for i in range(n_rows)
    ]


def assign_reading_ids(rows: list[dict]) -> list[dict]:
    return [row | {"reading_id": 2**34 + i} for i, row in enumerate(rows)]


def to_feed_df(spark: SparkSession, rows: list[dict]) -> DataFrame:
    table = pa.Table.from_pylist(assign_reading_ids(rows), LABELED_READINGS_SCHEMA)
    return spark.createDataFrame(table, TABLE_SCHEMAS["labeled_readings"])


def _update_rows(rows: list[dict], **values) -> None:
    for row in rows:
        row.update(values)


def _make_feed_rows(seed: int) -> list[dict]:
    large = series(LARGE, 900, seed)
    _update_rows(large[:3], oil_pressure=None)
    _update_rows(large[150:240], **{name: large[150][name] for name in CHANNELS})
    _update_rows(large[300:420], vibration_y=math.nan)
    _update_rows(large[-4:], particle_count=None)
    _update_rows(large[25::97], gearbox_oil_temp=math.inf)
    _update_rows(large[640:700] + large[770:771] + large[-30:], is_anomaly=1)
    for row in large:
        row["vibration_x"] += 2.5 * row["is_anomaly"]
    for row in large[40::50]:
        row["received_at"] += timedelta(days=2)
    large[77]["ts"] += timedelta(seconds=299, microseconds=999_999)
    del large[500:507]

    constant_pressure = series(STEADY, 620, seed, step=timedelta(minutes=30))
    _update_rows(constant_pressure, oil_pressure=4.2)
    null_channel, null_ts, anomalous, flatlined = (
        series(turbine_id, n_rows, seed)
        for turbine_id, n_rows in (
            (BLIND, 130),
            (TIMELESS, 3),
            (BROKEN, 80),
            (FROZEN, 100),
        )
    )
    _update_rows(null_channel, vibration_z=None)
    _update_rows(null_ts, ts=None)
    _update_rows(anomalous, is_anomaly=1)
    _update_rows(flatlined, **{name: flatlined[0][name] for name in CHANNELS})

    def make_late_update(row: dict, **values) -> dict:
        return row | {"received_at": row["received_at"] + timedelta(hours=30)} | values

    readings = assign_reading_ids(
        [
            *large,
            *constant_pressure,
            *series(NINETY, 149, seed),
            *series(SINGLE, 1, seed),
            *series(SHORT, 62, seed),
            *null_channel + null_ts + anomalous + flatlined,
            make_late_update(large[1], oil_pressure=4.0),
            make_late_update(large[100], vibration_x=None),
            make_late_update(large[660], is_anomaly=0, vibration_z=1.234),
            make_late_update(large[10], ts=None),
            make_late_update(large[11], ts=None),
        ]
    )
    rows = readings + readings[::60] + [readings[120]] * 40
    np.random.default_rng(seed).shuffle(rows)
    return rows


def _make_backfill_rows() -> list[dict]:
    large = series(LARGE, 905, seed=7)
    short = series(SHORT, 62, seed=7)
    rows = assign_reading_ids(
        [
            *large[498:510],
            *large[-3:],
            large[2],
            large[600] | {"vibration_x": math.nan},
            large[501] | {"oil_pressure": 9.0},
            large[5] | {"ts": None},
            *(row | {COUNTER: None} for row in short[:4]),
            *series(77, 61),
        ]
    )
    return rows + rows[:2]


def format_export_csv(
    rows: list[dict], columns=("timestamp", *CHANNELS), newline: str = "\n"
) -> str:
    lines = [
        [str((row | {"timestamp": row["ts"]})[name]) for name in columns]
        for row in rows
    ]
    return "".join(",".join(fields) + newline for fields in [columns, *lines])


def _make_export_rows() -> list[dict]:
    rows = series(LARGE, 260)
    revised_rows = series(LARGE, 260, seed=1)
    _update_rows(revised_rows[200:220], is_anomaly=1)
    edge_case_csv = (
        '\ufeff"timestamp",vibration_x,note,vibration_x,oil_pressure,is_anomaly, spaced \r\n'
        '2019-03-31T02:30:00.25Z, +.5E1 ,"a, ""b"" \\",7,"3,75",1.0\r\n'
        "\r\n"
        "2019-02-30 00:00:00,5.,点検,,1e999,2\r\n"
        '"2019-03-31 02:31:00"," 1.5 ",5" pipe,NA,1.0d,-0\r\n'
        "2019-03-31 24:00:00,inf\r\n"
        "timestamp,vibration_x\r\n"
        "2019-03-31 02:3"
    )
    contents = [
        (LARGE, format_export_csv(rows[:140])),
        (
            LARGE,
            format_export_csv(
                revised_rows[:119:-1],
                ("is_anomaly", *CHANNELS[::-1], "timestamp"),
                "\r\n",
            ),
        ),
        (LARGE, edge_case_csv),
        (
            LARGE,
            format_export_csv(revised_rows[:5])
            + '2019-04-09 00:00:00,"1,2\n'
            + "1," * 9,
        ),
        (LARGE, format_export_csv(rows[:140])),
        (LARGE, None),
        (LARGE, None),
        (STEADY, format_export_csv(rows[:140])),
        (STEADY, ""),
        (STEADY, ""),
        (STEADY, "\n" + format_export_csv(rows[:2])),
        (STEADY, format_export_csv([])),
        (STEADY, format_export_csv(rows[:3]).replace("timestamp", "Timestamp")),
        (BLIND, format_export_csv(rows[:70], ("timestamp", *GAUGES))),
    ]
    return [
        {
            "file_id": 2**35 + i,
            "turbine_id": turbine_id,
            "file_name": "export.csv",
            "uploaded_at": START + timedelta(days=i * 5 % 14),
            "content": content,
        }
        for i, (turbine_id, content) in enumerate(contents)
    ]


def _make_turbine_register() -> pa.Table:
    turbine_ids = [LARGE, STEADY, SHORT, FROZEN, BROKEN, 5]
    return pa.table(
        {
            "turbine_id": turbine_ids,
            "site_id": [1, 2, 1, None, 3, 4],
            "gearbox_model": ["A 1", None, "A 1", "a 1", "B", "B"],
            "rated_kw": pa.array([3000] * len(turbine_ids), pa.int32()),
            "commissioned_on": [date(2015, 1, 1)] * len(turbine_ids),
        }
    )
