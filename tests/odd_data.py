"""A small synthetic dataset dense with edge cases. All values are generated, including the malformed text."""

import csv
import io
import random
import re
from datetime import datetime, time, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from gaugeworks.dataset import TABLE_SCHEMAS
from tests.builders import day

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(28,10)": pa.decimal128(28, 10),
}

NBSP, WIDE_SPACE = chr(0xA0), chr(0x3000)
DEVICES = ["A"] * 8 + ["B", "B", "C", "D", " A", f"B{NBSP}", "\tC ", "a", "É", "é"]
DEVICES += ["late", "ghost", " pad ", "pad", "😀"]
METRICS = ["air_temp"] * 6 + ["flow_rate"] * 3 + ["Air_Temp", "air_temp ", 'a,"b"']
BLANKS = [None, "", " ", "\t", WIDE_SPACE, "\x1f"]
VALUES = [
    None,
    "0",
    "-1.5",
    "0.005",
    "-0.005",
    "20",
    "20",
    "20",
    "21.25",
    "19.9999999999",
    "-9999",
    "65535",
]
LOCATIONS = [
    None,
    "North",
    "North",
    "north",
    'Hall "4", east',
    "two\nlines",
    " Süd ",
    "back\\slash",
]
FLAGS = ["true", "true", "TRUE", "tRuE", " true", "1", "false", "", None]
PAYLOADS = [
    *[None] * 6,
    '{"fw": "1.0", "battery": 80, "radio": {"rssi": -70}}',
    '{"fw": "", "battery": 7.5e0, "radio": {"rssi": -61.5}}',
    '{"fw": 2, "battery": "9", "radio": {"rssi": "-1"}}',
    '{"FW": "9", "Battery": 1, "radio": [{"rssi": -3}]}',
    '{"fw": null, "battery": true, "nested": {"battery": 0}}',
    '[{"battery": 2}]',
    '{"battery": 3} trailing',
    '{"battery": 4},{"battery": 5}',
    '{"battery": ',
    '"text"',
    "",
]
STEPS = [
    "extract_s3",
    "load_master_data",
    "load_bronze",
    "validate_dq",
    "load_silver",
    "refresh_gold",
]
ERRORS = [
    None,
    "",
    " \nsecond line",
    "timeout after 30 s\ntrace",
    f"timeout after 450 s{NBSP}",
]
ERRORS += ["Timeout ٣", "disk 1.5\r\n"]
HEADERS = [
    ["device_id", "event_timestamp", "metric_name", "metric_value", "unit"],
    [
        "metric_name",
        "_id",
        "event_timestamp",
        "device_id",
        "logical_date",
        "metric_value",
        "raw_payload",
    ],
    ["event_timestamp", "device_id", "metric_name", "row_id", "a.b `c`", ""],
    [
        "device_id",
        "metric_name",
        "event_timestamp",
        "metric_value",
        "firmware",
        "batch_id",
        "object_key",
    ],
]


def _make_timestamp(rng: random.Random, day_number: int) -> datetime:
    """Draw a timestamp from a small pool to force duplicate keys, including late arrivals and clock errors."""
    lag_days = rng.choice([0] * 12 + [1, 1, 1, 2, 8, -1, -3653, 9132])
    offset = timedelta(
        hours=rng.choice([0, 1, 2, 3, 9, 23]),
        microseconds=rng.choice([0, 0, 1, 1_800_000_000]),
    )
    return datetime.combine(day(day_number - lag_days), time()) + offset


def _make_reading(rng: random.Random, day_number: int) -> dict:
    value = rng.choice(VALUES) if rng.random() < 0.7 else f"{rng.gauss(20, 2):.2f}"
    return {
        "device_id": rng.choice(DEVICES),
        "event_timestamp": _make_timestamp(rng, day_number),
        "metric_name": rng.choice(METRICS),
        "metric_value": value and Decimal(value),
        "raw_payload": rng.choice(PAYLOADS),
        "unit": rng.choice([None, "", "C", "C", "C", " C", "F"]),
        "logical_date": day(day_number),
        "batch_id": f"batch-{day_number}-{rng.randrange(2)}",
    }


def _batch(
    rng: random.Random, day_number: int, num_rows: int, num_blank_keys: int
) -> list[dict]:
    rows = [_make_reading(rng, day_number) for _ in range(num_rows)]
    for row in rng.sample(rows, num_blank_keys):
        column = rng.choice(["device_id", "metric_name", "event_timestamp"])
        row[column] = None if column == "event_timestamp" else rng.choice(BLANKS)
    return rows


def _make_bronze_rows(rng: random.Random) -> list[dict]:
    batch_specs = {5: (100, 5), 6: (100, 6), 7: (80, 0), 9: (90, 2), 10: (1, 1)}
    batch_specs |= {11: (70, 1), 12: (200, 3), 13: (9, 0), 17: (8, 0)}
    rows = [
        row
        for n in rng.sample(list(batch_specs), len(batch_specs))
        for row in _batch(rng, n, *batch_specs[n])
    ]
    for index, row in enumerate(rows):
        row.update(
            row_id=index * 7 - 900,
            source_file=f"file-{index % 3}.csv",
            ingested_at=datetime(2025, 4, 1),
        )
    return rows


def _make_silver_rows(rng: random.Random) -> list[dict]:
    rows = [
        _make_reading(rng, day_number)
        for day_number in (*range(1, 10), 11, 14)
        for _ in range(90)
    ]
    start = datetime(2025, 3, 8, 23)
    for step, value in enumerate(
        [5] * 4 + [None] + [5] * 2 + [6] * 5 + [5] * 6 + ["99999999999999.0000000001"]
    ):
        overrides = {
            "event_timestamp": start + timedelta(minutes=20 * step),
            "metric_value": value and Decimal(value),
        }
        rows.append({**rows[0], "device_id": "stuck", **overrides})
    rows.append({**rows[0], "device_id": " ", "metric_name": "", "metric_value": None})
    return list(
        {
            (row["device_id"], row["event_timestamp"], row["metric_name"]): row
            for row in rows
        }.values()
    )


def _make_device(rng: random.Random, device_id: str | None) -> dict:
    return {
        "device_id": device_id,
        "device_type": rng.choice(["probe", "probe", "pump", "", None]),
        "location": rng.choice(LOCATIONS),
        "owner_id": rng.choice(["acct-1", "acct-1", None]),
    }


def _make_export_rows(rng: random.Random) -> list[dict]:
    devices = ["A", "B", "C", "late", " A", " ", "", None]
    baseline = {
        device: {**_make_device(rng, device), "active": "true"} for device in devices
    }
    rows = []
    for day_number in (12, 7, 9, 16, 20):
        for device in rng.choices(devices, k=12):
            state = (
                baseline[device]
                if rng.random() < 0.6
                else {**_make_device(rng, device), "active": rng.choice(FLAGS)}
            )
            rows.append({**state, "logical_date": day(day_number)})
    rows.append({"logical_date": day(14)})
    return [{**row, "row_id": row_id} for row_id, row in enumerate(rows)]


def _make_run_log_rows(rng: random.Random) -> list[dict]:
    rows = []
    for dag_id, day_numbers in {
        "north": (1, 2, 3, 7, 8, 9, 12),
        "south": (8, 9, 10),
        "North": (4,),
    }.items():
        for day_number in day_numbers:
            for task_id in [
                *STEPS,
                *rng.choices([*STEPS, "Load_Silver"], k=rng.choice([0, 0, 5, 40])),
            ]:
                delay = timedelta(minutes=rng.choice([0, 90, 180, 200, 230, 900]))
                started_at = datetime.combine(day(day_number + 1), time(1)) + delay
                duration_seconds = rng.choice([None, 600, 600, 600.000001, 5])
                rows.append(
                    {
                        "run_id": f"{rng.getrandbits(48):x}",
                        "dag_id": dag_id,
                        "task_id": task_id,
                        "logical_date": day(day_number),
                        "started_at": started_at,
                        "finished_at": duration_seconds
                        and started_at + timedelta(seconds=duration_seconds),
                        "duration_seconds": duration_seconds
                        and Decimal(str(duration_seconds)),
                        "rows_processed": rng.choice([None, 0, 10, 10, 10]),
                        "rows_rejected": rng.choice([None, 0, 0, 10]),
                        "status": rng.choice(
                            ["SUCCESS"] * 6 + ["FAILED"] * 3 + ["PARTIAL", "failed"]
                        ),
                        "error_message": rng.choice(ERRORS),
                        "created_at": started_at,
                    }
                )
    return rows


def _format_csv_line(rng: random.Random, fields: list[str]) -> str:
    buffer = io.StringIO()
    csv.writer(
        buffer,
        quoting=rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
        lineterminator="",
    ).writerow(fields)
    return buffer.getvalue()


def _make_csv_lines(
    rng: random.Random, header: list[str], rows: list[dict]
) -> list[str]:
    lines = [_format_csv_line(rng, header)]
    for row in rows:
        cells = {
            name: "" if value is None else str(value) for name, value in row.items()
        }
        cells["event_timestamp"] = rng.choice(["", NBSP]) + cells[
            "event_timestamp"
        ].replace(" ", rng.choice(" T"))
        cells["metric_value"] = rng.choice(
            [cells["metric_value"]] * 6 + [" ", "+1.5e1 ", ".5", "7.", "0.00000000005"]
        )
        fields = [
            cells.get(name, rng.choice(["", "x", "1999-01-01"])) for name in header
        ]
        lines.append(
            _format_csv_line(
                rng, rng.choice([fields] * 5 + [fields[:-1], [*fields, "surplus"]])
            )
        )
        lines.extend([""] * (rng.random() < 0.1))
    return lines


def _make_delivery_files(
    rng: random.Random, day_number: int, num_rows: int, num_blank_keys: int = 0
) -> dict[str, list[str]]:
    rows = _batch(rng, day_number, num_rows, num_blank_keys)
    file_names = ["a.csv", "a/a.csv", "b c+d%41=é/a.csv", "Z.csv"]
    headers = (
        rng.sample(HEADERS, len(HEADERS))
        if day_number > 1
        else HEADERS[:1] * len(file_names)
    )
    keys = [f"telemetry/{day(day_number)}/{name}" for name in file_names]
    return {
        key: _make_csv_lines(rng, headers[index], rows[index :: len(keys)])
        for index, key in enumerate(keys)
    }


def _files_to_line_rows(files: dict[str, list[str]]) -> list[dict]:
    return [
        {"object_key": key, "line_no": line_no, "line_text": text}
        for key, lines in files.items()
        for line_no, text in enumerate(lines, start=1)
    ]


def _make_landing_files(rng: random.Random) -> dict[str, list[str]]:
    files = {}
    for batch_spec in [
        (1, 40, 2),
        (2, 60),
        (3, 40, 3),
        (5, 0),
        (7, 20),
        (8, 50),
        (9, 70, 1),
    ]:
        files.update(_make_delivery_files(rng, *batch_spec))
    files[f"telemetry/{day(2)}/a.csv"].append(" ")
    header = "device_id,event_timestamp,metric_name,metric_value"
    malformed_lines = [
        "A,2025-02-30 00:00:00,m,NaN",
        "",
        "A,2025,m,1e18",
        'A,2025-03-01 24:00:00,m,"1,5"',
        header,
    ]
    files[f"telemetry/{day(7)}/bad.csv"] = [f"{header},only_here", *malformed_lines]
    ignored_paths = [f"{day(6)}/a.CSV", f"{day(6)}/a.csv.tmp", f"{day(8)}/x.csv/a.json"]
    ignored_paths += ["2025-02-30/a.csv", f"{day(4)}-old/a.csv"]
    for key in [
        *(f"telemetry/{path}" for path in ignored_paths),
        f"old/telemetry/{day(4)}/a.csv",
    ]:
        files[key] = [header, "A,2025-03-01 00:00:00,stray,1"]
    return files


def _make_correction_files(rng: random.Random) -> dict[str, list[str]]:
    changed_key = f"telemetry/{day(1)}/a.csv"
    return {
        changed_key: _make_delivery_files(rng, 1, 24)[changed_key],
        **_make_delivery_files(rng, 4, 30),
        f"telemetry/{day(7)}/bad.csv": _make_csv_lines(
            rng, HEADERS[0], _batch(rng, 7, 5, 0)
        ),
        **_make_delivery_files(rng, 8, 0),
        f"telemetry/{day(2)}/note.txt": ["not a delivery"],
    }


def generate_tables(seed: int) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    master_ids = ["A", "B", "C", "D", "É", " pad ", "PAD", "idle", "stuck", "😀"]
    return {
        "bronze_readings": _make_bronze_rows(rng),
        "silver_readings": _make_silver_rows(rng),
        "device_master": [
            {**_make_device(rng, device), "active": rng.choice([True, False, None])}
            for device in master_ids
        ],
        "device_snapshots": _make_export_rows(rng),
        "run_log": _make_run_log_rows(rng),
        "landing_lines": _files_to_line_rows(_make_landing_files(rng)),
        "landing_fixes": _files_to_line_rows(_make_correction_files(rng)),
    }


def write(output_dir: Path, rows_by_table: dict[str, list[dict]]) -> str:
    """Write each table to Parquet with its rows in arbitrary order. Omitted tables are written empty."""
    for name, ddl in TABLE_SCHEMAS.items():
        schema = pa.schema(
            (column, _ARROW_TYPES[dtype])
            for column, dtype in re.findall(r"(\w+) (\S*[^,\s])", ddl)
        )
        rows = rows_by_table.get(name, [])
        shuffled = random.Random(0).sample(rows, len(rows))
        pq.write_table(
            pa.Table.from_pylist(shuffled, schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)
