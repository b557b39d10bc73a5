"""Helpers for building small test tables and landing folders."""

from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from gaugeworks.dataset import TABLE_SCHEMAS
from gaugeworks.operators.frames import create_local_dataframe
from gaugeworks.sources.devices import CsvExports
from gaugeworks.sources.landing import LandingFolder

HEADER = "device_id,event_timestamp,metric_name,metric_value"
DEVICE_HEADER = "device_id,device_type,location,owner_id,active"


def day(day_number: int) -> date:
    return date(2025, 3, 1) + timedelta(days=day_number - 1)


def minute(offset_minutes: float) -> datetime:
    return datetime(2025, 3, 1) + timedelta(minutes=offset_minutes)


def line(
    device: str = "A", at: float = 0, value: object = 1, metric: str = "temp"
) -> str:
    """Build a CSV record matching `HEADER`, timestamped `at` minutes after the start of day 1."""
    return f"{device},{minute(at)},{metric},{value}"


def reading(device="A", at=0, value=1, metric="temp", on=1, **overrides) -> dict:
    return {
        "device_id": device,
        "event_timestamp": None if at is None else minute(at),
        "metric_name": metric,
        "metric_value": None if value is None else Decimal(str(value)),
        "logical_date": day(on),
        **overrides,
    }


def table(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    """Build a DataFrame with a dataset table's schema. `row_id` defaults to the row index, other columns to null."""
    schema = StructType.fromDDL(TABLE_SCHEMAS[name])
    row_tuples = [
        tuple(map({"row_id": index, **row}.get, schema.names))
        for index, row in enumerate(rows)
    ]
    return create_local_dataframe(spark, row_tuples, schema)


class SourceFixture:
    """A landing folder and a device export. Device A is active and B is not."""

    def __init__(self, spark: SparkSession, root: Path):
        self.root = root
        self.landing = LandingFolder(spark, str(root))
        self.devices = CsvExports(spark, {day(1): str(root / "devices.csv")})
        (root / "telemetry").mkdir(parents=True)
        self.list_devices("A,probe,North,acct-1,true", "B,pump,South,acct-2,false")

    @property
    def sources(self) -> tuple[LandingFolder, CsvExports]:
        return self.landing, self.devices

    def put(self, key: str, *lines: str, ending: str = "\n") -> None:
        path = self.root / key
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes("".join(text + ending for text in lines).encode())

    def deliver(
        self, on: int, *records: str, name: str = "a.csv", header: str = HEADER
    ) -> None:
        self.put(f"telemetry/{day(on)}/{name}", header, *records)

    def list_devices(self, *records: str, header: str = DEVICE_HEADER) -> None:
        self.put("devices.csv", header, *records)
