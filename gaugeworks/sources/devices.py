"""Interchangeable sources of device master data, which decouple loads from the asset system."""

import re
from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    concat,
    create_map,
    explode,
    lit,
    when,
)

from gaugeworks.dataset import TABLE_SCHEMAS
from gaugeworks.operators.frames import create_local_dataframe
from gaugeworks.schema import DEVICE_COLUMNS
from gaugeworks.sources.awkward_files import copy_with_safe_names, is_unsupported_path
from gaugeworks.sources.csv_records import read_records
from gaugeworks.sources.jdbc import Database
from gaugeworks.storage import files
from gaugeworks.storage.scratch import create_session_folder


class DeviceSource(Protocol):
    def read(self, scratch: str | None = None) -> DataFrame:
        """Return the device columns, the export's `logical_date`, and a `row_id` that increases in line order.

        Any intermediate tables are written to `scratch`, or to a new scratch folder if none is given.
        """


@dataclass(frozen=True)
class DataFrameDeviceSource:
    """Device source backed by an existing DataFrame of exports."""

    rows: DataFrame

    def read(self, scratch: str | None = None) -> DataFrame:
        return self.rows


@dataclass(frozen=True)
class CsvExports:
    """CSV exports keyed by date. Each is a file with a header, or a folder of such files ordered by name."""

    spark: SparkSession
    paths: Mapping[date, str]

    @classmethod
    def in_folder(cls, spark: SparkSession, root: str) -> "CsvExports":
        """Discover the exports under `root`, one per subfolder whose name ends with the export date."""
        if not files.exists(spark, root):
            raise FileNotFoundError(f"the folder of device exports is missing: {root}")
        date_matches = (
            re.search(r"\d{4}-\d\d-\d\d$", name)
            for name in files.list_subfolders(spark, root)
        )
        return cls(
            spark,
            {
                date.fromisoformat(match[0]): f"{root}/{match.string}"
                for match in date_matches
                if match
            },
        )

    def since(self, start_date: date | None) -> "CsvExports":
        """Return the exports on or after `start_date`, always including the latest export."""
        start_date = min(start_date or date.min, max(self.paths, default=date.min))
        return CsvExports(
            self.spark,
            {day: path for day, path in self.paths.items() if day >= start_date},
        )

    def read(self, scratch: str | None = None) -> DataFrame:
        """Read the exports as strings, with each export's path in `source_file`. Raise if an export is missing.

        Large files are split across tasks, even if quoted fields contain line breaks. If a file has no `active`
        column, all of its devices default to active.
        """
        if not self.paths:
            return create_local_dataframe(
                self.spark,
                [],
                f"{TABLE_SCHEMAS['device_snapshots']}, source_file string",
            )
        scratch = scratch or create_session_folder(self.spark)
        readable_paths = {day: self._readable(day, scratch) for day in self.paths}

        def add_key_and_date(splits: DataFrame) -> DataFrame:
            has_path_prefix = concat("file", lit("/")).startswith
            date_exprs = (
                when(
                    has_path_prefix(f"{files.get_absolute_path(self.spark, path)}/"),
                    day,
                )
                for day, path in readable_paths.items()
            )
            dated_splits = splits.withColumn(
                "logical_date", explode(array_compact(array(*date_exprs)))
            )
            return dated_splits.withColumn("object_key", col("file"))

        records = read_records(
            self.spark,
            sorted(set(readable_paths.values())),
            add_key_and_date,
            True,
            scratch,
            pattern="*",
        )
        path_by_date = create_map(
            *(lit(value) for export in self.paths.items() for value in export)
        )
        return records.bind(DEVICE_COLUMNS, {"active": "true"}).select(
            "row_id",
            "logical_date",
            "text.*",
            path_by_date[col("logical_date")].alias("source_file"),
        )

    def _readable(self, day: date, scratch: str) -> str:
        """Return the export's path, or the path of a staged copy if Spark does not support its file name."""
        if not files.exists(self.spark, self.paths[day]):
            raise FileNotFoundError(
                f"the device export of {day} is missing: {self.paths[day]}"
            )
        path = files.qualify_path(self.spark, self.paths[day])
        folder, _, name = path.rpartition("/")
        if name.endswith(".csv") and is_unsupported_path(name):
            (path,) = copy_with_safe_names(self.spark, folder, [name], scratch)
        return path


@dataclass(frozen=True)
class DatabaseDeviceSource:
    """Device source backed by a database table with one row per device, read as the export for `as_of`."""

    database: Database
    table: str
    as_of: date
    partition_column: str | None = None

    def read(self, scratch: str | None = None) -> DataFrame:
        devices = self.database.read(self.table, self.partition_column).select(
            *DEVICE_COLUMNS
        )
        return devices.withColumns(
            {"logical_date": lit(self.as_of), "row_id": lit(1).cast("bigint")}
        )
