"""List and read the landing folder, where producers write daily files under `<root>/<prefix>/YYYY-MM-DD/`."""

import re
from collections.abc import Collection
from contextlib import suppress
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit, substr

from gaugeworks.functions.times import date_range
from gaugeworks.operators.frames import create_local_dataframe
from gaugeworks.sources import inventory
from gaugeworks.sources.awkward_files import copy_with_safe_names, is_unsupported_path
from gaugeworks.sources.csv_records import CsvRecords, read_records
from gaugeworks.storage import files
from gaugeworks.storage.scratch import create_session_folder

LISTING_COLUMNS = (
    "object_key string, logical_date date, byte_size bigint, modified_millis bigint"
)


@dataclass(frozen=True)
class LandingFolder:
    """A date-partitioned landing folder at any URI that Spark supports.

    Files are read in place, except those with names Spark cannot read, which are staged first.
    Set `multiline` if quoted fields may contain line breaks.
    """

    spark: SparkSession
    root: str
    prefix: str = inventory.DEFAULT_PREFIX
    multiline: bool = False

    def folder(self, day: date) -> str:
        return f"{self.root}/{self.prefix}/{day}"

    def no_input(self, day: date) -> str:
        return f"no .csv file under {self.folder(day)}/"

    def listing(self, dates: Collection[date] | None = None) -> DataFrame:
        """List all files for `dates` (default: all dates) in the LISTING_COLUMNS schema, without opening them."""
        rows = [
            (f"{self.prefix}/{day}/{file.name}", day, file.size, file.modified_millis)
            for day in self._delivered(dates)
            for file in files.walk(self.spark, self.folder(day))
        ]
        return create_local_dataframe(self.spark, rows, LISTING_COLUMNS)

    def files(self, dates: Collection[date] | None = None) -> DataFrame:
        """Return the object key, logical date and size of each listed file."""
        return self.listing(dates).drop("modified_millis")

    def manifest(self, day: date | None = None) -> DataFrame:
        """Return the input files for `day` (default: all dates). Raise if the requested day has none."""
        input_files = inventory.manifest(self.files(day and [day]))
        if day and input_files.isEmpty():
            raise FileNotFoundError(self.no_input(day))
        return input_files

    def missing_dates(
        self, start: date | None = None, end: date | None = None
    ) -> DataFrame:
        """Return the dates with no input. The range defaults to the first and last dates with input."""
        return inventory.find_dates_without_input(
            self.files(date_range(start, end) if start and end else None), start, end
        )

    def records(
        self, dates: Collection[date] | None = None, scratch: str | None = None
    ) -> CsvRecords:
        """Read the input files for `dates` (default: all dates) into `scratch` or a new scratch folder."""
        scratch = scratch or create_session_folder(self.spark)
        paths, unsupported_keys = [], []
        for day in self._delivered(dates):
            folder = self.folder(day)
            csv_names = [
                file.name
                for file in files.walk(self.spark, folder)
                if file.name.endswith(".csv")
            ]
            supported_paths = [
                f"{folder}/{name}"
                for name in csv_names
                if not is_unsupported_path(name)
            ]
            paths += (
                [folder] if len(supported_paths) == len(csv_names) else supported_paths
            )
            unsupported_keys += [
                f"{self.prefix}/{day}/{name}"
                for name in csv_names
                if is_unsupported_path(name)
            ]
        staged_files = (
            copy_with_safe_names(self.spark, self.root, unsupported_keys, scratch)
            if unsupported_keys
            else {}
        )
        return read_records(
            self.spark,
            [*paths, *staged_files],
            lambda splits: self._locate(splits, staged_files),
            self.multiline,
            scratch,
        )

    def _delivered(self, dates: Collection[date] | None) -> list[date]:
        """Return the requested dates that have a folder. Listing only these avoids walking the full history."""
        folder_dates = []
        for name in files.list_subfolders(self.spark, f"{self.root}/{self.prefix}"):
            if re.fullmatch(r"\d{4}-\d\d-\d\d", name):
                with suppress(ValueError):
                    folder_dates.append(date.fromisoformat(name))
        return [day for day in folder_dates if dates is None or day in dates]

    def _locate(self, splits: DataFrame, staged_files: dict[str, str]) -> DataFrame:
        """Derive `object_key` and `logical_date` from the `file` of each split."""
        object_key = substr(
            "file",
            lit(len(files.get_absolute_path(self.spark, self.root).rstrip("/")) + 2),
        )
        if staged_files:
            lookup_rows = [
                (files.get_absolute_path(self.spark, path), original_key)
                for path, original_key in staged_files.items()
            ]
            splits = splits.join(
                create_local_dataframe(
                    self.spark, lookup_rows, "file string, original string"
                ),
                "file",
                "left",
            )
            object_key = coalesce("original", object_key)
        return inventory.with_folder_date(
            splits.withColumn("object_key", object_key), self.prefix
        )
