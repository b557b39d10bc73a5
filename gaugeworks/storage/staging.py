"""A staging folder next to a table that holds new partition data until the write is complete.

Rows are staged in their final layout, so publishing only has to move files. The exception is the *leading*
row of each existing partition, which is rewritten through Spark's partition overwrite so that Spark
deletes the old files. This library never directly deletes files created by an earlier run.
"""

import uuid
from collections.abc import Collection
from dataclasses import dataclass
from datetime import date

from pyspark.sql import SparkSession

from gaugeworks.storage import files

LEADING = "_leading"

# Marker files for each commit phase: all rows staged, old rows deleted, all new rows published.
READY = "_READY"
EMPTIED = "_EMPTIED"
PUBLISHED = "_PUBLISHED"

_created_in_this_run: set[str] = set()


@dataclass(frozen=True)
class Staging:
    spark: SparkSession
    folder: str
    partition: str | None

    @classmethod
    def create(
        cls, spark: SparkSession, parent: str, partition_column: str | None
    ) -> "Staging":
        folder = f"{parent}/{uuid.uuid4().hex}"
        _created_in_this_run.add(folder)
        return cls(spark, folder, partition_column)

    @classmethod
    def unpublished(
        cls, spark: SparkSession, parent: str, partition_column: str | None
    ) -> list["Staging"]:
        candidates = (
            cls(spark, f"{parent}/{name}", partition_column)
            for name in files.list_subfolders(spark, parent)
        )
        return [
            staging
            for staging in candidates
            if staging.has(READY) and not staging.has(PUBLISHED)
        ]

    @property
    def leading_rows(self) -> str:
        return f"{self.folder}/{LEADING}=true"

    @property
    def other_rows(self) -> str:
        return f"{self.folder}/{LEADING}=false"

    def dates(self, data_path: str) -> set[date]:
        return {
            date.fromisoformat(name.partition("=")[2])
            for name in files.list_subfolders(self.spark, data_path)
        }

    def has(self, marker: str) -> bool:
        return files.exists(self.spark, f"{self.folder}/{marker}")

    def mark(self, marker: str) -> None:
        files.touch(self.spark, f"{self.folder}/{marker}")

    def include(self, dates: Collection[date]) -> None:
        """Mark these date partitions for overwrite even if they have no staged rows."""
        for day in dates:
            files.make_folder(self.spark, f"{self.other_rows}/{self.partition}={day}")

    def exclude(self, dates: Collection[date]) -> None:
        """Discard the staged data for these dates."""
        for data_path in (self.leading_rows, self.other_rows):
            self._remove(*(f"{data_path}/{self.partition}={day}" for day in dates))

    def discard(self) -> None:
        # Delete the READY marker first so a partially deleted folder is never treated as complete.
        self._remove(f"{self.folder}/{READY}", self.folder)

    def _remove(self, *paths: str) -> None:
        if self.folder in _created_in_this_run:
            for path in paths:
                file_system, hadoop_path = files.resolve(self.spark, path)
                file_system.delete(hadoop_path, True)
