"""The cleaned readings table, partitioned by event date but published by logical date."""

import hashlib
from collections import defaultdict
from collections.abc import Collection
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_set

from gaugeworks.operators.frames import create_local_dataframe, filter_by_dates
from gaugeworks.storage import files
from gaugeworks.storage.table import Table

_INDEX_COLUMNS = "event_date date, file_names_digest string, logical_dates array<date>"


class ReadingsTable(Table):
    """A table with an index of the logical dates in each partition.

    Without the index, filtering by logical date would require opening every file. An entry is valid only
    while the partition's file names match its digest, so changes by any writer are detected, and a missing
    or partial index is rebuilt automatically. The index has one row per event date.
    """

    def delivered_on(self, dates: Collection[date]) -> DataFrame:
        """Return the rows for the given logical dates, using the index to prune partitions."""
        self._update_index()
        event_dates = [
            day
            for day, (_, logical_dates) in self._index.items()
            if not set(logical_dates).isdisjoint(dates)
        ]
        return filter_by_dates(self.read(event_dates), dates)

    @property
    def _index_folder(self) -> str:
        return f"{self._layer_folder}/_index/{self.spec.name}"

    @cached_property
    def _index(self) -> dict[date, tuple[str, list[date]]]:
        if not files.exists(self.spark, self._index_folder):
            return {}
        index_df = self.spark.read.schema(_INDEX_COLUMNS).parquet(self._index_folder)
        return {
            day: (digest, logical_dates)
            for day, digest, logical_dates in index_df.collect()
        }

    def _file_digests(self) -> dict[date, str]:
        digests = defaultdict(hashlib.sha256)
        for path in files.glob_paths(self.spark, f"{self.location}/event_date=*/*"):
            *_, folder, file_name = path.split("/")
            digests[date.fromisoformat(folder.partition("=")[2])].update(
                f"{file_name}/".encode()
            )
        return {day: digest.hexdigest() for day, digest in digests.items()}

    def _update_index(self) -> None:
        digests = self._file_digests()
        stale_dates = [
            day
            for day, digest in digests.items()
            if self._index.get(day, (None,))[0] != digest
        ]
        self._refresh()
        if not stale_dates:
            return
        logical_dates = dict(
            self.read(stale_dates)
            .groupBy("event_date")
            .agg(collect_set("logical_date"))
            .collect()
        )
        self._index.update(
            {day: (digests[day], logical_dates.get(day, [])) for day in stale_dates}
        )
        index_df = create_local_dataframe(
            self.spark, [(day, *self._index[day]) for day in digests], _INDEX_COLUMNS
        )
        index_df.coalesce(1).write.mode("overwrite").parquet(self._index_folder)
