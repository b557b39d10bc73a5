"""A Parquet table in the Spark catalog, supporting append, partition overwrite and upsert.

`append` adds rows, `replace_dates` overwrites whole date partitions, and `upsert` rewrites only the partitions
affected by a set of changes. Concurrent writers are not supported.
"""

import logging
from collections import Counter
from collections.abc import Collection, Iterable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import date
from functools import cached_property
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    concat_ws,
    count,
    expr,
    lit,
    raise_error,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from gaugeworks.functions.text import quoted
from gaugeworks.operators.frames import (
    build_date_predicate,
    create_local_dataframe,
    filter_by_dates,
)
from gaugeworks.operators.merge import upsert_versions, union_versions
from gaugeworks.operators.tasks import bounded_tasks
from gaugeworks.session import setting
from gaugeworks.storage import files
from gaugeworks.storage.layout import TASK, by_task, repartition_by_date
from gaugeworks.storage.staging import EMPTIED, LEADING, PUBLISHED, READY, Staging

logger = logging.getLogger(__name__)

# Row count per partition for a write.
PartitionSizes = Mapping[date, int]


@dataclass(frozen=True)
class TableSpec:
    """A table's schema and storage layout.

    `partition` names a date column. If `partition_time` is set, writers omit the partition column and it is
    derived from that timestamp. Files are sorted by the `sort` columns, so filters on them can skip row groups.
    """

    layer: str
    name: str
    columns: str
    key: tuple[str, ...] = ()
    partition: str | None = None
    partition_time: str | None = None
    sort: tuple[str, ...] = ()
    evolves: bool = False


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


class Table:
    def __init__(
        self, spark: SparkSession, spec: TableSpec, root: str, prefix: str = ""
    ):
        self.spark = spark
        self.spec = spec
        self.database = prefix + spec.layer
        self.name = f"{self.database}.{spec.name}"
        self._layer_folder = files.qualify_path(spark, f"{root}/{spec.layer}")
        self.location = f"{self._layer_folder}/{spec.name}"
        self._pending = f"{self._layer_folder}/_pending/{spec.name}"

    @cached_property
    def _required(self) -> set[str]:
        return {
            field.name
            for field in StructType.fromDDL(self.spec.columns)
            if not field.nullable
        }

    def create(self) -> None:
        """Register the table in the catalog if it does not exist, picking up any data files at its location."""
        self._create_database()
        if self.spark.catalog.tableExists(self.name):
            return
        files.make_folder(self.spark, self.location)
        partition_clause = (
            f"PARTITIONED BY ({self.spec.partition})" if self.spec.partition else ""
        )
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name} ({self.spec.columns}) USING parquet "
            f"OPTIONS (partitionOverwriteMode 'dynamic') {partition_clause} LOCATION {_quote_sql_string(self.location)}"
        )
        self._refresh()
        if self.spec.evolves and self.dates():
            self.add_text_columns(
                self.spark.read.parquet(self.location, mergeSchema=True).columns
            )

    def _create_database(self) -> None:
        if not self.spark.catalog.databaseExists(self.database):
            self.spark.sql(
                f"CREATE DATABASE IF NOT EXISTS {self.database} LOCATION {_quote_sql_string(self._layer_folder)}"
            )
            return
        location = files.qualify_path(
            self.spark,
            unquote(self.spark.catalog.getDatabase(self.database).locationUri),
        )
        if location != self._layer_folder:
            raise ValueError(
                f"database {self.database} lies at {location}, not at {self._layer_folder}"
            )

    def add_text_columns(self, names: Iterable[str], comment: str = "") -> list[str]:
        """Add any missing columns to the schema as strings and return the added names.

        This is a metadata-only change: no files are rewritten, and the new columns are null for existing rows.
        """
        existing_names = {name.lower() for name in self.read().columns}
        added_names = []
        for name in names:
            if name.lower() not in existing_names:
                existing_names.add(name.lower())
                added_names.append(name)
        if added_names:
            columns_ddl = ", ".join(
                f"{quoted(name)} string COMMENT {_quote_sql_string(comment)}"
                for name in added_names
            )
            # Column names come from upstream sources, and Spark would expand any `${...}` in them.
            with setting(self.spark, "spark.sql.variable.substitute", "false"):
                self.spark.sql(f"ALTER TABLE {self.name} ADD COLUMNS ({columns_ddl})")
            logger.info("added columns %s to %s", added_names, self.name)
        return added_names

    def read(self, dates: Collection[date] | None = None) -> DataFrame:
        """Read the whole table, or only the partitions for the given dates."""
        df = self.spark.table(self.name)
        return df if dates is None else filter_by_dates(df, dates, self.spec.partition)

    def read_current(self) -> DataFrame:
        """Refresh and read the table, so a long-running job sees writes made by other jobs.

        An unpartitioned table is empty during an overwrite, so its staged copy is read in that case.
        """
        self._refresh()
        pending_writes = [] if self.spec.partition else self._unpublished()
        return self._leading_rows(pending_writes[0]) if pending_writes else self.read()

    def dates(self) -> set[date]:
        """Return the partition dates registered in the catalog."""
        partitions = self.spark.sql(f"SHOW PARTITIONS {self.name}").collect()
        return {
            date.fromisoformat(row.partition.partition("=")[2]) for row in partitions
        }

    def append(self, df: DataFrame) -> None:
        df = self._conformed(df)
        row_counts = self._sizes(df)
        with self._bounded(df, row_counts):
            self._insert(self._spread(df, row_counts), overwrite=False)

    def replace_dates(
        self,
        df: DataFrame,
        clear: Collection[date] = (),
        row_counts: PartitionSizes | None = None,
    ) -> PartitionSizes:
        """Overwrite every date partition present in `df` and return the row count per date.

        Dates in `clear` are truncated if absent from `df`. Pass `row_counts`, if known, to avoid recomputing them.
        """
        if self._unpublished():
            self.recover()
        df = self._conformed(df)
        row_counts = self._sizes(df) if row_counts is None else row_counts
        if row_counts:
            with self._bounded(df, row_counts):
                self._insert(self._spread(df, row_counts), overwrite=True)
        self.clear(set(clear).difference(row_counts))
        return row_counts

    def replace_sound_dates(
        self, df: DataFrame, row_counts: PartitionSizes, faulty: Column, leading: Column
    ) -> set[date]:
        """Overwrite the date partitions with no `faulty` rows in a single pass over `df`. Return the rejected dates.

        `leading` must match at least one row per date, and ideally exactly one.
        """
        self.recover()
        if not row_counts:
            return set()
        observation = Observation()
        day = col(self.spec.partition).cast("string")
        df = df.observe(
            observation, concat_ws(" ", collect_set(when(faulty, day))).alias("dates")
        )
        with self._staging() as staging, self._bounded(df, row_counts):
            self._stage(self._spread(self._conformed(df), row_counts), leading, staging)
            rejected_dates = set(
                map(date.fromisoformat, observation.get["dates"].split())
            )
            staging.exclude(rejected_dates)
        return rejected_dates

    def clear(self, dates: Collection[date]) -> None:
        """Truncate the partitions for these dates."""
        if not dates:
            return
        self._refresh()
        for day in self.dates().intersection(dates):
            empty_df = create_local_dataframe(
                self.spark, [], self.read().drop(self.spec.partition).schema
            )
            target = f"{self.name} PARTITION ({self.spec.partition} = '{day}')"
            self.spark.sql(
                f"INSERT OVERWRITE {target} SELECT * FROM {{nothing}}", nothing=empty_df
            )

    def upsert(
        self,
        changes_df: DataFrame,
        update: Collection[str] | None = None,
        only_if: Column | None = None,
        removed: DataFrame | None = None,
    ) -> None:
        """Delete the `removed` rows, then insert new keys and update existing ones; see `merge.upsert_versions`.

        Only affected partitions are rewritten, and their existing rows are shuffled and written once.
        `changes_df` must have one row per key. It is read twice, so materialize it first if it is expensive to compute.
        """
        self.recover()
        changes_df = self._conformed(changes_df)
        removed = None if removed is None else self._conformed(removed)
        key = self.spec.key
        partition_column = self.spec.partition
        if not partition_column:
            with self._staging() as staging:
                upsert_versions(
                    union_versions(self.read(), changes_df, removed),
                    key,
                    update,
                    only_if,
                ).write.parquet(staging.leading_rows)
            return

        key_hash = xxhash64(*key)
        change_stats = (
            changes_df.groupBy(partition_column)
            .agg(count("*"), F.min(key_hash))
            .collect()
        )
        row_counts = Counter({day: row_count for day, row_count, _ in change_stats})
        delete_only_dates = (
            set()
            if removed is None
            else set(self._sizes(removed)).difference(row_counts)
        )
        rewrite_dates = self.dates() & {*row_counts, *delete_only_dates}
        if rewrite_dates:
            existing_df = self.read(rewrite_dates)
            row_counts += Counter(self._sizes(existing_df))
            df = by_task(
                union_versions(existing_df, changes_df, removed),
                partition_column,
                row_counts,
                key,
            )
            df = upsert_versions(
                df, list(dict.fromkeys([TASK, partition_column, *key])), update, only_if
            ).drop(TASK)
        elif row_counts:
            df = self._spread(changes_df, row_counts)
        else:
            return
        with self._staging() as staging, self._bounded(changes_df, row_counts):
            self._stage(
                df,
                key_hash.isin(
                    [
                        min_hash
                        for day, _, min_hash in change_stats
                        if day in rewrite_dates
                    ]
                ),
                staging,
            )
            staging.include(delete_only_dates & rewrite_dates)

    def recover(self) -> None:
        """Refresh table metadata and complete any earlier write that was staged but not fully published."""
        self._refresh()
        for staging in self._unpublished():
            logger.warning(
                "finishing an interrupted write to %s from %s",
                self.name,
                staging.folder,
            )
            self._publish(staging)

    def _refresh(self) -> None:
        """Invalidate cached file listings and register partitions written outside this catalog."""
        self.spark.catalog.refreshTable(self.name)
        if self.spec.partition:
            folders = files.glob_paths(
                self.spark, f"{self.location}/{self.spec.partition}=*"
            )
            stored_dates = {
                date.fromisoformat(folder.rpartition("=")[2]) for folder in folders
            }
            if unregistered_dates := stored_dates and stored_dates - self.dates():
                partition_specs = " ".join(
                    f"PARTITION ({self.spec.partition} = '{day}')"
                    for day in unregistered_dates
                )
                self.spark.sql(
                    f"ALTER TABLE {self.name} ADD IF NOT EXISTS {partition_specs}"
                )

    @contextmanager
    def _staging(self) -> Iterator[Staging]:
        """Yield a staging area and publish it on success.

        A failure inside the block leaves the table unchanged. If publishing fails, `recover` completes the write.
        """
        staging = Staging.create(self.spark, self._pending, self.spec.partition)
        try:
            yield staging
            staging.mark(READY)
        except BaseException:
            staging.discard()
            raise
        self._publish(staging)

    def _stage(self, df: DataFrame, leading: Column, staging: Staging) -> None:
        partition_columns = [LEADING, self.spec.partition]
        df = df.withColumn(
            LEADING,
            leading & expr(build_date_predicate(self.dates(), self.spec.partition)),
        )
        df.sortWithinPartitions(*partition_columns, *self.spec.sort).write.partitionBy(
            partition_columns
        ).parquet(staging.folder)

    def _unpublished(self) -> list[Staging]:
        return Staging.unpublished(self.spark, self._pending, self.spec.partition)

    def _leading_rows(self, staging: Staging) -> DataFrame:
        return self.spark.read.schema(self.read().schema).parquet(staging.leading_rows)

    def _publish(self, staging: Staging) -> None:
        if not staging.has(EMPTIED):
            if files.exists(self.spark, staging.leading_rows):
                self._insert(self._leading_rows(staging), overwrite=True)
            self.clear(
                staging.dates(staging.other_rows) - staging.dates(staging.leading_rows)
            )
            staging.mark(EMPTIED)
        if files.exists(self.spark, staging.other_rows):
            self._move_in(staging)
        staging.mark(PUBLISHED)
        staging.discard()

    def _move_in(self, staging: Staging) -> None:
        try:
            files.move_into(self.spark, staging.other_rows, self.location)
        finally:
            self._refresh()

    def _conformed(self, df: DataFrame) -> DataFrame:
        """Conform `df` to the table's column order and types, filling missing columns with null and enforcing NOT NULL."""
        input_names = {name.lower() for name in df.columns}
        columns = []
        for field in self.read().schema:
            name = (
                field.name == self.spec.partition and self.spec.partition_time
            ) or field.name
            value = (
                col(quoted(name)) if name.lower() in input_names else lit(None)
            ).cast(field.dataType.simpleString())
            if name in self._required:
                value = coalesce(
                    value, raise_error(f"{self.name}.{name} must not be null")
                )
            columns.append(value.alias(field.name))
        return df.select(*columns)

    def _sizes(self, df: DataFrame) -> PartitionSizes:
        return (
            dict(df.groupBy(self.spec.partition).count().collect())
            if self.spec.partition
            else {}
        )

    @contextmanager
    def _bounded(self, df: DataFrame, row_counts: PartitionSizes) -> Iterator[None]:
        """Limit task size during a write. Applies to both sessions, since a streaming micro-batch has its own."""
        total_rows = sum(row_counts.values())
        with bounded_tasks(self.spark, total_rows), bounded_tasks(
            df.sparkSession, total_rows
        ):
            yield

    def _spread(self, df: DataFrame, row_counts: PartitionSizes) -> DataFrame:
        return repartition_by_date(df, self.spec.partition, row_counts)

    def _insert(self, df: DataFrame, overwrite: bool) -> None:
        sort_columns = [name for name in (self.spec.partition, *self.spec.sort) if name]
        if sort_columns:
            df = df.sortWithinPartitions(*sort_columns)
        try:
            df.write.insertInto(self.name, overwrite=overwrite)
        except Exception:
            # Some files may already have been replaced, so a retry must not use the stale file listing.
            self.spark.catalog.refreshTable(self.name)
            raise
