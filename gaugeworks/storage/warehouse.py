"""The warehouse: four layers and six catalog tables under one root folder."""

import uuid
from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from gaugeworks.dataset import TABLE_SCHEMAS
from gaugeworks.operators.frames import union_all
from gaugeworks.schema import READING_KEY, SERIES_KEY
from gaugeworks.storage.readings import ReadingsTable
from gaugeworks.storage.scratch import create_session_folder
from gaugeworks.storage.table import Table, TableSpec

_LINEAGE_DDL = "source_file string, ingested_at timestamp_ntz, batch_id string"
_DEVICE_ATTRIBUTES_DDL = (
    "device_type string, location string, owner_id string, active boolean"
)


def bronze_table(
    name: str = "device_telemetry", date_column: str = "logical_date"
) -> TableSpec:
    """Build the spec for a raw telemetry table. Loads populate `date_column` and overwrite partitions by it.

    `_row_id` increases in file and line order within a date, and `_record_no` is the record number within a file.
    Loads exclude source columns with a leading underscore, so they cannot collide with these metadata columns.
    """
    schema_ddl = (
        "_row_id bigint, _record_no bigint, device_id string, event_timestamp timestamp_ntz, metric_name string, "
        f"metric_value decimal(28,10), raw_payload string, {_LINEAGE_DDL}, {date_column} date NOT NULL"
    )
    return TableSpec("bronze", name, schema_ddl, partition=date_column, evolves=True)


BRONZE = bronze_table()

BRONZE_MASTER = TableSpec(
    "bronze",
    "master_devices",
    f"_row_id bigint, device_id string, {_DEVICE_ATTRIBUTES_DDL}, {_LINEAGE_DDL}, logical_date date NOT NULL",
    partition="logical_date",
)

# A redelivered reading changes its logical date but never its event date. Partitioning by event date
# therefore lets an upsert find all matching rows by scanning only the event dates in its batch.
# Streaming writes set `_stream_row_id` so that an older, late-arriving row cannot overwrite a newer one.
SILVER = TableSpec(
    "silver",
    "device_telemetry",
    "device_id string NOT NULL, event_timestamp timestamp_ntz NOT NULL, metric_name string NOT NULL, "
    "metric_value decimal(28,10), logical_date date NOT NULL, batch_id string, processed_at timestamp_ntz, "
    "_stream_row_id bigint, event_date date",
    key=READING_KEY,
    partition="event_date",
    partition_time="event_timestamp",
    sort=("logical_date",),
)

MASTER = TableSpec(
    "silver",
    "master_devices",
    f"device_id string NOT NULL, {_DEVICE_ATTRIBUTES_DDL}, logical_date date, processed_at timestamp_ntz, _stream_row_id bigint",
    key=("device_id",),
)

GOLD = TableSpec(
    "gold",
    "daily_device_metrics",
    "device_id string NOT NULL, metric_name string NOT NULL, avg_value double, max_value decimal(28,10), "
    "min_value decimal(28,10), reading_count bigint, device_type string, location string, "
    "refreshed_at timestamp_ntz, report_date date NOT NULL",
    key=(*SERIES_KEY, "report_date"),
    partition="report_date",
)

RUN_LOG = TableSpec("observability", "run_log", TABLE_SCHEMAS["run_log"])

CORE_TABLES = (BRONZE, BRONZE_MASTER, SILVER, MASTER, GOLD, RUN_LOG)


class Warehouse:
    """Provides access to the tables under `root`, creating each on first use.

    Each layer is a catalog database, so the cleaned readings are `silver.device_telemetry` in SQL. `prefix`
    is prepended to each database name so that several warehouses can share one catalog.
    """

    def __init__(self, spark: SparkSession, root: str, prefix: str = ""):
        self.spark = spark
        self.root = root
        self.prefix = prefix
        self._tables: dict[TableSpec, Table] = {}

    @classmethod
    def sandbox(cls, spark: SparkSession, root: str | None = None) -> "Warehouse":
        """Create a warehouse for trial runs. By default it is empty and located in scratch space.

        Its databases have unique names, `sandbox_<id>_<layer>`, and are not cleaned up from a persistent catalog.
        """
        return cls(
            spark,
            root or create_session_folder(spark),
            prefix=f"sandbox_{uuid.uuid4().hex[:12]}_",
        )

    def table(self, spec: TableSpec) -> Table:
        if spec not in self._tables:
            table = (ReadingsTable if spec == SILVER else Table)(
                self.spark, spec, self.root, self.prefix
            )
            table.create()
            self._tables[spec] = table
        return self._tables[spec]

    @property
    def bronze(self) -> Table:
        return self.table(BRONZE)

    @property
    def bronze_master(self) -> Table:
        return self.table(BRONZE_MASTER)

    @property
    def silver(self) -> ReadingsTable:
        return self.table(SILVER)

    @property
    def master(self) -> Table:
        return self.table(MASTER)

    @property
    def gold(self) -> Table:
        return self.table(GOLD)

    @property
    def run_log(self) -> Table:
        return self.table(RUN_LOG)

    def create(self) -> "Warehouse":
        """Create any missing databases and tables, leaving existing ones unchanged."""
        for spec in CORE_TABLES:
            self.table(spec).create()
        return self

    def adopt(
        self,
        bronze: DataFrame | None = None,
        silver: DataFrame | None = None,
        master: DataFrame | None = None,
        run_log: DataFrame | None = None,
    ) -> "Warehouse":
        """Import data from an existing installation as is. The target tables must be empty."""
        if bronze is not None:
            bronze = bronze.withColumnRenamed("row_id", "_row_id")
        for spec, df in (
            (BRONZE, bronze),
            (SILVER, silver),
            (MASTER, master),
            (RUN_LOG, run_log),
        ):
            if df is None:
                continue
            table = self.table(spec)
            if not table.read().isEmpty():
                raise ValueError(f"{table.name} already holds rows")
            if spec.evolves:
                table.add_text_columns(df.columns)
            table.append(df)
        return self

    def recover(self) -> None:
        """Complete any interrupted writes to the master, silver and bronze tables. Only the sole writer may call this."""
        self.master.recover()
        self.silver.recover()
        self.bronze.recover()

    def current_master(self) -> DataFrame:
        """Read the latest device master, which another application may have reloaded during a long-running job."""
        return self.master.read_current()

    def raw_readings(self, dates: Collection[date] | None = None) -> DataFrame:
        """Return bronze readings in the schema that operators and audits expect, with delivery order in `row_id`."""
        return (
            self.bronze.read(dates)
            .withColumn("row_id", col("_row_id"))
            .drop("_row_id", "_record_no")
        )

    def raw_exports(self) -> DataFrame:
        """Return the bronze device exports, with line order in `row_id`."""
        return self.bronze_master.read().withColumnRenamed("_row_id", "row_id")

    def row_counts(self) -> DataFrame:
        def count_rows(spec: TableSpec) -> DataFrame:
            label_columns = lit(spec.layer).alias("layer"), lit(spec.name).alias(
                "table_name"
            )
            return (
                self.table(spec)
                .read()
                .agg(*label_columns, count("*").alias("row_count"))
            )

        return union_all(map(count_rows, CORE_TABLES))
