"""Read a folder of exported tables, each stored as `<name>.parquet`, for the predefined queries."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

_READING_SCHEMA = "device_id string, event_timestamp timestamp_ntz, metric_name string, metric_value decimal(28,10)"
_DEVICE_SCHEMA = (
    "device_id string, device_type string, location string, owner_id string"
)
_FILE_LINE_SCHEMA = "object_key string, line_no bigint, line_text string"

TABLE_SCHEMAS = {
    "bronze_readings": (
        f"row_id bigint, {_READING_SCHEMA}, raw_payload string, unit string, source_file string, "
        "ingested_at timestamp_ntz, logical_date date, batch_id string"
    ),
    "silver_readings": f"{_READING_SCHEMA}, logical_date date, batch_id string, processed_at timestamp_ntz",
    "landing_lines": _FILE_LINE_SCHEMA,
    "landing_fixes": _FILE_LINE_SCHEMA,
    "device_master": f"{_DEVICE_SCHEMA}, active boolean, logical_date date, processed_at timestamp_ntz",
    "device_snapshots": f"row_id bigint, logical_date date, {_DEVICE_SCHEMA}, active string",
    "machine_readings": f"{_READING_SCHEMA}, logical_date date, device_type string",
    "device_inspections": "inspection_id bigint, device_id string, logical_date date, faulty boolean",
    "run_log": (
        "run_id string, dag_id string, task_id string, logical_date date, started_at timestamp_ntz, "
        "finished_at timestamp_ntz, duration_seconds decimal(28,10), rows_processed bigint, "
        "rows_rejected bigint, status string, error_message string, created_at timestamp_ntz"
    ),
}


@dataclass(frozen=True)
class Dataset:
    spark: SparkSession
    folder: str

    def table(self, name: str) -> DataFrame:
        return self.spark.read.schema(TABLE_SCHEMAS[name]).parquet(
            f"{self.folder}/{name}.parquet"
        )

    @property
    def bronze(self) -> DataFrame:
        """Raw rows, typed but not validated. Within a logical date, `row_id` increases in delivery order."""
        return self.table("bronze_readings")

    @property
    def silver(self) -> DataFrame:
        """Validated, deduplicated rows, one per reading."""
        return self.table("silver_readings")

    @property
    def master(self) -> DataFrame:
        """The device master table, one row per device."""
        return self.table("device_master")

    @property
    def exports(self) -> DataFrame:
        """Dated device snapshots exported from the asset system, with attributes as raw strings."""
        return self.table("device_snapshots")

    @property
    def landing_lines(self) -> DataFrame:
        """An archive of the landing folder, one row per line of a file."""
        return self.table("landing_lines")

    @property
    def run_log(self) -> DataFrame:
        """The pipeline run log, one row per step attempt."""
        return self.table("run_log")
