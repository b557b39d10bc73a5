"""Ingest source files into the bronze layer exactly as received."""

import re
from collections.abc import Collection
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, inline, lit, struct, when

from gaugeworks.functions.text import quoted
from gaugeworks.operators.devices import cast_export_columns
from gaugeworks.operators.frames import create_local_dataframe, filter_by_dates
from gaugeworks.plans.run_log import StepResults, StepResult
from gaugeworks.schema import DELIVERED_COLUMNS
from gaugeworks.sources.conform import (
    PARSERS,
    bronze_rows,
    get_extra_columns,
    find_malformed_fields,
    add_lineage_columns,
)
from gaugeworks.sources.csv_records import CsvRecords
from gaugeworks.sources.devices import CsvExports
from gaugeworks.sources.landing import LandingFolder
from gaugeworks.storage.table import TableSpec
from gaugeworks.storage.warehouse import BRONZE, Warehouse

# Catalog comment prefix for columns added by schema evolution. The first-seen date follows it.
_FIRST_DELIVERED = "first delivered on "


def count_files(
    landing: LandingFolder, records: CsvRecords, dates: Collection[date]
) -> StepResults:
    """Count the files read for each date and reject dates with no input files."""
    results = {day: StepResult(counts.files) for day, counts in records.counts.items()}
    return {
        day: results.get(day, StepResult(refusal=landing.no_input(day)))
        for day in dates
    }


def land_readings(
    warehouse: Warehouse, records: CsvRecords, now: datetime, target: TableSpec = BRONZE
) -> StepResults:
    """Overwrite each date partition of a `bronze_table` with its records, adding new columns as strings.

    A malformed timestamp or value rejects the entire date. Rejected dates and dates whose files have no
    records keep their existing rows. Only rejected dates are parsed a second time, to build the error message.
    """
    table = warehouse.table(target)
    first_seen_dates = records.first_dates()
    extra_columns = get_extra_columns(first_seen_dates)
    for name in extra_columns:
        table.add_text_columns([name], f"{_FIRST_DELIVERED}{first_seen_dates[name]}")
    record_counts = {
        day: counts.records for day, counts in records.counts.items() if counts.records
    }
    df = add_lineage_columns(
        bronze_rows(records.bind([*DELIVERED_COLUMNS, *extra_columns])),
        record_counts,
        now,
    )
    df = df.withColumn(target.partition, col("logical_date"))
    rejected_dates = table.replace_sound_dates(
        df, record_counts, faulty=col("_malformed"), leading=col("_row_id") == 1
    )
    rejections = (
        _reject_malformed_dates(filter_by_dates(records.bind(PARSERS), rejected_dates))
        if rejected_dates
        else {}
    )
    return {
        day: rejections.get(day, StepResult(counts.records))
        for day, counts in records.counts.items()
    }


def _reject_malformed_dates(records: DataFrame) -> StepResults:
    first_error = F.min(struct("object_key", "line_no", "column_name", "raw_text"))
    error_summaries = (
        find_malformed_fields(records)
        .groupBy("logical_date")
        .agg(F.count("*"), first_error)
        .collect()
    )
    return {
        day: StepResult(
            refusal=f"{count} malformed field(s), the first in {key} line {line}: {column} is {text!r}"
        )
        for day, count, (key, line, column, text) in error_summaries
    }


def load_device_exports(
    warehouse: Warehouse, exports: CsvExports, now: datetime
) -> None:
    """Overwrite each export's date in the bronze device table, keeping duplicates and rows with missing IDs."""
    exports_df = cast_export_columns(exports.read()).withColumnRenamed(
        "row_id", "_row_id"
    )
    warehouse.bronze_master.replace_dates(
        add_lineage_columns(exports_df, exports.paths, now), clear=exports.paths
    )


def added_columns(warehouse: Warehouse) -> DataFrame:
    """Return the first-seen date and the non-null and null counts of each column added by schema evolution.

    The date comes from the bronze column's comment. A catalog rebuilt from the data files has no comments,
    so the date falls back to the earliest one with a non-null value.
    """
    bronze_df = warehouse.bronze.read()
    column_stats = []
    for name in get_extra_columns(bronze_df.columns):
        has_value = col(quoted(name)).isNotNull()
        match = re.fullmatch(
            _FIRST_DELIVERED + r"(\S+)",
            bronze_df.schema[name].metadata.get("comment", ""),
        )
        first_date = (
            lit(date.fromisoformat(match[1]))
            if match
            else F.min(when(has_value, col("logical_date")))
        )
        column_stats.append(
            struct(lit(name), first_date, count_if(has_value), count_if(~has_value))
        )
    schema = "column_name string, first_date date, filled_rows bigint, null_rows bigint"
    if not column_stats:
        return create_local_dataframe(warehouse.spark, [], schema)
    return bronze_df.agg(
        array(*column_stats).cast(f"array<struct<{schema}>>").alias("reports")
    ).select(inline("reports"))
