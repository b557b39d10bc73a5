"""Jobs outside the daily load: quarantining rejected rows, loading late rows and checking rerun idempotency."""

from collections.abc import Callable
from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by, min_by, struct

from gaugeworks.functions.text import trimmed
from gaugeworks.functions.times import time_literal
from gaugeworks.operators.devices import filter_unknown_devices, join_devices
from gaugeworks.operators.frames import get_distinct_dates, union_all
from gaugeworks.operators.merge import DELIVERY_ORDER, compare_states, keep_last
from gaugeworks.operators.quality import (
    DEFAULT_QUALITY_GATE,
    VALID,
    Gate,
    admitted_rows,
    with_verdict,
)
from gaugeworks.operators.tasks import bounded_tasks, transform_per_key
from gaugeworks.plans.pipeline import LoadReport, Pipeline
from gaugeworks.plans.run_log import StepResults
from gaugeworks.plans.silver import check_dates, upsert_readings
from gaugeworks.schema import READING_COLUMNS, READING_KEY, VALIDATE
from gaugeworks.storage.scratch import materialize, temporary_folder
from gaugeworks.storage.table import TableSpec
from gaugeworks.storage.warehouse import BRONZE, GOLD, MASTER, SILVER, Warehouse

_CHECKED_ROW = (
    "row_id bigint, device_id string, event_timestamp timestamp_ntz, metric_name string, "
    "metric_value decimal(28,10), source_file string, batch_id string, verdict string, logical_date date NOT NULL"
)
VALID_READINGS = TableSpec(
    "staging", "valid_readings", _CHECKED_ROW, partition="logical_date"
)
QUARANTINE = TableSpec(
    "staging", "quarantined_readings", _CHECKED_ROW, partition="logical_date"
)

# These audit columns are regenerated on every load, so they are excluded from change detection.
GENERATED_COLUMNS = ("batch_id", "ingested_at", "processed_at", "refreshed_at")


def split_valid_and_quarantine(pipeline: Pipeline, raw: DataFrame) -> LoadReport:
    """Write valid raw rows to a staging table and quarantine the rest with their verdict.

    The dates in `raw` are overwritten in both tables, and their counts are logged as a validation step.
    The step uses a separate schedule so that a restart does not mistake it for an interrupted load.
    """
    warehouse = pipeline.warehouse
    gate = pipeline.gate
    report = LoadReport(get_distinct_dates(raw))

    def validate_and_split(_: datetime) -> StepResults:
        master = warehouse.master.read()
        results = check_dates(raw, master, report.dates, gate)
        classified_df = with_verdict(raw, master, report.note(results), gate)
        valid_counts = {
            day: result.rows_processed
            for day, result in results.items()
            if result.rows_processed
        }
        is_valid = col("verdict") == VALID
        warehouse.table(VALID_READINGS).replace_dates(
            classified_df.filter(is_valid), report.dates, valid_counts
        )
        with temporary_folder(warehouse.spark) as temp_dir:
            warehouse.table(QUARANTINE).replace_dates(
                materialize(classified_df.filter(~is_valid), temp_dir), report.dates
            )
        return results

    with bounded_tasks(raw.sparkSession, raw.count()):
        replace(pipeline.log, schedule=f"{pipeline.log.schedule}_quarantine").run(
            VALIDATE, report.dates, validate_and_split
        )
    return report


def promote_positive_readings(
    warehouse: Warehouse, raw: DataFrame, now: datetime
) -> None:
    """Upsert raw readings with positive values into silver, bypassing the quality gate and the device check.

    Existing readings have only `metric_value` updated, to the latest positive value. New readings take
    the date of their first positive row, as if the rows had been upserted one at a time.
    """
    sort_key = struct(*DELIVERY_ORDER)

    def aggregate_by_key(df: DataFrame) -> DataFrame:
        return df.groupBy(*READING_KEY).agg(
            max_by("metric_value", sort_key).alias("metric_value"),
            F.min("logical_date").alias("logical_date"),
            min_by("batch_id", sort_key).alias("batch_id"),
            time_literal(now).alias("processed_at"),
        )

    updates_df = transform_per_key(
        raw.filter(col("metric_value") > 0).dropna(subset=READING_KEY),
        READING_KEY,
        aggregate_by_key,
    )
    with temporary_folder(warehouse.spark) as temp_dir:
        warehouse.silver.upsert(
            materialize(updates_df, temp_dir), update=["metric_value"]
        )


def find_recoverable_orphans(
    raw: DataFrame,
    master: DataFrame,
    exports: DataFrame,
    gate: Gate = DEFAULT_QUALITY_GATE,
) -> DataFrame:
    """Return readings whose device is in `exports` but not `master`, with its first export date as `listed_on`."""
    listed_on_df = exports.groupBy("device_id").agg(
        F.min("logical_date").alias("listed_on")
    )
    orphans_df = filter_unknown_devices(admitted_rows(raw, gate), master).select(
        *READING_COLUMNS, "batch_id", "row_id"
    )
    latest_df = keep_last(orphans_df, READING_KEY).drop("row_id")
    return join_devices(latest_df, listed_on_df, trimmed("device_id")).filter(
        col("listed_on").isNotNull()
    )


def recover_orphans(
    warehouse: Warehouse,
    raw: DataFrame,
    master: DataFrame,
    exports: DataFrame,
    now: datetime,
    gate: Gate = DEFAULT_QUALITY_GATE,
) -> DataFrame:
    """Upsert recoverable orphans into silver and return them. `master` is the snapshot that rejected them."""
    recovered_df = materialize(find_recoverable_orphans(raw, master, exports, gate))
    upsert_readings(warehouse, recovered_df, now)
    return recovered_df


def diff_layers_after_rerun(
    warehouse: Warehouse, rerun: Callable[[], object]
) -> DataFrame:
    """Call `rerun` on a loaded warehouse and compare each layer's rows before and after."""
    layers = {"master": MASTER, "bronze": BRONZE, "silver": SILVER, "gold": GOLD}
    snapshots = {
        spec: materialize(warehouse.table(spec).read().drop(*GENERATED_COLUMNS))
        for spec in layers.values()
    }
    rerun()
    return union_all(
        compare_states(
            snapshots[spec], warehouse.table(spec).read(), GENERATED_COLUMNS
        ).select(lit(layer).alias("layer"), "*")
        for layer, spec in layers.items()
    )
