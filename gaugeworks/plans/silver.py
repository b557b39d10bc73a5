"""Validate raw rows and merge them into the silver layer."""

from collections.abc import Collection, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, first, lead

from gaugeworks.functions.times import time_literal
from gaugeworks.operators.devices import get_latest_states
from gaugeworks.operators.frames import filter_by_dates
from gaugeworks.operators.merge import DELIVERY_ORDER, keep_last
from gaugeworks.operators.quality import Gate, quality_counts, filter_valid_rows
from gaugeworks.operators.tasks import transform_per_key
from gaugeworks.plans.run_log import StepResults, StepResult
from gaugeworks.schema import READING_COLUMNS, READING_KEY
from gaugeworks.storage.warehouse import Warehouse


def upsert_devices(warehouse: Warehouse, exports: DataFrame, now: datetime) -> int:
    """Upsert each device's latest export row into the master, keep other devices, and return the input row count."""
    row_count = exports.count()
    if row_count:
        warehouse.master.upsert(
            get_latest_states(exports).withColumn("processed_at", time_literal(now))
        )
    return row_count


def check_dates(
    raw: DataFrame, master: DataFrame, dates: Collection[date], gate: Gate
) -> StepResults:
    """Count valid and rejected rows per date, and reject dates that fail the quality gate or have no rows."""
    counts_by_date = {
        day: counts
        for day, *counts in quality_counts(
            filter_by_dates(raw, dates), master, gate
        ).collect()
    }
    results = {}
    for day in dates:
        total, blank_count, orphan_count = counts_by_date.get(day, (0, 0, 0))
        reason = gate.objection(blank_count, total)
        rejected_count = blank_count + orphan_count
        results[day] = (
            StepResult(0, blank_count, reason)
            if reason
            else StepResult(total - rejected_count, rejected_count)
        )
    return results


def deliveries(
    raw: DataFrame, master: DataFrame, dates: Sequence[date], gate: Gate
) -> DataFrame:
    """Return the latest valid row per reading key and date. `dates` must have passed the quality gate.

    Within `dates`, `first_sent` is the first date the key appears on and `resent_on` is the next one, if any.
    """
    window = Window.partitionBy(*READING_KEY).orderBy(*DELIVERY_ORDER)
    history_columns = {
        "first_sent": first("logical_date").over(window),
        "resent_on": lead("logical_date").over(window),
    }

    def deduplicate_per_date(df: DataFrame) -> DataFrame:
        return (
            df.withColumns(history_columns)
            .filter(~col("resent_on").eqNullSafe(col("logical_date")))
            .drop("row_id")
        )

    def deduplicate_per_batch(df: DataFrame) -> DataFrame:
        # Grouping by batch_id keeps strings out of the aggregation buffer, so Spark can use a hash aggregate instead
        # of a sort aggregate. This leaves one row per reading key, date and batch, regardless of duplicate count.
        return keep_last(df, [*READING_KEY, "logical_date", "batch_id"])

    valid_df = filter_valid_rows(filter_by_dates(raw, dates), master, gate).select(
        *READING_COLUMNS, "batch_id", "row_id"
    )
    return transform_per_key(
        valid_df, READING_KEY, deduplicate_per_date, collapse=deduplicate_per_batch
    )


def get_next_merge_dates(
    warehouse: Warehouse, staged_df: DataFrame, dates: Sequence[date]
) -> list[date]:
    """Return the longest prefix of `dates` for which one merge yields the same gold as sequential loads.

    This is nearly always all of them. The exception is a reloaded date with silver readings that are missing
    from its new files but present on a later date: its gold must be computed before they are overwritten.
    """
    if len(dates) == 1:
        return list(dates)
    warehouse.silver.recover()
    silver_df = warehouse.silver.delivered_on(dates[:-1]).select(
        *READING_KEY, "logical_date"
    )
    if silver_df.isEmpty():
        return list(dates)
    first_sent_df = staged_df.select(*READING_KEY, "first_sent")
    conflicts_df = silver_df.join(first_sent_df, list(READING_KEY)).filter(
        col("first_sent") > col("logical_date")
    )
    cutoff_date = conflicts_df.agg(F.min("logical_date")).first()[0] or dates[-1]
    return [day for day in dates if day <= cutoff_date]


def get_latest_rows(staged_df: DataFrame, merge_dates: Sequence[date]) -> DataFrame:
    """Return the latest row per reading key within `merge_dates`, which is the version stored in silver."""
    return filter_by_dates(staged_df, merge_dates).filter(
        col("resent_on").isNull() | (col("resent_on") > merge_dates[-1])
    )


def get_superseded_rows(staged_df: DataFrame, merge_dates: Sequence[date]) -> DataFrame:
    """Return rows superseded by a later date in `merge_dates`. They still count toward their own date in gold."""
    return filter_by_dates(staged_df, merge_dates).filter(
        col("resent_on") <= merge_dates[-1]
    )


def upsert_readings(warehouse: Warehouse, readings: DataFrame, now: datetime) -> None:
    """Upsert deduplicated readings into silver, updating the value, date and batch ID of existing rows."""
    updates_df = readings.select(
        *READING_COLUMNS, "batch_id", time_literal(now).alias("processed_at")
    )
    warehouse.silver.upsert(updates_df)
