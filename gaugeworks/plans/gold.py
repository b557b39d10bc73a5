"""Publish daily metrics to the gold layer and the dashboard database."""

from collections.abc import Collection
from datetime import date, datetime

from pyspark.sql import DataFrame

from gaugeworks.functions.times import time_literal
from gaugeworks.operators.frames import filter_by_dates
from gaugeworks.operators.metrics import daily_metrics
from gaugeworks.plans.run_log import StepResults, StepResult
from gaugeworks.schema import DAILY_METRIC_COLUMNS
from gaugeworks.sources.jdbc import Database
from gaugeworks.storage.scratch import materialize, temporary_folder
from gaugeworks.storage.warehouse import Warehouse


def replace_daily_metrics(
    warehouse: Warehouse, readings: DataFrame, dates: Collection[date], now: datetime
) -> StepResults:
    """Overwrite each date in gold with its daily metrics, clearing dates that have no readings."""
    metrics = daily_metrics(filter_by_dates(readings, dates), warehouse.master.read())
    with temporary_folder(warehouse.spark) as temp_dir:
        gold_df = materialize(metrics, temp_dir).withColumn(
            "refreshed_at", time_literal(now)
        )
        row_counts = warehouse.gold.replace_dates(gold_df, clear=dates)
    return {day: StepResult(row_counts.get(day, 0)) for day in dates}


def publish_to_database(
    metrics: DataFrame,
    dates: Collection[date],
    database: Database,
    table: str = "daily_device_metrics",
) -> None:
    """Overwrite the given dates in a dashboard database table, leaving other dates unchanged."""
    database.replace_dates(
        table, metrics.select(*DAILY_METRIC_COLUMNS), "report_date", dates
    )
