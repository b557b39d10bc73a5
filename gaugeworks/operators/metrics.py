"""Daily aggregates for the gold layer."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from gaugeworks.functions.stats import mean, value_stats
from gaugeworks.operators.devices import with_device_attributes
from gaugeworks.schema import SERIES_KEY


def group_by_series_and_day(readings: DataFrame):
    """Group readings by series and `logical_date` (the delivery date), aliased as `report_date`."""
    return readings.groupBy(*SERIES_KEY, col("logical_date").alias("report_date"))


def compute_daily_stats(readings: DataFrame) -> DataFrame:
    return group_by_series_and_day(readings).agg(*value_stats())


def compute_daily_means(readings: DataFrame) -> DataFrame:
    """Compute `day_avg` for each series and day with at least one non-null value."""
    non_null_readings = readings.filter(col("metric_value").isNotNull())
    return group_by_series_and_day(non_null_readings).agg(
        mean("metric_value").alias("day_avg")
    )


def daily_metrics(readings: DataFrame, master: DataFrame) -> DataFrame:
    """Compute daily statistics per series, enriched with the device's current type and location.

    The master is joined after aggregation, when even a high-volume device has only one row per metric
    and day. This is equivalent to joining first because the master has one row per device.
    """
    return with_device_attributes(compute_daily_stats(readings), master)
