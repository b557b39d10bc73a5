"""Resampling and smoothing of irregular time series."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrays_zip,
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    inline,
    lead,
    least,
    lit,
    max_by,
    sequence,
    sort_array,
    struct,
    try_element_at,
)

from gaugeworks.functions.times import hour_ceiling
from gaugeworks.operators.metrics import compute_daily_means
from gaugeworks.schema import SERIES_KEY


def hourly_values(readings: DataFrame, max_age_hours: int = 6) -> DataFrame:
    """Resample each series hourly, forward-filling the latest value while it is less than `max_age_hours` old.

    Only the last reading up to each hour boundary can be selected. Pre-aggregating to that reading limits the
    window input to one row per series and hour, regardless of the sensor's sampling rate.
    """
    latest_per_hour = (
        readings.filter(col("metric_value").isNotNull())
        .groupBy(*SERIES_KEY, hour_ceiling(col("event_timestamp")).alias("first_hour"))
        .agg(
            F.max("event_timestamp").alias("observed_at"),
            max_by("metric_value", "event_timestamp").alias("metric_value"),
        )
    )
    next_reading_hour = lead("first_hour").over(
        Window.partitionBy(*SERIES_KEY).orderBy("first_hour")
    )
    one_hour = lit(timedelta(hours=1))
    fill_hours = least(
        call_function("div", next_reading_hour - col("first_hour"), one_hour),
        lit(max_age_hours),
    )
    return (
        latest_per_hour.withColumn("hours", fill_hours)
        .withColumn("age", explode(sequence(lit(0), col("hours") - 1)))
        .select(
            *SERIES_KEY,
            (col("first_hour") + one_hour * col("age")).alias("hour_at"),
            "observed_at",
            "metric_value"
        )
    )


def smoothed_levels(readings: DataFrame, weight: float = 0.3) -> DataFrame:
    """Exponentially smooth each series' daily means, with `weight` as the smoothing factor for the latest day.

    The recurrence runs over an array with one entry per day, so its size is bounded by the date range.
    """

    def append_smoothed_level(levels: Column, day: Column) -> Column:
        smoothed = weight * day["day_avg"] + (1 - weight) * try_element_at(
            levels, lit(-1)
        )
        return concat(levels, array(coalesce(smoothed, day["day_avg"])))

    return (
        compute_daily_means(readings)
        .groupBy(*SERIES_KEY)
        .agg(sort_array(collect_list(struct("report_date", "day_avg"))).alias("day"))
        .withColumn(
            "level",
            aggregate("day", array().cast("array<double>"), append_smoothed_level),
        )
        .select(*SERIES_KEY, inline(arrays_zip("day", "level")))
        .select(*SERIES_KEY, "day.report_date", "day.day_avg", "level")
    )
