"""Dashboard aggregations over the cleaned readings.

Each aggregates to one row per series and day, or per series, before any join or window. This limits
skew: the rows that a single device sends to one task are bounded by the number of days.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    get,
    grouping_id,
    lit,
    max_by,
    row_number,
    unix_date,
    when,
)

from gaugeworks.functions.stats import mean, safe_divide, rounded_mean, value_stats
from gaugeworks.functions.times import arrival_lag_days
from gaugeworks.operators.devices import with_device_attributes
from gaugeworks.operators.metrics import group_by_series_and_day
from gaugeworks.schema import SERIES_KEY


def _compute_daily_totals(readings: DataFrame) -> DataFrame:
    """Compute daily partial aggregates, using sums and counts so that rolled-up means are weighted correctly."""
    return group_by_series_and_day(readings).agg(
        F.sum("metric_value").alias("value_sum"),
        count("metric_value").alias("value_count"),
        count("*").alias("reading_count"),
        F.max("metric_value").alias("max_value"),
        F.min("metric_value").alias("min_value"),
    )


def rounded_daily_metrics(readings: DataFrame, master: DataFrame) -> DataFrame:
    """Return daily metrics rounded to two decimal places, sorted by date descending, then device and metric."""
    display_type = "decimal(21,2)"
    daily_metrics = group_by_series_and_day(readings).agg(
        rounded_mean("metric_value", 2).cast(display_type).alias("avg_value"),
        F.max("metric_value").cast(display_type).alias("max_value"),
        F.min("metric_value").cast(display_type).alias("min_value"),
        count("*").alias("reading_count"),
    )
    return with_device_attributes(daily_metrics, master).orderBy(
        desc("report_date"), *SERIES_KEY
    )


def metrics_by_event_date(readings: DataFrame) -> DataFrame:
    """Compute statistics per series and event date, including a count of late-arriving readings."""
    event_date = col("event_timestamp").cast("date").alias("event_date")
    return readings.groupBy(*SERIES_KEY, event_date).agg(
        *value_stats(), count_if(arrival_lag_days() > 0).alias("late_count")
    )


def rollup_by_site(readings: DataFrame, master: DataFrame) -> DataFrame:
    """Aggregate daily metrics by location and device type, with subtotals for each and a grand total.

    `level` distinguishes subtotal rows from groups whose device attribute is null.
    """
    base_cols = ["report_date", "metric_name"]
    grouping_sets = [
        [*base_cols, "location", "device_type"],
        [*base_cols, "location"],
        [*base_cols, "device_type"],
        base_cols,
    ]
    measure_cols = [
        "device_count",
        "reading_count",
        "avg_value",
        "max_value",
        "min_value",
    ]
    level = get(
        lit(["location_type", "location", "type", "all"]), grouping_id().cast("int")
    )
    return (
        with_device_attributes(_compute_daily_totals(readings), master)
        .groupingSets(grouping_sets, *grouping_sets[0])
        .agg(
            level.alias("level"),
            count("*").alias("device_count"),
            F.sum("reading_count").alias("reading_count"),
            safe_divide(F.sum("value_sum"), F.sum("value_count")).alias("avg_value"),
            F.max("max_value").alias("max_value"),
            F.min("min_value").alias("min_value"),
        )
        .select(*base_cols, "level", "location", "device_type", *measure_cols)
    )


def rolling_week(readings: DataFrame) -> DataFrame:
    """Compute each series' daily mean, previous-day mean and rolling 7-day statistics, using calendar days."""
    series_window = Window.partitionBy(*SERIES_KEY).orderBy("day_number")
    previous_day_window = series_window.rangeBetween(-1, -1)
    week_window = series_window.rangeBetween(-6, 0)
    daily_totals = _compute_daily_totals(readings).withColumns(
        {
            "day_avg": safe_divide(col("value_sum"), col("value_count")),
            "day_number": unix_date("report_date"),
        }
    )
    return daily_totals.select(
        *SERIES_KEY,
        "report_date",
        "day_avg",
        F.max("day_avg").over(previous_day_window).alias("previous_day_avg"),
        F.sum("reading_count").over(week_window).alias("week_count"),
        safe_divide(
            F.sum("value_sum").over(week_window), F.sum("value_count").over(week_window)
        ).alias("week_avg"),
        F.max("max_value").over(week_window).alias("week_max"),
        F.min("min_value").over(week_window).alias("week_min"),
    )


def top_devices(readings: DataFrame, master: DataFrame, places: int = 3) -> DataFrame:
    """Return the top `places` devices by daily maximum per site and metric, breaking ties by lowest device ID.

    Spark also applies the limit on `place` before the shuffle, so a large site does not cause skew.
    """
    non_null_readings = readings.filter(col("metric_value").isNotNull())
    daily_peaks = group_by_series_and_day(non_null_readings).agg(
        F.max("metric_value").alias("max_value")
    )
    partition_cols = ["location", "metric_name", "report_date"]
    rank = row_number().over(
        Window.partitionBy(*partition_cols).orderBy(desc("max_value"), "device_id")
    )
    return (
        with_device_attributes(daily_peaks, master, ["location"])
        .filter(col("location").isNotNull())
        .select(*partition_cols, rank.alias("place"), "device_id", "max_value")
        .filter(col("place") <= places)
    )


def pivot_daily_means(readings: DataFrame, metrics: Sequence[str]) -> DataFrame:
    """Pivot to one row per device and day, with the mean of each of `metrics` and a count of all other readings."""
    metric_name = col("metric_name")
    return readings.groupBy("device_id", col("logical_date").alias("report_date")).agg(
        *(
            mean(when(metric_name == metric, col("metric_value"))).alias(metric)
            for metric in metrics
        ),
        count_if(~metric_name.isin(list(metrics))).alias("other_readings"),
    )


def newest_readings(readings: DataFrame, master: DataFrame) -> DataFrame:
    """Return the latest reading and the latest non-null reading for each series.

    Readings dated after their logical date are excluded. Otherwise, a reading from a device clock set years
    ahead would always be selected as the latest.
    """
    non_null_value_ts = when(col("metric_value").isNotNull(), col("event_timestamp"))
    latest_readings = (
        readings.filter(arrival_lag_days() >= 0)
        .groupBy(*SERIES_KEY)
        .agg(
            F.max("event_timestamp").alias("event_timestamp"),
            max_by("metric_value", "event_timestamp").alias("metric_value"),
            F.max(non_null_value_ts).alias("last_known_at"),
            max_by("metric_value", non_null_value_ts).alias("last_known_value"),
        )
    )
    return with_device_attributes(latest_readings, master, ["location"])
