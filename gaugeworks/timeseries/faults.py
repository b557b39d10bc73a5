"""Find sensors that misbehave in ways that pass the quality check.

These need each series in order, or its exact median. `per_group` spreads a very large series over many tasks.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    call_function,
    coalesce,
    col,
    count,
    greatest,
    lead,
    least,
    lit,
    regr_slope,
    try_divide,
    unix_date,
    when,
)

from gaugeworks.functions.text import trimmed
from gaugeworks.functions.times import (
    MICROS_PER_SECOND,
    arrival_lag_days,
    epoch_micros,
    hour_floor,
    micros_between,
)
from gaugeworks.operators.devices import with_device_attributes
from gaugeworks.operators.groups import MAX_GROUP_ROWS, Groups, apply_per_group
from gaugeworks.schema import READING_KEY, SERIES_KEY
from gaugeworks.storage.scratch import materialize

# Smaller slopes are floating-point noise.
_FLAT_SLOPE = 1e-9


def _select_non_null_values(readings: DataFrame, *columns: str) -> DataFrame:
    return readings.filter(col("metric_value").isNotNull()).select(
        *columns, "metric_value"
    )


def outages(
    readings: DataFrame, factor: float = 3, max_group_rows: int = MAX_GROUP_ROWS
) -> DataFrame:
    """Find reporting gaps longer than `factor` times the device's median reporting interval."""

    def find_gaps(timestamps: DataFrame, groups: Groups) -> DataFrame:
        intervals = (
            groups.with_previous(
                timestamps.distinct(),
                epoch_micros(col("gap_end")),
                "gap_end",
                "gap_start",
            )
            .filter(col("gap_start").isNotNull())
            .withColumn("micros", micros_between(col("gap_start"), col("gap_end")))
        )
        return groups.with_median(intervals, "micros", "usual").filter(
            col("micros") > factor * col("usual")
        )

    timestamps = readings.select(
        trimmed("device_id").alias("device_id"), col("event_timestamp").alias("gap_end")
    )
    return apply_per_group(timestamps, ["device_id"], find_gaps, max_group_rows).select(
        "device_id",
        "gap_start",
        "gap_end",
        (col("micros") / MICROS_PER_SECOND).alias("gap_seconds"),
        (col("usual") / MICROS_PER_SECOND).alias("usual_seconds"),
    )


def _get_observation_window(
    readings: DataFrame, site_hours: DataFrame
) -> tuple[Column, Column]:
    """Return the start and end of the period in which missing reports can indicate an outage.

    It starts on the first logical date, or on an earlier day if late-arriving data gives that day at least a quarter
    of the peak daily report count. It ends with the last reported hour, capped at the end of the last logical date.
    """
    first_date, last_date = readings.agg(
        F.min("logical_date"), F.max("logical_date")
    ).first()
    daily_stats = (
        site_hours.groupBy(col("hour").cast("date"))
        .agg(F.sum("count"), F.max("hour"))
        .collect()
    )
    peak_count = max((report_count for _, report_count, _ in daily_stats), default=0)
    start = min(
        [
            first_date,
            *(
                day
                for day, report_count, _ in daily_stats
                if 4 * report_count >= peak_count
            ),
        ]
    )
    last_hour = max((str(hour) for *_, hour in daily_stats), default=None)
    start, last_date, last_hour = (
        lit(value).cast("timestamp_ntz") for value in (start, last_date, last_hour)
    )
    return start, least(
        last_hour + lit(timedelta(hours=1)), last_date + lit(timedelta(days=1))
    )


def silent_sites(
    readings: DataFrame,
    master: DataFrame,
    min_hours: int = 3,
    min_missed: int = 10,
    max_lag_days: int = 30,
) -> DataFrame:
    """Find consecutive clock hours in which no device at a site reported, suggesting a power or network outage.

    `missed_reports` is the outage duration in hours times the site's mean number of reporting devices per hour. It
    must reach `min_missed`, or every gap at a small site would be flagged. An outage that lasts to the end of the
    observation window is `ongoing`. Device IDs are trimmed before joining. A reading is ignored as a device clock
    error if it is timestamped more than `max_lag_days` before its arrival or more than a day after it.
    """
    one_hour = lit(timedelta(hours=1))
    device_id = trimmed("device_id").alias("device_id")
    valid_readings = readings.filter(arrival_lag_days().between(-1, max_lag_days))
    device_hours = valid_readings.select(
        device_id, hour_floor(col("event_timestamp")).alias("hour")
    ).distinct()
    device_locations = master.groupBy(device_id).agg(
        F.min("location").alias("location")
    )
    # Pre-aggregate to one row per site and hour to keep the window partitions small.
    site_hours = materialize(
        with_device_attributes(device_hours, device_locations, ["location"])
        .groupBy("location", "hour")
        .count()
    )
    start, end = _get_observation_window(readings, site_hours)

    site_window = Window.partitionBy("location")
    next_report_hour = lead("hour").over(site_window.orderBy("hour"))
    observed_hours = (
        call_function(
            "div",
            F.max("hour").over(site_window)
            - greatest(F.min("hour").over(site_window), start),
            one_hour,
        )
        + 1
    )
    silent_hours = call_function(
        "div", col("silent_until") - col("silent_from"), one_hour
    )
    return (
        site_hours.filter(col("location").isNotNull())
        .select(
            "location",
            greatest(col("hour") + one_hour, start).alias("silent_from"),
            least(next_report_hour, end).alias("silent_until"),
            next_report_hour.isNull().alias("ongoing"),
            try_divide(
                F.sum(when(col("hour") >= start, col("count"))).over(site_window),
                observed_hours,
            ).alias("per_hour"),
        )
        .withColumns(
            {
                "silent_hours": silent_hours,
                "missed_reports": silent_hours * col("per_hour"),
            }
        )
        .filter(
            (col("silent_hours") >= min_hours) & (col("missed_reports") >= min_missed)
        )
        .withColumnRenamed("per_hour", "devices_per_hour")
    )


def stuck_runs(
    readings: DataFrame, min_readings: int = 6, max_group_rows: int = MAX_GROUP_ROWS
) -> DataFrame:
    """Find runs of at least `min_readings` consecutive equal values. Nulls and reporting gaps do not end a run."""
    event_time = col("event_timestamp")
    value = col("metric_value")

    def find_runs(df: DataFrame, groups: Groups) -> DataFrame:
        df = df.withColumn("micros", epoch_micros(event_time))
        df = groups.with_previous(df, col("micros"), "metric_value", "previous")
        df = df.withColumn(
            "opens_at", when(~value.eqNullSafe(col("previous")), event_time)
        )
        return (
            groups.with_previous(df, col("micros"), "opens_at", "opened_at")
            .groupBy(*SERIES_KEY, coalesce("opens_at", "opened_at").alias("run_start"))
            .agg(
                F.max(event_time).alias("run_end"),
                F.max(value).alias("stuck_value"),
                count("*").alias("reading_count"),
            )
            .filter(col("reading_count") >= min_readings)
        )

    return apply_per_group(
        _select_non_null_values(readings, *READING_KEY),
        SERIES_KEY,
        find_runs,
        max_group_rows,
    )


def outliers(
    readings: DataFrame,
    deviations: int = 6,
    min_values: int = 10,
    max_group_rows: int = MAX_GROUP_ROWS,
) -> DataFrame:
    """Find readings more than `deviations` times the median absolute deviation (MAD) from their series' median.

    Unlike the mean and standard deviation, the median and MAD are robust to the outliers being detected.
    """

    def find_outliers(df: DataFrame, groups: Groups) -> DataFrame:
        df = groups.with_median(df, "metric_value", "median_value", min_rows=min_values)
        df = df.withColumn("distance", F.abs(col("metric_value") - col("median_value")))
        mad = col("median_deviation")
        df = groups.with_median(df, "distance", "median_deviation")
        return df.filter((mad > 0) & (col("distance") > mad * deviations))

    return apply_per_group(
        _select_non_null_values(readings, *READING_KEY),
        SERIES_KEY,
        find_outliers,
        max_group_rows,
    ).select(
        *READING_KEY,
        "metric_value",
        col("median_value").cast("double"),
        col("median_deviation").cast("double")
    )


def compute_daily_medians(
    readings: DataFrame, max_group_rows: int = MAX_GROUP_ROWS
) -> DataFrame:
    """Compute the exact median, as `level`, for each series and logical date with a non-null value."""
    group_keys = [*SERIES_KEY, "logical_date"]

    def compute_medians(df: DataFrame, groups: Groups) -> DataFrame:
        return (
            groups.with_median(df, "metric_value", "level")
            .groupBy(*group_keys)
            .agg(F.max("level").alias("level"))
        )

    daily_medians = apply_per_group(
        _select_non_null_values(readings, *group_keys),
        group_keys,
        compute_medians,
        max_group_rows,
    )
    return daily_medians.withColumn("level", col("level").cast("double"))


def drift(
    readings: DataFrame, min_days: int = 7, max_group_rows: int = MAX_GROUP_ROWS
) -> DataFrame:
    """Fit a least-squares line to each series' daily medians and return its slope and fitted value on the last day."""
    epoch_day = unix_date("logical_date")
    slope = regr_slope("level", epoch_day)
    return (
        compute_daily_medians(readings, max_group_rows)
        .groupBy(*SERIES_KEY)
        .agg(
            count("*").alias("day_count"),
            when(F.abs(slope) < _FLAT_SLOPE, 0.0)
            .otherwise(slope)
            .alias("slope_per_day"),
            (avg("level") + slope * (F.max(epoch_day) - avg(epoch_day))).alias(
                "fitted_last"
            ),
        )
        .filter(col("day_count") >= min_days)
    )
