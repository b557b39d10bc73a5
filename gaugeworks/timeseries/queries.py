"""Predefined time series queries over a dataset folder, with SQL equivalents where plain SQL can express them."""

from pyspark.sql import DataFrame, SparkSession

from gaugeworks import sql
from gaugeworks.dataset import Dataset
from gaugeworks.timeseries import baselines, faults, grids


def reporting_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Find reporting gaps longer than three times the device's median reporting interval."""
    return faults.outages(Dataset(spark, folder).silver)


REPORTING_GAPS_SQL = f"""
    WITH intervals AS (
        SELECT device_id, lag(gap_end) OVER (PARTITION BY device_id ORDER BY gap_end) AS gap_start, gap_end,
               epoch_us(gap_end) - epoch_us(gap_start) AS micros
        FROM (SELECT DISTINCT {sql.TRIMMED_ID} AS device_id, event_timestamp AS gap_end FROM silver_readings))
    SELECT device_id, gap_start, gap_end, micros / 1e6 AS gap_seconds, usual / 1e6 AS usual_seconds
    FROM (SELECT *, median(micros) OVER (PARTITION BY device_id) AS usual FROM intervals)
    WHERE micros > 3 * usual"""


def site_outages(spark: SparkSession, folder: str) -> DataFrame:
    """Find periods of three hours or more in which no device at a site reported."""
    dataset = Dataset(spark, folder)
    return faults.silent_sites(dataset.silver, dataset.master)


SITE_OUTAGES_SQL = f"""
    WITH sites AS (SELECT {sql.TRIMMED_ID} AS id, min(location) AS location FROM device_master GROUP BY ALL),
    hours AS (
        SELECT location, date_trunc('hour', event_timestamp) AS hour, count(DISTINCT {sql.TRIMMED_ID}) AS devices
        FROM silver_readings LEFT JOIN sites ON id = {sql.TRIMMED_ID}
        WHERE logical_date - event_timestamp::DATE BETWEEN -1 AND 30 GROUP BY ALL),
    covered AS (
        SELECT hour::DATE AS day FROM hours GROUP BY day QUALIFY 4 * sum(devices) >= max(sum(devices)) OVER ()),
    period AS (
        SELECT least(min(logical_date), (SELECT min(day) FROM covered))::TIMESTAMP AS opens,
               least(max(logical_date) + INTERVAL 1 DAY, (SELECT max(hour) FROM hours) + INTERVAL 1 HOUR) AS closes
        FROM silver_readings)
    SELECT location, greatest(hour + INTERVAL 1 HOUR, opens) AS silent_from,
           least(lead(hour) OVER (site ORDER BY hour), closes) AS silent_until, hour = max(hour) OVER site AS ongoing,
           sum(devices) FILTER (hour >= opens) OVER site
               / (date_diff('hour', greatest(min(hour) OVER site, opens), max(hour) OVER site) + 1) AS devices_per_hour,
           date_diff('hour', silent_from, silent_until) AS silent_hours,
           silent_hours * devices_per_hour AS missed_reports
    FROM hours, period WHERE location IS NOT NULL WINDOW site AS (PARTITION BY location)
    QUALIFY silent_hours >= 3 AND missed_reports >= 10"""


def stuck_sensors(spark: SparkSession, folder: str) -> DataFrame:
    """Find runs of six or more consecutive identical values from a sensor."""
    return faults.stuck_runs(Dataset(spark, folder).silver)


STUCK_SENSORS_SQL = """
    WITH numbered AS (
        SELECT *, row_number() OVER (PARTITION BY device_id, metric_name ORDER BY event_timestamp)
                - row_number() OVER (PARTITION BY device_id, metric_name, metric_value ORDER BY event_timestamp) AS run
        FROM silver_readings WHERE metric_value IS NOT NULL)
    SELECT device_id, metric_name, min(event_timestamp) AS run_start, max(event_timestamp) AS run_end,
           metric_value AS stuck_value, count(*) AS reading_count
    FROM numbered GROUP BY device_id, metric_name, metric_value, run HAVING reading_count >= 6"""


def reading_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Find outliers, such as spikes and fault codes, that pass key validation and distort the daily statistics."""
    return faults.outliers(Dataset(spark, folder).silver)


def _exact_median(column: str) -> str:
    return f"((quantile_disc({column}, 0.5) - quantile_disc(-{column}, 0.5)) * 0.5)"


READING_OUTLIERS_SQL = f"""
    WITH medians AS (
        SELECT device_id, metric_name, {_exact_median("metric_value")} AS middle
        FROM silver_readings GROUP BY ALL HAVING count(metric_value) >= 10),
    distances AS (
        SELECT *, abs(metric_value - middle) AS distance
        FROM silver_readings JOIN medians USING (device_id, metric_name)),
    spreads AS (SELECT device_id, metric_name, {_exact_median("distance")} AS spread FROM distances GROUP BY ALL)
    SELECT {sql.KEY}, metric_value, middle::DOUBLE AS median_value, spread::DOUBLE AS median_deviation
    FROM distances JOIN spreads USING (device_id, metric_name)
    WHERE spread > 0 AND distance > 6 * spread"""


def sensor_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each sensor's drift rate to identify those that need recalibration."""
    return faults.drift(Dataset(spark, folder).silver)


SENSOR_DRIFT_SQL = f"""
    WITH points AS (
        SELECT device_id, metric_name, {_exact_median("metric_value")}::DOUBLE AS level,
               logical_date - max(logical_date) OVER (PARTITION BY device_id, metric_name) AS day
        FROM silver_readings WHERE metric_value IS NOT NULL GROUP BY device_id, metric_name, logical_date)
    SELECT device_id, metric_name, count(*) AS day_count,
           CASE WHEN abs(regr_slope(level, day)) < 1e-9 THEN 0 ELSE regr_slope(level, day) END AS slope_per_day,
           regr_intercept(level, day) AS fitted_last
    FROM points GROUP BY ALL HAVING day_count >= 7"""


def hourly_resample(spark: SparkSession, folder: str) -> DataFrame:
    """Resample every sensor to a common hourly grid, forward-filling values less than six hours old."""
    return grids.hourly_values(Dataset(spark, folder).silver)


HOURLY_RESAMPLE_SQL = """
    SELECT device_id, metric_name, hour_at, event_timestamp AS observed_at, metric_value
    FROM (SELECT *, date_trunc('hour', event_timestamp) + to_hours(unnest(range(7))) AS hour_at FROM silver_readings)
    WHERE metric_value IS NOT NULL AND event_timestamp <= hour_at AND hour_at < event_timestamp + INTERVAL 6 HOUR
    QUALIFY row_number() OVER (PARTITION BY device_id, metric_name, hour_at ORDER BY event_timestamp DESC) = 1"""


def smoothed_daily_levels(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the exponentially weighted moving average of each sensor's daily means."""
    return grids.smoothed_levels(Dataset(spark, folder).silver)


SMOOTHED_DAILY_LEVELS_SQL = """
    WITH days AS (
        SELECT device_id, metric_name, logical_date AS report_date, avg(metric_value) AS day_avg
        FROM silver_readings WHERE metric_value IS NOT NULL GROUP BY ALL)
    SELECT *, list_reduce(list(day_avg) OVER history, lambda so_far, today: 0.3 * today + 0.7 * so_far) AS level
    FROM days WINDOW history AS (PARTITION BY device_id, metric_name ORDER BY report_date)"""


def clipped_baselines(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each sensor's baseline and spread after iterative sigma clipping at three standard deviations."""
    return baselines.clipped(Dataset(spark, folder).silver)
