"""Predefined dashboard queries over a dataset folder. Each exact query is followed by its SQL equivalent."""

from pyspark.sql import DataFrame, SparkSession

from gaugeworks import sql
from gaugeworks.dataset import Dataset
from gaugeworks.reports import dashboards, estimates

# Metrics reported by the fleet's device types.
FLEET_METRICS = (
    "air_temp",
    "rel_moisture",
    "line_press",
    "shaft_shake",
    "flow_rate",
    "motor_amps",
    "supply_volts",
    "tank_level",
)


def gold_report(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily metrics rounded to two decimal places, sorted by date descending."""
    dataset = Dataset(spark, folder)
    return dashboards.rounded_daily_metrics(dataset.silver, dataset.master)


GOLD_REPORT_SQL = """
    WITH days AS (
        SELECT device_id, metric_name, logical_date AS report_date, count(*) AS reading_count,
               max(metric_value) AS highest, min(metric_value) AS lowest,
               replace(sum(metric_value)::VARCHAR, '.', '')::HUGEINT AS total, count(metric_value) * 100000000 AS cent
        FROM silver_readings GROUP BY ALL)
    SELECT device_id, metric_name, report_date,
           ((sign(total) * ((2 * abs(total) + cent) // (2 * cent)))::DECIMAL(30, 0) * 0.01)::DECIMAL(21, 2)
               AS avg_value,
           round(highest, 2)::DECIMAL(21, 2) AS max_value, round(lowest, 2)::DECIMAL(21, 2) AS min_value,
           reading_count, device_type, location
    FROM days LEFT JOIN device_master USING (device_id)
    ORDER BY report_date DESC, device_id, metric_name"""


def event_date_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily statistics by event date instead of logical date."""
    return dashboards.metrics_by_event_date(Dataset(spark, folder).silver)


EVENT_DATE_METRICS_SQL = f"""
    SELECT device_id, metric_name, event_timestamp::DATE AS event_date, {sql.STATS}, count(*) AS reading_count,
           count(*) FILTER (logical_date > event_timestamp::DATE) AS late_count
    FROM silver_readings GROUP BY ALL"""


def site_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily metrics by location and device type, with subtotals."""
    dataset = Dataset(spark, folder)
    return dashboards.rollup_by_site(dataset.silver, dataset.master)


SITE_ROLLUP_SQL = f"""
    SELECT r.logical_date AS report_date, metric_name,
           ['location_type', 'location', 'type', 'all'][grouping(location, device_type) + 1] AS level,
           location, device_type, count(DISTINCT device_id) AS device_count, count(*) AS reading_count, {sql.STATS}
    FROM silver_readings r LEFT JOIN device_master USING (device_id)
    GROUP BY r.logical_date, metric_name, CUBE (location, device_type)"""


def rolling_week_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Return each series' daily mean, previous-day mean and rolling 7-day statistics."""
    return dashboards.rolling_week(Dataset(spark, folder).silver)


ROLLING_WEEK_METRICS_SQL = """
    SELECT device_id, metric_name, report_date,
           avg(metric_value) FILTER (logical_date = report_date) AS day_avg,
           avg(metric_value) FILTER (logical_date = report_date - 1) AS previous_day_avg,
           count(*) AS week_count, avg(metric_value) AS week_avg,
           max(metric_value) AS week_max, min(metric_value) AS week_min
    FROM (SELECT DISTINCT device_id, metric_name, logical_date AS report_date FROM silver_readings)
    JOIN silver_readings USING (device_id, metric_name)
    WHERE logical_date BETWEEN report_date - 6 AND report_date
    GROUP BY ALL"""


def top_devices_per_site(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top three devices by daily maximum per site and metric."""
    dataset = Dataset(spark, folder)
    return dashboards.top_devices(dataset.silver, dataset.master)


TOP_DEVICES_PER_SITE_SQL = f"""
    SELECT location, metric_name, report_date, (row_number() OVER contest)::INTEGER AS place, device_id, max_value
    FROM ({sql.daily_metrics()})
    WHERE location IS NOT NULL AND max_value IS NOT NULL
    WINDOW contest AS (PARTITION BY location, metric_name, report_date ORDER BY max_value DESC, device_id)
    QUALIFY place <= 3"""


def daily_metrics_wide(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per device and day, with a column for the mean of each fleet metric."""
    return dashboards.pivot_daily_means(Dataset(spark, folder).silver, FLEET_METRICS)


DAILY_METRICS_WIDE_SQL = f"""
    SELECT device_id, logical_date AS report_date,
           {", ".join(f"avg(metric_value) FILTER (metric_name = '{name}') AS {name}" for name in FLEET_METRICS)},
           count(*) FILTER (metric_name NOT IN {FLEET_METRICS}) AS other_readings
    FROM silver_readings GROUP BY ALL"""


def latest_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Return the current state of the fleet: the latest reading per device and metric."""
    dataset = Dataset(spark, folder)
    return dashboards.newest_readings(dataset.silver, dataset.master)


LATEST_READINGS_SQL = """
    SELECT device_id, metric_name, max(r.event_timestamp) AS event_timestamp,
           last(r.metric_value ORDER BY r.event_timestamp) AS metric_value,
           max(r.event_timestamp) FILTER (r.metric_value IS NOT NULL) AS last_known_at,
           last(r.metric_value ORDER BY r.event_timestamp) FILTER (r.metric_value IS NOT NULL) AS last_known_value,
           location
    FROM silver_readings r LEFT JOIN device_master USING (device_id)
    WHERE r.event_timestamp::DATE <= r.logical_date
    GROUP BY ALL"""


def approx_active_devices(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate daily and 7-day active devices and distinct readings for each date."""
    return estimates.active_devices(Dataset(spark, folder).bronze)


def approx_value_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate percentiles per metric and device type, as a basis for alarm thresholds."""
    dataset = Dataset(spark, folder)
    return estimates.value_percentiles(dataset.silver, dataset.master)


def approx_chatty_devices(spark: SparkSession, folder: str) -> DataFrame:
    """Find devices that account for roughly 1% or more of a daily batch."""
    return estimates.chatty_devices(Dataset(spark, folder).bronze)
