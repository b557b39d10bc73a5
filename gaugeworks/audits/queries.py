"""Predefined audit queries for a dataset folder. Queries with exact results are paired with equivalent SQL."""

from pyspark.sql import DataFrame, SparkSession

from gaugeworks import sql
from gaugeworks.audits import deliveries, layers, lengths
from gaugeworks.dataset import Dataset
from gaugeworks.operators.frames import get_latest_date


def bronze_date_extract(spark: SparkSession, folder: str) -> DataFrame:
    """Return the bronze readings for the latest logical date."""
    raw = Dataset(spark, folder).bronze
    return layers.get_readings_for_date(raw, get_latest_date(raw))


BRONZE_DATE_EXTRACT_SQL = f"""
    SELECT {sql.READING} FROM bronze_readings WHERE logical_date = (SELECT max(logical_date) FROM bronze_readings)"""


def rows_per_date(spark: SparkSession, folder: str) -> DataFrame:
    """Count bronze rows per logical date, latest date first."""
    return layers.count_by_date(Dataset(spark, folder).bronze)


ROWS_PER_DATE_SQL = """
    SELECT logical_date, count(*) AS row_count FROM bronze_readings GROUP BY ALL ORDER BY logical_date DESC"""


def layer_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the rows in the bronze and silver layers."""
    dataset = Dataset(spark, folder)
    return layers.count_by_layer({"bronze": dataset.bronze, "silver": dataset.silver})


LAYER_COUNTS_SQL = """
    SELECT 'bronze' AS layer, count(*) AS row_count FROM bronze_readings
    UNION ALL SELECT 'silver', count(*) FROM silver_readings"""


def layer_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile row counts from bronze to silver for each logical date."""
    dataset = Dataset(spark, folder)
    return layers.reconcile(dataset.bronze, dataset.master)


LAYER_RECONCILIATION_SQL = f"""
    WITH fates AS (
        SELECT logical_date,
               CASE WHEN verdict <> 'valid' THEN verdict
                    WHEN row_id < max(row_id) OVER (PARTITION BY {sql.KEY}, logical_date) THEN 'repeat'
                    WHEN logical_date < max(logical_date) OVER (PARTITION BY {sql.KEY}, verdict) THEN 'moved'
                    ELSE 'kept' END AS fate
        FROM {sql.with_verdict()})
    SELECT logical_date, count(*) AS bronze_rows,
           count(*) FILTER (fate = 'date_failed') AS held_rows, count(*) FILTER (fate = 'blank_key') AS blank_rows,
           count(*) FILTER (fate = 'orphan') AS orphan_rows, count(*) FILTER (fate = 'repeat') AS repeat_rows,
           count(*) FILTER (fate = 'moved') AS moved_rows, count(*) FILTER (fate = 'kept') AS kept_rows
    FROM fates GROUP BY ALL"""


def duplicate_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicate readings with conflicting values and report the latest value."""
    return layers.conflicting_duplicates(Dataset(spark, folder).bronze)


DUPLICATE_CONFLICTS_SQL = f"""
    SELECT {sql.KEY}, count(*) AS deliveries, count(DISTINCT [metric_value]) AS distinct_values,
           count(DISTINCT logical_date) AS date_count,
           first(metric_value ORDER BY logical_date, row_id) AS first_value,
           last(metric_value ORDER BY logical_date, row_id) AS winning_value,
           last(row_id ORDER BY logical_date, row_id) AS winning_row_id
    FROM bronze_readings WHERE NOT {sql.BLANK_KEY}
    GROUP BY ALL HAVING distinct_values > 1"""


def silver_change_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Build an audit trail of the changes each date's upsert makes to silver."""
    dataset = Dataset(spark, folder)
    return layers.build_change_feed(dataset.bronze, dataset.silver, dataset.master)


SILVER_CHANGE_FEED_SQL = f"""
    WITH steps AS (
        SELECT {sql.KEY}, w.logical_date, w.metric_value AS new_value,
               lag(w.metric_value, 1, s.metric_value) OVER history AS old_value,
               lag(w.logical_date, 1, s.logical_date) OVER history AS old_date
        FROM {sql.deduplicate_per_date(sql.valid())} w LEFT JOIN silver_readings s USING ({sql.KEY})
        WINDOW history AS (PARTITION BY {sql.KEY} ORDER BY w.logical_date))
    SELECT {sql.KEY}, logical_date,
           CASE WHEN old_date IS NULL THEN 'insert'
                WHEN old_value IS NOT DISTINCT FROM new_value THEN 'resend'
                ELSE 'correction' END AS change_type,
           old_value, new_value, old_date
    FROM steps"""


def stale_gold_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Find published daily metrics that a refresh would change."""
    dataset = Dataset(spark, folder)
    return layers.stale_daily_metrics(dataset.bronze, dataset.master)


STALE_GOLD_ROWS_SQL = f"""
    WITH published AS (
        SELECT *, logical_date = max(logical_date) OVER (PARTITION BY {sql.KEY}) AS is_current
        FROM {sql.deduplicate_per_date(sql.valid())})
    SELECT device_id, metric_name, logical_date AS report_date,
           count(*) AS published_count, count(*) FILTER (is_current) AS current_count,
           avg(metric_value) AS published_avg, avg(metric_value) FILTER (is_current) AS current_avg
    FROM published GROUP BY ALL HAVING current_count < published_count"""


def gate_threshold_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Count the dates and rows that would pass or fail at different quality gate thresholds."""
    return deliveries.threshold_sweep(Dataset(spark, folder).bronze)


GATE_THRESHOLD_SWEEP_SQL = f"""
    WITH dates AS (
        SELECT count(*) AS total, count(*) FILTER ({sql.BLANK_KEY}) AS blanks
        FROM bronze_readings GROUP BY logical_date)
    SELECT threshold_percent, count(total) AS passed_dates, (SELECT count(*) FROM dates) - count(total) AS failed_dates,
           coalesce(sum(total - blanks), 0)::BIGINT AS admitted_rows,
           (SELECT coalesce(sum(total - blanks), 0)::BIGINT FROM dates) - admitted_rows AS withheld_rows
    FROM (SELECT unnest([0, 1, 2, 3, 5, 10, 20]) AS threshold_percent)
    LEFT JOIN dates ON 100 * blanks <= threshold_percent * total
    GROUP BY threshold_percent"""


def source_file_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Count blank fields, orphan rows and duplicates per source file."""
    dataset = Dataset(spark, folder)
    return deliveries.file_quality(dataset.bronze, dataset.master)


SOURCE_FILE_QUALITY_SQL = f"""
    SELECT logical_date, source_file, count(*) AS total_rows,
           count(*) FILTER ({sql.blank("device_id")}) AS blank_ids,
           count(*) FILTER (event_timestamp IS NULL) AS null_times,
           count(*) FILTER ({sql.blank("metric_name")}) AS blank_metrics,
           count(*) FILTER (metric_value IS NULL) AS null_values,
           count(*) FILTER (is_orphan AND NOT {sql.blank("device_id")}) AS orphan_rows,
           count(*) FILTER (NOT is_blank) - count(DISTINCT ({sql.KEY})) FILTER (NOT is_blank) AS repeat_rows
    FROM (SELECT *, {sql.orphan()} AS is_orphan, {sql.BLANK_KEY} AS is_blank FROM bronze_readings)
    GROUP BY ALL"""


def late_arrival_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile the lag between event time and logical date in each daily batch."""
    return deliveries.lateness(Dataset(spark, folder).bronze)


LATE_ARRIVAL_PROFILE_SQL = """
    SELECT logical_date,
           CASE WHEN lag IS NULL THEN 'unknown' WHEN lag < 0 THEN 'future' WHEN lag = 0 THEN 'same_day'
                WHEN lag = 1 THEN 'next_day' WHEN lag <= 7 THEN 'within_week' ELSE 'older' END AS lag_class,
           count(*) AS row_count, count(*) / sum(count(*)) OVER (PARTITION BY logical_date) AS share,
           min(lag) AS min_lag, max(lag) AS max_lag
    FROM (SELECT logical_date, (logical_date - event_timestamp::DATE)::INTEGER AS lag FROM bronze_readings)
    GROUP BY logical_date, lag_class"""


def batch_volume_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Find sites whose daily row count is far below or above the median of the previous seven days."""
    dataset = Dataset(spark, folder)
    return deliveries.volume_anomalies(dataset.bronze, dataset.master)


BATCH_VOLUME_ANOMALIES_SQL = f"""
    WITH located AS (
        SELECT location, b.logical_date, row_id
        FROM bronze_readings b JOIN device_master m ON m.device_id = {sql.trim("b.device_id")}
        WHERE location IS NOT NULL),
    calendar AS (
        SELECT location, unnest((
            SELECT generate_series(min(logical_date), max(logical_date), INTERVAL 1 DAY) FROM bronze_readings
        ))::DATE AS logical_date
        FROM (SELECT DISTINCT location FROM located)),
    days AS (
        SELECT location, logical_date, count(row_id) AS row_count
        FROM calendar LEFT JOIN located USING (location, logical_date) GROUP BY ALL)
    SELECT *, (median(row_count) OVER week)::BIGINT AS usual_count,
           CASE WHEN 2 * row_count < usual_count THEN 'low'
                WHEN 2 * row_count > 3 * usual_count THEN 'high' END AS direction
    FROM days
    WINDOW week AS (PARTITION BY location ORDER BY logical_date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)
    QUALIFY count(*) OVER week = 7 AND usual_count > 0 AND direction IS NOT NULL"""


def unit_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Find sensors that reported in more than one unit."""
    return deliveries.find_unit_conflicts(Dataset(spark, folder).bronze)


UNIT_CONFLICTS_SQL = f"""
    WITH named AS (
        SELECT {sql.TRIMMED_ID} AS device_id, {sql.trim("metric_name")} AS metric_name, {sql.trim("unit")} AS unit,
               logical_date, metric_value
        FROM bronze_readings)
    SELECT device_id, metric_name, unit, count(*) AS row_count, min(logical_date) AS first_date,
           max(logical_date) AS last_date, avg(metric_value) AS avg_value
    FROM named WHERE device_id <> '' AND metric_name <> '' AND unit <> ''
    GROUP BY device_id, metric_name, unit
    QUALIFY count(*) OVER (PARTITION BY device_id, metric_name) > 1"""


def metric_name_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Find metric name variants that split a sensor's readings across multiple gold rows."""
    return deliveries.misspelled_metrics(Dataset(spark, folder).bronze)


METRIC_NAME_VARIANTS_SQL = f"""
    SELECT metric_name, first(metric_name) OVER alike AS usual_name, count(*) AS row_count,
           count(DISTINCT source_file) AS file_count, max(logical_date) AS last_date
    FROM bronze_readings WHERE NOT {sql.blank("metric_name")} GROUP BY metric_name
    WINDOW alike AS (PARTITION BY {sql.plain("metric_name")} ORDER BY count(*) DESC, metric_name)
    QUALIFY metric_name <> usual_name"""


def audit_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Return a reproducible random sample of 20 bronze rows per source file for manual review."""
    return deliveries.sample_per_file(Dataset(spark, folder).bronze)


def overlong_text(spark: SparkSession, folder: str) -> DataFrame:
    """Report the maximum length, violation counts and violation date range for each length-limited column."""
    dataset = Dataset(spark, folder)
    summary_df, _ = lengths.build_length_report(
        {table: dataset.table(table) for table in lengths.TABLE_LENGTH_SPECS}
    )
    return summary_df


OVERLONG_TEXT_SQL = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, {limit} AS declared_length,
           max(length({column}))::INTEGER AS max_length, count(*) FILTER (overlong) AS overlong_rows,
           count(DISTINCT {column}) FILTER (overlong) AS overlong_values,
           min(logical_date) FILTER (overlong) AS first_date, max(logical_date) FILTER (overlong) AS last_date
    FROM (SELECT *, length({column}) > {limit} AS overlong FROM {table})"""
    for table, spec in lengths.TABLE_LENGTH_SPECS.items()
    for column, limit in spec.lengths.items()
)
