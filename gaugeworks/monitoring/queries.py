"""Predefined queries on a dataset folder's run log, each with its SQL equivalent."""

from pyspark.sql import DataFrame, SparkSession

from gaugeworks import sql
from gaugeworks.dataset import Dataset
from gaugeworks.monitoring import runs, steps

_IS_LATEST_ATTEMPT_SQL = "row_number() OVER (PARTITION BY dag_id, logical_date, task_id ORDER BY started_at DESC, run_id DESC) = 1"


def latest_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Return the three most recently started task attempts."""
    return steps.latest_attempts(Dataset(spark, folder).run_log)


LATEST_RUNS_SQL = """
    SELECT run_id, dag_id, task_id, logical_date, status, rows_processed, rows_rejected, duration_seconds,
           started_at, finished_at, error_message
    FROM run_log ORDER BY started_at DESC, run_id DESC LIMIT 3"""


def task_duration_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Return the average and maximum duration of each task."""
    return steps.durations(Dataset(spark, folder).run_log)


TASK_DURATION_STATS_SQL = """
    SELECT task_id, count(*) AS attempts, avg(duration_seconds) AS avg_seconds, max(duration_seconds) AS max_seconds
    FROM run_log GROUP BY ALL"""


def failures_by_task(spark: SparkSession, folder: str) -> DataFrame:
    """Rank tasks by failure count."""
    return steps.failure_ranking(Dataset(spark, folder).run_log)


FAILURES_BY_TASK_SQL = """
    SELECT task_id, count(*) AS attempts, count(*) FILTER (status = 'FAILED') AS failures,
           count(DISTINCT (dag_id, logical_date)) FILTER (status = 'FAILED') AS failed_runs,
           (rank() OVER (ORDER BY failures DESC))::INTEGER AS failure_rank
    FROM run_log GROUP BY task_id"""


def failure_causes(spark: SparkSession, folder: str) -> DataFrame:
    """Group failed attempts by task and normalized error message."""
    return steps.recurring_errors(Dataset(spark, folder).run_log)


FAILURE_CAUSES_SQL = f"""
    SELECT task_id, coalesce(nullif({sql.trim("pattern")}, ''), 'unknown') AS cause, count(*) AS failures,
           count(DISTINCT dag_id) AS schedule_count, min(started_at) AS first_seen, max(started_at) AS last_seen
    FROM (SELECT *, regexp_replace(split_part(error_message, chr(10), 1), '[0-9]+', '#', 'g') AS pattern FROM run_log)
    WHERE status = 'FAILED' GROUP BY ALL"""


def failure_recovery_times(spark: SparkSession, folder: str) -> DataFrame:
    """Return each failed attempt with its next successful retry or rerun and the time to recovery."""
    return steps.recovery_times(Dataset(spark, folder).run_log)


FAILURE_RECOVERY_TIMES_SQL = """
    SELECT f.run_id, f.dag_id, f.task_id, f.logical_date, s.run_id AS repair_run_id,
           (epoch_us(s.finished_at) - epoch_us(f.started_at)) / 1e6 AS recovery_seconds
    FROM run_log f LEFT JOIN run_log s
        ON s.dag_id = f.dag_id AND s.task_id = f.task_id AND s.logical_date = f.logical_date
        AND s.status = 'SUCCESS' AND s.started_at > f.started_at
    WHERE f.status = 'FAILED'
    QUALIFY row_number() OVER (PARTITION BY f.run_id ORDER BY s.started_at, s.run_id) = 1"""


def rejection_rate_by_date(spark: SparkSession, folder: str) -> DataFrame:
    """The share of rows that the quality check rejected in each run."""
    return runs.rejection_rates(Dataset(spark, folder).run_log)


REJECTION_RATE_BY_DATE_SQL = f"""
    WITH checks AS (
        SELECT dag_id, logical_date, status,
               coalesce(rows_processed, 0) AS rows_processed, coalesce(rows_rejected, 0) AS rows_rejected
        FROM run_log WHERE task_id = 'validate_dq' QUALIFY {_IS_LATEST_ATTEMPT_SQL})
    SELECT *, rows_rejected / nullif(rows_processed + rows_rejected, 0) AS rejection_rate FROM checks"""


def run_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per daily run, with the task to resume from if the run is incomplete."""
    return runs.outcomes(Dataset(spark, folder).run_log)


RUN_OUTCOMES_SQL = f"""
    WITH runs AS (
        SELECT dag_id, logical_date, count(*) AS attempts, count(*) FILTER (status = 'FAILED') AS failed_attempts,
               min(started_at) AS first_start, max(finished_at) AS last_finish,
               coalesce(list(task_id) FILTER (is_latest AND status = 'SUCCESS'), []) AS done
        FROM (SELECT *, {_IS_LATEST_ATTEMPT_SQL} AS is_latest FROM run_log) GROUP BY ALL)
    SELECT * EXCLUDE (done), [
        step FOR step IN ['extract_s3', 'load_master_data', 'load_bronze', 'validate_dq', 'load_silver', 'refresh_gold']
        IF NOT list_contains(done, step)][1] AS resume_task
    FROM runs"""


def logged_count_mismatches(spark: SparkSession, folder: str) -> DataFrame:
    """Return runs whose logged row counts do not reconcile between tasks."""
    return runs.count_mismatches(Dataset(spark, folder).run_log)


LOGGED_COUNT_MISMATCHES_SQL = f"""
    WITH done AS (
        SELECT dag_id, logical_date, task_id,
               coalesce(rows_processed, 0) AS processed, coalesce(rows_rejected, 0) AS rejected
        FROM run_log WHERE status = 'SUCCESS' QUALIFY {_IS_LATEST_ATTEMPT_SQL})
    SELECT dag_id, logical_date, b.processed AS bronze_rows, v.processed AS valid_rows, v.rejected AS rejected_rows,
           s.processed AS silver_rows
    FROM done b JOIN done v USING (dag_id, logical_date) JOIN done s USING (dag_id, logical_date)
    WHERE b.task_id = 'load_bronze' AND v.task_id = 'validate_dq' AND s.task_id = 'load_silver'
        AND (bronze_rows <> valid_rows + rejected_rows OR silver_rows <> valid_rows)"""


def sla_breaches(spark: SparkSession, folder: str) -> DataFrame:
    """Return tasks and runs that finished after their SLA deadline or never succeeded."""
    return runs.missed_deadlines(Dataset(spark, folder).run_log)


SLA_BREACHES_SQL = """
    WITH due AS (
        SELECT dag_id,
               unnest(generate_series(min(logical_date), max(logical_date), INTERVAL 1 DAY))::DATE AS logical_date
        FROM run_log GROUP BY dag_id),
    checks AS (
        SELECT *, unnest(['extract_s3', 'load_bronze', 'validate_dq', 'load_silver', 'refresh_gold', 'overall'])
                   AS check_name,
               logical_date + INTERVAL 28 HOUR + to_minutes(unnest([60, 60, 30, 60, 30, 120])) AS deadline
        FROM due),
    met AS (
        SELECT *, (
            SELECT min(finished_at) FROM run_log r
            WHERE r.dag_id = c.dag_id AND r.logical_date = c.logical_date AND status = 'SUCCESS'
                AND task_id = replace(check_name, 'overall', 'refresh_gold')) AS first_success
        FROM checks c)
    SELECT *, CASE WHEN first_success IS NULL THEN 'never' WHEN first_success > deadline THEN 'late' END AS breach
    FROM met WHERE breach IS NOT NULL"""


def backfill_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Return the date ranges to backfill for each DAG."""
    return runs.ranges_to_backfill(Dataset(spark, folder).run_log)


BACKFILL_PLAN_SQL = """
    WITH due AS (
        SELECT dag_id, unnest(generate_series(
            min(logical_date), (SELECT max(logical_date) FROM run_log), INTERVAL 1 DAY))::DATE AS logical_date
        FROM run_log GROUP BY dag_id),
    open_dates AS (
        SELECT *, logical_date - (row_number() OVER (PARTITION BY dag_id ORDER BY logical_date))::INTEGER AS stretch
        FROM due ANTI JOIN (FROM run_log WHERE task_id = 'refresh_gold' AND status = 'SUCCESS')
            USING (dag_id, logical_date))
    SELECT dag_id, min(logical_date) AS start_date, max(logical_date) AS end_date, count(*) AS day_count
    FROM open_dates GROUP BY dag_id, stretch"""
