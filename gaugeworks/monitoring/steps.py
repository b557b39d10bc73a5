"""Task-level metrics across all runs: durations, failures and recovery times."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    count_if,
    desc,
    lit,
    rank,
    regexp_replace,
    struct,
    substring_index,
    when,
)

from gaugeworks.functions.stats import mean
from gaugeworks.functions.text import empty_as_null, trimmed
from gaugeworks.functions.times import epoch_micros, seconds_between
from gaugeworks.operators.groups import MAX_GROUP_ROWS, Groups, apply_per_group
from gaugeworks.schema import FAILED, SUCCESS

RUN_STEP_KEY = ("dag_id", "task_id", "logical_date")


def latest_attempts(log: DataFrame, count: int = 3) -> DataFrame:
    """Return the most recently started attempts, newest first."""
    outcome_cols = ("status", "rows_processed", "rows_rejected", "duration_seconds")
    attempts = log.select(
        "run_id",
        *RUN_STEP_KEY,
        *outcome_cols,
        "started_at",
        "finished_at",
        "error_message",
    )
    return attempts.orderBy(desc("started_at"), desc("run_id")).limit(count)


def durations(log: DataFrame) -> DataFrame:
    return log.groupBy("task_id").agg(
        F.count("*").alias("attempts"),
        mean("duration_seconds").alias("avg_seconds"),
        F.max("duration_seconds").alias("max_seconds"),
    )


def failure_ranking(log: DataFrame) -> DataFrame:
    """Rank tasks by failed attempts. `failed_runs` counts each run once, regardless of retries."""
    run_counts = log.groupBy(*RUN_STEP_KEY).agg(
        F.count("*").alias("attempts"),
        count_if(col("status") == FAILED).alias("failures"),
    )
    task_counts = run_counts.groupBy("task_id").agg(
        F.sum("attempts").alias("attempts"),
        F.sum("failures").alias("failures"),
        count_if(col("failures") > 0).alias("failed_runs"),
    )
    # An unpartitioned window is safe here because there is only one row per task_id.
    return task_counts.withColumn(
        "failure_rank", rank().over(Window.orderBy(desc("failures")))
    )


def recurring_errors(log: DataFrame) -> DataFrame:
    """Group failures by task and first error line, masking numbers so that IDs and counts don't split a group."""
    pattern = regexp_replace(substring_index("error_message", "\n", 1), "[0-9]+", "#")
    cause = coalesce(empty_as_null(trimmed(pattern)), lit("unknown"))
    return (
        log.filter(col("status") == FAILED)
        .withColumn("cause", cause)
        .groupBy("task_id", "cause")
        .agg(
            F.count("*").alias("failures"),
            count_distinct("dag_id").alias("schedule_count"),
            F.min("started_at").alias("first_seen"),
            F.max("started_at").alias("last_seen"),
        )
    )


def recovery_times(log: DataFrame, max_group_rows: int = MAX_GROUP_ROWS) -> DataFrame:
    """Match each failed attempt to the first success that started after it for the same DAG, task and date.

    Scanning start times in descending order avoids a range join between failures and successes.
    """
    join_keys = [*RUN_STEP_KEY, "started_at"]
    success = when(col("status") == SUCCESS, struct("run_id", "finished_at"))

    def find_next_success(attempts: DataFrame, groups: Groups) -> DataFrame:
        start_times = attempts.groupBy(*join_keys).agg(F.min(success).alias("success"))
        return groups.with_previous(
            start_times, -epoch_micros(col("started_at")), "success", "repair"
        )

    return (
        log.filter(col("status") == FAILED)
        .join(
            apply_per_group(log, RUN_STEP_KEY, find_next_success, max_group_rows),
            join_keys,
        )
        .select(
            "run_id",
            *RUN_STEP_KEY,
            col("repair.run_id").alias("repair_run_id"),
            seconds_between(col("started_at"), col("repair.finished_at")).alias(
                "recovery_seconds"
            ),
        )
    )
