"""Monitoring of daily runs: completion status, SLA breaches and row count reconciliation."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    date_sub,
    datediff,
    explode,
    inline,
    lead,
    lit,
    max_by,
    sequence,
    struct,
    try_divide,
    when,
)

from gaugeworks.operators.merge import keep_last
from gaugeworks.schema import (
    EXTRACT,
    FAILED,
    LOAD_BRONZE,
    LOAD_SILVER,
    REFRESH_GOLD,
    STEPS,
    SUCCESS,
    VALIDATE,
)

RUN_KEY = ("dag_id", "logical_date")
ATTEMPT_ORDER = ("started_at", "run_id")


@dataclass(frozen=True)
class Deadline:
    """An SLA requiring `step` to succeed within `limit` of the run's scheduled start."""

    name: str
    step: str
    limit: timedelta


# Each run is scheduled for 04:00 on the day after its logical date; dashboards need its gold data by 06:00.
RUN_START_OFFSET = timedelta(days=1, hours=4)
DEADLINES = (
    Deadline(EXTRACT, EXTRACT, timedelta(minutes=60)),
    Deadline(LOAD_BRONZE, LOAD_BRONZE, timedelta(minutes=60)),
    Deadline(VALIDATE, VALIDATE, timedelta(minutes=30)),
    Deadline(LOAD_SILVER, LOAD_SILVER, timedelta(minutes=60)),
    Deadline(REFRESH_GOLD, REFRESH_GOLD, timedelta(minutes=30)),
    Deadline("overall", REFRESH_GOLD, timedelta(minutes=120)),
)


def rejection_rates(log: DataFrame) -> DataFrame:
    """The share of rows that each run's latest quality check rejected."""
    count_cols = ["rows_processed", "rows_rejected"]
    checks = (
        log.filter(col("task_id") == VALIDATE)
        .select(*RUN_KEY, "status", *count_cols, *ATTEMPT_ORDER)
        .fillna(0, count_cols)
    )
    rate = try_divide("rows_rejected", col("rows_processed") + col("rows_rejected"))
    return (
        keep_last(checks, RUN_KEY, ATTEMPT_ORDER)
        .drop(*ATTEMPT_ORDER)
        .withColumn("rejection_rate", rate)
    )


def outcomes(log: DataFrame) -> DataFrame:
    """Return one row per run. `resume_task` is the first task whose latest attempt is missing or unsuccessful."""

    def task_if_incomplete(task_id: str):
        latest_status = max_by(
            "status", when(col("task_id") == task_id, struct(*ATTEMPT_ORDER))
        )
        return when(~latest_status.eqNullSafe(SUCCESS), task_id)

    return log.groupBy(*RUN_KEY).agg(
        count("*").alias("attempts"),
        count_if(col("status") == FAILED).alias("failed_attempts"),
        F.min("started_at").alias("first_start"),
        F.max("finished_at").alias("last_finish"),
        coalesce(*map(task_if_incomplete, STEPS)).alias("resume_task"),
    )


def count_mismatches(log: DataFrame) -> DataFrame:
    """The runs in which rows went missing between bronze, the quality check and silver, by their last successes."""

    def get_latest_count(task_id: str, count_col: str):
        return max_by(
            coalesce(count_col, lit(0)),
            when(col("task_id") == task_id, struct(*ATTEMPT_ORDER)),
        )

    return (
        log.filter(
            (col("status") == SUCCESS)
            & col("task_id").isin(LOAD_BRONZE, VALIDATE, LOAD_SILVER)
        )
        .groupBy(*RUN_KEY)
        .agg(
            get_latest_count(LOAD_BRONZE, "rows_processed").alias("bronze_rows"),
            get_latest_count(VALIDATE, "rows_processed").alias("valid_rows"),
            get_latest_count(VALIDATE, "rows_rejected").alias("rejected_rows"),
            get_latest_count(LOAD_SILVER, "rows_processed").alias("silver_rows"),
        )
        .dropna()
        .filter(
            "bronze_rows != valid_rows + rejected_rows OR silver_rows != valid_rows"
        )
    )


def missed_deadlines(
    log: DataFrame,
    deadlines: Sequence[Deadline] = DEADLINES,
    run_start: timedelta = RUN_START_OFFSET,
) -> DataFrame:
    """Return SLA breaches (late or never successful) for every date from a DAG's first run to its last."""
    expected_runs = (
        log.groupBy("dag_id")
        .agg(sequence(F.min("logical_date"), F.max("logical_date")).alias("dates"))
        .select("dag_id", explode("dates").alias("logical_date"))
    )
    start = col("logical_date").cast("timestamp_ntz") + lit(run_start)
    sla_checks = [
        struct(
            lit(d.name).alias("check_name"),
            lit(d.step).alias("task_id"),
            (start + d.limit).alias("deadline"),
        )
        for d in deadlines
    ]
    successes = (
        log.filter(col("status") == SUCCESS)
        .groupBy(*RUN_KEY, "task_id")
        .agg(F.min("finished_at").alias("first_success"))
    )
    breach = when(col("first_success").isNull(), "never").when(
        col("first_success") > col("deadline"), "late"
    )
    return (
        expected_runs.select(*RUN_KEY, inline(array(*sla_checks)))
        .join(successes, [*RUN_KEY, "task_id"], "left")
        .select(
            *RUN_KEY, "check_name", "deadline", "first_success", breach.alias("breach")
        )
        .filter(col("breach").isNotNull())
    )


def ranges_to_backfill(log: DataFrame) -> DataFrame:
    """Return each DAG's date ranges with no successful gold refresh, up to the latest date across all DAGs.

    The ranges are the gaps between published dates, with a sentinel date added before each DAG's first run.
    """
    published = (
        log.filter((col("task_id") == REFRESH_GOLD) & (col("status") == SUCCESS))
        .select(*RUN_KEY)
        .distinct()
    )
    sentinel_dates = log.groupBy("dag_id").agg(
        date_sub(F.min("logical_date"), 1).alias("logical_date")
    )
    next_published = lead("logical_date").over(
        Window.partitionBy("dag_id").orderBy("logical_date")
    )
    latest_date = log.agg(F.max("logical_date")).scalar()
    return (
        published.unionByName(sentinel_dates)
        .withColumn("next_published", next_published)
        .select(
            "dag_id",
            date_add("logical_date", 1).alias("start_date"),
            coalesce(date_sub("next_published", 1), latest_date).alias("end_date"),
        )
        .withColumn(
            "day_count", (datediff("end_date", "start_date") + 1).cast("bigint")
        )
        .filter(col("day_count") > 0)
    )
