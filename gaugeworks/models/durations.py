"""Predict a pipeline task's duration from the number of rows it processes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    date_sub,
    greatest,
    lit,
    regr_intercept,
    regr_slope,
    when,
)

from gaugeworks.functions.stats import mean
from gaugeworks.operators.frames import get_latest_date
from gaugeworks.schema import SUCCESS
from gaugeworks.storage.scratch import materialize

# Attempts exceeding this multiple of the expected duration count as stalled; their runtime doesn't reflect volume.
STALL_FACTOR = 2.0


def _linear_fit_coefficients(seconds: Column) -> list[Column]:
    """Return aggregates for the intercept and per-row slope. The slope is 0 if the row count is constant."""
    return [
        coalesce(regr_intercept(seconds, "rows_processed"), avg(seconds)).alias(
            "fixed_seconds"
        ),
        coalesce(regr_slope(seconds, "rows_processed"), lit(0.0)).alias(
            "seconds_per_row"
        ),
    ]


def _expected_duration() -> Column:
    return greatest(
        col("fixed_seconds") + col("seconds_per_row") * col("rows_processed"), lit(0.0)
    )


def fit(attempts: DataFrame) -> DataFrame:
    """Fit a linear model per task, then refit without stalled attempts. Include the overall mean as a baseline."""
    seconds = col("duration_seconds").cast("double")
    initial_fit = attempts.groupBy("task_id").agg(
        *_linear_fit_coefficients(seconds),
        mean("duration_seconds").alias("baseline_seconds")
    )
    inlier_seconds = when(seconds <= STALL_FACTOR * _expected_duration(), seconds)
    attempts_with_fit = attempts.join(materialize(initial_fit), "task_id")
    return materialize(
        attempts_with_fit.groupBy("task_id", "baseline_seconds").agg(
            *_linear_fit_coefficients(inlier_seconds)
        )
    )


def predict(attempts: DataFrame, model: DataFrame) -> DataFrame:
    """Add `baseline_seconds` and `predicted_seconds`, dropping attempts whose task is not in the model."""
    predicted = _expected_duration().alias("predicted_seconds")
    return attempts.join(model, "task_id").select(
        *attempts.columns, "baseline_seconds", predicted
    )


def backtest(log: DataFrame, held_out_days: int = 7) -> DataFrame:
    """Predict durations of successful attempts in the log's last `held_out_days` days, training on earlier ones."""
    is_held_out = col("logical_date") > date_sub(
        lit(get_latest_date(log)), held_out_days
    )
    successful_attempts = log.filter(col("status") == SUCCESS).dropna(
        subset=["duration_seconds", "rows_processed"]
    )
    test_df = successful_attempts.filter(is_held_out).select(
        "run_id", "task_id", "rows_processed", "duration_seconds"
    )
    return predict(test_df, fit(successful_attempts.filter(~is_held_out)))
