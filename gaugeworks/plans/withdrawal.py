"""Roll back a bad daily load across all layers."""

from dataclasses import replace
from datetime import date, datetime
from functools import cache

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, when

from gaugeworks.functions.times import time_literal
from gaugeworks.operators.frames import get_distinct_dates
from gaugeworks.operators.merge import keep_last
from gaugeworks.operators.quality import valid_rows
from gaugeworks.operators.tasks import Transform, transform_per_key
from gaugeworks.plans.gold import replace_daily_metrics
from gaugeworks.plans.pipeline import Pipeline
from gaugeworks.plans.run_log import StepResults, StepResult
from gaugeworks.schema import READING_COLUMNS, READING_KEY, REFRESH_GOLD
from gaugeworks.storage.scratch import materialize

WITHDRAW_SILVER = "withdraw_silver"
WITHDRAW_BRONZE = "withdraw_bronze"

# Maximum number of reading keys to broadcast. Larger key sets use a shuffle join.
MAX_BROADCAST_READINGS = 200_000

_KEY = list(READING_KEY)
_VERSION = (*READING_COLUMNS, "batch_id")


def _get_distinct_keys(df: DataFrame) -> DataFrame:
    return materialize(
        transform_per_key(df.select(_KEY), _KEY, lambda keys_df: keys_df.distinct())
    )


def _filter_by_keys(
    df: DataFrame, keys_df: DataFrame, then: Transform = lambda df: df
) -> DataFrame:
    """Filter `df` to the keys in `keys_df`, which must be unique. `then` may aggregate the result by reading key."""
    if keys_df.count() <= MAX_BROADCAST_READINGS:
        return then(df.join(broadcast(keys_df), _KEY, "left_semi"))
    # Use an inner join because Spark would push a semi join below the shuffle that limits task size.
    return transform_per_key(
        df, _KEY, lambda partitioned_df: then(partitioned_df.join(keys_df, _KEY))
    )


def _get_previous_versions(
    pipeline: Pipeline, readings: DataFrame, day: date, adopted: DataFrame | None
) -> DataFrame:
    """Return each reading's latest valid row from a date other than `day`, falling back to its `adopted` row."""
    warehouse = pipeline.warehouse
    other_dates_df = warehouse.raw_readings().filter(col("logical_date") != day)
    valid_df = valid_rows(
        other_dates_df, warehouse.master.read(), pipeline.gate
    ).select(*_VERSION, "row_id")
    latest_df = _filter_by_keys(
        valid_df,
        _get_distinct_keys(readings),
        then=lambda df: keep_last(df, READING_KEY),
    )
    bronze_versions_df = materialize(latest_df.select(*_VERSION))
    if adopted is None:
        return bronze_versions_df
    unmatched_keys_df = _get_distinct_keys(
        readings.join(bronze_versions_df, _KEY, "left_anti")
    )
    return bronze_versions_df.unionByName(
        materialize(_filter_by_keys(adopted.select(*_VERSION), unmatched_keys_df))
    )


def roll_back_date(
    pipeline: Pipeline, day: date, adopted: DataFrame | None = None
) -> DataFrame:
    """Roll back the rows loaded for `day` in all layers and return a report of the changed readings.

    Readings that `day` overwrote are restored from bronze or from `adopted`, the silver rows that seeded the
    warehouse. Readings with no other version are deleted, and those superseded by a later load are
    unchanged. Gold is refreshed for `day` and for the dates of the restored readings.

    Bronze is cleared last, so an interrupted rollback can be completed by rerunning it. Once it completes,
    further reruns change nothing. The steps are logged under a separate schedule.
    """
    warehouse = pipeline.warehouse
    warehouse.recover()
    raw_count = warehouse.raw_readings([day]).count()
    keys_df = _get_distinct_keys(
        valid_rows(
            warehouse.raw_readings([day]), warehouse.master.read(), pipeline.gate
        )
    )
    event_dates = get_distinct_dates(
        keys_df.selectExpr("date(event_timestamp) AS event_date"), "event_date"
    )

    def read_silver() -> DataFrame:
        return warehouse.silver.read(event_dates).select(*_VERSION)

    rollback_df = materialize(
        _filter_by_keys(read_silver().filter(col("logical_date") == day), keys_df)
    )
    previous_versions_df = (
        _get_previous_versions(pipeline, rollback_df, day, adopted)
        if raw_count
        else rollback_df
    )
    # Evaluated lazily and only once, after silver has been restored.
    get_remaining_df = cache(
        lambda: materialize(_filter_by_keys(read_silver(), keys_df))
    )

    def restore_silver(now: datetime) -> StepResults:
        warehouse.silver.upsert(
            previous_versions_df.withColumn("processed_at", time_literal(now)),
            removed=rollback_df,
        )
        return {day: StepResult(rollback_df.count())}

    def refresh_gold(now: datetime) -> StepResults:
        if not raw_count:
            return {day: StepResult()}
        # Include the current silver rows to cover readings that an interrupted attempt already restored.
        restored_df = (
            get_remaining_df()
            .filter(col("logical_date") < day)
            .unionByName(previous_versions_df)
        )
        dates = [day, *get_distinct_dates(restored_df)]
        return replace_daily_metrics(
            warehouse, warehouse.silver.delivered_on(dates), dates, now
        )

    def clear_bronze(_: datetime) -> StepResults:
        warehouse.bronze.clear([day])
        return {day: StepResult(raw_count)}

    log = replace(pipeline.log, schedule=f"{pipeline.log.schedule}_withdrawal")
    log.run(WITHDRAW_SILVER, [day], restore_silver)
    log.run(REFRESH_GOLD, [day], refresh_gold)
    log.run(WITHDRAW_BRONZE, [day], clear_bronze)

    action = when(col("logical_date").isNull(), "removed").otherwise("restored")
    return materialize(
        rollback_df.select(*READING_KEY, col("metric_value").alias("withdrawn_value"))
        .join(get_remaining_df(), _KEY, "left")
        .select(
            *READING_KEY,
            action.alias("action"),
            "withdrawn_value",
            "metric_value",
            "logical_date",
        )
    )
