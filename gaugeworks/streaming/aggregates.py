"""Streaming aggregations, upserted into tables after every micro-batch.

Spark keeps the aggregates in state and emits the updated rows. These are cumulative values, not deltas, so
the upserts are idempotent and the result does not depend on micro-batch boundaries.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when
from pyspark.sql.streaming import StreamingQuery

from gaugeworks.functions.stats import value_stats
from gaugeworks.functions.times import hour_floor, time_literal, utc_now
from gaugeworks.operators.devices import with_device_attributes
from gaugeworks.operators.metrics import compute_daily_stats
from gaugeworks.operators.quality import DEFAULT_QUALITY_GATE, Gate, quality_counts
from gaugeworks.schema import FAILED, SUCCESS
from gaugeworks.storage.scratch import materialize
from gaugeworks.storage.table import TableSpec
from gaugeworks.storage.warehouse import Warehouse
from gaugeworks.streaming.runner import start

HOURLY_SITE_METRICS = TableSpec(
    "gold",
    "hourly_site_metrics",
    "location string, metric_name string NOT NULL, hour_start timestamp_ntz NOT NULL, reading_count bigint, "
    "avg_value double, max_value decimal(28,10), min_value decimal(28,10), event_date date",
    key=("location", "metric_name", "hour_start"),
    partition="event_date",
    partition_time="hour_start",
)

QUALITY_COUNTS = TableSpec(
    "observability",
    "quality_counts",
    "logical_date date NOT NULL, total_rows bigint, blank_rows bigint, orphan_rows bigint, over_threshold boolean",
    key=("logical_date",),
)

FAILURE_ALERTS = TableSpec(
    "observability",
    "failure_alerts",
    "dag_id string NOT NULL, task_id string NOT NULL, failures bigint, first_failure timestamp_ntz, "
    "last_failure timestamp_ntz, resolved boolean, logical_date date NOT NULL",
    key=("dag_id", "task_id", "logical_date"),
    partition="logical_date",
)


def _publish(
    aggregates: DataFrame, warehouse: Warehouse, spec: TableSpec, every: str | None
) -> StreamingQuery:
    table = warehouse.table(spec)
    return start(
        aggregates,
        warehouse,
        spec.name,
        lambda batch_df, _: table.upsert(batch_df),
        every,
    )


def stream_daily_metrics(
    readings: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Stream daily metrics into the gold table. The readings must already be validated and deduplicated."""

    def upsert_batch(batch_df: DataFrame, _: int) -> None:
        enriched = with_device_attributes(batch_df, warehouse.current_master())
        warehouse.gold.upsert(
            enriched.withColumn("refreshed_at", time_literal(utc_now()))
        )

    return start(
        compute_daily_stats(readings), warehouse, "daily_metrics", upsert_batch, every
    )


def stream_hourly_site_metrics(
    readings: DataFrame,
    master: DataFrame,
    warehouse: Warehouse,
    every: str | None = None,
) -> StreamingQuery:
    """Publish statistics per site, metric and event-time hour, using a device master snapshot taken at startup."""
    enriched = with_device_attributes(
        readings, materialize(master.select("device_id", "location")), ["location"]
    )
    hour = hour_floor(col("event_timestamp")).alias("hour_start")
    hourly_stats = enriched.groupBy("location", "metric_name", hour).agg(*value_stats())
    return _publish(hourly_stats, warehouse, HOURLY_SITE_METRICS, every)


def stream_quality_counts(
    raw: DataFrame,
    master: DataFrame,
    warehouse: Warehouse,
    gate: Gate = DEFAULT_QUALITY_GATE,
    every: str | None = None,
) -> StreamingQuery:
    """Publish running blank and orphan row counts per date, using a device master snapshot taken at startup."""
    counts = quality_counts(raw, materialize(master.select("device_id")), gate)
    over_threshold = ~gate.passes(col("blank_rows"), col("total_rows"))
    return _publish(
        counts.withColumn("over_threshold", over_threshold),
        warehouse,
        QUALITY_COUNTS,
        every,
    )


def stream_failure_alerts(
    attempts: DataFrame,
    warehouse: Warehouse,
    max_retries: int = 2,
    every: str | None = None,
) -> StreamingQuery:
    """Upsert one alert per task and date that has exhausted its retries. A later success resolves the alert."""

    def started_at_for_status(status: str):
        return when(col("status") == status, col("started_at"))

    alerts = (
        attempts.groupBy(*FAILURE_ALERTS.key)
        .agg(
            count(started_at_for_status(FAILED)).alias("failures"),
            F.min(started_at_for_status(FAILED)).alias("first_failure"),
            F.max(started_at_for_status(FAILED)).alias("last_failure"),
            F.max(started_at_for_status(SUCCESS)).alias("last_success"),
        )
        .filter(col("failures") > max_retries)
        .withColumn(
            "resolved", coalesce(col("last_success") > col("last_failure"), lit(False))
        )
    )
    return _publish(alerts, warehouse, FAILURE_ALERTS, every)
