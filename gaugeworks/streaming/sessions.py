"""Sessionize each device's readings into periods of continuous reporting.

Spark's `session_window` would need a watermark, and would sort all of a high-volume device's readings in one
task. Instead, each batch is pre-aggregated to one interval per device and time bucket, and the intervals are
merged with nearby stored sessions. The sessions table is the only state. It is partitioned by session end
date, so a batch rewrites only the partitions of the sessions that it changes.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, pmod
from pyspark.sql.streaming import StreamingQuery

from gaugeworks.functions.text import trimmed
from gaugeworks.functions.times import epoch_micros
from gaugeworks.storage.scratch import materialize, temporary_folder
from gaugeworks.storage.table import Table, TableSpec
from gaugeworks.storage.warehouse import Warehouse
from gaugeworks.streaming.runner import start

# `_batch` is the ID of the last micro-batch that updated the session.
DEVICE_SESSIONS = TableSpec(
    "gold",
    "device_sessions",
    "device_id string NOT NULL, session_start timestamp_ntz NOT NULL, session_end timestamp_ntz NOT NULL, "
    "reading_count bigint, _batch bigint, end_date date",
    key=("device_id", "session_start"),
    partition="end_date",
    partition_time="session_end",
)

MAX_SESSION_GAP = timedelta(hours=24)


def _build_intervals(readings: DataFrame, max_gap: timedelta) -> DataFrame:
    """Build one interval per device and time bucket. Buckets are `max_gap` wide, so none spans two sessions."""
    micros = epoch_micros(col("event_timestamp"))
    bucket_start = micros - pmod(micros, max_gap // timedelta(microseconds=1))
    return (
        readings.groupBy(
            trimmed("device_id").alias("device_id"), bucket_start.alias("slot")
        )
        .agg(
            F.min("event_timestamp").alias("session_start"),
            F.max("event_timestamp").alias("session_end"),
            count("*").alias("reading_count"),
        )
        .drop("slot")
    )


def _merge_intervals(intervals: DataFrame, max_gap: timedelta) -> DataFrame:
    """Merge each device's intervals that overlap or are at most `max_gap` apart."""
    device_window = Window.partitionBy("device_id").orderBy("session_start")
    session_cutoff = F.max("session_end").over(
        device_window.rowsBetween(Window.unboundedPreceding, -1)
    ) + lit(max_gap)
    return (
        intervals.withColumn("opens", col("session_start") > session_cutoff)
        .withColumn("session", count_if("opens").over(device_window))
        .groupBy("device_id", "session")
        .agg(
            F.min("session_start").alias("session_start"),
            F.max("session_end").alias("session_end"),
            F.sum("reading_count").alias("reading_count"),
            F.max("_batch").alias("_batch"),
        )
        .drop("session")
    )


def _find_mergeable_sessions(
    table: Table, intervals: DataFrame, max_gap: timedelta
) -> DataFrame:
    """Return the stored sessions within `max_gap` of a new interval, pruning partitions too old to match."""
    gap = lit(max_gap)
    min_end_date = intervals.agg((F.min("session_start") - gap).cast("date")).first()[0]
    stored = table.read().filter(col("end_date") >= lit(min_end_date)).alias("stored")
    join_conditions = [
        col("stored.device_id") == col("new.device_id"),
        col("stored.session_end") >= col("new.session_start") - gap,
        col("stored.session_start") <= col("new.session_end") + gap,
    ]
    return stored.join(intervals.alias("new"), join_conditions, "left_semi").select(
        *intervals.columns
    )


def merge_into_sessions(
    table: Table,
    readings: DataFrame,
    batch_id: int,
    max_gap: timedelta = MAX_SESSION_GAP,
) -> None:
    """Merge a micro-batch of readings into the stored sessions, unless it has already been applied.

    After table recovery, a batch is either fully applied or absent, so one matching row is enough to detect a replay.
    """
    table.recover()
    with temporary_folder(table.spark) as temp_dir:
        new_sessions = materialize(
            _merge_intervals(
                _build_intervals(readings, max_gap).withColumn("_batch", lit(batch_id)),
                max_gap,
            ),
            temp_dir,
        )
        matched_sessions = materialize(
            _find_mergeable_sessions(table, new_sessions, max_gap), temp_dir
        )
        if matched_sessions.filter(col("_batch") >= batch_id).isEmpty():
            table.upsert(
                materialize(
                    _merge_intervals(
                        matched_sessions.unionByName(new_sessions), max_gap
                    ),
                    temp_dir,
                ),
                removed=matched_sessions,
            )


def start_sessions_stream(
    readings: DataFrame,
    warehouse: Warehouse,
    max_gap: timedelta = MAX_SESSION_GAP,
    every: str | None = None,
) -> StreamingQuery:
    """Incrementally update the sessions of each trimmed device ID. A late reading can merge two sessions into one."""
    table = warehouse.table(DEVICE_SESSIONS)

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        merge_into_sessions(table, batch_df, batch_id, max_gap)

    return start(
        readings.select("device_id", "event_timestamp"),
        warehouse,
        DEVICE_SESSIONS.name,
        merge_batch,
        every,
    )
