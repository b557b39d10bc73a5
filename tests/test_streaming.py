"""Streaming tests that write input in batches and restart the query from its checkpoint for each batch."""

import os
import time

import pytest
from pyspark.errors import StreamingQueryException

from gaugeworks.dataset import TABLE_SCHEMAS
from gaugeworks.storage.table import Table
from gaugeworks.streaming import aggregates, sessions, upserts
from gaugeworks.streaming.catchup import watch_landing
from gaugeworks.streaming.runner import read_parquet_stream
from tests.builders import day, line, minute, reading, table
from tests.compare import assert_rows, collect_rows

HOUR, DAY = 60, 24 * 60


@pytest.fixture
def feed(spark, tmp_path):
    def run_batch(start_query, table_name, rows):
        source_dir = str(tmp_path / "inbox")
        table(spark, table_name, rows).coalesce(1).write.mode("append").parquet(
            source_dir
        )
        start_query(
            read_parquet_stream(spark, source_dir, TABLE_SCHEMAS[table_name])
        ).awaitTermination()

    return run_batch


@pytest.fixture
def crash_after(feed, monkeypatch):
    """Upsert a micro-batch, then fail the query before it commits the batch to its checkpoint."""
    original_upsert = Table.upsert

    def upsert_then_fail(*args, **kwargs):
        original_upsert(*args, **kwargs)
        raise OSError("power cut")

    def run_failing_batch(*args):
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="power cut"
        ):
            patch.setattr(Table, "upsert", upsert_then_fail)
            feed(*args)

    return run_failing_batch


@pytest.fixture
def master(spark):
    return table(
        spark,
        "device_master",
        [{"device_id": "A", "location": "North", "logical_date": day(30)}],
    )


def test_silver_keeps_latest_reading_regardless_of_arrival_order(
    spark, warehouse, master, feed, crash_after
):
    def start_query(bronze_df):
        return upserts.stream_readings_to_silver(bronze_df, warehouse)

    warehouse.adopt(
        silver=table(spark, "silver_readings", [reading(on=30), reading(at=9)]),
        master=master,
    )
    first_batch = [
        reading(value=2, on=2, row_id=5),
        reading(at=1, value=2, on=2, row_id=6),
    ]
    crash_after(
        start_query,
        "bronze_readings",
        [*first_batch, reading("ghost"), reading(metric=" ")],
    )
    rows_before_replay = collect_rows(
        warehouse.silver.read().filter(f"event_timestamp = '{minute(0)}'")
    )
    feed(
        start_query,
        "bronze_readings",
        [reading(value=3, on=1, row_id=9), reading(at=1, value=None, on=2, row_id=7)],
    )
    silver_df = warehouse.silver.read()
    expected = [
        (minute(0), 2, day(2)),
        (minute(1), None, day(2)),
        (minute(9), 1, day(1)),
    ]
    assert_rows(
        silver_df.select("event_timestamp", "metric_value", "logical_date"), expected
    )
    assert rows_before_replay[0] in collect_rows(silver_df)


def test_stale_snapshot_does_not_overwrite_newer_master_row(warehouse, master, feed):
    warehouse.adopt(master=master)
    for day_number, location in ((8, "new"), (1, "old")):
        rows = [
            {
                "device_id": device_id,
                "location": location,
                "logical_date": day(day_number),
            }
            for device_id in ("A", "")
        ]
        feed(
            lambda snapshots_df: upserts.stream_exports_to_master(
                snapshots_df, warehouse
            ),
            "device_snapshots",
            rows,
        )
    assert_rows(
        warehouse.master.read().select("location", "active", "logical_date"),
        [("new", False, day(8))],
    )


def test_query_with_processing_time_trigger_keeps_running(spark, warehouse, tmp_path):
    source_dir = tmp_path / "inbox"
    source_dir.mkdir()
    snapshots_df = read_parquet_stream(
        spark, str(source_dir), TABLE_SCHEMAS["device_snapshots"]
    )
    query = upserts.stream_exports_to_master(
        snapshots_df, warehouse, every="200 milliseconds"
    )
    try:
        for expected_count, device_id in enumerate("AB", start=1):
            batch_df = table(
                spark,
                "device_snapshots",
                [{"device_id": device_id, "logical_date": day(1)}],
            )
            batch_df.write.mode("append").parquet(str(source_dir))
            query.processAllAvailable()
            assert warehouse.master.read().count() == expected_count
    finally:
        query.stop()


def test_gold_is_updated_after_each_batch_and_replay_is_idempotent(
    warehouse, master, feed, crash_after
):
    def start_query(readings_df):
        return aggregates.stream_daily_metrics(readings_df, warehouse)

    def read_gold():
        return warehouse.gold.read().select(
            "report_date", "avg_value", "reading_count", "location"
        )

    warehouse.adopt(master=master)
    crash_after(
        start_query,
        "silver_readings",
        [reading(value=1), reading(at=1, value=None, on=2)],
    )
    assert_rows(read_gold(), [(day(1), 1.0, 1, "North"), (day(2), None, 1, "North")])
    feed(start_query, "silver_readings", [reading(at=-9999 * DAY, value=4)])
    assert_rows(read_gold(), [(day(1), 2.5, 2, "North"), (day(2), None, 1, "North")])


def test_hourly_metrics_upsert_null_locations_with_salted_master_join(
    warehouse, master, feed, setting
):
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    future_offset = 3650 * DAY
    hot_key_rows = [reading(at=offset) for offset in range(61)]
    for rows in (
        [reading(at=future_offset), reading("ghost")],
        [reading("other", 59, 3), *hot_key_rows],
    ):
        feed(
            lambda readings_df: aggregates.stream_hourly_site_metrics(
                readings_df, master, warehouse
            ),
            "silver_readings",
            rows,
        )
    hourly_df = (
        warehouse.table(aggregates.HOURLY_SITE_METRICS)
        .read()
        .select("location", "hour_start", "reading_count")
    )
    expected_north = [
        ("North", minute(0), 60),
        ("North", minute(HOUR), 1),
        ("North", minute(future_offset), 1),
    ]
    assert_rows(hourly_df, [(None, minute(0), 2), *expected_north])


def test_quality_threshold_breach_clears_after_valid_rows_arrive(
    warehouse, master, feed
):
    batches_by_expected = {
        (2, 1, 1, True): [reading("ghost", at=None), reading("ghost")],
        (20, 1, 1, False): [reading(" A")] * 18,
    }
    for expected, rows in batches_by_expected.items():
        feed(
            lambda bronze_df: aggregates.stream_quality_counts(
                bronze_df, master, warehouse
            ),
            "bronze_readings",
            rows,
        )
        assert_rows(
            warehouse.table(aggregates.QUALITY_COUNTS).read(), [(day(1), *expected)]
        )


def test_alert_opens_on_third_failure_and_resolves_on_later_success(warehouse, feed):
    def process_attempts(*attempts):
        task_key = {"dag_id": "plant", "task_id": "load_silver", "logical_date": day(1)}
        rows = [
            {**task_key, "status": status, "started_at": minute(offset)}
            for status, offset in attempts
        ]
        feed(
            lambda run_log_df: aggregates.stream_failure_alerts(run_log_df, warehouse),
            "run_log",
            rows,
        )
        return collect_rows(
            warehouse.table(aggregates.FAILURE_ALERTS).read().drop(*task_key)
        )

    assert process_attempts(("FAILED", 5), ("FAILED", 9), ("PARTIAL", 7)) == []
    assert process_attempts(("FAILED", 1), ("SUCCESS", 9)) == [
        (3, minute(1), minute(9), False)
    ]
    assert process_attempts(("SUCCESS", 10)) == [(3, minute(1), minute(9), True)]


def test_late_reading_merges_two_sessions_and_replay_is_idempotent(
    warehouse, feed, crash_after
):
    def start_query(readings_df):
        return sessions.start_sessions_stream(readings_df, warehouse)

    def read_sessions():
        return (
            warehouse.table(sessions.DEVICE_SESSIONS)
            .read()
            .select("session_start", "session_end", "reading_count")
        )

    past_gap_offset = 3 * DAY + 0.001
    crash_after(
        start_query,
        "silver_readings",
        [
            reading(),
            reading(metric="other"),
            reading(at=2 * DAY),
            reading(at=past_gap_offset),
        ],
    )
    assert read_sessions().count() == 3
    feed(start_query, "silver_readings", [reading(" A", at=DAY)])
    assert_rows(
        read_sessions(),
        [
            (minute(0), minute(2 * DAY), 4),
            (minute(past_gap_offset), minute(past_gap_offset), 1),
        ],
    )


def test_session_merge_does_not_rewrite_unaffected_partitions(spark, warehouse):
    sessions_table = warehouse.table(sessions.DEVICE_SESSIONS)
    initial_rows = [reading(), reading(at=10 * DAY), reading(at=20 * DAY)]
    sessions.merge_into_sessions(
        sessions_table, table(spark, "silver_readings", initial_rows), 0
    )
    unaffected_files = sessions_table.read([day(1), day(21)]).inputFiles()
    sessions.merge_into_sessions(
        sessions_table, table(spark, "silver_readings", [reading(at=11 * DAY)]), 1
    )
    assert sorted(sessions_table.read([day(1), day(21)]).inputFiles()) == sorted(
        unaffected_files
    )
    assert_rows(
        sessions_table.read().select("end_date", "reading_count"),
        [(day(1), 1), (day(12), 2), (day(21), 1)],
    )


def test_new_alert_does_not_rewrite_unaffected_partitions(warehouse, feed):
    def trigger_alert_and_list_files(day_number):
        attempt = {
            "dag_id": "plant",
            "task_id": "load",
            "logical_date": day(day_number),
            "status": "FAILED",
        }
        rows = [{**attempt, "started_at": minute(offset)} for offset in range(3)]
        feed(
            lambda run_log_df: aggregates.stream_failure_alerts(run_log_df, warehouse),
            "run_log",
            rows,
        )
        return set(warehouse.table(aggregates.FAILURE_ALERTS).read().inputFiles())

    assert set() < trigger_alert_and_list_files(1) < trigger_alert_and_list_files(2)


def test_running_landing_watcher_detects_underscore_prefixed_files(
    site, pipeline, warehouse
):
    site.deliver(1, line())
    query = watch_landing(pipeline, *site.sources, every="1 second")
    try:
        site.deliver(2, line(at=1), name="_retry.csv")
        deadline = time.monotonic() + 300
        while not os.path.isdir(
            f"{warehouse.root}/gold/daily_device_metrics/report_date={day(2)}"
        ):
            assert not query.awaitTermination(1) and time.monotonic() < deadline
        batch_count = len(query.recentProgress)
        while len(query.recentProgress) == batch_count:
            assert not query.awaitTermination(1) and time.monotonic() < deadline
    finally:
        query.stop()
    assert_rows(
        warehouse.gold.read().select("report_date", "reading_count"),
        [(day(1), 1), (day(2), 1)],
    )


def test_catchup_loads_only_dates_with_new_files_and_validates_each_in_full(
    site, pipeline, warehouse
):
    site.deliver(2, *(line(at=offset) for offset in range(19)))
    site.deliver(3, line(at=50))
    watch_landing(pipeline, *site.sources).awaitTermination()
    site.deliver(2, line(""), line(at=19), name="late/b.csv")
    site.deliver(1, line(at=60))
    site.deliver(3, line(), name="b.csv.tmp")
    os.utime(site.root / f"telemetry/{day(1)}/a.csv", (1e9, 1e9))
    watch_landing(pipeline, *site.sources).awaitTermination()

    assert_rows(
        warehouse.gold.read().select("report_date", "reading_count"),
        [(day(1), 1), (day(2), 20), (day(3), 1)],
    )
    refresh_counts_df = (
        warehouse.run_log.read()
        .filter("task_id = 'refresh_gold'")
        .groupBy("logical_date")
        .count()
    )
    assert_rows(refresh_counts_df, [(day(1), 1), (day(2), 2), (day(3), 1)])
