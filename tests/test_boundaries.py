"""Boundary tests for each job's rules, with hand-computed expected rows."""

import pytest

from gaugeworks.audits import deliveries, layers, lengths
from gaugeworks.fleet import history
from gaugeworks.functions.times import utc_now
from gaugeworks.monitoring import runs, steps
from gaugeworks.plans.repairs import recover_orphans
from gaugeworks.reports import dashboards
from tests.builders import day, line, minute, reading, table
from tests.compare import assert_rows


@pytest.fixture
def raw(spark):
    return lambda *rows: table(spark, "bronze_readings", list(rows))


@pytest.fixture
def clean(spark):
    return lambda *rows: table(spark, "silver_readings", list(rows))


@pytest.fixture
def exports(spark):
    def make_exports(*rows):
        records = [
            {"device_id": device, "location": site, "logical_date": day(n)}
            for device, site, n in rows
        ]
        return table(spark, "device_snapshots", records)

    return make_exports


@pytest.fixture
def master(spark):
    devices = [
        ("A", "probe", "North", True),
        ("B", "pump", "North", False),
        ("C", "pump", None, None),
    ]
    columns = ("device_id", "device_type", "location", "active")
    return table(
        spark,
        "device_master",
        [dict(zip(columns, device, strict=True)) for device in devices],
    )


def test_reconcile_assigns_each_row_to_first_matching_category(raw, master):
    at_threshold = [
        reading("ghost", metric=" "),
        reading("ghost"),
        reading(" A"),
        reading(at=1),
        *[reading()] * 16,
    ]
    above_threshold = [reading(at=None, on=3), *[reading(at=1, on=3)] * 18]
    result_df = layers.reconcile(
        raw(*at_threshold, reading(on=2), *above_threshold), master
    )
    blocked_counts = (day(3), 19, 19, 0, 0, 0, 0, 0)
    assert_rows(
        result_df,
        [
            (day(1), 20, 0, 1, 1, 15, 1, 2),
            (day(2), 1, 0, 0, 0, 0, 0, 1),
            blocked_counts,
        ],
    )


def test_change_feed_tracks_changes_from_existing_silver_state(raw, clean, master):
    raw_df = raw(
        reading(value=7),
        reading(),
        reading(value=None, on=2),
        reading(value=None, on=4),
        reading("A "),
    )
    feed_df = layers.build_change_feed(
        raw_df, clean(reading(on=9), reading("B")), master
    )
    assert_rows(
        feed_df.drop("event_timestamp", "metric_name"),
        [
            ("A", day(1), "resend", 1, 1, day(9)),
            ("A", day(2), "correction", 1, None, day(1)),
            ("A", day(4), "resend", None, None, day(2)),
            ("A ", day(1), "insert", None, 1, None),
        ],
    )


def test_gold_is_stale_only_where_valid_row_supersedes_reading(raw, master):
    initial = [
        reading(value=9),
        reading(value=2),
        reading(at=1, value=4),
        reading("B", value=None),
        reading("C"),
    ]
    blocked = [reading("C", on=3), reading("", on=3)]
    stale_df = layers.stale_daily_metrics(
        raw(*initial, reading(on=2), reading("B", on=2), *blocked), master
    )
    assert_rows(
        stale_df,
        [
            ("A", "temp", day(1), 2, 1, 3.0, 4.0),
            ("B", "temp", day(1), 1, 0, None, None),
        ],
    )


def test_export_is_effective_from_its_logical_date(raw, master, exports):
    raw_df = raw(
        *(
            reading(device, on=day_number)
            for device in ("A", "new")
            for day_number in (1, 2, 3)
        )
    )
    exports_df = exports(
        ("A", "West", 2), ("A", "South", 2), ("new", "", 3), ("A", "East", 4)
    )
    assert_rows(
        history.daily_metrics_as_of(raw_df, master, exports_df).select(
            "device_id", "report_date", "location"
        ),
        [
            ("A", day(1), "North"),
            ("A", day(2), "South"),
            ("A", day(3), "South"),
            ("new", day(3), None),
        ],
    )


def test_orphan_recovery_requires_exact_device_id_match_in_export(
    warehouse, raw, master, exports
):
    blocked = [reading("new", on=3), reading("", on=3)]
    raw_df = raw(
        reading(" new", value=None, on=2),
        reading(" new"),
        reading("NEW"),
        reading("pad"),
        reading("A"),
        *blocked
    )
    exports_df = exports(("new", "", 8), ("new", "", 5), ("pad ", "", 5), ("A", "", 5))
    recovered_df = recover_orphans(warehouse, raw_df, master, exports_df, utc_now())
    assert_rows(recovered_df.select("device_id", "listed_on"), [(" new", day(5))])
    assert_rows(
        warehouse.silver.read().select("device_id", "metric_value", "logical_date"),
        [(" new", None, day(2))],
    )


def test_rollup_groups_null_site_separately_and_weights_averages_by_reading(
    clean, master
):
    silver_df = clean(
        reading(value=1),
        reading(at=1, value=1),
        reading("B", value=4),
        reading("C", value=None),
    )
    columns = (
        "level",
        "location",
        "device_type",
        "device_count",
        "reading_count",
        "avg_value",
    )
    assert_rows(
        dashboards.rollup_by_site(silver_df, master).select(*columns),
        [
            ("location_type", "North", "probe", 1, 2, 1.0),
            ("location_type", "North", "pump", 1, 1, 4.0),
            ("location_type", None, "pump", 1, 1, None),
            ("location", "North", None, 2, 3, 2.0),
            ("location", None, None, 1, 1, None),
            ("type", None, "probe", 1, 2, 1.0),
            ("type", None, "pump", 2, 2, 4.0),
            ("all", None, None, 3, 4, 2.0),
        ],
    )


def test_backfill_covers_incomplete_dates_from_dag_start_to_end_of_log(spark):
    attempts = [
        ("a", "load_bronze", "SUCCESS", 1),
        ("a", "refresh_gold", "SUCCESS", 3),
        ("a", "refresh_gold", "FAILED", 3),
        ("a", "refresh_gold", "success", 4),
        ("b", "refresh_gold", "SUCCESS", 6),
    ]
    log = [
        {"dag_id": dag, "task_id": task, "status": status, "logical_date": day(n)}
        for dag, task, status, n in attempts
    ]
    ranges_df = runs.ranges_to_backfill(table(spark, "run_log", log))
    assert_rows(ranges_df, [("a", day(1), day(2), 2), ("a", day(4), day(6), 3)])


def test_date_exactly_at_threshold_passes(raw):
    sweep_df = deliveries.threshold_sweep(
        raw(reading(""), *[reading()] * 19, reading(on=2)), [0, 5]
    )
    assert_rows(sweep_df, [(0, 1, 1, 1, 19), (5, 2, 0, 20, 0)])


def test_file_quality_can_count_row_under_multiple_failed_checks(raw, master):
    rows = [
        reading(" ", None, None, ""),
        *[reading("ghost", None), reading()] * 2,
        reading(" A"),
    ]
    assert_rows(
        deliveries.file_quality(raw(*rows), master).drop("source_file"),
        [(day(1), 6, 1, 3, 1, 1, 2, 1)],
    )


def test_lateness_is_bucketed_by_calendar_days(raw):
    minute_offsets = [None, 1440, 1439.9, 0, -0.1, -2 * 1440, -7 * 1440, -7 * 1440 - 1]
    assert_rows(
        deliveries.lateness(
            raw(*(reading(at=offset) for offset in minute_offsets))
        ).drop("logical_date"),
        [
            ("unknown", 1, 0.125, None, None),
            ("future", 1, 0.125, -1, -1),
            ("same_day", 2, 0.25, 0, 0),
            ("next_day", 1, 0.125, 1, 1),
            ("within_week", 2, 0.25, 2, 7),
            ("older", 1, 0.125, 8, 8),
        ],
    )


def test_volume_at_50_or_150_percent_of_baseline_is_not_anomalous(raw, master):
    counts = [2] * 7 + [1, 3, 0, 4]
    raw_df = raw(
        *(
            reading(on=day_number)
            for day_number, count in enumerate(counts, 1)
            for _ in range(count)
        )
    )
    expected = [("North", day(10), 0, 2, "low"), ("North", day(11), 4, 2, "high")]
    assert_rows(deliveries.volume_anomalies(raw_df, master), expected)


def test_unit_comparison_is_case_sensitive_and_ignores_padding(raw):
    raw_df = raw(
        reading(unit="C"),
        reading(" A", value=3, unit=" C"),
        reading(unit="c", on=2),
        reading("B", unit=" "),
    )
    conflicts_df = deliveries.find_unit_conflicts(raw_df).select(
        "device_id", "unit", "row_count", "avg_value"
    )
    assert_rows(conflicts_df, [("A", "C", 2, 2.0), ("A", "c", 1, 1.0)])


def test_null_conflicts_with_value_and_date_takes_precedence_over_row_id(raw):
    raw_df = raw(
        reading(value=None, on=2),
        reading(),
        reading(),
        reading("B"),
        reading("B", on=2),
    )
    assert_rows(
        layers.conflicting_duplicates(raw_df),
        [("A", minute(0), "temp", 3, 2, 2, 1, None, 0)],
    )


def test_device_missing_from_export_is_a_change_but_does_not_close_version(exports):
    unchanged = [("B", "", 2), ("B", None, 3), ("B", "", 4)]
    exports_df = exports(
        ("A", "North", 1), ("A", "North", 3), ("A", "South", 4), *unchanged
    )
    versions_df = history.attribute_history(exports_df).select(
        "device_id", "valid_from", "valid_to", "location"
    )
    assert_rows(
        versions_df,
        [
            ("A", day(1), day(4), "North"),
            ("A", day(4), None, "South"),
            ("B", day(2), None, None),
        ],
    )
    changes = [
        (2, "A", "removed", None),
        (2, "B", "added", None),
        (3, "A", "added", None),
    ]
    changes += [(4, "A", "changed", "location")]
    assert_rows(
        history.export_changes(exports_df),
        [(day(day_number), *change) for day_number, *change in changes],
    )


def test_rolling_week_spans_seven_calendar_days(clean):
    silver_df = clean(
        reading(),
        reading(at=1),
        reading(at=2, value=4, on=7),
        reading(at=3, value=None, on=8),
    )
    rolling_df = dashboards.rolling_week(silver_df).select(
        "report_date", "previous_day_avg", "week_count", "week_avg"
    )
    assert_rows(
        rolling_df,
        [(day(1), None, 2, 1.0), (day(7), None, 3, 2.0), (day(8), 4.0, 2, 4.0)],
    )


def test_top_devices_breaks_ties_by_device_id(clean, master):
    silver_df = clean(
        reading("B", value=5),
        reading("A", value=5),
        reading("C", value=9),
        reading(" A", value=9),
    )
    assert_rows(
        dashboards.top_devices(silver_df, master).select("place", "device_id"),
        [(1, "A"), (2, "B")],
    )


def test_latest_reading_excludes_future_timestamps(clean, master):
    silver_df = clean(
        reading(value=2), reading(at=1439, value=None), reading(at=1440, value=9)
    )
    assert_rows(
        dashboards.newest_readings(silver_df, master),
        [("A", "temp", minute(1439), None, minute(0), 2, "North")],
    )


def test_length_limits_are_measured_in_code_points(raw):
    raw_df = raw(
        reading("😀" * 100),
        *(reading("x" * 101, on=n) for n in (2, 3)),
        reading(" " * 102, on=3)
    )
    summary_df, violations_df = lengths.build_length_report({"bronze_readings": raw_df})
    within_limit = [
        ("metric_name", 200, 4, 0, 0, None, None),
        ("source_file", 500, None, 0, 0, None, None),
    ]
    assert_rows(
        summary_df.drop("table_name"),
        [("device_id", 100, 102, 3, 2, day(2), day(3)), *within_limit],
    )
    assert_rows(
        violations_df.filter("length = 102").select("row_key"),
        [('{"logical_date":"2025-03-03","row_id":3}',)],
    )


def test_post_load_checks(site, pipeline, warehouse):
    site.deliver(
        1, line(value=9), line(value=1.004), line(at=1, value=1.006), line("ghost")
    )
    site.deliver(2, line("B", value=-2.345))
    for day_number in (1, 2):
        pipeline.load_date(day(day_number), *site.sources)
    raw_df = warehouse.raw_readings()
    silver_df = warehouse.silver.read()
    assert_rows(layers.count_by_date(raw_df), [(day(2), 1), (day(1), 4)], ordered=True)
    assert_rows(
        layers.count_by_layer({"bronze": raw_df, "silver": silver_df}),
        [("bronze", 5), ("silver", 3)],
    )
    report_df = dashboards.rounded_daily_metrics(silver_df, warehouse.master.read())
    assert_rows(
        report_df.selectExpr("device_id", "string(avg_value)"),
        [("B", "-2.35"), ("A", "1.01")],
        ordered=True,
    )
    latest_df = steps.latest_attempts(warehouse.run_log.read()).select(
        "task_id", "logical_date"
    )
    assert_rows(
        latest_df,
        [(step, day(2)) for step in ("refresh_gold", "load_silver", "validate_dq")],
        ordered=True,
    )
