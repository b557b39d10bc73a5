import random
import statistics
from collections import defaultdict
from datetime import datetime, timedelta
from itertools import count

import pytest

from gaugeworks.monitoring import runs
from gaugeworks.operators.quality import Gate
from gaugeworks.plans import bronze, repairs
from gaugeworks.plans.pipeline import DateRejectedError, Pipeline
from gaugeworks.schema import STEPS
from tests.builders import HEADER, day, line, minute, reading, table
from tests.compare import assert_rows, collect_rows


def read_silver(warehouse):
    return warehouse.silver.read().select(
        "device_id", "event_timestamp", "metric_value", "logical_date"
    )


def read_gold(warehouse):
    return warehouse.gold.read().select(
        "device_id", "report_date", "avg_value", "reading_count"
    )


def read_run_log(warehouse):
    return warehouse.run_log.read().select(
        "task_id", "status", "rows_processed", "rows_rejected"
    )


def test_load_date_end_to_end(site, warehouse):
    site.deliver(
        1,
        *(line(at=offset, value=offset) for offset in range(14)),
        line(at=0, value=99),
        line("", 20),
        line("ghost"),
    )
    site.deliver(
        1,
        line(at=0, value=""),
        line("B", value=5),
        line(" B", value=""),
        name="b/a.csv",
    )
    ticks = count()
    Pipeline(
        warehouse, schedule="plant", clock=lambda: minute(next(ticks) / 40)
    ).load_date(day(1), *site.sources)

    assert warehouse.bronze.read().count() == 20
    assert_rows(
        warehouse.gold.read().drop("metric_name", "refreshed_at", "report_date"),
        [
            ("A", 7.0, 13, 1, 14, "probe", "North"),
            ("B", 5.0, 5, 5, 1, "pump", "South"),
            (" B", None, None, None, 1, None, None),
        ],
    )
    expected_counts = [(2, 0), (2, 0), (20, 0), (18, 2), (18, 0), (3, 0)]
    assert_rows(
        read_run_log(warehouse),
        [
            (step, "SUCCESS", *counts)
            for step, counts in zip(STEPS, expected_counts, strict=True)
        ],
    )
    log_df = warehouse.run_log.read()
    assert_rows(
        log_df.select("dag_id", "duration_seconds").distinct(), [("plant", 1.5)]
    )
    assert log_df.select("run_id").distinct().count() == 6
    assert (
        runs.outcomes(log_df).first().resume_task is None
        and runs.count_mismatches(log_df).isEmpty()
    )
    batch_ids = [
        set(collect_rows(layer.read().select("batch_id")))
        for layer in (warehouse.bronze, warehouse.silver)
    ]
    assert batch_ids[0] == batch_ids[1] and len(batch_ids[0]) == 1
    breaches_df = runs.missed_deadlines(
        log_df,
        [runs.Deadline("gold", "refresh_gold", timedelta(seconds=16))],
        timedelta(0),
    )
    assert_rows(breaches_df.select("check_name", "breach"), [("gold", "late")])


def test_quality_gate_failure_stops_load_after_bronze_and_master(
    site, pipeline, warehouse
):
    site.deliver(
        1, *(line(at=offset) for offset in range(18)), line(metric="\t"), "A,,temp,1"
    )
    with pytest.raises(DateRejectedError, match="10.00%"):
        pipeline.load_date(day(1), *site.sources)
    row_counts = [
        layer.read().count()
        for layer in (
            warehouse.master,
            warehouse.bronze,
            warehouse.silver,
            warehouse.gold,
        )
    ]
    assert row_counts == [2, 20, 0, 0]
    assert_rows(
        read_run_log(warehouse).filter("status = 'FAILED'"),
        [("validate_dq", "FAILED", 0, 2)],
    )

    assert Pipeline(warehouse, Gate(0.1)).rebuild().loaded == [day(1)]
    assert_rows(read_gold(warehouse), [("A", day(1), 1.0, 18)])


def test_backfill_reports_rejected_dates_preserves_existing_rows_and_continues(
    site, pipeline, warehouse
):
    for day_no in (2, 3):
        site.deliver(day_no, line(at=day_no))
    pipeline.backfill(day(2), day(3), *site.sources)
    site.deliver(2)
    site.deliver(3, line(at=3, value=9), line(value="abc"))
    site.deliver(4, "A,1", header="device_id,metric_value")
    site.deliver(5, line(at=5))
    report = pipeline.backfill(day(1), day(5), *site.sources)

    assert report.loaded == [day(5)]
    for day_no, reason in {
        1: "no .csv file",
        2: "no records",
        3: "line 3: metric_value is 'abc'",
        4: "100.00%",
    }.items():
        assert reason in report.refused[day(day_no)]
    assert_rows(
        read_silver(warehouse),
        [("A", minute(day_no), 1, day(day_no)) for day_no in (2, 3, 5)],
    )
    assert_rows(
        warehouse.bronze.read().select("logical_date", "metric_value"),
        [(day(day_no), 1) for day_no in (2, 3, 4, 5)],
    )
    with pytest.raises(ValueError, match="before it starts"):
        pipeline.backfill(day(5), day(1), *site.sources)


def test_load_without_valid_rows_preserves_silver_and_refreshes_gold(
    spark, site, pipeline, warehouse
):
    warehouse.adopt(silver=table(spark, "silver_readings", [reading(value=3)]))
    site.deliver(1, line("ghost"))
    pipeline.load_date(day(1), *site.sources)
    assert_rows(
        warehouse.silver.read().select("metric_value", "processed_at"), [(3, None)]
    )
    assert_rows(read_gold(warehouse), [("A", day(1), 3.0, 1)])


def test_refresh_gold_removes_redelivered_reading_from_previous_date(
    site, pipeline, warehouse
):
    site.list_devices()
    site.deliver(1, line("ghost", value=1))
    site.deliver(2, line("ghost", value=2))
    pipeline.backfill(day(1), day(2), *site.sources)
    assert_rows(
        read_gold(warehouse), [("ghost", day(1), 1.0, 1), ("ghost", day(2), 2.0, 1)]
    )
    pipeline.refresh_gold([day(1)])
    assert_rows(read_gold(warehouse), [("ghost", day(2), 2.0, 1)])


def test_readings_with_extreme_timestamps_are_preserved(site, pipeline, warehouse):
    timestamps = [
        datetime(1, 1, 1),
        datetime(1582, 10, 10),
        datetime(1970, 1, 1),
        datetime(9999, 12, 31, 23, 59, 59),
    ]
    for day_no in (1, 2):
        site.deliver(
            day_no, *(f"A,{timestamp},temp,{day_no}" for timestamp in timestamps)
        )
        pipeline.load_date(day(day_no), *site.sources)
    assert_rows(
        read_silver(warehouse),
        [("A", timestamp, 2, day(2)) for timestamp in timestamps],
    )
    assert_rows(read_gold(warehouse), [("A", day(1), 1.0, 4), ("A", day(2), 2.0, 4)])


def test_schema_evolution_adds_string_columns_without_overwriting_lineage(
    site, pipeline, warehouse
):
    site.deliver(1, line())
    pipeline.load_bronze([day(1)], site.landing)
    site.deliver(
        2,
        f"7,1999-01-01,x,007,{line()}",
        header=f"_id,logical_date,row_id,a.b c,{HEADER}",
    )
    site.deliver(2, f"{line()},8", name="b.csv", header=f"{HEADER},A.B C")
    site.deliver(2, name="c.csv", header="never_filled")
    site.deliver(3, f"{line(value='bad')},1", header=f"{HEADER},from_refused")
    pipeline.load_bronze([day(2), day(3)], site.landing)

    bronze_df = warehouse.bronze.read().select("logical_date", "source_file", "`a.b c`")
    files = [(1, "a.csv", None), (2, "a.csv", "007"), (2, "b.csv", "8")]
    assert_rows(
        bronze_df,
        [
            (day(day_no), f"telemetry/{day(day_no)}/{filename}", text)
            for day_no, filename, text in files
        ],
    )
    expected_additions = [
        ("row_id", day(2), 1, 2),
        ("a.b c", day(2), 2, 1),
        ("from_refused", day(3), 0, 3),
    ]
    assert_rows(bronze.added_columns(warehouse), expected_additions)


def test_rerun_is_idempotent_unless_source_files_change(site, pipeline, warehouse):
    def run_backfill():
        pipeline.backfill(day(1), day(2), *site.sources)

    site.deliver(1, line(), line(), line(at=1))
    site.deliver(2, line(value=2))
    run_backfill()
    row_counts = {"master": 2, "bronze": 4, "silver": 2, "gold": 2}
    assert_rows(
        repairs.diff_layers_after_rerun(warehouse, run_backfill),
        [(layer, n, n, 0) for layer, n in row_counts.items()],
    )
    assert warehouse.run_log.read().count() == 24
    site.deliver(2, line(value=3))
    diff_df = repairs.diff_layers_after_rerun(warehouse, run_backfill).select(
        "layer", "changed_rows"
    )
    assert_rows(diff_df, [("master", 0), ("bronze", 2), ("silver", 2), ("gold", 2)])


class SequentialLoadModel:
    """Reference model that computes the expected silver and gold state by loading dates and rows sequentially."""

    def __init__(self):
        self.silver, self.gold = {}, {}

    def load(self, day_no, records):
        for device, offset, value in records:
            self.silver[device, minute(offset)] = (value, day(day_no))
        values_by_device = defaultdict(list)
        for (device, _), (value, logical_date) in self.silver.items():
            if logical_date == day(day_no):
                values_by_device[device].append(value)
        self.gold[day_no] = [
            (device, day(day_no), statistics.fmean(values), len(values))
            for device, values in values_by_device.items()
        ]


def test_multi_date_load_matches_sequential_loads(site, pipeline, warehouse):
    """Cover reloads that omit readings, overwrite readings from later dates, and are overwritten by later dates."""
    rng = random.Random(5)
    expected = SequentialLoadModel()
    for day_numbers in ([1, 2, 3, 4], [1, 2, 4], [2, 3]):
        for day_no in day_numbers:
            records = [
                (rng.choice("AB"), rng.randrange(10) * 400, rng.randrange(100))
                for _ in range(9)
            ]
            site.deliver(day_no, *(line(*record) for record in records))
            expected.load(day_no, records)
        pipeline.load([day(day_no) for day_no in day_numbers], *site.sources)
        assert_rows(
            read_silver(warehouse),
            [(*key, *row) for key, row in expected.silver.items()],
        )
        assert_rows(
            read_gold(warehouse),
            [row for rows in expected.gold.values() for row in rows],
        )


def test_processed_at_is_set_only_for_inserted_or_replaced_rows(spark, warehouse):
    initial_lineage = {"batch_id": "old", "processed_at": minute(1)}
    warehouse.adopt(
        silver=table(
            spark,
            "silver_readings",
            [reading(device, **initial_lineage) for device in "ABC"],
        )
    )
    correction_df = table(spark, "bronze_readings", [reading("A", value=2, on=2)])
    Pipeline(warehouse, clock=lambda: minute(2)).load_silver(correction_df)
    bronze_rows = [reading("B", value=3, on=3), reading("C", value=0, on=3)]
    bronze_rows += [reading("D", on=3), reading("D", value=4, on=4)]
    repairs.promote_positive_readings(
        warehouse, table(spark, "bronze_readings", bronze_rows), minute(3)
    )
    assert_rows(
        warehouse.silver.read().select(
            "device_id", "metric_value", "logical_date", "batch_id", "processed_at"
        ),
        [
            ("A", 2, day(2), None, minute(2)),
            ("B", 3, day(1), "old", minute(1)),
            ("C", 1, day(1), "old", minute(1)),
            ("D", 4, day(3), None, minute(3)),
        ],
    )


def test_reprocessing_corrected_date_clears_quarantined_rows(
    spark, pipeline, warehouse
):
    report = repairs.split_valid_and_quarantine(
        pipeline, table(spark, "bronze_readings", [reading(None), reading(on=2)])
    )
    assert report.loaded == [day(2)]
    repairs.split_valid_and_quarantine(
        pipeline, table(spark, "bronze_readings", [reading()])
    )
    assert warehouse.table(repairs.QUARANTINE).read().isEmpty()
    assert warehouse.table(repairs.VALID_READINGS).read().count() == 2
    assert_rows(
        read_run_log(warehouse).drop("task_id"),
        [("FAILED", 0, 1), ("SUCCESS", 1, 0), ("SUCCESS", 1, 0)],
    )
