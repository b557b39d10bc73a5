"""Tests for retrying failed steps and resuming interrupted loads from persisted state."""

import pytest

from gaugeworks.plans import bronze, gold, silver
from gaugeworks.plans.pipeline import Pipeline
from gaugeworks.plans.repairs import split_valid_and_quarantine
from gaugeworks.plans.run_log import RunLog, StepResult, IncompleteDates
from gaugeworks.storage.warehouse import Warehouse
from tests.builders import day, line, minute, reading, table
from tests.compare import assert_rows


def fail(*_):
    raise OSError("storage is away")


def test_step_is_retried_twice_and_every_attempt_is_logged(warehouse):
    run_log = RunLog(warehouse)
    attempts = [fail, fail, lambda: {day(1): StepResult(5)}]
    assert run_log.run("load_bronze", [day(1)], lambda _: attempts.pop(0)()) == {
        day(1): StepResult(5)
    }
    with pytest.raises(OSError):
        run_log.run("load_bronze", [day(2)], fail)
    failure = ("FAILED", "OSError: storage is away")
    expected = (
        [(day(1), *failure)] * 2
        + [(day(1), "SUCCESS", None)]
        + [(day(2), *failure)] * 3
    )
    assert_rows(
        warehouse.run_log.read().select("logical_date", "status", "error_message"),
        expected,
    )


@pytest.mark.parametrize(
    ("module", "step"),
    [
        (silver, "upsert_devices"),
        (bronze, "land_readings"),
        (silver, "check_dates"),
        (silver, "upsert_readings"),
        (gold, "replace_daily_metrics"),
    ],
    ids=["master", "bronze", "quality check", "silver", "gold"],
)
def test_resumed_load_matches_uninterrupted_load(
    spark, site, warehouse, monkeypatch, module, step
):
    site.deliver(1, line(value=1), line(at=1, value=3), line("ghost"))
    site.deliver(2, line(value=5))
    site.deliver(3)
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(module, step, fail)
        Pipeline(warehouse, retries=0).backfill(day(1), day(4), *site.sources)

    restarted_pipeline = Pipeline(Warehouse.sandbox(spark, warehouse.root))
    assert restarted_pipeline.resume(*site.sources).loaded == [day(1), day(2)]
    reopened_warehouse = restarted_pipeline.warehouse
    silver_df = reopened_warehouse.silver.read().select(
        "event_timestamp", "metric_value", "logical_date"
    )
    assert_rows(silver_df, [(minute(0), 5, day(2)), (minute(1), 3, day(1))])
    gold_df = reopened_warehouse.gold.read().select(
        "report_date", "avg_value", "location"
    )
    assert_rows(gold_df, [(day(1), 2.0, "North"), (day(2), 5.0, "North")])
    bronze_loads_df = reopened_warehouse.run_log.read().filter(
        "task_id = 'load_bronze' AND status = 'SUCCESS'"
    )
    assert bronze_loads_df.filter(f"logical_date = '{day(1)}'").count() == 1
    assert restarted_pipeline.resume(*site.sources).dates == []


def test_unfinished_dates_track_only_loads_and_ignore_manual_refreshes(spark, pipeline):
    run_log = RunLog(pipeline.warehouse, retries=0)

    def log_success(step, *day_numbers):
        dates = [day(day_no) for day_no in day_numbers]
        run_log.run(step, dates, lambda _: dict.fromkeys(dates, StepResult(1)))

    log_success("validate_dq", 1, 2)
    log_success("load_silver", 2)
    log_success("refresh_gold", 1, 2, 3)
    split_valid_and_quarantine(
        pipeline, table(spark, "bronze_readings", [reading(on=2)])
    )
    assert run_log.unfinished() == IncompleteDates(
        before_bronze=[], in_bronze=[day(1)], in_silver=[]
    )
