import pytest

from gaugeworks.plans import withdrawal
from gaugeworks.plans.pipeline import Pipeline
from gaugeworks.plans.withdrawal import roll_back_date
from tests.builders import day, reading, table
from tests.compare import assert_rows, collect_rows


@pytest.fixture
def adopted(spark, warehouse):
    initial_silver_df = table(
        spark,
        "silver_readings",
        [reading("adopted", value=3, on=0), reading("idle", on=-1)],
    )
    bad_rows = [
        reading(device_id, value=9, on=2)
        for device_id in ("adopted", "earlier", "taken")
    ]
    bronze_rows = [
        reading("earlier", value=None),
        *bad_rows,
        reading("new", at=-9999, value=8, on=2),
        reading("taken", on=3),
    ]
    pipeline = Pipeline(
        warehouse.adopt(table(spark, "bronze_readings", bronze_rows), initial_silver_df)
    )
    pipeline.rebuild()
    pipeline.refresh_gold([day(day_number) for day_number in (-1, 0, 1)])
    return initial_silver_df


def snapshot_layers(warehouse):
    return [
        sorted(collect_rows(layer.read()), key=repr)
        for layer in (warehouse.bronze, warehouse.silver, warehouse.gold)
    ]


def assert_rolled_back(warehouse):
    expected = [
        ("idle", 1, day(-1)),
        ("adopted", 3, day(0)),
        ("earlier", None, day(1)),
        ("taken", 1, day(3)),
    ]
    assert_rows(
        warehouse.silver.read().select("device_id", "metric_value", "logical_date"),
        expected,
    )
    assert_rows(
        warehouse.gold.read().select("device_id", "max_value", "report_date"), expected
    )
    assert_rows(warehouse.bronze.read().select("logical_date"), [(day(1),), (day(3),)])


def test_rollback_restores_overwritten_rows_and_is_idempotent(
    pipeline, warehouse, adopted
):
    unaffected_filter = f"report_date IN ('{day(-1)}', '{day(3)}')"
    unaffected_rows = collect_rows(warehouse.gold.read().filter(unaffected_filter))
    changes_df = roll_back_date(pipeline, day(2), adopted).drop(
        "event_timestamp", "metric_name"
    )
    expected_restored = [
        ("adopted", "restored", 9, 3, day(0)),
        ("earlier", "restored", 9, None, day(1)),
    ]
    assert_rows(changes_df, [*expected_restored, ("new", "removed", 8, None, None)])
    assert_rolled_back(warehouse)
    assert_rows(warehouse.gold.read().filter(unaffected_filter), unaffected_rows)
    snapshot_before_rerun = snapshot_layers(warehouse)
    assert roll_back_date(pipeline, day(2), adopted).isEmpty()
    assert snapshot_layers(warehouse) == snapshot_before_rerun
    logged_tasks_df = (
        warehouse.run_log.read()
        .filter("dag_id LIKE '%withdrawal'")
        .select("task_id")
        .distinct()
    )
    assert_rows(
        logged_tasks_df, [("withdraw_silver",), ("refresh_gold",), ("withdraw_bronze",)]
    )


def test_interrupted_rollback_completes_on_rerun(
    pipeline, warehouse, adopted, monkeypatch
):
    def raise_storage_error(*_):
        raise OSError("storage is away")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(withdrawal, "replace_daily_metrics", raise_storage_error)
        roll_back_date(Pipeline(warehouse, retries=0), day(2), adopted)
    roll_back_date(pipeline, day(2), adopted)
    assert_rolled_back(warehouse)
