import pytest

from gaugeworks.plans import withdrawal
from tests.builders import day
from tests.compare import assert_rows
from tests.scaling.volume import TASK_ROWS_UPPER_BOUND, raw_rows


@pytest.mark.parametrize("broadcast", [True, False], ids=["broadcast", "shuffled"])
def test_rollback_of_large_date_bounds_task_size(
    spark, warehouse, pipeline, stored_by, monkeypatch, broadcast
):
    initial_silver_df = raw_rows(spark, 2000, on="0")
    raw_df = raw_rows(
        spark,
        6000,
        device="if(id < 3000, least(id, 999), id - 3000)",
        on="1 + id div 3000",
    )
    warehouse.adopt(bronze=raw_df, silver=initial_silver_df)
    pipeline.load_silver()
    materializations = stored_by(withdrawal)
    if not broadcast:
        monkeypatch.setattr(withdrawal, "MAX_BROADCAST_READINGS", 0)
    report_df = withdrawal.roll_back_date(pipeline, day(2), initial_silver_df)
    assert_rows(
        report_df.select("device_id", "action", "metric_value", "logical_date"),
        [
            *((str(i), "restored", i, day(1)) for i in range(999)),
            ("999", "restored", 2999, day(1)),
            *((str(i), "restored", i, day(0)) for i in range(1000, 2000)),
            *((str(i), "removed", None, None) for i in range(2000, 3000)),
        ],
    )
    assert warehouse.silver.read().count() == 2000
    shuffled = materializations[:1] if broadcast else materializations[:-1]
    assert max(entry.largest_task for entry in shuffled) <= TASK_ROWS_UPPER_BOUND
