import pytest

from gaugeworks.plans import repairs
from tests.compare import assert_rows
from tests.scaling.volume import (
    TASK_ROWS_UPPER_BOUND,
    as_small_file_scan,
    max_rows_per_file,
    raw_rows,
)


def test_quarantine_split_writes_large_date_with_bounded_task_size(
    spark, warehouse, pipeline
):
    warehouse.adopt(master=raw_rows(spark, 3000).select("device_id"))
    repairs.split_valid_and_quarantine(pipeline, raw_rows(spark, 6000))
    for spec in (repairs.VALID_READINGS, repairs.QUARANTINE):
        df = warehouse.table(spec).read()
        assert df.count() == 3000 and max_rows_per_file(df) <= TASK_ROWS_UPPER_BOUND


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_scan_and_join_have_bounded_task_size(
    spark, pipeline, setting, largest_feeder, broadcast_limit
):
    setting("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)
    warehouse = pipeline.warehouse.adopt(
        master=raw_rows(spark, 3000).select("device_id")
    )
    repairs.split_valid_and_quarantine(
        pipeline, as_small_file_scan(raw_rows(spark, 6000, on="1 + id % 2"))
    )
    for spec, verdict, first_row_id in (
        (repairs.VALID_READINGS, "valid", 0),
        (repairs.QUARANTINE, "orphan", 3000),
    ):
        df = warehouse.table(spec).read()
        assert_rows(
            df.select("row_id", "verdict"),
            [(first_row_id + i, verdict) for i in range(3000)],
        )
        assert largest_feeder(df) <= TASK_ROWS_UPPER_BOUND
