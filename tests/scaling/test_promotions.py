from gaugeworks.plans import repairs
from tests.builders import day, minute
from tests.compare import assert_rows
from tests.scaling.volume import TASK_ROWS_UPPER_BOUND, raw_rows


def test_large_promotion_bounds_task_size_and_keeps_last_value_and_first_date(
    spark, warehouse, stored_by
):
    materializations = stored_by(repairs)
    repairs.promote_positive_readings(
        warehouse,
        raw_rows(spark, 6000, device="least(id, 4000)", on="2 - id % 2"),
        minute(0),
    )
    expected = [(i, day(2 - i % 2)) for i in range(1, 4000)]
    assert_rows(
        warehouse.silver.read().select("metric_value", "logical_date"),
        [*expected, (5998, day(1))],
    )
    assert materializations[0].largest_task <= TASK_ROWS_UPPER_BOUND
