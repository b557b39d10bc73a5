from gaugeworks.operators.merge import keep_last
from gaugeworks.operators.tasks import transform_per_key
from gaugeworks.plans import pipeline as loads
from tests.builders import day
from tests.compare import assert_rows
from tests.scaling.volume import (
    TASK_ROWS_UPPER_BOUND,
    max_rows_per_file,
    largest_task,
    raw_rows,
)


def test_large_merge_bounds_task_size_and_keeps_latest_delivery(
    spark, warehouse, pipeline, stored_by
):
    materializations = stored_by(loads)
    warehouse.adopt(silver=raw_rows(spark, 1000, on="0"))
    pipeline.load_silver(
        raw_rows(spark, 6000, device="least(id, 4000)", on="2 - id % 2")
    )
    merged_df = warehouse.silver.read()
    expected = [(str(i), i, day(2 - i % 2)) for i in range(4000)]
    assert_rows(
        merged_df.select("device_id", "metric_value", "logical_date"),
        [*expected, ("4000", 5998, day(2))],
    )
    assert (
        materializations[0].largest_task <= TASK_ROWS_UPPER_BOUND
        and max_rows_per_file(merged_df) <= TASK_ROWS_UPPER_BOUND
    )


def test_hot_key_is_not_shuffled_to_one_task_even_if_null(spark):
    input_dfs = []

    def deduplicate(df):
        input_dfs.append(df)
        return keep_last(df, ["device_id"])

    latest_df = transform_per_key(
        raw_rows(spark, 6000, device="if(id < 3000, id, NULL)"),
        ["device_id"],
        deduplicate,
    )
    assert_rows(
        latest_df.select("row_id"), [(row_id,) for row_id in (*range(3000), 5999)]
    )
    assert (
        largest_task(input_dfs[0]) <= TASK_ROWS_UPPER_BOUND
        and input_dfs[1].count() == 3000
    )
