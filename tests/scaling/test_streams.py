from gaugeworks.streaming import upserts
from gaugeworks.streaming.runner import read_parquet_stream
from tests.compare import assert_rows
from tests.scaling.volume import TASK_ROWS_UPPER_BOUND, raw_rows


def test_large_micro_batch_bounds_task_size_and_keeps_latest_row(
    spark, warehouse, stored_by, tmp_path
):
    materializations = stored_by(upserts)
    input_dir = str(tmp_path / "inbox")
    raw_df = raw_rows(spark, 6000, device="least(id, 4000)", on="2 - id % 2")
    raw_df.write.parquet(input_dir)
    upserts.stream_readings_to_silver(
        read_parquet_stream(spark, input_dir, raw_df.schema), warehouse
    ).awaitTermination()
    assert_rows(
        warehouse.silver.read().select("metric_value"),
        [(value,) for value in (*range(4000), 5998)],
    )
    assert materializations[0].largest_task <= TASK_ROWS_UPPER_BOUND
