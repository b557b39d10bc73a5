from pyspark.sql.functions import col

from tests.compare import assert_rows
from tests.scaling.volume import TASK_ROWS_UPPER_BOUND, as_small_file_scan, raw_rows


def test_large_upsert_bounds_map_task_size(spark, warehouse, largest_feeder):
    warehouse.adopt(silver=raw_rows(spark, 6000))
    warehouse.silver.upsert(
        as_small_file_scan(raw_rows(spark, 6000, device="id + 5000"))
    )
    merged_df = warehouse.silver.read()
    expected = [(str(i), i if i < 5000 else i - 5000) for i in range(11000)]
    assert_rows(merged_df.select("device_id", "metric_value"), expected)
    assert largest_feeder(merged_df) <= TASK_ROWS_UPPER_BOUND


def test_large_validated_overwrite_bounds_map_task_size(
    spark, warehouse, largest_feeder
):
    df = as_small_file_scan(
        raw_rows(spark, 6000).withColumnRenamed("row_id", "_row_id")
    )
    counts_by_date = dict(df.groupBy("logical_date").count().collect())
    assert not warehouse.bronze.replace_sound_dates(
        df, counts_by_date, col("_row_id") < 0, col("_row_id") == 0
    )
    assert (
        warehouse.bronze.read().count() == 6000
        and largest_feeder(warehouse.bronze.read()) <= TASK_ROWS_UPPER_BOUND
    )
