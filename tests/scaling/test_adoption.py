from tests.scaling.volume import (
    TASK_ROWS_UPPER_BOUND,
    as_small_file_scan,
    max_rows_per_file,
    raw_rows,
)


def test_adopt_writes_all_rows_with_bounded_task_size(spark, warehouse):
    df = raw_rows(spark, 6000, on="1 + id % 2")
    warehouse.adopt(bronze=df, silver=df)
    for table in (warehouse.bronze, warehouse.silver):
        assert (
            table.read().count() == 6000
            and max_rows_per_file(table.read()) <= TASK_ROWS_UPPER_BOUND
        )


def test_adopt_scans_large_tables_with_bounded_task_size(
    spark, warehouse, largest_feeder
):
    df = as_small_file_scan(raw_rows(spark, 6000, on="1 + id % 2"))
    warehouse.adopt(bronze=df, silver=df)
    for table in (warehouse.bronze, warehouse.silver):
        assert (
            table.read().count() == 6000
            and largest_feeder(table.read()) <= TASK_ROWS_UPPER_BOUND
        )
