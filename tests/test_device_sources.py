import pytest

from gaugeworks.functions.times import utc_now
from gaugeworks.plans.bronze import load_device_exports
from gaugeworks.schema import DEVICE_COLUMNS
from gaugeworks.sources.devices import CsvExports
from tests.builders import DEVICE_HEADER, day, table
from tests.compare import assert_rows


def test_missing_export_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="nothing.csv"):
        CsvExports(spark, {day(1): str(tmp_path / "nothing.csv")}).read()
    with pytest.raises(FileNotFoundError, match="nowhere"):
        CsvExports.in_folder(spark, str(tmp_path / "nowhere"))


def test_load_master_upserts_last_row_of_latest_export_without_deletes(
    spark, site, pipeline
):
    older_lines = ["gone,pump,South,o,TRUE", "short,pump", "A,old,,,true", ",x,,,true"]
    site.put("exports/2025-03-01/all.csv", DEVICE_HEADER, *older_lines)
    site.put("exports/2025-03-08/1.csv", "location,device_id", *["first,A"] * 50)
    site.put("exports/2025-03-08/2 b.csv", "location,device_id", "second,A", "third,A")
    pipeline.load_master(
        CsvExports.in_folder(spark, str(site.root / "exports")), [day(8)]
    )
    assert_rows(
        pipeline.warehouse.master.read().select(*DEVICE_COLUMNS, "logical_date"),
        [
            ("A", None, "third", None, True, day(8)),
            ("gone", "pump", "South", "o", True, day(1)),
            ("short", "pump", None, None, False, day(1)),
        ],
    )
    assert_rows(
        pipeline.warehouse.run_log.read().select("task_id", "rows_processed"),
        [("load_master_data", 56)],
    )


def test_export_ingestion_preserves_text_and_is_idempotent(site, warehouse):
    site.list_devices(' A ,,"two\nlines\r, ""q"" \\é",,1', ",,,,", ",,,,")
    for _ in range(2):
        load_device_exports(warehouse, site.devices, utc_now())
    empty_row = (None, None, None, None, False)
    exports_df = warehouse.raw_exports()
    assert_rows(
        exports_df.select(*DEVICE_COLUMNS),
        [(" A ", None, 'two\nlines\r, "q" \\é', None, False), empty_row, empty_row],
    )
    assert (
        exports_df.select("source_file", "batch_id", "ingested_at")
        .dropna()
        .distinct()
        .count()
        == 1
    )


def test_large_export_is_read_in_multiple_partitions_and_preserves_order(site, setting):
    setting("spark.sql.files.maxPartitionBytes", 2000)
    site.list_devices(*(f'D{i},pump,"Hall {i},\nEast",o,true' for i in range(500)))
    exports_df = site.devices.read()
    assert exports_df.rdd.getNumPartitions() > 1
    expected = [(f"D{i}", f"Hall {i},\nEast") for i in range(500)]
    assert_rows(
        exports_df.orderBy("row_id").select("device_id", "location"),
        expected,
        ordered=True,
    )


def test_reads_export_with_special_characters_in_file_name(spark, site):
    site.put("_devices 04:00.csv", "device_id", "A")
    assert_rows(
        CsvExports(spark, {day(1): f"{site.root}/_devices 04:00.csv"})
        .read()
        .select("device_id"),
        [("A",)],
    )


def test_empty_file_or_directory_yields_empty_export(spark, site):
    site.put("empty.csv")
    for name in ("empty.csv", "telemetry"):
        assert CsvExports(spark, {day(1): f"{site.root}/{name}"}).read().isEmpty()


def test_since_skips_superseded_exports(spark):
    exports = CsvExports(
        spark, {day(day_number): "unread" for day_number in (1, 8, 15)}
    )
    assert [
        len(exports.since(start_date).paths) for start_date in (None, day(8), day(99))
    ] == [3, 2, 1]
