from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, expr, raise_error, spark_partition_id

from gaugeworks.plans import gold
from gaugeworks.plans.pipeline import Pipeline
from gaugeworks.storage import files, staging
from gaugeworks.storage.layout import repartition_by_date
from gaugeworks.storage.scratch import create_session_folder, temporary_folder
from gaugeworks.storage.table import Table
from gaugeworks.storage.warehouse import Warehouse
from tests.builders import day, reading, table
from tests.compare import assert_rows, get_physical_plan

MINUTES_PER_DAY = 24 * 60


def local(uri):
    return Path(urlparse(uri).path)


def values(warehouse):
    return warehouse.silver.read().select("device_id", "metric_value")


@pytest.fixture
def filled(spark, warehouse):
    rows = [reading("A"), reading("B"), reading("C", at=MINUTES_PER_DAY)]
    return warehouse.adopt(silver=table(spark, "silver_readings", rows))


def test_tables_are_queryable_by_name_and_create_is_idempotent(spark, filled):
    Warehouse(spark, filled.root, filled.prefix).create()
    assert (
        spark.sql(
            f"SELECT count(*) FROM {filled.prefix}silver.device_telemetry"
        ).first()[0]
        == 3
    )
    assert spark.table(f"{filled.prefix}observability.run_log").isEmpty()


def test_adopt_rejects_non_empty_table(spark, filled):
    with pytest.raises(ValueError, match="already holds rows"):
        filled.adopt(silver=table(spark, "silver_readings", [reading()]))


def test_create_rejects_database_of_another_warehouse(spark, filled, tmp_path):
    with pytest.raises(ValueError, match="lies at"):
        Warehouse(spark, str(tmp_path / "other"), filled.prefix).create()


def test_new_catalog_discovers_existing_rows_and_evolved_schema(spark, tmp_path):
    root = str(tmp_path / "it's a warehouse")
    original = Warehouse.sandbox(spark, root).adopt(
        bronze=table(spark, "bronze_readings", [reading(unit="C")])
    )
    for reopened in (
        Warehouse.sandbox(spark, root),
        Warehouse(spark, root, original.prefix),
    ):
        assert_rows(
            reopened.raw_readings().select("row_id", "unit", "logical_date"),
            [(0, "C", day(1))],
        )


def test_read_by_logical_date_prunes_event_date_partitions(spark, filled):
    filled.silver.upsert(
        table(
            spark,
            "silver_readings",
            [reading("C", at=MINUTES_PER_DAY, on=5), reading("D", at=-1, on=5)],
        )
    )
    reopened_silver = Warehouse.sandbox(spark, filled.root).silver
    delivered_df = reopened_silver.delivered_on([day(5)])
    assert_rows(delivered_df.select("device_id"), [("C",), ("D",)])
    assert {local(path).parent.name for path in delivered_df.inputFiles()} == {
        f"event_date={day(day_number)}" for day_number in (0, 2)
    }
    assert_rows(
        reopened_silver.delivered_on([day(1), day(9)]).select("device_id"),
        [("A",), ("B",)],
    )


def test_gold_includes_rows_written_directly_as_files_or_by_sql(spark, warehouse):
    def build_silver_df(device_id, minute_offset):
        df = table(spark, "silver_readings", [reading(device_id, at=minute_offset)])
        return df.selectExpr(
            "*", "bigint(NULL) AS _stream_row_id", "date(event_timestamp) AS event_date"
        )

    build_silver_df("file", -MINUTES_PER_DAY).write.partitionBy("event_date").parquet(
        f"{warehouse.root}/silver/device_telemetry"
    )
    warehouse.silver.upsert(
        table(
            spark,
            "silver_readings",
            [reading("A"), reading("other", at=MINUTES_PER_DAY, on=2)],
        )
    )
    Pipeline(warehouse).refresh_gold([day(1)])
    assert_rows(warehouse.gold.read().select("device_id"), [("A",), ("file",)])
    build_silver_df("sql", MINUTES_PER_DAY).write.insertInto(warehouse.silver.name)
    Pipeline(warehouse).refresh_gold([day(1)])
    assert_rows(
        warehouse.gold.read().select("device_id"), [("A",), ("file",), ("sql",)]
    )


def test_gold_refresh_prunes_silver_partitions(filled, monkeypatch):
    plans = []
    monkeypatch.setattr(
        gold,
        "replace_daily_metrics",
        lambda _, readings_df, *args: plans.append(get_physical_plan(readings_df))
        or {},
    )
    Pipeline(filled).refresh_gold([day(1)])
    assert "PartitionFilters: [event_date" in plans[0]


def test_upsert_shuffles_and_writes_existing_rows_once(spark, filled, monkeypatch):
    original_stage = Table._stage
    original_insert = Table._insert
    plans = []
    inserted_ids = []

    def spy_stage(self, df, *args):
        plans.append(get_physical_plan(df))
        original_stage(self, df, *args)

    def spy_insert(self, df, overwrite):
        inserted_ids.extend(row.device_id for row in df.collect())
        original_insert(self, df, overwrite)

    monkeypatch.setattr(Table, "_stage", spy_stage)
    monkeypatch.setattr(Table, "_insert", spy_insert)
    filled.silver.upsert(
        table(spark, "silver_readings", [reading("D"), reading("E", at=-1)])
    )
    assert [plan.count(") Exchange") for plan in plans] == [1] and inserted_ids == ["D"]
    assert values(filled).count() == 5


def test_failure_before_publish_leaves_table_unchanged(spark, filled):
    batch_df = table(
        spark, "silver_readings", [reading("A", value=2), reading("new", at=-1)]
    )
    with pytest.raises(Exception, match="disk full"):
        filled.silver.upsert(batch_df, only_if=raise_error("disk full").cast("boolean"))
    filled.silver.recover()
    assert_rows(values(filled), [("A", 1), ("B", 1), ("C", 1)])
    assert not list(Path(filled.root).glob("silver/_pending/*/*"))


def test_upsert_interrupted_during_file_move_recovers_without_duplicates(
    spark, filled, monkeypatch
):
    def move_one_partition_then_fail(self, staged):
        partition = f"event_date={day(1)}"
        files.move_into(
            spark, f"{staged.other_rows}/{partition}", f"{self.location}/{partition}"
        )
        raise OSError("power cut")

    batch = [
        reading("A", value=2),
        reading("D", at=MINUTES_PER_DAY),
        reading("E", at=-1),
    ]
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Table, "_move_in", move_one_partition_then_fail)
        filled.silver.upsert(table(spark, "silver_readings", batch))
    restarted = Warehouse.sandbox(spark, filled.root)
    restarted.recover()
    assert_rows(values(restarted), [("A", 2), ("B", 1), ("C", 1), ("D", 1), ("E", 1)])
    assert not list(Path(filled.root).glob("silver/_pending/*/*"))


def test_orphaned_staged_write_is_published_once_before_partition_overwrite(
    spark, filled, monkeypatch
):
    def simulate_crash(self, staged):
        staging._created_in_this_run.remove(staged.folder)
        raise OSError("power cut")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Table, "_move_in", simulate_crash)
        filled.silver.upsert(
            table(
                spark,
                "silver_readings",
                [reading("A", value=2), reading("D", at=MINUTES_PER_DAY)],
            )
        )
    restarted = Warehouse.sandbox(spark, filled.root)
    restarted.silver.replace_dates(table(spark, "silver_readings", [reading("E")]))
    restarted.recover()
    assert_rows(values(restarted), [("C", 1), ("D", 1), ("E", 1)])


def test_upsert_rewrites_only_affected_partitions(spark, filled):
    unaffected_partition = local(filled.silver.location) / f"event_date={day(2)}"
    files_before = set(unaffected_partition.iterdir())
    filled.silver.upsert(
        table(
            spark,
            "silver_readings",
            [reading("A", value=None), reading("D", at=-1, value=4)],
        )
    )
    assert_rows(values(filled), [("A", None), ("B", 1), ("C", 1), ("D", 4)])
    assert set(unaffected_partition.iterdir()) == files_before
    assert not list(Path(filled.root).glob("silver/_pending/*/*"))


@pytest.mark.parametrize("column", ["device_id", "event_timestamp"])
def test_upsert_rejects_null_key_without_data_loss(spark, filled, column):
    with pytest.raises(PySparkException, match=f"{column} must not be null"):
        filled.silver.upsert(
            table(
                spark,
                "silver_readings",
                [{**reading(), column: None}, reading("A", value=2)],
            )
        )
    filled.silver.recover()
    assert_rows(values(filled), [("A", 1), ("B", 1), ("C", 1)])


def test_upsert_interrupted_during_overwrite_is_recovered_by_next_upsert(
    spark, filled, monkeypatch
):
    original_insert = Table._insert

    def insert_partially_then_fail(self, df, overwrite):
        original_insert(self, df.filter(col("device_id") == "A"), overwrite)
        raise OSError("power cut")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Table, "_insert", insert_partially_then_fail)
        filled.silver.upsert(table(spark, "silver_readings", [reading("A", value=2)]))

    restarted = Warehouse.sandbox(spark, filled.root)
    restarted.silver.upsert(table(spark, "silver_readings", [reading("E", value=5)]))
    restarted.silver.recover()
    assert_rows(values(restarted), [("A", 2), ("B", 1), ("C", 1), ("E", 5)])


def test_upsert_preserves_rows_written_by_another_application_since_last_read(
    spark, filled
):
    values(filled).collect()
    other_writer = Warehouse.sandbox(spark, filled.root)
    other_writer.silver.upsert(
        table(spark, "silver_readings", [reading("A", value=2), reading("D", at=-1)])
    )
    filled.silver.upsert(table(spark, "silver_readings", [reading("E", at=-1)]))
    assert_rows(values(filled), [("A", 2), ("B", 1), ("C", 1), ("D", 1), ("E", 1)])


def test_master_read_during_overwrite_is_not_empty(spark, warehouse, monkeypatch):
    original_insert = Table._insert
    observed_counts = []

    def read_during_overwrite(self, df, overwrite):
        original_insert(self, df.limit(0), overwrite)
        observed_counts.append(
            Warehouse.sandbox(spark, warehouse.root).current_master().count()
        )
        original_insert(self, df, overwrite)

    warehouse.adopt(master=table(spark, "device_master", [{"device_id": "A"}]))
    monkeypatch.setattr(Table, "_insert", read_during_overwrite)
    warehouse.master.upsert(table(spark, "device_master", [{"device_id": "B"}]))
    assert observed_counts == [2]


def test_repartition_by_date_splits_skewed_date_and_combines_small_dates(spark):
    skewed_df = spark.range(200_000).withColumn(
        "day", expr("date_add('2025-03-01', int(if(id < 2000, id % 10, 0)))")
    )
    repartitioned_df = repartition_by_date(
        skewed_df, "day", dict(skewed_df.groupBy("day").count().collect())
    )
    partition_date_counts = (
        repartitioned_df.groupBy(spark_partition_id(), "day").count().collect()
    )
    parallelism = spark.sparkContext.defaultParallelism
    assert sum(size for *_, size in partition_date_counts) == 200_000
    assert (
        len(partition_date_counts) < 10 + parallelism
        and max(size for *_, size in partition_date_counts)
        < 1.3 * 200_000 / parallelism
    )


def test_scratch_folders_are_created_under_checkpoint_dir(spark):
    session_dir = local(create_session_folder(spark))
    with temporary_folder(spark) as temp_dir:
        assert local(temp_dir).is_dir()
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert session_dir.parent == local(temp_dir).parent == local(checkpoint_dir)
    assert session_dir.is_dir() and not local(temp_dir).exists()
