import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit

from gaugeworks.operators.devices import with_device_attributes
from gaugeworks.operators.frames import create_local_dataframe
from gaugeworks.operators.merge import (
    compare_states,
    keep_last,
    upsert_versions,
    union_versions,
)
from gaugeworks.operators.quality import Gate, evaluate_gate_by_date
from gaugeworks.schema import READING_KEY
from tests.builders import reading, table
from tests.compare import assert_rows, get_physical_plan


def make_batch(spark, blank_count, total_count):
    return table(
        spark,
        "bronze_readings",
        [reading("\t")] * blank_count
        + [reading(value=None)] * (total_count - blank_count),
    )


@pytest.mark.parametrize(
    ("gate", "blanks", "total", "passed"),
    [
        (Gate(), 1, 20, True),
        (Gate(), 1, 19, False),
        (Gate(0.07), 7, 100, True),
        (Gate(0), 1, 100, False),
    ],
)
def test_quality_gate_threshold_is_inclusive(spark, gate, blanks, total, passed):
    assert (
        evaluate_gate_by_date(make_batch(spark, blanks, total), gate).first().passed
        is passed
    )
    assert (gate.objection(blanks, total) is None) is passed


def test_critical_columns_are_configurable_and_missing_columns_count_as_blank(spark):
    batch_df = make_batch(spark, 1, 4)
    for columns, blank_rows in {
        ("metric_name",): 0,
        ("metric_value",): 3,
        ("no such column",): 4,
    }.items():
        assert (
            evaluate_gate_by_date(batch_df, Gate(critical_columns=columns))
            .first()
            .blank_rows
            == blank_rows
        )


def test_quality_gate_failure_message_includes_blank_rate_columns_and_threshold():
    message = Gate().objection(2, 20)
    assert all(part in message for part in ("10.00%", *READING_KEY, "5.00%"))
    assert "no records" in Gate().objection(0, 0)


def test_quality_gate_rejects_threshold_above_one():
    with pytest.raises(ValueError, match="from 0 to 1"):
        Gate(5)


def test_keep_last_orders_by_date_then_row_id_and_retains_null_value(spark):
    rows = [reading(value=1, on=2), reading(value=None, on=2), reading(value=3, on=1)]
    latest_df = keep_last(
        table(spark, "bronze_readings", rows).repartition(3), READING_KEY
    )
    assert_rows(latest_df.select("row_id", "metric_value"), [(1, None)])
    assert "partial_max_by" in get_physical_plan(latest_df)


def test_upsert_respects_update_columns_and_condition(spark):
    schema = "k string, a int, b int"
    target_df = create_local_dataframe(
        spark, [("x", 1, 1), ("y", 5, 5), (None, 7, 7), ("kept", 0, 0)], schema
    )
    changes_df = create_local_dataframe(
        spark, [("x", 2, 2), ("y", 4, 4), (None, 8, 8), ("new", 9, 9)], schema
    )
    merged_df = upsert_versions(
        union_versions(target_df, changes_df),
        ["k"],
        update=["a"],
        only_if=expr("change.b > stored.b"),
    )
    assert_rows(
        merged_df,
        [("x", 2, 1), ("y", 5, 5), (None, 8, 7), ("kept", 0, 0), ("new", 9, 9)],
    )


def test_compare_states_counts_duplicates_and_detects_changes_with_equal_row_counts(
    spark,
):
    before_df = create_local_dataframe(
        spark, [("a", 1), ("a", 1), (None, 1), ("b", 1)], "text string, stamp int"
    )
    after_df = create_local_dataframe(
        spark, [("a", 2), ("b", 2), (None, 2), ("b", 2)], "text string, stamp int"
    )
    assert_rows(compare_states(before_df, after_df, ignore=["stamp"]), [(4, 4, 2)])


def test_device_join_splits_skewed_partition_when_master_is_not_broadcast(
    spark, setting
):
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    setting("spark.sql.shuffle.partitions", 40)
    setting("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "20k")
    setting("spark.sql.adaptive.advisoryPartitionSizeInBytes", "20k")
    skewed_df = spark.range(0, 90_000, 1, 8).withColumn(
        "device_id", expr("string(if(id % 3 = 0, 0, id % 1000))")
    )
    master_df = spark.range(500).select(
        col("id").cast("string").alias("device_id"), lit("North").alias("location")
    )
    totals_df = with_device_attributes(skewed_df, master_df, ["location"]).agg(
        count("*"), F.sum("id"), count("location")
    )
    assert totals_df.collect()[0][::2] == (90_000, 60_000)
    assert "skew=true" in get_physical_plan(totals_df)
