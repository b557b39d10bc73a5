"""Helpers for generating synthetic readings in bulk and measuring task sizes."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import input_file_name, spark_partition_id

from gaugeworks.storage.scratch import materialize

TASK_ROWS = 500

# Allow some skew, as hash partitioning distributes rows only roughly evenly.
TASK_ROWS_UPPER_BOUND = 1.3 * TASK_ROWS


class Stored(NamedTuple):
    plan: str
    largest_task: int


def raw_rows(
    spark: SparkSession, num_rows: int, device: str = "id", on: str = "1"
) -> DataFrame:
    """Generate readings with a fixed timestamp and metric, using `id` as the value.

    `device` (the device ID) and `on` (the day number of the logical date) are SQL expressions over `id`.
    """
    df = spark.range(0, num_rows, 1, 2).selectExpr(
        "id AS row_id",
        f"string({device}) AS device_id",
        "TIMESTAMP_NTZ '2025-03-01 00:00:00' AS event_timestamp",
        "'temp' AS metric_name",
        "CAST(id AS decimal(28,10)) AS metric_value",
        f"date_add('2025-02-28', int({on})) AS logical_date",
        "'a.csv' AS source_file",
        "'batch' AS batch_id",
    )
    return df.localCheckpoint()


def as_small_file_scan(df: DataFrame) -> DataFrame:
    """Return `df` as a scan of many small files, which Spark packs into one task per core by default."""
    return materialize(df.repartition(4 * df.count() // TASK_ROWS))


def largest_task(df: DataFrame) -> int:
    return df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0] or 0


def max_rows_per_file(df: DataFrame) -> int:
    return df.groupBy(input_file_name()).count().agg(F.max("count")).first()[0]
