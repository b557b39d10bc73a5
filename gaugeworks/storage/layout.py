"""Repartition rows before a write to balance tasks and minimize the number of output files."""

import math
from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, pmod, xxhash64

from gaugeworks.functions.text import quoted
from gaugeworks.operators.frames import create_local_dataframe
from gaugeworks.operators.tasks import rows_per_task

# Opening a partition's file takes about as long as writing this many rows.
OPEN_COST_ROWS = 3_000

TASK = "_task"


def repartition_by_date(
    df: DataFrame, date_column: str, row_counts: Mapping[date, int]
) -> DataFrame:
    """Repartition `df` for writing. Skip the shuffle for a single date that fits in one task per core."""
    spark = df.sparkSession
    total_rows = sum(row_counts.values())
    if (
        len(row_counts) <= 1
        and total_rows
        <= rows_per_task(spark, total_rows) * spark.sparkContext.defaultParallelism
    ):
        return df
    return by_task(df, date_column, row_counts, df.columns).drop(TASK)


def by_task(
    df: DataFrame, date_column: str, row_counts: Mapping[date, int], key: Sequence[str]
) -> DataFrame:
    """Assign each date a range of tasks proportional to its row count, with small dates sharing a task.

    Partitioning by date would send a daily batch to one task, and partitioning by key would make every
    task open a file for every date. Instead, dates get consecutive offset ranges, split evenly across tasks.
    `row_counts` only affects load balancing: rows with unlisted dates go to the first task. Rows with the same
    date and `key` get the same TASK, so grouping by all three needs no further shuffle.
    """
    ranges, total_cost = [], 0
    for day, row_count in row_counts.items():
        ranges.append((day, total_cost, max(row_count, 1)))
        total_cost += row_count + OPEN_COST_ROWS
    spark = df.sparkSession
    task_size = rows_per_task(spark, total_cost)
    offset = col("_start") + pmod(xxhash64(*map(quoted, key)), col("_size"))
    return (
        df.join(
            broadcast(
                create_local_dataframe(
                    spark, ranges, f"{date_column} date, _start long, _size long"
                )
            ),
            date_column,
            "left",
        )
        .select(*map(quoted, df.columns), (offset / task_size).cast("int").alias(TASK))
        .repartitionById(math.ceil(total_cost / task_size), TASK)
    )
