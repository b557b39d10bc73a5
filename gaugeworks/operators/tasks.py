"""Task sizing by row count for memory-intensive operations.

Spark sizes tasks by compressed bytes, and readings compress 20x, so a default-sized task sorts or hashes
gigabytes. These helpers size tasks by row count instead, so larger inputs get more tasks rather than larger ones.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, struct, when, xxhash64

from gaugeworks.session import setting

# Within these bounds, tasks are sized to use all cores.
MIN_TASK_ROWS = 20_000
MAX_TASK_ROWS = 500_000

# Rows sampled per full task when sizing a shuffle. A key with at least a tenth of that many is a hot key.
SAMPLES_PER_TASK = 100
FREQUENT_KEY_SAMPLES = 10

_MERGE_BY_BYTES = "spark.sql.adaptive.coalescePartitions.enabled"

Transform = Callable[[DataFrame], DataFrame]


def rows_per_task(spark: SparkSession, size: int) -> int:
    return min(
        max(math.ceil(size / spark.sparkContext.defaultParallelism), MIN_TASK_ROWS),
        MAX_TASK_ROWS,
    )


@contextmanager
def bounded_tasks(spark: SparkSession, size: int) -> Iterator[None]:
    """Temporarily configure scans and joins to split about `size` rows into tasks of bounded size.

    A map task writing to many shuffle partitions buffers all its rows, so small reduce tasks are not enough.
    Parquet row groups are never split. Settings are unchanged if the input fits in one full task per core.
    """
    num_tasks = math.ceil(size / MAX_TASK_ROWS)
    with ExitStack() as stack:
        if num_tasks > spark.sparkContext.defaultParallelism:
            for key in (
                "spark.sql.files.minPartitionNum",
                "spark.sql.shuffle.partitions",
            ):
                if int(spark.conf.get(key) or 0) < num_tasks:
                    stack.enter_context(setting(spark, key, str(num_tasks)))
            if spark.conf.get(_MERGE_BY_BYTES) != "false":
                stack.enter_context(setting(spark, _MERGE_BY_BYTES, "false"))
        yield


def repartition_by_key(df: DataFrame, key: Sequence[str], size: int) -> DataFrame:
    """Repartition about `size` rows so that windows, joins and aggregates on `key` need no further shuffle."""
    return df.repartition(
        max(math.ceil(size / rows_per_task(df.sparkSession, size)), 1), *key
    )


def transform_per_key(
    df: DataFrame,
    key: Sequence[str],
    transform: Transform,
    collapse: Transform | None = None,
) -> DataFrame:
    """Apply `transform`, which must process each key independently, to mostly distinct keys. Keys may be null.

    Map-side aggregation of such data would hold a whole input split in memory for little reduction, so rows are
    repartitioned first. Hot keys skip the repartition and are reduced by the partial aggregation in `transform`,
    or in `collapse` if `transform` has none. Sampling affects only the execution plan, never the result.
    """
    fraction = SAMPLES_PER_TASK / MAX_TASK_ROWS
    key_hash = xxhash64(struct(*key))
    key_count = col("count")
    sample_size, hot_key_hashes = (
        df.sample(fraction, seed=0)
        .groupBy(key_hash.alias("digest"))
        .count()
        .agg(
            F.sum(key_count),
            collect_list(when(key_count >= FREQUENT_KEY_SAMPLES, col("digest"))),
        )
        .first()
    )
    estimated_rows = round((sample_size or 0) / fraction)
    if not hot_key_hashes:
        return transform(repartition_by_key(df, key, estimated_rows))
    is_hot_key = key_hash.isin(hot_key_hashes)
    hot_key_df = collapse(df.filter(is_hot_key)) if collapse else df.filter(is_hot_key)
    return transform(
        repartition_by_key(df.filter(~is_hot_key), key, estimated_rows)
    ).unionByName(transform(hot_key_df))
