"""Skew-aware ordered and rank-based operations per group.

A window processes each group in a single task, which is fast for typical devices but does not scale to
hot keys. `apply_per_group` counts the rows per group first and applies the same transform to two subsets:
unskewed groups use plain windows, while skewed groups use methods that distribute each group across many
tasks. Both strategies produce identical results.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    count,
    last,
    max_by,
    row_number,
    when,
)

from gaugeworks.operators.frames import create_local_dataframe
from gaugeworks.operators.tasks import repartition_by_key
from gaugeworks.storage.scratch import materialize

# A group is skewed if its row count exceeds the average rows per core, clamped to these bounds.
MIN_GROUP_ROWS = 10_000
MAX_GROUP_ROWS = 500_000

# DataFrames with one row per skewed group are broadcast up to this many groups, and shuffled otherwise.
MAX_BROADCAST_GROUPS = 10_000

# Maximum number of range buckets (slices) for skewed rows. Beyond this limit, the buckets get larger.
MAX_SLICES = 20_000

# Number of values sampled per bucket to estimate the bucket boundaries.
SAMPLES_PER_SLICE = 50


def _previous_non_null(column: str, window: WindowSpec) -> Column:
    return last(column, ignorenulls=True).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )


def _contains_median_rank(
    first_rank: Column, last_rank: Column, group_size: Column
) -> Column:
    """Check whether a range of 1-based ranks includes the median rank (either one, for even-sized groups)."""
    return (2 * last_rank >= group_size) & (2 * first_rank <= group_size + 2)


@dataclass(frozen=True)
class UnskewedGroups:
    """Window operations for groups that each fit in one task. All operations share a single shuffle."""

    keys: Sequence[str]

    def with_previous(
        self, df: DataFrame, order_by: Column, column: str, name: str
    ) -> DataFrame:
        """Add column `name` with the last non-null value of `column` among the group's preceding rows.

        `order_by` must be numeric and unique within each group.
        """
        return df.withColumn(
            name,
            _previous_non_null(
                column, Window.partitionBy(*self.keys).orderBy(order_by)
            ),
        )

    def with_median(
        self, df: DataFrame, column: str, name: str, min_rows: int = 1
    ) -> DataFrame:
        """Add column `name` with the group's exact median of `column`, preserving decimal precision.

        `column` must not contain nulls. Groups with fewer than `min_rows` rows are dropped.
        """
        window = Window.partitionBy(*self.keys)
        ordered_window = window.orderBy(column)
        rank = row_number().over(ordered_window)
        group_size = count("*").over(
            ordered_window.rowsBetween(
                Window.unboundedPreceding, Window.unboundedFollowing
            )
        )
        ranked = df.withColumns({"_rank": rank, "_size": group_size}).filter(
            col("_size") >= min_rows
        )
        middle_value = when(
            _contains_median_rank(col("_rank"), col("_rank"), col("_size")), col(column)
        )
        return ranked.withColumn(name, avg(middle_value).over(window)).drop(
            "_rank", "_size"
        )


@dataclass(frozen=True)
class SkewedGroups:
    """The operations of `UnskewedGroups`, implemented for groups too large for one task."""

    keys: Sequence[str]
    max_rows: int
    few: bool

    def attach(
        self, df: DataFrame, lookup_df: DataFrame, how: str = "inner"
    ) -> DataFrame:
        """Join a lookup with one or two rows per skewed group, broadcasting it if small to avoid shuffling `df`."""
        return df.join(
            broadcast(lookup_df) if self.few else lookup_df, list(self.keys), how
        )

    def with_previous(
        self, df: DataFrame, order_by: Column, column: str, name: str
    ) -> DataFrame:
        """Add the previous non-null value within each range bucket, falling back to the last from earlier buckets."""
        bucketed = self.sliced(df.withColumn("_order", order_by), "_order")
        bucket_keys = [*self.keys, "_slice"]
        carryover = (
            bucketed.groupBy(*bucket_keys)
            .agg(
                max_by(column, when(col(column).isNotNull(), col("_order"))).alias(
                    "_last"
                )
            )
            .select(
                *bucket_keys,
                _previous_non_null(
                    "_last", Window.partitionBy(*self.keys).orderBy("_slice")
                ).alias("_handed"),
            )
        )
        previous_in_bucket = _previous_non_null(
            column, Window.partitionBy(*bucket_keys).orderBy("_order")
        )
        joined = repartition_by_key(bucketed, bucket_keys, bucketed.count()).join(
            carryover, bucket_keys
        )
        return joined.withColumn(name, coalesce(previous_in_bucket, "_handed")).select(
            *df.columns, name
        )

    def with_median(
        self, df: DataFrame, column: str, name: str, min_rows: int = 1
    ) -> DataFrame:
        """Add the exact median by counting rows per range bucket and sorting only buckets with a median rank."""
        bucketed = self.sliced(df, column)
        bucket_keys = [*self.keys, "_slice"]
        window = Window.partitionBy(*self.keys)
        row_count = col("count")
        rank = col("_rank")
        contains_median = _contains_median_rank(
            rank - row_count + 1, rank, col("_size")
        )
        median_buckets = (
            bucketed.groupBy(*bucket_keys)
            .count()
            .withColumns(
                {
                    "_rank": F.sum(row_count).over(window.orderBy("_slice")),
                    "_size": F.sum(row_count).over(window),
                }
            )
            .filter(contains_median & (col("_size") >= min_rows))
            .select(
                *self.keys,
                col("_slice").alias("_middle"),
                "_size",
                (rank - row_count).alias("_below"),
            )
        )
        medians = (
            self.attach(bucketed, median_buckets)
            .filter(col("_slice") == col("_middle"))
            .groupBy(*bucket_keys, "_size", "_below", column)
            .count()
            .withColumn(
                "_rank",
                col("_below")
                + F.sum(row_count).over(
                    Window.partitionBy(*bucket_keys).orderBy(column)
                ),
            )
            .filter(contains_median)
            .groupBy(*self.keys)
            .agg(avg(column).alias(name))
        )
        return self.attach(bucketed, materialize(medians)).select(*df.columns, name)

    def sliced(self, df: DataFrame, column: str) -> DataFrame:
        """Materialize `df` and add `_slice`, a range bucket index that increases with the numeric `column`.

        Boundaries are sampled quantiles, so buckets stay balanced even for bursty data. Sampling affects
        only bucket sizes, never the result.
        """
        df = materialize(df).withColumn("_position", col(column).cast("double"))
        row_count = max(df.count(), 1)
        parallelism = df.sparkSession.sparkContext.defaultParallelism
        num_buckets = min(
            max(math.ceil(row_count / self.max_rows), parallelism, 2), MAX_SLICES
        )
        sample = df.sample(
            min(num_buckets * SAMPLES_PER_SLICE / row_count, 1.0), seed=0
        )
        boundaries = sample.approxQuantile(
            "_position",
            [i / num_buckets for i in range(1, num_buckets)],
            0.1 / num_buckets,
        )
        splits = [-math.inf, *sorted(set(boundaries) or {0.0}), math.inf]
        bucketed = Bucketizer(
            splits=splits, inputCol="_position", outputCol="_slice"
        ).transform(df)
        return bucketed.withColumn("_slice", col("_slice").cast("int"))


Groups = UnskewedGroups | SkewedGroups


def find_skewed_groups(
    df: DataFrame, keys: Sequence[str], max_rows: int, row_count: int | None = None
) -> tuple[SkewedGroups, DataFrame] | None:
    """Return a `SkewedGroups` and a DataFrame of the skewed keys, or None if no group is skewed.

    Groups with more than `max_rows` rows always count as skewed. Pass `row_count`, if known, to avoid counting `df`.
    """
    rows_per_core = (
        df.count() if row_count is None else row_count
    ) // df.sparkSession.sparkContext.defaultParallelism
    max_rows = min(max(rows_per_core, MIN_GROUP_ROWS), max_rows)
    skewed_keys = (
        df.groupBy(*keys).count().filter(col("count") > max_rows).drop("count")
    )
    key_rows = skewed_keys.orderBy(*keys).take(MAX_BROADCAST_GROUPS + 1)
    if not key_rows:
        return None
    if len(key_rows) > MAX_BROADCAST_GROUPS:
        return SkewedGroups(keys, max_rows, few=False), materialize(skewed_keys)
    return SkewedGroups(keys, max_rows, few=True), create_local_dataframe(
        df.sparkSession, key_rows, skewed_keys.schema
    )


def apply_per_group(
    df: DataFrame,
    keys: Sequence[str],
    transform: Callable[[DataFrame, Groups], DataFrame],
    max_rows: int = MAX_GROUP_ROWS,
) -> DataFrame:
    """Run `logic` on the rows of the ordinary groups and on those of the hot ones. Keys must not be null."""
    row_count = df.count()
    skew_info = find_skewed_groups(df, keys, max_rows, row_count)
    if skew_info is None:
        return transform(repartition_by_key(df, keys, row_count), UnskewedGroups(keys))
    skewed, skewed_keys = skew_info
    unskewed_result = transform(
        repartition_by_key(
            skewed.attach(df, skewed_keys, "left_anti"), keys, row_count
        ),
        UnskewedGroups(keys),
    )
    return unskewed_result.unionByName(
        transform(skewed.attach(df, skewed_keys, "left_semi"), skewed)
    )
