"""Compute each sensor's baseline and spread using iterative sigma clipping.

Each pass computes the mean and sample standard deviation of the retained values and drops outliers.
Passes repeat until no values are dropped. Non-skewed series are collected into one row each and clipped
after a single shuffle. Skewed series stay distributed, and each pass runs as one aggregation.

Values are centred on their series' approximate median before being cast to double, to avoid losing
precision when the baseline is large relative to the spread.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_list,
    get,
    greatest,
    least,
    lit,
    percentile_approx,
    shiftright,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
)

from gaugeworks.operators.frames import union_all
from gaugeworks.operators.groups import MAX_GROUP_ROWS, SkewedGroups, find_skewed_groups
from gaugeworks.schema import SERIES_KEY, VALUE_TYPE
from gaugeworks.storage.scratch import materialize

# Prevents floating-point error from dropping a value that lies exactly on the clipping threshold.
_TOLERANCE_FACTOR = 1 + 1e-12


def clipped(
    readings: DataFrame, deviations: float = 3, max_group_rows: int = MAX_GROUP_ROWS
) -> DataFrame:
    """Return the sigma-clipped mean and standard deviation for each series.

    The result also includes the kept and dropped value counts and the number of passes that dropped values.
    """
    if deviations < 1:
        raise ValueError("clipping closer than one deviation can discard every value")
    values_df = readings.filter(col("metric_value").isNotNull()).select(
        *SERIES_KEY, "metric_value"
    )
    skew_result = find_skewed_groups(values_df, SERIES_KEY, max_group_rows)
    if skew_result is None:
        return _clip_in_arrays(values_df, deviations)
    skewed_groups, skewed_keys_df = skew_result
    non_skewed_baselines_df = _clip_in_arrays(
        skewed_groups.attach(values_df, skewed_keys_df, "left_anti"), deviations
    )
    return non_skewed_baselines_df.unionByName(
        _clip_by_aggregates(
            skewed_groups.attach(values_df, skewed_keys_df, "left_semi"),
            skewed_groups,
            deviations,
        )
    )


def _build_pass_stats(
    count: Column,
    total: Column,
    sum_squares: Column,
    min_offset: Column,
    max_offset: Column,
    passes: Column,
) -> Column:
    """Build a struct of statistics for a pass's retained values. The standard deviation of one value is null."""
    variance = try_divide(
        when(
            min_offset < max_offset, F.abs(sum_squares - total * total / count)
        ).otherwise(0.0),
        count - 1,
    )
    fields = {
        "count": count,
        "mean": total / count,
        "deviation": sqrt(variance),
        "low": min_offset,
        "high": max_offset,
    }
    return struct(
        *(expr.alias(name) for name, expr in fields.items()), passes.alias("passes")
    )


def _is_within_clip_bounds(offset: Column, stats: Column, deviations: float) -> Column:
    """Check whether an offset is within the clipping bounds given by the previous pass's `stats`.

    Retained values form an interval, so the min/max check keeps previously dropped values excluded.
    """
    threshold = coalesce(stats["deviation"], lit(0.0)) * (
        deviations * _TOLERANCE_FACTOR
    )
    return offset.between(stats["low"], stats["high"]) & (
        F.abs(offset - stats["mean"]) <= threshold
    )


def _has_converged(stats: Column, deviations: float) -> Column:
    min_offset = stats["low"]
    max_offset = stats["high"]
    return (min_offset == max_offset) | (
        _is_within_clip_bounds(min_offset, stats, deviations)
        & _is_within_clip_bounds(max_offset, stats, deviations)
    )


def _select_baseline_columns(stats_df: DataFrame) -> DataFrame:
    kept_count = col("kept.count").cast("bigint")
    return stats_df.select(
        *SERIES_KEY,
        (col("centre").cast("double") + col("kept.mean")).alias("baseline"),
        col("kept.deviation").alias("spread"),
        kept_count.alias("kept_count"),
        (col("value_count") - kept_count).alias("dropped_count"),
        col("kept.passes").alias("rounds"),
    )


def _clip_in_arrays(values_df: DataFrame, deviations: float) -> DataFrame:
    """Sigma-clip each series as an array. Expects at most `max_group_rows` values per series to bound array size."""

    def compute_stats(offsets: Column, passes: Column) -> Column:
        def accumulate(acc: Column, x: Column) -> Column:
            return array(
                acc[0] + 1,
                acc[1] + x,
                acc[2] + x * x,
                least(acc[3], x),
                greatest(acc[4], x),
            )

        initial_acc = lit([0.0, 0.0, 0.0, math.inf, -math.inf])
        return aggregate(
            offsets,
            initial_acc,
            accumulate,
            lambda acc: _build_pass_stats(*(acc[i] for i in range(5)), passes),
        )

    def apply_clip_pass(stats: Column, _: Column) -> Column:
        retained_offsets = F.filter(
            "offsets", lambda offset: _is_within_clip_bounds(offset, stats, deviations)
        )
        return when(_has_converged(stats, deviations), stats).otherwise(
            compute_stats(retained_offsets, stats["passes"] + 1)
        )

    return _select_baseline_columns(
        values_df.groupBy(*SERIES_KEY)
        .agg(
            sort_array(collect_list("metric_value")).alias("values"),
            F.count("*").alias("value_count"),
        )
        .withColumn("centre", get("values", shiftright(size("values"), 1)))
        .withColumn(
            "offsets",
            transform("values", lambda value: (value - col("centre")).cast("double")),
        )
        # Each pass drops at least one value, so one iteration per value is enough.
        # Iterations after convergence are no-ops.
        .withColumn(
            "kept",
            aggregate(
                "offsets", compute_stats(col("offsets"), lit(0)), apply_clip_pass
            ),
        )
    )


def _clip_by_aggregates(
    values_df: DataFrame, skewed_groups: SkewedGroups, deviations: float
) -> DataFrame:
    """Sigma-clip skewed series. Each pass is a scan with partial aggregation, so raw values are never shuffled."""
    value = col("metric_value")
    offset = col("offset")
    stats = col("kept")
    values_df = materialize(values_df)
    approx_median = coalesce(
        percentile_approx(value.cast("double"), 0.5, 100).try_cast(VALUE_TYPE),
        F.max(value),
    )
    unconverged_df = values_df.groupBy(*SERIES_KEY).agg(
        approx_median.alias("centre"), F.count("*").alias("value_count")
    )
    agg_exprs = (
        F.count("*").cast("double"),
        F.sum(offset),
        F.sum(offset * offset),
        F.min(offset),
        F.max(offset),
    )
    converged_dfs = []
    while not converged_dfs or not unconverged_df.isEmpty():
        offsets_df = skewed_groups.attach(values_df, unconverged_df).withColumn(
            "offset", (value - col("centre")).cast("double")
        )
        retained_df = (
            offsets_df.filter(_is_within_clip_bounds(offset, stats, deviations))
            if converged_dfs
            else offsets_df
        )
        stats_expr = _build_pass_stats(
            *agg_exprs, passes=lit(len(converged_dfs))
        ).alias("kept")
        stats_df = materialize(
            retained_df.groupBy(*SERIES_KEY, "centre", "value_count").agg(stats_expr)
        )
        converged_dfs.append(stats_df.filter(_has_converged(stats, deviations)))
        unconverged_df = stats_df.filter(~_has_converged(stats, deviations))
    return _select_baseline_columns(union_all(converged_dfs))
