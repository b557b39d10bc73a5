"""Rank device days by how far their metrics deviate from the correlation structure of their device type.

Each metric is aggregated to a daily median, leaving isolated spikes to the outlier report. The medians are
standardised into deviations (the `swing` column): centred on the sensor's own median and scaled by the typical
spread for its device type and metric. Correlations are estimated per type, excluding outliers. A day's score
grows with its Mahalanobis distance, which is large when positively correlated metrics move in opposite directions.

Correlations are estimated for every pair of co-occurring metrics, and each day is scored on all its metrics.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    avg,
    cbrt,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    get,
    greatest,
    lit,
    max_by,
    nullif,
    percentile_approx,
    posexplode,
    regr_sxx,
    regr_sxy,
    regr_syy,
    sort_array,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    zip_with,
)

from gaugeworks.operators.devices import with_device_attributes
from gaugeworks.operators.groups import UnskewedGroups
from gaugeworks.schema import SERIES_KEY
from gaugeworks.storage.scratch import materialize
from gaugeworks.timeseries.faults import compute_daily_medians

# Larger deviations are excluded from training so that anomalies don't bias the correlations.
OUTLIER_THRESHOLD = 4.0

# A correlation estimated from n days is shrunk by n / (n + PRIOR_DAYS).
PRIOR_DAYS = 20

# Eigenvalue floor: the minimum variance assumed for a day's deviations along any direction.
MIN_VARIANCE = 0.02

# A normal distribution's standard deviation divided by its median absolute deviation.
_MAD_TO_STDDEV = 1.4826

_DEVICE_DAY_KEY = ("device_id", "logical_date", "kind")


def _compute_daily_deviations(readings: DataFrame, master: DataFrame) -> DataFrame:
    """Return each series' standardised daily deviation (`swing`) and its device type (`kind`).

    `kind` wraps the device type in a struct to make the join key null-safe, so untyped devices form their own group.
    """
    daily_medians = UnskewedGroups(SERIES_KEY).with_median(
        compute_daily_medians(readings), "level", "usual"
    )
    residuals = materialize(
        with_device_attributes(daily_medians, master, ["device_type"]).selectExpr(
            *SERIES_KEY,
            "logical_date",
            "struct(device_type) AS kind",
            "level - usual AS shift"
        )
    )
    abs_residual = F.abs("shift")
    scale = (
        coalesce(
            nullif(percentile_approx(abs_residual, 0.5, 1000), lit(0.0)),
            avg(abs_residual),
        )
        * _MAD_TO_STDDEV
    )
    scales = materialize(
        residuals.groupBy("kind", "metric_name").agg(scale.alias("scale"))
    )
    deviation = coalesce(try_divide("shift", "scale"), lit(0.0))
    return residuals.join(scales, ["kind", "metric_name"]).select(
        *_DEVICE_DAY_KEY, "metric_name", deviation.alias("swing")
    )


def _aggregate_device_days(deviations: DataFrame) -> DataFrame:
    """Aggregate to one row per device and day, with its sorted `metrics` and their deviations (`swings`)."""
    device_days = deviations.groupBy(*_DEVICE_DAY_KEY).agg(
        sort_array(collect_list(struct("metric_name", "swing"))).alias("sent"),
        count("*").alias("metric_count"),
        max_by("metric_name", struct(F.abs("swing"), "metric_name")).alias(
            "leading_metric"
        ),
    )
    return device_days.withColumns(
        {"metrics": col("sent.metric_name"), "swings": col("sent.swing")}
    ).drop("sent")


def _explode_metric_pairs(df: DataFrame) -> DataFrame:
    """Explode `metrics` into one row per pair: `one` at index `i`, and `other` at a lower index `j`."""
    exploded = df.select("*", posexplode("metrics").alias("i", "one"))
    return exploded.select(
        "*", posexplode(F.slice("metrics", 1, col("i"))).alias("j", "other")
    )


def _estimate_correlations(device_days: DataFrame) -> DataFrame:
    x, y = get("swings", "i"), get("swings", "j")
    sample_corr = try_divide(regr_sxy(x, y), sqrt(regr_sxx(x, y) * regr_syy(x, y)))
    shrunk_corr = coalesce(
        sample_corr * count("*") / (count("*") + PRIOR_DAYS), lit(0.0)
    )
    inlier_pairs = _explode_metric_pairs(device_days).filter(
        greatest(F.abs(x), F.abs(y)) <= OUTLIER_THRESHOLD
    )
    return inlier_pairs.groupBy("kind", "one", "other").agg(
        shrunk_corr.alias("correlation")
    )


def _compute_precision_matrices(device_days: DataFrame) -> DataFrame:
    """Return the row-major inverse correlation matrix for each `kind` and set of `metrics` with known correlations."""

    # Nested and self-contained, so that executors need not import this package.
    @arrow_udf("array<double>")
    def invert_matrices(sizes: pa.Array, cells: pa.Array) -> pa.Array:
        inverses = []
        for size, entries in zip(sizes.to_pylist(), cells, strict=True):
            rows, columns, correlations = (
                field.to_numpy() for field in entries.values.flatten()
            )
            lower_triangle = np.eye(size)
            lower_triangle[rows, columns] = correlations
            eigenvalues, eigenvectors = np.linalg.eigh(lower_triangle)
            inverses.append(
                (
                    eigenvectors
                    / np.maximum(eigenvalues, MIN_VARIANCE)
                    @ eigenvectors.T
                ).ravel()
            )
        return pa.array(inverses, pa.list_(pa.float64()))

    return (
        _explode_metric_pairs(device_days.select("kind", "metrics").distinct())
        .join(
            materialize(_estimate_correlations(device_days)), ["kind", "one", "other"]
        )
        .groupBy("kind", "metrics")
        .agg(collect_list(struct("i", "j", "correlation")).alias("cells"))
        .select(
            "kind",
            "metrics",
            invert_matrices(F.size("metrics"), "cells").alias("precision"),
        )
    )


def _squared_mahalanobis_distance() -> Column:
    """Return a day's squared Mahalanobis distance. If `precision` is null, metrics are treated as independent."""
    deviations = col("swings")

    def dot_with_deviations(weights: Column) -> Column:
        return aggregate(
            zip_with(weights, deviations, lambda a, b: a * b),
            lit(0.0),
            lambda acc, x: acc + x,
        )

    size = F.size(deviations)
    weighted = transform(
        deviations,
        lambda _, row: dot_with_deviations(F.slice("precision", row * size + 1, size)),
    )
    return dot_with_deviations(
        when(col("precision").isNull(), deviations).otherwise(weighted)
    )


def score_device_days(readings: DataFrame, master: DataFrame) -> DataFrame:
    """Return every device day that has a value, with its `anomaly_score` and `anomaly_rank` within its device type.

    The score is the distance on a standard normal scale (Wilson-Hilferty transformation), so days with different
    numbers of metrics are comparable and scores above 3 are rare. Rank 1 is the most anomalous day, and ties
    share a rank. `leading_metric` is the metric with the largest absolute deviation.
    """
    device_days = materialize(
        _aggregate_device_days(_compute_daily_deviations(readings, master))
    )
    variance = 2 / (9 * col("metric_count"))
    score = (
        cbrt(_squared_mahalanobis_distance() / col("metric_count")) - 1 + variance
    ) / sqrt(variance)
    scored = materialize(
        device_days.join(
            materialize(_compute_precision_matrices(device_days)),
            ["kind", "metrics"],
            "left",
        ).select(
            *_DEVICE_DAY_KEY,
            "metric_count",
            "leading_metric",
            F.round(score, 3).alias("anomaly_score")
        )
    )
    # Derive ranks from per-score counts, so no single task has to sort all days of a device type.
    cumulative_count = F.sum("count").over(
        Window.partitionBy("kind").orderBy(desc("anomaly_score"))
    )
    score_counts = scored.groupBy("kind", "anomaly_score").count()
    ranks = score_counts.withColumn("anomaly_rank", cumulative_count - col("count") + 1)
    return scored.join(materialize(ranks), ["kind", "anomaly_score"]).select(
        "device_id",
        col("logical_date").alias("report_date"),
        "kind.device_type",
        "metric_count",
        "leading_metric",
        "anomaly_score",
        "anomaly_rank",
    )
