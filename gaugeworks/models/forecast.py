"""Forecast each sensor's next daily mean from its recent daily means.

All sensors share one linear model, since none has enough history for its own. To make series comparable,
recent means are centred on the median of the last three, scaled by the series' median absolute deviation,
and clipped. A fault code in the history then affects a prediction no more than any other large deviation.
"""

from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    get,
    greatest,
    lead,
    least,
    lit,
    reverse,
    shiftright,
    sort_array,
    transform,
    try_divide,
    when,
)

from gaugeworks.operators.metrics import compute_daily_means
from gaugeworks.schema import SERIES_KEY
from gaugeworks.storage.scratch import materialize

HISTORY_DAYS = 14
NUM_LAGS = 4
CLIP_LIMIT = 3.0

# Shrinks the weights towards 0, and so the prediction towards the recent median, when training data is scarce.
RIDGE_PENALTY = 10.0

_FEATURES = [*(f"lag_{lag}" for lag in range(NUM_LAGS)), "long_run"]


def _median(values: Column) -> Column:
    sorted_values = sort_array(values)
    size = F.size(values)
    return (
        get(sorted_values, shiftright(size - 1, 1))
        + get(sorted_values, shiftright(size, 1))
    ) / 2


def _scale_and_clip(value: Column) -> Column:
    scaled = coalesce(try_divide(value - col("anchor"), col("scatter")), lit(0.0))
    return greatest(least(scaled, lit(CLIP_LIMIT)), lit(-CLIP_LIMIT))


def _build_examples(daily_means: DataFrame, history_days: int) -> DataFrame:
    """Build point-in-time features for each series and day, with the next daily mean, if any, as the label."""
    series_window = Window.partitionBy(*SERIES_KEY).orderBy("report_date")
    history_desc = reverse(
        collect_list("day_avg").over(series_window.rowsBetween(1 - history_days, 0))
    )
    recent = col("recent")
    raw_features = [*(get(recent, lag) for lag in range(NUM_LAGS)), col("typical")]
    return (
        daily_means.withColumns(
            {"recent": history_desc, "next_avg": lead("day_avg").over(series_window)}
        )
        .withColumns(
            {"anchor": _median(F.slice(recent, 1, 3)), "typical": _median(recent)}
        )
        .withColumn(
            "distances", transform(recent, lambda value: F.abs(value - col("typical")))
        )
        .withColumn("scatter", _median(col("distances")))
        .withColumns(
            {
                name: _scale_and_clip(value)
                for name, value in zip(_FEATURES, raw_features, strict=True)
            }
        )
    )


def _fit_ridge(examples: DataFrame) -> list[float]:
    """Fit a ridge regression. Spark aggregates the normal equations, whose size depends only on the feature count."""
    train_df = examples.filter(
        col("next_avg").isNotNull()
        & (F.size("recent") >= NUM_LAGS)
        & (col("scatter") > 0)
    )
    products = [
        F.sum(col(row) * col(column))
        for row in _FEATURES
        for column in (*_FEATURES, "target")
    ]
    sums = (
        train_df.withColumn("target", _scale_and_clip(col("next_avg")))
        .agg(*products)
        .first()
    )
    equations = np.array([total or 0.0 for total in sums]).reshape(len(_FEATURES), -1)
    weights = np.linalg.solve(
        equations[:, :-1] + RIDGE_PENALTY * np.eye(len(_FEATURES)), equations[:, -1]
    )
    # Round so that predictions don't depend on floating-point summation order.
    return weights.round(6).tolist()


def forecast_day(
    readings: DataFrame, forecast_date: date | None, history_days: int = HISTORY_DAYS
) -> DataFrame:
    """Predict the mean on `forecast_date` for each series with an earlier daily mean, using only earlier days.

    `last_avg` is the naive baseline, and `actual_avg` is the observed mean, if known. All earlier days are used
    for training, each with a look-back window of `history_days` reported days for its series' median and spread.
    """
    if history_days < NUM_LAGS:
        raise ValueError(f"the look-back must cover at least {NUM_LAGS} days")
    target_date = lit(forecast_date).cast("date")
    daily_means = materialize(compute_daily_means(readings))
    examples = _build_examples(
        daily_means.filter(col("report_date") < target_date), history_days
    )
    ridge_prediction = sum(
        weight * col(name)
        for name, weight in zip(_FEATURES, _fit_ridge(examples), strict=True)
    )
    # Average with the naive forecast to stabilise the day-to-day error, unless the last mean was a spike.
    scaled_prediction = when(
        F.abs("lag_0") < CLIP_LIMIT, (ridge_prediction + col("lag_0")) / 2
    ).otherwise(ridge_prediction)
    actuals = daily_means.filter(col("report_date") == target_date).select(
        *SERIES_KEY, col("day_avg").alias("actual_avg")
    )
    return (
        examples.filter(col("next_avg").isNull())
        .join(actuals, list(SERIES_KEY), "left")
        .select(
            *SERIES_KEY,
            target_date.alias("report_date"),
            col("day_avg").alias("last_avg"),
            "actual_avg",
            (col("anchor") + col("scatter") * scaled_prediction).alias("predicted_avg"),
        )
    )
