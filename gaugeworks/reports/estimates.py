"""Approximate aggregations using mergeable sketches. Only the sketches are shuffled, never the rows or their keys."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    count,
    date_add,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    posexplode,
    sequence,
    struct,
    when,
    xxhash64,
)

from gaugeworks.functions.text import is_blank, trimmed
from gaugeworks.operators.devices import with_device_attributes
from gaugeworks.operators.quality import drop_blank_rows
from gaugeworks.schema import READING_KEY, VALUE_TYPE

# 2^14 registers give a standard error below 1% in at most 16 KB.
_HLL_PRECISION = 14

ALARM_QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95, "p99": 0.99}

# At scale 10, values below this magnitude have at most 15 digits and round-trip through a double losslessly.
_EXACT_AS_DOUBLE = 100_000


def active_devices(raw: DataFrame) -> DataFrame:
    """Count non-blank rows and estimate distinct readings and daily and 7-day active devices per logical date."""
    daily_sketches = (
        drop_blank_rows(raw)
        .groupBy("logical_date")
        .agg(
            count("*").alias("row_count"),
            hll_sketch_estimate(
                hll_sketch_agg(xxhash64(*READING_KEY), _HLL_PRECISION)
            ).alias("readings"),
            hll_sketch_agg(trimmed("device_id"), _HLL_PRECISION).alias("devices"),
        )
    )

    def get_current_day_value(column):
        return F.max(when(col("age") == 0, column))

    return (
        daily_sketches.withColumn("age", explode(sequence(lit(0), lit(6))))
        .groupBy(date_add("logical_date", "age").alias("logical_date"))
        .agg(
            get_current_day_value(col("row_count")).alias("row_count"),
            get_current_day_value(col("readings")).alias("distinct_readings"),
            get_current_day_value(hll_sketch_estimate("devices")).alias("day_devices"),
            hll_sketch_estimate(hll_union_agg("devices")).alias("week_devices"),
        )
        .filter(col("row_count").isNotNull())
    )


def value_percentiles(
    readings: DataFrame,
    master: DataFrame,
    quantiles: Mapping[str, float] = ALARM_QUANTILES,
    accuracy: int = 1000,
) -> DataFrame:
    """Estimate quantiles per metric and device type.

    Each result is an observed value with a rank error of at most n / `accuracy`. The sketch stores doubles,
    so estimates that exceed double precision are joined back to the stored decimals. Parquet statistics
    limit that second scan to the large values.
    """
    group_cols = ["metric_name", "device_type"]
    value = col("metric_value")
    enriched_readings = with_device_attributes(
        readings.filter(value.isNotNull()), master, ["device_type"]
    )
    approx_percentiles = percentile_approx(
        value.cast("double"), list(quantiles.values()), accuracy
    )
    estimates = (
        enriched_readings.groupBy(*group_cols)
        .agg(count("*").alias("value_count"), approx_percentiles.alias("estimates"))
        .select(
            *group_cols,
            "value_count",
            posexplode("estimates").alias("position", "estimate"),
        )
        .withColumn("lookup", struct(*group_cols, "estimate"))
    )
    large_values = (
        enriched_readings.filter(
            (value >= _EXACT_AS_DOUBLE) | (value <= -_EXACT_AS_DOUBLE)
        )
        .groupBy(
            struct(*group_cols, value.cast("double").alias("estimate")).alias("lookup")
        )
        .agg(F.min(value).alias("stored"))
    )
    observed_value = coalesce("stored", col("estimate").try_cast(VALUE_TYPE))
    return (
        estimates.join(large_values, "lookup", "left")
        .groupBy(*group_cols, "value_count")
        .agg(
            *(
                F.max(when(col("position") == index, observed_value)).alias(name)
                for index, name in enumerate(quantiles)
            )
        )
    )


def chatty_devices(raw: DataFrame, share: float = 0.01) -> DataFrame:
    """Find each date's heavy-hitter devices: all with at least `share` of its rows, and none below `share` / 2.

    A frequent-items sketch with m counters has an error of at most 3.5 / m of the rows. This sketch is sized
    for an error of `share` / 8, and the reporting threshold is 0.75 * `share`.
    """
    top_k = call_function(
        "approx_top_k", trimmed("device_id"), lit(int(2 / share)), lit(int(28 / share))
    )
    return (
        raw.filter(~is_blank("device_id"))
        .groupBy("logical_date")
        .agg(count("*").alias("date_rows"), top_k.alias("top"))
        .select(
            "logical_date",
            "date_rows",
            inline("top").alias("device_id", "estimated_rows"),
        )
        .filter(col("estimated_rows") >= 0.75 * share * col("date_rows"))
        .select("logical_date", "device_id", "date_rows", "estimated_rows")
    )
