"""Aggregate expressions over `metric_value`.

Sums use decimal arithmetic, so they are exact and independent of partitioning.
"""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, nullif, try_divide, when


def safe_divide(total: Column, count: Column) -> Column:
    """Return `total / count` as a double, or null if `count` is 0."""
    return try_divide(total.cast("double"), count)


def mean(value: Column | str) -> Column:
    """Return the mean of the non-null values as a double."""
    return safe_divide(F.sum(value), F.count(value))


def rounded_mean(value: Column | str, scale: int) -> Column:
    """Return the exact mean rounded to `scale` decimal places, with ties rounded away from zero.

    Decimal division also rounds, which could turn x.xx4999... into a tie. Truncating the sum to a scaled
    multiple of the count first makes the division exact and avoids double rounding.
    """
    total = F.sum(value)
    count = nullif(F.count(value), lit(0))
    step = count * lit(Decimal(1).scaleb(-scale - 1))
    return F.round((total - total % step) / count, scale)


def value_stats() -> list[Column]:
    """Return the mean, max and min of the non-null values, and the reading count including null values."""
    return [
        mean("metric_value").alias("avg_value"),
        F.max("metric_value").alias("max_value"),
        F.min("metric_value").alias("min_value"),
        F.count("*").alias("reading_count"),
    ]


def sum_if(condition: Column, value: Column | str) -> Column:
    """Sum `value` over the rows matching `condition`, returning 0 if none match."""
    value = col(value) if isinstance(value, str) else value
    return coalesce(F.sum(when(condition, value)), lit(0))
