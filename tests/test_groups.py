"""Skewed groups use a separate execution strategy, which must return the same rows as the unskewed strategy."""

import random
import statistics
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest, lit

from gaugeworks.dataset import Dataset
from gaugeworks.monitoring import queries as monitoring
from gaugeworks.monitoring.steps import recovery_times
from gaugeworks.operators import groups
from gaugeworks.operators.frames import create_local_dataframe
from gaugeworks.timeseries import faults, queries
from tests.compare import assert_matches_sql, assert_rows

GROUP_STRATEGIES = [
    groups.UnskewedGroups(["key"]),
    groups.SkewedGroups(["key"], max_rows=7, few=True),
]


@pytest.mark.parametrize("route", GROUP_STRATEGIES, ids=["ordinary", "hot"])
def test_medians_are_exact(spark, route):
    rng = random.Random(1)
    large_value = Decimal(10**16)
    series = {
        size: [Decimal(rng.randrange(-5, 5)) / 4 for _ in range(size)]
        for size in range(1, 30)
    }
    series[0] = [large_value + Decimal(step).scaleb(-10) for step in range(6)]
    df = create_local_dataframe(
        spark,
        [(key, value) for key in series for value in series[key]],
        "key int, x decimal(28,10)",
    )
    medians_df = (
        route.with_median(df, "x", "median", min_rows=2)
        .select("key", "median")
        .distinct()
    )
    assert_rows(
        medians_df,
        [
            (key, statistics.median(values))
            for key, values in series.items()
            if len(values) >= 2
        ],
    )


@pytest.mark.parametrize("size", [20_000, 20_001])
def test_skewed_median_is_exact_with_small_sample(spark, size):
    df = spark.range(0, size, 1, 16).select(
        lit(0).alias("key"), (col("id") * col("id") % 30_011).alias("x")
    )
    median = (
        groups.SkewedGroups(["key"], max_rows=5000, few=True)
        .with_median(df, "x", "median")
        .first()
        .median
    )
    assert median == statistics.median(i * i % 30_011 for i in range(size))


@pytest.mark.parametrize("route", GROUP_STRATEGIES, ids=["ordinary", "hot"])
def test_with_previous_forward_fills_across_long_null_runs(spark, route):
    rows, expected = [], []
    for key in range(3):
        last_non_null = None
        for position in range(60):
            value = position if position % 25 == key else None
            rows.append((key, position**3, value))
            expected.append((*rows[-1], last_non_null))
            last_non_null = last_non_null if value is None else value
    df = create_local_dataframe(spark, rows, "key int, position bigint, x int")
    assert_rows(route.with_previous(df, col("position"), "x", "previous"), expected)


def test_detects_skewed_groups_by_row_fraction(spark):
    uniform_df = spark.range(240_000).withColumn("key", col("id") % 12)
    assert groups.find_skewed_groups(uniform_df, ["key"], groups.MAX_GROUP_ROWS) is None
    skewed_df = uniform_df.withColumn("key", greatest("key", lit(3)))
    assert_rows(
        groups.find_skewed_groups(skewed_df, ["key"], groups.MAX_GROUP_ROWS)[1], [(3,)]
    )


def test_bursty_data_is_split_into_balanced_slices(spark):
    bursty_df = spark.range(20_000).select(
        expr("if(id < 19900, id, id * 1000000)").alias("_order")
    )
    slice_counts_df = (
        groups.SkewedGroups([], max_rows=1000, few=True)
        .sliced(bursty_df, "_order")
        .groupBy("_slice")
        .count()
    )
    assert slice_counts_df.agg(F.max("count")).first()[0] <= 1500


@pytest.mark.parametrize(
    ("job", "source", "statement", "max_rows"),
    [
        (faults.outages, "silver_readings", queries.REPORTING_GAPS_SQL, 60),
        (faults.stuck_runs, "silver_readings", queries.STUCK_SENSORS_SQL, 4),
        (faults.outliers, "silver_readings", queries.READING_OUTLIERS_SQL, 20),
        (faults.drift, "silver_readings", queries.SENSOR_DRIFT_SQL, 3),
        (recovery_times, "run_log", monitoring.FAILURE_RECOVERY_TIMES_SQL, 4),
    ],
    ids=["outages", "stuck runs", "outliers", "drift", "recovery times"],
)
def test_jobs_match_sql_with_skewed_groups(
    spark, odd, job, source, statement, max_rows
):
    assert_matches_sql(
        job(Dataset(spark, odd).table(source), max_group_rows=max_rows), statement, odd
    )


def test_outages_match_sql_when_skewed_groups_exceed_broadcast_limit(
    spark, odd, monkeypatch, setting
):
    monkeypatch.setattr(groups, "MAX_BROADCAST_GROUPS", 2)
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    assert_matches_sql(
        faults.outages(Dataset(spark, odd).silver, max_group_rows=30),
        queries.REPORTING_GAPS_SQL,
        odd,
    )
