"""Check estimates and samples against exact results within error bounds, as they have no single correct output."""

import bisect
import math
from collections import Counter

import pytest
from pyspark.sql.functions import expr, lit

from gaugeworks import sql
from gaugeworks.audits import deliveries
from gaugeworks.audits.queries import audit_sample
from gaugeworks.dataset import Dataset
from gaugeworks.reports import estimates, queries
from tests.builders import day, reading, table
from tests.compare import assert_rows, get_physical_plan, collect_rows, sql_rows


@pytest.fixture(params=["medium_data", "odd", "empty"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_distinct_counts_are_within_five_percent(spark, folder):
    exact_sql = f"""
        WITH good AS (SELECT *, {sql.TRIMMED_ID} AS id FROM bronze_readings WHERE NOT {sql.BLANK_KEY})
        SELECT logical_date, count(*), count(DISTINCT ({sql.KEY})), count(DISTINCT id),
               (SELECT count(DISTINCT id) FROM good w
                WHERE w.logical_date BETWEEN d.logical_date - 6 AND d.logical_date)
        FROM good d GROUP BY logical_date ORDER BY logical_date"""
    approx_rows = sorted(collect_rows(queries.approx_active_devices(spark, folder)))
    for approx_row, exact_row in zip(
        approx_rows, sql_rows(exact_sql, folder), strict=True
    ):
        assert approx_row[:2] == exact_row[:2]
        assert approx_row[2:] == pytest.approx(exact_row[2:], rel=0.05, abs=2)


def check_percentiles(percentiles, sorted_values):
    for quantile, estimate in zip(
        estimates.ALARM_QUANTILES.values(), percentiles, strict=True
    ):
        min_rank = bisect.bisect_left(sorted_values, estimate) + 1
        max_rank = bisect.bisect_right(sorted_values, estimate)
        tolerance = 0.005 * len(sorted_values) + 1
        assert (
            min_rank <= max_rank
            and min_rank - tolerance
            <= quantile * len(sorted_values)
            <= max_rank + tolerance
        )


def test_percentiles_are_input_values_within_rank_tolerance(spark, folder):
    exact_sql = """
        SELECT metric_name, device_type, list(metric_value ORDER BY metric_value)
        FROM silver_readings LEFT JOIN device_master USING (device_id) WHERE metric_value IS NOT NULL GROUP BY ALL"""
    groups = {
        (metric, device_type): values
        for metric, device_type, values in sql_rows(exact_sql, folder)
    }
    for metric, device_type, count, *percentiles in collect_rows(
        queries.approx_value_percentiles(spark, folder)
    ):
        values = groups.pop((metric, device_type))
        assert count == len(values)
        check_percentiles(percentiles, values)
    assert not groups


def test_percentiles_preserve_decimal_precision(spark):
    max_decimal = "999999999999999999.9999999999"
    literals = [
        f"-{max_decimal}",
        "99999.9999999999",
        "1234567890.0123456789",
        max_decimal,
    ]
    silver_df = table(
        spark,
        "silver_readings",
        [reading(at=i, value=literal) for i, literal in enumerate(literals)],
    )
    (row,) = collect_rows(
        estimates.value_percentiles(silver_df, table(spark, "device_master", []))
    )
    check_percentiles(
        row[3:],
        sorted(value for (value,) in collect_rows(silver_df.select("metric_value"))),
    )


def check_heavy_hitters(result_df, exact_counts):
    totals_by_date = Counter()
    for (date, _), count in exact_counts.items():
        totals_by_date[date] += count
    reported = {
        (date, device): stats for date, device, *stats in collect_rows(result_df)
    }
    assert {
        key
        for key, count in exact_counts.items()
        if count >= 0.01 * totals_by_date[key[0]]
    } <= set(reported)
    for key, (date_total, estimate) in reported.items():
        assert date_total == totals_by_date[key[0]]
        assert (
            exact_counts[key] >= 0.005 * date_total >= abs(estimate - exact_counts[key])
        )


def test_heavy_hitters_are_within_error_bounds(spark, folder):
    exact_sql = f"SELECT logical_date, {sql.TRIMMED_ID} AS id, count(*) FROM bronze_readings WHERE id <> '' GROUP BY ALL"
    exact_counts = {
        (date, device): count for date, device, count in sql_rows(exact_sql, folder)
    }
    check_heavy_hitters(queries.approx_chatty_devices(spark, folder), exact_counts)


def test_finds_heavy_hitters_when_cardinality_far_exceeds_sketch_capacity(spark):
    device_expr = "if(id % 100 = 0, 'just', if(id % 250 = 1, 'not', if(id % 3 = 0, 'hot', string(id))))"
    raw_df = spark.range(0, 100_000, 1, 7).select(
        lit(day(1)).alias("logical_date"), expr(device_expr).alias("device_id")
    )
    check_heavy_hitters(estimates.chatty_devices(raw_df), Counter(collect_rows(raw_df)))


def test_sample_draws_up_to_twenty_rows_uniformly_per_file(spark, folder):
    rank_sql = f"""
        SELECT row_number() OVER (file ORDER BY row_id), row_id, logical_date, source_file, {sql.KEY}, metric_value,
               count(*) OVER file
        FROM bronze_readings WINDOW file AS (PARTITION BY logical_date, source_file)"""
    ranks = {tuple(row): rank for rank, *row in sql_rows(rank_sql, folder)}
    sampled_rows = collect_rows(audit_sample(spark, folder))
    assert len(set(sampled_rows)) == len(sampled_rows) and set(sampled_rows) <= set(
        ranks
    )
    assert Counter(row[1:3] for row in sampled_rows) == {
        row[1:3]: min(row[-1], 20) for row in ranks
    }
    centered_ranks = [
        (ranks[row] - 0.5) / row[-1] - 0.5 for row in sampled_rows if row[-1] > 20
    ]
    assert abs(sum(centered_ranks)) <= 1.5 * math.sqrt(len(centered_ranks))


def test_sample_is_independent_of_partitioning_and_limited_before_shuffle(spark, odd):
    raw_df = Dataset(spark, odd).bronze
    sample_df = deliveries.sample_per_file(raw_df)
    assert_rows(
        deliveries.sample_per_file(raw_df.repartition(7)), collect_rows(sample_df)
    )
    assert set(collect_rows(deliveries.sample_per_file(raw_df, seed=1))) != set(
        collect_rows(sample_df)
    )
    assert "20, Partial" in get_physical_plan(sample_df)
