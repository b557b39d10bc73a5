from gaugeworks.operators.merge import compare_states
from gaugeworks.sources import csv_records
from tests.builders import line
from tests.compare import assert_rows, get_physical_plan
from tests.scaling.volume import raw_rows


def test_header_detection_avoids_sort_aggregate(site, stored_by):
    materializations = stored_by(csv_records)
    site.deliver(1, line("A"), line("B"))
    site.deliver(1, "temp,C", name="b.csv", header="metric_name,device_id")
    records_df = site.landing.records().bind(["device_id"])
    assert_rows(
        records_df.select("row_id", "text.device_id"), [(1, "A"), (2, "B"), (3, "C")]
    )
    assert materializations and not any(
        "SortAggregate" in entry.plan for entry in materializations
    )


def test_compare_states_shuffles_distinct_rows_once_before_aggregating(spark):
    left_df, right_df = (
        raw_rows(spark, size).selectExpr("device_id", "row_id / 2 AS mean")
        for size in (3000, 3002)
    )
    comparison_df = compare_states(left_df, right_df)
    plan = get_physical_plan(comparison_df)
    assert plan.count("hashpartitioning") == 1 and plan.index(
        "hashpartitioning"
    ) < plan.index("partial_count")
    assert_rows(comparison_df, [(3000, 3002, 2)])


def test_compare_states_counts_every_duplicate_in_skewed_data(spark):
    left_df, right_df = (
        raw_rows(spark, 3000, device=f"least(id, {max_id})").select("device_id")
        for max_id in (999, 1000)
    )
    assert_rows(compare_states(left_df, right_df), [(3000, 3000, 4000)])
    assert_rows(
        compare_states(left_df, right_df, ignore=["device_id"]), [(3000, 3000, 0)]
    )
