"""Every built-in query with reference SQL must return exactly the same results as that SQL."""

import inspect
from importlib import import_module

import pytest

from tests.compare import assert_matches_sql, get_physical_plan, sql_rows

PACKAGES = (
    "operators",
    "sources",
    "plans",
    "audits",
    "fleet",
    "reports",
    "monitoring",
    "timeseries",
)
ORDERED_QUERIES = {"gold_report", "rows_per_date", "latest_runs"}

QUERIES = {
    name: (query, getattr(module, f"{name.upper()}_SQL"))
    for module in (
        import_module(f"gaugeworks.{package}.queries") for package in PACKAGES
    )
    for name, query in inspect.getmembers(module, inspect.isfunction)
    if hasattr(module, f"{name.upper()}_SQL")
}


def check_query(spark, name, data_dir):
    query, reference_sql = QUERIES[name]
    result_df = query(spark, data_dir)
    assert_matches_sql(
        result_df, reference_sql, data_dir, ordered=name in ORDERED_QUERIES
    )
    return result_df


@pytest.mark.parametrize("name", QUERIES)
def test_matches_sql_on_sample_data_without_expensive_operators(
    spark, small_data, name
):
    plan = get_physical_plan(check_query(spark, name, small_data))
    assert not any(
        operator in plan
        for operator in ("Cartesian", "NestedLoopJoin", "EvalPython", "InPandas")
    )


@pytest.mark.parametrize("name", QUERIES)
def test_matches_sql_on_edge_cases(spark, odd, name):
    check_query(spark, name, odd)


@pytest.mark.parametrize("name", QUERIES)
def test_matches_sql_on_empty_tables(spark, empty, name):
    check_query(spark, name, empty)


@pytest.mark.parametrize("name", QUERIES)
def test_returns_rows_for_at_least_one_dataset(
    spark, small_data, odd, medium_data, name
):
    _, reference_sql = QUERIES[name]
    if not (sql_rows(reference_sql, small_data) or sql_rows(reference_sql, odd)):
        assert not check_query(spark, name, medium_data).isEmpty()
