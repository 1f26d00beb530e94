"""Check the physical plan properties that the queries rely on to scale."""

import re

import pytest

from spokeslice.catalogue import discover_queries
from spokeslice.sources.tables import table_path
from tests.support import final_plan


@pytest.fixture
def plan_of(spark, data_dirs):
    """Return a function that gets a query's final physical plan with automatic broadcast joins disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.maxMetadataStringLength", 10_000)
    return lambda name: final_plan(
        discover_queries()[name](session, data_dirs["ordinary"])
    )


def find_shuffles(plan):
    return re.findall(r"\nExchange (\w+)", plan)


@pytest.mark.parametrize(
    "name", ["prepared_hours", "clean_sales", "reporting_year_lines"]
)
def test_narrow_transformations_do_not_shuffle(plan_of, name):
    assert not find_shuffles(plan_of(name))


def test_reporting_period_filter_is_pushed_down(plan_of):
    pushdown_pattern = (
        r"PushedFilters: \[.*GreaterThanOrEqual\(order_ts.*LessThan\(order_ts"
    )
    assert re.search(pushdown_pattern, plan_of("reporting_year_lines"))


def test_kpi_summary_scan_is_pruned_to_three_columns(plan_of):
    assert (
        "struct<order_id:bigint,quantity:bigint,total_price:decimal(18,2)>"
        in plan_of("pizza_kpi_summary")
    )


@pytest.mark.parametrize("name", ["bike_table_profile", "approx_sales_column_profile"])
def test_profiles_shuffle_one_row_per_task(plan_of, name):
    assert find_shuffles(plan_of(name)) == ["SinglePartition"]


def test_review_texts_are_scored_before_the_only_shuffle(spark, data_dirs):
    plan = final_plan(
        discover_queries()["review_sentiment_scores"](spark, data_dirs["ordinary"])
    )
    assert (
        find_shuffles(plan) == ["hashpartitioning"]
        and "body" not in plan.split("\nExchange")[0]
    )


@pytest.mark.parametrize(
    "name, table",
    [
        ("sales_report", "pizza_lines"),
        ("pizza_sales_mix", "pizza_lines"),
        ("pizza_best_worst_sellers", "pizza_lines"),
        ("pizza_trailing_year_kpis", "pizza_lines"),
        ("pizza_order_value_spread", "pizza_lines"),
        ("pizza_store_peak_load", "pizza_lines"),
        ("pizza_items_bought_together", "pizza_lines"),
        ("pizza_list_price_reconciliation", "pizza_lines"),
        ("pizza_coverage_gaps", "pizza_lines"),
        ("churn_factors", "pizza_lines"),
        ("bike_peak_hours", "bike_hours"),
        ("bike_weather_fill", "bike_hours"),
        ("bike_unusual_hours", "bike_hours"),
        ("bikes_in_use_peak", "bike_trips"),
        ("bike_trips_with_weather", "bike_trips"),
        ("review_feedback_terms", "diner_reviews"),
    ],
)
def test_fact_table_is_scanned_once_without_cross_joins_broadcasts_or_python_udfs(
    plan_of, data_dirs, name, table
):
    plan = plan_of(name)
    assert plan.count(table_path(data_dirs["ordinary"], table)) == 1
    assert not re.search("Cartesian|NestedLoop|BroadcastExchange|Python", plan)
