"""Compare sketch-based approximate queries with exact results."""

import random
from bisect import bisect_left, bisect_right
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, lit

from spokeslice.operators.profiling import approx_profile
from spokeslice.plans.bikes import estimates as trip_estimates
from spokeslice.plans.bikes import queries as bikes
from spokeslice.plans.sales import estimates as sales_estimates
from spokeslice.plans.sales import queries as sales
from tests.support import connect_duckdb, make_df, get_test_data_dir, collect_rows

TRIPS_WITH_SCHEME_SQL = "(SELECT DISTINCT t.*, scheme_id FROM bike_trips t JOIN bike_stations ON station_id = origin_id)"


@pytest.fixture(params=["larger", "awkward"])
def data_dir(request, data_dirs):
    return data_dirs.get(request.param) or get_test_data_dir("sf0.01")


def index_by_key(records, width):
    return {tuple(record[:width]): tuple(record[width:]) for record in records}


def query_exact_values(data_dir, sql, width):
    return index_by_key(connect_duckdb(data_dir).sql(sql).fetchall(), width)


def assert_close(estimated, exact):
    assert estimated.keys() == exact.keys()
    for key, counts in exact.items():
        assert estimated[key] == pytest.approx(counts, rel=0.05, abs=2), key


def test_approx_orders_and_customers_are_within_tolerance_for_all_grouping_sets(
    spark, data_dir
):
    exact = query_exact_values(
        data_dir,
        "SELECT store_id, date_trunc('month', order_ts)::DATE AS m, count(*), count(DISTINCT order_id), "
        "count(DISTINCT customer_id) FROM pizza_lines WHERE order_ts IS NOT NULL GROUP BY CUBE (store_id, m)",
        width=3,
    )
    assert_close(
        index_by_key(
            collect_rows(sales.approx_orders_and_customers(spark, data_dir)), 3
        ),
        exact,
    )


def test_approx_active_customers_are_within_tolerance_for_each_day(spark, data_dir):
    exact = query_exact_values(
        data_dir,
        "WITH visits AS (SELECT DISTINCT customer_id AS c, order_ts::DATE AS d FROM pizza_lines WHERE c IS NOT NULL) "
        "SELECT e.d, count(DISTINCT c) FILTER (v.d > e.d - 30), count(DISTINCT c) "
        "FROM (SELECT DISTINCT d FROM visits) e JOIN visits v ON v.d BETWEEN e.d - 89 AND e.d GROUP BY ALL",
        width=1,
    )
    assert_close(
        index_by_key(collect_rows(sales.approx_active_customers(spark, data_dir)), 1),
        exact,
    )


def test_approx_profile_is_within_tolerance_for_each_column(spark, data_dir):
    profile = collect_rows(sales.approx_sales_column_profile(spark, data_dir))
    exact = {}
    for column in connect_duckdb(data_dir).view("pizza_lines").columns:
        counts_sql = (
            f"count({column}), count(*) - count({column}), count(DISTINCT {column})"
        )
        exact |= query_exact_values(
            data_dir, f"SELECT '{column}', {counts_sql} FROM pizza_lines", width=3
        )
    assert_close(index_by_key(profile, 3), exact)


def test_sketch_size_and_error_are_bounded_on_one_million_lines(spark):
    lines = spark.range(1_000_000).select(
        col("id").alias("order_id"),
        (col("id") % 200_003).alias("customer_id"),
        (col("id") % 2).alias("store_id"),
        lit("2024-05-05").cast("timestamp_ntz").alias("order_ts"),
    )
    sketches = sales_estimates.build_monthly_sketches(lines)
    assert sketches.agg(F.max(length("order_sketch"))).first()[0] < 17_000
    grand_total = sales_estimates.merge_sketches(sketches).filter(
        "store_id IS NULL AND month_start IS NULL"
    )
    assert collect_rows(grand_total)[0][3:] == pytest.approx(
        (1_000_000, 200_003), rel=0.03
    )
    assert [row[-1] for row in collect_rows(approx_profile(lines))] == pytest.approx(
        [1_000_000, 200_003, 2, 1], rel=0.03
    )


def test_duration_quantiles_are_observed_values_within_half_a_percentile(
    spark, data_dir
):
    durations = query_exact_values(
        data_dir,
        "SELECT scheme_id, if(rider_id IS NULL, 'casual', 'member'), "
        "list_sort(list((epoch_us(ended_at) - epoch_us(started_at)) // 1000000)) "
        f"FROM {TRIPS_WITH_SCHEME_SQL} WHERE ended_at > started_at GROUP BY ALL",
        width=2,
    )
    result = collect_rows(bikes.approx_trip_duration_quantiles(spark, data_dir))
    assert len(result) == 3 * len(durations)
    for scheme, rider_type, percentile, trip_count, seconds in result:
        (sorted_durations,) = durations[scheme, rider_type]
        assert trip_count == len(sorted_durations) and seconds in sorted_durations
        assert (
            100 * bisect_left(sorted_durations, seconds)
            <= (percentile + 0.5) * trip_count
        )
        assert (
            100 * bisect_right(sorted_durations, seconds)
            >= (percentile - 0.5) * trip_count
        )


def assert_frequent_routes(result, exact):
    totals = Counter()
    estimated = index_by_key(collect_rows(result), 3)
    for (*_, scheme), (trip_count,) in exact.items():
        totals[scheme] += trip_count
    assert {
        route
        for route, (trip_count,) in exact.items()
        if 100 * trip_count >= totals[route[-1]]
    } <= estimated.keys()
    for route, (estimate, scheme_trips) in estimated.items():
        assert scheme_trips == totals[route[-1]]
        assert (
            exact[route][0] >= 0.005 * scheme_trips >= abs(estimate - exact[route][0])
        )


def test_frequent_routes(spark, data_dir):
    counts_sql = f"SELECT origin_id, destination_id AS d, scheme_id, count(*) FROM {TRIPS_WITH_SCHEME_SQL} WHERE d IS NOT NULL"
    assert_frequent_routes(
        bikes.approx_frequent_routes(spark, data_dir),
        query_exact_values(data_dir, f"{counts_sql} GROUP BY ALL", 3),
    )


def test_frequent_routes_when_cardinality_exceeds_sketch_capacity(spark):
    destinations = [*range(40_000), *[-1] * 20_000, *[-2] * 610, *[-3] * 300]
    random.Random(5).shuffle(destinations)
    records = [
        {"trip_id": n, "origin_id": 1, "destination_id": dest}
        for n, dest in enumerate(destinations)
    ]
    stations = make_df(spark, "bike_stations", [(1, 9, "Quay")])
    result = trip_estimates.frequent_routes(
        make_df(spark, "bike_trips", records), stations
    )
    assert_frequent_routes(
        result,
        {
            (1, dest, 9): (trip_count,)
            for dest, trip_count in Counter(destinations).items()
        },
    )
