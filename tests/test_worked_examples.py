"""Tests for core data preparation and the sales report, using synthetic tables small enough to check by hand."""

from decimal import Decimal

import pytest

from spokeslice.operators import profiling
from spokeslice.operators.columns import rename_columns
from spokeslice.plans.bikes.preparation import prepare_bike_hours
from spokeslice.plans.sales import items, kpis, timing
from spokeslice.sources.tables import RAW_HOUR_SCHEMA
from tests.support import assert_rows, parse_timestamp, make_df, collect_rows

# Raw (humidity, weather code, season) values paired with the expected prepared values.
HOURLY_READING_CASES = [
    ((93.0, 1.0, 3.0), (0.93, "Clear", "winter")),
    ((57.0, 2.0, 0.0), (0.57, "Scattered clouds", "spring")),
    ((None, 3.0, 0.0), (None, "Broken clouds", "spring")),
    ((40.5, 4.0, 1.0), (0.405, "Cloudy", "summer")),
    ((88.0, 7.0, 1.0), (0.88, "Rain", "summer")),
    ((90.0, 7.0, 2.0), (0.9, "Rain", "autumn")),
    ((94.0, 10.0, 2.0), (0.94, "Rain with thunderstorm", "autumn")),
    ((104.0, 26.0, 3.0), (1.04, "Snowfall", "winter")),
    ((0.0, 99.0, 4.0), (0.0, None, None)),
    ((85.0, None, float("nan")), (0.85, None, None)),
]


@pytest.fixture
def raw_hours(spark):
    return make_df(
        spark,
        RAW_HOUR_SCHEMA,
        [
            dict(zip(["hum", "weather_code", "season"], raw))
            for raw, _ in HOURLY_READING_CASES
        ],
    )


@pytest.fixture
def lines(spark):
    order_lines = [
        (1, "2023-01-06 18:30:00", "alpha", "classic", "L", 3, "40.00"),
        (1, "2023-01-06 18:30:00", "alpha", "classic", "S", 1, "12.00"),
        (1, "2023-01-06 18:30:00", "beta", "veggie", "M", 1, "16.50"),
        (2, "2023-01-07 17:00:00", "beta", "veggie", "L", 1, "20.50"),
        (3, "2023-07-07 16:59:59", "gamma", "classic", "L", 1, "60.00"),
        (4, "2023-07-09 11:00:00", "delta", "veggie", "S", 1, "11.00"),
        (4, "2023-07-09 11:00:00", "delta", "veggie", "S", 1, "11.00"),
    ]
    records = [
        (line_id, order_id, 1, None, parse_timestamp(ts), *item_fields, Decimal(price))
        for line_id, (order_id, ts, *item_fields, price) in enumerate(order_lines)
    ]
    return make_df(spark, "pizza_lines", records)


def test_preparation_renames_rescales_and_decodes(raw_hours):
    prepared_df = prepare_bike_hours(raw_hours)
    assert prepared_df.columns[:6] == [
        "time",
        "count",
        "temp_real_C",
        "temp_feels_like_C",
        "humidity_percent",
        "wind_speed_kph",
    ]
    assert collect_rows(
        prepared_df.select("humidity_percent", "weather", "season")
    ) == [expected for _, expected in HOURLY_READING_CASES]


def test_column_renames_are_simultaneous_and_case_sensitive(spark):
    df = make_df(spark, "a int, b int, c int", [])
    assert rename_columns(df, {"a": "b", "b": "a", "C": "d", "z": "y"}).columns == [
        "b",
        "a",
        "c",
    ]


def test_profiling_treats_null_and_nan_as_missing(raw_hours):
    assert collect_rows(profiling.table_shape(raw_hours)) == [(10, 10)]
    non_missing_counts = dict(
        collect_rows(
            profiling.profile_columns(raw_hours).select("column_name", "non_missing")
        )
    )
    assert (
        non_missing_counts["hum"],
        non_missing_counts["season"],
        non_missing_counts["cnt"],
    ) == (9, 9, 0)
    assert collect_rows(profiling.value_counts(raw_hours, "weather_code"))[:2] == [
        (7.0, 2),
        (1.0, 1),
    ]
    assert (None, 1) in collect_rows(
        profiling.value_counts(raw_hours, "season", dropna=False)
    )


def test_head_tail_does_not_duplicate_rows_of_short_table(lines):
    preview_df = profiling.head_tail(lines, ["line_id"]).select(
        "row_index", "side", "line_id"
    )
    assert_rows(preview_df, [(n, "head" if n < 5 else "tail", n) for n in range(7)])


def test_kpi_summary_on_populated_and_empty_input(lines):
    assert collect_rows(kpis.kpi_summary(lines)) == [
        (Decimal("171.00"), 9, 4, 42.75, 2.25)
    ]
    assert collect_rows(kpis.kpi_summary(lines.limit(0))) == [
        (None, None, 0, None, None)
    ]


@pytest.mark.parametrize(
    "measure, best, worst",
    [
        ("revenue", ("gamma", 60), ("delta", 22)),
        ("units", ("alpha", 4), ("gamma", 1)),
        ("orders", ("beta", 2), ("alpha", 1)),
    ],
)
def test_rank_items_returns_best_and_worst_seller_per_measure(
    lines, measure, best, worst
):
    assert collect_rows(items.rank_items(lines, measure)) == [(1, *best)]
    assert collect_rows(items.rank_items(lines, measure, ascending=True)) == [
        (1, *worst)
    ]


def test_rank_items_with_ties_assigns_equal_rank(lines):
    tied_df = items.rank_items(lines, "orders", ascending=True, with_ties=True)
    assert_rows(tied_df, [(1, "alpha", 1), (1, "delta", 1), (1, "gamma", 1)])


def test_counts_orders_by_weekday_month_and_daypart(lines):
    assert_rows(
        timing.count_orders_by_weekday(lines),
        [(5, "Friday", 2), (6, "Saturday", 1), (7, "Sunday", 1)],
    )
    assert_rows(
        timing.count_orders_by_month(lines), [(1, "January", 2), (7, "July", 2)]
    )
    active_dayparts_df = (
        timing.count_orders_by_daypart(lines)
        .filter("orders > 0")
        .select("weekday", "daypart")
    )
    assert_rows(
        active_dayparts_df,
        [(5, "afternoon"), (5, "evening"), (6, "evening"), (7, "morning")],
    )


def test_revenue_shares_sum_to_one_but_order_shares_need_not(lines):
    sales_mix_df = kpis.compute_sales_mix(lines, ["category"]).select(
        "member", "revenue_share", "order_share"
    )
    assert_rows(sales_mix_df, [("classic", 112 / 171, 0.5), ("veggie", 59 / 171, 0.75)])
