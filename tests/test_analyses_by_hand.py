"""Test analyses against hand-computed results on small synthetic inputs with ties, nulls and boundary values."""

from datetime import date, timedelta
from decimal import Decimal

import pytest

from spokeslice.functions.wallclock import Period
from spokeslice.plans.bikes import trips, weather
from spokeslice.plans.customers import campaigns, loyalty, tastes
from spokeslice.plans.reviews import aspects
from spokeslice.plans.sales import (
    baskets,
    bridge,
    completeness,
    findings,
    items,
    pricing,
    promotions,
    sensitivity,
    timing,
)
from tests.support import assert_rows, parse_timestamp, make_df

day = date.fromisoformat


def make_order_lines_df(spark, *records):
    """Build order lines from (timestamp, field overrides) pairs. Each line gets its own order ID by default."""
    defaults = {
        "store_id": 1,
        "item_name": "Oak",
        "item_size": "M",
        "quantity": 1,
        "total_price": Decimal(10),
    }
    lines = [
        {
            **defaults,
            "line_id": index,
            "order_id": index,
            "order_ts": time and parse_timestamp(time),
            **fields,
        }
        for index, (time, fields) in enumerate(records)
    ]
    return make_df(spark, "pizza_lines", lines)


def line(time="2024-01-01", **fields):
    return time, fields


def make_menu_df(spark, *prices):
    entries = [
        (n, item, "Hearth", "M", day(start), Decimal(price))
        for n, (item, start, price) in enumerate(prices)
    ]
    return make_df(spark, "pizza_menu", entries)


def make_date_range(start_date: str, num_days: int) -> list[str]:
    return [str(day(start_date) + timedelta(offset)) for offset in range(num_days)]


@pytest.mark.parametrize("new_stores", [[], [2, 3, 4]])
def test_seasonal_index_is_unaffected_by_stores_opening_in_december(spark, new_stores):
    december_lines = [
        line(time, store_id=store)
        for store in [1, *new_stores * 2]
        for time in make_date_range("2024-12-01", 31)
    ]
    lines_df = make_order_lines_df(
        spark,
        *map(line, make_date_range("2024-01-01", 366)),
        *december_lines,
        line(None),
    )
    expected = [(month, 12 / 13, month + 1) for month in range(1, 12)] + [
        (12, 24 / 13, 1)
    ]
    assert_rows(
        timing.seasonal_index(lines_df).select("month", "seasonal_index", "place"),
        expected,
    )


def test_elasticity_is_minus_one_when_doubling_price_halves_share(spark):
    prices = [
        ("2024-01-01", 10),
        ("2024-02-20", 10),
        ("2024-03-01", 20),
        ("2024-03-04", 10),
    ]
    daily_units = {
        time: 2 if time in make_date_range("2024-03-01", 3) else 4
        for time in make_date_range("2024-01-01", 120)
    }
    other_lines = [
        line(time, item_name=None, quantity=10 - units)
        for time, units in daily_units.items()
    ]
    lines_df = make_order_lines_df(
        spark,
        *[line(time, quantity=units) for time, units in daily_units.items()],
        *other_lines,
    )
    assert_rows(
        pricing.compute_price_change_effect(
            lines_df, make_menu_df(spark, *[("Oak", *price) for price in prices])
        ),
        [
            ("Oak", "M", day("2024-03-01"), 10, 20, 28, 3, 112, 0.4, 6, 0.2, -1.0),
            ("Oak", "M", day("2024-03-04"), 20, 10, 3, 28, 6, 0.2, 112, 0.4, -1.0),
        ],
    )


def test_unrecorded_revenue_treats_gap_after_outlier_date_as_idle_days(spark):
    order_dates = [
        "1970-01-01",
        None,
        *make_date_range("2024-01-03", 7),
        *make_date_range("2024-01-12", 20),
    ]
    monthly_df = completeness.estimate_unrecorded_revenue(
        make_order_lines_df(
            spark, *[line(time, total_price=Decimal(100)) for time in order_dates]
        )
    )
    expected = [
        (1, day("1970-01-01"), 1, 100, 0, 0.0, 30),
        (1, day("2024-01-01"), 27, 2700, 2, 200.0, 2),
    ]
    assert_rows(monthly_df.filter("recorded_days > 0"), expected)
    assert_rows(
        monthly_df.selectExpr("count(*)", "sum(assumed_revenue)", "sum(idle_days)"),
        [(649, 200.0, 19_724)],
    )


def test_promotion_lift(spark):
    periods = [
        ("2024-03-01", "2024-03-02"),
        ("2024-02-20", "2024-02-23"),
        ("2024-02-02", None),
        ("2024-02-03", "2024-02-02"),
    ]
    promos_df = make_df(
        spark,
        "pizza_promos",
        [
            (n, 1, day(start), end and day(end), None)
            for n, (start, end) in enumerate(periods)
        ],
    )
    # The first promotion's baseline starts on 2 February and excludes the four days of the second promotion.
    lines_df = make_order_lines_df(
        spark,
        *map(
            line,
            [
                "2024-02-01 23:59:59",
                "2024-02-02",
                "2024-02-21",
                "2024-02-29",
                "2024-03-03",
                None,
            ],
        ),
        *[line(time, order_id=99) for time in ("2024-03-01", "2024-03-02")],
        line("2024-03-02 23:59:59", total_price=None),
    )
    assert_rows(
        promotions.compute_promo_lift(promos_df, lines_df),
        [(0, 1, 2, 2, 20, 24, 2, 12.0), (1, 1, 4, 1, 10, 28, 2, 3.5)],
    )


def test_survival_curve(spark):
    # The data ends on 31 December, 180 days after 4 July, so customers 3 and 5 have not churned.
    dates_by_customer = {
        1: ["01-01", "01-11"],
        2: ["02-01", "02-11"],
        3: ["07-04"],
        4: ["06-03", "07-03"],
        5: ["12-21", "12-31"],
        6: ["01-01"],
    }
    lines_df = make_order_lines_df(
        spark,
        *[
            line(f"2024-{time}", customer_id=n)
            for n, times in dates_by_customer.items()
            for time in times
        ],
        line("2030-01-01"),
    )
    diners_df = make_df(
        spark,
        "diners",
        [{"customer_id": n, "signup_channel": "app"} for n in range(1, 6)],
    )
    assert_rows(
        loyalty.estimate_survival_curve(lines_df, diners_df),
        [("app", 10, 5, 2, 0.6), ("app", 30, 2, 1, 0.3), (None, 0, 1, 1, 0.0)],
    )


def test_abc_tiers(spark):
    revenues = {"Oak": 80, "Elm": 15, "Fir": "2.5", "Ash": "2.5", "Yew": None, None: 50}
    lines_df = make_order_lines_df(
        spark,
        *[
            line(item_name=item, total_price=price and Decimal(price))
            for item, price in revenues.items()
        ],
    )
    assert_rows(
        items.assign_abc_tiers(
            lines_df,
            make_menu_df(spark, ("Oak", "2024-01-01", 9), ("Box", "2024-01-01", 9)),
        ),
        [
            *[
                ("Oak", True, 80, 1, 0.8, "A"),
                ("Elm", False, 15, 2, 0.95, "B"),
                ("Ash", False, 2.5, 3, 0.975, "C"),
            ],
            *[
                ("Fir", False, 2.5, 4, 1.0, "C"),
                ("Box", True, 0, 5, 1.0, "unsold"),
                ("Yew", False, 0, 6, 1.0, "C"),
            ],
        ],
    )


def test_persistent_underperformers(spark):
    # April has no sales, which ends every streak. Fir is listed one day too late to be ranked in January.
    menu_df = make_menu_df(
        spark,
        *[(item, "2024-01-01", 9) for item in ("Oak", "Ash", "Elm")],
        ("Fir", "2024-01-02", 9),
    )
    lines_df = make_order_lines_df(
        spark,
        *[line(f"2024-0{month}-15") for month in (1, 2, 3, 5, 6)],
        line(item_name="Ash", quantity=None),
    )
    expected = [
        (item, day("2024-01-01"), day("2024-03-01"), 3, 0) for item in ("Ash", "Elm")
    ]
    assert_rows(
        items.find_persistent_underperformers(lines_df, menu_df, bottom=1), expected
    )


def test_retention_targets(spark):
    def make_order_history(customer_id, last_date, item_names=(None, None, None)):
        visits = zip(
            [20, 10, 0], [3, 2, 4], item_names, [Decimal(10), None, Decimal(10)]
        )
        return [
            line(
                str(day(last_date) - timedelta(days_before)),
                customer_id=customer_id,
                store_id=store,
                item_name=item,
                total_price=price,
            )
            for days_before, store, item, price in visits
        ]

    # Customer 3 has been inactive for exactly twice their typical order interval, and customer 4 has not opted in.
    visits = (
        make_order_history(2, "2024-12-11", ("Oak", "Elm", None))
        + make_order_history(1, "2024-12-01")
        + make_order_history(3, "2024-12-12")
    )
    lines_df = make_order_lines_df(
        spark,
        *visits,
        *make_order_history(4, "2024-12-01"),
        line("2025-01-01", customer_id=1),
    )
    diners_df = make_df(
        spark,
        "diners",
        [{"customer_id": n, "opted_in": n < 4 or None} for n in range(1, 5)],
    )
    expected = [(2, 1, 1, 20, 31, 10.0, None), (2, 2, 2, 20, 21, 10.0, "Elm")]
    assert_rows(
        campaigns.select_retention_targets(lines_df, diners_df, day("2025-01-01")),
        expected,
    )


def test_aspect_trend(spark):
    terms = [
        ("good", 2, None),
        ("bad", -2, None),
        ("crust", None, "food"),
        ("sauce", None, "food"),
        ("van", 0, "delivery"),
    ]
    raw_reviews = [(1, "2024-01-31 23:59:59", "GOOD crust, good sauce! Bad van")] * 2
    raw_reviews += [
        (2, "2024-01-01", "Good bad crust. Good\nvan"),
        (3, "2024-02-01", "bad crust"),
        (4, None, "crust"),
        (5, "2024-01-01", None),
    ]
    reviews = [
        {"review_id": n, "posted_at": time and parse_timestamp(time), "body": body}
        for n, time, body in raw_reviews
    ]
    assert_rows(
        aspects.compute_aspect_trend(
            make_df(spark, "diner_reviews", reviews),
            make_df(spark, "review_terms", [(*term, False) for term in terms]),
        ),
        [
            ("food", day("2024-01-01"), 2, 2, 1, 0, 2.0),
            ("delivery", day("2024-01-01"), 2, 2, 0, 1, -1.0),
            ("food", day("2024-02-01"), 1, 1, 0, 1, -2.0),
        ],
    )


def test_rain_effect(spark):
    # Weekday 08:00 readings: two dry, one wet and later revised, one with null weather, and one wet in February.
    readings = [
        ("01-29", 100, 1),
        ("01-30", 60, 2),
        ("01-31", 5, 7),
        ("01-31", 20, 7),
        ("01-26", 900, None),
        ("02-01", 1, 7),
    ]
    hourly_records = [
        {
            "reading_id": n,
            "scheme_id": 1,
            "timestamp": parse_timestamp(f"2024-{time} 08:00"),
            "cnt": rides,
            "weather_code": code,
        }
        for n, (time, rides, code) in enumerate(readings)
    ]
    assert_rows(
        weather.estimate_rain_effect(make_df(spark, "bike_hours", hourly_records)),
        [(1, 1, 20, 80.0, 0.75)],
    )


def test_stock_requirements_and_dock_shortfalls(spark):
    # Station 1 is down two bikes by 09:00. An arrival and a departure cancel out at 10:00, and one arrives the next day.
    rides = [
        (1, 2, "01 08:00", "01 08:30"),
        (1, None, "01 09:00", "01 09:30"),
        (2, 1, "01 09:30", "01 10:00"),
    ]
    rides += [(1, 2, "01 10:00", None), (2, 1, "01 23:59", "02 00:00")]
    records = [
        (
            n,
            None,
            parse_timestamp(f"2024-01-{start}"),
            end and parse_timestamp(f"2024-01-{end}"),
            origin,
            dest,
            None,
        )
        for n, (origin, dest, start, end) in enumerate(rides)
    ]
    trips_df = make_df(spark, "bike_trips", records * 2)
    assert_rows(
        trips.compute_stock_requirements(trips_df, share_of_days=0.5),
        [(1, 2, 0, 2, 0, 1), (2, 1, 1, 1, 1, 1)],
    )
    docks_df = make_df(spark, "bike_docks", [(1, 1), (2, -1), (3, 5)])
    assert_rows(
        trips.compute_dock_shortfalls(trips_df, docks_df),
        [(1, 1, 2, 1, 2, 1), (2, None, 1, None, 2, None)],
    )


def test_phase_out_impact(spark):
    single_item_order = [
        line(order_id=1),
        line(order_id=1),
        line(order_id=1, item_name="Elm", quantity=0),
        line(order_id=1, item_name=None),
    ]
    multi_item_order = [
        line(order_id=2),
        line(order_id=2, item_name="Elm"),
        line(order_id=2, item_name="Ash", total_price=None),
    ]
    expected = [
        ("Oak", 2, 1, 30, 10, 40),
        ("Elm", 1, 0, 10, 10, 20),
        ("Ash", 1, 0, 0, 20, 20),
    ]
    assert_rows(
        baskets.compute_phase_out_impact(
            make_order_lines_df(spark, *single_item_order, *multi_item_order)
        ),
        expected,
    )


def test_union_line_sources(spark):
    menu_df = make_menu_df(spark, ("OAK", "2024-01-01", 9), ("Oak", "2024-01-01", 9))
    lines_df = make_order_lines_df(
        spark,
        line(item_name="oak ", item_size="m"),
        line(item_name=None, category="Own", item_size="xl"),
    )
    export_rows = [
        (n, 1, "7", "2024-05-05 12:00:00", " OAK", None, "M", quantity, "9.5", None)
        for n, quantity in enumerate("10")
    ]
    combined_df = completeness.union_line_sources(
        lines_df, make_df(spark, "pizza_export", export_rows), menu_df
    )
    assert_rows(
        combined_df.select(
            "source",
            "line_id",
            "item_name",
            "category",
            "item_size",
            "total_price",
            "on_menu",
        ),
        [
            ("database", 0, "Oak", "Hearth", "M", 10, True),
            ("database", 1, None, "Own", "xl", 10, False),
            ("till", 0, "Oak", "Hearth", "M", 9.5, True),
        ],
    )


def test_revenue_bridge(spark):
    sales = [
        (1, 2023, "Oak", 2, "10.01"),
        (1, 2024, "Oak", 1, "6"),
        (1, 2023, None, 1, "20"),
        (1, 2024, None, 3, "60"),
    ]
    sales += [
        (1, 2023, "Elm", 1, "7"),
        (1, 2024, "Elm", 0, "7"),
        (1, 2025, "Oak", 1, "1"),
        (2, 2024, "Oak", 1, "4"),
    ]
    sales += [(3, 2023, "Oak", 2, "-0.01"), (3, 2024, "Oak", 1, "0")]
    lines = [
        line(
            f"{year}-01-01",
            store_id=store,
            item_name=item,
            quantity=quantity,
            total_price=Decimal(price),
        )
        for store, year, item, quantity, price in sales
    ]
    expected = {1: "37.01 66 10 25 0.99 -7", 2: "0 4 0 0 0 4", 3: "-0.01 0 0 0 0.01 0"}
    result_df = bridge.build_revenue_bridge(
        make_order_lines_df(spark, *lines),
        Period(day("2023-01-01")),
        Period(day("2024-01-01")),
    )
    assert_rows(
        result_df,
        [
            (store, *map(Decimal, amounts.split()))
            for store, amounts in expected.items()
        ],
    )


def test_assumption_sensitivity(spark):
    elm_lines = [
        line(order_id=n, item_name="Elm", total_price=price)
        for n, price in ((2, None), (2, Decimal(8)), (3, Decimal(12)))
    ]
    lines_df = make_order_lines_df(
        spark,
        line(order_id=1),
        line(order_id=1),
        *elm_lines,
        line(order_id=4, item_name=None, quantity=-1),
    )
    assert_rows(
        sensitivity.compute_assumption_sensitivity(lines_df),
        [
            ("as_recorded", 50, 4, 4, 12.5, 1.0, "Elm", "Elm"),
            ("no_repeats", 40, 3, 4, 10.0, 0.75, "Elm", "Oak"),
            ("no_refunds", 40, 5, 3, 40 / 3, 5 / 3, "Elm", "Elm"),
            ("complete_orders", 32, 3, 2, 16.0, 1.5, "Oak", "Elm"),
            ("prices_filled", 58, 4, 4, 14.5, 1.0, "Elm", "Oak"),
        ],
    )


@pytest.mark.parametrize("max_lines_to_sort", [0, 3, 100])
def test_assumption_sensitivity_handles_edge_cases_in_small_and_large_orders(
    spark, monkeypatch, max_lines_to_sort
):
    monkeypatch.setattr(sensitivity, "_MAX_LINES_TO_SORT", max_lines_to_sort)
    unpriced = {"item_name": "Oak", "item_size": "M", "quantity": 1}
    priced = {**unpriced, "total_price": Decimal(10)}
    null_order_lines = [priced, unpriced, unpriced]
    incomplete_order = [
        {"line_id": 1, "order_id": 1, **values}
        for values in (priced, priced, unpriced, {})
    ]
    refund = {
        "order_id": -1,
        "item_name": "Elm",
        "quantity": -1,
        "total_price": Decimal(-4),
    }
    assert_rows(
        sensitivity.compute_assumption_sensitivity(
            make_df(
                spark, "pizza_lines", [*null_order_lines, *incomplete_order, refund]
            )
        ),
        [
            ("as_recorded", 26, 5, 2, 13.0, 2.5, "Oak", "Elm"),
            ("no_repeats", 16, 3, 2, 8.0, 1.5, "Oak", "Elm"),
            ("no_refunds", 30, 6, 1, 30.0, 6.0, "Oak", "Oak"),
            ("complete_orders", 6, 2, 1, 6.0, 2.0, "Oak", "Elm"),
            ("prices_filled", 56, 5, 2, 28.0, 2.5, "Oak", "Elm"),
        ],
    )


def test_trial_and_repeat(spark):
    # 31 March is 90 days after 1 January, and the data ends on 1 April, 90 days after 2 January.
    purchases = [
        (1, "01-01", "Oak"),
        (1, "03-31", "Oak"),
        (2, "01-01", "Oak"),
        (2, "01-01", "Oak"),
        (2, "04-01", "Oak"),
    ]
    purchases += [
        (3, "01-02", "Oak"),
        (3, "01-03", "Elm"),
        (None, "12-31", "Oak"),
        (4, "01-01", None),
    ]
    lines_df = make_order_lines_df(
        spark,
        *[
            line(f"2024-{time}", customer_id=n, item_name=item)
            for n, time, item in purchases
        ],
    )
    assert_rows(
        tastes.compute_trial_and_repeat(lines_df),
        [("Oak", 3, 1.0, 3, 2, 1, 0.5), ("Elm", 1, 1 / 3, 0, 0, 0, None)],
    )


def test_year_over_year_findings(spark):
    prior_year_df = make_order_lines_df(
        spark, line(), line(item_name="Elm"), line(item_name="Ash", total_price=None)
    )
    result_df = findings.compare_findings(
        make_order_lines_df(spark, line(), line(), line(item_name="Ash")), prior_year_df
    )
    expected = [
        ("most", "Oak", 20, 10, 2, "Elm"),
        ("least", "Ash", 10, None, None, "Elm"),
    ]
    assert_rows(
        result_df.filter("dimension = 'item' AND measure = 'revenue'").drop(
            "dimension", "measure"
        ),
        expected,
    )
