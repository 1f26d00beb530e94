"""Order timing analyses: volume by weekday, daypart and month, seasonality, trends and peak kitchen load."""

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    hour,
    lit,
    log,
    min_by,
    rank,
    struct,
    when,
    year,
)

from spokeslice.functions.columns import all_not_null, first_matching_label
from spokeslice.functions.numeric import MONEY, safe_divide
from spokeslice.functions.wallclock import (
    date_of,
    interval,
    iso_weekday,
    month_name,
    month_index,
    month_start,
    weekday_name,
)
from spokeslice.operators.distinct import (
    count_distinct_ids,
    count_distinct_by_grouping_sets,
)
from spokeslice.operators.ranking import top_rows
from spokeslice.operators.timelines import concurrency_at_starts
from spokeslice.runtime.intermediates import materialise
from spokeslice.sources.tables import literal_table

DAYPARTS = ("night", "morning", "afternoon", "evening")
DAYPART_STARTS = (6, 12, 17)


def _filter_dated_lines(lines: DataFrame) -> DataFrame:
    return lines.filter(all_not_null("order_ts"))


def _with_weekday_and_daypart(
    lines: DataFrame, start_hours: tuple[int, int, int]
) -> DataFrame:
    daypart_conditions = {
        name: hour("order_ts") < end_hour
        for name, end_hour in zip(DAYPARTS, start_hours)
    }
    daypart = first_matching_label(daypart_conditions, otherwise=DAYPARTS[-1])
    return _filter_dated_lines(lines).withColumns(
        {"weekday": iso_weekday("order_ts"), "daypart": daypart}
    )


def count_orders_by_weekday(lines: DataFrame) -> DataFrame:
    """Count orders per ISO weekday (Monday is 1)."""
    counts = count_distinct_ids(
        _filter_dated_lines(lines).withColumn("weekday", iso_weekday("order_ts")),
        ["weekday"],
        "order_id",
        "orders",
    )
    return counts.select(
        "weekday", weekday_name("weekday").alias("weekday_name"), "orders"
    )


def count_orders_by_month(lines: DataFrame) -> DataFrame:
    """Count orders per calendar month across all years. Filter the input first to report on a single year."""
    counts = count_distinct_ids(
        _filter_dated_lines(lines).withColumn("month", F.month(date_of("order_ts"))),
        ["month"],
        "order_id",
        "orders",
    )
    return counts.select("month", month_name("month").alias("month_name"), "orders")


def _fit_month_effects(store_months: DataFrame) -> dict[int, float]:
    """Fit log orders per day with store-year and month fixed effects, using least squares weighted by trading days.

    Differencing pairs of months within a store-year cancels the store-year effects, leaving twelve equations.
    """
    log_rates = store_months.select(
        "store_id",
        "year",
        "month",
        "days",
        log(col("orders") / col("days")).alias("rate"),
    )
    other_log_rates = log_rates.toDF(
        "store_id", "year", "other", "other_days", "other_rate"
    )
    weight = col("days") * col("other_days") / col("year_days")
    pair_totals = (
        log_rates.withColumn(
            "year_days", F.sum("days").over(Window.partitionBy("store_id", "year"))
        )
        .join(other_log_rates, ["store_id", "year"])
        .groupBy("month", "other")
        .agg(F.sum(weight), F.sum(weight * (col("rate") - col("other_rate"))))
        .collect()
    )
    pair_weights = np.zeros((13, 13))
    weighted_diffs = np.zeros(13)
    for month, other_month, pair_weight, weighted_diff in pair_totals:
        pair_weights[month, other_month] = pair_weight
        weighted_diffs[month] += weighted_diff
    observed_months = np.flatnonzero(pair_weights.diagonal()).tolist()
    effects = np.exp(
        np.linalg.lstsq(
            np.diag(pair_weights.sum(axis=1)) - pair_weights,
            weighted_diffs,
            rcond=1e-12,
        )[0]
    )
    return {
        month: float(effects[month] / effects[observed_months].mean())
        for month in observed_months
    }


def seasonal_index(lines: DataFrame) -> DataFrame:
    """Compute a monthly seasonal index of orders per trading day, normalised to a mean of 1, for campaign planning.

    Raw monthly totals are confounded by month length, data gaps and store openings. Store baselines and month effects
    are estimated jointly, so each store contributes only to the relative differences between the months in which it
    has sales.
    """
    daily_orders = count_distinct_ids(
        _filter_dated_lines(lines).withColumn("day", date_of("order_ts")),
        ["store_id", "day"],
        "order_id",
        "orders",
    )
    store_months = daily_orders.groupBy(
        "store_id", year("day").alias("year"), F.month("day").alias("month")
    )
    store_months = materialise(
        store_months.agg(count("*").alias("days"), F.sum("orders").alias("orders")),
        "store-months",
    )
    effects = literal_table(
        lines.sparkSession,
        list(_fit_month_effects(store_months).items()),
        "month int, seasonal_index double",
    )
    monthly_summary = (
        store_months.groupBy("month", month_name("month").alias("month_name"))
        .agg(F.sum("days").alias("store_days"), F.sum("orders").alias("orders"))
        .join(effects, "month")
    )
    return top_rows(monthly_summary, [desc(F.round("seasonal_index", 9)), "month"], 12)


def count_orders_by_daypart(
    lines: DataFrame, start_hours: tuple[int, int, int] = DAYPART_STARTS
) -> DataFrame:
    """Count orders for all 28 weekday and daypart combinations, zero-filled, with each weekday's total.

    ``start_hours`` are the hours at which morning, afternoon and evening begin.
    """
    group_cols = ["weekday", "daypart"]
    counts = count_distinct_by_grouping_sets(
        _with_weekday_and_daypart(lines, start_hours),
        group_cols,
        [group_cols, ["weekday"]],
        "order_id",
        "orders",
    )
    pivoted_counts = counts.groupBy("weekday").agg(
        F.max(when(col("daypart").isNull(), col("orders"))).alias("weekday_orders"),
        *[
            F.max(when(col("daypart") == name, col("orders"))).alias(name)
            for name in DAYPARTS
        ],
    )
    weekdays = lines.sparkSession.range(1, 8, numPartitions=1).select(
        col("id").cast("int").alias("weekday")
    )
    return (
        weekdays.join(pivoted_counts, "weekday", "left")
        .fillna(0)
        .unpivot(["weekday", "weekday_orders"], list(DAYPARTS), "daypart", "orders")
        .select(
            *group_cols,
            weekday_name("weekday").alias("weekday_name"),
            "orders",
            "weekday_orders",
        )
    )


def compute_monthly_trend(lines: DataFrame) -> DataFrame:
    """Compute each store's monthly revenue, month-over-month and year-over-year ratios, and year-to-date total.

    A ratio is null if the comparison month has no positive revenue. ``place_in_year`` ranks a year's months by orders.
    """
    lines_with_month = _filter_dated_lines(lines).withColumn(
        "month_start", month_start("order_ts")
    )
    totals = count_distinct_ids(
        lines_with_month,
        ["store_id", "month_start"],
        "order_id",
        "orders",
        {"revenue": "total_price"},
    )
    store_window = Window.partitionBy("store_id").orderBy(month_index("month_start"))
    year_window = Window.partitionBy("store_id", year("month_start"))

    def revenue_ratio(months_ago: int) -> Column:
        prior_revenue = F.max(when(col("revenue") > 0, col("revenue")))
        return safe_divide(
            "revenue",
            prior_revenue.over(store_window.rangeBetween(-months_ago, -months_ago)),
        )

    return totals.withColumn(
        "revenue", coalesce("revenue", lit(0)).cast(MONEY)
    ).withColumns(
        {
            "vs_last_month": revenue_ratio(1),
            "vs_last_year": revenue_ratio(12),
            "year_to_date": F.sum("revenue").over(year_window.orderBy("month_start")),
            "place_in_year": rank().over(year_window.orderBy(desc("orders"))),
        }
    )


def compute_store_peak_load(lines: DataFrame, window_minutes: int = 60) -> DataFrame:
    """Compute the peak units in a sliding ``window_minutes`` window per store and month, and when it first occurred.

    A line counts towards the load for ``window_minutes`` from its order timestamp. Windows can span midnight.
    """
    sale_lines = _filter_dated_lines(lines).filter(col("quantity") > 0)
    window_end = col("order_ts") + interval(minutes=window_minutes)
    loads = concurrency_at_starts(
        sale_lines, ["store_id"], "order_ts", window_end, "quantity"
    )
    return loads.groupBy("store_id", month_start("at").alias("month_start")).agg(
        F.sum("started").alias("units"),
        F.max("load").alias("peak_units"),
        min_by("at", struct(-col("load"), "at")).alias("peak_at"),
    )
