"""Order lift of promotions relative to a baseline of preceding non-promotion days."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    count,
    date_sub,
    datediff,
    explode,
    greatest,
    least,
    lit,
    sequence,
    sort_array,
    when,
)

from spokeslice.functions.columns import all_not_null
from spokeslice.functions.numeric import safe_divide, sum_money, sum_or_zero
from spokeslice.functions.wallclock import date_of, month_index
from spokeslice.runtime.intermediates import materialise

_STORE_DAY_KEY = ["store_id", "day"]


def _aggregate_daily_sales(lines: DataFrame) -> DataFrame:
    """Aggregate sales per store and ``day``. Each row holds either revenue or a ``batch`` of orders with a line that day.

    A store's orders with lines on the same set of days are equivalent for every promotion. They form one batch, keyed
    by the lowest order ID, so downstream data volume depends only on the number of stores and days.
    """
    dated_lines = lines.filter(all_not_null("order_ts")).withColumn(
        "day", date_of("order_ts")
    )
    order_batches = (
        dated_lines.groupBy("store_id", "order_id")
        .agg(sort_array(collect_set("day")).alias("days"))
        .groupBy("store_id", "days")
        .agg(F.min("order_id").alias("batch"), count("*").alias("orders"))
        .select("store_id", explode("days").alias("day"), "batch", "orders")
    )
    daily_revenue = dated_lines.groupBy(*_STORE_DAY_KEY).agg(
        F.sum("total_price").alias("revenue")
    )
    return order_batches.unionByName(daily_revenue, allowMissingColumns=True)


def _join_active_promos(
    store_days: DataFrame, promos: DataFrame, how: str
) -> DataFrame:
    """Join store days to their active promotions. The range join is binned by month to limit comparisons."""
    # Clamp to the input's month range before exploding, as a promotion's end date may be in the year 9999.
    month_bounds = store_days.agg(
        array(F.min(month_index("day")), F.max(month_index("day")))
    ).scalar()
    first_month = greatest(month_index("starts_on"), col("in_question")[0])
    last_month = least(month_index("ends_on"), coalesce(col("in_question")[1], lit(0)))
    promo_months = promos.withColumn("in_question", month_bounds).select(
        col("promo_id").alias("running_id"),
        col("store_id").alias("running_at"),
        col("starts_on").alias("running_from"),
        col("ends_on").alias("running_to"),
        explode(
            when(first_month <= last_month, sequence(first_month, last_month))
        ).alias("running_in"),
    )
    join_condition = (
        (col("store_id") == col("running_at"))
        & (month_index("day") == col("running_in"))
        & col("day").between(col("running_from"), col("running_to"))
    )
    return store_days.join(promo_months, join_condition, how)


def _get_baseline_sales(
    promos: DataFrame, daily_sales: DataFrame, lookback_days: int
) -> DataFrame:
    """Return each promotion's baseline sales. Every baseline day, even without sales, has one row with a null batch."""
    lookback_dates = sequence(
        date_sub("starts_on", lookback_days), date_sub("starts_on", 1)
    )
    lookback = promos.select(
        "promo_id", "store_id", explode(lookback_dates).alias("day")
    )
    # Deduplicate store days so each is checked for promotions once, even when lookback windows overlap.
    non_promo_days = _join_active_promos(
        lookback.select(*_STORE_DAY_KEY).distinct(), promos, "left_anti"
    )
    # Hint a sort-merge join: the planner underestimates the exploded lookback rows and might broadcast them.
    return lookback.hint("merge").join(
        non_promo_days.join(daily_sales, _STORE_DAY_KEY, "left"), _STORE_DAY_KEY
    )


def compute_promo_lift(
    promos: DataFrame, lines: DataFrame, lookback_days: int = 28
) -> DataFrame:
    """Compute each promotion's lift: its orders per day divided by the baseline's orders per day.

    The baseline covers the ``lookback_days`` before the start, excluding days on which the store ran a promotion.
    Promotions that have no end date, or that end before they start, are ignored.
    """
    valid_promos = promos.filter(col("ends_on") >= col("starts_on"))
    daily_sales = materialise(_aggregate_daily_sales(lines), "trade-by-day")
    promo_sales = _join_active_promos(daily_sales, valid_promos, "inner").select(
        col("running_id").alias("promo_id"), *daily_sales.columns
    )
    baseline_sales = _get_baseline_sales(valid_promos, daily_sales, lookback_days)
    # Group by batch so that an order spanning several days is counted once.
    batches = (
        promo_sales.withColumn("promoted", lit(True))
        .unionByName(baseline_sales.withColumn("promoted", lit(False)))
        .groupBy("promo_id", "promoted", "batch")
        .agg(
            F.max("orders").alias("orders"),
            F.sum("revenue").alias("revenue"),
            count("*").alias("days"),
        )
    )
    is_promoted = col("promoted")
    is_day_total = col("batch").isNull()
    return (
        valid_promos.join(batches, "promo_id", "left")
        .groupBy(
            "promo_id",
            "store_id",
            (datediff("ends_on", "starts_on") + 1).alias("promo_days"),
        )
        .agg(
            sum_or_zero(when(is_promoted, col("orders"))).alias("promo_orders"),
            sum_money(when(is_promoted, col("revenue"))).alias("promo_revenue"),
            sum_or_zero(when(~is_promoted & is_day_total, col("days")))
            .cast("int")
            .alias("baseline_days"),
            sum_or_zero(when(~is_promoted, col("orders"))).alias("baseline_orders"),
        )
        .withColumn(
            "lift",
            safe_divide(
                safe_divide("promo_orders", "promo_days"),
                safe_divide("baseline_orders", "baseline_days"),
            ),
        )
    )
