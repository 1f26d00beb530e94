"""Menu price history, list price reconciliation and price elasticity of demand."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    datediff,
    explode,
    lag,
    lead,
    least,
    lit,
    log,
    sequence,
    when,
)

from spokeslice.functions.columns import all_not_null
from spokeslice.functions.numeric import safe_divide, sum_money, sum_or_zero
from spokeslice.functions.wallclock import date_of, month_start
from spokeslice.operators.ranking import latest_per_key
from spokeslice.runtime.intermediates import materialise

ARTICLE_KEY = ["item_name", "item_size"]


def build_price_history(menu: DataFrame) -> DataFrame:
    """Return each price with its validity range and previous price, keeping the latest entry per article and date."""
    article_window = Window.partitionBy(*ARTICLE_KEY).orderBy("valid_from")
    return latest_per_key(menu, [*ARTICLE_KEY, "valid_from"], "price_id").select(
        *ARTICLE_KEY,
        "category",
        "valid_from",
        lead("valid_from").over(article_window).alias("valid_until"),
        "unit_price",
        lag("unit_price").over(article_window).alias("previous_price"),
    )


def reconcile_with_list_prices(lines: DataFrame, menu: DataFrame) -> DataFrame:
    """Compute recorded revenue, imputed revenue for unpriced lines, and discounts per store and month.

    ``unlisted_lines`` counts lines that cannot be valued, as they lack a quantity or a menu price on the order date.
    """
    # Pre-aggregate lines that share a price, so the join runs at store, day and article grain.
    daily_sales = (
        lines.filter(all_not_null("order_ts"))
        .groupBy(
            "store_id",
            date_of("order_ts").alias("order_date"),
            "item_name",
            "item_size",
            col("quantity").isNull().alias("uncounted"),
            col("total_price").isNull().alias("unpriced"),
        )
        .agg(
            count("*").alias("line_count"),
            F.sum("quantity").alias("units"),
            F.sum("total_price").alias("paid"),
        )
    )
    join_condition = (
        (col("sold.item_name") == col("listed.item_name"))
        & (col("sold.item_size") == col("listed.item_size"))
        & (col("valid_from") <= col("order_date"))
        & (col("valid_until").isNull() | (col("order_date") < col("valid_until")))
    )
    list_value = col("units") * col("unit_price")
    is_unpriced = col("unpriced")
    return (
        daily_sales.alias("sold")
        .join(build_price_history(menu).alias("listed"), join_condition, "left")
        .groupBy("store_id", month_start("order_date").alias("month_start"))
        .agg(
            F.sum("line_count").alias("lines"),
            sum_or_zero(when(list_value.isNull(), col("line_count"))).alias(
                "unlisted_lines"
            ),
            sum_or_zero(when(is_unpriced, col("line_count"))).alias("unpriced_lines"),
            sum_money("paid").alias("recorded_revenue"),
            sum_money(when(is_unpriced, list_value)).alias("assumed_revenue"),
            sum_money(list_value - col("paid")).alias("discount_given"),
        )
    )


def compute_price_change_effect(
    lines: DataFrame, menu: DataFrame, window_days: int = 28
) -> DataFrame:
    """Compare an article's share of all units sold in the ``window_days`` before and starting on each price change.

    Unlike units, shares are unaffected by seasonality and chain growth. ``elasticity`` is the log change in share
    divided by the log change in price; it is noisy at low volumes. Both windows are truncated at adjacent price
    changes, so ``days_before`` and ``days_after`` may be less than ``window_days``.
    """
    purchases = lines.filter(all_not_null("order_ts") & (col("quantity") > 0))
    units_per_day = purchases.groupBy(
        *ARTICLE_KEY, date_of("order_ts").alias("day")
    ).agg(F.sum("quantity").alias("units"))
    daily_sales = materialise(units_per_day, "article-days")
    article_window = Window.partitionBy(*ARTICLE_KEY).orderBy("valid_from")
    gap_days = [
        F.abs(datediff(offset_fn("valid_from").over(article_window), "valid_from"))
        for offset_fn in (lag, lead)
    ]
    price_changes = (
        build_price_history(menu)
        .filter(~col("unit_price").eqNullSafe(col("previous_price")))
        .select(
            *ARTICLE_KEY,
            "valid_from",
            "previous_price",
            "unit_price",
            *[least(gap, lit(window_days)) for gap in gap_days],
        )
        .toDF(
            *ARTICLE_KEY,
            "changed_on",
            "old_price",
            "new_price",
            "days_before",
            "days_after",
        )
        .filter(all_not_null("old_price"))
    )
    agg_exprs = []
    for period, in_period in (
        ("before", col("offset") < 0),
        ("after", col("offset") >= 0),
    ):
        units, all_units = (
            sum_or_zero(when(in_period, col(name))) for name in ("units", "all_units")
        )
        agg_exprs += [
            units.alias(f"units_{period}"),
            safe_divide(units, all_units).alias(f"share_{period}"),
        ]
    elasticity = safe_divide(
        log(safe_divide("share_after", "share_before")),
        log(safe_divide("new_price", "old_price")),
    )
    return (
        price_changes.withColumn(
            "offset", explode(sequence(-col("days_before"), col("days_after") - 1))
        )
        .withColumn("day", date_add("changed_on", "offset"))
        .join(daily_sales, [*ARTICLE_KEY, "day"], "left")
        .join(
            daily_sales.groupBy("day").agg(F.sum("units").alias("all_units")),
            "day",
            "left",
        )
        .groupBy(*price_changes.columns)
        .agg(*agg_exprs)
        .withColumn("elasticity", elasticity)
    )
