"""Sales rankings and ABC analysis of menu items. Item names are compared exactly as stored."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    bool_and,
    bool_or,
    col,
    collect_set,
    count,
    desc,
    explode,
    lit,
    row_number,
    when,
)

from spokeslice.functions import measures
from spokeslice.functions.columns import all_not_null, first_matching_label
from spokeslice.functions.numeric import (
    MONEY,
    magnitude_block,
    safe_divide,
    sum_money,
    sum_or_zero,
)
from spokeslice.functions.wallclock import month_index, month_start
from spokeslice.operators.distinct import count_distinct_ids
from spokeslice.operators.ranking import top_per_group, top_rows
from spokeslice.operators.running import with_running_sum
from spokeslice.plans.sales.kpis import kpi_summary
from spokeslice.runtime.intermediates import materialise

MEASURES = ("revenue", "units", "orders")


def _aggregate_item_totals(lines: DataFrame, measure: str) -> DataFrame:
    if measure not in MEASURES:
        raise ValueError(f"the measure must be one of {MEASURES}, not {measure!r}")
    item_lines = lines.filter(all_not_null("item_name"))
    if measure == "orders":
        return count_distinct_ids(item_lines, ["item_name"], "order_id", "orders")
    return item_lines.groupBy("item_name").agg(
        measures.total_revenue() if measure == "revenue" else measures.total_units()
    )


def rank_items(
    lines: DataFrame,
    measure: str,
    k: int = 1,
    ascending: bool = False,
    with_ties: bool = False,
) -> DataFrame:
    """Return the top ``k`` items by one of ``MEASURES``, or the bottom ``k`` if ``ascending``.

    Unsold items are excluded. Ties are broken by item name, or share a rank if ``with_ties`` is set.
    """
    totals = _aggregate_item_totals(lines, measure).filter(all_not_null(measure))
    sort_key = asc(measure) if ascending else desc(measure)
    ranked = (
        top_per_group(totals, [], [sort_key], k, with_ties=True)
        if with_ties
        else top_rows(totals, [sort_key, "item_name"], k)
    )
    return ranked.select("place", "item_name", measure)


def get_best_and_worst_sellers(lines: DataFrame, k: int = 5) -> DataFrame:
    """Return the ``k`` best and worst sellers by each measure in a single scan. Ties share a rank and are all kept."""
    amounts = (
        kpi_summary(lines.filter(all_not_null("item_name")), ["item_name"])
        .unpivot(
            "item_name",
            [col(name).cast(MONEY).alias(name) for name in MEASURES],
            "measure",
            "amount",
        )
        .filter(all_not_null("amount"))
        .withColumn("side", explode(lit(["best", "worst"])))
    )
    sort_key = when(col("side") == "best", -col("amount")).otherwise(col("amount"))
    ranked = top_per_group(amounts, ["measure", "side"], [sort_key], k, with_ties=True)
    return ranked.select("measure", "side", "item_name", "place", "amount")


def get_store_best_sellers(lines: DataFrame, k: int = 3) -> DataFrame:
    """Return the top ``k`` items by revenue per store and month, with their previous month's rank, even beyond ``k``."""
    monthly_sales = (
        lines.filter(all_not_null("order_ts", "item_name"))
        .groupBy("store_id", month_start("order_ts").alias("month_start"), "item_name")
        .agg(
            sum_money("total_price").alias("revenue"),
            sum_or_zero("quantity").alias("units"),
        )
    )
    rank_window = Window.partitionBy("store_id", "month_start").orderBy(
        desc("revenue"), "item_name"
    )
    previous_month_window = (
        Window.partitionBy("store_id", "item_name")
        .orderBy(month_index("month_start"))
        .rangeBetween(-1, -1)
    )
    return (
        monthly_sales.withColumn("place", row_number().over(rank_window))
        .withColumn("previous_place", F.max("place").over(previous_month_window))
        .filter(col("place") <= k)
        .select(
            "store_id",
            "month_start",
            "place",
            "item_name",
            "revenue",
            "units",
            "previous_place",
        )
    )


def assign_abc_tiers(
    lines: DataFrame, menu: DataFrame, a_percent: int = 80, b_percent: int = 95
) -> DataFrame:
    """Assign an ABC tier to every listed or sold item by cumulative revenue share.

    'A' covers the first ``a_percent``, 'B' up to ``b_percent`` and 'C' the rest. Items with no order lines are 'unsold'.
    """
    sales = lines.filter(all_not_null("item_name")).select(
        "item_name", "total_price", lit(False).alias("listed")
    )
    items = (
        sales.unionByName(
            menu.select("item_name", lit(True).alias("listed")),
            allowMissingColumns=True,
        )
        .groupBy("item_name")
        .agg(
            bool_or("listed").alias("on_menu"),
            bool_and("listed").alias("unsold"),
            sum_money("total_price").alias("revenue"),
        )
    )
    ranked = with_running_sum(
        materialise(items, "items"),
        keys=[],
        order_by=[desc("revenue"), "item_name"],
        block=-magnitude_block("revenue"),
        sums={"place": lit(1), "through": "revenue"},
        totals={"total": "through"},
    )
    total = col("total")
    preceding_revenue = col("through") - col("revenue")
    tiers = {
        "unsold": col("unsold"),
        "A": preceding_revenue * 100 < total * a_percent,
        "B": preceding_revenue * 100 < total * b_percent,
    }
    return ranked.select(
        "item_name",
        "on_menu",
        "revenue",
        col("place").cast("int"),
        when(total > 0, safe_divide("through", total)).alias("cumulative_share"),
        first_matching_label(tiers, otherwise="C").alias("tier"),
    )


def find_persistent_underperformers(
    lines: DataFrame, menu: DataFrame, bottom: int = 5, min_months: int = 3
) -> DataFrame:
    """Find streaks of at least ``min_months`` months in which a menu item ranks among the ``bottom`` lowest by units.

    An item is ranked in every month that has sales and starts while it is listed, with 0 units if it did not sell.
    """
    dated_lines = lines.filter(all_not_null("order_ts")).withColumn(
        "month_start", month_start("order_ts")
    )
    monthly_units = materialise(
        dated_lines.groupBy("month_start", "item_name").agg(
            F.sum("quantity").alias("units")
        ),
        "item-months",
    )
    months_with_sales = monthly_units.agg(collect_set("month_start")).scalar()
    listed_item_months = (
        menu.groupBy("item_name")
        .agg(F.min("valid_from").alias("listed_from"))
        .withColumn("months", months_with_sales)
        .select("item_name", "listed_from", explode("months").alias("month_start"))
        .filter(col("listed_from") <= col("month_start"))
    )
    candidates = listed_item_months.join(
        monthly_units, ["month_start", "item_name"], "left"
    ).fillna({"units": 0})
    underperformers = top_per_group(
        candidates, ["month_start"], ["units"], bottom, with_ties=True
    )
    streak_id = month_index("month_start") - row_number().over(
        Window.partitionBy("item_name").orderBy("month_start")
    )
    return (
        underperformers.withColumn("run", streak_id)
        .groupBy("item_name", "run")
        .agg(
            F.min("month_start").alias("first_month"),
            F.max("month_start").alias("last_month"),
            count("*").cast("int").alias("weak_months"),
            F.sum("units").alias("units"),
        )
        .filter(col("weak_months") >= min_months)
        .drop("run")
    )
