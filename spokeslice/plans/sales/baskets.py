"""Market basket analysis, used to design meal deals and estimate the impact of discontinuing a pizza."""

import math
from fractions import Fraction

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_set,
    count,
    count_if,
    explode,
    posexplode,
    size,
    sort_array,
)

from spokeslice.functions.columns import all_not_null
from spokeslice.functions.numeric import MONEY, safe_divide, sum_money
from spokeslice.operators.skew import summarise_per_key
from spokeslice.runtime.intermediates import materialise


def build_baskets(lines: DataFrame) -> DataFrame:
    """Return each order's distinct items, sorted by name. Basket size is bounded by menu size, not line count."""
    purchases = lines.filter(all_not_null("item_name") & (col("quantity") > 0))
    return (
        purchases.groupBy("order_id")
        .agg(sort_array(collect_set("item_name")).alias("items"))
        .select("items")
    )


def compute_item_pair_associations(lines: DataFrame) -> DataFrame:
    """Compute support, confidence and lift for each co-occurring item pair. Lift above 1 means more often than chance.

    Avoids a self-join by aggregating identical baskets, then identical basket suffixes, as in a prefix tree. That
    shuffle also spreads large catering orders across tasks. Only distinct suffixes are exploded into pairs.
    """
    basket_counts = (
        build_baskets(lines).groupBy("items").agg(count("*").alias("orders"))
    )
    basket_items = basket_counts.select(
        "items", "orders", posexplode("items").alias("position", "item_a")
    )
    pair_counts = (
        basket_items.groupBy(
            "item_a",
            F.slice("items", col("position") + 2, size("items")).alias("later_items"),
        )
        .agg(F.sum("orders").alias("orders"))
        .select("item_a", explode("later_items").alias("item_b"), "orders")
        .groupBy("item_a", "item_b")
        .agg(F.sum("orders").alias("orders_both"))
    )
    item_counts = basket_items.groupBy("item_a").agg(F.sum("orders").alias("orders_a"))
    return (
        pair_counts.join(item_counts, "item_a")
        .join(item_counts.toDF("item_b", "orders_b"), "item_b")
        .withColumn("all_orders", basket_counts.agg(F.sum("orders")).scalar())
        .select(
            "item_a",
            "item_b",
            "orders_both",
            "orders_a",
            "orders_b",
            safe_divide("orders_both", "all_orders").alias("support"),
            safe_divide("orders_both", "orders_a").alias("confidence_ab"),
            safe_divide("orders_both", "orders_b").alias("confidence_ba"),
            safe_divide(
                safe_divide("orders_both", "orders_a"),
                safe_divide("orders_b", "all_orders"),
            ).alias("lift"),
        )
    )


def find_frequent_itemsets(
    lines: DataFrame, min_orders: int = 5, min_support: Fraction = Fraction(1, 500)
) -> DataFrame:
    """Find itemsets of two or more items that meet both the ``min_orders`` and ``min_support`` thresholds."""
    baskets = materialise(build_baskets(lines), "baskets")
    total_orders = max(baskets.count(), 1)
    threshold = max(min_orders, math.ceil(total_orders * min_support))
    # FP-growth rounds fractional support up to a count; subtract half an order to guard against floating-point error.
    fp_growth = FPGrowth(
        itemsCol="items",
        minSupport=min((threshold - 0.5) / total_orders, 1.0),
        numPartitions=int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions")),
    )
    return (
        fp_growth.fit(baskets)
        .freqItemsets.filter((size("items") >= 2) & (col("freq") >= threshold))
        .select(
            array_join(sort_array("items"), " | ").alias("bundle"),
            size("items").alias("item_count"),
            col("freq").alias("orders"),
            (col("freq") / total_orders).alias("support"),
        )
    )


def _aggregate_order_items(bought: DataFrame) -> DataFrame:
    order_window = Window.partitionBy("order_id")
    return (
        bought.groupBy("order_id", "item_name")
        .agg(sum_money("total_price").alias("own"))
        .withColumns(
            {
                "whole": F.sum("own").over(order_window),
                "items": count("*").over(order_window),
            }
        )
    )


def compute_phase_out_impact(lines: DataFrame) -> DataFrame:
    """Estimate the direct and indirect revenue impact of removing each item from the menu.

    ``sole_item_orders`` counts orders containing only that item. ``companion_revenue`` is the revenue from other items
    in its orders, and ``revenue_at_risk`` is the loss if every order containing the item went elsewhere.
    """
    purchases = lines.filter(all_not_null("item_name") & (col("quantity") > 0))
    return (
        summarise_per_key(
            purchases.select("order_id", "item_name", "total_price"),
            "order_id",
            _aggregate_order_items,
        )
        .groupBy("item_name")
        .agg(
            count("*").alias("orders"),
            count_if(col("items") == 1).alias("sole_item_orders"),
            sum_money("own").alias("revenue"),
            (F.sum("whole") - F.sum("own")).cast(MONEY).alias("companion_revenue"),
            sum_money("whole").alias("revenue_at_risk"),
        )
    )
