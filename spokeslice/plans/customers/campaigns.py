"""Campaign contact lists, restricted to customers who have opted in to marketing."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    datediff,
    desc,
    least,
    lit,
    mode,
    size,
    xxhash64,
)

from spokeslice.functions.columns import all_not_null
from spokeslice.functions.numeric import safe_divide, sum_money
from spokeslice.functions.wallclock import date_of, midnight
from spokeslice.operators.ranking import top_per_group


def _filter_opted_in(customers: DataFrame, diners: DataFrame) -> DataFrame:
    return customers.join(diners.filter("opted_in"), "customer_id", "left_semi")


def select_retention_targets(
    lines: DataFrame,
    diners: DataFrame,
    as_of: date,
    targets_per_store: int = 20,
    min_order_days: int = 3,
) -> DataFrame:
    """Select each store's top spenders among repeat customers inactive for over twice their mean order interval.

    A customer's store and offered item are the most frequent ones in their order lines. Regardless of the number of
    lines per customer, only counts per store and item and the set of order dates are shuffled.
    """
    order_date = date_of("order_ts")
    customer_stats = (
        lines.filter(all_not_null("customer_id") & (col("order_ts") < midnight(as_of)))
        .groupBy("customer_id")
        .agg(
            size(collect_set(order_date)).alias("order_days"),
            datediff(F.max(order_date), F.min(order_date)).alias("active_days"),
            datediff(lit(as_of), F.max(order_date)).alias("silent_days"),
            mode("store_id", deterministic=True).alias("store_id"),
            mode("item_name", deterministic=True).alias("favourite_item"),
            sum_money("total_price").alias("spend"),
        )
        .withColumn("usual_gap_days", safe_divide("active_days", col("order_days") - 1))
    )
    repeat_customers = customer_stats.filter(col("order_days") >= min_order_days)
    lapsed_customers = repeat_customers.filter(
        col("silent_days") > 2 * col("usual_gap_days")
    )
    return top_per_group(
        _filter_opted_in(lapsed_customers, diners),
        ["store_id"],
        [desc("spend"), "customer_id"],
        targets_per_store,
    ).select(
        "store_id",
        "place",
        "customer_id",
        "spend",
        "silent_days",
        "usual_gap_days",
        "favourite_item",
    )


def sample_buyers(
    lines: DataFrame, diners: DataFrame, seed: int, samples_per_item: int = 30
) -> DataFrame:
    """Draw a simple random sample of each item's buyers. ``weight`` is the number of buyers each row represents.

    Buyers are sorted by a hash of seed, item and customer, so the sample is stable across row order and task retries.
    """
    purchases = lines.filter(
        all_not_null("item_name", "customer_id") & (col("quantity") > 0)
    )
    buyers = _filter_opted_in(
        purchases.select("item_name", "customer_id").distinct(), diners
    )
    sample_hash = xxhash64(lit(seed), "item_name", "customer_id")
    return (
        top_per_group(
            buyers,
            ["item_name"],
            [sample_hash, "customer_id"],
            samples_per_item,
            place="draw_no",
        )
        .join(buyers.groupBy("item_name").agg(count("*").alias("buyers")), "item_name")
        .withColumn(
            "weight", safe_divide("buyers", least("buyers", lit(samples_per_item)))
        )
        .select("item_name", "draw_no", "customer_id", "buyers", "weight")
    )
