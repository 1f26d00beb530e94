"""Approximate distinct order and customer counts from mergeable sketches, for when exact counts are too expensive."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, date_add, explode, lit, sequence, when

from spokeslice.functions.columns import all_not_null
from spokeslice.functions.sketches import distinct_sketch, estimate_merged_distinct
from spokeslice.functions.wallclock import date_of, month_start


def build_monthly_sketches(lines: DataFrame) -> DataFrame:
    """Build order and customer sketches, using at most 32 KiB per store and month regardless of the line count."""
    return (
        lines.filter(all_not_null("order_ts"))
        .groupBy("store_id", month_start("order_ts").alias("month_start"))
        .agg(
            count("*").alias("lines"),
            distinct_sketch("order_id").alias("order_sketch"),
            distinct_sketch("customer_id").alias("customer_sketch"),
        )
    )


def merge_sketches(sketches: DataFrame) -> DataFrame:
    """Estimate distinct counts per store and month, per store, per month and overall. Null marks a rolled-up column."""
    return sketches.cube("store_id", "month_start").agg(
        F.sum("lines").alias("lines"),
        estimate_merged_distinct("order_sketch").alias("approx_orders"),
        estimate_merged_distinct("customer_sketch").alias("approx_customers"),
    )


def estimate_active_customers(
    lines: DataFrame, window_days: tuple[int, ...] = (30, 90)
) -> DataFrame:
    """Estimate distinct customers over each trailing window in ``window_days``, for every day with an order."""
    daily_sketches = (
        lines.filter(all_not_null("customer_id", "order_ts"))
        .groupBy(date_of("order_ts").alias("day"))
        .agg(distinct_sketch("customer_id").alias("sketch"))
    )
    age = col("age")
    return (
        daily_sketches.withColumn(
            "age", explode(sequence(lit(0), lit(max(window_days) - 1)))
        )
        .groupBy(date_add("day", age).alias("order_date"))
        .agg(
            F.min(age).alias("newest"),
            *[
                estimate_merged_distinct(when(age < days, col("sketch"))).alias(
                    f"approx_active_{days}"
                )
                for days in window_days
            ],
        )
        .filter(col("newest") == 0)
        .drop("newest")
    )
