"""Order-level aggregations of order lines."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    explode,
    lit,
    min_by,
    when,
)

from spokeslice.functions.numeric import MONEY, safe_divide, sum_money
from spokeslice.operators.quantiles import nearest_rank, value_ranks
from spokeslice.operators.skew import summarise_per_key
from spokeslice.runtime.concurrency import run_concurrently
from spokeslice.sources.extracts import (
    control_totals,
    require_equal_totals,
    write_table,
)

_LINE_CONTENT = (
    "order_id",
    "store_id",
    "customer_id",
    "order_ts",
    "item_name",
    "category",
    "item_size",
    "quantity",
    "total_price",
)


def _is_constant(col_name: str) -> Column:
    """Check whether the column is all null or all the same value within the group."""
    return (count(col_name) == 0) | (
        (count(col_name) == count("*")) & (F.min(col_name) == F.max(col_name))
    )


def _aggregate_orders(lines: DataFrame) -> DataFrame:
    line_count = col("copies")
    distinct_lines = lines.groupBy(*_LINE_CONTENT).agg(
        F.min("line_id").alias("line_id"), count("*").alias("copies")
    )
    return distinct_lines.groupBy("order_id").agg(
        min_by("store_id", "line_id").alias("store_id"),
        min_by(
            "customer_id", when(col("customer_id").isNotNull(), col("line_id"))
        ).alias("customer_id"),
        F.min("order_ts").alias("ordered_at"),
        F.sum(line_count).alias("lines"),
        count_distinct("item_name").alias("distinct_items"),
        F.sum(col("total_price") * line_count.cast("decimal(19,0)"))
        .cast(MONEY)
        .alias("revenue"),
        F.sum(col("quantity") * line_count).alias("units"),
        F.sum(line_count - 1).alias("repeated_lines"),
        (
            _is_constant("store_id")
            & _is_constant("customer_id")
            & _is_constant("order_ts")
        ).alias("consistent"),
    )


def build_order_facts(lines: DataFrame) -> DataFrame:
    """Build one row per order, with its totals and two data quality checks.

    Store and customer come from the first line where each is set. ``repeated_lines`` counts duplicates of an earlier
    line, ignoring ``line_id``; ``consistent`` is true if all lines have the same store, customer and timestamp.
    """
    return summarise_per_key(lines, "order_id", _aggregate_orders)


def write_order_facts(lines: DataFrame, output_dir: str) -> DataFrame:
    """Write the ``orders`` table, and fail unless its line count and revenue reconcile with the source."""
    orders, source_totals = run_concurrently(
        lines.sparkSession,
        lambda: write_table(build_order_facts(lines), output_dir, "orders"),
        partial(
            control_totals, lines, lines=F.sum(lit(1)), revenue=F.sum("total_price")
        ),
    )
    written_totals = control_totals(
        orders, lines=F.sum("lines"), revenue=F.sum("revenue")
    )
    require_equal_totals("order table", source_totals, written_totals)
    return orders


def compute_order_value_percentiles(
    lines: DataFrame, percentiles: tuple[int, ...] = (25, 50, 75, 99)
) -> DataFrame:
    """Compute exact nearest-rank percentiles of order value, per store and chain-wide (null ``store_id``)."""
    orders = lines.groupBy("store_id", "order_id").agg(
        sum_money("total_price").alias("amount")
    )
    store_and_chain_orders = orders.withColumn(
        "store_id", explode(array("store_id", lit(None)))
    )
    return (
        value_ranks(store_and_chain_orders, ["store_id"], "amount")
        .groupBy("store_id")
        .agg(
            F.sum("copies").alias("orders"),
            safe_divide(F.sum(col("value") * col("copies")), F.sum("copies")).alias(
                "mean_value"
            ),
            F.min("value").alias("minimum"),
            *[
                nearest_rank(percentile).alias(f"p{percentile}")
                for percentile in percentiles
            ],
            F.max("value").alias("maximum"),
        )
    )
