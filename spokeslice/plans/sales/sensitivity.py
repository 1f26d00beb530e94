"""Sensitivity of the sales KPIs to the assumptions used to clean incomplete data."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    explode,
    floor,
    inline,
    lit,
    min_by,
    row_number,
    struct,
    when,
)

from spokeslice.functions.columns import all_not_null
from spokeslice.operators.quantiles import nearest_rank, value_ranks
from spokeslice.operators.skew import partition_and_split_hot_keys, join_summary
from spokeslice.plans.sales.kpis import kpi_summary
from spokeslice.runtime.intermediates import materialise
from spokeslice.sources.tables import literal_table

_IMPUTATION_KEY = ["item_name", "item_size", "quantity"]
_KPI_COLUMNS = ("revenue", "units", "orders", "avg_order_value", "avg_units_per_order")

# Orders are counted in blocks of 64 consecutive IDs, which only reduces rows if each block stays in one partition.
_ORDERS_PER_BLOCK = 64
_MAX_LINES_TO_SORT = 100_000


def _build_scenarios() -> dict[str, tuple[Column, Column]]:
    """Map each scenario to the number of a line's ``copies`` to retain (null drops the line) and the price to use."""
    copies = col("copies")
    price = col("total_price")
    is_refund = coalesce((col("quantity") < 0) | (price < 0), lit(False))
    return {
        "as_recorded": (copies, price),
        "no_repeats": (when(~col("is_repeat"), 1), price),
        "no_refunds": (when(~is_refund, copies), price),
        "complete_orders": (when(~col("incomplete"), copies), price),
        "prices_filled": (copies, coalesce(price, "median_price")),
    }


def _flag_lines(lines: DataFrame) -> DataFrame:
    """Flag duplicate lines and lines of ``incomplete`` orders. Each output row represents ``copies`` identical lines.

    Both flags depend only on a line's own order, so a single sort within size-bounded partitions computes them.
    Oversized order blocks use an aggregation and a join instead, which distributes them across tasks. Lines with a
    null order ID are never flagged as incomplete.
    """
    lines_with_block = lines.drop("line_id").withColumn(
        "block", floor(col("order_id") / _ORDERS_PER_BLOCK)
    )
    regular_lines, hot_lines = partition_and_split_hot_keys(
        lines_with_block, "block", _MAX_LINES_TO_SORT
    )
    order_key = ["order_id", "block"]
    is_incomplete_line = all_not_null("order_id") & ~all_not_null(
        "item_name", "quantity", "total_price"
    )
    duplicate_window = Window.partitionBy(
        *order_key, *lines_with_block.drop(*order_key).columns
    ).orderBy("order_id")
    flagged_lines = (
        regular_lines.withColumn("is_repeat", row_number().over(duplicate_window) > 1)
        .withColumn(
            "incomplete",
            bool_or(is_incomplete_line).over(Window.partitionBy(*order_key)),
        )
        .withColumn("copies", lit(1))
    )
    if hot_lines is None:
        return flagged_lines
    distinct_hot_lines = (
        hot_lines.groupBy(*hot_lines.columns)
        .agg(count("*").alias("copies"))
        .withColumn("is_repeat", lit(False))
    )
    incomplete_orders = (
        hot_lines.filter(is_incomplete_line)
        .select("order_id")
        .distinct()
        .withColumn("incomplete", lit(True))
    )
    return flagged_lines.unionByName(
        join_summary(
            distinct_hot_lines, incomplete_orders, ["order_id"], "left"
        ).fillna({"incomplete": False})
    )


def _explode_by_scenario(lines: DataFrame) -> DataFrame:
    price_ranks = value_ranks(
        lines.filter(all_not_null(*_IMPUTATION_KEY)), _IMPUTATION_KEY, "total_price"
    )
    # Materialise the medians so Spark knows they are small enough to broadcast and avoids shuffling the lines.
    medians = materialise(
        price_ranks.groupBy(*_IMPUTATION_KEY).agg(
            nearest_rank(50).alias("median_price")
        ),
        "median-prices",
    )
    scenario_structs = [
        struct(
            lit(name).alias("scenario"),
            retained_copies.alias("kept"),
            price.alias("price"),
        )
        for name, (retained_copies, price) in _build_scenarios().items()
    ]
    return (
        join_summary(_flag_lines(lines), medians, _IMPUTATION_KEY, "left")
        .select("order_id", "item_name", "quantity", inline(array(*scenario_structs)))
        .filter(all_not_null("kept"))
        .withColumns(
            {
                "quantity": col("kept") * col("quantity"),
                "total_price": col("kept") * col("price"),
            }
        )
    )


def compute_assumption_sensitivity(lines: DataFrame) -> DataFrame:
    """Compute the five KPIs and the best and worst pizza by revenue under five data cleaning scenarios.

    The scenarios are: lines as recorded; deduplicated ignoring the line ID; excluding refunds; excluding orders with a
    missing name, quantity or price; and missing prices imputed with the lower median for that item, size and quantity.
    """
    exploded_lines = _explode_by_scenario(lines).withColumn(
        "is_total", explode(lit([True, False]))
    )
    is_total = col("is_total")
    # Items are ranked by revenue only. Nulling their order IDs leaves one row per item and scenario in each task.
    level_columns = {
        "item": when(~is_total, col("item_name")),
        "order_id": when(is_total, col("order_id")),
    }
    kpis = kpi_summary(
        exploded_lines.withColumns(level_columns), ["scenario", "is_total", "item"]
    )

    def first_item_by(sort_key: Column) -> Column:
        return min_by(
            "item", when(all_not_null("item", "revenue"), struct(sort_key, "item"))
        )

    summaries = kpis.groupBy("scenario").agg(
        *[F.max(when(is_total, col(name))).alias(name) for name in _KPI_COLUMNS],
        first_item_by(-col("revenue")).alias("best_item"),
        first_item_by(col("revenue")).alias("worst_item"),
    )
    scenarios = literal_table(
        lines.sparkSession, [(name,) for name in _build_scenarios()], "scenario string"
    )
    return scenarios.join(summaries, "scenario", "left").fillna({"orders": 0})
