"""The five sales KPIs as aggregate expressions over order lines, for use in any ``groupBy(...).agg(...)``.

Order counts are distinct orders, not lines. They are non-additive across items, categories and sizes, so both averages
are ratios of totals and must be recomputed for each group.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct

from spokeslice.functions.numeric import MONEY, safe_divide

KPI_SCHEMA = f"revenue {MONEY}, units bigint, orders bigint, avg_order_value double, avg_units_per_order double"


def total_revenue() -> Column:
    """Sum the line totals, exact to the cent."""
    return F.sum("total_price").cast(MONEY).alias("revenue")


def total_units() -> Column:
    """Return the number of pizzas sold, net of refunds."""
    return F.sum("quantity").alias("units")


def total_orders() -> Column:
    """Count distinct orders."""
    return count_distinct("order_id").alias("orders")


def avg_order_value() -> Column:
    """Return revenue per order, or null if there are no orders."""
    return safe_divide(total_revenue(), total_orders()).alias("avg_order_value")


def avg_units_per_order() -> Column:
    """Return pizzas per order, or null if there are no orders."""
    return safe_divide(total_units(), total_orders()).alias("avg_units_per_order")
