"""The five sales KPIs for any grouping of the order lines.

All lines are included, even refunds and duplicates. Sums ignore nulls, and order counts are exact.
"""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    col,
    explode,
    lit,
    month,
    sequence,
    when,
)

from spokeslice.functions.numeric import MONEY, safe_divide
from spokeslice.functions.wallclock import (
    date_of,
    iso_weekday,
    month_name,
    month_start,
    weekday_name,
)
from spokeslice.operators.distinct import (
    count_distinct_ids,
    count_distinct_by_grouping_sets,
    count_bitmap_ids,
    build_id_bitmaps,
    merge_id_bitmaps,
)
from spokeslice.operators.reshape import unpivot_dimensions

REPORT_DIMENSIONS = ("total", "item", "category", "size", "weekday", "month")
CUBE_KEYS = ("store_id", "month_start", "category", "item_size")

_ADDITIVE_MEASURES = {"revenue": "total_price", "units": "quantity"}


def _dimension_columns() -> dict[str, Column]:
    return {
        "total": lit(None),
        "item": col("item_name"),
        "category": col("category"),
        "size": col("item_size"),
        "weekday": weekday_name(iso_weekday("order_ts")),
        "month": month_name(month(date_of("order_ts"))),
    }


def _with_averages(totals: DataFrame) -> DataFrame:
    return totals.withColumn("revenue", col("revenue").cast(MONEY)).withColumns(
        {
            "avg_order_value": safe_divide("revenue", "orders"),
            "avg_units_per_order": safe_divide("units", "orders"),
        }
    )


def kpi_summary(lines: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute revenue, units, orders, average order value and average units per order, overall or per group."""
    return _with_averages(
        count_distinct_ids(lines, by, "order_id", "orders", _ADDITIVE_MEASURES)
    )


def sales_report(
    lines: DataFrame, dimensions: Sequence[str] = REPORT_DIMENSIONS
) -> DataFrame:
    """Compute KPIs per ``dimension`` and ``member`` in a single scan. A null item, category or size is its own member."""
    dimension_cols = _dimension_columns()
    unpivoted = unpivot_dimensions(
        lines,
        ["order_id", *_ADDITIVE_MEASURES.values()],
        {name: dimension_cols[name] for name in dimensions},
    )
    return kpi_summary(unpivoted, ["dimension", "member"])


def compute_sales_mix(
    lines: DataFrame, dimensions: Sequence[str] = ("category", "size")
) -> DataFrame:
    """Compute each member's share of revenue and orders. Orders can span members, so order shares can sum to over 1."""
    is_total = col("dimension") == "total"
    # Replicate the grand total row into every dimension to get the denominator without a second scan.
    target_dimensions = when(is_total, lit(list(dimensions))).otherwise(
        array("dimension")
    )
    report = sales_report(lines, ["total", *dimensions]).select(
        is_total.alias("is_total"),
        explode(target_dimensions).alias("dimension"),
        "member",
        "revenue",
        "units",
        "orders",
    )

    def share_of_total(measure: str) -> Column:
        return safe_divide(
            measure,
            F.max(when(col("is_total"), col(measure))).over(
                Window.partitionBy("dimension")
            ),
        )

    shares = report.withColumns(
        {
            "revenue_share": share_of_total("revenue"),
            "order_share": share_of_total("orders"),
        }
    )
    return shares.filter(~col("is_total")).drop("is_total")


def build_dashboard_cube(lines: DataFrame) -> DataFrame:
    """Compute KPIs for all 16 grouping sets of store, month, category and size, so filters need not sum order counts.

    ``rolled_up`` is a bitmask of the rolled-up columns (8, 4, 2 and 1) that distinguishes totals from null members.
    """
    grouping_sets = [
        subset
        for size in range(len(CUBE_KEYS) + 1)
        for subset in combinations(CUBE_KEYS, size)
    ]
    with_month = lines.withColumn("month_start", month_start("order_ts"))
    return _with_averages(
        count_distinct_by_grouping_sets(
            with_month,
            CUBE_KEYS,
            grouping_sets,
            "order_id",
            "orders",
            _ADDITIVE_MEASURES,
        )
    )


def compute_trailing_kpis(
    lines: DataFrame, by: Sequence[str] = ("category",), months: int = 12
) -> DataFrame:
    """Compute KPIs over a trailing window of ``months`` calendar months, ending with each month that has sales."""
    dated_lines = lines.filter(col("order_ts").isNotNull()).withColumn(
        "month_start", month_start("order_ts")
    )
    keys = ["month_start", *by]
    sum_cols = [*_ADDITIVE_MEASURES, "in_last_month"]
    window_bitmaps = (
        build_id_bitmaps(dated_lines, keys, "order_id", _ADDITIVE_MEASURES)
        .withColumn("months_on", explode(sequence(lit(0), lit(months - 1))))
        .withColumn("month_start", add_months("month_start", "months_on"))
        .withColumn("in_last_month", (col("months_on") == 0).cast("int"))
    )
    return _with_averages(
        count_bitmap_ids(
            merge_id_bitmaps(window_bitmaps, keys, sum_cols), keys, "orders", sum_cols
        )
        .withColumn(
            "in_last_month",
            F.sum("in_last_month").over(Window.partitionBy("month_start")),
        )
        .filter(col("in_last_month") > 0)
        .drop("in_last_month")
    )
