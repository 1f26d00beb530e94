"""Handle incomplete sales data: union order lines from both sources and impute revenue for missing days."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    add_months,
    avg,
    coalesce,
    col,
    count,
    datediff,
    explode,
    greatest,
    lead,
    least,
    lit,
    lower,
    max_by,
    sequence,
    trim,
    when,
)

from spokeslice.functions.columns import all_not_null
from spokeslice.functions.numeric import sum_money, sum_or_zero
from spokeslice.functions.wallclock import (
    date_of,
    iso_weekday,
    month_index,
    month_start,
)
from spokeslice.plans.sales.cleaning import accepted_lines, validate_rows
from spokeslice.runtime.intermediates import materialise


def _normalise_text(column_name: str) -> Column:
    return lower(trim(column_name))


def _get_canonical_spellings(
    menu: DataFrame, key_column: str, *extra_columns: str
) -> DataFrame:
    """Map each normalised ``key_column`` value to its spelling and ``extra_columns`` in the latest menu entry."""
    latest_values = [
        max_by(column, "price_id").alias(f"listed_{column}")
        for column in (key_column, *extra_columns)
    ]
    return menu.groupBy(_normalise_text(key_column).alias(f"folded_{key_column}")).agg(
        *latest_values
    )


def standardise_to_menu(lines: DataFrame, menu: DataFrame) -> DataFrame:
    """Standardise item names and sizes to the menu's spelling, ignoring case and surrounding spaces when matching.

    Matched items also get the menu's category and are flagged ``on_menu``. Unmatched values are left unchanged.
    """
    return (
        lines.join(
            _get_canonical_spellings(menu, "item_name", "category"),
            _normalise_text("item_name") == col("folded_item_name"),
            "left",
        )
        .join(
            _get_canonical_spellings(menu, "item_size"),
            _normalise_text("item_size") == col("folded_item_size"),
            "left",
        )
        .withColumns(
            {
                name: coalesce(f"listed_{name}", name)
                for name in ("item_name", "category", "item_size")
            }
        )
        .select(*lines.columns, all_not_null("listed_item_name").alias("on_menu"))
    )


def union_line_sources(
    lines: DataFrame, export: DataFrame, menu: DataFrame
) -> DataFrame:
    """Union database lines with valid legacy till lines, so that reports can cover the whole chain.

    Line and order ids are scoped to their ``source``.
    """
    till_lines = accepted_lines(validate_rows(export)).withColumnRenamed(
        "export_row_id", "line_id"
    )
    combined = lines.select(lit("database").alias("source"), "*").unionByName(
        till_lines.withColumn("source", lit("till")), allowMissingColumns=True
    )
    return standardise_to_menu(combined, menu)


def _impute_gap_days(daily_revenue: DataFrame) -> DataFrame:
    """Return a row per recorded or missing day, with imputed revenue for missing days in ``assumed``."""
    revenue = col("revenue").cast("double")
    group_keys = [iso_weekday("day"), col("month_start")]
    mean_revenue = coalesce(
        *[
            avg(revenue).over(Window.partitionBy("store_id", *group_keys[:num_keys]))
            for num_keys in (2, 1, 0)
        ]
    )
    last_day = when(col("idle"), col("recorded_on")).otherwise(col("next_on") - 1)
    return (
        daily_revenue.withColumn("day", explode(sequence("recorded_on", last_day)))
        .withColumn("revenue", when(col("day") == col("recorded_on"), col("revenue")))
        .withColumn("month_start", month_start("day"))
        .select(
            "store_id",
            "month_start",
            "revenue",
            when(revenue.isNull(), mean_revenue).alias("assumed"),
        )
    )


def _expand_inactive_months(daily_revenue: DataFrame) -> DataFrame:
    first_idle_day = col("recorded_on") + 1
    month = col("month_start")
    month_offsets = sequence(
        lit(0), month_index(col("next_on") - 1) - month_index(first_idle_day)
    )
    idle_days = datediff(
        least("next_on", add_months(month, 1)), greatest(first_idle_day, month)
    )
    return (
        daily_revenue.filter("idle")
        .withColumn("step", explode(month_offsets))
        .withColumn("month_start", add_months(month_start(first_idle_day), "step"))
        .select("store_id", month, idle_days.alias("idle_days"))
    )


def estimate_unrecorded_revenue(lines: DataFrame) -> DataFrame:
    """Count missing days between each store's first and last record and estimate their revenue, by store and month.

    A gap spanning a full calendar month is not treated as missing data: the store was closed, or an outlier date
    created the gap. Its days are counted separately as ``idle_days`` and are not imputed. The remaining
    ``missing_days`` are imputed with the store's mean for that weekday and month, falling back to its weekday mean,
    then to its overall daily mean.
    """
    next_date = lead("recorded_on").over(
        Window.partitionBy("store_id").orderBy("recorded_on")
    )
    daily_revenue = (
        lines.filter(all_not_null("order_ts"))
        .groupBy("store_id", date_of("order_ts").alias("recorded_on"))
        .agg(sum_money("total_price").alias("revenue"))
        .withColumn("next_on", coalesce(next_date, col("recorded_on") + 1))
        .withColumn("idle", month_index("next_on") - month_index("recorded_on") > 1)
    )
    daily_revenue = materialise(daily_revenue, "recorded-days")
    return (
        _impute_gap_days(daily_revenue)
        .unionByName(_expand_inactive_months(daily_revenue), allowMissingColumns=True)
        .groupBy("store_id", "month_start")
        .agg(
            count("revenue").alias("recorded_days"),
            sum_money("revenue").alias("recorded_revenue"),
            count("assumed").alias("missing_days"),
            sum_or_zero("assumed").alias("assumed_revenue"),
            sum_or_zero("idle_days").alias("idle_days"),
        )
    )
