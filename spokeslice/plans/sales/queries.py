"""Sales queries over the tables in a data directory. Queries that write output use a unique work directory."""

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import collect_set, trunc

from spokeslice.functions import measures
from spokeslice.functions.wallclock import Period, date_of
from spokeslice.operators import profiling, timelines
from spokeslice.plans.sales import (
    annual_report,
    baskets,
    bridge,
    cleaning,
    completeness,
    corrections,
    estimates,
    findings,
    forecast,
    items,
    kpis,
    monthly_extract,
    orders,
    pricing,
    promotions,
    sensitivity,
    star_schema,
    timing,
)
from spokeslice.runtime.folders import get_unique_work_path
from spokeslice.runtime.intermediates import repartition_for_parallelism
from spokeslice.sources.csv_files import RECORDS_PER_DELIVERED_FILE, write_csv
from spokeslice.sources.extracts import write_table
from spokeslice.sources.replay import split_into_batches
from spokeslice.sources.table_store import Layout, TableStore
from spokeslice.sources.tables import literal_table, read_table, read_tables

REPORTING_YEAR = Period(date(2024, 1, 1))
PREVIOUS_YEAR = Period(date(2023, 1, 1))
FORECAST_START = date(2024, 11, 1)


def _read_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "pizza_lines")


def reporting_year_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order lines for the reporting year."""
    return timelines.filter_period(
        _read_lines(spark, data_dir),
        "order_ts",
        REPORTING_YEAR.start,
        REPORTING_YEAR.months,
    )


def total_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sum of all line totals."""
    return _read_lines(spark, data_dir).agg(measures.total_revenue())


def total_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of pizzas sold."""
    return _read_lines(spark, data_dir).agg(measures.total_units())


def total_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of orders placed."""
    return _read_lines(spark, data_dir).agg(measures.total_orders())


def avg_order_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average revenue per order."""
    return _read_lines(spark, data_dir).agg(measures.avg_order_value())


def avg_units_per_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average number of pizzas per order."""
    return _read_lines(spark, data_dir).agg(measures.avg_units_per_order())


def pizza_kpi_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five sales KPIs over all order lines as a single row."""
    return kpis.kpi_summary(_read_lines(spark, data_dir))


def store_kpi_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five sales KPIs per store."""
    return kpis.kpi_summary(_read_lines(spark, data_dir), by=["store_id"])


def sales_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the KPIs overall and by item, category, size, weekday and month."""
    return kpis.sales_report(_read_lines(spark, data_dir))


def pizza_sales_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of revenue and orders for each category and each size."""
    return kpis.compute_sales_mix(_read_lines(spark, data_dir))


def sales_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue, units and orders per category, with their shares."""
    sales_mix = kpis.compute_sales_mix(_read_lines(spark, data_dir), ["category"])
    return sales_mix.drop("dimension").withColumnRenamed("member", "category")


def sales_by_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue, units and orders per size, with their shares."""
    sales_mix = kpis.compute_sales_mix(_read_lines(spark, data_dir), ["size"])
    return sales_mix.drop("dimension").withColumnRenamed("member", "item_size")


def pizza_dashboard_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the KPI cube over store, month, category and size."""
    return write_table(
        kpis.build_dashboard_cube(
            repartition_for_parallelism(_read_lines(spark, data_dir))
        ),
        get_unique_work_path(spark, "dashboard"),
        "cube",
    )


def pizza_trailing_year_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trailing twelve-month KPIs per category as of each month end."""
    return kpis.compute_trailing_kpis(_read_lines(spark, data_dir))


def pizza_key_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the reporting year's best and worst pizzas, peak days and months, and top category and size."""
    key_findings = findings.compute_key_findings(reporting_year_lines(spark, data_dir))
    return write_table(
        key_findings, get_unique_work_path(spark, "key-findings"), "findings"
    )


def pizza_yearly_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return findings for each calendar year with sales, with prior-year results for its top and bottom performers."""
    lines, menu = read_tables(spark, data_dir, "pizza_lines", "pizza_menu")
    year_starts = lines.agg(collect_set(trunc(date_of("order_ts"), "year"))).first()[0]
    output_dir = get_unique_work_path(spark, "yearly-reviews")
    reviews = [
        findings.run_yearly_review(lines, menu, start, output_dir)
        for start in sorted(year_starts)
    ]
    return reduce(
        DataFrame.union, reviews, literal_table(spark, [], findings.REVIEW_SCHEMA)
    )


def pizza_revenue_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each store's year-over-year revenue change into volume, mix, price and product range effects."""
    return bridge.build_revenue_bridge(
        _read_lines(spark, data_dir), PREVIOUS_YEAR, REPORTING_YEAR
    )


def pizza_assumption_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reporting year's KPIs and best and worst pizza under five data cleaning scenarios."""
    return sensitivity.compute_assumption_sensitivity(
        reporting_year_lines(spark, data_dir)
    )


def pizza_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the dashboard's star schema and return the fact table joined to the calendar and article dimensions."""
    tables = read_tables(spark, data_dir, "pizza_lines", "pizza_menu")
    return star_schema.run_star_schema(
        *tables, get_unique_work_path(spark, "star-schema")
    )


def pizza_annual_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the annual report end to end, starting from point-of-sale (POS) exports staged as CSV files."""
    export_dir = get_unique_work_path(spark, "till-exports")
    write_csv(
        read_table(spark, data_dir, "pizza_export"),
        export_dir,
        maxRecordsPerFile=RECORDS_PER_DELIVERED_FILE,
    )
    return annual_report.run_annual_report(
        spark,
        export_dir,
        get_unique_work_path(spark, "annual-report"),
        REPORTING_YEAR.start,
    )


def orders_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders per day of the week."""
    return timing.count_orders_by_weekday(_read_lines(spark, data_dir))


def orders_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders per month of the year."""
    return timing.count_orders_by_month(_read_lines(spark, data_dir))


def pizza_seasonal_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each month's seasonal index, adjusted for month length, data gaps and store openings."""
    return timing.seasonal_index(_read_lines(spark, data_dir))


def pizza_orders_by_daypart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders per weekday and daypart."""
    return timing.count_orders_by_daypart(_read_lines(spark, data_dir))


def pizza_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each store's monthly revenue with month-over-month and year-over-year comparisons."""
    return timing.compute_monthly_trend(_read_lines(spark, data_dir))


def pizza_store_peak_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the peak 60-minute kitchen load per store and month."""
    return timing.compute_store_peak_load(_read_lines(spark, data_dir))


def top_items_by_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pizza with the highest revenue."""
    return items.rank_items(_read_lines(spark, data_dir), "revenue")


def bottom_items_by_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pizza with the lowest revenue."""
    return items.rank_items(_read_lines(spark, data_dir), "revenue", ascending=True)


def top_items_by_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pizza with the most units sold."""
    return items.rank_items(_read_lines(spark, data_dir), "units")


def bottom_items_by_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pizza with the fewest units sold."""
    return items.rank_items(_read_lines(spark, data_dir), "units", ascending=True)


def top_items_by_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pizza that appears in the most orders."""
    return items.rank_items(_read_lines(spark, data_dir), "orders")


def bottom_items_by_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pizza that appears in the fewest orders."""
    return items.rank_items(_read_lines(spark, data_dir), "orders", ascending=True)


def pizza_best_worst_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five best and five worst sellers by revenue, units and orders, including ties."""
    return items.get_best_and_worst_sellers(_read_lines(spark, data_dir))


def pizza_store_best_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three sellers per store and month, with their previous month's rank."""
    return items.get_store_best_sellers(_read_lines(spark, data_dir))


def pizza_menu_pareto(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign menu items to ABC tiers by their share of the reporting year's revenue."""
    return items.assign_abc_tiers(
        reporting_year_lines(spark, data_dir), read_table(spark, data_dir, "pizza_menu")
    )


def pizza_lasting_underperformers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find menu items that stay in the bottom five for at least three months."""
    return items.find_persistent_underperformers(
        *read_tables(spark, data_dir, "pizza_lines", "pizza_menu")
    )


def pizza_items_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the association lift for pairs of pizzas ordered together."""
    return baskets.compute_item_pair_associations(_read_lines(spark, data_dir))


def pizza_frequent_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets of any length among pizzas ordered together."""
    return baskets.find_frequent_itemsets(_read_lines(spark, data_dir))


def pizza_phase_out_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the orders and revenue at risk if a pizza is removed from the menu."""
    return baskets.compute_phase_out_impact(_read_lines(spark, data_dir))


def pizza_order_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a fact table with one row per order, reconciled against the order lines."""
    return orders.write_order_facts(
        _read_lines(spark, data_dir), get_unique_work_path(spark, "order-facts")
    )


def pizza_order_value_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact order value percentiles per store and chain-wide."""
    return orders.compute_order_value_percentiles(_read_lines(spark, data_dir))


def pizza_promo_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each promotion's daily orders with a baseline of preceding non-promotional days."""
    return promotions.compute_promo_lift(
        *read_tables(spark, data_dir, "pizza_promos", "pizza_lines")
    )


def pizza_list_price_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile recorded revenue with list prices per store and month."""
    return pricing.reconcile_with_list_prices(
        *read_tables(spark, data_dir, "pizza_lines", "pizza_menu")
    )


def pizza_price_change_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the change in each article's sales share after a price change."""
    return pricing.compute_price_change_effect(
        *read_tables(spark, data_dir, "pizza_lines", "pizza_menu")
    )


def pizza_unrecorded_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate unrecorded revenue on days with no data, per store and month."""
    return completeness.estimate_unrecorded_revenue(_read_lines(spark, data_dir))


def pizza_lines_combined(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the database and legacy POS order lines, normalising names to match the menu."""
    return completeness.union_line_sources(
        *read_tables(spark, data_dir, "pizza_lines", "pizza_export", "pizza_menu")
    )


def chain_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find date ranges in the reporting year with no data for any store."""
    return timelines.coverage_gaps(
        _read_lines(spark, data_dir),
        "order_ts",
        REPORTING_YEAR.start,
        REPORTING_YEAR.end,
    )


def pizza_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find date ranges in the reporting year with no data, per store and chain-wide."""
    lines = _read_lines(spark, data_dir)
    return timelines.coverage_gaps(
        lines, "order_ts", REPORTING_YEAR.start, REPORTING_YEAR.end, by=["store_id"]
    )


def clean_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the POS exports into typed order lines, with a rejection reason for each invalid row. Writes no output."""
    return cleaning.clean_sales(read_table(spark, data_dir, "pizza_export"))


def pizza_export_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the POS exports into a typed table and a quarantine table, and return each row's validation result."""
    export = read_table(spark, data_dir, "pizza_export")
    clean, quarantined = cleaning.write_clean_lines(
        export, get_unique_work_path(spark, "clean-export")
    )
    return clean.unionByName(
        cleaning.clean_sales(quarantined), allowMissingColumns=True
    )


def pizza_lines_csv_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the reporting year's order lines to monthly CSV folders and read them back."""
    return monthly_extract.export_months(
        _read_lines(spark, data_dir),
        get_unique_work_path(spark, "months"),
        REPORTING_YEAR.start,
    )


def _build_corrected_store(
    spark: SparkSession, data_dir: str, with_daily_kpis: bool
) -> TableStore:
    lines = _read_lines(spark, data_dir)
    store = TableStore(
        spark,
        get_unique_work_path(spark, "corrected-lines"),
        Layout.for_rows(lines.count()),
    )
    corrections.load_lines(store, lines, with_daily_kpis)
    for batch in split_into_batches(
        read_table(spark, data_dir, "pizza_corrections"), "change_id"
    ):
        corrections.apply_corrections(store, batch)
    return store


def pizza_corrections_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all corrections in batches and return the resulting order lines."""
    return corrections.read_current_lines(
        _build_corrected_store(spark, data_dir, with_daily_kpis=False)
    )


def pizza_daily_kpis_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored daily KPIs after incrementally refreshing the days affected by each correction batch."""
    return corrections.read_current_daily_kpis(
        _build_corrected_store(spark, data_dir, with_daily_kpis=True)
    )


def approx_orders_and_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct orders and customers by store and month from persisted sketches."""
    sketches = estimates.build_monthly_sketches(_read_lines(spark, data_dir))
    return estimates.merge_sketches(
        write_table(sketches, get_unique_work_path(spark, "sketches"), "monthly")
    )


def approx_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate rolling 30-day and 90-day active customers for each day."""
    return estimates.estimate_active_customers(_read_lines(spark, data_dir))


def approx_sales_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the completeness and approximate distinct count of each order line column."""
    return profiling.approx_profile(_read_lines(spark, data_dir))


def pizza_orders_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each store's daily orders over a four-week horizon."""
    return forecast.run_forecast(
        _read_lines(spark, data_dir),
        get_unique_work_path(spark, "forecast"),
        FORECAST_START,
    )
