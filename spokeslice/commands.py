"""Entry points for scheduled jobs, which read input paths and write output directories. Inputs are Parquet unless noted."""

import inspect
from datetime import date

from pyspark.sql import SparkSession

from spokeslice.catalogue import discover_queries
from spokeslice.functions.wallclock import Period
from spokeslice.plans.bikes import deliveries, preparation, readings, usage_report
from spokeslice.plans.customers import campaigns, churn_models, churn_scoring
from spokeslice.plans.reviews import sentiment
from spokeslice.plans.sales import (
    annual_report,
    corrections,
    findings,
    forecast,
    monthly_extract,
    star_schema,
)
from spokeslice.runtime.folders import join_path
from spokeslice.runtime.session import overridden
from spokeslice.sources.extracts import write_extract, write_table
from spokeslice.sources.replay import FileFeed
from spokeslice.sources.table_store import Layout, TableStore
from spokeslice.sources.tables import CHECK_TABLES_SETTING, read_validated_parquet
from spokeslice.streaming import bikes as bike_streams
from spokeslice.streaming import customers as customer_streams
from spokeslice.streaming import monitoring
from spokeslice.streaming import reviews as review_streams
from spokeslice.streaming import sales as sales_streams


def queries(spark: SparkSession) -> None:
    """List the queries available to the query command."""
    for name, query_fn in discover_queries().items():
        print(f"{name:34}{inspect.getdoc(query_fn)}")


def query(
    spark: SparkSession,
    name: str,
    data_dir: str,
    output_dir: str | None = None,
    fmt: str = "parquet",
) -> None:
    """Run a query against a data directory, validating the schema of each table it reads.

    Shows the first rows or, given an output directory, writes the full result to a subdirectory named after the query.
    """
    queries_by_name = discover_queries()
    if name not in queries_by_name:
        raise SystemExit(
            f"there is no analysis {name!r}; the queries command lists them"
        )
    with overridden(spark, CHECK_TABLES_SETTING, "true"):
        result_df = queries_by_name[name](spark, data_dir)
    if output_dir is None:
        result_df.show(truncate=False)
    else:
        write_extract(result_df, join_path(output_dir, name), fmt)


def bike_archive_extract(
    spark: SparkSession, input_dir: str, output_dir: str, fmt: str = "parquet"
) -> None:
    """Build the bike dashboard extract from a directory of ZIP archives, as parquet or csv."""
    deliveries.run_archive_extract(spark, input_dir, output_dir, fmt)


def bike_hours_extract(
    spark: SparkSession, hours: str, output_dir: str, fmt: str = "parquet"
) -> None:
    """Build the bike dashboard extract from the raw hourly table, as parquet or csv."""
    preparation.run_hours_extract(spark, hours, output_dir, fmt)


def bike_hours_validation(spark: SparkSession, hours: str, output_dir: str) -> None:
    """Split the raw hourly readings into valid and quarantined records."""
    readings.run_validation(
        read_validated_parquet(spark, hours, "bike_hours"), output_dir
    )


def bike_archive_load(spark: SparkSession, archives: str, store_dir: str) -> None:
    """Upsert the archives that have not been loaded yet into the stored hourly table."""
    deliveries.load_delivery(
        TableStore(spark, store_dir),
        read_validated_parquet(spark, archives, "bike_archives"),
    )


def bike_usage_report(
    spark: SparkSession, trips: str, stations: str, output_dir: str
) -> None:
    """Report the peak hour and top route for each bike-share scheme."""
    tables = read_validated_parquet(spark, trips, "bike_trips"), read_validated_parquet(
        spark, stations, "bike_stations"
    )
    usage_report.run_usage_report(*tables, output_dir)


def sales_annual_report(
    spark: SparkSession, input_dir: str, output_dir: str, start: date
) -> None:
    """Clean a directory of point-of-sale CSV exports and report on the twelve months from the start date."""
    annual_report.run_annual_report(spark, input_dir, output_dir, start)


def sales_yearly_review(
    spark: SparkSession, lines: str, menu: str, output_dir: str, start: date
) -> None:
    """Write the findings, menu tiers and data gaps for the twelve months from the start date."""
    tables = read_validated_parquet(
        spark, lines, "pizza_lines"
    ), read_validated_parquet(spark, menu, "pizza_menu")
    findings.run_yearly_review(*tables, start, output_dir)


def sales_star_schema(
    spark: SparkSession, lines: str, menu: str, output_dir: str
) -> None:
    """Build the fact table and the date and product dimensions for the sales dashboard."""
    tables = read_validated_parquet(
        spark, lines, "pizza_lines"
    ), read_validated_parquet(spark, menu, "pizza_menu")
    star_schema.run_star_schema(*tables, output_dir)


def sales_monthly_extract(
    spark: SparkSession, lines: str, output_dir: str, start: date, months: int = 12
) -> None:
    """Export order lines as CSV partitioned by month, leaving other months untouched."""
    monthly_extract.export_months(
        read_validated_parquet(spark, lines, "pizza_lines"), output_dir, start, months
    )


def sales_load(
    spark: SparkSession, lines: str, store_dir: str, daily_kpis: bool = False
) -> None:
    """Load order lines, and optionally their daily KPIs, into the table store so corrections can be merged in."""
    lines_df = read_validated_parquet(spark, lines, "pizza_lines")
    corrections.load_lines(
        TableStore(spark, store_dir, Layout.for_rows(lines_df.count())),
        lines_df,
        daily_kpis,
    )


def sales_corrections(spark: SparkSession, changes: str, store_dir: str) -> None:
    """Merge a batch of corrections into the stored order lines and refresh the affected days."""
    corrections.apply_corrections(
        TableStore(spark, store_dir),
        read_validated_parquet(spark, changes, "pizza_corrections"),
    )


def sales_forecast(
    spark: SparkSession, lines: str, output_dir: str, start: date, days: int = 28
) -> None:
    """Forecast daily orders per store from the start date."""
    forecast.run_forecast(
        read_validated_parquet(spark, lines, "pizza_lines"), output_dir, start, days
    )


def churn_study(
    spark: SparkSession,
    lines: str,
    diners: str,
    output_dir: str,
    cutoff: date,
    horizon_months: int = 12,
) -> None:
    """Train, save and evaluate a churn model on data as of the cutoff, and score every customer."""
    tables = read_validated_parquet(
        spark, lines, "pizza_lines"
    ), read_validated_parquet(spark, diners, "diners")
    churn_models.run_churn_study(*tables, Period(cutoff, horizon_months), output_dir)


def churn_train(
    spark: SparkSession,
    lines: str,
    diners: str,
    model_dir: str,
    cutoff: date,
    horizon_months: int = 6,
) -> None:
    """Train a churn model on data as of the cutoff and save it for later scoring."""
    tables = read_validated_parquet(
        spark, lines, "pizza_lines"
    ), read_validated_parquet(spark, diners, "diners")
    churn_scoring.train_churn_model(*tables, Period(cutoff, horizon_months), model_dir)


def churn_score(
    spark: SparkSession,
    lines: str,
    diners: str,
    model_dir: str,
    as_of: date,
    output_dir: str,
) -> None:
    """Rank customers as of a given date with a saved churn model, without retraining it."""
    tables = read_validated_parquet(
        spark, lines, "pizza_lines"
    ), read_validated_parquet(spark, diners, "diners")
    churn_scoring.score_with_saved_model(*tables, model_dir, as_of, output_dir)


def buyer_sample(
    spark: SparkSession,
    lines: str,
    diners: str,
    output_dir: str,
    seed: int,
    per_item: int = 30,
) -> None:
    """Sample buyers of each pizza for survey invitations."""
    tables = read_validated_parquet(
        spark, lines, "pizza_lines"
    ), read_validated_parquet(spark, diners, "diners")
    write_table(
        campaigns.sample_buyers(*tables, seed, per_item), output_dir, "invitations"
    )


def sentiment_report(
    spark: SparkSession, reviews: str, terms: str, output_dir: str
) -> None:
    """Score each review against a lexicon and report sentiment per pizza."""
    tables = read_validated_parquet(
        spark, reviews, "diner_reviews"
    ), read_validated_parquet(spark, terms, "review_terms")
    sentiment.run_sentiment_report(*tables, output_dir)


def stream_hourly_kpis(
    spark: SparkSession, lines_dir: str, store_dir: str, every: str | None = None
) -> None:
    """Update hourly sales KPIs per store as order line files arrive."""
    sales_streams.run_hourly_kpis(
        TableStore(spark, store_dir), FileFeed(lines_dir), every
    )


def stream_export_intake(
    spark: SparkSession, exports_dir: str, store_dir: str, every: str | None = None
) -> None:
    """Route point-of-sale CSV exports to the clean table or to quarantine as they arrive."""
    sales_streams.run_export_intake(
        TableStore(spark, store_dir), FileFeed(exports_dir, fmt="csv"), every
    )


def stream_daily_rides(
    spark: SparkSession, hours_dir: str, store_dir: str, every: str | None = None
) -> None:
    """Update daily ride and weather aggregates as hourly reading files arrive."""
    bike_streams.run_daily_rides(
        TableStore(spark, store_dir), FileFeed(hours_dir), every
    )


def stream_departures(
    spark: SparkSession,
    trips_dir: str,
    stations: str,
    store_dir: str,
    every: str | None = None,
) -> None:
    """Update departure counts over a one-hour sliding window as trip files arrive."""
    stations_df = read_validated_parquet(spark, stations, "bike_stations")
    bike_streams.run_departures(
        TableStore(spark, store_dir), FileFeed(trips_dir), stations_df, every
    )


def stream_feed_delays(
    spark: SparkSession, trips_dir: str, store_dir: str, every: str | None = None
) -> None:
    """Monitor the arrival latency of records in incoming trip files."""
    monitoring.run_feed_delays(TableStore(spark, store_dir), FileFeed(trips_dir), every)


def stream_lapses(
    spark: SparkSession, lines_dir: str, store_dir: str, every: str | None = None
) -> None:
    """Update the table of long customer inactivity periods as order line files arrive."""
    customer_streams.run_lapses(
        TableStore(spark, store_dir), FileFeed(lines_dir), every
    )


def stream_review_alerts(
    spark: SparkSession,
    reviews_dir: str,
    terms: str,
    store_dir: str,
    every: str | None = None,
) -> None:
    """Flag weeks in which a store's reviews are mostly negative as review files arrive."""
    lexicon_df = read_validated_parquet(spark, terms, "review_terms")
    review_streams.run_alerts(
        TableStore(spark, store_dir), FileFeed(reviews_dir), lexicon_df, every
    )


def stream_order_match(
    spark: SparkSession,
    reviews_dir: str,
    lines_dir: str,
    store_dir: str,
    every: str | None = None,
) -> None:
    """Join reviews to their authors' purchases as files arrive on either stream."""
    review_streams.run_order_match(
        TableStore(spark, store_dir), FileFeed(reviews_dir), FileFeed(lines_dir), every
    )
