"""Streaming job entry points: each replays its input from a data directory as a feed and returns the stored result."""

from pyspark.sql import DataFrame, SparkSession

from spokeslice.runtime.folders import get_unique_work_path
from spokeslice.sources.replay import replay_as_feed
from spokeslice.sources.table_store import Layout, TableStore
from spokeslice.sources.tables import read_table, read_tables
from spokeslice.streaming import bikes, customers, monitoring, reviews, sales


def _prepare_backfill(
    spark: SparkSession, data_dir: str, *names: str, fmt: str = "parquet"
) -> tuple:
    """Return a new table store sized for the named tables, followed by one replay feed per table."""
    tables = [(df, df.count()) for df in read_tables(spark, data_dir, *names)]
    store = TableStore(
        spark,
        get_unique_work_path(spark, "store"),
        Layout.for_rows(sum(count for _, count in tables)),
    )
    return store, *[
        replay_as_feed(df, count, get_unique_work_path(spark, "feed"), fmt=fmt)
        for df, count in tables
    ]


def stream_pizza_hourly_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the five sales KPIs per store and hour from the order line stream."""
    return sales.run_hourly_kpis(*_prepare_backfill(spark, data_dir, "pizza_lines"))


def stream_pizza_export_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest point-of-sale exports as a CSV stream and count accepted and rejected rows per store."""
    return sales.run_export_intake(
        *_prepare_backfill(spark, data_dir, "pizza_export", fmt="csv")
    )


def stream_bike_daily_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily rides and weather from the stream of hourly readings and their revisions."""
    return bikes.run_daily_rides(*_prepare_backfill(spark, data_dir, "bike_hours"))


def stream_scheme_departures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count departures per scheme in one-hour sliding windows, excluding duplicate and overdue records."""
    stations = read_table(spark, data_dir, "bike_stations")
    return bikes.run_departures(
        *_prepare_backfill(spark, data_dir, "bike_trips"), stations
    )


def stream_customer_lapses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect customer inactivity gaps of more than 90 days from the order line stream."""
    return customers.run_lapses(*_prepare_backfill(spark, data_dir, "pizza_lines"))


def stream_review_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sentiment per store and week, flagging weeks in which most reviews are negative."""
    terms = read_table(spark, data_dir, "review_terms")
    return reviews.run_alerts(
        *_prepare_backfill(spark, data_dir, "diner_reviews"), terms
    )


def stream_review_order_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the review and order streams to check whether each review follows a purchase by the same customer."""
    return reviews.run_order_match(
        *_prepare_backfill(spark, data_dir, "diner_reviews", "pizza_lines")
    )


def stream_trip_feed_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute arrival latency per hour of receipt from the trip stream."""
    return monitoring.run_feed_delays(*_prepare_backfill(spark, data_dir, "bike_trips"))
