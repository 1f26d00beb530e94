"""Sales streaming jobs: hourly KPIs, and ingestion of raw point-of-sale exports."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from spokeslice.functions import measures
from spokeslice.functions.wallclock import hour_start
from spokeslice.plans.sales.cleaning import (
    accepted_lines,
    validate_rows,
    get_rejected_rows,
)
from spokeslice.plans.sales.kpis import kpi_summary
from spokeslice.runtime.concurrency import run_concurrently
from spokeslice.runtime.intermediates import cached
from spokeslice.sources.csv_files import MALFORMED_TEXT_COLUMN
from spokeslice.sources.replay import FileFeed
from spokeslice.sources.table_store import TableSpec, TableStore
from spokeslice.sources.tables import LINE_SCHEMA, SCHEMAS
from spokeslice.streaming.runner import run_stream

ORDER_HOURS = TableSpec(
    "order_hours",
    "store_id bigint, hour_start timestamp_ntz, order_id bigint, total_price decimal(28,2), quantity bigint",
    partition_by="hour_start",
)
HOURLY_KPIS = TableSpec(
    "hourly_kpis",
    f"store_id bigint, hour_start timestamp_ntz, {measures.KPI_SCHEMA}",
    partition_by="hour_start",
    key=("store_id", "hour_start"),
)
UNDATED_LINES = TableSpec("undated_lines", LINE_SCHEMA, partition_by="line_id")
CLEAN_LINES = TableSpec(
    "clean_lines",
    "export_row_id bigint, store_id bigint, order_id bigint, order_ts timestamp_ntz, item_name string, "
    "category string, item_size string, quantity bigint, total_price decimal(18,2)",
    partition_by="export_row_id",
)
QUARANTINE = TableSpec(
    "quarantine",
    f"{SCHEMAS['pizza_export']}, {MALFORMED_TEXT_COLUMN} string, reject_reason string",
    partition_by="export_row_id",
)


def _refresh_hourly_kpis(store: TableStore, lines: DataFrame) -> None:
    """Log per-order totals and recompute affected hours from the log, so an order spanning batches is counted once."""
    order_totals = lines.groupBy(
        "store_id", hour_start("order_ts").alias("hour_start"), "order_id"
    ).agg(
        F.sum("total_price").alias("total_price"), F.sum("quantity").alias("quantity")
    )
    appended, partitions = store.append(ORDER_HOURS, order_totals)
    aggregate_hourly = partial(kpi_summary, by=HOURLY_KPIS.key)
    store.recompute(
        HOURLY_KPIS,
        appended,
        store.read(ORDER_HOURS, partitions),
        aggregate_hourly,
        partitions,
    )


def update_hourly_kpis(store: TableStore, lines: DataFrame) -> None:
    """Refresh KPIs for the hours in a batch, and quarantine lines with a null timestamp."""
    has_timestamp = col("order_ts").isNotNull()
    quarantine_undated = partial(
        store.append, UNDATED_LINES, lines.filter(~has_timestamp)
    )
    run_concurrently(
        store.spark,
        partial(_refresh_hourly_kpis, store, lines.filter(has_timestamp)),
        quarantine_undated,
    )


def run_hourly_kpis(
    store: TableStore, lines: FileFeed, every: str | None = None
) -> DataFrame:
    """Incrementally update the five KPIs per store and wall-clock hour, and return the stored table."""
    run_stream(lines.stream(store.spark, LINE_SCHEMA), store, update_hourly_kpis, every)
    return store.read(HOURLY_KPIS)


def route_exports(store: TableStore, export: DataFrame) -> None:
    """Parse and validate a batch once, then append each row to the clean lines table or the quarantine table."""
    with cached(validate_rows(export)) as validated:
        outputs = {
            CLEAN_LINES: accepted_lines(validated),
            QUARANTINE: get_rejected_rows(validated),
        }
        run_concurrently(
            store.spark,
            *[partial(store.append, table, df) for table, df in outputs.items()],
        )


def run_export_intake(
    store: TableStore, exports: FileFeed, every: str | None = None
) -> DataFrame:
    """Ingest point-of-sale exports as they arrive, and return row counts and revenue per store and outcome."""
    run_stream(
        exports.stream(store.spark, SCHEMAS["pizza_export"]),
        store,
        route_exports,
        every,
    )
    accepted = store.read(CLEAN_LINES).select(
        "store_id", lit("accepted").alias("outcome"), "total_price"
    )
    rejected = store.read(QUARANTINE).select(
        "store_id", col("reject_reason").alias("outcome")
    )
    outcomes = accepted.unionByName(rejected, allowMissingColumns=True)
    return outcomes.groupBy("store_id", "outcome").agg(
        count("*").alias("row_count"), measures.total_revenue()
    )
