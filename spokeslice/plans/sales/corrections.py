"""Merge late-arriving corrections into the stored order lines and incrementally refresh daily KPIs.

Deleted lines are kept as tombstones with their deletion timestamp. This makes the merge idempotent and independent
of batching and ordering: an older change that arrives later is superseded by the tombstone.
"""

from collections.abc import Collection
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, lit

from spokeslice.functions import measures
from spokeslice.functions.columns import all_not_null
from spokeslice.functions.wallclock import date_of
from spokeslice.operators.ranking import first_per_group
from spokeslice.plans.sales.kpis import kpi_summary
from spokeslice.runtime.concurrency import run_concurrently
from spokeslice.runtime.intermediates import materialise
from spokeslice.sources.table_store import TableSpec, TableStore
from spokeslice.sources.tables import LINE_SCHEMA, SCHEMAS

OPERATIONS = ("upsert", "delete")

LINES = TableSpec(
    "lines",
    f"{LINE_SCHEMA}, last_change_id bigint, changed_at timestamp_ntz, deleted boolean",
    partition_by="line_id",
    key=("line_id",),
)
QUARANTINED_CHANGES = TableSpec(
    "quarantine",
    SCHEMAS["pizza_corrections"],
    partition_by="change_id",
    key=("change_id",),
)
DAILY_KPIS = TableSpec(
    "daily_kpis",
    f"store_id bigint, order_date date, {measures.KPI_SCHEMA}",
    partition_by="order_date",
    key=("store_id", "order_date"),
)
# Maps each (store, date) to every ``LINES`` partition that has ever held its lines, for partition pruning on refresh.
LINE_PARTITION_INDEX = TableSpec(
    "line_homes",
    "store_id bigint, order_date date, line_partition bigint",
    partition_by="order_date",
)


def _get_latest_versions(versions: DataFrame) -> DataFrame:
    return first_per_group(
        versions, ["line_id"], [desc("changed_at"), desc("last_change_id")]
    )


def _filter_kpi_lines(stored_lines: DataFrame) -> DataFrame:
    valid_lines = stored_lines.filter(
        ~col("deleted") & all_not_null("order_id", "store_id", "order_ts")
    )
    return valid_lines.withColumn("order_date", date_of("order_ts"))


def _update_partition_index(
    store: TableStore, versions: DataFrame
) -> tuple[DataFrame, set[str]]:
    """Index the partitions of these lines. Return the affected (store, date) entries and their date partitions."""
    line_partition = store.partition_of(versions, "line_id").alias("line_partition")
    return store.append(
        LINE_PARTITION_INDEX,
        _filter_kpi_lines(versions).select(*DAILY_KPIS.key, line_partition).distinct(),
    )


def _refresh_days(
    store: TableStore, affected_keys: DataFrame, day_partitions: Collection[str]
) -> None:
    """Recompute daily KPIs from the stored lines, only for the (store, date) pairs in ``affected_keys``."""
    key_columns = list(DAILY_KPIS.key)
    line_partitions = (
        store.read(LINE_PARTITION_INDEX, day_partitions)
        .join(affected_keys, key_columns, "left_semi")
        .select("line_partition")
        .distinct()
    )
    lines = _filter_kpi_lines(
        store.read(
            LINES, {str(row.line_partition) for row in line_partitions.collect()}
        )
    )
    store.recompute(
        DAILY_KPIS,
        affected_keys,
        lines,
        partial(kpi_summary, by=key_columns),
        day_partitions,
    )


def load_lines(
    store: TableStore, lines: DataFrame, with_daily_kpis: bool = False
) -> None:
    """Run the initial load of order lines and, optionally, daily KPIs. Tables that already exist are left unchanged."""
    with store.transaction():
        if not store.has(LINES):
            change_defaults = {
                "last_change_id": lit(None),
                "changed_at": lit(None),
                "deleted": lit(False),
            }
            store.append(LINES, lines.withColumns(change_defaults))
        if with_daily_kpis and not store.has(DAILY_KPIS):
            stored_lines = store.read(LINES)
            daily_kpis = kpi_summary(_filter_kpi_lines(stored_lines), DAILY_KPIS.key)
            run_concurrently(
                store.spark,
                partial(store.append, DAILY_KPIS, daily_kpis),
                partial(_update_partition_index, store, stored_lines),
            )


def _merge_versions(store: TableStore, new_versions: DataFrame) -> None:
    """Upsert changed lines by rewriting their partitions. A date change refreshes KPIs for the old and new days."""
    partitions = store.partitions_of(new_versions, "line_id")
    versions = store.replace_keys(
        LINES, new_versions, new_versions, partitions, combine=_get_latest_versions
    )
    if store.has(DAILY_KPIS):
        _refresh_days(store, *_update_partition_index(store, versions))


def apply_corrections(store: TableStore, changes: DataFrame) -> None:
    """Atomically merge a batch of changes, keeping the latest per line and breaking ties by highest change id.

    Changes with an unknown operation are quarantined. If the daily KPI table exists, it is updated in the same
    commit.
    """
    is_valid_op = col("op").isin(*OPERATIONS)
    versions = (
        changes.filter(is_valid_op)
        .withColumn("deleted", col("op") == "delete")
        .drop("op")
    )
    new_versions = materialise(
        _get_latest_versions(versions.withColumnRenamed("change_id", "last_change_id")),
        "new-versions",
    )
    with store.transaction():
        if not store.has(LINES):
            raise ValueError(f"{store.folder} has no lines to correct; load them first")
        write_quarantine = partial(
            store.append_unseen, QUARANTINED_CHANGES, changes.filter(~is_valid_op)
        )
        run_concurrently(
            store.spark, partial(_merge_versions, store, new_versions), write_quarantine
        )


def read_current_lines(store: TableStore) -> DataFrame:
    """Read the current, non-deleted lines, each with the id of the last change applied to it."""
    return store.read(LINES).filter(~col("deleted")).drop("changed_at", "deleted")


def read_current_daily_kpis(store: TableStore) -> DataFrame:
    """Read the five KPIs for every store and day with at least one non-deleted line."""
    return store.read(DAILY_KPIS)
