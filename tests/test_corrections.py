from decimal import Decimal

import pytest

from spokeslice.plans.sales import corrections, queries
from spokeslice.sources.table_store import Layout, TableStore
from spokeslice.sources.tables import read_table, table_path
from tests.support import (
    assert_rows,
    assert_same_table,
    parse_timestamp,
    with_read_counter,
    expected_result,
    make_df,
    collect_rows,
    read_parquet_records,
)


def line(line_id, order_ts):
    return {
        "line_id": line_id,
        "order_id": line_id,
        "store_id": 1,
        "order_ts": parse_timestamp(order_ts),
        "total_price": Decimal(10),
    }


def test_result_is_unaffected_by_batch_order_replays_and_failures(
    spark, data_dirs, tmp_path, monkeypatch
):
    data_dir = data_dirs["awkward"]
    changes = sorted(
        read_parquet_records(table_path(data_dir, "pizza_corrections")),
        key=lambda change: change["changed_at"],
    )
    newer_batch, older_batch = (
        make_df(spark, "pizza_corrections", batch)
        for batch in (changes[100:], changes[:140])
    )
    store = TableStore(
        spark, tmp_path, Layout(days_per_partition=200, ids_per_partition=200)
    )
    corrections.load_lines(
        store, read_table(spark, data_dir, "pizza_lines"), with_daily_kpis=True
    )
    corrections.apply_corrections(store, newer_batch)

    rows_before_failure = collect_rows(corrections.read_current_lines(store))
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(corrections, "_refresh_days", lambda *_: 1 / 0)
        corrections.apply_corrections(store, older_batch)
    store = TableStore(spark, tmp_path)
    assert_rows(corrections.read_current_lines(store), rows_before_failure)

    corrections.load_lines(
        store, read_table(spark, data_dir, "pizza_lines"), with_daily_kpis=True
    )
    for batch in (older_batch, newer_batch):
        corrections.apply_corrections(store, batch)
    lines = corrections.read_current_lines(store)
    daily_kpis = corrections.read_current_daily_kpis(store)
    assert_same_table(
        lines.toArrow(), expected_result(queries.pizza_corrections_merge, data_dir)
    )
    assert_same_table(
        daily_kpis.toArrow(),
        expected_result(queries.pizza_daily_kpis_refresh, data_dir),
    )
    invalid_change_ids = {
        (change["change_id"],)
        for change in changes
        if change["op"] not in corrections.OPERATIONS
    }
    assert_rows(
        store.read(corrections.QUARANTINED_CHANGES).select("change_id"),
        invalid_change_ids,
    )


def test_date_change_drops_empty_day_and_rewrites_only_affected_partitions(
    spark, tmp_path
):
    store = TableStore(
        spark, tmp_path, Layout(days_per_partition=1, ids_per_partition=10)
    )
    initial_lines = [
        line(1, "2024-01-01"),
        line(50, "2024-02-01"),
        line(90, "2024-03-01"),
    ]
    corrections.load_lines(
        store, make_df(spark, "pizza_lines", initial_lines), with_daily_kpis=True
    )
    initial_dirs = {
        *store.folders(corrections.LINES),
        *store.folders(corrections.DAILY_KPIS),
    }

    date_change = {
        "change_id": 1,
        "changed_at": parse_timestamp("2024-04-01"),
        "op": "upsert",
        **line(1, "2024-02-01"),
    }
    corrections.apply_corrections(
        store, make_df(spark, "pizza_corrections", [date_change])
    )

    daily_kpis = corrections.read_current_daily_kpis(store).selectExpr(
        "string(order_date)", "revenue", "orders"
    )
    assert_rows(daily_kpis, [("2024-02-01", 20, 2), ("2024-03-01", 10, 1)])
    assert len(initial_dirs.intersection(store.folders(corrections.LINES))) == 2
    assert len(initial_dirs.intersection(store.folders(corrections.DAILY_KPIS))) == 1


def test_batch_scans_lines_once_for_merge_and_once_for_aggregation(
    spark, tmp_path, monkeypatch
):
    store = TableStore(spark, tmp_path)
    rows_read = spark.sparkContext.accumulator(0)
    initial_lines = [line(line_id, "2024-01-01") for line_id in range(100)]
    corrections.load_lines(
        store, make_df(spark, "pizza_lines", initial_lines), with_daily_kpis=True
    )

    def read_with_counter(table, partitions=None):
        df = TableStore.read(store, table, partitions)
        return with_read_counter(df, rows_read) if table is corrections.LINES else df

    monkeypatch.setattr(store, "read", read_with_counter)
    date_change = {
        "change_id": 1,
        "changed_at": parse_timestamp("2024-04-01"),
        "op": "upsert",
        **line(1, "2024-02-01"),
    }
    corrections.apply_corrections(
        store, make_df(spark, "pizza_corrections", [date_change])
    )

    assert rows_read.value == 2 * len(initial_lines)
    assert_rows(
        corrections.read_current_daily_kpis(store).select("revenue", "orders"),
        [(990, 99), (10, 1)],
    )


def test_lines_with_duplicate_or_null_ids_are_preserved_unless_matched_by_change(
    spark, tmp_path
):
    store = TableStore(spark, tmp_path, Layout(ids_per_partition=10))
    initial_lines = [
        line(1, "2024-01-01"),
        line(2, "2024-01-02"),
        {**line(3, "2024-01-03"), "line_id": None},
    ] * 2
    corrections.load_lines(
        store, make_df(spark, "pizza_lines", initial_lines), with_daily_kpis=True
    )

    upserts = [
        line(1, "2024-01-02"),
        {**line(4, "2024-01-03"), "line_id": None},
        line(50, "2024-01-05"),
    ]
    changes = [
        {"change_id": change_id, "op": "upsert", **values}
        for change_id, values in enumerate(upserts)
    ]
    for batch in (changes[:2], [], changes[2:]):
        corrections.apply_corrections(store, make_df(spark, "pizza_corrections", batch))

    lines = corrections.read_current_lines(store).select("line_id", "order_id")
    assert_rows(
        lines, [(1, 1), (2, 2), (2, 2), (None, 3), (None, 3), (None, 4), (50, 50)]
    )
    daily_kpis = corrections.read_current_daily_kpis(store).selectExpr(
        "string(order_date)", "revenue", "orders"
    )
    assert_rows(
        daily_kpis,
        [("2024-01-02", 30, 2), ("2024-01-03", 30, 2), ("2024-01-05", 10, 1)],
    )


def test_corrections_require_initial_load(spark, tmp_path):
    with pytest.raises(ValueError, match="load them first"):
        corrections.apply_corrections(
            TableStore(spark, tmp_path), make_df(spark, "pizza_corrections", [])
        )
