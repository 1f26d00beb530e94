from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from spokeslice.sources import table_store
from spokeslice.sources.table_store import Layout, TableSpec, TableStore
from tests.support import assert_rows, make_df

SALES = TableSpec(
    "sales", "shop int, day date, units bigint", partition_by="day", key=("shop", "day")
)
JANUARY, JULY = date(2024, 1, 5), date(2024, 7, 5)
INITIAL_ROWS = [(1, JANUARY, 5), (2, JANUARY, 6), (1, JULY, 7), (1, None, 8)]


@pytest.fixture
def store(spark, tmp_path):
    store = TableStore(spark, tmp_path, Layout(days_per_partition=10, max_pieces=2))
    with store.transaction():
        store.append(SALES, make_df(spark, SALES.schema, INITIAL_ROWS))
    return store


def add_up(sales):
    return sales.groupBy(*SALES.key).agg(F.sum("units").alias("units"))


def test_upsert_rewrites_only_affected_partitions(spark, store):
    folders_before = set(store.folders(SALES))
    snapshot_df = store.read(SALES)
    updates_df = make_df(spark, SALES.schema, [(1, JANUARY, 10), (3, JANUARY, 1)])
    with store.transaction():
        store.upsert(SALES, updates_df, add_up, store.partitions_of(updates_df, "day"))

    assert_rows(
        store.read(SALES), [(1, JANUARY, 15), (3, JANUARY, 1), *INITIAL_ROWS[1:]]
    )
    assert len(folders_before & set(store.folders(SALES))) == 2
    assert store.unused_folders(SALES) == sorted(
        folders_before - set(store.folders(SALES))
    )
    assert_rows(snapshot_df, INITIAL_ROWS)


def test_replace_keys_deletes_keys_without_replacement_rows(spark, store):
    deletes_df = make_df(spark, SALES.schema, [(1, JULY, 0)])
    with store.transaction():
        store.replace_keys(
            SALES,
            deletes_df,
            deletes_df.limit(0),
            store.partitions_of(deletes_df, "day"),
        )
    assert_rows(store.read(SALES), [row for row in INITIAL_ROWS if row[1] != JULY])


def test_replaced_rows_are_merged_with_updates_and_left_for_cleanup(spark, store):
    folders_before = set(store.folders(SALES))
    new_rows = [(1, JANUARY, 10), (3, JANUARY, 1)]
    updates_df = make_df(spark, SALES.schema, new_rows)
    with store.transaction():
        candidates_df = store.replace_keys(
            SALES,
            updates_df,
            updates_df,
            store.partitions_of(updates_df, "day"),
            combine=add_up,
        )

    assert_rows(candidates_df, [INITIAL_ROWS[0], *new_rows])
    assert_rows(
        store.read(SALES), [(1, JANUARY, 15), (3, JANUARY, 1), *INITIAL_ROWS[1:]]
    )
    assert_rows(
        spark.read.parquet(*set(store.unused_folders(SALES)) - folders_before),
        INITIAL_ROWS[:1],
    )


@pytest.mark.parametrize("max_broadcast_keys", [0, 2])
def test_recomputes_only_changed_keys_with_or_without_broadcast(
    spark, store, monkeypatch, max_broadcast_keys
):
    monkeypatch.setattr(table_store, "MAX_BROADCAST_KEYS", max_broadcast_keys)
    changed_df = make_df(
        spark, SALES.schema, [(1, JANUARY, 0), (1, JANUARY, 0), (1, JULY, 0)]
    )
    source_df = make_df(
        spark, SALES.schema, [(1, JANUARY, 1), (1, JANUARY, 2), (2, JANUARY, 100)]
    )

    def check_and_aggregate(sales):
        assert_rows(sales, [(1, JANUARY, 1), (1, JANUARY, 2)])
        return add_up(sales)

    with store.transaction():
        store.recompute(
            SALES,
            changed_df,
            source_df,
            check_and_aggregate,
            store.partitions_of(changed_df, "day"),
        )
    assert_rows(store.read(SALES), [(1, JANUARY, 3), (2, JANUARY, 6), (1, None, 8)])


def test_interrupted_transaction_rolls_back(spark, store):
    with pytest.raises(InterruptedError), store.transaction():
        store.replace(SALES, make_df(spark, SALES.schema, [(9, JULY, 9)]))
        assert_rows(TableStore(spark, store.folder).read(SALES), INITIAL_ROWS)
        raise InterruptedError
    assert_rows(store.read(SALES), INITIAL_ROWS)


def test_concurrent_commit_fails_without_overwriting_first_commit(spark, store):
    with pytest.raises(FileExistsError), store.transaction():
        concurrent_writer = TableStore(spark, store.folder)
        with concurrent_writer.transaction():
            concurrent_writer.append(
                SALES, make_df(spark, SALES.schema, [(4, JULY, 4)])
            )
    assert_rows(store.read(SALES), [*INITIAL_ROWS, (4, JULY, 4)])


def test_repeated_appends_are_compacted(spark, store):
    new_rows = [(shop, JULY, 1) for shop in range(10, 14)]
    for row in new_rows:
        with store.transaction():
            store.append(SALES, make_df(spark, SALES.schema, [row]))
    assert_rows(store.read(SALES), INITIAL_ROWS + new_rows)
    assert len(store.folders(SALES)) <= 2 + store.layout.max_pieces


def test_append_unseen_deduplicates_and_skips_existing_keys(spark, store):
    incoming_df = make_df(
        spark, SALES.schema, [(1, JULY, 7), (2, JULY, 1), (2, JULY, 1)]
    )
    with store.transaction():
        appended_df, _ = store.append_unseen(SALES, incoming_df)
    assert_rows(appended_df, [(2, JULY, 1)])
    assert_rows(store.read(SALES), [*INITIAL_ROWS, (2, JULY, 1)])


def test_reopened_store_keeps_layout_from_first_commit(spark, store):
    assert (
        TableStore(spark, Path(store.folder), Layout(days_per_partition=1)).layout
        == store.layout
    )


def test_partition_count_and_size_scale_with_row_count():
    small = Layout.for_rows(10**6)
    large = Layout.for_rows(10**12)
    assert large.days_per_partition == 1 < small.days_per_partition
    assert (
        small.ids_per_partition < large.ids_per_partition
        and 10**12 / large.ids_per_partition < large.max_partitions
    )
