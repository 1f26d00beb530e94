"""Tests for streaming jobs with out-of-order input, injected failures and restarts."""

import os
import random
from concurrent.futures import ThreadPoolExecutor
from datetime import date
from pathlib import Path
from time import monotonic, sleep, time

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from spokeslice.runtime.folders import Folder, get_shared_folder
from spokeslice.sources.replay import FileFeed
from spokeslice.sources.table_store import Layout, TableStore
from spokeslice.sources.tables import read_table, table_path
from spokeslice.streaming import bikes, customers, monitoring, queries, reviews, sales
from spokeslice.streaming.runner import apply_batch_once
from tests.support import (
    make_arrow_table,
    assert_rows,
    parse_timestamp,
    with_read_counter,
    make_df,
    read_parquet_records,
)

# Job -> (reference query for the expected result, streaming tables, static tables).
JOBS = {
    sales.run_hourly_kpis: (queries.stream_pizza_hourly_kpis, ["pizza_lines"], []),
    bikes.run_daily_rides: (queries.stream_bike_daily_rides, ["bike_hours"], []),
    bikes.run_departures: (
        queries.stream_scheme_departures,
        ["bike_trips"],
        ["bike_stations"],
    ),
    monitoring.run_feed_delays: (queries.stream_trip_feed_delays, ["bike_trips"], []),
    customers.run_lapses: (queries.stream_customer_lapses, ["pizza_lines"], []),
    reviews.run_alerts: (
        queries.stream_review_alerts,
        ["diner_reviews"],
        ["review_terms"],
    ),
    reviews.run_order_match: (
        queries.stream_review_order_match,
        ["diner_reviews", "pizza_lines"],
        [],
    ),
}

# Job -> (side output table, SQL for its expected row count).
SIDE_OUTPUTS = {
    sales.run_hourly_kpis: (
        sales.UNDATED_LINES,
        "SELECT count(*) FROM pizza_lines WHERE order_ts IS NULL",
    ),
    bikes.run_departures: (
        bikes.QUARANTINED_TRIPS,
        "SELECT count(DISTINCT trip_id) - (SELECT sum(departures) / 4 FROM result) FROM bike_trips",
    ),
    reviews.run_alerts: (reviews.NEGATIVE_REVIEWS, "SELECT sum(negative) FROM result"),
}


def write_table_half(data_dir, table_name, folder, half):
    """Write half of a table's shuffled rows and return a feed. The second half's file is backdated by 30 days."""
    records = read_parquet_records(table_path(data_dir, table_name))
    random.Random(3).shuffle(records)
    folder.mkdir(exist_ok=True)
    pq.write_table(
        make_arrow_table(table_name, records[half::2]), folder / f"{half}.parquet"
    )
    os.utime(folder / f"{half}.parquet", (time(), time() - half * 30 * 86_400))
    return FileFeed(str(folder), files_per_batch=1)


@pytest.fixture
def unreliable_commits(monkeypatch):
    """Fail the job just after the first commit is published and again just before the second is published."""
    original_publish = Folder.publish_text
    failure_modes = ["dies after", "dies before"]

    def publish_with_failures(folder, name, text):
        failure_mode = failure_modes.pop(0) if failure_modes else None
        if failure_mode != "dies before":
            original_publish(folder, name, text)
        if failure_mode:
            raise InterruptedError(failure_mode)

    monkeypatch.setattr(Folder, "publish_text", publish_with_failures)


def test_feed_monitor_handles_restarts_late_duplicates_and_future_timestamps(
    spark, tmp_path, unreliable_commits
):
    feed = FileFeed(str(tmp_path / "trips"))
    (tmp_path / "trips").mkdir()

    def ingest_trips(filename, *receipts):
        trips = [
            {
                "trip_id": trip_id,
                "ended_at": parse_timestamp(ts[:10]),
                "received_at": parse_timestamp(ts),
            }
            for trip_id, ts in receipts
        ]
        pq.write_table(
            make_arrow_table("bike_trips", trips), tmp_path / "trips" / filename
        )
        return monitoring.run_feed_delays(TableStore(spark, tmp_path / "store"), feed)

    first_trip = (1, "2024-03-31 01:00")
    second_trip = (2, "2024-03-31 01:30")
    june_trip = (3, "2024-06-01 00:10")
    with pytest.raises(StreamingQueryException, match="dies after"):
        ingest_trips("a", first_trip, first_trip, (0, "1969-12-31 00:05"))
    with pytest.raises(StreamingQueryException, match="dies before"):
        ingest_trips("b", first_trip, second_trip, june_trip)
    expected = [
        (parse_timestamp("2024-03-31 01:00"), 2, 1, 75.0, 90.0),
        (parse_timestamp("2024-06-01"), 1, 0, 10.0, 10.0),
    ]
    expected.append((parse_timestamp("1969-12-31"), 1, 0, 5.0, 5.0))
    assert_rows(ingest_trips("c"), expected)
    expected.append((parse_timestamp("2042-01-01"), 1, 0, 1.0, 1.0))
    assert_rows(
        ingest_trips("d", second_trip, june_trip, (4, "2042-01-01 00:01")), expected
    )
    assert_rows(
        ingest_trips("e", (5, "2024-06-02 00:02")),
        [*expected, (parse_timestamp("2024-06-02"), 1, 0, 2.0, 2.0)],
    )


def test_stream_with_trigger_interval_processes_new_files_until_stopped(
    spark, tmp_path
):
    landing_dir = tmp_path / "hours"
    reader = TableStore(spark, tmp_path / "store")
    landing_dir.mkdir()

    def ingest_reading(reading_id, rides):
        reading = {
            "reading_id": reading_id,
            "scheme_id": 1,
            "timestamp": parse_timestamp("2024-01-01"),
            "cnt": rides,
        }
        pq.write_table(
            make_arrow_table("bike_hours", [reading]), landing_dir / ".landing"
        )
        (landing_dir / ".landing").rename(landing_dir / f"{reading_id}.parquet")
        deadline = monotonic() + 120
        while (
            reader.version < reading_id
            and not job_future.done()
            and monotonic() < deadline
        ):
            sleep(0.1)
            reader.refresh()
        return reader.read(bikes.DAILY_RIDES).select("rides")

    with ThreadPoolExecutor(1) as pool:
        job_future = pool.submit(
            bikes.run_daily_rides,
            TableStore(spark, reader.folder),
            FileFeed(str(landing_dir)),
            "1 second",
        )
        try:
            assert_rows(ingest_reading(1, rides=40), [(40,)])
            assert_rows(ingest_reading(2, rides=-1), [])
        finally:
            for query in spark.streams.active:
                query.stop()


def test_late_order_lines_split_then_remove_reported_lapse(spark, tmp_path):
    store = TableStore(spark, tmp_path)

    def ingest_orders(*days):
        lines = make_df(
            spark,
            "pizza_lines",
            [{"customer_id": 1, "order_ts": parse_timestamp(day)} for day in days],
        )
        apply_batch_once(store, customers.update_lapses, lines, store.last_batch + 1)
        return customers.get_current_lapses(store).select(
            "last_order_date", "silent_days"
        )

    assert_rows(ingest_orders("2024-01-01", "2024-10-01"), [(date(2024, 1, 1), 274)])
    assert_rows(
        ingest_orders("2024-05-01"), [(date(2024, 1, 1), 121), (date(2024, 5, 1), 153)]
    )
    assert_rows(ingest_orders("2024-03-31", "2024-07-30"), [])


def test_new_order_extends_other_customers_lapses_without_rewriting_their_partitions(
    spark, tmp_path
):
    store = TableStore(spark, tmp_path, Layout(ids_per_partition=1))

    def ingest_and_list_folders(*orders):
        lines = make_df(
            spark,
            "pizza_lines",
            [
                {"customer_id": customer_id, "order_ts": parse_timestamp(day)}
                for customer_id, day in orders
            ],
        )
        apply_batch_once(store, customers.update_lapses, lines, store.last_batch + 1)
        return {
            *store.folders(customers.LAPSES),
            *store.folders(customers.ACTIVITY_PERIODS),
        }

    folders_before = ingest_and_list_folders((1, "2024-01-01"), (2, "2024-06-01"))
    assert folders_before < ingest_and_list_folders((3, "2024-08-31"))
    assert_rows(
        customers.get_current_lapses(store),
        [(1, date(2024, 1, 1), None, 243), (2, date(2024, 6, 1), None, 91)],
    )


def test_review_matches_purchase_across_partitions_regardless_of_arrival_order(
    spark, tmp_path
):
    store = TableStore(spark, tmp_path, Layout(days_per_partition=1))
    schema = (
        "review_id bigint, customer_id bigint, posted_at timestamp_ntz, "
        "order_ts timestamp_ntz, line_id bigint, order_id bigint"
    )

    def ingest_and_match(*arrivals):
        apply_batch_once(
            store,
            reviews.update_matches,
            make_df(spark, schema, arrivals),
            store.last_batch + 1,
        )
        return store.read(reviews.MATCHES).select("review_id", "order_id")

    def make_review(review_id, ts):
        return review_id, 1, parse_timestamp(ts), None, None, None

    def make_purchase(order_id, ts):
        return None, 1, None, parse_timestamp(ts), order_id, order_id

    assert_rows(
        ingest_and_match(make_review(1, "2024-01-31"), make_purchase(20, "2024-03-01")),
        [(1, None)],
    )
    assert_rows(
        ingest_and_match(make_purchase(10, "2024-01-01"), make_review(2, "2024-03-31")),
        [(1, 10), (2, 20)],
    )
    assert_rows(
        ingest_and_match(
            make_purchase(30, "2024-03-31 00:00:01"), make_review(1, "2024-01-31")
        ),
        [(1, 10), (2, 20)],
    )


def make_arrivals_df(spark, review_rows=(), order_rows=()):
    """Build a batch of reviews and order lines from (id, customer_id, timestamp) tuples, with one line per order."""
    schema = (
        "review_id bigint, customer_id bigint, posted_at timestamp_ntz, "
        "order_ts timestamp_ntz, line_id bigint, order_id bigint"
    )
    arrivals = [
        (review_id, customer_id, ts and parse_timestamp(ts), None, None, None)
        for review_id, customer_id, ts in review_rows
    ]
    arrivals += [
        (None, customer_id, None, parse_timestamp(ts), order_id, order_id)
        for order_id, customer_id, ts in order_rows
    ]
    return make_df(spark, schema, arrivals)


def test_matching_scans_batch_once_per_join_side_and_leaves_no_temp_files(
    spark, tmp_path
):
    store = TableStore(spark, tmp_path)
    read_counter = spark.sparkContext.accumulator(0)
    paths_before = set(Path(get_shared_folder(spark)).glob("spokeslice/*"))
    apply_batch_once(
        store,
        reviews.update_matches,
        make_arrivals_df(spark, [(1, 1, "2024-01-02")]),
        0,
    )
    batch_df = make_arrivals_df(
        spark, [(2, 1, "2024-01-04")], [(10, 1, "2024-01-01"), (20, 1, "2024-01-03")]
    )
    apply_batch_once(
        store, reviews.update_matches, with_read_counter(batch_df, read_counter), 1
    )

    assert read_counter.value == 2 * batch_df.count()
    assert_rows(
        store.read(reviews.MATCHES).select("review_id", "order_id"), [(1, 10), (2, 20)]
    )
    assert set(Path(get_shared_folder(spark)).glob("spokeslice/*")) == paths_before


def test_matching_handles_duplicates_nulls_and_empty_batches(spark, tmp_path):
    store = TableStore(spark, tmp_path)
    review_rows = [
        (1, 1, "2024-01-05"),
        (2, None, "2024-01-05"),
        (3, 1, None),
        (None, 1, "2024-01-05"),
    ] * 2
    order_rows = [
        (10, 1, "2024-01-01"),
        (None, 1, "2024-01-02"),
        (30, None, "2024-01-03"),
    ] * 2
    for batch_id, batch in enumerate(
        [(review_rows, []), ([], []), (review_rows[1:4], order_rows)]
    ):
        apply_batch_once(
            store, reviews.update_matches, make_arrivals_df(spark, *batch), batch_id
        )
    matches_df = store.read(reviews.MATCHES).select("review_id", "verified", "order_id")
    assert_rows(matches_df, [(1, True, 10), (2, False, None), (3, False, None)])


def test_rejects_store_ahead_of_checkpoint(spark, tmp_path):
    store = TableStore(spark, tmp_path)
    with store.transaction(batch_id=5):
        pass
    with pytest.raises(RuntimeError, match="at batch 5"):
        apply_batch_once(
            store, customers.update_lapses, make_df(spark, "pizza_lines", []), 0
        )
