"""Scalability tests: partition size and shuffle volume per input row must not grow with table size."""

import re

import pytest
from pyspark.sql.functions import expr, spark_partition_id

from spokeslice.operators.skew import partition_and_split_hot_keys
from spokeslice.plans.sales import baskets, kpis, orders, sensitivity
from tests.support import assert_rows, final_plan, make_df


@pytest.fixture
def session(spark):
    """Return a session with one shuffle partition, deliberately too few for the test data."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 1)
    return session


def generate_order_lines(session, num_rows):
    """Generate synthetic order lines, three per order, with consecutive orders in different stores."""
    return session.range(num_rows).selectExpr(
        "id AS line_id",
        "id div 3 AS order_id",
        "id div 3 % 67 AS store_id",
        "id div 30 AS customer_id",
        "timestamp_ntz '2024-05-01 12:00:00' AS order_ts",
        "concat('item ', id % 7) AS item_name",
        "concat('category ', id % 2) AS category",
        "concat('size ', id % 5) AS item_size",
        "1L AS quantity",
        "CAST(9.5 AS decimal(18,2)) AS total_price",
    )


def test_order_facts_partition_size_is_bounded(session):
    lines_per_partition = (
        orders.build_order_facts(generate_order_lines(session, 600_000))
        .groupBy(spark_partition_id())
        .sum("lines")
    )
    partition_sizes = [size for _, size in lines_per_partition.collect()]
    assert sum(partition_sizes) == 600_000 and max(partition_sizes) < 260_000


def test_partition_count_scales_with_table_size(session, monkeypatch):
    monkeypatch.setattr("spokeslice.operators.skew._ROWS_PER_TASK", 100)
    parallelism = session.sparkContext.defaultParallelism
    for num_partitions in (2 * parallelism, 6 * parallelism):
        regular_df, hot_df = partition_and_split_hot_keys(
            session.range(100 * num_partitions), "id", 10
        )
        assert regular_df.rdd.getNumPartitions() == num_partitions and hot_df is None


def test_hot_keys_are_split_from_regular_keys_in_same_bucket(session, monkeypatch):
    monkeypatch.setattr("spokeslice.operators.skew._BUCKETS", 1)
    regular_rows = [(1,), (2,), (2,), (2,)]
    hot_rows = [(3,), (None,)] * 4
    regular_df, hot_df = partition_and_split_hot_keys(
        make_df(session, "key bigint", regular_rows + hot_rows), "key", 3
    )
    assert_rows(regular_df, regular_rows)
    assert_rows(hot_df, hot_rows)
    assert (
        partition_and_split_hot_keys(
            make_df(session, "key bigint", regular_rows), "key", 3
        )[1]
        is None
    )


def count_shuffled_rows(df):
    def sum_shuffle_records(node):
        node_name = node.nodeName()
        if node_name == "AdaptiveSparkPlan":
            return sum_shuffle_records(node.executedPlan())
        if node_name.endswith("QueryStage"):
            return sum_shuffle_records(node.plan())
        records_written = (
            node.metrics().apply("shuffleRecordsWritten").value()
            if node_name == "Exchange"
            else 0
        )
        return records_written + sum(
            sum_shuffle_records(node.children().apply(i))
            for i in range(node.children().size())
        )

    df.collect()
    return sum_shuffle_records(df._jdf.queryExecution().executedPlan())


def test_cube_does_not_reshuffle_lines_per_grouping_set(session):
    assert (
        0
        < count_shuffled_rows(
            kpis.build_dashboard_cube(generate_order_lines(session, 30_000))
        )
        < 2 * 30_000
    )


def test_phase_out_impact_partition_size_is_bounded(session):
    impact = baskets.compute_phase_out_impact(generate_order_lines(session, 630_000))
    (num_partitions,) = re.findall(
        r"Exchange hashpartitioning\(order_id#\w+, (\d+)\), REPARTITION_BY_NUM",
        final_plan(impact),
    )
    assert 630_000 / int(num_partitions) <= 250_000
    assert_rows(
        impact,
        [(f"item {i}", 90_000, 0, 855_000, 1_710_000, 2_565_000) for i in range(7)],
    )


def test_sensitivity_scenarios_shuffle_lines_once(session):
    lines = generate_order_lines(session, 30_000).withColumn(
        "item_name", expr("concat('item ', line_id % 97)")
    )
    assert (
        30_000
        <= count_shuffled_rows(sensitivity.compute_assumption_sensitivity(lines))
        < 1.2 * 30_000
    )


def test_scenario_flagging_partition_size_is_bounded_with_skewed_order(
    session, monkeypatch
):
    monkeypatch.setattr("spokeslice.operators.skew._ROWS_PER_TASK", 1000)
    monkeypatch.setattr(sensitivity, "_MAX_LINES_TO_SORT", 500)
    session.conf.set("spark.sql.shuffle.partitions", 8)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    lines = generate_order_lines(session, 30_000).withColumn(
        "order_id", expr("if(line_id < 10000, 0, order_id)")
    )
    partition_sizes = [
        size
        for _, size in sensitivity._flag_lines(lines)
        .groupBy(spark_partition_id())
        .count()
        .collect()
    ]
    assert sum(partition_sizes) == 30_000 and max(partition_sizes) < 3000
