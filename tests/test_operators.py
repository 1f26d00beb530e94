"""Compare the distributed operators with brute-force implementations on random data with skewed keys."""

import math
import random
import statistics
from collections import defaultdict
from datetime import timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc, expr, floor

from spokeslice.operators import distinct, quantiles, running, timelines
from spokeslice.operators.classification import gains_table, classification_metrics
from spokeslice.operators.correlations import correlations_with
from spokeslice.operators.skew import join_summary, summarise_per_key
from tests.awkward_tables import DST_TRANSITION
from tests.support import assert_rows, final_plan, make_df, collect_rows

SKEWED_GROUP_KEYS = ["hot"] * 6 + ["mild", "", None]


@pytest.fixture
def chance():
    return random.Random(7)


def random_timestamp(rng, days=6):
    hours = rng.randrange(-24 * days, 24 * days)
    return DST_TRANSITION + timedelta(hours=hours, microseconds=rng.choice([0, 0, 1]))


def group_records(records):
    groups = defaultdict(list)
    for key, *values in records:
        groups[key].append(values[0] if len(values) == 1 else values)
    return groups


def test_running_sum_spans_blocks_and_treats_nulls_as_zero(spark, chance):
    records = [
        (chance.choice(SKEWED_GROUP_KEYS), n, chance.choice([None, -3, 0, 8]))
        for n in range(-50, 250)
    ]
    df = make_df(spark, "key string, n int, amount int", records).repartition(5)
    result = running.with_running_sum(
        df, ["key"], ["n"], floor(col("n") / 7), {"sum": "amount"}, {"all": "sum"}
    )

    def sum_up_to(key, upper_bound):
        return sum(
            amount or 0
            for row_key, n, amount in records
            if row_key == key and n <= upper_bound
        )

    assert_rows(
        result,
        [
            (key, n, amount, sum_up_to(key, n), sum_up_to(key, math.inf))
            for key, n, amount in records
        ],
    )


@pytest.mark.parametrize("partitions", [1, 13])
def test_row_index_is_contiguous_regardless_of_id_distribution(
    spark, chance, partitions
):
    ids = [
        -(2**63),
        *chance.sample(range(-500, 500), 300),
        *range(2**60, 2**60 + 50),
        2**63 - 1,
    ]
    df = make_df(spark, "id bigint", [(value,) for value in ids]).repartition(
        partitions
    )
    assert_rows(running.with_row_index(df, ["id"]), enumerate(sorted(ids)))


def test_row_index_broadcasts_one_row_per_range_partition_for_sparse_ids(
    spark, monkeypatch
):
    session = spark.newSession()
    broadcast_row_counts = []
    original_broadcast = broadcast
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    monkeypatch.setattr(
        F,
        "broadcast",
        lambda df: broadcast_row_counts.append(df.count()) or original_broadcast(df),
    )
    indexed_df = running.with_row_index(
        session.range(0, 5000 * 10**6, 10**6).repartition(3), ["id"]
    )
    assert_rows(indexed_df, [(n, n * 10**6) for n in range(5000)])
    assert broadcast_row_counts == [8]


def test_row_index_supports_arbitrary_sort_keys(spark, chance):
    records = sorted(
        {
            (chance.choice(SKEWED_GROUP_KEYS[:-1]), random_timestamp(chance))
            for _ in range(200)
        },
        reverse=True,
    )
    indexed_df = running.with_row_index(
        make_df(spark, "key string, at timestamp_ntz", records[::-1]),
        [desc("key"), desc("at")],
    )
    assert_rows(indexed_df, [(index, *record) for index, record in enumerate(records)])


def test_nearest_non_null_values_are_found_across_multi_day_gaps(spark, chance):
    events = sorted(
        {
            (chance.choice(SKEWED_GROUP_KEYS), random_timestamp(chance))
            for _ in range(200)
        },
        key=str,
    )
    records = [
        (key, ts, chance.random() if chance.random() < 0.06 else None)
        for key, ts in events
    ]
    df = make_df(spark, "key string, at timestamp_ntz, x double", records)

    def find_nearest(key, ts):
        observations = [
            (row_ts, x)
            for row_key, row_ts, x in records
            if row_key == key and x is not None
        ]
        previous = max(
            (entry for entry in observations if entry[0] <= ts), default=(None, None)
        )
        return *previous, *min(
            (entry for entry in observations if entry[0] >= ts), default=(None, None)
        )

    result = running.with_nearest_values(df, ["key"], "at", ["x"]).select(
        "key", "at", "previous_x.*", "next_x.*"
    )
    assert_rows(
        result.toDF(*"abcdef"),
        [(key, ts, *find_nearest(key, ts)) for key, ts in events],
    )


@pytest.mark.parametrize("hours", [0, 3, 24, 50])
def test_asof_join_matches_latest_row_within_tolerance(spark, chance, hours):
    def make_event():
        return chance.choice(SKEWED_GROUP_KEYS), (
            random_timestamp(chance) if chance.random() < 0.95 else None
        )

    left_rows = [(n, *make_event()) for n in range(300)]
    right_rows = [
        (n, *make_event(), chance.choice([None, 1.5, 2.5])) for n in range(120)
    ]
    result = timelines.asof_join(
        make_df(spark, "n int, key string, at timestamp_ntz", left_rows),
        make_df(spark, "id int, key string, since timestamp_ntz, x double", right_rows),
        ["key"],
        "at",
        "since",
        ["id", "x"],
        hours,
    )

    def find_latest_match(key, ts):
        candidates = [
            row for row in right_rows if None not in (key, ts, row[2]) and row[1] == key
        ]
        matches = [
            (since, n, x)
            for n, _, since, x in candidates
            if timedelta() <= ts - since <= timedelta(hours=hours)
        ]
        return max(matches, default=(None, None, None))[1:]

    assert_rows(
        result, [(n, key, ts, *find_latest_match(key, ts)) for n, key, ts in left_rows]
    )


def test_concurrency_sums_weights_of_active_intervals(spark, chance):
    starts = [
        (chance.choice(SKEWED_GROUP_KEYS), random_timestamp(chance, days=2))
        for _ in range(200)
    ]
    durations = [timedelta(hours=hours) for hours in (1, 2, 60)]
    records = [
        (key, start, start + chance.choice(durations), chance.choice([1, 4]))
        for key, start in starts
    ]
    df = make_df(
        spark, "key string, start timestamp_ntz, end timestamp_ntz, weight int", records
    )
    expected = [
        (
            key,
            ts,
            sum(
                weight
                for row_key, start, _, weight in records
                if (row_key, start) == (key, ts)
            ),
            sum(
                weight
                for row_key, start, end, weight in records
                if row_key == key and start <= ts < end
            ),
        )
        for key, ts in set(starts)
    ]
    assert_rows(
        timelines.concurrency_at_starts(df, ["key"], "start", "end", "weight"), expected
    )


def test_quantiles_are_exact(spark, chance):
    values = [
        chance.choice([0.0, 5.0, chance.gauss(0, 50), chance.random()])
        for _ in range(500)
    ]
    records = [(chance.choice(SKEWED_GROUP_KEYS), value) for value in values]
    df = make_df(
        spark, "key string, x double", [*records, ("hot", None), ("nothing", None)]
    )
    result = (
        quantiles.value_ranks(df, ["key"], "x")
        .groupBy("key")
        .agg(
            quantiles.interpolated(0.25), quantiles.median(), quantiles.nearest_rank(90)
        )
    )
    expected = [
        (
            key,
            *np.quantile(values, [0.25, 0.5]),
            np.quantile(values, 0.9, method="inverted_cdf"),
        )
        for key, values in group_records(records).items()
    ]
    assert_rows(result, expected)


def test_median_and_mad_of_counts(spark, chance):
    records = [
        (
            chance.choice([*SKEWED_GROUP_KEYS, *"abcdef"]),
            chance.choice([0, 900, *range(10, 30)]),
        )
        for _ in range(150)
    ]
    result = quantiles.median_and_mad(
        make_df(spark, "key string, rides bigint", records), ["key"], "rides"
    )
    expected = [
        (
            key,
            len(rides),
            median,
            float(statistics.median(abs(value - median) for value in rides)),
        )
        for key, rides in group_records(records).items()
        for median in [float(statistics.median(rides))]
    ]
    assert_rows(result, expected)


def test_correlations_use_pairwise_finite_rows(spark, chance):
    def make_record(y):
        return (
            chance.choice(SKEWED_GROUP_KEYS[:-1]),
            y,
            chance.choice([None, math.inf, y + chance.randrange(9)]),
            0.1,
            math.nan,
        )

    records = [make_record(chance.randrange(-5, 20)) for _ in range(400)]
    df = make_df(
        spark, "key string, y bigint, x double, constant double, absent double", records
    )
    expected = []
    for key, values in group_records(records).items():
        pairs = pd.DataFrame(
            [(y, x) for y, x, *_ in values if x is not None and math.isfinite(x)]
        )
        expected += [
            (key, "x", len(pairs), pairs.corr()[0][1], pairs.rank().corr()[0][1])
        ]
        expected += [
            (key, "constant", len(values), None, None),
            (key, "absent", 0, None, None),
        ]
    assert_rows(
        correlations_with(df, ["key"], "y", ["x", "constant", "absent"]), expected
    )


def test_bitmap_distinct_count_is_exact_at_word_boundaries_and_bigint_limits(
    spark, chance
):
    ids = [None, -(2**63), 2**63 - 1, *range(-70, 200)]
    records = [
        (chance.choice(SKEWED_GROUP_KEYS), chance.choice(ids), 2) for _ in range(900)
    ] + [("edges", i, 2) for i in ids]
    df = make_df(spark, "key string, id bigint, amount int", records)
    result = distinct.count_distinct_by_grouping_sets(
        df, ["key"], [["key"], []], "id", "ids", {"total": "amount"}
    )
    per_key = [
        (0, key, 2 * len(rows), len({i for i, _ in rows} - {None}))
        for key, rows in group_records(records).items()
    ]
    assert_rows(result, [*per_key, (1, None, 2 * len(records), len(ids) - 1)])


@pytest.mark.parametrize("hot_ids", [[], [7], [7, None]])
def test_grouping_sets_count_shared_ids_once_per_group(spark, chance, hot_ids):
    ids = (
        chance.choices([None, -(2**63), 2**63 - 1, *range(60)], k=400) + hot_ids * 1100
    )
    records = [
        (
            chance.choice(SKEWED_GROUP_KEYS),
            chance.choice([None, 1, 2]),
            i,
            chance.choice([None, 3]),
        )
        for i in ids
    ]
    records.append(("no id", 9, None, None))
    df = make_df(spark, "a string, b int, id bigint, amount int", records)
    grouping_sets = [[], ["b"], ["a", "b"], ["a"]]
    result = distinct.count_distinct_by_grouping_sets(
        df, ["a", "b"], grouping_sets, "id", "ids", {"total": "amount"}
    )
    rows_by_group = group_records(
        [
            (
                (
                    grouping_id,
                    None if grouping_id & 2 else a,
                    None if grouping_id & 1 else b,
                ),
                *rest,
            )
            for a, b, *rest in records
            for grouping_id in range(4)
        ]
    )
    expected = [
        (
            *group,
            sum(amount or 0 for _, amount in rows) or None,
            len({i for i, _ in rows} - {None}),
        )
        for group, rows in rows_by_group.items()
    ]
    assert_rows(result, expected)


@pytest.mark.parametrize("max_rows_per_key", [0, 60, 1000])
def test_per_key_summary_is_independent_of_hot_key_threshold(
    spark, chance, max_rows_per_key
):
    records = [
        (chance.choice(SKEWED_GROUP_KEYS[:-1]), chance.randrange(40))
        for _ in range(300)
    ]
    input_df = make_df(spark, "key string, x int", records)
    result = summarise_per_key(
        input_df,
        "key",
        lambda df: df.distinct().groupBy("key").count(),
        max_rows_per_key,
    )
    assert_rows(
        result,
        [(key, len(set(values))) for key, values in group_records(records).items()],
    )


def test_join_summary_splits_skewed_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    df = session.range(100_000, numPartitions=8).withColumn(
        "key", expr("if(id % 50 = 0, id, -1)")
    )
    joined_df = join_summary(df, df.groupBy("key").count(), ["key"])
    assert "skew=true" in final_plan(joined_df)
    assert_rows(joined_df.groupBy("count").count(), [(1, 2000), (98_000, 98_000)])


def test_auc_gives_half_credit_for_ties(spark, chance):
    records = [
        (chance.random() < score, score)
        for score in chance.choices([0.0, 0.2, 0.2001, 0.5, 0.9, 1.0], k=200)
    ]
    scores_by_label = group_records(records)
    concordance = [
        (pos > neg) + (pos == neg) / 2
        for pos in scores_by_label[True]
        for neg in scores_by_label[False]
    ]
    metrics = classification_metrics(
        make_df(spark, "yes boolean, p double", records), col("yes"), "p"
    )
    brier = statistics.mean((score - label) ** 2 for label, score in records)
    assert collect_rows(metrics.select("area_under_roc", "brier_score"))[
        0
    ] == pytest.approx((statistics.mean(concordance), brier))


def test_gains_table_ranks_highest_scores_first_and_keeps_ties_together(spark):
    records = [(True, score) for score in (0.9, 0.7, 0.7, 0.2)] + [
        (False, score) for score in (0.7, 0.4, 0.0, 0.0)
    ]
    gains = gains_table(
        make_df(spark, "yes boolean, p double", records), col("yes"), "p", bands=4
    )
    assert_rows(
        gains,
        [
            (1, 4, 3, 0.7, 0.75, 0.75, 0.75, 1.5),
            (3, 2, 1, 0.2, 0.3, 0.5, 1.0, 1.0),
            (4, 2, 0, 0.0, 0.0, 0.0, 1.0, 0.0),
        ],
    )
