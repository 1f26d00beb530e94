import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import lit, spark_partition_id

from spokeslice.llm import mixing
from spokeslice.llm.mixing import (
    assign_cyclic_weights,
    apply_mix_plan,
    plan_mix,
    split_quotas,
    sampled_word_counts,
)
from spokeslice.runtime.session import overridden
from tests.llm.support import with_clashing_columns, split_words
from tests.support import assert_rows, final_plan, make_df, collect_rows

SCHEMA = "doc_id bigint, text string, source string"


def test_split_quotas_allocates_full_quotas_to_balanced_shards_without_overlap():
    quotas = np.array([5000, 0, 1, 700, 33])
    leaves = list(split_quotas(0, 13, np.zeros_like(quotas), quotas, seed=1, levels=9))
    shards, _, offsets, counts = map(np.array, zip(*leaves))
    assert shards.tolist() == list(range(13)) and np.ptp(counts.sum(axis=1)) <= 1
    assert (counts.sum(axis=0) == quotas).all() and (
        offsets == counts.cumsum(axis=0) - counts
    ).all()


def test_split_quotas_samples_without_replacement():
    quotas = np.array([300, 100])
    samples = [
        next(split_quotas(0, 4, np.zeros_like(quotas), quotas, seed, 9))[3][0]
        for seed in range(2000)
    ]
    assert np.mean(samples) == pytest.approx(75, abs=0.3)
    assert np.var(samples) == pytest.approx(100 * 0.75 * 0.25 * 300 / 399, rel=0.1)


def test_weights_cycle_over_sources_in_code_point_order_with_nulls_last(spark):
    docs = make_df(
        spark, "source string", [("b",), (None,), ("é",), ("Z",), ("b",), ("",)]
    )
    assert_rows(
        assign_cyclic_weights(docs, (5, 2, 1)),
        [("", 5.0), ("Z", 2.0), ("b", 1.0), ("é", 5.0), (None, 2.0)],
    )


def test_excess_is_redistributed_until_no_source_exceeds_its_cap(spark):
    # Of 1,000 words, a's initial target is 625 and b's is 250. Capping a at 30 raises b to 647, above its cap of 300.
    docs = make_df(
        spark,
        SCHEMA,
        [(n, "w " * 10, source) for n, source in enumerate("a" + "b" * 10 + "c" * 89)],
    )
    word_counts = sampled_word_counts(
        plan_mix(
            docs,
            assign_cyclic_weights(docs, (5, 2, 1)),
            shard_words=200,
            block_words=25,
        )
    )
    assert_rows(
        word_counts.groupBy("source", "target").sum("taken"),
        [("a", 30.0, 30), ("b", 300.0, 300), ("c", 670.0, 670)],
    )


def test_mix_meets_targets_with_balanced_shards_regardless_of_partitioning(
    spark, monkeypatch
):
    rng = random.Random(1)
    sources = rng.choices(
        ["hot", "mid", "rare", "small", None], [50, 20, 20, 2, 8], k=3000
    )
    docs = make_df(
        spark,
        SCHEMA,
        [(n, "w " * rng.randrange(1, 40), source) for n, source in enumerate(sources)],
    )
    settings = {
        "weights": assign_cyclic_weights(docs, (5, 2, 1)),
        "shard_words": 11_000,
        "block_words": 30,
    }
    plan = plan_mix(docs, **settings)
    planned = sampled_word_counts(plan).collect()
    mixed = apply_mix_plan(docs, plan).collect()

    by_source = defaultdict(list)
    for row in planned:
        by_source[row.source].append(row)
    for rows in by_source.values():
        repeat_counts = [row.taken / row.size for row in rows]
        assert abs(sum(row.taken for row in rows) - rows[0].target) <= 20.5
        assert max(repeat_counts) <= 3 and max(repeat_counts) - min(repeat_counts) <= 1
    assert Counter(row.doc_id for row in mixed) == +Counter(
        {row.doc_id: row.taken // row.size for row in planned}
    )
    assert len({(row.doc_id, row.epoch) for row in mixed}) == len(mixed)
    total_words = sum(row.size for row in planned)
    for shard in range(plan.shards):
        rows = [row for row in mixed if row.shard == shard]
        sizes = [len(split_words(row.text)) for row in rows]
        hot_source_words = sum(
            size for size, row in zip(sizes, rows) if row.source == "hot"
        )
        assert sum(sizes) == pytest.approx(total_words / plan.shards, rel=0.1)
        assert hot_source_words / sum(sizes) == pytest.approx(
            by_source["hot"][0].target / total_words, abs=0.1
        )
        assert sum(a.source != b.source for a, b in zip(rows, rows[1:])) > len(rows) / 2

    monkeypatch.setattr(mixing, "_LEVELS_PER_SHUFFLE", 2)
    assert (
        apply_mix_plan(
            docs.repartition(7), plan_mix(docs.repartition(5), **settings)
        ).collect()
        == mixed
    )


def test_order_is_preserved_when_shards_outnumber_shuffle_partitions(spark):
    docs = make_df(spark, SCHEMA, [(n, "a b", f"source {n % 3}") for n in range(300)])
    plan = plan_mix(
        docs, assign_cyclic_weights(docs, (2, 1)), shard_words=30, block_words=2
    )
    with overridden(spark, "spark.sql.shuffle.partitions", "20"):
        baseline_rows = (
            apply_mix_plan(docs, plan)
            .select("doc_id", "shard", spark_partition_id().alias("task"))
            .collect()
        )
    with overridden(spark, "spark.sql.shuffle.partitions", "4"):
        colocated_rows = (
            apply_mix_plan(docs, plan)
            .select("doc_id", "shard", spark_partition_id())
            .collect()
        )
    assert plan.shards == 20 and all(row.task == row.shard for row in baseline_rows)
    assert colocated_rows == [
        (row.doc_id, row.shard, row.shard // 5) for row in baseline_rows
    ]


def test_texts_are_shuffled_once_for_sample_join_and_once_for_sharding(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    docs = make_df(session, SCHEMA, [(n, "a b", "web") for n in range(20)])
    plan = final_plan(
        apply_mix_plan(
            docs, plan_mix(docs, assign_cyclic_weights(docs, (1,)), shard_words=20)
        )
    )
    # Expect one exchange per side of the join: the samples and the texts.
    assert len(re.findall(r"\nExchange hashpartitioning\((cast\()?identity", plan)) == 2


def test_handles_edge_case_rows_and_clashing_columns(spark):
    records = [
        (1, None, "empty"),
        (2, " ", "copies"),
        *[(3, "a b", "copies")] * 10,
        (None, "c d", None),
    ]
    records += [(4, "w " * 99_978, "unweighted")]
    docs = with_clashing_columns(make_df(spark, SCHEMA, records)).withColumn(
        "shard", lit("old")
    )
    weights = make_df(
        spark,
        "source string, weight int",
        [("empty", 9), ("copies", 3), (None, 2), ("absent", 9)],
    )
    plan = plan_mix(docs, weights, share=1e-4)
    expected = [
        (1, 0, 0, 0.0, 0),
        (2, 0, 20, 6.0, 0),
        *[(3, 2, 20, 6.0, 2)] * 3,
        *[(3, 2, 20, 6.0, 0)] * 7,
    ]
    assert_rows(
        sampled_word_counts(plan).drop("source"),
        [*expected, (None, 2, 2, 4.0, 4), (4, 99_978, 99_978, 0.0, 0)],
    )
    mixed = apply_mix_plan(docs, plan)
    assert mixed.columns == [*docs.columns, "epoch"]
    assert Counter(collect_rows(mixed.select("doc_id", "size", "shard"))) == {
        (3, "mine", 0): 3,
        (None, "mine", 0): 2,
    }
