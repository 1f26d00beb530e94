"""Data skew handling for joins and aggregations, so that a few hot keys do not determine the plan for all keys."""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, broadcast, col, lit, pmod, xxhash64

from spokeslice.runtime.intermediates import materialise

_BUCKETS = 1 << 16
_ROWS_PER_TASK = 250_000


def join_summary(
    df: DataFrame, summary: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to a summary just aggregated by the same ``keys``, allowing Spark to split hot keys across tasks.

    Skew join optimisation applies only when both sides come directly from a shuffle, and Spark would not otherwise
    reshuffle the summary. A rebalance hint on the summary, which is the smaller side, forces that shuffle.
    """
    return df.join(summary.hint("rebalance"), list(keys), how)


def partition_and_split_hot_keys(
    df: DataFrame, key: str, max_rows_per_key: int
) -> tuple[DataFrame, DataFrame | None]:
    """Return the rows of regular keys, repartitioned by key, and the rows of hot keys (None if there are none).

    A key is hot if it has more than ``max_rows_per_key`` rows.

    The partition count scales with the row count. By default, Spark sizes partitions by compressed bytes and caps their
    number at the session's shuffle partitions, so memory use per task would grow with the table.

    One scan of the key column counts rows per hash bucket. Individual keys are counted only in buckets over the limit.
    """
    bucket = pmod(xxhash64(key), lit(_BUCKETS))
    over_limit = col("count") > max_rows_per_key
    counts = materialise(df.groupBy(bucket.alias("_bucket")).count(), "key-buckets")
    row_count, any_over_limit = counts.agg(F.sum("count"), bool_or(over_limit)).first()
    num_partitions = max(
        df.sparkSession.sparkContext.defaultParallelism,
        math.ceil((row_count or 0) / _ROWS_PER_TASK),
    )
    if any_over_limit:
        candidates = df.select(key).join(
            broadcast(counts.filter(over_limit)), bucket == col("_bucket"), "left_semi"
        )
        hot_keys = materialise(
            candidates.groupBy(key)
            .count()
            .filter(over_limit)
            .select(col(key).alias("_hot")),
            "hot-keys",
        )
        if not hot_keys.isEmpty():
            is_hot = col(key).eqNullSafe(col("_hot"))
            return df.join(hot_keys, is_hot, "left_anti").repartition(
                num_partitions, key
            ), df.join(hot_keys, is_hot, "left_semi")
    return df.repartition(num_partitions, key), None


def summarise_per_key(
    df: DataFrame,
    key: str,
    summarise: Callable[[DataFrame], DataFrame],
    max_rows_per_key: int = 100_000,
) -> DataFrame:
    """Apply a sequence of aggregations that all group by the non-null ``key``, shuffling most rows only once.

    By default, each aggregation shuffles, which distributes hot keys but needlessly reshuffles small groups. Keys
    within ``max_rows_per_key`` are therefore repartitioned once into partitions of bounded size and aggregated without
    further shuffles. Only hot keys incur a shuffle per aggregation.
    """
    regular_df, hot_df = partition_and_split_hot_keys(df, key, max_rows_per_key)
    return (
        summarise(regular_df)
        if hot_df is None
        else summarise(regular_df).unionByName(summarise(hot_df))
    )
