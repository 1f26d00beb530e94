"""Exact distinct counts of integer ids using bitmaps, with optional sums.

``count_distinct`` shuffles one row per group and id. Here 64 consecutive ids share one row as a 64-bit bitmap word.
Sequential ids shrink the shuffle up to 64-fold, and sparse ids need no more rows than ``count_distinct``. A hot group
is distributed across its words, and a hot id collapses to one bit before the shuffle.
"""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bit_count,
    bit_get,
    bit_or,
    call_function,
    coalesce,
    col,
    collect_list,
    count,
    inline,
    lit,
    shiftright,
    struct,
    when,
)

from spokeslice.operators.skew import partition_and_split_hot_keys

ID_WORD_COLUMN = "_id_word"
ID_BITS_COLUMN = "_id_bits"

# Mark-distinct shuffles each row twice, so it pays off from three grouping sets. Each takes one bit of a signed long.
_MARK_DISTINCT_SET_RANGE = range(3, 64)
# Mark-distinct compares the rows of an id pairwise. Ids with more rows fall back to bitmaps.
_MARK_DISTINCT_MAX_ROWS = 1000


def _with_id_bits(df: DataFrame, id_column: str) -> DataFrame:
    ids = col(id_column).cast("bigint")
    bit = call_function(
        "shiftleft", lit(1).cast("bigint"), ids.bitwiseAND(63).cast("int")
    )
    return df.withColumns({ID_WORD_COLUMN: shiftright(ids, 6), ID_BITS_COLUMN: bit})


def _bitmap_aggregates(sums: Mapping[str, str]) -> list[Column]:
    return [
        bit_or(ID_BITS_COLUMN).alias(ID_BITS_COLUMN),
        *[F.sum(source).alias(name) for name, source in sums.items()],
    ]


def build_id_bitmaps(
    df: DataFrame, keys: Sequence[str], id_column: str, sums: Mapping[str, str]
) -> DataFrame:
    """Aggregate to one row per group and bitmap word. ``sums`` maps output names to the columns to sum."""
    return (
        _with_id_bits(df, id_column)
        .groupBy(*keys, ID_WORD_COLUMN)
        .agg(*_bitmap_aggregates(sums))
    )


def merge_id_bitmaps(
    bitmaps: DataFrame, keys: Sequence[str], sums: Sequence[str]
) -> DataFrame:
    """Roll bitmaps up to coarser groups. An id present in several of the merged groups counts once."""
    return bitmaps.groupBy(*keys, ID_WORD_COLUMN).agg(
        *_bitmap_aggregates({name: name for name in sums})
    )


def count_bitmap_ids(
    bitmaps: DataFrame, keys: Sequence[str], count_column: str, sums: Sequence[str]
) -> DataFrame:
    """Aggregate bitmaps to one row per group, with its sums and distinct id count."""
    distinct_count = coalesce(F.sum(bit_count(ID_BITS_COLUMN)), lit(0))
    return bitmaps.groupBy(*keys).agg(
        *[F.sum(name).alias(name) for name in sums], distinct_count.alias(count_column)
    )


def count_distinct_ids(
    df: DataFrame,
    keys: Sequence[str],
    id_column: str,
    count_column: str,
    sums: Mapping[str, str] | None = None,
) -> DataFrame:
    """Return one row per group, with ``sums`` and the number of distinct non-null ids in ``count_column``."""
    sums = sums or {}
    return count_bitmap_ids(
        build_id_bitmaps(df, keys, id_column, sums), keys, count_column, list(sums)
    )


def _count_with_bitmaps(
    df: DataFrame,
    keys: Sequence[str],
    grouping_sets: Sequence[Sequence[str]],
    id_column: str,
    count_column: str,
    sums: Mapping[str, str],
) -> DataFrame:
    bitmaps = (
        _with_id_bits(df, id_column)
        .groupingSets(
            [[ID_WORD_COLUMN, *subset] for subset in grouping_sets],
            ID_WORD_COLUMN,
            *keys,
        )
        .agg(F.grouping_id().cast("int").alias("rolled_up"), *_bitmap_aggregates(sums))
    )
    return count_bitmap_ids(bitmaps, ["rolled_up", *keys], count_column, list(sums))


def _already_counted_mask(
    keys: Sequence[str], grouping_sets: Sequence[Sequence[str]], id_column: str
) -> Column:
    """Return a bitmask of the grouping sets where the id already occurred in this row's group (all set if null)."""
    excluded_masks = {
        key: sum(1 << n for n, subset in enumerate(grouping_sets) if key not in subset)
        for key in keys
    }

    def update_mask(mask: Column, other: Column) -> Column:
        key_masks = [
            when(other[key].eqNullSafe(col(key)), -1).otherwise(excluded_masks[key])
            for key in keys
        ]
        return mask.bitwiseOR(reduce(lambda a, b: a.bitwiseAND(b), key_masks))

    preceding_rows = (
        Window.partitionBy(id_column)
        .orderBy(id_column)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    initial_mask = when(col(id_column).isNull(), -1).otherwise(0).cast("bigint")
    return aggregate(
        collect_list(struct(*keys)).over(preceding_rows), initial_mask, update_mask
    )


def _count_first_occurrences(
    df: DataFrame,
    keys: Sequence[str],
    grouping_sets: Sequence[Sequence[str]],
    id_column: str,
    count_column: str,
    sums: Mapping[str, str],
) -> DataFrame:
    """Return partial counts per group. They are additive because only an id's first occurrence in a group counts."""

    def build_partial_count(set_index: int, subset: Sequence[str]) -> Column:
        grouping_id = sum(
            1 << position
            for position, key in enumerate(reversed(keys))
            if key not in subset
        )
        return struct(
            lit(grouping_id).alias("rolled_up"),
            *[when(lit(key in subset), col(key)).alias(key) for key in keys],
            when(bit_get("_marks", lit(set_index)) == 0, col("_rows"))
            .otherwise(0)
            .alias(count_column),
        )

    return (
        df.withColumn("_marks", _already_counted_mask(keys, grouping_sets, id_column))
        .groupBy(*keys, "_marks")
        .agg(
            count("*").alias("_rows"),
            *[F.sum(source).alias(name) for name, source in sums.items()],
        )
        .select(
            inline(
                array(
                    *[
                        build_partial_count(*indexed)
                        for indexed in enumerate(grouping_sets)
                    ]
                )
            ),
            *sums,
        )
    )


def count_distinct_by_grouping_sets(
    df: DataFrame,
    keys: Sequence[str],
    grouping_sets: Sequence[Sequence[str]],
    id_column: str,
    count_column: str,
    sums: Mapping[str, str] | None = None,
) -> DataFrame:
    """Compute ``count_distinct_ids`` for several subsets of ``keys`` at once.

    ``rolled_up`` is the grouping id: a bit is set for each key aggregated over, with the last key as the lowest bit.

    When consecutive ids fall into different groups, bitmaps save nothing and every grouping set would shuffle all rows.
    So with many sets, rows are partitioned by id once and marked with the sets in which the id is already counted
    (mark-distinct). The counts are then additive, and only the finest-grained aggregates are replicated to each set.
    """
    sums = sums or {}
    if len(grouping_sets) not in _MARK_DISTINCT_SET_RANGE:
        return _count_with_bitmaps(
            df, keys, grouping_sets, id_column, count_column, sums
        )
    regular_df, hot_df = partition_and_split_hot_keys(
        df, id_column, _MARK_DISTINCT_MAX_ROWS
    )
    partials = _count_first_occurrences(
        regular_df, keys, grouping_sets, id_column, count_column, sums
    )
    if hot_df is not None:
        partials = partials.unionByName(
            _count_with_bitmaps(
                hot_df, keys, grouping_sets, id_column, count_column, sums
            )
        )
    return partials.groupBy("rolled_up", *keys).agg(
        *[F.sum(name).alias(name) for name in [*sums, count_column]]
    )
