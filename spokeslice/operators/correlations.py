"""Exact Pearson and Spearman correlations per group. Ranks come from histograms to avoid sorting a group's rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    inline,
    lit,
    sqrt,
    struct,
    try_divide,
    when,
)

from spokeslice.functions.columns import all_not_null
from spokeslice.functions.numeric import correlation, finite_or_null, magnitude_block
from spokeslice.operators.running import with_running_sum
from spokeslice.runtime.intermediates import materialise


def _with_centred_ranks(
    histogram: DataFrame, keys: Sequence[str], value: str, counts: Sequence[str]
) -> DataFrame:
    """Add ``<count>_rank`` for each count column: the value's average rank minus the group's average rank."""
    sums = {f"_through_{name}": name for name in counts}
    totals = {f"_all_{name}": f"_through_{name}" for name in counts}
    ranks = {
        f"{name}_rank": col(f"_through_{name}") - (col(name) + col(f"_all_{name}")) / 2
        for name in counts
    }
    return with_running_sum(
        histogram, keys, [value], magnitude_block(value), sums, totals
    ).withColumns(ranks)


def _unpivot_measures(measures: Sequence[str], **fields: Sequence[Column]) -> Column:
    structs = [
        struct(
            lit(measure).alias("measure"),
            *[values[index].alias(name) for name, values in fields.items()],
        )
        for index, measure in enumerate(measures)
    ]
    return inline(array(*structs))


def _spearman(
    df: DataFrame, keys: Sequence[str], target: str, measures: Sequence[str]
) -> DataFrame:
    """Compute Spearman correlations. Only target ranks are joined to the rows; measure histograms carry the sums."""
    target_histogram = df.groupBy(*keys, target).agg(
        *[count(name).alias(name) for name in measures]
    )
    target_ranks = [col(f"{name}_rank") for name in measures]
    histogram = (
        df.join(
            _with_centred_ranks(target_histogram, keys, target, measures).drop(
                *measures
            ),
            [*keys, target],
        )
        .select(
            *keys,
            _unpivot_measures(
                measures, x=[col(name) for name in measures], y_rank=target_ranks
            ),
        )
        .filter(all_not_null("x"))
        .groupBy(*keys, "measure", "x")
        .agg(
            count("*").alias("rows"),
            F.sum("y_rank").alias("y"),
            F.sum(F.pow("y_rank", 2)).alias("y_squares"),
        )
    )
    x_rank = col("rows_rank")
    denominator = sqrt(F.sum(col("rows") * x_rank * x_rank)) * sqrt(F.sum("y_squares"))
    return (
        _with_centred_ranks(histogram, [*keys, "measure"], "x", ["rows"])
        .groupBy(*keys, "measure")
        .agg(try_divide(F.sum(x_rank * col("y")), denominator).alias("spearman"))
    )


def correlations_with(
    df: DataFrame, keys: Sequence[str], target: str, measures: Sequence[str]
) -> DataFrame:
    """Return ``pairs``, ``pearson`` and ``spearman`` per group and ``measure``, over rows where the measure is finite.

    Rows with a null key or target are dropped. Ties get their average rank, and a constant column yields null.
    """
    cleaned = df.filter(all_not_null(*keys, target)).select(
        *keys, target, *[finite_or_null(m).alias(m) for m in measures]
    )
    observations = materialise(cleaned, "observations")
    pearson = [
        correlation(name, when(all_not_null(name), col(target))) for name in measures
    ]
    pearson_df = observations.groupBy(*keys).agg(
        _unpivot_measures(measures, pairs=[*map(count, measures)], pearson=pearson)
    )
    return pearson_df.join(
        _spearman(observations, keys, target, measures), [*keys, "measure"], "left"
    )
