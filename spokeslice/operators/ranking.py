"""Top-k selection and deduplication without shuffling an entire group to a single task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by, row_number

from spokeslice.functions.columns import ColumnOrName


def top_rows(
    df: DataFrame, order_by: Sequence[ColumnOrName], k: int, place: str = "place"
) -> DataFrame:
    """Return the global top ``k`` rows, ranked from 1 in ``place``. Each task emits only its local top ``k``."""
    return (
        df.orderBy(*order_by)
        .limit(k)
        .withColumn(place, row_number().over(Window.orderBy(*order_by)))
    )


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    k: int,
    with_ties: bool = False,
    place: str = "place",
) -> DataFrame:
    """Return the top ``k`` rows per group, ranked from 1 in ``place``. ``with_ties`` gives tied rows the same rank.

    Spark applies the limit in each task before the shuffle, so a hot key contributes only its top ``k`` per task.
    """
    rank = F.rank() if with_ties else row_number()
    return df.withColumn(
        place, rank.over(Window.partitionBy(*keys).orderBy(*order_by))
    ).filter(col(place) <= k)


def first_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the first row of each group according to ``order_by``."""
    return top_per_group(df, keys, order_by, 1, place="_place").drop("_place")


def latest_per_key(df: DataFrame, keys: Sequence[str], version_col: str) -> DataFrame:
    """Return the row with the highest version per key, preserving null values.

    Rows with the same key and version must be exact duplicates. Using an aggregation avoids a sort for numeric columns
    and lets Spark prune columns that the caller drops.
    """
    aggregations = [
        max_by(name, version_col).alias(name) for name in df.columns if name not in keys
    ]
    return df.groupBy(*keys).agg(*aggregations).select(*df.columns)


def drop_exact_duplicates(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate by key. Rows with the same key must be exact duplicates.

    Taking the max of identical values preserves them and, unlike ``dropDuplicates``, shuffles no extra flag per column.
    """
    aggregations = [F.max(name).alias(name) for name in df.columns if name not in keys]
    return df.groupBy(*keys).agg(*aggregations).select(*df.columns)
