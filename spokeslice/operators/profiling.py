"""Data profiling: table shape, completeness, value counts, summary statistics and row previews."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    desc,
    hll_sketch_estimate,
    inline,
    lit,
    stddev_samp,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import DoubleType, FloatType, StructField

from spokeslice.functions.columns import as_column
from spokeslice.functions.numeric import finite_or_null, nan_to_null
from spokeslice.functions.sketches import distinct_sketch
from spokeslice.operators.quantiles import interpolated, value_ranks
from spokeslice.operators.ranking import top_rows


def _missing_as_null(field: StructField) -> Column:
    """Return the field as a column, converting NaN to null for floating-point types."""
    is_float = isinstance(field.dataType, (DoubleType, FloatType))
    return nan_to_null(field.name) if is_float else as_column(field.name)


def aggregate_per_column(
    df: DataFrame, aggregations: dict[str, Sequence[Column]]
) -> DataFrame:
    """Compute each column's aggregations in a single scan and return one row per ``column_name``."""
    structs = [
        struct(lit(name).alias("column_name"), *exprs)
        for name, exprs in aggregations.items()
    ]
    return df.agg(array(*structs).alias("columns")).select(inline("columns"))


def table_shape(df: DataFrame) -> DataFrame:
    """Return a single row with the row count and column count."""
    return df.agg(
        count("*").alias("row_count"), lit(len(df.columns)).alias("column_count")
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Return each column's position, data type and non-missing count, along with the table's shape."""
    aggregations = {
        field.name: [
            lit(position).alias("position"),
            lit(field.dataType.simpleString()).alias("data_type"),
            count(_missing_as_null(field)).alias("non_missing"),
            count("*").alias("row_count"),
            lit(len(df.columns)).alias("column_count"),
        ]
        for position, field in enumerate(df.schema)
    }
    return aggregate_per_column(df, aggregations)


def approx_profile(df: DataFrame) -> DataFrame:
    """Return each column's exact null count and approximate distinct count in one scan, shuffling only sketches."""
    aggregations = {}
    for name in df.columns:
        column = as_column(name)
        # The sketch accepts only integers and non-empty strings, so hash the values to support any type.
        sketch = distinct_sketch(when(column.isNotNull(), xxhash64(column)))
        aggregations[name] = [
            count(column).alias("non_null"),
            count_if(column.isNull()).alias("null_count"),
            hll_sketch_estimate(sketch).alias("approx_distinct"),
        ]
    return aggregate_per_column(df, aggregations)


def value_counts(
    df: DataFrame, name: str, dropna: bool = True, count_name: str = "count"
) -> DataFrame:
    """Count the occurrences of each value in a column, most frequent first."""
    values = df.select(_missing_as_null(df.schema[name]).alias(name))
    if dropna:
        values = values.filter(as_column(name).isNotNull())
    counts = values.groupBy(as_column(name)).agg(count("*").alias(count_name))
    return counts.orderBy(desc(count_name), as_column(name))


def numeric_summary(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Return the count, mean, sample standard deviation, min, max and exact quartiles of finite values per column."""
    finite_values = df.select(
        *[finite_or_null(as_column(name).cast("double")).alias(name) for name in names]
    )
    agg_fns = {
        "n": count,
        "mean": avg,
        "std_dev": stddev_samp,
        "minimum": F.min,
        "maximum": F.max,
    }
    basic_stats = aggregate_per_column(
        finite_values,
        {
            name: [fn(as_column(name)).alias(stat) for stat, fn in agg_fns.items()]
            for name in names
        },
    )
    quartiles = (
        value_ranks(
            finite_values.unpivot([], None, "column_name", "value"),
            ["column_name"],
            "value",
        )
        .groupBy("column_name")
        .agg(
            *[
                interpolated(percent / 100).alias(f"q{percent}")
                for percent in (25, 50, 75)
            ]
        )
    )
    return basic_stats.join(quartiles, "column_name", "left").select(
        "column_name", "n", "mean", "std_dev", "minimum", "q25", "q50", "q75", "maximum"
    )


def head(df: DataFrame, order_by: Sequence[str], n: int = 5) -> DataFrame:
    """Return the first ``n`` rows. DataFrames are unordered, so ``order_by`` must be a unique sort key."""
    return df.orderBy(*order_by).limit(n)


def head_tail(df: DataFrame, order_by: Sequence[str], n: int = 5) -> DataFrame:
    """Return the first and last ``n`` rows by a unique sort key, without duplicates if they overlap.

    Adds a 0-based ``row_index`` and a ``side`` of "head" or "tail".
    """
    row_count = df.agg(count("*")).scalar()
    row_number = col("_place").cast("bigint")
    head_df = top_rows(df, order_by, n, "_place").withColumns(
        {"row_index": row_number - 1, "side": lit("head")}
    )
    tail_df = top_rows(df, [desc(name) for name in order_by], n, "_place").withColumns(
        {"row_index": row_count - row_number, "side": lit("tail")}
    )
    combined = head_df.unionByName(tail_df.filter(col("row_index") >= n))
    return combined.select("row_index", "side", *map(as_column, df.columns))
