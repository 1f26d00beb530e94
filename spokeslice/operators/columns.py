"""Row-level column transformations. Chained calls collapse into a single projection with no shuffle."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from spokeslice.functions.columns import as_column, map_code_to_label


def rename_columns(df: DataFrame, new_names: Mapping[str, str]) -> DataFrame:
    """Rename columns in one pass, so names may swap or chain. Names are case-sensitive and unknown ones are ignored."""
    return df.toDF(*[new_names.get(name, name) for name in df.columns])


def scale_column(df: DataFrame, name: str, divisor: float) -> DataFrame:
    """Divide a column by ``divisor`` in place. Multiplying by the reciprocal would differ in the last digit."""
    if divisor == 0:
        raise ValueError("the divisor must not be zero")
    return df.withColumn(name, as_column(name) / divisor)


def cast_columns(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Cast the named columns in place. Nulls stay null, even when cast to string."""
    return df.withColumns(
        {name: as_column(name).cast(data_type) for name, data_type in types.items()}
    )


def decode(df: DataFrame, name: str, labels: Mapping[object, str]) -> DataFrame:
    """Map a column's codes to their labels. Unmapped values become null."""
    return df.withColumn(name, map_code_to_label(name, labels))
