"""Unpivot columns into rows so that a single scan and aggregation can cover several dimensions."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from spokeslice.functions.columns import ColumnOrName, as_column


def unpivot_dimensions(
    df: DataFrame, id_cols: Sequence[str], dimensions: Mapping[str, ColumnOrName]
) -> DataFrame:
    """Emit one row per input row and dimension, with its name in ``dimension`` and its string value in ``member``."""
    values = [
        as_column(column).cast("string").alias(name)
        for name, column in dimensions.items()
    ]
    return df.select(*id_cols, *values).unpivot(
        list(id_cols), list(dimensions), "dimension", "member"
    )
