"""Helpers for referencing columns and mapping codes to labels."""

from collections.abc import Mapping
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, when

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    """Convert a name to a Column, escaping it so that callers need not quote dots or spaces."""
    if isinstance(column, Column):
        return column
    return col("`" + column.replace("`", "``") + "`")


def all_not_null(*names: str) -> Column:
    """Return true where all columns are non-null. Unlike ``dropna``, this supports predicate pushdown."""
    return reduce(and_, [as_column(name).isNotNull() for name in names])


def first_matching_label(
    conditions: Mapping[str, Column], otherwise: str | None = None
) -> Column:
    """Return the label of the first true condition. Null conditions are treated as false."""
    matches = [when(condition, label) for label, condition in conditions.items()]
    return coalesce(*matches, lit(otherwise).cast("string"))


def map_code_to_label(
    code: ColumnOrName, labels: Mapping[object, str], otherwise: str | None = None
) -> Column:
    """Map a code to its label. Numbers match by value, so 3 and 3.0 are the same code."""
    code = as_column(code)
    matches = [when(code == key, label) for key, label in labels.items()]
    return coalesce(*matches, lit(otherwise).cast("string"))
