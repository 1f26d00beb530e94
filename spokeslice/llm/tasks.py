"""Helpers for running Python on Arrow batches in bounded memory and materialising intermediate results."""

from collections.abc import Callable, Iterable, Iterator
from itertools import islice
from typing import TypeVar

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, arrow_udf, explode
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from spokeslice.runtime.intermediates import materialise, repartition_for_parallelism
from spokeslice.runtime.session import overridden

Item = TypeVar("Item")

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_ROWS_PER_BATCH = 1024


def prepare_job_input(df: DataFrame) -> DataFrame:
    """Repartition the input across all cores and limit the Arrow batch size for expensive Python processing.

    By default a text batch is 64 MB and is copied several times in transit. An existing session setting is preserved.
    """
    if df.sparkSession.conf.get(_BATCH_BYTES_CONF, None) is None:
        df.sparkSession.conf.set(_BATCH_BYTES_CONF, "4m")
    return repartition_for_parallelism(df)


def stored(df: DataFrame, label: str) -> DataFrame:
    """Materialise ``df`` to shared storage and clean up its shuffle files, which may be as large as the corpus."""
    with overridden(df.sparkSession, _SHUFFLE_CLEANUP_CONF, "true"):
        return materialise(df, label)


def evaluate_once(expr: Column) -> Column:
    """Wrap an expensive expression in a generator so that filter pushdown cannot make Spark evaluate it again."""
    return explode(array(expr))


def batch_by_weight(
    items: Iterable[Item], weight_func: Callable[[Item], int], limit: int
) -> Iterator[list[Item]]:
    """Group consecutive items into batches, yielding each as soon as its total weight reaches ``limit``."""
    batch, total_weight = [], 0
    for item in items:
        batch.append(item)
        total_weight += weight_func(item)
        if total_weight >= limit:
            yield batch
            batch, total_weight = [], 0
    if batch:
        yield batch


def _iter_tuples(columns: list[pa.Array]) -> Iterator[tuple]:
    for start in range(0, len(columns[0]), _ROWS_PER_BATCH):
        yield from zip(
            *[column.slice(start, _ROWS_PER_BATCH).to_pylist() for column in columns]
        )


def batches_to_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield the rows of Arrow batches as tuples, converting in small chunks to bound memory use."""
    for batch in batches:
        yield from _iter_tuples(batch.columns)


def arrow_type(ddl: str) -> pa.DataType:
    return to_arrow_type(DataType.fromDDL(ddl))


def rows_to_batches(
    rows: Iterable[tuple], row_type: pa.StructType
) -> Iterator[pa.RecordBatch]:
    rows = iter(rows)
    while batch := list(islice(rows, _ROWS_PER_BATCH)):
        yield pa.RecordBatch.from_struct_array(pa.array(batch, row_type))


def flat_map(
    df: DataFrame, func: Callable[..., Iterable[tuple]], schema: str
) -> DataFrame:
    """Call ``func`` with each row's column values and flatten the resulting rows into a DataFrame."""
    row_type = arrow_type(schema)

    def flat_map_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return rows_to_batches(
            (
                output_row
                for row in batches_to_rows(batches)
                for output_row in func(*row)
            ),
            row_type,
        )

    return df.mapInArrow(flat_map_partition, schema)


def make_arrow_udf(func: Callable, return_type: str) -> Callable[..., Column]:
    """Wrap a row-wise Python function as an Arrow UDF."""
    arrow_return_type = arrow_type(return_type)

    def apply(*columns: pa.Array) -> pa.Array:
        return pa.array(
            [func(*row) for row in _iter_tuples(list(columns))], arrow_return_type
        )

    return arrow_udf(apply, return_type)
