"""Utilities for materialising, caching and repartitioning intermediate DataFrames."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame

from spokeslice.runtime.folders import scratch_folder, join_path, create_temp_folder


def materialise(df: DataFrame, purpose: str) -> DataFrame:
    """Write a DataFrame to Parquet in the shared folder and read it back. The files are deleted on application exit.

    This truncates the lineage, survives executor loss and gives the planner accurate size statistics.
    """
    path = join_path(create_temp_folder(df.sparkSession, purpose), "rows")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def materialised(df: DataFrame, purpose: str) -> Iterator[DataFrame]:
    """Like ``materialise``, but clean up on context exit so streaming micro-batches do not accumulate files."""
    with scratch_folder(df.sparkSession, purpose) as folder:
        path = join_path(folder, "rows")
        df.write.parquet(path)
        yield df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame for reuse across actions and unpersist it on context exit. Lost blocks are recomputed.

    Spark does not coalesce small shuffle partitions in a cached plan, so ``materialise`` shuffled results first.
    """
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()


def repartition_for_parallelism(df: DataFrame) -> DataFrame:
    """Repartition a scan across all cores if it has far fewer splits than cores. Use before expensive per-row work."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism)
        if 2 * df.rdd.getNumPartitions() < parallelism
        else df
    )
