"""Distributed top-k vector search, for when neither the vectors nor the queries fit on one machine.

Vectors are hash-partitioned into shards and queries into blocks, both of bounded size. Each task indexes one shard,
searches it for one block of queries and emits k rows per query. The per-shard results are then merged.
"""

import math
from collections.abc import Callable
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    desc,
    explode,
    forall,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from spokeslice.llm.tasks import arrow_type, rows_to_batches, stored
from spokeslice.operators.ranking import top_per_group


class ShardIndex(Protocol):
    def candidates(self, query: np.ndarray, k: int) -> np.ndarray:
        """Return candidate row indices for the ``k`` highest inner products, including ties."""


def filter_finite_vectors(df: DataFrame) -> DataFrame:
    """Select ``vec_id`` and ``embedding``, dropping rows where either is null or a component is null or non-finite."""
    is_finite = forall(
        "embedding", lambda x: x.isNotNull() & (F.abs(x.cast("double")) < math.inf)
    )
    return df.where(col("vec_id").isNotNull() & is_finite).select(
        col("vec_id").cast("bigint"), "embedding"
    )


def squared_norm() -> Column:
    return aggregate(
        "embedding", lit(0.0), lambda acc, x: acc + x.cast("double") * x.cast("double")
    )


def _to_matrix(
    vectors: pa.ChunkedArray, dtype: type, width: int | None = None
) -> np.ndarray:
    """Stack the vectors as matrix rows, zero-padded or truncated to ``width`` (default: the maximum length)."""
    vectors = vectors.combine_chunks()
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(lengths), max(lengths.max(), width or 1)), dtype)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix[:, :width]


def _partition_and_replicate(
    df: DataFrame, bucket_column: str, buckets: int, replica_column: str, replicas: int
) -> DataFrame:
    replica_id = explode(sequence(lit(0), lit(replicas - 1)))
    return df.select(
        "*",
        pmod(xxhash64("vec_id"), lit(buckets)).alias(bucket_column),
        replica_id.alias(replica_column),
    )


def _group_by_shard_and_block(
    df: DataFrame, num_shards: int, num_blocks: int
) -> GroupedData:
    """Group by shard and block. Groups are small but expensive, so Spark must not hash-partition or coalesce them."""
    num_partitions = min(
        num_shards * num_blocks,
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")),
    )
    group_id = (col("shard") * num_blocks + col("block")).cast("int").alias("cell")
    return (
        df.select("vec_id", "embedding", group_id)
        .repartitionById(num_partitions, "cell")
        .groupBy("cell")
    )


def search_shards(
    vectors: DataFrame,
    queries: DataFrame,
    build_index: Callable[[np.ndarray], ShardIndex],
    k: int,
    score_type: str,
    rows_per_shard: int,
) -> DataFrame:
    """Return ``query_id``, ``rank``, ``vec_id`` and ``score`` for each query's top ``k`` candidates across all shards.

    Scores are recomputed from the vectors, summing from left to right so that equal vectors tie exactly. Ties go to
    the smaller id, and self-matches are excluded. Rows are deduplicated by id, keeping the greatest vector.
    """
    if k < 1 or rows_per_shard < 1:
        raise ValueError("k and the rows of a shard must be positive")
    schema = f"query_id bigint, vec_id bigint, score {score_type}"
    row_type = arrow_type(schema)
    dtype = row_type.field("score").type.to_pandas_dtype()

    def search_shard(shard: pa.Table, block: pa.Table) -> pa.Table:
        results = []
        if shard.num_rows and block.num_rows:
            shard = shard.sort_by("vec_id")
            ids = shard["vec_id"].to_numpy()
            matrix = _to_matrix(shard["embedding"], dtype)
            index = build_index(matrix)
            query_matrix = _to_matrix(block["embedding"], dtype, matrix.shape[1])
            for query_id, query in zip(block["vec_id"].to_pylist(), query_matrix):
                rows = index.candidates(query, k + 1)
                rows = rows[ids[rows] != query_id]
                scores = (matrix[rows] * query).cumsum(axis=1)[:, -1]
                top_k = np.lexsort((rows, -scores))[:k]
                results += [
                    (query_id, *match)
                    for match in zip(ids[rows[top_k]].tolist(), scores[top_k].tolist())
                ]
        return pa.Table.from_batches(
            rows_to_batches(results, row_type), pa.schema(row_type)
        )

    vectors, queries = (
        stored(
            df.groupBy("vec_id").agg(F.max("embedding").alias("embedding")), "vectors"
        )
        for df in (vectors, queries)
    )
    shards = max(1, math.ceil(vectors.count() / rows_per_shard))
    parallelism = vectors.sparkSession.sparkContext.defaultParallelism
    blocks = max(
        math.ceil(queries.count() / rows_per_shard), math.ceil(parallelism / shards)
    )
    vector_groups = _group_by_shard_and_block(
        _partition_and_replicate(vectors, "shard", shards, "block", blocks),
        shards,
        blocks,
    )
    query_groups = _group_by_shard_and_block(
        _partition_and_replicate(queries, "block", blocks, "shard", shards),
        shards,
        blocks,
    )
    matches = vector_groups.cogroup(query_groups).applyInArrow(search_shard, schema)
    ranked = top_per_group(
        matches, ["query_id"], [desc("score"), "vec_id"], k, place="rank"
    )
    return ranked.select("query_id", "rank", "vec_id", "score")
