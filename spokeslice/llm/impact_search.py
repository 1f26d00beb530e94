"""Exact top-k search by integer inner product, using score-at-a-time traversal of an impact-ordered index."""

from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import floor, transform

from spokeslice.llm.vectors import filter_finite_vectors, search_shards, squared_norm

# Rescoring this fraction of a shard costs about as much as reading one more tier of its postings.
_RESCORE_FRACTION = 1 / 16


class ImpactIndex:
    """An inverted index with one posting list per dimension, segmented by quantised magnitude in descending order.

    Each posting holds a row index and the signed midpoint of its quantisation bucket. Zeros are not indexed.
    """

    def __init__(self, vectors: np.ndarray, levels: int) -> None:
        magnitudes = np.abs(vectors.T)
        self._size = len(vectors)
        self._step = int(magnitudes.max()) // levels + 1
        self._rows, self._values, ends = [], [], []
        for column, level in zip(vectors.T, magnitudes // self._step):
            nonzero_rows = np.flatnonzero(column)
            rows = nonzero_rows[np.argsort(-level[nonzero_rows], kind="stable")]
            self._rows.append(rows)
            self._values.append(
                np.sign(column[rows])
                * (level[rows] * self._step + (self._step - 1) / 2)
            )
            ends.append(
                np.bincount(level[rows], minlength=levels + 1)[::-1].cumsum()[::-1]
            )
        # For each dimension and level, the end offset of the segments at or above that level.
        self._ends = np.array(ends)

    def candidates(self, query: np.ndarray, k: int) -> np.ndarray:
        """Return candidate row indices guaranteed to include the top ``k`` and any ties.

        A segment's impact is its magnitude times the query's. Segments from all posting lists are accumulated in
        tiers, halving the impact threshold each time. After each tier, the unread segments and the quantisation error
        bound each partial score's error, so rows more than twice that bound below the k-th score are pruned.
        """
        if self._size <= k or not query.any():
            return np.arange(self._size)
        dimensions = np.flatnonzero(query)
        weights = query[dimensions].astype(float)
        impact_per_level = np.abs(weights) * self._step
        unread_levels = np.count_nonzero(self._ends[dimensions], axis=1)
        impact_threshold = (impact_per_level * unread_levels).max()
        offsets = [0] * len(dimensions)
        rounding_tolerance = 1e-9 * impact_per_level @ unread_levels
        scores = np.zeros(self._size)
        while True:
            impact_threshold /= 2
            unread_levels = np.minimum(
                unread_levels, impact_threshold // impact_per_level
            ).astype(int)
            ends = self._ends[dimensions, unread_levels].tolist()
            segments = list(zip(dimensions.tolist(), weights.tolist(), offsets, ends))
            rows = np.concatenate(
                [self._rows[d][start:end] for d, _, start, end in segments]
            )
            impacts = np.concatenate(
                [
                    weight * self._values[d][start:end]
                    for d, weight, start, end in segments
                ]
            )
            scores = scores + np.bincount(rows, impacts, self._size)
            offsets = ends

            error_bound = (
                np.abs(weights)
                @ np.maximum(unread_levels * self._step - 1, (self._step - 1) / 2)
                + rounding_tolerance
            )
            candidate_rows = np.flatnonzero(
                scores >= np.partition(scores, -k)[-k] - 2 * error_bound
            )
            if (
                len(candidate_rows) <= max(2 * k, _RESCORE_FRACTION * self._size)
                or not unread_levels.any()
            ):
                return candidate_rows


def _quantise_embeddings(df: DataFrame, scale: int) -> DataFrame:
    # By the Cauchy-Schwarz inequality, this norm bound keeps the inner product of any two vectors within 64 bits.
    in_range_df = filter_finite_vectors(df).filter(
        squared_norm() * float(scale) ** 2 < 2.0**62
    )
    return in_range_df.withColumn(
        "embedding", transform("embedding", lambda x: floor(scale * x.cast("double")))
    )


def exact_top_k(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    scale: int = 1024,
    levels: int = 128,
    shard_rows: int = 1 << 14,
) -> DataFrame:
    """Return each query's top ``k`` matches by inner product, after quantising each component x to ``floor(scale * x)``.

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. The output comes from ``search_shards``
    and is independent of ``levels`` (the number of segments per posting list) and ``shard_rows``.

    Rows are excluded if the id or vector is null, a component is null or non-finite, or the norm is large enough to
    overflow a score (2**31 after scaling). Vectors with fewer dimensions are treated as zero-padded. If there are fewer
    than ``k`` candidates, all are returned.
    """
    if scale < 1 or levels < 1:
        raise ValueError("the scale and the number of levels must be positive")
    build_index = partial(ImpactIndex, levels=levels)
    return search_shards(
        _quantise_embeddings(vectors, scale),
        _quantise_embeddings(queries, scale),
        build_index,
        k,
        "bigint",
        shard_rows,
    )
