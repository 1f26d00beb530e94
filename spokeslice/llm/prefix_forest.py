"""Approximate nearest neighbour search by inner product, using a locality-sensitive hashing (LSH) forest.

The index follows Bawa et al., "LSH Forest" (WWW 2005). The stopping criterion follows Aumüller et al., "PUFFINN"
(ESA 2019): it depends on the target recall, so the search adapts to the data and there is no cap on candidates.
"""

import math
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, exists, lit, zeroifnull

from spokeslice.llm.vectors import filter_finite_vectors, search_shards

_BITS = 32
# Levels to ascend per step below the prefix directory, where most nodes hold at most one vector.
_DEEP_STRIDE = 4
_SHARD_ROWS = 1 << 15


def _concat_ranges(starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, stop)`` into one array."""
    lengths = stops - starts
    return np.repeat(stops - lengths.cumsum(), lengths) + np.arange(lengths.sum())


class PrefixForest:
    """LSH forest in which each tree is a sorted array of random-hyperplane hashes and each node is a range of it.

    Vectors are augmented with one dimension that equalises their norms, so a larger inner product means a smaller
    angle. All trees are stored contiguously in one array, with the tree index in the bits above each hash. A directory
    maps each short prefix to its start offset, so only deeper nodes require a binary search.
    """

    def __init__(
        self, vectors: np.ndarray, trees: int, recall: float, seed: int
    ) -> None:
        self._recall = recall
        self._planes = np.random.default_rng(seed).standard_normal(
            (trees, vectors.shape[1] + 1, _BITS), np.float32
        )
        norms = np.linalg.norm(vectors, axis=1)
        max_norm = norms.max()
        augmented = (
            np.column_stack([vectors, np.sqrt(max_norm**2 - norms**2)]) / max_norm
        ).astype(np.float32)
        self._vectors = np.ascontiguousarray(augmented[:, :-1])
        self._gathered = np.empty_like(self._vectors)
        self._roots = np.arange(trees, dtype=np.int64) << _BITS
        keys = np.empty((trees, len(vectors)), np.int64)
        rows = np.empty((trees, len(vectors)), np.int32)
        for tree, planes in enumerate(self._planes):
            hashes = self._strings(augmented @ planes)
            rows[tree] = np.argsort(hashes)
            keys[tree] = self._roots[tree] + hashes[rows[tree]]
        self._keys = keys.ravel()
        self._rows = rows.ravel()
        self._listed_depth = max(0, len(vectors).bit_length() - 3)
        prefixes = np.arange((trees << self._listed_depth) + 1)
        self._directory = self._keys.searchsorted(
            prefixes << (_BITS - self._listed_depth)
        )

    @staticmethod
    def _strings(projections: np.ndarray) -> np.ndarray:
        return np.packbits(projections > 0).view(">u4").astype(np.int64)

    def _longest_prefix(self, keys: np.ndarray, insertion_points: np.ndarray) -> int:
        """Return the longest common prefix length in any tree. The best match is adjacent to an insertion point."""
        neighbours = self._keys.take(
            [insertion_points - 1, insertion_points], mode="clip"
        )
        return _BITS - int((neighbours ^ keys).min()).bit_length()

    def _nodes(self, keys: np.ndarray, depth: int) -> np.ndarray:
        """Return, for each tree, the start and stop offsets of hashes sharing a ``depth``-bit prefix with its key."""
        min_keys = keys >> (_BITS - depth) << (_BITS - depth)
        bounds = np.column_stack([min_keys, min_keys + (1 << (_BITS - depth))])
        if depth > self._listed_depth:
            return self._keys.searchsorted(bounds).T
        return self._directory.take(bounds >> (_BITS - self._listed_depth)).T

    def _ascent(self, max_depth: int) -> list[int]:
        return [
            *range(max_depth, self._listed_depth, -_DEEP_STRIDE),
            *range(min(max_depth, self._listed_depth), 0, -1),
        ]

    def _chance_of_finding(self, cosine: float, depth: int) -> float:
        collision_prob = 1 - math.acos(min(1.0, max(-1.0, cosine))) / math.pi
        return 1 - (1 - collision_prob**depth) ** len(self._roots)

    def candidates(self, query: np.ndarray, k: int) -> np.ndarray:
        """Find candidate rows by ascending all trees in lockstep from the longest prefix match in any tree.

        The search stops once a vector as close as the current k-th best would have been visited with probability
        ``recall``. Closer vectors are even more likely to be visited. Returns the top ``k`` visited rows, plus any that
        tie with them within float32 rounding error.
        """
        size = len(self._vectors)
        norm = np.linalg.norm(query)
        if size <= k or norm == 0:
            return np.arange(size)
        unit_query = (query / norm).astype(np.float32)
        tolerance = (len(query) + 3) * np.finfo(np.float32).eps
        keys = self._roots + self._strings(unit_query @ self._planes[:, :-1])
        starts = stops = self._keys.searchsorted(keys)
        seen = np.zeros(size, bool)
        rows = np.empty(0, np.intp)
        cosines = np.empty(0, np.float32)
        for depth in self._ascent(self._longest_prefix(keys, starts)):
            lows, highs = self._nodes(keys, depth)
            prev_seen = seen.copy()
            seen.put(
                self._rows.take(
                    _concat_ranges(
                        np.concatenate([lows, stops]), np.concatenate([starts, highs])
                    )
                ),
                True,
            )
            new_rows = np.flatnonzero(seen != prev_seen)
            starts = lows
            stops = highs
            new_vectors = self._vectors.take(
                new_rows, axis=0, out=self._gathered[: len(new_rows)], mode="clip"
            )
            rows = np.concatenate([rows, new_rows])
            cosines = np.concatenate([cosines, new_vectors @ unit_query])
            if len(rows) >= k:
                cutoff = np.partition(cosines, -k)[-k] - tolerance
                top_idx = np.flatnonzero(cosines >= cutoff)
                rows, cosines = rows[top_idx], cosines[top_idx]
                if self._chance_of_finding(cutoff, depth) >= self._recall:
                    return rows
        # The search reached the roots, so every vector is a candidate.
        return np.arange(size)


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    return filter_finite_vectors(df).filter(exists("embedding", lambda x: x != 0))


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    recall: float = 0.9,
    trees: int = 128,
    shard_rows: int = _SHARD_ROWS,
    seed: int = 0,
) -> DataFrame:
    """Return the approximate top ``k`` neighbours of each query by inner product.

    Each true neighbour is found with probability at least ``recall``. Both inputs need ``vec_id`` and ``embedding``;
    other columns are ignored. Returns the output of ``search_shards``, with exact double-precision scores. There is no
    training step and every vector is indexed. More ``trees`` reach the same recall with fewer candidates, at a cost of
    14 bytes per tree for each vector in a shard.

    Rows with a null id, a null or zero vector, or a null or non-finite component are skipped. Shorter vectors are
    treated as zero-padded. A query with fewer than ``k`` candidates returns all of them.
    """
    if not 0 < recall < 1 or trees < 1:
        raise ValueError(
            "the recall must lie between 0 and 1, and a forest needs a tree"
        )
    build_index = partial(PrefixForest, trees=trees, recall=recall, seed=seed)
    return search_shards(
        _filter_valid_vectors(vectors),
        _filter_valid_vectors(queries),
        build_index,
        k,
        "double",
        shard_rows,
    )


class _BruteForceIndex(NamedTuple):
    """Exhaustive search that scores every vector in the shard."""

    vectors: np.ndarray

    def candidates(self, query: np.ndarray, k: int) -> np.ndarray:
        scores = self.vectors @ query
        return np.flatnonzero(
            scores >= np.sort(scores)[-k:][0] - 1e-12 * np.abs(scores).max()
        )


def recall_at_k(
    results: DataFrame, vectors: DataFrame, queries: DataFrame, k: int
) -> float | None:
    """Return recall@k of ``results`` against brute-force ground truth, or ``None`` if the ground truth is empty."""
    ground_truth = search_shards(
        _filter_valid_vectors(vectors),
        _filter_valid_vectors(queries),
        _BruteForceIndex,
        k,
        "double",
        _SHARD_ROWS,
    )
    joined = ground_truth.join(
        results.withColumn("hit", lit(1)), ["query_id", "vec_id"], "left"
    )
    return joined.agg(avg(zeroifnull("hit"))).first()[0]
