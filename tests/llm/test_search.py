import math

import numpy as np
import pytest

from spokeslice.llm.impact_search import ImpactIndex, exact_top_k
from spokeslice.llm.prefix_forest import PrefixForest, recall_at_k, nearest_neighbours
from tests.llm.support import with_clashing_columns
from tests.support import assert_rows, make_df, collect_rows

SCHEMA = "vec_id bigint, embedding array<float>"
EDGE_CASE_ROWS = [
    *[
        (0, [1.0, 0.0]),
        (0, [1.0, 0.0]),
        (1, [0.5, 0.25]),
        (2, [0.5, 0.25]),
        (2, [0.5, 0.25]),
        (3, [-1.0]),
    ],
    *[
        (5, []),
        (6, [2.0, 0.0, 9.0]),
        (7, None),
        (8, [1.0, None]),
        (9, [math.nan, 1.0]),
        (10, [math.inf, 1.0]),
    ],
    *[(4, [0.0, 0.0]), (None, [5.0, 5.0])],
]


def make_embeddings_df(spark, matrix: np.ndarray):
    return make_df(spark, SCHEMA, enumerate(matrix.tolist()))


def brute_force_top_k(matrix: np.ndarray, query_ids: range, k: int) -> list[tuple]:
    results = []
    for query_id in query_ids:
        scores = (matrix * matrix[query_id]).sum(axis=1)
        top_ids = [
            vec_id
            for vec_id in np.argsort(-scores, kind="stable").tolist()
            if vec_id != query_id
        ][:k]
        results += [
            (query_id, rank, vec_id, scores[vec_id].item())
            for rank, vec_id in enumerate(top_ids, 1)
        ]
    return results


@pytest.mark.parametrize("levels", [1, 5, 128])
@pytest.mark.parametrize(
    ("largest", "density"), [(2, 1.0), (300, 1.0), (300, 0.1), (2**27, 0.5)]
)
def test_impact_index_candidates_include_top_k_and_ties(levels, largest, density):
    rng = np.random.default_rng(levels)
    matrix = rng.integers(-largest, largest, (500, 12)) * (
        rng.random((500, 12)) < density
    )
    index = ImpactIndex(matrix, levels)
    for query in matrix[:40]:
        scores = matrix @ query
        assert set(np.flatnonzero(scores >= np.sort(scores)[-7])) <= set(
            index.candidates(query, 7)
        )


def test_pruning_leaves_few_candidates_to_rescore():
    matrix = np.floor(
        128 * np.random.default_rng(1).standard_normal((8000, 64))
    ).astype(np.int64)
    index = ImpactIndex(matrix, 128)
    assert max(len(index.candidates(query, 10)) for query in matrix[:20]) <= 500


def test_sharded_exact_search_matches_brute_force(spark):
    matrix = np.random.default_rng(2).standard_normal((900, 16), np.float32)
    matrix[::3] = matrix[0]
    vectors = make_embeddings_df(spark, matrix)
    result = exact_top_k(
        vectors, vectors.filter("vec_id % 4 = 0"), k=10, shard_rows=100
    )
    assert_rows(
        result,
        brute_force_top_k(
            np.floor(1024 * matrix.astype(float)).astype(np.int64), range(0, 900, 4), 10
        ),
    )


def test_exact_search_handles_edge_case_rows(spark):
    vectors = with_clashing_columns(
        make_df(spark, SCHEMA, [*EDGE_CASE_ROWS, (11, [1e30, 0.0])])
    )
    result = exact_top_k(
        vectors, vectors.filter("vec_id in (0, 4, 7, 9, 11)"), k=10, scale=4
    )
    expected = [
        (0, rank, *match)
        for rank, match in enumerate(
            [(6, 32), (1, 8), (2, 8), (4, 0), (5, 0), (3, -16)], 1
        )
    ]
    assert_rows(
        result,
        expected
        + [(4, rank, vec_id, 0) for rank, vec_id in enumerate([0, 1, 2, 3, 5, 6], 1)],
    )


@pytest.mark.parametrize("spread_of_norms", [0.0, 0.7])
def test_prefix_forest_meets_recall_target_with_exact_scores(spark, spread_of_norms):
    rng = np.random.default_rng(3)
    matrix = rng.standard_normal((6000, 32))
    matrix *= rng.lognormal(0, spread_of_norms, (6000, 1)) / np.linalg.norm(
        matrix, axis=1, keepdims=True
    )
    matrix = matrix.astype(np.float32).astype(float)
    vectors = make_embeddings_df(spark, matrix)
    queries = vectors.filter("vec_id % 40 = 0")
    result = nearest_neighbours(vectors, queries, k=20, shard_rows=3000)
    actual = sorted(collect_rows(result))
    expected = brute_force_top_k(matrix, range(0, 6000, 40), 20)
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    assert actual == sorted(actual, key=lambda row: (row[0], -row[3], row[2]))
    assert [row[3] for row in actual] == pytest.approx(
        [matrix[row[0]] @ matrix[row[2]] for row in actual], abs=1e-12
    )
    recall = len({row[::2] for row in actual} & {row[::2] for row in expected}) / len(
        expected
    )
    assert recall >= 0.9 and recall_at_k(
        result, vectors, queries, k=20
    ) == pytest.approx(recall)


def test_bottom_up_search_stops_early_for_close_neighbours(monkeypatch):
    rng, depths = np.random.default_rng(4), []
    matrix = np.repeat(rng.standard_normal((100, 32)), 30, axis=0) + rng.normal(
        0, 0.05, (3000, 32)
    )
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    forest = PrefixForest(matrix, trees=32, recall=0.99, seed=0)
    hit_probability = forest._chance_of_finding
    monkeypatch.setattr(
        forest,
        "_chance_of_finding",
        lambda cosine, depth: depths.append(depth) or hit_probability(cosine, depth),
    )
    assert set(forest.candidates(matrix[0], 10)) == set(
        np.argsort(-matrix @ matrix[0])[:10]
    )
    assert min(depths) > 20


@pytest.mark.parametrize("size", [1, 7, 700])
def test_node_range_contains_exactly_the_keys_with_its_prefix(size):
    forest = PrefixForest(
        np.random.default_rng(size).standard_normal((size, 8)),
        trees=3,
        recall=0.9,
        seed=0,
    )
    keys = forest._keys[size - 1 :: size]
    for depth in range(1, 33):
        for key, start, stop in zip(keys, *forest._nodes(keys, depth)):
            assert np.flatnonzero(
                (forest._keys ^ key) >> (32 - depth) == 0
            ).tolist() == list(range(start, stop))


def test_candidates_within_float32_precision_are_all_kept_for_rescoring():
    rng = np.random.default_rng(6)
    matrix = rng.standard_normal((2000, 32))
    matrix[:60] = 2 * matrix[0] + rng.normal(0, 1e-7, (60, 32))
    assert set(
        PrefixForest(matrix, trees=32, recall=0.9, seed=0).candidates(matrix[0], 5)
    ) == set(range(60))


def test_ties_between_duplicate_vectors_are_broken_by_id(spark):
    matrix = np.random.default_rng(5).standard_normal((900, 24), np.float32)
    matrix[::3] = 3 * matrix[0]
    vectors = make_embeddings_df(spark, matrix)
    result = nearest_neighbours(
        vectors, vectors.filter("vec_id = 6"), k=5, shard_rows=300
    )
    assert_rows(result.select("rank", "vec_id"), enumerate([0, 3, 9, 12, 15], 1))


def test_prefix_forest_handles_edge_case_rows(spark):
    vectors = with_clashing_columns(make_df(spark, SCHEMA, EDGE_CASE_ROWS))
    result = nearest_neighbours(vectors, vectors.filter("vec_id in (0, 4, 7, 9)"), k=20)
    assert_rows(
        result, [(0, 1, 6, 2.0), (0, 2, 1, 0.5), (0, 3, 2, 0.5), (0, 4, 3, -1.0)]
    )
