import math
import random
from fractions import Fraction
from itertools import combinations

import pytest
from pyspark.sql.functions import create_map, lit

from spokeslice.llm import jaccard
from spokeslice.llm.jaccard import (
    drop_near_duplicates,
    near_duplicate_groups,
    similarity_join,
)
from spokeslice.llm.signatures import prefix_signatures
from tests.llm.support import (
    CLASHING_NAMES,
    documents,
    brute_force_clusters,
    generate_words,
    shingles,
    with_clashing_columns,
)
from tests.support import assert_rows


def apply_random_edits(
    rng: random.Random, words: list[str], num_edits: int
) -> list[str]:
    words = list(words)
    for _ in range(num_edits):
        position = rng.randrange(len(words) + 1)
        words[position : position + rng.randrange(2)] = generate_words(
            rng, rng.randrange(2), vocabulary=20
        )
    return words


@pytest.mark.parametrize(
    "threshold", [Fraction(1, 5), Fraction(1, 2), Fraction(3, 4), Fraction(1)]
)
@pytest.mark.parametrize("class_limits", [(), (3,), (2, 5), (0, 0)])
def test_sets_at_threshold_share_signature_within_size_bounds(threshold, class_limits):
    rng = random.Random(1)
    for _ in range(200):
        union = [
            rng.getrandbits(64) - 2**63
            for _ in range(rng.choice([1, 2, 4, 9, 17, 36, 70, 300]))
        ]
        overlap = math.ceil(threshold * len(union))
        # Give shared tokens higher frequencies so they sort towards the end of the token order.
        frequency = {
            token: rng.randrange(1, 6) + 3 * (n < overlap)
            for n, token in enumerate(union)
        }
        split_index = rng.randint(overlap, len(union))
        pair = union[:split_index], union[:overlap] + union[split_index:]
        left, right = (
            dict(
                prefix_signatures(
                    len(tokens),
                    tokens,
                    [frequency[t] for t in tokens],
                    threshold,
                    class_limits,
                )
            )
            for tokens in pair
        )
        assert any(
            left[key] >= len(pair[1]) and right[key] >= len(pair[0])
            for key in left.keys() & right.keys()
        )


def test_single_shared_token_gives_shared_signature_only_when_rare():
    rng = random.Random(2)
    pair = [[0, *(rng.getrandbits(62) for _ in range(5000))] for _ in range(2)]
    for frequency, expect_shared in ((2, True), (50, False), (5000, False)):
        left, right = (
            dict(
                prefix_signatures(
                    5001, tokens, [frequency] * 5001, Fraction(3, 4), (32, 1024)
                )
            )
            for tokens in pair
        )
        assert (
            bool(left.keys() & right.keys()) == expect_shared and len(left) < 8 * 5001
        )


@pytest.mark.parametrize(
    ("percent", "width", "class_limits"), [(75, 5, (3, 10)), (50, 2, (32, 1024))]
)
def test_near_duplicate_groups_match_brute_force(spark, percent, width, class_limits):
    rng = random.Random(percent)
    boilerplate = generate_words(rng, 70)
    corpus = [
        generate_words(rng, length)
        for length in (1, 3, 5, 8, 20, 40, 70, 130, 260)
        for _ in range(2)
    ]
    for _ in range(400):
        corpus.append(apply_random_edits(rng, rng.choice(corpus), rng.randrange(6)))
    corpus += [
        boilerplate + generate_words(rng, rng.randrange(8, 60)) for _ in range(150)
    ]
    chain = generate_words(rng, 400)
    corpus += [chain[start : start + 60] for start in range(0, 340, 7)]
    rng.shuffle(corpus)
    texts = [" ".join(words) for words in corpus]
    result = near_duplicate_groups(
        documents(spark, enumerate(texts)), percent / 100, width, class_limits
    )
    assert_rows(result, brute_force_clusters(texts, percent, width))


def test_large_cluster_needs_few_comparisons_per_document(spark, monkeypatch):
    rng = random.Random(3)
    pair_counts = []
    original_verify = jaccard._verified
    monkeypatch.setattr(
        jaccard,
        "_verified",
        lambda pairs, *args: pair_counts.append(pairs.count())
        or original_verify(pairs, *args),
    )
    original = generate_words(rng, 150)
    boilerplate = generate_words(rng, 84)
    cluster = [original] * 500 + [
        apply_random_edits(rng, original, 2) for _ in range(1500)
    ]
    unrelated = [
        boilerplate + generate_words(rng, 20, vocabulary=10**9) for _ in range(1000)
    ]
    result = near_duplicate_groups(
        documents(spark, enumerate(map(" ".join, cluster + unrelated)))
    )
    assert_rows(
        result.select("doc_id", "component_id"),
        [(n, 0 if n < 2000 else n) for n in range(3000)],
    )
    assert sum(pair_counts) < 5 * 1500


def test_similarity_join_returns_all_edges_between_distinct_sets(spark, monkeypatch):
    monkeypatch.setattr(jaccard, "_MEMBERS_PER_TILE", 8)
    rng = random.Random(4)
    originals = [generate_words(rng, length) for length in (10, 36, 68, 200)]
    texts = [
        " ".join(apply_random_edits(rng, rng.choice(originals), rng.randrange(5)))
        for _ in range(300)
    ]
    sets = [shingles(text) for text in texts]
    pairs = combinations(sorted({sets.index(shingle_set) for shingle_set in sets}), 2)
    similarities = [
        (a, b, len(sets[a] & sets[b]) / len(sets[a] | sets[b])) for a, b in pairs
    ]
    edges, membership = similarity_join(
        documents(spark, enumerate(texts)), class_limits=(3, 30)
    )
    assert_rows(edges, [edge for edge in similarities if edge[2] >= 0.75])
    assert_rows(
        membership,
        [(doc_id, sets.index(shingle_set)) for doc_id, shingle_set in enumerate(sets)],
    )


EDGE_CASE_ROWS = [
    *[
        (1, None, 0, 1),
        (2, None, 0, 2),
        (3, "", 0, 3),
        (4, " \t", 0, 4),
        (5, " \t", 0, 5),
    ],
    *[
        (6, "Two words", 1, 6),
        (7, "two\n WORDS", 1, 6),
        (7, "two\n WORDS", 1, 6),
        (None, "two words", 1, 6),
    ],
    *[
        (8, "É", 1, 8),
        (9, "é", 1, 9),
        (9, "é", 1, 9),
        (None, "alone", 1, None),
        (10, "two\xa0words", 1, 10),
    ],
    # A Jaccard similarity of 3/4 is exactly at the threshold; 3/5 is below it.
    *[
        (11, "a b c d e f g", 3, 11),
        (12, "a b c d e f g h", 4, 11),
        (13, "x y a b c d e f g", 5, 13),
    ],
]


def test_handles_edge_case_rows_long_texts_and_exact_threshold(spark):
    long_text = " ".join(f"n{i}" for i in range(60_004))
    records = [
        *EDGE_CASE_ROWS,
        (14, long_text, 60_000, 14),
        (15, f"{long_text} more", 60_001, 14),
    ]
    docs = with_clashing_columns(documents(spark, [record[:2] for record in records]))
    assert_rows(
        near_duplicate_groups(docs),
        [(doc_id, size, group) for doc_id, _, size, group in records],
    )


def test_drop_near_duplicates_keeps_one_full_row_per_group(spark):
    docs = with_clashing_columns(
        documents(spark, [record[:2] for record in EDGE_CASE_ROWS])
    )
    deduplicated = drop_near_duplicates(
        docs.withColumn("tags", create_map(lit("a"), lit(1)))
    )
    representatives = {
        (doc_id, text) for doc_id, text, _, group in EDGE_CASE_ROWS if doc_id == group
    }
    assert_rows(
        deduplicated,
        [
            (*row, *["mine"] * len(CLASHING_NAMES), [("a", 1)])
            for row in representatives
        ],
    )


@pytest.mark.parametrize(("size", "reach"), [(90, 120), (110, 100)])
def test_singleton_joins_large_component_without_replicating_it(spark, size, reach):
    members = spark.range(20_001).selectExpr(
        "7L as signature",
        "id as node",
        f"if(id = 0, {size}, 100) as size",
        f"if(id = 0, {reach}, 130) as reach",
        "least(id, 1) as component",
    )
    postings = members.drop("component")
    components = members.select("node", "component")
    partitioned, replicated = jaccard._tile_join_sides(
        jaccard._unresolved_postings(postings, components)
    )
    assert partitioned.count() == 20_001 and replicated.count() < 100
    assert partitioned.groupBy("tile").count().filter("count > 400").isEmpty()
    assert_rows(
        jaccard._pairs_across_components(postings, components),
        [(0, node) for node in range(1, 20_001)],
    )
