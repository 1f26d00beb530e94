import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from spokeslice.llm.substring_dedup import (
    duplicate_spans,
    greedy_factors,
    remove_repeated_passages,
)
from tests.llm.support import (
    CLASHING_NAMES,
    documents,
    generate_words,
    with_clashing_columns,
    split_words,
)
from tests.support import assert_rows


def sliding_windows(sequence, window: int) -> list[tuple]:
    return [
        tuple(sequence[start : start + window])
        for start in range(len(sequence) - window + 1)
    ]


def get_covered_positions(sequence, seen: set[tuple], window: int) -> set[int]:
    return {
        start + n
        for start, ngram in enumerate(sliding_windows(sequence, window))
        if ngram in seen
        for n in range(window)
    }


def expand_spans(spans) -> list[int]:
    return [position for start, stop in spans for position in range(start, stop)]


def test_finds_duplicate_window_spanning_factor_boundary():
    assert greedy_factors("abcdez", "abcxbcde") == [(0, 3), (3, 5), (5, 6)]
    assert duplicate_spans(b"a b c d e z", b"a b c x b c d e", window=4) == [(1, 5)]


@settings(max_examples=500, deadline=None, database=None)
@given(st.text("abc", max_size=40), st.text("ab", max_size=40), st.integers(2, 6))
def test_duplicate_spans_cover_exactly_the_shared_windows(block, reference, window):
    spans = duplicate_spans(
        " ".join(block).encode(), " ".join(reference).encode(), window
    )
    assert expand_spans(spans) == sorted(
        get_covered_positions(block, set(sliding_windows(reference, window)), window)
    )


@pytest.mark.parametrize(("window", "block_windows"), [(13, 256), (4, 7)])
def test_matches_sequential_deduplication(spark, window, block_windows):
    rng = random.Random(window)
    boilerplate = generate_words(rng, 60)
    corpus = [generate_words(rng, 30_000)]
    for i in range(240):
        source = rng.choice(corpus)
        start = rng.randrange(len(source))
        excerpt = source[
            start : start + rng.choice([window - 1, window, window + 1, 60, 900])
        ]
        filler = generate_words(
            rng, rng.randrange(1, 50), vocabulary=rng.choice([2, 5000])
        )
        corpus.append(
            source
            if i % 9 == 0
            else filler + excerpt + boilerplate * (i % 3 == 0) + filler
        )
    rng.shuffle(corpus)
    texts = [
        "".join(word + rng.choice([" ", " ", "\n", " \t"]) for word in words)
        for words in corpus
    ]

    result = remove_repeated_passages(
        documents(spark, enumerate(texts)), window, block_windows
    )
    seen = set()
    for row, words in zip(result.orderBy("doc_id").collect(), corpus, strict=True):
        removed = get_covered_positions(words, seen, window)
        assert (row.n_words, row.n_removed) == (len(words), len(removed))
        assert expand_spans(row.removed_spans) == sorted(removed)
        assert split_words(row.text) == [
            word for position, word in enumerate(words) if position not in removed
        ]
        seen.update(sliding_windows(words, window))


def test_handles_edge_case_rows_and_clashing_columns(spark):
    unchanged = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, "a b é"),
        (4, "a b é"),
        (4, "a b é d"),
        (5, "A b é"),
    ]
    unchanged += [(None, "a b é"), (None, "p q r"), (6, "p q r p q r")]
    docs = with_clashing_columns(
        documents(spark, [*unchanged, *[(7, " x\xa0y\n\na\tb é z\n")] * 2])
    )
    passthrough = ["mine"] * len(CLASHING_NAMES)
    expected = [
        (doc_id, text, *passthrough, len(split_words(text)), 0, [])
        for doc_id, text in unchanged
    ]
    expected += [
        (7, " x\xa0y\n\nz\n", *passthrough, 5, 3, [{"start": 1, "stop": 4}])
    ] * 2
    assert_rows(remove_repeated_passages(docs, window=3), expected)
