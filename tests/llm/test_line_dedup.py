import random
from itertools import pairwise

import pytest

from spokeslice.llm import line_dedup
from spokeslice.llm.line_dedup import chunk_bounds, remove_repeated_chunks
from tests.llm.support import (
    CLASHING_NAMES,
    documents,
    generate_words,
    with_clashing_columns,
)
from tests.support import assert_rows, final_plan


def split_chunks(lines: list[str], min_lines: int = 2) -> list[tuple[str, ...]]:
    return [
        tuple(lines[a:b])
        for a, b in pairwise(chunk_bounds([line.encode() for line in lines], min_lines))
    ]


def deduplicate_sequentially(texts: list[str], min_lines: int) -> list[tuple]:
    seen, results = set(), []
    for doc_id, text in enumerate(texts):
        retained, removed = [], []
        for chunk in split_chunks(text.split("\n"), min_lines):
            (
                removed
                if chunk in seen and sum(bool(line.strip()) for line in chunk) > 1
                else retained
            ).append(chunk)
            seen.add(chunk)
        results.append(
            (
                doc_id,
                "\n".join(line for chunk in retained for line in chunk),
                len(removed),
                sum(map(len, removed)),
            )
        )
    return results


def generate_corpus() -> list[str]:
    rng = random.Random(1)
    passages = [
        [f"é{line}\r" for line in generate_words(rng, length)] for length in (3, 12, 40)
    ]
    passages += [["", " "] * 6, ["x"] * 9]
    parts = [
        [*generate_words(rng, rng.randrange(6)), *rng.choice(passages)]
        for _ in range(200)
    ]
    texts = [
        "\n".join(first + second) for first, second in zip(parts[::2], parts[1::2])
    ]
    return [*texts, *texts[:5], "\n".join(generate_words(rng, 50_000, vocabulary=30))]


@pytest.mark.parametrize("min_lines", [2, 4])
def test_prepending_and_appending_lines_preserves_interior_chunks(min_lines):
    rng = random.Random(min_lines)
    lines = generate_words(rng, 500)
    original = split_chunks(lines, min_lines)
    assert min(map(len, original)) >= min_lines
    for shift in range(1, 8):
        assert set(original[1:-1]) <= set(
            split_chunks(
                generate_words(rng, shift) + lines + generate_words(rng, shift),
                min_lines,
            )
        )


@pytest.mark.parametrize("min_lines", [2, 3])
def test_matches_sequential_deduplication(spark, min_lines):
    texts = generate_corpus()
    assert_rows(
        remove_repeated_chunks(documents(spark, enumerate(texts)), min_lines),
        deduplicate_sequentially(texts, min_lines),
    )


def test_fingerprint_collisions_do_not_remove_distinct_chunks(spark, monkeypatch):
    monkeypatch.setattr(line_dedup, "_fingerprint", len)
    texts = generate_corpus()[:-1]
    assert_rows(
        remove_repeated_chunks(documents(spark, enumerate(texts))),
        deduplicate_sequentially(texts, 2),
    )


def test_removes_shared_passage_at_any_offset_but_keeps_unique_and_isolated_lines(
    spark,
):
    passage = [f"shared {i}" for i in range(40)]
    prefixes = {
        n: [f"own {n} {line}" for line in range(n % 7 + 1)] + ["lone", f"own {n}"]
        for n in range(30)
    }
    result = remove_repeated_chunks(
        documents(
            spark, [(n, "\n".join(lines + passage)) for n, lines in prefixes.items()]
        )
    )
    for row in result.collect():
        assert row.text.split("\n")[: len(prefixes[row.doc_id])] == prefixes[row.doc_id]
        assert row.removed_lines >= 34 if row.doc_id else row.removed_lines == 0


def test_empties_duplicate_document_with_blank_lines_between_paragraphs(spark):
    text = "".join(f"paragraph {i}\n\n \n" for i in range(30))
    assert_rows(
        remove_repeated_chunks(documents(spark, [(2, text), (1, text)]))[
            "doc_id", "text"
        ],
        [(1, text), (2, "")],
    )


def test_corpus_is_shuffled_once(spark, tmp_path):
    with_clashing_columns(
        documents(spark, enumerate(generate_corpus()[:20]))
    ).write.parquet(str(tmp_path / "corpus"))
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.maxMetadataStringLength", 10_000)
    plan = final_plan(
        remove_repeated_chunks(session.read.parquet(str(tmp_path / "corpus")))
    )
    assert plan.count(str(tmp_path / "corpus")) == 1


def test_handles_edge_case_rows_and_clashing_columns(spark):
    unchanged = [
        (1, None),
        (2, ""),
        (3, "\n\n"),
        (4, "\n\n"),
        (5, "a\nb"),
        (5, "a\nb"),
        (5, "c\nd"),
        (None, "e\nf"),
    ]
    duplicates = [(6, "a\nb"), (6, "a\nb"), (None, "c\nd")]
    result = remove_repeated_chunks(
        with_clashing_columns(documents(spark, unchanged + duplicates))
    )
    passthrough = ["mine"] * len(CLASHING_NAMES)
    assert_rows(
        result,
        [(*row, *passthrough, 0, 0) for row in unchanged]
        + [(n, "", *passthrough, 1, 2) for n, _ in duplicates],
    )
