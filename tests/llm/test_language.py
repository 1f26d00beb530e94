import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import length, lit

from spokeslice.llm import ppm
from spokeslice.llm.language import (
    fit_language_model,
    filter_by_language_confidence,
    sample_training_texts,
    with_language_predictions,
)
from tests.llm.support import CLASHING_NAMES, documents, with_clashing_columns
from tests.support import assert_rows, final_plan, make_df

# Two synthetic languages that use the same letters and differ only in letter order.
SYLLABLES = {"one": ["ka", "ti", "mo", "su"], "two": ["ki", "to", "mu", "sa"]}


def generate_sentence(rng: random.Random, lang: str, num_words: int = 20) -> str:
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=3)) for _ in range(num_words)
    )


def tree_of(texts: list[bytes], order: int) -> list[ppm.ContextLevel]:
    grams = np.concatenate(
        [batch for batch, _, _ in ppm.iter_gram_batches(texts, order)]
    )
    return ppm.build_context_tree(*np.unique(grams, return_counts=True), order)


def reference_code_length(
    training_texts: list[bytes], text: bytes, order: int
) -> float:
    def get_contexts(data: bytes):
        data = b" " * order + data
        return [
            (data[i], [data[i - n : i] for n in range(order, -1, -1)])
            for i in range(order, len(data))
        ]

    context_counts, bits = defaultdict(Counter), 0.0
    for byte, contexts in (
        entry for data in training_texts for entry in get_contexts(data)
    ):
        for context in contexts:
            context_counts[context][byte] += 1
    for byte, contexts in get_contexts(text):
        excluded = set()
        for counts in filter(None, map(context_counts.get, contexts)):
            total = sum(
                n for symbol, n in counts.items() if symbol not in excluded
            ) + len(counts)
            bits += math.log2(total / counts.get(byte, len(counts)))
            if byte in counts:
                break
            excluded |= counts.keys()
        else:
            bits += math.log2(256 - len(excluded))
    return bits


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    records = [
        (generate_sentence(rng, lang), lang) for lang in ["one"] * 200 + ["two"] * 20
    ]
    return fit_language_model(
        make_df(
            spark,
            "text string, lang string",
            [*records, (None, "three"), ("unlabelled", None)],
        )
    )


@pytest.mark.parametrize("order", [0, 1, 4, 6])
def test_code_lengths_match_byte_by_byte_reference(order, monkeypatch):
    monkeypatch.setattr(ppm, "_BYTES_PER_STEP", 50)
    rng = random.Random(order)
    training_texts = [bytes(rng.choices(b"abc \x00\xff", k=300)), b"abracadabra"]
    texts = [
        b"",
        b"a",
        b"abracadabra",
        bytes(rng.choices(b"abcz \x00\xff", k=400)),
        bytes(range(256)),
    ]
    expected = [reference_code_length(training_texts, text, order) for text in texts]
    assert ppm.code_lengths([tree_of(training_texts, order)], texts)[
        :, 0
    ] == pytest.approx(expected)


@pytest.mark.parametrize("context", [b"abr", b"zra", b"zzz"])
def test_next_byte_probabilities_sum_to_one(context):
    grams = (int.from_bytes(context, "big") << 8) + np.arange(256)
    assert np.exp2(
        -ppm.gram_bits(tree_of([b"abracadabra"], 3), grams)
    ).sum() == pytest.approx(1)


def test_classifies_unseen_texts_case_insensitively(spark, model):
    rng = random.Random(2)
    labels = ["one", "two"] * 50
    docs = documents(
        spark,
        [(n, generate_sentence(rng, lang, 2).upper()) for n, lang in enumerate(labels)],
    )
    assert model.languages == ["one", "two"]
    assert_rows(
        with_language_predictions(docs, model)
        .filter("score between 0.99 and 1")
        .select("doc_id", "lang_pred"),
        enumerate(labels),
    )


def test_prediction_uses_full_text(spark, model):
    rng = random.Random(3)
    text = f"{generate_sentence(rng, 'one', 150_000)} {generate_sentence(rng, 'two', 300_000)}"
    assert (
        with_language_predictions(documents(spark, [(1, text)]), model)
        .first()
        .lang_pred
        == "two"
    )


def test_handles_edge_case_rows_and_clashing_columns(spark, model):
    records = [
        (1, None),
        (2, ""),
        (3, "12 - 34 ½"),
        (None, "katimo"),
        (4, "kitomu"),
        (4, "kitomu"),
    ]
    predictions = with_language_predictions(
        with_clashing_columns(documents(spark, records)).withColumn(
            "score", lit("old")
        ),
        model,
    )
    assert predictions.columns == [
        "doc_id",
        "text",
        *CLASHING_NAMES,
        "score",
        "lang_pred",
        "bits_per_byte",
    ]
    expected = [
        (1, "und", 0.0),
        (2, "und", 0.0),
        (3, "und", 0.0),
        (None, "one", 1.0),
        (4, "two", 1.0),
        (4, "two", 1.0),
    ]
    assert_rows(
        predictions.select("doc_id", "lang_pred", "score"), expected, tolerance=1e-3
    )


def test_tie_predicts_first_language_and_is_filtered_out(spark):
    tied_model = fit_language_model(
        make_df(
            spark,
            "text string, lang string",
            [("same words", "b"), ("same words", "a")],
        )
    )
    docs = documents(spark, [(1, "same")])
    assert_rows(
        with_language_predictions(docs, tied_model).select("lang_pred", "score"),
        [("a", 0.5)],
    )
    assert filter_by_language_confidence(docs, tied_model).isEmpty()


def test_filter_drops_unseen_scripts_and_texts_without_letters_in_one_udf_pass(
    spark, model
):
    filtered = filter_by_language_confidence(
        documents(
            spark,
            [(1, "katimo sukati"), (2, "совсем другой язык"), (3, "42"), (4, None)],
        ),
        model,
    )
    assert final_plan(filtered).count("ArrowEvalPython") == 1
    assert_rows(filtered.select("doc_id"), [(1,)])


def test_model_without_labels_predicts_und_and_drops_only_texts_without_letters(spark):
    docs = make_df(spark, "text string, lang string", [("words", None), ("42", None)])
    empty_model = fit_language_model(docs)
    assert_rows(
        filter_by_language_confidence(docs, empty_model).select("text", "lang_pred"),
        [("words", "und")],
    )


def test_training_sample_is_stratified_by_language_and_deduplicated(spark):
    rng = random.Random(4)
    records = [(generate_sentence(rng, "one"), "one") for _ in range(2000)] + [
        ("kitomu", "two")
    ] * 3000
    sample = sample_training_texts(
        make_df(spark, "text string, lang string", records), sample_bytes=20_000
    )
    sizes = dict(sample.groupBy("lang").agg(F.sum(length("text"))).collect())
    assert 10_000 <= sizes["one"] < 10_000 + len(records[0][0]) and sizes["two"] == 6
