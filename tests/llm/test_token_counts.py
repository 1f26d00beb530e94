import random

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from sentencepiece import SentencePieceProcessor

from spokeslice.llm.encoding import resolve_tokenizer_path
from spokeslice.llm.token_counts import (
    TokenCounter,
    find_single_token_words,
    with_token_counts,
)
from tests.llm.support import documents, generate_words
from tests.support import assert_rows, final_plan, make_df

TOKENIZER_PATH = resolve_tokenizer_path("piece_bpe_32k.model")
MODEL = SentencePieceProcessor(model_file=str(TOKENIZER_PATH))
COUNTER = TokenCounter(MODEL)
FRAGMENTS = [
    *"a7é.;{▁ \t\n\r\x00\xa0中😀",
    "  ",
    " " * 17,
    "the",
    " the",
    "<s>",
    "</s>",
    "<unk>",
    "<0x41>",
]


@settings(max_examples=500, deadline=None, database=None)
@given(st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text())
def test_token_counts_match_sentencepiece(text):
    assert COUNTER.count(text.encode()) == len(MODEL.encode(text))


def test_single_token_words_skip_bpe_merging():
    counter = TokenCounter(MODEL)
    assert counter.count(b"the house of cards") == 4
    assert counter.count(b"the xqzwv") == len(MODEL.encode("the xqzwv"))
    assert counter.keys() - set(find_single_token_words(MODEL)) == {b" xqzwv"}


def test_counts_edge_case_rows_and_overwrites_existing_column(spark):
    long_text = " ".join(generate_words(random.Random(1), 100_000))
    records = [
        (1, None),
        (2, ""),
        (3, " "),
        (4, long_text),
        (5, "x" * 50_000),
        (6, "twice"),
        (6, "twice"),
        (None, "a b"),
    ]
    result_df = with_token_counts(
        documents(spark, records).withColumn("n_tokens", lit("old")), TOKENIZER_PATH
    )
    assert_rows(
        result_df,
        [(doc_id, text, len(MODEL.encode(text or ""))) for doc_id, text in records],
    )


def test_token_counting_does_not_shuffle(spark):
    assert "Exchange" not in final_plan(
        with_token_counts(make_df(spark, "text string", [("a",)]), TOKENIZER_PATH)
    )
