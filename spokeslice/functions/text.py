"""Tokenisation, sentence splitting and bigram extraction."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat_ws,
    flatten,
    greatest,
    lit,
    lower,
    regexp_extract_all,
    size,
    split,
    transform,
    zip_with,
)

from spokeslice.functions.columns import ColumnOrName, as_column

WORD_PATTERN = r"\p{L}+"
SENTENCE_END_PATTERN = r"[.!?\n]"
CLAUSE_END_PATTERN = r"[.!?\n,;:]"


def _extract_words(text: Column) -> Column:
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def _lower_case(text: ColumnOrName) -> Column:
    return lower(coalesce(as_column(text), lit("")))


def _bigrams(words: Column) -> Column:
    num_pairs = greatest(size(words) - 1, lit(0))
    return zip_with(
        F.slice(words, 1, num_pairs),
        F.slice(words, 2, num_pairs),
        lambda a, b: concat_ws(" ", a, b),
    )


def tokenize(text: ColumnOrName) -> Column:
    """Split text into lowercase tokens of Unicode letters, in order. Null text yields an empty array."""
    return _extract_words(_lower_case(text))


def tokenize_with_punctuation(text: ColumnOrName) -> Column:
    """Tokenise text, keeping clause-ending punctuation as separate tokens."""
    return regexp_extract_all(
        _lower_case(text), lit(f"{WORD_PATTERN}|{CLAUSE_END_PATTERN}"), 0
    )


def split_sentences(text: ColumnOrName) -> Column:
    """Split text on full stops, exclamation marks, question marks and newlines."""
    return split(text, SENTENCE_END_PATTERN)


def extract_bigrams(text: ColumnOrName) -> Column:
    """Extract space-joined bigrams without crossing sentence boundaries."""
    return flatten(
        transform(
            transform(split_sentences(_lower_case(text)), _extract_words), _bigrams
        )
    )
