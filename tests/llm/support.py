"""Synthetic corpora and brute-force reference implementations of the operators."""

import random
import re
from collections.abc import Iterable, Sequence
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import make_df

# Names that could collide with the operators' internal columns.
CLASHING_NAMES = [
    "key",
    "row",
    "owner",
    "spans",
    "size",
    "count",
    "block",
    "cut",
    "identity",
    "odd.name",
]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_words(
    rng: random.Random, length: int, vocabulary: int = 5000
) -> list[str]:
    return [f"w{rng.randrange(vocabulary)}" for _ in range(length)]


def documents(
    spark: SparkSession, records: Iterable[Sequence], partitions: int = 3
) -> DataFrame:
    return make_df(spark, "doc_id bigint, text string", records).repartition(partitions)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *[lit("mine").alias(name) for name in CLASHING_NAMES])


def shingles(text: str | None, width: int = 5) -> set[tuple]:
    words = split_words(re.sub("[A-Z]+", lambda match: match[0].lower(), text or ""))
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    }


def brute_force_clusters(
    texts: Sequence[str | None], threshold_pct: int = 75, width: int = 5
) -> list[tuple[int, int, int]]:
    """Cluster texts by Jaccard similarity. Return (index, shingle count, lowest index in its cluster) for each."""
    sets, labels = [shingles(text, width) for text in texts], list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        overlap = len(sets[a] & sets[b])
        if (
            overlap
            and labels[a] != labels[b]
            and 100 * overlap >= threshold_pct * (len(sets[a]) + len(sets[b]) - overlap)
        ):
            low, high = sorted([labels[a], labels[b]])
            labels = [low if label == high else label for label in labels]
    return [
        (index, len(shingle_set), label)
        for index, (shingle_set, label) in enumerate(zip(sets, labels))
    ]
