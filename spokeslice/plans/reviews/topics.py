"""Topic modelling of reviews with latent Dirichlet allocation (LDA)."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_position,
    array_repeat,
    col,
    collect_set,
    desc,
    explode,
    explode_outer,
    lit,
    log,
    nullif,
    posexplode,
    size,
    sort_array,
)

from spokeslice.functions.vectors import sparse_vector
from spokeslice.operators.ranking import top_per_group
from spokeslice.operators.running import with_row_index
from spokeslice.operators.topic_model import (
    TopicModel,
    fit_topics,
    infer_topic_mixtures,
)
from spokeslice.plans.reviews.sentiment import extract_content_words
from spokeslice.runtime.intermediates import materialise, repartition_for_parallelism
from spokeslice.sources.extracts import write_table
from spokeslice.sources.tables import literal_table

_TOPIC_SCHEMA = "topic_id int, leading_words string"
# Ranges from 0 (rank a topic's words by exclusivity to that topic) to 1 (rank them by frequency).
_RELEVANCE_LAMBDA = 0.4


def _vectorise_documents(
    documents: DataFrame, vocabulary: DataFrame, num_features: int
) -> DataFrame:
    occurrences = documents.select(
        "review_id", explode_outer("words").alias("word")
    ).join(vocabulary, "word", "left")
    review_slots = occurrences.groupBy("review_id").agg(
        sort_array(collect_set("slot")).alias("slots")
    )
    features = sparse_vector(
        num_features, col("slots"), array_repeat(lit(1.0), size("slots"))
    )
    return repartition_for_parallelism(
        materialise(
            review_slots.select("review_id", features.alias("features")),
            "review-vectors",
        )
    )


def _get_top_topic_words(
    model: TopicModel, vocabulary: DataFrame, num_words: int
) -> list[str]:
    """Return each topic's top words by relevance (Sievert and Shirley, 2014), penalising words common to all topics.

    Model weights are per feature slot. Words sharing a slot split its weight in proportion to document frequency.
    """
    weights = model.weights
    topic_probs = weights / weights.sum(axis=0)
    marginal_probs = weights.sum(axis=1, keepdims=True) / weights.sum()
    relevance = np.log(topic_probs) - (1 - _RELEVANCE_LAMBDA) * np.log(marginal_probs)
    slot_relevance = pa.table(
        {"slot": np.arange(len(weights)), "relevances": list(relevance)}
    )
    word_relevance = (
        vocabulary.join(
            vocabulary.groupBy("slot").agg(F.sum("count").alias("in_slot")), "slot"
        )
        .join(vocabulary.sparkSession.createDataFrame(slot_relevance), "slot")
        .select(
            "word", "count", "in_slot", posexplode("relevances").alias("theme", "own")
        )
    )
    order_by = [
        desc(col("own") + _RELEVANCE_LAMBDA * log(col("count") / col("in_slot"))),
        "word",
    ]
    top_words = sorted(
        top_per_group(word_relevance, ["theme"], order_by, num_words)
        .select("theme", "place", "word")
        .collect()
    )
    return [
        ", ".join(row.word for row in top_words if row.theme == topic)
        for topic in range(weights.shape[1])
    ]


def run_topics(
    reviews: DataFrame,
    terms: DataFrame,
    output_dir: str,
    k: int = 8,
    leading_words: int = 8,
    passes: int = 30,
    max_slots: int = 1 << 18,
    seed: int = 0,
) -> DataFrame:
    """Fit LDA and write ``themes`` (top words per topic) and ``review_themes`` (dominant topic and share per review).

    The lexicon is used only for stop words. Every word found in more than one review gets a feature slot; beyond
    ``max_slots`` words, rarer ones share slots with others. Each of the ``passes`` uses the full corpus, regardless
    of its size. Reviews with no in-vocabulary words get a null topic.
    """
    documents = materialise(
        extract_content_words(reviews, terms).drop("score"), "review-words"
    )
    counts = documents.select(explode("words").alias("word")).groupBy("word").count()
    indexed_words = with_row_index(
        counts.filter(col("count") > 1), [desc("count"), "word"]
    )
    vocabulary = indexed_words.withColumn("slot", col("row_index") % max_slots)
    mixtures = documents.withColumn("mixture", lit(None).cast("array<double>"))
    topic_labels = []
    if num_features := min(max_slots, indexed_words.count()):
        vectors = _vectorise_documents(documents, vocabulary, num_features)
        model = fit_topics(vectors, k, passes, seed)
        topic_labels = _get_top_topic_words(model, vocabulary, leading_words)
        mixtures = infer_topic_mixtures(vectors, "review_id", model)

    topics = literal_table(
        reviews.sparkSession, list(enumerate(topic_labels, 1)), _TOPIC_SCHEMA
    )
    topic_share = nullif(array_max("mixture"), lit(0.0))
    topic_id = array_position("mixture", topic_share).cast("int")
    review_topics = (
        mixtures.withColumns({"topic_id": topic_id, "topic_share": topic_share})
        .join(write_table(topics, output_dir, "themes"), "topic_id", "left")
        .select("review_id", "topic_id", "topic_share", "leading_words")
    )
    return write_table(review_topics, output_dir, "review_themes")
