"""Use star ratings as labels to learn sentiment signals that the lexicon misses."""

from pyspark.ml.feature import HashingTF
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    avg,
    col,
    concat,
    count,
    count_if,
    desc,
    explode,
    greatest,
    least,
    lit,
    sqrt,
    stddev_pop,
    struct,
)

from spokeslice.functions.columns import first_matching_label
from spokeslice.functions.numeric import safe_divide
from spokeslice.functions.text import extract_bigrams, tokenize
from spokeslice.operators.classification import (
    fit_save_and_score,
    is_held_out,
    classification_metrics,
)
from spokeslice.operators.ranking import top_rows
from spokeslice.plans.reviews.sentiment import (
    HIGH_STARS,
    LOW_STARS,
    STARS,
    deduplicate_reviews,
)
from spokeslice.runtime.folders import join_path
from spokeslice.runtime.intermediates import materialise
from spokeslice.sources.extracts import write_table

# Unigrams and bigrams are hashed into this many features, so model size is independent of vocabulary size.
NUM_HASH_FEATURES = 1 << 16


def find_complaint_phrases(
    reviews: DataFrame, k: int = 50, min_low_reviews: int = 3
) -> DataFrame:
    """Return the ``k`` bigrams most strongly associated with low-rated reviews.

    ``ratio`` is the likelihood ratio of a bigram in 1- or 2-star reviews versus 4- or 5-star reviews. Add-one
    smoothing keeps rare bigrams from ranking highly by chance.
    """
    rated = deduplicate_reviews(
        reviews.filter(col("stars").isin(*LOW_STARS, *HIGH_STARS))
    )
    is_low = col("stars").isin(*LOW_STARS)
    counts = (
        rated.select(
            "stars", explode(array_distinct(extract_bigrams("body"))).alias("phrase")
        )
        .groupBy("phrase")
        .agg(
            count_if(is_low).alias("low_reviews"),
            count_if(~is_low).alias("high_reviews"),
        )
        .filter(col("low_reviews") >= min_low_reviews)
    )
    odds = (col("low_reviews") + 1) / (col("high_reviews") + 1)
    class_balance = rated.agg((count_if(~is_low) + 2) / (count_if(is_low) + 2)).scalar()
    return top_rows(counts, [desc(odds), "phrase"], k).select(
        "place",
        "phrase",
        "low_reviews",
        "high_reviews",
        (odds * class_balance).alias("ratio"),
    )


def find_lexicon_gaps(
    reviews: DataFrame, terms: DataFrame, min_gap: float = 0.4, min_z_score: float = 3.0
) -> DataFrame:
    """Find words missing from the lexicon whose mean rating is at least ``min_gap`` stars from the overall mean.

    ``evidence`` is the absolute z-score of that gap, used to filter out rare words. ``suggested_weight`` is one point
    per half star, clamped to the lexicon's range of -3 to 3, and should be confirmed by an analyst.
    """
    rated = deduplicate_reviews(reviews.filter(col("stars").isin(*STARS)))
    overall_stats = rated.agg(
        struct(avg("stars").alias("mean"), stddev_pop("stars").alias("deviation"))
    ).scalar()
    gap = col("mean_stars") - col("overall.mean")
    return (
        rated.select("stars", explode(array_distinct(tokenize("body"))).alias("term"))
        .groupBy("term")
        .agg(count("*").alias("reviews"), avg("stars").alias("mean_stars"))
        .join(terms, "term", "left_anti")
        .withColumn("overall", overall_stats)
        .withColumn(
            "evidence",
            safe_divide(F.abs(gap) * sqrt("reviews"), col("overall.deviation")),
        )
        .filter((F.abs(gap) >= min_gap) & (col("evidence") >= min_z_score))
        .withColumn(
            "suggested_weight",
            greatest(least(F.round(2 * gap), lit(3)), lit(-3)).cast("int"),
        )
        .drop("overall")
    )


def with_text_features(reviews: DataFrame) -> DataFrame:
    """Add binary hashed unigram and bigram ``features`` for the polarity model. Bigrams capture negation."""
    hashing_tf = HashingTF(
        inputCol="_terms",
        outputCol="features",
        numFeatures=NUM_HASH_FEATURES,
        binary=True,
    )
    return hashing_tf.transform(
        reviews.withColumn("_terms", concat(tokenize("body"), extract_bigrams("body")))
    ).drop("_terms")


def run_polarity_classifier(reviews: DataFrame, output_dir: str) -> DataFrame:
    """Train on 80% of the low- and high-rated reviews; write the ``model``, all ``scores`` and ``quality`` metrics."""
    stars = col("stars")
    label = first_matching_label(
        {"positive": stars.isin(*HIGH_STARS), "negative": stars.isin(*LOW_STARS)}
    )
    is_positive = col("label") == "positive"
    is_labelled = col("label").isNotNull()
    featurised = with_text_features(deduplicate_reviews(reviews)).select(
        "review_id",
        is_held_out("review_id").alias("held_out"),
        label.alias("label"),
        "features",
    )
    examples = materialise(featurised, "review-features").withColumn(
        "outcome", is_positive
    )
    is_training = is_labelled & ~col("held_out")
    model_dir = join_path(output_dir, "model")
    scored = fit_save_and_score(
        examples, is_training, model_dir, regParam=0.3, maxIter=30, tol=1e-5
    )
    result = scored.select(
        "review_id",
        "held_out",
        "label",
        col("probability").alias("positive_probability"),
    )
    scores = write_table(result, output_dir, "scores")
    test_scores = scores.filter(is_labelled & col("held_out"))
    write_table(
        classification_metrics(test_scores, is_positive, "positive_probability"),
        output_dir,
        "quality",
    )
    return scores
