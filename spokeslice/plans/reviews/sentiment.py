"""Lexicon-based sentiment analysis: a review's score is the sum of the weights of its words."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    avg,
    call_function,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    desc,
    explode,
    explode_outer,
    get,
    lit,
    posexplode_outer,
    size,
    when,
)

from spokeslice.functions.columns import all_not_null
from spokeslice.functions.numeric import safe_divide, sum_or_zero
from spokeslice.functions.text import tokenize, tokenize_with_punctuation
from spokeslice.operators.ranking import first_per_group, top_per_group
from spokeslice.sources.extracts import write_table
from spokeslice.sources.tables import literal_table

POLARITIES = ("positive", "neutral", "negative")
STARS = (1, 2, 3, 4, 5)
LOW_STARS = (1, 2)
HIGH_STARS = (4, 5)

# Negation tokens ("n't" is tokenised to "t"), and filler words allowed between a negation and an opinion word.
NEGATIONS = ("not", "never", "no", "nor", "hardly", "barely", "t")
FILLER_WORDS = (
    "very",
    "really",
    "so",
    "too",
    "that",
    "quite",
    "exactly",
    "particularly",
    "a",
    "the",
)


def deduplicate_reviews(reviews: DataFrame) -> DataFrame:
    """Deduplicate redelivered records by ``review_id``. Identical texts with different ids are distinct reviews."""
    return reviews.dropDuplicates(["review_id"])


def _polarity() -> Column:
    return (
        when(col("score") > 0, "positive")
        .when(col("score") < 0, "negative")
        .otherwise("neutral")
    )


def _is_first_token() -> Column:
    return coalesce("position", lit(0)) == 0


def _explode_opinion_words(
    reviews: DataFrame, terms: DataFrame, **context_columns: Column
) -> DataFrame:
    """Explode ``words`` into one row per weighted term, always keeping each review's first row.

    ``context_columns`` are computed from ``words`` and ``position`` before the join, so it need not carry their inputs.
    """
    return (
        reviews.select("*", posexplode_outer("words").alias("position", "term"))
        .withColumns(context_columns)
        .join(terms.filter(all_not_null("weight")), "term", "left")
        .filter(_is_first_token() | all_not_null("weight"))
    )


def _divide_by_copy_count(total: Column) -> Column:
    """Divide a review's total by its number of copies, which avoids shuffling review text to deduplicate first."""
    return call_function("div", total, count_if(_is_first_token()))


def _score_reviews(
    reviews: DataFrame, terms: DataFrame, keep: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Score each review and compute ``extra_aggs`` over its opinion words. These must be duplicate-insensitive."""
    tokenised = reviews.withColumn("words", tokenize("body")).withColumn(
        "length", size("words").cast("bigint")
    )
    return (
        _explode_opinion_words(tokenised, terms)
        .groupBy("review_id", *keep)
        .agg(
            F.max("length").alias("tokens"),
            _divide_by_copy_count(count("weight")).alias("matched_tokens"),
            _divide_by_copy_count(sum_or_zero("weight")).alias("score"),
            *extra_aggs,
        )
        .withColumn("polarity", _polarity())
    )


def _collect_terms_where(condition: Column) -> Column:
    return collect_set(when(condition, col("term")))


def score_sentiment(
    reviews: DataFrame, terms: DataFrame, keep: Sequence[str] = ()
) -> DataFrame:
    """Return one row per review with the ``keep`` columns, total and matched token counts, score and polarity."""
    return _score_reviews(reviews, terms, keep)


def score_with_negation(reviews: DataFrame, terms: DataFrame) -> DataFrame:
    """Score reviews, flipping negated terms ("not fresh", "never very quick"). ``plain_score`` ignores negation."""
    prev_token, second_prev_token = (
        get("words", col("position") - offset) for offset in (1, 2)
    )
    is_negated = (
        prev_token.isin(*NEGATIONS)
        | (prev_token.isin(*FILLER_WORDS) & second_prev_token.isin(*NEGATIONS))
    ).eqNullSafe(True)
    weight = col("weight")
    return (
        _explode_opinion_words(
            reviews.withColumn("words", tokenize_with_punctuation("body")),
            terms,
            negated=is_negated,
        )
        .groupBy("review_id")
        .agg(
            _divide_by_copy_count(count_if(col("negated") & weight.isNotNull())).alias(
                "negated_words"
            ),
            _divide_by_copy_count(sum_or_zero(weight)).alias("plain_score"),
            _divide_by_copy_count(
                sum_or_zero(when(col("negated"), -weight).otherwise(weight))
            ).alias("score"),
        )
        .withColumn("polarity", _polarity())
    )


def extract_content_words(reviews: DataFrame, terms: DataFrame) -> DataFrame:
    """Return one row per review with its score and distinct ``words``, excluding stop words."""
    is_content = ~col("is_stop").eqNullSafe(True)
    return (
        deduplicate_reviews(reviews)
        .select("review_id", explode_outer(tokenize("body")).alias("term"))
        .join(terms, "term", "left")
        .groupBy("review_id")
        .agg(
            _collect_terms_where(is_content).alias("words"),
            sum_or_zero("weight").alias("score"),
        )
    )


def get_top_words_by_polarity(
    reviews: DataFrame, terms: DataFrame, k: int = 10
) -> DataFrame:
    """Return the top ``k`` content words per polarity, with the count and share of its reviews containing each."""
    scored = extract_content_words(reviews, terms).withColumn("polarity", _polarity())
    # Append a null sentinel to each review to count reviews. It ranks first and is dropped after computing shares.
    counts = (
        scored.select(
            "polarity",
            explode(array_append("words", lit(None).cast("string"))).alias("token"),
        )
        .groupBy("polarity", "token")
        .agg(count("*").alias("reviews"))
    )
    return (
        top_per_group(counts, ["polarity"], [desc("reviews"), "token"], k + 1)
        .withColumn(
            "share",
            safe_divide(
                "reviews", F.max("reviews").over(Window.partitionBy("polarity"))
            ),
        )
        .filter(all_not_null("token"))
        .select(
            "polarity", (col("place") - 1).alias("place"), "token", "reviews", "share"
        )
    )


def crosstab_polarity_and_stars(reviews: DataFrame, terms: DataFrame) -> DataFrame:
    """Cross-tabulate polarity against star rating, returning all 15 cells with each one's share of its rating."""
    cells = (
        score_sentiment(
            reviews.filter(col("stars").isin(*STARS)), terms, keep=["stars"]
        )
        .groupBy("stars", "polarity")
        .agg(count("*").alias("reviews"), avg("score").alias("mean_score"))
    )
    grid = [(stars, polarity) for stars in STARS for polarity in POLARITIES]
    return (
        literal_table(reviews.sparkSession, grid, "stars int, polarity string")
        .join(cells, ["stars", "polarity"], "left")
        .fillna(0, ["reviews"])
        .withColumn(
            "share",
            safe_divide("reviews", F.sum("reviews").over(Window.partitionBy("stars"))),
        )
        .select("stars", "polarity", "reviews", "share", "mean_score")
    )


def summarise_sentiment_by_item(scored: DataFrame) -> DataFrame:
    """Return review counts by polarity and the top praise and complaint terms per item, including the null item."""
    totals = scored.groupBy("item_name").agg(
        count("*").alias("reviews"),
        *[
            count_if(col("polarity") == polarity).alias(polarity)
            for polarity in POLARITIES
        ],
        avg("score").alias("mean_score"),
    )
    for terms_col, output_col in (
        ("praise", "top_praise"),
        ("complaints", "top_complaint"),
    ):
        grouped = scored.select(
            col("item_name").alias("about"), explode(terms_col).alias(output_col)
        ).groupBy("about", output_col)
        top_terms = first_per_group(
            grouped.count(), ["about"], [desc("count"), output_col]
        )
        totals = totals.join(
            top_terms, col("item_name").eqNullSafe(col("about")), "left"
        ).drop("about", "count")
    return totals


def run_sentiment_report(
    reviews: DataFrame, terms: DataFrame, output_dir: str
) -> DataFrame:
    """Write ``scored_reviews`` with their opinion words and the per-item ``report``, overwriting previous output."""
    weight = col("weight")
    opinion_aggs = [
        _collect_terms_where(weight > 0).alias("praise"),
        _collect_terms_where(weight < 0).alias("complaints"),
    ]
    metadata_columns = ["store_id", "item_name", "posted_at", "stars"]
    scored = write_table(
        _score_reviews(reviews, terms, metadata_columns, *opinion_aggs),
        output_dir,
        "scored_reviews",
    )
    return write_table(summarise_sentiment_by_item(scored), output_dir, "report")
