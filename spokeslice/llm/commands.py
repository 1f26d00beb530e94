"""Entry points for scheduled corpus jobs. Each reads Parquet and writes a named table to the output directory."""

from pyspark.sql import DataFrame, SparkSession

from spokeslice.llm import (
    impact_search,
    jaccard,
    language,
    line_dedup,
    mixing,
    packing,
    prefix_forest,
    substring_dedup,
    token_counts,
    url_filter,
)
from spokeslice.llm.tasks import prepare_job_input
from spokeslice.sources.extracts import write_table


def _read_documents(spark: SparkSession, path: str) -> DataFrame:
    return prepare_job_input(spark.read.parquet(path))


def identify_languages(
    spark: SparkSession, documents: str, labelled: str, output_dir: str
) -> None:
    """Fit a language classifier on the labelled documents and predict the language of each input document."""
    model = language.fit_language_model(spark.read.parquet(labelled))
    write_table(
        language.with_language_predictions(_read_documents(spark, documents), model),
        output_dir,
        "languages",
    )


def filter_urls(
    spark: SparkSession, captures: str, entries: str, output_dir: str
) -> None:
    """Evaluate each capture against the URL filter list entries in effect at its fetch time."""
    verdicts = url_filter.with_url_verdicts(
        spark.read.parquet(captures), spark.read.parquet(entries)
    )
    write_table(verdicts, output_dir, "verdicts")


def dedup_lines(
    spark: SparkSession, documents: str, output_dir: str, min_lines: int = 2
) -> None:
    """Deduplicate line chunks across the corpus, keeping the first occurrence."""
    deduped_df = line_dedup.remove_repeated_chunks(
        _read_documents(spark, documents), min_lines
    )
    write_table(deduped_df, output_dir, "unique_lines")


def dedup_passages(
    spark: SparkSession, documents: str, output_dir: str, window: int = 13
) -> None:
    """Remove passages that already appear in an earlier document."""
    deduped_df = substring_dedup.remove_repeated_passages(
        _read_documents(spark, documents), window
    )
    write_table(deduped_df, output_dir, "unique_passages")


def dedup_documents(
    spark: SparkSession, documents: str, output_dir: str, threshold: float = 0.75
) -> None:
    """Keep one document per near-duplicate cluster."""
    write_table(
        jaccard.drop_near_duplicates(_read_documents(spark, documents), threshold),
        output_dir,
        "unique_documents",
    )


def count_tokens(
    spark: SparkSession, documents: str, model: str, output_dir: str
) -> None:
    """Count the tokens in each document using a SentencePiece model."""
    write_table(
        token_counts.with_token_counts(_read_documents(spark, documents), model),
        output_dir,
        "token_counts",
    )


def mix(
    spark: SparkSession,
    documents: str,
    weights: str,
    output_dir: str,
    share: float = 1.0,
    seed: int = 0,
) -> None:
    """Sample documents into shuffled shards according to a table of source weights."""
    docs = _read_documents(spark, documents)
    plan = mixing.plan_mix(docs, spark.read.parquet(weights), share, seed=seed)
    write_table(mixing.apply_mix_plan(docs, plan), output_dir, "mix")


def pack(
    spark: SparkSession,
    documents: str,
    tokenizer: str,
    end_id: int,
    output_dir: str,
    capacity: int = 2048,
) -> None:
    """Tokenise the documents and pack them into training sequences."""
    sequences = packing.pack_documents(
        _read_documents(spark, documents), tokenizer, end_id, capacity
    )
    write_table(sequences, output_dir, "sequences")


def search(
    spark: SparkSession,
    vectors: str,
    queries: str,
    output_dir: str,
    k: int = 10,
    exact: bool = False,
) -> None:
    """Find each query's top-k matches by inner product, using approximate search or exact search on quantised vectors."""
    search_fn = impact_search.exact_top_k if exact else prefix_forest.nearest_neighbours
    write_table(
        search_fn(spark.read.parquet(vectors), spark.read.parquet(queries), k),
        output_dir,
        "matches",
    )
