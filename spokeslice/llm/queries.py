"""Queries that run the corpus operators with production settings on the full tables in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    length,
    lit,
    regexp_replace,
    sha2,
    trim,
)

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
)
from spokeslice.llm.documents import text_bytes
from spokeslice.llm.encoding import resolve_tokenizer_path
from spokeslice.llm.tasks import prepare_job_input
from spokeslice.sources.tables import table_path

PACKING_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT = 1
COUNTING_TOKENIZER = "piece_bpe_32k.model"
TOKEN_LIMIT = 4096
SOURCE_WEIGHTS = (5, 2, 1)


def _read_input(
    spark: SparkSession, sf_dir: str, table: str, *columns: str
) -> DataFrame:
    return prepare_job_input(
        spark.read.parquet(table_path(sf_dir, table)).select(*columns)
    )


def _read_texts(spark: SparkSession, sf_dir: str, *more: str) -> DataFrame:
    return _read_input(spark, sf_dir, "documents", "doc_id", "text", *more)


def _is_held_out() -> Column:
    return coalesce(crc32(col("doc_id").cast("string")) % 5 == 0, lit(True))


def packed_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document piece's position in the 2,048-token training sequences and a checksum of its token ids."""
    sequences = packing.pack_documents(
        _read_texts(spark, sf_dir),
        resolve_tokenizer_path(PACKING_TOKENIZER),
        END_OF_DOCUMENT,
    )
    return packing.explode_pieces(sequences).drop("token_ids")


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group, using a Jaccard threshold of 0.75 on five-word shingles."""
    return jaccard.near_duplicate_groups(_read_texts(spark, sf_dir))


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each document's words covered by a 13-gram from an earlier document, and hash the remaining words."""
    deduplicated = substring_dedup.remove_repeated_passages(_read_texts(spark, sf_dir))
    # The pattern skips single spaces, which make up most whitespace and are already normalised.
    normalised_text = trim(
        regexp_replace(coalesce("text", lit("")), r"[ \t-\r]{2,}|[\t-\r]", " ")
    )
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalised_text, 256).alias("kept_sha256"),
    )


def document_token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds a 4,096-token context window."""
    docs = token_counts.with_token_counts(
        _read_texts(spark, sf_dir), resolve_tokenizer_path(COUNTING_TOKENIZER)
    )
    n_bytes = length(text_bytes()).cast("bigint").alias("n_bytes")
    return docs.select(
        "doc_id",
        n_bytes,
        "n_tokens",
        (col("n_tokens") > TOKEN_LIMIT).alias("over_limit"),
    )


def repeated_line_chunks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove line chunks that occur earlier in the corpus, and report how much was removed from each document."""
    return line_dedup.remove_repeated_chunks(_read_texts(spark, sf_dir))


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the number of words sampled from each document, with source weights cycling through 5, 2 and 1."""
    docs = _read_texts(spark, sf_dir, "source")
    return mixing.sampled_word_counts(
        mixing.plan_mix(docs, mixing.assign_cyclic_weights(docs, SOURCE_WEIGHTS))
    )


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language. A 20% split, plus any document with a null id, is held out from training."""
    docs = _read_texts(spark, sf_dir, "lang")
    model = language.fit_language_model(docs.filter(~_is_held_out()))
    predictions = language.with_language_predictions(docs.drop("lang"), model)
    return predictions.select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "lang_pred",
        "score",
        "bits_per_byte",
    )


def exact_top_matches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the exact top 10 matches by integer inner product for every 100th embedding, excluding itself."""
    vectors = _read_input(spark, sf_dir, "embeddings", "vec_id", "embedding")
    return impact_search.exact_top_k(
        vectors, vectors.filter(col("vec_id") % 100 == 0), k=10
    )


def approximate_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the 20 nearest neighbours found by the prefix forest for every 20th embedding, excluding itself."""
    vectors = _read_input(spark, sf_dir, "embeddings", "vec_id", "embedding")
    return prefix_forest.nearest_neighbours(
        vectors, vectors.filter(col("vec_id") % 20 == 0), k=20
    )
