"""Corpus pipeline: language filtering, line and near-duplicate deduplication, source mixing and sequence packing.

Each stage takes the session, the full output of the previous stage and the data directory. All stages except the last
preserve their input columns. An empty table passes through every stage and produces no sequences.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, lit, nullif, struct, when

from spokeslice.llm import jaccard, language, line_dedup, mixing, packing
from spokeslice.llm.documents import unpack_rows
from spokeslice.llm.encoding import resolve_tokenizer_path
from spokeslice.llm.queries import END_OF_DOCUMENT, PACKING_TOKENIZER, SOURCE_WEIGHTS
from spokeslice.llm.tasks import prepare_job_input, stored
from spokeslice.runtime.session import build_session
from spokeslice.sources.extracts import write_table
from spokeslice.sources.tables import table_path


def _pack_other_columns(docs: DataFrame, *required_cols: str) -> DataFrame:
    """Select ``text`` and ``required_cols``, and nest the rest in a ``row`` struct so operators cannot overwrite them."""
    return prepare_job_input(docs).select(
        "text", *required_cols, struct("*").withField("text", lit("")).alias("row")
    )


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language classifier on the labelled documents and drop documents with low-confidence predictions.

    Null and empty texts are dropped. A null ``lang`` is filled with the prediction, if a model could be fitted.
    """
    filtered_df = language.filter_by_language_confidence(
        _pack_other_columns(docs), language.fit_language_model(docs)
    )
    lang = coalesce("row.lang", nullif("lang_pred", lit(language.UNDETERMINED)))
    return unpack_rows(filtered_df, {"text": "text", "lang": lang})


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove line chunks that occur earlier in the corpus, and drop documents that become blank as a result.

    ``n_chars`` is recomputed for modified texts. Other documents, including null and empty ones, are unchanged.
    """
    deduped_df = line_dedup.remove_repeated_chunks(_pack_other_columns(docs, "doc_id"))
    is_modified = col("removed_chunks") > 0
    n_chars = when(is_modified, length("text")).otherwise(col("row.n_chars"))
    return unpack_rows(
        deduped_df.filter(~is_modified | col("text").rlike(r"\S")),
        {"text": "text", "n_chars": n_chars},
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster. Texts without words are not clustered."""
    return jaccard.drop_near_duplicates(prepare_job_input(docs))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents into shuffled shards by source weight, using each document at most three times.

    Upsampled copies keep their id. Texts without words are dropped, and a null source is treated as a separate source.
    """
    input_df = _pack_other_columns(docs, "doc_id", "source")
    plan = mixing.plan_mix(input_df, mixing.assign_cyclic_weights(docs, SOURCE_WEIGHTS))
    return unpack_rows(mixing.apply_mix_plan(input_df, plan), {"text": "text"})


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows, including duplicates, and return each piece with its sequence position and token ids."""
    sequences = packing.pack_documents(
        prepare_job_input(docs),
        resolve_tokenizer_path(PACKING_TOKENIZER),
        END_OF_DOCUMENT,
    )
    return packing.explode_pieces(sequences)


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", remove_repeated_lines),
    ("near_duplicates", drop_near_duplicates),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materialising each stage's output as Parquet for the next."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument("data_dir", help="the folder that holds documents.parquet")
    parser.add_argument(
        "output_dir", help="the folder in which the table of pieces is written"
    )
    options = parser.parse_args()
    write_table(run(build_session(), options.data_dir), options.output_dir, "pieces")
