"""Tests for the queries and the corpus pipeline on sample and empty tables."""

import struct
import zlib
from collections import Counter
from pathlib import Path

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit, when
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

import corpus_pipeline
from spokeslice.catalogue import plain_sql, get_public_functions
from spokeslice.llm import queries
from spokeslice.llm.encoding import resolve_tokenizer_path
from spokeslice.runtime.intermediates import materialise
from tests.llm.support import brute_force_clusters, with_clashing_columns, split_words
from tests.support import (
    assert_rows,
    assert_same_table,
    make_df,
    get_test_data_dir,
    collect_rows,
    read_parquet_records,
)

TABLES = ("documents", "embeddings")
QUERIES = get_public_functions(queries).values()


@pytest.fixture(scope="module")
def folder() -> str:
    return get_test_data_dir("sf0.01")


@pytest.fixture(scope="module")
def docs(folder) -> dict[int, dict]:
    return {
        doc["doc_id"]: doc
        for doc in read_parquet_records(Path(folder, "documents.parquet"))
    }


@pytest.mark.parametrize("query", list(filter(plain_sql, QUERIES)))
def test_query_matches_reference_sql(spark, folder, query):
    connection = duckdb.connect()
    for name in TABLES:
        connection.read_parquet(f"{folder}/{name}.parquet").create_view(name)
    assert_same_table(
        query(spark, folder).toArrow(),
        connection.sql(plain_sql(query)).to_arrow_table(),
    )


@pytest.mark.parametrize("query", [*QUERIES, corpus_pipeline.run])
def test_empty_tables_return_no_rows(spark, folder, tmp_path, query):
    for name in TABLES:
        pq.write_table(
            pq.read_schema(f"{folder}/{name}.parquet").empty_table(),
            tmp_path / f"{name}.parquet",
        )
    assert query(spark, str(tmp_path)).collect() == []


def test_packed_piece_checksums_match_reference_tokenizer(spark, folder, docs):
    tokenizer = Tokenizer.from_file(
        str(resolve_tokenizer_path(queries.PACKING_TOKENIZER))
    )
    token_ids = {
        n: [*tokenizer.encode(doc["text"], add_special_tokens=False).ids, 1]
        for n, doc in docs.items()
    }
    sequence_lengths = Counter()
    for doc_id, start, length, checksum, doc_tokens, sequence_id, _ in collect_rows(
        queries.packed_pieces(spark, folder)
    ):
        assert checksum == zlib.crc32(
            struct.pack(f"<{length}I", *token_ids[doc_id][start : start + length])
        )
        assert doc_tokens == len(token_ids[doc_id])
        sequence_lengths[sequence_id] += length
    assert max(sequence_lengths.values()) == 2048
    assert (
        sequence_lengths.total()
        == sum(map(len, token_ids.values()))
        > 0.99 * 2048 * len(sequence_lengths)
    )


def test_token_counts_match_sentencepiece(spark, folder, docs):
    model = SentencePieceProcessor(
        model_file=str(resolve_tokenizer_path(queries.COUNTING_TOKENIZER))
    )
    counts = [
        (n, len(doc["text"].encode()), len(model.encode(doc["text"])))
        for n, doc in docs.items()
    ]
    assert_rows(
        queries.document_token_counts(spark, folder),
        [(*row, row[2] > 4096) for row in counts],
    )


def test_source_mix_matches_corpus_size_and_targets_within_tolerance(
    spark, folder, docs
):
    mix = queries.source_mix(spark, folder).toPandas()
    assert dict(zip(mix["doc_id"], mix["size"])) == {
        n: len(split_words(doc["text"])) for n, doc in docs.items()
    }
    source_stats = mix.groupby("source").agg(
        {"target": "first", "taken": "sum", "size": "max"}
    )
    assert source_stats["target"].sum() == pytest.approx(mix["size"].sum())
    assert (
        (source_stats["taken"] - source_stats["target"]).abs()
        <= source_stats["size"] / 2 + 1
    ).all()
    assert (mix["taken"] <= 3 * mix["size"]).all()


def test_held_out_language_predictions_are_accurate_without_label_leakage(
    spark, folder, docs, tmp_path
):
    held_out = {n for n in docs if zlib.crc32(str(n).encode()) % 5 == 0}
    result = collect_rows(queries.document_languages(spark, folder))
    assert {row[0] for row in result if row[1]} == held_out
    assert np.mean([row[2] == docs[row[0]]["lang"] for row in result if row[1]]) >= 0.98

    lang = when(col("doc_id").isin(held_out), "wrong").otherwise(col("lang"))
    spark.read.parquet(f"{folder}/documents.parquet").withColumn(
        "lang", lang
    ).write.parquet(f"{tmp_path}/documents.parquet")
    assert_rows(queries.document_languages(spark, str(tmp_path)), result)


def test_approximate_neighbours_recall_is_at_least_90_percent(spark, folder):
    vectors = {
        row["vec_id"]: np.array(row["embedding"])
        for row in read_parquet_records(Path(folder, "embeddings.parquet"))
    }
    expected = {
        (query_id, vec_id)
        for query_id in vectors
        if query_id % 20 == 0
        for vec_id in sorted(
            vectors.keys() - {query_id}, key=lambda n: -vectors[n] @ vectors[query_id]
        )[:20]
    }
    actual = collect_rows(
        queries.approximate_neighbours(spark, folder).select("query_id", "vec_id")
    )
    assert len(actual) == len(expected) and len(
        expected.intersection(actual)
    ) >= 0.9 * len(expected)


def test_each_pipeline_stage_processes_previous_stage_output(spark):
    folder = get_test_data_dir("sf0.001")
    sample = spark.read.parquet(f"{folder}/documents.parquet")
    english = " ".join(
        word
        for (text,) in collect_rows(sample.where("lang = 'en'").select("text"))
        for word in split_words(text)[::-1]
    )
    edge_case_rows = [
        (-1, None, None, None, None),
        (-2, "", "en", "src0", 0),
        (-3, "12 34", "en", "src0", 5),
    ]
    edge_case_rows += [(-5, english, None, None, None)] * 2 + [
        (-4, f"{english} the", "en", None, 0),
        (None, english[:900], "en", "x", 0),
    ]
    df = with_clashing_columns(
        sample.union(make_df(spark, sample.schema.toDDL(), edge_case_rows))
    )
    df = df.withColumns(
        dict.fromkeys(["score", "lang_pred", "removed_chunks", "shard"], lit("mine"))
    )
    input_dtypes, results = df.dtypes, [df.collect()]
    for name, stage in corpus_pipeline.STAGES:
        assert df.dtypes == input_dtypes and all(
            set(row[5:]) == {"mine"} for row in results[-1]
        )
        df = materialise(stage(spark, df, folder), name)
        results.append(df.collect())
    input_rows, lang_filtered, line_deduped, near_deduped, mixed, pieces = results

    rejected_ids = {row.doc_id for row in input_rows} - {
        row.doc_id for row in lang_filtered
    }
    assert {-1, -2, -3} <= rejected_ids and len(rejected_ids) <= 5
    assert [row.lang for row in lang_filtered if row.doc_id == -5] == ["en", "en"]
    assert len(line_deduped) < len(lang_filtered) and all(
        row.n_chars == len(row.text) for row in line_deduped if (row.doc_id or 0) > 0
    )
    sorted_rows = sorted(line_deduped, key=lambda row: (row.doc_id is None, row.doc_id))
    representatives = {
        group for _, _, group in brute_force_clusters([row.text for row in sorted_rows])
    }
    assert len(near_deduped) < len(line_deduped) and Counter(near_deduped) == Counter(
        sorted_rows[i] for i in representatives
    )
    assert set(mixed) < set(near_deduped) and 1 < max(Counter(mixed).values()) <= 3
    assert Counter(piece.doc_id for piece in pieces if piece.start == 0) == Counter(
        row.doc_id for row in mixed
    )
