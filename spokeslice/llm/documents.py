"""Document keys and row packing helpers shared by the corpus operators.

A documents table has an integer ``doc_id`` and a ``text``. Either may be null or non-unique, so a document is identified
by the pair. Other columns are nested in a struct to avoid name collisions with an operator's own columns.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct, to_json, xxhash64

KEY_TYPE = "struct<no_id: boolean, doc_id: bigint, text_hash: bigint>"


def document_key() -> Column:
    """Build a non-null join key that sorts documents by id, with null ids last."""
    doc_id = col("doc_id").cast("bigint")
    return struct(doc_id.isNull(), doc_id, xxhash64("text")).cast(KEY_TYPE)


def text_bytes(column: str = "text") -> Column:
    """Encode the text as UTF-8 bytes, treating null as empty."""
    return coalesce(column, lit("")).cast("binary")


def to_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select each row's document ``key`` and its ``text`` as bytes."""
    return docs.select(document_key().alias("key"), text_bytes().alias("text"))


def to_keyed_rows(docs: DataFrame) -> DataFrame:
    """Select each row's document ``key`` and all its columns as a ``row`` struct."""
    return docs.select(document_key().alias("key"), struct("*").alias("row"))


def metadata_hash() -> Column:
    """Hash the non-text columns to distinguish rows from ``to_keyed_rows`` that share a key."""
    return xxhash64(to_json(col("row").dropFields("text")))


def unpack_rows(df: DataFrame, result_cols: Mapping[str, Column | str]) -> DataFrame:
    """Flatten the ``row`` struct and append ``result_cols``, replacing existing columns with the same name."""
    row = col("row")
    for name, value in result_cols.items():
        row = row.withField(name, col(value) if isinstance(value, str) else value)
    return df.select(row.alias("row")).select("row.*")
