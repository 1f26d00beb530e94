"""Deduplicate runs of lines across a corpus using content-defined chunking.

A chunk boundary depends only on the few lines around it. A passage is therefore split the same way wherever it
appears, except near its start and end, so its interior chunks can be matched by fingerprint.
"""

from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_set,
    lit,
    sort_array,
    struct,
    when,
)
from xxhash import xxh3_64_intdigest

from spokeslice.llm.documents import (
    KEY_TYPE,
    to_keyed_rows,
    to_keyed_texts,
    text_bytes,
    unpack_rows,
)
from spokeslice.llm.hashing import rolling_hashes
from spokeslice.llm.tasks import make_arrow_udf, flat_map, evaluate_once, stored
from spokeslice.operators.skew import join_summary

_SPAN_TYPE = "struct<start: int, bytes: int, lines: int>"
_CANDIDATE_SCHEMA = f"key {KEY_TYPE}, span {_SPAN_TYPE}, content binary"


def chunk_bounds(lines: Sequence[bytes], min_lines: int) -> list[int]:
    """Return the starting line index of each chunk, followed by the end index of the last chunk.

    Blank lines are not counted and stay with the preceding line. Each gap between non-blank lines gets the rolling hash
    of those two lines, and is a boundary if its hash is lower than that of every other gap less than ``min_lines``
    away. Chunks therefore have at least ``min_lines`` lines, unless the whole text is shorter, and average about twice
    that.
    """
    nonblank_indices = [index for index, line in enumerate(lines) if line.strip()]
    gap_hashes = rolling_hashes(
        [lines[index] for index in nonblank_indices], 2
    ).tolist()
    radius = min_lines - 1
    boundaries = [
        nonblank_indices[gap + 1]
        for gap in range(radius, len(gap_hashes) - radius)
        if gap_hashes[gap]
        < min(gap_hashes[gap - radius : gap] + gap_hashes[gap + 1 : gap + radius + 1])
    ]
    return [0, *boundaries, len(lines)]


def _fingerprint(content: bytes) -> int:
    return xxh3_64_intdigest(content) >> 1


def _iter_chunks(key: dict, text: bytes, min_lines: int) -> Iterator[tuple]:
    lines, offset = text.split(b"\n"), 0
    for start_line, end_line in pairwise(chunk_bounds(lines, min_lines)):
        content = b"\n".join(lines[start_line:end_line])
        if sum(bool(line.strip()) for line in lines[start_line:end_line]) > 1:
            yield _fingerprint(content), key, (
                offset,
                len(content),
                end_line - start_line,
            )
        offset += len(content) + 1


def _extract_chunk_contents(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = batch["row"].field("text").cast(pa.large_binary()).to_pylist()
        row_indices = batch["spans"].value_parent_indices()
        spans = batch["spans"].flatten()
        locations = zip(
            row_indices.to_pylist(),
            spans.field("start").to_pylist(),
            spans.field("bytes").to_pylist(),
        )
        contents = pa.array(
            [
                texts[row_index][start : start + size]
                for row_index, start, size in locations
            ],
            pa.binary(),
        )
        yield pa.record_batch(
            {"key": batch["key"].take(row_indices), "span": spans, "content": contents}
        )


def _remove_spans(text: bytes | None, spans: list[dict] | None) -> bytes | None:
    if spans is None:
        return None
    # Append a newline so that every chunk, including the last, is removed along with its trailing newline.
    text = text + b"\n"
    retained_parts = []
    position = 0
    for span in spans:
        retained_parts.append(text[position : span["start"]])
        position = span["start"] + span["bytes"] + 1
    return b"".join([*retained_parts, text[position:]])[:-1]


def _spans_per_document(chunks: DataFrame) -> DataFrame:
    return chunks.groupBy("key").agg(sort_array(collect_set("span")).alias("spans"))


def remove_repeated_chunks(docs: DataFrame, min_lines: int = 2) -> DataFrame:
    """Remove duplicate chunks from ``text``, keeping the first occurrence by id and then by position.

    Adds ``removed_chunks`` and ``removed_lines``, replacing columns with those names. Fingerprints only identify
    candidates; a chunk is removed only if its bytes equal those of an earlier one. It must also have at least two
    non-blank lines, so a single repeated line is kept. An exact duplicate of a multi-line text becomes empty.

    Null and empty texts are unchanged. Null ids sort last. Rows with the same id and text count as one document and
    all get the same result; different texts with the same id count as separate documents.
    """
    if min_lines < 2:
        raise ValueError("a chunk has at least two lines")
    schema = f"fingerprint bigint, key {KEY_TYPE}, span {_SPAN_TYPE}"
    chunks = stored(
        flat_map(
            to_keyed_texts(docs), partial(_iter_chunks, min_lines=min_lines), schema
        ),
        "line-chunks",
    )
    repeated_fingerprints = (
        chunks.groupBy("fingerprint").count().filter(col("count") > 1)
    )
    candidate_spans = _spans_per_document(
        join_summary(chunks, repeated_fingerprints, ["fingerprint"])
    )

    # Pass the whole row to prevent column pruning. The later join that removes the spans then has the same input as
    # this one, so Spark can reuse a single shuffle of the corpus for both.
    rows = to_keyed_rows(docs)
    candidate_docs = join_summary(rows, candidate_spans, ["key"]).select(
        "key", "spans", "row"
    )
    candidates = candidate_docs.mapInArrow(
        _extract_chunk_contents, _CANDIDATE_SCHEMA
    ).hint("rebalance")
    location = struct("key", "span")
    first_occurrences = candidates.groupBy("content").agg(
        F.min(location).alias("original")
    )
    duplicates = join_summary(candidates, first_occurrences, ["content"]).filter(
        location != col("original")
    )

    rows = join_summary(rows, _spans_per_document(duplicates), ["key"], "left")
    deduplicated_text = make_arrow_udf(_remove_spans, "binary")(
        when(col("spans").isNotNull(), text_bytes("row.text")), "spans"
    )
    line_counts = coalesce("spans.lines", array())
    return unpack_rows(
        rows.withColumn("shortened", evaluate_once(deduplicated_text.cast("string"))),
        {
            "text": coalesce("shortened", "row.text"),
            "removed_chunks": F.size(line_counts).cast("bigint"),
            "removed_lines": aggregate(
                line_counts, lit(0).cast("bigint"), lambda acc, x: acc + x
            ),
        },
    )
