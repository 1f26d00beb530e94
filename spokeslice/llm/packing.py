"""Pack tokenized documents into training sequences using best-fit bin packing with a fixed number of open buffers.

Each partition is tokenized and packed in one streaming pass, so texts and finished sequences are never shuffled. Only
the buffers still open at the end of a partition are shuffled, to be merged with those of adjacent partitions.
"""

import math
from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator
from itertools import chain, count
from operator import attrgetter
from pathlib import Path
from typing import NamedTuple

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, crc32, floor, inline, shiftright, substring

from spokeslice.llm.documents import text_bytes
from spokeslice.llm.encoding import ID_BYTES, build_text_encoder
from spokeslice.llm.tasks import (
    arrow_type,
    rows_to_batches,
    batch_by_weight,
    batches_to_rows,
    stored,
)

_SEQUENCE_SCHEMA = (
    "sequence_id bigint, leftover boolean, n_tokens bigint, token_ids binary, "
    "pieces array<struct<doc_id: bigint, start: bigint, length: bigint, doc_tokens: bigint, offset: bigint>>"
)
# A sequence id has the partition id in its high bits and a counter in its low bits. Merged leftovers use the upper
# half of the counter range.
_COUNTER_BITS = 32
_PARTITIONS_PER_MERGE = 16
_BYTES_PER_BATCH = 4 << 20


class Piece(NamedTuple):
    """A contiguous slice of one document's token ids."""

    doc_id: int | None
    start: int
    doc_tokens: int
    ids: bytes

    @property
    def length(self) -> int:
        return len(self.ids) // ID_BYTES

    def part(self, start: int, stop: int) -> "Piece":
        return self._replace(
            start=self.start + start, ids=self.ids[start * ID_BYTES : stop * ID_BYTES]
        )


class SequenceBuffer:
    """A buffer that accumulates the pieces of one sequence."""

    def __init__(self, capacity: int) -> None:
        self.room, self.pieces = capacity, []

    def add(self, piece: Piece) -> None:
        self.pieces.append(piece)
        self.room -= piece.length

    def as_row(self, sequence_id: int, leftover: bool) -> tuple:
        piece_metadata, offset = [], 0
        for piece in self.pieces:
            piece_metadata.append(
                (piece.doc_id, piece.start, piece.length, piece.doc_tokens, offset)
            )
            offset += piece.length
        return (
            sequence_id,
            leftover,
            offset,
            b"".join(piece.ids for piece in self.pieces),
            piece_metadata,
        )


class BestFitPacker:
    """A best-fit bin packer with at most ``limit`` open buffers, sorted by ascending remaining capacity."""

    def __init__(self, capacity: int, limit: int, max_padding: int) -> None:
        self.capacity = capacity
        self.limit = limit
        self.max_padding = max_padding
        self.open: list[SequenceBuffer] = []

    def place(self, piece: Piece) -> Iterator[SequenceBuffer]:
        """Pack a piece of at most ``capacity`` tokens and yield any buffers closed as a result."""
        while (buffer := self._take_best_fit(piece.length)) is None:
            fullest = self.open.pop(0)
            if (free_space := fullest.room) > self.max_padding:
                fullest.add(piece.part(0, free_space))
                piece = piece.part(free_space, piece.length)
            yield fullest
        buffer.add(piece)
        if buffer.room:
            insort(self.open, buffer, key=attrgetter("room"))
        else:
            yield buffer

    def _take_best_fit(self, length: int) -> SequenceBuffer | None:
        best_fit_index = bisect_left(self.open, length, key=attrgetter("room"))
        if best_fit_index < len(self.open):
            return self.open.pop(best_fit_index)
        return (
            SequenceBuffer(self.capacity)
            if len(self.open) < self.limit or length == self.capacity
            else None
        )


def merge_leftovers(
    pieces: list[Piece], capacity: int, max_padding: int
) -> Iterator[SequenceBuffer]:
    """Repack pieces using best-fit decreasing, never opening more buffers than the remaining tokens need."""
    remaining_tokens = sum(piece.length for piece in pieces)
    packer = BestFitPacker(
        capacity, math.ceil(remaining_tokens / capacity), max_padding
    )
    for piece in sorted(pieces, key=attrgetter("length"), reverse=True):
        for buffer in packer.place(piece):
            remaining_tokens -= capacity - buffer.room
            packer.limit = math.ceil(remaining_tokens / capacity)
            yield buffer
    yield from packer.open


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str | Path,
    end_id: int,
    capacity: int = 2048,
    open_windows: int = 64,
    max_padding: int = 16,
) -> DataFrame:
    """Tokenize and pack documents, returning one row per sequence.

    The output columns are ``sequence_id``, ``n_tokens``, ``token_ids`` (little-endian 32-bit) and ``pieces``.

    Each document's token ids are followed by ``end_id`` and split every ``capacity`` tokens. When a piece fits none of
    the ``open_windows`` buffers, the fullest is emitted. If that would waste more than ``max_padding`` tokens, the piece
    is first split to fill the buffer; set ``max_padding`` to ``capacity`` to disable these splits. Sequences are
    returned unpadded.

    A null or empty text produces only ``end_id``. Every row is packed, including duplicates and rows with a null id.
    Other columns are ignored, and an empty input produces no sequences.
    """
    if capacity < 1 or open_windows < 1 or max_padding < 0:
        raise ValueError(
            "the capacity and the number of open windows must be positive, and the padding at least 0"
        )
    tokenizer_definition = Path(tokenizer_path).read_text(encoding="utf-8")
    row_type = arrow_type(_SEQUENCE_SCHEMA)

    def tokenize_documents(documents: Iterable[tuple]) -> Iterator[Piece]:
        encode = build_text_encoder(tokenizer_definition)
        end_id_bytes = end_id.to_bytes(ID_BYTES, "little")
        for batch in batch_by_weight(
            documents, lambda document: len(document[1]) + ID_BYTES, _BYTES_PER_BATCH
        ):
            doc_ids, texts = zip(*batch)
            encoded = encode(texts)
            # Arrow would otherwise hold the freed hash tables, many times the size of the texts, until the worker exits.
            pa.default_memory_pool().release_unused()
            for doc_id, ids in zip(doc_ids, encoded):
                yield Piece(doc_id, 0, len(ids) // ID_BYTES + 1, ids + end_id_bytes)

    def pack_rows(documents: Iterable[tuple]) -> Iterator[tuple]:
        packer = BestFitPacker(capacity, open_windows, max_padding)
        sequence_ids = count(TaskContext.get().partitionId() << _COUNTER_BITS)
        for document in tokenize_documents(documents):
            for start in range(0, document.length, capacity):
                for buffer in packer.place(document.part(start, start + capacity)):
                    yield buffer.as_row(next(sequence_ids), leftover=False)
        for buffer in packer.open:
            yield buffer.as_row(next(sequence_ids), leftover=True)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Avoid loading the tokenizer for empty partitions.
        if (first_batch := next(batches, None)) is not None:
            yield from rows_to_batches(
                pack_rows(batches_to_rows(chain([first_batch], batches))), row_type
            )

    def repack_group(leftovers: pa.Table) -> pa.Table:
        sequences = leftovers.sort_by("sequence_id").to_pylist()
        pieces = [
            Piece(
                doc_id,
                start,
                doc_tokens,
                sequence["token_ids"][offset * ID_BYTES : (offset + length) * ID_BYTES],
            )
            for sequence in sequences
            for doc_id, start, length, doc_tokens, offset in map(
                dict.values, sequence["pieces"]
            )
        ]
        merged = enumerate(
            merge_leftovers(pieces, capacity, max_padding), sequences[0]["sequence_id"]
        )
        rows = [
            buffer.as_row(base_id + (1 << (_COUNTER_BITS - 1)), leftover=False)
            for base_id, buffer in merged
        ]
        return pa.Table.from_batches(rows_to_batches(rows, row_type))

    texts = docs.select(col("doc_id").cast("bigint"), text_bytes().alias("text"))
    packed = stored(texts.mapInArrow(pack_partition, _SEQUENCE_SCHEMA), "sequences")
    partition_group = floor(
        shiftright("sequence_id", _COUNTER_BITS) / _PARTITIONS_PER_MERGE
    )
    merged = (
        packed.filter("leftover")
        .groupBy(partition_group)
        .applyInArrow(repack_group, _SEQUENCE_SCHEMA)
    )
    return packed.filter(~col("leftover")).union(merged).drop("leftover")


def explode_pieces(sequences: DataFrame) -> DataFrame:
    """Return one row per piece, with its document and sequence offsets, its ``token_ids`` and their CRC-32."""
    piece_token_ids = substring(
        "token_ids", col("offset") * ID_BYTES + 1, col("length") * ID_BYTES
    )
    document_cols = [
        "doc_id",
        "start",
        "length",
        crc32(piece_token_ids).alias("ids_crc32"),
        "doc_tokens",
    ]
    pieces = sequences.select("sequence_id", "token_ids", inline("pieces"))
    return pieces.select(
        *document_cols, "sequence_id", "offset", piece_token_ids.alias("token_ids")
    )
