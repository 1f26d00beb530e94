"""Detect hashes that occur in more than one document.

A corpus has about as many n-grams as words, and nearly all of them are unique. One row per hash would be many times
larger than the text itself, so hashes are shuffled as packed arrays: the upper 32 bits select a bucket, only the lower
32 bits (``marks``) are shuffled, and only duplicates are returned. The bucket count scales with the corpus, which bounds
task memory and keeps the false positive rate below 0.1% at any size. There are no false negatives.
"""

import math
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import length, xxhash64

from spokeslice.llm.hashing import run_starts, sorted_unique
from spokeslice.llm.tasks import batch_by_weight, batches_to_rows, stored

_TEXT_BYTES_PER_BUCKET = 8 << 20
_HASHES_PER_PORTION = 1 << 19
_PACKET_SCHEMA = "bucket int, settled boolean, marks binary, owners binary"


def _group_indices(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices that sort ``keys`` and the start offset of each distinct key in that order."""
    order = np.argsort(keys, kind="stable")
    return order, np.flatnonzero(run_starts(keys[order]))


def _pack_runs(values: np.ndarray, starts: np.ndarray) -> pa.Array:
    """Pack each run into a binary value. Avoids Python objects, since a large corpus has nearly one run per value."""
    offsets = np.append(starts, len(values)) * values.itemsize
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.large_binary(), len(starts), buffers).cast(
        pa.binary()
    )


def _unpack_runs(runs: pa.ChunkedArray, dtype: type) -> np.ndarray:
    all_runs = pa.ListArray.from_arrays([0, len(runs)], runs.combine_chunks())
    return np.frombuffer(
        pc.binary_join(all_runs, pa.scalar(b"", runs.type))[0].as_buffer(), dtype
    )


def _build_packets(
    bucket_keys: np.ndarray,
    n_buckets: int,
    settled: bool,
    marks: np.ndarray,
    owners: np.ndarray,
) -> pa.RecordBatch:
    """Pack entries into one row per bucket. ``settled`` flags entries already known to be duplicates."""
    bucket_ids = (bucket_keys % n_buckets).astype(np.min_scalar_type(n_buckets))
    order, starts = _group_indices(bucket_ids)
    return pa.record_batch(
        {
            "bucket": bucket_ids[order[starts]].astype(np.int32),
            "settled": np.full(len(starts), settled),
            "marks": _pack_runs(marks[order], starts),
            "owners": _pack_runs(owners[order], starts),
        }
    )


def _unpack_packets(packets: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    return _unpack_runs(packets["marks"], np.uint32), _unpack_runs(
        packets["owners"], np.int64
    )


def _first_and_duplicate_masks(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return masks selecting one occurrence of each value and all occurrences of duplicated values."""
    order = np.argsort(values)
    starts = run_starts(values[order])
    is_first = np.empty_like(starts)
    is_duplicate = np.empty_like(starts)
    is_first[order], is_duplicate[order] = starts, ~(starts & np.roll(starts, -1))
    return is_first, is_duplicate


def with_repeated_hashes(
    texts: DataFrame, hash_func: Callable[[bytes], np.ndarray]
) -> DataFrame:
    """Add ``repeats`` to the output of ``to_keyed_texts``, for use with ``is_repeated``.

    The column is null for texts that share no hashes. ``hash_func`` returns the distinct 64-bit hashes of a text.
    Duplicates within a batch are resolved map-side and send only one representative to their bucket. This avoids skew,
    since the documents containing a very common hash are never all shuffled to one task.
    """
    total_bytes = texts.agg(F.sum(length("text"))).first()[0] or 0
    n_partitions = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_buckets = n_partitions * max(
        1, math.ceil(total_bytes / (n_partitions * _TEXT_BYTES_PER_BUCKET))
    )

    def group_by_bucket(packets: DataFrame) -> GroupedData:
        # Partition by id so every task gets the same number of buckets. Hash partitioning would spread them unevenly.
        return packets.repartitionById(n_partitions, "bucket").groupBy("bucket")

    def emit_hash_packets(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        hashed_docs = (
            (owner, hash_func(text)) for owner, text in batches_to_rows(batches)
        )
        for doc_batch in batch_by_weight(
            hashed_docs, lambda doc: len(doc[1]) + 1, _HASHES_PER_PORTION
        ):
            owner_ids, hash_arrays = zip(*doc_batch)
            hashes = np.concatenate(hash_arrays)
            owners = np.repeat(owner_ids, [len(array) for array in hash_arrays])
            marks, (is_first, is_duplicate) = hashes.astype(
                np.uint32
            ), _first_and_duplicate_masks(hashes)
            yield _build_packets(
                hashes[is_first] >> 32,
                n_buckets,
                False,
                marks[is_first],
                owners[is_first],
            )
            yield _build_packets(
                owners[is_duplicate],
                n_buckets,
                True,
                marks[is_duplicate],
                owners[is_duplicate],
            )

    def find_duplicates(bucket: pa.Table) -> pa.Table:
        is_resolved = bucket["settled"].to_numpy()
        marks, owners = _unpack_packets(bucket.filter(~is_resolved))
        _, is_duplicate = _first_and_duplicate_masks(marks)
        duplicates = _build_packets(
            owners[is_duplicate],
            n_buckets,
            True,
            marks[is_duplicate],
            owners[is_duplicate],
        )
        return pa.concat_tables(
            [bucket.filter(is_resolved).cast(duplicates.schema), pa.table(duplicates)]
        )

    def aggregate_by_owner(bucket: pa.Table) -> pa.Table:
        marks, owners = _unpack_packets(bucket)
        order, starts = _group_indices(owners)
        repeats = [
            sorted_unique(group).tobytes()
            for group in np.split(marks[order], starts)[1:]
        ]
        return pa.table(
            {"owner": owners[order[starts]], "repeats": pa.array(repeats, pa.binary())}
        )

    with_owner = texts.withColumn("owner", xxhash64("key"))
    # Sort so that a retried task forms the same batches and therefore sends each entry to the same bucket.
    hash_packets = (
        with_owner.select("owner", "text")
        .sortWithinPartitions("owner")
        .mapInArrow(emit_hash_packets, _PACKET_SCHEMA)
    )
    duplicate_packets = group_by_bucket(hash_packets).applyInArrow(
        find_duplicates, _PACKET_SCHEMA
    )
    repeats = group_by_bucket(duplicate_packets).applyInArrow(
        aggregate_by_owner, "owner bigint, repeats binary"
    )
    return with_owner.join(stored(repeats, "repeated-hashes"), "owner", "left").select(
        *texts.columns, "repeats"
    )


def is_repeated(hashes: np.ndarray, repeats: bytes | None) -> np.ndarray:
    """Return a mask of the document's hashes that also occur in another document, with rare false positives."""
    if not repeats:
        return np.zeros(len(hashes), bool)
    marks = hashes.astype(np.uint32)
    repeated_marks = np.frombuffer(repeats, np.uint32)
    return repeated_marks.take(repeated_marks.searchsorted(marks), mode="clip") == marks
