import random
from collections import Counter
from functools import partial

import numpy as np
import pyarrow as pa
import pytest

from spokeslice.llm import repeats
from spokeslice.llm.documents import to_keyed_texts
from spokeslice.llm.jaccard import shingle_set
from tests.llm.support import documents, generate_words


@pytest.mark.parametrize("buckets", [1, 7, 70_000, 12_500_000])
@pytest.mark.parametrize("size", [0, 1, 5000])
def test_packets_route_every_entry_to_its_bucket(buckets, size):
    routing_keys, owner_ids = np.random.default_rng(size).integers(
        -(2**63), 2**63, (2, size)
    )
    fingerprints = routing_keys.astype(np.uint32)
    packets = pa.table(
        repeats._build_packets(routing_keys, buckets, False, fingerprints, owner_ids)
    )
    unpacked = [
        (bucket, *entry)
        for row, bucket in enumerate(packets["bucket"].to_pylist())
        for entry in zip(*repeats._unpack_packets(packets.slice(row, 1)))
    ]
    assert sorted(unpacked) == sorted(
        zip(routing_keys % buckets, fingerprints, owner_ids)
    )
    assert list(zip(*repeats._unpack_packets(packets))) == [
        entry[1:] for entry in unpacked
    ]
    assert packets.num_rows == len(set(routing_keys % buckets))


def test_finds_repeated_hashes_across_batches_with_more_buckets_than_tasks(
    spark, monkeypatch
):
    monkeypatch.setattr(repeats, "_TEXT_BYTES_PER_BUCKET", 200)
    monkeypatch.setattr(repeats, "_HASHES_PER_PORTION", 100)
    rng = random.Random(1)
    hash_words = partial(shingle_set, shingle_words=1)
    texts = [
        None,
        "",
        "alone",
        *(" ".join(["everywhere", *generate_words(rng, 20)]) for _ in range(200)),
    ]
    result = repeats.with_repeated_hashes(
        to_keyed_texts(documents(spark, enumerate(texts))), hash_words
    ).collect()
    doc_frequency = Counter(
        value for text in texts for value in hash_words((text or "").encode())
    )
    assert len(result) == len(texts)
    for row in result:
        hashes = hash_words(bytes(row.text))
        assert repeats.is_repeated(hashes, row.repeats).tolist() == [
            doc_frequency[value] > 1 for value in hashes
        ]
