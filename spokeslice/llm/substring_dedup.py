"""Remove word sequences that occur in an earlier document, using relative Lempel-Ziv parsing.

1. Compute an anchor (minimizer) for each word window: the minimum hash of the shorter n-grams inside it. Equal windows
   have equal anchors, so only passages with repeated anchors can contain duplicates. All other text is filtered out.
2. Split the candidate passages into blocks. Each distinct block is a reference block, owned by its earliest document.
3. Index each window by its earliest block to find the references against which a block has a long factor.
4. Factorise the block greedily against each of those references. The duplicate spans are the long factors plus any
   matching windows that cross a factor boundary.

Hashes are only used to generate candidates. Every span is verified word by word.
"""

from bisect import bisect_left
from collections.abc import Iterable, Iterator
from functools import partial, reduce
from itertools import pairwise
from os.path import commonprefix

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    explode,
    inline,
    lit,
    min_by,
    monotonically_increasing_id,
    regexp_count,
    struct,
    when,
)

from spokeslice.llm.documents import (
    KEY_TYPE,
    to_keyed_rows,
    to_keyed_texts,
    text_bytes,
    unpack_rows,
)
from spokeslice.llm.hashing import sorted_unique, rolling_hashes
from spokeslice.llm.repeats import is_repeated, with_repeated_hashes
from spokeslice.llm.tasks import make_arrow_udf, flat_map, evaluate_once, stored
from spokeslice.operators.skew import join_summary

Span = tuple[int, int]

_SPANS_TYPE = "array<struct<start: int, stop: int>>"


def _window_anchors(words: list[bytes], window: int) -> np.ndarray:
    """Return each window's anchor: the minimum hash over its n-grams of half the window length."""
    ngram_size = (window + 1) // 2
    n_windows = max(0, len(words) - window + 1)
    hashes = rolling_hashes(words, ngram_size)
    return reduce(
        np.minimum,
        [hashes[shift : shift + n_windows] for shift in range(window - ngram_size + 1)],
    )


def _iter_candidate_blocks(
    key: dict, text: bytes, repeats: bytes, window: int, block_windows: int
) -> Iterator[tuple]:
    words = text.split()
    is_candidate = is_repeated(_window_anchors(words, window), repeats)
    for run_start, run_stop in (
        np.flatnonzero(np.diff(is_candidate, prepend=False, append=False))
        .reshape(-1, 2)
        .tolist()
    ):
        for start in range(run_start, run_stop, block_windows):
            yield key, start, b" ".join(
                words[start : min(start + block_windows, run_stop) + window - 1]
            )


def greedy_factors(text: str, reference: str) -> list[Span]:
    """Greedily split ``text`` into the longest substrings of ``reference``. An unmatched symbol is its own factor."""
    suffixes = sorted(reference[start:] for start in range(len(reference)))
    factors, start = [], 0
    while start < len(text):
        remaining = text[start:]
        idx = bisect_left(suffixes, remaining)
        match_lengths = [
            len(commonprefix([remaining, suffix]))
            for suffix in suffixes[max(0, idx - 1) : idx + 1]
        ]
        factors.append((start, start := start + max([1, *match_lengths])))
    return factors


def _merge_spans(spans: Iterable[Span]) -> list[Span]:
    merged: list[Span] = []
    for start, stop in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(stop, merged[-1][1]))
        else:
            merged.append((start, stop))
    return merged


def duplicate_spans(block: bytes, reference: bytes, window: int) -> list[Span]:
    """Return the word spans of ``block`` covered by windows that also occur in ``reference``.

    Greedy parsing can split such a window across at most two adjacent factors, because the second extends at least to
    the end of the window. Besides long factors, only windows that cross a single boundary need to be checked.
    """
    symbols: dict[bytes, str] = {}
    encoded_block, encoded_reference = (
        "".join([symbols.setdefault(word, chr(len(symbols))) for word in words.split()])
        for words in (block, reference)
    )
    factors = greedy_factors(encoded_block, encoded_reference)
    long_factors = [(start, stop) for start, stop in factors if stop - start >= window]
    boundary_spans = [
        (window_start, window_start + window)
        for (start, boundary), (_, stop) in pairwise(factors)
        for window_start in range(
            max(start, boundary - window) + 1, min(boundary, stop - window + 1)
        )
        if encoded_block[window_start : window_start + window] in encoded_reference
    ]
    return _merge_spans(long_factors + boundary_spans)


def _find_duplicate_spans(blocks: DataFrame, window: int) -> DataFrame:
    """Return the ``spans`` of each ``block`` that also occur in a block owned by an earlier document."""
    hashes_udf = make_arrow_udf(
        lambda words: sorted_unique(rolling_hashes(words.split(), window)),
        "array<bigint>",
    )
    windows = blocks.select(
        "block", "owner", explode(hashes_udf("words")).alias("hash")
    )
    index = windows.groupBy("hash").agg(
        min_by("block", "owner").alias("reference"),
        F.min("owner").alias("first"),
        F.max("owner").alias("last"),
    )
    shared_hashes = index.filter(col("first") < col("last")).drop("last")
    pair_ids = (
        join_summary(windows, shared_hashes, ["hash"])
        .filter(col("owner") > col("first"))
        .select("block", "reference")
    )
    references = blocks.select(
        col("block").alias("reference"), col("words").alias("reference_words")
    )
    pairs = (
        stored(pair_ids.distinct(), "block-references")
        .join(references, "reference")
        .join(blocks, "block")
    )
    spans_udf = make_arrow_udf(partial(duplicate_spans, window=window), _SPANS_TYPE)
    block_spans = pairs.select(
        "block", explode(spans_udf("words", "reference_words")).alias("span")
    )
    return block_spans.groupBy("block").agg(collect_set("span").alias("spans"))


def _spans_per_document(texts: DataFrame, window: int, block_windows: int) -> DataFrame:
    with_repeats = with_repeated_hashes(
        texts, lambda text: sorted_unique(_window_anchors(text.split(), window))
    )
    iter_blocks = partial(
        _iter_candidate_blocks, window=window, block_windows=block_windows
    )
    schema = f"key {KEY_TYPE}, offset int, words binary"
    passages = stored(
        flat_map(with_repeats.filter(col("repeats").isNotNull()), iter_blocks, schema),
        "suspect-passages",
    )
    distinct_blocks = passages.groupBy("words").agg(F.min("key.doc_id").alias("owner"))
    blocks = stored(
        distinct_blocks.withColumn("block", monotonically_increasing_id()),
        "reference-blocks",
    )

    # In any document later than its owner, the entire block is a duplicate.
    n_words = regexp_count(col("words").cast("string"), lit(" ")) + 1
    full_span = array(struct(lit(0).alias("start"), n_words.alias("stop")))
    spans = when(col("key.doc_id") > col("owner"), full_span).otherwise(col("spans"))
    document_span = struct(
        *[(col("offset") + col(field)).alias(field) for field in ("start", "stop")]
    )
    return (
        passages.join(
            blocks.join(_find_duplicate_spans(blocks, window), "block", "left"), "words"
        )
        .select("key", "offset", inline(spans))
        .groupBy("key")
        .agg(collect_set(document_span).alias("spans"))
    )


def _remove_spans(text: bytes, found: list[dict] | None) -> tuple:
    if not found:
        return len(text.split()), 0, [], None
    spans = _merge_spans((span["start"], span["stop"]) for span in found)
    byte_values = np.frombuffer(b" " + text, np.uint8)
    is_whitespace = (byte_values == 32) | ((byte_values >= 9) & (byte_values <= 13))
    word_starts = np.append(
        np.flatnonzero(is_whitespace[:-1] & ~is_whitespace[1:]), len(text)
    )
    boundaries = [0, *word_starts[np.ravel(spans)], len(text)]
    remaining_text = b"".join(
        text[start:stop] for start, stop in zip(boundaries[::2], boundaries[1::2])
    )
    return (
        len(word_starts) - 1,
        sum(stop - start for start, stop in spans),
        spans,
        remaining_text,
    )


def remove_repeated_passages(
    docs: DataFrame, window: int = 13, block_windows: int = 256
) -> DataFrame:
    """Remove from ``text`` every sequence of ``window`` words that also occurs in a document with a smaller id.

    Words are compared without normalisation, against the original input rather than the deduplicated text. Each word is
    removed along with its trailing whitespace; all other formatting is preserved. Adds or overwrites ``n_words``,
    ``n_removed`` and ``removed_spans`` (zero-based word positions, ``stop`` exclusive). ``block_windows`` is the number
    of windows per reference block and does not affect the result.

    Null and empty texts have no words and are returned unchanged. Rows with the same id are not deduplicated against
    each other. Rows with a null id have no ordering, so their text is unchanged and they do not affect other rows.
    """
    if window < 2 or block_windows < 1:
        raise ValueError(
            "a window has at least two words, and a block at least one window"
        )
    spans = _spans_per_document(
        to_keyed_texts(docs.filter(col("doc_id").isNotNull())), window, block_windows
    )
    rows = to_keyed_rows(docs).join(stored(spans, "duplicate-spans"), "key", "left")
    remove_spans_udf = make_arrow_udf(
        _remove_spans,
        f"n_words bigint, n_removed bigint, removed_spans {_SPANS_TYPE}, text binary",
    )
    return unpack_rows(
        rows.withColumn(
            "cut", evaluate_once(remove_spans_udf(text_bytes("row.text"), "spans"))
        ),
        {
            "text": coalesce(col("cut.text").cast("string"), "row.text"),
            **{
                name: f"cut.{name}"
                for name in ("n_words", "n_removed", "removed_spans")
            },
        },
    )
