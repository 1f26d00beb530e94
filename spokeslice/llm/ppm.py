"""Byte-level prediction by partial matching (PPM), with escape method C, exclusions and static counts.

An n-gram is a byte and its preceding context, packed into an integer with the most recent byte in the lowest bits.
A right shift drops that byte and leaves the context; masking drops the oldest bytes and backs off to a shorter context.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from spokeslice.llm.tasks import batch_by_weight

MAX_ORDER = 6
_BYTES_PER_STEP = 1 << 21


class ContextLevel(NamedTuple):
    """All context tree nodes with the same context length. ``grams`` and ``contexts`` are sorted."""

    grams: np.ndarray
    counts: np.ndarray
    contexts: np.ndarray
    escapes: np.ndarray
    totals: np.ndarray
    # The parent's total after an escape, which excludes the bytes seen in this context.
    totals_after_escape: np.ndarray


def _last_bytes(values: np.ndarray, n_bytes: int) -> np.ndarray:
    return values & ((1 << (8 * n_bytes)) - 1)


def _search_sorted(
    sorted_keys: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    indices = np.minimum(sorted_keys.searchsorted(values), len(sorted_keys) - 1)
    return indices, sorted_keys[indices] == values


def build_context_tree(
    max_order_grams: np.ndarray, max_order_counts: np.ndarray, order: int
) -> list[ContextLevel]:
    """Build the tree levels, root first, from the counts of n-grams with ``order`` bytes of context."""
    levels: list[ContextLevel] = []
    for length in range(order + 1):
        grams, gram_idx = np.unique(
            _last_bytes(max_order_grams, length + 1), return_inverse=True
        )
        counts = np.bincount(gram_idx, max_order_counts)
        contexts, context_idx, escapes = np.unique(
            grams >> 8, return_inverse=True, return_counts=True
        )
        if levels:
            parent = levels[-1]
            excluded = np.bincount(
                context_idx,
                parent.counts[parent.grams.searchsorted(_last_bytes(grams, length))],
            )
            after_escape = (
                parent.totals[
                    parent.contexts.searchsorted(_last_bytes(contexts, length - 1))
                ]
                - excluded
            )
        else:
            after_escape = 256.0 - escapes
        levels.append(
            ContextLevel(
                grams,
                counts,
                contexts,
                escapes,
                np.bincount(context_idx, counts) + escapes,
                after_escape,
            )
        )
    return levels


def gram_bits(tree: Sequence[ContextLevel], grams: np.ndarray) -> np.ndarray:
    """Return the code length in bits of each n-gram's last byte, including escapes from known contexts that lack it."""
    probability = np.ones(len(grams))
    totals = np.zeros(len(grams))
    pending = np.ones(len(grams), bool)
    for length, level in reversed(list(enumerate(tree))):
        rows = np.flatnonzero(pending)
        nodes, context_found = _search_sorted(
            level.contexts, _last_bytes(grams[rows] >> 8, length)
        )
        rows = rows[context_found]
        nodes = nodes[context_found]
        gram_idx, gram_found = _search_sorted(
            level.grams, _last_bytes(grams[rows], length + 1)
        )
        total = np.where(totals[rows] > 0, totals[rows], level.totals[nodes])
        probability[rows] *= (
            np.where(gram_found, level.counts[gram_idx], level.escapes[nodes]) / total
        )
        totals[rows], pending[rows] = level.totals_after_escape[nodes], ~gram_found
    # After an escape from the root, fall back to a uniform distribution over unseen bytes.
    probability[pending] /= totals[pending]
    return -np.log2(probability)


def iter_gram_batches(
    texts: Sequence[bytes], order: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield one n-gram per byte in bounded-size batches. Texts are left-padded with spaces and chunked if long.

    Each batch is a tuple of the n-grams, the start offset of each chunk, and the text index of each chunk.
    """
    padded = (b" " * order + text for text in texts)
    chunks = (
        (text_idx, text[start : start + _BYTES_PER_STEP + order])
        for text_idx, text in enumerate(padded)
        for start in range(0, len(text) - order, _BYTES_PER_STEP)
    )
    for batch in batch_by_weight(chunks, lambda chunk: len(chunk[1]), _BYTES_PER_STEP):
        # Strided view of overlapping big-endian 64-bit integers, one ending at each byte.
        windows = [
            np.ndarray(len(data) - order, ">i8", bytes(7 - order) + data, strides=(1,))
            for _, data in batch
        ]
        offsets = np.cumsum([0, *map(len, windows[:-1])])
        yield _last_bytes(
            np.concatenate(windows, dtype=np.int64), order + 1
        ), offsets, np.array([i for i, _ in batch])


def code_lengths(
    trees: Sequence[Sequence[ContextLevel]], texts: Sequence[bytes]
) -> np.ndarray:
    """Return code lengths in bits as a (texts, trees) matrix. Each distinct n-gram is scored once per batch."""
    bits = np.zeros((len(texts), len(trees)))
    for grams, offsets, text_idx in iter_gram_batches(texts, order=len(trees[0]) - 1):
        encoded = pa.array(grams).dictionary_encode()
        unique_grams = encoded.dictionary.to_numpy()
        gram_idx = encoded.indices.to_numpy().astype(np.intp)
        sort_idx = np.argsort(unique_grams)
        costs = np.empty(len(unique_grams))
        for tree_idx, tree in enumerate(trees):
            costs[sort_idx] = gram_bits(tree, unique_grams[sort_idx])
            np.add.at(
                bits[:, tree_idx],
                text_idx,
                np.add.reduceat(costs.take(gram_idx), offsets),
            )
    return bits
