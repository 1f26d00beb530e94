"""Word n-gram hashing. Words come from ``bytes.split``, which splits on ASCII whitespace (0x20 and 0x09-0x0D)."""

from collections.abc import Sequence

import numpy as np
from xxhash import xxh3_64_intdigest

# 2**64 divided by the golden ratio: the usual odd base for polynomial hashes.
BASE = 0x9E3779B97F4A7C15
MASK = 2**64 - 1


def rolling_hashes(words: Sequence[bytes], window_size: int) -> np.ndarray:
    """Compute a 64-bit polynomial hash for each sliding window of ``window_size`` words, in order."""
    if not 0 < window_size <= len(words):
        return np.empty(0, np.int64)
    hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    powers = np.full(window_size, BASE, np.uint64).cumprod()
    return np.convolve(hashes, powers, "valid").view(np.int64)


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return is_start


def sorted_unique(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values, like ``np.unique`` but much faster on short arrays."""
    values = np.sort(values)
    return values[run_starts(values)]
