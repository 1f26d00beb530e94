"""Prefix filtering with token combinations: any two sufficiently similar sets share at least one signature.

Tokens are globally ordered, rarest first, and assigned to classes by frequency. Class k is indexed by combinations of
k tokens, which are far more selective than single tokens. To keep the signature count linear in the set size, each
class is hash-partitioned into groups, and only tokens in the same group are combined.

Another set that shares no signature from a group contains at most k - 1 of that group's tokens, so each additional
token is a guaranteed mismatch. The prefix is extended until there are more mismatches than the threshold allows. This
is the partitioned k-wise scheme of Wang et al., "Local Similarity Search for Unstructured Text" (SIGMOD 2016).
"""

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from fractions import Fraction
from itertools import combinations

import numpy as np

from spokeslice.llm.hashing import BASE, MASK


def _size_tiers(size: int, threshold: Fraction) -> list[int]:
    """Return the tiers a set can match in. A pair's tier is the smaller set's size rounded down to a power of two."""
    return [
        1 << bits
        for bits in range(
            math.ceil(threshold * size).bit_length() - 1, size.bit_length()
        )
    ]


def prefix_signatures(
    size: int,
    tokens: Sequence[int],
    frequencies: Sequence[int],
    threshold: Fraction,
    class_limits: Sequence[int],
) -> Iterator[tuple[int, int]]:
    """Yield each signature of a set with the size of the largest set for which it could be the first match.

    ``size`` is the full set size, while ``tokens`` holds only the tokens that also occur in other sets. A token whose
    frequency exceeds n of the ascending ``class_limits`` is in class n + 1.
    """
    order = np.lexsort((tokens, frequencies))
    class_indices = np.searchsorted(class_limits, frequencies)
    ranked_tokens = list(
        zip(np.take(tokens, order).tolist(), class_indices[order].tolist())
    )
    max_mismatches = size - math.ceil(threshold * size)
    slack_per_group = sum(range(len(class_limits) + 1))
    numerator, denominator = threshold.as_integer_ratio()
    for tier in _size_tiers(size, threshold):
        # Extend the standard prefix by at most half of the remaining tokens. Very small sets use single tokens only.
        n_groups = (math.ceil(threshold * tier) - 1) // max(1, 2 * slack_per_group)
        groups = defaultdict(list)
        mismatches = size - len(tokens)
        # In a tier below its own, a set only matches sets that belong to that tier.
        size_limit = 2 * tier - 1 if size >= 2 * tier else math.floor(size / threshold)
        for token, class_idx in ranked_tokens:
            if mismatches > max_mismatches:
                break
            class_idx = class_idx if n_groups else 0
            group = groups[class_idx, token % n_groups] if class_idx else []
            max_match_size = min(
                (size - mismatches) * (numerator + denominator) // numerator - size,
                size_limit,
            )
            for combination in combinations(group, class_idx):
                yield (
                    (tier * BASE + token + sum(combination)) & MASK
                ) >> 1, max_match_size
            mismatches += len(group) >= class_idx
            group.append(token)
