"""Best-two-fit bin packing (Friesen and Langston, 1991) on a histogram of lengths.

Items of equal length are interchangeable, so each bin pattern is computed once and repeated while enough items
remain. Afterwards, one of its lengths has at most half as many items as before, and fewer than fit in a bin. The
number of distinct patterns is therefore below `capacity * (log2(capacity) + 3)`, regardless of the item count.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Mapping

import numpy as np


def bin_patterns(
    histogram: Mapping[int, int], capacity: int
) -> Iterator[tuple[Counter, int]]:
    """Yield each bin pattern (item counts by length) and the number of bins that use it.

    A bin is filled greedily with the longest item that fits. If it then holds multiple items, the smallest is
    replaced by the pair of unpacked items that best fills the resulting space, provided this reduces the waste.
    """
    if not all(0 < length <= capacity for length in histogram):
        raise ValueError(f"Lengths must lie between 1 and the capacity of {capacity}.")
    unpacked = np.zeros(capacity + 1, np.int64)
    unpacked[list(histogram)] = list(histogram.values())
    while unpacked.any():
        available = unpacked.copy()
        pattern, free_space = _fill_greedily(available, capacity)
        smallest = min(pattern)
        if pattern.total() > 1 and (
            pair := _find_best_fit_pair(available, smallest, smallest + free_space)
        ):
            pattern = pattern - Counter([smallest]) + Counter(pair)
            np.subtract.at(available, list(pair), 1)
        num_bins = 1 + min(
            int(available[length]) // count for length, count in pattern.items()
        )
        for length, count in pattern.items():
            unpacked[length] -= num_bins * count
        yield pattern, num_bins


def _fill_greedily(available: np.ndarray, free_space: int) -> tuple[Counter, int]:
    """Fill a bin longest item first, updating `available` in place. Return its pattern and remaining space."""
    pattern = Counter()
    while len(candidates := np.flatnonzero(available[: free_space + 1])):
        length = int(candidates[-1])
        pattern[length] = min(int(available[length]), free_space // length)
        available[length] -= pattern[length]
        free_space -= length * pattern[length]
    return pattern, free_space


def _find_best_fit_pair(
    available: np.ndarray, lower_bound: int, upper_bound: int
) -> tuple[int, int] | None:
    """Find the two lengths with the largest sum in (`lower_bound`, `upper_bound`]. Ties go to the most even pair."""
    lengths = np.flatnonzero(available[:upper_bound])
    shorter_idx = np.arange(np.searchsorted(lengths, upper_bound // 2, "right"))
    longer_idx = (
        np.searchsorted(lengths, upper_bound - lengths[shorter_idx], "right") - 1
    )
    is_valid_pair = (longer_idx > shorter_idx) | (available[lengths[shorter_idx]] > 1)
    sums = np.where(is_valid_pair, lengths[shorter_idx] + lengths[longer_idx], 0)
    if sums.max(initial=0) <= lower_bound:
        return None
    best_idx = np.flatnonzero(sums == sums.max())[-1]
    return int(lengths[longer_idx[best_idx]]), int(lengths[best_idx])
