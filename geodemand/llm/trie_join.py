"""Hamming-distance self-join of 64-bit values by traversing node pairs in binary tries."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from geodemand.llm.arrays import sizes_to_offsets

_PAIRS_PER_STEP = 1 << 18


class Tries(NamedTuple):
    """Array-backed, path-compressed binary tries. The leaves are stored first, one per value.

    All values under a node match its `sample` except in the lowest `open_bits` bits. For a leaf, `open_bits` is 0.
    """

    sample: np.ndarray
    open_bits: np.ndarray
    children: np.ndarray


def build_tries(values: np.ndarray, offsets: np.ndarray) -> Tries:
    """Build one trie per run of `values` delimited by `offsets`. Each run must be strictly ascending."""
    num_leaves = len(values)
    tries = Tries(
        np.tile(values, 2),
        np.zeros(2 * num_leaves, np.uint8),
        np.zeros((2, 2 * num_leaves), np.int64),
    )
    low, high = offsets[:-1], offsets[1:]
    # The parent and child slot of each range. Roots use a leaf as a dummy parent, since its children are never read.
    parent, side = np.zeros((2, len(low)), np.int64)
    for bit in reversed(range(64)):
        cumulative_ones = sizes_to_offsets(
            (values >> np.uint64(bit) & np.uint64(1)).astype(bool)
        )
        middle = high - (cumulative_ones[high] - cumulative_ones[low])
        is_split = (low < middle) & (middle < high)
        node = num_leaves + middle[is_split]
        tries.children[side[is_split], parent[is_split]] = node
        tries.children[:, node] = low[is_split], middle[is_split]
        tries.open_bits[node] = bit + 1
        ranges = np.hstack(
            (
                np.stack((low, high, parent, side))[:, ~is_split],
                np.stack((low[is_split], middle[is_split], node, np.zeros_like(node))),
                np.stack((middle[is_split], high[is_split], node, np.ones_like(node))),
            )
        )
        low, high, parent, side = ranges[:, ranges[1] - ranges[0] > 1]
    return tries


def find_close_pairs(tries: Tries, max_distance: int) -> Iterator[np.ndarray]:
    """Yield bounded batches of leaf pairs from the same trie whose Hamming distance is at most `max_distance`.

    Traversal starts from the two children of every internal node. A pair is pruned if the prefix bits fixed in both
    nodes differ in more than `max_distance` positions. Otherwise, the node with more `open_bits` is expanded.
    """
    pending = [tries.children[:, tries.open_bits > 0]]
    while pending:
        pairs = pending.pop()
        if pairs.shape[1] > _PAIRS_PER_STEP:
            pending += np.array_split(pairs, 2, axis=1)
            continue
        shallower, deeper = np.where(
            tries.open_bits[pairs[0]] >= tries.open_bits[pairs[1]], pairs, pairs[::-1]
        )
        open_bits = tries.open_bits[shallower]
        within_distance = (
            np.bitwise_count(
                (tries.sample[shallower] ^ tries.sample[deeper]) >> open_bits
            )
            <= max_distance
        )
        if (is_match := within_distance & (open_bits == 0)).any():
            yield np.stack((shallower[is_match], deeper[is_match]))
        if (should_expand := within_distance & (open_bits > 0)).any():
            pending.append(
                np.stack(
                    (
                        tries.children[:, shallower[should_expand]].ravel(),
                        np.tile(deeper[should_expand], 2),
                    )
                )
            )


def find_spanning_edges(
    values: np.ndarray, offsets: np.ndarray, max_distance: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return at most one edge per value, preserving the connected components of the close pairs within each run."""
    root = np.arange(len(values))
    for pairs in find_close_pairs(build_tries(values, offsets), max_distance):
        while (pairs := root[pairs[:, root[pairs[0]] != root[pairs[1]]]]).size:
            np.minimum.at(root, pairs.max(axis=0), pairs.min(axis=0))
            while (root != root[root]).any():
                root = root[root]
    has_parent = root != np.arange(len(values))
    return values[has_parent], values[root[has_parent]]
