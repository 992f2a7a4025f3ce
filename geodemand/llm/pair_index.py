"""Vectorized byte-pair encoding (BPE) merges, using an inverted index from each pair to its positions."""

from __future__ import annotations

import heapq
from collections.abc import Sequence

import numpy as np

from geodemand.llm.arrays import run_offsets, sizes_to_offsets

_NO_SYMBOL = _NO_RANK = -1


class MergeTable:
    """A vocabulary's merge rules as (left, right, merged) ids. A rule's index is its rank."""

    def __init__(self, merges: Sequence[tuple[int, int, int]]):
        self.left, self.right, self.merged = np.array(merges, np.int64).reshape(-1, 3).T
        last_rank_by_token = {
            merged: rank for rank, (_, _, merged) in enumerate(merges)
        }
        if any(
            last_rank_by_token.get(token, -1) > rank
            for rank, merge in enumerate(merges)
            for token in merge[:2]
        ):
            raise ValueError(
                "A merge uses a token that a later merge makes, so ranks cannot be applied in order."
            )
        keys = self.left << 32 | self.right
        order = np.argsort(keys)
        self._keys = np.append(keys[order], np.iinfo(np.int64).max)
        self._ranks = np.append(order, _NO_RANK).astype(np.int32)

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the rank of each pair of ids, or -1 if the pair has no merge rule."""
        keys = left.astype(np.int64) << 32 | right
        indices = np.searchsorted(self._keys, keys)
        return np.where(self._keys[indices] == keys, self._ranks[indices], _NO_RANK)


def apply_merges(
    symbols: np.ndarray, offsets: np.ndarray, table: MergeTable
) -> tuple[np.ndarray, np.ndarray]:
    """Apply all merges to the words delimited by `offsets`; return the merged symbols and their offsets."""
    index = _PairIndex(symbols, offsets, table)
    while index.active_ranks:
        index.apply(heapq.heappop(index.active_ranks))
    has_symbol = index.symbols != _NO_SYMBOL
    return index.symbols[has_symbol], sizes_to_offsets(has_symbol)[offsets]


class _PairIndex:
    """Words as doubly linked lists of symbols, with an index from each rank to the start positions of its pair.

    A shared sentinel position with no symbol precedes and follows every word. Position lists use lazy deletion
    and are never searched: an entry is stale once `rank_at` holds a different rank for that position.
    """

    def __init__(self, symbols: np.ndarray, offsets: np.ndarray, table: MergeTable):
        self.table = table
        self.edge = len(symbols)
        self.symbols = np.append(symbols, _NO_SYMBOL).astype(np.int32)
        self.following = np.arange(1, self.edge + 2, dtype=np.int32)
        self.preceding = np.arange(-1, self.edge, dtype=np.int32)
        self.following[offsets - 1] = self.preceding[offsets] = self.edge
        self.rank_at = np.full(self.edge + 1, _NO_RANK, np.int32)
        self.positions: dict[int, list[np.ndarray]] = {}
        self.active_ranks: list[int] = []
        self._enter(np.arange(self.edge, dtype=np.int32))

    def apply(self, rank: int) -> None:
        """Merge every occurrence of one pair and index the new pairs formed on either side."""
        positions = np.concatenate(self.positions.pop(rank))
        positions = positions[self.rank_at[positions] == rank]
        if not len(positions):
            return
        if self.table.left[rank] == self.table.right[rank]:
            positions = self._every_other(np.sort(positions))
        right_positions = self.following[positions]
        self.symbols[positions], self.symbols[right_positions] = (
            self.table.merged[rank],
            _NO_SYMBOL,
        )
        self.rank_at[right_positions] = _NO_RANK
        self.following[positions] = self.following[right_positions]
        self.preceding[self.following[positions]] = positions
        prev_positions = self.preceding[positions]
        self._enter(
            np.concatenate(
                (positions, prev_positions[self.rank_at[prev_positions] != rank])
            )
        )

    def _enter(self, positions: np.ndarray) -> None:
        ranks = self.rank_at[positions] = self.table.ranks(
            self.symbols[positions], self.symbols[self.following[positions]]
        )
        mergeable = np.flatnonzero(ranks != _NO_RANK)
        order = mergeable[np.argsort(ranks[mergeable])]
        positions, ranks = positions[order], ranks[order]
        boundaries = run_offsets(ranks).tolist()
        for rank, start, end in zip(
            ranks[boundaries[:-1]].tolist(), boundaries, boundaries[1:]
        ):
            if rank not in self.positions:
                heapq.heappush(self.active_ranks, rank)
            self.positions.setdefault(rank, []).append(positions[start:end])

    def _every_other(self, positions: np.ndarray) -> np.ndarray:
        """Select non-overlapping pairs (the first, third and so on) within each run of a repeated symbol."""
        indices = np.arange(len(positions))
        is_run_start = np.append(True, self.following[positions[:-1]] != positions[1:])
        return positions[
            (indices - np.maximum.accumulate(indices * is_run_start)) % 2 == 0
        ]
