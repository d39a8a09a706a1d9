"""Apply byte-pair encoding (BPE) merges to a batch of words using an index of pair positions.

Words are stored in one array of symbols, doubly linked to their neighbours. The index maps each
merge rank to the positions of its pair. The lowest pending rank is applied at all of its positions,
and the new pairs formed on either side are indexed under their own ranks. Stale positions, whose
pair has since been broken up, are discarded lazily when their rank is processed.
"""

from __future__ import annotations

import heapq
from array import array

import numpy as np

from holdfast.llm import arrays

_TOMBSTONE = -1


class MergeTable:
    """A tokenizer's merge rules in rank order, stored as (left, right, merged) token ids."""

    def __init__(self, triples: list[tuple[int, int, int]]) -> None:
        self.triples = np.array(triples, np.int32).reshape(-1, 3)
        left, right, merged = self.triples.T
        rank_by_token = np.full(self.triples.max(initial=0) + 1, -1)
        rank_by_token[merged] = ranks = np.arange(len(merged))
        if (np.maximum(rank_by_token[left], rank_by_token[right]) >= ranks).any():
            raise ValueError(
                "Every merge must rank after the merges that make its two parts."
            )
        keys = _pack_pair_keys(left, right)
        order = np.argsort(keys)
        self._keys = np.append(keys[order], np.iinfo(np.int64).max)
        self._ranks = np.append(order, -1)

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merge rank of each pair, or -1 if it has no merge rule."""
        keys = _pack_pair_keys(left, right)
        indices = self._keys.searchsorted(keys)
        return np.where(self._keys[indices] == keys, self._ranks[indices], -1)


class PairIndex:
    """Index of mergeable pairs in `symbols`, split by `offsets` into words that must be non-empty."""

    def __init__(
        self, merges: MergeTable, symbols: np.ndarray, offsets: np.ndarray
    ) -> None:
        self._merges, self._bounds = merges, offsets
        # An extra sentinel position represents "no neighbour" at both ends of every word.
        sentinel = len(symbols)
        self._symbols = np.append(symbols, _TOMBSTONE).astype(np.int32)
        self._next = np.arange(1, sentinel + 2, dtype=np.int32)
        self._previous = np.arange(-1, sentinel, dtype=np.int32)
        self._next[offsets[1:] - 1] = self._previous[offsets[:-1]] = self._next[
            sentinel
        ] = sentinel
        self._places: dict[int, array] = {}
        self._active: list[int] = []
        self._enter(np.arange(sentinel, dtype=np.int32))

    def merged(self) -> tuple[np.ndarray, np.ndarray]:
        """Apply all merges and return the tokens and their word boundary offsets."""
        while self._active:
            self._apply(heapq.heappop(self._active))
        live_positions = np.flatnonzero(self._symbols != _TOMBSTONE)
        return self._symbols[live_positions], live_positions.searchsorted(self._bounds)

    def _enter(self, positions: np.ndarray) -> None:
        """Index the mergeable pairs that start at `positions`."""
        ranks = self._merges.ranks(
            self._symbols[positions], self._symbols[self._next[positions]]
        )
        order = ranks.argsort()[np.count_nonzero(ranks < 0) :]
        ranks, positions = ranks[order], positions[order]
        starts, lengths = arrays.find_runs(ranks)
        for rank, start, length in zip(
            ranks[starts].tolist(), starts.tolist(), lengths.tolist()
        ):
            if rank not in self._places:
                self._places[rank] = array("i")
                heapq.heappush(self._active, rank)
            self._places[rank].frombytes(positions[start : start + length].tobytes())

    def _apply(self, rank: int) -> None:
        left, right, merged = self._merges.triples[rank].tolist()
        positions = np.frombuffer(self._places.pop(rank), np.int32)
        is_valid = (self._symbols[positions] == left) & (
            self._symbols[self._next[positions]] == right
        )
        if not is_valid.any():
            return
        positions = (
            self._leftmost(positions[is_valid])
            if left == right
            else positions[is_valid]
        )
        right_positions = self._next[positions]
        self._symbols[positions], self._symbols[right_positions] = merged, _TOMBSTONE
        self._next[positions] = next_positions = self._next[right_positions]
        self._previous[next_positions] = positions
        previous_positions = self._previous[positions]
        self._enter(np.union1d(positions, previous_positions))

    def _leftmost(self, positions: np.ndarray) -> np.ndarray:
        """Select non-overlapping pairs (first, third, etc.) from each run of a repeated symbol."""
        positions = np.sort(positions)
        indices = np.arange(len(positions))
        is_run_start = np.append(True, self._next[positions[:-1]] != positions[1:])
        return positions[
            (indices - np.maximum.accumulate(indices * is_run_start)) % 2 == 0
        ]


def _pack_pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return left.astype(np.int64) << 32 | right
