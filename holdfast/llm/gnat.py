"""Exact nearest-neighbour search using a geometric near-neighbour access tree (Brin, 1995).

Each node selects a few well-separated entries as split points and assigns every other entry to the
cell of the nearest one. It stores the minimum and maximum distance from each split point to each
cell. A query's distance to a split point is then used to prune cells that lie outside its search
radius, the best distance found so far. Queries traverse the tree in batches, each tracking its own
candidate cells.

Square roots are rounded outward so that ranges and radii can only widen, and a cell is pruned only
if it is strictly outside the radius. Nearest neighbours and ties are resolved using exact squared
distances.
"""

from __future__ import annotations

import numpy as np

# Well above the relative error of converting an integer to float and taking its square root.
_FLOAT_TOLERANCE = 2.0**-40


class Gnat:
    """Nearest-neighbour index over the rows of an integer matrix with at least one row."""

    def __init__(self, entries: np.ndarray, degree: int = 8) -> None:
        first_index = {
            entry: i
            for i, entry in reversed(list(enumerate(map(tuple, entries.tolist()))))
        }
        self._entries = entries
        self._root = _Node(
            widen_if_overflow(entries), np.array(sorted(first_index.values())), degree
        )
        self.comparisons = 0

    def nearest(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index and squared Euclidean distance of each query's nearest entry.

        Ties are broken by the lowest index.
        """
        search = _SearchState(queries, self._entries)
        self._root.visit(search, np.arange(len(queries)))
        self.comparisons += search.comparisons
        return search.winners()


class _SearchState:
    """Tracks the nearest entry found so far for each query in a batch.

    The squared distance and entry index are packed into one integer, so a minimum also breaks ties.
    """

    def __init__(self, queries: np.ndarray, entries: np.ndarray) -> None:
        self._index_bits = len(entries).bit_length()
        upper_bound = (_max_squared_distance(queries, entries) + 1) << self._index_bits
        dtype = (
            np.int32
            if upper_bound < 2**31
            else np.int64 if upper_bound < 2**63 else object
        )
        self._columns = queries.T.astype(dtype, order="C")
        self._entries = entries.astype(dtype)
        self._best = np.full(len(queries), upper_bound, dtype)
        self.comparisons = 0

    def offer(
        self, entry_id: int, query_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Update the given queries with a candidate entry.

        Return their squared distances to that entry and their best squared distances so far.
        """
        diffs = self._columns.take(query_ids, axis=1) - self._entries[entry_id, :, None]
        sq_dists = (diffs * diffs).sum(axis=0, dtype=diffs.dtype)
        best = np.minimum(
            self._best.take(query_ids), sq_dists << self._index_bits | entry_id
        )
        self._best[query_ids] = best
        self.comparisons += len(query_ids)
        return sq_dists, best >> self._index_bits

    def winners(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the index and squared distance of each query's best entry."""
        best = self._best.astype(np.result_type(self._best, np.int64))
        return (best % (1 << self._index_bits)).astype(
            np.int64
        ), best >> self._index_bits


class _Node:
    """Tree node over distinct `members`, with split points, distance ranges and cell subtrees."""

    def __init__(self, entries: np.ndarray, members: np.ndarray, degree: int) -> None:
        points, split_indices = entries[members], [0]
        sq_dists = [_squared_norms(points - points[0])]
        while len(split_indices) < min(degree, len(members)):
            split_indices.append(int(np.min(sq_dists, axis=0).argmax()))
            sq_dists.append(_squared_norms(points - points[split_indices[-1]]))
        assignments, (lower, upper) = np.argmin(sq_dists, axis=0), _roots(
            np.array(sq_dists)
        )
        cell_masks = [assignments == cell for cell in range(len(split_indices))]
        self._splits = members[split_indices].tolist()
        self._lows = np.array([lower[:, mask].min(axis=1) for mask in cell_masks]).T
        self._highs = np.array([upper[:, mask].max(axis=1) for mask in cell_masks]).T
        child_members = (
            members[mask & (members != split)]
            for mask, split in zip(cell_masks, self._splits)
        )
        self._children = {
            i: _Node(entries, ids, degree)
            for i, ids in enumerate(child_members)
            if len(ids)
        }

    def visit(self, search: _SearchState, query_ids: np.ndarray) -> None:
        is_candidate = np.ones((len(self._splits), len(query_ids)), bool)
        for cell, split in enumerate(self._splits):
            (active,) = is_candidate[cell].nonzero()
            sq_dists, best_sq_dists = search.offer(split, query_ids.take(active))
            # Once its split point is checked, a cell only needs pruning if it has a subtree.
            first_pending = min([cell + 1, *self._children])
            if len(active) and first_pending < len(self._splits):
                lower = np.zeros(len(query_ids))
                upper = np.full(len(query_ids), np.inf)
                lower[active], upper[active] = _candidate_distance_range(
                    sq_dists, best_sq_dists
                )
                is_candidate[first_pending:] &= (
                    lower <= self._highs[cell, first_pending:, None]
                )
                is_candidate[first_pending:] &= (
                    upper >= self._lows[cell, first_pending:, None]
                )
        for cell, child in self._children.items():
            if len(child_query_ids := query_ids.compress(is_candidate[cell])):
                child.visit(search, child_query_ids)


def widen_if_overflow(vectors: np.ndarray) -> np.ndarray:
    """Convert the vectors to Python integers if their squared distances could overflow int64."""
    return (
        vectors.astype(object)
        if _max_squared_distance(vectors, vectors) >= 2**63
        else vectors
    )


def _max_squared_distance(left: np.ndarray, right: np.ndarray) -> int:
    """Return an upper bound on the squared distances between two sets of vectors."""
    max_abs = (
        max(int(side.max(initial=0)), -int(side.min(initial=0)))
        for side in (left, right)
    )
    return sum(max_abs) ** 2 * left.shape[-1]


def _candidate_distance_range(
    sq_dists: np.ndarray, best_sq_dists: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Bound the distance from a split point to any entry that could tie or beat a query's best."""
    (lower, upper), radius = _roots(sq_dists), np.sqrt(
        best_sq_dists.astype(np.float64)
    ) * (1 + _FLOAT_TOLERANCE)
    return lower - radius, upper + radius


def _squared_norms(differences: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", differences, differences)


def _roots(sq_dists: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return lower and upper bounds on the square roots, allowing for floating-point error."""
    roots = np.sqrt(sq_dists.astype(np.float64))
    return roots * (1 - _FLOAT_TOLERANCE), roots * (1 + _FLOAT_TOLERANCE)
