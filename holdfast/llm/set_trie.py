"""Task-local index for the Jaccard join: a trie of sorted sets, traversed by batches of probes."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from fractions import Fraction
from itertools import groupby

import numpy as np

from holdfast.llm.arrays import find_runs

# Edges are split at this length, then at doubling depths, so pruning bounds are checked early.
_INITIAL_EDGE_LENGTH = 32
_MAX_MEMBERSHIP_CELLS = 1 << 25


@dataclass
class _Node:
    """Trie node for sets with a common prefix; `edge` is the part of the prefix below the parent."""

    edge: np.ndarray
    ending: list[int]
    longest_rest: int
    smallest_size: int
    children: list[_Node] = field(default_factory=list)


class SetTrie:
    """Trie of token sets sorted ascending, each with a full size that may include omitted tokens."""

    def __init__(self, sets: Sequence[np.ndarray], sizes: np.ndarray) -> None:
        tokens = np.sort(np.concatenate(sets))
        self._vocabulary = tokens[find_runs(tokens)[0]]
        self._sizes = sizes
        self._roots: list[_Node] = []
        paths = [np.searchsorted(self._vocabulary, token_set) for token_set in sets]
        order = sorted(
            range(len(paths)), key=lambda i: paths[i].astype(">u4").tobytes()
        )
        stack = [(self._roots, order, 0)]
        while stack:
            siblings, set_ids, depth = stack.pop()
            for _, branch in groupby(set_ids, key=lambda i: paths[i][depth]):
                branch_ids = list(branch)
                edge_slice = slice(depth, depth + max(depth, _INITIAL_EDGE_LENGTH))
                edge = _common_prefix(
                    paths[branch_ids[0]][edge_slice], paths[branch_ids[-1]][edge_slice]
                )
                end = depth + len(edge)
                terminal_ids = [i for i in branch_ids if len(paths[i]) == end]
                max_length = max(len(paths[i]) for i in branch_ids)
                siblings.append(
                    _Node(
                        edge,
                        terminal_ids,
                        max_length - end,
                        int(sizes[branch_ids].min()),
                    )
                )
                stack.append(
                    (siblings[-1].children, branch_ids[len(terminal_ids) :], end)
                )

    def matches(
        self,
        probes: Sequence[np.ndarray],
        sizes: np.ndarray,
        threshold: Fraction,
        first_tokens: np.ndarray,
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield (set index, probe indices) for pairs with Jaccard similarity of at least `threshold`.

        A pair matches only if its first common token is in `first_tokens`. A set may be yielded more
        than once, with different probes.
        """
        first_token_mask = np.isin(self._vocabulary, first_tokens)
        batch_size = max(_MAX_MEMBERSHIP_CELLS // len(self._vocabulary), 1)
        for start in range(0, len(probes), batch_size):
            batch = slice(start, start + batch_size)
            for set_id, probe_ids in self._walk(
                probes[batch], sizes[batch], threshold, first_token_mask
            ):
                yield set_id, probe_ids + start

    def _walk(
        self,
        probes: Sequence[np.ndarray],
        sizes: np.ndarray,
        threshold: Fraction,
        first_token_mask: np.ndarray,
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Traverse the trie, accumulating each probe's overlap so an edge is compared once per subtree.
        Prune a probe when too few tokens remain for it to reach the threshold.
        """

        def meets_threshold(overlap: np.ndarray, size_sum: np.ndarray) -> np.ndarray:
            return (
                overlap * threshold.denominator
                >= (size_sum - overlap) * threshold.numerator
            )

        vocab_size = len(self._vocabulary)
        probe_ids, ranks = self._ranked(probes)
        membership = np.zeros((vocab_size, len(probes)), bool)
        membership[ranks, probe_ids] = True
        flat_indices = probe_ids * vocab_size + ranks
        all_probe_ids = np.arange(len(probes))
        ends = np.searchsorted(probe_ids, all_probe_ids, "right")
        stack = [
            (root, all_probe_ids, np.zeros(len(probes), np.int64))
            for root in self._roots
        ]
        while stack:
            node, active, parent_overlap = stack.pop()
            edge_hits = membership[node.edge]
            overlap = parent_overlap + edge_hits.sum(axis=0, dtype=np.int32)[active]
            remaining = ends[active] - np.searchsorted(
                flat_indices, active * vocab_size + node.edge[-1], "right"
            )
            max_overlap = overlap + np.minimum(remaining, node.longest_rest)
            is_candidate = meets_threshold(
                max_overlap, sizes[active] + node.smallest_size
            )
            first_hits = np.flatnonzero(
                is_candidate & (parent_overlap == 0) & (overlap > 0)
            )
            if len(first_hits):
                is_candidate[first_hits] = first_token_mask[
                    node.edge[edge_hits[:, active[first_hits]].argmax(axis=0)]
                ]
            active, overlap = active[is_candidate], overlap[is_candidate]
            if len(active):
                stack.extend((child, active, overlap) for child in node.children)
                for set_id in node.ending:
                    yield set_id, active[
                        meets_threshold(overlap, sizes[active] + self._sizes[set_id])
                    ]

    def _ranked(self, probes: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Return the probe index and rank of every probe token in the trie's vocabulary."""
        tokens = np.concatenate(probes)
        probe_ids = np.repeat(np.arange(len(probes)), [len(probe) for probe in probes])
        ranks = np.searchsorted(self._vocabulary, tokens)
        in_vocabulary = self._vocabulary.take(ranks, mode="clip") == tokens
        return probe_ids[in_vocabulary], ranks[in_vocabulary]


def _common_prefix(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    min_length = min(len(first), len(second))
    mismatches = np.flatnonzero(first[:min_length] != second[:min_length])
    return first[: mismatches[0] if len(mismatches) else min_length]
