"""Canonical, length-limited Huffman coding of token ids, vectorized across blocks."""

from __future__ import annotations

from functools import cached_property

import numpy as np

from holdfast.llm.arrays import lengths_to_offsets, concat_ranges, find_runs

# A code plus its bit offset within its first byte must fit into 32 bits.
MAX_CODE_BITS = 24
_LENGTH_BITS = 5


def compute_code_lengths(counts: np.ndarray, max_bits: int) -> np.ndarray:
    """Return optimal code lengths of at most `max_bits`, with 0 for ids that never occur.

    Uses the package-merge algorithm (Larmore and Hirschberg, 1990). Ties favour the higher id.
    """
    used_ids = np.flatnonzero(counts)
    if not 1 <= max_bits <= MAX_CODE_BITS or len(used_ids) > 1 << max_bits:
        raise ValueError(
            f"{len(used_ids)} ids cannot be coded with a limit of {max_bits} bits."
        )
    used_ids = used_ids[np.argsort(counts[used_ids], kind="stable")]
    leaves = counts[used_ids]
    packages = counts[:0]
    levels = []
    for _ in range(max_bits):
        items = np.concatenate([leaves, packages])
        order = np.argsort(items, kind="stable")
        levels.append(order < len(leaves))
        packages = items[order][: len(items) // 2 * 2].reshape(-1, 2).sum(axis=1)
    lengths = np.zeros(len(counts), np.uint8)
    n_selected = max(2 * len(used_ids) - 2, len(used_ids))
    for is_leaf in reversed(levels):
        n_leaves = int(is_leaf[:n_selected].sum())
        lengths[used_ids[:n_leaves]] += 1
        n_selected = 2 * (n_selected - n_leaves)
    return lengths


class HuffmanCodebook:
    """A canonical codebook built from per-id code lengths. Codes ascend by length, then by id.

    Bits are written most significant first. Documents are byte-aligned. Every `block_ids` ids, a
    checkpoint records a bit offset within the document from which decoding can start.
    """

    def __init__(self, lengths: np.ndarray, block_ids: int) -> None:
        self.lengths = lengths
        self.block_ids = block_ids
        self._width = int(lengths.max(initial=1))
        used_ids = np.flatnonzero(lengths)
        self._ranked = used_ids[np.argsort(lengths[used_ids], kind="stable")]
        self._spans = 1 << (self._width - lengths[self._ranked].astype(np.int64))

    def encode(self, ids: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, ...]:
        """Encode concatenated documents. `counts` gives the ids per document, each at least one.

        Returns the encoded bytes, per-document byte offsets, checkpoints, and per-document offsets
        into the checkpoints.
        """
        bit_offsets = lengths_to_offsets(self.lengths[ids])
        doc_offsets = lengths_to_offsets(counts)
        byte_offsets = lengths_to_offsets((np.diff(bit_offsets[doc_offsets]) + 7) // 8)
        positions = bit_offsets[:-1] + np.repeat(
            8 * byte_offsets[:-1] - bit_offsets[doc_offsets[:-1]], counts
        )
        starts, _ = find_runs(positions >> 5)
        packed = np.add.reduceat(
            self._codes[ids] >> (positions & 31).view(np.uint64), starts
        )
        words = np.zeros(byte_offsets[-1] // 4 + 2, np.uint32)
        words[positions[starts] >> 5] = packed >> np.uint64(32)
        words[(positions[starts] >> 5) + 1] |= packed.astype(np.uint32)
        block_counts, block_starts = self._blocks(counts)
        doc_starts = np.repeat(doc_offsets[:-1], block_counts)
        checkpoints = bit_offsets[doc_starts + block_starts] - bit_offsets[doc_starts]
        data = words.astype(">u4").view(np.uint8)[: byte_offsets[-1]]
        return data, byte_offsets, checkpoints, lengths_to_offsets(block_counts)

    def decode(
        self,
        data: np.ndarray,
        byte_offsets: np.ndarray,
        checkpoints: np.ndarray,
        counts: np.ndarray,
    ) -> np.ndarray:
        """Decode documents and return their concatenated token ids."""
        block_counts, block_starts = self._blocks(counts)
        bit_offsets = checkpoints + np.repeat(8 * byte_offsets[:-1], block_counts)
        sizes = np.minimum(
            np.repeat(counts, block_counts) - block_starts, self.block_ids
        )
        return self.decode_blocks(data, bit_offsets, sizes)

    def decode_blocks(
        self, data: np.ndarray, bit_offsets: np.ndarray, sizes: np.ndarray
    ) -> np.ndarray:
        """Decode `sizes` ids from each of `bit_offsets`, advancing all blocks in lockstep."""
        padded = np.concatenate([data, np.zeros(4, np.uint8)])
        windows = np.ndarray(len(data) + 1, ">u4", padded, strides=(1,)).astype(
            np.uint32
        )
        decoded = np.empty((sizes.max(initial=0), len(bit_offsets)), np.uint32)
        for entries in decoded:
            lookahead = windows.take(bit_offsets >> 3, mode="clip") << (
                bit_offsets & 7
            ).astype(np.uint32)
            entries[:] = self._table.take(lookahead >> np.uint32(32 - self._width))
            bit_offsets = bit_offsets + (entries & np.uint32((1 << _LENGTH_BITS) - 1))
        return decoded.T[np.arange(len(decoded)) < sizes[:, None]] >> np.uint32(
            _LENGTH_BITS
        )

    def _blocks(self, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the block count per document and each block's token offset in its document."""
        block_counts = -(-counts // self.block_ids)
        return (
            block_counts,
            concat_ranges(np.zeros_like(block_counts), block_counts) * self.block_ids,
        )

    @cached_property
    def _codes(self) -> np.ndarray:
        """The code for each id, left-aligned in 64 bits."""
        codes = np.zeros(len(self.lengths), np.uint64)
        codes[self._ranked] = lengths_to_offsets(self._spans)[:-1]
        return codes << np.uint64(64 - self._width)

    @cached_property
    def _table(self) -> np.ndarray:
        """The decoding table, mapping lookahead bits to a packed id and code length."""
        entries = (self._ranked << _LENGTH_BITS | self.lengths[self._ranked]).astype(
            np.uint32
        )
        table = np.repeat(entries, self._spans)
        return np.pad(table, (0, (1 << self._width) - len(table)))
