"""Vectorized online logistic mixing of context-based bit predictors (Mahoney, 2005).

Each text is encoded as its bytes plus an end marker. A predictor maps the preceding bytes, and the
high nibble of the current byte once known, to a row of 16 counts, one per value of the next nibble.
These counts give the log odds of the nibble's four bits. A mixer computes a weighted sum of the
predictors' log odds, selecting its weight set by the number of known contexts. A refinement stage
then calibrates the sum using the outcomes of similar sums. Both stages are updated by online
gradient descent. The first update comes after only a few words, so short texts also adapt.

Log odds are stored relative to the observed bit. Every stage is symmetric in the sign of the sum,
so the probabilities of the two bit values add up to one. Sums are quantized to levels, so the
exponential and logarithm are computed once per level rather than once per bit.

Every text starts from the same state, so its coding cost is independent of the other texts.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from holdfast.llm.arrays import KeyCounts, as_list, lengths_to_offsets, find_runs

CELLS_PER_ROW = 16
MIN_CONTEXT_COUNT = 16

# Neither byte occurs in UTF-8.
_LEAD_IN, _END = b"\xfe" * 7, b"\xff"
_BIT_SIGNS = (np.arange(CELLS_PER_ROW)[:, None] >> np.arange(3, -1, -1) & 1).astype(
    np.int8
) * 2 - 1
_UNITS_PER_LOGIT = 12
_PRIOR_COUNT = 0.4
_MIN_TABLE_BITS = 8
_COUNT_CHUNK_SIZE = 1 << 20
_LOOKUP_CHUNK_SIZE = 1 << 14
_NUM_LANES = 32
_FIRST_STEP_BYTES = 32
_LEARNING_RATE = 0.05
_LOGIT_LIMIT = 12
_LEVELS_PER_LOGIT = 8
_MAX_LEVEL = _LOGIT_LIMIT * _LEVELS_PER_LOGIT
_LEVEL_LOGITS = np.arange(-_MAX_LEVEL, _MAX_LEVEL + 1) / _LEVELS_PER_LOGIT
# Logits of similar magnitude share one refinement term, applied with the sign of each logit.
_MAGNITUDE_MASKS = (
    np.abs(_LEVEL_LOGITS).astype(int) == np.arange(_LOGIT_LIMIT + 1)[:, None]
)
_REFINED_LEVELS = _MAGNITUDE_MASKS * np.sign(_LEVEL_LOGITS)


@dataclass(frozen=True)
class MixerSettings:
    """Context lengths in bytes, broadcast size (2**table_bits rows) and learning parameters."""

    orders: tuple[int, ...] = (1, 2, 3, 4)
    table_bits: int = 20
    step_bytes: int = 256
    mixer_rate: float = 0.002
    refinement_rate: float = 0.02

    def __post_init__(self) -> None:
        if not self.orders or list(self.orders) != sorted(
            set(self.orders) & set(range(1, 8))
        ):
            raise ValueError("Orders must ascend from 1 to at most 7 bytes.")
        if not _MIN_TABLE_BITS <= self.table_bits <= 24:
            raise ValueError(f"table_bits must be from {_MIN_TABLE_BITS} to 24.")


class ContextTable:
    """Collision-free lookup table from distinct `contexts` to rows of `counts_to_log_odds`."""

    def __init__(self, contexts: np.ndarray, log_odds: np.ndarray) -> None:
        self.contexts = pd.Index(contexts)
        # Missing contexts get index -1, which selects this trailing row of zero log odds.
        self.odds = np.append(log_odds, np.zeros(CELLS_PER_ROW, np.int32))

    def __len__(self) -> int:
        return len(self.contexts)

    def cells(self, contexts: np.ndarray, nibbles: np.ndarray) -> np.ndarray:
        """Return each nibble's packed log odds given its context, or zero for a missing context."""
        row_indices = self.contexts.get_indexer(contexts.ravel()).reshape(
            contexts.shape
        )
        return self.odds.take(row_indices * CELLS_PER_ROW + nibbles)


def count_ngrams(texts: pa.Array, settings: MixerSettings) -> Iterator[KeyCounts]:
    """Yield exact n-gram counts per chunk. Each key packs a byte with its longest context."""
    windows, _, _ = _build_byte_windows(texts)
    for offset in range(0, len(windows), _COUNT_CHUNK_SIZE):
        ngrams = _windows_to_ngrams(
            windows[offset : offset + _COUNT_CHUNK_SIZE], settings
        )
        ngrams = np.sort(ngrams[ngrams >> np.uint64(56) != _LEAD_IN[0]].view(np.int64))
        run_starts, counts = find_runs(ngrams)
        yield ngrams[run_starts], counts


def iter_cell_counts(
    ngrams: np.ndarray, counts: np.ndarray, settings: MixerSettings
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield (contexts, next nibbles, counts) for each predictor from the n-gram counts."""
    contexts, nibbles = _extract_contexts_and_nibbles(ngrams.view(np.uint64), settings)
    for order_contexts in contexts:
        yield order_contexts, nibbles, np.repeat(counts, 2)


def find_missing_contexts(
    texts: pa.Array, table: ContextTable, settings: MixerSettings
) -> np.ndarray:
    """Return the distinct contexts needed to score `texts` that are missing from `table`."""
    ngrams = pd.unique(_windows_to_ngrams(_build_byte_windows(texts)[0], settings))
    missing = []
    for offset in range(0, len(ngrams), _LOOKUP_CHUNK_SIZE):
        contexts = pd.unique(
            _extract_contexts_and_nibbles(
                ngrams[offset : offset + _LOOKUP_CHUNK_SIZE], settings
            )[0].ravel()
        )
        missing.append(contexts[table.contexts.get_indexer(contexts) < 0])
    return pd.unique(np.concatenate(missing))


def counts_to_log_odds(counts: np.ndarray) -> np.ndarray:
    """Convert counts to the log odds of each nibble's four bits, packed into four bytes per cell.

    Rows with a total count below `MIN_CONTEXT_COUNT` are all zero. All other cells are nonzero.
    """
    rows = counts.reshape(-1, CELLS_PER_ROW)
    log_odds = np.empty((len(rows), CELLS_PER_ROW, 4), np.int8)
    for bit in range(4):
        bit_counts = rows.reshape(len(rows), 1 << bit, 2, -1).sum(axis=3) + _PRIOR_COUNT
        quantized = np.rint(
            np.log(bit_counts[..., 1] / bit_counts[..., 0]) * _UNITS_PER_LOGIT
        )
        log_odds[..., bit] = np.repeat(
            quantized.clip(-127, 127), CELLS_PER_ROW >> bit, axis=1
        )
    log_odds[..., 0][log_odds[..., 0] == 0] = 1
    log_odds[rows.sum(axis=1) < MIN_CONTEXT_COUNT] = 0
    return (log_odds * _BIT_SIGNS).view(np.int32).ravel()


def compute_coding_bits(
    texts: pa.Array,
    table: ContextTable,
    settings: MixerSettings,
    fallback_table: ContextTable | None = None,
) -> np.ndarray:
    """Return the coding cost of each text in bits, including its end marker.

    `fallback_table` supplies contexts that are missing from `table`.
    """
    windows, starts, lengths = _build_byte_windows(texts)
    ngrams = pa.array(_windows_to_ngrams(windows, settings)).dictionary_encode()
    tables = [table, fallback_table] if fallback_table else [table]
    log_odds = _lookup_log_odds(ngrams.dictionary.to_numpy(), tables, settings)
    max_step = settings.step_bytes
    padding_index = len(log_odds) - 1
    index_windows = sliding_window_view(
        np.pad(ngrams.indices.to_numpy(), (0, max_step)), max_step
    )
    bits = np.zeros(len(texts))
    longest_first = np.argsort(-lengths)
    for batch_start in range(0, len(texts), _NUM_LANES):
        lanes = longest_first[batch_start : batch_start + _NUM_LANES]
        offset = 0
        mixers = _MixerBatch(len(lanes), settings)
        while len(lanes := lanes[lengths[lanes] > offset]):
            step = min(_FIRST_STEP_BYTES + 2 * offset, max_step)
            step_indices = index_windows[starts[lanes] + offset, :step]
            if lengths[lanes[-1]] < offset + step:
                # Pad the final step with zero log odds and subtract the 8 bits each pad byte costs.
                is_padding = np.arange(offset, offset + step) >= lengths[lanes, None]
                step_indices[is_padding] = padding_index
                bits[lanes] -= 8 * is_padding.sum(axis=1)
            bits[lanes] += mixers.read(log_odds.take(step_indices, axis=0))
            offset += step
    return bits


def _lookup_log_odds(
    ngrams: np.ndarray, tables: Sequence[ContextTable], settings: MixerSettings
) -> np.ndarray:
    """Return packed log odds (one byte per bit) by n-gram and predictor, plus a final zero row."""
    log_odds = np.zeros((len(ngrams) + 1, len(settings.orders)), np.int64)
    for offset in range(0, len(ngrams), _LOOKUP_CHUNK_SIZE):
        chunk = ngrams[offset : offset + _LOOKUP_CHUNK_SIZE]
        contexts, nibbles = _extract_contexts_and_nibbles(chunk, settings)
        for table in tables:
            log_odds[offset : offset + len(chunk)] |= (
                table.cells(contexts, nibbles).view(np.int64).T
            )
    return log_odds


class _MixerBatch:
    """Adaptive mixer state for a batch of texts, one per lane, ordered by descending length."""

    def __init__(self, n_lanes: int, settings: MixerSettings) -> None:
        n_inputs = len(settings.orders)
        self._settings = settings
        initial_weights = np.zeros((n_inputs, n_inputs + 1), np.float32)
        for n_known in range(1, n_inputs + 1):
            raw_weights = 8.0 ** np.arange(n_known)
            initial_weights[:n_known, n_known] = raw_weights / raw_weights.sum()
        # Shape: (predictor, lane, gate, bit). The four bits of a nibble form one weight set.
        self._weights = np.tile(initial_weights[:, None, :, None], (1, n_lanes, 1, 8))
        self._places = np.arange(self._weights.size).reshape(n_inputs, -1, 4)
        lane = np.arange(n_lanes)[:, None]
        nibble_index = np.arange(2 * settings.step_bytes) % 2
        self._first_sets = lane * 2 * (n_inputs + 1) + nibble_index
        self._refinements = np.zeros((n_lanes, len(_REFINED_LEVELS)))
        self._middles = (lane * len(_LEVEL_LOGITS) + _MAX_LEVEL).astype(np.float32)

    def read(self, packed_log_odds: np.ndarray) -> np.ndarray:
        """Score one step of bytes, update the model, and return each lane's cost in bits.

        `packed_log_odds` holds rows from `_lookup_log_odds`, indexed by lane and byte.
        """
        n_lanes, step, n_inputs = packed_log_odds.shape
        nibble_log_odds = packed_log_odds.transpose(2, 0, 1).copy().view(np.int32)
        gate = (nibble_log_odds != 0).view(np.int8).sum(axis=0, dtype=np.int8)
        set_indices = self._first_sets[:n_lanes, : 2 * step] + 2 * gate
        log_odds = nibble_log_odds.view(np.int8).astype(np.float32)
        weights = self._weights * np.float32(_LEVELS_PER_LOGIT / _UNITS_PER_LOGIT)
        weighted = (
            weights.reshape(n_inputs, -1, 4)
            .take(set_indices, axis=1)
            .reshape(log_odds.shape)
        )
        weighted *= log_odds
        mixed = np.rint(weighted.sum(axis=0).clip(-_MAX_LEVEL, _MAX_LEVEL))
        levels = (mixed + self._middles[:n_lanes]).astype(np.intp)
        bits, errors = self._refine(levels)
        log_odds *= errors.take(levels)
        self._learn(log_odds, set_indices, np.flatnonzero(gate < n_inputs))
        return bits

    def _refine(self, levels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Compute each lane's bit cost and per-level errors, then update the refinement terms."""
        n_lanes = len(levels)
        rate = self._settings.refinement_rate
        counts = np.bincount(levels.ravel(), minlength=n_lanes * len(_LEVEL_LOGITS))
        counts = counts.reshape(n_lanes, -1).astype(np.float64)
        probs = 1 / (
            1 + np.exp(-_LEVEL_LOGITS - self._refinements[:n_lanes] @ _REFINED_LEVELS)
        )
        gradient = (counts * (1 - probs)) @ _REFINED_LEVELS.T
        self._refinements[:n_lanes] += (
            gradient * rate / (1 + counts @ _MAGNITUDE_MASKS.T * rate)
        )
        return -(counts * np.log2(probs)).sum(axis=1), (1 - probs).astype(np.float32)

    def _learn(
        self, bit_grads: np.ndarray, set_indices: np.ndarray, miss_indices: np.ndarray
    ) -> None:
        """Update the weights from the summed per-bit gradients.

        Most nibbles have no missing contexts, so their gradients are summed in bulk for the last
        gate. Only those at `miss_indices` are scatter-added to their individual weight sets.
        """
        n_inputs, n_lanes, _ = bit_grads.shape
        nibble_grads = bit_grads.reshape(n_inputs, -1, 4)
        weight_indices = self._places.take(
            set_indices.take(miss_indices), axis=1
        ).ravel()
        gradient = np.zeros_like(self._weights)
        np.add.at(
            gradient.ravel(),
            weight_indices,
            nibble_grads.take(miss_indices, axis=1).ravel(),
        )
        nibble_grads[:, miss_indices] = 0
        byte_grads = bit_grads.reshape(n_inputs, n_lanes, -1, 8)
        gradient[:, :n_lanes, -1] = (
            np.ones(byte_grads.shape[2], np.float32) @ byte_grads
        )
        update = gradient * np.float32(self._settings.mixer_rate / _UNITS_PER_LOGIT)
        self._weights += update.clip(-_LEARNING_RATE, _LEARNING_RATE)


def _windows_to_ngrams(windows: np.ndarray, settings: MixerSettings) -> np.ndarray:
    """Mask out the bytes of each window that fall outside the longest context."""
    return windows & ~np.uint64((1 << 8 * (7 - settings.orders[-1])) - 1)


def _build_byte_windows(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return 64-bit sliding windows over the texts, and each text's start offset and length.

    A window holds the current byte in its top eight bits and the seven preceding bytes below it.
    """
    contents = as_list(texts.cast(pa.large_binary()))
    stream = _LEAD_IN + (_END + _LEAD_IN).join(contents) + _END
    lengths = np.array([len(content) + 1 for content in contents])
    windows = np.ndarray(len(stream) - len(_LEAD_IN), "<u8", stream, strides=(1,))
    return windows, lengths_to_offsets(lengths + len(_LEAD_IN))[:-1], lengths


def _extract_contexts_and_nibbles(
    windows: np.ndarray, settings: MixerSettings
) -> tuple[np.ndarray, np.ndarray]:
    """Return each predictor's contexts for both nibbles of every current byte, and the nibbles.

    Each context is prefixed with a 1 bit so that contexts of different lengths cannot collide.
    """
    high = windows >> np.uint64(60)
    low = windows >> np.uint64(56) & np.uint64(15)
    history = windows << np.uint64(8)
    contexts = np.empty((len(settings.orders), len(windows), 2), np.uint64)
    for order_contexts, order in zip(contexts, settings.orders):
        prefix = history >> np.uint64(64 - 8 * order) | np.uint64(1 << 8 * order)
        order_contexts[:, 0], order_contexts[:, 1] = (
            prefix,
            prefix << np.uint64(4) | high,
        )
    nibbles = np.column_stack([high, low]).view(np.int64).ravel()
    return contexts.view(np.int64).reshape(len(contexts), -1), nibbles
