"""Array helpers for the work that the corpus operators do inside a task."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 4 << 20

# Integer keys, and a count for each.
KeyCounts = tuple[np.ndarray, np.ndarray]


class TokenizedWords(NamedTuple):
    """The words of some texts: the `distinct` ones, `codes` into them, and `counts` per text."""

    distinct: pa.Array
    codes: np.ndarray
    counts: np.ndarray


def to_byte_buffer(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of strings or binaries back to back, and the offsets that divide them."""
    wide = values.cast(pa.large_binary())
    _, offsets, data = wide.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        wide.offset : wide.offset + len(wide) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The bytes of `values` between each offset and the next."""
    bounds = pa.py_buffer(np.asarray(offsets, np.int64) * values.itemsize)
    buffers = [None, bounds, pa.py_buffer(np.ascontiguousarray(values))]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def as_list(values: pa.Array) -> list:
    """Strings or binaries as Python objects, several times faster than `to_pylist`."""
    return values.to_numpy(zero_copy_only=False).tolist()


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Consecutive ranges whose sizes add up to at most `limit`; a larger item stands alone."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        end = max(
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
            start + 1,
        )
        yield slice(start, end)
        start = end


def iter_text_chunks(
    batches: Iterable[pa.Array], limit: int = CHUNK_BYTES
) -> Iterator[pa.Array]:
    """Batches of whole texts cut down to about `limit` bytes, which bounds working memory."""
    for texts in batches:
        for part in slice_by_size(pc.binary_length(texts).to_numpy(), limit):
            yield texts[part]


def release_memory() -> None:
    """Hand freed memory back to the system. A worker outlives its task, and would sit on it."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each of a series of pieces starts, followed by where the last one ends."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The positions of all the given ranges, one range after another."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def segment_sums(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The sum of `values` within each piece, as floats."""
    return np.bincount(
        np.repeat(np.arange(len(lengths)), lengths), values, len(lengths)
    )


def find_runs(ordered: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The start and the length of each run of equal values."""
    opens = np.ones(len(ordered), bool)
    opens[1:] = ordered[1:] != ordered[:-1]
    starts = np.flatnonzero(opens)
    return starts, np.diff(starts, append=len(ordered))


def merge_key_counts(
    tallies: Iterable[KeyCounts], limit: int = 1 << 20
) -> Iterator[KeyCounts]:
    """Fewer tallies with the same totals, keys distinct and ascending. About `limit` are held."""

    def merged(parts: list[KeyCounts]) -> KeyCounts:
        keys, counts = map(np.concatenate, zip(*parts))
        order = np.argsort(keys, kind="stable")
        starts, _ = find_runs(keys[order])
        return keys[order[starts]], np.add.reduceat(counts[order], starts)

    held: list[KeyCounts] = []
    for tally in tallies:
        held.append(tally)
        if sum(len(keys) for keys, _ in held) > limit:
            held = [merged(held)]
            if len(held[0][0]) > limit // 2:
                yield held.pop()
    if held:
        yield merged(held)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Mix the bits of unsigned 64-bit numbers one to one, by the finaliser of SplitMix64."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def split_words(texts: pa.Array) -> TokenizedWords:
    """Lower-case A to Z and split at ASCII white space."""
    pieces = pc.ascii_split_whitespace(pc.ascii_trim_whitespace(pc.ascii_lower(texts)))
    words = pieces.flatten()
    counts = pieces.value_lengths().to_numpy().astype(np.int64)
    filled = pc.binary_length(words).to_numpy() > 0
    if not filled.all():
        words = words.filter(filled)
        counts = segment_sums(filled, counts).astype(np.int64)
    encoded = words.dictionary_encode()
    return TokenizedWords(encoded.dictionary, encoded.indices.to_numpy(), counts)
