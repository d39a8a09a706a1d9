"""Byte-level BPE encoding and decoding, with token ids identical to the `tokenizers` library's.

Each task buffers the distinct words in its partition, up to a memory limit, and applies the merges
to all of them at once in a `PairIndex`. Each text's token ids are then assembled from those of its
words. No shuffle is needed. Only the library's pre-tokenizer is used, so that both implementations
classify the same characters as letters.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator, Mapping
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers.pre_tokenizers import ByteLevel

from holdfast.llm import arrays
from holdfast.llm.bpe_files import read_vocabulary
from holdfast.llm.frames import pack_record, unpack_record, valid_utf8_text
from holdfast.llm.pair_index import MergeTable, PairIndex

_BATCH_BYTES = 16 << 20
_CHUNK_BYTES = 1 << 20
_IS_LETTER = np.array([code < 0x80 and chr(code).isalpha() for code in range(256)])
# In UTF-8, whitespace starts with a byte up to 0x20 or with one of these four non-ASCII lead bytes.
_MAY_START_SPACE = np.array(
    [code <= 0x20 or code in b"\xc2\xe1\xe2\xe3" for code in range(256)]
)


class BytePairCodec:
    """The tokenizer in a JSON or rank file, by default `byte_bpe_50k.json` in `TOKENIZER_DIR`.

    Any truncation or padding that the file asks for is ignored. A `.tiktoken` rank file names no
    special tokens, so give their ids in `added`. Its words are split as those of a JSON file are.
    """

    def __init__(
        self, path: str | None = None, added_tokens: Mapping[str, int] | None = None
    ) -> None:
        file = (
            Path(path)
            if path
            else Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
        )
        ids, merges, file_added_tokens = read_vocabulary(file)
        self._merges = MergeTable(
            [(ids[left], ids[right], ids[left + right]) for left, right in merges]
        )
        self._byte_ids = np.array([ids[bytes([code])] for code in range(256)], np.int32)
        self._added = {**file_added_tokens, **(added_tokens or {})}
        longest_first = sorted(self._added, key=len, reverse=True)
        self._any_added = f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        id_to_bytes = {token_id: token for token, token_id in ids.items()}
        id_to_bytes |= {
            token_id: token.encode() for token, token_id in self._added.items()
        }
        self._spellings = pa.array(
            [id_to_bytes.get(i, b"") for i in range(max(id_to_bytes) + 2)]
        )

    def encode(self, batches: Iterable[pa.Array]) -> Iterator[pa.ListArray]:
        """Yield the token ids of each text in input order, one chunk at a time."""
        buffer, buffered_bytes = [], 0
        for texts in arrays.iter_text_chunks(batches, _CHUNK_BYTES):
            buffer.append(self._pieces(texts))
            if (buffered_bytes := buffered_bytes + texts.nbytes) >= _BATCH_BYTES:
                yield from self._encode_together(buffer)
                buffer, buffered_bytes = [], 0
        if buffer:
            yield from self._encode_together(buffer)

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode id lists to text, skipping unknown ids and replacing invalid UTF-8 with U+FFFD."""
        data, byte_offsets = self._spelled(ids)
        raw_texts = arrays.to_binary_array(data, byte_offsets[_get_list_offsets(ids)])
        try:
            return raw_texts.cast(pa.string())
        except pa.ArrowInvalid:
            return pa.array(
                text.decode(errors="replace") for text in arrays.as_list(raw_texts)
            )

    def locate(self, ids: pa.ListArray) -> tuple[pa.ListArray, pa.ListArray]:
        """Return each token's start and end offsets in its decoded text, in code points."""
        (data, byte_offsets), offsets = self._spelled(ids), _get_list_offsets(ids)
        char_offsets = arrays.lengths_to_offsets(
            ((data & 0xC0) != 0x80).astype(np.int64)
        )
        text_starts = np.repeat(
            char_offsets[byte_offsets[offsets[:-1]]], np.diff(offsets)
        )
        has_bytes = np.diff(byte_offsets) > 0
        starts = np.maximum(
            char_offsets[byte_offsets[:-1] + has_bytes] - has_bytes, text_starts
        )
        return _to_list_array(starts - text_starts, offsets), _to_list_array(
            char_offsets[byte_offsets[1:]] - text_starts, offsets
        )

    def _spelled(self, ids: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
        unknown_id = len(self._spellings) - 1
        flat_ids = ids.flatten().fill_null(unknown_id).to_numpy()
        indices = np.where(
            (flat_ids < 0) | (flat_ids > unknown_id), unknown_id, flat_ids
        )
        return arrays.to_byte_buffer(self._spellings.take(indices))

    def _pieces(self, texts: pa.Array) -> pa.ListArray:
        """Split each text at guaranteed word boundaries.

        These are the end of a run of ASCII letters and just before the last space of a run.
        """
        data, offsets = arrays.to_byte_buffer(texts)
        is_letter = _IS_LETTER.take(data)
        non_space = np.append(~_MAY_START_SPACE.take(data), False)
        non_space[offsets] = False
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[:-1] = (data == 0x20) & non_space[1:]
        is_boundary[1:-1] |= is_letter[:-1] & ~is_letter[1:] & (data[1:] < 0x80)
        for token in map(str.encode, self._added):
            matches = re.finditer(
                re.escape(token[:1]) + b"(?=%s)" % re.escape(token[1:]), data.data
            )
            for start in map(re.Match.start, matches):
                is_boundary[max(start - 1, 0) : start + len(token)] = False
        is_boundary[offsets] = True
        bounds = np.flatnonzero(is_boundary)
        return _to_list_array(
            arrays.to_binary_array(data, bounds), bounds.searchsorted(offsets)
        )

    def _encode_together(self, chunks: list[pa.ListArray]) -> Iterator[pa.ListArray]:
        dict_array = pa.concat_arrays(
            [chunk.values for chunk in chunks]
        ).dictionary_encode()
        distinct = arrays.iter_text_chunks(
            [dict_array.dictionary.cast(pa.string())], 2 * _CHUNK_BYTES
        )
        ids_by_piece = pa.chunked_array(
            map(self._encode_pieces, distinct), pa.list_(pa.int32())
        )
        ids_by_piece = ids_by_piece.combine_chunks()
        start = 0
        for chunk in chunks:
            ids = ids_by_piece.take(dict_array.indices.slice(start, len(chunk.values)))
            yield _concat_lists(ids, _get_list_offsets(chunk))
            start += len(chunk.values)
        pa.default_memory_pool().release_unused()

    def _encode_pieces(self, pieces: pa.Array) -> pa.ListArray:
        pre_tokenizer = ByteLevel(add_prefix_space=False)
        word_mask = pc.match_substring_regex(pieces, r"\A ?[A-Za-z]+\z")
        word_lists = (
            [piece] if is_word else self._words(piece, pre_tokenizer)
            for piece, is_word in zip(arrays.as_list(pieces), arrays.as_list(word_mask))
        )
        words = pa.array(word_lists, pa.list_(pa.string()), size=len(pieces))
        dict_array = words.values.dictionary_encode()
        return _concat_lists(
            self._encode_words(dict_array.dictionary).take(dict_array.indices),
            _get_list_offsets(words),
        )

    def _words(self, piece: str, pre_tokenizer: ByteLevel) -> list[str]:
        words = []
        for part in re.split(self._any_added, piece):
            if part in self._added:
                words.append(part)
            else:
                words += [
                    part[start:end]
                    for _, (start, end) in pre_tokenizer.pre_tokenize_str(part)
                ]
        return words

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        data, offsets = arrays.to_byte_buffer(words)
        bpe_ids = _to_list_array(
            *PairIndex(self._merges, self._byte_ids[data], offsets).merged()
        )
        added_indices = pc.index_in(words, pa.array(list(self._added), pa.string()))
        added_ids = pa.array(
            [[token_id] for token_id in self._added.values()], bpe_ids.type
        )
        return pc.coalesce(added_ids.take(added_indices), bpe_ids)


def encode_texts(docs: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Add an `ids` column with the token ids of each row's full `text`.

    Special tokens are emitted only where they appear in the text. Null or empty text yields an
    empty list. Rows are encoded independently, so document ids, ties and duplicates have no effect,
    and empty input gives empty output. Other columns are kept; an existing `ids` is overwritten.
    """

    @F.arrow_udf("array<int>")
    def encode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return codec.encode(batches)

    return unpack_record(pack_record(docs, ids=encode_udf(valid_utf8_text())), "ids")


def decode_ids(df: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Add a `decoded` column with the text of each row's `ids`, including special tokens.

    A null list decodes to an empty string, null and unknown ids are skipped, and invalid UTF-8 is
    replaced with U+FFFD. Empty input gives empty output. Other columns are kept; an existing
    `decoded` is overwritten.
    """

    @F.arrow_udf("string")
    def decode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for ids in batches:
            for chunk_slice in arrays.slice_by_size(
                np.diff(_get_list_offsets(ids)), _CHUNK_BYTES
            ):
                yield codec.decode(ids[chunk_slice])

    return unpack_record(pack_record(df, decoded=decode_udf("ids")), "decoded")


def add_token_offsets(df: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Add `starts` and `ends` columns with each token's text offsets, for masking tokens by span.

    Offsets are in code points and end-exclusive. Tokens that split a character each span that whole
    character, and null and unknown ids get empty spans. A null `ids` list yields empty lists, and
    empty input gives empty output. Other columns are kept; existing `starts` and `ends` are
    overwritten.
    """

    @F.arrow_udf("starts array<long>, ends array<long>")
    def offsets_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for ids in batches:
            for chunk_slice in arrays.slice_by_size(
                np.diff(_get_list_offsets(ids)), _CHUNK_BYTES
            ):
                yield pa.StructArray.from_arrays(
                    codec.locate(ids[chunk_slice]), ["starts", "ends"]
                )

    offsets_df = pack_record(df, places=offsets_udf("ids")).select("record", "places.*")
    return unpack_record(offsets_df, "starts", "ends")


def encode_and_decode(docs: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Apply `encode_texts` then `decode_ids` in one UDF, so the ids are serialized only once."""

    @F.arrow_udf("ids array<int>, decoded string")
    def round_trip_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for ids in codec.encode(batches):
            yield pa.StructArray.from_arrays(
                [ids, codec.decode(ids)], ["ids", "decoded"]
            )

    result_df = pack_record(docs, both=round_trip_udf(valid_utf8_text())).select(
        "record", "both.*"
    )
    return unpack_record(result_df, "ids", "decoded")


def _to_list_array(values: pa.Array | np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))


def _get_list_offsets(lists: pa.ListArray) -> np.ndarray:
    return arrays.lengths_to_offsets(lists.value_lengths().fill_null(0).to_numpy())


def _concat_lists(lists: pa.ListArray, offsets: np.ndarray) -> pa.ListArray:
    """Concatenate the lists between each pair of consecutive offsets into a single list."""
    return _to_list_array(lists.flatten(), _get_list_offsets(lists)[offsets])
