"""Tokenization with the `tokenizers` library, encoding each distinct word in a batch only once.

A byte-level tokenizer never merges across certain boundaries, such as a letter followed by a space.
Splitting texts at these boundaries gives the same ids as encoding them whole, at a fraction of the
cost. Texts are not split for any other kind of tokenizer.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from holdfast.llm import arrays

_BATCH_BYTES = 32 << 20
_CHUNK_BYTES = 1 << 20
_PIECES_PER_CALL = 256
_IS_ALPHANUMERIC = np.array([code < 128 and chr(code).isalnum() for code in range(256)])


class TokenizerFile:
    """A tokenizer's JSON file, by default `byte_bpe_50k.json` in the folder `TOKENIZER_DIR`."""

    def __init__(self, path: str | None = None, end_id: int = 0) -> None:
        file = (
            Path(path)
            if path
            else Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
        )
        self._definition = file.read_text(encoding="utf-8")
        self._end_id = end_id
        self.id_limit = (
            max(*Tokenizer.from_str(self._definition).get_vocab().values(), end_id) + 1
        )
        self.id_type = np.dtype("<u2" if self.id_limit <= 1 << 16 else "<u4")

    def ids_of(self, spark: SparkSession, text: Column) -> Column:
        """Encode `text` as packed `id_type` ids, appending EOS but no other special tokens."""
        broadcast_definition = spark.sparkContext.broadcast(self._definition)
        end_id, id_type = self._end_id, self.id_type

        @F.arrow_udf("binary")
        def tokenize(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            encoder = None
            for texts in arrays.iter_text_chunks(batches, _BATCH_BYTES):
                encoder = encoder or PieceEncoder(broadcast_definition.value)
                for ids, offsets in encoder.encode(texts):
                    ids_with_eos = np.insert(ids, offsets[1:], end_id).astype(id_type)
                    yield arrays.to_binary_array(
                        ids_with_eos, offsets + np.arange(len(offsets))
                    )
            del encoder
            arrays.release_memory()

        return tokenize(text)


class PieceEncoder:
    """Encodes texts exactly as the tokenizer with this JSON definition does, without truncation."""

    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        config = json.loads(definition)
        self._divisible = is_plain_byte_level(config)
        self._added = [token["content"].encode() for token in config["added_tokens"]]
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int32)
        self._token_bytes[list(vocabulary.values())] = [
            len(token) for token in vocabulary
        ]
        for token in self._added:
            self._token_bytes[vocabulary[token.decode()]] = len(token)

    def encode(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the flattened token ids and per-text offsets for each chunk of `texts`, in order."""
        text_chunks = arrays.iter_text_chunks([texts], _CHUNK_BYTES)
        if not self._divisible:
            yield from map(self._encode_whole, text_chunks)
            return
        pieces, offsets_by_chunk = zip(*map(self._cut, text_chunks))
        dict_encoded = pa.chunked_array(pieces).dictionary_encode()
        token_ids, offsets = self._encode_pieces(dict_encoded.chunk(0).dictionary)
        tokens_per_piece = np.diff(offsets)
        for chunk, text_offsets in zip(
            dict_encoded.chunks, offsets_by_chunk, strict=True
        ):
            codes = chunk.indices.to_numpy()
            lengths = tokens_per_piece[codes]
            yield token_ids[
                arrays.concat_ranges(offsets[codes], lengths)
            ], arrays.lengths_to_offsets(lengths)[text_offsets]

    def _encode_whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        encodings = chain.from_iterable(
            self._tokenizer.encode_batch_fast([text], add_special_tokens=False)
            for text in arrays.as_list(texts.cast(pa.string()))
        )
        ids = [np.array(encoding.ids, np.uint32) for encoding in encodings]
        lengths = np.array([len(text_ids) for text_ids in ids], np.int64)
        return np.concatenate(
            [np.zeros(0, np.uint32), *ids]
        ), arrays.lengths_to_offsets(lengths)

    def _encode_pieces(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode pieces in batches joined at safe boundaries, then split the ids by byte length."""
        data, offsets = arrays.to_byte_buffer(pieces)
        split_mask = ~self._seams(data)[offsets]
        split_mask[::_PIECES_PER_CALL] = True
        ids, _ = self._encode_whole(arrays.to_binary_array(data, offsets[split_mask]))
        return ids, np.searchsorted(
            arrays.lengths_to_offsets(self._token_bytes[ids]), offsets
        )

    def _cut(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return the split pieces plus a trailing empty one, and each text's first piece index."""
        data, offsets = arrays.to_byte_buffer(texts)
        is_boundary = self._seams(data)
        is_boundary[offsets] = True
        split_points = np.flatnonzero(is_boundary)
        return arrays.to_binary_array(
            data, np.append(split_points, len(data))
        ), np.searchsorted(split_points, offsets)

    def _seams(self, data: np.ndarray) -> np.ndarray:
        """Return a mask of safe boundaries: the UTF-8 byte offsets that no token can span."""
        is_alphanumeric = _IS_ALPHANUMERIC.take(data)
        # Non-ASCII whitespace is either two bytes starting with C2 or three starting with E1-E3.
        is_non_space = data > 0x20
        is_non_space[1:] &= data[:-1] != 0xC2
        is_non_space[2:] &= (data[:-2] < 0xE1) | (data[:-2] > 0xE3)
        is_word_end = is_alphanumeric[:-1] & ~is_alphanumeric[1:] & (data[1:] < 0x80)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = is_word_end | (is_non_space[:-1] & (data[1:] == 0x20))
        for token in self._added:
            for match in re.finditer(re.escape(token), data.data):
                is_boundary[match.start() + 1 : match.end()] = False
        return is_boundary


def is_plain_byte_level(config: dict) -> bool:
    """Return whether a tokenizer only splits on the default regex and merges bytes within words."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    context_options = ("lstrip", "rstrip", "single_word")
    return (
        config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not any(
            map(
                config["model"].get, ("continuing_subword_prefix", "end_of_word_suffix")
            )
        )
        and not any(
            token[option]
            for token in config["added_tokens"]
            for option in context_options
        )
    )
