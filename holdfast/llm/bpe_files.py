"""Read byte-level BPE vocabularies from a `tokenizers` JSON file or a `tiktoken` rank file."""

from __future__ import annotations

import base64
import json
from itertools import count, pairwise
from pathlib import Path
from typing import NamedTuple

from holdfast.llm.tokenizing import is_plain_byte_level

# Bytes that map to their own code point in a JSON file. The rest map, in order, to U+0100 onward.
_PRINTABLE_BYTES = frozenset(
    [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
)


class ByteVocabulary(NamedTuple):
    """Regular token `ids`, their `merges` in rank order, and the ids of `added` tokens."""

    ids: dict[bytes, int]
    merges: list[tuple[bytes, bytes]]
    added: dict[str, int]


def read_vocabulary(file: Path) -> ByteVocabulary:
    """Read the vocabulary in `file`. Raise ValueError if plain BPE would encode it incorrectly."""
    return (
        _read_rank_vocabulary(file)
        if file.suffix == ".tiktoken"
        else _read_json_vocabulary(file)
    )


def _read_json_vocabulary(file: Path) -> ByteVocabulary:
    config = json.loads(file.read_text(encoding="utf-8"))
    model, code_points = config["model"], count(0x100)
    if (
        not is_plain_byte_level(config)
        or model.get("dropout")
        or model.get("ignore_merges")
    ):
        raise ValueError(f"{file} is no plain byte-level BPE tokenizer.")
    char_to_byte = {
        chr(b if b in _PRINTABLE_BYTES else next(code_points)): b for b in range(256)
    }
    added = {token["content"]: token["id"] for token in config["added_tokens"]}
    token_bytes = {
        token: bytes(map(char_to_byte.get, token))
        for token in model["vocab"].keys() - added
    }
    token_bytes |= {token: token.encode() for token in added}
    pairs = (
        pair.split(" ") if isinstance(pair, str) else pair for pair in model["merges"]
    )
    ids = {token_bytes[token]: token_id for token, token_id in model["vocab"].items()}
    return ByteVocabulary(
        ids, [(token_bytes[left], token_bytes[right]) for left, right in pairs], added
    )


def _read_rank_vocabulary(file: Path) -> ByteVocabulary:
    lines = (line.split() for line in file.read_bytes().splitlines() if line.strip())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    merged_tokens = (token for token in sorted(ranks, key=ranks.get) if len(token) > 1)
    return ByteVocabulary(
        ranks, [_infer_merge_pair(token, ranks) for token in merged_tokens], {}
    )


def _infer_merge_pair(token: bytes, ranks: dict[bytes, int]) -> tuple[bytes, bytes]:
    """Infer the pair that merges into `token`, since rank files do not list merges.

    Applies lower-ranked merges to the token's bytes until two parts remain.
    """
    parts = [bytes([code]) for code in token]
    token_rank = ranks[token]
    while len(parts) > 2:
        rank, i = min(
            (ranks.get(a + b, token_rank), i)
            for i, (a, b) in enumerate(pairwise(parts))
        )
        if rank >= token_rank:
            raise ValueError(f"No merge of two lower-ranked tokens makes {token!r}.")
        parts[i : i + 2] = [parts[i] + parts[i + 1]]
    return parts[0], parts[1]
