"""Test that token IDs match the tokenizer's output and round-trip through Huffman coding."""

import os
from itertools import accumulate, product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from holdfast.llm.huffman import HuffmanCodebook, compute_code_lengths
from holdfast.llm.token_files import read_tokens, write_tokens
from holdfast.llm.tokenizing import PieceEncoder, TokenizerFile
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support.data import assert_same_rows
from tests.support.running import session_with

TEXT_FRAGMENTS = [
    *["a", "Zq", "7", "é", "ß", "中", "٣", "\N{EAR OF MAIZE}"],
    *["\u0301", "\x00", "_", ".", "!?", "×"],
    *[
        " ",
        " ",
        "  ",
        "\n",
        "\t",
        "\x1c",
        "\x85",
        "\u00a0",
        "\u2003",
        "\u3000",
        "\u1680",
    ],
    *["'", "'s", "'re", "'ll", "t", "<|", "endoftext", "|>", "<|endoftext|>"],
]
ROWS = [*EDGE_CASE_ROWS, *((n * 7919 % 1000, generate_text(n, n)) for n in range(300))]


def tokenizer_path(name="byte_bpe_50k.json"):
    return str(Path(os.environ["TOKENIZER_DIR"], name))


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(tokenizer_path())


@pytest.fixture(scope="module")
def encoder(tokenizer):
    return PieceEncoder(tokenizer.to_str())


@settings(deadline=None, max_examples=400, derandomize=True)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join),
        min_size=1,
        max_size=6,
    )
)
def test_piece_encoder_matches_full_text_tokenization(tokenizer, encoder, texts):
    batches = encoder.encode(pa.array(texts))
    actual = [
        token_ids.tolist()
        for batch_ids, offsets in batches
        for token_ids in np.split(batch_ids, offsets[1:-1])
    ]
    assert actual == [
        tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]


@settings(deadline=None, derandomize=True)
@given(st.lists(st.integers(1, 10**6), min_size=1, max_size=6), st.integers(3, 4))
def test_code_lengths_are_optimal_within_length_limit(counts, max_length):
    def satisfies_kraft_inequality(lengths):
        return sum(0.5 ** int(length) for length in lengths) <= 1

    lengths = compute_code_lengths(np.array([0, *counts]), max_length)
    candidates = filter(
        satisfies_kraft_inequality,
        product(range(1, max_length + 1), repeat=len(counts)),
    )
    assert lengths[0] == 0 and satisfies_kraft_inequality(lengths[1:])
    assert 1 <= min(lengths[1:]) <= max(lengths) <= max_length
    assert np.dot(lengths[1:], counts) == min(
        np.dot(candidate, counts) for candidate in candidates
    )


def test_codes_are_canonical():
    codebook = HuffmanCodebook(np.array([3, 1, 0, 3, 2], np.uint8), block_ids=2)
    data, _, checkpoints, _ = codebook.encode(np.array([1, 4, 0, 3]), np.array([4]))
    assert (
        "".join(f"{byte:08b}" for byte in data) == "0" + "10" + "110" + "111" + "0" * 7
    )
    assert checkpoints.tolist() == [0, 3]


@pytest.mark.parametrize("limit", [6, 24])
def test_blocks_decode_independently_with_max_length_codes(limit):
    lengths = compute_code_lengths(2 ** np.arange(40), limit)
    ids = np.random.default_rng(0).integers(0, 40, 1000)
    codebook = HuffmanCodebook(lengths, block_ids=64)
    data, offsets, checkpoints, _ = codebook.encode(ids, np.array([1000]))
    assert lengths.max() == limit
    assert (codebook.decode(data, offsets, checkpoints, np.array([1000])) == ids).all()
    # Corrupt the preceding blocks to verify that decoding does not depend on them.
    data[: checkpoints[9] // 8] = 255
    assert (
        codebook.decode_blocks(data, checkpoints[9:10], np.array([64])) == ids[576:640]
    ).all()


def test_rejects_too_many_ids_for_code_length_limit():
    with pytest.raises(ValueError, match="5 ids"):
        compute_code_lengths(np.ones(5, np.int64), 2)


@pytest.mark.parametrize(
    "file, end_id", [("byte_bpe_50k.json", 0), ("word_bpe_49k.json", 70_000)]
)
def test_documents_round_trip_in_id_order_across_files(spark, tmp_path, file, end_id):
    session = session_with(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    )
    docs = with_conflicting_columns(documents(session, ROWS))
    output_dir = f"{tmp_path}/tokens"
    write_tokens(
        docs, output_dir, TokenizerFile(tokenizer_path(file), end_id), block_ids=50
    )
    rows = sorted(read_tokens(session, output_dir).collect(), key=lambda row: row.start)
    encode = Tokenizer.from_file(tokenizer_path(file)).encode
    assert_same_rows(
        [(row.doc_id, *np.frombuffer(row.ids, "<u4").tolist()) for row in rows],
        [
            (doc_id, *encode(text or "", add_special_tokens=False).ids, end_id)
            for doc_id, text in ROWS
        ],
    )
    sorted_doc_ids = sorted(
        (doc_id for doc_id, _ in ROWS), key=lambda doc_id: (doc_id is None, doc_id or 0)
    )
    assert [row.doc_id for row in rows] == sorted_doc_ids
    assert [row.start for row in rows] == [
        0,
        *accumulate(len(row.ids) // 4 for row in rows[:-1]),
    ]

    files = sorted(tmp_path.glob("tokens/documents/*.parquet"))
    stored_table = pa.concat_tables(map(pq.read_table, files))
    assert len(files) > 1 and stored_table["doc_id"].to_pylist() == sorted_doc_ids
    assert sum(map(len, stored_table["payload"].to_pylist())) < sum(
        row.n_tokens for row in rows
    )


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_empty_or_single_token_corpus_round_trips(spark, tmp_path, rows):
    write_tokens(documents(spark, rows), f"{tmp_path}/tokens")
    assert_same_rows(
        read_tokens(spark, f"{tmp_path}/tokens"), [(1, 0, 1, bytes(4))] * len(rows)
    )
