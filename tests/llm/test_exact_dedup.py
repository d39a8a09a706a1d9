"""Test that block-based deduplication groups documents if and only if their texts are equal."""

from collections import defaultdict
from itertools import product

import pytest
from pyspark.sql import functions as F

from holdfast.llm.exact_dedup import drop_exact_duplicates, mark_exact_duplicates
from holdfast.llm.frames import collapse_whitespace
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    collect_concurrently,
    documents,
    with_conflicting_columns,
)
from tests.support.data import assert_same_rows

# Every string of up to seven letters, twice: each is a prefix, permutation or near match of many others.
SHORT_TEXTS = [
    "".join(letters) for length in range(8) for letters in product("aé", repeat=length)
] * 2
CASES = {
    "short": (list(enumerate(SHORT_TEXTS)), 3),
    "odd": ([*EDGE_CASE_ROWS, (7, LONG_TEXT), (8, LONG_TEXT[:-1] + "!")], 4096),
    "crowded": (
        [(n, "one common text" if n % 2 else f"one rare text {n}") for n in range(900)],
        8,
    ),
    "empty": ([], 4096),
}


@pytest.fixture(scope="module")
def marked(spark_at_scale):
    def make_job(rows, block_bytes):
        return lambda: mark_exact_duplicates(
            with_conflicting_columns(documents(spark_at_scale, rows)),
            block_bytes=block_bytes,
        )

    return collect_concurrently(
        spark_at_scale, **{name: make_job(*case) for name, case in CASES.items()}
    )


def brute_force(rows):
    ids_by_text = defaultdict(list)
    for doc_id, text in rows:
        ids_by_text[text or ""].append(doc_id)
    for ids in ids_by_text.values():
        ids.sort(key=lambda doc_id: (doc_id is None, doc_id or 0))
        yield from (
            (doc_id, ids[0], len(ids), rank == 0) for rank, doc_id in enumerate(ids)
        )


@pytest.mark.parametrize("case", CASES)
def test_duplicate_groups_match_brute_force(marked, case):
    assert_same_rows(marked[case], brute_force(CASES[case][0]))


def test_hash_collisions_do_not_merge_distinct_texts(spark, monkeypatch):
    monkeypatch.setattr(F, "xxhash64", lambda *columns: F.lit(0))
    rows = list(enumerate(SHORT_TEXTS[:31] * 2))
    assert_same_rows(
        mark_exact_duplicates(documents(spark, rows), block_bytes=4), brute_force(rows)
    )


def test_deduplication_preserves_original_text_and_columns(spark):
    docs = with_conflicting_columns(
        documents(spark, [(3, "a b"), (1, "a \n b"), (2, " a b"), (4, "a\tb")])
    )
    deduplicated_df = drop_exact_duplicates(docs, collapse_whitespace(F.col("text")))
    actual_df = deduplicated_df.select("doc_id", "text", "group_size", "row")
    assert_same_rows(actual_df, [(1, "a \n b", 3, "mine"), (2, " a b", 1, "mine")])
