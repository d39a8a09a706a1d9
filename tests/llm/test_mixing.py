"""Test that source mixing meets its targets using deterministic repeats and Pareto sampling."""

import math
import random
from collections import Counter, defaultdict
from statistics import mean

import pytest
from pyspark.sql import functions as F

from holdfast.llm.mixing import compute_source_mix, sample_mixed_corpus
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_concurrently,
    documents,
    with_conflicting_columns,
    split_words,
)
from tests.llm.plain import hashed_uniform
from tests.support.data import assert_same_rows

COLUMNS = ("doc_id", "text", "source")
SOURCE_SIZES = {
    "": 3,
    "Z": 150,
    "a": 600,
    "b": 20,
    "\uffff": 90,
    "\N{EAR OF MAIZE}": 60,
    None: 40,
}
_sizes = random.Random(0)
ROWS = [
    *(
        (1000 * source_index + n, "w " * _sizes.randrange(1, 200), source)
        for source_index, (source, count) in enumerate(SOURCE_SIZES.items())
        for n in range(count)
    ),
    *((doc_id, text, "a") for doc_id, text in EDGE_CASE_ROWS),
    (-9, None, "without words"),
]


def compute_fair_targets(weights, share=1.0):
    sizes = Counter()
    for _, text, source in ROWS:
        sizes[source] += len(split_words(text))
    targets, uncapped = {}, set(sizes)
    while True:
        remaining_budget = share * sum(sizes.values()) - sum(targets.values())
        words_per_weight = remaining_budget / (
            sum(weights.get(source, 0) for source in uncapped) or 1
        )
        capped = {
            source
            for source in uncapped
            if words_per_weight * weights.get(source, 0) > 3 * sizes[source]
        }
        if not capped:
            return targets | {
                source: words_per_weight * weights.get(source, 0) for source in uncapped
            }
        targets |= {source: 3 * sizes[source] for source in capped}
        uncapped -= capped


SORTED_SOURCES = [*sorted({row[2] for row in ROWS} - {None}), None]
TARGETS = {
    "pattern": compute_fair_targets(
        {source: (5, 2, 1)[n % 3] for n, source in enumerate(SORTED_SOURCES)}
    ),
    "named": compute_fair_targets({"a": 1, None: 0.5, "b": 9}, share=0.5),
    "too_much": compute_fair_targets(dict.fromkeys(SORTED_SOURCES, 1), share=5),
}


@pytest.fixture(scope="module")
def mixes(spark):
    docs = documents(spark, ROWS, COLUMNS)
    tiered_docs = spark.range(9000).selectExpr(
        "id AS doc_id", "'w' AS text", "'s' AS source"
    )
    priority = F.pow(2, F.col("doc_id") % 3 * 2)
    return collect_concurrently(
        spark,
        pattern=lambda: compute_source_mix(with_conflicting_columns(docs), (5, 2, 1)),
        named=lambda: compute_source_mix(docs, {"a": 1, None: 0.5, "b": 9}, share=0.5),
        too_much=lambda: compute_source_mix(docs, [1], share=5),
        taken=lambda: sample_mixed_corpus(
            with_conflicting_columns(docs.repartition(5)), (5, 2, 1)
        ),
        tiers=lambda: compute_source_mix(
            tiered_docs, [1], share=0.5, priority=priority, fixed="documents"
        ),
        empty=lambda: sample_mixed_corpus(documents(spark, [], COLUMNS), (5, 2, 1)),
    )


@pytest.mark.parametrize("case", TARGETS)
def test_each_source_is_within_half_a_document_of_target(mixes, case):
    assert_same_rows([row[:3] for row in mixes[case]], ROWS)
    rows_by_source = defaultdict(list)
    for row in mixes[case]:
        assert row.size == len(split_words(row.text))
        rows_by_source[row.source].append(row)
    for source, rows in rows_by_source.items():
        target, source_size = TARGETS[case][source], sum(row.size for row in rows)
        assert all(
            (row.target, row.source_size) == (pytest.approx(target), source_size)
            for row in rows
        )
        base_copies = int(target // source_size) if source_size else 0
        assert {row.copies for row in rows} <= {base_copies, min(base_copies + 1, 3)}
        sampled_words = sum(row.copies * row.size for row in rows)
        assert abs(sampled_words - target) <= max(row.size for row in rows) / 2


def test_mixed_corpus_replicates_rows_regardless_of_partitioning(mixes):
    expected = [row[:3] for row in mixes["pattern"] for _ in range(row.copies)]
    assert_same_rows([row[:3] for row in mixes["taken"]], expected)
    assert {(row.size, row.copies, row.record) for row in mixes["taken"]} == {
        ("mine",) * 3
    }


def test_sample_has_fixed_size_and_weighted_inclusion_probabilities(mixes):
    assert sum(row.copies for row in mixes["tiers"]) == 4500
    rates = [
        mean(r.copies for r in mixes["tiers"] if r.doc_id % 3 == tier)
        for tier in range(3)
    ]
    assert rates == [pytest.approx(0.1, abs=0.02), pytest.approx(0.4, abs=0.02), 1]


def test_empty_input_returns_no_rows(mixes):
    assert mixes["empty"] == []


def test_copy_counts_match_reference_pareto_sampling(spark):
    expected = []
    for source, target in TARGETS["pattern"].items():
        docs = [
            (doc_id, len(split_words(text)))
            for doc_id, text, doc_source in ROWS
            if doc_source == source
        ]
        base_copies, remainder = divmod(target, sum(size for _, size in docs) or 1)
        priority = {
            size: 2 ** (round(8 * math.log2(size)) / 16) for _, size in docs if size
        }
        scale = 0
        for step in (0.5**power for power in range(60) if remainder):
            expected_words = sum(
                size * min((scale + step) * priority[size], 1)
                for _, size in docs
                if size
            )
            scale += step * (expected_words <= remainder)

        def pareto_rank(doc):
            hash_inputs = (
                n.to_bytes(8, "little", signed=True) for n in doc if n is not None
            )
            uniform = hashed_uniform(bytes(4), *hash_inputs)
            inclusion_prob = min(scale * priority[doc[1]], 1)
            return uniform / (1 - uniform) * (1 - inclusion_prob) / inclusion_prob

        sampled, cumulative_words = set(), 0
        for doc in sorted({doc for doc in docs if doc[1] and scale}, key=pareto_rank):
            word_count = doc[1] * docs.count(doc)
            sampled |= (
                {doc} if cumulative_words + word_count / 2 <= remainder else set()
            )
            cumulative_words += word_count
        expected += [(*doc, base_copies + (doc in sampled)) for doc in docs]
    mixed_df = compute_source_mix(documents(spark, ROWS, COLUMNS), (5, 2, 1))
    assert_same_rows(mixed_df.select("doc_id", "size", "copies"), expected)
