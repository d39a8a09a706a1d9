"""Test context-mixing probabilities, their improvement with learning, and the exact baseline."""

import math
import random
from collections import Counter, defaultdict
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from holdfast.llm.arrays import merge_key_counts
from holdfast.llm.context_mixing import (
    CELLS_PER_ROW,
    ContextTable,
    MixerSettings,
    iter_cell_counts,
    compute_coding_bits,
    count_ngrams,
    counts_to_log_odds,
)
from holdfast.llm.lm_scoring import score_documents, train_model
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    ascii_lower,
    generate_text,
    with_conflicting_columns,
    split_words,
)
from tests.llm.plain import count_nibble_contexts, mixer_cost_bits

SMALL_SETTINGS = MixerSettings(table_bits=15)
TRAINING_ROWS = [*EDGE_CASE_ROWS, *((n, generate_text(150, n)) for n in range(60))]
UNSEEN_TEXT = generate_text(600, "unseen")
# The characters of UNSEEN_TEXT, deliberately shuffled.
SHUFFLED_TEXT = "".join(random.Random(0).sample(UNSEEN_TEXT, len(UNSEEN_TEXT)))
SCORING_ROWS = [*EDGE_CASE_ROWS, (100, UNSEEN_TEXT), (101, SHUFFLED_TEXT)]


def build_context_table(texts, settings=SMALL_SETTINGS):
    counts = defaultdict(lambda: [0] * CELLS_PER_ROW)
    for ngrams, ngram_counts in count_ngrams(pa.array(texts), settings):
        for cell_counts in iter_cell_counts(ngrams, ngram_counts, settings):
            for context, nibble, count in zip(*cell_counts):
                counts[context][nibble] += count
    contexts = np.array(sorted(counts))
    log_odds = counts_to_log_odds(
        np.array([counts[context] for context in contexts])
    ).reshape(-1, CELLS_PER_ROW)
    return ContextTable(contexts[log_odds.any(axis=1)], log_odds[log_odds.any(axis=1)])


@pytest.fixture(scope="module")
def table():
    return build_context_table([ascii_lower(text) for _, text in TRAINING_ROWS])


@pytest.fixture(scope="module")
def model(spark):
    return train_model(
        with_conflicting_columns(documents(spark, TRAINING_ROWS)), SMALL_SETTINGS
    )


@pytest.fixture(scope="module")
def scores(spark, model):
    rows = score_documents(
        with_conflicting_columns(documents(spark, SCORING_ROWS)), model, shared_words=40
    ).collect()
    return sorted(rows, key=lambda row: (str(row.doc_id), row.n_tokens))


def test_distributed_context_table_matches_local_table(model, table):
    assert model.table.contexts.equals(table.contexts)
    assert (model.table.odds == table.odds).all()


def test_scores_are_independent_of_broadcast_table_size(spark_at_scale, scores):
    small_table_model = train_model(
        documents(spark_at_scale, TRAINING_ROWS), replace(SMALL_SETTINGS, table_bits=8)
    )
    rows = score_documents(
        with_conflicting_columns(documents(spark_at_scale, SCORING_ROWS)),
        small_table_model,
    ).collect()
    rows.sort(key=lambda row: (str(row.doc_id), row.n_tokens))
    assert [row.score for row in rows] == pytest.approx(
        [row.score for row in scores], rel=1e-9
    )
    assert 0 < len(small_table_model.table) <= 256 < small_table_model.rarer.count()
    assert (
        score_documents(documents(spark_at_scale, []), small_table_model).collect()
        == []
    )


def test_unseen_contexts_do_not_collide_with_known_contexts(spark):
    small_table_model = train_model(
        documents(spark, [(1, generate_text(5000, 1))]),
        replace(SMALL_SETTINGS, table_bits=8),
    )
    (row,) = score_documents(
        documents(spark, [(2, "0123456789" * 5)]), small_table_model
    ).collect()
    assert row.bits_per_byte == pytest.approx(8)


def test_byte_ngram_counts_are_exact(model):
    padded_texts = [
        b"\xfe" * 4 + ascii_lower(text).encode() + b"\xff" for _, text in TRAINING_ROWS
    ]
    expected = Counter(
        text[start : start + 5]
        for text in padded_texts
        for start in range(len(text) - 4)
    )
    actual = model.grams.collect()
    assert {
        ngram.to_bytes(8, "little", signed=True)[3:]: count for ngram, count in actual
    } == expected


def test_more_training_data_increases_model_size_and_score(spark, model, scores):
    small_corpus_model = train_model(
        documents(spark, TRAINING_ROWS[-3:]), SMALL_SETTINGS
    )
    (row,) = score_documents(
        documents(spark, [(100, UNSEEN_TEXT)]), small_corpus_model
    ).collect()
    assert 4 * small_corpus_model.grams.count() < model.grams.count()
    assert len(small_corpus_model.table) < len(model.table)
    assert row.score < next(
        full_model_row.score
        for full_model_row in scores
        if full_model_row.doc_id == 100
    )


@pytest.mark.parametrize("limit", [1, 60, 150, 10_000])
def test_merge_key_counts_preserves_totals_under_size_limit(limit):
    rng = np.random.default_rng(0)
    partial_counts = [
        (rng.integers(-30, 30, size), rng.integers(1, 9, size)) for size in range(40)
    ]

    def sum_by_key(batches):
        return Counter(
            np.concatenate(
                [np.repeat(keys, counts) for keys, counts in batches]
            ).tolist()
        )

    merged = list(merge_key_counts(partial_counts, limit))
    assert sum_by_key(merged) == sum_by_key(partial_counts)
    assert all((np.diff(keys) > 0).all() for keys, _ in merged)


def test_batch_scores_match_per_document_scores(scores, model, table):
    counts = Counter(
        token for _, text in TRAINING_ROWS for token in [*split_words(text), None]
    )
    assert (model.tokens, model.distinct) == (counts.total(), len(counts))
    expected = sorted(
        SCORING_ROWS, key=lambda row: (str(row[0]), len(split_words(row[1])))
    )
    for row, (doc_id, text) in zip(scores, expected, strict=True):
        token_counts = [counts[token] for token in [*split_words(text), None]]
        base_score = sum(
            math.log10((c + 1) / (counts.total() + len(counts) + 1))
            for c in token_counts
        )
        (bits,) = compute_coding_bits(
            pa.array([ascii_lower(text)]), table, SMALL_SETTINGS
        )
        assert row[:3] == (doc_id, len(token_counts), sum(map(bool, token_counts)))
        assert row.base_score == pytest.approx(base_score, rel=1e-9)
        assert row.score == pytest.approx(-bits * math.log10(2), rel=1e-5)
        num_bytes = len(ascii_lower(text).encode()) + 1
        assert row.bits_per_byte == pytest.approx(bits / num_bytes, rel=1e-5)


def test_scores_match_bitwise_reference_mixer(scores):
    counts = count_nibble_contexts(ascii_lower(text) for _, text in TRAINING_ROWS)
    texts = {
        doc_id: ascii_lower(text)
        for doc_id, text in SCORING_ROWS
        if doc_id and doc_id <= 101
    }
    for row in (row for row in scores if row.doc_id in texts):
        bits = mixer_cost_bits(texts[row.doc_id], counts)
        assert row.score == pytest.approx(-bits * math.log10(2), rel=1e-3)


def test_unseen_text_costs_fewer_bits_than_shuffled_text(scores):
    bits_per_byte = {row.doc_id: row.bits_per_byte for row in scores}
    entropy = math.log2(156) * 600 / len(UNSEEN_TEXT.encode())
    assert entropy * 0.98 < bits_per_byte[100] < entropy * 1.25
    assert bits_per_byte[101] > 2 * bits_per_byte[100]


def test_text_probabilities_sum_to_at_most_one():
    texts = [bytes([a, b]) for a in range(97, 123) for b in range(97, 123)] + [
        b"",
        b"a",
        b"b",
    ]
    table = build_context_table([b"ab", b"a", b"ba", b""] * 500)
    bits = compute_coding_bits(
        pa.array(texts), table, replace(SMALL_SETTINGS, step_bytes=1)
    )
    assert 0.9 < np.sum(0.5**bits) <= 1


def test_nibble_probabilities_sum_to_one_after_adaptation():
    # Only the nibble after "z" is predicted, and the texts are otherwise identical.
    settings = replace(SMALL_SETTINGS, orders=(1,), step_bytes=4)
    table = build_context_table([b"z0z1z2z3zAzBza" * 3], settings)
    prefix = b"zPz8" * 20
    texts = [prefix + b"z" + bytes([nibble << 4 | 13]) for nibble in range(16)]
    *bits, uniform_bits = compute_coding_bits(
        pa.array([*texts, prefix + b"yy"]), table, settings
    )
    probabilities = 0.5 ** (np.array(bits) - uniform_bits) / 16
    assert probabilities.sum() == pytest.approx(1, rel=1e-9)
    assert probabilities.argmax() == ord("8") >> 4


@pytest.mark.parametrize("stage", ["mixer_rate", "refinement_rate"])
def test_each_adaptive_stage_downweights_inaccurate_predictors(table, stage):
    frozen_settings = replace(SMALL_SETTINGS, mixer_rate=0, refinement_rate=0)
    text = pa.array([ascii_lower(SHUFFLED_TEXT)])
    adaptive_settings = replace(
        frozen_settings, **{stage: getattr(SMALL_SETTINGS, stage)}
    )
    assert compute_coding_bits(
        text, table, adaptive_settings
    ) < 0.97 * compute_coding_bits(text, table, frozen_settings)


def test_untrained_model_scores_eight_bits_per_byte(spark):
    untrained_model = train_model(documents(spark, []), SMALL_SETTINGS)
    (row,) = score_documents(
        documents(spark, [(1, "two words")]), untrained_model
    ).collect()
    assert row == pytest.approx((1, 3, 0, 0.0, -80 * math.log10(2), 8.0))
    assert score_documents(documents(spark, []), untrained_model).collect() == []
