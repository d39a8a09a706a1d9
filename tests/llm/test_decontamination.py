"""Tests that prefix filtering finds exactly the same contamination as a brute-force search."""

import re

import pytest

from holdfast.llm import frames
from holdfast.llm.decontamination import (
    ContaminationRule,
    drop_contaminated,
    find_contamination,
)
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    collect_concurrently,
    documents,
    apply_random_edits,
    ascii_lower,
    generate_text,
    with_conflicting_columns,
)
from tests.support.data import assert_same_rows

QUESTION = generate_text(24, "question")
BENCHMARK_ITEMS = [
    (9, QUESTION),
    (10, " ".join(QUESTION.split()[5:17])),
    (10, generate_text(10, "same id")),
    (11, "Two words"),
    (12, "la " * 14),
    (13, " ".join(LONG_TEXT.split()[-10:])),
    (14, generate_text(30, "repeated row")),
    (None, generate_text(12, "no id")),
    (15, None),
    (16, "?!"),
]
ROWS = [
    *EDGE_CASE_ROWS,
    (1, QUESTION),
    (
        2,
        f"{generate_text(9, 1)} {QUESTION.replace(' ', ', ').replace('ka', 'KA')}. {generate_text(9, 2)}",
    ),
    (3, " ".join(QUESTION.split()[:9])),
    (4, " ".join(reversed(QUESTION.split()))),
    (5, "two-WORDS, two words two, twowords"),
    (6, "la " * 9 + "di " + "la " * 11),
    (7, generate_text(10, "same id").replace("É", "é")),
    *(
        (
            20 + n,
            apply_random_edits(
                f"{generate_text(5, n)} {QUESTION} {generate_text(5, -n)}", n % 5, n
            ),
        )
        for n in range(40)
    ),
]
RULES = {
    "verbatim": ContaminationRule(),
    "whole_items": ContaminationRule(
        window_words=None, shingle_words=3, min_containment=0.6
    ),
}


def word_ngrams(words, length):
    return [
        tuple(words[n : n + length]) for n in range(max(len(words) - length + 1, 1))
    ]


def brute_force(rule, rows=ROWS, items=BENCHMARK_ITEMS):
    def tokenize(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))

    def is_match(passage, window):
        if rule.min_containment is None:
            return passage == window
        passage_shingles = set(word_ngrams(passage, rule.shingle_words))
        shared_shingles = passage_shingles & set(
            word_ngrams(window, rule.shingle_words)
        )
        return len(window) == len(passage) and len(
            shared_shingles
        ) >= rule.min_containment * len(passage_shingles)

    passages = [
        (item_id, passage)
        for item_id, text in items
        if (words := tokenize(text))
        for passage in word_ngrams(words, rule.window_words or len(words))
    ]
    for doc_id, text in rows:
        words, matched_positions, matched_item_ids = tokenize(text), set(), set()
        for item_id, passage in passages:
            for start, window in enumerate(word_ngrams(words, len(passage))):
                if is_match(passage, window):
                    matched_positions.update(range(start, start + len(passage)))
                    matched_item_ids.add(item_id)
        yield doc_id, len(words), len(matched_positions), tuple(
            sorted(matched_item_ids - {None})
        )


def to_summary_tuples(rows):
    return [(*row[:3], tuple(row.item_ids)) for row in rows]


@pytest.fixture(scope="module")
def found(spark):
    docs = with_conflicting_columns(documents(spark, ROWS))
    item_columns = ("item_id", "text")
    items = with_conflicting_columns(documents(spark, BENCHMARK_ITEMS, item_columns))
    return collect_concurrently(
        spark,
        verbatim=lambda: find_contamination(docs, items).per_document(),
        whole_items=lambda: find_contamination(
            docs, items, RULES["whole_items"]
        ).per_document(),
        kept=lambda: drop_contaminated(docs, items),
        no_items=lambda: find_contamination(
            docs, documents(spark, [], item_columns)
        ).per_document(),
        no_documents=lambda: find_contamination(
            documents(spark, []), items
        ).per_document(),
    )


@pytest.mark.parametrize("case", RULES)
def test_contamination_matches_brute_force(found, case):
    expected = list(brute_force(RULES[case]))
    assert (
        20 < sum(num_matched > 0 for _, _, num_matched, _ in expected) < len(ROWS) - 10
    )
    assert_same_rows(to_summary_tuples(found[case]), expected)


def test_contamination_matches_brute_force_without_broadcast(
    spark_at_scale, monkeypatch
):
    monkeypatch.setattr(frames, "BROADCAST_ROWS", 0)
    items = documents(spark_at_scale, BENCHMARK_ITEMS, ("item_id", "text"))
    contamination = find_contamination(
        documents(spark_at_scale, ROWS), items
    ).per_document()
    assert_same_rows(
        to_summary_tuples(contamination.collect()), brute_force(ContaminationRule())
    )


def test_only_contaminated_rows_are_dropped(found):
    clean_rows = [
        row
        for row, result in zip(ROWS, brute_force(ContaminationRule()))
        if result[2] == 0
    ]
    assert_same_rows([row[:2] for row in found["kept"]], clean_rows)
    assert {row.key for row in found["kept"]} == {"mine"}


def test_empty_inputs_report_no_contamination(found):
    assert_same_rows(
        to_summary_tuples(found["no_items"]), brute_force(ContaminationRule(), items=[])
    )
    assert found["no_documents"] == []
