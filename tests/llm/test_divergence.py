"""Test the source audit against a pure-Python reference. All texts are synthetic."""

import random
import re
from collections import Counter, defaultdict

import pytest

from holdfast.llm.divergence import (
    audit_sources,
    audit_stripes,
    compute_stripe_divergences,
)
from holdfast.llm.stripes import merge_stripes, build_term_stripes
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    ascii_lower,
    generate_text,
    with_conflicting_columns,
)
from tests.support.data import assert_same_rows
from tests.support.running import final_plan

COLUMNS = ("doc_id", "text", "lang", "source")


def corpus():
    rng = random.Random(0)
    sources = ["hot"] * 6 + ["a", "B", "\uffee", "\U0001f33d", "", None]
    texts = [text for _, text in EDGE_CASE_ROWS] + [
        generate_text(rng.randrange(60), n) for n in range(200)
    ]
    texts += ["It's_A1b-C;d[e]@f`g{h\x7fi\xa0j ÉÉ éé"] * 9
    rows = [
        (t, rng.choice(["en", "en", "de", "", None]), rng.choice(sources))
        for t in texts
    ]
    rows += [
        ("1 2 3", "en", "digits"),
        (None, "mute", "x"),
        ("rare words", "mute", "y"),
    ]
    return [
        (n % 50, *row)
        for n, row in enumerate([*rows, *[("alone alone", "solo", "x")] * 3])
    ]


def compare_sources(lang, counts, vocabulary, top_terms):
    def smoothed_frequencies(term_counts):
        total = sum(term_counts[term] for term in vocabulary) + len(vocabulary)
        return {
            term: 1 + 10**9 * (term_counts[term] + 1) // total for term in vocabulary
        }

    source_freqs = {s: smoothed_frequencies(c) for s, c in counts.items()}
    pooled_counts = sum(counts.values(), Counter())
    q = smoothed_frequencies(pooled_counts)
    for source, p in source_freqs.items():
        other_sources = (
            (name, r) for name, r in source_freqs.items() if name != source
        )
        pair_scores = [
            (name, sum((p[t] - r[t]) ** 2 // r[t] for t in vocabulary))
            for name, r in other_sources
        ]
        term_scores = [
            (t, (p[t] - q[t]) ** 2 // q[t])
            for t in vocabulary
            if counts[source][t] and p[t] > q[t]
        ]
        for part, items, limit in ("pair", pair_scores, None), (
            "term",
            term_scores,
            top_terms,
        ):
            ranked = sorted(items, key=lambda item: (-item[1], item[0].encode()))[
                :limit
            ]
            yield from (
                (lang, source, part, *item, rank) for rank, item in enumerate(ranked, 1)
            )


def reference_audit(rows, top_terms):
    term_counts = defaultdict(lambda: defaultdict(Counter))
    doc_freqs = defaultdict(Counter)
    for _, text, lang, source in rows:
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", ascii_lower(text))
        term_counts[lang or ""][source or ""].update(terms)
        doc_freqs[lang or ""].update(set(terms))
    for lang, counts_by_source in term_counts.items():
        vocabulary = [
            term for term, doc_freq in doc_freqs[lang].items() if doc_freq >= 3
        ]
        yield from compare_sources(lang, counts_by_source, vocabulary, top_terms)


@pytest.mark.parametrize(
    "session, top_terms, spill_bytes",
    [("spark", 200, 1 << 27), ("spark_at_scale", 7, 1)],
)
def test_audit_matches_reference(request, session, top_terms, spill_bytes):
    docs = with_conflicting_columns(
        documents(request.getfixturevalue(session), corpus(), COLUMNS)
    )
    expected = list(reference_audit(corpus(), top_terms))
    assert ("mute", "x", "pair", "y", 0, 1) in expected
    assert_same_rows(
        audit_sources(docs, top_terms=top_terms, spill_bytes=spill_bytes), expected
    )


def test_divergences_are_exact_for_very_large_counts(spark):
    counts = {"a": Counter(the=7 * 10**15 + 1, of=3), "b": Counter(the=11, of=10**10)}
    stripes = [
        ("en", t, {s: term_counts[t] for s, term_counts in counts.items()})
        for t in ("", "the", "of")
    ]
    stripes_df = spark.createDataFrame(
        stripes, "lang string, term string, counts map<string, long>"
    )
    assert_same_rows(
        compute_stripe_divergences(stripes_df),
        compare_sources("en", counts, ["the", "of"], 200),
    )


def test_top_terms_plan_uses_partial_window_group_limit(spark):
    plan = final_plan(audit_sources(documents(spark, corpus(), COLUMNS)))
    assert re.search(r"WindowGroupLimit .* 200, Partial", plan)
    assert not re.search("Cartesian|NestedLoop", plan)


def test_empty_input_returns_no_rows(spark):
    assert audit_sources(documents(spark, [], COLUMNS)).collect() == []


def test_incremental_audit_matches_full_audit(spark, tmp_path):
    rows, path = corpus(), f"{tmp_path}/stripes"
    old_stripes, new_stripes = (
        build_term_stripes(documents(spark, rows[offset::2], COLUMNS))
        for offset in (0, 1)
    )
    old_stripes.write.parquet(path)
    merged = merge_stripes(spark.read.parquet(path), new_stripes)
    assert_same_rows(audit_stripes(merged), reference_audit(rows, 200))
