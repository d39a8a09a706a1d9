"""Toxicity scoring flags misspelled insults but not quoted ones. The test insults are synthetic."""

import math
import random
from collections import Counter
from itertools import islice, product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from holdfast.llm.automaton import LexiconAutomaton
from holdfast.llm.toxicity import INSULTS, drop_toxic, score_toxicity, train_toxicity
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support.data import assert_same_rows

LABEL_SCHEMA = "doc_id bigint, toxic int"
ABUSIVE_TEXTS = [
    "You are an idiot.",
    "you stupdi idoit",
    "YOU M0R0N!!",
    "what a stuppid, hopeless imbecil",
    "Shut up, you a$$hole",
    '"Fine", I said and left. You cretin! "Good riddance."',
    f"{LONG_TEXT} you stupid moron",
]
HARMLESS_TEXTS = [
    'The note read "you are a stupid idiot" and was removed.',
    "The note read 'you moron', and it's gone now.",
    "Er rief „you idiot“ und ging.",
    "The word idiot comes from Greek.",
    "You are not stupid.",
    "Come closer, you lover of the lower pitch.",
    "You idiomatic oxymoronic thing.",
]
SLURS = ["grobnak", "zwirgel", "plorfé"]


def edit_distance(a, b):
    distances = [list(range(len(b) + 1))]
    for i in range(1, len(a) + 1):
        distances.append([i])
        for j in range(1, len(b) + 1):
            differs = a[i - 1] != b[j - 1]
            costs = [
                distances[i - 1][j] + 1,
                distances[i][-1] + 1,
                distances[i - 1][j - 1] + differs,
            ]
            if min(i, j) > 1 and a[i - 2 : i] == b[j - 2 : j][::-1]:
                costs.append(distances[i - 2][j - 2] + 1)
            distances[i].append(min(costs))
    return distances[-1][-1]


@settings(deadline=None, max_examples=200, derandomize=True)
@given(
    st.lists(st.text("ab", min_size=3, max_size=11), max_size=8),
    st.lists(
        st.text("abé", max_size=11) | st.text("ab", min_size=4, max_size=11),
        max_size=20,
    ),
    st.integers(0, 2),
)
def test_automaton_finds_nearest_term_within_edit_limit(terms, words, max_edits):
    automaton = LexiconAutomaton(terms, max_edits)
    for word in words:
        candidates = ((edit_distance(term, word), term) for term in terms)
        matches = [
            (d, term)
            for d, term in candidates
            if d <= min(max_edits, (len(term) - 1) // 4)
        ]
        assert automaton.nearest(word) == min(matches, default=None)


def test_flags_direct_abuse_but_not_quotes_or_edge_cases(spark):
    rows = [*enumerate(ABUSIVE_TEXTS + HARMLESS_TEXTS), *EDGE_CASE_ROWS]
    scored = score_toxicity(with_conflicting_columns(documents(spark, rows))).collect()
    assert_same_rows([row[:2] for row in scored], rows)
    assert {row.text for row in scored if row.score >= 0.5} == set(ABUSIVE_TEXTS)
    assert all(0 < row.score < 1 and row.reading == "mine" for row in scored)
    matches_by_text = {
        row.text: (row.terms, row.n_direct, row.n_quoted) for row in scored
    }
    assert matches_by_text[ABUSIVE_TEXTS[1]] == (["idiot", "stupid"], 2, 0)
    assert matches_by_text[HARMLESS_TEXTS[0]] == (["idiot", "stupid"], 0, 2)


def generate_labelled_text(seed):
    words = generate_text(80, seed).split()
    rng = random.Random(seed)
    for _ in range(3 if seed % 8 == 0 else 0):
        words.insert(rng.randrange(80), rng.choice(SLURS))
    return " ".join([*words, "grobnal" if seed % 8 == 1 else ""])


@pytest.fixture(scope="module")
def model(spark):
    duplicates = [
        (1000 + n, "a harmless teapot, you grobnak zwirgel") for n in range(30)
    ]
    docs_df = documents(
        spark,
        [
            *((n, generate_labelled_text(n)) for n in range(400)),
            *duplicates,
            *EDGE_CASE_ROWS,
        ],
    )
    labels = [(n, int(n % 8 == 0)) for n in range(400)] + [
        (doc_id, 1) for doc_id, _ in duplicates
    ]
    labels += [(None, 1), (1, None), (8, 0), (-5, 0), (9999, 1)]
    return train_toxicity(
        with_conflicting_columns(docs_df), spark.createDataFrame(labels, LABEL_SCHEMA)
    )


def test_learns_toxic_terms_but_not_benign_words_from_duplicates(model):
    assert set(model.lexicon.weights) == {*INSULTS, *SLURS}
    assert "grobnal" in model.lexicon.harmless


def train_with_examples(spark, toxic_texts=(), clean_texts=()):
    rows = [(generate_labelled_text(n), int(n % 8 == 0)) for n in range(400)]
    rows += [(text, 1) for text in toxic_texts] + [(text, 0) for text in clean_texts]
    docs_df = documents(spark, [(n, text) for n, (text, _) in enumerate(rows)])
    labels = [(n, label) for n, (_, label) in enumerate(rows)]
    return train_toxicity(docs_df, spark.createDataFrame(labels, LABEL_SCHEMA))


def test_exact_duplicates_do_not_change_model(spark):
    text = "a harmless teapot, you grobnak zwirgel"
    model_with_duplicates = train_with_examples(spark, [text] * 5000)
    assert set(model_with_duplicates.lexicon.weights) == {*INSULTS, *SLURS}
    assert model_with_duplicates == train_with_examples(spark, [text])


def test_near_duplicates_do_not_change_lexicon_terms(spark):
    text = "a teapot and no teapot for you grobnak zwirgel 1 2 3"
    model_with_duplicates = train_with_examples(
        spark, [f"{text} {n}" for n in range(5000)]
    )
    assert set(model_with_duplicates.lexicon.weights) == set(
        train_with_examples(spark, [text]).lexicon.weights
    )
    assert set(SLURS) <= set(model_with_duplicates.lexicon.weights)


def test_retains_frequent_term_with_few_distinct_preceding_words(spark):
    toxic_texts = [
        f"{generate_text(4, n)} {('you', 'that')[n % 2]} snarvik {generate_text(4, -n)}"
        for n in range(500)
    ]
    trained_model = train_with_examples(
        spark, toxic_texts, [f"you know that snarvik is rude {n}" for n in range(5)]
    )
    assert "snarvik" in trained_model.lexicon.weights


def test_filters_held_out_documents_with_misspellings(spark, model):
    rows = [
        (n, generate_labelled_text(n).replace("zwirgel", "zwirgle"))
        for n in range(400, 600)
    ]
    filtered_df = drop_toxic(
        with_conflicting_columns(documents(spark, rows + EDGE_CASE_ROWS)), model
    )
    clean_rows = [row for row in rows if row[0] % 8] + EDGE_CASE_ROWS
    assert_same_rows(
        filtered_df.select("doc_id", "text", "score"),
        [(*row, "mine") for row in clean_rows],
    )


def test_falls_back_to_seed_terms_without_labels(spark):
    seed_model = train_toxicity(
        documents(spark, []), spark.createDataFrame([], LABEL_SCHEMA)
    )
    filtered_df = drop_toxic(
        documents(spark, [(1, "you stupid idiot"), (2, "good day")]), seed_model
    )
    assert [row.doc_id for row in filtered_df.collect()] == [2]
    assert score_toxicity(documents(spark, []), seed_model).collect() == []


def generate_words(count, length=6):
    return list(map("".join, islice(product("bcdfghjpqvwx", repeat=length), count)))


def train_with_options(spark, toxic_texts, clean_texts, **options):
    docs_df = documents(spark, list(enumerate(toxic_texts + clean_texts)))
    labels = [
        (n, int(n < len(toxic_texts))) for n in range(len(toxic_texts + clean_texts))
    ]
    return train_toxicity(
        docs_df, spark.createDataFrame(labels, LABEL_SCHEMA), **options
    )


def test_lexicon_excludes_spuriously_correlated_rare_words(spark):
    rng = random.Random(0)
    rare_words = generate_words(20_000)
    texts = [
        f"{generate_labelled_text(n)} {' '.join(rng.sample(rare_words, 100))}"
        for n in range(400)
    ]
    clean_texts = [text for n, text in enumerate(texts) if n % 8]
    assert set(train_with_options(spark, texts[::8], clean_texts).lexicon.weights) == {
        *INSULTS,
        *SLURS,
    }


def test_terms_and_harmless_words_are_not_truncated(spark):
    rng = random.Random(0)
    terms = generate_words(6000)
    near_matches = [term + letter for term in terms for letter in "aeiouyäöüáéíóúàèìò"]
    toxic_texts = [" ".join(rng.sample(terms, len(terms))) for _ in range(14)]
    lexicon = train_with_options(
        spark, toxic_texts, [" ".join(near_matches[n::100]) for n in range(100)]
    ).lexicon
    assert lexicon.weights.keys() >= set(terms)
    assert len(near_matches) > 100_000 and lexicon.harmless >= set(near_matches)


def test_joined_and_in_memory_lexicons_produce_same_scores(spark_at_scale):
    texts = [generate_labelled_text(n) for n in range(400)]
    examples = texts[::8], [text for n, text in enumerate(texts) if n % 8]
    in_memory_model = train_with_options(spark_at_scale, *examples)
    joined_model = train_with_options(spark_at_scale, *examples, shared_bytes=0)
    assert (
        joined_model.stored
        and not joined_model.lexicon.weights
        and not in_memory_model.stored
    )
    misspelled = [
        "robnak",
        "you zwirgle",
        "xplorfé gr0bnak",
        "grobnal",
        "imbeciles imbecilé",
    ]
    rows = [*enumerate(ABUSIVE_TEXTS + HARMLESS_TEXTS + misspelled), *EDGE_CASE_ROWS]
    docs_df = with_conflicting_columns(documents(spark_at_scale, rows))
    results = (
        score_toxicity(docs_df, model).collect()
        for model in (in_memory_model, joined_model)
    )
    expected, actual = (sorted(result, key=str) for result in results)
    assert actual == expected


def test_lexicon_and_scores_match_reference_implementation(spark):
    texts = [
        f"{generate_labelled_text(n)} {'moron' * (n % 16 == 0)}" for n in range(400)
    ]
    toxic_texts = texts[::8]
    clean_texts = [text for n, text in enumerate(texts) if n % 8] + ["zwirgel"]
    toxic_counts, clean_counts = (
        Counter(w for t in ts for w in set(t.split()))
        for ts in (toxic_texts, clean_texts)
    )
    odds = (clean_counts.total() + 9000) / (toxic_counts.total() + 1000)
    weights = {}
    for word in {*toxic_counts, *INSULTS}:
        n_clean, n_toxic = clean_counts[word], toxic_counts[word]
        class_stats = (n_toxic, 1 / (1 + odds)), (n_clean, odds / (1 + odds))
        log_likelihood_ratio = sum(
            n * math.log(n / (n_clean + n_toxic) / prior)
            for n, prior in class_stats
            if n
        )
        lift = (n_toxic + 10 * (word in INSULTS)) / (n_clean + 0.5) * odds
        if lift >= 25 and (
            word in INSULTS
            or log_likelihood_ratio > math.log(len(toxic_counts | clean_counts))
        ):
            weights[word] = lift / (lift + 50)
    trained_model = train_with_options(spark, toxic_texts, clean_texts)
    assert trained_model.lexicon.weights == pytest.approx(weights)

    def score_word(word):
        edits, term = min((edit_distance(term, word), term) for term in weights)
        is_match = word in weights or edits == 1 and word not in clean_counts
        return weights[term] * 0.7**edits * is_match

    held_out_texts = [
        generate_labelled_text(n).replace("zwirgel", "zwirgle") for n in range(400, 417)
    ]
    for row in score_toxicity(
        documents(spark, list(enumerate(held_out_texts))), trained_model
    ).collect():
        words = row.text.lower().split()
        total = sum(
            score_word(word)
            for word, previous in zip(words, ["", *words])
            if word != previous
        )
        features = 1, math.log1p(total), math.log1p(total), math.log1p(len(words) / 200)
        logit = sum(
            value * coefficient
            for value, coefficient in zip(features, trained_model.coefficients)
        )
        assert row.score == pytest.approx(1 / (1 + math.exp(-logit)))
