"""Test that the scanner detects secrets and ignores placeholders. All credentials are fake."""

import base64
import hashlib
import random
import tracemalloc
from functools import cache
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from holdfast.llm.guess_cost import GuessModel, Segment, brute_force_cost, total_cost
from holdfast.llm.secret_scan import (
    build_corpus_dictionary,
    get_top_corpus_words,
    find_secrets,
    redact_secrets,
)
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    with_conflicting_columns,
)
from tests.support.data import assert_same_rows

HEX = "9f3c0a7be1d24458c6b0f19e7a"
ACCESS = "AKIA" + "MADEUP0FORTESTS1"
SECRETS = {
    f'é\N{EAR OF MAIZE} API_key" = "{HEX}"': [("assign", HEX), ("hex", HEX)],
    f"{ACCESS} {ACCESS[:-1]} {HEX[:23]} token=short": [("access", ACCESS)],
    "password=changeme, paſſword=abcdefgh": [("assign", "changeme")],
    "token=secret=abcdef": [("assign", "secret=abcdef")],
    "The passphrase is k9#Vq2!xLp0z. The password is required.": [
        ("credential", "k9#Vq2!xLp0z")
    ],
    "pwd: your_password_here, pwd=qwerty123 pwd=xxxxxxxxxxxxxxxx": [],
    "the secret is marmalade": [],
    "db://me:Zk3$uw81Qe@host Bearer h7Gq0.Zt41xPm": [
        ("credential", "Zk3$uw81Qe"),
        ("credential", "h7Gq0.Zt41xPm"),
    ],
    f"{LONG_TEXT} secret:{'Ab' * 3000}": [("assign", "Ab" * 3000)],
}


@pytest.mark.parametrize(
    "value, patterns",
    [
        ("P@ssw0rd", ["word"]),
        ("nogard", ["word"]),
        ("Walrus1987-03-14", ["word", "date"]),
        ("zxcvbnmhellohellohello", ["keyboard", "repeat"]),
        ("mnopqrsX7#kadmin", ["sequence", "brute", "word"]),
        ("", []),
    ],
)
def test_segments_value_into_expected_patterns(value, patterns):
    assert [
        segment.pattern for segment in GuessModel(["walrus"]).segments(value)
    ] == patterns


@settings(deadline=None, derandomize=True)
@given(st.lists(st.sampled_from("pass word 1999 12 asd aa Z # İ".split()), max_size=7))
def test_segmentation_minimizes_guess_cost(parts):
    model, value = GuessModel(), "".join(parts)
    pattern_segments = list(model.proposals(value))

    @cache
    def min_cost_from(start):
        ends = range(start + 1, len(value) + 1)
        brute_force_segments = [
            Segment(start, e, "brute", (e - start) * brute_force_cost(value))
            for e in ends
        ]
        candidates = [
            segment
            for segment in pattern_segments + brute_force_segments
            if segment.start == start
        ]
        return min(
            (total_cost([s]) + min_cost_from(s.end) for s in candidates), default=0.0
        )

    segments = model.segments(value)
    assert "".join(value[segment.start : segment.end] for segment in segments) == value
    assert total_cost(segments) == pytest.approx(min_cost_from(0))


@pytest.fixture(scope="module")
def scanned(spark):
    docs = with_conflicting_columns(
        documents(spark, [*enumerate(SECRETS), *EDGE_CASE_ROWS])
    )
    return (
        find_secrets(docs, ["marmalade"])
        .withColumn("masked", redact_secrets("*"))
        .collect()
    )


def test_detects_secret_spans_without_false_positives(scanned):
    assert_same_rows(
        [row[:2] for row in scanned], [*enumerate(SECRETS), *EDGE_CASE_ROWS]
    )
    for row in scanned:
        detected = [
            (span.kind, row.text[span.start : span.end]) for span in row.secrets
        ]
        assert detected == SECRETS.get(row.text, [])


def test_guess_cost_distinguishes_weak_and_strong_secrets(scanned):
    costs = {
        row.text[s.start : s.end]: s.log10_guesses
        for row in scanned
        for s in row.secrets
    }
    assert costs["changeme"] < 2 and costs["Ab" * 3000] < 9 and costs[HEX] > 28


def test_redaction_masks_overlapping_secrets_once_and_preserves_other_text(scanned):
    for row in scanned:
        expected = row.text
        for _, value in SECRETS.get(row.text, []):
            expected = expected.replace(value, "*")
        assert row.masked == expected


def test_corpus_words_are_ranked_by_frequency(spark):
    docs = documents(spark, [(1, "B a b, b x1 x1 once"), (2, "b a é é"), (3, None)])
    assert get_top_corpus_words(docs) == ["b", "a", "é"]


def test_dictionary_join_matches_broadcast_lookup(spark_at_scale):
    texts = [*SECRETS, "marmalade walrus walrus admin " * 2, "token=W4lrus-edalamram"]
    docs = with_conflicting_columns(
        documents(spark_at_scale, [*enumerate(texts), *EDGE_CASE_ROWS])
    )
    top_words, rare_words = build_corpus_dictionary(docs, shared_words=3)
    columns = [f"`{name}`" for name in docs.columns]
    join_rows = (
        find_secrets(docs, top_words, rarer=rare_words).select(columns).collect()
    )
    broadcast_rows = (
        find_secrets(docs, get_top_corpus_words(docs)).select(columns).collect()
    )
    assert sorted(join_rows, key=str) == sorted(broadcast_rows, key=str)


def test_empty_input_returns_no_rows(spark):
    docs = documents(spark, [])
    assert find_secrets(docs, get_top_corpus_words(docs)).collect() == []
    top_words, rare_words = build_corpus_dictionary(docs)
    assert find_secrets(docs, top_words, rarer=rare_words).collect() == []


def random_base64(length):
    return base64.b64encode(random.Random(length).randbytes(length)).decode()[:length]


@pytest.mark.parametrize("length", [23, 24, 25, 48, 49, 97, 1000, 5003])
@pytest.mark.parametrize("times", [2, 5])
def test_repeating_a_substring_adds_little_guess_cost(length, times):
    single, repeated = (
        GuessModel().segments(f"#{random_base64(length) * n}%") for n in (1, times)
    )
    assert total_cost(repeated) < total_cost(single) + 3


def test_segmentation_peak_memory_is_bounded_per_character():
    model = GuessModel(map("".join, product("abcdefgh", repeat=2)))
    value = random_base64(100_000)
    tracemalloc.start()
    segments = model.segments(value)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert segments[-1].end == len(value) and peak_bytes < 50 * len(value)
