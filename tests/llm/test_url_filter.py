"""URL filtering applies rules first and falls back to the classifier. All test URLs are synthetic."""

import math
import random

import numpy as np
import pytest
from holdfast.llm.logistic import SparseFeatures, fit_logistic
from holdfast.llm.url_filter import classify_urls, train_url_model
from tests.llm.corpus import documents, with_conflicting_columns
from tests.support.data import assert_same_rows

COLUMNS = ("page_id", "url")
LABELLED = "url string, blocked boolean"
RULES = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow"}
EXPECTED_URL_PARTS = {
    "https://WWW.Example.com/en/A?x=/#y": (
        "www.example.com",
        "/en/A",
        "www.example.com/en/",
    ),
    "http://m.example.com/en/#top": ("m.example.com", "/en/", "example.com/en/"),
    "http://example.com/en/": ("example.com", "/en/", "example.com/en/"),
    "http://example.com/EN/": ("example.com", "/EN/", "com/"),
    "http://notexample.com/en/": ("notexample.com", "/en/", "com/"),
    "http://example.com?to=http://a.com/": ("example.com", "", None),
    "http://Éxample.com:80/en/\nx": ("Éxample.com:80", "/en/\nx", None),
    "://" + "a." * 200_000 + "com/": ("a." * 200_000 + "com", "/", "com/"),
    "example.com/en/": ("", "", None),
    "": ("", "", None),
    None: ("", "", None),
}


def generate_urls(count, seed):
    rng = random.Random(seed)
    for _ in range(count):
        blocked = rng.random() < 0.4
        parts = ["".join(rng.choices("bdfgklmnpr", k=6))] * 2
        topics = (
            ["casino", "pills", "betting"] if blocked else ["news", "garden", "wiki"]
        )
        parts[rng.randrange(2)] += rng.choice(topics)
        yield f"https://{parts[0]}.example.org/{parts[1]}/{rng.randrange(999)}", blocked


@pytest.fixture(scope="module")
def model(spark):
    rows = [*generate_urls(400, 0), (None, True), ("https://example.org/", None)]
    return train_url_model(spark.createDataFrame(rows * 2, LABELLED), max_examples=300)


def test_classifies_held_out_urls_accurately(spark, model):
    urls, labels = zip(*generate_urls(300, 1))
    predictions = classify_urls(
        documents(spark, list(enumerate(urls)), COLUMNS), model
    ).collect()
    assert (
        sum((row.verdict == "block") == labels[row.page_id] for row in predictions)
        >= 294
    )


@pytest.mark.parametrize("threshold, otherwise", [(0, "block"), (1, "allow")])
def test_longest_matching_rule_overrides_model(spark, model, threshold, otherwise):
    pages_df = with_conflicting_columns(
        documents(spark, [(None, url) for url in EXPECTED_URL_PARTS] * 2, COLUMNS)
    )
    classified_df = classify_urls(pages_df, model, RULES, threshold)
    assert_same_rows(
        classified_df.select("url", "host", "path", "rule", "verdict", "fitting"),
        [
            (url, *parts, RULES.get(parts[2], otherwise), "mine")
            for url, parts in EXPECTED_URL_PARTS.items()
        ]
        * 2,
    )


def test_empty_tables_block_nothing(spark):
    empty_model = train_url_model(spark.createDataFrame([], LABELLED))
    (row,) = classify_urls(
        documents(spark, [(1, "http://a.example/")], COLUMNS), empty_model
    ).collect()
    assert (row.verdict, row.block_score) == ("allow", 0.5)
    assert (
        classify_urls(documents(spark, [], COLUMNS), empty_model, RULES).collect() == []
    )


def test_fit_logistic_converges_to_minimum_loss():
    rng = np.random.default_rng(0)
    matrix = rng.normal(size=(300, 3))
    prior = np.array([1.0, 0.0, 0.0])
    features = SparseFeatures.dense(matrix)
    labels = rng.random(300) < features.probabilities(np.array([2.0, -1.0, 0.0]))
    weights = fit_logistic(features, labels, prior, penalty=0.5)
    gradient = matrix.T @ (features.probabilities(weights) - labels) + 0.5 * (
        weights - prior
    )
    assert np.abs(gradient).max() < 1e-6


def test_longer_host_breaks_ties_between_equal_length_rules(spark, model):
    pages_df = documents(spark, [(1, "http://a.test/b/c")], COLUMNS)
    for rules in {"test/b/": "block", "a.test/": "allow"}, {
        "a.test/": "allow",
        "test/b/": "block",
    }:
        assert classify_urls(pages_df, model, rules).first().rule == "a.test/"


def test_scores_match_reference_ngram_weight_sum(spark, model):
    def hash_ngram(ngram):
        value = int.from_bytes(ngram, "big")
        for shift, multiplier in (
            (30, 0xBF58476D1CE4E5B9),
            (27, 0x94D049BB133111EB),
            (31, 1),
        ):
            value = (value ^ value >> shift) * multiplier % 2**64
        return value % 2**16

    urls = [*dict(generate_urls(30, 2)), "http://É.TEST/É/Casino", "x", None]
    for row in classify_urls(
        documents(spark, list(enumerate(urls)), COLUMNS), model
    ).collect():
        logit = model.weights[-1]
        for prefix, part in (b"^", row.host), (b"~", row.path):
            text = prefix + part.encode().lower() + b"$"
            ngrams = [
                text[start : start + n]
                for n in (3, 4, 5)
                for start in range(len(text) - n + 1)
            ]
            logit += sum(
                model.weights[hash_ngram(prefix + g)] for g in ngrams
            ) / math.sqrt(3 * len(text))
        assert row.block_score == pytest.approx(1 / (1 + math.exp(-logit)))
