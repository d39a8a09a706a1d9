"""Classify URLs with rules, falling back to logistic regression on character n-grams."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.llm import arrays
from holdfast.llm.frames import ascii_lower, pack_record, unpack_record, text_or_empty
from holdfast.llm.logistic import SparseFeatures, fit_logistic

ALLOW, BLOCK = "allow", "block"

_HOST_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_NGRAM_SIZES = (3, 4, 5)
_CHUNK_BYTES = 1 << 18


@dataclass(frozen=True)
class UrlModel:
    """Logistic regression model with one weight per n-gram hash bucket, followed by the bias."""

    weights: np.ndarray

    def block_score(self, host: Column, path: Column) -> Column:
        """Return the probability that a URL with this host and path should be blocked."""
        weights = self.weights

        @F.arrow_udf("double")
        def score(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
            for hosts, paths in batches:
                sizes = pc.add(
                    pc.binary_length(hosts), pc.binary_length(paths)
                ).to_numpy()
                for chunk in arrays.slice_by_size(sizes, _CHUNK_BYTES):
                    features = _extract_ngram_features(
                        hosts[chunk], paths[chunk], len(weights) - 1
                    )
                    yield pa.array(features.probabilities(weights))

        return score(host, path)


def train_url_model(
    labelled: DataFrame,
    max_examples: int = 20_000,
    hash_bits: int = 16,
    penalty: float = 0.02,
) -> UrlModel:
    """Fit a model on the distinct rows of `labelled` (url, blocked) with balanced class weights.

    At most `max_examples` rows are sampled by lowest URL hash. Rows with nulls are dropped. With no
    training rows, every URL scores 0.5.
    """
    examples = (
        labelled.select("url", F.col("blocked").cast("boolean")).dropna().distinct()
    )
    sample = examples.orderBy(F.xxhash64("url"), "url", "blocked").limit(max_examples)
    table = sample.select(*_parse_host_and_path(), "blocked").toArrow()
    hosts, paths, blocked = (column.combine_chunks() for column in table.columns)
    features = _extract_ngram_features(hosts, paths, 1 << hash_bits)
    labels = blocked.to_numpy(zero_copy_only=False)
    prior = np.zeros((1 << hash_bits) + 1)
    return UrlModel(fit_logistic(features, labels, prior, penalty, balanced=True))


def classify_urls(
    pages: DataFrame,
    model: UrlModel,
    rules: Mapping[str, str] | None = None,
    threshold: float = 0.5,
) -> DataFrame:
    """Add the `host`, `path`, `rule`, `verdict` and `block_score` of each row's `url`.

    `rules` maps a host and path prefix, such as "example.com/en/", to "allow" or "block". A rule
    matches URLs with that path prefix on its host or any subdomain. The longest matching rule wins,
    with ties going to the longer host. If no rule matches, a score above `threshold` blocks the URL.

    The host runs from the first "://" to the next "/", "?" or "#", with A-Z lowercased, and the
    path continues up to "?" or "#". A null or empty URL, or one without "://", is scored with an
    empty host and path. URLs are never truncated, duplicate rows get the same verdict, and empty
    input returns no rows. Other columns are kept unless a result column replaces them.
    """
    host, path = _parse_host_and_path()
    parsed = pack_record(pages, host=host, path=path)
    matched_rule = _match_longest_rule(F.col("host"), F.col("path"), rules or {})
    scored = parsed.withColumns(
        {
            "fitting": matched_rule,
            "block_score": model.block_score(F.col("host"), F.col("path")),
        }
    )
    model_verdict = F.when(F.col("block_score") > threshold, BLOCK).otherwise(ALLOW)
    classified = scored.withColumns(
        {
            "rule": F.col("fitting.rule"),
            "verdict": F.coalesce("fitting.verdict", model_verdict),
        }
    )
    return unpack_record(classified, "host", "path", "rule", "verdict", "block_score")


def _parse_host_and_path() -> tuple[Column, Column]:
    host, path = (
        F.regexp_extract(text_or_empty("url"), _HOST_PATH_PATTERN, group)
        for group in (1, 2)
    )
    return ascii_lower(host).alias("host"), path.alias("path")


def _match_longest_rule(host: Column, path: Column, rules: Mapping[str, str]) -> Column:
    if not set(rules.values()) <= {ALLOW, BLOCK}:
        raise ValueError(f"A rule's verdict is {ALLOW!r} or {BLOCK!r}.")

    def to_string_array(values: list[str]) -> Column:
        return F.lit(values).cast("array<string>")

    sorted_rules = sorted(
        rules, key=lambda rule: (-len(rule), -len(rule.partition("/")[0]))
    )
    rule_structs = F.arrays_zip(
        to_string_array(sorted_rules).alias("rule"),
        to_string_array([rules[rule] for rule in sorted_rules]).alias("verdict"),
        to_string_array(
            ["." + rule.partition("/")[0].lower() for rule in sorted_rules]
        ).alias("domain"),
        to_string_array(
            ["".join(rule.partition("/")[1:]) for rule in sorted_rules]
        ).alias("path"),
    )
    dotted_host = F.concat(F.lit("."), host)
    matches = F.filter(
        rule_structs,
        lambda r: dotted_host.endswith(r["domain"]) & path.startswith(r["path"]),
    )
    return F.get(matches, 0)


def _extract_ngram_features(
    hosts: pa.Array, paths: pa.Array, num_buckets: int
) -> SparseFeatures:
    """Hash host and path n-grams with boundary markers, normalize by length and add a bias term."""
    num_rows = len(hosts)
    entries = [(np.arange(num_rows), np.full(num_rows, num_buckets), np.ones(num_rows))]
    for marker, component in (("^", hosts), ("~", paths)):
        padded = pc.binary_join_element_wise(
            marker, pc.ascii_lower(component.cast(pa.string())), "$", ""
        )
        data, offsets = arrays.to_byte_buffer(padded)
        lengths = np.diff(offsets)
        scale = 1 / np.sqrt(lengths * len(_NGRAM_SIZES))
        for size in _NGRAM_SIZES:
            ngram_counts = np.maximum(lengths - size + 1, 0)
            starts = arrays.concat_ranges(offsets[:-1], ngram_counts)
            packed_ngrams = np.full(len(starts), ord(marker), np.uint64)
            for shift in range(size):
                packed_ngrams = packed_ngrams << np.uint64(8) | data[starts + shift]
            buckets = (
                arrays.splitmix64(packed_ngrams) % np.uint64(num_buckets)
            ).astype(np.int64)
            entries.append(
                (
                    np.repeat(np.arange(num_rows), ngram_counts),
                    buckets,
                    np.repeat(scale, ngram_counts),
                )
            )
    return SparseFeatures(num_rows, *map(np.concatenate, zip(*entries)))
