"""Learn a lexicon of toxic terms and of the harmless words with similar spellings."""

from __future__ import annotations

import math
import zlib
from collections import Counter
from collections.abc import Iterator, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.llm import arrays
from holdfast.llm.abuse import tokenize_text
from holdfast.operators.joins import lookup_join, union_by_name
from holdfast.sources.scratch import materialize

_SEED_SUPPORT = 10
_LEAST_LIFT, _HALF_WEIGHT_LIFT = 25.0, 50.0
_PASSAGE_RADIUS = 3
_PASSAGE_HASH_MULTIPLIERS = arrays.splitmix64(
    np.arange(1, 2 * _PASSAGE_RADIUS + 2, dtype=np.uint64)
)
_COUNT_CHUNK_BYTES = 8 << 20
_KEY_PREFIX_LENGTH = 8
_OCCURRENCE_SCHEMA = pa.schema(
    {
        "word": pa.string(),
        "passage": pa.int64(),
        "clean": pa.int64(),
        "toxic": pa.int64(),
        "calibrates": pa.bool_(),
    }
)


def compute_word_support(examples: DataFrame) -> DataFrame:
    """Count `clean` and `toxic` texts per word in deduplicated `examples` (text, toxic, calibrates).

    A word's toxic count is capped at its number of distinct toxic passages (context windows), so
    near-duplicate texts do not inflate the counts of harmless words. Counts cover all examples,
    except in `trial` rows, which exclude the calibration set.
    """
    occurrences = examples.mapInArrow(
        _extract_occurrences,
        "word string, passage long, clean long, toxic long, calibrates boolean",
    )
    # Keep both sets of counts in one row until the end to reduce shuffle size.
    trial_cols = {
        f"trial_{c}": F.when(~F.col("calibrates"), F.col(c)) for c in ("clean", "toxic")
    }
    sums = (F.sum(name).alias(name) for name in ("clean", "toxic", *trial_cols))
    passage_counts = (
        occurrences.withColumns(trial_cols).groupBy("word", "passage").agg(*sums)
    )

    def aggregate_support(prefix: str) -> Column:
        clean = F.col(f"{prefix}clean")
        toxic = F.col(f"{prefix}toxic")
        num_passages = F.count(F.when(toxic.isNotNull(), F.col("passage")))
        return F.struct(
            F.lit(bool(prefix)).alias("trial"),
            F.sum(clean).alias("clean"),
            F.least(F.sum(toxic), num_passages).alias("toxic"),
        )

    word_totals = passage_counts.groupBy("word").agg(
        F.array(aggregate_support(""), aggregate_support("trial_")).alias("totals")
    )
    return word_totals.select("word", F.inline("totals")).filter("clean IS NOT NULL")


def build_lexicon_entries(
    support: DataFrame,
    seed_terms: Sequence[str],
    harmless_words: Sequence[str],
    max_edits: int,
) -> DataFrame:
    """Return each toxic term as (`word`, `weight`), plus similar harmless words with null weights.

    A word is harmless if it is not a toxic term and appears in `harmless_words` or a clean text.
    """

    def to_word_df(words: Sequence[str]) -> DataFrame:
        word_col = F.explode(F.lit(sorted(set(words))).cast("array<string>"))
        return support.sparkSession.range(1).select(word_col.alias("word"))

    terms = materialize(_terms(support, to_word_df(seed_terms)))
    blocking_keys = F.explode(spelling_blocking_keys(F.col("word"), max_edits)).alias(
        "key"
    )
    clean_words = union_by_name(
        [support.filter("clean > 0"), to_word_df(harmless_words)]
    ).select("word", blocking_keys)
    similar_words = lookup_join(
        clean_words, terms.select(blocking_keys).distinct(), "key", "left_semi"
    )
    return (
        union_by_name([terms, similar_words])
        .groupBy("word")
        .agg(F.max("weight").alias("weight"))
    )


def spelling_blocking_keys(word: Column, max_edits: int) -> Column:
    """Return the word's prefix with up to `max_edits` deletions. Words within that edit distance share a key."""

    def generate_deletions(key: Column) -> Column:
        def delete_char(index: Column) -> Column:
            return F.concat(F.left(key, index), F.substr(key, index + 2))

        return F.transform(F.sequence(F.lit(0), F.length(key)), delete_char)

    keys = F.array(F.substring(word, 1, _KEY_PREFIX_LENGTH))
    for _ in range(max_edits):
        keys = F.array_distinct(F.flatten(F.transform(keys, generate_deletions)))
    return keys


def _terms(support: DataFrame, seed_terms: DataFrame) -> DataFrame:
    """Select and weight words with high lift: their rate in toxic texts relative to clean texts.

    With many rare words, some appear only in toxic texts by chance. Non-seed words must therefore
    pass a significance test based on the Chernoff bound, with a threshold that keeps the expected
    number of false positives across the vocabulary below one.
    """
    totals = support.agg(F.sum("toxic"), F.sum("clean"), F.count("*"))
    toxic_total, clean_total, vocab_size = totals.first()
    clean_per_toxic = ((clean_total or 0) + 9_000) / ((toxic_total or 0) + 1_000)
    toxic = F.col("toxic")
    clean = F.col("clean")
    toxic_share = 1 / (1 + clean_per_toxic)

    def weighted_log_ratio(count: Column, expected_share: float) -> Column:
        return F.zeroifnull(
            count * F.ln(F.try_divide(count, (toxic + clean) * expected_share))
        )

    is_significant = weighted_log_ratio(toxic, toxic_share) + weighted_log_ratio(
        clean, 1 - toxic_share
    ) > math.log(max(vocab_size, 1))
    seed_support = union_by_name(
        [
            support.join(seed_terms, "word", "left_semi"),
            seed_terms.withColumns({"toxic": F.lit(_SEED_SUPPORT), "clean": F.lit(0)}),
        ]
    )
    candidates = union_by_name(
        [
            support.filter(is_significant).join(seed_terms, "word", "left_anti"),
            seed_support,
        ]
    )
    lift = F.sum(toxic) / (F.sum(clean) + 0.5) * clean_per_toxic
    high_lift_words = (
        candidates.groupBy("word")
        .agg(lift.alias("lift"))
        .filter(F.col("lift") >= _LEAST_LIFT)
    )
    return high_lift_words.selectExpr(
        "word", f"lift / (lift + {_HALF_WEIGHT_LIFT}) AS weight"
    )


def _extract_occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield clean and toxic document frequencies per word, plus passage hashes for toxic texts."""
    for batch in batches:
        for is_calibration in (False, True):
            fold = batch.filter(
                batch["calibrates"].to_numpy(zero_copy_only=False) == is_calibration
            )
            for is_toxic in (False, True):
                class_texts = fold["text"].filter(
                    fold["toxic"].to_numpy(zero_copy_only=False) == is_toxic
                )
                for texts in map(
                    arrays.as_list,
                    arrays.iter_text_chunks([class_texts], _COUNT_CHUNK_BYTES),
                ):
                    words, counts = _count_document_frequencies(texts)
                    yield _to_occurrence_batch(
                        words,
                        None,
                        counts * (not is_toxic),
                        counts * is_toxic,
                        is_calibration,
                    )
                    if is_toxic:
                        yield _to_occurrence_batch(
                            *_hash_word_passages(texts), 0, 0, is_calibration
                        )


def _to_occurrence_batch(words: pa.Array, *values: object) -> pa.RecordBatch:
    return pa.record_batch(
        [words, *(np.full(len(words), value) for value in values)], _OCCURRENCE_SCHEMA
    )


def _count_document_frequencies(texts: list[str]) -> tuple[pa.Array, np.ndarray]:
    counts = Counter(chain.from_iterable(set(tokenize_text(text)) for text in texts))
    words = list(filter(str.isalpha, counts))
    return pa.array(words, pa.string()), np.fromiter(map(counts.get, words), np.int64)


def _hash_word_passages(texts: list[str]) -> tuple[pa.Array, np.ndarray]:
    """Return each word occurrence and a hash of its passage, the token window centered on it."""
    padding = [""] * len(_PASSAGE_HASH_MULTIPLIERS)
    tokens = [
        *padding,
        *(token for text in texts for token in tokenize_text(text) + padding),
    ]
    token_hashes = np.fromiter(map(zlib.crc32, map(str.encode, tokens)), np.uint64)
    word_indices = np.flatnonzero(np.fromiter(map(str.isalpha, tokens), bool))
    passage_hashes = np.convolve(token_hashes, _PASSAGE_HASH_MULTIPLIERS, "same")[
        word_indices
    ].view(np.int64)
    return pa.array(tokens, pa.string()).take(word_indices), passage_hashes
