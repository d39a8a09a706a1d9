"""Detect secrets using fixed patterns and the guess cost of values in credential contexts.

Fixed pattern matches are always reported. Looser contexts, such as "the passphrase is ...", are
followed by ordinary words and placeholders as often as by secrets, so those values are reported only
if they are hard to guess for an attacker who knows the corpus vocabulary. The most frequent words
are broadcast, and the rest are looked up with a join.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.llm import arrays
from holdfast.llm.frames import (
    pack_record,
    add_running_total,
    unpack_record,
    valid_utf8_text,
)
from holdfast.llm.guess_cost import (
    COMMON_PASSWORDS,
    GuessModel,
    total_cost,
    normalize_leetspeak,
)
from holdfast.llm.vocabulary import get_top_words, count_words
from holdfast.operators.joins import lookup_join
from holdfast.session import get_shuffle_partitions
from holdfast.sources.scratch import materialize

# Maps each kind to a regex that captures the secret, and the secret's minimum length.
FIXED_SECRET_PATTERNS = {
    "assign": (
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 20),
    "hex": (r"([0-9a-f]{24,})", 24),
}
GENERIC_SECRET_KIND = "credential"

# Credential names, and the contexts in which a value follows one.
_CREDENTIAL_NAME_PATTERN = (
    r"(?i:pass(?:word|wd|phrase|code)|pwd|secret|token|credentials?"
    r"|(?:api|access|secret|private|auth)[_ -]?key)"
)
_CREDENTIAL_VALUE_PATTERN = r"""([^\s"'<>,;]*[^\s"'<>,;.)])"""
_CONTEXT_PATTERNS = (
    rf"""{_CREDENTIAL_NAME_PATTERN}["']? *(?:=>|:=|[:=]) *["']?{_CREDENTIAL_VALUE_PATTERN}""",
    rf"""{_CREDENTIAL_NAME_PATTERN}["']? *(?:=>|:=|[:=]) *"([^"\n]+)\"""",
    rf"""{_CREDENTIAL_NAME_PATTERN} (?:is|was):? +["']?{_CREDENTIAL_VALUE_PATTERN}""",
    rf"""--{_CREDENTIAL_NAME_PATTERN} +["']?{_CREDENTIAL_VALUE_PATTERN}""",
    rf"""\b(?:Bearer|Authorization: Basic) +{_CREDENTIAL_VALUE_PATTERN}""",
    r"://[^\s/:@]+:([^\s/@]+)@",
)
_PREFILTER_PATTERN = "|".join(
    [*(pattern for pattern, _ in FIXED_SECRET_PATTERNS.values()), *_CONTEXT_PATTERNS]
)
# Words are joined on their prefix. Values are split into chunks that overlap by the prefix length.
_ANCHOR_LETTERS, _STRETCH_LETTERS = 8, 64
_SPAN_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "log10_guesses": pa.float64(),
        "patterns": pa.string(),
        "match_start": pa.int64(),
    }
)


def get_top_corpus_words(docs: DataFrame, limit: int = 50_000) -> list[str]:
    """Return the `limit` most frequent alphabetic words in the corpus, in an attacker's guess order."""
    return _collect_top_words(_count_repeated_plain_words(docs), limit)


def build_corpus_dictionary(
    docs: DataFrame, shared_words: int = 50_000
) -> tuple[list[str], DataFrame]:
    """Return repeated alphabetic words as a list of top words and a (word, rank) table of the rest.

    A rare word is excluded if it appears only as a value in credential contexts, so that a
    duplicated secret is not mistaken for an ordinary word.
    """
    counts_df = materialize(_count_repeated_plain_words(docs))
    top_words = _collect_top_words(counts_df, shared_words)
    known_words = pa.table({"word": sorted({*COMMON_PASSWORDS, *top_words})})
    rare_df = counts_df.join(
        F.broadcast(docs.sparkSession.createDataFrame(known_words)), "word", "left_anti"
    )
    sort_cols = [F.desc("uses"), "word"]
    partitioned_df = rare_df.repartitionByRange(
        get_shuffle_partitions(docs.sparkSession), *sort_cols
    )
    blocks_df = materialize(partitioned_df.withColumn("block", F.spark_partition_id()))
    ranked_df = add_running_total(blocks_df, [], sort_cols, F.lit(1), "before")
    value_counts_df = count_words(
        docs.select(_extract_standalone_values(valid_utf8_text()).alias("text"))
    )
    joined_df = ranked_df.join(
        value_counts_df.withColumnRenamed("uses", "as_value"), "word", "left"
    )
    dictionary_df = joined_df.filter(F.col("uses") > F.coalesce("as_value", F.lit(0)))
    rank = (F.col("before") + len(known_words) + 1).alias("rank")
    return top_words, materialize(dictionary_df.select("word", rank))


def find_secrets(
    docs: DataFrame,
    words: Sequence[str] = (),
    min_cost: float = 8.0,
    rarer: DataFrame | None = None,
) -> DataFrame:
    """Add `secrets`: an array of (kind, start, end, log10_guesses, patterns, match_start) structs.

    Spans are sorted by start and cover only the value, in code points with an exclusive end.
    `match_start` is the start of the full match for a fixed pattern, which for an assignment is its
    name; for other kinds it equals start. `patterns` describes the value's lowest-cost segmentation,
    such as "word+date". All `FIXED_SECRET_PATTERNS` matches are reported and may overlap. Any other
    value in a credential context is reported as a "credential" if it takes at least 10**`min_cost`
    guesses, with `words` as the attacker's dictionary. The optional `rarer` table (word, rank)
    extends that dictionary; passing it causes `docs` to be read twice.

    Null or empty text has no secrets; all other text is scanned in full. Values, words and repeated
    units are scored without truncation. Rows are processed independently, so ids and duplicates do
    not matter. Empty input returns no rows. Other columns are preserved, except an existing `secrets`.
    """
    broadcast_words = docs.sparkSession.sparkContext.broadcast(list(words))

    @F.arrow_udf(
        "array<struct<kind string, start long, end long, log10_guesses double, patterns string, "
        "match_start long>>"
    )
    def scan(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        model = GuessModel(broadcast_words.value)
        for texts, ranks in batches:
            spans_by_row = [[] for _ in range(len(texts))]
            for row in np.flatnonzero(
                pc.match_substring_regex(texts, _PREFILTER_PATTERN)
            ):
                word_ranks = {
                    entry["word"]: entry["rank"] for entry in ranks[row].as_py() or ()
                }
                spans_by_row[row] = _spans(
                    texts[row].as_py(), model.knowing(word_ranks), min_cost
                )
            yield pa.array(spans_by_row, pa.list_(_SPAN_TYPE))

    null_ranks = F.lit(None).cast("array<struct<word string, rank long>>")
    if rarer is None:
        return docs.withColumn("secrets", scan(valid_utf8_text(), null_ranks))
    packed_df = pack_record(docs, text=valid_utf8_text())
    candidates_df = docs.filter(_matches_prefilter(valid_utf8_text()))
    indexed_df = materialize(
        pack_record(
            candidates_df, row=F.monotonically_increasing_id(), text=valid_utf8_text()
        )
    )
    ranks_df = _lookup_rare_word_ranks(indexed_df, rarer)
    scanned_df = indexed_df.join(ranks_df, "row", "left").withColumn(
        "secrets", scan("text", "ranks")
    )
    unmatched_df = packed_df.filter(~_matches_prefilter(F.col("text"))).withColumn(
        "secrets", F.array()
    )
    return unpack_record(scanned_df, "secrets").union(
        unpack_record(unmatched_df, "secrets")
    )


def redact_secrets(mask: str = "[SECRET]") -> Column:
    """Return `text` with the spans from `find_secrets` masked. Overlapping spans share one mask."""

    def mask_span(acc: Column, span: Column) -> Column:
        gap_text = F.substring("text", acc["end"] + 1, span["start"] - acc["end"])
        suffix = F.when(
            span["start"] >= acc["end"], F.concat(gap_text, F.lit(mask))
        ).otherwise("")
        end = F.greatest(acc["end"], span["end"])
        return F.struct(F.concat(acc["text"], suffix).alias("text"), end.alias("end"))

    def append_tail(acc: Column) -> Column:
        return F.concat(acc["text"], F.substr("text", acc["end"] + 1))

    initial = F.struct(F.lit("").alias("text"), F.lit(0).cast("long").alias("end"))
    return F.aggregate("secrets", initial, mask_span, append_tail)


def _count_repeated_plain_words(docs: DataFrame) -> DataFrame:
    return count_words(docs).filter(
        F.col("word").rlike(r"^\p{L}+$") & (F.col("uses") > 1)
    )


def _collect_top_words(counts_df: DataFrame, limit: int) -> list[str]:
    return arrays.as_list(get_top_words(counts_df, limit)["word"].combine_chunks())


def _matches_prefilter(text: Column) -> Column:
    @F.arrow_udf("boolean")
    def has_candidate(texts: pa.Array) -> pa.Array:
        return pc.match_substring_regex(texts, _PREFILTER_PATTERN)

    return has_candidate(text)


def _extract_standalone_values(text: Column) -> Column:
    """Extract the whitespace-delimited values in credential contexts into a single string."""

    @F.arrow_udf("string")
    def extract_values(texts: pa.Array) -> pa.Array:
        values_by_row = [""] * len(texts)
        for row in np.flatnonzero(pc.match_substring_regex(texts, _PREFILTER_PATTERN)):
            padded = f" {texts[row].as_py()} "
            # Include adjacent characters so a value counts as a plain word only if both are whitespace.
            spans = {
                (start - 1, end + 1)
                for _, start, end, _ in _find_candidate_spans(padded)
            }
            values_by_row[row] = " ".join(padded[start:end] for start, end in spans)
        return pa.array(values_by_row, pa.string())

    return extract_values(text)


def _lookup_rare_word_ranks(indexed_df: DataFrame, rarer: DataFrame) -> DataFrame:
    """Collect, per `row`, the `ranks` of words whose prefix or reversed suffix occurs in a value."""

    def chunk_values(text: str) -> list[str]:
        values = {
            normalize_leetspeak(text[start:end])
            for _, start, end, _ in _find_candidate_spans(text)
        }
        runs = (
            match[0]
            for value in values
            for match in re.finditer(r"[^\W\d_]{2,}", value)
        )
        step = _STRETCH_LETTERS - _ANCHOR_LETTERS
        return list(
            {
                run[i : i + _STRETCH_LETTERS]
                for run in runs
                for i in range(0, len(run), step)
            }
        )

    @F.arrow_udf("array<string>")
    def extract_chunks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in arrays.iter_text_chunks(batches):
            yield pa.array(
                map(chunk_values, arrays.as_list(texts)), pa.list_(pa.string())
            )

    lookup_keys_df = (
        indexed_df.select(
            "row", F.explode_outer(extract_chunks("text")).alias("stretch")
        )
        .filter("length(stretch) > 1")
        .selectExpr("*", "explode(sequence(1, length(stretch) - 1)) AS start")
        .selectExpr("row", f"substring(stretch, start, {_ANCHOR_LETTERS}) AS letters")
        .selectExpr("*", "explode(sequence(2, length(letters))) AS length")
        .selectExpr("row", "left(letters, length) AS anchor")
    )
    prefixes = (
        F.substring(word, 1, _ANCHOR_LETTERS)
        for word in (F.col("word"), F.reverse("word"))
    )
    matched_df = lookup_join(
        lookup_keys_df,
        rarer.withColumn("anchor", F.explode(F.array(*prefixes))),
        "anchor",
        "inner",
    )
    return matched_df.groupBy("row").agg(
        F.collect_set(F.struct("word", "rank")).alias("ranks")
    )


def _find_candidate_spans(text: str) -> list[tuple[str, int, int, int]]:
    """Return (kind, start, end, match_start) for fixed matches, then for values in other contexts."""
    fixed_spans = [
        (kind, *match.span(1), match.start())
        for kind, (pattern, min_length) in FIXED_SECRET_PATTERNS.items()
        for match in re.finditer(pattern, text, re.ASCII)
        if len(match[1]) >= min_length
    ]
    context_spans = {
        m.span(1)
        for pattern in _CONTEXT_PATTERNS
        for m in re.finditer(pattern, text, re.ASCII)
    }
    generic_spans = sorted(
        context_spans - {(start, end) for _, start, end, _ in fixed_spans}
    )
    return fixed_spans + [
        (GENERIC_SECRET_KIND, start, end, start) for start, end in generic_spans
    ]


def _spans(text: str, model: GuessModel, min_cost: float) -> list[tuple]:
    def score_span(kind: str, start: int, end: int, match_start: int) -> tuple:
        segments = model.segments(text[start:end])
        patterns = "+".join(segment.pattern for segment in segments)
        return kind, start, end, total_cost(segments), patterns, match_start

    spans = (score_span(*candidate) for candidate in _find_candidate_spans(text))
    secret_spans = (
        span for span in spans if span[0] != GENERIC_SECRET_KIND or span[3] >= min_cost
    )
    return sorted(secret_spans, key=lambda span: span[1])
