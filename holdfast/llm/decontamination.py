"""Detect benchmark passages in documents using a prefix-filtered set join.

A passage is a set of word shingles, ordered by ascending corpus frequency. Any text span that
contains k of its n shingles must contain one of the first n - k + 1, so only that prefix is joined
with the documents (Chaudhuri, Ganti and Kaushik, 2006). Length and position filters then select
passage-sized candidate windows around each match, which are verified against the actual words.
Hashes are used only for candidate generation.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from holdfast.llm.frames import (
    ascii_lower,
    broadcast_if_small,
    pack_record,
    record_key,
    unpack_record,
    text_or_empty,
)
from holdfast.operators.joins import lookup_join
from holdfast.sources.scratch import materialize

# A word is a run of digits, lowercase letters and non-ASCII characters.
_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


@dataclass(frozen=True)
class ContaminationRule:
    """Matching criteria for benchmark contamination.

    Each run of `window_words` consecutive words in a benchmark item is a passage. The whole item is
    one passage if it is shorter or `window_words` is None. A passage matches where it occurs
    verbatim or, if `min_containment` is set, where a window of the same length contains at least
    that fraction of its shingles.
    """

    window_words: int | None = 10
    shingle_words: int = 4
    min_containment: float | None = None

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or (
            self.window_words is not None and self.window_words < 1
        ):
            raise ValueError("Windows and shingles need at least one word.")
        if self.min_containment is not None and not 0 < self.min_containment <= 1:
            raise ValueError("min_containment must be above 0 and at most 1.")


@dataclass(frozen=True)
class ContaminationResult:
    """Locations of matched passages. `key` is a hash of a document's id and text.

    `documents` has key, doc_id and n_words for every input row. `windows` has key, doc_id, passage,
    start (a zero-based word offset), length and containment. `items` has passage and item_id.
    """

    documents: DataFrame
    windows: DataFrame
    items: DataFrame

    def per_document(self) -> DataFrame:
        """Return each document's `n_words`, contaminated word count `n_hit` and sorted `item_ids`."""
        hit_positions = F.sequence("start", F.col("start") + F.col("length") - 1)
        hit_count = F.size(F.array_distinct(F.flatten(F.collect_set(hit_positions))))
        hit_counts = self.windows.groupBy("key").agg(hit_count.alias("n_hit"))
        matches = (
            self.windows.select("key", "passage").distinct().join(self.items, "passage")
        )
        items = matches.groupBy("key").agg(
            F.sort_array(F.collect_set("item_id")).alias("item_ids")
        )
        return lookup_join(self.documents, hit_counts.join(items, "key"), "key").select(
            "doc_id",
            F.col("n_words").cast("long"),
            F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
            F.coalesce("item_ids", F.array()).alias("item_ids"),
        )


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule = ContaminationRule()
) -> ContaminationResult:
    """Find every window in `docs` that matches a passage from `benchmark` (item_id, text).

    Matching ignores ASCII case and punctuation, and texts are never truncated. Null and empty texts
    have no words, so they never match, either as documents or as items. Rows with null or duplicate
    ids each get their own result. An item with a null id flags words but is omitted from
    `item_ids`. An empty benchmark produces no matches. Other columns are ignored.
    """
    item_passages = materialize(_extract_passages(benchmark, rule))
    passages = item_passages.drop("item_id").dropDuplicates(["passage"])
    tokens = materialize(_hash_passage_shingles(passages, rule))
    doc_shingles = materialize(_scan_matching_shingles(docs, tokens))
    postings = doc_shingles.filter("known").select(
        "key", "n_words", "position", "token"
    )
    candidates = materialize(
        _find_candidate_windows(
            postings, _select_prefix_tokens(tokens, postings, rule), rule
        )
    )
    return ContaminationResult(
        documents=doc_shingles.filter("opens").select("key", "doc_id", "n_words"),
        windows=materialize(_verify_candidates(docs, candidates, passages, rule)),
        items=item_passages.select("passage", "item_id").distinct(),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule = ContaminationRule()
) -> DataFrame:
    """Drop the rows flagged by `find_contamination`, preserving all columns."""
    flagged_keys = materialize(
        find_contamination(docs, benchmark, rule).windows.select("key").distinct()
    )
    keyed_docs = pack_record(docs, key=record_key())
    return unpack_record(
        keyed_docs.join(broadcast_if_small(flagged_keys), "key", "left_anti")
    )


def _words() -> Column:
    return F.regexp_extract_all(ascii_lower(text_or_empty()), F.lit(_WORD_PATTERN), 0)


def _word_ngrams(words: Column, length: Column) -> Column:
    """Return all n-grams of `length` words. A shorter input is returned as a single n-gram."""
    starts = F.sequence(F.lit(1), F.greatest(F.size(words) - length + 1, F.lit(1)))
    return F.transform(starts, lambda start: F.slice(words, start, length))


def _extract_passages(benchmark: DataFrame, rule: ContaminationRule) -> DataFrame:
    items = benchmark.select("item_id", _words().alias("words")).filter(
        F.size("words") > 0
    )
    length = F.size("words") if rule.window_words is None else F.lit(rule.window_words)
    passages = items.select(
        "item_id", F.explode(_word_ngrams(F.col("words"), length)).alias("wording")
    )
    return passages.withColumn(
        "passage", F.unhex(F.sha2(F.array_join("wording", " "), 256))
    )


def _hash_passage_shingles(passages: DataFrame, rule: ContaminationRule) -> DataFrame:
    """Return the hash (`token`) and first `offset` of each distinct shingle in each passage."""
    shingles = _word_ngrams(F.col("wording"), F.lit(rule.shingle_words))
    exploded = passages.select(
        "passage",
        F.size("wording").alias("length"),
        F.posexplode(shingles).alias("at", "shingle"),
    )
    distinct = exploded.groupBy("passage", "length", "shingle").agg(
        F.min("at").alias("offset")
    )
    token_columns = {"token": F.xxhash64("shingle"), "width": F.size("shingle")}
    return distinct.withColumns(token_columns).drop("shingle")


def _scan_matching_shingles(docs: DataFrame, tokens: DataFrame) -> DataFrame:
    """Scan the documents once, keeping shingles that occur in the benchmark (flagged `known`).

    Each document's first row (flagged `opens`) is also kept, to avoid a second pass for word counts.
    """
    widths = sorted(
        width for (width,) in tokens.select("width").distinct().collect()
    ) or [1]
    vocabulary = materialize(
        tokens.select("token", F.lit(True).alias("known")).distinct()
    )
    tokenized = docs.select(
        record_key().alias("key"), "doc_id", _words().alias("words")
    )
    shifted = [
        F.slice("words", i + 1, F.size("words")).alias(f"w{i}")
        for i in range(widths[-1])
    ]
    exploded = tokenized.select(
        "key",
        "doc_id",
        F.size("words").alias("n_words"),
        F.posexplode_outer(F.arrays_zip(*shifted)).alias("position", "run"),
    )
    hashes = [F.xxhash64(*(f"run.w{i}" for i in range(width))) for width in widths]
    hashed = exploded.select(
        "*", F.posexplode_outer(F.array(*hashes)).alias("variant", "token")
    )
    is_first = (F.coalesce("position", F.lit(0)) == 0) & (F.col("variant") == 0)
    shingles = hashed.select(
        "key", "doc_id", "n_words", "position", "token", is_first.alias("opens")
    )
    return shingles.join(broadcast_if_small(vocabulary), "token", "left").filter(
        "opens OR known"
    )


def _min_required_shingles(n_shingles: Column, rule: ContaminationRule) -> Column:
    """Return how many of a passage's distinct shingles a window must contain to match."""
    return F.ceil(n_shingles * F.lit(rule.min_containment or 1).cast("decimal(10, 9)"))


def _select_prefix_tokens(
    tokens: DataFrame, postings: DataFrame, rule: ContaminationRule
) -> DataFrame:
    """Select each passage's rarest tokens. Any matching window must contain at least one."""
    token_counts = lookup_join(tokens, postings.groupBy("token").count(), "token")
    passage_window = Window.partitionBy("passage")
    rank = F.row_number().over(
        passage_window.orderBy(F.asc_nulls_first("count"), "token", "offset")
    )
    n_shingles = F.count("*").over(passage_window)
    ranked = token_counts.withColumn(
        "in_prefix", rank <= n_shingles - _min_required_shingles(n_shingles, rule) + 1
    )
    return ranked.filter("in_prefix AND count > 0").drop("in_prefix", "count")


def _find_candidate_windows(
    postings: DataFrame, prefixes: DataFrame, rule: ContaminationRule
) -> DataFrame:
    """Return the windows around prefix token matches that pass the length and position filters."""
    matches = postings.join(prefixes, "token").filter("n_words >= length")
    if rule.min_containment is None:
        min_start = max_start = F.col("position") - F.col("offset")
    else:
        min_start = F.col("position") + F.col("width") - F.col("length")
        max_start = F.col("position")
    min_start = F.greatest(min_start, F.lit(0))
    max_start = F.least(max_start, F.col("n_words") - F.col("length"))
    starts = F.explode(F.sequence(min_start, max_start)).alias("start")
    return (
        matches.filter(min_start <= max_start)
        .select("key", "passage", "length", starts)
        .distinct()
    )


def _verify_candidates(
    docs: DataFrame, candidates: DataFrame, passages: DataFrame, rule: ContaminationRule
) -> DataFrame:
    """Extract the words of each candidate window and keep the windows that match their passage."""
    spans = candidates.groupBy("key").agg(
        F.collect_set(F.struct("start", "length")).alias("cuts")
    )
    candidate_keys = broadcast_if_small(
        materialize(candidates.select("key").distinct())
    )
    keyed_docs = docs.select(record_key().alias("key"), "doc_id", "text")
    candidate_docs = keyed_docs.join(candidate_keys, "key", "left_semi").join(
        spans, "key"
    )
    tokenized = candidate_docs.select("key", "doc_id", "cuts", _words().alias("words"))

    def add_window_words(span: Column) -> Column:
        return span.withField(
            "window", F.slice("words", span["start"] + 1, span["length"])
        )

    window_keys = ["key", "start", "length"]
    exploded_spans = F.inline_outer(F.transform("cuts", add_window_words))
    windows = tokenized.select("key", "doc_id", exploded_spans).dropDuplicates(
        window_keys
    )
    pairs = lookup_join(windows.join(candidates, window_keys), passages, "passage")
    passage_shingles = F.array_distinct(
        _word_ngrams(F.col("wording"), F.lit(rule.shingle_words))
    )
    overlap = F.size(
        F.array_intersect(
            passage_shingles, _word_ngrams(F.col("window"), F.lit(rule.shingle_words))
        )
    )
    is_match = overlap >= _min_required_shingles(F.size(passage_shingles), rule)
    if rule.min_containment is None:
        is_match &= F.col("window") == F.col("wording")
    containment = (overlap / F.size(passage_shingles)).alias("containment")
    return pairs.filter(is_match).select(
        "key", "doc_id", "passage", "start", "length", containment
    )
