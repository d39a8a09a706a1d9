"""Toxicity scoring with fuzzy lexicon matching and context-aware weighting.

The lexicon is seeded with common insults and extended with words, in any language, that predict
toxicity in labelled documents. `abuse` uses it to extract features from a text, and a logistic
regression with four coefficients converts them to a probability.

The lexicon is never truncated. If it is too large for a task's memory, it stays in a table and
each text is joined to the entries that could match its words.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.llm import arrays
from holdfast.llm.abuse import AbuseAnalyzer, Lexicon, tokenize_text, undisguised
from holdfast.llm.frames import (
    broadcast_if_small,
    pack_record,
    unpack_record,
    valid_utf8_text,
)
from holdfast.llm.logistic import SparseFeatures, fit_logistic
from holdfast.llm.toxic_terms import (
    build_lexicon_entries,
    spelling_blocking_keys,
    compute_word_support,
)
from holdfast.operators.joins import lookup_join
from holdfast.sources.scratch import WorkingTable, materialize, scratch_scope

# Common English insults, and everyday words that are one edit away from one of them.
INSULTS = """
    asshole bastard bitch cretin dumbass idiot imbecile jackass loser moron scumbag stupid
""".split()
_HARMLESS_LOOKALIKES = """
    batch birch botch butch ditch hitch itch pitch witch bustard
    closer laser loner looser lose loses lover lower poser baron boron maroon mormon
""".split()

# Prior coefficients for the `evidence` features, used as is when there are no labels.
_PRIOR_COEFFICIENTS = (-4.0, 3.0, 3.0, -0.5)
_PRIOR_STRENGTH = 0.3
_CALIBRATION_FOLDS = 4
# Task memory per letter of a toxic term (one trie node) and per letter of a harmless word.
_TERM_LETTER_BYTES = 250
_HARMLESS_LETTER_BYTES = 12
_LEXICON_ENTRIES_SCHEMA = "array<struct<word string, weight double>>"


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon and its feature coefficients. The default model needs no training.

    If the lexicon is too large to send to every task, its entries are kept in the `stored` table.
    """

    lexicon: Lexicon = Lexicon(
        dict.fromkeys(INSULTS, 0.8), frozenset(_HARMLESS_LOOKALIKES)
    )
    coefficients: tuple[float, ...] = _PRIOR_COEFFICIENTS
    stored: DataFrame | None = None


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    seed_terms: Sequence[str] = tuple(INSULTS),
    max_labelled: int = 200_000,
    max_edits: int = 1,
    shared_bytes: int = 64 << 20,
) -> ToxicityModel:
    """Train a model on the texts in `docs` that `labels` (doc_id, toxic) marks as 1 or 0.

    At most `max_labelled` ids are sampled by lowest hash, with ties broken by lowest id. All terms
    and harmless words learned from the sample are kept. The lexicon is sent to every task if it
    fits in `shared_bytes` of memory and is joined otherwise. Both strategies give the same scores.

    Label rows with nulls are dropped, and an id with conflicting labels counts as toxic. Without
    labels, the model uses only the seed terms. Null texts are treated as empty, and texts are
    deduplicated per label. The coefficients are fitted on a held-out quarter of the documents,
    using a lexicon built from the rest, so that they reflect performance on unseen text.
    """

    def build_model(support: DataFrame, table: WorkingTable) -> ToxicityModel:
        entries = table.save(
            build_lexicon_entries(support, seed_terms, _HARMLESS_LOOKALIKES, max_edits)
        )
        bytes_per_letter = F.nvl2(
            "weight", F.lit(_TERM_LETTER_BYTES), F.lit(_HARMLESS_LETTER_BYTES)
        )
        (estimated_bytes,) = entries.agg(
            F.sum(F.length("word").cast("long") * bytes_per_letter)
        ).first()
        if (estimated_bytes or 0) > shared_bytes:
            return ToxicityModel(Lexicon({}, max_edits=max_edits), stored=entries)
        return ToxicityModel(Lexicon.of(entries.collect(), max_edits))

    doc_labels = labels.select("doc_id", F.col("toxic").cast("boolean")).dropna()
    doc_labels = doc_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    lexicon_table = WorkingTable()
    with scratch_scope():
        sample = materialize(
            doc_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labelled)
        )
        texts = docs.select("doc_id", valid_utf8_text().alias("text"))
        labelled = texts.join(broadcast_if_small(sample), "doc_id").select(
            "text", "toxic"
        )
        is_calibration = F.pmod(F.xxhash64("text"), F.lit(_CALIBRATION_FOLDS)) == 0
        examples = labelled.distinct().withColumn("calibrates", is_calibration)
        support = materialize(compute_word_support(examples))
        trial_model = build_model(support.filter("trial"), WorkingTable())
        coefficients = _fit_calibration(
            labelled.filter(is_calibration), trial_model, max_labelled
        )
        return replace(
            build_model(support.filter("NOT trial"), lexicon_table),
            coefficients=coefficients,
        )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel = ToxicityModel()
) -> DataFrame:
    """Add `score` (0 to 1), the matched `terms`, and the match counts `n_direct` and `n_quoted`.

    Scores depend only on the full text, so identical texts score the same regardless of id. A null
    or empty text has no matches and gets the model's baseline score. Empty input returns no rows.
    Other columns are kept unless a result column replaces them.
    """
    scored = _read(docs, model).select("record", "reading.*")
    return unpack_record(scored, "score", "terms", "n_direct", "n_quoted")


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows with a toxicity score below `threshold`, preserving the input schema."""
    return unpack_record(_read(docs, model).filter(F.col("reading.score") < threshold))


def _read(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Pack each row into a `record` struct and add its toxicity analysis as `reading`."""
    lexicon = model.lexicon
    coefficients = np.array(model.coefficients)

    @F.arrow_udf(
        "score double, terms array<string>, n_direct long, n_quoted long, evidence array<double>"
    )
    def analyze(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        analyzer = AbuseAnalyzer(lexicon)
        for texts, entries in batches:
            for chunk in arrays.slice_by_size(
                np.diff(arrays.to_byte_buffer(texts)[1]), arrays.CHUNK_BYTES
            ):
                if len(chunk_entries := entries[chunk].flatten()):
                    words, weights = (
                        column.to_pylist() for column in chunk_entries.flatten()
                    )
                    analyzer = AbuseAnalyzer(
                        Lexicon.of(zip(words, weights), lexicon.max_edits)
                    )
                yield _score_texts(analyzer, texts[chunk], coefficients)

    records = pack_record(
        docs, text=valid_utf8_text(), entries=F.lit(None).cast(_LEXICON_ENTRIES_SCHEMA)
    )
    if model.stored is not None:
        records = _join_lexicon_entries(
            records.drop("entries"), model.stored, lexicon.max_edits
        )
    return records.select("record", analyze("text", "entries").alias("reading"))


def _score_texts(
    analyzer: AbuseAnalyzer, texts: pa.Array, coefficients: np.ndarray
) -> pa.Array:
    terms, n_direct, n_quoted, evidence = zip(
        *map(analyzer.read, arrays.as_list(texts))
    )
    columns = {
        "score": SparseFeatures.dense(np.array(evidence)).probabilities(coefficients),
        "terms": pa.array(terms, pa.list_(pa.string())),
        "n_direct": pa.array(n_direct),
        "n_quoted": pa.array(n_quoted),
        "evidence": pa.array(evidence),
    }
    return pa.record_batch(columns).to_struct_array()


def _join_lexicon_entries(
    records: DataFrame, lexicon_df: DataFrame, max_edits: int
) -> DataFrame:
    """Add the stored lexicon `entries` that share a blocking key with any word in the text."""

    @F.arrow_udf("array<string>")
    def extract_spellings(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in arrays.iter_text_chunks(batches):
            token_sets = (set(tokenize_text(text)) for text in arrays.as_list(texts))
            spellings = (
                [*tokens.union(map(undisguised, tokens))] for tokens in token_sets
            )
            yield pa.array(spellings, pa.list_(pa.string()))

    def explode_keys(col_name: str) -> Column:
        return F.explode(spelling_blocking_keys(F.col(col_name), max_edits)).alias(
            "key"
        )

    with_row_ids = materialize(
        records.withColumn("row", F.monotonically_increasing_id())
    )
    doc_words = with_row_ids.select(
        "row", F.explode(extract_spellings("text")).alias("used")
    )
    candidates = lookup_join(
        doc_words.select("row", explode_keys("used")),
        lexicon_df.select("*", explode_keys("word")),
        "key",
        "inner",
    )
    entries_by_row = candidates.groupBy("row").agg(
        F.collect_set(F.struct("word", "weight")).alias("entries")
    )
    return with_row_ids.join(entries_by_row, "row", "left")


def _fit_calibration(
    examples: DataFrame, model: ToxicityModel, max_examples: int
) -> tuple[float, ...]:
    features = _read(examples, model).select(
        F.xxhash64("record.text").alias("hash"), "record.toxic", "reading.evidence"
    )
    _, toxic, evidence = (
        features.distinct()
        .orderBy("hash", "toxic")
        .limit(max_examples)
        .toArrow()
        .columns
    )
    matrix = (
        evidence.combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(_PRIOR_COEFFICIENTS))
    )
    labels = toxic.to_numpy()
    prior = np.array(_PRIOR_COEFFICIENTS)
    return tuple(
        fit_logistic(
            SparseFeatures.dense(matrix), labels, prior, _PRIOR_STRENGTH
        ).tolist()
    )
