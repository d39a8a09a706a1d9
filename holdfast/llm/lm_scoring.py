"""Score documents with a context-mixing language model and an exact unigram baseline.

The models use exact byte n-gram and word counts over all training documents, stored in distributed
tables that grow with the corpus. Scoring broadcasts only the most frequent contexts and words, and
looks up the rest with a join. Each context is fetched once per block of documents.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.llm import arrays
from holdfast.llm.context_mixing import (
    MIN_CONTEXT_COUNT,
    CELLS_PER_ROW,
    ContextTable,
    MixerSettings,
    find_missing_contexts,
    iter_cell_counts,
    compute_coding_bits,
    count_ngrams,
    counts_to_log_odds,
)
from holdfast.llm.frames import valid_utf8_text
from holdfast.llm.vocabulary import get_top_words, count_words
from holdfast.operators.joins import lookup_join
from holdfast.session import get_shuffle_partitions
from holdfast.sources.scratch import materialize

_METRICS_SCHEMA = "bits double, bytes long, words long, common long, common_logs double, rare array<string>"
_SCORING_BLOCK_BYTES = 3 << 20
_LOG_FIXED_POINT_SCALE = float(1 << 32)


@dataclass(frozen=True)
class LanguageModel:
    """A trained model: n-gram counts (`grams`), their contexts, the `vocabulary` and totals.

    `table` holds the most frequent contexts, and `rarer` any others that meet the minimum count.
    `tokens` and `distinct` count both words and the end-of-document token.
    """

    settings: MixerSettings
    grams: DataFrame
    table: ContextTable
    rarer: DataFrame | None
    vocabulary: DataFrame
    documents: int
    tokens: int
    distinct: int


def train_model(
    docs: DataFrame, settings: MixerSettings = MixerSettings()
) -> LanguageModel:
    """Train a model by counting the byte contexts and words in `docs`, with A-Z lowercased.

    `settings.table_bits` limits the size of the broadcast table (72 bytes per row) and does not
    affect scores. Duplicate rows are each counted, and null text is treated as empty. With no
    training documents, every bit has an initial probability of 0.5.
    """
    texts = docs.select(valid_utf8_text().alias("text"))
    vocabulary = materialize(count_words(texts))
    n_words, n_distinct = vocabulary.agg(F.sum("uses"), F.count("*")).first()
    n_docs = docs.count()
    totals = n_docs, (n_words or 0) + n_docs, n_distinct + (n_docs > 0)
    ngrams = materialize(_aggregate_ngram_counts(texts, settings))
    contexts = materialize(_build_frequent_contexts(ngrams, settings))
    table, rare_contexts = _split_contexts(contexts, 1 << settings.table_bits)
    return LanguageModel(settings, ngrams, table, rare_contexts, vocabulary, *totals)


def score_documents(
    docs: DataFrame, model: LanguageModel, shared_words: int = 200_000
) -> DataFrame:
    """Return doc_id, n_tokens, n_known, base_score, score and bits_per_byte for each document.

    `score` is the log10 probability of the lowercased text under context mixing. `bits_per_byte`
    is its coding cost per byte, counting the end-of-document token. `base_score` is the log10
    probability of its words and end token under a unigram model with add-one smoothing, and
    `n_known` counts the tokens seen in training. Null or empty text has only the end token.
    Rows are scored independently, whatever their length, even with null or duplicate ids. Other
    columns are ignored. `shared_words` is the number of words to broadcast and does not affect
    the result.
    """
    metrics = _compute_text_metrics(
        docs.select("doc_id", valid_utf8_text().alias("text")), model, shared_words
    )
    indexed = materialize(metrics.withColumn("row", F.monotonically_increasing_id()))
    rare_words = indexed.select("row", F.explode("rare").alias("word")).join(
        model.vocabulary, "word"
    )
    # Sum in fixed point: integer addition is order-independent, so reruns are bit-identical.
    log_sum = (
        F.sum(F.rint(F.log10(F.col("uses") + 1) * _LOG_FIXED_POINT_SCALE).cast("long"))
        / _LOG_FIXED_POINT_SCALE
    )
    rare_stats = rare_words.groupBy("row").agg(
        F.count("*").alias("rare_known"), log_sum.alias("rare_logs")
    )
    joined = (
        indexed.drop("rare")
        .join(rare_stats, "row", "left")
        .fillna(0, ["rare_known", "rare_logs"])
    )
    n_tokens = F.col("words") + 1
    log_numerator = (
        F.col("common_logs") + F.col("rare_logs") + math.log10(model.documents + 1)
    )
    return joined.select(
        "doc_id",
        n_tokens.alias("n_tokens"),
        (F.col("common") + F.col("rare_known") + int(model.documents > 0)).alias(
            "n_known"
        ),
        (
            log_numerator - n_tokens * math.log10(model.tokens + model.distinct + 1)
        ).alias("base_score"),
        (F.col("bits") * -math.log10(2)).alias("score"),
        (F.col("bits") / (F.col("bytes") + 1)).alias("bits_per_byte"),
    )


def _aggregate_ngram_counts(texts: DataFrame, settings: MixerSettings) -> DataFrame:
    """Count occurrences (`uses`) of each `gram`, pre-aggregating per task before the shuffle."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = map(
            pc.ascii_lower, arrays.iter_text_chunks(batch["text"] for batch in batches)
        )
        chunk_counts = (
            counts for chunk in chunks for counts in count_ngrams(chunk, settings)
        )
        for ngrams, totals in arrays.merge_key_counts(chunk_counts):
            yield pa.record_batch({"gram": ngrams, "uses": totals})

    partial_counts = texts.mapInArrow(count_partition, "gram bigint, uses bigint")
    repartitioned = partial_counts.repartition(
        get_shuffle_partitions(texts.sparkSession), "gram"
    )
    return repartitioned.groupBy("gram").agg(F.sum("uses").alias("uses"))


def _build_frequent_contexts(ngrams: DataFrame, settings: MixerSettings) -> DataFrame:
    """Return `uses` and `odds` for each `context` seen at least `MIN_CONTEXT_COUNT` times."""

    def expand_to_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for cells in iter_cell_counts(
                batch["gram"].to_numpy(), batch["uses"].to_numpy(), settings
            ):
                yield pa.record_batch(list(cells), names=["context", "half", "uses"])

    @F.arrow_udf("binary")
    def encode_log_odds(counts: pa.Array) -> pa.Array:
        offsets = np.arange(len(counts) + 1) * CELLS_PER_ROW
        return arrays.to_binary_array(
            counts_to_log_odds(counts.flatten().to_numpy()), offsets
        )

    cells = ngrams.mapInArrow(
        expand_to_cells, "context bigint, half bigint, uses bigint"
    )
    uses = F.col("uses")
    counts = (
        F.sum(F.when(F.col("half") == cell, uses).otherwise(0))
        for cell in range(CELLS_PER_ROW)
    )
    contexts = cells.groupBy("context").agg(
        F.sum(uses).alias("uses"), F.array(*counts).alias("counts")
    )
    return contexts.filter(uses >= MIN_CONTEXT_COUNT).select(
        "context", uses, encode_log_odds("counts").alias("odds")
    )


def _split_contexts(
    contexts: DataFrame, limit: int
) -> tuple[ContextTable, DataFrame | None]:
    """Split `contexts` into a table of at most `limit` most frequent rows and the rest, if any."""
    if contexts.count() <= limit:
        return _to_context_table(*contexts["context", "odds"].toArrow().columns), None
    # There are few log-frequency buckets at any scale, so the split avoids a global sort.
    bucket = F.floor(F.log2("uses") * 16)
    histogram = sorted(contexts.groupBy(bucket).count().collect(), reverse=True)
    cutoff, _ = histogram[
        np.searchsorted(np.cumsum([size for _, size in histogram]), limit, "right")
    ]
    frequent = contexts.filter(bucket > cutoff)["context", "odds"]
    return _to_context_table(*frequent.toArrow().columns), contexts.filter(
        bucket <= cutoff
    )


def _to_context_table(contexts: pa.ChunkedArray, odds: pa.ChunkedArray) -> ContextTable:
    """Build a `ContextTable`, deduplicating rows by context."""
    distinct, indices = np.unique(contexts.to_numpy(), return_index=True)
    cells, _ = arrays.to_byte_buffer(odds.combine_chunks().take(indices))
    return ContextTable(distinct, cells.view(np.int32))


def _compute_text_metrics(
    texts: DataFrame, model: LanguageModel, shared_words: int
) -> DataFrame:
    """Return `doc_id` and the `_METRICS_SCHEMA` columns for each row."""
    broadcast_table = texts.sparkSession.sparkContext.broadcast(model.table)
    score_block = _make_block_scorer(model, broadcast_table, shared_words)
    schema = f"{texts.select('doc_id').schema.toNullable().toDDL()}, {_METRICS_SCHEMA}"

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from (score_block(block, None) for block in _blocks(batches))
        # The worker outlives its task and would otherwise retain unused Arrow memory while idle.
        pa.default_memory_pool().release_unused()

    def score_cogroup(block: pa.Table, context_rows: pa.Table) -> pa.Table:
        rare_contexts = _to_context_table(context_rows["context"], context_rows["odds"])
        return pa.table(
            score_block(pa.concat_batches(block.to_batches()), rare_contexts)
        )

    if model.rarer is None:
        return texts.mapInArrow(score_partition, schema)
    blocks, missing_contexts = _assign_text_blocks(
        texts, broadcast_table, model.settings
    )
    context_rows = lookup_join(
        missing_contexts, model.rarer, "context", "inner"
    ).select("needed_by", "context", "odds")
    cogrouped = blocks.groupBy("block").cogroup(context_rows.groupBy("needed_by"))
    return cogrouped.applyInArrow(score_cogroup, schema)


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in arrays.slice_by_size(
            pc.binary_length(batch["text"]).to_numpy(), _SCORING_BLOCK_BYTES
        ):
            yield batch[row_slice]


def _assign_text_blocks(
    texts: DataFrame, broadcast_table: Broadcast, settings: MixerSettings
) -> tuple[DataFrame, DataFrame]:
    """Return the texts with block ids, and each block's contexts missing from `broadcast_table`."""

    def add_block_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block_id, block in enumerate(
            _blocks(batches), TaskContext.get().partitionId() << 32
        ):
            yield block.append_column("block", pa.repeat(block_id, len(block)))

    def iter_missing_contexts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, length in zip(*arrays.find_runs(batch["block"].to_numpy())):
                lowercased = pc.ascii_lower(batch["text"].slice(start, length))
                contexts = find_missing_contexts(
                    lowercased, broadcast_table.value, settings
                )
                block_ids = pa.repeat(batch["block"][start], len(contexts))
                yield pa.record_batch({"needed_by": block_ids, "context": contexts})

    schema = f"{texts.schema.toNullable().toDDL()}, block long"
    blocks = materialize(texts.mapInArrow(add_block_ids, schema))
    return blocks, blocks.mapInArrow(
        iter_missing_contexts, "needed_by long, context long"
    )


def _make_block_scorer(
    model: LanguageModel, broadcast_table: Broadcast, shared_words: int
) -> Callable:
    """Build a function returning a block's metrics and the `rare` words that still need a join."""
    settings = model.settings
    top_words = get_top_words(model.vocabulary, shared_words)
    broadcast_vocab = model.vocabulary.sparkSession.sparkContext.broadcast(top_words)

    def score_block(
        block: pa.RecordBatch, rare_contexts: ContextTable | None
    ) -> pa.RecordBatch:
        vocab = broadcast_vocab.value
        texts = block["text"]
        log_counts = np.append(np.log10(vocab["uses"].to_numpy() + 1), 0.0)
        words = arrays.split_words(texts)
        vocab_indices = (
            pc.index_in(words.distinct, vocab["word"])
            .fill_null(-1)
            .to_numpy()[words.codes]
        )
        common_counts = arrays.segment_sums(vocab_indices >= 0, words.counts).astype(
            np.int64
        )
        rare_words = words.distinct.take(words.codes[vocab_indices < 0])
        rare_offsets = arrays.lengths_to_offsets(words.counts - common_counts).astype(
            np.int32
        )
        columns = {
            "doc_id": block["doc_id"],
            "bits": compute_coding_bits(
                pc.ascii_lower(texts), broadcast_table.value, settings, rare_contexts
            ),
            "bytes": pc.binary_length(texts).cast(pa.int64()),
            "words": words.counts,
            "common": common_counts,
            "common_logs": arrays.segment_sums(
                log_counts[vocab_indices], words.counts
            ).astype(np.float64),
            "rare": pa.ListArray.from_arrays(rare_offsets, rare_words),
        }
        return pa.record_batch(columns)

    return score_block
