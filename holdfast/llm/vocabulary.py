"""Exact word counts over a whole corpus."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.llm.arrays import iter_text_chunks, split_words
from holdfast.llm.frames import valid_utf8_text

_MAX_COMMON_WORD_BYTES = 32


def count_words(docs: DataFrame) -> DataFrame:
    """Count each `word` as `uses`, splitting on ASCII whitespace and lowercasing only A-Z."""
    partial_counts = docs.select(valid_utf8_text().alias("text")).mapInArrow(
        _count_words_in_batches, "word string, uses bigint"
    )
    return partial_counts.groupBy("word").agg(F.sum("uses").alias("uses"))


def get_top_words(counts: DataFrame, limit: int) -> pa.Table:
    """Return the top `limit` words of at most 32 bytes with their counts, most frequent first."""
    short_words = counts.filter(F.octet_length("word") <= _MAX_COMMON_WORD_BYTES)
    return (
        short_words.orderBy(F.desc("uses"), "word")
        .limit(limit)
        .toArrow()
        .combine_chunks()
    )


def _count_words_in_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        chunk_counts = [
            pa.table({"word": words.distinct, "uses": np.bincount(words.codes)})
            for words in map(split_words, iter_text_chunks([batch["text"]]))
        ]
        grouped = pa.concat_tables(chunk_counts).group_by("word", use_threads=False)
        batch_counts = grouped.aggregate([("uses", "sum")]).select(["word", "uses_sum"])
        yield from batch_counts.rename_columns(["word", "uses"]).to_batches()
        pa.default_memory_pool().release_unused()
