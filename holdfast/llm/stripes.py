"""Term counting with the stripes pattern: document frequency and per-source counts for each term.

Each task aggregates its documents into a hash table of stripes and spills the table when it is full
(Lin and Dyer, "Data-Intensive Text Processing with MapReduce"). Regardless of term or source skew,
a term adds one small row per spill to the shuffle, after which stripes are merged by key.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import chain, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.llm import arrays
from holdfast.llm.frames import text_or_empty
from holdfast.operators.joins import union_by_name

# Real terms are never empty, so this stripe can list every source of a language with a count of 0.
SENTINEL_TERM = ""

_TERM_BYTE_TABLE = np.array(
    [b if b > 0x7F or chr(b).isalpha() else 0x20 for b in range(256)], np.uint8
)
# Approximate memory usage per stripe (excluding its term) and per additional source.
_STRIPE_BYTES, _COUNT_BYTES = 350, 35
_STRIPES_PER_BATCH = 10_000


class _Stripe(dict):
    """A term's occurrence counts by source, with its document frequency in `documents`."""

    __slots__ = ("documents",)

    def __init__(self) -> None:
        self.documents = 0


class StripeTable:
    """Buffer of stripes aggregated since the last spill. `size` estimates its memory in bytes."""

    def __init__(self) -> None:
        self._by_lang: dict[str, dict[str, _Stripe]] = defaultdict(
            lambda: defaultdict(_Stripe)
        )
        self.size = 0

    def fold(self, lang: str, source: str, texts: pa.Array) -> None:
        """Add the term counts of complete texts from a single language and source."""
        stripes, (terms, doc_freqs, term_counts) = self._by_lang[lang], _count_terms(
            texts
        )
        stripes[SENTINEL_TERM][source], added_bytes = 0, _COUNT_BYTES
        for term, doc_freq, count in zip(terms, doc_freqs, term_counts):
            stripe = stripes[term]
            stripe.documents += doc_freq
            if source in stripe:
                stripe[source] += count
            else:
                added_bytes += _COUNT_BYTES if stripe else _STRIPE_BYTES + len(term)
                stripe[source] = count
        self.size += added_bytes

    def spill(self) -> Iterator[pa.RecordBatch]:
        """Flush the table as record batches of (lang, term, documents, counts)."""
        self.size = 0
        while self._by_lang:
            lang, stripes = self._by_lang.popitem()
            entries = iter(stripes.items())
            while chunk := dict(islice(entries, _STRIPES_PER_BATCH)):
                yield _to_record_batch(lang, chunk)


def build_term_stripes(docs: DataFrame, spill_bytes: int = 128 << 20) -> DataFrame:
    """Compute document frequency (`documents`) and `counts` by source for each `lang` and `term`.

    A term is a run of ASCII letters and non-ASCII characters, with A-Z lowercased. Each language
    also gets a `SENTINEL_TERM` stripe. A null text, lang or source is treated as an empty string.
    """

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        table = StripeTable()
        for lang, source, texts in chain.from_iterable(
            map(_iter_source_chunks, batches)
        ):
            table.fold(lang, source, texts)
            if table.size > spill_bytes:
                yield from table.spill()
        yield from table.spill()

    input_cols = (
        F.make_valid_utf8(text_or_empty(name)).alias(name)
        for name in ("lang", "source", "text")
    )
    partial_stripes = docs.select(*input_cols).mapInArrow(
        aggregate_partition,
        "lang string, term string, documents long, counts map<string, long>",
    )
    return merge_stripes(partial_stripes)


def merge_stripes(*tables: DataFrame) -> DataFrame:
    """Sum one or more stripe tables to get the stripes of their combined documents.

    This allows stored stripes to be updated incrementally without rereading old documents.
    """
    partial_stripes = union_by_name(
        table.select("lang", "term", "documents", "counts") for table in tables
    )
    # Repartition before exploding so that each stripe is shuffled as a single row.
    exploded = partial_stripes.repartition("lang", "term").select(
        "*", F.posexplode("counts")
    )
    source_totals = exploded.groupBy("lang", "term", "key").agg(
        F.sum("value").alias("value"),
        F.expr("sum(IF(pos = 0, documents, 0)) AS documents"),
    )
    counts = F.map_from_entries(F.collect_list(F.struct("key", "value"))).alias(
        "counts"
    )
    return source_totals.groupBy("lang", "term").agg(
        F.sum("documents").alias("documents"), counts
    )


def _iter_source_chunks(batch: pa.RecordBatch) -> Iterator[tuple[str, str, pa.Array]]:
    """Yield size-bounded chunks of texts, grouped by language and source."""
    indices_by_group = defaultdict(list)
    langs, sources = (arrays.as_list(batch[name]) for name in ("lang", "source"))
    for row_index, group in enumerate(zip(langs, sources)):
        indices_by_group[group].append(row_index)
    for (lang, source), row_indices in sorted(indices_by_group.items()):
        for texts in arrays.iter_text_chunks([batch["text"].take(row_indices)]):
            yield lang, source, texts


def _count_terms(texts: pa.Array) -> tuple[list[str], list[int], list[int]]:
    """Return the distinct terms in `texts`, their document frequencies and their total counts."""
    data, offsets = arrays.to_byte_buffer(texts)
    terms = arrays.split_words(
        arrays.to_binary_array(_TERM_BYTE_TABLE.take(data), offsets).cast(pa.string())
    )
    doc_term_keys = np.sort(
        np.repeat(np.arange(len(texts)) << 32, terms.counts) | terms.codes
    )
    doc_freqs = np.bincount(
        doc_term_keys[arrays.find_runs(doc_term_keys)[0]] & 0xFFFFFFFF
    )
    return (
        arrays.as_list(terms.distinct),
        doc_freqs.tolist(),
        np.bincount(terms.codes).tolist(),
    )


def _to_record_batch(lang: str, stripes: dict[str, _Stripe]) -> pa.RecordBatch:
    offsets = arrays.lengths_to_offsets(
        np.fromiter(map(len, stripes.values()), np.int64)
    )
    sources = pa.array(list(chain.from_iterable(stripes.values())), pa.string())
    counts = np.fromiter(
        chain.from_iterable(map(dict.values, stripes.values())), np.int64
    )
    return pa.record_batch(
        {
            "lang": pa.repeat(lang, len(stripes)),
            "term": list(stripes),
            "documents": [stripe.documents for stripe in stripes.values()],
            "counts": pa.MapArray.from_arrays(
                pa.array(offsets, pa.int32()), sources, counts
            ),
        }
    )
