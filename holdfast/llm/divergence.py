"""Measure term distribution divergence between a language's sources and find overused terms.

A merged stripe holds one term's counts for all sources, so the term's contribution to every
divergence can be computed from that row alone, without a self-join on terms. All calculations use
exact integer arithmetic.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from holdfast.llm.stripes import SENTINEL_TERM, build_term_stripes
from holdfast.operators.joins import lookup_join
from holdfast.sources.scratch import materialize

_FIXED_POINT_SCALE = 1_000_000_000


def audit_sources(
    docs: DataFrame,
    min_documents: int = 3,
    top_terms: int = 200,
    spill_bytes: int = 128 << 20,
) -> DataFrame:
    """Return pairwise source divergences and each source's most overused terms, per language.

    A language's vocabulary is the terms that occur in at least `min_documents` of its rows. A
    term's proportion in a source or language is its add-one smoothed frequency, scaled by 10^9,
    rounded down, plus one. The chi-squared contribution of proportion p relative to q is
    (p - q)^2 / q, rounded down. The `part` column gives the row type:

    pair  `item` is another source, and `value` is the sum of all terms' contributions relative to
          that source
    term  `item` is a term that occurs in the source with a higher proportion than in the language,
          and `value` is its contribution; at most `top_terms` are returned per source

    `rank` starts at 1 for each source and part, ordered by descending value, then by item.

    A null text, lang or source is treated as empty, and texts are never truncated. Duplicate rows
    are counted each time. Sources with no terms are still compared, and all divergences are 0 for a
    language with an empty vocabulary. Empty input returns no rows, and other columns are ignored.
    `spill_bytes` limits the size of each task's stripes and does not affect the result.
    """
    return audit_stripes(
        build_term_stripes(docs, spill_bytes), min_documents, top_terms
    )


def audit_stripes(
    stripes: DataFrame, min_documents: int = 3, top_terms: int = 200
) -> DataFrame:
    """Like `audit_sources`, but takes unfiltered `build_term_stripes` or `merge_stripes` output."""
    should_keep = (F.col("documents") >= min_documents) | (
        F.col("term") == SENTINEL_TERM
    )
    return compute_stripe_divergences(
        materialize(stripes.filter(should_keep)), top_terms
    )


def compute_stripe_divergences(stripes: DataFrame, top_terms: int = 200) -> DataFrame:
    """Like `audit_sources`, but takes filtered, materialized `build_term_stripes` output."""
    lang_totals = materialize(_aggregate_language_totals(stripes))
    enriched_stripes = lookup_join(stripes, lang_totals, "lang", "inner")
    pairs = _ranked(_sum_source_pairs(enriched_stripes, lang_totals), "pair")
    return pairs.union(
        _ranked(_score_overused_terms(enriched_stripes), "term").filter(
            F.col("rank") <= top_terms
        )
    )


def _aggregate_language_totals(stripes: DataFrame) -> DataFrame:
    """Return each language's vocabulary size (`terms`), `total` count and per-source totals."""
    counts = stripes.select("lang", F.explode("counts").alias("source", "count"))
    totals = counts.groupBy("lang", "source").agg(F.sum("count").alias("total"))
    sources = F.sort_array(F.collect_list(F.struct("source", "total"))).alias("sources")
    vocab_sizes = stripes.groupBy("lang").agg(
        F.count_if(F.col("term") != SENTINEL_TERM).alias("terms")
    )
    return (
        totals.groupBy("lang")
        .agg(sources, F.sum("total").alias("total"))
        .join(vocab_sizes, "lang")
    )


def _integer_divide(dividend: Column, divisor: Column) -> Column:
    return F.call_function("div", dividend, divisor)


def _scaled_proportion(count: Column, total: Column) -> Column:
    """Return the add-one smoothed proportion as a positive fixed-point integer.

    Slower decimal arithmetic is used only when scaling the count could overflow a long.
    """
    numerator = count + 1
    denominator = total + F.col("terms")
    long_result = _integer_divide(numerator * _FIXED_POINT_SCALE, denominator)
    decimal_result = _integer_divide(
        numerator.cast("decimal(20,0)") * _FIXED_POINT_SCALE, denominator
    )
    return (
        F.when(numerator < 2**63 // _FIXED_POINT_SCALE, long_result).otherwise(
            decimal_result
        )
        + 1
    )


def _sum_source_pairs(enriched_stripes: DataFrame, lang_totals: DataFrame) -> DataFrame:
    def compute_proportion(source: Column) -> Column:
        count = F.zeroifnull(F.try_element_at("counts", source["source"]))
        return F.when(F.col("term") == SENTINEL_TERM, 1).otherwise(
            _scaled_proportion(count, source["total"])
        )

    proportions = enriched_stripes.select(
        "lang", F.transform("sources", compute_proportion).alias("shares")
    )
    partial_sums = proportions.mapInArrow(
        _compute_partial_divergences, "lang string, own int, other int, value long"
    )
    sums = partial_sums.groupBy("lang", "own", "other").agg(
        F.sum("value").alias("value")
    )
    source_names = lang_totals.select("lang", F.posexplode("sources.source"))
    for index_col, name_col in ("own", "source"), ("other", "item"):
        sums = lookup_join(
            sums,
            source_names.toDF("lang", index_col, name_col),
            ["lang", index_col],
            "inner",
        )
    return sums.filter("own != other")


def _compute_partial_divergences(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield partial divergence sums for each batch of stripes, identifying sources by index."""
    for batch in batches:
        for lang in batch["lang"].unique():
            rows = batch["shares"].filter(pc.equal(batch["lang"], lang))
            proportions = rows.flatten().to_numpy().reshape(len(rows), -1)
            indices = np.arange(proportions.shape[1], dtype=np.int32)
            for source in indices:
                sums = (
                    (proportions[:, [source]] - proportions) ** 2 // proportions
                ).sum(axis=0)
                columns = [
                    pa.repeat(lang, len(indices)),
                    np.full_like(indices, source),
                    indices,
                    sums,
                ]
                yield pa.record_batch(columns, ["lang", "own", "other", "value"])


def _score_overused_terms(enriched_stripes: DataFrame) -> DataFrame:
    term_total = F.aggregate(
        F.map_values("counts"), F.lit(0).cast("long"), lambda acc, x: acc + x
    )
    baseline = enriched_stripes.filter(F.col("term") != SENTINEL_TERM).select(
        "*", _scaled_proportion(term_total, F.col("total")).alias("q")
    )
    by_source = baseline.select(
        "lang", "term", "terms", "counts", "q", F.inline("sources")
    )
    p = _scaled_proportion(F.try_element_at("counts", "source"), F.col("total"))
    q = F.col("q")
    diffs = by_source.select(
        "lang", "source", F.col("term").alias("item"), q, (p - q).alias("gap")
    )
    return diffs.filter("gap > 0").withColumn("value", F.expr("gap * gap DIV q"))


def _ranked(scores: DataFrame, part: str) -> DataFrame:
    """Rank scores by descending value within each language and source.

    If the caller limits the rank, Spark selects the top rows in each task before the shuffle.
    """
    window = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    rank = F.row_number().over(window).alias("rank")
    return scores.select(
        "lang", "source", F.lit(part).alias("part"), "item", "value", rank
    )
