"""Mix sources to target weights using Pareto order sampling (Rosén, 1997).

A source whose target is 2.4 times its size contributes two guaranteed copies of every document. For
the remaining 0.4, each document gets an inclusion probability proportional to its priority, and is
ranked by the odds of a hash-based uniform value divided by the odds of that probability. The lowest
ranks form a fixed-size sample. Selection reduces to one rank cutoff per source, so the documents
themselves are never sorted.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from holdfast.llm.frames import (
    pack_record,
    add_running_total,
    hash_uniform,
    unpack_record,
    text_or_empty,
    word_count,
)
from holdfast.operators.joins import lookup_join
from holdfast.session import get_shuffle_partitions
from holdfast.sources.scratch import WorkingTable, materialize, scratch_scope

SourceWeights = Mapping[str | None, float] | Sequence[float]

# Priorities are quantized to this many steps per doubling to keep their histogram small.
_PRIORITY_STEPS = 16


def compute_source_mix(
    docs: DataFrame,
    weights: SourceWeights,
    share: float = 1.0,
    max_copies: int = 3,
    size: Column | None = None,
    priority: Column | None = None,
    fixed: Literal["size", "documents"] = "size",
    seed: int = 0,
) -> DataFrame:
    """Add `size`, `source_size`, `target` and each document's number of `copies` in the mix.

    `weights` maps each `source` to its weight (0 if omitted), or is a sequence cycled over the
    sources in code point order, nulls last. Targets sum to `share` of the total size, but are capped
    at `max_copies` times a source's size; the excess is redistributed to other sources by weight.

    `size` defaults to the word count. `priority` defaults to the square root of the size, which
    favours longer texts over fragments. With `fixed="size"`, a source misses its target by at most
    half a document. With `fixed="documents"`, the document count is fixed at the sum of the
    inclusion probabilities, so the target is met in expectation.

    A null source is treated as its own source. A document with no size (null or empty text) or no
    priority gets the guaranteed copies but is never sampled. Rows with the same `doc_id` (including
    null), source and size are sampled together as one document. Empty input returns no rows. Other
    columns are preserved unless an output column overwrites them.
    """
    size = (
        word_count(text_or_empty())
        if size is None
        else F.greatest(size.cast("long"), F.lit(0))
    )
    packed_df = pack_record(
        docs,
        doc_id=F.col("doc_id"),
        source=_source_key(F.col("source")),
        size=size,
        priority=F.lit(None) if priority is None else priority,
    )
    raw_priority = (
        F.sqrt("size") if priority is None else F.nanvl(F.col("priority"), F.lit(0.0))
    )
    quantized_priority = F.pow(
        2.0, F.rint(F.log2(raw_priority) * _PRIORITY_STEPS) / _PRIORITY_STEPS
    )
    packed_df = packed_df.withColumns(
        {
            "priority": F.when(F.col("size") > 0, quantized_priority),
            "draw": hash_uniform(F.lit(seed), F.col("doc_id"), F.col("size")),
        }
    )
    plan_table = WorkingTable()
    with scratch_scope():
        narrow_df = materialize(packed_df.select("source", "size", "priority", "draw"))
        histogram_df = narrow_df.groupBy("source", "priority").agg(
            F.sum("size").alias("size")
        )
        targets_df = materialize(
            _compute_source_targets(narrow_df, weights, share, max_copies)
        )
        params_df = materialize(
            targets_df.join(
                _compute_probability_scales(histogram_df, targets_df), "source", "left"
            )
        )
        plan_df = plan_table.save(
            params_df.join(
                _compute_rank_cutoffs(narrow_df, params_df, fixed), "source", "left"
            )
        )
    is_sampled = F.coalesce(_rank() <= F.col("cutoff"), F.lit(False))
    mixed_df = lookup_join(packed_df, plan_df, "source").withColumn(
        "copies", F.col("whole") + is_sampled.cast("int")
    )
    return unpack_record(mixed_df, "size", "source_size", "target", "copies")


def sample_mixed_corpus(
    docs: DataFrame, weights: SourceWeights, **options
) -> DataFrame:
    """Repeat each row, with its original columns, by its `copies` from `compute_source_mix`."""
    overrides = {
        name: options[name]
        for name in ("size", "priority")
        if options.get(name) is not None
    }
    packed_df = pack_record(
        docs,
        doc_id=F.col("doc_id"),
        source=F.col("source"),
        text=F.col("text"),
        **overrides,
    )
    mixed_df = compute_source_mix(
        packed_df, weights, **{**options, **{name: F.col(name) for name in overrides}}
    )
    repeated_df = mixed_df.select(
        "record", F.explode(F.array_repeat(F.lit(0), F.col("copies")))
    )
    return unpack_record(repeated_df)


def _source_key(source: Column) -> Column:
    """Return a non-null join key that preserves the source sort order, nulls last."""
    return F.coalesce(F.concat(F.lit("+"), source.cast("string")), F.lit("-"))


def _solve_water_filling(
    total: Column, cap: Column, rate: Column, group_cols: Sequence[str]
) -> Column:
    """Solve for x such that min(cap, x * rate), summed over a group, equals `total`.

    Assuming a prefix of the rows is saturated gives a lower bound; the largest bound is the solution.
    """
    window = Window.partitionBy(*group_cols).orderBy(
        F.try_divide(cap, rate).asc_nulls_last()
    )
    preceding_cap = F.sum(cap).over(window.rowsBetween(Window.unboundedPreceding, -1))
    preceding_rate = F.sum(rate).over(window.rowsBetween(Window.unboundedPreceding, -1))
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    remaining_rate = F.greatest(
        F.sum(rate).over(full_window) - F.coalesce(preceding_rate, F.lit(0)), rate
    )
    lower_bound = F.when(
        rate > 0, (total - F.coalesce(preceding_cap, F.lit(0))) / remaining_rate
    )
    return F.max(lower_bound).over(Window.partitionBy(*group_cols))


def _compute_source_targets(
    df: DataFrame, weights: SourceWeights, share: float, max_copies: int
) -> DataFrame:
    """Compute each source's `target`, its number of `whole` copies, and the `remainder` to sample."""
    values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not values or min(*values, share, max_copies) < 0:
        raise ValueError(
            "Give at least one weight, and no negative weight, share or limit."
        )
    weight_array = F.lit([float(value) for value in values])
    if isinstance(weights, Mapping):
        source_keys = F.array(*(_source_key(F.lit(name)) for name in weights))
        weight = F.try_element_at(
            F.map_from_arrays(source_keys, weight_array), F.col("source")
        )
    else:
        weight = F.get(
            weight_array,
            (F.row_number().over(Window.orderBy("source")) - 1) % len(values),
        )
    sources_df = df.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources_df = sources_df.withColumns(
        {
            "weight": F.coalesce(weight, F.lit(0.0)),
            "budget": F.sum("source_size").over(Window.partitionBy()) * float(share),
        }
    )
    cap = F.col("source_size") * float(max_copies)
    level = _solve_water_filling(F.col("budget"), cap, F.col("weight"), [])
    target = F.least(cap, F.coalesce(level, F.lit(0.0)) * F.col("weight"))
    whole_copies = F.coalesce(
        F.floor(F.try_divide("target", "source_size")), F.lit(0)
    ).cast("int")
    remainder = F.col("target") - whole_copies * F.col("source_size")
    return sources_df.select(
        "source", "source_size", target.alias("target")
    ).withColumns({"whole": whole_copies, "remainder": remainder})


def _compute_probability_scales(
    histogram_df: DataFrame, targets_df: DataFrame
) -> DataFrame:
    """Compute each source's priority-to-probability `scale` so the expected size is its remainder."""
    bins_df = histogram_df.dropna(subset="priority").join(targets_df, "source")
    size = F.col("size")
    scale = _solve_water_filling(
        F.col("remainder"), size, size * F.col("priority"), ["source"]
    )
    return bins_df.select("source", scale.alias("scale")).distinct()


def _inclusion_probability() -> Column:
    """Return the inclusion probability, or null if the document cannot be sampled."""
    probability = F.col("scale") * F.col("priority")
    return F.when(probability > 0, F.least(probability, F.lit(1.0)))


def _rank() -> Column:
    """Return the Pareto rank: random odds over inclusion odds, or 0 if inclusion is guaranteed."""
    draw = F.col("draw")
    probability = _inclusion_probability()
    return draw * (1 - probability) / ((1 - draw) * probability)


def _compute_rank_cutoffs(df: DataFrame, params_df: DataFrame, fixed: str) -> DataFrame:
    """Compute the inclusive rank cutoff that brings each source's sample closest to its quota."""
    ranked_df = (
        lookup_join(df, params_df, "source")
        .withColumn("rank", _rank())
        .dropna(subset="rank")
    )
    if fixed == "size":
        amount = F.sum("size")
        quotas_df = params_df.select("source", F.col("remainder").alias("quota"))
    elif fixed == "documents":
        amount = F.count("*")
        quotas_df = ranked_df.groupBy("source").agg(
            F.sum(_inclusion_probability()).alias("quota")
        )
    else:
        raise ValueError("A sample is fixed in 'size' or in 'documents'.")
    # Log ranks follow a logistic distribution, so no block exceeds a quarter of a task's share of rows.
    block = F.floor(
        F.log(F.col("rank") + 1e-300) * get_shuffle_partitions(df.sparkSession)
    )
    rank_totals_df = (
        ranked_df.groupBy("source", "rank")
        .agg(amount.alias("amount"))
        .withColumn("block", block)
    )
    cumulative_df = add_running_total(
        rank_totals_df, ["source"], ["rank"], F.col("amount"), "before"
    )
    within_quota_df = lookup_join(cumulative_df, quotas_df, "source").filter(
        "before + amount / 2 <= quota"
    )
    return within_quota_df.groupBy("source").agg(F.max("rank").alias("cutoff"))
