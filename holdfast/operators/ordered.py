"""Skew-aware running aggregates per key, in log order.

Nearly every rule depends on earlier rows for the same house, resident or item. That requires a
window, and a standard window sorts all of a key's rows in one task. This module samples the input
to detect hot keys that are too large for that; all other keys use a standard window. Each hot key
is range-partitioned into blocks of the log. Each block is aggregated, and the aggregate of all
earlier blocks is prepended to it, so a per-block window gives exactly the per-key result.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.operators.joins import union_by_name
from holdfast.session import HOT_KEY_ROWS, get_row_limit, get_shuffle_partitions
from holdfast.sources.scratch import materialize

_MAX_BLOCKS = 8192
_SAMPLE_PER_BLOCK = 200

AggregateKind = Literal["sum", "min", "max", "last"]


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate of a SQL expression over a key's preceding rows.

    Includes the current row if `inclusive`. Nulls are ignored. With no values, a sum is 0 and the
    other aggregates are null.
    """

    kind: AggregateKind
    value: str
    inclusive: bool

    def over(self, keys: Sequence[str], order: Sequence[str]) -> str:
        """Return the aggregate as a SQL window expression."""
        window = (
            f"OVER (PARTITION BY {', '.join(keys)} ORDER BY {', '.join(order)} ROWS BETWEEN "
            f"UNBOUNDED PRECEDING AND {'CURRENT ROW' if self.inclusive else '1 PRECEDING'})"
        )
        if self.kind == "last":
            return f"last({self.value}, true) {window}"
        result = f"{self.kind}({self.value}) {window}"
        return f"coalesce({result}, 0)" if self.kind == "sum" else result

    def of_block(self, order: Sequence[str]) -> str:
        """Return the SQL for the partial aggregate that summarizes all rows of a block."""
        if self.kind == "last":
            sort_key = f"IF({self.value} IS NULL, NULL, struct({', '.join(order)}))"
            return f"max_by({self.value}, {sort_key})"
        return f"{self.kind}({self.value})"


def before(kind: AggregateKind, expr: str) -> RunningAggregate:
    """Define the sum, min, max or last of a SQL expression over the key's preceding rows."""
    return RunningAggregate(kind, expr, inclusive=False)


def running_inclusive(kind: AggregateKind, expr: str) -> RunningAggregate:
    """Like `before`, but including the current row."""
    return RunningAggregate(kind, expr, inclusive=True)


# Maps new column names to running aggregates or row-level expressions (SQL strings or Columns).
ScanStep = Mapping[str, RunningAggregate | str | Column]


@dataclass(frozen=True)
class Timeline:
    """The partition keys, sort order, hot keys and block boundaries for a scan.

    The first `order` column must be numeric with few ties; rows where it is null, such as stored
    state, sort first. `hot` and `cuts` affect only load balancing, so a timeline can be reused on
    any DataFrame with a distribution similar to the one it was profiled on.
    """

    keys: tuple[str, ...]
    order: tuple[str, ...]
    hot: tuple[int, ...]
    cuts: tuple[int, ...]

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], order: Sequence[str] = ("seq",)
    ) -> Timeline:
        """Profile `df` for skew using a row count and, if large, sketches of a bounded sample."""
        spark, row_count = df.sparkSession, df.count()
        num_blocks = min(2 * get_shuffle_partitions(spark), _MAX_BLOCKS)
        threshold = max(get_row_limit(spark, HOT_KEY_ROWS), row_count // num_blocks)
        if row_count <= threshold:
            return cls(tuple(keys), tuple(order), hot=(), cuts=())
        fraction = min(_SAMPLE_PER_BLOCK * num_blocks / row_count, 1.0)
        percentiles = ", ".join(f"{i / num_blocks}D" for i in range(1, num_blocks))
        sketches = df.sample(fraction, seed=0).selectExpr(
            f"approx_top_k(xxhash64({', '.join(keys)}), {num_blocks}, {8 * num_blocks})",
            f"percentile_approx({order[0]}, array({percentiles}), {8 * num_blocks})",
        )
        ((top_keys, boundaries),) = sketches.collect()
        hot_keys = sorted(
            key for key, count in top_keys if count > threshold * fraction
        )
        return cls(
            tuple(keys),
            tuple(order),
            tuple(hot_keys),
            tuple(sorted(set(boundaries or (0,)))),
        )

    def scan(self, df: DataFrame, *steps: ScanStep, cheap: bool = False) -> DataFrame:
        """Add each step's columns in order; a step may reference columns from earlier steps.

        With hot keys, `df` is read more than once, so it is materialized unless marked `cheap`.
        """
        if not self.hot:
            return self._scan_whole_keys(df, steps)
        df = df if cheap else materialize(df)
        is_hot = F.expr(
            f"xxhash64({', '.join(self.keys)}) IN ({_format_bigint_literals(self.hot)})"
        )
        return self._scan_whole_keys(df.filter(~is_hot), steps).unionByName(
            self._scan_blocks(df.filter(is_hot), steps)
        )

    def _scan_whole_keys(self, df: DataFrame, steps: Sequence[ScanStep]) -> DataFrame:
        for step in steps:
            df = _add(df, step, self.keys, self.order)
        return df

    def _scan_blocks(self, df: DataFrame, steps: Sequence[ScanStep]) -> DataFrame:
        df = df.withColumn("_block", count_boundaries_passed(self.order[0], self.cuts))
        windowed = False
        for step in steps:
            if any(isinstance(column, RunningAggregate) for column in step.values()):
                df = self._carry_through(materialize(df) if windowed else df, step)
                windowed = True
            else:
                df = _add(df, step, self.keys, self.order)
        return df.drop("_block")

    def _carry_through(self, df: DataFrame, step: ScanStep) -> DataFrame:
        step_aggs = {
            name: agg for name, agg in step.items() if isinstance(agg, RunningAggregate)
        }
        df = df.selectExpr(
            "*", *(f"{agg.value} AS _input{name}" for name, agg in step_aggs.items())
        )
        running_aggs = {
            name: replace(agg, value=f"_input{name}") for name, agg in step_aggs.items()
        }
        block_summaries = df.groupBy(*self.keys, "_block").agg(
            *(
                F.expr(f"{agg.of_block(self.order)} AS {agg.value}")
                for agg in running_aggs.values()
            )
        )
        prefix_aggs = {
            agg.value: before(agg.kind, agg.value) for agg in running_aggs.values()
        }
        prefix_rows = _add(
            block_summaries, {**prefix_aggs, "_carry": "true"}, self.keys, ["_block"]
        )
        seeded = union_by_name([df, prefix_rows])
        scanned = _add(
            seeded, {**step, **running_aggs}, [*self.keys, "_block"], self.order
        )
        return scanned.filter("_carry IS NULL").drop("_carry", *prefix_aggs)


def count_boundaries_passed(column: str, boundaries: Sequence[int]) -> Column:
    """Count the ascending `boundaries` less than or equal to `column`, using binary search."""
    boundary_array = F.expr(f"array({_format_bigint_literals(boundaries)})")
    strides = [1 << bit for bit in reversed(range(len(boundaries).bit_length()))]

    def advance(index: Column, stride: Column) -> Column:
        can_advance = F.try_element_at(boundary_array, index + stride) <= F.col(column)
        return F.when(can_advance, index + stride).otherwise(index)

    return F.aggregate(F.lit(strides), F.lit(0), advance) if boundaries else F.lit(0)


def _add(
    df: DataFrame, step: ScanStep, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    def to_column(value: RunningAggregate | str | Column) -> Column:
        if isinstance(value, RunningAggregate):
            return F.expr(value.over(keys, order))
        return F.expr(value) if isinstance(value, str) else value

    return df.withColumns({name: to_column(value) for name, value in step.items()})


def _format_bigint_literals(values: Sequence[int]) -> str:
    return ", ".join(f"{value}L" for value in values)


def scan(
    df: DataFrame,
    keys: Sequence[str],
    *steps: ScanStep,
    order: Sequence[str] = ("seq",),
) -> DataFrame:
    """Materialize, profile and scan `df`. Without `keys`, the whole log is a single (hot) key."""
    if not keys:
        single_key_df = df.withColumn("_log", F.lit(0))
        return scan(single_key_df, ["_log"], *steps, order=order).drop("_log")
    df = materialize(df)
    return Timeline.of(df, keys, order).scan(df, *steps, cheap=True)


def as_of_join(
    df: DataFrame,
    history: DataFrame,
    keys: Sequence[str],
    aggregations: Mapping[str, str],
    order: str = "seq",
) -> DataFrame:
    """Join each row to the state of `history` for its key, as of the row's `order` value.

    `aggregations` maps columns of `history` to "last" or "sum". Entries with an equal `order` value
    are included. Both sides are unioned and scanned to avoid joining a row to a key's full history.
    """
    history_rows = history.select(
        *keys, order, *aggregations, F.lit(False).alias("_asks")
    )
    combined = union_by_name([df.withColumn("_asks", F.lit(True)), history_rows])
    step = {name: running_inclusive(kind, name) for name, kind in aggregations.items()}
    return (
        scan(combined, keys, step, order=(order, "_asks")).filter("_asks").drop("_asks")
    )
