"""Occupancy, staffing and stock totals, recomputed from child tables or updated incrementally."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.functions.verdicts import filter_accepted
from holdfast.operators.joins import lookup_join, union_by_name
from holdfast.operators.ordered import scan, running_inclusive
from holdfast.schema import RESIDENT_COUNT, TOTALS, Tables, Total


def _contribution(total: Total, prefix: str = "") -> Column:
    return F.col(prefix + total.summed) if total.summed else F.lit(1)


def compute_total(children: DataFrame, total: Total) -> DataFrame:
    """Compute the total for each parent key with children. Partial aggregation handles key skew."""
    parent_key = F.col(total.child_column).alias(total.parent_column)
    return children.groupBy(parent_key).agg(
        F.sum(_contribution(total)).cast(total.type).alias(total.name)
    )


def with_total(parents: DataFrame, children: DataFrame, total: Total) -> DataFrame:
    """Return `parents` with the total recomputed from `children`, using 0 in place of null."""
    parents = parents.drop(total.name)
    total_column = F.coalesce(total.name, F.lit(0)).cast(total.type).alias(total.name)
    joined = parents.join(compute_total(children, total), total.parent_column, "left")
    return joined.select(*parents.columns, total_column)


def get_houses_with_occupancy(db: Tables) -> DataFrame:
    """Return the houses with `resident_count` recomputed."""
    return with_total(db["houses"], db["residents"], RESIDENT_COUNT)


def with_totals(db: Tables, totals: Iterable[Total] = TOTALS) -> dict[str, DataFrame]:
    """Recompute `totals` and return their parent tables, keyed by name."""
    parents: dict[str, DataFrame] = {}
    for total in totals:
        parent_df = parents.get(total.parent, db[total.parent])
        parents[total.parent] = with_total(parent_df, db[total.child], total)
    return parents


def get_totals_by_facility(db: Tables, totals: Iterable[Total] = TOTALS) -> DataFrame:
    """Return the stored `totals` as one row per facility, with null for subtypes it lacks."""
    totals = list(totals)
    subtypes = union_by_name(
        db[parent].select(
            "facility_id", *(t.name for t in totals if t.parent == parent)
        )
        for parent in dict.fromkeys(t.parent for t in totals)
    )
    total_names = dict.fromkeys(t.name for t in totals)
    return subtypes.groupBy("facility_id").agg(
        *(F.max(name).alias(name) for name in total_names)
    )


def compute_total_deltas(images: DataFrame, total: Total) -> DataFrame:
    """Return the seq, parent key and non-zero `delta` for each accepted change to a total.

    `images` holds each changed child row before (`old_`) and after (`new_`) the change. A row that
    changes parents produces two deltas, and one that keeps its parent produces at most one.
    """
    old_parent = F.col(f"old_{total.child_column}")
    new_parent = F.col(f"new_{total.child_column}")
    old_amount = _contribution(total, "old_")
    new_amount = _contribution(total, "new_")
    is_same_parent = old_parent.eqNullSafe(new_parent)

    def build_entry(parent_key: Column, delta: Column) -> Column:
        return F.struct(
            parent_key.alias(total.parent_column), delta.cast(total.type).alias("delta")
        )

    entries = F.array(
        build_entry(old_parent, F.when(~is_same_parent, -old_amount)),
        build_entry(
            new_parent,
            F.when(is_same_parent, new_amount - old_amount).otherwise(new_amount),
        ),
    )
    deltas = filter_accepted(images).select("seq", F.inline(entries))
    return deltas.filter(F.col(total.parent_column).isNotNull() & (F.col("delta") != 0))


def compute_running_total(
    images: DataFrame, parents: DataFrame, total: Total
) -> DataFrame:
    """Return the `compute_total_deltas` rows for `parents`, each with its running total."""
    key, name = total.parent_column, total.name
    deltas = lookup_join(
        compute_total_deltas(images, total), parents.select(key, name), key, "inner"
    )
    cumulative = scan(deltas, [key], {"_moved": running_inclusive("sum", "delta")})
    running_total = F.col(name) + F.col("_moved").cast(total.type)
    return cumulative.select(
        "seq", key, "delta", running_total.cast(total.type).alias(name)
    )


def net_change(images: DataFrame, total: Total) -> DataFrame:
    """Return a batch's net change to the total of each affected parent."""
    deltas = compute_total_deltas(images, total)
    return deltas.groupBy(total.parent_column).agg(F.sum("delta").alias(total.name))


def apply_deltas(parents: DataFrame, key: str, *deltas: DataFrame) -> DataFrame:
    """Add `deltas` to the corresponding columns of `parents` and return only the matched rows.

    The child tables are not read, so the cost scales with the batch size.
    """
    all_deltas = union_by_name(deltas)
    total_names = [column for column in all_deltas.columns if column != key]
    net_deltas = all_deltas.groupBy(key).agg(
        *(F.sum(name).alias(f"_{name}") for name in total_names)
    )
    column_types = dict(parents.dtypes)
    updated_columns = {
        name: (F.col(name) + F.coalesce(f"_{name}", F.lit(0))).cast(column_types[name])
        for name in total_names
    }
    return (
        parents.join(net_deltas, key)
        .withColumns(updated_columns)
        .select(*parents.columns)
    )
