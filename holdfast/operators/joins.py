"""Join helpers that keep partitions balanced when join keys are skewed."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.session import get_shuffle_partitions
from holdfast.sources.scratch import materialize


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    scatter: str | None = None,
) -> DataFrame:
    """Join a potentially skewed `df` to a `lookup` table that is unique on the join key.

    Spark broadcasts `lookup` if it is small enough. Otherwise, adaptive query execution splits a
    hot key across tasks, unless `lookup` is already partitioned on the key, as any aggregate is.
    Recomputing the key stops Spark from reusing that partitioning.

    If the last join key is often null, pass a high-cardinality column as `scatter`. It salts the
    null keys, so those rows still match nothing but do not form a hot key.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    if scatter is None:
        return df.join(
            lookup.withColumns({key: F.greatest(key, key) for key in join_keys}),
            join_keys,
            how,
        )
    right_keys = {f"_their_{key}": F.greatest(key, key) for key in join_keys}
    left_keys = [*map(F.col, join_keys[:-1]), F.coalesce(join_keys[-1], scatter)]
    conditions = [
        left_key == F.col(right_key)
        for left_key, right_key in zip(left_keys, right_keys)
    ]
    renamed_lookup = lookup.withColumns(right_keys).drop(*join_keys)
    return df.join(renamed_lookup, [*conditions, F.isnotnull(join_keys[-1])], how).drop(
        *right_keys
    )


def flag_matches(
    df: DataFrame, keys: DataFrame, flag_column: str, scatter: str | None = None
) -> DataFrame:
    """Add a boolean `flag_column` marking rows with a match in `keys`, which must be distinct."""
    joined = lookup_join(
        df, keys.withColumn(flag_column, F.lit(True)), keys.columns, scatter=scatter
    )
    return joined.select(*df.columns, F.col(flag_column).isNotNull().alias(flag_column))


def flag_duplicates(
    df: DataFrame, keys: Sequence[str], flag_column: str, among: Column | None = None
) -> DataFrame:
    """Add a boolean `flag_column` marking rows whose keys occur in an earlier row matching `among`.

    Only the duplicate keys are joined back. They are materialized so that Spark knows how small
    that side is before it plans a shuffle of `df`.
    """
    candidates = (df if among is None else df.filter(among)).dropna(subset=list(keys))
    key_stats = candidates.groupBy(*keys).agg(
        F.min("seq").alias("_first"), F.count("*").alias("_rows")
    )
    duplicate_keys = materialize(key_stats.filter("_rows > 1").drop("_rows"))
    is_duplicate = F.expr("coalesce(_first < seq, false)")
    return lookup_join(df, duplicate_keys, keys, scatter="seq").select(
        *df.columns, is_duplicate.alias(flag_column)
    )


def ids(df: DataFrame, column: str, alias: str | None = None) -> DataFrame:
    """Select one column of `df`, optionally aliased to match the other side's join key."""
    return df.selectExpr(f"{column} AS {alias or column}")


def tiled_join(
    left: DataFrame,
    right: DataFrame,
    key_counts: DataFrame,
    on: str,
    tile_rows: int = 1000,
) -> DataFrame:
    """Perform a salted many-to-many inner join of two DataFrames with distinct rows.

    `key_counts` lists the keys to join, with their `left_rows` and `right_rows` counts. Each key's
    cross product is split into tiles of about `tile_rows` rows per side, which are spread over the
    cluster so that no single task produces all of a hot key's output. Each row is hashed to a salt
    bucket and replicated once per bucket of the other side.
    """

    def get_bucket_count(count_column: str) -> Column:
        return F.ceil(F.col(count_column) / tile_rows)

    def salt_and_repartition(df: DataFrame, side: str, other_side: str) -> DataFrame:
        salted = lookup_join(df, key_counts, on, "inner").select(
            *df.columns,
            F.pmod(F.xxhash64(*df.columns), get_bucket_count(f"{side}_rows")).alias(
                f"_{side}"
            ),
            F.explode(
                F.sequence(F.lit(0), get_bucket_count(f"{other_side}_rows") - 1)
            ).alias(f"_{other_side}"),
        )
        return salted.repartition(get_shuffle_partitions(df.sparkSession), *salted_keys)

    salted_keys = [on, "_left", "_right"]
    joined = salt_and_repartition(left, "left", "right").join(
        salt_and_repartition(right, "right", "left"), salted_keys
    )
    return joined.drop("_left", "_right")
