"""Exact deduplication using hierarchical block ids (Karp, Miller and Rosenberg, 1972).

Texts are split into fixed-size blocks, which are sorted to assign each distinct block an integer id
(the `name` column). Adjacent ids are paired and the pairs are assigned ids in the same way, halving
each document until one id remains. Two documents end with the same id at the same level if and only
if their bytes are equal. Hashes are used only for bucketing, so collisions cannot cause false
matches.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from holdfast.llm.frames import unpack_record, text_or_empty
from holdfast.operators.joins import lookup_join, union_by_name
from holdfast.session import get_shuffle_partitions
from holdfast.sources.scratch import WorkingTable, materialize, scratch_scope

_BUCKETS_PER_TASK = 16
_SKEW_FACTOR = 8
_SKEW_MIN_ROWS = 256


def mark_exact_duplicates(
    docs: DataFrame,
    text: Column | None = None,
    carry: Sequence[str] = ("doc_id",),
    block_bytes: int = 4096,
) -> DataFrame:
    """Return one row per document with its `carry` columns, `keep_id`, `group_size` and `kept`.

    Documents are compared on the `text` expression, which defaults to the text column. Null and
    empty texts form one group. A text of n blocks requires log2(n) levels. Exactly one row per
    group is kept, even among identical rows: the one with the smallest `doc_id`, nulls last. Empty
    input returns no rows. Result columns replace any `carry` columns of the same name.
    """
    result = WorkingTable()
    with scratch_scope():
        content = text_or_empty() if text is None else F.coalesce(text, F.lit(""))
        blocks = materialize(_blocks(docs, content, carry, block_bytes))
        records = blocks.filter("position = 0").select("row", "doc_id", "record")
        with_ids = materialize(
            records.join(_compute_content_ids(blocks.drop("doc_id", "record")), "row")
        )
        sort_key = F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "row")
        groups = with_ids.groupBy("level", "name").agg(
            F.min(sort_key).alias("first"), F.count("*").alias("group_size")
        )
        marked = lookup_join(with_ids, groups, ["level", "name"]).withColumns(
            {
                "keep_id": F.col("first.doc_id"),
                "kept": F.col("first.row") == F.col("row"),
            }
        )
        return result.save(unpack_record(marked, "keep_id", "group_size", "kept"))


def drop_exact_duplicates(docs: DataFrame, text: Column | None = None) -> DataFrame:
    """Deduplicate with `mark_exact_duplicates`, keeping all columns and adding `group_size`."""
    return (
        mark_exact_duplicates(docs, text, carry=["*"])
        .filter("kept")
        .drop("keep_id", "kept")
    )


def _blocks(
    docs: DataFrame, content: Column, carry: Sequence[str], block_size: int
) -> DataFrame:
    """Split documents into blocks with a `row` id, `position`, `value` and block count `length`."""
    indexed_docs = docs.select(
        F.monotonically_increasing_id().alias("row"),
        "doc_id",
        F.struct(*carry).alias("record"),
        content.cast("binary").alias("bytes"),
    )
    n_blocks = F.greatest(F.ceil(F.length("bytes") / block_size), F.lit(1)).cast("int")
    values = F.transform(
        F.sequence(F.lit(0), n_blocks - 1),
        lambda i: F.substring("bytes", i * block_size + 1, block_size),
    )
    blocks = indexed_docs.select(
        "row",
        "doc_id",
        "record",
        n_blocks.alias("length"),
        F.posexplode_outer(values).alias("position", "value"),
    )
    return blocks.withColumn("record", F.when(F.col("position") == 0, F.col("record")))


def _compute_content_ids(blocks: DataFrame) -> DataFrame:
    """Reduce each `row` to a single id, returning that id (`name`) and the `level` it is from."""
    max_blocks = blocks.agg(F.max("length")).first()[0] or 1
    levels = [materialize(_assign_value_ids(blocks))]
    for _ in range((max_blocks - 1).bit_length()):
        levels.append(
            materialize(
                _assign_value_ids(_pair_adjacent_ids(levels[-1].filter("length > 1")))
            )
        )
    return union_by_name(
        block_ids.filter("length = 1").select(
            "row", F.lit(level).alias("level"), "name"
        )
        for level, block_ids in enumerate(levels)
    )


def _pair_adjacent_ids(block_ids: DataFrame) -> DataFrame:
    """Pair the id at each even position with the next id, or with null if there is none."""
    is_left = F.col("position") % 2 == 0
    pair = F.struct(
        F.max(F.when(is_left, F.col("name"))).alias("left"),
        F.max(F.when(~is_left, F.col("name"))).alias("right"),
    )
    return block_ids.groupBy(
        "row",
        F.shiftright(F.col("length") + 1, 1).alias("length"),
        F.shiftright("position", 1).alias("position"),
    ).agg(pair.alias("value"))


def _assign_value_ids(blocks: DataFrame) -> DataFrame:
    """Replace each `value` with an id (`name`) built from its bucket and its dense rank there.

    Most buckets are sorted directly, in one shuffle. A skewed bucket contains a hot value, so only
    its distinct values are sorted and the ids are joined back. Both paths produce the same ids.
    """
    n_buckets = _BUCKETS_PER_TASK * get_shuffle_partitions(blocks.sparkSession)
    blocks = blocks.withColumn("bucket", F.pmod(F.xxhash64("value"), F.lit(n_buckets)))
    rank = F.dense_rank().over(Window.partitionBy("bucket").orderBy("value"))
    value_id = rank.cast("long") * n_buckets + F.col("bucket")
    bucket_sizes = dict(blocks.groupBy("bucket").count().collect())
    skew_threshold = max(
        _SKEW_MIN_ROWS, _SKEW_FACTOR * sum(bucket_sizes.values()) / n_buckets
    )
    skewed_buckets = [
        bucket for bucket, size in bucket_sizes.items() if size > skew_threshold
    ]
    block_ids = blocks.filter(~F.col("bucket").isin(skewed_buckets)).withColumn(
        "name", value_id
    )
    if skewed_buckets:
        skewed_rows = blocks.filter(F.col("bucket").isin(skewed_buckets))
        id_lookup = (
            skewed_rows.select("bucket", "value")
            .distinct()
            .select("value", value_id.alias("name"))
        )
        block_ids = block_ids.unionByName(
            lookup_join(skewed_rows, materialize(id_lookup), "value")
        )
    return block_ids.select("row", "length", "position", "name")
