"""Read and filter the change feed, which may deliver a request more than once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.schema import REQUEST_COLUMNS, Table, to_ddl
from holdfast.sources.scratch import materialize


def stream_requests(
    spark: SparkSession, data_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read the change feed as a stream with its declared schema, oldest files first."""
    reader = spark.readStream.schema(to_ddl(REQUEST_COLUMNS))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # Use a glob: a streaming source accepts a plain path only for a directory, not a single file.
    return reader.parquet(f"{data_dir}/{{change_requests.parquet}}")


def create_empty_feed(spark: SparkSession) -> DataFrame:
    """Create an empty DataFrame with the change feed schema."""
    null_exprs = (
        f"CAST(NULL AS {sql_type}) AS {name}"
        for name, sql_type in REQUEST_COLUMNS.items()
    )
    return spark.range(1).selectExpr(*null_exprs).limit(0)


def materialize_by_target(feed_df: DataFrame) -> DataFrame:
    """Materialize the feed clustered by target table, so readers can skip other tables' rows."""
    return materialize(feed_df.sortWithinPartitions(F.hash("target")))


def get_table_requests(feed_df: DataFrame, table: Table, *ops: str) -> DataFrame:
    """Return the requests for `table`, including duplicates, as seq, op and the table's columns.

    If `ops` is given, keep only those operations. Use this where duplicates are harmless, such as
    in a `min` or `max` aggregation, and `get_distinct_requests` elsewhere.
    """
    requests_df = feed_df.filter(F.col("target") == table.name)
    if ops:
        requests_df = requests_df.filter(F.col("op").isin(*ops))
    return requests_df.selectExpr(
        "seq", "op", *(f"{f.cell} AS {f.name}" for f in table.fields)
    )


def get_distinct_requests(feed_df: DataFrame, table: Table, *ops: str) -> DataFrame:
    """Deduplicate `get_table_requests`. Duplicates are combined map-side, before the shuffle."""
    return get_table_requests(feed_df, table, *ops).distinct()


def get_requested_keys(feed_df: DataFrame, table: Table, op: str) -> DataFrame:
    """Return the distinct non-null keys of `table` targeted by `op` requests."""
    return get_table_requests(feed_df, table, op).select(table.key).dropna().distinct()
