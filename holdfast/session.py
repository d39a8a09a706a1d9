"""Spark session configuration and concurrent execution of independent actions."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

HOT_KEY_ROWS = "spark.holdfast.hotKeyRows"
SERIAL_ROWS = "spark.holdfast.serialRows"
PARTITION_ROWS = "spark.holdfast.partitionRows"
_DEFAULT_LIMITS = {
    HOT_KEY_ROWS: 50_000,
    SERIAL_ROWS: 250_000,
    PARTITION_ROWS: 10_000_000,
}
_ARROW_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"

_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Build a session with the library defaults; master and resources come from `spark-submit`."""
    builder = SparkSession.builder.appName("holdfast")
    return builder.config(map={**_SETTINGS, **(settings or {})}).getOrCreate()


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit the session's Arrow batches to about 4 MB, unless a size is already configured.

    By default a batch of strings can reach 64 MB. The JVM holds off-heap copies of it, and each
    Python worker uses several times that much memory, which it retains after the task ends.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES, 4 << 20)


def get_row_limit(spark: SparkSession, config_key: str) -> int:
    """Return a row limit setting. These affect execution and file layout, never validation."""
    return int(spark.conf.get(config_key, str(_DEFAULT_LIMITS[config_key])))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def run_concurrently(
    spark: SparkSession, actions: Mapping[str, Callable[[], T]]
) -> dict[str, T]:
    """Run independent actions concurrently, so that small tables do not leave the cluster idle."""
    with ThreadPoolExecutor(max_workers=8) as pool:
        futures = {
            name: pool.submit(
                copy_context().run, inheritable_thread_target(spark)(action)
            )
            for name, action in actions.items()
        }
        return {name: future.result() for name, future in futures.items()}
