"""Ingest the raw change feed into a landing table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from holdfast.streaming.runner import StreamJob, run_stream

# Every stream persists the requests it ingests, so landing is just a stream that ingests them all.
LANDING = StreamJob(ordered=False)


def stream_land_requests(
    spark: SparkSession,
    data_dir: str,
    state_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Append each request to the `requests` table exactly once and return the landed requests."""
    landed = run_stream(
        spark, LANDING, data_dir, state_dir, files_per_batch
    ).inbox.requests()
    return landed.selectExpr(
        "seq", "statement_id", "target", "op", "date(issued_at) AS issued_on"
    )
