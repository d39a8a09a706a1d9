"""Landing table where a stream stores each request exactly once, before applying it.

It is a plain, append-only Parquet table partitioned by

batch               the number of the state version that applies the request, now or later
delivery            the ID of the write attempt, so that retries never write to the same path
seq_from, seq_to    the seq range of the request's bucket

Seqs can have gaps of any size, so bucket boundaries follow each delivery's data instead of a fixed
width. Redeliveries are deduplicated with an anti-join, and Spark prunes buckets that cannot match.
"""

from __future__ import annotations

import uuid
from itertools import accumulate, groupby
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.functions.verdicts import first_matching_case
from holdfast.schema import REQUEST_COLUMNS, to_ddl
from holdfast.sources.files import exists, escape_glob

_PARTITION_COLUMNS = {
    "batch": "bigint",
    "delivery": "string",
    "seq_from": "bigint",
    "seq_to": "bigint",
}
_SPANS = 1024
_BUCKETS = 16
_LEAST_BUCKET_ROWS = 100_000


class _SeqSpan(NamedTuple):
    first: int
    last: int
    rows: int


class Inbox:
    """The request landing table at `path`. Supports only one writer at a time."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark, self._path = spark, path

    def requests(self, since: int | None = None) -> DataFrame:
        """Return the requests with their `batch`, optionally filtered to `seq >= since`."""
        df = self._read("")
        if since is not None:
            df = df.filter((F.col("seq_to") >= since) & (F.col("seq") >= since))
        return df.select(*REQUEST_COLUMNS, "batch")

    def batch(self, batch_number: int) -> DataFrame:
        """Read one batch's requests without listing the other partitions."""
        return self._read(f"/batch={batch_number}").select(*REQUEST_COLUMNS)

    def land(
        self, incoming: DataFrame, batch_number: int, last_applied_seq: int | None
    ) -> None:
        """Append requests not yet landed to a batch. Earlier batches end at `last_applied_seq`."""
        if not (spans := _spans(incoming)):
            return
        batch_exists = exists(self._spark, f"{self._path}/batch={batch_number}")
        late_spans = [
            span
            for span in spans
            if last_applied_seq is not None and span.first <= last_applied_seq
        ]
        # Range-partition by seq so each task writes to a few buckets instead of a file to every one.
        new_requests = self.unseen(
            incoming.repartitionByRange("seq"), spans if batch_exists else late_spans
        )
        # Bucket late requests separately so buckets of new requests do not also span old seqs.
        bucket = _assign_bucket(
            _group_spans_into_buckets(late_spans)
            + _group_spans_into_buckets(spans[len(late_spans) :])
        )
        bucketed = new_requests.withColumn("bucket", bucket).select(
            *REQUEST_COLUMNS, "bucket.*"
        )
        path = f"{self._path}/batch={batch_number}/delivery={uuid.uuid4()}"
        sorted_requests = bucketed.sortWithinPartitions("seq_from", "seq_to", "target")
        sorted_requests.write.mode("errorifexists").partitionBy(
            "seq_from", "seq_to"
        ).parquet(path)

    def unseen(
        self, incoming: DataFrame, spans: list[_SeqSpan] | None = None
    ) -> DataFrame:
        """Return the distinct requests not yet landed, checking only buckets that overlap `spans`."""
        spans = _spans(incoming) if spans is None else spans
        if not spans:
            return incoming.distinct()
        spans_sql = ", ".join(f"array({span.first}L, {span.last}L)" for span in spans)
        overlaps = f"exists(array({spans_sql}), span -> span[0] <= seq_to AND span[1] >= seq_from)"
        existing_seqs = self._read("").filter(overlaps).select("seq")
        return incoming.distinct().join(existing_seqs, "seq", "left_anti")

    def _read(self, subpath: str) -> DataFrame:
        reader = self._spark.read.schema(to_ddl(REQUEST_COLUMNS | _PARTITION_COLUMNS))
        path = self._path + subpath
        return reader.parquet(*[escape_glob(path)] * exists(self._spark, path))


def _spans(requests: DataFrame) -> list[_SeqSpan]:
    """Return a bounded number of ranges that cover all seqs in `requests` and skip large gaps."""
    min_seq, max_seq = requests.agg(F.min("seq"), F.max("seq")).first()
    if min_seq is None:
        return []
    bins = requests.groupBy(F.expr(f"seq DIV {(max_seq - min_seq) // _SPANS + 1}"))
    bin_stats = bins.agg(F.min("seq"), F.max("seq"), F.count("*")).collect()
    return sorted(_SeqSpan(*stats) for _, *stats in bin_stats)


def _group_spans_into_buckets(spans: list[_SeqSpan]) -> list[tuple[int, int]]:
    """Merge adjacent spans into a few ranges with roughly equal row counts."""
    rows_per_bucket = max(
        sum(span.rows for span in spans) // _BUCKETS, _LEAST_BUCKET_ROWS
    )
    spans_with_offsets = zip(
        spans, accumulate((span.rows for span in spans), initial=0)
    )
    groups = (
        [span for span, _ in group]
        for _, group in groupby(spans_with_offsets, lambda p: p[1] // rows_per_bucket)
    )
    return [(group[0].first, group[-1].last) for group in groups]


def _assign_bucket(buckets: list[tuple[int, int]]) -> Column:
    return first_matching_case(
        *(
            (
                F.col("seq") <= last,
                F.expr(f"struct({first}L AS seq_from, {last}L AS seq_to)"),
            )
            for first, last in buckets
        )
    )
