"""Test that ingesting a batch writes about one file per task, regardless of the bucket count."""

from holdfast.operators.joins import union_by_name
from holdfast.session import get_shuffle_partitions
from holdfast.sources.feed import create_empty_feed
from holdfast.streaming.inbox import Inbox
from tests.support.running import session_with


def test_tasks_do_not_each_write_to_every_bucket(spark, tmp_path):
    session = session_with(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    )
    requests_df = session.range(410_000).selectExpr(
        "id % 400000 seq", "'foods' target", "'delete' op"
    )
    inbox = Inbox(session, str(tmp_path / "requests.parquet"))
    inbox.land(union_by_name([create_empty_feed(session), requests_df]), 0, None)
    row_counts = inbox.batch(0).selectExpr("count(*)", "count(DISTINCT seq)").first()
    assert tuple(row_counts) == (400_000, 400_000)
    files = list(tmp_path.rglob("part-*.parquet"))
    buckets = {file.parent for file in files}
    assert len(buckets) == 5
    assert len(files) < get_shuffle_partitions(session) + len(buckets)
