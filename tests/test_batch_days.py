"""Test that batch days are assigned from day boundaries, without a per-request lookup table."""

from datetime import date

from holdfast.operators import increments
from tests.support.running import final_plan

ISSUE_DATES = [
    None,
    "2025-12-30",
    "2026-01-03",
    "2026-01-02",
    None,
    "2026-01-03",
    "2026-01-05",
    None,
]


def test_assigns_batch_days_from_boundaries_without_join_or_shuffle(spark):
    issue_dates_df = spark.createDataFrame(
        list(enumerate(ISSUE_DATES, -2)), "seq bigint, day string"
    )
    feed_df = issue_dates_df.selectExpr("seq", "timestamp(day) AS issued_at")
    boundaries_df = increments.compute_batch_days(feed_df, date(2026, 1, 1))
    assert boundaries_df.count() == 3
    result_df = increments.with_batch_day(feed_df, boundaries_df)
    assert [row.batch_day.day for row in result_df.orderBy("seq").collect()] == [
        1,
        1,
        3,
        3,
        3,
        3,
        5,
        5,
    ]
    plan = final_plan(result_df)
    assert "Join" not in plan and "Exchange" not in plan
