"""Test that daily increments store only changes, support point-in-time reads and are idempotent."""

from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from holdfast.plans import daily
from holdfast.plans.daily import DailySnapshot, write_daily_increments
from tests.support.books import assert_db_matches_model
from tests.support.daily_model import daily_increments, requests_by_day
from tests.support.data import assert_same_rows, read_tables, write_rows, write_tables
from tests.support.feed_model import Settlement, get_distinct_requests
from tests.support.running import run_selected_jobs


def spread_feed_over_month(tables):
    """Spread the feed's `issued_at` timestamps over a month, with some backdated or null."""
    requests = get_distinct_requests(tables)
    for i, row in enumerate(requests):
        issued_at = datetime(2026 - (i % 7 == 0), 1, 1 + 30 * i // len(requests), 12)
        row["issued_at"] = issued_at if i % 11 else None
    return {**tables, "change_requests": requests + requests[::9]}


def get_file_mtimes(directory):
    return {
        path: path.stat().st_mtime_ns
        for path in Path(directory).rglob("*")
        if path.is_file()
    }


@pytest.fixture(scope="module")
def copied(request, spark, sample, crowded, empty, tmp_path_factory):
    """Provide (data_dir, output_dir, changes_df) per dataset. `crowded` is written in two runs."""
    root = tmp_path_factory.mktemp("daily")
    month_dir = write_tables(
        root / "data", **spread_feed_over_month(read_tables(crowded))
    )

    def run_job(name):
        data_dir = {"sample": sample, "crowded": month_dir, "empty": empty}[name]
        output_dir = str(root / name)
        if name == "crowded":
            write_daily_increments(
                spark, data_dir, output_dir, last_day=date(2026, 1, 12)
            )
        mtimes_before = get_file_mtimes(output_dir)
        changes_df = write_daily_increments(spark, data_dir, output_dir)
        assert mtimes_before.items() < get_file_mtimes(output_dir).items()
        return data_dir, output_dir, changes_df

    return run_selected_jobs(request, run_job)


@pytest.mark.parametrize("name", ["sample", "crowded", "empty"])
def test_increments_match_daily_snapshot_diffs(spark, copied, name):
    data_dir, output_dir, changes_df = copied[name].result()
    assert changes_df.schema.simpleString() == (
        "struct<batch_day:date,table_name:string,row_id:bigint,change:string,"
        "changed_columns:string>"
    )
    assert_same_rows(changes_df, daily_increments(read_tables(data_dir)))
    mtimes_before = get_file_mtimes(output_dir)
    assert (
        write_daily_increments(spark, data_dir, output_dir).count()
        == changes_df.count()
    )
    assert get_file_mtimes(output_dir) == mtimes_before


@pytest.mark.parametrize("day", [date(2026, 1, 5), None])
@pytest.mark.parametrize("name", ["crowded"])
def test_snapshot_reconstructs_tables_and_totals_without_source_data(
    spark, copied, name, day
):
    data_dir, output_dir, _ = copied[name].result()
    tables = read_tables(data_dir)
    batches = (
        rows
        for batch_day, rows in requests_by_day(tables).items()
        if batch_day <= (day or date.max)
    )
    assert_db_matches_model(
        DailySnapshot(spark, output_dir, day).tables(),
        Settlement(tables).run(sum(batches, [])),
    )


@pytest.mark.parametrize("name", ["crowded"])
def test_totals_are_written_only_when_changed(copied, name):
    output_dir = Path(copied[name].result()[1])
    previous_totals = {}
    for path in [
        *output_dir.glob("*/opening_totals.parquet"),
        *sorted(output_dir.glob("*/total_inc*/batch*")),
    ]:
        for row in pq.read_table(path).to_pylist():
            key = row["total"], row["parent_key"]
            assert "opening" in path.name or row["value"] != previous_totals.get(key, 0)
            previous_totals[key] = row["value"]


@pytest.mark.parametrize("name", ["crowded"])
def test_late_requests_roll_into_next_batch_or_raise(spark, copied, tmp_path, name):
    data_dir, output_dir, _ = copied[name].result()
    first, *_, last = get_distinct_requests(read_tables(data_dir))

    def get_batch_days(*requests):
        write_rows(
            tmp_path / "feed.parquet", "change_requests", [first, last, *requests]
        )
        feed_df = spark.read.parquet(f"{tmp_path}/feed.parquet")
        _, days_df = daily._get_new_requests(
            feed_df, DailySnapshot(spark, output_dir), date(2026, 1, 1), None
        )
        return [row.batch_day for row in days_df.collect()]

    late_request = {**last, "seq": last["seq"] + 1}
    new_day_request = {
        **last,
        "seq": last["seq"] + 2,
        "issued_at": datetime(2026, 2, 3),
    }
    assert (
        get_batch_days(late_request) == []
        and get_batch_days(late_request, new_day_request) == [date(2026, 2, 3)] * 2
    )
    with pytest.raises(ValueError, match="new requests within 2026-01-01"):
        get_batch_days(
            *get_distinct_requests(read_tables(data_dir)),
            {**first, "seq": first["seq"] - 1},
        )
