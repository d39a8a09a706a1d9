"""Streaming results are independent of batch boundaries, redeliveries, crashes and restarts."""

import os
import re
from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from holdfast.sources import versions
from holdfast.sources.tables import TableFolder
from holdfast.sources.versions import Version, list_committed_versions
from holdfast.streaming import database, landing, people
from holdfast.streaming.runner import StreamJob, StreamState, run_stream
from tests.support.data import (
    assert_same_rows,
    log,
    read_tables,
    make_request,
    write_rows,
    write_tables,
)
from tests.support.feed_model import (
    Settlement,
    check_ledger,
    health_events,
    lower,
    get_distinct_requests,
)
from tests.support.running import (
    JOBS,
    final_plan,
    count_partitions_read,
    run_selected_jobs,
)

UNORDERED_JOBS = ["stream_land_requests", "stream_daily_deliveries"]
ORDERED_JOBS = [
    "apply_change_stream",
    "stream_supply_totals",
    "stream_worker_counts",
    "stream_admissions",
]


def init_feed_dir(folder: Path, **tables) -> str:
    """Write the base tables and create an empty change feed directory alongside them."""
    write_tables(folder, **tables)
    (folder / "change_requests.parquet").unlink()
    (folder / "change_requests.parquet").mkdir()
    return str(folder)


def write_feed_file(folder: str, rows: list[dict]) -> None:
    feed_dir = Path(folder, "change_requests.parquet")
    file_index = len(list(feed_dir.iterdir()))
    write_rows(feed_dir / f"{file_index}.parquet", "change_requests", rows)
    os.utime(feed_dir / f"{file_index}.parquet", (1_800_000_000 + file_index,) * 2)


def split_into_three_batches(tables: dict, ordered: bool) -> list[list[dict]]:
    """Split the feed into three batches; the last also redelivers rows from the first two."""
    rows = tables["change_requests"]
    rows = sorted(rows, key=lambda r: r["seq"]) if ordered else rows
    third = len(rows) // 3
    return [
        rows[:third],
        rows[third : 2 * third],
        rows[2 * third :] + rows[: 2 * third : 5],
    ]


@pytest.fixture(scope="module")
def restarted(request, spark, crowded, tmp_path_factory):
    """Return each stream's result and folders after one batch, a restart and two more batches."""
    tables = read_tables(crowded)
    root = tmp_path_factory.mktemp("streams")

    def run(name):
        folder = init_feed_dir(root / name, **tables)
        state_dir = str(root / f"{name}-state")
        first, *rest = split_into_three_batches(
            tables, ordered=name not in UNORDERED_JOBS
        )
        write_feed_file(folder, first)
        JOBS[name](spark, folder, state_dir)
        for batch in rest:
            write_feed_file(folder, batch)
        result_df = JOBS[name](spark, folder, state_dir, files_per_batch=1)
        assert len(list_committed_versions(spark, state_dir)) == 3
        return result_df, TableFolder(spark, folder), state_dir

    return run_selected_jobs(request, run)


@pytest.fixture(scope="module")
def shuffled(request, spark, crowded, tmp_path_factory):
    """Run each stream on an out-of-order feed split into three files, one per micro-batch."""
    tables = read_tables(crowded)
    root = tmp_path_factory.mktemp("shuffled")
    folder = init_feed_dir(root / "data", **tables)
    for batch in split_into_three_batches(tables, ordered=False):
        write_feed_file(folder, batch)

    def run(name):
        return JOBS[name](spark, folder, str(root / name), files_per_batch=1), str(
            root / name
        )

    return run_selected_jobs(request, run)


def test_small_batch_writes_only_changed_rows(spark, tmp_path):
    base_tables = {
        "facilities": [(n, "hut") for n in range(1, 9)],
        "houses": [(1, 1, 5), (2, 2, 5)],
        "clinics": [(3, 5), (4, 3), (5, 1)],
        "residents": [(n, 30, "sick", 1) for n in range(4)],
        "workers": [(0, 3), (1, 4)],
    }
    folder = init_feed_dir(tmp_path / "data", **base_tables)
    state_dir = f"{tmp_path}/state"
    database.stream_all_changes(spark, folder, state_dir)
    clinic_delete = make_request("facilities", "delete", facility_id=3)
    recovery = make_request("residents", "set_health", resident_id=2, health="healthy")
    write_feed_file(folder, log(clinic_delete, recovery))
    database.stream_all_changes(spark, folder, state_dir)
    paths = tmp_path.glob("state/*/*_changes.parquet")
    row_counts = {path.stem: pq.read_table(path).num_rows for path in paths}
    assert len(row_counts) == 10
    changed = {
        name.removesuffix("_changes"): count
        for name, count in row_counts.items()
        if count
    }
    assert changed == {"facilities": 1, "clinics": 2, "residents": 1, "workers": 1}
    clinics_df = TableFolder(spark, state_dir)["clinics"].select(
        "facility_id", "patient_count"
    )
    assert_same_rows(clinics_df, [(4, 2), (5, 1)])


@pytest.mark.parametrize("name", ["stream_patient_ledger"])
def test_clinic_assignment_is_independent_of_batch_boundaries(
    spark, restarted, crowded, name
):
    ledger_df, db, state_dir = restarted[name].result()
    tables = read_tables(crowded)
    patient_counts = check_ledger(
        tables, health_events(tables, arrivals=True), ledger_df.collect()
    )
    assert_same_rows(ledger_df, JOBS[name](spark, crowded))
    clinics_df = StreamState(people.PATIENT_LEDGER, db, state_dir)["clinics"]
    assert_same_rows(clinics_df, patient_counts.items())


@pytest.mark.parametrize("name", ["apply_change_stream"])
def test_resident_stream_updates_tables_and_totals(restarted, crowded, name):
    state = StreamState(people.RESIDENT_CHANGES, *restarted[name].result()[1:])
    assert_people_state(state, read_tables(crowded))


def assert_people_state(state, tables):
    model = Settlement(tables).run(get_distinct_requests(tables, ["residents"]))
    assert_same_rows(
        state["residents"].selectExpr(
            "resident_id", "age", "lower(health)", "house_no"
        ),
        [
            (key, age, lower(health), house)
            for key, age, health, house in model.table("residents")
        ],
    )
    assert_same_rows(state["workers"], model.table("workers"))
    for house in state["houses"].collect():
        assert house.resident_count == model.children["residents"][house.house_no]
    for workplace in state["farms"].collect() + state["clinics"].collect():
        assert (
            workplace.worker_count == model.children["workers"][workplace.facility_id]
        )
    clinics_df = state["clinics"].select("facility_id", "patient_count")
    assert_same_rows(clinics_df, model.patient_counts())


def resident_request(op, key, **fields):
    return make_request("residents", op, resident_id=key, **fields)


def build_late_arrival_cases(crowded):
    """Return each case's tables and its sets of late sequence numbers, one set per late batch."""
    single_bed_houses = [(n, n, 1) for n in range(60)]
    base_tables = {
        "houses": [*single_bed_houses, (99, 99, 500)],
        "farms": [(70, 0, None)],
        "clinics": [(80, 1), (81, 0)],
        "residents": [(n, 14, "healthy", n if n < 60 else 99) for n in range(200)],
        "workers": [(0, 70)],
    }
    age_updates = [resident_request("set_age", n, age=15) for n in range(100, 200)]
    arrivals = [
        resident_request("insert", n, age=30, health="sick", house_no=0)
        for n in (300, 301)
    ]
    departure = resident_request("delete", 0)
    recovery = resident_request("set_health", 301, health="healthy")
    moves = [resident_request("move", n + 1, house_no=n) for n in range(59)]
    tables = read_tables(crowded)
    model = Settlement(tables)
    accepted_seqs = [
        r["seq"]
        for r in get_distinct_requests(tables, ["residents"])
        if model.apply(r) == "OK" and r["op"] != "set_age"
    ]
    return {
        "bed": (
            {
                **base_tables,
                "change_requests": log(departure, *arrivals, recovery, *age_updates),
            },
            [{1}, {2}],
        ),
        "chain": (
            {**base_tables, "change_requests": log(departure, *moves, *age_updates)},
            [{1}],
        ),
        "crowded": (tables, [set(accepted_seqs[::12])]),
    }


@pytest.fixture(scope="module")
def corrected(request, spark, crowded, tmp_path_factory):
    root = tmp_path_factory.mktemp("late")
    cases = build_late_arrival_cases(crowded)

    def run(name):
        tables, late_batches = cases[name]
        db = TableFolder(spark, write_tables(root / name, **tables))
        state = StreamState(people.RESIDENT_CHANGES, db, f"{root}/{name}-state")
        feed_df = db["change_requests"]
        state.apply_batch(feed_df.filter(~feed_df.seq.isin(*set.union(*late_batches))))
        for seqs in late_batches:
            state.apply_batch(feed_df.filter(feed_df.seq.isin(*seqs)))
        return state, db.folder

    return run_selected_jobs(request, run)


@pytest.mark.parametrize(
    "name, reached", [("bed", {300, 301}), ("chain", set(range(60)))]
)
def test_late_request_reprocesses_only_affected_residents(corrected, name, reached):
    state, _ = corrected[name].result()
    latest = max(Path(state.folder).glob("v*"))
    for table in ("verdicts", "residents_changes"):
        assert (
            set(pq.read_table(latest / f"{table}.parquet")["resident_id"].to_pylist())
            == reached
        )


@pytest.mark.parametrize("name", ["stream_land_requests"])
def test_landing_preserves_all_request_columns(restarted, crowded, name):
    state = StreamState(landing.LANDING, *restarted[name].result()[1:])
    assert_same_rows(
        state.inbox.requests().drop("batch"),
        get_distinct_requests(read_tables(crowded)),
    )


def test_micro_batches_use_adaptive_execution_for_skew_handling(spark, crowded):
    plans = []

    def record_plan(tables, requests_df):
        plans.append(final_plan(requests_df.groupBy("target").count()))
        return {}

    run_stream(spark, StreamJob(apply=record_plan), crowded)
    assert plans[0].startswith("AdaptiveSparkPlan")


class TestOneHouse:
    ARRIVALS = log(*[make_request("residents", "insert", house_no=1)] * 4)

    @pytest.fixture
    def folder(self, tmp_path):
        return init_feed_dir(tmp_path / "data", houses=[(1, 1, 3)])

    @pytest.fixture
    def run(self, spark, folder, tmp_path):
        return lambda: tuple(
            people.stream_admissions(spark, folder, f"{tmp_path}/state").first()
        )

    @pytest.fixture
    def state(self, spark, folder, tmp_path):
        db = TableFolder(spark, folder)
        return lambda **options: StreamState(
            people.ADMISSIONS, db, f"{tmp_path}/state", **options
        )

    def test_empty_feed_returns_initial_state(self, run):
        assert run() == (1, 0, 0, 0, 0)

    @pytest.mark.parametrize("committed", [False, True])
    def test_batch_is_applied_exactly_once_after_crash(
        self, folder, run, monkeypatch, committed
    ):
        original_commit = Version.commit

        def crash(version):
            if committed:
                original_commit(version)
            raise OSError("power cut")

        write_feed_file(folder, self.ARRIVALS)
        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="power cut"
        ):
            patch.setattr(Version, "commit", crash)
            run()
        assert run() == (1, 3, 1, 0, 3)

    def test_late_request_is_applied_in_sequence_order(self, spark, tmp_path):
        base_tables = {"houses": [(1, 1, 2)], "residents": [(7, 30, "sick", 1)]}
        folder = init_feed_dir(tmp_path / "full", **base_tables)
        state_dir = f"{tmp_path}/state"
        departure = {**self.ARRIVALS[1], "op": "delete", "resident_id": 7}
        first, _, third, fourth = self.ARRIVALS
        for batch, totals in [
            ([first], (1, 0, 0, 2)),
            ([third], (1, 1, 0, 2)),
            ([departure, first], (2, 0, 1, 2)),
            ([departure, fourth], (2, 1, 1, 2)),
        ]:
            write_feed_file(folder, batch)
            assert people.stream_admissions(spark, folder, state_dir).first() == (
                1,
                *totals,
            )
            assert (
                TableFolder(spark, state_dir)["house_totals"].first().refused
                == totals[1]
            )

    def test_job_without_correction_handler_replays_from_valid_version(
        self, spark, folder
    ):
        write_feed_file(folder, self.ARRIVALS)
        db = TableFolder(spark, folder)
        state = StreamState(replace(people.ADMISSIONS, correct=None), db)
        for seqs in ["1", "3, 4", "2"]:
            state.apply_batch(db["change_requests"].filter(f"seq IN ({seqs})"))
        assert_same_rows(
            state.log("doors")["seq", "admitted"], [(1, 1), (2, 1), (3, 1), (4, 0)]
        )
        assert_same_rows(state["house_totals"]["admitted", "refused"], [(3, 1)])

    def test_deduplication_reads_only_matching_buckets(
        self, spark, folder, monkeypatch
    ):
        write_feed_file(folder, log(*[make_request("foods", "delete")] * 12))
        db = TableFolder(spark, folder)
        feed_df = db["change_requests"]
        state = StreamState(landing.LANDING, db)
        monkeypatch.setattr(versions, "subfolders_holding", pytest.fail)
        for seqs in ["1", "2", "4", "5", "6", "7", "3, 8", "9", "10"]:
            state.apply_batch(feed_df.filter(f"seq IN ({seqs})"))
        for seqs, num_buckets in [
            ("11", 0),
            ("2, 11", 1),
            ("1, 10", 2),
            ("3", 1),
            ("5", 1),
        ]:
            unseen_df = state.inbox.unseen(feed_df.filter(f"seq IN ({seqs})"))
            assert [row.seq for row in unseen_df.collect()] == [11] * ("11" in seqs)
            assert re.search(r"PartitionFilters: \[exists\(", final_plan(unseen_df))
            assert count_partitions_read(unseen_df, "/requests.parquet") == num_buckets

    def test_totals_are_correct_across_alternating_snapshots_and_deltas(
        self, spark, folder, state
    ):
        write_feed_file(folder, self.ARRIVALS)
        feed_df = TableFolder(spark, folder)["change_requests"]
        stream_state = state(full_every=2)
        for seq in range(1, 5):
            stream_state.apply_batch(feed_df.filter(f"seq = {seq}"))
            totals = stream_state["house_totals"].first()
            assert (totals.admitted, totals.refused) == (min(seq, 3), max(seq - 3, 0))
