"""Late requests to any table match an in-order replay of the log, with minimal reprocessing."""

from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from holdfast.sources.tables import TableFolder
from holdfast.streaming.database import ALL_CHANGES
from holdfast.streaming.runner import StreamState
from tests.support.data import log, make_request, write_tables
from tests.support.feed_model import get_distinct_requests
from tests.support.generate import generate_settlement
from tests.support.running import run_selected_jobs

BASE_TABLES = {
    "facilities": [(n, f"site {n}") for n in range(1, 15)],
    "houses": [(1, 1, 1), (2, 2, 1), (3, 3, 99), (4, 4, 5)],
    "farms": [(5, 3, "rye"), (6, 0, None)],
    "clinics": [(7, 2), (8, 1), (9, 0)],
    "warehouses": [(10, Decimal(7)), (11, Decimal(0))],
    "medicines": [(1, "pain", None, 8), (2, "pain", None, 8)],
    "weapons": [(1, "bow", 0, "available", 10)],
    "residents": [(n, 30, "sick", min(n, 3)) for n in range(1, 9)],
    "workers": [(3, 7), (4, 7), (5, 10), (6, 12)],
}


def late(row):
    return {**row, "fate": "late"}


def redone(row):
    return {**row, "fate": "redone"}


def resident_request(op, key, **fields):
    return make_request("residents", op, resident_id=key, **fields)


def worker_request(op, key, workplace_id=None):
    return make_request("workers", op, resident_id=key, facility_id=workplace_id)


def item(target, op, key, facility_id=None):
    return make_request(
        target, op, item_id=key, facility_id=facility_id, weight_kg=Decimal(2)
    )


def facility_request(op, key, **fields):
    return make_request("facilities", op, facility_id=key, **fields)


SCENARIOS = {
    # Late stock blocks a clinic's deletion, so it keeps its workers and patients. Clinic 8 can
    # never be deleted, so it creates no dependencies.
    "a closing is taken back": [
        late(item("medicines", "move", 1, 7)),
        facility_request("delete", 8),
        item("medicines", "insert", 3, 8),
        redone(facility_request("delete", 7)),
        redone(worker_request("assign", 4, 5)),
        worker_request("insert", 7, 5),
        redone(item("medicines", "insert", 4, 7)),
        redone(facility_request("rekey", 13, new_facility_id=7)),
        resident_request("set_health", 8, health="healthy"),
    ],
    # Late deletes unblock deleting a now-empty warehouse and rekeying a now-unstaffed facility.
    "refusals are lifted": [
        late(item("weapons", "delete", 1)),
        late(resident_request("delete", 6)),
        redone(facility_request("delete", 10)),
        redone(item("foods", "insert", 1, 10)),
        redone(item("foods", "move", 1, 11)),
        item("foods", "insert", 2, 11),
        redone(facility_request("rekey", 12, new_facility_id=10)),
        redone(worker_request("insert", 7, 10)),
        resident_request("insert", 20, age=20, health="healthy", house_no=3),
    ],
    # A capacity increase triggers a chain of moves. House 3 never reaches capacity, so it creates
    # no dependencies.
    "a bed is added": [
        resident_request("set_age", 2, age=31),
        late(make_request("houses", "set_capacity", facility_id=1, capacity=2)),
        redone(resident_request("move", 2, house_no=1)),
        redone(make_request("houses", "renumber", facility_id=2, house_no=22)),
        redone(resident_request("move", 3, house_no=22)),
        resident_request("move", 4, house_no=4),
        resident_request("insert", 20, age=20, health="sick", house_no=3),
        redone(resident_request("insert", 21, age=20, health="sick", house_no=1)),
    ],
}
UNRELATED_REQUESTS = [item("foods", "insert", key, 11) for key in range(100, 110)]
# Each case has a settlement seed and one predicate per late batch that selects its log positions.
GENERATED_SCENARIOS = {
    "stragglers": (
        2,
        [lambda n: n >= 300 and n % 40, lambda n: n >= 300 and not n % 40],
    ),
    "overlapping delays": (
        3,
        [lambda n: n % 60 == 50, lambda n: n % 90 == 7 or n >= 580],
    ),
}


def build_case_batches(name):
    """Return a scenario's tables and the sequence numbers of each batch after the first."""
    if name in SCENARIOS:
        requests = log(*SCENARIOS[name], *UNRELATED_REQUESTS)
        return {**BASE_TABLES, "change_requests": requests}, [
            get_seqs_by_outcome(name, "late")
        ]
    seed, predicates = GENERATED_SCENARIOS[name]
    tables = generate_settlement(seed, rows=600)
    seqs = [row["seq"] for row in get_distinct_requests(tables)]
    return tables, [
        [seq for n, seq in enumerate(seqs) if in_batch(n)] for in_batch in predicates
    ]


def get_seqs_by_outcome(name, *outcomes):
    return [row["seq"] for row in log(*SCENARIOS[name]) if row.get("fate") in outcomes]


@pytest.fixture(scope="module")
def corrected(request, spark, tmp_path_factory):
    """Return each scenario's final state and data folder, restarting before every batch."""
    root = tmp_path_factory.mktemp("late-changes")

    def run(name):
        (tables, batches), folder = build_case_batches(name), root / name.replace(
            " ", "-"
        )
        db = TableFolder(spark, write_tables(folder, **tables))
        feed_df = db["change_requests"]
        for batch_filter in [
            ~feed_df.seq.isin(sum(batches, [])),
            *map(feed_df.seq.isin, batches),
        ]:
            state = StreamState(ALL_CHANGES, db, f"{folder}-state")
            state.apply_batch(feed_df.filter(batch_filter))
        return state, db.folder

    return run_selected_jobs(request, run)


def latest_version_dir(state):
    return max(Path(state.folder).glob("v*"))


@pytest.mark.parametrize("name", SCENARIOS)
def test_reprocesses_only_late_requests_and_their_dependents(corrected, name):
    state, _ = corrected[name].result()
    processed = pq.read_table(latest_version_dir(state) / "verdicts.parquet")[
        "seq"
    ].to_pylist()
    assert sorted(processed) == get_seqs_by_outcome(name, "late", "redone")


@pytest.mark.parametrize("name", ["a bed is added"])
def test_writes_only_changed_rows(corrected, name):
    state, _ = corrected[name].result()
    paths = latest_version_dir(state).glob("*_changes.parquet")
    row_counts = {
        path.stem: count for path in paths if (count := pq.read_table(path).num_rows)
    }
    assert row_counts == {"houses_changes": 3, "residents_changes": 2}
