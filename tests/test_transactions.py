"""Statements are atomic and produce the same result as serial execution."""

import random
from copy import deepcopy
from itertools import count

import pytest
from holdfast.operators.revisions import RevisableTable
from tests.support.data import (
    assert_same_rows,
    log,
    read_tables,
    make_request,
    write_tables,
)
from tests.support.feed_model import Settlement, get_distinct_requests
from tests.support.generate import generate_settlement

CASES = ["sample", "mixed", "empty"]


def generate_mixed_statements(folder):
    """Write a dense feed regrouped into statements of valid rows, some ending in a rejected row."""
    tables = read_tables(write_tables(folder, **generate_settlement(seed=4, rows=900)))
    rng = random.Random(0)
    committed = Settlement(tables)
    statement_id = 0
    tables["change_requests"], pending = get_distinct_requests(tables), deepcopy(
        committed
    )
    for row in tables["change_requests"]:
        is_ok = pending.apply(row) == "OK"
        should_abort = not is_ok and rng.random() < 0.05
        row["statement_id"] = (
            statement_id if is_ok or should_abort else -abs(row["seq"]) - 100
        )
        if should_abort or is_ok and rng.random() < 0.25:
            committed = committed if should_abort else pending
            statement_id = statement_id + 1
            pending = deepcopy(committed)
    return write_tables(folder, **tables)


def make_chained_statement(n):
    """Build the n-th statement of several chains where each outcome depends on the previous one."""

    def make_resident_request(op, key, house):
        return make_request(
            "residents", op, resident_id=key, house_no=house, age=30, health="sick"
        )

    def make_medicine_request(op, key):
        return make_request("medicines", op, item_id=key, facility_id=-1)

    return [
        [make_resident_request("move", n + 1, n)],
        [make_resident_request("move", 2001 + n, 2000 + n)],
        [
            make_resident_request("insert", 10_000 + 2 * n + i, 4000 + n + i)
            for i in (0, 1)
        ],
        [make_resident_request("move", 6000 + n * n % 7 % 2, 6000 + n * n % 11 % 3)],
        [make_medicine_request("insert", n + 1), make_medicine_request("delete", n)],
        [make_request("workers", "insert", resident_id=n + i) for i in (1, 2)],
        [make_request("houses", "renumber", facility_id=7001 + n, house_no=7000 + n)],
        [
            make_request(
                "facilities", "rekey", facility_id=9000 + n, new_facility_id=9001 + n
            )
        ],
    ]


def make_facility_chained_statement(n):
    """Build the n-th statement of chains where each resizes or deletes the next one's facility."""

    def make_arrival(key):
        return make_request(
            "residents", "insert", resident_id=key, house_no=key, age=9, health="sick"
        )

    delivery = make_request("medicines", "insert", item_id=n, facility_id=6000 + n)
    return [
        [
            make_arrival(n),
            make_request("houses", "set_capacity", facility_id=1 + n, capacity=0),
        ],
        [
            make_arrival(2000 + n),
            make_request("houses", "set_capacity", facility_id=2001 + n, capacity=1),
        ],
        [
            make_arrival(4000 + n),
            make_request("facilities", "delete", facility_id=4001 + n),
        ],
        [delivery, make_request("facilities", "delete", facility_id=6001 + n)],
    ]


def test_compaction_preserves_rows_and_clears_revisions(spark):
    def make_df(*rows):
        return spark.createDataFrame(list(rows), "key long, value long")

    table = RevisableTable("key")
    table.put(make_df((1, 1), (2, 2), (3, 3)))
    table.put(make_df((1, 10)), make_df((1, 0), (2, 0)).select("key"))
    table.compact()
    assert table.revisions is None
    table.put(make_df((3, 30)), make_df((3, 0)).select("key"))
    assert_same_rows(table.rows, [(1, 10), (3, 30)])
    assert_same_rows(table.newest, [(3, 30)])
