"""Script loads are idempotent, and keys up to the high-water mark are never reused."""

from decimal import Decimal

import pytest

from holdfast.sources.tables import read_table
from holdfast.sources.versions import list_committed_versions
from tests.support.data import (
    assert_same_rows,
    log,
    to_tuples,
    write_rows,
    write_tables,
)
from tests.support.running import JOBS


def make_medicine_script(*kinds):
    return log(
        *(
            {"target": "medicines", "facility_id": 1, "item_type": kind}
            for kind in kinds
        )
    )


@pytest.fixture
def folder(tmp_path):
    return write_tables(
        tmp_path,
        facilities=[(1, "clinic")],
        clinics=[(1, 0)],
        warehouses=[(1, Decimal(0))],
        medicines=[(4, "salve", None, 1), (9, "tonic", None, 1)],
        intake_rows=make_medicine_script("bandage"),
    )


def medicines(spark, folder):
    return dict(
        to_tuples(
            read_table(spark, folder, "medicines").select("medicine_id", "purpose")
        )
    )


def test_script_load_is_idempotent_until_tables_are_rebuilt(spark, tmp_path, folder):
    first_result = to_tuples(JOBS["extend_database"](spark, folder, folder))
    write_rows(
        tmp_path / "intake_rows.parquet", "intake_rows", make_medicine_script("splint")
    )
    JOBS["extend_database"](spark, folder, folder)
    write_rows(
        tmp_path / "intake_rows.parquet", "intake_rows", make_medicine_script("bandage")
    )
    for output in (folder, f"{tmp_path}/copy"):
        assert_same_rows(JOBS["extend_database"](spark, folder, output), first_result)
        assert medicines(spark, output) == {
            4: "salve",
            9: "tonic",
            10: "bandage",
            11: "splint",
        }
    assert len(list_committed_versions(spark, folder)) == 2

    JOBS["load_supplies"](spark, folder, folder)
    JOBS["extend_database"](spark, folder, folder)
    assert len(list_committed_versions(spark, folder)) == 4
