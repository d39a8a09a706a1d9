"""End-to-end tests on a small synthetic village dataset with hand-calculated expected results."""

from datetime import date
from decimal import Decimal

import pytest

from holdfast.plans import deletes, housing, loads, reports
from holdfast.sources.tables import TableFolder
from tests.support.data import (
    assert_same_rows,
    collect_column_by_seq,
    log,
    make_request,
    to_tuples,
    write_rows,
    write_tables,
)

FARM, CLINIC, DEPOT, FULL_HOUSE, ROOMY_HOUSE, EMPTY_HOUSE = range(1, 7)


def row(target, **fields):
    return {"target": target, **fields}


SCRIPT = log(
    *(
        row("facilities", facility_id=facility_id, kind=kind)
        for facility_id, kind in enumerate(
            ["farm", "clinic", "warehouse", "house", "house", "house"], 1
        )
    ),
    row("farms", facility_id=FARM, animal_count="12", crop="kūmara"),
    row("clinics", facility_id=CLINIC),
    row("warehouses", facility_id=DEPOT, water_l="80.25"),
    row("houses", facility_id=FULL_HOUSE, house_no=21, capacity="2"),
    row("houses", facility_id=ROOMY_HOUSE, house_no=22, capacity="3"),
    row("houses", facility_id=EMPTY_HOUSE, house_no=23),
    row("residents", resident_id=1, age="14", house_no=21),
    row("residents", resident_id=2, age="15", health="Sick", house_no=21),
    row("residents", resident_id=3, age="52", house_no=22),
    row("residents", resident_id=4, age="81", health="incapacitated", house_no=22),
    row("workers", resident_id=2, facility_id=FARM),
    row("workers", resident_id=3, facility_id=DEPOT),
    row("weapons", item_type="crossbow", ammo="9", facility_id=DEPOT),
    row(
        "weapons", item_type="flare gun", availability="unavailable", facility_id=DEPOT
    ),
    row("foods", item_type="oats", weight_kg="1.0065", facility_id=DEPOT),
    row(
        "foods",
        item_type="lentils",
        weight_kg="40",
        expires_on="2020-01-01",
        facility_id=DEPOT,
    ),
    *[row("medicines", item_type="splint", expires_on="2027-05-01", facility_id=CLINIC)]
    * 2,
)


@pytest.fixture(scope="module")
def village(spark, tmp_path_factory):
    """Return a folder containing the intake rows and the first table version built from them."""
    folder = tmp_path_factory.mktemp("village")
    path = write_tables(folder, intake_rows=SCRIPT)
    loads.rebuild_and_report(spark, path, path, strict=True)
    return folder


@pytest.fixture
def with_requests(village):
    def write_requests(*requests):
        write_rows(
            village / "change_requests.parquet", "change_requests", log(*requests)
        )
        return str(village)

    return write_requests


def move(resident_id, house_no):
    return make_request("residents", "move", resident_id=resident_id, house_no=house_no)


@pytest.mark.parametrize(
    "report, expected",
    {
        "house_scan": [(4, 21, 2, 2), (5, 22, 3, 2), (6, 23, None, 0)],
        "house_occupancy": [(21, 2, 2), (22, 3, 2), (23, None, 0)],
        "residents_per_house": [(21, 2), (22, 2), (23, 0)],
        "residents_with_house": [
            (1, 14, "healthy", 21),
            (2, 15, "sick", 21),
            (3, 52, "healthy", 22),
            (4, 81, "incapacitated", 22),
        ],
        "workers_with_workplace": [(2, 15, "farm"), (3, 52, "warehouse")],
        "weapons_by_warehouse": [("crossbow", 9, DEPOT), ("flare gun", 0, DEPOT)],
        "medicines_by_clinic": [("splint", date(2027, 5, 1), 2, CLINIC)] * 2,
        "facility_inventory": [
            ("warehouse", "crossbow", 9, Decimal("41.007"), None, None),
            ("warehouse", "flare gun", 0, Decimal("41.007"), None, None),
            *[("clinic", None, None, None, "splint", date(2027, 5, 1))] * 2,
        ],
        "workers": [(2, FARM), (3, DEPOT), (4, None)],
        "farms": [(FARM, 12, "kūmara", 1)],
        "clinics": [(CLINIC, 1, 0, 2)],
        "warehouses": [(DEPOT, Decimal("80.250"), 2, Decimal("41.007"))],
    }.items(),
)
def test_tables_and_reports(spark, village, report, expected):
    assert_same_rows(TableFolder(spark, str(village))[report], expected)


def test_inventory_filtered_by_id_includes_facility_without_stock(spark, village):
    inventory_df = reports.facility_inventory(
        spark, str(village), facility_ids=[FARM, CLINIC]
    )
    assert sorted(kind for kind, *_ in to_tuples(inventory_df)) == [
        "clinic",
        "clinic",
        "farm",
    ]


def test_custom_sql_can_query_aggregate_columns(spark, village):
    sql = "SELECT kind, food_kg FROM facilities JOIN warehouses USING (facility_id)"
    result_df = reports.query_tables(spark, str(village), sql)
    assert to_tuples(result_df) == [("warehouse", Decimal("41.007"))]


def test_admissions_are_rejected_with_first_applicable_reason(spark, with_requests):
    admissions = (
        make_request("residents", "insert", house_no=house_no)
        for house_no in (22, 22, 23, 99, None)
    )
    assert collect_column_by_seq(
        housing.admit_residents(spark, with_requests(*admissions))
    ) == [
        "OK",
        "HOUSE_FULL",
        "CAPACITY_NULL",
        "HOUSE_NOT_FOUND",
        "HOUSE_NOT_FOUND",
    ]


def test_move_frees_capacity_only_for_later_moves(spark, with_requests):
    moves = [
        move(3, 21),
        move(1, 21),
        move(1, 22),
        move(2, 22),
        move(3, 21),
        move(9, 22),
    ]
    assert collect_column_by_seq(
        housing.move_residents(spark, with_requests(*moves))
    ) == [
        "HOUSE_FULL",
        "OK",
        "OK",
        "HOUSE_FULL",
        "OK",
        "RESIDENT_NOT_FOUND",
    ]


def test_reaching_working_age_twice_enrols_worker_once(spark, with_requests):
    age_updates = (
        make_request("residents", "set_age", resident_id=1, age=age)
        for age in (15, 14, 15)
    )
    workers_df = housing.enrol_on_age_change(spark, with_requests(*age_updates))
    assert to_tuples(workers_df.filter("enrolled_seq IS NOT NULL")) == [(1, None, 1)]


def test_deleting_facility_in_use_is_restricted_and_preserves_workers(
    spark, with_requests, tmp_path
):
    ids_to_delete = (DEPOT, FULL_HOUSE, FARM, FARM, EMPTY_HOUSE)
    folder = with_requests(
        *(
            make_request("facilities", "delete", facility_id=facility_id)
            for facility_id in ids_to_delete
        )
    )
    result_df = deletes.decommission_facilities(spark, folder, str(tmp_path))
    assert collect_column_by_seq(result_df) == [
        "RESTRICTED",
        "RESTRICTED",
        "OK",
        "NOT_FOUND",
        "OK",
    ]
    output = TableFolder(spark, str(tmp_path))
    assert_same_rows(output["workers"], [(2, None), (3, DEPOT), (4, None)])
    assert (output["farms"].count(), output["houses"].count()) == (0, 2)
