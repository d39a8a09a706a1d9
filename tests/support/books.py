"""Assertions that check output tables and their aggregates against a pure-Python reference."""

from __future__ import annotations

from collections import Counter

from holdfast.schema import TABLES, Tables
from tests.support.data import assert_same_rows, to_tuples
from tests.support.feed_model import Settlement, lower

# (parent table, total column) -> (parent key, child table, foreign key, sum column or None to count).
TOTALS = {
    ("houses", "resident_count"): ("house_no", "residents", "house_no", None),
    ("farms", "worker_count"): ("facility_id", "workers", "workplace_id", None),
    ("clinics", "worker_count"): ("facility_id", "workers", "workplace_id", None),
    ("clinics", "medicine_count"): ("facility_id", "medicines", "clinic_id", None),
    ("warehouses", "weapon_count"): ("facility_id", "weapons", "warehouse_id", None),
    ("warehouses", "food_kg"): ("facility_id", "foods", "warehouse_id", "weight_kg"),
}


def assert_total(db: Tables, parent_table: str, total_column: str) -> None:
    """Assert that the parent's total column exists and matches the aggregate of its child rows."""
    parent_key, child_table, foreign_key, sum_column = TOTALS[
        parent_table, total_column
    ]
    expected_totals = Counter()
    for row in db[child_table].collect():
        expected_totals[row[foreign_key]] += row[sum_column] if sum_column else 1
    actual = to_tuples(db[parent_table].select(parent_key, total_column))
    assert actual == [
        (parent_id, expected_totals[parent_id]) for parent_id, _ in actual
    ]


def assert_db_matches_model(db: Tables, model: Settlement) -> None:
    """Assert that all ten tables match the model, including patient counts and all other totals."""
    for table in TABLES:
        actual, expected = to_tuples(
            db[table.name].select(*table.columns)
        ), model.table(table.name)
        if table.name == "clinics":
            expected = model.patient_counts()
        actual, expected = (
            [
                [lower(v) if f.labels else v for f, v in zip(table.fields, row)]
                for row in rows
            ]
            for rows in (actual, expected)
        )
        assert_same_rows(actual, expected)
    for parent_table, total_column in TOTALS:
        assert_total(db, parent_table, total_column)
