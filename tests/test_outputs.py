"""Job outputs (tables, totals and quarantined rows) are correct and committed atomically."""

from collections import Counter
from pathlib import Path

import pytest

from holdfast.functions.verdicts import refused
from holdfast.operators.constraints import audit_integrity
from holdfast.schema import SUPPLIES, TABLES, table_named
from holdfast.sources import versions
from holdfast.sources.tables import TableFolder, read_table
from tests.support.data import (
    assert_same_rows,
    read_tables,
    run_sql,
    to_tuples,
    write_tables,
)
from tests.support.feed_model import Settlement, sample_open_clinic
from tests.support.running import DEFINITIONS, JOBS, run_selected_jobs
from tests.support.script_model import LoadModel

ALL_TABLES = " ".join(table.name for table in TABLES)
SUPPLY_TABLES = "weapons foods medicines warehouses clinics"
REPORTS = (
    "house_scan house_occupancy residents_with_house workers_with_workplace weapons_by_warehouse "
    "medicines_by_clinic residents_per_house facility_inventory"
)


@pytest.fixture(scope="module")
def written(request, spark, crowded, tmp_path_factory):
    """Run each job on the `crowded` dataset and return its result and output folder."""
    root = tmp_path_factory.mktemp("outputs")

    def run(name):
        return JOBS[name](spark, crowded, str(root / name)), TableFolder(
            spark, str(root / name)
        )

    return run_selected_jobs(request, run)


@pytest.mark.parametrize(
    "name", ["register_arrivals", "decommission_facilities", "extend_database"]
)
def test_quarantine_matches_rejected_rows(written, name):
    verdicts_df, output = written[name].result()
    rejections = to_tuples(refused(verdicts_df).select("seq", "reason"))
    assert rejections
    assert_same_rows(output["quarantine"].select("seq", "reason"), rejections)


@pytest.mark.parametrize("name", ["register_arrivals"])
def test_patient_counts_include_sick_arrivals(written, crowded, name):
    model, (verdicts_df, output) = (
        Settlement(read_tables(crowded)),
        written[name].result(),
    )
    sick_seqs = [row.seq for row in verdicts_df.collect() if row.is_patient]
    assert sick_seqs
    model.patients.extend(
        sample_open_clinic(seq, model.roster, model.roster) for seq in sick_seqs
    )
    clinics_df = output["clinics"].select("facility_id", "patient_count")
    assert_same_rows(clinics_df, model.patient_counts())


@pytest.mark.parametrize("name", ["extend_database"])
def test_incremental_load_preserves_existing_rows_and_appends_new_rows(
    written, crowded, name
):
    tables = read_tables(crowded)
    output = written[name].result()[1]
    load = LoadModel(tables["intake_rows"], tables)
    model = Settlement(tables)
    for key, resident in load.tables["residents"].items():
        if resident["age"] >= 15:
            model.rows["workers"].setdefault(key, (None,))
    for table in TABLES:
        for key, row in load.tables[table.name].items():
            model.rows[table.name][key] = tuple(
                row.get(f.cell, 0) for f in table.fields[1:]
            )
    clinics = model.rows["clinics"]
    for seq, target, key, reason in load.verdicts:
        if (target, reason) == ("residents", "OK") and load.tables[target][key][
            "health"
        ] == "sick":
            clinic = sample_open_clinic(seq, sorted(clinics), clinics)
            clinics[clinic] = (clinics[clinic][0] + 1,)
    for table in TABLES:
        assert_same_rows(
            output[table.name].select(*table.columns), model.table(table.name)
        )


@pytest.mark.parametrize("name", ["merge_facility_details"])
def test_every_detail_row_is_merged_or_quarantined(written, crowded, name):
    (result_df, output), script = (
        written[name].result(),
        read_tables(crowded)["intake_rows"],
    )
    for table in map(table_named, ("facilities", "farms", "warehouses")):
        table_df = result_df.filter(result_df.table_name == table.name)
        assert_same_rows(output[table.name], table_df.select(*table.columns))
        num_merged = sum(row.is_new + row.update_count for row in table_df.collect())
        num_quarantined = (
            output["quarantine"].filter(f"target = '{table.name}'").count()
        )
        assert num_merged + num_quarantined == sum(
            row["target"] == table.name for row in script
        )


@pytest.mark.parametrize("name", ["repair_references"])
def test_repair_is_idempotent_and_quarantines_removed_rows(
    spark, written, crowded, name
):
    tables, (repairs_df, output) = read_tables(crowded), written[name].result()
    assert JOBS[name](spark, output.folder).collect() == []
    unassigned_ids = {
        row.row_id for row in repairs_df.collect() if row.action == "UNASSIGNED"
    }
    for worker in (w for w in tables["workers"] if w["resident_id"] in unassigned_ids):
        worker["workplace_id"] = None
    for table in TABLES[1:]:
        removed_df = output["quarantine"].filter(f"table_name = '{table.name}'")
        parts = (
            to_tuples(df.select(*table.columns))
            for df in (output[table.name], removed_df)
        )
        assert_same_rows(sum(parts, []), tables[table.name])


@pytest.mark.parametrize("name", ["rebuild_and_report"])
def test_rebuild_produces_valid_tables_and_correct_totals(written, crowded, name):
    script, (result_df, output) = (
        read_tables(crowded)["intake_rows"],
        written[name].result(),
    )
    load = LoadModel(script)
    loaded = load.tables

    def aggregate_children(key, parents, child, column=None):
        rows = [row for row in loaded[child].values() if row["facility_id"] == key]
        amounts = [row[column] if column else 1 for row in rows]
        return (
            sum(amounts) if any(key in loaded[parent] for parent in parents) else None
        )

    expected = [
        (
            key,
            facility["kind"],
            (
                load.occupancy[loaded["houses"][key]["house_no"]]
                if key in loaded["houses"]
                else None
            ),
            aggregate_children(key, ["farms", "clinics"], "workers"),
            aggregate_children(key, ["clinics"], "medicines"),
            aggregate_children(key, ["warehouses"], "weapons"),
            aggregate_children(key, ["warehouses"], "foods", "weight_kg"),
        )
        for key, facility in loaded["facilities"].items()
    ]
    assert_same_rows(result_df.drop("patient_count"), expected)
    patient_counts = dict(
        to_tuples(result_df.select("facility_id", "patient_count").dropna())
    )
    assert set(patient_counts) == set(loaded["clinics"])
    sick_residents = [r for r in loaded["residents"].values() if r["health"] == "sick"]
    assert sum(patient_counts.values()) == len(sick_residents)
    assert {row.finding for row in audit_integrity(output).collect()} <= {
        "SEVERAL_SUBTYPES"
    }

    reasons = {seq: reason for seq, _, _, reason in load.verdicts if reason != "OK"}
    rejected = [
        (*row.values(), reasons[row["seq"]]) for row in script if row["seq"] in reasons
    ]
    assert_same_rows(output["quarantine"], rejected)


@pytest.mark.parametrize("name", ["publish_reports"])
def test_published_reports_match_sql_definitions(written, crowded, name):
    _, output = written[name].result()
    for report in REPORTS.split():
        assert_same_rows(output[report], run_sql(crowded, DEFINITIONS[report]))


@pytest.mark.parametrize("name", ["load_statements_strict"])
def test_statements_are_loaded_or_quarantined_atomically(written, name):
    result_df, output = written[name].result()
    aborted = {
        row.statement_id: row.row_count
        for row in result_df.collect()
        if not row.committed
    }
    assert (
        Counter(row.statement_id for row in output["quarantine"].collect()) == aborted
    )
    num_committed = sum(row.row_count for row in result_df.collect() if row.committed)
    assert sum(output[table.name].count() for table in SUPPLIES) == num_committed > 0


def test_refresh_updates_only_affected_warehouses(spark, crowded, tmp_path):
    affected_df = JOBS["refresh_affected"](spark, crowded, str(tmp_path)).drop(
        "old_food_kg"
    )
    initial_totals, merged_totals = (
        dict(
            to_tuples(
                read_table(spark, str(tmp_path), name).select("facility_id", "food_kg")
            )
        )
        for name in ("opening_warehouses", "warehouses")
    )
    assert (
        merged_totals == initial_totals | dict(to_tuples(affected_df)) != initial_totals
    )


def test_failed_write_preserves_previous_tables(spark, crowded, tmp_path, monkeypatch):
    folder = write_tables(tmp_path, **read_tables(crowded))
    original_write = versions.write_parquet

    def fail_on_warehouses_write(df, path):
        if path.endswith("warehouses.parquet"):
            raise OSError("disk full")
        return original_write(df, path)

    monkeypatch.setattr(versions, "write_parquet", fail_on_warehouses_write)
    with pytest.raises(OSError, match="disk full"):
        JOBS["delete_rows"](spark, folder, folder)
    assert list(tmp_path.glob("v*/foods.parquet"))
    assert_same_rows(
        read_table(spark, folder, "foods"), read_table(spark, crowded, "foods")
    )
