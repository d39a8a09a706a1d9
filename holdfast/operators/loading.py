"""Load a script into empty or `stored` tables, parent tables first, validating every row.

Rows for all targets stay in one DataFrame, so parsing, key validation and ID assignment each run once
rather than once per table. Rows can only reference explicit keys, so IDs are assigned last.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.functions.verdicts import Reason, filter_accepted, is_ok, refused, verdict
from holdfast.operators.housing import admit_arrivals
from holdfast.operators.intake import (
    AUTO_KEY_TABLES,
    assign_ids,
    value_by_target,
    get_stored_keys,
    targets_any,
    parse_intake_rows,
)
from holdfast.operators.joins import (
    flag_matches,
    flag_duplicates,
    ids,
    lookup_join,
    union_by_name,
)
from holdfast.operators.merge import merge_changes, patch_column
from holdfast.operators.patients import clinic_roster, assign_random_clinics
from holdfast.operators.totals import with_total
from holdfast.operators.workforce import is_working_age
from holdfast.schema import (
    CLINICS,
    FACILITIES,
    HOUSES,
    INTAKE_COLUMNS,
    RESIDENT_COUNT,
    RESIDENTS,
    SICK,
    SUBTYPES,
    SUPPLIES,
    TABLES,
    WAREHOUSES,
    WORKERS,
    Table,
    Tables,
    get_store_foreign_key,
)
from holdfast.sources.scratch import materialize

_KEY_COLUMNS = ["target", "row_id"]


def _apply_rejection_rules(df: DataFrame, *rules: tuple[Column, str]) -> DataFrame:
    """Apply additional rejection rules to the rows that are still OK."""
    return df.withColumn("reason", verdict((~is_ok(), F.col("reason")), *rules))


def _get_accepted_rows(validated: DataFrame, *tables: Table) -> DataFrame:
    return filter_accepted(validated).filter(targets_any(*tables))


def _flag_store_exists(supplies: DataFrame, stores: DataFrame) -> DataFrame:
    """Add `_has_store`, true if the row's store is in the distinct `stores` (target, facility_id)."""
    parent_table = value_by_target(
        lambda table: F.lit(get_store_foreign_key(table).parent), SUPPLIES
    )
    store_keys = stores.selectExpr("target AS _store", "facility_id")
    return flag_matches(
        supplies.withColumn("_store", parent_table), store_keys, "_has_store"
    ).drop("_store")


def _present(loaded: DataFrame, stored: Tables | None, *tables: Table) -> DataFrame:
    """Union the `loaded` rows with the stored rows of `tables`, using the columns of `loaded`."""
    stored_dfs = [
        stored[t.name].withColumn("target", F.lit(t.name)) for t in tables if stored
    ]
    return union_by_name([loaded, *(df.select(*loaded.columns) for df in stored_dfs)])


def _parse_and_check_keys(intake: DataFrame, stored: Tables | None) -> DataFrame:
    """Parse the rows and flag unknown targets, malformed values and duplicate keys."""
    parsed = materialize(parse_intake_rows(intake))
    flagged = flag_duplicates(
        parsed, _KEY_COLUMNS, "_repeated", among=~F.col("malformed")
    )
    if stored:
        flagged = flag_matches(
            flagged, get_stored_keys(stored, TABLES), "_stored", scatter="seq"
        )
        flagged = materialize(
            flagged.withColumn("_repeated", F.expr("_repeated OR _stored"))
        )
    reason = verdict(
        (~targets_any(*TABLES), Reason.UNKNOWN_TARGET),
        (F.col("malformed"), Reason.BAD_ROW),
        (F.col("_repeated") & ~targets_any(WORKERS), Reason.DUPLICATE_KEY),
    )
    return flagged.select(*intake.columns, "row_id", reason)


def _validate_subtypes(
    parsed: DataFrame, facilities: DataFrame, stored: Tables | None
) -> DataFrame:
    subtypes = flag_matches(
        parsed.filter(targets_any(*SUBTYPES)), facilities, "_has_facility"
    )
    subtypes = _apply_rejection_rules(
        subtypes, (~F.col("_has_facility"), Reason.NO_PARENT)
    )
    flagged = flag_duplicates(
        subtypes, ["house_no"], "_taken", among=targets_any(HOUSES) & is_ok()
    )
    if stored:
        stored_house_numbers = ids(stored["houses"], "house_no").distinct()
        flagged = flag_matches(flagged, stored_house_numbers, "_stored", scatter="seq")
        flagged = flagged.withColumn("_taken", F.expr("_taken OR _stored"))
    validated = _apply_rejection_rules(
        flagged, (targets_any(HOUSES) & F.col("_taken"), Reason.DUPLICATE_HOUSE_NO)
    )
    return validated.select(*parsed.columns)


def _validate_supplies(
    parsed: DataFrame, subtypes: DataFrame, stored: Tables | None
) -> DataFrame:
    new_stores = _get_accepted_rows(subtypes, WAREHOUSES, CLINICS).select(
        "target", "facility_id"
    )
    stores = _present(new_stores, stored, WAREHOUSES, CLINICS)
    flagged = _flag_store_exists(parsed.filter(targets_any(*SUPPLIES)), stores)
    return _apply_rejection_rules(
        flagged, (~F.col("_has_store"), Reason.NO_PARENT)
    ).select(*parsed.columns)


def _validate_people(
    parsed: DataFrame, facilities: DataFrame, subtypes: DataFrame, stored: Tables | None
) -> DataFrame:
    houses = _present(
        _get_accepted_rows(subtypes, HOUSES).select("house_no", "capacity"),
        stored,
        HOUSES,
    )
    houses = houses.withColumn("resident_count", F.expr("0L"))
    if stored:
        houses = with_total(houses, stored["residents"], RESIDENT_COUNT)
    residents = materialize(
        admit_arrivals(parsed.filter(targets_any(RESIDENTS)), houses)
    )
    worker_ids = (
        filter_accepted(residents)
        .filter(is_working_age())
        .select("resident_id")
        .dropna()
    )
    if stored:
        worker_ids = _present(worker_ids, stored, WORKERS).distinct()
    flagged = flag_matches(
        parsed.filter(targets_any(WORKERS)), facilities, "_has_facility", scatter="seq"
    )
    workers = _apply_rejection_rules(
        flag_matches(flagged, worker_ids, "_enrolled"),
        (F.col("facility_id").isNotNull() & ~F.col("_has_facility"), Reason.NO_PARENT),
        (~F.col("_enrolled"), Reason.NOT_A_WORKER),
    )
    return union_by_name([residents, workers]).select(*parsed.columns)


def validate_script(
    intake: DataFrame,
    stored: Tables | None = None,
    supplies: bool = True,
    people: bool = True,
    marks: DataFrame | None = None,
) -> DataFrame:
    """Return the script's parsed rows, each with a `reason` and an explicit or assigned `row_id`.

    Checks include the keys, house numbers, parents, residents and workers of the ten `stored` tables.
    Facilities and their subtypes are always validated, as everything else depends on them. Set
    `supplies` or `people` (residents and workers) to False to exclude those rows. Assigned IDs are
    always above the high-water marks in `marks` (target, row_id).
    """
    excluded_tables = [
        *(() if supplies else SUPPLIES),
        *(() if people else (RESIDENTS, WORKERS)),
    ]
    parsed = _parse_and_check_keys(
        intake.filter(~targets_any(*excluded_tables)), stored
    )
    new_facilities = (
        _get_accepted_rows(parsed, FACILITIES).select("facility_id").dropna()
    )
    facilities = _present(new_facilities, stored, FACILITIES)
    subtypes = materialize(_validate_subtypes(parsed, facilities, stored))
    validated_dfs = [
        parsed.filter(targets_any(FACILITIES) | ~targets_any(*TABLES)),
        subtypes,
    ]
    if supplies:
        validated_dfs.append(_validate_supplies(parsed, subtypes, stored))
    if people:
        validated_dfs.append(_validate_people(parsed, facilities, subtypes, stored))
    reserved_keys = get_stored_keys(stored, AUTO_KEY_TABLES) if stored else None
    reserved_keys = (
        reserved_keys
        if marks is None
        else union_by_name(df for df in (reserved_keys, marks) if df is not None)
    )
    return materialize(
        assign_ids(
            materialize(union_by_name(validated_dfs)), reserved_keys, among=is_ok()
        )
    )


def build_loaded_table(
    validated: DataFrame, table: Table, stored: Tables | None = None
) -> DataFrame:
    """Combine the stored and accepted rows of `table`, using the table's column names."""
    if table is WORKERS:
        adults = build_loaded_table(validated, RESIDENTS).filter(is_working_age())
        workers = adults.selectExpr("resident_id", "bigint(NULL) AS workplace_id")
        if stored:
            workers = merge_changes(workers, stored["workers"], WORKERS.key)
        assignments = _get_accepted_rows(validated, WORKERS).withColumnRenamed(
            "facility_id", "workplace_id"
        )
        return patch_column(workers, assignments, *WORKERS.columns).select(
            *WORKERS.columns
        )
    values = (
        (F.col(f.cell) if f.cell in INTAKE_COLUMNS else F.lit(f.default))
        .cast(f.type)
        .alias(f.name)
        for f in table.fields[1:]
    )
    loaded = _get_accepted_rows(validated, table).select(
        F.col("row_id").alias(table.key), *values
    )
    return _present(loaded, stored, table)


def build_loaded_tables(
    validated: DataFrame, tables: Sequence[Table] = TABLES, stored: Tables | None = None
) -> dict[str, DataFrame]:
    """Return the result of `build_loaded_table` for each of `tables`, keyed by table name."""
    return {
        table.name: build_loaded_table(validated, table, stored) for table in tables
    }


def build_loaded_database(
    validated: DataFrame, stored: Tables | None = None
) -> dict[str, DataFrame]:
    """Build all ten tables, adding each loaded sick resident to a random clinic's patient count."""
    tables = build_loaded_tables(validated, stored=stored)
    sick_residents = (
        _get_accepted_rows(validated, RESIDENTS)
        .filter(F.col("health") == SICK)
        .select("seq")
    )
    admissions = assign_random_clinics(sick_residents, clinic_roster(tables["clinics"]))
    admission_counts = admissions.groupBy(
        F.col("clinic_id").alias("facility_id")
    ).count()
    clinics = tables["clinics"].join(admission_counts, "facility_id", "left")
    patient_count = F.expr("int(patient_count + coalesce(count, 0)) AS patient_count")
    return {**tables, "clinics": clinics.select("facility_id", patient_count)}


def get_quarantined_rows(intake: DataFrame, validated: DataFrame) -> DataFrame:
    """Return the rejected rows with their original raw values and rejection reason."""
    return intake.join(refused(validated).select("seq", "reason"), "seq")


def validate_supply_statements(intake: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Validate each supply statement atomically. Return validated rows and a per-statement summary.

    Keys and stores are checked against the script as written, including rows that end up rejected,
    so that no statement's outcome depends on another's.
    """
    stores = (
        intake.filter(targets_any(WAREHOUSES, CLINICS))
        .select("target", "facility_id")
        .distinct()
    )
    supplies = flag_duplicates(
        parse_intake_rows(intake.filter(targets_any(*SUPPLIES))),
        _KEY_COLUMNS,
        "_repeated",
    )
    reason = verdict(
        (F.col("malformed"), Reason.BAD_ROW),
        (F.col("_repeated"), Reason.DUPLICATE_KEY),
        (~F.col("_has_store"), Reason.NO_PARENT),
    )
    row_results = materialize(
        _flag_store_exists(supplies, stores).select(*intake.columns, "row_id", reason)
    )
    statements = materialize(
        row_results.groupBy("statement_id").agg(
            F.count("*").alias("row_count"),
            F.count_if(~is_ok()).alias("bad_rows"),
            F.min(F.when(~is_ok(), F.col("seq"))).alias("first_bad_seq"),
            F.bool_and(is_ok()).alias("committed"),
        )
    )
    rolled_back = statements.filter("NOT committed").select("statement_id", "committed")
    validated = _apply_rejection_rules(
        lookup_join(row_results, rolled_back, "statement_id"),
        (~F.col("committed"), Reason.STATEMENT_UNDONE),
    )
    return (
        materialize(assign_ids(validated.select(*row_results.columns), among=is_ok())),
        statements,
    )
