"""Jobs that build tables from the load script. Rejected rows go to `quarantine` with a reason."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import starmap

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.functions.verdicts import refused
from holdfast.operators.details import validate_details, upsert_details
from holdfast.operators.intake import fingerprint
from holdfast.operators.joins import union_by_name
from holdfast.operators.loading import (
    validate_script,
    validate_supply_statements,
    build_loaded_database,
    build_loaded_tables,
    get_quarantined_rows,
)
from holdfast.operators.reports import build_all_reports
from holdfast.operators.totals import get_totals_by_facility
from holdfast.operators.workforce import with_employment
from holdfast.plans.publishing import (
    KEY_MARKS,
    LOADED_SCRIPTS,
    reset_loaded_scripts,
    publish,
    advance_key_marks,
    write_with_totals,
)
from holdfast.plans.reports import write_reports
from holdfast.schema import (
    CLINICS,
    FACILITIES,
    FARMS,
    HOUSES,
    RESIDENT_COUNT,
    RESIDENTS,
    STOCK_TOTALS,
    SUBTYPES,
    SUPPLIES,
    TABLES,
    TOTALS,
    WAREHOUSES,
    WORKERS,
    Table,
    Tables,
    Total,
)
from holdfast.sources.files import qualify_path
from holdfast.sources.insert_script import parse_script_rows
from holdfast.sources.scratch import materialize, scratch_scope
from holdfast.sources.statements import read_statements
from holdfast.sources.tables import TableFolder, read_table
from holdfast.sources.versions import Version


def _publish_load(
    db: TableFolder,
    validated: DataFrame,
    tables: Sequence[Table],
    totals: Sequence[Total],
    output_dir: str | None,
    strict: bool = False,
) -> dict[str, DataFrame]:
    outputs = build_loaded_tables(validated, tables) | reset_loaded_scripts(
        db.spark, output_dir
    )
    outputs["quarantine"] = get_quarantined_rows(db["intake_rows"], validated)
    return publish(db, outputs, output_dir, totals, strict)


@scratch_scope()
def _write_database(
    version: Version,
    intake: DataFrame,
    strict: bool,
    stored: Tables | None = None,
    marks: DataFrame | None = None,
) -> dict[str, DataFrame]:
    validated = validate_script(intake, stored, marks=marks)
    tables = {
        **({} if stored else reset_loaded_scripts(version.spark, version.folder)),
        **build_loaded_database(validated, stored),
        "quarantine": get_quarantined_rows(intake, validated),
        "verdicts": validated.select("seq", "target", "row_id", "reason"),
    }
    return write_with_totals(version, {}, tables, strict=strict)


def build_database(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Build all ten tables with totals from the script; return row ids and validation results."""
    intake = read_table(spark, data_dir, "intake_rows")
    with Version(spark, output_dir) as version:
        return _write_database(version, intake, strict)["verdicts"]


def extend_database(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Load the script incrementally into the stored tables; return row ids and validation results.

    New rows may reference existing rows but must not duplicate their keys or house numbers, and
    capacity checks include current occupancy. All ten tables are committed atomically, so an
    interrupted run adds nothing. The script's fingerprint is part of the same commit, which makes
    reruns idempotent: an already loaded script adds no rows and returns its original results.
    """
    db = TableFolder(spark, data_dir)
    stored = {table.name: db[table.name] for table in TABLES}
    script_fingerprint = fingerprint(db["intake_rows"])
    load_history = [db[LOADED_SCRIPTS]] if db.holds(LOADED_SCRIPTS) else []
    if load_history and (
        previous_load := load_history[0]
        .filter(F.col("fingerprint") == script_fingerprint)
        .first()
    ):
        validation_results = spark.read.parquet(previous_load.verdicts)
        if output_dir != data_dir:
            publish(
                db,
                {
                    **stored,
                    LOADED_SCRIPTS: load_history[0],
                    "verdicts": validation_results,
                },
                output_dir,
            )
        return validation_results
    high_water_marks = db[KEY_MARKS] if db.holds(KEY_MARKS) else None
    with Version(spark, output_dir) as version:
        written = _write_database(
            version, db["intake_rows"], strict, stored, high_water_marks
        )
        history_entry = spark.range(1, numPartitions=1).select(
            F.lit(script_fingerprint).alias("fingerprint"),
            F.lit(qualify_path(spark, f"{version.path}/verdicts.parquet")).alias(
                "verdicts"
            ),
        )
        version.write(
            {
                LOADED_SCRIPTS: union_by_name([*load_history, history_entry]),
                **advance_key_marks(db, written),
            }
        )
    return written["verdicts"]


@scratch_scope()
def script_to_reports(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    names: Mapping[str, str] | None = None,
    strict: bool = False,
) -> DataFrame:
    """Build the ten tables and eight reports from a directory of SQL files; return a summary.

    For each output, the summary gives the rows written, the script rows rejected (tables only) and
    the total length of all string columns. Statements that cannot be loaded are quarantined with
    their text as the target.
    """

    def compute_output_stats(name: str, df: DataFrame) -> DataFrame:
        length_exprs = [
            f"nvl(length({c}), 0)" for c, dtype in df.dtypes if dtype == "string"
        ]
        return df.selectExpr(
            f"'{name}' AS output_name",
            "count(*) AS row_count",
            f"nvl(sum({' + '.join(['0L', *length_exprs])}), 0) AS text_length",
        )

    intake = materialize(parse_script_rows(read_statements(spark, data_dir), names))
    with Version(spark, output_dir) as version:
        written = _write_database(version, intake, strict)
        tables = {table.name: written[table.name] for table in TABLES}
        outputs = tables | version.write(build_all_reports(written))
        rejection_counts = (
            refused(written["verdicts"])
            .groupBy(F.col("target").alias("output_name"))
            .count()
        )
        stats = union_by_name(starmap(compute_output_stats, outputs.items())).join(
            rejection_counts, "output_name", "left"
        )
        rejected_count_col = F.when(
            F.col("output_name").isin(*tables), F.zeroifnull("count")
        )
        summary = stats.select(
            "output_name",
            "row_count",
            rejected_count_col.alias("refused_rows"),
            "text_length",
        )
        return version.write({"summary": summary.repartition(1)})["summary"]


def rebuild_and_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Rebuild the ten tables from the script and write the eight reports from them.

    Tables and reports are committed together and supersede the previous contents of `output_dir`.
    Returns each loaded facility with its totals.
    """
    with Version(spark, output_dir) as version:
        written = _write_database(
            version, read_table(spark, data_dir, "intake_rows"), strict
        )
        write_reports(version, written)
    patient_counts = written["clinics"].selectExpr(
        "facility_id", "bigint(patient_count) AS patient_count"
    )
    facility_totals = written["facilities"].join(
        get_totals_by_facility(written), "facility_id", "left"
    )
    return facility_totals.join(patient_counts, "facility_id", "left")


@scratch_scope()
def load_facilities(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Load facilities and their four subtype tables; return one denormalized row per facility."""
    db = TableFolder(spark, data_dir)
    validated = validate_script(db["intake_rows"], supplies=False, people=False)
    written = _publish_load(
        db, validated, (FACILITIES, *SUBTYPES), (), output_dir, strict=strict
    )
    facilities = written["facilities"]
    flag_columns = []
    for subtype in SUBTYPES:
        flag_columns.append(f"is_{subtype.name.removesuffix('s')}")
        flagged_subtype = written[subtype.name].withColumn(
            flag_columns[-1], F.lit(True)
        )
        facilities = facilities.join(flagged_subtype, "facility_id", "left")
    return facilities.fillna(False, flag_columns).select(
        "facility_id",
        "kind",
        *flag_columns,
        "house_no",
        "capacity",
        "animal_count",
        "crop",
        "water_l",
    )


@scratch_scope()
def load_residents(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Load residents subject to house capacity, enrol adults and assign their workplaces."""
    db = TableFolder(spark, data_dir)
    validated = validate_script(db["intake_rows"], supplies=False)
    tables = (HOUSES, RESIDENTS, WORKERS)
    written = _publish_load(
        db, validated, tables, [RESIDENT_COUNT], output_dir, strict=strict
    )
    return with_employment(written["residents"], written["workers"])


@scratch_scope()
def load_supplies(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Load and return weapons, food and medicines, assigning ids and computing totals per store."""
    db = TableFolder(spark, data_dir)
    validated = validate_script(db["intake_rows"], people=False)
    tables = (*SUPPLIES, WAREHOUSES, CLINICS)
    written = _publish_load(
        db, validated, tables, STOCK_TOTALS, output_dir, strict=strict
    )
    items = union_by_name(
        written[table.name].selectExpr(
            f"'{table.name}' AS target",
            *(f"{f.name} AS {f.cell}" for f in table.fields),
        )
        for table in SUPPLIES
    )
    return items.select(
        "target",
        "item_id",
        "facility_id",
        "item_type",
        "ammo",
        "availability",
        "weight_kg",
        "expires_on",
    )


def load_statements_strict(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load each supply statement atomically and return its outcome; any invalid row rejects it."""
    db = TableFolder(spark, data_dir)
    validated, statement_results = validate_supply_statements(db["intake_rows"])
    _publish_load(db, validated, SUPPLIES, (), output_dir)
    return statement_results


def merge_facility_details(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Upsert kind, animal count, crop and water values into facilities, farms and warehouses.

    Each input row updates only the columns it specifies. Returns all rows of the three tables with
    `is_new` and `update_count`. Any totals stored in these tables are recomputed.
    """
    db = TableFolder(spark, data_dir)
    merged = {}
    quarantine = []
    for table in (FACILITIES, FARMS, WAREHOUSES):
        stored = db[table.name]
        parents = merged.get(FACILITIES)
        validated = materialize(
            validate_details(stored, db["intake_rows"], table, parents)
        )
        merged[table] = materialize(upsert_details(stored, validated, table))
        quarantine.append(refused(validated).drop("is_update"))
    tables = {table.name: df.select(*table.columns) for table, df in merged.items()}
    totals = [
        t for t in TOTALS if t.parent in tables and t.name in db[t.parent].columns
    ]
    publish(
        db,
        {**tables, "quarantine": union_by_name(quarantine)},
        output_dir,
        totals,
        strict,
    )
    combined = union_by_name(
        df.withColumn("table_name", F.lit(t.name)) for t, df in merged.items()
    )
    detail_columns = (column for table in merged for column in table.columns[1:])
    return combined.select(
        "table_name", "facility_id", *detail_columns, "is_new", "update_count"
    )
