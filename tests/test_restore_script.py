"""Executing the restore script in order with constraints enforced yields the repaired tables."""

import re
from collections import Counter
from pathlib import Path

from holdfast.schema import FACILITIES, FOREIGN_KEYS, TABLES, table_named
from holdfast.session import run_concurrently
from holdfast.sources.restore_script import RestoreStep, read_steps, write_steps
from holdfast.sources.scratch import WorkingTable
from holdfast.sources.statements import read_statements
from holdfast.sources.tables import TableFolder
from tests.support.data import assert_same_rows, to_tuples
from tests.support.running import JOBS, final_plan

TOKEN_PATTERN = re.compile(r"'(?:[^']|'')*'|--[^\n]*|[^\s,();]+|;")


def parse_statements(text):
    """Yield each SQL statement as a list of string tokens, with an unquoted NULL as None."""
    tokens = []
    for token in TOKEN_PATTERN.findall(text):
        if token == ";":
            yield tokens
            tokens = []
        elif token.startswith("'"):
            tokens.append(re.sub(r"(['\\])\1", r"\1", token[1:-1]))
        elif not token.startswith("--"):
            tokens.append(None if token == "NULL" else token)


class FakeDatabase:
    """Initially empty database that enforces foreign key, capacity, enrolment and patient rules."""

    def __init__(self):
        self.rows = {table.name: {} for table in TABLES}
        self.heads = Counter()

    def run(self, words):
        match words:
            case ["UPDATE", name, "SET", column, "=", value, "WHERE", _, "=", key]:
                self.rows[name][key][column] = value
            case ["DELETE", "FROM", name, "WHERE", _, "=", key]:
                del self.rows[name][key]
            case ["INSERT", "INTO", name, *rest]:
                num_cols = rest.index("VALUES")
                for start in range(num_cols + 1, len(rest), num_cols):
                    self.insert(
                        name, dict(zip(rest[:num_cols], rest[start : start + num_cols]))
                    )
            case _:
                raise ValueError(words)

    def insert(self, name, row):
        for fk in (
            k for k in FOREIGN_KEYS if k.child == name and row[k.column] is not None
        ):
            parents = self.rows[fk.parent].values()
            parent = next(p for p in parents if p[fk.parent_column] == row[fk.column])
        key = row[table_named(name).key]
        assert self.rows[name].setdefault(key, row) is row
        if name == "residents":
            self.heads[row["house_no"]] += 1
            assert self.heads[row["house_no"]] <= int(parent["capacity"])
            assert not self.rows["clinics"]
            if int(row["age"]) >= 15:
                self.insert("workers", {"resident_id": key, "workplace_id": None})


def test_script_restores_repaired_tables(spark_at_scale, crowded, tmp_path):
    def run(name):
        JOBS[name](spark_at_scale, crowded, f"{tmp_path}/{name}")
        return TableFolder(spark_at_scale, f"{tmp_path}/{name}")

    jobs = {
        name: lambda n=name: run(n)
        for name in ("export_restore_script", "repair_references")
    }
    exported, repaired = run_concurrently(spark_at_scale, jobs).values()
    files = sorted(Path(exported.folder).glob("v*/script/part-*"))
    database = FakeDatabase()
    assert len(files) > 1
    for file in files:
        for statement in parse_statements(file.read_bytes().decode()):
            database.run(statement)
    for table in TABLES:
        expected_df = repaired[table.name].selectExpr(
            *(f"string({c})" for c in table.columns)
        )
        assert_same_rows(database.rows[table.name].values(), expected_df)
    assert to_tuples(exported["quarantine"])
    assert_same_rows(exported["quarantine"], repaired["quarantine"])


def test_script_round_trip_avoids_redundant_materialization(
    spark_at_scale, tmp_path, monkeypatch
):
    saved_columns = []
    original_save = WorkingTable.save

    def record_save(table, df):
        saved_columns.extend({"line", "text", "rows"}.intersection(df.columns))
        return original_save(table, df)

    monkeypatch.setattr(WorkingTable, "save", record_save)
    facilities_df = spark_at_scale.range(100).selectExpr(
        "99 - id AS facility_id", "'farm' AS kind"
    )
    steps = [
        RestoreStep(action, FACILITIES, facilities_df)
        for action in ("INSERT", "DELETE")
    ]
    path = f"{tmp_path}/script"
    write_steps(steps, path, rows_per_statement=7)
    assert_same_rows(
        read_steps(spark_at_scale, path).select("position", "action", "row_id"),
        [(n + 1, steps[n // 100].action, n % 100) for n in range(200)],
    )
    assert saved_columns == ["text", "rows"]
    statements_df = read_statements(spark_at_scale, path)
    assert "Exchange" not in final_plan(statements_df)
    assert max(row.text.count("'farm'") for row in statements_df.collect()) == 7
