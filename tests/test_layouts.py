"""Partitioning by key limits a batch to its partitions; sectioning by parent avoids a shuffle."""

import re
from collections import Counter, defaultdict
from contextlib import contextmanager
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from holdfast.schema import SITE_FOREIGN_KEYS, table_named
from holdfast.sources.sections import SectionLayout
from tests.support.data import (
    assert_same_rows,
    log,
    read_tables,
    make_request,
    write_tables,
)
from tests.support.running import JOBS, count_partitions_read, run_selected_jobs

BASE_TABLES = {
    "facilities": [(n, "site") for n in range(60)],
    "farms": [(n, 0, None) for n in range(20)],
    "clinics": [(n, 0) for n in range(20, 40)],
    "warehouses": [(n, Decimal(0)) for n in range(40, 60)],
    "weapons": [(1, "bow", 0, "available", 41)],
    "foods": [(n, "oats", Decimal(n), None, 40 + n % 20) for n in range(200)],
    "medicines": [(n, None, None, 20 + n % 20) for n in range(200)],
    "workers": [(n, n % 60) for n in range(200)],
}
CHILD_TABLE_BY_REPORT = {
    "warehouse_food_kg": "foods",
    "farm_worker_count": "workers",
    "house_occupancy": "residents",
    "residents_with_house": "residents",
    "weapons_by_warehouse": "weapons",
    "medicines_by_clinic": "medicines",
    "workers_with_workplace": "workers",
}


def get_file_partition(file):
    return file.parent.parent.stem, file.parent.name


@contextmanager
def unreadable(files):
    """Temporarily corrupt the key data in the given files, leaving their schema readable."""
    contents = {
        file: file.read_bytes() for file in files if pq.read_metadata(file).num_rows
    }
    for file, content in contents.items():
        file.with_name(f".{file.name}.crc").unlink()
        file.write_bytes(content[:4] + bytes(16) + content[20:])
    yield
    for file, content in contents.items():
        file.write_bytes(content)


@pytest.fixture(scope="module")
def sectioned(request, spark, spark_at_scale, sample, empty, tmp_path_factory):
    """Copy each case's tables, partition them in place, and return the folder and row listing."""
    root = tmp_path_factory.mktemp("sections")
    cases = {
        "even": (spark, sample),
        "crowded": (spark_at_scale, sample),
        "empty": (spark, empty),
    }

    def run(name):
        session, source = cases[name]
        folder = write_tables(root / name, **read_tables(source))
        return (
            folder,
            JOBS["store_children_by_parent"](session, folder, folder).toArrow(),
        )

    return run_selected_jobs(request, run)


@pytest.mark.parametrize("name", ["even", "crowded", "empty"])
def test_sections_colocate_and_sort_rows_by_parent(sectioned, name):
    folder, listing = sectioned[name].result()
    tables, expected = read_tables(folder), []
    for table, fk in SITE_FOREIGN_KEYS.items():
        sections, key = defaultdict(list), table_named(table).key
        for file in sorted(Path(folder).glob(f"v*/{table}.parquet/*/*/*.parquet")):
            section_no = int(file.parent.name.removeprefix("section_no="))
            sections[section_no] += pq.ParquetFile(file).read().to_pylist()
        assert_same_rows(sum(sections.values(), []), tables[table])
        parents = Counter(
            p for rows in sections.values() for p in {r[fk.column] for r in rows}
        )
        assert set(parents.values()) <= {1}
        for section_no, rows in sections.items():
            pairs = [(row[key], row[fk.column]) for row in rows]
            assert pairs == sorted(
                pairs, key=lambda p: (p[1] is not None, p[1] or 0, p[0])
            )
            expected += [
                (table, *pair, section_no, n) for n, pair in enumerate(pairs, 1)
            ]
    assert list(map(str, listing.schema.types)) == [
        "string",
        "int64",
        "int64",
        "int32",
        "int64",
    ]
    assert_same_rows(listing, expected)
    assert any(Path(folder).glob("v*/*/crowded=true")) == (name == "crowded")


@pytest.mark.parametrize("name", ["even", "crowded"])
def test_lookup_by_parent_reads_one_partition(spark, sectioned, name):
    folder, _ = sectioned[name].result()
    workers = read_tables(folder)["workers"]
    by_size = [
        parent
        for parent, _ in Counter(w["workplace_id"] for w in workers).most_common()
    ]
    for parent in {None, *by_size[:2], by_size[-1]}:
        children_df = JOBS["children_of"](spark, folder, "workers", parent)
        assert_same_rows(
            children_df, [w for w in workers if w["workplace_id"] == parent]
        )
        assert count_partitions_read(children_df, "workers.parquet") == 1


def test_parents_in_same_hash_bucket_are_spread_across_sections(spark):
    df = (
        spark.range(3000)
        .filter("pmod(hash(id), 16) = 0")
        .selectExpr("id", "id AS parent")
    )
    counts_df = df.groupBy(
        SectionLayout.fitting(df, "parent", "id").section(F.col("parent"))
    ).count()
    assert 4 * max(count for _, count in counts_df.collect()) <= df.count()
