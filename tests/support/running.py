"""Test helpers for running jobs and validating them against their reference SQL or model."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor
from functools import cache

import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession

from holdfast.catalog import discover_jobs, get_reference_queries
from tests.support.data import read_tables
from tests.support.expected import MODELS

JOBS = discover_jobs()
DEFINITIONS = get_reference_queries()
EXACT_JOBS = [*MODELS, *DEFINITIONS]
_tables_in = cache(read_tables)


def session_with(spark: SparkSession, conf: dict) -> SparkSession:
    session = spark.newSession()
    for key, value in conf.items():
        session.conf.set(key, str(value))
    return session


def run_selected_jobs(
    request: pytest.FixtureRequest, run_job: Callable[[str], object]
) -> dict[str, Future]:
    """Call `run_job` for each `name` parameter of the selected tests using the requesting fixture.

    Jobs run concurrently because Spark's scheduling overhead dominates on small datasets.
    """
    job_names = {
        item.callspec.params["name"]: None
        for item in request.session.items
        if item.module is request.module and request.fixturename in item.fixturenames
    }
    with ThreadPoolExecutor(max_workers=6) as pool:
        return {name: pool.submit(run_job, name) for name in job_names}


def final_plan(df: DataFrame) -> str:
    """Execute `df` and return its final physical plan."""
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def count_partitions_read(df: DataFrame, path_suffix: str) -> int:
    """Return the number of partitions a table scan reads after partition pruning."""
    leaves = df._jdf.queryExecution().sparkPlan().collectLeaves()
    scans = (leaves.apply(i) for i in range(leaves.size()))
    scans_with_paths = (
        (str(scan.relation().location().rootPaths().head()), scan) for scan in scans
    )
    (scan,) = (
        scan for root_path, scan in scans_with_paths if root_path.endswith(path_suffix)
    )
    return scan.selectedPartitions().partitionCount()
