from __future__ import annotations

import os

import pytest
from pyspark.sql import SparkSession

from holdfast.session import HOT_KEY_ROWS, build_session
from tests.support.data import write_tables
from tests.support.generate import generate_settlement
from tests.support.running import session_with


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "8g",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def spark_at_scale(spark) -> SparkSession:
    """Return a session that simulates large data by splitting hot keys and disabling auto-broadcast."""
    return session_with(
        spark, {HOT_KEY_ROWS: 1, "spark.sql.autoBroadcastJoinThreshold": -1}
    )


@pytest.fixture(scope="session")
def sample() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_sample() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def crowded(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("crowded"), **generate_settlement(seed=1)
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))
