"""Running aggregates give the same result whether or not hot keys are split."""

import random
from collections import defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from holdfast.operators.ordered import (
    Timeline,
    as_of_join,
    before,
    scan,
    running_inclusive,
)
from tests.support.data import assert_same_rows, collect_column_by_seq
from tests.support.running import session_with

STEPS = (
    {"total": running_inclusive("sum", "value"), "previous": before("last", "value")},
    {"doubled": "2 * total"},
    {"low": before("min", "doubled"), "high": running_inclusive("max", "value")},
)


def reference_window_rows(rows, key=lambda row: row[0]):
    values_by_key = defaultdict(list)
    doubled_by_key = defaultdict(list)
    for row in sorted(rows, key=lambda row: (row[1] is not None, row[1])):
        values = values_by_key[key(row)]
        doubled = doubled_by_key[key(row)]
        previous = values[-1] if values else None
        low = min(doubled, default=None)
        values += [] if row[2] is None else [row[2]]
        doubled.append(2 * sum(values))
        yield *row, sum(values), previous, doubled[-1], low, max(values, default=None)


def make_df(spark, rows):
    return spark.createDataFrame(rows, "key bigint, seq bigint, value bigint")


@pytest.fixture(scope="module")
def skewed_rows():
    rng = random.Random(0)
    seqs = [-(2**63), 2**63 - 1, 2**63 - 2, *rng.sample(range(-(10**12), 10**12), 600)]
    return [
        (
            rng.choice([1, None, rng.randrange(50)]),
            seq,
            rng.choice([None, rng.randint(-9, 8)]),
        )
        for seq in seqs
    ]


def test_only_frequent_keys_are_hot_including_null(spark_at_scale, skewed_rows):
    assert len(Timeline.of(make_df(spark_at_scale, skewed_rows), ["key"]).hot) == 2


def test_frequent_keys_below_size_threshold_are_not_split(spark, skewed_rows):
    assert Timeline.of(make_df(spark, skewed_rows), ["key"]).hot == ()


@pytest.mark.parametrize("session", ["spark", "spark_at_scale"])
def test_scan_per_key(request, session, skewed_rows):
    rows = [(1, None, 100), *skewed_rows]
    result_df = scan(make_df(request.getfixturevalue(session), rows), ["key"], *STEPS)
    assert_same_rows(result_df, reference_window_rows(rows))


def test_scan_without_partition_keys(spark_at_scale, skewed_rows):
    result_df = scan(make_df(spark_at_scale, skewed_rows), [], *STEPS)
    assert_same_rows(
        result_df, reference_window_rows(skewed_rows, key=lambda row: None)
    )


@settings(max_examples=5, deadline=None, database=None, derandomize=True)
@given(
    values=st.lists(
        st.tuples(st.integers(0, 2), st.none() | st.integers(-5, 5)), min_size=10
    ),
    cuts=st.sets(st.integers(-1, 12), min_size=1),
)
def test_scan_is_independent_of_split_points(spark, values, cuts):
    rows = [(key, seq, value) for seq, (key, value) in enumerate(values)]
    hot_key_hashes = tuple(
        row[0] for row in spark.range(2).select(F.xxhash64("id")).collect()
    )
    timeline = Timeline(("key",), ("seq",), hot_key_hashes, tuple(sorted(cuts)))
    assert_same_rows(
        timeline.scan(make_df(spark, rows), *STEPS), reference_window_rows(rows)
    )


def test_hot_key_is_distributed_across_tasks(spark):
    session = session_with(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}
    )
    df = session.range(300_000).selectExpr("IF(id % 3 = 0, -1, id) AS key", "id AS seq")
    result_df = scan(df, ["key"], {"rank": running_inclusive("sum", "1")})
    hot_df = result_df.withColumn("task", F.spark_partition_id()).filter("key = -1")
    tasks = (
        hot_df.groupBy("task")
        .agg(F.count("*"), F.expr("bool_and(rank = seq / 3 + 1)"))
        .collect()
    )
    assert max(count for _, count, _ in tasks) < 35_000
    assert all(ranks_correct for _, _, ranks_correct in tasks)


def test_as_of_join_returns_latest_value_at_or_before_each_row(spark_at_scale):
    history_df = make_df(
        spark_at_scale, [(1, None, 7), (1, 5, 8), (1, 9, 9), (2, 4, 1)]
    )
    df = make_df(
        spark_at_scale, [(1, 1, 0), (2, 3, 0), (1, 5, 0), (1, 8, 0), (None, 10, 0)]
    )
    joined_df = as_of_join(df.drop("value"), history_df, ["key"], {"value": "last"})
    assert collect_column_by_seq(joined_df, "value") == [7, None, 8, 8, None]
