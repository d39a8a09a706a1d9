"""Test that joins return correct results and keep partitions balanced when join keys are skewed."""

import pytest
from pyspark.sql import functions as F

from holdfast.operators.joins import flag_matches, lookup_join, tiled_join
from tests.support.data import assert_same_rows
from tests.support.running import final_plan, session_with


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_lookup_join_splits_skewed_partition_between_aggregations(spark, how):
    session = session_with(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.shuffle.partitions": 32,
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "50k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "50k",
        },
    )
    df = session.range(0, 120_000, 1, 8).selectExpr(
        "IF(id % 3 = 0, 0, id % 999) AS key", "id"
    )
    counts_df = df.groupBy("key").count().filter("count > 120")
    joined_df = lookup_join(df, counts_df, "key", how)
    aggregated_df = joined_df.groupBy("key").agg(*map(F.sum, joined_df.columns[1:]))
    assert "skew=true" in final_plan(aggregated_df)


def test_null_keys_are_spread_across_partitions_and_stay_unmatched(spark):
    conf = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.enabled": "false",
    }
    session = session_with(spark, conf)
    df = session.range(4000).selectExpr("id AS seq", "IF(id % 10 = 0, id, NULL) AS key")
    flagged_df = flag_matches(
        df, session.range(4000).toDF("key"), "found", scatter="seq"
    )
    assert flagged_df.filter("found").count() == 400
    unmatched_counts_df = flagged_df.groupBy(F.spark_partition_id()).agg(
        F.count_if(~F.col("found"))
    )
    assert max(size for _, size in unmatched_counts_df.collect()) < 600


def test_null_join_keys_never_match(spark):
    df = spark.createDataFrame([(1,), (1,), (2,), (None,)], "key bigint")
    keys_df = spark.createDataFrame([(1,), (None,)], "key bigint")
    assert_same_rows(
        flag_matches(df, keys_df, "found"),
        [(1, True), (1, True), (2, False), (None, False)],
    )


@pytest.mark.parametrize("session", ["spark", "spark_at_scale"])
def test_tiled_join_matches_inner_join_and_distributes_skewed_key(request, session):
    spark = request.getfixturevalue(session)
    left_df = spark.range(0, 300, 1, 1).selectExpr(
        "IF(id < 200, 0, id % 7) AS key", "id AS a"
    )
    right_df = spark.range(0, 250, 1, 1).selectExpr(
        "IF(id < 200, 0, id % 11) AS key", "id AS b"
    )
    left_counts_df = left_df.groupBy("key").agg(F.count("*").alias("left_rows"))
    right_counts_df = right_df.groupBy("key").agg(F.count("*").alias("right_rows"))
    joined_df = tiled_join(
        left_df,
        right_df,
        left_counts_df.join(right_counts_df, "key"),
        "key",
        tile_rows=20,
    )
    assert_same_rows(joined_df, left_df.join(right_df, "key"))
    partition_sizes = [
        row["count"]
        for row in joined_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert max(partition_sizes) < sum(partition_sizes) / 4
