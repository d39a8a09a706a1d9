"""Test that a salted join is correct and mitigates skew without adaptive query execution."""

from collections import Counter

from pyspark.sql import functions as F

from holdfast.llm.frames import salted_join
from tests.support.data import assert_same_rows
from tests.support.running import session_with


def test_salted_join_distributes_hot_key_and_preserves_matches(spark):
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.enabled": "false",
    }
    session = session_with(spark, settings)
    skewed_df = session.range(4000).selectExpr(
        "IF(id % 2 = 0, 0, nullif(id % 100, 1)) AS key", "id"
    )
    lookup_df = session.range(90).selectExpr("nullif(id, 1) AS key", "-id AS value")
    joined_df = salted_join(skewed_df, lookup_df, "key", "id").withColumn(
        "task", F.spark_partition_id()
    )
    actual = joined_df.collect()
    keys = {n: n % 100 if n % 2 else 0 for n in range(4000)}
    expected = [(key, n, -key) for n, key in keys.items() if key != 1 and key < 90]
    assert_same_rows([row[:3] for row in actual], expected)
    assert max(Counter(row.task for row in actual).values()) < len(actual) / 3
