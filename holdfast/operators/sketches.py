"""Approximate aggregations that shuffle kilobytes of mergeable sketches instead of full rows."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.session import get_shuffle_partitions

# 2^14 buckets give a standard error of 0.8%.
_HLL_BITS = 14
# The relative rank error is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1000
_QUANTILES = {"p50_kg": 0.5, "p90_kg": 0.9, "p99_kg": 0.99}


def estimate_active_residents(feed: DataFrame) -> DataFrame:
    """Estimate the distinct residents in the feed per day and over a trailing seven-day window.

    The feed is read once. Each daily sketch is then merged into the seven windows that contain it.
    """
    resident_requests = feed.filter("target IN ('residents', 'workers')").dropna(
        subset=["resident_id", "issued_at"]
    )
    daily_sketches = resident_requests.groupBy(F.to_date("issued_at").alias("day")).agg(
        F.hll_sketch_agg("resident_id", _HLL_BITS).alias("sketch")
    )
    windowed_sketches = daily_sketches.selectExpr(
        "sketch", "day", "explode(sequence(0, 6)) AS days_later"
    )
    return (
        windowed_sketches.groupBy(F.expr("date_add(day, days_later) AS issued_on"))
        .agg(
            F.expr(
                "max(IF(days_later = 0, hll_sketch_estimate(sketch), NULL)) AS residents_day"
            ),
            F.expr("hll_sketch_estimate(hll_union_agg(sketch)) AS residents_week"),
        )
        .dropna(subset="residents_day")
    )


def estimate_food_weight_quantiles(foods: DataFrame) -> DataFrame:
    """Return the lot count and approximate p50, p90 and p99 weights for each food type.

    Weights are sketched as integer grams, so each estimate is the exact weight of an actual lot.
    """
    quantiles_grams = F.percentile_approx(
        F.expr("bigint(weight_kg * 1000)"),
        list(_QUANTILES.values()),
        _QUANTILE_ACCURACY,
    )
    by_food_type = foods.groupBy(F.expr("lower(coalesce(food_type, '')) AS food_type"))
    return by_food_type.agg(
        F.count("*").alias("lot_count"), quantiles_grams.alias("grams")
    ).selectExpr(
        "food_type",
        "lot_count",
        *(
            f"CAST(grams[{index}] * 0.001BD AS decimal(10,3)) AS {name}"
            for index, name in enumerate(_QUANTILES)
        ),
    )


def estimate_busiest_facilities(feed: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Return all facilities on at least `min_share` of feed rows, and none below half that share.

    The frequent-items sketch is sized for an error under 1/8 of `min_share`, and the threshold is
    3/4 of `min_share`, which leaves a margin on both sides.
    """
    top_k = math.ceil(2 / min_share)
    max_items_tracked = math.ceil(32 / min_share)
    # The final merge takes one sketch per task, so keep the task count independent of file count.
    facility_requests = feed.dropna(subset="facility_id").coalesce(
        get_shuffle_partitions(feed.sparkSession)
    )
    sketch = facility_requests.selectExpr(
        "count(*) AS all_rows",
        f"approx_top_k(facility_id, {top_k}, {max_items_tracked}) AS busiest",
    )
    return (
        sketch.selectExpr("all_rows", "inline(busiest) AS (facility_id, request_rows)")
        .filter(F.col("request_rows") >= 0.75 * min_share * F.col("all_rows"))
        .drop("all_rows")
    )
