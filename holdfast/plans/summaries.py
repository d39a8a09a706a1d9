"""Exact and approximate summaries of the settlement and its change feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from holdfast.operators import analytics, sketches
from holdfast.sources.tables import TableFolder, read_table


def population_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count residents, workers and assigned workers by working age and health, with subtotals."""
    db = TableFolder(spark, data_dir)
    return analytics.population_census(db["residents"], db["workers"])


def workforce_by_facility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each facility's headcount, workforce fitness and rank within its facility kind."""
    return analytics.workforce_by_facility(TableFolder(spark, data_dir))


def settlement_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return population, vacancy and supply totals, with food and water per capita."""
    return analytics.settlement_summary(TableFolder(spark, data_dir))


def approx_active_residents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct residents in the feed per day and over a rolling seven-day window."""
    return sketches.estimate_active_residents(
        read_table(spark, data_dir, "change_requests")
    )


def approx_food_weight_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate lot weight quantiles for each food type."""
    return sketches.estimate_food_weight_quantiles(read_table(spark, data_dir, "foods"))


def approx_busiest_facilities(
    spark: SparkSession, data_dir: str, share: float = 0.002
) -> DataFrame:
    """Find heavy-hitter facilities in the change feed, with estimated request counts."""
    return sketches.estimate_busiest_facilities(
        read_table(spark, data_dir, "change_requests"), share
    )
