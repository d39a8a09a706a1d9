"""Groups of residents linked by shared houses and workplaces."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.operators.components import connected_components, relabel_with_roots
from holdfast.operators.joins import lookup_join
from holdfast.schema import SICK
from holdfast.sources.scratch import materialize


def compute_contact_groups(residents: DataFrame, workers: DataFrame) -> DataFrame:
    """Return each resident's group id (the group's lowest resident id), group size and sick count.

    Graph nodes are houses, not residents. Each worker's house is linked to the lowest-numbered
    house among that workplace's staff, so the graph has at most one edge per worker.
    """
    workplace_houses = materialize(
        workers.dropna(subset="workplace_id")
        .join(residents, "resident_id")
        .select("workplace_id", "house_no")
    )
    hubs = workplace_houses.groupBy("workplace_id").agg(F.min("house_no").alias("a"))
    edges = lookup_join(workplace_houses, hubs, "workplace_id").selectExpr(
        "a", "house_no AS b"
    )
    households = residents.groupBy("house_no").agg(
        F.min("resident_id").alias("first_id"),
        F.count("*").alias("members"),
        F.count_if(F.lower("health") == SICK).alias("sick"),
    )
    singleton_groups = households.withColumn("root", F.col("house_no"))
    households = materialize(
        relabel_with_roots(singleton_groups, "root", connected_components(edges))
    )
    group_stats = households.groupBy("root").agg(
        F.min("first_id").alias("group_id"),
        F.sum("members").alias("group_size"),
        F.sum("sick").alias("sick_count"),
    )
    resident_groups = lookup_join(
        residents, lookup_join(households, group_stats, "root"), "house_no"
    )
    return resident_groups.select("resident_id", "group_id", "group_size", "sick_count")
