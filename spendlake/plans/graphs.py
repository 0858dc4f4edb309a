"""Deputy-supplier network jobs: shared-supplier components and PageRank."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlake.operators.graph import bipartite_components, bipartite_pagerank
from spendlake.plans.lake_jobs import fact

HUB_DEPUTIES = 200


def supplier_deputy_components(spark: SparkSession, folder: str, hub_deputies: int = HUB_DEPUTIES) -> DataFrame:
    """Deputies linked through shared suppliers. Suppliers paid by more than
    ``hub_deputies`` deputies (airlines and the like) are removed first, or
    they would join nearly everyone into one component."""
    f = fact(spark, folder).where(F.col("deputy_id").isNotNull())
    nodes = f.select("deputy_id").distinct()
    pairs = f.where(F.col("supplier_id").isNotNull()).select("deputy_id", "supplier_id").distinct()
    hubs = pairs.groupBy("supplier_id").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > hub_deputies)
    edges = pairs.join(hubs.select("supplier_id"), "supplier_id", "left_anti")
    deputy_labels, supplier_labels = bipartite_components(edges, nodes, "deputy_id", "supplier_id")
    deputy_counts = deputy_labels.groupBy("component").agg(F.count(F.lit(1)).alias("component_deputies"))
    supplier_counts = supplier_labels.groupBy("component").agg(F.count(F.lit(1)).alias("component_suppliers"))
    out = deputy_labels.join(deputy_counts, "component").join(supplier_counts, "component", "left")
    return out.select(
        "deputy_id",
        "component",
        "component_deputies",
        F.coalesce("component_suppliers", F.lit(0)).cast("bigint").alias("component_suppliers"),
    )


def supplier_pagerank(spark: SparkSession, folder: str, damping: float = 0.85, tol: float = 1e-9) -> DataFrame:
    """PageRank of deputies and suppliers on the graph weighted by positive
    net spend per pair."""
    f = fact(spark, folder).where(F.col("deputy_id").isNotNull() & F.col("supplier_id").isNotNull())
    weights = f.groupBy("deputy_id", "supplier_id").agg(
        F.sum(F.when(F.col("net_amount") > 0, F.col("net_amount"))).alias("w")
    ).where(F.col("w") > 0)
    deputy_rank, supplier_rank = bipartite_pagerank(weights, "deputy_id", "supplier_id", "w", damping, tol)
    return deputy_rank.select(
        F.lit("deputy").alias("node_type"), F.col("deputy_id").alias("node_id"), "score"
    ).unionByName(
        supplier_rank.select(F.lit("supplier").alias("node_type"), F.col("supplier_id").alias("node_id"), "score")
    )
