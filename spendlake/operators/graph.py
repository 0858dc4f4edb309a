"""Iterative graph jobs: connected components and the bipartite
deputy-supplier PageRank.

The jobs iterate DataFrame joins and aggregations, so the graph stays
partitioned across the cluster; nothing is gathered on the driver except one
number per round to test convergence. Every round is checkpointed to the
session's checkpoint folder, which cuts the lineage (the plan would
otherwise grow with each round) and lets a lost executor recompute from the
last round instead of from the input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlake.sources.storage import checkpoint_root


def _checkpoint(df: DataFrame) -> DataFrame:
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """Connected components of an undirected graph given as ``links`` (columns
    ``a`` and ``b`` of one orderable type; loops, repeats and NULL ends are
    fine). Returns (node, component) for every node that has a link to another
    node; the component is the smallest node in it.

    Alternates two moves until every component is a star around its smallest
    node: each node hangs its larger neighbours under its smallest one, then
    its smaller ones. Path lengths shrink geometrically, so the number of
    rounds grows with the logarithm of the longest chain. Neighbour minima are
    aggregated and joined back, so a node with very many links is never
    gathered in one place."""
    links = links.select(F.col(a).alias("hi"), F.col(b).alias("lo"))
    edges = _checkpoint(
        links.where(F.col("hi") != F.col("lo"))
        .select(F.greatest("hi", "lo").alias("hi"), F.least("hi", "lo").alias("lo"))
        .distinct()
    )
    while True:
        both = edges.unionByName(edges.select(F.col("lo").alias("hi"), F.col("hi").alias("lo")))
        roots = both.groupBy("hi").agg(F.min("lo").alias("least")).select("hi", F.least("hi", "least").alias("root"))
        # Larger neighbours move under the smallest node around them.
        larger = (
            edges.select(F.col("lo").alias("hi"), F.col("hi").alias("node"))
            .join(roots, "hi")
            .select(F.col("node").alias("hi"), F.col("root").alias("lo"))
            .distinct()
        )
        # Then each node and its smaller neighbours move under the least of them.
        least = larger.groupBy("hi").agg(F.min("lo").alias("root"))
        edges = _checkpoint(
            larger.join(least, "hi")
            .where(F.col("lo") != F.col("root"))
            .select(F.col("lo").alias("hi"), F.col("root").alias("lo"))
            .unionByName(least.select("hi", F.col("root").alias("lo")))
            .distinct()
        )
        ends = edges.select("hi", F.lit(1).alias("below"), F.lit(0).alias("above")).unionByName(
            edges.select(F.col("lo").alias("hi"), F.lit(0).alias("below"), F.lit(1).alias("above"))
        )
        unsettled = (
            ends.groupBy("hi")
            .agg(F.sum("below").alias("below"), F.max("above").alias("above"))
            .where((F.col("below") > 1) | ((F.col("below") == 1) & (F.col("above") == 1)))
        )
        if unsettled.isEmpty():
            break
    return edges.select(F.col("hi").alias("node"), F.col("lo").alias("component")).unionByName(
        edges.select(F.col("lo").alias("node"), F.col("lo").alias("component")).distinct()
    )


def bipartite_components(edges: DataFrame, left_nodes: DataFrame, left: str, right: str) -> tuple[DataFrame, DataFrame]:
    """Connected components of a bipartite graph.

    ``edges`` has columns ``left`` and ``right``; ``left_nodes`` lists every
    left node (isolated ones included). A component is labelled by its
    smallest left node. Returns (left node -> component, right node ->
    component)."""
    kind = dict(edges.dtypes)
    # One node type for both sides; left nodes sort first, so they label components.
    left_node = F.struct(F.lit(0).alias("side"), F.col(left).alias("l"), F.lit(None).cast(kind[right]).alias("r"))
    right_node = F.struct(F.lit(1).alias("side"), F.lit(None).cast(kind[left]).alias("l"), F.col(right).alias("r"))
    found = _checkpoint(connected_components(edges.select(left_node.alias("a"), right_node.alias("b")), "a", "b"))
    linked = found.where("node.side = 0").select(F.col("node.l").alias(left), F.col("component.l").alias("component"))
    labels = (
        left_nodes.select(left)
        .distinct()
        .join(linked, left, "left")
        .select(left, F.coalesce("component", F.col(left)).alias("component"))
    )
    return labels, found.where("node.side = 1").select(
        F.col("node.r").alias(right), F.col("component.l").alias("component")
    )


def bipartite_pagerank(
    edges: DataFrame, left: str, right: str, weight: str, damping: float = 0.85, tol: float = 1e-9
) -> tuple[DataFrame, DataFrame]:
    """Weighted PageRank on an undirected bipartite graph.

    Each edge is walked in both directions; a node passes its score to its
    neighbours in proportion to edge weight, with uniform teleport over all
    nodes. Every node has an edge, so no score leaks and scores sum to 1.

    The walk starts from the weighted-degree distribution (the fixed point
    without teleport), which is close to the answer. The two sides are renewed
    in turn, each from the other, and every step goes further than the plain
    one by a factor that suits the damping (cyclic Chebyshev iteration: on an
    undirected graph the walk's eigenvalues are real). That takes a sixth of the
    rounds of plain steps. Steps end when a round changes the scores by less than ``tol``
    in all, with a margin for the steps left out. Returns (left node, score) and (right node, score).
    """
    w = F.col(weight).cast("double")
    e = _checkpoint(
        edges.where(w > 0).select(F.col(left).cast("string").alias("_l"), F.col(right).cast("string").alias("_r"), w.alias("_w"))
    )
    total = e.agg(F.sum("_w")).first()[0] or 1.0
    moves, scores = [], []
    for source, target in (("_l", "_r"), ("_r", "_l")):
        out = e.groupBy(source).agg(F.sum("_w").alias("_out"))
        share = e.join(out, source).select(F.col(source).alias("_src"), F.col(target).alias("_dst"), (F.col("_w") / F.col("_out")).alias("_p"))
        # Hash-partitioned on the source node, so that edges stay where they are.
        moves.append(_checkpoint(share.repartition("_src")))
        scores.append(_checkpoint(out.select(F.col(source).alias("_id"), (F.col("_out") / F.lit(2 * total)).alias("score"))))
    base = (1.0 - damping) / max(sum(s.count() for s in scores), 1)
    further, side, changes = 1.0, 0, [float("inf")] * 2
    while sum(changes) >= tol * (1.0 - damping):
        given = moves[1 - side].join(scores[1 - side], F.col("_src") == F.col("_id"))
        arrived = given.groupBy(F.col("_dst").alias("_id")).agg(F.sum(F.col("_p") * F.col("score")).alias("_in"))
        step = F.lit(further) * (F.lit(base) + F.lit(damping) * F.col("_in") - F.col("score"))
        renewed = _checkpoint(arrived.join(scores[side], "_id").select("_id", (F.col("score") + step).alias("score"), F.abs(step).alias("_step")))
        changes[side] = renewed.agg(F.sum("_step")).first()[0] or 0.0
        scores[side] = renewed.select("_id", "score")
        further = 1 / (1 - damping**2 * further / (2 if further == 1.0 else 4))
        side = 1 - side
    return tuple(s.select(F.col("_id").alias(name), "score") for s, name in zip(scores, (left, right)))
