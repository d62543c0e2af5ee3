"""Iterative graph operators over edge DataFrames.

Each round is one join and one aggregation; the labels are checkpointed to
the cluster's checkpoint folder after every round, so the lineage stays
short and a lost executor costs one round, not the whole computation.
"""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import ensure_checkpoint_dir


def connected_components(spark: SparkSession, nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label every node with the least node of its undirected component: ``(node, group_id)``.

    ``nodes`` has column ``node``; ``edges`` has ``src`` and ``dst``, and
    their endpoints count as nodes too. Each round takes, for every node, the
    least label among itself and its neighbours, then jumps each label to
    its own label, which halves the remaining distance; it stops when no
    label changes. Rounds combine frames with joins rather than unions.
    """
    ensure_checkpoint_dir(spark)
    # Inputs are written once before they meet in unions: every round reads
    # them, and the written copies carry no derived constraints to rewrite.
    edges = edges.select("src", "dst").where("src IS NOT NULL AND dst IS NOT NULL AND src != dst").checkpoint()
    listed = nodes.select("node").where("node IS NOT NULL").checkpoint()
    both = edges.unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"))).distinct().checkpoint()
    every = listed.distinct().join(both.select(F.col("src").alias("node")).distinct(), "node", "full_outer")
    labels = every.select("node", F.col("node").alias("label")).checkpoint()
    while True:
        offered = (both.join(labels, both.src == labels.node)
                   .groupBy(F.col("dst").alias("node")).agg(F.min("label").alias("offer")))
        least = labels.join(offered, "node", "left").select(
            "node", F.least(F.col("label"), F.coalesce(F.col("offer"), F.col("label"))).alias("label"))
        jumped = (least.alias("a").join(least.alias("b"), F.col("a.label") == F.col("b.node"), "left")
                  .select(F.col("a.node").alias("node"),
                          F.least(F.col("a.label"), F.coalesce(F.col("b.label"), F.col("a.label"))).alias("label")))
        jumped = jumped.checkpoint()
        changed = (jumped.alias("n").join(labels.alias("o"), "node")
                   .where(F.col("n.label") != F.col("o.label")).limit(1).count())
        labels = jumped
        if changed == 0:
            break
    return labels.select("node", F.col("label").alias("group_id"))


def shortest_reach(spark: SparkSession, targets: DataFrame, edges: DataFrame) -> DataFrame:
    """Every node that reaches a target along directed edges, with the fewest edges needed.

    ``targets`` has ``target``; ``edges`` has ``src`` and ``dst`` (``src``
    points at ``dst``). Returns ``(target, node, depth)`` for ``node !=
    target``. A breadth-first search runs from all targets at once over the
    reversed edges; each round extends the frontier by one edge and keeps
    only pairs not reached before, so cycles end.
    """
    ensure_checkpoint_dir(spark)
    rev = edges.select(F.col("dst").alias("at"), F.col("src").alias("node")).where(
        "at IS NOT NULL AND node IS NOT NULL").distinct().checkpoint()
    seen = targets.select("target", F.col("target").alias("node"), F.lit(0).alias("depth")).distinct().checkpoint()
    frontier = seen
    for depth in itertools.count(1):
        step = (frontier.join(rev, frontier.node == rev.at).select("target", rev.node.alias("node"))
                .distinct())
        new = step.join(seen, ["target", "node"], "left_anti").withColumn("depth", F.lit(depth)).checkpoint()
        if new.limit(1).count() == 0:
            break
        seen = seen.unionByName(new).checkpoint()
        frontier = new
    return seen.where(F.col("target") != F.col("node"))
