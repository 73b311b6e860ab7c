"""Connected components of a large undirected graph, as DataFrame iterations.

Uses the alternating large-star / small-star rounds of Kiveris et al., "Connected Components
in MapReduce and Beyond" (SoCC 2014): every round is a grouped minimum and a join, the number
of rounds grows with the logarithm of the component size rather than its diameter, and no
component is ever gathered into one task. Each round's edges are checkpointed to the shared
checkpoint folder, which cuts the lineage and lets a lost executor recompute only one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterforge.session import checkpoint_dir


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    low = both.groupBy("u").agg(F.min("v").alias("m")) \
        .select("u", F.least("u", "m").alias("m"))
    return both.where(F.col("v") > F.col("u")).join(low, "u") \
        .select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    down = edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")) \
        .where(F.col("u") != F.col("v"))
    low = down.groupBy("u").agg(F.min("v").alias("m"))
    linked = down.join(low, "u")
    moved = linked.select(F.col("v").alias("u"), F.col("m").alias("v")) \
        .unionByName(low.select("u", F.col("m").alias("v")))
    return moved.where(F.col("u") != F.col("v")).distinct()


def _fingerprint(edges: DataFrame) -> tuple:
    """Count and hash sum of distinct edges; two rounds with equal ones have the same edges."""
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)")),
                           F.sum(F.hash("u", "v").cast("long"))).first())


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (columns ``u``, ``v``, long ids); the
    component id is the smallest node id of the component.

    Iterates until a round changes no edge; the rounds needed grow with log² of the largest
    component.
    """
    checkpoint_dir(edges.sparkSession)
    current = edges.select(F.least("u", "v").alias("u"), F.greatest("u", "v").alias("v")) \
        .where(F.col("u") != F.col("v")).distinct().checkpoint()
    before, now = None, _fingerprint(current)
    while now != before:
        current = _small_star(_large_star(current)).checkpoint()
        before, now = now, _fingerprint(current)
    # Converged: every edge links a node to its component's smallest node.
    children = current.select(F.greatest("u", "v").alias("node"), F.least("u", "v").alias("root")) \
        .groupBy("node").agg(F.min("root").alias("component"))
    roots = children.select(F.col("component").alias("node")).distinct() \
        .withColumn("component", F.col("node"))
    return children.unionByName(roots).groupBy("node").agg(F.min("component").alias("component"))
