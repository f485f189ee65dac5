"""Connected components of a graph that no single machine could hold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickweave.llm.storage import stored


def connected_components(edges: DataFrame, a: str, b: str) -> DataFrame:
    """Label each node of an undirected graph with the smallest node it can reach.

    Alternates two steps until nothing changes: every node hands its smallest
    neighbour to its larger neighbours, then every node links its smaller neighbours to
    the smallest of them. Components shrink to stars in a number of rounds that grows
    with the logarithm of their size. Minima are combined before each shuffle and stored,
    so that a hub with very many neighbours is a skewed join that adaptive execution splits.

    Edges with a missing end and edges from a node to itself are ignored. Returns `node`
    and `component` for every node that has an edge; an empty graph gives no rows.
    """
    links = edges.select(F.least(a, b).alias("low"), F.greatest(a, b).alias("high"))
    links = stored(links.where(edges[a].isNotNull() & edges[b].isNotNull() & (F.col("low") != F.col("high"))).distinct(),
                   "links")
    before = None
    while True:
        state = links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("low", "high"))).first()
        if state[0] == 0 or state == before:
            return (links.select(F.col("high").alias("node"), F.col("low").alias("component"))
                    .union(links.select("low", "low")).distinct())
        before = state
        links = stored(_small_star(_large_star(links)), "links")


def _large_star(links: DataFrame) -> DataFrame:
    """Link every neighbour above a node to the smallest node around it."""
    both = links.select(F.col("low").alias("node"), F.col("high").alias("near")).union(links.select("high", "low"))
    least = stored(both.groupBy("node").agg(F.min("near").alias("least")), "least-neighbours")
    return (both.join(least, "node").where("near > node")
            .select(F.least("node", "least").alias("low"), F.col("near").alias("high")).distinct())


def _small_star(links: DataFrame) -> DataFrame:
    """Link a node and all its smaller neighbours to the smallest of them."""
    least = stored(links.groupBy("high").agg(F.min("low").alias("least")), "least-neighbours")
    moved = links.join(least, "high").where("low != least").select(F.col("least").alias("low"), F.col("low").alias("high"))
    return moved.union(least.select("least", "high")).distinct()
