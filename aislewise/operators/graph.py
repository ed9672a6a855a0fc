"""Connected components of a graph given as an edge table.

Every round replaces edges so that neighbours hang from the smallest node known to them
(first among larger neighbours, then among smaller ones) until each component is a star
around its smallest node. Rounds grow with the logarithm of the longest chain, and each is
checkpointed in the shared folder, so a lost executor costs one round.

No component is gathered in one task, nor are all edges of a node: the edges of the few nodes
that have the most are salted over many tasks in every join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aislewise.operators.joins import hottest, join_salting_hot_keys
from aislewise.sources.stage import checkpointed


def join_by_node(rows: DataFrame, per_node: DataFrame, key: str, how: str = "inner") -> DataFrame:
    """``rows`` joined to ``per_node`` (one row per ``key``), however many rows a key has."""
    counts = rows.groupBy(key).agg(F.count(F.lit(1)).alias("_rows"))
    return join_salting_hot_keys(rows, per_node, [key], hottest(counts, [key], "_rows", 64), how=how)


def _lowest(links: DataFrame) -> DataFrame:
    return links.groupBy("node").agg(F.min("parent").alias("low"))


def _round(links: DataFrame) -> DataFrame:
    """One pass over links (node > parent); connects the same nodes, closer to the smallest."""
    children = links.select(F.col("parent").alias("node"), F.col("node").alias("child"))
    hung = checkpointed(join_by_node(children, _lowest(links), "node", "left")
                        .select(F.col("child").alias("node"), F.coalesce("low", "node").alias("parent")).distinct())
    lowest = _lowest(hung)
    raised = join_by_node(hung, lowest, "node").where("parent != low").select(
        F.col("parent").alias("node"), F.col("low").alias("parent"))
    return lowest.select("node", F.col("low").alias("parent")).unionByName(raised).distinct()


def connected_components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """One row (``node``, ``component``) per node that has an edge to another node.

    ``component`` is the smallest node reachable. Edges have no direction; repeated edges,
    edges of a node to itself and edges with a NULL end change nothing. No edges: no rows.
    """
    links = checkpointed(
        edges.select(F.greatest(left, right).alias("node"), F.least(left, right).alias("parent"))
        .where(F.col(left).isNotNull() & F.col(right).isNotNull() & (F.col("node") > F.col("parent")))
        .distinct())
    seen = None
    while True:
        state = links.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "parent"))).first()
        if state == seen or not state[0]:
            return links.select("node", F.col("parent").alias("component"))
        seen, links = state, checkpointed(_round(links))
