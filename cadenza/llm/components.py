"""Connected components of an undirected graph given as an edge table.

Alternates two star operations until every link leads straight to its
component's smallest node: first every node hands its larger neighbours to its
smallest neighbour, then every node hands its smaller neighbours to the
smallest of them.  The number of passes grows with the logarithm of the component diameter.  Every pass is an
aggregation (combined before the shuffle) and a join, and is written to the
shared work folder, so neither a hub node nor a lost executor is a problem.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.session import stored


def _hand_over(pairs: DataFrame, keep_self: bool) -> DataFrame:
    """Link every neighbour ``v`` of ``u`` to the smallest node around ``u``."""
    least = pairs.groupBy("u").agg(F.min("v").alias("low"))
    joined = pairs.join(least, "u").withColumn("low", F.least("low", "u"))
    if keep_self:
        # ``v`` runs over the smaller neighbours: they and ``u`` go to the smallest.
        node = F.explode(F.array("u", "v"))
        out = joined.select(node.alias("a"), F.col("low").alias("b"))
    else:
        out = joined.where("v > u").select(F.col("v").alias("a"), F.col("low").alias("b"))
    return out.where("a > b").select(F.col("a").alias("u"), F.col("b").alias("v")).distinct()


def _is_settled(links: DataFrame) -> bool:
    """True if every node has one link at most and leads to a node without any."""
    ends = links.select(F.col("u").alias("node"), F.lit(1).alias("leaves")).union(links.select("v", F.lit(0)))
    nodes = ends.groupBy("node").agg(F.sum("leaves").alias("leaving"), F.min("leaves").alias("least"))
    return nodes.where("leaving > 1 or (leaving = 1 and least = 0)").isEmpty()


def connected_components(spark: SparkSession, edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node that an edge ``(u, v)`` touches.

    The component is its smallest node.  Repeated edges, both directions and
    self-loops are allowed; rows with a null end are ignored.  An empty edge
    table gives an empty result.
    """
    u, v = edges.columns[:2]
    ends = edges.select(F.col(u).alias("u"), F.col(v).alias("v")).where("u is not null and v is not null")
    loops = ends.where("u = v").select(F.col("u").alias("node"))
    state = stored(spark, ends.where("u <> v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct(), "links")
    while not _is_settled(state):
        both = state.union(state.select("v", "u"))
        state = stored(spark, _hand_over(_hand_over(both, False), True), "links")
    members = state.select(F.col("u").alias("node"), F.col("v").alias("component"))
    roots = state.select(F.col("v").alias("node")).union(loops).distinct()
    roots = roots.join(members.select("node"), "node", "left_anti")
    return members.union(roots.select("node", F.col("node").alias("component")))
