"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rafline.llm.tables import cut


def _hang_below_least(links: DataFrame) -> DataFrame:
    """Point every neighbour of a node, and the node itself, at its least neighbour."""
    least = links.groupBy("node").agg(F.least(F.min("other"), F.first("node")).alias("least"))
    return (
        links.join(least, "node")
        .select(F.explode(F.array(F.struct(F.col("other").alias("node"), "least"), F.struct("node", "least"))).alias("x"))
        .select("x.node", F.col("x.least").alias("other"))
        .filter("node > other")
        .distinct()
    )


def components(links: DataFrame) -> DataFrame:
    """Label every linked node with the smallest node it can reach.

    Takes two columns of longs; rows with a null or with equal ends are left out.
    Returns ``node, component`` for the nodes that have links. Each round halves the
    distance to the root at least, first from both ends of a link and then from the
    larger one, until nothing moves. Each round's links are stored in the checkpoint folder.
    """
    a, b = (F.col(c) for c in links.columns)
    state = None
    links = cut(links.filter(a != b).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("other")).distinct())
    while True:
        both = links.union(links.select(F.col("other").alias("node"), F.col("node").alias("other")))
        links = cut(_hang_below_least(_hang_below_least(both)))
        found = links.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "other"))).first()
        if found == state:
            break
        state = found
    nodes = links.select("node", F.col("other").alias("component"))
    return nodes.union(links.select(F.col("other").alias("node"), F.col("other").alias("component")).distinct())
