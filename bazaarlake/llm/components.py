"""Connected components of a graph given as a table of links.

Alternates two steps until nothing changes: every node hands its larger neighbours
to the smallest node it knows, then its smaller ones. Each step is a grouped minimum,
combined before the shuffle, and a join. Nodes that hold a large share of all links are
few, so they are joined by broadcast and their links stay where they are. The number of
steps grows with the logarithm of the longest chain.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bazaarlake.llm.scratch import stored


#: So many links are no burden even for a single task.
FEW_LINKS = 1_000_000
#: A node is busy if it has more than one in so many of all links; there are no more such nodes than this.
BUSY_SHARE = 1_000


def _with_root(pairs: DataFrame, n_pairs: int) -> DataFrame:
    """The pairs with `root`, the smallest member of their node's group."""
    least = pairs.groupBy("node").agg(F.least(F.min("neighbour"), F.col("node")).alias("root"), F.count("*").alias("held"))
    if n_pairs <= FEW_LINKS:
        return pairs.join(least.drop("held"), "node")
    busy = least.where(F.col("held") > n_pairs / BUSY_SHARE).select("node", F.col("root").alias("busy_root"))
    marked = pairs.join(F.broadcast(busy), "node", "left")
    rest = marked.where("busy_root is null").drop("busy_root").join(least.drop("held"), "node")
    return rest.unionByName(marked.where("busy_root is not null").withColumnRenamed("busy_root", "root"))


def _handed_on(pairs: DataFrame, n_pairs: int, keep_node: bool) -> DataFrame:
    """Each neighbour linked to the smallest member of its node's group, and with `keep_node` the node too."""
    moved = _with_root(pairs, n_pairs)
    if keep_node:
        moved = moved.select("neighbour", "root").unionByName(moved.select(F.col("node").alias("neighbour"), "root"))
    else:
        moved = moved.where("neighbour > node").select("neighbour", "root")
    return moved.where("neighbour > root").select(F.col("neighbour").alias("a"), F.col("root").alias("b")).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """`node` and `component` (its smallest reachable node) for every node that `links` (a, b) joins to another.

    Links may repeat and point either way. A link from a node to itself or with a
    NULL end says nothing and is ignored. No links give no rows.
    """
    edges = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            break
        before = state
        down = edges.select(F.col("a").alias("node"), F.col("b").alias("neighbour"))
        up = edges.select(F.col("b").alias("node"), F.col("a").alias("neighbour"))
        larger = _handed_on(down.unionByName(up), 2 * state[0], keep_node=False)
        smaller = larger.select(F.col("a").alias("node"), F.col("b").alias("neighbour"))
        edges = stored(_handed_on(smaller, 2 * state[0], keep_node=True), "links")
    found = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return found.unionByName(found.select("component").distinct().select(F.col("component").alias("node"), "component"))
