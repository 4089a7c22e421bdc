"""Connected components of a graph that is too large for one machine."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ladderlake.llm.storage import saved


def _roots(links: DataFrame, step: int) -> DataFrame:
    """Per linked node ``node, root``, with the same root for all nodes that links connect.

    Every node joins the neighbour that comes first in a random order, itself
    included, and links between the merged nodes are solved in the same way.
    Each step leaves a fraction of the nodes, however long the chains are.
    """
    ordered = F.struct(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).alias("e")
    edges = saved(links.filter("a <> b").select(ordered).select("e.*").distinct(), "links")
    if edges.isEmpty():
        return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
    both = edges.select(F.inline(F.expr("array(struct(a, b), struct(b AS a, a AS b))")))
    place = lambda node: F.struct(F.xxhash64(F.lit(step), node).alias("order"), F.col(node).alias("node"))
    first = F.least(F.min(place("b")), F.min(place("a")))["node"]
    merged = saved(both.groupBy(F.col("a").alias("node")).agg(first.alias("into")), "merged-nodes")
    named = lambda end: merged.select(F.col("node").alias(end), F.col("into").alias(f"{end}_into"))
    between = edges.join(named("a"), "a").join(named("b"), "b").select(F.col("a_into").alias("a"), F.col("b_into").alias("b"))
    further = _roots(between, step + 1).withColumnRenamed("node", "into")
    return merged.join(further, "into", "left").select("node", F.coalesce("root", "into").alias("root"))


def connected_components(links: DataFrame) -> DataFrame:
    """Per linked node ``node, component``, the smallest node that it reaches; ``links`` has columns ``a, b``."""
    roots = saved(_roots(links, 0), "roots")
    smallest = roots.groupBy("root").agg(F.min("node").alias("component"))
    return roots.join(smallest, "root").select("node", "component")
