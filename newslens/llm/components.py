"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newslens.llm.tables import stored


def _to_least(pairs: DataFrame) -> DataFrame:
    """Link every node's neighbours, and the node, to the least of them all."""
    least = pairs.groupBy("a").agg(F.least(F.min("b"), "a").alias("least"))
    return pairs.join(least, "a")


def connected(links: DataFrame) -> DataFrame:
    """(node, component) for every node of the links ``a``, ``b``; a component is named
    by its smallest node.

    Alternates two steps until nothing changes: every node links its larger
    neighbours to its smallest one, then its smaller neighbours. Each keeps
    components whole and the number of links from growing, and a component ends as
    a star around its smallest node. All steps are joins and minima over tables."""
    links = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .where("a != b").distinct(), "component-links")
    state = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        outward = _to_least(both).where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        outward = outward.where("a != b").distinct()
        inward = _to_least(outward)
        inward = inward.select(F.col("b").alias("a"), F.col("least").alias("b")).unionByName(
            inward.select("a", F.col("least").alias("b")))
        links = stored(inward.where("a != b").distinct(), "component-links")
        found = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if found == state:
            break
        state = found
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        links.select(F.col("b").alias("node"), F.col("b").alias("component"))).distinct()
