"""Connected components of a graph whose edges are a Spark table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freightsync.scratch import Scratch


def components(edges: DataFrame, scratch: Scratch) -> DataFrame:
    """Label every node of `edges` (a, b) with the smallest node of its component.

    Returns (node, component).  First each node hands all but its smallest
    lower neighbour on to that neighbour, until every node has one parent; then
    parents are replaced by grandparents until they are roots.  Both loops
    store their tables, so joins read plain scans and adaptive execution can
    split the partitions of nodes with very many neighbours.
    """
    links = scratch.save(
        edges.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("parent"))
        .filter("node <> parent")
        .distinct()
    )
    while True:
        lowest = scratch.save(links.groupBy("node").agg(F.min("parent").alias("root"), F.count("*").alias("n")))
        if not lowest.filter("n > 1").limit(1).count():
            break
        links = scratch.save(
            links.join(lowest.select("node", "root"), "node")
            .select(F.explode(F.array("node", "parent")).alias("node"), F.col("root").alias("parent"))
            .filter("node <> parent")
            .distinct()
        )
    while True:
        up = links.select(F.col("node").alias("parent"), F.col("parent").alias("root"))
        jumped = scratch.save(links.join(up, "parent", "left").select("node", "parent", "root"))
        if not jumped.filter("root is not null").limit(1).count():
            break
        links = jumped.select("node", F.coalesce("root", "parent").alias("parent"))
    roots = links.select(F.col("parent").alias("node"), F.col("parent").alias("component")).distinct()
    return links.select("node", F.col("parent").alias("component")).unionByName(roots)
