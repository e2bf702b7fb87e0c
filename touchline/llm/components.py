"""Connected components of a large graph of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.sources.tables import cut_lineage


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links (a, b)``; a component is its smallest node.

    Every node points at a smaller node of its component.  In each step nodes, and what they
    point at, take over the smallest grandparent among their neighbours, so that even long
    chains end after a number of steps that grows with the logarithm of their length.
    """
    edges = cut_lineage(links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct(), "links")
    parents = cut_lineage(edges.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.col("node")).alias("parent")), "parents")
    total = None
    while True:
        of_parent = parents.select(F.col("node").alias("parent"), F.col("parent").alias("grandparent"))
        known = parents.join(of_parent, "parent")
        near = edges.join(known.select(F.col("node").alias("b"), "grandparent"), "b").groupBy(F.col("a").alias("node")).agg(
            F.min("grandparent").alias("smallest"))
        offers = known.join(near, "node").select(F.explode(F.array(
            F.struct("node", F.least("grandparent", "smallest").alias("parent")),
            F.struct(F.col("parent").alias("node"), F.col("smallest").alias("parent")),
        )).alias("offer")).select("offer.*")
        parents = cut_lineage(offers.groupBy("node").agg(F.min("parent").alias("parent")), "parents")
        now = parents.agg(F.sum(F.col("parent").cast("decimal(38,0)"))).first()[0]
        if now == total:
            return parents.select("node", F.col("parent").alias("component"))
        total = now
