"""Connected components by alternating star contractions.

Every round joins each node to the smallest neighbour it knows, first for the
larger and then for the smaller neighbours. Edges stay in shared storage; only
a count and a checksum reach the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from batchguard.llm.common import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """Label the nodes of an undirected graph with their component's smallest node.

    ``edges`` has the columns a and b. Returns node and component for every
    node that is not the smallest of its component. Repeated edges, loops and
    edges with a missing end add nothing.
    """
    edges = edges.filter("a <> b").select(F.greatest("a", "b").alias("a"),
                                          F.least("a", "b").alias("b")).distinct()
    edges, before = stored(edges, "edges"), None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = state
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = (both.filter("b > a").join(least, "a")
                 .select(F.col("b").alias("a"), F.col("m").alias("b")).distinct())
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = (large.join(least, "a").filter("b <> m")
                 .select(F.col("b").alias("a"), F.col("m").alias("b"))
                 .unionByName(least.withColumnRenamed("m", "b")).distinct())
        edges = stored(small, "edges")
