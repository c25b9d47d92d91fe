"""Connected components of large edge tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from servicelens.llm.files import stored


def components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``a, b`` edges; a component is its smallest node.

    Alternates two joins: every node passes its smallest neighbour first to
    larger neighbours, then to smaller ones, until each node has either one
    smaller neighbour or only larger ones. Edges stay as many as at the start at
    most. Edges from a node to itself are left out, and so are nodes without others.
    """
    edges = stored(edges.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges")
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        smaller = F.count_if(F.col("b") < F.col("a"))
        settled = (smaller == 0) | ((smaller == 1) & (F.count(F.lit(1)) == 1))
        nodes = stored(both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"), settled.alias("settled")), "nodes")
        if nodes.filter("NOT settled").isEmpty():
            return nodes.select(F.col("a").alias("node"), F.col("m").alias("component"))
        up = both.filter("b > a").join(nodes, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = stored(up.distinct(), "edges")
        least = edges.groupBy("a").agg(F.min("b").alias("m"))
        down = edges.join(least, "a").filter("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = stored(down.unionByName(least.withColumnRenamed("m", "b")).distinct(), "edges")
