"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.tables import stored


def _attach_to_least(edges: DataFrame, both_ways: bool) -> DataFrame:
    """Connect neighbours to the least node around ``u``: larger ones, or smaller ones and ``u`` itself."""
    if both_ways:
        edges = edges.union(edges.select("v", "u"))
        least = edges.groupBy("u").agg(F.min("v").alias("m")).withColumn("m", F.least("m", "u"))
        out = edges.join(least, "u").filter("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    else:
        least = edges.groupBy("u").agg(F.min("v").alias("m"))
        out = (edges.join(least, "u").filter("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
               .union(least))
    return out.distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``edges`` (two long columns); component is its least node.

    Alternates between attaching larger and smaller neighbours to the least node in reach
    until nothing changes, which takes a number of rounds about logarithmic in the graph's
    diameter.  A node with very many neighbours is no single group: minima are combined
    before the shuffle and the join back can be split.
    """
    a, b = (F.col(c) for c in edges.columns[:2])
    edges = stored(edges.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).filter("u != v").distinct(), "edges")
    seen = None
    while True:
        edges = stored(_attach_to_least(_attach_to_least(edges, True), False), "edges")
        state = tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())
        if state == seen:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
                edges.select(F.col("v"), F.col("v")).distinct())
        seen = state
