"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from annalist.llm.common import stored


def _settled(edges: DataFrame) -> bool:
    """Whether every node hangs onto one other node at most, and onto none that hangs itself."""
    ends = edges.select(F.col("a").alias("node"), F.lit(1).alias("hangs")).unionByName(
        edges.select(F.col("b").alias("node"), F.lit(0).alias("hangs")))
    return (ends.groupBy("node").agg(F.sum("hangs").alias("up"), F.min("hangs").alias("all_up"))
            .filter("up > 1 OR (up = 1 AND all_up = 0)").isEmpty())


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links`` (``a, b``); the component is its least node.

    Each pass hangs the larger neighbours of every node onto its least neighbour, then
    the smaller ones, until every component is a star.  A pass shuffles one row per link, and the
    number of passes grows with the logarithm of the longest chain.  Links of a node with
    itself and rows with a NULL end are ignored.
    """
    edges = stored(links.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .distinct(), "component-links")
    while not _settled(edges):
        # Larger neighbours of a node go to the least node among it and its neighbours.
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        larger = (edges.select(F.col("b").alias("a"), F.col("a").alias("far")).join(least, "a")
                  .select(F.col("far").alias("a"), F.col("least").alias("b")))
        # Then the node and its smaller neighbours go to the least of them.
        least = larger.groupBy("a").agg(F.min("b").alias("least"))
        edges = stored(larger.join(least, "a")
                       .select(F.when(F.col("b") == F.col("least"), F.col("a")).otherwise(F.col("b")).alias("a"),
                               F.col("least").alias("b"))
                       .filter("a != b").distinct(), "component-links")
    return (edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
            .unionByName(edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()))
