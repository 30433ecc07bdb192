"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlab.sources.storage import cut_lineage


def _smallest(edges: DataFrame, at: str, other: str) -> DataFrame:
    """Each node's smallest neighbour or itself."""
    return edges.groupBy(F.col(at).alias("hub")).agg(F.least(F.min(other), F.col(at)).alias("low"))


def _rewired(edges: DataFrame) -> DataFrame:
    """Hang each node's larger neighbours, then its smaller ones, on the smallest around it."""
    both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    large = both.join(_smallest(both, "a", "b"), F.col("a") == F.col("hub")).where("b > a").select(F.col("low").alias("a"), "b")
    large = large.where("a != b").distinct()
    low = large.groupBy(F.col("b").alias("hub")).agg(F.min("a").alias("low"))
    small = large.join(low, F.col("b") == F.col("hub")).select(F.col("low").alias("a"), F.col("a").alias("b"))
    return small.union(low.select(F.col("low").alias("a"), F.col("hub").alias("b"))).where("a != b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every linked node; a component is named for its smallest node.

    ``links`` holds pairs (a, b) of longs; order and repeats don't matter. The links are
    rewired until every node hangs on its component's smallest, which takes a few passes that
    grow with the logarithm of the longest chain. Only counts and sums reach the driver.
    """
    edges = links.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).where("a != b").distinct()
    before = None
    while True:
        edges = cut_lineage(_rewired(edges))
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    return edges.select(F.col("b").alias("node"), F.col("a").alias("component")).union(
        edges.select(F.col("a").alias("node"), F.col("a").alias("component")).distinct()
    )
