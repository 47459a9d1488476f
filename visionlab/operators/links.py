"""Groups of rows that hang together through links: connected components on Spark."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import cut_lineage


def _signature(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first())


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for each node of ``links(a, b)``; component is the smallest node reachable.

    Every round points each node's neighbours at the smallest node in sight,
    first over larger and then over smaller neighbours, until nothing changes;
    the number of rounds follows the logarithm of the longest chain. The minimum
    of a node is aggregated before it is joined back, so a node with very many
    links costs partial sums and a splittable join, not one large group.
    Links with a null end and links of a node to itself are ignored.
    """
    edges = (links.where(F.col("a") != F.col("b"))
             .select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).distinct())
    edges = cut_lineage(edges)
    before = _signature(edges)
    while True:
        both = edges.select(F.col("high").alias("node"), F.col("low").alias("other")).unionByName(
            edges.select(F.col("low").alias("node"), F.col("high").alias("other")))
        least = both.groupBy("node").agg(F.min("other").alias("least"))
        wide = (both.join(least, "node").where(F.col("other") > F.col("node"))
                .select(F.col("other").alias("high"), F.least("node", "least").alias("low")).distinct())
        wide = cut_lineage(wide)
        least = wide.groupBy("high").agg(F.min("low").alias("least"))
        edges = (wide.join(least, "high").where(F.col("low") != F.col("least"))
                 .select(F.col("low").alias("high"), F.col("least").alias("low"))
                 .unionByName(least.select("high", F.col("least").alias("low"))).distinct())
        edges = cut_lineage(edges)
        after = _signature(edges)
        if after == before:
            break
        before = after
    nodes = edges.select(F.col("high").alias("node"), F.col("low").alias("component"))
    return nodes.unionByName(edges.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct())
