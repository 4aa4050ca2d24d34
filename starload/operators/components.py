"""Connected components of a graph of links, by alternating star steps.

Each round links every node's neighbours to the smallest of them, first the larger
neighbours and then the smaller ones, until each component is a star around its smallest id.
Chains halve in every round, so the number of rounds follows the logarithm of the longest chain
and needs no limit. Both steps start from grouped minimums, which each task computes for
its own rows first, so a node with very many links doesn't burden one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starload.session import stored


def _sum_of(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``(id, label)`` for each id that has a link: label is the smallest id it can reach.

    Links have no direction. NULL ends and links of an id with itself count for nothing.
    """
    edges = stored(links.where(F.col(a) != F.col(b)).select(
        F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct(), "links")
    before = _sum_of(edges)
    while before[0]:
        both = edges.union(edges.select(F.col("v"), F.col("u"))).toDF("n", "near")
        least = both.groupBy("n").agg(F.min("near").alias("m")).select("n", F.least("n", "m").alias("m"))
        large = both.where(F.col("near") > F.col("n")).join(least, "n").select(
            F.col("near").alias("u"), F.col("m").alias("v")).distinct()
        root = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(root, "u").where(F.col("v") != F.col("m")).select(
            F.col("v").alias("u"), F.col("m").alias("v"))
        edges = stored(small.union(root).distinct(), "links")
        after = _sum_of(edges)
        if after == before:
            break
        before = after
    roots = edges.select(F.col("v").alias("id"), F.col("v").alias("label")).distinct()
    return edges.select(F.col("u").alias("id"), F.col("v").alias("label")).union(roots)
