"""Triangles: how closely the neighbours of a vertex are linked among themselves."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantgraph.session import cut_lineage


def triangle_counts(links: DataFrame) -> DataFrame:
    """``id, neighbors, triangles`` for every end of ``links`` (``a, b``).

    Direction, repeats and links of a vertex to itself don't matter. Each link is directed from the
    end with fewer neighbours to the other, and a triangle is found at its first vertex. There a
    vertex has at most the square root of twice the number of links, so hubs stay cheap.
    """
    pairs = cut_lineage(links.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())
    ends = pairs.select(F.col("a").alias("id")).unionByName(pairs.select(F.col("b").alias("id")))
    degrees = cut_lineage(ends.groupBy("id").agg(F.count(F.lit(1)).alias("neighbors")))

    def rank(end: str) -> DataFrame:
        return degrees.select(F.col("id").alias(end), F.struct("neighbors", "id").alias("rank_" + end))

    ranked = pairs.join(rank("a"), "a").join(rank("b"), "b")
    directed = cut_lineage(ranked.select(F.least("rank_a", "rank_b").alias("low"), F.greatest("rank_a", "rank_b").alias("high")))
    forks = directed.join(directed.withColumnRenamed("high", "top"), "low").where("high < top")
    closed = directed.select(F.col("low").alias("high"), F.col("high").alias("top"))
    corners = forks.join(closed, ["high", "top"]).select(F.explode(F.array("low.id", "high.id", "top.id")).alias("id"))
    counts = corners.groupBy("id").agg(F.count(F.lit(1)).alias("triangles"))
    return degrees.join(counts, "id", "left").select("id", "neighbors", F.coalesce("triangles", F.lit(0)).cast("long").alias("triangles"))
