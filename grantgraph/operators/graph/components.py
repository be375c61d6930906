"""Connected components of a link table, as repeated joins and aggregations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantgraph.session import cut_lineage


def _hang_flat(edges: DataFrame) -> bool:
    """Whether every ``u`` hangs below one ``v`` only, and no ``v`` below another."""
    ends = edges.select(F.col("u").alias("node"), F.lit(1).alias("above"), F.lit(0).alias("below")).unionByName(
        edges.select(F.col("v").alias("node"), F.lit(0).alias("above"), F.lit(1).alias("below"))
    )
    seen = ends.groupBy("node").agg(F.sum("above").alias("above"), F.max("below").alias("below"))
    return seen.where("above + below > 1").isEmpty()


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """Return (node, component) for every node of ``links``; component is its smallest node.

    Each round hangs every node's larger neighbours, then its smaller ones, below the smallest
    node that it sees, until every node hangs directly below a top one; the number of rounds
    grows with the logarithm of the longest chain. No step gathers a component: a node with very
    many links is one key of a minimum that combines before the shuffle, and of a join that
    adaptive execution can split.
    Links with a NULL end and links of a node to itself only add nothing; an empty table
    gives an empty result.
    """
    edges = links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where(
        f"{a} is not null and {b} is not null and u > v"
    )
    edges = cut_lineage(edges.distinct())
    done = False
    while not done:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = (
            edges.select(F.col("v").alias("u"), F.col("u").alias("v"))
            .join(least, "u")
            .select(F.col("v").alias("u"), F.col("m").alias("v"))
            .distinct()
        )
        small = large.groupBy("u").agg(F.min("v").alias("m"))
        hung = large.join(small, "u").where("v > m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = cut_lineage(hung.unionByName(small.select("u", F.col("m").alias("v"))).distinct())
        done = _hang_flat(edges)
    roots = edges.select(F.col("v").alias("node")).distinct()
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
        roots.select("node", F.col("node").alias("component"))
    )
