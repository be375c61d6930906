"""PageRank: the influence of vertices that others link to."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantgraph.session import cut_lineage


def pagerank(
    nodes: DataFrame, links: DataFrame, damping: float = 0.85, tolerance: float = 0.005, rounds: int = 5
) -> DataFrame:
    """``id, rank`` for each row of ``nodes`` (``id``), given ``links`` between them (``src, dst``).

    Repeated links count as often as they occur. The rank of nodes without outgoing links is
    shared out among all nodes, which only scales the result; so it is left out of the rounds and
    made up for by scaling the ranks to a sum of 1. The search ends when ``rounds`` more rounds
    have changed no rank by more than the share ``tolerance`` of it.
    """
    counted = links.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("n"))
    leaving = counted.groupBy("src").agg(F.sum("n").alias("leaving"))
    share = (damping * F.col("n") / F.col("leaving")).alias("share")
    shares = cut_lineage(counted.join(leaving, "src").select("src", "dst", share))
    start = cut_lineage(nodes.select("id", F.lit(1.0).alias("rank")))
    ranks, moving = start, True
    while moving:
        before = ranks
        for _ in range(rounds):
            passed = ranks.join(shares, F.col("id") == F.col("src"))
            passed = passed.select(F.col("dst").alias("id"), (F.col("rank") * F.col("share")).alias("rank"))
            ranks = start.unionByName(passed).groupBy("id").agg(F.sum("rank").alias("rank"))
        ranks = cut_lineage(ranks)
        change = ranks.join(before.withColumnRenamed("rank", "old"), "id").agg(F.max(1 - F.col("old") / F.col("rank")))
        moving = (change.first()[0] or 0) > tolerance
    total = ranks.agg(F.sum("rank")).first()[0]
    return ranks.select("id", (F.col("rank") / F.lit(total)).alias("rank"))
