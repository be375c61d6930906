"""Cycles: vertices that reach each other (strongly connected components)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantgraph.session import cut_lineage, loop_state, stored


def _numbered(links: DataFrame) -> DataFrame:
    """``id, n``: a number for each vertex that ``links`` (``a, b``) both enter and leave; others are on no cycle.

    Vertices with many links both ways get the smallest numbers. Such a hub is near most of its cycle, so
    its number settles there after few hops. Any order gives the same cycles.
    """
    ends = links.select(F.col("a").alias("id"), F.lit(1).alias("out"), F.lit(0).alias("into")).unionByName(
        links.select(F.col("b").alias("id"), F.lit(0).alias("out"), F.lit(1).alias("into"))
    )
    ways = ends.groupBy("id").agg(F.least(F.sum("out"), F.sum("into")).alias("ways")).where("ways > 0")
    order = [F.desc("ways"), F.asc("id")]
    ordered = ways.repartitionByRange(*order).sortWithinPartitions(*order)
    return stored(ordered.select("id", F.monotonically_increasing_id().alias("n")))


def _least_reaching(links: DataFrame, hops: int = 3) -> DataFrame:
    """``v, least``: the smallest vertex from which each vertex can be reached, itself included.

    ``links`` (``a, b``) has a link from each vertex to itself too, by which it keeps its smallest one from hop to
    hop. Along the other links, it passes that on only after a hop that changed it.
    """
    links = links.where("b is not null")  # all hops then read the same rows, so one shuffle of the links serves them
    state = links.where("a = b").select(F.col("a").alias("v"), F.col("a").alias("least"), F.lit(True).alias("changed"))
    kept = F.when(F.col("a") == F.col("b"), F.col("least"))
    changed, turn = True, 0
    while changed:
        for _ in range(hops):
            passed = links.join(state, F.col("a") == F.col("v")).where("changed or a = b")
            state = passed.groupBy("b").agg(F.min("least").alias("least"), F.min(kept).alias("was"))
            state = state.select(F.col("b").alias("v"), "least", (F.col("least") < F.col("was")).alias("changed"))
        state, turn = loop_state(state, turn), turn + 1
        changed = not state.where("changed").isEmpty()
    return state.select("v", "least")


def cycle_groups(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """``id, cycle`` for each row of ``nodes`` (``id``, unique): the smallest node that it reaches and that reaches it.

    The search works on numbers, which are shorter than ids and cheaper to compare. Each round marks every
    vertex with the smallest one that reaches it and the smallest one that it reaches. Where both are the
    same, that vertex stands for the cycle. Vertices of one cycle have equal marks, so links between
    different marks are dropped, and the rest is marked again. The smallest vertex of each part that is left
    is always settled, so the search ends. Nodes on no cycle name themselves; ``links`` (``a, b``) may
    repeat, and links from a node to itself don't matter.
    """
    links = stored(links.select("a", "b").where("a <> b").distinct())
    numbers = _numbered(links)
    for end in ("a", "b"):
        links = links.join(numbers.withColumnRenamed("id", end), end).drop(end).withColumnRenamed("n", f"{end}_n")
    links = stored(links.toDF("a", "b").unionByName(numbers.select(F.col("n").alias("a"), F.col("n").alias("b"))))
    found = None
    while not links.where("a <> b").isEmpty():
        back = links.select(F.col("b").alias("a"), F.col("a").alias("b"))
        marks = _least_reaching(links).join(_least_reaching(back).withColumnRenamed("least", "reached"), "v")
        marks = cut_lineage(marks)
        done = marks.where("least = reached").select(F.col("v").alias("n"), F.col("least").alias("first"))
        found = done if found is None else found.unionByName(done)
        open_ = marks.where("least <> reached").select("v", F.struct("least", "reached").alias("mark"))
        ends = open_.select(F.col("v").alias("a"), "mark"), open_.select(F.col("v").alias("b"), F.col("mark").alias("other"))
        links = stored(links.join(ends[0], "a").join(ends[1], "b").where("mark = other").select("a", "b"))
    if found is None:
        return nodes.select("id", F.col("id").alias("cycle"))
    found = stored(found.join(numbers, "n").select("id", "first"))
    names = stored(found.groupBy("first").agg(F.min("id").alias("cycle"), F.count(F.lit(1)).alias("size")).where("size > 1").drop("size"))
    return nodes.join(found.join(names, "first"), "id", "left").select("id", F.coalesce("cycle", "id").alias("cycle"))
