"""Communities: groups of vertices that link to each other much more than to the rest.

The grouping has high modularity: the share of links inside communities, less the share expected
there if links were dealt out at random. Vertices move between communities in rounds; then each
community becomes one vertex of a smaller graph, and the rounds go on there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantgraph.operators.graph.components import connected_components
from grantgraph.session import cut_lineage, loop_state, stored

LEAST_GAIN = 1e-9
RESTLESS = 0.4  # share of moving vertices at which a graph is shrunk; the last rounds make up for it


def _moved(state: DataFrame, links: DataFrame, ends: float, turn: int) -> DataFrame:
    """One round: half of the vertices, drawn by hash, join the community that suits them best.

    ``state`` has ``v, k, c`` (vertex, link ends, community) and ``links`` has ``v, u, w`` in both
    directions. As only half of them move, two neighbours seldom swap places for ever.
    """
    moving = state.where(F.pmod(F.xxhash64("v", F.lit(turn)), F.lit(2)) == 0)
    own = moving.select("v", "c", F.lit(0).cast("long").alias("w"))  # it may have no links there
    near = links.join(moving.select("v"), "v", "left_semi").join(state.select(F.col("v").alias("u"), "c"), "u")
    options = near.select("v", "c", "w").unionByName(own).groupBy("v", "c").agg(F.sum("w").alias("w"))
    totals = state.groupBy("c").agg(F.sum("k").alias("total"))
    options = options.join(totals, "c").join(moving.select("v", "k", F.col("c").alias("was")), "v")
    others = F.col("total") - F.when(F.col("c") == F.col("was"), F.col("k")).otherwise(0)
    gain = F.col("w") - F.col("k") * others / F.lit(ends)
    options = options.select("v", F.struct(gain.alias("gain"), "c").alias("option"), (F.col("c") == F.col("was")).alias("stays"))
    best = options.groupBy("v").agg(F.max("option").alias("best"), F.max(F.when(F.col("stays"), F.col("option.gain"))).alias("stay"))
    alone = F.concat(F.lit(f"\0{turn}\0"), F.col("v"))  # a name that no community has yet
    new = F.when((F.col("best.gain") > F.col("stay") + LEAST_GAIN) & (F.col("best.gain") >= 0), F.col("best.c")).when(F.col("stay") < -LEAST_GAIN, alone)
    changes = best.select("v", new.alias("new")).where("new is not null")
    return state.join(changes, "v", "left").select("v", "k", F.coalesce("new", "c").alias("c"), F.col("new").isNotNull().alias("moved"))


def _settled(state: DataFrame, links: DataFrame, ends: float, turn: int, moving: float, rounds: int) -> tuple[DataFrame, int]:
    """Rounds until two in a row move at most the share ``moving`` of the vertices whose turn it is."""
    calm, count = 0, state.count()
    for _ in range(rounds):
        state = loop_state(_moved(state, links, ends, turn), turn)
        turn += 1
        calm = calm + 1 if 2 * state.where("moved").count() <= moving * count else 0
        state = state.drop("moved")
        if calm == 2:
            break
    return state, turn


def _connected(state: DataFrame, links: DataFrame) -> DataFrame:
    """Communities cut into parts that are connected inside, named after their smallest vertex."""
    inside = links.where("v < u").join(state.select("v", "c"), "v").join(state.select(F.col("v").alias("u"), F.col("c").alias("d")), "u")
    parts = connected_components(inside.where("c = d"), "v", "u").select(F.col("node").alias("v"), "component")
    return cut_lineage(state.join(parts, "v", "left").select("v", "k", F.coalesce("component", "v").alias("c")))


def communities(nodes: DataFrame, links: DataFrame, moving: float = 0.004, rounds: int = 60) -> DataFrame:
    """``id, community`` for each row of ``nodes`` (``id``, text, unique): the community's smallest id.

    ``links`` (``a, b``) join two different nodes; direction doesn't matter and repeats count. At
    the end at most about the share ``moving`` of the nodes would still raise modularity by a move of
    their own, and every community is connected. A round is a few aggregations and joins on
    vertices and communities. Links of one vertex to one community are added up before the
    shuffle, so hubs stay small.
    """
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    edges = stored(both.groupBy(F.col("a").alias("v"), F.col("b").alias("u")).agg(F.count(F.lit(1)).alias("w")))
    ends = float(edges.agg(F.sum("w")).first()[0] or 1)
    degrees = edges.groupBy("v").agg(F.sum("w").alias("k"))
    start = cut_lineage(degrees.withColumn("c", F.col("v")))
    level, near, turn, size = start, edges, 0, None
    groups = start.select("v", "c")
    while size is None or size > 0.05 * level.count():
        level, turn = _settled(level, near, ends, turn, RESTLESS, rounds)
        groups = groups.join(level.select(F.col("v").alias("c"), F.col("c").alias("up")), "c").select("v", F.col("up").alias("c"))
        groups = cut_lineage(groups)
        # Each community becomes a vertex; links inside it only count as link ends.
        ups = level.select("v", "c"), level.select(F.col("v").alias("u"), F.col("c").alias("d"))
        near = near.join(ups[0], "v").join(ups[1], "u").where("c <> d").groupBy(F.col("c").alias("v"), F.col("d").alias("u")).agg(F.sum("w").alias("w"))
        near = stored(near)
        smaller = stored(level.groupBy("c").agg(F.sum("k").alias("k")).select(F.col("c").alias("v"), "k", "c"))
        size = level.count() - smaller.count()
        level = smaller
    state = _connected(start.drop("c").join(groups, "v"), edges)
    for _ in range(5):
        before = state
        state, turn = _settled(state, edges, ends, turn, moving, rounds)
        state = _connected(state, edges)
        if state.join(before.withColumnRenamed("c", "was"), "v").where("c <> was").count() <= moving * state.count():
            break
    return nodes.join(state.select(F.col("v").alias("id"), "c"), "id", "left").select("id", F.coalesce("c", "id").alias("community"))
