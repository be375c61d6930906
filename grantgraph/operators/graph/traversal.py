"""Subgraphs, egonets and depth-bounded paths.

Traversals are breadth-first loops on the driver over DataFrame joins; the data stays on
the executors. Each hop de-duplicates its frontier, removes what was already visited
with an anti-join, and is checkpointed to the shared checkpoint folder, so lineage stays
short and a lost executor only repeats the current hop. Each hop reads the edge table as it
is stored and drops the repeats that parallel edges bring from its own result.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantgraph.operators.graph.model import (
    VERTEX_KEY,
    Graph,
    check_new_columns,
    label_filter,
    match_seeds,
    seed_keys,
)
from grantgraph.session import cut_lineage, stored


def adjacency(
    edges: DataFrame,
    edge_labels=None,
    direction: str = "both",
    keep_label: bool = False,
    distinct: bool = True,
) -> DataFrame:
    """Steps ``u_label, u_id, v_label, v_id`` (plus ``label`` if kept).

    'out' follows edges forwards, 'in' backwards, 'both' either way. With
    ``distinct=False`` it is a plain projection of the edge table (no shuffle): each hop
    de-duplicates its own output, and a small frontier is broadcast against the scan.
    """
    e = edges.where(label_filter("label", edge_labels))
    extra = ["label"] if keep_label else []
    fwd = e.select(
        F.col("src_label").alias("u_label"), F.col("src_id").alias("u_id"),
        F.col("dst_label").alias("v_label"), F.col("dst_id").alias("v_id"), *extra,
    )
    bwd = e.select(
        F.col("dst_label").alias("u_label"), F.col("dst_id").alias("u_id"),
        F.col("src_label").alias("v_label"), F.col("src_id").alias("v_id"), *extra,
    )
    if direction == "out":
        steps = fwd
    elif direction == "in":
        steps = bwd
    elif direction == "both":
        steps = fwd.unionByName(bwd)
    else:
        raise ValueError("direction must be 'out', 'in' or 'both'")
    return steps.distinct() if distinct else steps


def _vertex_struct(label: str, id_: str):
    return F.struct(F.col(label).alias("label"), F.col(id_).alias("id"))


def _step(frontier: DataFrame, adj: DataFrame, group: list[str]) -> DataFrame:
    """Vertices one step from the frontier (``group`` columns carried along), distinct."""
    f = frontier.select(*group, F.col("label").alias("_f_label"), F.col("id").alias("_f_id"))
    nxt = f.join(adj, (f["_f_label"] == adj["u_label"]) & (f["_f_id"] == adj["u_id"]))
    return nxt.select(*group, F.col("v_label").alias("label"), F.col("v_id").alias("id")).distinct()


def reachable(
    start: DataFrame,
    adj: DataFrame,
    depth: int,
    group: list[str] | None = None,
    dist: str = "dist",
) -> DataFrame:
    """Breadth-first search: every ``(group..., label, id)`` within ``depth`` steps of the
    start rows of its group, with the fewest steps as ``dist``.

    ``group`` keys independent searches (one per seed or per pair) run in the same jobs.
    Each hop's new vertices are checkpointed once; the visited set is the union of those
    checkpointed layers, so no plan grows with the number of hops.
    """
    group = list(group or [])
    keys = group + list(VERTEX_KEY)
    layer = cut_lineage(start.select(*keys).distinct().withColumn(dist, F.lit(0)))
    layers = [layer]
    for hop in range(1, depth + 1):
        nxt = _step(layer, adj, group)
        for seen in layers:
            nxt = nxt.join(seen.select(*keys), keys, "left_anti")
        layer = cut_lineage(nxt.withColumn(dist, F.lit(hop)))
        layers.append(layer)
        if hop < depth and layer.isEmpty():
            break
    out = layers[0]
    for more in layers[1:]:
        out = out.unionByName(more)
    return out


def induced_edges(edges: DataFrame, keys: DataFrame, edge_labels=None) -> DataFrame:
    """Edges (of the given labels) whose source and target are both in ``keys``."""
    k = keys.select(*VERTEX_KEY).distinct()
    e = edges.where(label_filter("label", edge_labels))
    e = e.join(k, (e["src_label"] == k["label"]) & (e["src_id"] == k["id"]), "left_semi")
    return e.join(k, (e["dst_label"] == k["label"]) & (e["dst_id"] == k["id"]), "left_semi")


def subgraph(graph: Graph, keys: DataFrame, edge_labels=None) -> Graph:
    """The seed vertices and the edges of the given labels among them (induced subgraph)."""
    v = match_seeds(graph.vertices, keys)
    return Graph(v, induced_edges(graph.edges, seed_keys(graph.vertices, keys), edge_labels))


def egonet(
    graph: Graph, keys: DataFrame, depth: int = 2, edge_labels=None, direction: str = "both"
) -> Graph:
    """Vertices within ``depth`` steps of any seed, with ``dist`` (fewest steps from any
    seed, 0 for seeds), and every allowed edge among them."""
    check_new_columns(graph.vertices, ["dist"])
    seeds = seed_keys(graph.vertices, keys)
    adj = adjacency(graph.edges, edge_labels, direction, distinct=False)
    near = reachable(seeds, adj, depth)
    v = cut_lineage(
        graph.vertices.join(near, list(VERTEX_KEY), "inner").select(
            *graph.vertices.columns, F.col("dist").cast("int").alias("dist")
        )
    )
    return Graph(v, induced_edges(graph.edges, v.select(*VERTEX_KEY), edge_labels))


def egonet_sizes(
    graph: Graph, keys: DataFrame, depth: int = 2, edge_labels=None, direction: str = "both"
) -> DataFrame:
    """For each seed on its own: vertices and edges of its egonet.

    Each seed has a host: of itself and its neighbours, the one with the most steps. What lies
    within ``depth - 1`` steps of a host is listed and counted once for all its seeds, and each seed
    lists only what it reaches beyond that. So many seeds around one hub don't each list the hub's
    neighbours. Edges are looked up from the end with fewer edges.
    """
    known = graph.vertices.select(_vertex_struct("label", "id").alias("v")).distinct()
    steps = stored(adjacency(graph.edges, edge_labels, direction))
    seeds = seed_keys(graph.vertices, keys).where("label is not null and id is not null").distinct()
    start = seeds.select(_vertex_struct("label", "id").alias("seed"), "label", "id")

    choices = start if depth < 1 else start.unionByName(_step(start, steps, ["seed"]))
    counts = steps.groupBy(F.col("u_label").alias("label"), F.col("u_id").alias("id")).agg(F.count(F.lit(1)).alias("n"))
    choices = choices.join(counts, list(VERTEX_KEY), "left")
    host = F.max(F.struct(F.coalesce("n", F.lit(0)), _vertex_struct("label", "id").alias("host"))).alias("most")
    start = stored(choices.groupBy("seed").agg(host).select("seed", "most.host", "seed.*"))

    around = reachable(start.select("host", "host.*"), steps, depth - 1, group=["host"])
    around = stored(around.select("host", _vertex_struct("label", "id").alias("v"), "dist"))
    layers = [start]
    for hop in range(1, depth + 1):
        reached = _step(layers[-1], steps, ["seed", "host"])
        for seen in layers:
            reached = reached.join(seen, ["seed", "label", "id"], "left_anti")
        # The host gets at least as far from there as the seed does.
        covered = around.where(F.col("dist") < hop).select("host", "v.*")
        layers.append(stored(reached.join(covered, ["host", "label", "id"], "left_anti").select(*start.columns)))
    around = around.join(known, "v", "left_semi").select("host", "v")
    beyond = reduce(DataFrame.unionByName, layers).select("seed", "host", _vertex_struct("label", "id").alias("v"))
    beyond = stored(beyond.join(known, "v", "left_semi").join(around, ["host", "v"], "left_anti"))

    e = graph.edges.where(label_filter("label", edge_labels))
    e = e.select(_vertex_struct("src_label", "src_id").alias("a"), _vertex_struct("dst_label", "dst_id").alias("b"))
    ends = e.select(F.explode(F.array("a", "b")).alias("v")).groupBy("v").agg(F.count(F.lit(1)).alias("n"))
    for end in ("a", "b"):
        e = e.join(ends.select(F.col("v").alias(end), F.struct("n", "v").alias("rank_" + end)), end)
    low, high = F.least("rank_a", "rank_b"), F.greatest("rank_a", "rank_b")
    e = stored(e.select(low["v"].alias("v"), high["v"].alias("high")).groupBy("v", "high").agg(F.count(F.lit(1)).alias("n")))

    up = stored(around.join(e, "v").groupBy("host", F.col("high").alias("v")).agg(F.sum("n").alias("n")))
    hosts = around.groupBy("host").agg(F.count(F.lit(1)).alias("vertices")).join(
        up.join(around, ["host", "v"], "left_semi").groupBy("host").agg(F.sum("n").alias("edges")), "host", "left"
    )
    out = stored(beyond.join(e, "v").select("seed", "host", F.col("high").alias("v"), "n"))
    parts = [
        start.join(hosts, "host", "left").select("seed", "vertices", "edges"),
        beyond.groupBy("seed").agg(F.count(F.lit(1)).alias("vertices"), F.lit(0).alias("edges")),
        *[found.select("seed", F.lit(0).alias("vertices"), F.col("n").alias("edges")) for found in (
            beyond.join(up, ["host", "v"]),
            out.join(around, ["host", "v"], "left_semi"),
            out.join(beyond, ["seed", "v"], "left_semi"),
        )],
    ]
    sizes = reduce(DataFrame.unionByName, parts).groupBy("seed").agg(F.sum("vertices").alias("vertices"), F.sum("edges").alias("edges"))
    return sizes.select("seed.*", F.col("vertices").cast("bigint"), F.coalesce("edges", F.lit(0)).cast("bigint").alias("edges"))


PAIR_COLUMNS = ("src_label", "src_id", "dst_label", "dst_id", "label")


def paths(
    graph: Graph,
    pairs: DataFrame,
    depth: int,
    mode: str = "shortest",
    direction: str = "both",
) -> DataFrame:
    """Paths of at most ``depth`` steps from each pair's source to its target.

    ``pairs`` has ``src_label, src_id, dst_label, dst_id`` and ``label`` (an edge label
    filter; NULL allows every label). A path is a sequence of distinct vertices, each
    joined to the next by an allowed edge; parallel edges do not multiply paths.
    ``mode='shortest'`` gives every shortest path; ``mode='all'`` every simple path.
    Source equal to target gives one 0-step path; unknown vertices give nothing.

    Each open path has a part ahead of its source and a part behind its target. At every hop
    those whose two ends share an edge are complete, and the others grow by one step from the end
    with fewer edges. So a hub is looked up by the few vertices near the other end, instead of
    listing its neighbours for each pair. A pair leaves the search for shortest paths as soon as
    it has some.
    """
    if mode not in ("shortest", "all"):
        raise ValueError("mode must be 'shortest' or 'all'")
    reverse = {"out": "in", "in": "out", "both": "both"}[direction]
    known = graph.vertices.select(_vertex_struct("label", "id").alias("new"))

    def steps(towards: str) -> DataFrame:
        found = adjacency(graph.edges, None, towards, keep_label=True, distinct=False)
        return found.select(_vertex_struct("u_label", "u_id").alias("u"), _vertex_struct("v_label", "v_id").alias("new"), "label")

    def edge_counts(towards: str) -> DataFrame:
        return stored(steps(towards).groupBy("u").agg(F.count(F.lit(1)).alias("n")))

    allowed = F.col("pair.label").isNull() | (F.col("pair.label") == F.col("label"))
    src_end, dst_end = F.element_at("ahead", -1), F.element_at("behind", 1)
    from_src = edge_counts(direction)
    from_dst = from_src if direction == "both" else edge_counts(reverse)

    def grow(partial: DataFrame) -> DataFrame:
        ends = partial.select("*", src_end.alias("s"), dst_end.alias("d"))
        ends = ends.join(from_src.toDF("s", "ns"), "s").join(from_dst.toDF("d", "nd"), "d")  # no edges: no path
        ends = stored(ends)
        ahead = ends.where("ns <= nd").join(steps(direction).withColumnRenamed("u", "s"), "s").where(allowed)
        behind = ends.where("ns > nd").join(steps(reverse).withColumnRenamed("u", "d"), "d").where(allowed)
        fresh = ~F.array_contains("ahead", F.col("new")) & ~F.array_contains("behind", F.col("new"))
        grown = ahead.where(fresh).select("pair", F.array_append("ahead", F.col("new")).alias("ahead"), "behind", "new").unionByName(
            behind.where(fresh).select("pair", "ahead", F.array_prepend("behind", F.col("new")).alias("behind"), "new")
        )
        return stored(grown.distinct().join(known, "new", "left_semi").select("pair", "ahead", "behind"))

    partial = pairs.select(F.struct(*PAIR_COLUMNS).alias("pair")).distinct()
    for side, part in (("src", "ahead"), ("dst", "behind")):
        partial = partial.withColumn("new", _vertex_struct(f"pair.{side}_label", f"pair.{side}_id")).join(known, "new", "left_semi")
        partial = partial.withColumn(part, F.array("new")).drop("new")
    partial = stored(partial)
    found = [partial.where("ahead = behind").select("pair", F.col("ahead").alias("path"))]
    partial = partial.where("ahead <> behind")
    for hops in range(1, depth + 1):
        if hops > 1:
            partial = grow(partial)
        ends = partial.select("*", src_end.alias("u"), dst_end.alias("new"))
        met = ends.join(steps(direction), ["u", "new"]).where(allowed).select("pair", F.concat("ahead", "behind").alias("path"))
        met = stored(met.distinct())
        found.append(met)
        if mode == "shortest":
            partial = partial.join(met, "pair", "left_anti")
    return reduce(DataFrame.unionByName, found).select(
        *[F.col("pair." + c).alias(c) for c in PAIR_COLUMNS],
        (F.size("path") - 1).cast("int").alias("hops"),
        "path",
    )
