"""Lookups, search, counts, degrees and one-hop neighbourhoods.

Counts are computed from the edge table alone (no vertex properties fetched) with
map-side partial aggregation, so a hub vertex with a large share of all edges becomes
one partial count per task instead of a hot reducer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantgraph.operators.graph.model import (
    EDGE_DST,
    EDGE_GROUP,
    EDGE_KEY,
    EDGE_PAIR,
    EDGE_SRC,
    VERTEX_KEY,
    check_new_columns,
    label_filter,
    match_seeds,
    seed_keys,
    selected_edges,
    with_prefix,
)

# ---------------------------------------------------------------- lookups and search


def vertices_by_key(vertices: DataFrame, keys: DataFrame) -> DataFrame:
    """Vertices named by ``(label, id)`` keys; a NULL label matches any label."""
    return match_seeds(vertices, keys)


def vertices_by_label(vertices: DataFrame, labels) -> DataFrame:
    """All vertices of the given labels (a list is an OR; empty means all)."""
    return vertices.where(label_filter("label", labels))


def vertices_by_id(vertices: DataFrame, ids: DataFrame) -> DataFrame:
    """Vertices of any label whose id appears in ``ids`` (its label column is ignored)."""
    k = ids.select(F.col("id").alias("_k_id")).distinct()
    return vertices.join(k, vertices["id"] == k["_k_id"], "left_semi")


def edges_between(edges: DataFrame, pairs: DataFrame) -> DataFrame:
    """Edges from each pair's source to its target, of the pair's label unless NULL,
    and of its ``edge_id`` when the pair table has one. Each edge once."""
    return selected_edges(edges, pairs, "left_semi")


def edges_by_key(edges: DataFrame, keys: DataFrame) -> DataFrame:
    """One row per distinct full edge key in ``keys``: the key, found, and the edge's properties.

    Keys with a NULL part are left out; an edge that doesn't exist has NULL properties.
    """
    wanted = keys.select(*EDGE_KEY).dropna().distinct()
    properties = [c for c in edges.columns if c not in EDGE_KEY]
    stored = edges.withColumn("found", F.lit(True))
    return wanted.join(stored, list(EDGE_KEY), "left").select(
        *EDGE_KEY, F.coalesce("found", F.lit(False)).alias("found"), *properties
    )


def select_properties(df: DataFrame, properties, key=VERTEX_KEY) -> DataFrame:
    """Only the key columns and the requested properties, in that order."""
    return df.select(*key, *properties)


def where_property(df: DataFrame, name: str, value) -> DataFrame:
    """Rows whose property equals a value; NULL never matches."""
    return df.where(F.col(name) == F.lit(value))


def search(df: DataFrame, criteria) -> DataFrame:
    """Rows matching a criteria dict (an AND of exact equalities) or a SQL boolean string."""
    if isinstance(criteria, str):
        return df.where(F.expr(criteria))
    cond = F.lit(True)
    for name, value in dict(criteria).items():
        cond = cond & (F.col(name) == F.lit(value))
    return df.where(cond)


# ---------------------------------------------------------------- counts and degrees


def count_by_label(df: DataFrame) -> DataFrame:
    """Rows per label plus a total row whose label is NULL, also for an empty table."""
    count = F.count(F.lit(1)).alias("count")
    total = df.agg(count).select(F.lit(None).cast(df.schema["label"].dataType).alias("label"), "count")
    return df.groupBy("label").agg(count).unionByName(total)


def count_edges_between(edges: DataFrame, pairs: DataFrame) -> DataFrame:
    """For each distinct pair row (with optional label filter), its number of edges; 0 if none.

    Edges of the asked pairs are first counted per ``(src, dst, label)``, so many parallel
    edges of one pair become one count before they meet the pair table.
    """
    pcols = list(EDGE_PAIR) + ["label"]
    p = pairs.select(*pcols).distinct()
    asked = edges.join(p.select(*EDGE_PAIR).distinct(), list(EDGE_PAIR), "left_semi")
    counted = asked.groupBy(*EDGE_GROUP).agg(F.count(F.lit(1)).alias("_n"))
    e = with_prefix(counted, list(EDGE_GROUP) + ["_n"], "_e_")
    cond = F.lit(True)
    for c in EDGE_PAIR:
        cond = cond & (p[c] == e["_e_" + c])
    cond = cond & (p["label"].isNull() | (p["label"] == e["_e_label"]))
    return (
        p.join(e, cond, "left")
        .groupBy(*pcols)
        .agg(F.coalesce(F.sum(e["_e__n"]), F.lit(0)).cast("bigint").alias("count"))
    )


def _endpoint_counts(edges: DataFrame, edge_labels=None) -> DataFrame:
    """Out- and in-edge counts per endpoint in one aggregation over both ends."""
    e = edges.where(label_filter("label", edge_labels))
    ends = e.select(
        F.explode(
            F.array(
                F.struct(F.col("src_label").alias("label"), F.col("src_id").alias("id"),
                         F.lit(1).alias("o"), F.lit(0).alias("i")),
                F.struct(F.col("dst_label").alias("label"), F.col("dst_id").alias("id"),
                         F.lit(0).alias("o"), F.lit(1).alias("i")),
            )
        ).alias("e")
    ).select("e.*")
    return ends.groupBy("label", "id").agg(
        F.sum("o").cast("bigint").alias("out_degree"),
        F.sum("i").cast("bigint").alias("in_degree"),
    )


def degrees(vertices: DataFrame, edges: DataFrame, edge_labels=None) -> DataFrame:
    """``label, id, out_degree, in_degree, degree`` for every vertex; isolated ones get 0.

    A self-loop adds one to each direction. Edges whose endpoints are not vertices are
    counted but never reported, because rows come from the vertex table.
    """
    counts = _endpoint_counts(edges, edge_labels)
    return (
        vertices.select(*VERTEX_KEY)
        .join(counts, list(VERTEX_KEY), "left")
        .select(
            *VERTEX_KEY,
            F.coalesce("out_degree", F.lit(0)).cast("bigint").alias("out_degree"),
            F.coalesce("in_degree", F.lit(0)).cast("bigint").alias("in_degree"),
        )
        .withColumn("degree", F.col("in_degree") + F.col("out_degree"))
    )


def neighbor_counts(
    vertices: DataFrame,
    edges: DataFrame,
    direction: str = "out",
    edge_labels=None,
    neighbor_labels=None,
) -> DataFrame:
    """Per vertex: ``count`` of edges to neighbours (parallel edges each) and
    ``distinct_count`` of distinct neighbours, zero-filled. ``direction`` is 'out' or 'in'.

    The neighbour label is read from the edge itself, so no vertex join is needed.
    """
    own, other = (EDGE_SRC, EDGE_DST) if direction == "out" else (EDGE_DST, EDGE_SRC)
    e = edges.where(label_filter("label", edge_labels) & label_filter(other[0], neighbor_labels))
    counts = e.groupBy(F.col(own[0]).alias("label"), F.col(own[1]).alias("id")).agg(
        F.count(F.lit(1)).alias("count"),
        F.count_distinct(other[0], other[1]).alias("distinct_count"),
    )
    return (
        vertices.select(*VERTEX_KEY)
        .join(counts, list(VERTEX_KEY), "left")
        .select(
            *VERTEX_KEY,
            F.coalesce("count", F.lit(0)).cast("bigint").alias("count"),
            F.coalesce("distinct_count", F.lit(0)).cast("bigint").alias("distinct_count"),
        )
    )


def search_by_degree(vertices: DataFrame, edges: DataFrame, predicate: str) -> DataFrame:
    """Vertices whose ``in_degree``, ``out_degree`` and ``degree`` satisfy a SQL predicate."""
    check_new_columns(vertices, ["in_degree", "out_degree", "degree"])
    d = degrees(vertices, edges).select(*VERTEX_KEY, "in_degree", "out_degree", "degree")
    return vertices.join(d, list(VERTEX_KEY), "inner").where(F.expr(predicate)).select(
        *vertices.columns, "in_degree", "out_degree", "degree"
    )


# ---------------------------------------------------------------- one hop


def out_edges(vertices: DataFrame, edges: DataFrame, keys: DataFrame, edge_labels=None) -> DataFrame:
    """Edges leaving the seed vertices, each edge once."""
    seeds = seed_keys(vertices, keys)
    e = edges.where(label_filter("label", edge_labels))
    return e.join(
        seeds,
        (e["src_label"] == seeds["label"]) & (e["src_id"] == seeds["id"]),
        "left_semi",
    )


def in_edges(vertices: DataFrame, edges: DataFrame, keys: DataFrame, edge_labels=None) -> DataFrame:
    """Edges entering the seed vertices, each edge once."""
    seeds = seed_keys(vertices, keys)
    e = edges.where(label_filter("label", edge_labels))
    return e.join(
        seeds,
        (e["dst_label"] == seeds["label"]) & (e["dst_id"] == seeds["id"]),
        "left_semi",
    )


def _seen_from_seeds(seeds: DataFrame, edges: DataFrame, direction: str) -> DataFrame:
    """Rows ``origin_label, origin_id`` + edge columns for edges at a seed's end.

    direction 'out' matches the source, 'in' the target. One equi-join on the endpoint.
    """
    end = EDGE_SRC if direction == "out" else EDGE_DST
    s = seeds.select(F.col("label").alias("origin_label"), F.col("id").alias("origin_id"))
    return s.join(
        edges,
        (s["origin_label"] == edges[end[0]]) & (s["origin_id"] == edges[end[1]]),
        "inner",
    )


def incident_edges(
    vertices: DataFrame, edges: DataFrame, keys: DataFrame, edge_labels=None
) -> DataFrame:
    """One row per (seed, edge touching it); a self-loop appears once per seed.

    Built as out-edges plus in-edges that are not self-loops, never an OR join.
    """
    seeds = seed_keys(vertices, keys)
    e = edges.where(label_filter("label", edge_labels))
    outs = _seen_from_seeds(seeds, e, "out")
    not_loops = e.where(
        ~((F.col("src_label") == F.col("dst_label")) & (F.col("src_id") == F.col("dst_id")))
    )
    ins = _seen_from_seeds(seeds, not_loops, "in")
    cols = ["origin_label", "origin_id", *edges.columns]
    return outs.select(*cols).unionByName(ins.select(*cols))


def _neighbor_keys(
    seeds: DataFrame, edges: DataFrame, direction: str, edge_labels, neighbor_labels
) -> DataFrame:
    """``origin_label, origin_id, label, id`` of neighbours, one row per edge."""
    e = edges.where(label_filter("label", edge_labels))
    parts = []
    for d in (["out", "in"] if direction == "both" else [direction]):
        other = EDGE_DST if d == "out" else EDGE_SRC
        seen = _seen_from_seeds(seeds, e, d)
        if direction == "both" and d == "in":
            seen = seen.where(
                ~((F.col("src_label") == F.col("dst_label")) & (F.col("src_id") == F.col("dst_id")))
            )
        parts.append(
            seen.select(
                "origin_label",
                "origin_id",
                F.col(other[0]).alias("label"),
                F.col(other[1]).alias("id"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.where(label_filter("label", neighbor_labels))


def neighbors(
    vertices: DataFrame,
    edges: DataFrame,
    keys: DataFrame,
    direction: str = "out",
    edge_labels=None,
    neighbor_labels=None,
    distinct: bool = False,
) -> DataFrame:
    """Neighbour vertices of each seed with their properties.

    ``direction`` is 'out', 'in' or 'both'. Without ``distinct`` there is one row per edge
    (parallel edges repeat the neighbour); with it, one row per (seed, neighbour). The
    neighbour keys are de-duplicated before the vertex properties are joined on.
    """
    check_new_columns(vertices, ["origin_label", "origin_id"])
    seeds = seed_keys(vertices, keys)
    nk = _neighbor_keys(seeds, edges, direction, edge_labels, neighbor_labels)
    if distinct:
        nk = nk.distinct()
    return nk.join(vertices, list(VERTEX_KEY), "inner").select(
        "origin_label", "origin_id", *vertices.columns
    )

