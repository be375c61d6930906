"""Graph edits from tables of changes; each returns new tables and never mutates input.

Change tables carry an ordering column (``change_id`` by default). Vertex changes name
``label, id``; edge changes are selectors: a vertex pair, a ``label`` (NULL: every label)
and an ``edge_id`` (NULL: every edge of the pair and label). Every rule here is a join
plus a keyed aggregation. Many changes to one vertex are combined before they are shuffled;
those to one vertex pair are shuffled to its edges first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from grantgraph.operators.graph.load import drop_dangling
from grantgraph.operators.graph.model import (
    EDGE_GROUP,
    EDGE_KEY,
    EDGE_PAIR,
    VERTEX_KEY,
    selector_condition,
    with_prefix,
)

PART = 100_000


def _props(df: DataFrame, key) -> list[str]:
    return [c for c in df.columns if c not in key]


def _payload(changes: DataFrame, target: DataFrame, props: list[str]):
    """Property values of a change row typed like the target table (NULL if absent)."""
    return [
        (F.col(p) if p in changes.columns else F.lit(None)).cast(target.schema[p].dataType).alias(p)
        for p in props
    ]


def _keyed(changes: DataFrame) -> DataFrame:
    return changes.where(F.col("label").isNotNull() & F.col("id").isNotNull())


def add_vertices(vertices: DataFrame, adds: DataFrame, order: str = "change_id") -> DataFrame:
    """Insert new vertices; existing keys keep their stored row, and for a key added
    several times the first add (by ``order``) wins."""
    props = _props(vertices, VERTEX_KEY)
    a = _keyed(adds)
    first = a.groupBy(*VERTEX_KEY).agg(
        F.min_by(F.struct(*_payload(a, vertices, props)), F.col(order)).alias("_p")
    )
    new = first.join(vertices.select(*VERTEX_KEY), list(VERTEX_KEY), "left_anti").select(
        *VERTEX_KEY, *[F.col("_p")[p].alias(p) for p in props]
    )
    return vertices.unionByName(new)


def add_edges(
    vertices: DataFrame, edges: DataFrame, adds: DataFrame, order: str = "change_id"
) -> DataFrame:
    """Insert edges; each add is a new (possibly parallel) edge. Adds with a NULL endpoint
    or label, or a missing endpoint vertex, are dropped. In each ``(src, dst, label)`` new
    edges take ids after the largest existing one, in ``order``. Each range of ``PART`` values of a
    numeric order is numbered by itself, so that many edges of one kind don't meet in one task."""
    props = _props(edges, EDGE_KEY)
    a = adds.where(
        F.col("src_label").isNotNull() & F.col("src_id").isNotNull()
        & F.col("dst_label").isNotNull() & F.col("dst_id").isNotNull()
        & F.col("label").isNotNull()
    ).select(*EDGE_GROUP, F.col(order).alias("_order"), *_payload(adds, edges, props))
    a = drop_dangling(a, vertices, "drop")
    whole = isinstance(a.schema["_order"].dataType, NumericType)
    a = a.withColumn("_part", F.coalesce(F.floor(F.col("_order") / PART), F.lit(-1)) if whole else F.lit(0))
    parts = a.groupBy(*EDGE_GROUP, "_part").agg(F.count("*").alias("_n"))
    top = edges.join(parts, list(EDGE_GROUP), "left_semi").groupBy(*EDGE_GROUP).agg(F.max("edge_id").alias("_m"))
    earlier = Window.partitionBy(*EDGE_GROUP).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    used = F.coalesce("_m", F.lit(0)) + F.coalesce(F.sum("_n").over(earlier), F.lit(0))
    parts = parts.join(top, list(EDGE_GROUP), "left").select(*EDGE_GROUP, "_part", used.alias("_used"))
    place = F.row_number().over(Window.partitionBy(*EDGE_GROUP, "_part").orderBy("_order"))
    new = a.join(parts, [*EDGE_GROUP, "_part"]).withColumn("edge_id", (F.col("_used") + place).cast("bigint"))
    return edges.unionByName(new.select(*EDGE_KEY, *props))


def update_vertices(vertices: DataFrame, updates: DataFrame, order: str = "change_id") -> DataFrame:
    """Merge property updates into existing vertices: per property, the non-NULL value of
    the latest update (by ``order``) that gives one; unknown keys are not inserted."""
    props = _props(vertices, VERTEX_KEY)
    u = _keyed(updates)
    given = [p for p in props if p in u.columns]
    latest = u.groupBy(*VERTEX_KEY).agg(
        *[
            F.max_by(F.col(p), F.when(F.col(p).isNotNull(), F.col(order))).alias("_new_" + p)
            for p in given
        ]
    )
    joined = vertices.join(latest, list(VERTEX_KEY), "left")
    return joined.select(
        *VERTEX_KEY,
        *[
            (F.coalesce(F.col("_new_" + p).cast(vertices.schema[p].dataType), F.col(p)) if p in given else F.col(p)).alias(p)
            for p in props
        ],
    )


def _edge_hits(edges: DataFrame, selectors: DataFrame, payload: list[str]) -> DataFrame:
    """Pairs (edge key, selector payload) for every edge a selector picks."""
    scols = list(EDGE_PAIR) + ["label", "edge_id"]
    s = selectors.select(*scols, *payload)
    sel = with_prefix(s, scols + payload, "_s_")
    e = edges.select(*EDGE_KEY)
    hit = e.join(sel, selector_condition(e, sel))
    return hit.select(*EDGE_KEY, *[F.col("_s_" + c).alias(c) for c in payload])


def update_edges(edges: DataFrame, updates: DataFrame, order: str = "change_id") -> DataFrame:
    """Merge property updates into the edges each selector picks: per edge and property,
    the non-NULL value of the latest selecting update that gives one."""
    props = _props(edges, EDGE_KEY)
    given = [p for p in props if p in updates.columns]
    # updates of one selector become one row before they meet its edges
    latest = [F.max(F.when(F.col(p).isNotNull(), F.struct(F.col(order), F.col(p).alias("v")))).alias(p) for p in given]
    hits = _edge_hits(edges, updates.groupBy(*EDGE_KEY).agg(*latest), given)
    latest = hits.groupBy(*EDGE_KEY).agg(*[F.max(p)["v"].alias("_new_" + p) for p in given])
    joined = edges.join(latest, list(EDGE_KEY), "left")
    return joined.select(
        *EDGE_KEY,
        *[
            (F.coalesce(F.col("_new_" + p).cast(edges.schema[p].dataType), F.col(p)) if p in given else F.col(p)).alias(p)
            for p in props
        ],
    )


def delete_vertices(
    vertices: DataFrame, edges: DataFrame, deletes: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Remove vertices by key, and every edge whose source or target is one of them."""
    k = _keyed(deletes).select(*VERTEX_KEY).distinct()
    v = vertices.join(k, list(VERTEX_KEY), "left_anti")
    e = edges.join(k, (edges["src_label"] == k["label"]) & (edges["src_id"] == k["id"]), "left_anti")
    e = e.join(k, (e["dst_label"] == k["label"]) & (e["dst_id"] == k["id"]), "left_anti")
    return v, e


def delete_vertices_by_label(vertices: DataFrame, edges: DataFrame, labels) -> tuple[DataFrame, DataFrame]:
    """Remove every vertex of the given labels and their edges."""
    labels = list(labels)
    if not labels:
        raise ValueError("give keys or labels of the vertices to delete")
    def other(column):
        return ~F.coalesce(F.col(column).isin(labels), F.lit(False))

    return vertices.where(other("label")), edges.where(other("src_label") & other("dst_label"))


def delete_edges(edges: DataFrame, selectors: DataFrame) -> DataFrame:
    """Remove the edges any selector picks; the rest keep their ids (gaps allowed)."""
    scols = list(EDGE_PAIR) + ["label", "edge_id"]
    sel = with_prefix(selectors.select(*scols).distinct(), scols, "_s_")
    return edges.join(sel, selector_condition(edges, sel), "left_anti")


def _cleared(df: DataFrame, flags: DataFrame, key, props: list[str]) -> DataFrame:
    joined = df.join(flags, list(key), "left")
    return joined.select(
        *key,
        *[
            (F.when(F.col("_drop_" + p), F.lit(None)).otherwise(F.col(p))).cast(df.schema[p].dataType).alias(p)
            if "_drop_" + p in flags.columns else F.col(p)
            for p in props
        ],
    )


def _drop_flags(named: DataFrame, key, props: list[str]) -> DataFrame:
    """Per key, a boolean column ``_drop_<p>`` for each property named in ``props`` rows."""
    one = named.select(*key, F.explode_outer("props").alias("_prop"))
    return one.groupBy(*key).agg(
        *[F.coalesce(F.max(F.col("_prop") == F.lit(p)), F.lit(False)).alias("_drop_" + p) for p in props]
    )


def drop_vertex_properties(vertices: DataFrame, drops: DataFrame) -> DataFrame:
    """Set to NULL the properties named in each drop row's ``props`` on its vertex."""
    props = _props(vertices, VERTEX_KEY)
    flags = _drop_flags(_keyed(drops).select(*VERTEX_KEY, "props"), VERTEX_KEY, props)
    return _cleared(vertices, flags, VERTEX_KEY, props)


def drop_edge_properties(edges: DataFrame, drops: DataFrame) -> DataFrame:
    """Set to NULL the properties named in ``props`` on every edge a drop selector picks."""
    props = _props(edges, EDGE_KEY)
    flags = _drop_flags(drops, EDGE_KEY, props)  # one row for each selector
    names = [c for c in flags.columns if c not in EDGE_KEY]
    flags = _edge_hits(edges, flags, names).groupBy(*EDGE_KEY).agg(*[F.max(c).alias(c) for c in names])
    return _cleared(edges, flags, EDGE_KEY, props)
