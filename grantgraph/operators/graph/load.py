"""Turning tables into vertices and edges.

A property mapping is ``{property: (source column, type)}``; the source column is a
name, or a 0-based position for headerless files. Values are converted with ``try_cast``
so that text which is not a number becomes NULL instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grantgraph.operators.graph.model import EDGE_GROUP, EDGE_KEY, VERTEX_KEY
from grantgraph.operators.ranking import number_within_groups

TYPE_NAMES = {"INT": "int", "STRING": "string", "BIGINT": "bigint", "DOUBLE": "double"}


def _source(df: DataFrame, ref) -> Column:
    """A column by name, or by 0-based position for headerless input."""
    if isinstance(ref, int):
        return F.col(f"`{df.columns[ref]}`")
    return F.col(f"`{ref}`")


def map_properties(df: DataFrame, mapping: dict) -> list[Column]:
    """Typed property columns from a ``{name: (source, type)}`` mapping."""
    cols = []
    for name, (src, typ) in mapping.items():
        spark_type = TYPE_NAMES.get(str(typ).upper(), str(typ))
        cols.append(_source(df, src).try_cast(spark_type).alias(name))
    return cols


def load_vertices(df: DataFrame, label: str, id_column, properties: dict | None = None) -> DataFrame:
    """Vertices of one label from a table: one per distinct id, NULL ids dropped.

    When one id comes with different property values, the smallest property tuple wins
    (NULL before values). That choice is one ``min`` aggregation, combined map-side.
    """
    props = map_properties(df, properties or {})
    names = list((properties or {}).keys())
    rows = df.select(
        F.lit(label).alias("label"), _source(df, id_column).cast("string").alias("id"), *props
    ).where(F.col("id").isNotNull())
    if not names:
        return rows.distinct()
    return (
        rows.groupBy(*VERTEX_KEY)
        .agg(F.min(F.struct(*names)).alias("_p"))
        .select(*VERTEX_KEY, *[F.col("_p")[n].alias(n) for n in names])
    )


def number_edges(edges: DataFrame, order: list[str] | None = None, start: Column | None = None) -> DataFrame:
    """Give edges of each ``(src, dst, label)`` the ids 1, 2, ... ordered by ``order``
    (default: the property columns, NULL first), or ``start + 1``, ... when ``start`` is a
    column. Skew-safe: many copies of one edge are numbered across tasks."""
    props = [c for c in edges.columns if c not in EDGE_KEY]
    order_cols = list(order if order is not None else props)
    numbered = number_within_groups(edges.drop("edge_id"), list(EDGE_GROUP), order_cols, "edge_id")
    if start is not None:
        numbered = numbered.withColumn("edge_id", F.col("edge_id") + start)
    return numbered.select(*EDGE_KEY, *props)


def drop_dangling(edges: DataFrame, vertices: DataFrame, on_dangling: str = "drop") -> DataFrame:
    """Handle edges whose source or target is not a vertex: 'drop' them (default), raise
    on 'error' if any exists, or keep them on 'create' (add ``dangling_vertices`` to the
    vertex table). Two semi-joins against the vertex keys."""
    if on_dangling == "create":
        return edges
    k = vertices.select(*VERTEX_KEY).distinct()
    ok = edges.join(k, (edges["src_label"] == k["label"]) & (edges["src_id"] == k["id"]), "left_semi")
    ok = ok.join(k, (ok["dst_label"] == k["label"]) & (ok["dst_id"] == k["id"]), "left_semi")
    if on_dangling == "drop":
        return ok
    if on_dangling == "error":
        if not edges.exceptAll(ok).isEmpty():
            raise ValueError("edges reference vertices that do not exist")
        return ok
    raise ValueError("on_dangling must be 'drop', 'error' or 'create'")


def dangling_vertices(edges: DataFrame, vertices: DataFrame) -> DataFrame:
    """Bare vertices (``label, id`` only) for edge endpoints missing from ``vertices``."""
    ends = edges.select(F.col("src_label").alias("label"), F.col("src_id").alias("id")).unionByName(
        edges.select(F.col("dst_label").alias("label"), F.col("dst_id").alias("id"))
    )
    return ends.distinct().join(vertices.select(*VERTEX_KEY), list(VERTEX_KEY), "left_anti")


def load_edges(
    df: DataFrame,
    src_label: str,
    dst_label: str,
    label: str,
    src_column,
    dst_column,
    properties: dict | None = None,
    vertices: DataFrame | None = None,
    on_dangling: str = "drop",
    order: list[str] | None = None,
) -> DataFrame:
    """Edges of one label from a table of source and target ids.

    Rows with a NULL id are dropped; with ``vertices`` given, edges whose endpoints are
    missing are dropped too. Repeated rows become parallel edges numbered 1, 2, ... in
    the order of ``order`` (default: the properties, NULL first).
    """
    props = map_properties(df, properties or {})
    e = df.select(
        F.lit(src_label).alias("src_label"),
        _source(df, src_column).cast("string").alias("src_id"),
        F.lit(dst_label).alias("dst_label"),
        _source(df, dst_column).cast("string").alias("dst_id"),
        F.lit(label).alias("label"),
        *props,
    ).where(F.col("src_id").isNotNull() & F.col("dst_id").isNotNull())
    if vertices is not None:
        e = drop_dangling(e, vertices, on_dangling)
    return number_edges(e.withColumn("edge_id", F.lit(None).cast("bigint")), order)


def union_vertices(*parts: DataFrame) -> DataFrame:
    """Vertices of several loads in one table; a property keeps one type across labels."""
    types: dict[str, str] = {}
    for p in parts:
        for f in p.schema.fields:
            t = f.dataType.simpleString()
            if types.setdefault(f.name.lower(), t) != t:
                raise ValueError(f"property {f.name} has types {types[f.name.lower()]} and {t}")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p, allowMissingColumns=True)
    return out
