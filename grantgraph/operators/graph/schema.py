"""Schema operators: conform to a declared schema, profile, and check invariants."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantgraph.operators.graph.model import EDGE_GROUP, EDGE_KEY, VERTEX_KEY


def apply_schema(df: DataFrame, declared: dict[str, dict[str, str]], key=VERTEX_KEY) -> DataFrame:
    """Conform rows to per-label declared properties ``{label: {property: type}}``.

    A declared property is cast to its type; every property not declared for a row's
    label becomes NULL; properties declared anywhere but missing are added. One select.
    """
    props = [c for c in df.columns if c not in key]
    for label_props in declared.values():
        props += [p for p in label_props if p not in props]
    types = {}
    for label_props in declared.values():
        for p, t in label_props.items():
            if types.setdefault(p, t) != t:
                raise ValueError(f"property {p} is declared with two types")
    cols = [F.col(k) for k in key]
    for p in props:
        labels = [lab for lab, lp in declared.items() if p in lp]
        if p in types:
            src = F.col(p) if p in df.columns else F.lit(None)
            value = F.when(F.col("label").isin(labels), src.try_cast(types[p]))
            cols.append(value.cast(types[p]).alias(p))
        else:
            cols.append(F.lit(None).cast(df.schema[p].dataType).alias(p))
    return df.select(*cols)


def describe_schema(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """``kind, label, property, type, count`` for every label and property column,
    counting non-NULL values; one aggregation pass per table."""
    parts = []
    for kind, df, key in (("vertex", vertices, VERTEX_KEY), ("edge", edges, EDGE_KEY)):
        props = [f for f in df.schema.fields if f.name not in key]
        if not props:
            continue
        counts = df.groupBy("label").agg(*[F.count(f.name).alias(f.name) for f in props])
        stacked = counts.select(
            "label",
            F.explode(
                F.array(
                    *[
                        F.struct(
                            F.lit(f.name).alias("property"),
                            F.lit(f.dataType.simpleString()).alias("type"),
                            F.col(f.name).cast("bigint").alias("count"),
                        )
                        for f in props
                    ]
                )
            ).alias("p"),
        )
        parts.append(stacked.select(F.lit(kind).alias("kind"), "label", "p.*"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def integrity_report(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Five invariant checks with their violation counts; a clean graph gives zeros.

    duplicate_vertex: vertex rows whose key occurs more than once; null_key: rows with a
    NULL key column; dangling_edge: edges whose source or target is not a vertex;
    duplicate_edge: edge rows whose six key columns repeat; edge_id_gap: edge groups
    whose ids are not exactly 1..n.
    """
    def dup_rows(df: DataFrame, key) -> DataFrame:
        return (
            df.groupBy(*key).count().where(F.col("count") > 1)
            .agg(F.coalesce(F.sum("count"), F.lit(0)).cast("bigint").alias("violations"))
        )

    def nulls(df: DataFrame, key) -> DataFrame:
        any_null = F.lit(False)
        for c in key:
            any_null = any_null | F.col(c).isNull()
        return df.agg(F.count(F.when(any_null, 1)).cast("bigint").alias("violations"))

    vk = vertices.select(*VERTEX_KEY).distinct()
    e = edges.select(*EDGE_KEY)
    bad_src = e.join(vk, (e["src_label"] == vk["label"]) & (e["src_id"] == vk["id"]), "left_anti")
    src_ok = e.join(vk, (e["src_label"] == vk["label"]) & (e["src_id"] == vk["id"]), "left_semi")
    bad_dst = src_ok.join(
        vk, (src_ok["dst_label"] == vk["label"]) & (src_ok["dst_id"] == vk["id"]), "left_anti"
    )
    dangling = bad_src.unionByName(bad_dst).agg(
        F.count(F.lit(1)).cast("bigint").alias("violations")
    )
    gaps = (
        e.where(F.col("edge_id").isNotNull())
        .groupBy(*EDGE_GROUP)
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.min("edge_id").alias("lo"),
            F.max("edge_id").alias("hi"),
            F.count_distinct("edge_id").alias("k"),
        )
        .where((F.col("lo") != 1) | (F.col("hi") != F.col("n")) | (F.col("k") != F.col("n")))
        .agg(F.count(F.lit(1)).cast("bigint").alias("violations"))
    )
    null_key = (
        nulls(vertices, VERTEX_KEY)
        .unionByName(nulls(edges, EDGE_KEY))
        .agg(F.sum("violations").cast("bigint").alias("violations"))
    )
    checks = [
        ("duplicate_vertex", dup_rows(vertices, VERTEX_KEY)),
        ("null_key", null_key),
        ("dangling_edge", dangling),
        ("duplicate_edge", dup_rows(edges, EDGE_KEY)),
        ("edge_id_gap", gaps),
    ]
    out = None
    for name, df in checks:
        row = df.select(F.lit(name).alias("check"), "violations")
        out = row if out is None else out.unionByName(row)
    return out

