"""The graph value, key constants, and the shared seed and selector matching rules."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

VERTEX_KEY = ("label", "id")
EDGE_SRC = ("src_label", "src_id")
EDGE_DST = ("dst_label", "dst_id")
EDGE_PAIR = EDGE_SRC + EDGE_DST
EDGE_GROUP = EDGE_PAIR + ("label",)
EDGE_KEY = EDGE_GROUP + ("edge_id",)


@dataclass(frozen=True)
class Graph:
    """An immutable (vertices, edges) pair; edits return a new Graph."""

    vertices: DataFrame
    edges: DataFrame

    @property
    def vertex_properties(self) -> list[str]:
        return [c for c in self.vertices.columns if c not in VERTEX_KEY]

    @property
    def edge_properties(self) -> list[str]:
        return [c for c in self.edges.columns if c not in EDGE_KEY]


def label_filter(column: str, labels) -> Column:
    """``column IN labels``; an empty or missing list means every label."""
    if labels is None:
        return F.lit(True)
    if isinstance(labels, str):
        labels = [labels]
    labels = list(labels)
    if not labels:
        return F.lit(True)
    return F.col(column).isin(labels)


def vertex_keys(vertices: DataFrame) -> DataFrame:
    """The ``label, id`` columns of a vertex table."""
    return vertices.select(*VERTEX_KEY)


def match_seeds(vertices: DataFrame, keys: DataFrame) -> DataFrame:
    """Vertices named by a key table, once each.

    A key matches the vertex with its label and id; a key whose label is NULL matches
    the id under every label. Exact, case-sensitive text. Repeated and unknown keys add
    nothing. The join is an equi-join on ``id`` with a residual label test, planned as a
    semi-join, so vertices never multiply.
    """
    k = keys.select(F.col("label").alias("_k_label"), F.col("id").alias("_k_id")).distinct()
    cond = (vertices["id"] == k["_k_id"]) & (
        k["_k_label"].isNull() | (vertices["label"] == k["_k_label"])
    )
    return vertices.join(k, cond, "left_semi")


def seed_keys(vertices: DataFrame, keys: DataFrame) -> DataFrame:
    """Keys ``(label, id)`` of the matched seed vertices."""
    return match_seeds(vertex_keys(vertices), keys)


def with_prefix(df: DataFrame, cols, prefix: str) -> DataFrame:
    """The named columns renamed with a prefix (to keep join sides apart)."""
    return df.select(*[F.col(c).alias(prefix + c) for c in cols])


def selector_condition(edges: DataFrame, sel: DataFrame, p: str = "_s_") -> Column:
    """Edges picked by a selector row: its vertex pair, its label unless NULL, its edge id
    unless NULL. A selector with a NULL endpoint matches nothing (equality with NULL)."""
    cond = F.lit(True)
    for c in EDGE_PAIR:
        cond = cond & (edges[c] == sel[p + c])
    cond = cond & (sel[p + "label"].isNull() | (edges["label"] == sel[p + "label"]))
    if p + "edge_id" in sel.columns:
        cond = cond & (sel[p + "edge_id"].isNull() | (edges["edge_id"] == sel[p + "edge_id"]))
    return cond


def selected_edges(edges: DataFrame, selectors: DataFrame, how: str = "left_semi") -> DataFrame:
    """Edges picked (``left_semi``) or not picked (``left_anti``) by any selector row.

    ``selectors`` has the pair columns, ``label`` and optionally ``edge_id``.
    """
    cols = list(EDGE_PAIR) + ["label"] + (["edge_id"] if "edge_id" in selectors.columns else [])
    sel = with_prefix(selectors.select(*cols).distinct(), cols, "_s_")
    return edges.join(sel, selector_condition(edges, sel), how)


def check_new_columns(df: DataFrame, names) -> None:
    """Refuse to add a column whose name is already a property."""
    clash = sorted(set(names) & set(df.columns))
    if clash:
        raise ValueError(f"result columns {clash} clash with existing properties")
