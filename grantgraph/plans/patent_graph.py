"""Building the patent property graph: PATENT and ASSIGNEE vertices joined by EDGE edges."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from grantgraph.functions.fields import date_parts
from grantgraph.operators import cleaning
from grantgraph.operators.graph.load import load_edges, load_vertices, union_vertices
from grantgraph.operators.graph.model import EDGE_GROUP, EDGE_PAIR, VERTEX_KEY, Graph
from grantgraph.operators.reports import name_key
from grantgraph.session import cut_lineage, new_work_path
from grantgraph.sources import graph_store
from grantgraph.sources.tables import read_table

PATENT_PROPERTIES = {"year": ("year", "INT"), "month": ("month", "INT"), "day": ("day", "INT")}
ASSIGNEE_PROPERTIES = {"assignee": ("assignee", "STRING")}


def patent_vertices(clean: DataFrame, first_year: int = 2008, last_year: int = 2017) -> DataFrame:
    """PATENT vertices from clean patents of ``[first_year, last_year]`` (integer years)."""
    in_years = clean.where(F.col("year").try_cast("int").between(first_year, last_year))
    return load_vertices(in_years, "PATENT", "id", PATENT_PROPERTIES)


def assignee_vertices(owners: DataFrame) -> DataFrame:
    """ASSIGNEE vertices from clean owners (``id, assignee``), one per id."""
    return load_vertices(owners, "ASSIGNEE", "id", ASSIGNEE_PROPERTIES)


def ownership_edges(links: DataFrame, vertices: DataFrame) -> DataFrame:
    """EDGE edges PATENT(patent_id) -> ASSIGNEE(assignee_id); dangling links dropped and
    repeated links numbered as parallel edges."""
    return load_edges(links, "PATENT", "ASSIGNEE", "EDGE", "patent_id", "assignee_id", vertices=vertices)


def build_patent_graph_from(
    patents: DataFrame, assignees: DataFrame, links: DataFrame,
    first_year: int = 2008, last_year: int = 2017,
) -> Graph:
    """The patent graph from raw patent, owner and link tables."""
    clean = cleaning.clean_patents(patents)
    owners = cleaning.clean_assignees(assignees)
    clean_links = cleaning.clean_links(links, clean)
    vertices = union_vertices(patent_vertices(clean, first_year, last_year), assignee_vertices(owners))
    return Graph(vertices, ownership_edges(clean_links, vertices))


def build_patent_graph(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean the raw tables, load the graph, store it in a new folder and return its edges."""
    g = build_patent_graph_from(
        read_table(spark, tables_dir, "patent"),
        read_table(spark, tables_dir, "assignee"),
        read_table(spark, tables_dir, "patent_assignee"),
    )
    out = new_work_path(spark, "patent_graph")
    graph_store.save_graph(g, out)
    return graph_store.load_graph(spark, out).edges


def load_patent_vertices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """PATENT vertices from clean patents of 2008 to 2017."""
    return patent_vertices(cleaning.clean_patents(read_table(spark, tables_dir, "patent")))


def load_assignee_vertices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ASSIGNEE vertices for every owner, named by display name."""
    return assignee_vertices(cleaning.clean_assignees(read_table(spark, tables_dir, "assignee")))


def load_ownership_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw links as EDGE edges between vertices of the stored graph."""
    return ownership_edges(
        read_table(spark, tables_dir, "patent_assignee"), read_table(spark, tables_dir, "graph_vertices")
    )


def _whole_number(text) -> Column:
    """Text of 1 to 9 digits as an integer, else NULL."""
    return F.when(text.rlike(r"^[0-9]{1,9}\z"), text.cast("int"))


def refreshed_graph(
    graph: Graph, latest: DataFrame, assignees: DataFrame, links: DataFrame,
    first_year: int = 2008, last_year: int = 2017,
) -> Graph:
    """The graph with new deliveries merged in; ``latest`` has one raw row per patent id.

    Values that are not NULL replace stored ones, new vertices are added and nothing is removed.
    A link becomes an edge unless the graph has one between the two. So refreshing twice
    gives the same graph as refreshing once.
    """
    parts = date_parts("date")
    values = {name: _whole_number(F.get(parts, i)) for i, name in enumerate(("year", "month", "day"))}
    clean = cleaning.clean_patent_condition(after_year="") & values["year"].between(first_year, last_year)
    fresh = latest.where(clean).select(
        F.lit("PATENT").alias("label"), "id", *[v.alias(n) for n, v in values.items()],
        _whole_number(F.col("num_claims")).alias("num_claims"),
    )
    fresh = cut_lineage(fresh)  # read for the vertices and for the edges
    delivered = union_vertices(fresh, assignee_vertices(cleaning.clean_assignees(assignees)))
    new = delivered.select(*VERTEX_KEY, *[F.col(p).alias("_new_" + p) for p in delivered.columns if p not in VERTEX_KEY])
    vertices = graph.vertices.join(new, list(VERTEX_KEY), "full").select(
        *VERTEX_KEY,
        *[F.coalesce("_new_" + p, p).alias(p) if p in delivered.columns else F.col(p) for p in graph.vertex_properties],
    )
    owned = (
        links.select("patent_id", "assignee_id").distinct()
        .join(fresh.select(F.col("id").alias("patent_id")), "patent_id", "left_semi")
        .join(assignees.select(F.col("id").alias("assignee_id")), "assignee_id", "left_semi")
    )
    edges = load_edges(owned, "PATENT", "ASSIGNEE", "EDGE", "patent_id", "assignee_id")
    edges = edges.join(graph.edges.where("label = 'EDGE'"), list(EDGE_PAIR), "left_anti")
    return Graph(vertices, graph.edges.unionByName(edges, allowMissingColumns=True))


def refresh_patent_graph(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge newly delivered patents, owners and links into the stored graph.

    The refreshed graph is written to a new folder, so readers of the stored one aren't
    disturbed. Returns its vertices.
    """
    stored = Graph(read_table(spark, tables_dir, "graph_vertices"), read_table(spark, tables_dir, "graph_edges"))
    raw = read_table(spark, tables_dir, "patent").select(
        "id", "type", "date", "title", "abstract", "num_claims", "filename",
        F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_pos"),
    )
    latest = cleaning.latest_versions(raw, file_order=("_file", "_pos"))
    refreshed = refreshed_graph(
        stored, latest, read_table(spark, tables_dir, "assignee"), read_table(spark, tables_dir, "patent_assignee")
    )
    out = new_work_path(spark, "refreshed_graph")
    graph_store.save_graph(refreshed, out)
    return graph_store.load_graph(spark, out).vertices


def duplicate_owners(vertices: DataFrame, assignees: DataFrame) -> DataFrame:
    """``id, kept_id`` for each ASSIGNEE vertex whose organization is also held, perhaps in
    another spelling, by a vertex of smaller id."""
    names = assignees.select("id", name_key().alias("name")).where("name <> ''")
    named = vertices.where("label = 'ASSIGNEE'").select("id").join(names, "id")
    kept = named.groupBy("name").agg(F.min("id").alias("kept_id"))
    return named.join(kept, "name").where("id <> kept_id").select("id", "kept_id")


def merge_owners(graph: Graph, merged: DataFrame) -> Graph:
    """The graph without the merged owners (``id, kept_id``), whose edges move to the kept ones.

    No edge is lost. Edges that now join the same two vertices under one label are numbered anew, in
    order of their old ends and numbers.
    """
    vertices = graph.vertices.join(merged.withColumn("label", F.lit("ASSIGNEE")), list(VERTEX_KEY), "left_anti")
    edges = graph.edges.withColumns({"_src": F.col("src_id"), "_dst": F.col("dst_id")})
    for end in ("src", "dst"):
        moves = merged.select(F.lit("ASSIGNEE").alias(f"{end}_label"), F.col("id").alias(f"{end}_id"), "kept_id")
        edges = edges.join(moves, [f"{end}_label", f"{end}_id"], "left")
        edges = edges.withColumn(f"{end}_id", F.coalesce("kept_id", f"{end}_id")).drop("kept_id")
    number = F.row_number().over(Window.partitionBy(*EDGE_GROUP).orderBy("_src", "_dst", "edge_id"))
    return Graph(vertices, edges.withColumn("edge_id", number.cast("bigint")).select(*graph.edges.columns))


def merge_duplicate_owners(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge owner vertices that are one organization spelled differently, and return the edges.

    Writes the merged graph and, beside it, the table of merged ids and the ids they became.
    """
    stored = Graph(read_table(spark, tables_dir, "graph_vertices"), read_table(spark, tables_dir, "graph_edges"))
    out = new_work_path(spark, "merged_owners")
    duplicate_owners(stored.vertices, read_table(spark, tables_dir, "assignee")).write.parquet(f"{out}/merged")
    merged = spark.read.schema("id string, kept_id string").parquet(f"{out}/merged")
    graph_store.save_graph(merge_owners(stored, merged), f"{out}/graph")
    return graph_store.load_graph(spark, f"{out}/graph").edges
