"""Graph jobs over the stored property graph (``graph_vertices``, ``graph_edges``) and the
key, pair and change tables that drive batch lookups, traversals and edits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from grantgraph.operators.graph import changes as change_log
from grantgraph.operators.graph import edits, query, schema, traversal
from grantgraph.operators.graph.communities import communities
from grantgraph.operators.graph.components import connected_components
from grantgraph.operators.graph.cycles import cycle_groups
from grantgraph.operators.graph.influence import pagerank
from grantgraph.operators.graph.model import EDGE_KEY, VERTEX_KEY, Graph
from grantgraph.operators.graph.reach import neighborhood_sizes as reach_sizes
from grantgraph.operators.graph.triangles import triangle_counts
from grantgraph.operators.ranking import top_k_per_group
from grantgraph.session import cut_lineage, new_work_path
from grantgraph.sources import graph_store
from grantgraph.sources.tables import read_table


def stored_graph(spark: SparkSession, tables_dir: str) -> Graph:
    """The stored graph: ``graph_vertices`` and ``graph_edges``."""
    return Graph(
        read_table(spark, tables_dir, "graph_vertices"), read_table(spark, tables_dir, "graph_edges")
    )


def _keys(spark, tables_dir):
    return read_table(spark, tables_dir, "graph_keys")


def _pairs(spark, tables_dir):
    return read_table(spark, tables_dir, "graph_pairs")


def _changes(spark, tables_dir, table: str, action: str) -> DataFrame:
    return read_table(spark, tables_dir, table).where(F.col("action") == action)


# ------------------------------------------------------------------ counts and degrees


def count_vertices_by_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vertices per label, plus a NULL-label row with the total."""
    return query.count_by_label(stored_graph(spark, tables_dir).vertices)


def count_edges_by_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Edges per label, plus a NULL-label row with the total."""
    return query.count_by_label(stored_graph(spark, tables_dir).edges)


def count_edges_between_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Directed edges from each pair's source to its target (0 if none)."""
    return query.count_edges_between(stored_graph(spark, tables_dir).edges, _pairs(spark, tables_dir))


def vertex_degrees(spark: SparkSession, tables_dir: str) -> DataFrame:
    """In-, out- and total degree of every vertex."""
    g = stored_graph(spark, tables_dir)
    return query.degrees(g.vertices, g.edges)


def out_neighbor_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outgoing CITES edges to patents per vertex, and distinct patents cited."""
    g = stored_graph(spark, tables_dir)
    return query.neighbor_counts(g.vertices, g.edges, "out", ["CITES"], ["PATENT"])


def in_neighbor_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Incoming edges from patents per vertex, over all labels, and distinct patents."""
    g = stored_graph(spark, tables_dir)
    return query.neighbor_counts(g.vertices, g.edges, "in", None, ["PATENT"])


def hub_vertices(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` vertices of highest total degree, ties by label then id."""
    g = stored_graph(spark, tables_dir)
    d = query.degrees(g.vertices, g.edges)
    # only the k rows of the top-k reach the un-partitioned ranking window
    top = d.orderBy(F.desc("degree"), "label", "id").limit(k)
    return top.select(
        *VERTEX_KEY, "in_degree", "out_degree", "degree",
        F.row_number().over(Window.orderBy(F.desc("degree"), "label", "id")).cast("int").alias("rank"),
    )


def most_cited_patents_by_year(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Per grant year, the ``k`` patents with the most incoming CITES edges."""
    g = stored_graph(spark, tables_dir)
    cites = (
        g.edges.where((F.col("label") == "CITES") & (F.col("dst_label") == "PATENT"))
        .groupBy(F.col("dst_id").alias("id"))
        .agg(F.count(F.lit(1)).alias("citations"))
    )
    patents = g.vertices.where((F.col("label") == "PATENT") & F.col("year").isNotNull()).select("id", "year")
    counted = patents.join(cites, ["id"], "inner")
    ranked = top_k_per_group(counted, ["year"], [F.desc("citations"), F.asc("id")], k)
    return ranked.select("year", F.col("rank").cast("int").alias("rank"), "id", "citations")


# ------------------------------------------------------------------ lookups and search


def vertices_by_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vertices named by the key table (a NULL label matches any label)."""
    return query.vertices_by_key(stored_graph(spark, tables_dir).vertices, _keys(spark, tables_dir))


def vertices_by_label(spark: SparkSession, tables_dir: str, labels=("ASSIGNEE",)) -> DataFrame:
    """All vertices of the given labels."""
    return query.vertices_by_label(stored_graph(spark, tables_dir).vertices, list(labels))


def vertices_by_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vertices of any label whose id is in the key table."""
    return query.vertices_by_id(stored_graph(spark, tables_dir).vertices, _keys(spark, tables_dir))


def edges_between(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Edges from each pair's source to its target, of the pair's label if given."""
    return query.edges_between(stored_graph(spark, tables_dir).edges, _pairs(spark, tables_dir))


def edges_by_edge_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each single edge that the change log names in full, with its properties if it exists."""
    return query.edges_by_key(stored_graph(spark, tables_dir).edges, read_table(spark, tables_dir, "edge_changes"))


def select_vertex_properties(
    spark: SparkSession, tables_dir: str, properties=("year", "num_claims")
) -> DataFrame:
    """Key columns and the requested properties of every vertex."""
    return query.select_properties(stored_graph(spark, tables_dir).vertices, list(properties))


def vertices_by_property(spark: SparkSession, tables_dir: str, name="year", value=2015) -> DataFrame:
    """Vertices whose property equals a value."""
    return query.where_property(stored_graph(spark, tables_dir).vertices, name, value)


def edges_by_property(spark: SparkSession, tables_dir: str, name="share", value=50) -> DataFrame:
    """Edges whose property equals a value."""
    return query.where_property(stored_graph(spark, tables_dir).edges, name, value)


def search_vertices(spark: SparkSession, tables_dir: str, criteria=None) -> DataFrame:
    """Vertices matching every equality of a criteria dict."""
    criteria = criteria or {"label": "PATENT", "year": 2012, "month": 6}
    return query.search(stored_graph(spark, tables_dir).vertices, criteria)


def search_edges(spark: SparkSession, tables_dir: str, criteria=None) -> DataFrame:
    """Edges matching every equality of a criteria dict."""
    criteria = criteria or {"label": "LICENSED_TO", "since_year": 2010}
    return query.search(stored_graph(spark, tables_dir).edges, criteria)


def search_by_degree(
    spark: SparkSession, tables_dir: str, predicate: str = "in_degree >= 5 AND out_degree = 0"
) -> DataFrame:
    """Vertices whose degrees satisfy a SQL predicate, with the degrees."""
    g = stored_graph(spark, tables_dir)
    return query.search_by_degree(g.vertices, g.edges, predicate)


# ------------------------------------------------------------------ one hop


def out_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Edges leaving the seed vertices."""
    g = stored_graph(spark, tables_dir)
    return query.out_edges(g.vertices, g.edges, _keys(spark, tables_dir))


def in_edges(spark: SparkSession, tables_dir: str, edge_labels=("EDGE", "LICENSED_TO")) -> DataFrame:
    """Ownership and licence edges entering the seed vertices."""
    g = stored_graph(spark, tables_dir)
    return query.in_edges(g.vertices, g.edges, _keys(spark, tables_dir), list(edge_labels))


def incident_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each seed, every edge touching it in either direction."""
    g = stored_graph(spark, tables_dir)
    return query.incident_edges(g.vertices, g.edges, _keys(spark, tables_dir))


def out_neighbors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each seed, the target of each outgoing edge with its properties."""
    g = stored_graph(spark, tables_dir)
    return query.neighbors(g.vertices, g.edges, _keys(spark, tables_dir), "out")


def in_neighbors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each seed, the distinct PATENT vertices with an edge into it."""
    g = stored_graph(spark, tables_dir)
    return query.neighbors(
        g.vertices, g.edges, _keys(spark, tables_dir), "in", neighbor_labels=["PATENT"], distinct=True
    )


def all_neighbors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each seed, the distinct vertices joined to it in either direction."""
    g = stored_graph(spark, tables_dir)
    return query.neighbors(g.vertices, g.edges, _keys(spark, tables_dir), "both", distinct=True)


# ------------------------------------------------------------------ traversal


def egonet(spark: SparkSession, tables_dir: str, depth: int = 2) -> DataFrame:
    """Depth-two neighbourhood of the seeds (either direction) with distances.

    The egonet's edge table is ``egonet_graph(...).edges``; this returns its vertices.
    """
    return egonet_graph(spark, tables_dir, depth).vertices


def egonet_graph(spark: SparkSession, tables_dir: str, depth: int = 2) -> Graph:
    """The egonet of the seeds as a graph: vertices with ``dist`` and the edges among them."""
    return traversal.egonet(stored_graph(spark, tables_dir), _keys(spark, tables_dir), depth)


def egonet_edges(spark: SparkSession, tables_dir: str, depth: int = 2) -> DataFrame:
    """Every edge among the vertices of the seeds' egonet."""
    return egonet_graph(spark, tables_dir, depth).edges


def egonet_sizes(spark: SparkSession, tables_dir: str, depth: int = 2) -> DataFrame:
    """For each seed alone, the vertex and edge counts of its egonet."""
    return traversal.egonet_sizes(stored_graph(spark, tables_dir), _keys(spark, tables_dir), depth)


def subgraph_graph(spark: SparkSession, tables_dir: str, edge_labels=("EDGE", "CITES")) -> Graph:
    """The seeds and the ownership and citation edges among them, as a graph."""
    return traversal.subgraph(stored_graph(spark, tables_dir), _keys(spark, tables_dir), list(edge_labels))


def subgraph(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Edges of the subgraph induced by the seeds along ownership and citation edges;
    its vertex table is ``subgraph_graph(...).vertices``."""
    return subgraph_graph(spark, tables_dir).edges


def shortest_paths(spark: SparkSession, tables_dir: str, depth: int = 4) -> DataFrame:
    """All shortest paths of at most four steps for each pair, either direction."""
    return traversal.paths(stored_graph(spark, tables_dir), _pairs(spark, tables_dir), depth, "shortest")


def all_simple_paths(spark: SparkSession, tables_dir: str, depth: int = 3) -> DataFrame:
    """Every simple path of at most three steps for each pair, either direction."""
    return traversal.paths(stored_graph(spark, tables_dir), _pairs(spark, tables_dir), depth, "all")


# ------------------------------------------------------------------ schema and storage


def conform_graph_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vertices conformed to the declared per-label property schema."""
    declared = {
        "PATENT": {"year": "int", "month": "int", "day": "int"},
        "ASSIGNEE": {"assignee": "string"},
    }
    v = stored_graph(spark, tables_dir).vertices
    return schema.apply_schema(v, declared).select(*v.columns)


def describe_graph_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per label and property: type and non-NULL count, for vertices and edges."""
    g = stored_graph(spark, tables_dir)
    return schema.describe_schema(g.vertices, g.edges)


def graph_integrity_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Violation counts of the graph's five key invariants."""
    g = stored_graph(spark, tables_dir)
    return schema.integrity_report(g.vertices, g.edges)


def save_and_reload_graph(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the graph with its schema in a new folder and read it back; returns vertices."""
    out = new_work_path(spark, "graph")
    graph_store.save_graph(stored_graph(spark, tables_dir), out)
    return graph_store.load_graph(spark, out).vertices


def export_graph_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every vertex and edge as one JSON document per line, written split by kind."""
    out = new_work_path(spark, "graph_json")
    graph_store.export_graph_json(stored_graph(spark, tables_dir), out)
    return graph_store.read_graph_json(spark, out)


# ------------------------------------------------------------------ edits


def add_vertices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The vertex table after the log's adds (existing keys are kept)."""
    g = stored_graph(spark, tables_dir)
    return edits.add_vertices(g.vertices, _changes(spark, tables_dir, "vertex_changes", "add"))


def add_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The edge table after the log's adds, numbered after existing parallel edges."""
    g = stored_graph(spark, tables_dir)
    return edits.add_edges(g.vertices, g.edges, _changes(spark, tables_dir, "edge_changes", "add"))


def update_vertices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The vertex table after merging the log's non-NULL updates."""
    g = stored_graph(spark, tables_dir)
    return edits.update_vertices(g.vertices, _changes(spark, tables_dir, "vertex_changes", "update"))


def update_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The edge table after merging the log's updates into the edges they select."""
    g = stored_graph(spark, tables_dir)
    return edits.update_edges(g.edges, _changes(spark, tables_dir, "edge_changes", "update"))


def delete_vertices_job(spark: SparkSession, tables_dir: str) -> Graph:
    """Delete the log's vertices and their edges, and write the new graph to a new folder."""
    g = stored_graph(spark, tables_dir)
    v, e = edits.delete_vertices(g.vertices, g.edges, _changes(spark, tables_dir, "vertex_changes", "delete"))
    out = new_work_path(spark, "graph_after_delete")
    graph_store.save_graph(Graph(v, e), out)
    return graph_store.load_graph(spark, out)


def delete_vertices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The vertex table after the log's deletes (edges removed too, written as a graph)."""
    return delete_vertices_job(spark, tables_dir).vertices


def delete_vertices_by_label(spark: SparkSession, tables_dir: str, labels=("ASSIGNEE",)) -> DataFrame:
    """Delete all vertices of some labels, write the new graph, and return the edges that remain."""
    g = stored_graph(spark, tables_dir)
    out = new_work_path(spark, "graph_after_delete")
    graph_store.save_graph(Graph(*edits.delete_vertices_by_label(g.vertices, g.edges, labels)), out)
    return graph_store.load_graph(spark, out).edges


def delete_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The edge table without the edges the log's deletes select."""
    g = stored_graph(spark, tables_dir)
    return edits.delete_edges(g.edges, _changes(spark, tables_dir, "edge_changes", "delete"))


def drop_vertex_properties(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The vertex table with the properties named by the log's drops cleared."""
    g = stored_graph(spark, tables_dir)
    return edits.drop_vertex_properties(g.vertices, _changes(spark, tables_dir, "vertex_changes", "drop"))


def drop_edge_properties(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The edge table with the properties named by the log's drops cleared."""
    g = stored_graph(spark, tables_dir)
    return edits.drop_edge_properties(g.edges, _changes(spark, tables_dir, "edge_changes", "drop"))


def apply_vertex_changes_job(spark: SparkSession, tables_dir: str) -> Graph:
    """Merge the vertex change log in event-time order; write the result to a new folder."""
    g = stored_graph(spark, tables_dir)
    v, e = change_log.apply_vertex_changes(g.vertices, g.edges, read_table(spark, tables_dir, "vertex_changes"))
    out = new_work_path(spark, "graph_after_vertex_changes")
    graph_store.save_graph(Graph(v, e), out)
    return graph_store.load_graph(spark, out)


def apply_vertex_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The final vertex table after the whole vertex change log, in event-time order."""
    return apply_vertex_changes_job(spark, tables_dir).vertices


def vertex_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every version of every vertex with the time it was valid, and return that table.

    The graph as of a time T holds the rows with ``valid_from`` NULL or at most T and
    ``valid_to`` NULL or after T.
    """
    vertices = stored_graph(spark, tables_dir).vertices
    history = change_log.vertex_history(vertices, read_table(spark, tables_dir, "vertex_changes"))
    out = new_work_path(spark, "vertex_history")
    history.write.parquet(out)
    return spark.read.schema(history.schema).parquet(out)


def apply_edge_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the edge change log in event-time order; write the changed graph to a new folder."""
    g = stored_graph(spark, tables_dir)
    e = change_log.apply_edge_changes(g.vertices, g.edges, read_table(spark, tables_dir, "edge_changes"))
    out = new_work_path(spark, "edges_after_changes")
    graph_store.save_graph(Graph(g.vertices, e), out)
    return graph_store.load_graph(spark, out).edges.select(*EDGE_KEY, *g.edge_properties)


def citation_lag_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per citing grant year: citations between dated patents, the mean, smallest and largest
    gap in years to the cited patent, and how many cite a later patent."""
    g = stored_graph(spark, tables_dir)
    dated = g.vertices.where((F.col("label") == "PATENT") & F.col("year").isNotNull()).select("id", "year")
    citing = dated.select(F.col("id").alias("src_id"), F.col("year").alias("src_year"))
    cited = dated.select(F.col("id").alias("dst_id"), F.col("year").alias("dst_year"))
    cites = g.edges.where(
        (F.col("label") == "CITES") & (F.col("src_label") == "PATENT") & (F.col("dst_label") == "PATENT")
    ).select("src_id", "dst_id")
    lag = cites.join(citing, ["src_id"]).join(cited, ["dst_id"]).select(
        F.col("src_year").alias("year"), (F.col("src_year") - F.col("dst_year")).alias("lag")
    )
    return lag.groupBy("year").agg(
        F.count(F.lit(1)).alias("citations"),
        F.avg("lag").alias("mean_lag"),
        F.min("lag").cast("int").alias("min_lag"),
        F.max("lag").cast("int").alias("max_lag"),
        F.count(F.when(F.col("lag") < 0, 1)).alias("forward"),
    )


def owner_citation_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per ASSIGNEE vertex: patents it owns (distinct, over EDGE edges) and the citations
    those patents receive (incoming CITES edges, each counted once per owned patent).

    Citations are counted per patent first, so a much-cited patent or a hub owner meets
    the ownership table as one row per patent, never as raw citation rows.
    """
    g = stored_graph(spark, tables_dir)
    owned = (
        g.edges.where(
            (F.col("label") == "EDGE") & (F.col("src_label") == "PATENT") & (F.col("dst_label") == "ASSIGNEE")
        )
        .select(F.col("dst_id").alias("id"), F.col("src_id").alias("patent"))
        .distinct()
    )
    cited = (
        g.edges.where((F.col("label") == "CITES") & (F.col("dst_label") == "PATENT"))
        .groupBy(F.col("dst_id").alias("patent"))
        .agg(F.count(F.lit(1)).alias("_c"))
    )
    per_owner = owned.join(cited, ["patent"], "left").groupBy("id").agg(
        F.count(F.lit(1)).alias("patents"),
        F.coalesce(F.sum("_c"), F.lit(0)).cast("bigint").alias("citations"),
    )
    owners = g.vertices.where(F.col("label") == "ASSIGNEE").select("label", "id")
    return owners.join(per_owner, ["id"], "left").select(
        "label", "id",
        F.coalesce("patents", F.lit(0)).cast("bigint").alias("patents"),
        F.coalesce("citations", F.lit(0)).cast("bigint").alias("citations"),
    )


def owner_citation_network(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Citations from the patents of one owner to those of another, for each ordered pair of owners.

    Citations are summed per (citing owner, cited patent) before they meet the cited patent's
    owners, so a much-cited patent counts as one row for each owner that cites it.
    """
    edges = stored_graph(spark, tables_dir).edges
    owned = (
        edges.where("label = 'EDGE' AND src_label = 'PATENT' AND dst_label = 'ASSIGNEE'")
        .select(F.col("src_id").alias("patent"), F.col("dst_id").alias("owner"))
        .distinct()
    )
    cites = edges.where("label = 'CITES' AND src_label = 'PATENT' AND dst_label = 'PATENT'")
    by_owner = (
        cites.select(F.col("src_id").alias("patent"), F.col("dst_id").alias("cited"))
        .join(owned.withColumnRenamed("owner", "citing_owner"), "patent")
        .groupBy("citing_owner", F.col("cited").alias("patent"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return (
        by_owner.join(owned.withColumnRenamed("owner", "cited_owner"), "patent")
        .groupBy("citing_owner", "cited_owner")
        .agg(F.sum("n").alias("citations"))
    )


def _citations(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """The ids of PATENT vertices, and the citations between them as ``src, dst``."""
    g = stored_graph(spark, tables_dir)
    patents = g.vertices.where("label = 'PATENT'").select("id")
    cites = g.edges.where("label = 'CITES' AND src_label = 'PATENT' AND dst_label = 'PATENT'")
    cites = cites.select(F.col("src_id").alias("src"), F.col("dst_id").alias("dst"))
    for end in ("src", "dst"):
        cites = cites.join(patents.select(F.col("id").alias(end)), end, "left_semi")
    return patents, cites


def citation_pagerank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """PageRank of every PATENT vertex over the citations between patents."""
    return pagerank(*_citations(spark, tables_dir))


def citation_communities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fields of technology: each PATENT vertex with the smallest id of its citation community."""
    patents, cites = _citations(spark, tables_dir)
    return communities(patents, cites.where("src <> dst").toDF("a", "b"))


def citation_cycles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Circles of owners who cite each other's patents, directly or through others.

    ``circle_id`` is the smallest owner id of the circle, ``owners`` the number of owners in it.
    """
    edges = stored_graph(spark, tables_dir).edges
    owners = edges.where("label = 'EDGE' AND src_label = 'PATENT' AND dst_label = 'ASSIGNEE'").select(F.col("dst_id").alias("id")).distinct()
    cites = owner_citation_network(spark, tables_dir).select(F.col("citing_owner").alias("a"), F.col("cited_owner").alias("b"))
    circles = cut_lineage(cycle_groups(owners, cites))
    sizes = circles.groupBy("cycle").agg(F.count(F.lit(1)).alias("owners"))
    return circles.join(sizes, "cycle").select("id", F.col("cycle").alias("circle_id"), "owners")


def co_owner_triangles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each owner with partners in jointly held patents, how closely these work with each other."""
    edges = stored_graph(spark, tables_dir).edges.where("label = 'EDGE' AND src_label = 'PATENT' AND dst_label = 'ASSIGNEE'")
    owned = cut_lineage(edges.select(F.col("src_id").alias("patent"), F.col("dst_id").alias("a")).distinct())
    partners = owned.join(owned.withColumnRenamed("a", "b"), "patent").where("a < b").select("a", "b")
    found = triangle_counts(partners).withColumnRenamed("neighbors", "partners")
    pairs = F.col("partners") * (F.col("partners") - 1) / 2
    return found.select("id", "partners", "triangles", F.try_divide(F.col("triangles"), pairs).alias("closeness"))


def neighborhood_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many vertices lie within one, two and three hops of each vertex, to about 2 percent."""
    g = stored_graph(spark, tables_dir)
    return reach_sizes(g.vertices, g.edges, 3)


def edge_changes_as_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each edge change with the state of its two ends at that moment."""
    vertices = stored_graph(spark, tables_dir).vertices
    log = read_table(spark, tables_dir, "edge_changes")
    props = [c for c in vertices.columns if c not in VERTEX_KEY]
    ends = [F.struct(F.lit(end).alias("end"), F.col(f"{end}_label").alias("label"), F.col(f"{end}_id").alias("id")) for end in ("src", "dst")]
    moments = log.select("change_id", "action", F.col("changed_at").alias("at"), F.inline(F.array(*ends)))
    known = change_log.states_as_of(vertices, read_table(spark, tables_dir, "vertex_changes"), moments)
    both = known.groupBy("change_id").agg(
        F.first("at").alias("changed_at"), F.first("action").alias("action"),
        *[F.max(F.when(F.col("end") == end, F.col("state"))).alias(end) for end in ("src", "dst")],
    )
    columns = [
        c for end in ("src", "dst")
        for c in (F.coalesce(F.col(f"{end}.present"), F.lit(False)).alias(f"{end}_exists"), *[F.col(f"{end}.{p}").alias(f"{end}_{p}") for p in props])
    ]
    return both.select("change_id", "changed_at", "action", *columns)


def co_ownership_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each ASSIGNEE vertex, the group of owners it is tied to by jointly owned patents.

    ``group_id`` is the group's smallest owner id; ``owners`` and ``patents`` count the group's
    owners and the patents that any of them owns. Each owner of a patent is linked to the
    patent's first owner only, so a patent with very many owners gives no more links than owners.
    """
    g = stored_graph(spark, tables_dir)
    owners = g.vertices.where("label = 'ASSIGNEE'").select(F.col("id").alias("owner"))
    patents = g.vertices.where("label = 'PATENT'").select(F.col("id").alias("patent"))
    owned = (
        g.edges.where("label = 'EDGE' AND src_label = 'PATENT' AND dst_label = 'ASSIGNEE'")
        .select(F.col("src_id").alias("patent"), F.col("dst_id").alias("owner"))
        .join(owners, "owner", "left_semi")
        .join(patents, "patent", "left_semi")
    )
    first = cut_lineage(owned.groupBy("patent").agg(F.min("owner").alias("first")))
    tied = connected_components(owned.join(first, "patent"), "owner", "first")
    grouped = owners.join(tied.withColumnRenamed("node", "owner"), "owner", "left").select(
        F.col("owner").alias("id"), F.coalesce("component", "owner").alias("group_id")
    )
    grouped = cut_lineage(grouped)
    held = first.groupBy(F.col("first").alias("id")).agg(F.count(F.lit(1)).alias("patents"))
    sizes = grouped.join(held, "id", "left").groupBy("group_id").agg(
        F.count(F.lit(1)).alias("owners"), F.coalesce(F.sum("patents"), F.lit(0)).alias("patents")
    )
    return grouped.join(sizes, "group_id").select("id", "group_id", "owners", "patents")
