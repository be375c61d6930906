"""Graph operators on a small hand-made graph with parallel edges, a cycle, a self-loop
and an isolated vertex. Ids repeat across labels on purpose."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from grantgraph.operators.graph import edits, query, traversal
from grantgraph.operators.graph.model import Graph

V = [("P", "1", 2008, None), ("P", "2", 2009, None), ("P", "3", 2010, None),
     ("A", "1", None, "Acme"), ("A", "2", None, "Bolt"), ("A", "3", None, "Idle")]
E = [
    ("P", "1", "A", "1", "OWNED", 1, 40), ("P", "1", "A", "1", "OWNED", 2, 60),
    ("P", "1", "A", "1", "LICENSED", 1, None), ("P", "2", "A", "1", "OWNED", 1, 100),
    ("P", "3", "A", "2", "OWNED", 1, 100), ("P", "1", "P", "2", "CITES", 1, None),
    ("P", "2", "P", "3", "CITES", 1, None), ("P", "3", "P", "1", "CITES", 1, None),
    ("P", "3", "P", "3", "CITES", 1, None),
]


@pytest.fixture(scope="module")
def g(spark):
    v = spark.createDataFrame(V, "label string, id string, year int, name string")
    e = spark.createDataFrame(
        E, "src_label string, src_id string, dst_label string, dst_id string, label string, edge_id bigint, share int"
    )
    return Graph(v, e)


def keys(spark, *pairs):
    return spark.createDataFrame(list(pairs), "label string, id string")


def pairs(spark, *rows):
    return spark.createDataFrame(
        list(rows), "src_label string, src_id string, dst_label string, dst_id string, label string"
    )


def vk(df):
    return sorted((r["label"], r["id"]) for r in df.collect())


def test_vertices_by_id_matches_every_label(spark, g):
    ids = keys(spark, (None, "1"), ("X", "1"))
    assert vk(query.vertices_by_id(g.vertices, ids)) == [("A", "1"), ("P", "1")]


def test_keys_with_null_label(spark, g):
    got = query.vertices_by_key(g.vertices, keys(spark, (None, "2"), ("P", "3"), ("p", "1"), ("P", "3")))
    assert vk(got) == [("A", "2"), ("P", "2"), ("P", "3")]


def test_count_edges_between(spark, g):
    p = pairs(spark, ("P", "1", "A", "1", None), ("P", "1", "A", "1", "OWNED"), ("A", "1", "P", "1", None))
    got = {(r["src_label"], r["label"]): r["count"] for r in query.count_edges_between(g.edges, p).collect()}
    assert got == {("P", None): 3, ("P", "OWNED"): 2, ("A", None): 0}


def test_degrees_with_self_loop_and_isolated_vertex(spark, g):
    got = {(r["label"], r["id"]): (r["out_degree"], r["in_degree"]) for r in query.degrees(g.vertices, g.edges).collect()}
    assert got == {("P", "1"): (4, 1), ("P", "2"): (2, 1), ("P", "3"): (3, 2),
                   ("A", "1"): (0, 4), ("A", "2"): (0, 1), ("A", "3"): (0, 0)}


def test_out_neighbors_repeat_unless_distinct(spark, g):
    k = keys(spark, ("P", "1"))
    rows = query.neighbors(g.vertices, g.edges, k, "out")
    assert sorted((r["label"], r["id"]) for r in rows.collect()) == [("A", "1")] * 3 + [("P", "2")]
    assert query.neighbors(g.vertices, g.edges, k, "out", distinct=True).count() == 2


def test_incident_edges_self_loop_once(spark, g):
    assert query.incident_edges(g.vertices, g.edges, keys(spark, ("P", "3"))).count() == 4


def test_egonet_depths_and_direction(spark, g):
    k = keys(spark, ("A", "1"))
    one = traversal.egonet(g, k, 1)
    assert {(r["label"], r["id"], r["dist"]) for r in one.vertices.collect()} == {("A", "1", 0), ("P", "1", 1), ("P", "2", 1)}
    assert one.edges.count() == 5
    two = traversal.egonet(g, k, 2)
    assert ("P", "3", 2) in {(r["label"], r["id"], r["dist"]) for r in two.vertices.collect()}
    assert two.edges.count() == 8
    out = traversal.egonet(g, k, 2, direction="out")
    assert vk(out.vertices) == [("A", "1")] and out.edges.count() == 0


def test_subgraph(spark, g):
    sub = traversal.subgraph(g, keys(spark, ("P", "1"), ("P", "2"), ("A", "1")), ["OWNED"])
    assert sub.edges.count() == 3


def path_ids(df):
    return sorted(tuple(f"{s['label']}:{s['id']}" for s in r["path"]) for r in df.collect())


def test_paths(spark, g):
    p = pairs(spark, ("P", "1", "A", "2", None))
    assert path_ids(traversal.paths(g, p, 3, "shortest", "out")) == [("P:1", "P:2", "P:3", "A:2")]
    assert traversal.paths(g, p, 2, "shortest", "out").count() == 0
    assert path_ids(traversal.paths(g, p, 4, "shortest")) == [("P:1", "P:3", "A:2")]
    assert path_ids(traversal.paths(g, p, 4, "all")) == sorted([
        ("P:1", "P:3", "A:2"), ("P:1", "P:2", "P:3", "A:2"), ("P:1", "A:1", "P:2", "P:3", "A:2"),
    ])
    same = traversal.paths(g, pairs(spark, ("P", "1", "P", "1", None)), 2, "all")
    assert [r["hops"] for r in same.collect()] == [0]


@pytest.fixture()
def most_rows(monkeypatch):
    """The row counts of all intermediate results that a traversal keeps."""
    counts = []
    for name in ("cut_lineage", "stored"):
        keep = getattr(traversal, name, None)
        if keep:
            monkeypatch.setattr(traversal, name, lambda df, keep=keep: counts.append((out := keep(df)).count()) or out)
    return counts


def star(spark, leaves: int) -> Graph:
    """Patents that share one owner; each of the first ten also cites the next one."""
    v = spark.range(leaves).selectExpr("'P' as label", "cast(id as string) as id").union(keys(spark, ("A", "hub")))
    owned = spark.range(leaves).selectExpr("'P' as src_label", "cast(id as string) as src_id", "'A' as dst_label", "'hub' as dst_id", "'OWNED' as label")
    cites = spark.range(10).selectExpr("'P'", "cast(id as string)", "'P'", "cast(id + 1 as string)", "'CITES'")
    return Graph(v, owned.union(cites).withColumn("edge_id", F.lit(1)))


@pytest.mark.parametrize("mode", ["shortest", "all"])
def test_paths_do_not_list_a_hub_for_each_pair(spark, most_rows, mode):
    p = pairs(spark, *[("P", str(k), "P", str(k + 100), None) for k in range(20, 50)], ("P", "0", "A", "hub", "OWNED"))
    got = traversal.paths(star(spark, 1_000), p, 3, mode)
    assert path_ids(got) == sorted([("P:0", "A:hub")] + [(f"P:{k}", "A:hub", f"P:{k + 100}") for k in range(20, 50)])
    assert max(most_rows) <= 1_001


def test_egonet_sizes_do_not_list_a_hub_for_each_seed(spark, most_rows):
    seeds = keys(spark, *[("P", str(k)) for k in range(100, 200)])
    got = traversal.egonet_sizes(star(spark, 1_000), seeds, 2).collect()
    assert {r["id"] for r in got} == {str(k) for k in range(100, 200)}
    assert {(r["vertices"], r["edges"]) for r in got} == {(1_001, 1_010)}
    assert max(most_rows) <= 2_020


def test_delete_vertex_removes_its_edges(spark, g):
    d = spark.createDataFrame([("P", "1")], "label string, id string")
    v, e = edits.delete_vertices(g.vertices, g.edges, d)
    assert v.count() == 5 and e.count() == 4


def test_add_edge_numbers_after_existing(spark, g):
    adds = spark.createDataFrame(
        [(1, "P", "1", "A", "1", "OWNED", 5), (2, "P", "1", "A", "9", "OWNED", 5)],
        "change_id bigint, src_label string, src_id string, dst_label string, dst_id string, label string, share int",
    )
    e = edits.add_edges(g.vertices, g.edges, adds)
    new = e.where((F.col("src_id") == "1") & (F.col("dst_id") == "1") & (F.col("label") == "OWNED"))
    assert sorted(r["edge_id"] for r in new.collect()) == [1, 2, 3]
    assert e.count() == len(E) + 1


def test_many_parallel_edges_are_numbered_in_order(spark, g, monkeypatch):
    monkeypatch.setattr(edits, "PART", 4)
    adds = spark.createDataFrame(
        [(k, "P", "1", "A", "1", "OWNED", k) for k in range(1, 30, 2)],
        "change_id bigint, src_label string, src_id string, dst_label string, dst_id string, label string, share int",
    )
    e = edits.add_edges(g.vertices, g.edges, adds)
    assert sorted((r.edge_id, r.share) for r in e.where("label = 'OWNED' and src_id = '1' and edge_id > 2").collect()) == [
        (3 + n, k) for n, k in enumerate(range(1, 30, 2))
    ]


def test_added_columns_must_not_clash(spark, g):
    v = g.vertices.withColumn("dist", F.lit(1))
    with pytest.raises(ValueError):
        traversal.egonet(Graph(v, g.edges), keys(spark, ("A", "1")), 1)


def test_dangling_edges_drop_error_or_create(spark, g):
    from grantgraph.operators.graph.load import dangling_vertices, load_edges

    # Made-up links: one points at an owner that is not a vertex.
    links = spark.createDataFrame([("1", "1"), ("1", "9")], "p string, a string")
    kept = load_edges(links, "P", "A", "OWNED", "p", "a", vertices=g.vertices)
    assert [(r["src_id"], r["dst_id"]) for r in kept.collect()] == [("1", "1")]
    with pytest.raises(ValueError):
        load_edges(links, "P", "A", "OWNED", "p", "a", vertices=g.vertices, on_dangling="error")
    all_edges = load_edges(links, "P", "A", "OWNED", "p", "a", vertices=g.vertices, on_dangling="create")
    assert all_edges.count() == 2
    assert [tuple(r) for r in dangling_vertices(all_edges, g.vertices).collect()] == [("A", "9")]


def test_counts_of_an_empty_table_have_the_total_row(spark):
    from grantgraph.operators.graph.query import count_by_label

    assert [tuple(r) for r in count_by_label(spark.createDataFrame([], "label string, id string")).collect()] == [(None, 0)]
