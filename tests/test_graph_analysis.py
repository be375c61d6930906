"""PageRank, connected components and the graph-wide clean-up jobs."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from grantgraph.operators.graph.components import connected_components
from grantgraph.operators.graph.influence import pagerank
from grantgraph.operators.graph.model import EDGE_KEY, Graph
from grantgraph.plans import graph as plans
from grantgraph.plans.patent_graph import duplicate_owners, merge_owners, refreshed_graph
from tests.helpers import rows


def exact_ranks(ids, links):
    """The ranks as the solution of the dense system of equations."""
    n, place = len(ids), {v: i for i, v in enumerate(ids)}
    moves = np.zeros((n, n))
    for src, dst in links:
        moves[place[dst], place[src]] += 1
    leaving = moves.sum(axis=0)
    moves = np.where(leaving > 0, moves / np.maximum(leaving, 1), 1 / n)
    return dict(zip(ids, np.linalg.solve(np.eye(n) - 0.85 * moves, np.full(n, 0.15 / n))))


def test_pagerank_of_a_small_graph(spark):
    links = [("a", "b"), ("a", "b"), ("a", "c"), ("b", "a"), ("c", "c"), ("d", "c"), ("e", "c")]
    nodes = spark.createDataFrame([(v,) for v in "abcdef"], "id string")
    got = {r.id: r["rank"] for r in pagerank(nodes, spark.createDataFrame(links, "src string, dst string")).collect()}
    want = exact_ranks("abcdef", links)
    assert set(got) == set(want) and all(abs(got[v] / want[v] - 1) < 0.01 for v in want)


def test_pagerank_of_stored_patents(spark, data_dir):
    g = plans.stored_graph(spark, f"{data_dir}/odd")
    ids = [r.id for r in g.vertices.where("label = 'PATENT'").collect()]
    links = [(r.src_id, r.dst_id) for r in g.edges.where("label = 'CITES'").collect()]
    want = exact_ranks(ids, links)
    got = {r.id: r["rank"] for r in plans.citation_pagerank(spark, f"{data_dir}/odd").collect()}
    assert set(got) == set(want) and all(abs(got[v] / want[v] - 1) < 0.01 for v in want)


def test_components_of_text_ids(spark):
    links = spark.createDataFrame([("b", "a"), ("c", "b"), ("x", "y"), ("z", None), ("q", "q")], "a string, b string")
    found = {r.node: r.component for r in connected_components(links).collect()}
    assert found == {"a": "a", "b": "a", "c": "a", "x": "x", "y": "x"}


def test_merged_owners_keep_every_edge(spark):
    v = spark.createDataFrame([("ASSIGNEE", i) for i in "1234"] + [("PATENT", "2")], "label string, id string")
    names = [("1", "Acme, Inc."), ("2", " ACME  inc"), ("3", None), ("4", ".")]
    merged = duplicate_owners(v, spark.createDataFrame(names, "id string, organization string"))
    assert [tuple(r) for r in merged.collect()] == [("2", "1")]
    e = spark.createDataFrame(
        [("PATENT", "2", "ASSIGNEE", "2", "EDGE", 1, 10), ("PATENT", "2", "ASSIGNEE", "1", "EDGE", 3, 20)],
        "src_label string, src_id string, dst_label string, dst_id string, label string, edge_id bigint, share int",
    )
    got = merge_owners(Graph(v, e), merged)
    assert sorted(tuple(r) for r in got.edges.collect()) == [
        ("PATENT", "2", "ASSIGNEE", "1", "EDGE", 1, 20), ("PATENT", "2", "ASSIGNEE", "1", "EDGE", 2, 10),
    ]
    assert got.vertices.count() == 4


def test_a_second_refresh_changes_nothing(spark, data_dir):
    stored = plans.stored_graph(spark, f"{data_dir}/odd")
    raw, owners, links = (
        spark.read.parquet(f"{data_dir}/odd/{t}.parquet") for t in ("patent", "assignee", "patent_assignee")
    )
    columns = [F.max(c).alias(c) for c in raw.columns if c != "id"]
    latest = raw.groupBy("id").agg(*columns)  # any one row for each patent will do
    once = refreshed_graph(stored, latest, owners, links)
    twice = refreshed_graph(once, latest, owners, links)
    assert rows(twice.vertices) == rows(once.vertices) and rows(twice.edges) == rows(once.edges)
    assert once.edges.count() > stored.edges.count()
    assert once.edges.select(*EDGE_KEY).distinct().count() == once.edges.count()
