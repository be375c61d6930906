"""Delimited round trips, row ranges, graph storage and JSON export."""

from __future__ import annotations

import json

import pytest

from grantgraph.operators.graph.model import Graph
from grantgraph.plans import patents
from grantgraph.sources import graph_store


def test_graph_with_empty_and_missing_labels(spark, scratch):
    v = spark.createDataFrame([("", "1"), (None, "2"), ("A", "3")], "label string, id string")
    e = spark.createDataFrame([], "src_label string, src_id string, dst_label string, dst_id string, label string, edge_id bigint")
    graph_store.save_graph(Graph(v, e), f"{scratch}/g")
    assert {tuple(r) for r in graph_store.load_graph(spark, f"{scratch}/g").vertices.collect()} == {("", "1"), (None, "2"), ("A", "3")}
    assert [r["id"] for r in graph_store.load_graph(spark, f"{scratch}/g", [""]).vertices.collect()] == ["1"]


def test_row_range_of_parquet(spark, data_dir):
    got = patents.patent_row_range(spark, f"{data_dir}/sf0.01")
    import pyarrow.parquet as pq

    ids = pq.read_table(f"{data_dir}/sf0.01/patent.parquet", columns=["id"]).column("id").to_pylist()
    assert [(r["row_number"], r["id"]) for r in got.orderBy("row_number").collect()] == [
        (i, ids[i]) for i in range(100, min(150, len(ids)))
    ]


def test_graph_round_trip_and_refusal(spark, data_dir, scratch):
    g = Graph(spark.read.parquet(f"{data_dir}/odd/graph_vertices.parquet"),
              spark.read.parquet(f"{data_dir}/odd/graph_edges.parquet"))
    graph_store.save_graph(g, f"{scratch}/g")
    back = graph_store.load_graph(spark, f"{scratch}/g")
    assert back.vertices.schema == g.vertices.schema and back.edges.schema == g.edges.schema
    assert back.vertices.exceptAll(g.vertices).count() == 0 and g.vertices.exceptAll(back.vertices).count() == 0
    assert back.edges.exceptAll(g.edges).count() == 0 and g.edges.exceptAll(back.edges).count() == 0
    with pytest.raises(Exception):
        graph_store.save_graph(g, f"{scratch}/g")


def test_empty_graph_keeps_declared_schema(spark, scratch):
    v = spark.createDataFrame([], "label string, id string, year int")
    e = spark.createDataFrame([], "src_label string, src_id string, dst_label string, dst_id string, label string, edge_id bigint")
    graph_store.save_graph(Graph(v, e), f"{scratch}/empty")
    back = graph_store.load_graph(spark, f"{scratch}/empty")
    assert back.vertices.schema == v.schema and back.vertices.count() == 0


def test_json_export_omits_nulls(spark, scratch):
    v = spark.createDataFrame([("P", "1", 2008, None), ("A", "x", None, 'a "q" é')], "label string, id string, year int, name string")
    e = spark.createDataFrame([], "src_label string, src_id string, dst_label string, dst_id string, label string, edge_id bigint")
    graph_store.export_graph_json(Graph(v, e), f"{scratch}/j")
    rows = graph_store.read_graph_json(spark, f"{scratch}/j").collect()
    docs = sorted((r["kind"], r["json"]) for r in rows)
    assert docs == [("vertex", '{"label":"A","id":"x","name":"a \\"q\\" é"}'), ("vertex", '{"label":"P","id":"1","year":2008}')]
    assert json.loads(docs[0][1])["name"] == 'a "q" é'


def test_json_export_round_trips_the_stored_graph(spark, data_dir):
    from grantgraph.plans import graph

    tables = f"{data_dir}/odd"
    rows = graph.export_graph_json(spark, tables).collect()
    g = graph.stored_graph(spark, tables)
    for kind, df in (("vertex", g.vertices), ("edge", g.edges)):
        want = sorted(json.dumps({k: v for k, v in r.asDict().items() if v is not None}, sort_keys=True)
                      for r in df.collect())
        got = sorted(json.dumps(json.loads(r["json"]), sort_keys=True) for r in rows if r["kind"] == kind)
        assert got == want
    # compact form: no blanks between tokens, non-ASCII text written as itself
    assert all(json.dumps(json.loads(r["json"]), separators=(",", ":"), ensure_ascii=False) == r["json"] for r in rows)


def test_export_of_an_empty_graph(spark, scratch):
    v = spark.createDataFrame([], "label string, id string")
    e = spark.createDataFrame([], "src_label string, src_id string, dst_label string, dst_id string, label string, edge_id bigint")
    graph_store.export_graph_json(Graph(v, e), f"{scratch}/none")
    assert graph_store.read_graph_json(spark, f"{scratch}/none").collect() == []
