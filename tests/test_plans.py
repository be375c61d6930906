"""Plan checks: no Python row UDFs, Cartesian products or nested-loop joins in any job;
filters and projections reach the scans; partitioned storage is pruned."""

from __future__ import annotations

import inspect

import pytest
from pyspark.sql import functions as F

from grantgraph.plans import graph, patent_graph, patents

PANDAS_BACKED = {"approx_top_assignees", "apply_edge_changes", "similar_patents"}
JOBS = sorted(
    (name, fn)
    for module in (patents, graph, patent_graph)
    for name, fn in inspect.getmembers(module, inspect.isfunction)
    if fn.__module__ == module.__name__
    and not name.startswith("_")
    and list(inspect.signature(fn).parameters)[:2] == ["spark", "tables_dir"]
    and not name.endswith(("_job", "_graph"))
    and name != "stored_graph"
)


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name,fn", JOBS, ids=[n for n, _ in JOBS])
def test_no_row_udfs_or_cartesian_joins(spark, data_dir, name, fn):
    plan = plan_text(fn(spark, f"{data_dir}/sf0.001"))
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan
    assert "BatchEvalPython" not in plan
    if name not in PANDAS_BACKED:
        assert "ArrowEvalPython" not in plan and "InPandas" not in plan


def test_cleaning_pushes_filters_and_prunes_columns(spark, data_dir):
    plan = plan_text(patents.clean_patents(spark, f"{data_dir}/sf0.001"))
    assert "PushedFilters: [IsNotNull(type), IsNotNull(date), EqualTo(type,utility)" in plan
    assert "ReadSchema: struct<id:string,type:string,date:string,abstract:string,title:string>" in plan


def test_year_partitions_are_pruned(spark, data_dir, scratch):
    clean = patents.clean_patents(spark, f"{data_dir}/sf0.01")
    patents.write_patents_by_year(clean, f"{scratch}/by_year")
    df = patents.read_patents_in_years(spark, f"{scratch}/by_year")
    plan = plan_text(df)
    assert "PartitionFilters: [isnotnull(year" in plan
    scanned = df.select(F.input_file_name().alias("f")).distinct().collect()
    assert all("year=2008" <= r["f"].split("/")[-2] <= "year=2017" for r in scanned)


def test_graph_label_partitions_are_pruned(spark, data_dir, scratch):
    from grantgraph.sources import graph_store

    g = graph.stored_graph(spark, f"{data_dir}/sf0.001")
    graph_store.save_graph(g, f"{scratch}/g")
    back = graph_store.load_graph(spark, f"{scratch}/g")
    plan = plan_text(back.vertices.where(F.col("label") == "PATENT"))
    assert "PartitionFilters: [isnotnull(label" in plan and "(label" in plan
    some = graph_store.load_graph(spark, f"{scratch}/g", vertex_labels=["ASSIGNEE"], edge_labels=["CITES"])
    assert "PartitionFilters: [isnotnull(label" in plan_text(some.edges)
    assert {r["label"] for r in some.vertices.select("label").distinct().collect()} == {"ASSIGNEE"}
    assert {r["label"] for r in some.edges.select("label").distinct().collect()} <= {"CITES"}
