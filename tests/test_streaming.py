"""Streaming jobs give the batch result and survive a stop and restart."""

from __future__ import annotations

import time

from pyspark.sql import functions as F

from grantgraph.operators import cleaning, reports
from grantgraph.streaming import patents as stream


def weekly_files(spark, data_dir, out, files=6):
    raw = spark.read.parquet(f"{data_dir}/sf0.01/patent.parquet")
    (raw.repartitionByRange(files, "filename").sortWithinPartitions("filename")
        .write.option("sep", "\t").option("header", True)
        .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(out))
    return raw


def test_ingest_restart_neither_loses_nor_repeats(spark, data_dir, scratch):
    raw = weekly_files(spark, data_dir, f"{scratch}/in")
    table, ckpt = f"{scratch}/table", f"{scratch}/ckpt"
    q = stream.ingest_clean_patents(spark, f"{scratch}/in", table, ckpt, max_files_per_trigger=1,
                                    available_now=False)
    deadline = time.time() + 120
    while not [p for p in q.recentProgress if p["numInputRows"] > 0] and time.time() < deadline:
        time.sleep(0.2)
    q.stop()
    partial = stream.read_clean_patent_table(spark, table).count()
    assert 0 < partial
    stream.ingest_clean_patents(spark, f"{scratch}/in", table, ckpt, max_files_per_trigger=2)
    got = stream.read_clean_patent_table(spark, table)
    want = cleaning.clean_patents(raw)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_monthly_counts_after_restart(spark, data_dir, scratch):
    raw = weekly_files(spark, data_dir, f"{scratch}/in")
    table, ckpt = f"{scratch}/m", f"{scratch}/mckpt"
    q = stream.monthly_counts(spark, f"{scratch}/in", table, ckpt, max_files_per_trigger=1, available_now=False)
    deadline = time.time() + 120
    while not [p for p in q.recentProgress if p["numInputRows"] > 0] and time.time() < deadline:
        time.sleep(0.2)
    q.stop()  # stopped part way through the files
    stream.monthly_counts(spark, f"{scratch}/in", table, ckpt, max_files_per_trigger=2, timeout=120)
    got = {r["year_month"]: r["count"] for r in stream.read_monthly_counts(spark, table).collect()}
    want = {r["year_month"]: r["count"] for r in reports.month_trend(cleaning.clean_patents(raw)).collect()}
    assert got == want


def test_a_backlog_of_small_files_takes_few_batches(spark, data_dir, scratch):
    raw = weekly_files(spark, data_dir, f"{scratch}/in", files=8)
    q = stream.monthly_counts(spark, f"{scratch}/in", f"{scratch}/m", f"{scratch}/mckpt", max_bytes_per_trigger=1 << 30)
    assert sum(p["numInputRows"] > 0 for p in q.recentProgress) == 1
    got = {r["year_month"]: r["count"] for r in stream.read_monthly_counts(spark, f"{scratch}/m").collect()}
    want = {r["year_month"]: r["count"] for r in reports.month_trend(cleaning.clean_patents(raw)).collect()}
    assert got == want


def test_graph_change_stream_restart_matches_batch(spark, data_dir, scratch):
    from grantgraph.operators.graph.changes import apply_vertex_changes
    from grantgraph.streaming import graph_changes

    base = f"{data_dir}/odd/graph_vertices.parquet"
    log = spark.read.parquet(f"{data_dir}/odd/vertex_changes.parquet")
    log.repartitionByRange(4, "change_id").write.parquet(f"{scratch}/changes")
    state, ckpt = f"{scratch}/state", f"{scratch}/ckpt"
    q = graph_changes.merge_vertex_changes(
        spark, base, f"{scratch}/changes", log.schema, state, ckpt,
        max_files_per_trigger=1, available_now=False,
    )
    deadline = time.time() + 120
    while not [p for p in q.recentProgress if p["numInputRows"] > 0] and time.time() < deadline:
        time.sleep(0.2)
    q.stop()
    graph_changes.merge_vertex_changes(
        spark, base, f"{scratch}/changes", log.schema, state, ckpt, max_files_per_trigger=1
    )
    got = graph_changes.current_vertices(spark, base, state)
    edges = spark.read.parquet(f"{data_dir}/odd/graph_edges.parquet")
    want, want_edges = apply_vertex_changes(spark.read.parquet(base), edges, log)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    got_edges = graph_changes.current_edges(spark, f"{data_dir}/odd/graph_edges.parquet", state)
    assert got_edges.exceptAll(want_edges).count() == 0 and want_edges.exceptAll(got_edges).count() == 0
