"""Property tests on small random graphs."""

from __future__ import annotations

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from grantgraph.operators.graph import edits, query, traversal
from grantgraph.operators.graph.model import Graph

VIDS = [("P", str(i)) for i in range(6)] + [("A", str(i)) for i in range(3)]
edge = st.tuples(st.sampled_from(VIDS), st.sampled_from(VIDS), st.sampled_from(["X", "Y"]))


def build(spark, edges, partitions=1):
    v = spark.createDataFrame(VIDS, "label string, id string").repartition(partitions)
    counter = {}
    rows = []
    for (s, d, lab) in edges:
        key = (s, d, lab)
        counter[key] = counter.get(key, 0) + 1
        rows.append((s[0], s[1], d[0], d[1], lab, counter[key]))
    e = spark.createDataFrame(
        rows, "src_label string, src_id string, dst_label string, dst_id string, label string, edge_id bigint"
    ).repartition(partitions)
    return Graph(v, e)


@settings(max_examples=8, deadline=None)
@given(st.lists(edge, max_size=25))
def test_degrees_sum_to_edge_count_and_ignore_partitioning(spark, edges):
    one = build(spark, edges, 1)
    many = build(spark, edges, 5)
    d1 = sorted(tuple(r) for r in query.degrees(one.vertices, one.edges).collect())
    d5 = sorted(tuple(r) for r in query.degrees(many.vertices, many.edges).collect())
    assert d1 == d5
    assert sum(r[2] for r in d1) == len(edges) and sum(r[3] for r in d1) == len(edges)


@settings(max_examples=5, deadline=None)
@given(st.lists(edge, max_size=20), st.sampled_from(VIDS))
def test_egonets_grow_with_depth(spark, edges, seed):
    g = build(spark, edges)
    keys = spark.createDataFrame([seed], "label string, id string")
    sizes = []
    previous = set()
    for depth in (0, 1, 2):
        ego = traversal.egonet(g, keys, depth)
        now = {(r["label"], r["id"]) for r in ego.vertices.collect()}
        assert previous <= now
        previous = now
        sizes.append(ego.edges.count())
    assert sizes == sorted(sizes)


@settings(max_examples=5, deadline=None)
@given(st.lists(edge, max_size=20), st.lists(st.sampled_from(VIDS), max_size=4))
def test_deletes_leave_no_dangling_edges(spark, edges, doomed):
    g = build(spark, edges)
    deletes = spark.createDataFrame(doomed or [("Z", "0")], "label string, id string")
    v, e = edits.delete_vertices(g.vertices, g.edges, deletes)
    keys = {(r["label"], r["id"]) for r in v.collect()}
    for r in e.collect():
        assert (r["src_label"], r["src_id"]) in keys and (r["dst_label"], r["dst_id"]) in keys
    assert not keys & set(doomed)


@pytest.mark.parametrize("depth, direction, labels", [(0, "both", None), (1, "in", None), (2, "both", None), (2, "out", ["X"]), (3, "both", ["X"])])
def test_egonet_sizes_equal_a_search_from_each_seed(spark, depth, direction, labels):
    draw = random.Random(depth)
    ends = VIDS + [("P", "unknown")]  # edges may have an end that is no vertex
    edges = [(draw.choice(ends), draw.choice(ends), draw.choice("XXY")) for _ in range(16)] + [(VIDS[0], VIDS[0], "X"), (VIDS[0], VIDS[1], "X")] * 2
    used = [(a, b) for a, b, label in edges if labels is None or label in labels]
    steps = {"out": used, "in": [(b, a) for a, b in used], "both": used + [(b, a) for a, b in used]}[direction]
    expected = set()
    for seed in VIDS:
        near = {seed}
        for _ in range(depth):
            near |= {b for a, b in steps if a in near}
        near &= set(VIDS)
        expected.add((*seed, len(near), sum(a in near and b in near for a, b in used)))
    seeds = spark.createDataFrame(VIDS + VIDS[:2], "label string, id string")
    got = traversal.egonet_sizes(build(spark, edges), seeds, depth, labels, direction)
    assert sorted(tuple(r) for r in got.collect()) == sorted(expected)
