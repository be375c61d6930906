"""Change logs applied in event-time order agree with a plain Python fold."""

from __future__ import annotations

import datetime as dt
from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from grantgraph.operators.graph.changes import (
    apply_edge_changes,
    apply_vertex_changes,
    final_vertex_states,
    vertex_history,
    vertex_states,
)

PROPS = ("year", "assignee")


def fold_vertices(base: dict, changes: list) -> dict:
    state = {k: dict(v) for k, v in base.items()}
    for c in sorted(changes, key=lambda c: (c["changed_at"], c["change_id"])):
        if c["label"] is None or c["id"] is None:
            continue
        key = (c["label"], c["id"])
        if c["action"] == "add" and key not in state:
            state[key] = {p: c[p] for p in PROPS}
        elif c["action"] == "update" and key in state:
            for p in PROPS:
                if c[p] is not None:
                    state[key][p] = c[p]
        elif c["action"] == "delete":
            state.pop(key, None)
        elif c["action"] == "drop" and key in state:
            for p in c["props"] or []:
                if p in state[key]:
                    state[key][p] = None
    return state


change = st.fixed_dictionaries({
    "action": st.sampled_from(["add", "update", "delete", "drop"]),
    "label": st.sampled_from(["P", "A", None]),
    "id": st.sampled_from(["1", "2", "3"]),
    "year": st.one_of(st.none(), st.integers(2000, 2003)),
    "assignee": st.one_of(st.none(), st.sampled_from(["x", "y"])),
    "props": st.one_of(st.none(), st.lists(st.sampled_from(["year", "assignee", "other"]), max_size=2)),
    "minute": st.integers(0, 5),
})


@settings(max_examples=15, deadline=None)
@given(st.lists(change, max_size=12))
def test_vertex_changes_match_sequential_fold(spark, changes):
    base = {("P", "1"): {"year": 2010, "assignee": None}, ("A", "1"): {"year": None, "assignee": "z"}}
    rows = []
    for i, c in enumerate(changes):
        rows.append({**c, "change_id": i, "changed_at": dt.datetime(2020, 1, 1, 0, c["minute"])})
    v = spark.createDataFrame(
        [(k[0], k[1], p["year"], p["assignee"]) for k, p in base.items()],
        "label string, id string, year int, assignee string",
    )
    e = spark.createDataFrame(
        [("P", "1", "A", "1", "EDGE", 1)],
        "src_label string, src_id string, dst_label string, dst_id string, label string, edge_id bigint",
    )
    log = spark.createDataFrame(
        [(r["change_id"], r["changed_at"], r["action"], r["label"], r["id"], r["year"], r["assignee"], r["props"]) for r in rows],
        "change_id bigint, changed_at timestamp, action string, label string, id string, year int, assignee string, props array<string>",
    )
    got_v, got_e = apply_vertex_changes(v, e, log)
    got = {(r["label"], r["id"]): {"year": r["year"], "assignee": r["assignee"]} for r in got_v.collect()}
    assert got == fold_vertices(base, rows)
    deleted = any(r["action"] == "delete" and r["label"] in ("P", "A") and r["id"] == "1" for r in rows)
    assert got_e.count() == (0 if deleted else 1)


def fold_edges(vertices: set, edges: list, changes: list) -> list:
    live = [dict(e) for e in edges]
    for c in sorted(changes, key=lambda c: (c["changed_at"], c["change_id"])):
        pair = (c["src_label"], c["src_id"], c["dst_label"], c["dst_id"])
        if None in pair:
            continue
        if c["action"] == "add":
            if c["label"] is None or (pair[0], pair[1]) not in vertices or (pair[2], pair[3]) not in vertices:
                continue
            top = max((e["edge_id"] for e in live if e["pair"] == pair and e["label"] == c["label"]), default=0)
            live.append({"pair": pair, "label": c["label"], "edge_id": top + 1, "share": c["share"]})
            continue
        picked = [e for e in live if e["pair"] == pair and (c["label"] is None or e["label"] == c["label"])
                  and (c["edge_id"] is None or e["edge_id"] == c["edge_id"])]
        if c["action"] == "delete":
            live = [e for e in live if all(e is not p for p in picked)]
        elif c["action"] == "update" and c["share"] is not None:
            for e in picked:
                e["share"] = c["share"]
        elif c["action"] == "drop" and "share" in (c["props"] or []):
            for e in picked:
                e["share"] = None
    return sorted((e["pair"], e["label"], e["edge_id"], e["share"]) for e in live)


edge_change = st.fixed_dictionaries({
    "action": st.sampled_from(["add", "update", "delete", "drop"]),
    "src_id": st.sampled_from(["1", "2"]),
    "dst_id": st.sampled_from(["1", "9", None]),
    "label": st.sampled_from(["OWNED", "CITES", None]),
    "edge_id": st.one_of(st.none(), st.integers(1, 3)),
    "share": st.one_of(st.none(), st.integers(0, 100)),
    "props": st.one_of(st.none(), st.just(["share"])),
    "minute": st.integers(0, 5),
})


@settings(max_examples=12, deadline=None)
@given(st.lists(edge_change, max_size=10))
def test_edge_changes_match_sequential_fold(spark, changes):
    vertices = {("P", "1"), ("P", "2"), ("A", "1")}
    edges = [
        {"pair": ("P", "1", "A", "1"), "label": "OWNED", "edge_id": 1, "share": 40},
        {"pair": ("P", "1", "A", "1"), "label": "OWNED", "edge_id": 2, "share": 60},
        {"pair": ("P", "2", "A", "1"), "label": "CITES", "edge_id": 1, "share": None},
    ]
    rows = [
        {**c, "src_label": "P", "dst_label": "A", "change_id": i,
         "changed_at": dt.datetime(2020, 1, 1, 0, c["minute"])}
        for i, c in enumerate(changes)
    ]
    v = spark.createDataFrame(sorted(vertices), "label string, id string")
    e = spark.createDataFrame(
        [(*x["pair"], x["label"], x["edge_id"], x["share"]) for x in edges],
        "src_label string, src_id string, dst_label string, dst_id string, label string, edge_id bigint, share int",
    )
    log = spark.createDataFrame(
        [(r["change_id"], r["changed_at"], r["action"], r["src_label"], r["src_id"], r["dst_label"], r["dst_id"],
          r["label"], r["edge_id"], r["share"], r["props"]) for r in rows],
        "change_id bigint, changed_at timestamp, action string, src_label string, src_id string, "
        "dst_label string, dst_id string, label string, edge_id bigint, share int, props array<string>",
    )
    got = sorted(
        ((r["src_label"], r["src_id"], r["dst_label"], r["dst_id"]), r["label"], r["edge_id"], r["share"])
        for r in apply_edge_changes(v, e, log).collect()
    )
    assert got == fold_edges(vertices, edges, rows)


def test_edge_change_log_on_odd_tables(spark, data_dir):
    base = f"{data_dir}/odd"
    v = spark.read.parquet(f"{base}/graph_vertices.parquet")
    e = spark.read.parquet(f"{base}/graph_edges.parquet")
    log = spark.read.parquet(f"{base}/edge_changes.parquet")
    vertices = {(r["label"], r["id"]) for r in v.collect()}
    live = [r.asDict() for r in e.collect()]
    pair_cols = ("src_label", "src_id", "dst_label", "dst_id")
    for c in sorted((r.asDict() for r in log.collect()), key=lambda c: (c["changed_at"], c["change_id"])):
        pair = tuple(c[k] for k in pair_cols)
        if None in pair:
            continue
        same = [x for x in live if tuple(x[k] for k in pair_cols) == pair]
        if c["action"] == "add":
            if c["label"] is None or (pair[0], pair[1]) not in vertices or (pair[2], pair[3]) not in vertices:
                continue
            top = max((x["edge_id"] for x in same if x["label"] == c["label"]), default=0)
            live.append({**dict(zip(pair_cols, pair)), "label": c["label"], "edge_id": top + 1,
                         "share": c["share"], "since_year": c["since_year"]})
            continue
        picked = [x for x in same if (c["label"] is None or x["label"] == c["label"])
                  and (c["edge_id"] is None or x["edge_id"] == c["edge_id"])]
        if c["action"] == "delete":
            live = [x for x in live if all(x is not p for p in picked)]
        elif c["action"] == "update":
            for x in picked:
                for p in ("share", "since_year"):
                    if c[p] is not None:
                        x[p] = c[p]
        elif c["action"] == "drop":
            for x in picked:
                for p in c["props"] or []:
                    if p in ("share", "since_year"):
                        x[p] = None
    cols = ["src_label", "src_id", "dst_label", "dst_id", "label", "edge_id", "share", "since_year"]
    want = sorted(tuple(x[k] for k in cols) for x in live)
    got = sorted(tuple(r[k] for k in cols) for r in apply_edge_changes(v, e, log).collect())
    assert got == want


def _edge_log(spark, rows):
    columns = "change_id long, changed_at string, action string, src_label string, src_id string, dst_label string, dst_id string, label string, edge_id long, share long, props array<string>"
    full = [(i, at, action, "P", "a", "P", "b", "E", None, share, None) for i, at, action, share in rows]
    return spark.createDataFrame(full, columns).selectExpr("* except (changed_at)", "cast(changed_at as timestamp) as changed_at")


def test_edge_changes_keep_exact_times_and_numbers(spark):
    vertices = spark.createDataFrame([("P", "a"), ("P", "b")], "label string, id string")
    big = 2**60 + 1
    edges = spark.createDataFrame(
        [("P", "a", "P", "b", "E", 1, 5, big)],
        "src_label string, src_id string, dst_label string, dst_id string, label string, edge_id long, share long, serial long",
    )
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        # 05:50 and 06:10 UTC read 01:50 and 01:10 on local clocks.
        log = _edge_log(spark, [(2, "2020-11-01T05:50:00Z", "update", 7), (1, "2020-11-01T06:10:00Z", "update", 8)])
        row = apply_edge_changes(vertices, edges, log).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert (row.share, row.serial) == (8, big)
    same = "2020-11-02T00:00:00Z"
    log = _edge_log(spark, [(2**53 + 1, same, "update", 9), (2**53, same, "update", 3)])
    assert apply_edge_changes(vertices, edges, log).first().share == 9


def test_vertex_history_matches_states_over_time(spark, data_dir):
    base = f"{data_dir}/odd"
    v = spark.read.parquet(f"{base}/graph_vertices.parquet")
    log = spark.read.parquet(f"{base}/vertex_changes.parquet")
    props = [c for c in v.columns if c not in ("label", "id")]
    state = {(r.label, r.id): {p: r[p] for p in props} for r in v.collect()}
    open_since = {k: (None, dict(s)) for k, s in state.items()}
    want = []
    by_time = {}
    for c in log.orderBy("changed_at", "change_id").collect():
        by_time.setdefault(c.changed_at, []).append(c)
    for at, changes in by_time.items():
        for c in changes:
            key = (c.label, c.id)
            if None in key:
                continue
            if c.action == "add":
                state.setdefault(key, {p: c[p] for p in props})
            elif c.action == "delete":
                state.pop(key, None)
            elif key in state:
                named = set(c.props or []) if c.action == "drop" else set()
                given = {p: c[p] for p in props if c.action == "update" and c[p] is not None}
                state[key].update(given | {p: None for p in props if p in named})
        for key in {(c.label, c.id) for c in changes}:
            since, old = open_since.get(key, (None, None))
            if state.get(key) != old:
                if old is not None:
                    want.append((*key, since, at, *old.values()))
                    del open_since[key]
                if key in state:
                    open_since[key] = (at, dict(state[key]))
    want += [(*key, since, None, *old.values()) for key, (since, old) in open_since.items()]
    got = vertex_history(v, log).select("label", "id", "valid_from", "valid_to", *props)
    assert Counter(tuple(r) for r in got.collect()) == Counter(want)


def test_changes_of_one_vertex_are_spread_over_tasks(spark):
    # 100,000 made-up updates of one vertex, one a second.
    log = spark.range(100_000).selectExpr(
        "id as change_id", "timestamp_seconds(id) as changed_at", "'update' as action", "'P' as label", "'1' as id",
        "int(id) as year", "cast(null as array<string>) as props",
    )
    v = spark.createDataFrame([("P", "1", 1)], "label string, id string, year int")
    states = vertex_states(v, log).withColumn("task", F.spark_partition_id())
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        sizes = [r["count"] for r in states.groupBy("task").count().collect()]
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert sum(sizes) == 100_001 and max(sizes) < 50_000
    assert final_vertex_states(v, log).first().year == 99_999


def test_edge_changes_are_ordered_by_the_time_as_stored(spark):
    # In New York the clocks went from 02:00 to 03:00 on this day, so 02:30 reads as 03:30 there.
    v = spark.createDataFrame([("P", "1"), ("P", "2")], "label string, id string")
    pair = ("P", "1", "P", "2", "")
    e = spark.createDataFrame([(*pair, 1, 0)], "src_label string, src_id string, dst_label string, dst_id string, label string, edge_id bigint, share int")
    rows = [(1, "2020-03-08 03:10:00", "update", *pair, None, 10, None), (2, "2020-03-08 02:30:00.5", "update", *pair, None, 20, None)]
    log = spark.createDataFrame(
        rows, "change_id bigint, changed_at string, action string, src_label string, src_id string, dst_label string, dst_id string,"
        " label string, edge_id bigint, share int, props array<string>",
    ).withColumn("changed_at", F.col("changed_at").cast("timestamp_ntz"))
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert [(r.label, r.share) for r in apply_edge_changes(v, e, log).collect()] == [("", 10)]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
