"""Communities, cycles, triangles, reach and states at a moment, compared with direct calculations."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import pandas as pd

from grantgraph.operators.graph import components, cycles, reach
from grantgraph.operators.graph.communities import communities
from grantgraph.operators.graph.cycles import cycle_groups
from grantgraph.operators.graph.reach import neighborhood_sizes
from grantgraph.operators.graph.triangles import triangle_counts
from grantgraph.plans import graph as plans
from grantgraph.session import cut_lineage, loop_state
from grantgraph.streaming import owner_alerts


def random_links(count: int, nodes: int, seed: int) -> list[tuple[str, str]]:
    draw = random.Random(seed)
    return [(f"v{draw.randrange(nodes):02}", f"v{draw.randrange(nodes):02}") for _ in range(count)]


def pairs(spark, links):
    return spark.createDataFrame(links, "a string, b string")


def reached(links, start):
    found, todo = {start}, [start]
    while todo:
        at = todo.pop()
        new = {b for a, b in links if a == at} - found
        found |= new
        todo += new
    return found


def test_communities_of_a_ring_of_cliques(spark):
    cliques = [[f"{c}{k}" for k in range(5)] for c in "abcdef"]
    links = [(x, y) for clique in cliques for x in clique for y in clique if x < y]
    links += [(one[0], two[1]) for one, two in zip(cliques, cliques[1:] + cliques[:1])]
    nodes = [x for clique in cliques for x in clique] + ["alone"]
    found = {r.id: r.community for r in communities(spark.createDataFrame([(x,) for x in nodes], "id string"), pairs(spark, links)).collect()}
    assert found == {x: clique[0] for clique in cliques for x in clique} | {"alone": "alone"}
    # No vertex could raise modularity by moving on its own.
    k, ends = Counter(x for link in links for x in link), 2 * len(links)
    total = Counter()
    for x in k:
        total[found[x]] += k[x]
    for x in k:
        near = Counter(found[b if a == x else a] for a, b in links if x in (a, b))
        gain = {c: n - k[x] * (total[c] - k[x] * (c == found[x])) / ends for c, n in near.items()}
        assert max(gain.values()) <= gain[found[x]] + 1e-9


def test_cycles_equal_a_direct_search(spark):
    links = random_links(40, 30, 3) + [("v01", "v01"), ("x1", "x2"), ("x2", "x3"), ("x3", "x1"), ("x3", "v00")]
    nodes = sorted({x for link in links for x in link} | {"alone"})
    found = {r.id: r.cycle for r in cycle_groups(spark.createDataFrame([(x,) for x in nodes], "id string"), pairs(spark, links)).collect()}
    reach = {x: reached(links, x) for x in nodes}
    assert found == {x: min(y for y in reach[x] if x in reach[y]) for x in nodes}
    assert cycle_groups(spark.createDataFrame([("a",)], "id string"), pairs(spark, links).where("false")).first().cycle == "a"


def test_cycles_with_null_and_repeated_rows(spark):
    links = pairs(spark, [("b", "a"), ("a", "b"), ("a", "b"), ("c", None), (None, "c"), (None, None), ("b", "c"), ("d", "d")])
    nodes = spark.createDataFrame([("a",), ("b",), ("b",), ("c",), ("d",), (None,)], "id string")
    found = Counter((r.id, r.cycle) for r in cycle_groups(nodes, links).collect())
    assert found == Counter([("a", "a"), ("b", "a"), ("b", "a"), ("c", "c"), ("d", "d"), (None, None)])


def test_cycle_hops_do_not_repeat_earlier_hops(spark, monkeypatch):
    joins = []
    monkeypatch.setattr(cycles, "loop_state", lambda df, turn: joins.append(df._jdf.queryExecution().optimizedPlan().toString().count("Join Inner")) or loop_state(df, turn))
    ring = [(f"v{k}", f"v{(k + 1) % 5}") for k in range(5)]
    assert {r.cycle for r in cycle_groups(spark.createDataFrame(ring, "id string, next string").select("id"), pairs(spark, ring)).collect()} == {"v0"}
    assert set(joins) == {3}  # one for each hop


def test_triangles_equal_a_direct_count(spark):
    links = random_links(120, 20, 4)
    near = defaultdict(set)
    for a, b in links:
        if a != b:
            near[a].add(b)
            near[b].add(a)
    want = {(x, len(n), sum(b in near[a] for a in n for b in n if a < b)) for x, n in near.items()}
    assert {tuple(r) for r in triangle_counts(pairs(spark, links)).collect()} == want


def test_reach_is_close_to_exact(spark, data_dir):
    g = plans.stored_graph(spark, f"{data_dir}/odd")
    near = defaultdict(set)
    keys = {tuple(r) for r in g.vertices.select("label", "id").collect()}
    for r in g.edges.collect():
        a, b = (r.src_label, r.src_id), (r.dst_label, r.dst_id)
        if a in keys and b in keys:
            near[a].add(b)
            near[b].add(a)
    found = {(r.label, r.id, r.hops): r.vertices for r in neighborhood_sizes(g.vertices, g.edges).collect()}
    assert len(found) == 3 * len(keys)
    off = []
    for key in keys:
        seen = {key}
        for hops in (1, 2, 3):
            seen = seen.union(*(near[x] for x in seen))
            error = abs(found[(*key, hops)] - len(seen))
            assert error <= max(2, 0.2 * len(seen)) and found[(*key, hops)] >= found.get((*key, hops - 1), 1)
            off.append(error > max(1, 0.05 * len(seen)))
    assert sum(off) <= 0.01 * len(off)


def test_reach_keeps_no_sketches_of_the_last_hop(spark, monkeypatch):
    kept = []
    for name in ("cut_lineage", "stored"):
        keep = getattr(reach, name, None)
        if keep:
            monkeypatch.setattr(reach, name, lambda df, keep=keep: kept.append("seen" in df.columns) or keep(df))
    v = spark.createDataFrame([("P", x) for x in "abcde"], "label string, id string")
    e = spark.createDataFrame([("P", a, "P", b) for a, b in ("ab", "bc", "cd", "dd")], "src_label string, src_id string, dst_label string, dst_id string")
    found = {(r.id, r.hops): r.vertices for r in neighborhood_sizes(v, e).collect()}
    want = {"a": (2, 3, 4), "b": (3, 4, 4), "c": (3, 4, 4), "d": (2, 3, 4), "e": (1, 1, 1)}
    assert found == {(x, hops): n for x, sizes in want.items() for hops, n in enumerate(sizes, 1)}
    assert sum(kept) == 2


def test_ends_of_edge_changes_as_they_were(spark, data_dir):
    tables = f"{data_dir}/odd"
    log = sorted(spark.read.parquet(f"{tables}/vertex_changes.parquet").collect(), key=lambda r: (r.changed_at, r.change_id))
    stored = {(r.label, r.id): r.asDict() for r in plans.stored_graph(spark, tables).vertices.collect()}
    props = ["year", "month", "day", "num_claims", "assignee"]
    changes = {r.change_id: r for r in spark.read.parquet(f"{tables}/edge_changes.parquet").collect()}
    found = plans.edge_changes_as_of(spark, tables).collect()
    assert sorted(r.change_id for r in found) == sorted(changes)

    def state(label, id, at):
        now = stored.get((label, id))
        now = now and {p: now[p] for p in props}
        for r in log:
            if (r.label, r.id) != (label, id) or r.changed_at > at or label is None or id is None:
                continue
            if r.action == "add" and now is None:
                now = {p: r[p] for p in props}
            elif r.action == "delete":
                now = None
            elif r.action == "update" and now is not None:
                now = {p: now[p] if r[p] is None else r[p] for p in props}
            elif r.action == "drop" and now is not None:
                now = {p: None if p in (r.props or []) else now[p] for p in props}
        return [now is not None, *((now or {}).get(p) for p in props)]

    for r in found:
        given = changes[r.change_id]
        want = state(given.src_label, given.src_id, given.changed_at) + state(given.dst_label, given.dst_id, given.changed_at)
        assert (r.changed_at, r.action, list(r)[3:]) == (given.changed_at, given.action, want)


def test_owner_alerts_survive_restarts(spark, scratch):
    # Made-up grants: one a week for six weeks, then four at once, one of which arrives later.
    def row(id, date, file, kind="utility"):
        return (id, kind, "", "US", date, "text", "title", "B2", "1", f"ipg{file}.xml", "0")

    weeks = [("2010-01-05", "100105"), ("2010-01-12", "100112"), ("2010-01-19", "100119"), ("2010-01-26", "100126"), ("2010-02-02", "100202"), ("2010-02-09", "100209")]
    deliveries = [
        [row(f"p{k}", date, file) for k, (date, file) in enumerate(weeks)],
        [row(f"q{k}", "2010-02-16", "100216") for k in range(3)] + [row("q1", "2010-02-16", "100216"), row("bad", "2010-02-30", "100216")],
        [row("q3", "2010-02-16", "100302"), row("q2", "2010-02-16", "100302"), row("late", "2010-01-05", "100302")],
        [row("d", "2010-04-06", "100406", "design")],
    ]
    links = spark.createDataFrame([(x, o) for x in ["q0", "q1", "q2", "q3", "late", *(f"p{k}" for k in range(6))] for o in ("o1", "o1", None)], "patent_id string, assignee_id string")
    columns = "id type number country date abstract title kind num_claims filename withdrawn".split()
    seen = []
    for rows in deliveries:
        spark.createDataFrame(rows, columns).coalesce(1).write.mode("append").option("sep", "\t").option("header", True).csv(f"{scratch}/in")
        owner_alerts.raise_owner_alerts(spark, f"{scratch}/in", links, f"{scratch}/alerts", f"{scratch}/late", f"{scratch}/state")
        seen.append([(r.assignee_id, str(r.date), r.grants, r.earlier) for r in owner_alerts.read_alerts(spark, f"{scratch}/alerts").collect()])
    assert seen == [[], [], [], [("o1", "2010-02-16", 4, 6)]]
    assert [r.id for r in spark.read.parquet(f"{scratch}/late").collect()] == ["late"]


def test_owner_links_are_read_once_for_all_batches(spark, scratch):
    # Made-up grants: the first batch has the file, the second one only judges the dates that have passed.
    read = spark.sparkContext.accumulator(0)

    def passed(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    columns = "id type number country date abstract title kind num_claims filename withdrawn".split()
    rows = [(f"p{k}", "utility", "", "US", "2010-01-05", "text", "title", "B2", "1", "ipg100105.xml", "0") for k in range(3)]
    spark.createDataFrame(rows, columns).coalesce(1).write.option("sep", "\t").option("header", True).csv(f"{scratch}/in")
    links = spark.createDataFrame([(f"p{k}", "o1") for k in range(3)], "patent_id string, assignee_id string")
    owner_alerts.raise_owner_alerts(spark, f"{scratch}/in", links.mapInArrow(passed, links.schema), f"{scratch}/alerts", f"{scratch}/late", f"{scratch}/state")
    assert read.value == 3


def test_owners_without_alerts_give_no_frames():
    class State:
        exists = False

        def getCurrentWatermarkMs(self):
            return 200 * owner_alerts.DAY_MS

        def update(self, value):
            self.value = value

        def setTimeoutTimestamp(self, at):
            self.at = at

    def judged(*patents):
        return list(owner_alerts.judge_owner(("a",), iter([pd.DataFrame(patents, columns=["day", "id"])]), State()))

    assert judged((190, "1"), (190, "2"), (210, "3")) == []
    (found,) = judged((190, "1"), (190, "2"), (190, "2"), (190, "3"), (191, "4"))
    assert found.values.tolist() == [["a", 190, 3, 0]]


def test_components_stop_without_a_round_that_changes_nothing(spark, monkeypatch):
    kept = []
    monkeypatch.setattr(components, "cut_lineage", lambda df: kept.append(cut_lineage(df)) or kept[-1])
    links = spark.createDataFrame([(1, 2), (1, 3), (4, 1), (7, 8), (8, 8), (9, None)], "a long, b long")
    found = {r.node: r.component for r in components.connected_components(links).collect()}
    assert found == {1: 1, 2: 1, 3: 1, 4: 1, 7: 7, 8: 7}
    assert len(kept) == 2  # the links and one round
