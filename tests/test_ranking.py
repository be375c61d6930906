"""Numbering within groups is exact even when one group holds most rows as copies."""

from __future__ import annotations

from collections import defaultdict

from grantgraph.operators.ranking import number_within_groups, top_k_per_group
from pyspark.sql import functions as F


def test_numbering_matches_brute_force(spark):
    # Made-up rows: group "hot" holds many copies of a few values, others are small.
    rows = [("hot", i % 3) for i in range(3000)] + [("a", 5), ("a", None), ("a", 1), ("b", 7)]
    df = spark.createDataFrame(rows, "g string, v int").repartition(5)
    got = number_within_groups(df, ["g"], ["v"], "n").collect()
    by_group = defaultdict(list)
    for r in got:
        by_group[r["g"]].append((r["n"], r["v"]))
    for g, items in by_group.items():
        items.sort()
        assert [n for n, _ in items] == list(range(1, len(items) + 1))
        values = [v for _, v in items]
        assert values == sorted(values, key=lambda x: (x is not None, x))


def test_top_k_per_group_plans_a_partial_limit(spark):
    df = spark.range(0, 1000).select((F.col("id") % 3).alias("g"), F.col("id").alias("v"))
    out = top_k_per_group(df, ["g"], [F.desc("v")], 2)
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan
    assert sorted((r["g"], r["v"]) for r in out.collect()) == [(0, 996), (0, 999), (1, 994), (1, 997), (2, 995), (2, 998)]
