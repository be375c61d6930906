"""Approximate aggregates meet their stated error bounds."""

from __future__ import annotations

from pyspark.sql import functions as F

from grantgraph.operators.sketches import approx_distinct_by, frequent_values
from grantgraph.plans import patents


def test_frequent_values_of_skewed_rows(spark):
    # Made-up skewed values: one value holds a third of all rows, then a long tail and NULLs.
    values = ["hot"] * 3000 + [f"v{i % 700}" for i in range(6000)] + [None] * 150
    df = spark.createDataFrame([(v,) for v in values], "name string").repartition(7)
    assert {r["name"]: r["estimate"] for r in frequent_values(df, "name", 0.01).collect()} == {"hot": 3000, None: 150}
    assert frequent_values(df.limit(0), "name").count() == 0


def test_frequent_values_bounds(spark, data_dir):
    named = patents._named_links(spark, f"{data_dir}/sf0.01")
    exact = {r["assignee"]: r["count"] for r in named.groupBy("assignee").count().collect()}
    n = sum(exact.values())
    got = {r["assignee"]: r["estimate"] for r in frequent_values(named, "assignee", 0.01).collect()}
    for name, c in exact.items():
        if c >= 0.01 * n:
            assert name in got
        if c < 0.005 * n:
            assert name not in got
    for name, e in got.items():
        assert abs(e - exact[name]) <= 0.001 * n


def test_approx_distinct_within_five_percent(spark, data_dir):
    df = spark.range(0, 50000).select((F.col("id") % 7).alias("g"), (F.col("id") % 9000).cast("string").alias("v"))
    exact = {r["g"]: r["n"] for r in df.groupBy("g").agg(F.count_distinct("v").alias("n")).collect()}
    for r in approx_distinct_by(df, ["g"], "v", 0.01).collect():
        assert abs(r["distinct"] - exact[r["g"]]) <= 0.05 * exact[r["g"]]
