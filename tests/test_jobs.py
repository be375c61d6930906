"""File-to-file jobs: cleaning writes three headed tables and replaces earlier output;
reports read them back; validation writes quarantine, clean rows and reason counts."""

from __future__ import annotations

import glob

from grantgraph.plans import jobs, patents
from tests.test_patents_small import tables


def test_validation_job_outputs(spark, data_dir, scratch):
    raw = spark.read.parquet(f"{data_dir}/odd/patent.parquet")
    paths = patents.validate_patents_job(raw, f"{scratch}/v")
    quarantine = spark.read.parquet(paths["quarantine"])
    clean = spark.read.parquet(paths["clean"])
    reasons = {r["reason"]: r["count"] for r in spark.read.parquet(paths["reasons"]).collect()}
    assert quarantine.count() + clean.count() == raw.count()
    assert reasons == {r["reason"]: r["count"] for r in quarantine.groupBy("reason").count().collect()}
