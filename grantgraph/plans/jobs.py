"""The file-to-file jobs: cleaning raw delimited files and the trend reports.

``sanitize`` reads the three raw tab-separated files by header name (all text), writes
clean patents, clean owners and clean links as headed CSV, and replaces earlier output.
``trend_reports`` reads those clean tables back and writes the yearly, monthly and
top-owner tables, each ordered as ranked.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grantgraph.operators import cleaning, reports
from grantgraph.sources.delimited import scan_csv, scan_tsv, sink_csv, text_schema


def sanitize(
    spark: SparkSession,
    patent_path: str,
    assignee_path: str,
    link_path: str,
    out_dir: str,
    mode: str = "overwrite",
    patent_type: str = "utility",
    after_year: str = "2007",
    line_breaks: bool = False,
) -> dict[str, str]:
    """Clean the raw files and write ``patents``, ``assignees`` and ``links`` under ``out_dir``.

    Clean patents are written once and read back for the link restriction, so the
    patent plan does not run twice. Set ``line_breaks`` if patent texts hold line breaks within
    quotes; each patent file is then read by one task.
    """
    out = out_dir.rstrip("/")
    paths = {k: f"{out}/{k}" for k in ("patents", "assignees", "links")}
    patents = scan_tsv(spark, patent_path, multi_line=line_breaks)
    owners = scan_tsv(spark, assignee_path)
    links = scan_tsv(spark, link_path)
    sink_csv(cleaning.clean_patents(patents, patent_type, after_year), paths["patents"], mode=mode)
    clean = read_clean_patents(spark, paths["patents"])
    sink_csv(
        cleaning.clean_assignees(owners).select("id", F.col("assignee").alias("name")),
        paths["assignees"],
        mode=mode,
    )
    sink_csv(cleaning.clean_links(links, clean), paths["links"], mode=mode)
    return paths


def read_clean_patents(spark: SparkSession, path: str) -> DataFrame:
    """Clean patents written by ``sanitize``: ``id, year, month, day`` as text."""
    return scan_csv(spark, path, schema=_text("id", "year", "month", "day"))


def read_clean_assignees(spark: SparkSession, path: str) -> DataFrame:
    """Clean owners written by ``sanitize``, with the name column read as ``assignee``."""
    return scan_csv(spark, path, schema=_text("id", "name")).select(
        "id", F.col("name").alias("assignee")
    )


def read_clean_links(spark: SparkSession, path: str) -> DataFrame:
    """Clean links written by ``sanitize``: ``patent_id, assignee_id``."""
    return scan_csv(spark, path, schema=_text("patent_id", "assignee_id"))


def _text(*cols):
    return text_schema(cols)


def trend_reports(
    spark: SparkSession, clean_dir: str, out_dir: str, k: int = 10, mode: str = "overwrite"
) -> dict[str, str]:
    """Write ``year``, ``month`` and ``assignee`` report tables from the clean tables."""
    src = clean_dir.rstrip("/")
    out = out_dir.rstrip("/")
    clean = read_clean_patents(spark, f"{src}/patents")
    owners = read_clean_assignees(spark, f"{src}/assignees")
    links = read_clean_links(spark, f"{src}/links")
    paths = {k_: f"{out}/{k_}" for k_ in ("year", "month", "assignee")}
    sink_csv(reports.year_trend(clean), paths["year"], mode=mode)
    sink_csv(reports.month_trend(clean), paths["month"], mode=mode)
    counts = reports.owner_link_counts(links, owners)
    sink_csv(reports.top_assignees(counts, k), paths["assignee"], mode=mode)
    return paths


def read_trend_reports(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    """All three reports as ``report, bucket, count``."""
    year = scan_csv(spark, paths["year"], schema=_text("year", "count"))
    month = scan_csv(spark, paths["month"], schema=_text("year_month", "count"))
    owner = scan_csv(spark, paths["assignee"], schema=_text("assignee", "count"))
    parts = [
        year.select(F.lit("year").alias("report"), F.col("year").alias("bucket"), "count"),
        month.select(F.lit("month").alias("report"), F.col("year_month").alias("bucket"), "count"),
        owner.select(F.lit("assignee").alias("report"), F.col("assignee").alias("bucket"), "count"),
    ]
    out = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return out.withColumn("count", F.col("count").cast("bigint"))
