"""Grants by period and kind of owner, kept as weekly summaries that can be added up.

A weekly summary holds exact numbers of links and sketches of the distinct patents and owners.
Months, years and subtotals come from merging summaries, so old patents are never read again, and
a new delivery only appends its own weeks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SKETCH_BITS = 14  # an error of 0.8% on average
PERIOD = ["year", "month", "day"]


def weekly_summary(links: DataFrame, owners: DataFrame) -> DataFrame:
    """``year, month, day, kind, links, patents, owners`` for clean links with the date parts of their patent.

    ``links`` has ``patent_id, assignee_id, year, month, day``; ``kind`` is the ``type`` of the owner in
    ``owners``, and links to unknown owners drop out. ``patents`` and ``owners`` are sketches.
    """
    kinds = owners.select(F.col("id").alias("assignee_id"), F.col("type").alias("kind"))
    return links.join(kinds, "assignee_id").groupBy(*PERIOD, "kind").agg(
        F.count(F.lit(1)).alias("links"),
        F.hll_sketch_agg("patent_id", SKETCH_BITS).alias("patents"), F.hll_sketch_agg("assignee_id", SKETCH_BITS).alias("owners"),
    )


def add_weeks(links: DataFrame, owners: DataFrame, path: str) -> None:
    """Append the weekly summary of newly delivered ``links`` to the table in ``path``.

    Links that were summarized before must not be given again; late links of an old week may.
    """
    weekly_summary(links, owners).write.mode("append").parquet(path)


def grant_report(spark: SparkSession, path: str) -> DataFrame:
    """``level, period, all_kinds, kind, links, patents, owners`` from the weekly summaries in ``path``.

    Levels are week, month, year and all. Rows with ``all_kinds`` count all kinds of owners together.
    """
    weekly = spark.read.parquet(path)
    levels = [("week", F.concat_ws("-", *PERIOD)), ("month", F.concat_ws("-", *PERIOD[:2])), ("year", F.col("year")), ("all", F.lit("all"))]
    levels = F.array(*[F.struct(F.lit(level).alias("level"), period.alias("period")) for level, period in levels])
    kinds = F.array(F.struct(F.lit(False).alias("all_kinds"), "kind"), F.struct(F.lit(True).alias("all_kinds"), F.lit(None).cast("string").alias("kind")))
    parts = weekly.withColumn("of", F.explode(kinds)).select("links", "patents", "owners", "of.*", F.inline(levels))
    return parts.groupBy("level", "period", "all_kinds", "kind").agg(
        F.sum("links").alias("links"),
        F.hll_sketch_estimate(F.hll_union_agg("patents")).alias("patents"), F.hll_sketch_estimate(F.hll_union_agg("owners")).alias("owners"),
    )
