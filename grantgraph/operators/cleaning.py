"""Cleaning of raw patents, owners and ownership links.

A clean patent row is a raw row (repeats kept) of one patent type (exactly 'utility' by
default; case and blanks count), with a title and an abstract, whose date splits on '-'
into at least three parts, the first of which is greater than a cutoff year *as text*.
Year, month and day are those parts, unparsed. All filters are row-local, so cleaning
never shuffles and Catalyst pushes the type filter into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grantgraph.functions.fields import assignee_name, date_parts
from grantgraph.functions.text import content_words

CLEAN_PATENT_COLUMNS = ("id", "year", "month", "day")


def clean_patent_condition(
    patent_type: str = "utility", after_year: str = "2007"
) -> Column:
    """The cleaning rule as one predicate over raw columns."""
    parts = date_parts("date")
    return (
        (F.col("type") == F.lit(patent_type))
        & F.col("abstract").isNotNull()
        & F.col("title").isNotNull()
        & (F.size(parts) >= 3)
        & (F.get(parts, 0) > F.lit(str(after_year)))
    )


def clean_patent_rows(
    patents: DataFrame,
    patent_type: str = "utility",
    after_year: str = "2007",
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """Clean patent rows as ``id, year, month, day`` plus any raw columns named in ``keep``.

    No de-duplication and no calendar check: '2009-02-30' is kept and a date
    '2012-05-08 00:00:00' gives day '08 00:00:00'. A NULL title or abstract drops the row
    before any tokenizing, so no text work is spent on rows that are thrown away.
    """
    parts = date_parts("date")
    return patents.where(clean_patent_condition(patent_type, after_year)).select(
        "id",
        F.get(parts, 0).alias("year"),
        F.get(parts, 1).alias("month"),
        F.get(parts, 2).alias("day"),
        *keep,
    )


def clean_patents(
    patents: DataFrame,
    patent_type: str = "utility",
    after_year: str = "2007",
    with_words: bool = False,
) -> DataFrame:
    """Clean patents ``id, year, month, day``, optionally with their content ``words``."""
    if not with_words:
        return clean_patent_rows(patents, patent_type, after_year)
    rows = clean_patent_rows(patents, patent_type, after_year, keep=("title", "abstract"))
    return rows.select(*CLEAN_PATENT_COLUMNS, content_words("title", "abstract").alias("words"))


def clean_assignees(assignees: DataFrame) -> DataFrame:
    """Every owner id with its display name ``assignee``; nothing is filtered or normalised."""
    return assignees.select("id", assignee_name().alias("assignee"))


def clean_links(links: DataFrame, clean: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Links whose patent is a clean row, once per such row; repeats and unknown owners kept.

    An inner equi-join, not a semi-join: a patent id with two clean rows doubles its
    links, as the cleaning rule requires. ``keep`` names clean-row columns (e.g. ``year``)
    that each link takes from its row. Spark picks broadcast or sort-merge from sizes.
    """
    ids = clean.select(F.col("id").alias("_clean_id"), *keep)
    return links.join(ids, links["patent_id"] == ids["_clean_id"], "inner").select(
        "patent_id", "assignee_id", *keep
    )


REJECT_REASONS = ("type", "no_abstract", "no_title", "no_date", "short_date", "before_cutoff")


def reject_reason(patent_type: str = "utility", after_year: str = "2007") -> Column:
    """The first cleaning test a raw row fails, or NULL for a clean row."""
    parts = date_parts("date")
    return (
        F.when(F.col("type").isNull() | (F.col("type") != F.lit(patent_type)), "type")
        .when(F.col("abstract").isNull(), "no_abstract")
        .when(F.col("title").isNull(), "no_title")
        .when(F.col("date").isNull(), "no_date")
        .when(F.size(parts) < 3, "short_date")
        .when(~(F.get(parts, 0) > F.lit(str(after_year))), "before_cutoff")
    )


def quarantine_patents(
    patents: DataFrame, patent_type: str = "utility", after_year: str = "2007"
) -> DataFrame:
    """Every raw row that is not clean, with ``id, filename, reason`` (first failed test)."""
    return (
        patents.select("id", "filename", reject_reason(patent_type, after_year).alias("reason"))
        .where(F.col("reason").isNotNull())
    )


LINK_REASONS = ("no_owner", "unknown_owner", "unknown_patent", "rejected_patent", "outside_years")


def checked_links(
    links: DataFrame, patents: DataFrame, assignees: DataFrame, first_year: int, last_year: int
) -> DataFrame:
    """Every raw link with the first reason why it can't become an ownership edge, or NULL.

    Patents are first reduced to two flags per id, so repeated versions never multiply links.
    """
    clean = F.coalesce(clean_patent_condition(), F.lit(False))
    year = F.get(date_parts("date"), 0).try_cast("int")
    inside = F.coalesce(clean & year.between(first_year, last_year), F.lit(False))
    known = patents.groupBy(F.col("id").alias("patent_id")).agg(F.max(clean).alias("clean"), F.max(inside).alias("inside"))
    owners = assignees.select(F.col("id").alias("assignee_id")).distinct().withColumn("owner", F.lit(True))
    joined = links.select("patent_id", "assignee_id").join(owners, "assignee_id", "left").join(known, "patent_id", "left")
    failed = F.col("assignee_id").isNull(), F.col("owner").isNull(), F.col("clean").isNull(), ~F.col("clean"), ~F.col("inside")
    first = F.coalesce(*[F.when(test, reason) for test, reason in zip(failed, LINK_REASONS)])
    return joined.select("patent_id", "assignee_id", first.alias("reason"))


def latest_versions(patents: DataFrame, file_order: tuple[str, ...] = ()) -> DataFrame:
    """One row per patent id: the version from the greatest ``filename``.

    Among differing rows with that filename, the one stored last wins (``file_order``
    names columns giving the stored position, e.g. file path and row index). Done as one
    ``max_by`` aggregation, so a much-repeated id is combined map-side and never lands
    whole in one task.
    """
    cols = patents.columns
    order = F.struct(F.col("filename"), *[F.col(c) for c in file_order])
    return (
        patents.groupBy("id")
        .agg(F.max_by(F.struct(*[F.col(c) for c in cols]), order).alias("_row"))
        .select(*[F.col("_row")[c].alias(c) for c in cols])
    )
