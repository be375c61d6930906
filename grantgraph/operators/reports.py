"""Trend and owner reports over clean patents and clean links.

All counts are ``groupBy().count()`` with map-side partial aggregation, so a hub owner
holding a large share of links costs one partial row per task, not a hot reducer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from grantgraph.functions.fields import year_month_key
from grantgraph.operators.ranking import top_k, top_k_per_group


def links_with_names(links: DataFrame, owners: DataFrame) -> DataFrame:
    """Each link with its owner's display name; links to NULL or unknown owners drop out.

    Extra link columns (such as the patent's ``year``) are carried along.
    """
    names = owners.select(F.col("id").alias("_owner_id"), "assignee")
    extra = [c for c in links.columns if c not in ("patent_id", "assignee_id")]
    return links.join(names, links["assignee_id"] == names["_owner_id"], "inner").select(
        "patent_id", "assignee_id", "assignee", *extra
    )


def owner_link_counts(links: DataFrame, owners: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Links per exact owner name (and per ``by`` columns such as ``year``), counted before
    the names are attached.

    Links are first counted per owner id, so a hub owner holding a large share of all links
    reaches the name join as one row (per ``by`` value) instead of as all its links; ids
    that share a name are then summed. NULL and unknown owner ids drop out at the join.
    Also returns ``ids``: the ids merged into each name.
    """
    per_id = links.where(F.col("assignee_id").isNotNull()).groupBy("assignee_id", *by).agg(
        F.count(F.lit(1)).alias("_n")
    )
    names = owners.select(F.col("id").alias("_owner_id"), "assignee")
    named = per_id.join(names, per_id["assignee_id"] == names["_owner_id"], "inner")
    return named.groupBy("assignee", *by).agg(
        F.sum("_n").cast("bigint").alias("count"), F.count(F.lit(1)).alias("ids")
    )


def count_by_year(clean: DataFrame) -> DataFrame:
    """Clean patent rows per year text."""
    return clean.groupBy("year").count()


def count_by_month(clean: DataFrame) -> DataFrame:
    """Clean patent rows per (year, month) text."""
    return clean.groupBy("year", "month").count()


def count_by_assignee(named_links: DataFrame) -> DataFrame:
    """Link rows per exact owner name; NULL is one group and equal names merge."""
    return named_links.groupBy("assignee").count()


def year_trend(clean: DataFrame) -> DataFrame:
    """Clean patents per year, ascending by year text; absent years have no row."""
    return count_by_year(clean).orderBy("year")


def month_trend(clean: DataFrame) -> DataFrame:
    """Clean patents per (year, month), keyed YYYYMM and ascending."""
    return (
        count_by_month(clean)
        .select(year_month_key("year", "month").alias("year_month"), "count")
        .orderBy("year_month")
    )


def top_assignees(counts: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` names with most links; ties by name ascending, NULL last. ``counts`` has
    ``assignee, count`` (from ``owner_link_counts`` or ``count_by_assignee``)."""
    return top_k(counts.select("assignee", "count"), [F.desc("count"), F.asc_nulls_last("assignee")], k)


def top_assignees_by_year(counts: DataFrame, k: int = 10) -> DataFrame:
    """Per year, the ``k`` names with most links. ``counts`` has ``assignee, year, count``."""
    ranked = top_k_per_group(
        counts, ["year"], [F.desc("count"), F.asc_nulls_last("assignee")], k
    )
    return ranked.select("year", F.col("rank").cast("int").alias("rank"), "assignee", "count")


def co_assignee_pairs(named_links: DataFrame) -> DataFrame:
    """Unordered pairs of different names holding links to one patent, with shared patents.

    Links are first reduced to distinct (patent, name), so repeated links and repeated
    patent rows add nothing; the self-join then only pairs the few owners of each patent.
    """
    owners = (
        named_links.where(F.col("assignee").isNotNull())
        .select("patent_id", "assignee")
        .distinct()
    )
    a = owners.select("patent_id", F.col("assignee").alias("name_a"))
    b = owners.select(F.col("patent_id").alias("_pid"), F.col("assignee").alias("name_b"))
    pairs = a.join(b, (a["patent_id"] == b["_pid"]) & (a["name_a"] < b["name_b"]))
    return pairs.groupBy("name_a", "name_b").agg(F.count(F.lit(1)).alias("patents"))


def top_terms_by_year(words_by_year: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most frequent words of each year, ties by word ascending."""
    counts = (
        words_by_year.select("year", F.explode("words").alias("term"))
        .groupBy("year", "term")
        .count()
    )
    ranked = top_k_per_group(counts, ["year"], [F.desc("count"), F.asc("term")], k)
    return ranked.select("year", F.col("rank").cast("int").alias("rank"), "term", "count")


def name_key(organization: str = "organization"):
    """Normal form of an organization name for spotting variants.

    Lower-cased with full Unicode case mapping, commas and periods removed, outer white
    space removed and inner runs of white space collapsed to one space. Accents stay.
    """
    lowered = F.lower(F.col(organization))
    no_punct = F.regexp_replace(lowered, r"[,.]", "")
    collapsed = F.regexp_replace(no_punct, r"(?U)\s+", " ")
    return F.regexp_replace(collapsed, r"(?U)^\s+|\s+$", "")


def assignee_name_variants(assignees: DataFrame) -> DataFrame:
    """Normal name forms held by two or more distinct ids, with id and spelling counts."""
    keyed = assignees.where(F.col("organization").isNotNull()).select(
        name_key().alias("name_key"), "id", "organization"
    )
    return (
        keyed.groupBy("name_key")
        .agg(
            F.count_distinct("id").alias("ids"),
            F.count_distinct("organization").alias("spellings"),
        )
        .where(F.col("ids") >= 2)
    )


def feed_lateness(patents: DataFrame, late_days: int = 7) -> DataFrame:
    """Per weekly file: rows, rows whose grant date lies more than ``late_days`` before the
    file's own date (late deliveries), and the largest lag in days.

    The file date comes from the name ``ipgYYMMDD.xml``; grant dates that are not real
    calendar dates ('2009-02-30') have no lag and are never late.
    """
    file_date = F.try_to_timestamp(
        F.concat(F.lit("20"), F.regexp_extract("filename", r"^ipg(\d{6})", 1)), F.lit("yyyyMMdd")
    ).cast("date")
    grant = F.try_to_timestamp(F.substring("date", 1, 10), F.lit("yyyy-MM-dd")).cast("date")
    lag = F.datediff(file_date, grant)
    return (
        patents.select("filename", file_date.alias("file_date"), lag.alias("lag"))
        .groupBy("filename", "file_date")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count(F.when(F.col("lag") > late_days, 1)).alias("late_rows"),
            F.max("lag").cast("int").alias("max_lag_days"),
        )
    )


def top_names_merged(counts: DataFrame, k: int = 10) -> DataFrame:
    """Owner names merged by their normal form: links, distinct owner ids and spellings per
    form, the ``k`` forms with most links (ties by form), with ``rank``. ``counts`` has
    ``assignee, count, ids`` per exact name (``owner_link_counts``)."""
    keyed = counts.where(F.col("assignee").isNotNull()).select(
        name_key("assignee").alias("name_key"), "assignee", "count", "ids"
    )
    counts = keyed.groupBy("name_key").agg(
        F.sum("count").cast("bigint").alias("count"),
        F.sum("ids").cast("bigint").alias("ids"),
        F.count(F.lit(1)).alias("spellings"),
    )
    top = top_k(counts, [F.desc("count"), F.asc("name_key")], k)
    # only the k rows of the top-k reach the un-partitioned ranking window
    rank = F.row_number().over(Window.orderBy(F.desc("count"), F.asc("name_key")))
    return top.select(rank.cast("int").alias("rank"), "name_key", "count", "ids", "spellings")


def delivery_duplicates(patents: DataFrame) -> DataFrame:
    """Per weekly file: ``rows``, ``repeats`` (rows identical to another row of the same file,
    counting every copy after the first) and ``corrections`` (distinct rows whose patent id
    was already delivered in an earlier file).

    Rows are compared by a SHA-256 digest of their JSON form (NULL and empty text differ),
    so the repeat count shuffles ids, file names and digests instead of whole abstracts.
    Corrections compare each id's versions with the id's first file, found by a keyed
    ``min`` (combined map-side).
    """
    digest = F.sha2(F.to_json(F.struct(*patents.columns)), 256)
    copies = patents.groupBy("id", "filename", digest.alias("_row")).agg(
        F.count(F.lit(1)).alias("_copies")
    )
    first = patents.groupBy(F.col("id").alias("_fid")).agg(F.min("filename").alias("_first"))
    versions = copies.join(first, copies["id"].eqNullSafe(first["_fid"]), "left")
    return versions.groupBy("filename").agg(
        F.sum("_copies").cast("bigint").alias("rows"),
        F.sum(F.col("_copies") - 1).cast("bigint").alias("repeats"),
        F.count(F.when(F.col("filename") > F.col("_first"), 1)).cast("bigint").alias("corrections"),
    )


def claims_by_year(clean: DataFrame) -> DataFrame:
    """``year, count, mean, q1, median, q3`` of ``num_claims``; text that isn't 1 to 9 digits is left out.

    Quartiles are exact: each task counts its distinct values, which are few.
    """
    claims = F.when(F.col("num_claims").rlike(r"\A[0-9]{1,9}\z"), F.col("num_claims").cast("int"))
    found = clean.select("year", claims.alias("n")).groupBy("year").agg(
        F.count("n").alias("count"), F.avg("n").alias("mean"), F.percentile("n", F.array(*map(F.lit, (0.25, 0.5, 0.75)))).alias("q")
    )
    return found.select("year", "count", "mean", *[F.get("q", i).alias(x) for i, x in enumerate(("q1", "median", "q3"))])
