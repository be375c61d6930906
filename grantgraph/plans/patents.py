"""Patent cleaning and reporting jobs over the raw patent, owner and link tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grantgraph.functions.text import array_to_string, remove_stop_words, tokenize
from grantgraph.operators import bursts, cleaning, owner_summary, reports, search, topics
from grantgraph.operators.sketches import approx_distinct_by, frequent_values
from grantgraph.operators.terms import (
    latest_clean_documents,
    latest_patents,
    similar_documents,
    term_weights,
    word_vectors,
)
from grantgraph.session import cut_lineage, new_work_path
from grantgraph.sources.delimited import scan_csv, scan_row_range, sink_csv, text_schema
from grantgraph.sources.tables import read_table

GRAPH_FIRST_YEAR = 2008
GRAPH_LAST_YEAR = 2017


def _clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.clean_patents(read_table(spark, tables_dir, "patent"))


def _named_links(spark: SparkSession, tables_dir: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """Clean links with owner names; ``keep=("year",)`` adds each link's patent year."""
    clean = _clean(spark, tables_dir)
    links = cleaning.clean_links(read_table(spark, tables_dir, "patent_assignee"), clean, keep)
    owners = cleaning.clean_assignees(read_table(spark, tables_dir, "assignee"))
    return reports.links_with_names(links, owners)


def _owner_counts(spark: SparkSession, tables_dir: str, by: tuple[str, ...] = ()) -> DataFrame:
    """Links of clean patents per exact owner name (and ``by``), pre-counted per owner id."""
    clean = _clean(spark, tables_dir)
    links = cleaning.clean_links(read_table(spark, tables_dir, "patent_assignee"), clean, by)
    owners = cleaning.clean_assignees(read_table(spark, tables_dir, "assignee"))
    return reports.owner_link_counts(links, owners, by)


def clean_patents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recent utility patents with title and abstract: ``id, year, month, day`` as text."""
    return _clean(spark, tables_dir)


def clean_assignees(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every owner id with its display name."""
    return cleaning.clean_assignees(read_table(spark, tables_dir, "assignee"))


def clean_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ownership links of clean patents."""
    return cleaning.clean_links(
        read_table(spark, tables_dir, "patent_assignee"), _clean(spark, tables_dir)
    )


def patent_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean patents with their lower-cased content words (stop words removed)."""
    return cleaning.clean_patents(read_table(spark, tables_dir, "patent"), with_words=True)


def patent_tokens_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word lists of clean patents rendered as '[a b c]' and written as headed CSV."""
    tokens = patent_tokens(spark, tables_dir)
    rendered = tokens.select("id", array_to_string("words").alias("words_text"))
    out = new_work_path(spark, "patent_tokens_text")
    sink_csv(rendered, out)
    return scan_csv(spark, out, schema=text_schema(["id", "words_text"]))


def write_patents_by_year(clean: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Store clean patents partitioned by year text, one folder per year."""
    clean.write.mode(mode).partitionBy("year").parquet(path)


def read_patents_in_years(
    spark: SparkSession, path: str, first: int = GRAPH_FIRST_YEAR, last: int = GRAPH_LAST_YEAR
) -> DataFrame:
    """Read only the year partitions in ``[first, last]``; non-integer years are outside.

    The year is declared as text so that partition values are never re-typed, and the
    filter touches only the partition column, so Spark prunes the other folders.
    """
    schema = "id string, month string, day string, year string"
    df = spark.read.schema(schema).option("basePath", path).parquet(path)
    return df.where(F.col("year").try_cast("int").between(first, last)).select(
        "id", "year", "month", "day"
    )


def patents_in_year_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean patents stored by year and read back for the graph's years only."""
    out = new_work_path(spark, "patents_by_year")
    write_patents_by_year(_clean(spark, tables_dir), out)
    return read_patents_in_years(spark, out)


def links_with_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean links with their owner's display name; unknown owners drop out."""
    return _named_links(spark, tables_dir)


def count_by_assignee(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links to clean patents per exact owner name, for every name."""
    return _owner_counts(spark, tables_dir).select("assignee", "count")


def top_assignees(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten owner names with the most links to clean patents."""
    return reports.top_assignees(_owner_counts(spark, tables_dir), 10)


def year_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean patents per grant year, in year order."""
    return reports.year_trend(_clean(spark, tables_dir))


def month_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean patents per grant month, keyed YYYYMM, in time order."""
    return reports.month_trend(_clean(spark, tables_dir))


def top_assignees_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each grant year, the ten owner names with the most links, ranked."""
    return reports.top_assignees_by_year(_owner_counts(spark, tables_dir, ("year",)), 10)


def assignee_year_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links per (exact owner name, grant year), for owner trend lines."""
    return _owner_counts(spark, tables_dir, ("year",)).select("assignee", "year", "count")


def co_assignee_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of owner names sharing clean patents, with the number shared."""
    clean = _clean(spark, tables_dir)
    links = cleaning.clean_links(read_table(spark, tables_dir, "patent_assignee"), clean).distinct()
    owners = cleaning.clean_assignees(read_table(spark, tables_dir, "assignee"))
    return reports.co_assignee_pairs(reports.links_with_names(links, owners))


def top_terms_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each grant year, the twenty most frequent content words, ranked."""
    tokens = patent_tokens(spark, tables_dir)
    return reports.top_terms_by_year(tokens, 20)


def assignee_name_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Organization name forms written differently or held by several ids."""
    return reports.assignee_name_variants(read_table(spark, tables_dir, "assignee"))


def validate_patents_job(
    patents: DataFrame, out_dir: str, patent_type: str = "utility", after_year: str = "2007"
) -> dict[str, str]:
    """Split raw rows into a quarantine table (with the first failed test) and clean rows.

    Writes ``quarantine``, ``clean`` and ``reasons`` (rows per reason) under ``out_dir``.
    The raw table is scanned once per output; each output is a plain projection and filter.
    """
    out = out_dir.rstrip("/")
    paths = {k: f"{out}/{k}" for k in ("quarantine", "clean", "reasons")}
    quarantined = cleaning.quarantine_patents(patents, patent_type, after_year)
    quarantined.write.parquet(paths["quarantine"])
    cleaning.clean_patents(patents, patent_type, after_year).write.parquet(paths["clean"])
    spark = patents.sparkSession
    spark.read.parquet(paths["quarantine"]).groupBy("reason").count().write.parquet(
        paths["reasons"]
    )
    return paths


def validate_raw_patents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw patent row the cleaning rule rejects, with the first reason it fails."""
    paths = validate_patents_job(
        read_table(spark, tables_dir, "patent"), new_work_path(spark, "validate")
    )
    return spark.read.parquet(paths["quarantine"])


def dedupe_raw_patents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One version per patent id: the one from the latest weekly file, stored last on ties."""
    raw = read_table(spark, tables_dir, "patent")
    positioned = raw.select(
        "*",
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.row_index").alias("_pos"),
    )
    latest = cleaning.latest_versions(positioned, file_order=("_file", "_pos"))
    return latest.select(*raw.columns)


def approx_top_assignees(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Owner names with at least 1% of the named links, from a bounded-memory summary."""
    return frequent_values(_named_links(spark, tables_dir), "assignee", phi=0.01)


def approx_distinct_owners_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate number of distinct owner ids linked to clean patents, per year."""
    links = cleaning.clean_links(
        read_table(spark, tables_dir, "patent_assignee"), _clean(spark, tables_dir), ("year",)
    )
    return approx_distinct_by(links, ["year"], "assignee_id", 0.01).select(
        "year", F.col("distinct").alias("owners")
    )


def patent_term_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """TF-IDF weight of every term of every latest clean patent version."""
    return term_weights(latest_clean_documents(read_table(spark, tables_dir, "patent")))


def patent_word_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A word embedding learned from the content words of clean patents."""
    return word_vectors(patent_tokens(spark, tables_dir).select("words"))


def patent_row_range(spark: SparkSession, tables_dir: str, start: int = 100, end: int = 150) -> DataFrame:
    """Raw patent rows numbered 100 to 149 within their file, with ``row_number``."""
    return scan_row_range(read_table(spark, tables_dir, "patent"), start, end)


def similar_patents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each clean patent's ten most similar patents by TF-IDF cosine."""
    weights = term_weights(latest_clean_documents(read_table(spark, tables_dir, "patent")))
    return similar_documents(weights, k=10)


def late_patent_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per weekly file, how many rows arrived more than a week after their grant date."""
    return reports.feed_lateness(read_table(spark, tables_dir, "patent"), 7)


def top_assignees_merged(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten owners with most links after merging spelling variants of one name."""
    return reports.top_names_merged(_owner_counts(spark, tables_dir), 10)


def duplicate_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per weekly file, rows delivered twice and rows correcting an earlier delivery."""
    return reports.delivery_duplicates(read_table(spark, tables_dir, "patent"))


def validate_links_job(checked: DataFrame, out_dir: str) -> dict[str, str]:
    """Write links with a reason to ``quarantine``, the others to ``accepted``, and counts to ``reasons``."""
    paths = {name: f"{out_dir.rstrip('/')}/{name}" for name in ("quarantine", "accepted", "reasons")}
    checked = cut_lineage(checked)
    rejected = checked.where(F.col("reason").isNotNull())
    rejected.write.parquet(paths["quarantine"])
    checked.where(F.col("reason").isNull()).drop("reason").write.parquet(paths["accepted"])
    rejected.groupBy("reason").count().write.parquet(paths["reasons"])
    return paths


def validate_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw ownership link that the graph load would drop, with the first reason."""
    links, patents, owners = (read_table(spark, tables_dir, t) for t in ("patent_assignee", "patent", "assignee"))
    checked = cleaning.checked_links(links, patents, owners, GRAPH_FIRST_YEAR, GRAPH_LAST_YEAR)
    return spark.read.parquet(validate_links_job(checked, new_work_path(spark, "links"))["quarantine"])


def claims_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, mean and quartiles of the number of claims of clean patents, per grant year."""
    return reports.claims_by_year(cleaning.clean_patent_rows(read_table(spark, tables_dir, "patent"), keep=("num_claims",)))


def patent_topics(spark: SparkSession, tables_dir: str, count: int = 20) -> DataFrame:
    """The topic of each clean patent by its term weights; the topics' heaviest terms are written too."""
    return patent_topics_job(read_table(spark, tables_dir, "patent"), new_work_path(spark, "topics"), count)


def patent_topics_job(patents: DataFrame, out_dir: str, count: int = 20) -> DataFrame:
    """Write ``topics`` (``id, topic``) and ``terms`` (each topic's ten heaviest terms) under ``out_dir``.

    Returns the stored topics. Documents without a positive term weight have a NULL topic.
    """
    docs = cut_lineage(latest_clean_documents(patents).select("id", "words"))
    found, centres = topics.find_topics(term_weights(docs), count)
    paths = [f"{out_dir.rstrip('/')}/{name}" for name in ("topics", "terms")]
    docs.select("id").join(found, "id", "left").write.parquet(paths[0])
    topics.heaviest_terms(centres, 10).write.parquet(paths[1])
    return patents.sparkSession.read.schema("id string, topic int").parquet(paths[0])


def search_patents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten clean patents that best match the title of each patent in the key table, by an index.

    The index is written to a new folder; ``operators.search.search`` answers later searches from it.
    """
    patents = read_table(spark, tables_dir, "patent")
    index = new_work_path(spark, "search_index")
    search.write_search_index(latest_clean_documents(patents), index)
    keys = read_table(spark, tables_dir, "graph_keys").select("id").distinct()
    titles = latest_patents(patents.join(keys, patents["id"] == keys["id"], "left_semi"))
    words = remove_stop_words(tokenize("title"))
    return search.search(spark, index, titles.select(F.col("id").alias("query_id"), words.alias("words")))


def term_bursts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each word, the runs of years in which markedly more clean patents used it than usual."""
    return bursts.term_bursts(latest_clean_documents(read_table(spark, tables_dir, "patent")))


def owner_grant_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links, patents and owners by week, month, year and kind of owner, from a stored weekly summary."""
    parts = ("year", "month", "day")
    links = cleaning.clean_links(read_table(spark, tables_dir, "patent_assignee"), _clean(spark, tables_dir), parts)
    out = new_work_path(spark, "weekly_summary")
    owner_summary.add_weeks(links, read_table(spark, tables_dir, "assignee"), out)
    return owner_summary.grant_report(spark, out)
