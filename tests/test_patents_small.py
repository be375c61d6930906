"""Cleaning and reports on small hand-made patent tables with odd rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from grantgraph.functions.text import ENGLISH_STOP_WORDS, array_to_string
from grantgraph.operators import cleaning, reports
from grantgraph.plans.patent_graph import build_patent_graph_from

PATENT_COLUMNS = "id string, type string, date string, title string, abstract string, num_claims string, filename string"

# Made-up patent rows; each exercises one cleaning rule.
PATENTS = [
    ("P1", "utility", "2008-01-15", "Solar cell", "The cell's 3D layer is a cell.", "12", "f1"),
    ("P2", "utility", "2008-01-22", "Valve", "A naïve valve.", None, "f1"),
    ("P3", "utility", "2017-08-08", "The", "123", "1", "f1"),
    ("P4", "utility", "2018-03-06", "Pump", "Pumps water", "3", "f1"),
    ("P5", "utility", "2009-02-31", "Gear", "A gear", "2", "f1"),
    ("P6", "utility", "2007-12-25", "Old", "Old thing", "2", "f1"),
    ("P7", "design", "2010-05-04", "Chair", "A chair", "1", "f1"),
    ("P8", "Utility", "2010-05-04", "Lamp", "A lamp", "1", "f1"),
    ("P9", "utility", "2010-05-04", "Bolt", None, "4", "f1"),
    ("P10", "utility", "2010-05-04", None, "A nut", "4", "f1"),
    ("P11", "utility", "2010-05", "Cog", "A cog", "4", "f1"),
    ("P12", "utility", None, "Pin", "A pin", "4", "f1"),
]

ASSIGNEES = [
    ("A1", None, None, "Acme, Inc."),
    ("A2", "Sam", "Roe", "Acme, Inc."),
    ("A3", "Kim", "Lee", None),
    ("A4", None, "Solo", None),
    ("A5", None, None, "Idle Co"),
]

LINKS = [
    ("P1", "A1"), ("P1", "A1"), ("P1", "A3"), ("P2", "A2"), ("P2", "A9"),
    ("P3", "A4"), ("P4", "A3"), ("P6", "A1"), ("P99", "A1"),
]


def tables(spark):
    p = spark.createDataFrame(PATENTS, PATENT_COLUMNS)
    a = spark.createDataFrame(ASSIGNEES, "id string, name_first string, name_last string, organization string")
    l = spark.createDataFrame(LINKS, "patent_id string, assignee_id string")
    return p, a, l


def test_clean_patents_and_tokens(spark):
    p, _, _ = tables(spark)
    got = {r["id"]: r["words"] for r in cleaning.clean_patents(p, with_words=True).collect()}
    assert got == {
        "P1": ["solar", "cell", "cell", "d", "layer", "cell"],
        "P2": ["valve", "na", "ve", "valve"],
        "P3": [],
        "P4": ["pump", "pumps", "water"],
        "P5": ["gear", "gear"],
    }


def test_date_parts_are_text(spark):
    p, _, _ = tables(spark)
    row = cleaning.clean_patents(p).where(F.col("id") == "P5").first()
    assert (row["year"], row["month"], row["day"]) == ("2009", "02", "31")


def test_clean_links_keep_repeats_and_unknown_owners(spark):
    p, _, l = tables(spark)
    got = sorted(tuple(r) for r in cleaning.clean_links(l, cleaning.clean_patents(p)).collect())
    assert got == sorted(LINKS[:7])


def test_trends_and_top_assignees(spark):
    p, a, l = tables(spark)
    clean = cleaning.clean_patents(p)
    years = [tuple(r) for r in reports.year_trend(clean).collect()]
    assert years == [("2008", 2), ("2009", 1), ("2017", 1), ("2018", 1)]
    months = [tuple(r) for r in reports.month_trend(clean).collect()]
    assert months == [("200801", 2), ("200902", 1), ("201708", 1), ("201803", 1)]
    links, owners = cleaning.clean_links(l, clean), cleaning.clean_assignees(a)
    top = [tuple(r) for r in reports.top_assignees(reports.owner_link_counts(links, owners)).collect()]
    assert top == [("Acme, Inc.", 3), ("Kim Lee", 2), (None, 1)]
    named = reports.links_with_names(links, owners)
    assert [tuple(r) for r in reports.top_assignees(reports.count_by_assignee(named)).collect()] == top


def test_build_patent_graph(spark):
    p, a, l = tables(spark)
    g = build_patent_graph_from(p, a, l)
    labels = {r["label"]: r["count"] for r in g.vertices.groupBy("label").count().collect()}
    assert labels == {"PATENT": 4, "ASSIGNEE": 5}
    edges = sorted((r["src_id"], r["dst_id"], r["edge_id"]) for r in g.edges.collect())
    assert edges == [("P1", "A1", 1), ("P1", "A1", 2), ("P1", "A3", 1), ("P2", "A2", 1), ("P3", "A4", 1)]


def test_quarantine_reasons(spark):
    p, _, _ = tables(spark)
    got = {r["id"]: r["reason"] for r in cleaning.quarantine_patents(p).collect()}
    assert got == {
        "P6": "before_cutoff", "P7": "type", "P8": "type", "P9": "no_abstract",
        "P10": "no_title", "P11": "short_date", "P12": "no_date",
    }


def test_stop_words_match_spark_ml(spark):
    from pyspark.ml.feature import StopWordsRemover

    assert list(ENGLISH_STOP_WORDS) == StopWordsRemover.loadDefaultStopWords("english")


def test_tokens_match_spark_ml_transformers(spark, data_dir):
    from pyspark.ml.feature import RegexTokenizer, StopWordsRemover

    from grantgraph.functions.text import content_words, full_text

    raw = spark.read.parquet(f"{data_dir}/odd/patent.parquet").where(
        F.col("title").isNotNull() & F.col("abstract").isNotNull()
    )
    df = raw.select("id", full_text().alias("text"), content_words().alias("mine"))
    df = RegexTokenizer(inputCol="text", outputCol="w", pattern="[^A-Za-z]+", toLowercase=True).transform(df)
    df = StopWordsRemover(inputCol="w", outputCol="ml").transform(df)
    assert df.where(F.col("mine") != F.col("ml")).count() == 0


def test_array_to_string(spark):
    df = spark.createDataFrame([(["a", "b"],), ([],), ([None, "c"],), (None,)], "w array<string>")
    got = [r[0] for r in df.select(array_to_string("w")).collect()]
    assert got == ["[a b]", "[]", "[None c]", None]


def test_name_variants(spark):
    # Made-up organization names differing only in case, punctuation and blanks.
    a = spark.createDataFrame(
        [("1", "Acme, Inc."), ("2", "ACME INC"), ("3", "acme  inc. "), ("4", "Zeta"), ("5", "Éclair"), ("6", "Eclair")],
        "id string, organization string",
    )
    got = {tuple(r) for r in reports.assignee_name_variants(a).collect()}
    assert got == {("acme inc", 3, 3)}
