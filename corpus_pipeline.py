"""Turn raw documents into tokens for training, stage by stage.

Each stage takes what the one before kept, stored as Parquet, and returns the documents with
their columns; the last returns their tokens.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grantgraph.llm import bpe, decontaminate, jaccard_join, quality, queries, repeated_text
from grantgraph.llm.membership import small
from grantgraph.session import cut_lineage, new_work_path
from grantgraph.sources.tables import read_table

LEAST_QUALITY = 0.3


def keep_good(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents of low quality, as learned from all labelled documents but the held-out ones."""
    model = quality.learn(queries.examples(spark, tables, "quality", 5, 0))
    score = max(docs.columns, key=len) + "_score"  # longer than any name in use
    return quality.score_quality(docs, model, score=score).where(F.col(score) >= LEAST_QUALITY).drop(score)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep the first document of each group of near-duplicates."""
    groups = jaccard_join.near_duplicates(docs, words=5, percent=80)
    others = cut_lineage(groups.where("doc_id <> component_id").select("doc_id"))
    return docs.join(small(others), "doc_id", "left_anti").select(*docs.columns)


def cut_repeats(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Cut passages that occur more than once out of all documents; ``n_chars``, if there, follows."""
    found = repeated_text.drop_repeats(docs)
    if "n_chars" not in docs.columns:
        return found
    return found.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))


def drop_benchmark(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents that hold benchmark items."""
    return decontaminate.drop_leaks(docs, read_table(spark, tables, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Encode the documents; the decoded text shows what the tokens stand for."""
    return bpe.encode_documents(docs, queries.vocabulary_file())


STAGES = [
    ("quality", keep_good),
    ("near duplicates", keep_one_of_each),
    ("repeated passages", cut_repeats),
    ("benchmark leaks", drop_benchmark),
    ("tokens", tokenize),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to the ``documents`` table; results between them go to the work folder."""
    docs = read_table(spark, tables, "documents")
    for _, stage in STAGES[:-1]:
        path = new_work_path(spark, "documents")
        stage(spark, docs, tables).write.parquet(path)
        docs = spark.read.parquet(path)
    return STAGES[-1][1](spark, docs, tables)
