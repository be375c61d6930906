"""Jobs over stored tables, as functions of (spark, tables folder).

The folder holds ``documents`` (doc_id, text, ...), ``labels`` (doc_id, quality, toxic),
``benchmark`` (item_id, text) and ``embeddings`` (vec_id, embedding) as Parquet.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from grantgraph.llm import bpe, decontaminate, embedding_dedup, jaccard_join, license_scan, prefix_trie, quality, repeated_text, token_alignment, top_k, toxicity
from grantgraph.llm.license_texts import LICENSE_NOTICES
from grantgraph.llm.membership import small
from grantgraph.sources.tables import read_table

VOCABULARY = "word_bpe_49k.json"


def vocabulary_file(folder: str | None = None) -> str:
    """The tokenizer's file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY)


def examples(spark: SparkSession, tables: str, label: str, folds: int, held_out: int) -> DataFrame:
    """Labelled texts (text, label) without those of the held-out fold."""
    labels = read_table(spark, tables, "labels").where(fold("doc_id", folds) != held_out).select("doc_id", F.col(label).alias("label"))
    return read_table(spark, tables, "documents").select("doc_id", "text").join(small(labels), "doc_id").select("text", "label")


def fold(id: str, folds: int) -> Column:
    return F.crc32(F.col(id).cast("string")) % folds


def _judged(scores: DataFrame, folds: int, held_out: int, threshold: float) -> DataFrame:
    return scores.select(
        "doc_id", (fold("doc_id", folds) == held_out).alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted")
    )


def license_notices(spark: SparkSession, tables: str) -> DataFrame:
    """Which documents state which licence, and where."""
    return license_scan.find_licenses(read_table(spark, tables, "documents"), LICENSE_NOTICES)


def benchmark_leaks(spark: SparkSession, tables: str) -> DataFrame:
    """Documents that hold benchmark items."""
    return decontaminate.find_leaks(read_table(spark, tables, "documents"), read_table(spark, tables, "benchmark"))


def token_digests(spark: SparkSession, tables: str) -> DataFrame:
    """Token counts of all documents, with digests of the ids and of the decoded text."""
    encoded = bpe.encode_documents(read_table(spark, tables, "documents"), vocabulary_file())
    return encoded.select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def toxicity_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Toxicity of all documents; every third of the labelled ones is held out from learning."""
    model = toxicity.learn(examples(spark, tables, "toxic", 3, 1))
    return _judged(toxicity.score_toxicity(read_table(spark, tables, "documents"), model), 3, 1, 0.7)


def quality_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Quality of all documents; every fifth of the labelled ones is held out from learning."""
    model = quality.learn(examples(spark, tables, "quality", 5, 0))
    return _judged(quality.score_quality(read_table(spark, tables, "documents").select("doc_id", "text"), model), 5, 0, 0.3)


def unrepeated_text_digests(spark: SparkSession, tables: str) -> DataFrame:
    """How much repeated text each document loses, with a digest of what is left."""
    found = repeated_text.remove_repeats(read_table(spark, tables, "documents"))
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda total, x: total + x.end - x.start)
    return found.select(
        "doc_id", (F.octet_length("kept") + removed).cast("long").alias("n_bytes"), removed.alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"),
    )


def near_duplicate_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of embeddings with a cosine of 0.9 or more."""
    return embedding_dedup.near_vectors(read_table(spark, tables, "embeddings"), 0.9)


def near_duplicate_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of documents whose four-word shingles are 85 percent alike."""
    return jaccard_join.near_duplicates(read_table(spark, tables, "documents"), words=4, percent=85)


def shared_starts(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """The starts that conversations share, with a digest of the conversations that end there."""
    nodes, ends = prefix_trie.prefix_trie(turns, conversations)
    none = F.sha2(F.lit(""), 256)
    return nodes.join(prefix_trie.end_digests(ends), "node", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", F.coalesce("ends_sha256", none).alias("ends_sha256")
    )


def aligned_tokens(spark: SparkSession, tables: str, folder: str | None = None) -> DataFrame:
    """How the tokens of two vocabularies cover each document, and how usual their links are."""
    files = [os.path.join(folder or os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    aligned = token_alignment.align_documents(read_table(spark, tables, "documents"), *files)
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("")
    return token_alignment.count_links(aligned.withColumn("groups_sha256", digest).drop("groups"))


def nearest_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """For every twentieth embedding, the twenty others with the highest inner products."""
    vectors = read_table(spark, tables, "embeddings")
    return top_k.top_products(vectors, vectors.where("vec_id % 20 = 0"), 20)
