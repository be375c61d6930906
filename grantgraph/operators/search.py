"""Ranked text search with an inverted index that is stored once and read by later searches.

Scores are BM25: a document counts for each word of the search that it holds, more for rare words
and for words that it repeats, less if it is long.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grantgraph.operators.ranking import top_k_per_group
from grantgraph.session import cut_lineage, stored

BUCKETS = 64
SATURATION = 1.2
LENGTH_SHARE = 0.75
BLOCK_ROWS = 2_000_000  # index rows that one task looks through at a time


def _bucket(buckets: int):
    return F.pmod(F.xxhash64("term"), F.lit(buckets)).cast("int")


def write_search_index(docs: DataFrame, path: str, buckets: int = BUCKETS) -> None:
    """Write the index of ``docs`` (``id, words``) to the new folder ``path``.

    The index has one row per word and document that holds it (``term, id, score``), where the
    score is what the word adds to that document in any search. Rows are stored in folders by
    the word's hash and in order of the word within their files, so a search reads only the
    folders and row groups of its own words. Adaptive execution spreads a large folder over tasks, also
    if one frequent word fills it.
    """
    docs = cut_lineage(docs.select("id", "words", F.size("words").alias("len")))
    count, mean = docs.agg(F.count(F.lit(1)), F.avg("len")).first()
    tf = stored(docs.select("id", "len", F.explode("words").alias("term")).groupBy("id", "len", "term").agg(F.count(F.lit(1)).alias("tf")))
    df = stored(tf.groupBy("term").agg(F.count(F.lit(1)).alias("df")))
    rarity = F.log(1 + (F.lit(count) - F.col("df") + 0.5) / (F.col("df") + 0.5))
    length = 1 - LENGTH_SHARE + LENGTH_SHARE * F.col("len") / F.lit(mean or 1.0)
    score = rarity * (1 + SATURATION) * F.col("tf") / (F.col("tf") + SATURATION * length)
    scored = tf.join(df, "term").select("term", "id", score.alias("score"), _bucket(buckets).alias("bucket"))
    scored.hint("rebalance", "bucket").sortWithinPartitions("bucket", "term", "id").write.partitionBy("bucket").parquet(path)


def _best_of_block(k: int):
    """Per block of documents: the ``k`` best of them for each search, ties by id."""
    def best(postings: pa.Table, words: pa.Table) -> pa.Table:
        found = {"query": [], "doc": [], "score": []}
        ids, terms, queries = (
            pc.dictionary_encode(column.combine_chunks(), null_encoding="encode")
            for column in (postings["id"], postings["term"], words["query_id"])
        )
        place = np.empty(len(ids.dictionary), dtype=np.int64)  # of each document in the order of ids
        ordered = pc.sort_indices(ids.dictionary, null_placement="at_start").to_numpy()
        place[ordered] = np.arange(len(place))
        docs, term = place[ids.indices.to_numpy()], terms.indices.to_numpy()
        by_term = np.argsort(term, kind="stable")
        docs, scores = docs[by_term], postings["score"].to_numpy()[by_term]
        ends = np.cumsum(np.bincount(term, minlength=len(terms.dictionary)))
        rows = {t: slice(end - n, end) for t, end, n in zip(terms.dictionary.to_pylist(), ends, np.diff(ends, prepend=0))}
        asked = [[] for _ in queries.dictionary]
        for query, word in zip(queries.indices.to_pylist(), words["term"].to_pylist()):
            if word in rows:
                asked[query].append(word)
        for query, own in enumerate(asked):
            if not own:
                continue
            own.sort()  # equal documents get equal sums
            total = np.bincount(np.concatenate([docs[rows[w]] for w in own]), np.concatenate([scores[rows[w]] for w in own]))
            least = np.partition(total, -k)[-k] if len(total) > k else 0.0
            top = np.flatnonzero((total >= least) & (total > 0))
            top = top[np.argsort(-total[top], kind="stable")][:k]
            found["query"].append(np.full(len(top), query))
            found["doc"].append(ordered[top])
            found["score"].append(total[top])
        query, doc, score = (np.concatenate(found[c]) if found[c] else np.empty(0, dtype) for c, dtype in (("query", "int64"), ("doc", "int64"), ("score", "float64")))
        return pa.table({
            "query_id": queries.dictionary.take(pa.array(query)), "id": ids.dictionary.take(pa.array(doc)), "score": pa.array(score),
        })

    return best


def search(spark: SparkSession, path: str, queries: DataFrame, k: int = 10, buckets: int = BUCKETS) -> DataFrame:
    """``query_id, rank, id, score``: the ``k`` best documents for each row of ``queries``.

    ``queries`` has ``query_id`` and ``words`` (repeats count once); ``buckets`` must be that of the
    index. Documents without any of the words are left out, ties go to the smaller id. The index rows
    of the words asked for are dealt out by document. A task adds up the scores of its documents for one
    search after the other and passes on the best, so pairs of searches and documents are never stored.
    """
    words = stored(queries.select(F.col("query_id").cast("string"), F.explode(F.array_distinct("words")).alias("term")).withColumn("bucket", _bucket(buckets)))
    asked = stored(words.select("bucket", "term").distinct())
    folders = [r.bucket for r in asked.select("bucket").distinct().collect()]
    index = spark.read.schema("term string, id string, score double, bucket int").option("basePath", path).parquet(path)
    rows = index.where(F.col("bucket").isin(folders)).join(asked, ["bucket", "term"], "left_semi").select("id", "term", "score")
    blocks = -(-rows.count() // BLOCK_ROWS)
    parts = words.select("query_id", "term", F.explode(F.sequence(F.lit(0), F.lit(max(blocks, 1) - 1))).alias("block"))
    dealt = rows.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(max(blocks, 1))).cast("int"))
    found = dealt.groupBy("block").cogroup(parts.groupBy("block")).applyInArrow(_best_of_block(k), "query_id string, id string, score double")
    ranked = top_k_per_group(found, ["query_id"], [F.desc("score"), F.asc("id")], k)
    return ranked.select("query_id", F.col("rank").cast("int").alias("rank"), "id", "score")
