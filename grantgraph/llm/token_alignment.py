"""Alignment of two tokenizers: which tokens of one cover the same bytes as which of the other.

Both token lists of a text end at certain bytes. Where both end, the text is cut; the tokens between
two cuts form a group and are linked with each other. The number of documents in which a pair of
ids is linked tells which token of one vocabulary stands for which of the other.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from grantgraph.llm.bpe import byte_symbols
from grantgraph.session import new_work_path

WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
BLANKS = re.compile(r"\s{20000}")  # tiktoken's patterns run out of stack on longer runs than about this
CHUNK_CHARS = 1_000_000  # texts that are aligned in one go
WIDE = 1_024  # links of a group that are written out one by one; larger groups are counted by id first
FREQUENT = 1_000_000  # pairs whose counts are sent to every executor


class Tokenizers:
    """A byte-level BPE vocabulary whose ids are its merge ranks, and a SentencePiece model."""

    def __init__(self, first: str, second: bytes):
        content = json.loads(first)
        codes = {symbol: byte for byte, symbol in enumerate(byte_symbols())}
        special = {x["content"] for x in content["added_tokens"]}
        ranks = {bytes(codes[c] for c in entry): k for entry, k in content["model"]["vocab"].items() if entry not in special}
        self.a = tiktoken.Encoding("first", pat_str=WORDS, mergeable_ranks=ranks, special_tokens={})
        self.b = sentencepiece.SentencePieceProcessor(model_proto=second)
        self.file, self.slower = first, None  # the slower library is seldom needed and takes much memory
        self.a_bytes = [b""] * (max(ranks.values()) + 1)
        for entry, k in ranks.items():
            self.a_bytes[k] = entry
        pieces = [(self.b.is_byte(k), self.b.id_to_piece(k)) for k in range(self.b.piece_size())]
        self.b_bytes = [bytes([int(piece[3:5], 16)]) if is_byte else piece.replace("▁", " ").encode() for is_byte, piece in pieces]
        self.a_length = np.array([len(x) for x in self.a_bytes])
        self.b_length = np.array([len(x) for x in self.b_bytes])

    def first(self, text: str) -> np.ndarray:
        """Ids of a blank and the text, by a library that is faster, or by one that copes with any text."""
        if len(text) > 20_000 and BLANKS.search(text):
            if self.slower is None:
                self.slower = Tokenizer.from_str(self.file)
                self.slower.encode_special_tokens = True
            return np.array(self.slower.encode(" " + text, add_special_tokens=False).ids)
        return np.array(self.a.encode_ordinary(" " + text))

    def encode(self, texts: list[str | None]) -> tuple[list[np.ndarray], list[list[int]]]:
        """The ids of both for each text, none where the second doesn't give back a blank and the text.

        The first splits the bytes of any text and never changes them.
        """
        second = self.b.encode([text or "" for text in texts], num_threads=1)
        second = [ids if text and b"".join(map(self.b_bytes.__getitem__, ids)) == (" " + text).encode() else [] for text, ids in zip(texts, second)]
        return [self.first(text) if ids else np.empty(0, np.int64) for text, ids in zip(texts, second)], second


def gallop(short: np.ndarray, long: np.ndarray, start: np.ndarray) -> np.ndarray:
    """For each value of ``short``, the place of the first value of ``long`` that isn't smaller.

    Both rise. Each search begins at a guess, its place in ``start``, doubles its steps until it has
    passed the value, and then halves the last step. All searches go in step.
    """
    low, high = start.copy(), start.copy()
    for bound, ahead in ((low, -1), (high, 1)):
        step, todo = 1, np.arange(len(short))
        while True:
            at = bound[todo]
            far = (at > 0) & (long[at - 1] >= short[todo]) if ahead < 0 else (at < len(long)) & (long[np.minimum(at, len(long) - 1)] < short[todo])
            todo = todo[far]
            if not len(todo):
                break
            bound[todo] = np.clip(bound[todo] + ahead * step, 0, len(long))
            step *= 2
    todo = np.flatnonzero(low < high)
    while len(todo):
        middle = (low[todo] + high[todo]) // 2
        less = long[middle] < short[todo]
        low[todo[less]], high[todo[~less]] = middle[less] + 1, middle[~less]
        todo = todo[low[todo] < high[todo]]
    return low


def _spans(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For spans of the given sizes laid end to end: the span of each element, and its place there."""
    span = np.repeat(np.arange(len(sizes)), sizes)
    return span, np.arange(len(span)) - np.repeat(np.cumsum(sizes) - sizes, sizes)


def common_ends(a: np.ndarray, b: np.ndarray, n_a: np.ndarray, n_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How many tokens of each list lie before every byte at which both have an end.

    ``a`` and ``b`` are the ends of texts laid end to end, which have ``n_a`` and ``n_b`` tokens. The
    shorter list is searched for in the longer one.
    """
    short, long, n_short, n_long = (a, b, n_a, n_b) if len(a) <= len(b) else (b, a, n_b, n_a)
    text, rank = _spans(n_short)
    place = gallop(short, long, (np.cumsum(n_long) - n_long)[text] + rank * n_long[text] // np.maximum(n_short, 1)[text])
    found = np.flatnonzero(place < len(long))
    found = found[long[place[found]] == short[found]]
    ranks = found + 1, place[found] + 1
    return ranks if len(a) <= len(b) else ranks[::-1]


class _Chunk:
    """The groups and links of some texts, laid end to end."""

    def __init__(self, first: list[np.ndarray], second: list[list[int]], both: Tokenizers):
        self.n_a, self.n_b = (np.array([len(x) for x in ids], dtype=np.int64) for ids in (first, second))
        self.a = np.concatenate(first).astype(np.int64)
        self.b = np.fromiter(chain.from_iterable(second), np.int64, self.n_b.sum())
        cut_a, cut_b = common_ends(np.cumsum(both.a_length[self.a]), np.cumsum(both.b_length[self.b]), self.n_a, self.n_b)
        self.end_a, self.end_b = cut_a, cut_b
        self.size_a, self.size_b = np.diff(cut_a, prepend=0), np.diff(cut_b, prepend=0)
        self.text = np.searchsorted(np.cumsum(self.n_a), cut_a)  # of each group; texts end at common ends
        self.groups = np.bincount(self.text, minlength=len(first))
        self.links = np.bincount(self.text, self.size_a * self.size_b, minlength=len(first)).astype(np.int64)

    def pairs(self, ids_a: int, ids_b: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Different linked pairs of each text: numbers of pairs by text, pairs, and how often each is linked."""
        links = self.size_a * self.size_b
        few = np.flatnonzero(links <= WIDE)
        group, place = _spans(links[few])
        group = few[group]
        start_a, start_b = self.end_a - self.size_a, self.end_b - self.size_b
        a, b = self.a[start_a[group] + place // self.size_b[group]], self.b[start_b[group] + place % self.size_b[group]]
        keys, times = [(self.text[group] * ids_a + a) * ids_b + b], [np.ones(len(a), dtype=np.int64)]
        for g in np.flatnonzero(links > WIDE):
            a, n = np.unique(self.a[start_a[g] : self.end_a[g]], return_counts=True)
            b, m = np.unique(self.b[start_b[g] : self.end_b[g]], return_counts=True)
            keys.append((((self.text[g] * ids_a + a) * ids_b)[:, None] + b).ravel())
            times.append((n[:, None] * m).ravel())
        key, times = np.concatenate(keys), np.concatenate(times)
        if len(keys) > 1:
            order = np.argsort(key)
            key, times = key[order], times[order]
        else:
            key.sort()
        new = np.flatnonzero(np.diff(key, prepend=-1))
        text, pair = np.divmod(key[new], ids_a * ids_b)
        a, b = np.divmod(pair, ids_b)
        return np.bincount(text, minlength=len(self.n_a)), (a << 32) + b, np.add.reduceat(times, new) if len(new) else times

    def written(self, names: list[str]) -> list[str]:
        """The groups of each text as ``a1,a2|b1;a3|b2,b3``. ``names`` has every id before each of , | ;"""
        group_a, group_b = np.repeat(np.arange(len(self.size_a)), self.size_a), np.repeat(np.arange(len(self.size_b)), self.size_b)
        order = np.empty(len(self.a) + len(self.b), dtype=np.int64)
        last_a, last_b = np.zeros(len(self.a), dtype=np.int64), np.zeros(len(self.b), dtype=np.int64)
        last_a[self.end_a - 1], last_b[self.end_b - 1] = 1, 2
        order[np.arange(len(self.a)) + (self.end_b - self.size_b)[group_a]] = 3 * self.a + last_a
        order[np.arange(len(self.b)) + self.end_a[group_b]] = 3 * self.b + last_b
        ends = np.cumsum(self.n_a + self.n_b)
        order = order.tolist()
        return ["".join(map(names.__getitem__, order[start:end]))[:-1] for start, end in zip([0, *ends[:-1].tolist()], ends.tolist())]


def align_documents(docs: DataFrame, first_file: str, second_file: str, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Encode every whole text with both tokenizers and align the tokens.

    Returns ``id``, n_a, n_b, n_groups, n_links, groups (ids as ``a1,a2|b1;a3|b2,b3``), pairs (different
    linked pairs, the first id in the upper half of a number) and times (how often each is linked). A text that is NULL or empty, or that one of the
    tokenizers changes, has no tokens. ``first_file`` is a ``tokenizers`` JSON file of byte-level BPE whose
    ids are merge ranks, ``second_file`` a SentencePiece model that puts a blank before the text. Both
    are read where this is called and sent to the tasks.
    """
    with open(first_file, encoding="utf-8") as one, open(second_file, "rb") as two:
        files = docs.sparkSession.sparkContext.broadcast((one.read(), two.read()))

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = Tokenizers(*files.value)
        names = [f"{k}{mark}" for k in range(max(len(both.a_length), len(both.b_length))) for mark in ",|;"]
        for batch in batches:
            size = np.cumsum(batch.column("size").to_numpy()) // CHUNK_CHARS
            cuts = [0, *(np.flatnonzero(np.diff(size)) + 1).tolist(), batch.num_rows]
            for start, end in zip(cuts, cuts[1:]):
                own = batch.slice(start, end - start)
                chunk = _Chunk(*both.encode(own.column("text").to_pylist()), both)
                counts, pair, times = chunk.pairs(len(both.a_length), len(both.b_length))
                offsets = pa.array(np.concatenate([[0], np.cumsum(counts)]), pa.int32())
                columns = [pa.array(x, pa.int64()) for x in (chunk.n_a, chunk.n_b, chunk.groups, chunk.links)]
                lists = [pa.ListArray.from_arrays(offsets, pa.array(x)) for x in (pair, times)]
                yield pa.RecordBatch.from_arrays(
                    [own.column("id"), *columns, pa.array(chunk.written(names), pa.string()), *lists],
                    names=["id", "n_a", "n_b", "n_groups", "n_links", "groups", "pairs", "times"],
                )

    kind = docs.schema[id].dataType.simpleString()
    texts = docs.select(F.col(id).alias("id"), F.col(text).cast("string").alias("text")).withColumn("size", F.coalesce(F.length("text"), F.lit(0)))
    schema = f"id {kind}, n_a long, n_b long, n_groups long, n_links long, groups string, pairs array<long>, times array<long>"
    return texts.mapInArrow(align, schema).withColumnRenamed("id", id)


def count_links(aligned: DataFrame) -> DataFrame:
    """Weigh each text's links by the number of texts in which the same pair of ids is linked.

    ``aligned`` has the columns ``pairs`` and ``times`` of ``align_documents``; they are replaced by n_best (links
    whose count is the highest that the first id has with any other) and count_sum (over all links).

    Frequent pairs make up most links, and their counts, a bounded number, go to every executor. Links
    of rarer pairs are few and meet their counts in a shuffle.
    """
    spark = aligned.sparkSession
    path = new_work_path(spark, "aligned")
    numbered = aligned.withColumn("row", F.monotonically_increasing_id())
    numbered.write.parquet(path)
    stored = spark.read.schema(numbered.schema).parquet(path)
    pair_counts = new_work_path(spark, "pair-counts")
    stored.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count(F.lit(1)).alias("n")).write.parquet(pair_counts)
    counts = spark.read.schema("pair long, n long").parquet(pair_counts)
    first = F.shiftright("pair", 32)
    best = counts.groupBy(first.alias("a")).agg(F.max("n").alias("most"))  # one row per id of the first vocabulary
    counts = counts.withColumn("a", first).join(F.broadcast(best), "a").select("pair", "n", (F.col("n") == F.col("most")).alias("best"))
    least, held = 0, 0
    for size, pairs in sorted(map(tuple, counts.groupBy(F.floor(F.log2("n")).alias("size")).count().collect()), reverse=True):
        held += pairs
        if held > FREQUENT:
            least = 2 ** (size + 1)
            break
    frequent, rare = F.broadcast(counts.where(F.col("n") >= least)), counts.where(F.col("n") < least)
    links = stored.select("row", F.inline(F.arrays_zip("pairs", "times"))).withColumnRenamed("pairs", "pair")
    known = links.join(frequent, "pair", "left")

    weighed = known.where("n is not null")
    if least:
        weighed = weighed.unionByName(known.where("n is null").select("row", "pair", "times").join(rare, "pair"))
    found = weighed.groupBy("row").agg(
        F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"), F.sum(F.col("n") * F.col("times")).alias("count_sum")
    )
    rest = [c for c in aligned.columns if c not in ("pairs", "times")]
    zero = F.lit(0).cast("long")
    return stored.select("row", *rest).join(found, "row", "left").select(*rest, F.coalesce("n_best", zero).alias("n_best"), F.coalesce("count_sum", zero).alias("count_sum"))

