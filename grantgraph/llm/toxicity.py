"""Find toxic passages and score whole texts, by maximal segments of word log-odds.

Each word scores the log-odds of meeting it in toxic rather than other texts, under a Dirichlet
prior in the shape of all texts, less a standard error. A text's words form a sequence in
which a single linear scan finds all maximal segments. The extreme-value theory of such segments
gives the chance that a text of this length holds one as high by accident. Evidence from all
passages that are significant is summed, and a logistic curve turns it into a score.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grantgraph.llm.text import pieces, words
from grantgraph.session import cut_lineage

BITS = 20  # words are told apart by this many bits of their hash: a table of fixed size
PRIOR = 0.02  # weight of the prior, as a share of all words read
DOUBT = 1.0  # standard errors taken off a word's log-odds
DRIFT = 0.5  # what a word without any significant excess costs a segment
SIGNIFICANT = 0.5

BREAKS = np.ones(256, dtype=bool)  # words here are runs of letters, digits and bytes above 127
BREAKS[128:] = False
for _first, _last in (b"09", b"AZ", b"az"):
    BREAKS[_first : _last + 1] = False


def maximal_segments(starts: np.ndarray, ends: np.ndarray, scores: np.ndarray, gaps: np.ndarray) -> list[tuple[int, int, float]]:
    """All maximal scoring segments of a sequence, each as first start, last end and score.

    The sequence is given as its runs of positive scores with the (negative) sum before each.
    Every run joins the nearest earlier segment that began lower, if that gains. Segments keep
    a link to that neighbour, so none is passed twice by a search and the time is linear.
    """
    found: list[tuple[int, int, float, float, int]] = []  # start, end, sum before, sum after, neighbour
    total = 0.0
    for start, end, score, gap in zip(starts.tolist(), ends.tolist(), scores.tolist(), gaps.tolist()):
        low = total + gap
        total = high = low + score
        k = len(found) - 1
        while k >= 0 and found[k][2] >= low:
            k = found[k][4]
        while k >= 0 and found[k][3] < high:
            start, _, low, _, before = found[k]
            del found[k:]
            k = before
        found.append((start, end, low, high, k))
    return [(start, end, high - low) for start, end, low, high, _ in found]


@dataclass
class ToxicWords:
    """Word scores, the decay of accidental segment scores, and the curve from evidence to score."""

    scores: np.ndarray
    decay: float
    significant: float = SIGNIFICANT
    slope: float = 1.0
    offset: float = 0.0

    def passages(self, texts: pa.Array) -> Iterator[tuple[list[tuple[int, int, float]], float]]:
        """For each text its significant passages (byte range, evidence) and their summed evidence."""
        for _, data, offsets in pieces(texts):
            starts, ends, hashes = words(data, offsets, BREAKS)
            score = self.scores[hashes >> np.uint64(64 - BITS)]
            sums = np.concatenate(([0.0], np.cumsum(score, dtype=np.float64)))
            bounds = np.searchsorted(starts, offsets)
            rises = np.flatnonzero(score > 0)
            cuts = np.searchsorted(rises, bounds)
            for row, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])):
                own = rises[a:b]
                if not len(own):
                    yield [], 0.0
                    continue
                before = np.concatenate(([bounds[row]], own[:-1] + 1))
                found, length = [], bounds[row + 1] - bounds[row]
                for first, last, height in maximal_segments(own, own, score[own].astype(float), sums[own] - sums[before]):
                    expected = length * np.exp(-self.decay * height)
                    chance = -np.expm1(-expected)
                    if chance <= self.significant:
                        found.append((int(starts[first] - offsets[row]), int(ends[last] - offsets[row]), float(-np.log(max(chance, 1e-300)))))
                yield found, sum(x[2] for x in found)

    def score(self, evidence: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * np.log1p(evidence) + self.offset, -30, 30)))


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences of each word by class: other and toxic texts of the first half, then the second."""
    counts = np.zeros((4, 1 << BITS), dtype=np.int64)
    for batch in batches:
        classes = batch.column(1).to_numpy(zero_copy_only=False)
        for row, data, offsets in pieces(batch.column(0)):
            starts, _, hashes = words(data, offsets, BREAKS)
            each = np.repeat(classes[row : row + len(offsets) - 1], np.diff(np.searchsorted(starts, offsets)))
            for k in range(4):
                found, times = np.unique(hashes[each == k] >> np.uint64(64 - BITS), return_counts=True)
                counts[k][found.astype(np.int64)] += times
    there = np.flatnonzero(counts.any(axis=0))
    yield pa.RecordBatch.from_arrays([pa.array(there), *(pa.array(x[there]) for x in counts)], names=["word", "o0", "t0", "o1", "t1"])


def _word_scores(counts: DataFrame, other: Column, toxic: Column) -> ToxicWords:
    """Score words by their counts in the two classes; only words with an excess leave Spark."""
    others, toxics = (float(x or 0) for x in counts.agg(F.sum(other), F.sum(toxic)).first())
    prior, weight = (other + toxic) * PRIOR, (others + toxics) * PRIOR
    t, o = toxic + prior, other + prior
    odds = F.log(t / (F.lit(toxics + weight) - t)) - F.log(o / (F.lit(others + weight) - o))
    excess = odds - DOUBT * F.sqrt(1 / t + 1 / o)
    found = counts.select("word", excess.alias("excess"), (o / F.lit(others + weight)).alias("share")).where("excess > 0").toPandas()
    scores = np.full(1 << BITS, -DRIFT, dtype=np.float32)
    scores[found["word"].to_numpy(dtype=np.int64)] += found["excess"].to_numpy(dtype=np.float32)
    values = np.append(found["excess"].to_numpy(dtype=float) - DRIFT, -DRIFT)
    shares = np.append(found["share"].to_numpy(dtype=float), 0.0)
    shares[-1] = max(1 - shares.sum(), 1e-9)
    low, high = 0.0, 20.0
    for _ in range(60):  # the decay is where the mean of exp(decay * score) is 1
        decay = (low + high) / 2
        low, high = (decay, high) if shares @ np.exp(np.minimum(decay * values, 500)) < 1 else (low, decay)
    return ToxicWords(scores, low, SIGNIFICANT)


def _curve(values: np.ndarray, labels: np.ndarray, weights: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a logistic curve, by Newton's method with a light pull towards 0."""
    x = np.stack([np.log1p(values), np.ones(len(values))], axis=1)
    beta = np.zeros(2)
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        slope = x.T @ (weights * (labels - p)) - 0.1 * beta
        curve = (x * (weights * p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(2)
        beta += np.linalg.solve(curve, slope)
    return float(beta[0]), float(beta[1])


def learn(examples: DataFrame) -> ToxicWords:
    """Learn from texts with a label of 1 (toxic) or 0; all of them count.

    The curve comes from half of the texts, scored with words learned from the other half; a
    checksum tells the halves apart, so that copies stay together. The words then come from
    all. Rows with a NULL label are left out. Without toxic or without other examples every
    text gets about the same score.
    """
    rows = examples.select(F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"), F.col("label").cast("int").alias("label"))
    rows = rows.where("label in (0, 1)").withColumn("half", (F.crc32("text") % 2).cast("int"))
    counts = cut_lineage(
        rows.select("text", (2 * F.col("half") + F.col("label")).alias("class"))
        .mapInArrow(_count_words, "word long, o0 long, t0 long, o1 long, t1 long")
        .groupBy("word").agg(*(F.sum(x).alias(x) for x in ("o0", "t0", "o1", "t1")))
    )
    half = _word_scores(counts, F.col("o0"), F.col("t0"))
    model = _word_scores(counts, F.col("o0") + F.col("o1"), F.col("t0") + F.col("t1"))
    sent = rows.sparkSession.sparkContext.broadcast(half)

    def evidence(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = [round(x, 1) for _, x in sent.value.passages(batch.column(0))]
            yield pa.RecordBatch.from_arrays([pa.array(values, pa.float64()), batch.column(1)], names=["evidence", "label"])

    seen = (
        rows.where("half = 1").select("text", "label").mapInArrow(evidence, "evidence double, label int")
        .select(F.least(F.floor(10 * F.log1p("evidence")), F.lit(200)).alias("bin"), "label").groupBy("bin", "label").count().toPandas()
    )
    if len(seen):
        model.slope, model.offset = _curve(np.expm1(seen["bin"].to_numpy() / 10), seen["label"].to_numpy(), seen["count"].to_numpy(dtype=float))
    return model


def score_toxicity(docs: DataFrame, model: ToxicWords, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Score every whole text: ``id``, score (0 to 1), and the passages behind it.

    A passage has the byte range in the text's UTF-8 form and its evidence. NULL and empty texts
    have no passages and the score of a text without evidence.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)
    passage = pa.struct([("start", pa.int64()), ("end", pa.int64()), ("evidence", pa.float64())])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, evidence = zip(*sent.value.passages(batch.column(1))) if batch.num_rows else ((), ())
            found = [[dict(zip(("start", "end", "evidence"), x)) for x in each] for each in found]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sent.value.score(np.array(evidence, dtype=float))), pa.array(found, pa.list_(passage))],
                names=["id", "score", "passages"],
            )

    kind = docs.schema[id].dataType.simpleString()
    return docs.select(F.col(id).alias("id"), F.col(text).cast("string")).mapInArrow(
        score, f"id {kind}, score double, passages array<struct<start:long,end:long,evidence:double>>"
    ).withColumnRenamed("id", id)
