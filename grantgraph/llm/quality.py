"""Score text quality with attention-based multiple-instance learning.

A text is a bag of passages of ``PASSAGE`` words. Each passage is encoded by which kinds of
characters follow each other and how often a word repeats the one before. Labels exist for whole
texts only, so the model learns gated attention weights over the passages together with a
classifier of their weighted sum.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantgraph.llm.text import mix, pieces, words

PASSAGE = 64
FEATURES = 256
HIDDEN = 24

KINDS = np.arange(256, dtype=np.int64)  # each byte's kind: letters, digits and bytes above 127 count alike
for _first, _last in (b"AZ", b"az", b"09"):
    KINDS[_first : _last + 1] = _first
KINDS[128:] = ord("a")
_TRIPLES = (mix(np.arange(1 << 21, dtype=np.uint64)) % np.uint64(FEATURES - 2)).astype(np.int64)


def encode_passages(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For runs of texts: a row of features per passage, and the bounds of each text's passages.

    Every text has a passage at least; those of NULL, empty and blank texts are all zero.
    """
    for _, data, offsets in pieces(texts):
        starts, ends, hashes = words(data, offsets)
        bounds = np.searchsorted(starts, offsets)
        counts = np.diff(bounds)
        passages = np.maximum(1, -(-counts // PASSAGE))
        first = np.concatenate(([0], np.cumsum(passages)))
        of_word = np.repeat(first[:-1], counts) + (np.arange(len(starts)) - np.repeat(bounds[:-1], counts)) // PASSAGE
        total = first[-1]
        kinds = KINDS[data]
        triples = (kinds[:-2] << 14 | kinds[1:-1] << 7 | kinds[2:]) if len(data) > 2 else np.zeros(0, dtype=np.int64)
        word_at = np.searchsorted(starts, np.arange(len(triples)), "right") - 1
        inside = word_at >= 0
        rows = np.zeros((total, FEATURES), dtype=np.float32)
        if len(starts):
            at = of_word[word_at[inside]] * FEATURES + _TRIPLES[triples[inside]]
            rows = np.bincount(at, minlength=total * FEATURES).reshape(total, FEATURES).astype(np.float32)
            rows /= np.maximum(rows.sum(axis=1, keepdims=True), 1)
            np.sqrt(rows, out=rows)
            size = np.maximum(np.bincount(of_word, minlength=total), 1)
            again = np.concatenate(([False], (hashes[1:] == hashes[:-1]) & (of_word[1:] == of_word[:-1])))
            rows[:, -1] = np.bincount(of_word, weights=again, minlength=total) / size
            rows[:, -2] = np.minimum(np.bincount(of_word, weights=ends - starts, minlength=total) / size / 20, 2)
        yield rows, first


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class PassageAttention:
    """Gated attention over a text's passages and a logistic score of their weighted sum."""

    def __init__(self, seed: int = 0):
        draw = np.random.default_rng(seed)
        shapes = {"encode": (FEATURES, HIDDEN), "shift": (HIDDEN,), "value": (HIDDEN, HIDDEN), "gate": (HIDDEN, HIDDEN), "weigh": (HIDDEN,), "judge": (HIDDEN,), "bias": (1,)}
        self.p = {k: draw.normal(0, 1 / np.sqrt(s[0]), s) if k not in ("shift", "bias") else np.zeros(s) for k, s in shapes.items()}

    def forward(self, x: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, tuple]:
        """Score of each text whose passages are the rows of ``x`` between two bounds."""
        p, cuts, counts = self.p, bounds[:-1], np.diff(bounds)
        h = np.tanh(x @ p["encode"] + p["shift"])
        value, gate = np.tanh(h @ p["value"]), _sigmoid(h @ p["gate"])
        e = (value * gate) @ p["weigh"]
        a = np.exp(e - np.repeat(np.maximum.reduceat(e, cuts), counts))
        a /= np.repeat(np.add.reduceat(a, cuts), counts)
        z = np.add.reduceat(a[:, None] * h, cuts)
        return _sigmoid(z @ p["judge"] + p["bias"]), (h, value, gate, a, z)

    def slopes(self, x: np.ndarray, bounds: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Gradient of the mean log loss."""
        p, counts = self.p, np.diff(bounds)
        score, (h, value, gate, a, z) = self.forward(x, bounds)
        d = (score - labels) / len(labels)
        dz = np.repeat(np.outer(d, p["judge"]), counts, axis=0)
        da = (dz * h).sum(axis=1)
        de = a * (da - np.repeat(np.add.reduceat(a * da, bounds[:-1]), counts))
        dvalue = np.outer(de, p["weigh"]) * gate * (1 - value**2)
        dgate = np.outer(de, p["weigh"]) * value * gate * (1 - gate)
        dh = (a[:, None] * dz + dvalue @ p["value"].T + dgate @ p["gate"].T) * (1 - h**2)
        return {
            "encode": x.T @ dh, "shift": dh.sum(axis=0), "value": h.T @ dvalue, "gate": h.T @ dgate,
            "weigh": (value * gate).T @ de, "judge": z.T @ d, "bias": np.array([d.sum()]),
        }

    def fit(self, bags: list[np.ndarray], labels: np.ndarray, epochs: int = 25, batch: int = 64, rate: float = 0.01) -> None:
        """Adam over shuffled batches of texts."""
        draw, step = np.random.default_rng(1), 0
        mean = {k: np.zeros_like(v) for k, v in self.p.items()}
        square = {k: np.zeros_like(v) for k, v in self.p.items()}
        for _ in range(epochs):
            order = draw.permutation(len(bags))
            for at in range(0, len(order), batch):
                own = order[at : at + batch]
                bounds = np.concatenate(([0], np.cumsum([len(bags[k]) for k in own])))
                step += 1
                for k, g in self.slopes(np.concatenate([bags[k] for k in own]), bounds, labels[own]).items():
                    g = g + 1e-4 * self.p[k]
                    mean[k] += 0.1 * (g - mean[k])
                    square[k] += 0.001 * (g * g - square[k])
                    self.p[k] -= rate * (mean[k] / (1 - 0.9**step)) / (np.sqrt(square[k] / (1 - 0.999**step)) + 1e-8)


def learn(examples: DataFrame, sample: int = 1500) -> PassageAttention:
    """Learn from texts with a label of 1 (good) or 0.

    At most ``sample`` different texts of each label are used, those with the smallest hashes, and of a
    text with over 1,000 passages every k-th, so the training data have a fixed bound. Rows
    with a NULL label are left out. Without examples every text scores about 0.5.
    """
    rows = examples.select(F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"), F.col("label").cast("int").alias("label"))
    keyed = rows.where("label in (0, 1)").select("text", "label", F.xxhash64("text").alias("hash"))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bags = [x[a:b][:: 1 + (b - a) // 1000] for x, bounds in encode_passages(batch.column(0)) for a, b in zip(bounds[:-1], bounds[1:])]
            yield pa.RecordBatch.from_arrays([pa.array([x.astype(np.float16).tobytes() for x in bags], pa.binary()), batch.column(1)], names=["bag", "label"])

    model, bags, labels = PassageAttention(), [], []
    for label in (0, 1):
        chosen = keyed.where(F.col("label") == label)
        edge = chosen.select("hash").distinct().orderBy("hash").limit(sample).agg(F.max("hash")).first()[0]
        if edge is None:
            continue
        chosen = chosen.where(F.col("hash") <= edge).dropDuplicates(["hash"]).select("text", "label")
        for row in chosen.mapInArrow(encode, "bag binary, label int").toLocalIterator():
            bags.append(np.frombuffer(row.bag, dtype=np.float16).reshape(-1, FEATURES).astype(np.float32))
            labels.append(row.label)
    if bags:
        model.fit(bags, np.array(labels, dtype=float))
    return model


def score_quality(docs: DataFrame, model: PassageAttention, text: str = "text", score: str = "score") -> DataFrame:
    """Add the column ``score`` (0 to 1, higher is better) to ``docs``, replacing one of that name.

    Every passage of every whole text counts; NULL and empty texts are scored as an empty passage.
    """
    docs = docs.drop(score)
    sent, at = docs.sparkSession.sparkContext.broadcast(model), docs.columns.index(text)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [sent.value.forward(x, bounds)[0] for x, bounds in encode_passages(batch.column(at))]
            values = pa.array(np.concatenate(found) if found else np.zeros(0))
            yield pa.RecordBatch.from_arrays([*batch.columns, values], names=[*batch.schema.names, score])

    schema = type(docs.schema)([*docs.schema.fields]).add(score, "double")
    return docs.mapInArrow(judge, schema)
