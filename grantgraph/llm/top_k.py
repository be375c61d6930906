"""Exact search for the vectors with the highest inner products, with an index of distances to pivots.

Every vector gets one more component that makes all of them equally long. Then the highest inner product
is the smallest distance, and distances obey the triangle inequality. The index keeps the vectors in
order of their nearest pivot and their distance to it, cut into rings around the pivots. A ring
whose distances differ by more than a search can still reach holds nothing for it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantgraph.llm.embedding_dedup import spherical_kmeans
from grantgraph.operators.ranking import top_k_per_group
from grantgraph.session import cut_lineage

SAMPLE = 16_384  # most vectors that the pivots are learned from
BLOCK = 16_384  # vectors of a block, which one task holds at a time
FEWEST = 8  # blocks of a table that would fit into fewer, so that the work is spread
RING = 1_024  # most vectors of a ring
TOGETHER = 256  # searches that visit a block's rings together
LONGEST = 2.0**31  # longer vectors have inner products that no 64-bit number holds
SLACK = 1e-6


def _scaled(scale: float):
    def scale_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Components times ``scale`` rounded down, as bytes of doubles; incomplete vectors are left out."""
        for batch in batches:
            ids, found, lengths = [], [], []
            for id, value in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if value is not None and None not in value:
                    with np.errstate(over="ignore", invalid="ignore"):
                        vector = np.floor(scale * np.array(value, dtype=np.float64))
                        length = float(np.sqrt(vector @ vector))
                    if length < LONGEST:
                        ids.append(id)
                        found.append(vector.tobytes())
                        lengths.append(length)
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(found, pa.binary()), pa.array(lengths, pa.float64())], names=["id", "vector", "length"])

    return scale_all


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist())).reshape(len(column), -1)


def _distances(vectors: np.ndarray, last: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Distances to all pivots; ``last`` is the extra component of the vectors."""
    squares = (vectors**2).sum(axis=1)[:, None] + (last**2)[:, None] + (pivots**2).sum(axis=1)
    return np.sqrt(np.maximum(squares - 2 * (vectors @ pivots[:, :-1].T + last[:, None] * pivots[:, -1]), 0))


def _products(one: np.ndarray, two: np.ndarray) -> np.ndarray:
    """Inner products of whole numbers, exact up to 64 bits."""
    most = np.sqrt((one**2).sum(axis=1).max(initial=0) * (two**2).sum(axis=1).max(initial=0))
    return one @ two.T if most < 2**53 else one.astype(np.longdouble) @ two.T.astype(np.longdouble)


class _Best:
    """The ``k`` highest scores of each search so far, ties to the smaller id."""

    def __init__(self, searches: int, k: int, least: np.ndarray):
        self.k, self.least = k, least  # no score below ``least`` can be among the k highest of all
        self.search, self.id, self.score = np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.int64)

    def add(self, searches: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        if scores.shape[1] >= self.k:
            kth = -np.partition(-scores, self.k - 1, axis=1)[:, self.k - 1]
            self.least[searches] = np.maximum(self.least[searches], kth)
        row, column = np.nonzero((scores >= self.least[searches][:, None]) & np.isfinite(scores))
        found = np.concatenate([self.search, searches[row]]), np.concatenate([self.id, ids[column]]), np.concatenate([self.score, scores[row, column].astype(np.int64)])
        order = np.lexsort((found[1], -found[2], found[0]))
        search = found[0][order]
        rank = np.arange(len(order)) - np.searchsorted(search, search)
        order = order[rank < self.k]
        self.search, self.id, self.score = (x[order] for x in found)
        full = np.flatnonzero(rank[rank < self.k] == self.k - 1)
        self.least[self.search[full]] = np.maximum(self.least[self.search[full]], self.score[full])


class _Block:
    """Vectors in order of pivot and distance, cut into rings."""

    def __init__(self, table: pa.Table, pivots: np.ndarray, longest: float):
        self.ids, self.vectors = table.column("id").to_numpy(), _matrix(table.column("vector"))
        pivot, distance = table.column("pivot").to_numpy(), table.column("distance").to_numpy()
        new = np.flatnonzero(np.diff(pivot, prepend=-1))
        starts = np.concatenate([np.arange(s, e, RING) for s, e in zip(new, [*new[1:], len(pivot)])])
        self.spans = list(zip(starts, [*starts[1:], len(pivot)]))
        self.low, self.high = distance[starts], distance[np.array([e for _, e in self.spans]) - 1]
        self.pivots, self.longest = pivots[pivot[starts]], longest

    def search(self, ids: np.ndarray, vectors: np.ndarray, least: np.ndarray, k: int) -> _Best:
        """Visit the rings from the most promising one on, until no search can gain from the rest."""
        best = _Best(len(ids), k, least)
        away = _distances(vectors, np.zeros(len(ids)), self.pivots)
        most = _highest(vectors, away, self.low, self.high, self.longest)
        for ring in np.argsort(-most.max(axis=0)):
            if most[:, ring].max() < best.least.min():
                break
            start, end = self.spans[ring]
            now = np.flatnonzero(most[:, ring] >= best.least)
            if len(now):
                scores = _products(vectors[now], self.vectors[start:end])
                scores[ids[now][:, None] == self.ids[start:end]] = -np.inf
                best.add(now, self.ids[start:end], scores)
        return best


def _highest(vectors: np.ndarray, away: np.ndarray, low: np.ndarray, high: np.ndarray, longest: float) -> np.ndarray:
    """The highest inner product that each search could find in each ring, by the triangle inequality."""
    gap = np.maximum(np.maximum(low - away, away - high) - SLACK * (1 + away), 0)
    squares = (vectors**2).sum(axis=1)[:, None] + longest**2
    return (squares - gap**2) / 2 + SLACK * squares


def top_products(
    vectors: DataFrame, searches: DataFrame, k: int = 20, scale: float = 64.0, id: str = "vec_id", embedding: str = "embedding"
) -> DataFrame:
    """``query_id, rank, vec_id, score``: for each row of ``searches`` the ``k`` others with the highest inner products.

    Components are multiplied by ``scale`` and rounded down first, so scores are whole numbers and exact.
    Ties go to the smaller id. Vectors that are NULL, hold NULL or non-finite components or are longer
    than 2**31 after scaling take no part, and vectors of different lengths never meet. Ids are
    unique whole numbers; a row is never found for its own id. With fewer than ``k`` others all are returned.

    A search first visits the block in which it would lie itself. The score of its ``k``-th find there
    rules out all blocks whose rings are too far from it; it then visits the others. Where vectors
    don't cluster, that is nearly every block, so work grows with searches times vectors.
    """
    columns = [F.col(id).cast("long").alias("id"), F.col(embedding).cast("array<double>").alias("vector")]
    schema = "id long, vector binary, length double"
    scaled = cut_lineage(vectors.select(*columns).where("id is not null").mapInArrow(_scaled(scale), schema))
    asked = cut_lineage(searches.select(*columns).where("id is not null").mapInArrow(_scaled(scale), schema))
    found = None
    for size, count, longest in scaled.groupBy(F.octet_length("vector")).agg(F.count("*"), F.max("length")).collect():
        same = F.octet_length("vector") == size
        part = _search_length(scaled.where(same), asked.where(same), count, longest, k)
        found = part if found is None else found.unionByName(part)
    if found is None:
        return scaled.select(F.col("id").alias("query_id"), F.lit(0).alias("rank"), F.col("id").alias("vec_id"), F.lit(0).cast("long").alias("score"))
    ranked = top_k_per_group(found, ["query_id"], [F.desc("score"), F.asc("vec_id")], k)
    return ranked.select("query_id", F.col("rank").cast("int").alias("rank"), "vec_id", "score")


def _search_length(scaled: DataFrame, asked: DataFrame, count: int, longest: float, k: int) -> DataFrame:
    """All finds of the searches among vectors with one number of components."""
    sample = scaled.orderBy(F.xxhash64("id")).limit(SAMPLE).select("vector", "length").toPandas()
    known = np.frombuffer(b"".join(sample["vector"])).reshape(len(sample), -1)
    known = np.column_stack([known, np.sqrt(np.maximum(longest**2 - sample["length"].to_numpy() ** 2, 0))]) / (longest or 1)
    seeds = known[np.random.default_rng(0).choice(len(known), max(1, int(np.sqrt(min(count, SAMPLE)))), replace=False)]
    pivots = spherical_kmeans(known, seeds) * longest
    blocks = max(FEWEST, -(-count // BLOCK))

    def place(batches: Iterator[pa.RecordBatch], extra: bool) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 1024):
                own = batch.slice(start, 1024)
                last = np.sqrt(np.maximum(longest**2 - own.column("length").to_numpy() ** 2, 0)) if extra else np.zeros(own.num_rows)
                away = _distances(_matrix(own.column("vector")), last, pivots)
                pivot = np.argmin(away, axis=1)
                yield pa.RecordBatch.from_arrays(
                    [own.column("id"), own.column("vector"), pa.array(pivot, pa.int32()), pa.array(away[np.arange(len(pivot)), pivot])], names=["id", "vector", "pivot", "distance"]
                )

    schema = "id long, vector binary, pivot int, distance double"
    placed = scaled.mapInArrow(lambda x: place(x, True), schema).repartitionByRange(blocks, "pivot", "distance", "id")
    index = cut_lineage(placed.withColumn("block", F.spark_partition_id()))
    rings = index.groupBy("block", "pivot").agg(F.min("distance").alias("low"), F.max("distance").alias("high")).orderBy("pivot", "low").toPandas()
    centres, low, high, block = pivots[rings["pivot"]], rings["low"].to_numpy(), rings["high"].to_numpy(), rings["block"].to_numpy()

    def send(batches: Iterator[pa.RecordBatch], again: bool) -> Iterator[pa.RecordBatch]:
        """Searches with the blocks that they visit: the most promising one first, then all that may still help."""
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                own = batch.slice(start, 256)
                vectors = _matrix(own.column("vector"))
                most = _highest(vectors, _distances(vectors, np.zeros(own.num_rows), centres), low, high, longest)
                home = block[np.argmax(most, axis=1)]
                if again:
                    least = own.column("least").to_numpy()
                    visits = [np.setdiff1d(block[row >= limit], [first]) for row, limit, first in zip(most, least, home)]
                else:
                    least, visits = np.full(own.num_rows, -np.inf), home[:, None]
                yield pa.RecordBatch.from_arrays(
                    [own.column("id"), own.column("vector"), pa.array(least), pa.array(list(visits), pa.list_(pa.int32()))], names=["id", "vector", "least", "blocks"]
                )

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Partitions sorted by block, with the block's vectors before its searches."""
        held, rows, now = None, [], None
        for batch in batches:
            at = 0
            key = 2 * batch.column("block").to_numpy().astype(np.int64) + batch.column("asks").to_numpy(zero_copy_only=False)
            for end in [*(np.flatnonzero(np.diff(key)) + 1).tolist(), batch.num_rows]:
                if end == at:
                    continue
                own, asks = batch.slice(at, end - at), key[at] % 2
                if key[at] // 2 != now:
                    held, rows, now = None, [], key[at] // 2
                if not asks:
                    rows.append(own)
                elif rows:
                    held = held or _Block(pa.Table.from_batches(rows), pivots, longest)
                    for start in range(0, own.num_rows, TOGETHER):
                        some = own.slice(start, TOGETHER)
                        ids = some.column("id").to_numpy()
                        best = held.search(ids, _matrix(some.column("vector")), some.column("distance").to_numpy().copy(), k)
                        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (ids[best.search], best.id, best.score)], names=["query_id", "vec_id", "score"])
                at = end

    def visits(sent: DataFrame) -> DataFrame:
        """Finds of searches in the blocks that they are sent to; their ``least`` travels as distance."""
        going = sent.select("id", "vector", F.lit(0).alias("pivot"), F.col("least").alias("distance"), F.explode("blocks").alias("block"), F.lit(True).alias("asks"))
        both = index.withColumn("asks", F.lit(False)).unionByName(going).repartition(blocks, "block")
        return both.sortWithinPartitions("block", "asks", "pivot", "distance").mapInArrow(visit, "query_id long, vec_id long, score long")

    sent = "id long, vector binary, least double, blocks array<int>"
    first = cut_lineage(visits(asked.mapInArrow(lambda x: send(x, False), sent)))
    reached = top_k_per_group(first, ["query_id"], [F.desc("score")], k).where(F.col("rank") == k).select(F.col("query_id").alias("id"), F.col("score").cast("double").alias("least"))
    limited = asked.select("id", "vector").join(reached, "id", "left").withColumn("least", F.coalesce("least", F.lit(float("-inf"))))
    return first.unionByName(visits(limited.mapInArrow(lambda x: send(x, True), sent)))
