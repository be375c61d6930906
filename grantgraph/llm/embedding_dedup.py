"""Near-duplicate vectors by cosine similarity, compared in blocks of spherical k-means cells.

Every vector belongs to the cell of its nearest centre. Cells are packed or cut into blocks, and
a vector is sent to each block that may hold a vector within the linking angle of it. Angles
obey the triangle inequality, so no pair is missed, however many centres a crowd has.

Crowds of near copies don't need products. Two vectors within half the linking angle of one
centre are linked for certain; such a cell's core is counted instead of compared, and meets only
those outside it that are near enough to reach it.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantgraph.llm.groups import changes, whole_groups
from grantgraph.llm.text import mix
from grantgraph.operators.graph.components import connected_components
from grantgraph.session import cut_lineage

SAMPLE = 16_384  # most vectors that the centres are learned from
BLOCK = 16_384  # vectors of a block; packed blocks hold up to twice as many
FEWEST = 6  # blocks of a table that would fit into fewer, so that its products are spread
SLICE = 256  # rows of a block that are compared in one product
SLACK = 1e-6  # what rounding may change in an angle


def spherical_kmeans(vectors: np.ndarray, centres: np.ndarray, rounds: int = 10) -> np.ndarray:
    """Unit centres of groups of unit vectors, moved from ``centres``; one that loses all members stays."""
    for _ in range(rounds):
        nearest = np.argmax(vectors @ centres.T, axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, vectors)
        length = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(length > 1e-12, sums / np.maximum(length, 1e-12), centres)
    return centres


def _drawn(vectors: np.ndarray, count: int) -> np.ndarray:
    return vectors[np.random.default_rng(0).choice(len(vectors), min(count, len(vectors)), replace=False)]


def learn_centres(vectors: np.ndarray, cells: int, angle: float) -> np.ndarray:
    """Up to ``cells`` centres; of those within half of ``angle`` of each other, the largest takes all."""
    centres = spherical_kmeans(vectors, _drawn(vectors, cells))
    left, kept = np.argsort(-np.bincount(np.argmax(vectors @ centres.T, axis=1), minlength=len(centres)), kind="stable"), []
    while len(left):
        kept.append(left[0])
        left = left[1:][centres[left[1:]] @ centres[left[0]] < math.cos(angle / 2)]
    return spherical_kmeans(vectors, centres[kept], 3)


class Blocks:
    """Which blocks the vectors of one length belong to, and which they have to meet.

    Group 2c holds the vectors of cell c outside its core, group 2c + 1 the core. ``low`` and
    ``high`` are the least and the greatest angle between a group's vectors and its centre.
    """

    def __init__(self, centres: np.ndarray, groups: np.ndarray, counts: np.ndarray, low: np.ndarray, high: np.ndarray, angle: float, first: int):
        size = min(BLOCK, -(-int(counts.sum()) // FEWEST))
        regions = spherical_kmeans(centres, _drawn(centres, -(-int(counts.sum()) // size)))
        order = np.lexsort((groups, np.argmax(centres[groups // 2] @ regions.T, axis=1), groups % 2))
        self.centres, self.angle = centres, angle
        self.groups, self.low, self.high = groups[order], low[order], high[order]
        self.parts = -(-counts[order] // size)
        self.start = np.zeros(len(order), dtype=np.int64)
        block, filled = first, 0
        for k, count in enumerate(counts[order]):
            alone = self.parts[k] > 1
            if filled and (alone or filled >= size or self.groups[k] % 2 != self.groups[k - 1] % 2):
                block, filled = block + 1, 0
            self.start[k] = block
            block, filled = (block + int(self.parts[k]), 0) if alone else (block, filled + int(count))
        self.end = block + (filled > 0)
        # Every block with each of its groups, in the order of blocks.
        self.held = np.repeat(np.arange(len(order)), self.parts)
        self.blocks = np.repeat(self.start, self.parts) + np.arange(len(self.held)) - np.repeat(np.cumsum(self.parts) - self.parts, self.parts)
        self.cuts = np.flatnonzero(np.diff(self.blocks, prepend=-1))

    def meet(self, ids: np.ndarray, vectors: np.ndarray, groups: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
        """The own block of each vector, and all blocks that may hold vectors linked with it."""
        place = np.empty(self.groups.max() + 1, dtype=np.int64)
        place[self.groups] = np.arange(len(self.groups))
        at = place[groups]
        home = self.start[at] + (mix(ids.astype(np.uint64)) % self.parts[at].astype(np.uint64)).astype(np.int64)
        near = vectors @ self.centres.T
        cells = self.groups // 2
        angles = np.arccos(np.clip(near, -1, 1))[:, cells]
        may = (angles <= self.high + self.angle + SLACK) & (angles >= self.low - self.angle - SLACK)
        if self.angle < math.pi / 2:
            # Vectors of another cell lie beyond the plane halfway between the two centres.
            own = groups // 2
            apart = np.sqrt(np.maximum(2 - 2 * self.centres[own] @ self.centres.T, 0))
            ahead = near[np.arange(len(own)), own][:, None] - near
            may &= (ahead <= (math.sin(self.angle) + SLACK) * apart + SLACK)[:, cells]
        core = np.flatnonzero(groups % 2)
        may[core, at[core]] = False
        met = np.logical_or.reduceat(may[:, self.held], self.cuts, axis=1)
        return home, [self.blocks[self.cuts][row] for row in met]


def _unit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Vectors scaled to length 1, as bytes of doubles; those that can't be are left out."""
    for batch in batches:
        keep, found = [], []
        for k, value in enumerate(batch.column(1).to_pylist()):
            if value and None not in value:
                vector = np.array(value, dtype=np.float64)
                size = np.abs(vector).max()
                if 0 < size < np.inf:
                    vector /= size
                    keep.append(k)
                    found.append((vector / np.linalg.norm(vector)).tobytes())
        yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(keep, pa.int64())), pa.array(found, pa.binary())], names=["id", "vector"])


def _components(ids: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The smallest id that each row reaches over the given pairs of rows."""
    low = ids.copy()
    while True:
        before = low.copy()
        np.minimum.at(low, left, before[right])
        np.minimum.at(low, right, before[left])
        if (low == before).all():
            return low


def _compare(batches: Iterator[pa.RecordBatch], least: float) -> Iterator[pa.RecordBatch]:
    """Links per vector in each pair of blocks, and the smallest id that it reaches there."""
    for table in whole_groups(batches, ["i", "j"]):
        starts = changes(table, ["i", "j"])
        for start, end in zip(starts, np.append(starts[1:], table.num_rows)):
            own = table.slice(start, end - start).sort_by("id")
            ids, home, core = (own.column(x).to_numpy() for x in ("id", "home", "core"))
            vectors = np.frombuffer(b"".join(own.column("vector").to_pylist())).reshape(len(ids), -1)
            i, j = own.column("i")[0].as_py(), own.column("j")[0].as_py()
            one, two = np.flatnonzero(home == i), np.flatnonzero(home == j)
            others, shared = vectors[two].T, len(np.intersect1d(core[one], core[two][core[two] >= 0])) > 0
            links, low = np.zeros(len(ids), dtype=np.int64), np.arange(len(ids))
            for k in range(0, len(one) if len(two) else 0, SLICE):
                rows = one[k : k + SLICE]
                linked = vectors[rows] @ others >= least
                if shared:  # two of one core are counted apart
                    linked &= (core[rows][:, None] != core[two]) | (core[two] < 0)
                if i == j:
                    linked[np.arange(len(rows)), k + np.arange(len(rows))] = False
                else:
                    links[two] += np.count_nonzero(linked, axis=0)
                links[rows] += np.count_nonzero(linked, axis=1)
                left, right = np.nonzero(linked)
                left, right = low[rows[left]], low[two[right]]
                new = left != right
                if new.any():
                    low = _components(np.arange(len(ids)), left[new], right[new])[low]
            there = links > 0
            yield pa.RecordBatch.from_arrays([pa.array(x[there]) for x in (ids, links, ids[low])], names=["id", "links", "low"])


def near_vectors(vectors: DataFrame, cosine: float = 0.9, id: str = "vec_id", embedding: str = "embedding") -> DataFrame:
    """Link vectors whose cosine is ``cosine`` or more, and keep one of each linked group.

    Returns one row per vector: ``id``, n_links, component_id (the smallest id that it reaches)
    and kept (whether that is its own). Vectors that are NULL, empty or zero or hold NULL or
    non-finite components link with nothing, nor do vectors of different lengths. Ids must be
    unique whole numbers. Cosines are worked out in double precision, and every pair that reaches
    the threshold is linked. Vectors far from all centres meet most others, so a table without
    any clusters takes work that grows with the square of its rows.
    """
    rows = vectors.select(F.col(id).cast("long").alias("id"), F.col(embedding).cast("array<double>").alias("vector"))
    units = cut_lineage(rows.where("id is not null").mapInArrow(_unit, "id long, vector binary").withColumn("size", F.octet_length("vector")))
    angle = math.acos(cosine)
    centres, first = {}, 0
    for size, count in units.groupBy("size").count().orderBy("size").collect():
        sample = units.where(F.col("size") == size).orderBy(F.xxhash64("id")).limit(SAMPLE).select("vector").toPandas()["vector"]
        found = learn_centres(np.frombuffer(b"".join(sample)).reshape(len(sample), -1), min(math.isqrt(count), SAMPLE // 4), angle)
        centres[size] = first, found
        first += 2 * len(found)
    sent = units.sparkSession.sparkContext.broadcast(centres)

    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, pa.RecordBatch, np.ndarray]]:
        """Up to 1,024 vectors of one length at a time."""
        for batch in batches:
            sizes = batch.column("size").to_numpy()
            for size in np.unique(sizes):
                same = batch.filter(pa.array(sizes == size))
                for k in range(0, same.num_rows, 1024):
                    own = same.slice(k, 1024)
                    yield int(size), own, np.frombuffer(b"".join(own.column("vector").to_pylist())).reshape(own.num_rows, -1)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for size, own, vectors in parts(batches):
            start, middle = sent.value[size]
            near = vectors @ middle.T
            cell = np.argmax(near, axis=1)
            angles = np.arccos(np.clip(near[np.arange(len(cell)), cell], -1, 1))
            group = start + 2 * cell + (angles < angle / 2 - SLACK)
            yield pa.RecordBatch.from_arrays([*own.columns, pa.array(group), pa.array(angles)], names=["id", "vector", "size", "group", "angle"])

    placed = cut_lineage(units.mapInArrow(assign, "id long, vector binary, size int, group long, angle double"))
    groups = placed.groupBy("size", "group").agg(F.count("*").alias("n"), F.min("angle").alias("low"), F.max("angle").alias("high")).toPandas()
    plans, blocks = {}, 0
    for size, own in groups.groupby("size"):
        start, middle = centres[size]
        plans[size] = Blocks(middle, own["group"].to_numpy() - start, *(own[x].to_numpy() for x in ("n", "low", "high")), angle, blocks)
        blocks = plans[size].end
    planned = units.sparkSession.sparkContext.broadcast(plans)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for size, own, vectors in parts(batches):
            group = own.column("group").to_numpy()
            home, met = planned.value[size].meet(own.column("id").to_numpy(), vectors, group - sent.value[size][0])
            yield pa.RecordBatch.from_arrays(
                [own.column("id"), own.column("vector"), pa.array(np.where(group % 2, group, -1)), pa.array(home), pa.array(met, pa.list_(pa.int64()))],
                names=["id", "vector", "core", "home", "met"],
            )

    met = placed.mapInArrow(send, "id long, vector binary, core long, home long, met array<long>").select("id", "vector", "core", "home", F.explode("met").alias("other"))
    tiles = met.select("id", "vector", "core", "home", F.least("home", "other").alias("i"), F.greatest("home", "other").alias("j"))
    compared = (
        tiles.repartition(max(1, min(blocks * (blocks + 1), 8192)), "i", "j").sortWithinPartitions("i", "j")
        .mapInArrow(lambda x: _compare(x, cosine), "id long, links long, low long")
    )
    cores = placed.where("group % 2 = 1").groupBy("group").agg((F.count("*") - 1).alias("links"), F.min("id").alias("low"))
    counted = placed.select("id", "group").join(cores, "group").select("id", "links", "low")
    links = cut_lineage(compared.unionByName(counted).where("links > 0"))
    component = connected_components(links, "id", "low")
    total = links.groupBy("id").agg(F.sum("links").alias("n_links"))
    found = rows.select("id").join(total, "id", "left").join(component.withColumnRenamed("node", "id"), "id", "left")
    group = F.coalesce("component", "id")
    return found.select(
        F.col("id").alias(id), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), group.alias("component_id"), (F.col("id") == group).alias("kept")
    )
