"""Near-duplicate texts by word n-gram Jaccard similarity, linked through count-vector R-trees.

Every text becomes its set of distinct word shingles. Shingles are hashed into ``GROUPS`` groups;
the counts per group are the text's point. Two texts share at most the sum of the smaller
counts, group by group, so boxes around many points, and then single points, rule out pairs
before any set is compared.

Boxes in so many dimensions can't split a corpus between tasks: texts of equal length look
alike in any few counts. So texts first meet under keys that similar sets are bound to share:
each run of ``RUN`` neighbours in the set's order of hashes. If two sets reach 0.8, those that
differ are too few to break every such run; of large sets only the first ``KEYS`` runs are
used, which lose a pair at 0.85 about once in 10**10 pairs.

Groups of copies are not expanded into pairs. Equal sets are one node. Then every node is
compared with the smallest node under each of its keys, which joins most groups in full; only
nodes under one key that are still apart go to the R-trees.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantgraph.llm.groups import changes, whole_groups
from grantgraph.llm.membership import id_bitmap, in_bitmap
from grantgraph.llm.text import mix, shingle_sets
from grantgraph.operators.graph.components import connected_components
from grantgraph.session import cut_lineage

GROUPS = 128
COARSE = 16
RUN = 3
KEYS = 56
LEAF = 16
TILE = 2048  # most nodes of one key that are compared in one task at a time


def _packed(counts: np.ndarray) -> bytes:
    """One byte per group, or four where a count is larger."""
    return counts.astype(np.uint8 if counts.max() < 256 else "<u4").tobytes()


def _unpacked(counts: list[bytes]) -> np.ndarray:
    """Counts of ``COARSE`` wide groups, then of all groups: the wide ones rule out most pairs."""
    rows = np.array([np.frombuffer(x, dtype=np.uint8 if len(x) == GROUPS else "<u4") for x in counts], dtype=np.int32).reshape(-1, GROUPS)
    rows = np.concatenate([rows.reshape(-1, COARSE, GROUPS // COARSE).sum(axis=2), rows], axis=1)
    return rows.astype(np.uint16) if rows.max(initial=0) < 1 << 16 else rows


def _node_rows(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for shingles in shingle_sets(batch.column(1), words):
            n = len(shingles)
            runs = shingles[: KEYS + RUN - 1]
            if n >= RUN:
                keys = runs[: len(runs) - RUN + 1].copy()
                for k in range(1, RUN):
                    keys = mix(keys) + runs[k : len(runs) - RUN + 1 + k]
            else:
                keys = mix(runs[:1]) + np.uint64(n)
            if RUN <= n <= 2 * RUN:  # one shingle more can break all runs of so small a set
                keys = np.concatenate([keys, mix(mix(runs[:-1]) + runs[1:])])
            counts = np.bincount((shingles & np.uint64(GROUPS - 1)).astype(np.int64), minlength=GROUPS)
            rows.append(
                (
                    n,
                    int(shingles.sum(dtype=np.uint64).astype(np.int64)),
                    int(np.bitwise_xor.reduce(mix(shingles), initial=np.uint64(0)).astype(np.int64)),
                    _packed(counts),
                    keys.astype(np.int64),
                )
            )
        columns = list(zip(*rows)) or [[]] * 5
        yield pa.RecordBatch.from_arrays(
            [
                batch.column(0),
                pa.array(columns[0], pa.int64()),
                pa.array(columns[1], pa.int64()),
                pa.array(columns[2], pa.int64()),
                pa.array(columns[3], pa.binary()),
                pa.array(columns[4], pa.list_(pa.int64())),
            ],
            names=["id", "n", "sum_hash", "xor_hash", "counts", "keys"],
        )


def _compare(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """Keep the pairs whose exact shingle sets are similar enough."""
    for batch in batches:
        sets = [[np.frombuffer(x.as_py(), dtype=np.uint64) for x in batch.column(k)] for k in (2, 3)]
        keep = []
        for left, right in zip(*sets):
            shared = len(np.intersect1d(left, right, assume_unique=True))
            keep.append(100 * shared >= percent * (len(left) + len(right) - shared))
        yield pa.RecordBatch.from_arrays(
            [batch.column(k).filter(pa.array(keep, pa.bool_())) for k in (0, 1)], names=["a", "b"]
        )


def similar_sets(pairs: DataFrame, docs: DataFrame, words: int, percent: int) -> DataFrame:
    """The (a, b) of ``pairs`` whose texts' exact shingle sets reach ``percent``."""

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [x.tobytes() for x in shingle_sets(batch.column(1), words)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.binary())], names=["id", "shingles"])

    wanted = id_bitmap(pairs.select(F.explode(F.array("a", "b")).alias("id")))
    found = cut_lineage(in_bitmap(docs, wanted, then=sets, schema="id long, shingles binary"))
    both = pairs.join(found.select(F.col("id").alias("a"), F.col("shingles").alias("left")), "a").join(
        found.select(F.col("id").alias("b"), F.col("shingles").alias("right")), "b"
    )
    return both.select("a", "b", "left", "right").mapInArrow(lambda x: _compare(x, percent), "a long, b long")


def reachable(counts, counts2, sizes, sizes2, left: np.ndarray, right: np.ndarray, percent: int) -> np.ndarray:
    """Positions of the pairs of rows that, sharing the summed smaller counts at most, can reach ``percent``."""
    kept = np.arange(len(left))
    for part in slice(None, COARSE), slice(COARSE, None):
        one, two, found = counts[:, part], counts2[:, part], []
        for at in range(0, len(kept), 1 << 13):  # blocks that stay in the processor's cache
            own = kept[at : at + (1 << 13)]
            a, b = left[own], right[own]
            shared = np.minimum(one[a], two[b]).sum(axis=1, dtype=np.int64)
            found.append(own[(100 + percent) * shared >= percent * (sizes[a] + sizes2[b])])
        kept = np.concatenate(found) if found else kept
    return kept


class CountTree:
    """An R-tree over group counts: leaves of points near in size, and boxes of boxes above.

    A box keeps the largest count per group and the smallest set size below it, which is all
    that the bound needs.
    """

    def __init__(self, counts: np.ndarray, sizes: np.ndarray):
        self.order = np.argsort(sizes, kind="stable")
        self.levels = [(counts[self.order], sizes[self.order], sizes[self.order])]
        while len(self.levels[-1][0]) > 1:
            top, low, high = self.levels[-1]
            cuts = np.arange(0, len(top), LEAF)
            self.levels.append(
                (np.maximum.reduceat(top, cuts), np.minimum.reduceat(low, cuts), np.maximum.reduceat(high, cuts))
            )

    def pairs(self, other: CountTree, percent: int) -> tuple[np.ndarray, np.ndarray]:
        """Positions of the points, in this tree and the other, that can reach ``percent``."""
        while len(self.levels) < len(other.levels):
            self.levels.append(self.levels[-1])
        while len(other.levels) < len(self.levels):
            other.levels.append(other.levels[-1])
        left, right = np.zeros(1, dtype=np.int64), np.zeros(1, dtype=np.int64)
        for depth in range(len(self.levels) - 1, -1, -1):
            (top, low, high), (top2, low2, high2) = self.levels[depth], other.levels[depth]
            near = 100 * np.minimum(high[left], high2[right]) >= percent * np.maximum(low[left], low2[right])
            left, right = left[near], right[near]
            able = reachable(top, top2, low, low2, left, right, percent)
            left, right = left[able], right[able]
            if depth:
                left, right = self._below(other, depth - 1, left, right)
        return self.order[left], other.order[right]

    def _below(self, other: CountTree, depth: int, left: np.ndarray, right: np.ndarray):
        def children(tree: CountTree, nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            if len(tree.levels[depth][0]) == len(tree.levels[depth + 1][0]):
                return nodes, np.ones(len(nodes), dtype=np.int64)
            return nodes * LEAF, np.minimum(LEAF, len(tree.levels[depth][0]) - nodes * LEAF)

        (first, n), (first2, n2) = children(self, left), children(other, right)
        each = n * n2
        at = np.arange(each.sum()) - np.repeat(np.cumsum(each) - each, each)
        return np.repeat(first, each) + at // np.repeat(n2, each), np.repeat(first2, each) + at % np.repeat(n2, each)


def _apart(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """Pairs under one key that lie in different components and pass the bounds."""
    for table in whole_groups(batches, ["key", "i", "j"]):
        id, n, component, side = (table.column(x).to_numpy() for x in ("id", "n", "component", "side"))
        counts = _unpacked(table.column("counts").to_pylist())
        starts = changes(table, ["key", "i", "j"])
        sizes = np.diff(np.append(starts, table.num_rows))
        small = np.repeat(sizes <= 4 * LEAF, sizes)
        later = np.where(small, np.repeat(starts + sizes, sizes) - 1 - np.arange(len(id)), 0)
        left = np.repeat(np.arange(len(id)), later)
        right = left + 1 + np.arange(len(left)) - np.repeat(np.cumsum(later) - later, later)
        able = (component[left] != component[right]) & ((side[left] == 2) | (side[left] != side[right]))
        left, right = left[able], right[able]
        near = 100 * np.minimum(n[left], n[right]) >= percent * np.maximum(n[left], n[right])
        left, right = left[near], right[near]
        able = reachable(counts, counts, n, n, left, right, percent)
        found = [(left[able], right[able])]
        for start, size in zip(starts[sizes > 4 * LEAF], sizes[sizes > 4 * LEAF]):
            rows = np.arange(start, start + size)
            one, two = rows[side[rows] != 1], rows[side[rows] != 0]
            if len(one) and len(two):
                x, y = CountTree(counts[one], n[one]).pairs(CountTree(counts[two], n[two]), percent)
                found.append((one[x], two[y]))
        left, right = (np.concatenate(x) for x in zip(*found))
        able = component[left] != component[right]
        ends = np.sort(np.stack([id[left[able]], id[right[able]]]), axis=0)
        ends = np.unique(ends, axis=1)
        yield pa.RecordBatch.from_arrays([pa.array(ends[0]), pa.array(ends[1])], names=["a", "b"])


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Group texts linked, directly or through others, by a Jaccard similarity of ``percent``.

    Returns one row per document: ``id`` under its own name, n_shingles (the size of its set of
    distinct ``words``-word shingles) and component_id, the smallest id that it reaches. A text
    with fewer words has its whole sequence as its one shingle. NULL, empty and blank texts have
    no shingles and stay alone. Rows with a NULL id stay alone. Ids are
    whole numbers; rows that share one count as one text. Other columns are not read.
    """
    docs = docs.select(F.col(id).cast("long").alias("id"), F.col(text).cast("string").alias("text"))
    nodes = cut_lineage(
        docs.mapInArrow(
            lambda x: _node_rows(x, words),
            "id long, n long, sum_hash long, xor_hash long, counts binary, keys array<long>",
        )
    )
    same = nodes.where("n > 0 and id is not null").groupBy("n", "sum_hash", "xor_hash").agg(
        F.min("id").alias("node"), F.min_by("counts", "id").alias("counts"), F.min_by("keys", "id").alias("keys")
    )
    same = cut_lineage(same)
    keyed = same.select("node", F.explode("keys").alias("key"))
    shared = keyed.groupBy("key").agg(F.min("node").alias("first"), F.count("*").alias("members")).where("members > 1")
    keyed = cut_lineage(keyed.join(shared, "key"))

    points = same.select("node", "n", "counts")
    stars = keyed.where("node > first").select(F.col("first").alias("a"), F.col("node").alias("b")).distinct()
    links = cut_lineage(similar_sets(stars, docs, words, percent))
    component = connected_components(links)

    placed = (
        keyed.join(component, keyed["node"] == component["node"], "left")
        .select("key", keyed["node"].alias("id"), "members", F.coalesce("component", keyed["node"]).alias("component"))
    )
    mixed = placed.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    tiles = F.ceil(F.col("members") / TILE).cast("int")
    tile = F.pmod(F.xxhash64("id"), tiles).cast("int")
    spread = (
        placed.join(mixed.select("key"), "key")
        .join(points.withColumnRenamed("node", "id"), "id")
        .select("key", "id", "n", "counts", "component", tile.alias("own"), F.explode(F.sequence(F.lit(0), tiles - 1)).alias("other"))
    )
    side = F.when(F.col("own") == F.col("other"), 2).when(F.col("own") < F.col("other"), 0).otherwise(1)
    rest = (
        spread.select(
            "key", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"),
            "id", "n", "component", side.alias("side"), "counts",
        )
        .repartition("key", "i", "j")
        .sortWithinPartitions("key", "i", "j")
        .mapInArrow(lambda x: _apart(x, percent), "a long, b long")
    )
    more = similar_sets(cut_lineage(rest.distinct()), docs, words, percent)
    component = connected_components(links.unionByName(more))

    grouped = same.join(component, "node", "left").select(
        "n", "sum_hash", "xor_hash", F.coalesce("component", "node").alias("component_id")
    )
    return nodes.select("id", "n", "sum_hash", "xor_hash").join(grouped, ["n", "sum_hash", "xor_hash"], "left").select(
        F.col("id").alias(id), F.col("n").alias("n_shingles"), F.coalesce("component_id", "id").alias("component_id")
    )
